"""Ingest tables, documents and delimited text into the warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, explode, lit
from pyspark.sql.types import StructType

from loadbay.jobs.sync import run_task
from loadbay.operators import rejects
from loadbay.operators.delimited import FIELD_SEPARATOR, parse_lines
from loadbay.operators.documents import coerce_fields
from loadbay.plans import (
    PARTITION_COLUMN,
    SYNC_TIME_COLUMN,
    ColumnRules,
    LoadMode,
    LoadWindow,
    RunResult,
    Source,
    SyncTask,
)
from loadbay.session import create_single_row_df
from loadbay.sinks import WarehouseSink, WriteMode
from loadbay.sources import CollectionSource, SearchIndexSource
from loadbay.warehouse import Quarantine, Table, Warehouse
from loadbay.workspace import checkpoint


def ingest_table(
    warehouse: Warehouse,
    task_id: int,
    source: Source,
    sink: WarehouseSink,
    window: LoadWindow,
    *,
    rules: ColumnRules = ColumnRules(),
    force: bool = False,
) -> RunResult:
    """Ingest a sharded or unsharded table into its load partition, adding a sync time column."""
    task = SyncTask(task_id, source, sink, rules, SYNC_TIME_COLUMN)
    return run_task(task, window, warehouse, force)


def ingest_collection(
    warehouse: Warehouse,
    task_id: int,
    source: CollectionSource,
    target: str,
    window: LoadWindow,
    *,
    rules: ColumnRules = ColumnRules(),
    force: bool = False,
) -> RunResult:
    """Ingest a document collection into a flat table.

    A full load overwrites the table; other modes overwrite only their own partition.
    """
    sink = WarehouseSink(target, full_mode=WriteMode.REPLACE_TABLE)
    return ingest_table(
        warehouse, task_id, source, sink, window, rules=rules, force=force
    )


def ingest_search_index(
    warehouse: Warehouse,
    task_id: int,
    source: SearchIndexSource,
    target: str,
    mode: LoadMode | str,
    partition_date: str,
    *,
    start: datetime | str | None = None,
    end: datetime | str | None = None,
) -> RunResult:
    """Ingest a search index into a nested table. A full load overwrites it; other modes append."""
    sink = WarehouseSink(target, WriteMode.APPEND, full_mode=WriteMode.REPLACE_TABLE)
    window = LoadWindow(mode, partition_date, start, end)
    return run_task(SyncTask(task_id, source, sink), window, warehouse)


def ingest_text_partitions(
    warehouse: Warehouse,
    task_id: int,
    lines: DataFrame,
    schema: StructType | str,
    target: Table,
    *,
    separator: str = FIELD_SEPARATOR,
    expected: Sequence[str] = (),
) -> None:
    """Parse and load every partition of a text table in one job, recording each as a daily load.

    Invalid lines are quarantined by partition date and fail that date's run, but its valid lines
    are still written. The ``expected`` partitions are recorded even if they are empty.
    """
    parsed_df = parse_lines(lines, schema, separator)
    valid_df = rejects.filter_accepted(parsed_df)
    rejected_df = checkpoint(rejects.rejected(parsed_df))
    expected_dates = explode(lit(list(expected)).cast("array<string>"))
    expected_partitions = create_single_row_df(
        warehouse.spark, partition_date=expected_dates
    )

    def select_counters(df: DataFrame, read: int, failed: int) -> DataFrame:
        return df.select(
            PARTITION_COLUMN, lit(read).alias("read"), lit(failed).alias("bad")
        )

    runs = checkpoint(
        select_counters(lines, read=1, failed=0)
        .union(select_counters(rejected_df, read=0, failed=1))
        .union(select_counters(expected_partitions, read=0, failed=0))
        .groupBy(PARTITION_COLUMN)
        .agg(F.sum("read").alias("numrows"), F.sum("bad").alias("failed_rows"))
        .withColumn("task_id", lit(task_id))
        .withColumn("execute_way", lit(LoadMode.DAILY))
    )
    load_id = concat_ws("-", lit(f"task-{task_id}-{LoadMode.DAILY}"), PARTITION_COLUMN)
    with warehouse.ledger.attempts(runs) as started_runs:
        target.create(valid_df.schema, [PARTITION_COLUMN]).overwrite_touched(valid_df)
        warehouse.quarantine.put_each(
            rejected_df, load_id, [row[0] for row in runs.select(load_id).collect()]
        )
        warehouse.ledger.finish(started_runs)


def parse_payloads(
    documents: DataFrame,
    payload_column: str,
    schema: StructType | str,
    quarantine: Quarantine,
    load_id: str,
) -> DataFrame:
    """Replace a JSON payload with typed columns, and quarantine documents with malformed payloads.

    Malformed documents are also flagged and kept in the result, as their other columns are valid.
    """
    parsed_df = coerce_fields(
        rejects.with_source_record(documents), payload_column, schema
    )
    reason = f"{payload_column} is not a JSON object"
    quarantine.put(
        rejects.flag_rejects(parsed_df, {reason: col("is_malformed")}), load_id
    )
    return rejects.drop_metadata_columns(parsed_df).drop(payload_column)
