"""Publish warehouse data to serving tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, when

from loadbay.functions.names import column
from loadbay.jobs.sync import run_task
from loadbay.operators import rejects
from loadbay.operators.evaluation import MetricsObserver
from loadbay.operators.merge import (
    MERGE_ACTION,
    MERGE_ACTIONS,
    classify_changes,
    build_upsert_rows,
)
from loadbay.operators.references import ForeignKey, resolve_foreign_key
from loadbay.operators.versions import Versioning, latest_per_key, newest
from loadbay.plans import (
    PARTITION_COLUMN,
    SYNC_TIME_COLUMN,
    ColumnRules,
    LoadWindow,
    RunResult,
    Source,
    SyncTask,
)
from loadbay.sinks.serving import InPlaceSink
from loadbay.warehouse import Quarantine, ServingTable, Warehouse
from loadbay.warehouse.layers import DELETED
from loadbay.workspace import checkpoint

log = logging.getLogger(__name__)

# Columns internal to the warehouse; ``rw`` is a rank left over from deduplication.
WAREHOUSE_ONLY_COLUMNS = (SYNC_TIME_COLUMN, PARTITION_COLUMN, "rw")


def publish_table(
    warehouse: Warehouse,
    task_id: int,
    source: Source,
    sink: InPlaceSink,
    window: LoadWindow,
    force: bool = False,
) -> RunResult:
    """Copy warehouse rows to a serving table, excluding warehouse-only columns."""
    task = SyncTask(task_id, source, sink, ColumnRules(exclude=WAREHOUSE_ONLY_COLUMNS))
    return run_task(task, window, warehouse, force)


def merge_changes(
    target: ServingTable, changes: DataFrame, versioning: Versioning
) -> dict[str, int]:
    """Merge the latest change per key into a table, applying deletes and ignoring stale versions.

    Returns the number of keys ``inserted``, ``replaced``, ``deleted`` and ``unchanged``.
    """
    action = col(MERGE_ACTION)
    count_exprs = (count_if(action == name).alias(name) for name in MERGE_ACTIONS)
    latest_changes = newest(changes.filter(versioning.has_key()), versioning)
    observer = MetricsObserver(
        classify_changes(target.read(), latest_changes, versioning), *count_exprs
    )
    changes_to_apply = observer.rows.filter(action != "unchanged").withColumn(
        DELETED, action == "deleted"
    )
    target.change(changes_to_apply, versioning.keys)
    counts = observer.read()
    log.info("merged into %s: %s", target.name, counts)
    return counts


def import_rows(
    target: ServingTable,
    parsed_df: DataFrame,
    key: str,
    order_column: str,
    foreign_keys: Sequence[ForeignKey],
    quarantine: Quarantine,
    load_id: str,
    on_insert: Mapping[str, Column] | None = None,
) -> int:
    """Upsert imported rows into a keyed table and return the number of rows applied.

    ``parsed_df`` is the typed output of ``parse_lines`` or ``cast_string_columns``; its rejected
    rows are quarantined. Rows are deduplicated by key, keeping the highest ``order_column`` value,
    which must be unique. Only the imported columns are updated. Each row with a null or empty key
    is inserted separately. ``on_insert`` sets values on new rows only, such as a creation time.
    """
    quarantine.put(parsed_df, load_id)
    is_empty_key = column(key).cast("string") == ""
    valid_df = (
        rejects.filter_accepted(parsed_df)
        .withColumn(key, when(~is_empty_key, column(key)))
        .withColumn("_alone", when(column(key).isNull(), column(order_column)))
    )
    observer = MetricsObserver(
        latest_per_key(valid_df, [key, "_alone"], column(order_column)),
        count("*").alias("n"),
    )
    batch_df = checkpoint(observer.rows.drop("_alone"))
    for foreign_key in foreign_keys:
        batch_df = resolve_foreign_key(batch_df, foreign_key)
    upsert_df = build_upsert_rows(target.read(), batch_df, [key])
    for name, value in (on_insert or {}).items():
        is_insert = col(MERGE_ACTION) == "inserted"
        upsert_df = upsert_df.withColumn(
            name, when(is_insert, value).otherwise(column(name))
        )
    target.change(upsert_df, [key])

    imported_count = observer.read()["n"]
    log.info("imported %s rows into %s", imported_count, target.name)
    return imported_count
