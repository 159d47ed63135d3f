"""Materialized views maintained from change streams and ledger event streams.

Late events must always be counted, so a watermark could never evict streaming state. These streams
are therefore stateless, and persist everything they need in tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    hour,
    lit,
    make_dt_interval,
    when,
    zeroifnull,
)

from loadbay.functions.routing import SHARD_COLUMNS
from loadbay.functions.times import load_label
from loadbay.operators.runs import in_state
from loadbay.operators.versions import Versioning, assign_shards
from loadbay.plans import RUN_KEY, RunState
from loadbay.streaming.files import process_available_batches
from loadbay.streaming.ingest import BATCH_COLUMN
from loadbay.streaming.rolling import StreamingMergeTable
from loadbay.warehouse import Table, Warehouse
from loadbay.workspace import checkpoint


def update_snapshot(
    warehouse: Warehouse,
    name: str,
    changes_df: DataFrame,
    checkpoint_dir: str,
    versioning: Versioning = Versioning(),
    routing_id: str | None = None,
) -> StreamingMergeTable:
    """Upsert a change stream into a sharded snapshot of each record's latest version.

    Precedence is by version rather than arrival time, so changes may arrive out of order. A record
    that moves between shards appears only in its new shard.
    """
    order = [versioning.time, *versioning.tie_breakers]
    snapshot = StreamingMergeTable(
        warehouse, name, versioning.keys, order, partition_by=SHARD_COLUMNS
    )
    snapshot.follow(assign_shards(changes_df, routing_id), checkpoint_dir)
    return snapshot


def update_run_states(
    warehouse: Warehouse, name: str, events_df: DataFrame, checkpoint_dir: str
) -> StreamingMergeTable:
    """Update the current state and attempt count of each run."""

    def to_run_states(df: DataFrame) -> DataFrame:
        return df.select(
            *RUN_KEY,
            *(
                column
                for column in df.columns
                if column not in (*RUN_KEY, "event_time")
            ),
            col("event_time").alias("created_at"),
            col("event_time").alias("updated_at"),
            in_state(RunState.RUNNING).cast("bigint").alias("attempts"),
        )

    aggregations = {"created_at": "min", "attempts": "sum"}
    table = StreamingMergeTable(
        warehouse, name, RUN_KEY, ["updated_at", "event_id"], aggregations
    )
    _process_deduplicated_events(table, events_df, to_run_states, checkpoint_dir)
    return table


def update_hourly_counts(
    warehouse: Warehouse,
    name: str,
    events_df: DataFrame,
    tasks_df: DataFrame,
    checkpoint_dir: str,
) -> StreamingMergeTable:
    """Update the hourly counts of finished attempts and loaded rows for each project.

    Events are pre-aggregated by task and hour before joining to tasks, to avoid skew on busy tasks.
    """
    succeeded = in_state(RunState.SUCCESS)
    failed = in_state(RunState.FAIL)
    day_start = col("event_time").cast("date").cast("timestamp_ntz")
    hour_start = day_start + make_dt_interval(hours=hour("event_time"))
    aggregations = dict.fromkeys(("successes", "failures", "rows_loaded"), "sum")

    def aggregate_hourly(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("task_id", hour_start.alias("hour_start"))
            .agg(
                count_if(succeeded).alias("successes"),
                count_if(failed).alias("failures"),
                zeroifnull(F.sum(when(succeeded, col("numrows")))).alias("rows_loaded"),
            )
            .join(tasks_df.select("task_id", "project_id"), "task_id", "left")
            .select("project_id", "hour_start", *aggregations)
        )

    finished_df = events_df.filter(succeeded | failed).select(
        "event_id", "task_id", "executed_state", "numrows", "event_time"
    )
    table = StreamingMergeTable(
        warehouse, name, ["project_id", "hour_start"], totals=aggregations
    )
    _process_deduplicated_events(table, finished_df, aggregate_hourly, checkpoint_dir)
    return table


def _process_deduplicated_events(
    table: StreamingMergeTable,
    events_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    checkpoint_dir: str,
) -> None:
    """Deduplicate events across batches, apply ``transform`` and merge the result into ``table``.

    Duplicates within a batch are combined map-side. The remaining events are anti-joined against
    stored event IDs, pruned to the days present in the batch. IDs are stored with their batch ID,
    so a replayed batch is not filtered out by its own previous attempt.
    """
    event_ids_table = Table(table.spark, f"{table.name}__event_ids").create(
        f"event_id bigint, {BATCH_COLUMN} bigint, event_day string", ["event_day"]
    )
    table.create(transform(table.spark.createDataFrame([], events_df.schema)).schema)
    day = load_label(col("event_time").cast("date")).alias("event_day")

    def process_batch(df: DataFrame, batch_id: int) -> None:
        event_days = [row.event_day for row in df.select(day).distinct().collect()]
        seen_df = event_ids_table.read().filter(
            col("event_day").isin(event_days) & (col(BATCH_COLUMN) < batch_id)
        )
        deduped_df = df.dropDuplicates(["event_id"])
        new_df = checkpoint(
            deduped_df.join(seen_df, "event_id", "left_anti").select(*df.columns)
        )
        event_ids_table.append(
            new_df.select("event_id", lit(batch_id).alias(BATCH_COLUMN), day)
        )
        table.apply_batch(transform(new_df), batch_id)

    process_available_batches(events_df, process_batch, checkpoint_dir)
