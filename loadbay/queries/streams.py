"""Streaming queries that replay the standard tables as file streams.

Each stream processes the first set of files and stops, then resumes from its checkpoint to process
the second.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from loadbay.functions.times import timestamp_ntz_lit
from loadbay.operators.delimited import parse_lines
from loadbay.plans import PARTITION_COLUMN
from loadbay.plans.window import format_label
from loadbay.queries import sql
from loadbay.queries.tables import (
    BRANCH_ROUTING_ID,
    BRANCH_TEXT_FIELDS,
    BRANCH_VERSIONING,
    read,
    restore_empty_partition_values,
)
from loadbay.streaming.files import replay_as_stream
from loadbay.streaming.ingest import StreamIngest
from loadbay.streaming.views import (
    update_hourly_counts,
    update_run_states,
    update_snapshot,
)
from loadbay.warehouse import Warehouse
from loadbay.workspace import make_unique_path

# Cutoff dates that split a table into four chunks. Each simulated arrival lands two of them.
ARRIVAL_CUTOFFS = (date(2024, 1, 10), date(2024, 1, 24), date(2024, 2, 1))


def _simulate_stream(
    spark: SparkSession, data_dir: str, table_name: str
) -> Iterator[DataFrame]:
    """Yield a table's streaming DataFrame twice: after its older rows land, then after the rest."""
    if table_name == "run_events":
        order_col = col("event_time")
        cutoffs = [timestamp_ntz_lit(day) for day in ARRIVAL_CUTOFFS]
    else:
        order_col = col(PARTITION_COLUMN)
        cutoffs = [lit(format_label(day)) for day in ARRIVAL_CUTOFFS]
    for landing_zone in replay_as_stream(
        read(spark, data_dir, table_name),
        make_unique_path(spark, "landing"),
        order_col,
        cutoffs,
    ):
        yield landing_zone.stream(spark)


def stream_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each incoming change record to the warehouse exactly once."""
    ingest = StreamIngest(
        Warehouse.scratch(spark), "branch_changes", make_unique_path(spark, "stream")
    )
    for changes in _simulate_stream(spark, data_dir, "branch_changes"):
        ingest.catch_up(changes)
    return restore_empty_partition_values(ingest.read())


STREAM_INCREMENTAL_INGEST_SQL = (
    f"SELECT {sql.CHANGE_COLUMNS}, partition_date FROM branch_changes"
)


def stream_text_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse incoming lines into the warehouse, quarantining those with an invalid field."""
    ingest = StreamIngest(
        Warehouse.scratch(spark), "branches", make_unique_path(spark, "stream")
    )
    for lines in _simulate_stream(spark, data_dir, "branch_text"):
        ingest.catch_up(parse_lines(lines, BRANCH_TEXT_FIELDS))
    return restore_empty_partition_values(ingest.read()).selectExpr(
        "line_id", PARTITION_COLUMN, f"* EXCEPT (line_id, {PARTITION_COLUMN})"
    )


STREAM_TEXT_INGEST_SQL = f"""
    SELECT line_id, partition_date, {sql.TEXT_COLUMNS} FROM {sql.PARSED_LINES} WHERE bad_fields = 0
"""


def stream_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a snapshot of the latest version of each record, updated on every micro-batch."""
    warehouse = Warehouse.scratch(spark)
    checkpoint_dir = make_unique_path(spark, "stream")
    for changes in _simulate_stream(spark, data_dir, "branch_changes"):
        snapshot = update_snapshot(
            warehouse,
            "branches",
            changes,
            checkpoint_dir,
            BRANCH_VERSIONING,
            BRANCH_ROUTING_ID,
        )
    return snapshot.read()


STREAM_LATEST_SNAPSHOT_SQL = f"""
    SELECT {sql.CHANGE_COLUMNS}, partition_date, {sql.shard_ids()} FROM {sql.latest_changes()}
"""


def stream_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current state and attempt count of each run."""
    warehouse = Warehouse.scratch(spark)
    checkpoint_dir = make_unique_path(spark, "stream")
    for events in _simulate_stream(spark, data_dir, "run_events"):
        runs = update_run_states(warehouse, "runs", events, checkpoint_dir)
    return runs.read().drop("event_id", "window_start", "window_end", "remark")


STREAM_RUN_LEDGER_SQL = f"""
    SELECT task_id, partition_date, execute_way, executed_state, numrows, started_at, finished_at,
        created_at, updated_at,
        (
            SELECT count(DISTINCT event_id) FROM run_events e
            WHERE e.executed_state = 'process' AND e.task_id = r.task_id
                AND e.execute_way = r.execute_way
                AND e.partition_date IS NOT DISTINCT FROM r.partition_date
        ) AS attempts
    FROM {sql.RUNS} r
"""


def stream_hourly_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly counts of finished attempts and loaded rows for each project."""
    warehouse = Warehouse.scratch(spark)
    checkpoint_dir = make_unique_path(spark, "stream")
    tasks = read(spark, data_dir, "sync_tasks")
    for events in _simulate_stream(spark, data_dir, "run_events"):
        counts = update_hourly_counts(
            warehouse, "hourly_loads", events, tasks, checkpoint_dir
        )
    return counts.read()


STREAM_HOURLY_LOAD_COUNTS_SQL = """
    SELECT project_id, date_trunc('hour', event_time) AS hour_start,
        count(*) FILTER (executed_state = 'success') AS successes,
        count(*) FILTER (executed_state = 'fail') AS failures,
        coalesce(sum(numrows) FILTER (executed_state = 'success'), 0)::BIGINT AS rows_loaded
    FROM (SELECT DISTINCT * FROM run_events) LEFT JOIN sync_tasks USING (task_id)
    WHERE executed_state IN ('success', 'fail') GROUP BY project_id, hour_start
"""
