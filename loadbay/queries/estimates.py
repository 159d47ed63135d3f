"""Approximate statistics for sizing jobs, and forecasts based on the run ledger."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loadbay.jobs.forecasts import predict_durations, predict_failures
from loadbay.queries import sql
from loadbay.queries.tables import (
    BOOKING_CLOCK,
    BRANCH_ROUTING_ID,
    LOAD_DATE,
    read,
    read_runs,
)
from loadbay.reports import estimates
from loadbay.warehouse import Warehouse


def approx_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct records and firms per partition, plus cumulative distinct records."""
    changes = read(spark, data_dir, "branch_changes")
    cardinalities = estimates.estimate_partition_cardinality(
        changes, "md5_id", BRANCH_ROUTING_ID
    )
    return cardinalities.withColumnRenamed("daily_routing_ids", "daily_firms")


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot firm and record keys that account for at least 1% of the change table's rows."""
    changes = read(spark, data_dir, "branch_changes")
    return estimates.find_hot_keys(changes, ["firm_eid", "md5_id"], share=0.01)


def approx_read_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the booking history into 16 time ranges with roughly equal row counts."""
    bookings = read(spark, data_dir, "booking_shards")
    return estimates.compute_read_splits(bookings, BOOKING_CLOCK.column, ranges=16)


def approx_run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each project's median and tail load durations."""
    tasks = read(spark, data_dir, "sync_tasks")
    return estimates.duration_quantiles(read_runs(spark, data_dir), tasks)


def run_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on January's loads and predict the duration of each later load."""
    runs = read_runs(spark, data_dir)
    tasks = read(spark, data_dir, "sync_tasks")
    model_table = Warehouse.scratch(spark).table("duration_model")
    return predict_durations(
        runs, tasks, train_before=datetime(2024, 2, 1), model=model_table
    )


RUN_DURATION_MODEL_SQL = f"""
    WITH timed AS (
        SELECT r.*, project_id, {sql.RUN_SECONDS} AS actual_seconds
        FROM {sql.RUNS} r JOIN sync_tasks USING (task_id)
        WHERE executed_state = 'success' AND numrows IS NOT NULL AND started_at <= finished_at
    ), lines AS (
        SELECT project_id, count(DISTINCT numrows) AS sizes, avg(actual_seconds) AS mean,
            regr_intercept(actual_seconds, numrows) AS intercept,
            regr_slope(actual_seconds, numrows) AS slope
        FROM timed WHERE started_at < '2024-02-01' GROUP BY project_id
    )
    SELECT task_id, partition_date, execute_way, project_id, numrows, actual_seconds,
        CASE WHEN sizes = 1 THEN mean ELSE intercept + slope * numrows END AS predicted_seconds
    FROM timed LEFT JOIN lines USING (project_id) WHERE started_at >= '2024-02-01'
"""


def run_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on January's daily loads and score the failure risk of each later daily load."""
    events = read(spark, data_dir, "run_events")
    tasks = read(spark, data_dir, "sync_tasks")
    model_table = Warehouse.scratch(spark).table("failure_model")
    return predict_failures(events, tasks, train_through=LOAD_DATE, model=model_table)
