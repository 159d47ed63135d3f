"""Aggregation of the ledger's append-only events into the current state of each run."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from loadbay.functions.times import seconds_between, timestamp_ntz_lit
from loadbay.operators.skew import salted_join
from loadbay.plans import RUN_KEY, LoadMode, RunState

RETENTION_DAYS = 30

# Columns that reports use together are aggregated as one struct. This is cheaper than one aggregate
# per column and still lets Spark prune the groups that a report doesn't use.
_METRIC_COLUMNS = ("numrows", "started_at", "finished_at")
_DETAIL_COLUMNS = ("window_start", "window_end", "remark")


def latest_event_value(name: str, column_group: Sequence[str] = ()) -> Column:
    """Aggregate to a column's value in the latest event (by time, then id), even if it is null."""
    latest_event = max_by(
        struct(*(column_group or [name])), struct("event_time", "event_id")
    )
    return latest_event[name].alias(name)


def current_runs(events_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each run's latest values, its first and last event times, and ``extra_aggs``.

    Partial aggregation before the shuffle keeps runs with many events from causing skew. The same
    aggregation also works on a streaming DataFrame.
    """
    return events_df.groupBy(*RUN_KEY).agg(
        latest_event_value("executed_state"),
        latest_event_value("numrows", _METRIC_COLUMNS),
        latest_event_value("window_start", _DETAIL_COLUMNS),
        latest_event_value("window_end", _DETAIL_COLUMNS),
        latest_event_value("started_at", _METRIC_COLUMNS),
        latest_event_value("finished_at", _METRIC_COLUMNS),
        latest_event_value("remark", _DETAIL_COLUMNS),
        F.min("event_time").alias("created_at"),
        F.max("event_time").alias("updated_at"),
        *extra_aggs,
    )


def daily_runs(events_df: DataFrame) -> DataFrame:
    """Return the current state of the daily loads."""
    return current_runs(events_df.filter(col("execute_way") == LoadMode.DAILY))


def in_state(state: RunState) -> Column:
    """Check whether a run or event is in the given state."""
    return col("executed_state") == state


def run_seconds() -> Column:
    """Return a run's wall-clock seconds; null if either time is missing, negative if reversed."""
    return seconds_between(col("started_at"), col("finished_at")).cast("double")


def successful_runs_with_duration(runs_df: DataFrame, tasks_df: DataFrame) -> DataFrame:
    """Return successful runs of known tasks with a non-negative duration, adding ``project_id``."""
    has_valid_duration = col("started_at") <= col("finished_at")
    task_projects_df = tasks_df.select("task_id", "project_id")
    return runs_df.filter(in_state(RunState.SUCCESS) & has_valid_duration).join(
        task_projects_df, "task_id"
    )


def drop_expired(
    events_df: DataFrame, as_of: datetime, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Drop all events of successful runs created more than ``retention_days`` before ``as_of``."""
    is_past_retention = col("created_at") < timestamp_ntz_lit(
        as_of - timedelta(days=retention_days)
    )
    expired_df = current_runs(events_df).filter(
        in_state(RunState.SUCCESS) & is_past_retention
    )
    # Join on a struct for null-safe equality, since a run may have no partition date.
    join_key = struct(*RUN_KEY).alias("_run")
    retained_df = salted_join(
        events_df.select("*", join_key),
        expired_df.select(join_key),
        ["_run"],
        "left_anti",
    )
    return retained_df.drop("_run")
