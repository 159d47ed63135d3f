"""Scheduling reports: missing loads, loads ready to run, and the downstream impact of failures.

Every ``daily_runs`` argument is the output of the function of the same name. Dates are passed as
``yyyyMMdd`` strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_diff,
    explode,
    greatest,
    lit,
    unix_date,
    when,
    zeroifnull,
)

from loadbay.functions.times import (
    date_range,
    parse_load_date,
    load_label,
    timestamp_ntz_lit,
)
from loadbay.operators.graph import resolve_hierarchy, shortest_paths
from loadbay.operators.runs import in_state
from loadbay.plans import RunState
from loadbay.plans.window import parse_partition_date

_LOAD_KEY = ["task_id", "partition_date"]


def missing_loads(
    tasks: DataFrame, daily_runs: DataFrame, start_date: str, end_date: str
) -> DataFrame:
    """List the dates on which each active task has no successful load, from its creation onward.

    ``last_state`` is the state of that date's run, or null if the task did not run.
    """
    return _outstanding_loads(tasks, daily_runs, start_date, end_date).drop(
        "upstream_task_id"
    )


def ready_loads(
    tasks: DataFrame, daily_runs: DataFrame, start_date: str, end_date: str
) -> DataFrame:
    """List missing loads that have no upstream task, or whose upstream succeeded for that date."""
    successful_runs = daily_runs.filter(in_state(RunState.SUCCESS)).select(
        col("task_id").alias("awaited"), "partition_date", lit(True).alias("is_done")
    )
    # Tasks without an upstream join on their own ID to avoid skew from null join keys.
    join_key = coalesce("upstream_task_id", "task_id")
    return (
        _outstanding_loads(tasks, daily_runs, start_date, end_date)
        .withColumn("awaited", join_key)
        .join(successful_runs, ["awaited", "partition_date"], "left")
        .filter(col("upstream_task_id").isNull() | col("is_done"))
        .select(*_LOAD_KEY, "upstream_task_id")
    )


def task_freshness(tasks: DataFrame, daily_runs: DataFrame, as_of: str) -> DataFrame:
    """Return each active task's last success, lag, failures since and longest failure streak.

    A task has one daily run per calendar day, which bounds the size of each window partition.
    """
    day = col("day")
    is_failed = in_state(RunState.FAIL)
    task_window = Window.partitionBy("task_id")
    last_success = F.max(when(in_state(RunState.SUCCESS), day)).over(task_window)
    # Gaps and islands: date minus running failure count is constant across consecutive failed days.
    streak_id = when(
        is_failed, unix_date(day) - count_if(is_failed).over(task_window.orderBy(day))
    )
    is_recent = col("last_day").isNull() | (day > col("last_day"))
    run_stats = (
        daily_runs.withColumn("day", parse_load_date(col("partition_date")))
        .filter(day <= _day(as_of))
        .withColumns({"last_day": last_success, "streak": streak_id})
        .groupBy("task_id", "last_day", "streak")
        .agg(
            count_if(is_failed).alias("length"),
            count_if(is_failed & is_recent).alias("recent"),
        )
        .groupBy("task_id", "last_day")
        .agg(F.sum("recent").alias("recent"), F.max("length").alias("longest"))
    )
    return (
        tasks.filter("is_active")
        .join(run_stats, "task_id", "left")
        .select(
            "task_id",
            load_label(col("last_day")).alias("last_success"),
            date_diff(_day(as_of), "last_day").alias("lag_days"),
            zeroifnull("recent").alias("failures_since"),
            zeroifnull("longest").alias("longest_fail_streak"),
        )
    )


def dependency_levels(tasks: DataFrame) -> DataFrame:
    """Return each task's root task and dependency depth, or the reason it can never run."""
    edges = tasks.select(
        col("task_id").alias("node"), col("upstream_task_id").alias("parent")
    )
    return resolve_hierarchy(edges).toDF(
        "task_id", "chain_status", "root_task_id", "task_level"
    )


def failure_impact(tasks: DataFrame, daily_runs: DataFrame) -> DataFrame:
    """For each failed daily load, list all downstream tasks and their run state for that date."""
    failed_runs = daily_runs.filter(
        in_state(RunState.FAIL) & col("partition_date").isNotNull()
    ).select("partition_date", col("task_id").alias("source"))
    edges = tasks.select("upstream_task_id", "task_id").toDF("source", "target")
    downstream = shortest_paths(edges.dropna(), starts=failed_runs).filter(
        "source != target"
    )
    run_states = daily_runs.select(
        *_LOAD_KEY, col("executed_state").alias("downstream_state")
    )
    return (
        failed_runs.join(downstream, "source")
        .withColumnsRenamed({"source": "failed_task_id", "target": "task_id"})
        .join(run_states, _LOAD_KEY, "left")
        .select(
            "partition_date", "failed_task_id", "task_id", "hops", "downstream_state"
        )
    )


def _outstanding_loads(
    tasks: DataFrame, daily_runs: DataFrame, start_date: str, end_date: str
) -> DataFrame:
    expected_dates = date_range(
        greatest(_day(start_date), col("created_at").cast("date")), _day(end_date)
    )
    return (
        tasks.filter("is_active")
        .select("task_id", "upstream_task_id", explode(expected_dates).alias("day"))
        .withColumn("partition_date", load_label(col("day")))
        .join(
            daily_runs.select(*_LOAD_KEY, col("executed_state").alias("last_state")),
            _LOAD_KEY,
            "left",
        )
        .filter(~col("last_state").eqNullSafe(RunState.SUCCESS))
        .select(*_LOAD_KEY, "last_state", "upstream_task_id")
    )


def _day(partition_date: str) -> Column:
    return timestamp_ntz_lit(parse_partition_date(partition_date)).cast("date")
