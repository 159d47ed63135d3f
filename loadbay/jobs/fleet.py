"""Run the loads of many tasks as one Spark job.

The source is a single DataFrame whose ``db_name`` and ``table_name`` columns identify each row's
physical table. It is joined to the runs, so the number of scans does not grow with the number of
tasks. Rows are written with the source columns unchanged. For per-task column rules and targets,
see ``jobs.nightly`` and ``jobs.retries``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, explode, lit, when
from pyspark.sql.types import TimestampNTZType

from loadbay.functions.names import column, quote
from loadbay.functions.times import parse_load_date, timestamp_ntz_lit
from loadbay.operators.filters import daily_load_dates
from loadbay.operators.runs import in_state
from loadbay.operators.tasks import (
    active_tasks,
    in_run_window,
    join_source_rows_to_runs,
    with_window_bounds,
)
from loadbay.plans import (
    PARTITION_COLUMN,
    RUN_KEY,
    LoadMode,
    LoadWindow,
    RunState,
    UpdateClock,
)
from loadbay.warehouse import Ledger, RunStore, Table
from loadbay.workspace import checkpoint

SKIPPED, WAITING = "skipped", "waiting"

SOURCE_SETTINGS = ("source_db", "source_table", "tb_first", "tb_last", "update_column")
RUN_SETTINGS = (*RUN_KEY, "window_start", "window_end")


def run_scheduled(
    ledger: Ledger,
    projects: DataFrame,
    tasks: DataFrame,
    source: DataFrame,
    target: Table,
    window: LoadWindow,
) -> DataFrame:
    """Run the active tasks of the active ``projects`` for one window and return their outcomes.

    A task that already succeeded is ``skipped``. A task whose upstream has not succeeded is left
    ``waiting`` for the next invocation. A task with invalid settings is marked ``fail`` without
    affecting the others.
    """
    runs = with_earlier_success(
        build_runs(active_tasks(tasks, projects), window), ledger, window
    )
    succeeded_upstreams = get_succeeded_runs(ledger, window).select(
        col("task_id").alias("upstream_task_id"), lit(True).alias("upstream_done")
    )
    is_blocked = col("upstream_task_id").isNotNull() & col("upstream_done").isNull()
    runs_with_upstream = runs.join(succeeded_upstreams, "upstream_task_id", "left")
    decisions = checkpoint(
        with_run_decisions(runs_with_upstream, is_blocked, _settings_error(source))
    )
    record_decisions(ledger, decisions, window)

    ready_runs = decisions.filter(col("outcome").isNull())
    loaded_runs = _load_runs(
        source, ready_runs, target, ledger, [window.partition_date]
    )
    return (
        decisions.filter(col("outcome").isNotNull())
        .select("task_id", "outcome", lit(None).cast("bigint").alias("numrows"))
        .union(loaded_runs.select("task_id", lit(RunState.SUCCESS), "numrows"))
    )


def backfill_failed(
    ledger: Ledger, tasks: DataFrame, source: DataFrame, target: Table
) -> None:
    """Retry every failed load of ``tasks``, using the window derived from its partition date.

    A task whose settings are still invalid remains failed, and the reason is recorded.
    """
    is_load = (
        col("execute_way").isin(*LoadMode)
        & parse_load_date(col("partition_date")).isNotNull()
    )
    failed_runs = checkpoint(
        ledger.runs()
        .filter(in_state(RunState.FAIL) & is_load)
        .select(*RUN_SETTINGS)
        .join(tasks.select("task_id", *SOURCE_SETTINGS), "task_id")
        .withColumn("remark", _settings_error(source))
    )
    has_valid_settings = col("remark").isNull()
    _record_failures(ledger, failed_runs.filter(~has_valid_settings), ledger.runs())
    partition_dates = [
        row[0] for row in failed_runs.select(PARTITION_COLUMN).distinct().collect()
    ]
    _load_runs(
        source, failed_runs.filter(has_valid_settings), target, ledger, partition_dates
    )


def build_runs(tasks: DataFrame, window: LoadWindow) -> DataFrame:
    """Build one run per task for the given load window."""
    return tasks.withColumns(
        {
            "partition_date": lit(window.partition_date),
            "execute_way": lit(window.mode),
            "window_start": timestamp_ntz_lit(window.start),
            "window_end": timestamp_ntz_lit(window.end),
        }
    )


def get_succeeded_runs(ledger: Ledger, window: LoadWindow) -> DataFrame:
    """Return the successful runs of all tasks for the given load window."""
    matches_window = col("partition_date") == window.partition_date
    matches_window &= col("execute_way") == window.mode
    if window.mode is LoadMode.RANGE:
        matches_window &= col("window_start") == timestamp_ntz_lit(window.start)
        matches_window &= col("window_end") == timestamp_ntz_lit(window.end)
    return ledger.runs().filter(matches_window & in_state(RunState.SUCCESS))


def with_earlier_success(
    runs: DataFrame, ledger: Ledger, window: LoadWindow
) -> DataFrame:
    """Add an ``earlier`` column that is true if the run already succeeded and null otherwise."""
    succeeded_runs = get_succeeded_runs(ledger, window).select(
        "task_id", lit(True).alias("earlier")
    )
    return runs.join(succeeded_runs, "task_id", "left")


def with_run_decisions(
    runs: DataFrame, is_blocked: Column, settings_error: Column
) -> DataFrame:
    """Add ``outcome`` and ``remark`` for runs that won't be loaded; both are null for the rest."""
    already_succeeded = col("earlier").isNotNull()
    outcome = (
        when(already_succeeded, SKIPPED)
        .when(is_blocked, WAITING)
        .when(settings_error.isNotNull(), RunState.FAIL)
    )
    remark = (
        when(already_succeeded, "skipped: already loaded")
        .when(is_blocked, "waiting: a task that it depends on is not done")
        .otherwise(settings_error)
    )
    return runs.withColumns({"outcome": outcome, "remark": remark})


def record_decisions(ledger: Ledger, decisions: DataFrame, window: LoadWindow) -> None:
    """Record the runs that won't be loaded.

    Skipped and waiting runs do not count as attempts, so the ledger only logs them as decisions.
    A run with invalid settings is recorded as failed, unless it is currently failed for the same
    reason.
    """
    excluded_runs = decisions.filter(col("outcome").isNotNull()).select(
        *RUN_SETTINGS, "outcome", "remark"
    )
    ledger.note_decisions(excluded_runs)
    existing_runs = ledger.runs().filter(col("partition_date") == window.partition_date)
    _record_failures(
        ledger, excluded_runs.filter(col("outcome") == RunState.FAIL), existing_runs
    )


def select_rows_for_runs(source: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each source row once per matching run, with the run key columns first.

    Runs are grouped by update column and by whether they are daily. Each group's scan is filtered
    on the group's min and max bounds as literals, and daily runs add the load date to the join key.
    """
    update_column = coalesce("update_column", lit(""))
    is_daily = (col("execute_way") == LoadMode.DAILY) & (update_column != "")
    bounded_runs = with_window_bounds(runs.select(*RUN_SETTINGS, *SOURCE_SETTINGS))
    has_start = bool_and(col("execute_way") != LoadMode.FULL)
    group_bounds = bounded_runs.groupBy(update_column, is_daily).agg(
        when(has_start, F.min("not_before")).cast("string"),
        F.max("not_after").cast("string"),
        F.min("source_db"),
        F.max("source_db"),
    )
    run, group_dfs = col("run"), []
    for (
        column_name,
        is_daily_group,
        start,
        end,
        *db_bounds,
    ) in group_bounds.collect() or [("", False, *[None] * 4)]:
        group_runs = bounded_runs.filter(
            (update_column == column_name) & (is_daily == is_daily_group)
        )
        df = source.filter(col("db_name").between(*db_bounds))
        update_time = timestamp_ntz_lit(None)
        if column_name:
            update_time = column(column_name)
            df = df.filter(update_time <= lit(end).cast("timestamp_ntz"))
            df = (
                df.filter(update_time >= lit(start).cast("timestamp_ntz"))
                if start
                else df
            )
        if is_daily_group:
            df = df.withColumn(
                "_day", explode(daily_load_dates(UpdateClock(quote(column_name))))
            )
            group_runs = group_runs.withColumn(
                "_day", parse_load_date(col(PARTITION_COLUMN))
            )
        group_dfs.append(
            join_source_rows_to_runs(df, group_runs, ["_day"] if is_daily_group else [])
            .filter(in_run_window(update_time, run))
            .select(
                *(run[key].alias(key) for key in RUN_KEY), *map(column, source.columns)
            )
        )
    return reduce(DataFrame.union, group_dfs)


def _record_failures(
    ledger: Ledger, failed_runs: DataFrame, existing_runs: DataFrame
) -> None:
    known_failures = existing_runs.filter(in_state(RunState.FAIL)).select(
        *RUN_KEY, "remark"
    )
    new_failures = checkpoint(
        failed_runs.join(known_failures, [*RUN_KEY, "remark"], "left_anti")
    )
    ledger.record(new_failures.withColumn("executed_state", lit(RunState.FAIL)))


def _load_runs(
    source: DataFrame,
    runs: DataFrame,
    target: Table,
    ledger: Ledger,
    partition_dates: Sequence[str],
) -> DataFrame:
    df = select_rows_for_runs(source, runs)
    store = RunStore(
        target.create(df.schema, [PARTITION_COLUMN]),
        {PARTITION_COLUMN: partition_dates},
    )
    return store.load(ledger, runs.select(*RUN_SETTINGS), df)


def _settings_error(source: DataFrame) -> Column:
    has_invalid_update_column = ~col("update_column").isin("", *_time_columns(source))
    return when(col("tb_first") > col("tb_last"), "the shard range is reversed").when(
        has_invalid_update_column,
        "the update column is not a time column of the source",
    )


def _time_columns(source: DataFrame) -> list[str]:
    return [
        field.name for field in source.schema if field.dataType == TimestampNTZType()
    ]
