"""Replace, drop and backfill partitions of a warehouse table."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, make_dt_interval

from loadbay.functions.times import load_label
from loadbay.jobs.sync import PartitionConflict
from loadbay.operators.conform import add_audit_columns
from loadbay.operators.filters import filter_window, daily_load_dates
from loadbay.operators.runs import in_state
from loadbay.plans import (
    PARTITION_COLUMN,
    SYNC_TIME_COLUMN,
    LoadMode,
    LoadWindow,
    RunState,
    UpdateClock,
)
from loadbay.plans.window import (
    NIGHTLY_START,
    ONE_DAY,
    date_range,
    format_label,
    parse_partition_date,
)
from loadbay.session import create_single_row_df
from loadbay.warehouse import RunStore, Table, Warehouse


def replace_partition(table: Table, partition_date: str, df: DataFrame) -> bool:
    """Overwrite one partition with ``df`` unless ``df`` is empty. Return whether it was written."""
    if df.isEmpty():
        return False
    table.overwrite(df, {PARTITION_COLUMN: partition_date})
    return True


def drop_partition(table: Table, partition_date: str) -> None:
    """Drop one partition's data and catalog entries, including its shards, if it exists."""
    table.drop_partitions(table.partitions({PARTITION_COLUMN: partition_date}))


def catch_up(
    warehouse: Warehouse,
    task_id: int,
    source: DataFrame,
    update_clock: UpdateClock,
    target: Table,
    start_date: str,
    end_date: str,
    days_per_batch: int = 31,
) -> list[str]:
    """Backfill the daily loads that have not succeeded, and return their partition dates.

    Both ``start_date`` and ``end_date`` are inclusive. The result matches running each nightly load
    separately, but the source is scanned once per ``days_per_batch`` days. An interruption loses at
    most the current batch, which a restart overwrites. As with a single load, ``PartitionConflict``
    is raised instead of overwriting a partition that was loaded in another mode.
    """
    runs_in_range = warehouse.ledger.runs(task_id).filter(
        col(PARTITION_COLUMN).between(start_date, end_date)
    )
    succeeded_runs = runs_in_range.filter(in_state(RunState.SUCCESS)).select(
        PARTITION_COLUMN, "execute_way"
    )
    succeeded_loads = set(succeeded_runs.collect())
    days = date_range(
        parse_partition_date(start_date), parse_partition_date(end_date) + ONE_DAY
    )
    pending_dates = [
        date
        for date in map(format_label, days)
        if (date, LoadMode.DAILY) not in succeeded_loads
    ]
    conflicting_dates = sorted(
        {date for date, _ in succeeded_loads}.intersection(pending_dates)
    )
    if conflicting_dates:
        raise PartitionConflict(
            f"task {task_id} filled {', '.join(conflicting_dates)} in another mode"
        )

    for partition_dates in batched(pending_dates, days_per_batch):
        batch_df = select_daily_load_rows(source, update_clock, partition_dates)
        run_template = create_single_row_df(
            warehouse.spark, task_id=task_id, execute_way=LoadMode.DAILY
        )
        runs = run_template.withColumn(
            PARTITION_COLUMN, explode(lit(list(partition_dates)))
        )
        target.create(batch_df.schema, [PARTITION_COLUMN])
        RunStore(target, {PARTITION_COLUMN: partition_dates}).load(
            warehouse.ledger, runs, batch_df
        )
    return pending_dates


def select_daily_load_rows(
    source: DataFrame, update_clock: UpdateClock, partition_dates: Sequence[str]
) -> DataFrame:
    """Return each row once per matching daily load, with its sync time and partition date."""
    first_window = LoadWindow.daily(min(partition_dates))
    last_window = LoadWindow.daily(max(partition_dates))
    scan_window = LoadWindow.between(
        first_window.day_start, last_window.day_end, last_window.partition_date
    )
    sync_time_offset = make_dt_interval(
        *map(lit, (1, NIGHTLY_START.hour, NIGHTLY_START.minute))
    )
    load_date = col("_day")
    audit_columns = {
        SYNC_TIME_COLUMN: load_date.cast("timestamp_ntz") + sync_time_offset,
        PARTITION_COLUMN: load_label(load_date),
    }
    selected_df = (
        filter_window(source, update_clock, scan_window)
        .withColumn("_day", explode(daily_load_dates(update_clock)))
        .filter(load_label(load_date).isin(*partition_dates))
    )
    return add_audit_columns(selected_df, audit_columns).drop("_day")
