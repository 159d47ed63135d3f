"""Predicates that select the source rows for a load.

Each compares a bare column with literals, so it can be pushed down to the scan or source database.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, date_sub, expr, pmod, timestamp_millis, when

from loadbay.functions.names import column
from loadbay.functions.times import to_local_time
from loadbay.plans import PARTITION_COLUMN, Closed, LoadMode, LoadWindow, UpdateClock
from loadbay.plans.window import format_label


def filter_window(
    df: DataFrame, clock: UpdateClock | None, window: LoadWindow
) -> DataFrame:
    """Return the rows updated within the load window, or all rows if ``clock`` is None."""
    return df.filter(in_window(clock, window)) if clock else df


def in_window(clock: UpdateClock, window: LoadWindow) -> Column:
    """Check whether a row's update time is in the load window. A null time gives null."""
    return expr(window_sql(clock, window))


def window_sql(clock: UpdateClock, window: LoadWindow) -> str:
    """Render the load window as a Spark SQL predicate."""
    literal = "{}L" if clock.epoch_zone else "TIMESTAMP_NTZ '{}'"
    return " AND ".join(
        f"({clock.column}) {op} {literal.format(bound)}"
        for op, bound in clock.limits(window)
    )


def filter_partitions(
    df: DataFrame, window: LoadWindow, partition_column: str = PARTITION_COLUMN
) -> DataFrame:
    """Filter to the partitions that a run covers, comparing partition values as strings.

    A full load reads all partitions up to and including its partition date, a daily load only that
    partition, and a range load those in ``(start, end]``.
    """
    partition = column(partition_column)
    if window.mode is LoadMode.FULL:
        return df.filter(partition <= window.partition_date)
    if window.mode is LoadMode.DAILY:
        return df.filter(partition == window.partition_date)
    return df.filter(
        (partition > format_label(window.start))
        & (partition <= format_label(window.end))
    )


def daily_load_dates(clock: UpdateClock) -> Column:
    """Return an array of the dates of the daily loads that include a row.

    There is one date, or two for an update at midnight when both window bounds are inclusive.
    """
    update_time = expr(clock.column)
    if clock.epoch_zone:
        update_time = to_local_time(
            timestamp_millis(update_time - pmod(update_time, 1000)), clock.epoch_zone
        )
    day = update_time.cast("date")
    midnight_days = {
        Closed.LEFT: array(day),
        Closed.RIGHT: array(date_sub(day, 1)),
        Closed.BOTH: array(date_sub(day, 1), day),
    }
    is_midnight = update_time == day.cast("timestamp_ntz")
    return when(is_midnight, midnight_days[clock.closed]).otherwise(array(day))
