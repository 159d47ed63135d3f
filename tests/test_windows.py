from datetime import UTC, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_contains

from loadbay import Closed, LoadMode, LoadWindow, UpdateClock
from loadbay.operators.filters import filter_partitions, filter_window, daily_load_dates
from loadbay.sources import CollectionSource, SearchIndexSource, WarehouseSource
from tests.support import at, get_physical_plan, collect_sorted_values

TICK = timedelta(microseconds=1)
BOUNDARY_TIMESTAMPS = {
    "before": at("01-31") - TICK,
    "start": at("01-31"),
    "inside": at("02-01") - TICK,
    "end": at("02-01"),
    "after": at("02-01") + TICK,
    "untimed": None,
}
FULL = LoadWindow.full("20240131")
DAILY = LoadWindow.daily("20240131")
RANGE = LoadWindow.between("2024-01-31", "2024-02-01", "20240301")
SHANGHAI_DAY_START = 1_706_630_400_000
SHANGHAI_DAY_END = 1_706_716_800_000


@pytest.fixture(scope="module")
def moments(stored):
    return stored("name string, create_time timestamp_ntz", BOUNDARY_TIMESTAMPS.items())


@pytest.mark.parametrize(
    ("window", "closed", "expected"),
    [
        (FULL, Closed.LEFT, "before start inside"),
        (FULL, Closed.BOTH, "before start inside"),
        (FULL, Closed.RIGHT, "before start inside end"),
        (DAILY, Closed.LEFT, "start inside"),
        (DAILY, Closed.BOTH, "start inside end"),
        (DAILY, Closed.RIGHT, "inside end"),
        (RANGE, Closed.LEFT, "start inside"),
        (RANGE, Closed.BOTH, "start inside end"),
        (RANGE, Closed.RIGHT, "inside end"),
    ],
)
def test_window_boundaries(spark, moments, window, closed, expected):
    filtered_df = filter_window(moments.load(spark), UpdateClock(closed=closed), window)
    assert collect_sorted_values(filtered_df, "name") == sorted(expected.split())


def test_filter_window_keeps_all_rows_without_update_clock(spark, moments):
    assert filter_window(moments.load(spark), None, DAILY).count() == len(
        BOUNDARY_TIMESTAMPS
    )


def test_update_clock_accepts_sql_expression(spark, moments):
    clock = UpdateClock(
        "coalesce(create_time, TIMESTAMP_NTZ '2024-01-31 08:00:00')", Closed.LEFT
    )
    filtered_df = filter_window(moments.load(spark), clock, DAILY)
    assert collect_sorted_values(filtered_df, "name") == ["inside", "start", "untimed"]


def test_collection_source_filters_in_range_mode(spark, moments):
    assert collect_sorted_values(
        CollectionSource(moments).read(spark, RANGE), "name"
    ) == ["inside", "start"]


@pytest.mark.parametrize(
    ("window", "expected"),
    [
        (
            LoadWindow.between("2024-01-31 09:30", "2024-02-01 18:00", "20240301"),
            "inside end",
        ),
        (LoadWindow("full", "20240301", end="2024-01-31 18:00"), "before start"),
        (
            LoadWindow("daily", "20240131", start="2024-01-30"),
            "before start inside end",
        ),
    ],
)
def test_search_index_source_uses_explicit_date_bounds_in_every_mode(
    spark, moments, window, expected
):
    filtered_df = SearchIndexSource(moments).read(spark, window)
    assert collect_sorted_values(filtered_df, "name") == sorted(expected.split())


@pytest.mark.parametrize(
    ("closed", "first", "last"),
    [
        (Closed.BOTH, SHANGHAI_DAY_START, SHANGHAI_DAY_END + 999),
        (Closed.LEFT, SHANGHAI_DAY_START, SHANGHAI_DAY_END - 1),
        (Closed.RIGHT, SHANGHAI_DAY_START + 1000, SHANGHAI_DAY_END + 999),
    ],
)
def test_epoch_clock_truncates_to_seconds(frame, closed, first, last):
    boundaries = (SHANGHAI_DAY_START, SHANGHAI_DAY_END)
    values = [
        boundary + offset_ms
        for boundary in boundaries
        for offset_ms in (-1, 0, 999, 1000)
    ]
    df = frame("ms bigint", zip([None, *values]))
    clock = UpdateClock("ms", closed, "Asia/Shanghai")
    expected = [value for value in values if first <= value <= last]

    assert collect_sorted_values(filter_window(df, clock, DAILY), "ms") == expected
    assert (
        collect_sorted_values(
            df.filter(array_contains(daily_load_dates(clock), DAILY.day)), "ms"
        )
        == expected
    )


def test_epoch_window_filter_is_pushed_down(spark, stored):
    clock = UpdateClock("ms", epoch_zone="Asia/Shanghai")
    plan = get_physical_plan(
        filter_window(stored("ms bigint").load(spark), clock, DAILY)
    )
    assert f"GreaterThanOrEqual(ms,{SHANGHAI_DAY_START})" in plan
    assert f"LessThan(ms,{SHANGHAI_DAY_END + 1000})" in plan


@settings(max_examples=6, deadline=None, database=None)
@given(
    hours=st.lists(st.sampled_from([1, 23, 24, 25, 47, 48, 49, 71]), max_size=12),
    closed=st.sampled_from([Closed.LEFT, Closed.RIGHT]),
)
def test_half_open_daily_windows_load_each_row_exactly_once(frame, hours, closed):
    timestamps = [at("01-30") + timedelta(hours=hour) for hour in hours]
    df = frame("create_time timestamp_ntz", zip(timestamps))
    loaded = []
    for partition_date in ("20240130", "20240131", "20240201"):
        daily_df = filter_window(
            df, UpdateClock(closed=closed), LoadWindow.daily(partition_date)
        )
        loaded += collect_sorted_values(daily_df, "create_time")
    assert loaded == sorted(timestamps)


@pytest.mark.parametrize(
    ("window", "from_catalog", "from_files"),
    [
        (FULL, ["20240130", "20240131"], ["20240130", "20240131", "20240201"]),
        (DAILY, ["20240131"], ["20240131"]),
        (
            LoadWindow.between("20240130", "20240201", partition_date="20240130"),
            ["20240131", "20240201"],
            ["20240130"],
        ),
    ],
)
def test_partitions_read_in_each_mode(spark, stored, window, from_catalog, from_files):
    dataset = stored("partition_date string", zip(["20240130", "20240131", "20240201"]))
    filtered_df = filter_partitions(dataset.load(spark), window)
    assert collect_sorted_values(filtered_df, "partition_date") == from_catalog
    assert (
        collect_sorted_values(
            WarehouseSource(dataset).read(spark, window), "partition_date"
        )
        == from_files
    )


def test_load_mode_resolves_from_name_or_ledger_value():
    assert LoadWindow("daily", "20240131") == LoadWindow("update", "20240131") == DAILY
    assert DAILY.mode is LoadMode.DAILY
    assert DAILY.synced_at == at("02-01 00:05")


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (("weekly", "20240131"), "unknown load mode"),
        (("daily", "2024-01-31"), "yyyyMMdd"),
        (("daily", "20240230"), "day"),
        (("range", "20240131", "2024-01-01"), "both a start and an end"),
        (("range", "20240131", None, "2024-01-01"), "both a start and an end"),
        (("range", "20240131", "2024-01-02", "2024-01-01"), "after its end"),
        (
            ("range", "20240131", datetime(2024, 1, 1, tzinfo=UTC), "2024-01-02"),
            "without a zone",
        ),
    ],
)
def test_invalid_windows_are_rejected(arguments, message):
    with pytest.raises(ValueError, match=message):
        LoadWindow(*arguments)
