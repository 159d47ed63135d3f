from datetime import timedelta
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadbay import LoadWindow, SyncTask, Versioning, run_task
from loadbay.jobs.snapshots import compact_layout, dedupe_and_shard
from loadbay.operators.versions import newest, assign_shards, version_history
from loadbay.sinks import ShardLayoutSink
from loadbay.sources.warehouse import CatalogSource, ShardLayoutSource, read_layout
from tests.support import (
    at,
    to_sorted_tuples,
    get_physical_plan,
    rows_of,
    measure_shuffle,
    collect_sorted_values,
)

CHANGES_SCHEMA = "md5_id string, firm string, changed timestamp_ntz, is_delete int, partition_date string"
VERSIONING = Versioning(["md5_id"], "changed", ["partition_date"])


@pytest.fixture
def changes(warehouse):
    return warehouse.table("changes").create(CHANGES_SCHEMA, ["partition_date"])


@pytest.fixture
def layout(warehouse):
    return warehouse.table("layout")


@pytest.fixture
def load(warehouse, changes, layout):
    table_names = changes.name, layout.name
    return partial(
        dedupe_and_shard,
        warehouse,
        1,
        *table_names,
        versioning=VERSIONING,
        routing_id="firm",
    )


def test_assigns_shards_from_routing_id(frame):
    expected = {"a3f": (3, 15), "3F": (3, 15), "00": (0, 0), "120": (2, 0)}
    expected |= dict.fromkeys(
        [None, "", "7", "zz", "3f ", "3f\n", "-1", "１２"], (None, None)
    )
    sharded_df = assign_shards(frame("firm_eid string", zip(expected)))
    assert {
        firm: (db_id, table_id) for firm, db_id, table_id in sharded_df.collect()
    } == expected


def test_routing_id_defaults_to_first_available_candidate(frame):
    both_ids_df = frame("id int, md5_id string", [(12, "ab")])
    assert rows_of(assign_shards(both_ids_df)) == [(12, "ab", 10, 11)]
    assert rows_of(assign_shards(frame("id int", [(12,)]))) == [(12, 1, 2)]
    with pytest.raises(ValueError, match="routing id"):
        assign_shards(frame("name string"))


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.tuples(*[st.sampled_from([None, 1, 2])] * 3), max_size=20))
def test_deduplication_keeps_latest_record_regardless_of_input_order(frame, rows):
    expected = {row[0]: row for row in to_sorted_tuples(rows)}
    latest_df = newest(
        frame("k int, t int, n int", rows), Versioning(["k"], "t", ["n"])
    )
    assert rows_of(latest_df) == to_sorted_tuples(expected.values())


def test_deduplication_reduces_map_side_and_shuffles_once(spark, stored):
    plan = get_physical_plan(newest(stored(CHANGES_SCHEMA).load(spark), VERSIONING))
    assert "row_number(), 1, Partial" in plan
    assert plan.count("hashpartitioning") == 1


def test_deduplication_does_not_shuffle_copies_of_ordering_columns(spark, stored):
    assert "struct(" not in get_physical_plan(
        newest(stored(CHANGES_SCHEMA).load(spark), VERSIONING)
    )


def test_snapshot_load_shuffles_less_than_generic_sync(
    spark, warehouse, frame, changes, layout, load
):
    timestamps = [at("01-01") + timedelta(seconds=n * n) for n in range(2000)]
    changes.append(
        frame(
            CHANGES_SCHEMA,
            [(str(n), "11", t, 0, "20240131") for n, t in enumerate(timestamps)],
        )
    )
    sync_target = warehouse.table("other")
    sink = ShardLayoutSink(sync_target.name, versioning=VERSIONING, routing_id="firm")
    task = SyncTask(2, CatalogSource(changes.name), sink)
    window = LoadWindow.daily("20240131")

    sync_shuffle = measure_shuffle(spark, lambda: run_task(task, window, warehouse))
    snapshot_shuffle = measure_shuffle(spark, lambda: load("daily", "20240131"))

    assert snapshot_shuffle.size < 0.95 * sync_shuffle.size
    assert rows_of(layout.read()) == rows_of(sync_target.read())


@pytest.mark.parametrize("stored_time", ["changed timestamp_ntz,", "changed date,", ""])
def test_versions_are_ordered_by_source_values_with_nulls_and_duplicates(
    frame, changes, layout, load, stored_time
):
    columns = f"md5_id string, firm string, {stored_time} partition_date string"
    layout.create(
        f"{columns}, db_id int, table_id int", ["partition_date", "db_id", "table_id"]
    )
    latest_rows = [
        ("late", "11", at("01-20"), 0, "20240130"),
        ("tied", "11", at("01-20"), 0, "20240131"),
        ("untimed", "11", None, 0, "20240131"),
        (None, "11", at("01-01"), 0, "20240130"),
    ]
    stale_rows = [
        ("late", "22", at("01-10"), 0, "20240131"),
        ("tied", "22", at("01-20"), 0, "20240130"),
        ("untimed", "22", None, 0, "20240130"),
        (None, "22", None, 0, "20240131"),
    ]
    changes.append(frame(CHANGES_SCHEMA, (stale_rows + latest_rows) * 2))
    load("full", "20240131")
    assert rows_of(layout.read(), "md5_id", "firm") == to_sorted_tuples(
        row[:2] for row in latest_rows
    )


@pytest.mark.parametrize("session_scope", ["static", "dynamic"])
def test_forced_rerun_removes_stale_shards(
    spark, frame, changes, layout, load, session_scope
):
    changes.append(
        frame(
            CHANGES_SCHEMA,
            [("k", "11", None, 0, day) for day in ("20240130", "20240131")],
        )
    )
    load("daily", "20240130")
    load("daily", "20240131")
    changes.overwrite(
        frame(CHANGES_SCHEMA, [("k", "22", None, 0)]), {"partition_date": "20240131"}
    )

    spark.conf.set("spark.sql.sources.partitionOverwriteMode", session_scope)
    try:
        load("daily", "20240131", force=True)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")

    for layout_df in (layout.read(), read_layout(layout)):
        assert rows_of(layout_df, "partition_date", "db_id") == [
            ("20240130", 1),
            ("20240131", 2),
        ]


def test_full_load_replaces_old_partitions_and_null_shards(
    frame, changes, layout, load
):
    rows = [("k", None, None, 0, "20240130"), ("j", "11", None, 0, "20240201")]
    changes.append(frame(CHANGES_SCHEMA, rows))
    load("daily", "20240130")
    load("full", "20240131")
    assert layout.partitions() == [
        {"partition_date": "20240131", "db_id": None, "table_id": None}
    ]
    assert rows_of(read_layout(layout), "md5_id", "partition_date") == [
        ("k", "20240131")
    ]


def test_range_load_records_window_bounds(warehouse, frame, changes, load):
    changes.append(frame(CHANGES_SCHEMA, [("k", "11", None, 0, "20240130")] * 2))
    load("range", "20240131", start="20240124", end="20240131")
    recorded_runs = rows_of(
        warehouse.ledger.runs(), "window_start", "window_end", "numrows"
    )
    assert recorded_runs == [(at("01-24"), at("01-31"), 2)]


def test_shard_selection_uses_partition_pruning(spark, frame, changes, layout, load):
    changes.append(
        frame(
            CHANGES_SCHEMA,
            [(f, f, None, 0, "20240131") for f in ("10", "1f", "20", "zz")],
        )
    )
    load("daily", "20240131")
    source = ShardLayoutSource(
        layout.location, CHANGES_SCHEMA, db_ids=[1], table_ids=range(8)
    )
    selected_df = source.read(spark, LoadWindow.daily("20240131"))
    assert collect_sorted_values(selected_df, "firm") == ["10"]
    assert "PartitionFilters" in get_physical_plan(selected_df)
    assert ") Filter" not in get_physical_plan(selected_df)


def test_compaction_applies_shard_changes_and_deletes_and_preserves_source_partitions(
    warehouse, frame, changes, layout, load
):
    history = [
        ("moved", "11", at("01-01"), 0, "20240130"),
        ("moved", "22", at("01-31"), 0, "20240131"),
        ("deleted", "11", at("01-01"), 0, "20240130"),
        ("deleted", "11", at("01-31"), 1, "20240131"),
        ("late", "33", at("01-20"), 0, "20240130"),
        ("late", "44", at("01-10"), 1, "20240131"),
    ]
    changes.append(frame(CHANGES_SCHEMA, history))
    load("full", "20240130")
    load("daily", "20240131")

    compacted_table = warehouse.atomic_table("compacted")
    compact_layout(layout, compacted_table, "20240130", "20240131", VERSIONING)

    compacted_rows = rows_of(
        compacted_table.read(), "md5_id", "db_id", "partition_date"
    )
    assert compacted_rows == [("late", 3, "20240131"), ("moved", 2, "20240131")]
    assert layout.read().count() == len(history)


def test_hot_key_history_is_complete_when_split_into_time_ranges(frame):
    hot_timestamps = [at("01-31") + timedelta(microseconds=n * n) for n in range(3000)]
    timestamps_by_key = {
        "hot": hot_timestamps,
        "copied": [at("01-01")],
        "cold": hot_timestamps[::1000],
    }
    rows = [
        (key, None, ts)
        for key, timestamps in timestamps_by_key.items()
        for ts in timestamps
    ]
    rows += [("copied", None, at("01-01"))] * 1000

    history_df = version_history(frame(CHANGES_SCHEMA, rows), VERSIONING)

    assert "BroadcastHashJoin" in get_physical_plan(history_df)
    assert rows_of(
        history_df, "md5_id", "version_no", "valid_from", "valid_to"
    ) == to_sorted_tuples(
        (key, version_no, start, end)
        for key, timestamps in timestamps_by_key.items()
        for version_no, (start, end) in enumerate(
            zip(timestamps, [*timestamps[1:], None]), start=1
        )
    )
