from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from loadbay import DatedShardRule, LoadWindow, NumberRange, ShardRule
from loadbay.operators.conform import union_shards
from loadbay.sources import (
    Dataset,
    FolderShards,
    LabelledShards,
    ShardedSource,
    WarehouseSource,
)
from tests.support import at, get_physical_plan, rows_of, collect_sorted_values

FULL = LoadWindow.full("20240131")


def make_backfill_window(start, end):
    return LoadWindow.between(at(start), at(end), "20240131")


def names(rule, window=FULL):
    return " ".join(f"{shard.database}.{shard.table}" for shard in rule.shards(window))


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        ({}, "d.t"),
        ({"tables": NumberRange(0, 2, other=True)}, "d.t_0 d.t_1 d.t_2 d.t_other"),
        ({"databases": NumberRange(0, 1)}, "d_0.t d_1.t"),
        (
            {
                "databases": NumberRange(0, 0, other=True),
                "tables": NumberRange(9, 10, other=True),
            },
            "d_0.t_9 d_0.t_10 d_0.t_other d_other.t_9 d_other.t_10 d_other.t_other",
        ),
        (
            {"database_suffixes": ["_a"], "table_suffixes": ["_x", "y"]},
            "d_a.t_x d_a.ty",
        ),
        ({"database_suffixes": ["_a", "_b"]}, "d_a.t d_b.t"),
        (
            {"tables": NumberRange(0, 1), "table_suffixes": ["_1", "_old"]},
            "d.t_0 d.t_1 d.t_old",
        ),
    ],
)
def test_shard_names(settings, expected):
    assert names(ShardRule("d", "t", **settings)) == expected


@settings(database=None)
@given(st.integers(0, 12), st.integers(0, 12), st.booleans(), st.booleans())
def test_database_and_table_ranges_list_each_shard_once(
    max_db_id, max_table_id, has_other_db, has_other_table
):
    ranges = NumberRange(0, max_db_id, has_other_db), NumberRange(
        0, max_table_id, has_other_table
    )
    shards = ShardRule("d", "t", *ranges).shards()
    expected = (max_db_id + 1 + has_other_db) * (max_table_id + 1 + has_other_table)
    assert len(shards) == len(set(shards)) == expected


@pytest.mark.parametrize(
    ("settings", "window", "expected"),
    [
        (("%Y%m%d", "2024-01-01", "2024-01-03"), FULL, "d.t_20240101 d.t_20240102"),
        (("%Y%m", "2024-01-30", "2024-02-02"), FULL, "d.t_202401 d.t_202402"),
        (("%m%d", "2024-01-30"), FULL, "d.t_0130 d.t_0131"),
        (("%m%d", "2024-01-30", None, 2), FULL, "d.t_0130"),
        (("%m%d", "2024-01-01", None, 2), LoadWindow.daily("20240115"), "d.t_0114"),
        (("%d", "2024-01-01"), make_backfill_window("01-05", "01-07"), "d.t_05 d.t_06"),
        (("%d", "2024-01-01"), make_backfill_window("01-05", "01-05 09:00"), "d.t_05"),
    ],
)
def test_dated_shard_names(settings, window, expected):
    assert names(DatedShardRule("d", "t", *settings), window) == expected


@pytest.mark.parametrize("ends", [(None, 3), (3, None), (3, 2)])
def test_rejects_incomplete_or_reversed_ranges(ends):
    with pytest.raises(ValueError, match="shard range"):
        NumberRange(*ends)


@pytest.mark.parametrize(
    "settings", [{"date_format": "%Y"}, {"start": date(2024, 1, 1)}]
)
def test_dated_rule_requires_format_and_start(settings):
    with pytest.raises(ValueError, match="date format and a start"):
        DatedShardRule("d", "t", **settings)


def test_labelled_shards_match_exact_database_and_table_pairs(spark, stored):
    tables = [("d", "t_0"), ("d", "t_x"), ("d_a", "t_0"), ("d_a", "t_x"), ("d", "t_00")]
    store = LabelledShards(stored("db_name string, table_name string", tables))
    rule = ShardRule("d", "t", None, NumberRange(0, 0), ["_a"], ["_x"])
    df = ShardedSource(store, rule, clock=None).read(spark, FULL)
    assert rows_of(df) == [("d", "t_0"), ("d_a", "t_x")]
    assert "EqualTo(table_name,t_x)" in get_physical_plan(df)


def test_shard_folders_are_read_in_one_scan(spark, frame, tmp_path):
    schema = "id int, create_time timestamp_ntz"
    frame(schema, [(1, at("01-01")), (2, at("03-01"))]).write.orc(
        f"{tmp_path}/d.db/t_0"
    )
    frame(schema, [(1, at("01-01"))]).write.orc(f"{tmp_path}/d.db/t_1")
    (tmp_path / "d.db" / "t_2").mkdir()

    def read_shards(max_table_id):
        rule = ShardRule("d", "t", tables=NumberRange(0, max_table_id))
        store = FolderShards(str(tmp_path), schema, labelled=True)
        return ShardedSource(store, rule).read(spark, FULL)

    df = read_shards(max_table_id=2)
    assert rows_of(df, "db_name", "table_name", "id") == [
        ("d", "t_0", 1),
        ("d", "t_1", 1),
    ]
    assert "Union" not in get_physical_plan(df)
    with pytest.raises(AnalysisException, match="t_3"):
        read_shards(max_table_id=3)


def test_unpartitioned_warehouse_shards_are_read_by_prefix(spark, frame, tmp_path):
    for row_id, table_name in enumerate(["t_0", "t_old", "other"]):
        frame("id int", [(row_id,)]).write.orc(f"{tmp_path}/{table_name}")
    source = WarehouseSource(
        Dataset("orc", f"{tmp_path}/t*", "id int"), partition_column=None
    )
    assert collect_sorted_values(
        source.read(spark, LoadWindow.daily("20240131")), "id"
    ) == [0, 1]


def test_union_shards_matches_columns_by_name_and_widens_types(frame):
    union_df = union_shards(
        [
            frame("id int, n int", [(1, 1), (1, 1)]),
            frame("N bigint, ID int", [(2**40, 2)]),
            frame("note string, ```Id``` int", [("x", 3)]),
        ]
    )
    assert union_df.dtypes == [("id", "int"), ("n", "bigint"), ("note", "string")]
    assert rows_of(union_df) == [
        (1, 1, None),
        (1, 1, None),
        (2, 2**40, None),
        (3, None, "x"),
    ]
