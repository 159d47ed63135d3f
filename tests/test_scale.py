"""Cluster scalability tests: skew handling, query plan efficiency and shared storage."""

from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import asc, col, desc, spark_partition_id, when
from loadbay.jdbc import Database
from loadbay.operators.graph import extend_paths
from loadbay.operators.ordering import add_row_numbers, get_page
from loadbay.operators.skew import salted_join
from loadbay.queries import all_queries
from loadbay.warehouse import Warehouse
from loadbay.workspace import get_shared_folder
from tests.support import (
    get_data_folder,
    get_physical_plan,
    rows_of,
    collect_sorted_values,
)

ROW_COUNT = 60_000


@pytest.fixture
def configure(spark):
    """Set eight shuffle partitions and yield a setter for test-scoped Spark config overrides."""
    original_conf = {}

    def override_conf(key, value):
        original_conf[key] = spark.conf.get(key, None)
        spark.conf.set(key, value)

    override_conf("spark.sql.shuffle.partitions", "8")
    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the keys are 1, a third null and the rest unique."""
    key = when(col("id") % 3 == 0, 1).when(col("id") % 3 == 1, col("id"))
    return spark.range(ROW_COUNT, numPartitions=32).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(frame, skewed, how):
    lookup_df = frame(
        "key int, name string", [(1, "hot"), (1, "again"), (4, "cold"), (None, "none")]
    )
    salted_df = salted_join(skewed, lookup_df, ["key"], how)
    assert rows_of(salted_df) == rows_of(skewed.join(lookup_df, "key", how))


@pytest.mark.parametrize("partitions", [1, 32])
def test_salting_spreads_hot_and_null_keys(frame, skewed, configure, partitions):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    lookup_df = frame("key bigint, name string", [(1, "hot")])
    joined_df = salted_join(skewed.coalesce(partitions), lookup_df, ["key"], "left")
    partition_sizes = Counter(
        collect_sorted_values(
            joined_df.select(spark_partition_id().alias("task")), "task"
        )
    )
    assert max(partition_sizes.values()) < ROW_COUNT / 4


def test_paths_through_hub_vertex_are_spread_across_partitions(frame, configure):
    edges = [(n, 0, 1, True) for n in range(1, 601)] + [
        (0, -n, 1, True) for n in range(1, 101)
    ]
    paths_df = extend_paths(
        frame("source int, target int, hops int, wanted boolean", edges), 1
    )
    partition_sizes = Counter(
        collect_sorted_values(
            paths_df.select(spark_partition_id().alias("task")), "task"
        )
    )
    assert (
        partition_sizes.total() == ROW_COUNT
        and max(partition_sizes.values()) < ROW_COUNT / 4
    )


def test_only_skewed_partition_is_written_by_multiple_tasks(
    warehouse, skewed, configure
):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    df = skewed.select(
        "id", when(col("id") < 10, "small").otherwise("hot").alias("shard")
    )
    table = warehouse.table("t").create(df.schema, ["shard"])
    table.append(df)
    file_counts = Counter(path.split("/")[-2] for path in table.read().inputFiles())
    assert file_counts["shard=hot"] > 3
    assert file_counts["shard=small"] == 1
    assert table.read().count() == ROW_COUNT


def test_row_numbering_uses_multiple_partitions(skewed, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sort_order = [desc("key"), asc("id")]
    numbered_df = add_row_numbers(skewed, sort_order, "place")
    expected = [
        (row_num, *row)
        for row_num, row in enumerate(skewed.orderBy(*sort_order).collect(), 1)
    ]
    assert rows_of(numbered_df) == expected
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1


def test_pagination_has_no_gaps_or_overlaps(spark):
    df = spark.range(45, numPartitions=5)
    pages = [
        rows_of(get_page(df, [desc("id")], page_num, 20, "place"))
        for page_num in range(1, 5)
    ]
    assert [len(page) for page in pages] == [20, 20, 5, 0]
    assert sum(pages, []) == [(row_num, 45 - row_num) for row_num in range(1, 46)]


@pytest.mark.parametrize(
    ("name", "expected", "absent"),
    [
        ("run_status_counts", "partial_max_by", "remark"),
        ("missing_loads", "EqualTo(execute_way,update)", "finished_at"),
        (
            "reconcile_serving",
            "LessThanOrEqual(partition_date,20240130)",
            "cdc_sync_date",
        ),
        ("shard_audit", "GreaterThanOrEqual(update_time,2024-01-01T00:00)", "hotel_id"),
        ("snapshot_diff", "partial_max_by", "Join"),
        ("recent_deliveries", "TakeOrderedAndProject", "Exchange"),
        ("delivery_backlog", "EqualTo(is_valid,true)", "exec_rows"),
        ("version_history", "row_number(), 1, Partial", "ope_scope"),
        ("extract_load_logs", "regexp_extract", "Exchange"),
        ("infer_document_fields", "partial_count", "holders"),
    ],
)
def test_plans_use_pushdown_and_pruning_without_python_udfs(
    spark, name, expected, absent
):
    plan = get_physical_plan(all_queries()[name](spark, get_data_folder("sf0.001")))
    assert expected in plan
    for forbidden in (absent, "Python", "CartesianProduct", "NestedLoopJoin"):
        assert forbidden not in plan


def test_scratch_tables_and_checkpoints_use_configured_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert (
        checkpoint_dir in Warehouse.scratch(spark).table("t").create("n int").location
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_session_requires_checkpoint_dir_and_jdbc_url():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
    with pytest.raises(RuntimeError, match="spark.loadbay.jdbc.url"):
        Database.from_session(cluster_session)
