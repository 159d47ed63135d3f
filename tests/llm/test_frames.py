"""Test shared DataFrame helpers: running totals under skew, task retries and broadcasts."""

from __future__ import annotations

from collections import Counter

from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from loadbay.llm import frames
from loadbay.llm.frames import (
    broadcast_if_small,
    with_running_totals,
    materialize_with_row_numbers,
    unit_hash,
)
from loadbay.llm.packing import pack_pieces
from loadbay.session import by_default
from tests.support import get_physical_plan, rows_of, collect_sorted_values


def fail_first_task_attempt(df):
    """Simulate executor loss by failing each task's first attempt after it emits all rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("simulated loss of an executor")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_running_totals_match_window_sum_and_split_skewed_key_across_partitions(spark):
    df = spark.range(30_000).withColumns(
        {"source": when(col("id") % 10 == 0, col("id") % 7), "place": unit_hash("id")}
    )
    window_spec = Window.partitionBy("source").orderBy("place")
    expected_df = df.select("id", F.sum("id").over(window_spec) - col("id"))
    with by_default(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals_df = with_running_totals(df, col("source"), "place", [], col("id"))
        assert rows_of(totals_df, "id", "before") == rows_of(expected_df)
        assignments = rows_of(
            totals_df.withColumn("task", spark_partition_id()),
            "source",
            "task",
            "before",
        )
    hot_key_counts = Counter(
        partition_id for source, partition_id, _ in assignments if source is None
    )
    assert max(hot_key_counts.values()) < 0.8 * hot_key_counts.total()


def test_task_retries_preserve_unique_row_numbers_and_packing(spark):
    pieces_df = spark.range(5000, numPartitions=3).withColumn(
        "length", col("id") % 61 + 1
    )
    numbered_df = materialize_with_row_numbers(
        fail_first_task_attempt(pieces_df), "pieces"
    )
    assert (
        len(set(collect_sorted_values(numbered_df, "row_no")))
        == numbered_df.count()
        == 5000
    )
    retried_df = fail_first_task_attempt(
        pack_pieces(fail_first_task_attempt(pieces_df), packers=2, capacity=64)
    )
    assert rows_of(retried_df) == rows_of(
        pack_pieces(pieces_df, packers=2, capacity=64)
    )


def test_broadcasts_only_within_row_count_limit(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", 10)
    with by_default(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for num_ids in (10, 11):
            joined_df = spark.range(100).join(
                broadcast_if_small(spark.range(num_ids)), "id"
            )
            assert ("Broadcast" in get_physical_plan(joined_df)) == (num_ids == 10)
