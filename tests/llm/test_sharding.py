"""Test that shards are balanced in size and source distribution."""

from __future__ import annotations

from collections import Counter

from pyspark.sql.functions import create_map, lit

from loadbay.llm.sharding import interleave_shards, write_shards
from tests.llm.support import DOCS_SCHEMA, assert_runs_in_jvm, make_edge_case_documents
from tests.support import rows_of

SOURCE_SIZES = {"hot": 1500, "b": 700, "c": 203, None: 97, "e": 5}
ROWS = [(n, "text", name) for n, name in enumerate(Counter(SOURCE_SIZES).elements())]


def assert_balanced_and_contiguous(
    assignments: list[tuple[int, int]], num_shards: int
) -> None:
    sizes = Counter(shard for shard, _ in assignments)
    assert max(sizes.values()) - min(sizes[shard] for shard in range(num_shards)) <= 1
    assert sorted(assignments) == [
        (s, slot) for s in range(num_shards) for slot in range(sizes[s])
    ]


def test_shards_and_slot_ranges_preserve_source_distribution(frame):
    assignments = rows_of(
        interleave_shards(frame(DOCS_SCHEMA, ROWS), 7), "shard", "slot", "source"
    )
    assert_balanced_and_contiguous([row[:2] for row in assignments], 7)
    for start, end in [(0, 358), (358, 716), (1000, 1050), (2147, 2505)]:
        source_counts = Counter(source for _, _, source in assignments[start:end])
        for source, size in SOURCE_SIZES.items():
            assert abs(source_counts[source] - size * (end - start) / len(ROWS)) <= 2


def test_order_depends_only_on_seed(frame):
    docs_df = frame(DOCS_SCHEMA, ROWS)
    baseline = rows_of(interleave_shards(docs_df, 4))
    assert baseline == rows_of(
        interleave_shards(frame(DOCS_SCHEMA, ROWS[::-1]).repartition(5), 4)
    )
    assert baseline != rows_of(interleave_shards(docs_df, 4, seed=1))
    assert len({shard for doc_id, _, _, shard, _ in baseline if doc_id < 40}) == 4


def test_single_row_sources_are_distributed_across_all_shards(frame):
    rows = [(n, "", f"single{n}" if n < 200 else "hot") for n in range(1000)]
    singleton_counts_df = (
        interleave_shards(frame(DOCS_SCHEMA, rows), 4)
        .filter("doc_id < 200")
        .groupBy("shard")
        .count()
    )
    assert all(30 < count < 70 for _, count in singleton_counts_df.collect())


def test_assigns_all_edge_case_rows_and_preserves_conflicting_columns(frame):
    conflicting_columns = {
        name: lit(name) for name in ("row", "total", "before", "_span", "a.b", "Slot")
    }
    docs_df = frame(DOCS_SCHEMA, make_edge_case_documents()).withColumns(
        conflicting_columns
    )
    sharded_df = interleave_shards(
        docs_df.withColumn("tags", create_map(lit("k"), "source")), 16
    )
    assert sharded_df.columns == [*docs_df.columns[:-1], "tags", "shard", "slot"]
    assert rows_of(sharded_df.drop("tags", "shard", "slot")) == rows_of(
        docs_df.drop("Slot")
    )
    assert_balanced_and_contiguous(rows_of(sharded_df, "shard", "slot"), 16)
    assert interleave_shards(frame(DOCS_SCHEMA), 16).count() == 0


def test_written_parts_contain_consecutive_slots(spark, stored, tmp_path):
    sharded_df = interleave_shards(stored(DOCS_SCHEMA, ROWS).load(spark), 2)
    assert_runs_in_jvm(sharded_df)
    write_shards(sharded_df, str(tmp_path / "out"), rows_per_part=1000)
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(ROWS)
    part_df = spark.read.parquet(str(tmp_path / "out/shard=1/part=1"))
    assert [row.slot for row in part_df.collect()] == list(range(1000, 1252))
