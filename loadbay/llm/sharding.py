"""Split a corpus into shuffled shards, stratified by source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, expr, length, lit, struct, when, xxhash64

from loadbay.functions.names import column
from loadbay.llm.frames import (
    broadcast_if_small,
    with_running_totals,
    materialize,
    text_or_empty,
    unit_hash,
    unpack_row,
)
from loadbay.operators.skew import row_hash


def interleave_shards(
    docs: DataFrame,
    num_shards: int,
    seed: int = 0,
    source_col: str = "source",
    id_col: str = "doc_id",
    address: Sequence[str] = (),
) -> DataFrame:
    """Add ``shard`` and ``slot`` (a contiguous index within the shard) by stratified interleaving.

    Rows are shuffled by ``seed`` and ranked within each source. Rank ``r`` of ``n`` gets the
    fractional rank ``(r + phase) / n``, where a per-source phase in [0, 1) keeps small sources from
    clustering at the midpoint. A global sort by fractional rank spaces every source evenly, and the
    result is split into ``num_shards`` ranges whose row counts differ by at most one. Every shard,
    and every range of slots within it, therefore matches the corpus's source distribution.

    Both sorts are distributed across all tasks, regardless of source skew. They shuffle every input
    column, so pass only those that are needed. Columns named in ``address`` identify a row's origin
    and are used only to break ties between otherwise identical rows.

    Every row is assigned exactly once, regardless of its text. A null source is treated as a
    separate source. Rows with a null or duplicate id are ordered by content hash, and identical
    rows get consecutive ranks. Empty input produces empty output. The result depends on the rows
    and the seed, not on the input partitioning.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    content_hash = row_hash(docs.drop(*address))
    shuffled = docs.select(
        struct("*").alias("row"),
        column(source_col).alias("source"),
        struct(content_hash, *map(column, address)).alias("content"),
        when(column(id_col).isNotNull(), unit_hash(lit(seed), column(id_col)))
        .otherwise(unit_hash(lit(seed), content_hash))
        .alias("draw"),
    )
    ranked = with_running_totals(shuffled, col("source"), "draw", ["content"], lit(1))
    phase = unit_hash(lit(seed), "source")
    fractional_ranks = ranked.select(
        "row",
        "source",
        col("before").alias("rank"),
        ((col("before") + phase) / col("total")).alias("fraction"),
    )
    ordered = with_running_totals(
        fractional_ranks, lit(0), "fraction", ["source", "rank"], lit(1)
    )
    sharded = ordered.withColumn("shard", expr(f"before * {num_shards} DIV total"))
    shard_offset = expr(f"(shard * total + {num_shards - 1}) DIV {num_shards}")
    return unpack_row(
        sharded, shard=col("shard").cast("int"), slot=col("before") - shard_offset
    )


def write_shards(sharded: DataFrame, path: str, rows_per_part: int = 100_000) -> None:
    """Write shards to a new path as Parquet, partitioned as ``shard=<s>/part=<p>``.

    Each part holds consecutive slots in order and is written by one task, so a shard may be of any
    size. The partition column overwrites any input column named ``part``.
    """
    (
        sharded.withColumn("part", expr(f"slot DIV {rows_per_part}"))
        .repartition("shard", "part")
        .sortWithinPartitions("shard", "part", "slot")
        .write.partitionBy("shard", "part")
        .parquet(path)
    )


def text_digests(text_col: str) -> list[Column]:
    """Return the ``size`` (byte length plus one for a terminator) and ``text_crc32`` columns."""
    text_bytes = text_or_empty(text_col).cast("binary")
    size = length(text_bytes).cast("bigint") + 1
    return [size.alias("size"), crc32(text_bytes).alias("text_crc32")]


def shard_files(
    docs: DataFrame, num_shards: int, path: str, seed: int = 0
) -> DataFrame:
    """Interleave documents, write them to a new path as shards, and return the written data.

    ``docs`` must have ``doc_id``, ``source`` and ``text`` and be read directly from Parquet files.
    Only digests are sorted. Texts are joined to their shard assignments on file path hash and row
    index, so each is written exactly once, even with a null or duplicate id. Empty input produces
    empty output.
    """
    file_metadata = docs.metadataColumn("_metadata")
    join_keys = {
        "_file": xxhash64(file_metadata["file_path"]),
        "_row": file_metadata["row_index"],
    }
    keyed_docs = docs.withColumns(join_keys).drop("shard", "slot", "part")
    digests = keyed_docs.select("doc_id", "source", *text_digests("text"), *join_keys)
    sharded_digests = interleave_shards(
        digests, num_shards, seed, address=list(join_keys)
    )
    assignments = materialize(
        sharded_digests.select(*join_keys, "shard", "slot"), "places"
    )
    sharded = keyed_docs.join(broadcast_if_small(assignments), list(join_keys)).drop(
        *join_keys
    )
    write_shards(sharded, path)
    return docs.sparkSession.read.schema(sharded.schema).parquet(path).drop("part")
