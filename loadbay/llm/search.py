"""Exact top-k search over integer vectors, with a KD-tree for each shard.

Shards are searched in rounds that grow eightfold. Each query's current k-th result is used as a
threshold in the next round, to prune the trees and avoid emitting worse results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from loadbay.functions.names import column
from loadbay.llm.batches import flat, offsets_to_parent_indices
from loadbay.llm.frames import (
    num_partitions_for,
    materialize,
    materialize_with_row_numbers,
)
from loadbay.llm.kd_tree import METRICS, NO_ID, KdTree

# Above this squared norm, a score could overflow 64 bits.
MAX_SQUARED_LENGTH = 2.0**60

_WAVE_GROWTH = 8
_NO_SCORE = -(2**62) - 2**32


def quantize(vector: Column, scale: float) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if it is null or not finite."""
    return transform(
        vector.cast("array<double>"),
        lambda x: when(F.abs(x) < float("inf"), floor(x * scale)),
    )


def top_k_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    metric: str = "inner_product",
    skip_own_id: bool = True,
    shard_rows: int = 16_384,
    block_queries: int = 4096,
    leaf_rows: int = 256,
    vec_id: str = "vec_id",
    vector: str = "vector",
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for up to ``k`` top-scoring vectors per query.

    Both inputs have an integer id and an integer array, so scores are exact: the inner product, or
    the negated squared distance for ``euclidean``. Ties go to the smaller id. A task holds about
    ``shard_rows`` vectors and ``block_queries`` queries, partitioned by row number to avoid skew
    from duplicates.

    Rows are ignored if the id, vector or any component is null, or if the squared norm exceeds
    2**60. Shorter vectors are zero-padded. Rows with duplicate ids count separately, both as
    queries and as candidates, and ``skip_own_id`` excludes every candidate with the query's id.
    Other columns are dropped. If either input is empty, so is the result.
    """
    if metric not in METRICS or min(k, shard_rows, block_queries, leaf_rows) < 1:
        raise ValueError(f"metric must be one of {METRICS}, and all sizes positive")
    points, n_shards = _partition_vectors(vectors, vec_id, vector, "shard", shard_rows)
    partitioned_queries, n_blocks = _partition_vectors(
        queries, vec_id, vector, "block", block_queries
    )

    def search_cogroup(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_tile(shard, query_block, k, metric, skip_own_id, leaf_rows)

    schema = "row_no long, query_id long, vec_id long, score long"
    rank = row_number().over(
        Window.partitionBy("row_no").orderBy(desc("score"), "vec_id")
    )
    top_hits = vectors.sparkSession.createDataFrame([], f"{schema}, rank int").limit(0)
    first_shard = 0
    while first_shard < n_shards:
        last_shard = min(n_shards, max(1, first_shard * _WAVE_GROWTH)) - 1
        kth_hits = top_hits.filter(col("rank") == k).select("row_no", "vec_id", "score")
        round_points = points.filter(
            col("shard").between(first_shard, last_shard)
        ).withColumn("block", explode(sequence(lit(0), lit(n_blocks - 1))))
        round_queries = partitioned_queries.join(kth_hits, "row_no", "left").withColumn(
            "shard", explode(sequence(lit(first_shard), lit(last_shard)))
        )
        hits = (
            round_points.groupBy("shard", "block")
            .cogroup(round_queries.groupBy("shard", "block"))
            .applyInArrow(search_cogroup, schema)
        )
        ranked = hits.union(top_hits.drop("rank")).withColumn("rank", rank)
        top_hits = materialize(ranked.filter(col("rank") <= k), "best_hits")
        first_shard = last_shard + 1
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _partition_vectors(
    df: DataFrame, vec_id: str, vector: str, partition_col: str, partition_size: int
) -> tuple[DataFrame, int]:
    """Materialize valid rows, assign partitions of about ``partition_size``, and count the partitions."""
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_vectors = df.select(
        column(vec_id).cast("bigint").alias("id"),
        column(vector).cast("array<bigint>").alias("vector"),
    ).filter(col("id").isNotNull() & (squared_norm <= MAX_SQUARED_LENGTH))
    numbered = materialize_with_row_numbers(valid_vectors, "vectors")
    n_partitions = num_partitions_for(numbered.count(), partition_size)
    return (
        numbered.withColumn(
            partition_col, pmod(xxhash64("row_no"), lit(n_partitions)).cast("int")
        ),
        n_partitions,
    )


def _search_tile(
    shard: pa.Table,
    query_block: pa.Table,
    k: int,
    metric: str,
    skip_own_id: bool,
    leaf_rows: int,
) -> pa.Table:
    """Return the hits in one shard that outrank each query's current k-th result."""
    query_ids = query_block["id"].to_numpy()
    kth_scores = query_block["score"].fill_null(_NO_SCORE).to_numpy()[:, None]
    kth_ids = query_block["vec_id"].fill_null(NO_ID).to_numpy()[:, None]
    scores = np.repeat(kth_scores, k, axis=1)
    ids = np.repeat(kth_ids, k, axis=1)
    if shard.num_rows and query_block.num_rows:
        all_vectors = _to_matrix(
            pa.concat_arrays([*shard["vector"].chunks, *query_block["vector"].chunks])
        )
        max_abs_score = np.abs(kth_scores[kth_ids != NO_ID]).max(initial=0)
        dtype = _exact_type(
            max(
                4 * all_vectors.shape[1] * int(np.abs(all_vectors).max()) ** 2,
                max_abs_score,
            )
        )
        points, queries = np.split(all_vectors.astype(dtype), [shard.num_rows])
        excluded_ids = query_ids if skip_own_id else np.full(len(query_ids), NO_ID)
        scores = scores.astype(dtype)
        tree = KdTree(shard["id"].to_numpy(), points, metric, leaf_rows)
        tree.search(queries, excluded_ids, scores, ids)
        scores = scores.astype(np.int64)
    query_indices, hit_indices = np.nonzero((scores != kth_scores) | (ids != kth_ids))
    return pa.table(
        {
            "row_no": query_block["row_no"].to_numpy()[query_indices],
            "query_id": query_ids[query_indices],
            "vec_id": ids[query_indices, hit_indices],
            "score": scores[query_indices, hit_indices],
        }
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    values, offsets = flat(vectors)
    row_indices = offsets_to_parent_indices(offsets)
    matrix = np.zeros((len(vectors), np.diff(offsets).max(initial=1)), np.int64)
    matrix[row_indices, np.arange(len(values)) - offsets[row_indices]] = values
    return matrix


def _exact_type(max_value: int) -> type:
    """Return the fastest dtype that represents every integer up to ``max_value`` exactly."""
    return (
        np.float64 if max_value < 2**53 else np.int64 if max_value < 2**62 else object
    )
