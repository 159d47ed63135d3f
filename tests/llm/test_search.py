"""Test KD-tree search against brute-force search."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from loadbay.llm.kd_tree import METRICS, NO_ID, KdTree
from loadbay.llm.search import quantize, top_k_search
from tests.support import rows_of

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_search(
    queries: list[tuple], vectors: list[tuple], k: int, metric: str
) -> list[tuple]:
    def score(left: list[int], right: list[int]) -> int:
        return sum(
            a * b if metric == "inner_product" else -((a - b) ** 2)
            for a, b in zip(left, right)
        )

    results = []
    for query_id, query in queries:
        top_k = sorted(
            (-score(query, vector), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )[:k]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(results)


@pytest.mark.parametrize("metric", METRICS)
@pytest.mark.parametrize("magnitude", [3, 2**28])
def test_multi_pass_search_over_small_shards_is_exact_with_ties(
    frame, metric, magnitude
):
    points = np.random.default_rng(0).integers(-magnitude, magnitude, (600, 5))
    points[::3] = points[0]
    vectors = list(enumerate(points.tolist()))
    vectors_df = frame(VECTORS_SCHEMA, vectors)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    neighbors_df = top_k_search(
        queries_df, vectors_df, 7, metric, shard_rows=60, block_queries=25, leaf_rows=4
    )
    assert rows_of(neighbors_df) == brute_force_search(
        vectors[::10], vectors, 7, metric
    )


@pytest.mark.parametrize("metric", METRICS)
def test_search_prunes_by_bounding_box_and_known_kth_score(metric):
    points = np.random.default_rng(1).integers(-1000, 1000, (5000, 3)).astype(float)
    tree = KdTree(np.arange(5000), points, metric, 16)
    excluded_ids = np.full(1, NO_ID)
    scores = np.full((1, 5), -np.inf)
    ids = np.full((1, 5), NO_ID)
    tree.search(points[:1], excluded_ids, scores, ids)
    baseline_comparisons, tree.compared = tree.compared, 0
    tree.search(points[:1], excluded_ids, np.full((1, 5), scores[0, 0] + 1), ids)
    assert tree.compared <= baseline_comparisons < 500


def test_handles_edge_case_vectors(frame):
    rows = [
        (1, [1.0, -0.01]),
        (2, [0.5]),
        (2, [0.5]),
        (3, []),
        (4, None),
        (5, [1.0, None]),
        (6, [float("nan"), 1.0]),
        (7, [float("-inf"), 1.0]),
        (8, [3e38, 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = frame("vec_id long, embedding array<float>", rows).withColumns(
        {
            "vector": quantize(col("embedding"), 64),
            "score": lit("clash"),
            "shard": lit(9),
        }
    )
    assert rows_of(top_k_search(vectors_df.filter("vec_id <> 3"), vectors_df, 20)) == [
        (1, 1, 2, 2048),
        (1, 2, 2, 2048),
        (1, 3, 3, 0),
        *[(2, 1, 1, 2048)] * 2,
        *[(2, 2, 3, 0)] * 2,
    ]
    self_match_df = top_k_search(
        vectors_df.filter("vec_id = 1"), vectors_df, 1, skip_own_id=False
    )
    assert rows_of(self_match_df) == [(1, 1, 1, 4097)]


def test_empty_queries_or_vectors_return_no_rows(frame):
    nonempty_df = frame(VECTORS_SCHEMA, [(1, [1])])
    empty_df = frame(VECTORS_SCHEMA)
    assert (
        top_k_search(nonempty_df, empty_df, 3).count()
        == top_k_search(empty_df, nonempty_df, 3).count()
        == 0
    )
