"""A KD-tree for batched top-k search over one shard of vectors."""

from __future__ import annotations

import heapq
from itertools import count
from typing import NamedTuple

import numpy as np

METRICS = ("inner_product", "euclidean")
NO_ID = np.iinfo(np.int64).max


class Node(NamedTuple):
    """A tree node with a tight bounding box and either row indices (a leaf) or two children."""

    low: np.ndarray
    high: np.ndarray
    least_id: int
    rows: np.ndarray | None
    children: tuple[Node, ...]


class KdTree:
    """Splits points at the median of their widest dimension, with at most ``leaf_rows`` per leaf.

    The score is the inner product, or the negated squared distance for ``euclidean``, so higher is
    always better. Scores are computed in the points' dtype. ``compared`` counts the scores
    computed.
    """

    def __init__(
        self, ids: np.ndarray, points: np.ndarray, metric: str, leaf_rows: int
    ) -> None:
        self.ids = ids
        self.points = points
        self.metric = metric
        self.leaf_rows = leaf_rows
        self.root = self._build(np.arange(len(ids)))
        self.compared = 0

    def search(
        self,
        queries: np.ndarray,
        excluded_ids: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        """Update each query's top-k ``scores`` and ``ids`` in place, sorted best first.

        Nodes are visited in descending order of their upper bound. A query skips any node whose
        bounding box cannot beat its k-th result, so rows initialized with a known k-th result
        enable pruning from the first step. Ties are broken by the smaller id.
        """
        tiebreaker = count()
        frontier: list[tuple] = []

        def enqueue(node: Node, active: np.ndarray) -> None:
            bounds = self._bounds(node, queries[active])
            heapq.heappush(
                frontier, (-bounds.max(), next(tiebreaker), node, active, bounds)
            )

        enqueue(self.root, np.arange(len(queries)))
        while frontier:
            _, _, node, active, bounds = heapq.heappop(frontier)
            active = active[
                _outranks(bounds, node.least_id, scores[active, -1], ids[active, -1])
            ]
            if not len(active):
                continue
            for child in node.children:
                enqueue(child, active)
            if node.rows is not None:
                leaf_scores = self._scores(queries[active], self.points[node.rows])
                leaf_ids = self.ids[node.rows]
                is_hit = _outranks(
                    leaf_scores, leaf_ids, scores[active, -1:], ids[active, -1:]
                )
                query_idx, point_idx = np.nonzero(
                    is_hit & (leaf_ids != excluded_ids[active, None])
                )
                _merge_top_k(
                    scores,
                    ids,
                    active[query_idx],
                    leaf_scores[query_idx, point_idx],
                    leaf_ids[point_idx],
                )
                self.compared += leaf_scores.size

    def _build(self, rows: np.ndarray) -> Node:
        points = self.points[rows]
        low = points.min(axis=0)
        high = points.max(axis=0)
        min_id = self.ids[rows].min()
        if len(rows) <= self.leaf_rows:
            return Node(low, high, min_id, rows, ())
        sorted_rows = rows[
            np.lexsort((self.ids[rows], points[:, (high - low).argmax()]))
        ]
        return Node(
            low,
            high,
            min_id,
            None,
            tuple(map(self._build, np.array_split(sorted_rows, 2))),
        )

    def _bounds(self, node: Node, queries: np.ndarray) -> np.ndarray:
        """Return each query's upper bound on the score of any point in the node's bounding box."""
        if self.metric == "euclidean":
            return -np.square(queries - np.clip(queries, node.low, node.high)).sum(
                axis=1
            )
        return np.maximum(queries * node.low, queries * node.high).sum(axis=1)

    def _scores(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        inner_products = queries @ points.T
        if self.metric == "euclidean":
            squared_norms = np.square(queries).sum(axis=1, keepdims=True) + np.square(
                points
            ).sum(axis=1)
            return 2 * inner_products - squared_norms
        return inner_products


def _outranks(
    scores: np.ndarray,
    ids: np.ndarray | int,
    kth_scores: np.ndarray,
    kth_ids: np.ndarray,
) -> np.ndarray:
    return (scores > kth_scores) | ((scores == kth_scores) & (ids < kth_ids))


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    query_idx: np.ndarray,
    hit_scores: np.ndarray,
    hit_ids: np.ndarray,
) -> None:
    """Merge new hits into each query's sorted results in place, keeping only the top k."""
    affected = np.unique(query_idx)
    k = scores.shape[1]
    query_idx = np.append(np.repeat(affected, k), query_idx)
    hit_scores = np.append(scores[affected], hit_scores)
    hit_ids = np.append(ids[affected], hit_ids)
    order = np.lexsort((hit_ids, -hit_scores, query_idx))
    top_k_idx = order[
        np.searchsorted(query_idx[order], affected)[:, None] + np.arange(k)
    ]
    scores[affected], ids[affected] = hit_scores[top_k_idx], hit_ids[top_k_idx]
