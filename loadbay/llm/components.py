"""Distributed connected components over an edge table, without collecting the edges.

Each iteration alternates the large-star and small-star steps of Kiveris, Lattanzi, Mirrokni,
Rastogi and Vassilvitskii, "Connected Components in MapReduce and Beyond" (2014). One step is
generalized to a union-find over all edges in a task, which eliminates most iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, posexplode

from loadbay.llm.frames import num_partitions_for, materialize
from loadbay.operators.skew import salted_join


def connected_components(
    edges_df: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots are omitted.

    ``edges_df`` is a materialized table of undirected edges with two long columns, and may contain
    duplicates. The partition count scales with its size, and each iteration is written to the
    shared directory.
    """
    num_partitions = num_partitions_for(edges_df.count(), links_per_task)

    def find_partition_roots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= 2 * links_per_task:
                yield _local_roots(buffer)
                buffer = []
        if buffer:
            yield _local_roots(buffer)

    partitioned_df = edges_df.toDF("node", "root").repartition(num_partitions)
    while True:
        forest_df = materialize(
            partitioned_df.mapInArrow(find_partition_roots, "node long, root long"),
            "forest",
        )
        if _has_converged(forest_df):
            return forest_df
        parents_df = forest_df.groupBy("node").agg(F.min("root")).toDF("root", "above")
        partitioned_df = (
            salted_join(forest_df, parents_df, ["root"], "left")
            .select("node", coalesce("above", "root").alias("root"))
            .distinct()
            .repartition(num_partitions, "node")
        )


def _has_converged(forest_df: DataFrame) -> bool:
    """Return whether every ``node`` value appears exactly once across both columns."""
    endpoints_df = forest_df.select(
        posexplode(array("node", "root")).alias("side", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("uses")
    )
    return not degrees_df.filter("side = 0 AND uses > 1").count()


def _local_roots(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [col.to_numpy() for col in pa.Table.from_batches(batches).columns]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    src, dst = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    is_child = nodes[roots] != nodes
    return pa.record_batch({"node": nodes[is_child], "root": nodes[roots[is_child]]})
