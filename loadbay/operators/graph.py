"""Graph traversal to arbitrary depth.

Both algorithms use path doubling, so a chain of a million edges takes twenty joins. Each iteration
is checkpointed to shared storage, which truncates the lineage and tolerates executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, nvl2, struct, when

from loadbay.operators.evaluation import MetricsObserver
from loadbay.operators.skew import salted_join
from loadbay.workspace import checkpoint


def resolve_hierarchy(edges: DataFrame) -> DataFrame:
    """Resolve the root and depth of each ``node`` by following ``parent`` references.

    ``status`` is ``ok`` if the chain ends at a node without a parent, which is then the ``root``,
    ``level`` hops away. It is ``missing`` if an ancestor is not in the table, and ``cycle`` if the
    chain enters a cycle. Nodes must be unique.
    """
    is_root = col("parent").isNull()
    is_unresolved = col("status").isNull()
    initial_state = edges.select(
        "node",
        coalesce("parent", "node").alias("reached"),
        when(is_root, 0).otherwise(1).cast("bigint").alias("hops"),
        when(is_root, "ok").alias("status"),
    )
    state, unresolved_count = _checkpoint_and_count(initial_state, is_unresolved)
    while unresolved_count:
        ancestors = state.select(
            col("node").alias("reached"), struct("*").alias("ahead")
        )
        updated_df = (
            state.filter(is_unresolved)
            .join(ancestors, "reached", "left")
            .select(
                "node",
                "ahead.reached",
                (col("hops") + col("ahead.hops")).alias("hops"),
                nvl2("ahead", "ahead.status", lit("missing")).alias("status"),
            )
        )
        previous_count = unresolved_count
        state, unresolved_count = _checkpoint_and_count(
            updated_df.union(state.filter(~is_unresolved)), is_unresolved
        )
        if unresolved_count == previous_count:
            # Any terminating chain would have resolved at least one node, so the rest hit cycles.
            break

    is_ok = col("status") == "ok"
    return state.select(
        "node",
        coalesce("status", lit("cycle")).alias("status"),
        when(is_ok, col("reached")).alias("root"),
        when(is_ok, col("hops").cast("int")).alias("level"),
    )


def shortest_paths(edges: DataFrame, starts: DataFrame | None = None) -> DataFrame:
    """Return the minimum ``hops`` from each ``source`` to every ``target`` reachable from it.

    A node reaches itself only through a cycle. If ``starts``, a DataFrame of ``source`` values, is
    given, only their paths are built, and other nodes keep just the latest iteration's paths.

    Once all paths of up to ``span`` hops are known, a shortest path of up to twice that length is
    one of them followed by one of exactly ``span`` hops.
    """
    initial_paths = (
        edges.select("source", "target").distinct().withColumn("hops", lit(1))
    )
    if starts is None:
        initial_paths = initial_paths.withColumn("wanted", lit(True))
    else:
        start_nodes = starts.select("source", lit(True).alias("wanted")).distinct()
        initial_paths = salted_join(
            initial_paths, start_nodes, ["source"], "left"
        ).fillna({"wanted": False})

    is_requested = col("wanted")
    hops = col("hops")
    span = 1
    paths, frontier_size = _checkpoint_and_count(initial_paths, is_requested)
    while frontier_size:
        extended_paths = extend_paths(paths, span)
        span *= 2
        candidates = paths.filter(is_requested).unionByName(extended_paths)
        shortest = candidates.groupBy("source", "target", "wanted").agg(
            F.min(hops).alias("hops")
        )
        paths, frontier_size = _checkpoint_and_count(
            shortest, is_requested & (hops == span)
        )
    return paths.filter(is_requested).select("source", "target", "hops")


def extend_paths(paths: DataFrame, span: int) -> DataFrame:
    """Extend every path with each path of exactly ``span`` hops that starts at its target.

    A hub node fans out to the cross product of its predecessors and successors. Adaptive query
    execution only sees the join's small inputs, so it is salted to distribute the large output.
    """
    extensions = paths.filter(col("hops") == span).select(
        col("source").alias("via"), "target"
    )
    joined_df = salted_join(
        paths.withColumnRenamed("target", "via"), extensions, ["via"], fans_out=True
    )
    return joined_df.select(
        "source", "target", (col("hops") + span).alias("hops"), "wanted"
    )


def _checkpoint_and_count(rows: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and get an exact count of those matching ``condition`` in one job."""
    observer = MetricsObserver(rows, count_if(condition).alias("matching"))
    return checkpoint(observer.rows), observer.read()["matching"]
