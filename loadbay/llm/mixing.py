"""Mix sources according to target weights using a low-discrepancy schedule.

The mixture is a sequence of slots, each holding one fixed-size block of words. Slot ``i`` is
assigned to the source whose interval of [0, 1) contains the fractional part of ``i`` times the
golden ratio. These points are spread evenly enough that any contiguous range of slots matches the
weights to within a few blocks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from loadbay.functions.names import column
from loadbay.llm.frames import (
    WORD,
    with_running_totals,
    get_shuffle_partitions,
    materialize,
    materialize_with_row_numbers,
    text_or_empty,
    unit_hash,
    unpack_row,
)
from loadbay.operators.skew import row_hash

GOLDEN_RATIO_FRACTION = Decimal("0.618033988749894848")

_CELLS_PER_PARTITION = 8


@dataclass(frozen=True)
class Mixture:
    """A mixing plan for ``docs``.

    ``targets`` has one row per source with its ``source_size``, ``weight`` and ``target`` word
    count. ``pieces`` defines the mixture: each row places ``length`` words of ``doc_id``, beginning
    at word ``start``, at ``offset`` in ``slot``, and records the ``epoch`` they were read in.
    """

    docs: DataFrame
    identity: Column
    sizes: DataFrame
    targets: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's ``size`` and sampled word count ``taken``, including repeats."""
        sampled_words = self.pieces.groupBy("row_no").agg(
            F.sum("length").alias("taken")
        )
        return _join_source(
            self.sizes.join(sampled_words, "row_no", "left"), self.targets
        ).select(
            "identity.doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
        )

    def documents(self) -> DataFrame:
        """Return each full input row once per epoch that samples at least half of its words.

        Only the last document of each source can be partially sampled.
        """
        # Flat join keys let the join reuse the deduplication shuffle.
        join_keys = {
            "id_hash": xxhash64("identity.doc_id"),
            "content": col("identity.content"),
        }
        copy_counts = (
            self.pieces.groupBy("row_no")
            .agg(F.sum("length").alias("taken"))
            .join(self.sizes.withColumns(join_keys), "row_no")
            .groupBy(*join_keys)
            .agg(F.sum(expr("(2 * taken + size) DIV (2 * size)")).alias("copies"))
            .filter("copies > 0")
        )
        replicated = (
            self.docs.select(self.identity.alias("identity"), struct("*").alias("row"))
            .withColumns(join_keys)
            .dropDuplicates(list(join_keys))
            .join(copy_counts, list(join_keys))
            .select("row", explode(sequence(lit(1), "copies")))
        )
        return unpack_row(replicated)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 64,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> Mixture:
    """Plan a mixture of ``budget`` times the corpus word count, allocated by ``weights``.

    ``weights`` has the columns ``source`` and ``weight``. Each source is read at most
    ``max_epochs`` times, and any shortfall is redistributed to the other sources by weight.
    Documents are reshuffled every epoch and split into blocks of ``block_words`` words, and a
    source's k-th block goes to its k-th slot. Each source therefore ends within a few blocks of its
    target, and an exhausted source leaves its last slots underfilled.

    Null is treated as its own source. Sources without a positive weight and null or blank texts
    contribute nothing. A long text spans multiple blocks. Every row is a separate document, even
    with a null or duplicate id. Empty input gives an empty mixture. The result is deterministic for
    the same rows and seed. Only the table with one row per source is ever sorted in a single task.
    """
    if max_epochs < 1 or block_words < 1 or budget < 0:
        raise ValueError(
            "max_epochs and block_words must be positive, and budget not negative"
        )
    identity = struct(column(id_col).alias("doc_id"), row_hash(docs).alias("content"))
    sizes = materialize_with_row_numbers(
        docs.select(
            identity.alias("identity"),
            column(source_col).alias("source"),
            regexp_count(text_or_empty(text_col), lit(WORD))
            .cast("bigint")
            .alias("size"),
        ),
        "document_sizes",
    )
    targets = materialize(
        _source_targets(sizes, weights, budget, max_epochs), "source_targets"
    )
    slots = _schedule_slots(targets, block_words)
    demand = slots.groupBy("source").agg((count("*") * block_words).alias("demand"))
    source_epochs = _join_source(demand, targets).select(
        "source",
        "demand",
        least(ceil(col("demand") / col("source_size")), lit(max_epochs)).alias(
            "epochs"
        ),
    )
    ranked_slots = with_running_totals(
        slots, col("source"), "progress", ["slot"], lit(1)
    ).select("source", col("before").alias("block"), "slot")
    blocks = _build_shuffled_blocks(
        sizes, materialize(source_epochs, "source_passes"), block_words, seed
    )
    pieces = _join_source(blocks, ranked_slots, "block").select(
        "slot", "offset", "source", "epoch", "doc_id", "row_no", "start", "length"
    )
    return Mixture(docs, identity, sizes, targets, pieces)


def assign_cyclic_weights(
    docs: DataFrame, weights: tuple[float, ...], source_col: str = "source"
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, ordered by name with nulls last."""
    index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    sources = docs.select(column(source_col).alias("source")).distinct()
    return sources.withColumn(
        "weight", lit([float(w) for w in weights])[index % len(weights)]
    )


def _join_source(
    left: DataFrame, right: DataFrame, *extra_keys: str, how: str = "inner"
) -> DataFrame:
    """Join on ``source`` and ``extra_keys``. Wrapping ``source`` in a struct makes it null-safe."""
    source_key = struct("source")
    keyed_right = right.withColumn("source_key", source_key).drop("source")
    joined = left.withColumn("source_key", source_key).join(
        keyed_right, ["source_key", *extra_keys], how
    )
    return joined.drop("source_key")


def _source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling: each source gets ``level * weight``, up to its supply.

    Sources are exhausted in order of ``supply / weight``. Each source gives a candidate level by
    assuming that all earlier sources are exhausted. No candidate exceeds the true level and one
    equals it, so the maximum is used.
    """
    weight = when(col("weight") > 0, col("weight")).otherwise(0.0)
    sources = _join_source(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        weights.groupBy("source").agg(F.sum("weight").cast("double").alias("weight")),
        how="left",
    ).withColumns(
        {
            "weight": weight,
            "supply": when(weight > 0, col("source_size") * max_epochs).otherwise(0),
        }
    )
    global_window = Window.partitionBy()
    exhaustion_window = Window.orderBy(try_divide("supply", "weight"), "source")
    exhausted_supply = F.sum("supply").over(exhaustion_window) - col("supply")
    remaining_weight = (
        F.sum("weight").over(global_window)
        - F.sum("weight").over(exhaustion_window)
        + weight
    )
    level = try_divide(
        budget * F.sum("source_size").over(global_window) - exhausted_supply,
        remaining_weight,
    )
    target = least(
        col("supply").cast("double"), weight * F.max("level").over(global_window)
    )
    return sources.withColumn("level", level).select(
        "source", "source_size", "weight", target.alias("target")
    )


def _schedule_slots(targets: DataFrame, block_words: int) -> DataFrame:
    """Assign a ``source`` to each ``slot``.

    [0, 1) is split into cells so that points can be matched to source intervals with an equi-join.
    """
    positive_targets = targets.filter("target > 0")
    total_words, num_sources = positive_targets.agg(F.sum("target"), count("*")).first()
    total_words = round(total_words or 0)
    num_slots = math.ceil(total_words / block_words)
    num_cells = max(num_sources, _CELLS_PER_PARTITION * get_shuffle_partitions(targets))

    source_window = Window.orderBy("source")
    cumulative_share = F.sum("target").over(source_window) / F.sum("target").over(
        Window.partitionBy()
    )
    covered_cells = sequence(
        floor(col("lower") * num_cells), floor(col("upper") * num_cells)
    )
    intervals = (
        positive_targets.select("source", cumulative_share.alias("upper"))
        .withColumn("lower", lag("upper", default=0.0).over(source_window))
        .withColumn("cell", explode(covered_cells))
    )
    point = (col("id") + 1).cast("decimal(19,0)") * lit(GOLDEN_RATIO_FRACTION) % 1
    return (
        targets.sparkSession.range(
            num_slots, numPartitions=get_shuffle_partitions(targets)
        )
        .select(col("id").alias("slot"), point.cast("double").alias("point"))
        .withColumn("cell", floor(col("point") * num_cells))
        .join(intervals, "cell")
        .filter("lower <= point AND point < upper")
        .select("slot", "source", (col("slot") / max(num_slots, 1)).alias("progress"))
    )


def _build_shuffled_blocks(
    sizes: DataFrame, source_epochs: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Concatenate each source's shuffled epochs and split the documents at block boundaries."""
    doc_epochs = (
        _join_source(sizes.filter("size > 0"), source_epochs)
        .withColumn("epoch", explode(sequence(lit(0), col("epochs").cast("int") - 1)))
        .withColumn(
            "place",
            (col("epoch") + unit_hash(lit(seed), "epoch", "identity")) / col("epochs"),
        )
    )
    doc_offsets = with_running_totals(
        doc_epochs, col("source"), "place", ["identity", "row_no"], col("size")
    )
    covered_blocks = expr(
        f"sequence(before DIV {block_words}, (before + size - 1) DIV {block_words})"
    )
    block_start = col("block") * block_words
    piece_start = greatest("before", block_start)
    piece_end = least(col("before") + col("size"), block_start + block_words)
    return (
        doc_offsets.filter("before < demand")
        .withColumn("block", explode(covered_blocks))
        .select(
            "source",
            "block",
            "epoch",
            "identity.doc_id",
            "row_no",
            (piece_start - block_start).alias("offset"),
            (piece_start - col("before")).alias("start"),
            (piece_end - piece_start).alias("length"),
        )
    )
