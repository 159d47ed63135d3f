"""Packing tokenized documents into fixed-length training sequences.

Uses the algorithm from Csirik, Johnson, Kenyon, Orlin, Shor and Weber, "On the Sum-of-Squares
Algorithm for Bin Packing" (2006).
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from loadbay.functions.names import column
from loadbay.llm.batches import (
    split_batches,
    lengths_to_offsets,
    offsets_to_parent_indices,
    release_memory,
    to_binary_like_array,
)
from loadbay.llm.frames import num_partitions_for, text_or_empty, unpack_row
from loadbay.llm.tokens import TokenEncoder
from loadbay.operators.skew import row_hash

SEQUENCE_TOKENS = 2048


class SumOfSquaresPacker:
    """Online bin packer that minimizes the sum of squared open-bin counts per gap (free space).

    This keeps bins open with a variety of gaps, so later items tend to fit exactly. Ties go to the
    tightest fit, which makes opening a new bin the last choice.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.bins = 0
        # Full and unopened bins are not counted, so the counts at both ends stay zero.
        self._counts = np.zeros(capacity + 1, np.int64)
        self._open: list[list[int]] = [[] for _ in range(capacity)]

    def place(self, size: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin id and the item's offset within it."""
        if not 0 < size <= self.capacity:
            raise ValueError(
                f"an item of size {size} fits no bin of size {self.capacity}"
            )
        gap = self._best_gap(size)
        if gap == self.capacity:
            bin_id, self.bins = self.bins, self.bins + 1
        else:
            bin_id = self._open[gap].pop()
            self._counts[gap] -= 1
        if gap > size:
            self._open[gap - size].append(bin_id)
            self._counts[gap - size] += 1
        return bin_id, self.capacity - gap

    def _best_gap(self, size: int) -> int:
        residual_gaps = np.flatnonzero(self._counts[size:])
        if not len(residual_gaps):
            return self.capacity
        # Incrementing a count n adds 2n + 1 to the sum of squares; decrementing it subtracts 2n - 1.
        cost_increase = 2 * self._counts[residual_gaps] + (residual_gaps > 0)
        cost_delta = cost_increase - (2 * self._counts[residual_gaps + size] - 1)
        best_index = cost_delta.argmin()
        if cost_delta[best_index] > 2 * self._counts[self.capacity - size] + 1:
            return self.capacity
        return int(residual_gaps[best_index]) + size


def plan_bins(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in input order and return each item's zero-based bin id and offset.

    The online algorithm reserves gaps for future items, leaving bins underfilled at the end. The
    emptier half of the bins is therefore repacked recursively whenever that reduces the bin count.
    """
    packer = SumOfSquaresPacker(capacity)
    placements = [packer.place(size) for size in sizes.tolist()]
    bin_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
    bin_loads = np.bincount(bin_ids, sizes)
    fullest_first = np.argsort(-bin_loads, kind="stable")
    bin_ids = np.argsort(fullest_first)[bin_ids]
    n_fixed_bins = max(
        num_partitions_for(packer.bins, 2), np.count_nonzero(bin_loads == capacity)
    )
    repack_mask = bin_ids >= n_fixed_bins
    n_repack_bins = packer.bins - n_fixed_bins
    if num_partitions_for(sizes[repack_mask].sum(), capacity) < n_repack_bins:
        new_bin_ids, new_offsets = plan_bins(sizes[repack_mask], capacity)
        if new_bin_ids.max() + 1 < n_repack_bins:
            bin_ids[repack_mask], offsets[repack_mask] = (
                n_fixed_bins + new_bin_ids,
                new_offsets,
            )
    return bin_ids, offsets


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize, split and pack documents using :func:`token_pieces` and :func:`pack_pieces`."""
    pieces = token_pieces(docs, tokenizer_path, capacity, eos_token_id, doc_id, text)
    return pack_pieces(pieces, estimate_num_packers(docs, capacity, text), capacity)


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize and split documents, returning ``doc_id, piece, start, length, ids`` per piece.

    ``eos_token_id`` is appended to each document. Only documents longer than ``capacity`` are
    split, with the remainder first and full pieces after it. ``ids`` holds little-endian uint32
    token ids. The tokenizer file is read on the driver and shipped with the tasks.

    A null or empty text yields only the EOS token. Each row is a separate document, even with a
    null or duplicate id. Other columns are dropped, and empty input produces an empty result.
    """
    tokenizer_definition = Path(tokenizer_path).read_text(encoding="utf-8")
    texts = docs.select(
        column(doc_id).alias("doc_id"), text_or_empty(text).alias("text")
    )
    added_fields = StructType.fromDDL("piece int, start long, length long, ids binary")

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches(batches, "text"):
            encoder = encoder or TokenEncoder(tokenizer_definition)
            release_memory()
            token_ids, offsets = encoder.encode(batch["text"])
            token_ids = np.insert(token_ids, offsets[1:], eos_token_id).astype(
                "<u4", copy=False
            )
            n_full_pieces, first_length = np.divmod(np.diff(offsets), capacity)
            piece_offsets = lengths_to_offsets(n_full_pieces + 1)
            doc_indices = offsets_to_parent_indices(piece_offsets)
            piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
            lengths = np.where(
                piece_indices == 0, first_length[doc_indices] + 1, capacity
            )
            token_offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": token_offsets[:-1]
                    - token_offsets[piece_offsets[doc_indices]],
                    "length": lengths,
                    "ids": to_binary_like_array(
                        token_ids, 4 * token_offsets, pa.large_binary()
                    ).cast(pa.binary()),
                }
            )

    return texts.mapInArrow(
        tokenize_and_split, StructType([texts.schema["doc_id"], *added_fields])
    )


def estimate_num_packers(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    text: str = "text",
    pieces_per_task: int = 50_000,
) -> int:
    """Estimate the task count for at most ``pieces_per_task`` pieces each, bounding tokens by bytes."""
    n_rows, total_bytes = docs.agg(
        count("*"), F.sum(octet_length(text_or_empty(text)))
    ).first()
    return num_partitions_for(n_rows + (total_bytes or 0) // capacity, pieces_per_task)


def pack_pieces(
    pieces: DataFrame, packers: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Add ``sequence_id`` and a contiguous ``offset`` to rows of ``length`` 1 to ``capacity``.

    Rows are distributed round-robin across ``packers`` partitions, so each gets the same mix of
    lengths regardless of duplicates. Each task first reads length-only metadata rows, longest
    first, to plan its bins, then streams the data rows. Ties on length are broken by row hash so
    that task retries are deterministic.
    """
    partitioned = (
        pieces.select(struct("*").alias("row"), "length", row_hash(pieces).alias("tie"))
        .repartition(packers)
        .withColumn("is_notice", explode(lit([True, False])))
        .withColumn("row", when(~col("is_notice"), col("row")))
        .sortWithinPartitions(desc("is_notice"), desc("length"), "tie")
    )
    added_fields = StructType.fromDDL("sequence_id long, offset long")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = []
        n_packed = 0
        partition_id = TaskContext.get().partitionId()
        for batch in batches:
            n_metadata_rows = batch["is_notice"].true_count
            lengths += batch["length"][:n_metadata_rows].to_pylist()
            rows = batch["row"][n_metadata_rows:]
            if not len(rows):
                continue
            if not n_packed:
                bin_ids, offsets = plan_bins(np.array(lengths), capacity)
            batch_slice = slice(n_packed, n_packed + len(rows))
            n_packed = batch_slice.stop
            yield pa.record_batch(
                {
                    "row": rows,
                    "sequence_id": bin_ids[batch_slice] * packers + partition_id,
                    "offset": offsets[batch_slice],
                }
            )

    packed = partitioned.mapInArrow(
        pack_partition, StructType([partitioned.schema["row"], *added_fields])
    )
    return unpack_row(packed, sequence_id=col("sequence_id"), offset=col("offset"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, with ``ids``, ``doc_ids`` and ``offsets``.

    Group size is bounded because a sequence cannot have more pieces than tokens.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            token_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
