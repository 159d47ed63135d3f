"""Shuffling 64-bit integer columns as parcels: one compressed row per batch and shard."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from loadbay.llm.batches import split_batches, lengths_to_offsets, runs

PARCEL_SCHEMA = "shard long, entries long, size long, data binary"

_PARCEL_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "entries": pa.int64(),
        "size": pa.int64(),
        "data": pa.binary(),
    }
)
# Values below this take three bytes. It is the sentinel for the rest, which are appended in full.
_LARGE = 0xFFFFFF
_COALESCE_ENTRIES = 400_000


def encode_parcels(
    keys: np.ndarray, n_shards: int, *columns: np.ndarray, sort_by: Sequence[int] = ()
) -> pa.RecordBatch:
    """Partition the columns by ``keys`` and encode one parcel per shard, preserving entry order.

    Frame-of-reference encoding (subtracting the column minimum) and byte-plane splitting make
    small, close or repeated values compress well. If order doesn't matter, pass column indices in
    ``sort_by`` to sort each parcel and improve compression further.
    """
    shard_ids = (keys % n_shards).astype(np.min_scalar_type(n_shards))
    order = np.argsort(shard_ids, kind="stable")
    rows = []
    for start, end in runs(shard_ids[order]):
        indices = order[start:end]
        if sort_by:
            indices = indices[
                np.lexsort(
                    [columns[position][indices] for position in reversed(sort_by)]
                )
            ]
        values = np.stack(
            [column[indices] for column in columns], dtype=np.uint64, casting="unsafe"
        )
        min_values = values.min(axis=1, keepdims=True)
        values -= min_values
        overflow_indices, narrow_values = (
            np.flatnonzero(values >= _LARGE),
            values.astype(np.uint32).ravel(),
        )
        narrow_values[overflow_indices] = _LARGE
        byte_planes = [
            (narrow_values >> shift).astype(np.uint8) for shift in (0, 8, 16)
        ]
        payload = b"".join([min_values, *byte_planes, values.take(overflow_indices)])
        compressed = pa.compress(payload, "zstd", asbytes=True)
        shard = int(shard_ids[indices[0]])
        rows.append(
            {
                "shard": shard,
                "entries": len(indices),
                "size": len(payload),
                "data": compressed,
            }
        )
    return pa.RecordBatch.from_pylist(rows, _PARCEL_ARROW_SCHEMA)


def coalesce_into_parcels(
    chunks: Iterable[tuple[np.ndarray, ...]], n_shards: int, sort_by: Sequence[int] = ()
) -> Iterator[pa.RecordBatch]:
    """Encode ``(keys, *columns)`` chunks, coalescing small ones first to produce fewer parcels."""
    buffer, n_entries = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_entries += len(chunk[0])
        if n_entries >= _COALESCE_ENTRIES:
            yield _concat_and_encode(buffer, n_shards, sort_by)
            buffer, n_entries = [], 0
    if buffer:
        yield _concat_and_encode(buffer, n_shards, sort_by)


def _concat_and_encode(
    chunks: list[tuple[np.ndarray, ...]], n_shards: int, sort_by: Sequence[int]
) -> pa.RecordBatch:
    keys, *columns = map(np.concatenate, zip(*chunks))
    return encode_parcels(keys, n_shards, *columns, sort_by=sort_by)


def iter_parcels(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Iterate over parcel rows as dicts, copying only a few at a time."""
    return (
        row for batch in split_batches(batches, "data") for row in batch.to_pylist()
    )


def decode_parcels(rows: Sequence[dict], n_columns: int) -> np.ndarray:
    """Decode and concatenate parcels into ``n_columns`` columns of uint64 values."""
    offsets = lengths_to_offsets([row["entries"] for row in rows])
    columns = np.empty((n_columns, offsets[-1]), np.uint64)
    for row, (start, end) in zip(rows, pairwise(offsets)):
        payload = pa.decompress(row["data"], row["size"], "zstd")
        min_values = np.frombuffer(payload, np.uint64, n_columns)
        byte_planes = np.frombuffer(
            payload, np.uint8, 3 * n_columns * row["entries"], min_values.nbytes
        )
        low, middle, high = byte_planes.reshape(3, -1)
        narrow_values = (high.astype(np.uint32) << 8 | middle) << 8 | low
        values = narrow_values.astype(np.uint64)
        overflow_indices = np.flatnonzero(narrow_values == _LARGE)
        values[overflow_indices] = np.frombuffer(
            payload, np.uint64, offset=min_values.nbytes + byte_planes.size
        )
        np.add(
            values.reshape(n_columns, -1),
            min_values[:, None],
            out=columns[:, start:end],
        )
    return columns


def sharded_lookup[Index](
    entries: DataFrame,
    queries: DataFrame,
    n_shards: int,
    build_index: Callable[[list[dict]], Index],
    probe_index: Callable[[Index, dict], tuple[np.ndarray, ...]],
) -> DataFrame:
    """Build an index from each shard's ``entries`` parcels, then probe it with streamed ``queries``.

    ``probe_index`` returns keys and columns, which are encoded as parcels for ``n_shards`` shards.
    """

    def lookup_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for _, shard_rows in groupby(iter_parcels(batches), itemgetter("shard")):
            entry_rows, index = [], None
            for row in shard_rows:
                if not row["is_query"]:
                    entry_rows.append(row)
                    continue
                if index is None:
                    index = build_index(entry_rows)
                yield probe_index(index, row)

    return (
        entries.withColumn("is_query", lit(False))
        .union(queries.withColumn("is_query", lit(True)))
        .repartitionById(n_shards, (col("shard") % n_shards).cast("int"))
        .sortWithinPartitions("shard", "is_query")
        .mapInArrow(
            lambda batches: coalesce_into_parcels(lookup_partition(batches), n_shards),
            PARCEL_SCHEMA,
        )
    )
