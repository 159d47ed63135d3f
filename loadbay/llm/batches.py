"""Helpers for processing Arrow batches within a task: chunking, tokenization and hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 2 << 20

# Lookup tables of the byte values that count as part of a word. NOT_SPACE matches everything except
# ASCII whitespace; ALPHANUMERIC matches letters, digits and the bytes of non-ASCII characters.
NOT_SPACE = bytes(not bytes([value]).isspace() for value in range(256))
ALPHANUMERIC = bytes(value > 127 or bytes([value]).isalnum() for value in range(256))


class WordBatch(NamedTuple):
    """Flattened, dictionary-encoded words of a text batch. Text ``i`` starts at ``offsets[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray


def split_batches(
    batches: Iterable[pa.RecordBatch], *columns: str, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks with about ``block_bytes`` in ``columns``.

    The columns must contain non-null strings or lists. Each list element counts as eight bytes.
    """
    for batch in batches:
        if batch.num_rows:
            row_sizes = sum(_byte_sizes(batch[name]) for name in columns)
            for start, end in runs(np.cumsum(row_sizes) // block_bytes):
                yield batch.slice(start, end - start)
            release_memory()


def release_memory() -> None:
    """Release unused memory to the OS, since Python workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the start and end index of each run of consecutive equal values."""
    return pairwise([*np.flatnonzero(run_start_mask(values)).tolist(), len(values)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flat(list_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of an Arrow list array."""
    return list_array.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(list_array).to_numpy()
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of non-null texts."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    binary = texts.cast(pa.large_binary())
    start = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset]
    return (
        np.frombuffer(binary.buffers()[2] or b"", np.uint8)[
            start : start + offsets[-1]
        ],
        offsets,
    )


def to_binary_like_array(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """View bytes as an Arrow ``large_string`` or ``large_binary`` array."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def byte_mask(data: np.ndarray, lookup_table: bytes) -> np.ndarray:
    """Map each byte to a boolean using a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def split_words(texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> WordBatch:
    """Tokenize texts into ASCII-lowercased runs of word bytes, with byte offsets per text."""
    data, text_offsets = text_bytes(pc.ascii_lower(texts))
    data = np.insert(data, text_offsets[1:], ord(" "))
    text_offsets = text_offsets + np.arange(len(text_offsets))
    word_mask = byte_mask(data, word_bytes)
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts, ends = boundaries[0::2], boundaries[1::2]
    encoded = to_binary_like_array(
        data[word_mask], lengths_to_offsets(ends - starts), pa.large_string()
    ).dictionary_encode()
    offsets = np.searchsorted(starts, text_offsets)
    text_starts = np.repeat(text_offsets[:-1], np.diff(offsets))
    return WordBatch(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        offsets,
        starts - text_starts,
        ends - text_starts,
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each whitespace-delimited word, and each text's word offset."""
    words = split_words(texts)
    return hash_strings(words.vocabulary)[words.codes], words.offsets


def hash_words_fast(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``hash_words``, but with a faster, vectorized hash over eight-byte chunks."""
    lowercased = pc.ascii_lower(texts)
    padding = (pa.scalar(text, lowercased.type) for text in ("", " " * 8))
    data, text_offsets = text_bytes(pc.binary_join_element_wise(lowercased, *padding))
    boundaries = np.flatnonzero(np.diff(byte_mask(data, NOT_SPACE), prepend=False))
    starts = boundaries[0::2].copy()
    lengths = boundaries[1::2] - boundaries[0::2]
    uint64_view = np.ndarray(len(data[7:]), "<u8", data, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        excess_bits = 64 - 8 * np.minimum(remaining, 8)
        return splitmix64(
            uint64_view[positions] << excess_bits.view(np.uint64)
        ) + remaining.view(np.uint64)

    hashes = hash_chunks(starts, lengths)
    long_word_idx = np.flatnonzero(lengths > 8)
    offsets = lengths_to_offsets((lengths[long_word_idx] - 1) // 8)
    parent_idx = offsets_to_parent_indices(offsets)
    word_idx = long_word_idx[parent_idx]
    byte_offsets = 8 * (np.arange(len(parent_idx)) - offsets[parent_idx] + 1)
    tail_hashes = splitmix64(
        hash_chunks(starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets)
    )
    hashes[long_word_idx] += np.add.reduceat(tail_hashes, offsets[:-1])
    return hashes, np.searchsorted(starts, text_offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom permutation of unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


class HashTable:
    """A vectorized lookup table with 64-bit keys. Missing keys map to 0."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self._index = pd.Index(keys)
        if not self._index.is_unique:
            is_first = ~self._index.duplicated()
            self._index = self._index[is_first]
            values = values[is_first]
        self._values = np.append(values, values.dtype.type(0))

    def __getitem__(self, wanted: np.ndarray) -> np.ndarray:
        return self._values[self._index.get_indexer(wanted)]


def _byte_sizes(values: pa.Array) -> np.ndarray:
    if pa.types.is_list(values.type):
        return 8 * pc.list_value_length(values).to_numpy().astype(np.int64)
    return pc.binary_length(values).to_numpy().astype(np.int64)
