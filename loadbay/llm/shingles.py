"""Compute shingle sets, MinHash signatures and parity bitmaps for a batch of texts."""

from __future__ import annotations

from itertools import count, pairwise

import numpy as np
import pyarrow as pa

from loadbay.llm.batches import (
    hash_words,
    lengths_to_offsets,
    offsets_to_parent_indices,
    splitmix64,
    run_start_mask,
)

_EMPTY_BIN = np.iinfo(np.uint64).max
_MIN_BITMAP_BITS = 256
_BITMAP_BITS_PER_SHINGLE = 4


def hash_shingles(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with fewer than ``shingle_words`` words yields a single shingle containing all of them.
    A text with no words yields no shingles.
    """
    word_hashes, offsets = hash_words(texts)
    end_offsets = np.repeat(offsets[1:], np.diff(offsets))
    hashes = np.zeros(len(word_hashes), np.uint64)
    for shift in range(shingle_words):
        in_bounds = np.arange(shift, len(word_hashes) + shift) < end_offsets
        hashes = splitmix64(hashes + np.roll(word_hashes, -shift) * in_bounds)
    shingle_sets = []
    for start, end in pairwise(offsets.tolist()):
        shingles = np.sort(
            hashes[start : min(end, max(start + 1, end - shingle_words + 1))]
        )
        shingle_sets.append(shingles[run_start_mask(shingles)])
    return shingle_sets


def minhash_signatures(shingle_sets: list[np.ndarray], num_bins: int) -> np.ndarray:
    """Compute MinHash signatures using one-permutation hashing with densification.

    Each bin keeps its minimum hash. An empty bin probes other bins using a hash of its index and
    the attempt number, and copies the first that was filled before densification. The bins of an
    empty set stay empty.
    """
    hashes = np.concatenate(shingle_sets)
    set_indices = offsets_to_parent_indices(
        lengths_to_offsets([len(shingles) for shingles in shingle_sets])
    )
    signatures = np.full(len(shingle_sets) * num_bins, _EMPTY_BIN, np.uint64)
    np.minimum.at(
        signatures, set_indices * num_bins + _bin_index(hashes, num_bins), hashes
    )
    signatures = signatures.reshape(-1, num_bins)
    is_filled = signatures != _EMPTY_BIN
    rows, empty_bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
    for attempt in count():
        if not len(rows):
            return signatures
        probe_keys = np.arange(
            attempt * num_bins, (attempt + 1) * num_bins, dtype=np.uint64
        )
        probed_bins = _bin_index(splitmix64(probe_keys), num_bins)[empty_bins]
        is_hit = is_filled[rows, probed_bins]
        signatures[rows[is_hit], empty_bins[is_hit]] = signatures[
            rows[is_hit], probed_bins[is_hit]
        ]
        rows = rows[~is_hit]
        empty_bins = empty_bins[~is_hit]


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each band of each signature, with its band index, to a signed 64-bit LSH bucket key."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for band_row in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = splitmix64(keys) + band_row
    return splitmix64(keys).view(np.int64)


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap whose size is a power of two by flipping one bit per shingle.

    Shared shingles cancel out, so the Hamming distance between two bitmaps of equal size is a lower
    bound on the size of the sets' symmetric difference. XOR-folding a bitmap in half gives the same
    set's bitmap at half the size.
    """
    num_bits = max(
        _MIN_BITMAP_BITS, 1 << (_BITMAP_BITS_PER_SHINGLE * len(shingles)).bit_length()
    )
    flip_counts = np.bincount(
        (shingles & np.uint64(num_bits - 1)).astype(np.int64), minlength=num_bits
    )
    return np.packbits(flip_counts & 1).tobytes()


def fold_bitmaps(bitmaps: list[bytes], num_bytes: int) -> np.ndarray:
    """XOR-fold bitmaps down to ``num_bytes`` and return one row of 64-bit words per bitmap."""
    chunked_bitmaps = (
        np.frombuffer(bitmap, np.uint64).reshape(-1, num_bytes // 8)
        for bitmap in bitmaps
    )
    return np.stack([np.bitwise_xor.reduce(chunks) for chunks in chunked_bitmaps])


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Count the shingles that two sets share."""
    merged = np.sort(np.concatenate([left, right]))
    return int(np.count_nonzero(merged[1:] == merged[:-1]))


def _bin_index(hashes: np.ndarray, num_bins: int) -> np.ndarray:
    shift = np.uint64(32)
    return ((hashes >> shift) * np.uint64(num_bins) >> shift).astype(np.int64)
