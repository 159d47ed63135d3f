"""Compact document fingerprints using one-permutation MinHash, as Spark expressions.

See Li, Owen and Zhang, "One Permutation Hashing" (2012), Shrivastava, "Optimal Densification for
Fast and Accurate Minwise Hashing" (2017), and Li and König, "b-Bit Minwise Hashing" (2010).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    bit_count,
    coalesce,
    element_at,
    get,
    greatest,
    lit,
    lower,
    lpad,
    map_from_arrays,
    map_keys,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from loadbay.functions.arrays import bind_once
from loadbay.llm.frames import WORD, text_or_empty


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares fingerprints of ``bins * bits`` bits, packed into an array of longs.

    Each text is represented as a set of shingles of ``shingle_words`` lowercased words. A shorter
    text produces a single shingle. Null, empty and blank texts all get the fingerprint of the empty
    shingle. A fingerprint depends only on its own text, so no shuffle is needed and identical texts
    get identical fingerprints. A text of ``n`` words takes ``O(n log n)`` time.
    """

    bins: int = 128
    bits: int = 8
    shingle_words: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8, 16):
            raise ValueError("bits must be 1, 2, 4, 8 or 16")
        if self.bins.bit_count() != 1 or self.bins * self.bits < 64:
            raise ValueError("bins must be a power of two that fills at least 64 bits")
        if self.shingle_words < 1:
            raise ValueError("a shingle needs at least one word")

    def fingerprint(self, text: Column) -> Column:
        """Return the packed fingerprint of the full text."""
        words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD), 0)
        hashes = sort_array(bind_once(words, self._shingle_hashes))
        return bind_once(
            bind_once(bind_once(hashes, self._bin_minima), self._densified),
            self._packed,
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts from their fingerprints.

        The estimate is corrected for random collisions: the low bits of unrelated minima match
        with probability ``2 ** -bits``.
        """
        mismatches = aggregate(
            zip_with(left, right, lambda x, y: self._nonzero_fields(x.bitwiseXOR(y))),
            lit(0),
            lambda acc, count: acc + count,
        )
        similarity = 1 - mismatches / (self.bins * (1 - 2.0**-self.bits))
        return bind_once(
            similarity, lambda value: when(value < 0, 0.0).otherwise(value)
        )

    def _shingle_hashes(self, words: Column) -> Column:
        starts = sequence(lit(0), greatest(size(words) - self.shingle_words, lit(0)))
        return transform(
            starts,
            lambda start: xxhash64(
                lit(self.seed),
                *(get(words, start + i) for i in range(self.shingle_words)),
            ),
        )

    def _bin(self, shingle_hash: Column) -> Column:
        return shiftrightunsigned(shingle_hash, 65 - self.bins.bit_length())

    def _bin_minima(self, hashes: Column) -> Column:
        """Map each non-empty bin to its minimum hash.

        The top bits determine the bin, so the sorted hashes are already grouped by bin.
        """
        minima = F.filter(
            hashes,
            lambda value, i: ~self._bin(value).eqNullSafe(
                self._bin(get(hashes, i - 1))
            ),
        )
        return bind_once(
            minima, lambda mins: map_from_arrays(transform(mins, self._bin), mins)
        )

    def _densified(self, minima: Column) -> Column:
        """Return a value for every bin, filling empty bins from the first non-empty bin probed.

        Each bin has its own pseudorandom probe order, determined by hashing both bin indices. The
        copied value is rehashed with the empty bin's index; otherwise a single random collision in
        the low bits would repeat in every bin that copies it.
        """

        def fill_empty_bin(empty_bin: Column) -> Column:
            probes = transform(
                map_keys(minima),
                lambda bin_id: xxhash64(empty_bin, bin_id)
                .bitwiseAND(-self.bins)
                .bitwiseOR(bin_id),
            )
            source_bin = array_min(probes).bitwiseAND(self.bins - 1)
            return xxhash64(element_at(minima, source_bin), empty_bin)

        bin_ids = sequence(lit(0).cast("bigint"), lit(self.bins - 1))
        return transform(
            bin_ids,
            lambda bin_id: coalesce(
                try_element_at(minima, bin_id), fill_empty_bin(bin_id)
            ),
        )

    def _packed(self, values: Column) -> Column:
        fields_per_long = 64 // self.bits
        return transform(
            sequence(lit(0), lit(self.bins - 1), lit(fields_per_long)),
            lambda start: aggregate(
                F.slice(values, start + 1, fields_per_long),
                lit(0).cast("bigint"),
                lambda acc, value: shiftleft(acc, self.bits).bitwiseOR(
                    value.bitwiseAND((1 << self.bits) - 1)
                ),
            ),
        )

    def _nonzero_fields(self, packed: Column) -> Column:
        """Count the nonzero bit fields in a long by OR-ing each field into its lowest bit."""
        for step in range(self.bits.bit_length() - 1):
            packed = packed.bitwiseOR(shiftrightunsigned(packed, 1 << step))
        low_bit_mask = (
            -1 if self.bits == 1 else sum(1 << i for i in range(0, 64, self.bits))
        )
        return bit_count(packed.bitwiseAND(low_bit_mask))


def add_fingerprints(
    docs: DataFrame,
    fingerprinter: Fingerprinter = Fingerprinter(),
    text_col: str = "text",
) -> DataFrame:
    """Add a ``fingerprint`` column, preserving duplicate rows. Empty input gives empty output."""
    return docs.withColumn(
        "fingerprint", fingerprinter.fingerprint(text_or_empty(text_col))
    )


def as_hex(fingerprint: Column) -> Column:
    """Format a packed fingerprint as a lowercase hex string."""
    digits = transform(fingerprint, lambda packed: lpad(F.hex(packed), 16, "0"))
    return lower(array_join(digits, ""))
