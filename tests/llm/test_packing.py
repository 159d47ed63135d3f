"""Test tokenization, chunking and packing against the tokenizer and a reference packing rule."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from loadbay.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
    pack_pieces,
    plan_bins,
)
from loadbay.llm.tables import TOKENIZER_FILE, tokenizer_path
from loadbay.llm.tokens import TokenEncoder
from tests.llm.support import DOCS_SCHEMA, make_edge_case_documents, generate_text
from tests.support import rows_of

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\xa0",
    " ",
    "\x85",
    "\x1c",
    "the",
    "'s",
    "é",
    "12",
    "!",
    "😀",
]


@cache
def encoders(name: str) -> tuple[Tokenizer, TokenEncoder]:
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), TokenEncoder(tokenizer_json)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"]), max_size=12).map(
            "".join
        )
    )
)
def test_cached_chunk_encoding_matches_full_text_tokenization(name, texts):
    tokenizer, encoder = encoders(name)
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(token_ids, offsets[1:])[:-1]] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 12), max_size=80))
def test_each_placement_minimizes_sum_of_squares(sizes):
    packer, gaps = SumOfSquaresPacker(12), []

    def sum_of_squares(bin_id: int, size: int) -> int:
        new_gaps = [gap - size * (n == bin_id) for n, gap in enumerate([*gaps, 12])]
        return sum(count**2 for gap, count in Counter(new_gaps).items() if 0 < gap < 12)

    for size in sizes:
        min_cost = min(
            sum_of_squares(n, size) for n, gap in enumerate([*gaps, 12]) if gap >= size
        )
        bin_id, offset = packer.place(size)
        assert sum_of_squares(bin_id, size) == min_cost
        gaps += [12] * (bin_id == len(gaps))
        assert offset == 12 - gaps[bin_id] and size <= gaps[bin_id]
        gaps[bin_id] -= size


def count_single_pass_bins(sizes: list[int], capacity: int) -> int:
    packer = SumOfSquaresPacker(capacity)
    return len({packer.place(size)[0] for size in sizes})


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=300))
def test_repacking_keeps_offsets_contiguous_and_never_adds_bins(sizes):
    bin_loads = defaultdict(int)
    for bin_id, offset, size in sorted(
        zip(*plan_bins(np.array(sizes, np.int64), 30), sizes)
    ):
        assert offset == bin_loads[bin_id] <= 30 - size
        bin_loads[bin_id] += size
    assert sorted(bin_loads) == list(range(len(bin_loads)))
    assert len(bin_loads) <= count_single_pass_bins(sizes, 30)


def test_repacking_reclaims_most_unused_capacity():
    samples = (
        np.random.default_rng(0).lognormal(6.5, 1, 3000).astype(np.int64) % 2048 + 1
    )
    sizes = np.sort(samples)[::-1]
    lower_bound = sizes.sum() / 2048
    excess_bins = plan_bins(sizes, 2048)[0].max() + 1 - lower_bound
    assert (
        excess_bins < (count_single_pass_bins(sizes.tolist(), 2048) - lower_bound) / 2
    )


def test_packer_handles_multiple_record_batches(spark):
    pieces_df = spark.range(25_000).withColumn("length", col("id") % 63 + 1)
    packed_df = pack_pieces(pieces_df, packers=1, capacity=64)
    sequence_lengths = defaultdict(int)
    seen_ids = set()
    for sequence_id, offset, row_id in rows_of(
        packed_df, "sequence_id", "offset", "id"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += row_id % 63 + 1
        seen_ids.add(row_id)
    assert max(sequence_lengths.values()) == 64 and len(seen_ids) == 25_000


def test_edge_case_documents_round_trip_through_packed_sequences(frame):
    rows = [
        *make_edge_case_documents(),
        *((n, "a" + " a" * n, "edge") for n in (125, 126, 127, 254, 255)),
    ]
    rows += [(1000 + n, generate_text(n, n % 70), "plain") for n in range(300)]
    packed_df = pack_documents(
        frame(DOCS_SCHEMA, rows).withColumn("length", lit(0)), tokenizer_path(), 128
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) == 4 * 128

    actual = Counter()
    for piece in packed_df.collect():
        assert (
            sequences[piece.sequence_id][4 * piece.offset :][: 4 * piece.length]
            == piece.ids
        )
        actual[
            piece.doc_id,
            piece.piece,
            piece.start,
            tuple(np.frombuffer(piece.ids, "<u4")),
        ] += 1
    expected = Counter()
    for doc_id, text, _ in rows:
        token_ids = [
            *encoders(TOKENIZER_FILE)[0]
            .encode(text or "", add_special_tokens=False)
            .ids,
            0,
        ]
        boundaries = [
            0,
            *range((len(token_ids) - 1) % 128 + 1, len(token_ids) + 1, 128),
        ]
        expected.update(
            (doc_id, n, start, tuple(token_ids[start:end]))
            for n, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
        )
    assert actual == expected


def test_balances_duplicate_rows_across_packers_with_high_utilization(frame):
    rng = random.Random(0)
    lengths = [rng.randint(1, 64) for _ in range(6000)] + [16] * 3000
    pieces_df = frame(
        "length long, offset string, row string", [(n, "old", "kept") for n in lengths]
    )
    packed_df = pack_pieces(pieces_df, packers=3, capacity=64)
    assert packed_df.columns == ["length", "row", "sequence_id", "offset"]
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in rows_of(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) == 64 and sum(
        sequence_lengths.values()
    ) == sum(lengths)
    assert len(sequence_lengths) < 1.03 * sum(lengths) / 64
    assert (
        min(Counter(seq_id % 3 for seq_id in sequence_lengths).values())
        > len(sequence_lengths) / 4
    )


def test_empty_input_returns_no_rows(frame):
    assert pack_documents(frame(DOCS_SCHEMA), tokenizer_path()).count() == 0
