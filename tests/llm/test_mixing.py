"""Test golden-ratio source mixing against targets computed by iterative redistribution."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from loadbay.llm.mixing import assign_cyclic_weights, mix_sources
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_runs_in_jvm,
    make_edge_case_documents,
    generate_text,
    tokenize,
)
from tests.support import rows_of

WEIGHTS = {"B": 1, "a": 2, "b": 3, "hot": 1, "é": 2, None: 3}
COUNTS = {"B": 40, "a": 3, "b": 22, "hot": 300, "é": 60, None: 50}
ROWS = [
    (n, generate_text(n, 20 + n % 61), name)
    for n, name in enumerate(Counter(COUNTS).elements())
]
BLOCK_SIZE = 16


def redistribute_capped_shares(sizes: Counter, weights: dict) -> dict:
    capped: dict = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        scale = (sizes.total() - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            name: 3 * sizes[name]
            for name in uncapped
            if scale * uncapped[name] > 3 * sizes[name]
        }
        if not over_cap:
            return capped | {name: scale * weight for name, weight in uncapped.items()}
        capped |= over_cap


def mixed(docs_df):
    return mix_sources(
        docs_df, assign_cyclic_weights(docs_df, (1, 2, 3)), block_words=BLOCK_SIZE
    )


@pytest.fixture(scope="module")
def mixture(spark, stored):
    return mixed(stored(DOCS_SCHEMA, ROWS).load(spark))


def test_source_usage_is_within_three_blocks_of_capped_targets(mixture):
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in ROWS:
        sizes[source] += len(tokenize(text))
    targets = redistribute_capped_shares(sizes, WEIGHTS)
    assert targets["a"] == 3 * sizes["a"] and targets["b"] == 3 * sizes["b"]
    usage = mixture.usage().collect()
    assert sorted(row.doc_id for row in usage) == list(range(len(ROWS)))
    for row in usage:
        assert (row.source_size, row.target) == pytest.approx(
            (sizes[row.source], targets[row.source])
        )
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - targets[source]) <= 3 * BLOCK_SIZE
        for source in sizes
    )
    assert_runs_in_jvm(mixture.usage())


def test_slots_are_full_and_slot_ranges_match_target_proportions(mixture):
    slots = defaultdict(list)
    for piece in mixture.pieces.sort("slot", "offset").collect():
        assert piece.offset == sum(previous.length for previous in slots[piece.slot])
        slots[piece.slot].append(piece)
    assert all(
        len({piece.source for piece in pieces}) == 1 for pieces in slots.values()
    )
    assert (
        sum(
            sum(piece.length for piece in pieces) != BLOCK_SIZE
            for pieces in slots.values()
        )
        <= 2
    )
    targets = dict(mixture.targets.select("source", "target").collect())
    for start in (0, 333, 1000):
        source_counts = Counter(
            slots[slot][0].source for slot in range(start, start + 100)
        )
        for source, target in targets.items():
            assert (
                abs(source_counts[source] - 100 * target / sum(targets.values())) <= 3
            )


def test_usage_is_independent_of_row_order_and_partitioning(mixture, frame):
    reordered = mixed(frame(DOCS_SCHEMA, ROWS[::-1]).repartition(3))
    assert rows_of(reordered.usage()) == rows_of(mixture.usage())


def test_document_repeat_counts_match_usage(mixture):
    copies = {
        row.doc_id: int(row.taken / row.size + 0.5) for row in mixture.usage().collect()
    }
    assert rows_of(mixture.documents()) == [
        row for row in ROWS for _ in range(copies[row[0]])
    ]
    assert_runs_in_jvm(mixture.documents())


def test_handles_edge_case_rows_and_zero_or_missing_weights(frame):
    conflicting_columns = {
        name: lit(name) for name in ("size", "identity", "row_no", "copies")
    }
    docs_df = frame(DOCS_SCHEMA, make_edge_case_documents()).withColumns(
        conflicting_columns
    )
    weights_df = frame(
        "source string, weight double", [("a", 1.0), ("b", 0.0), ("c", 1.0)]
    )
    mixture = mix_sources(docs_df, weights_df)
    usage = mixture.usage().collect()
    assert Counter((row.doc_id, row.size) for row in usage) == Counter(
        (doc_id, len(tokenize(text))) for doc_id, text, _ in make_edge_case_documents()
    )
    assert {(row.target, row.taken) for row in usage if row.source in ("b", None)} == {
        (0, 0)
    }
    assert all(row.taken <= 3 * row.size for row in usage)
    resampled_df = mixture.documents()
    assert resampled_df.columns == docs_df.columns
    assert 6 <= resampled_df.filter("doc_id = 7").count() <= 9


@pytest.mark.parametrize("rows", [[], [(1, None, "a")]])
def test_corpus_without_words_returns_empty_mixture(frame, rows):
    mixture = mixed(frame(DOCS_SCHEMA, rows))
    assert rows_of(mixture.usage()) == [(1, 0, 0, 0.0, 0, "a")][: len(rows)]
    assert mixture.documents().count() == 0
