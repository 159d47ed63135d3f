"""Test the CRF against brute-force enumeration and the toxicity tagger on synthetic insults."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from loadbay.llm import crf
from loadbay.llm.toxicity import (
    drop_toxic,
    tag_documents,
    train_from_documents,
    train_tagger,
)
from tests.llm.support import DOCS_SCHEMA, make_edge_case_documents, generate_text
from tests.support import to_sorted_tuples, get_physical_plan, rows_of

LABELS_SCHEMA = "doc_id long, toxic int"
TOKENS_SCHEMA = "tokens array<string>, tags array<boolean>"
# Made-up words used in place of real insults.
INSULTS = ["blorf", "snargle", "größling"]


def generate_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 60).split()
    for index in rng.sample(range(60), 3):
        words[index] = rng.choice(INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def tagger(frame):
    rows = [
        (n, generate_toxic_text(n) if n % 8 == 0 else generate_text(n, 60), "a")
        for n in range(400)
    ]
    rows += [
        (n, f"harmless {generate_toxic_text(0)} bystander w1 w{n}", "a")
        for n in range(400, 800, 8)
    ]
    labels = [(n, int(n % 8 == 0)) for n, _, _ in rows] + [
        (None, 1),
        (1, None),
        (8, 0),
        (9999, 1),
    ]
    return train_from_documents(
        frame(DOCS_SCHEMA, [*rows, (2, None, None)]), frame(LABELS_SCHEMA, labels)
    )


@pytest.mark.parametrize("length", [1, 2, 3, 6, 9])
@pytest.mark.parametrize("coupling", [-4.0, 0.0, 2.5])
def test_marginals_match_brute_force_enumeration(length, coupling):
    scores = np.random.default_rng(length).normal(0, 3, length)
    is_first = np.isin(np.arange(length), [0, 4, 5])
    tag_sequences = np.array(list(product([0, 1], repeat=length)))
    pairs = tag_sequences * np.roll(tag_sequences, 1, axis=1) * ~is_first
    weights = np.exp(tag_sequences @ scores + coupling * pairs.sum(axis=1))
    marginals = crf.forward_backward(scores, is_first, coupling)
    assert marginals.log_partition == pytest.approx(np.log(weights.sum()))
    assert marginals.tagged == pytest.approx(weights @ tag_sequences / weights.sum())
    assert marginals.both_tagged == pytest.approx(weights @ pairs / weights.sum())


def test_forward_backward_is_stable_on_long_chains_with_extreme_scores():
    scores = np.repeat([500.0, -500.0, 500.0], 100_000)
    marginals = crf.forward_backward(scores, np.arange(len(scores)) == 0, 20.0)
    assert np.array_equal(marginals.tagged > 0.5, scores > 0) and np.isfinite(
        marginals.log_partition
    )


def test_classifies_unseen_documents(frame, tagger):
    rows = [
        (n, generate_toxic_text(n) if n % 2 else generate_text(n, 60), "a")
        for n in range(1000, 1100)
    ]
    tagged_df = tag_documents(frame(DOCS_SCHEMA, rows), tagger)
    assert all((row.score >= 0.5) == row.doc_id % 2 for row in tagged_df.collect())
    assert "Exchange" not in get_physical_plan(tagged_df)


def test_spans_use_code_point_offsets(frame, tagger):
    texts = [
        "blorf",
        "😀 é w1 BLORF, snargle! w2 w3 Größling",
        f"{generate_text(5, 50_000)} blorf w1",
    ]
    tagged_df = tag_documents(
        frame(DOCS_SCHEMA, [(n, text, "a") for n, text in enumerate(texts)]), tagger
    )
    span_texts = [
        [row.text[s.start : s.end] for s in row.spans]
        for row in tagged_df.sort("doc_id").collect()
    ]
    assert span_texts == [["blorf"], ["BLORF, snargle", "Größling"], ["blorf"]]


def test_benign_words_from_near_duplicate_toxic_documents_are_not_flagged(
    frame, tagger
):
    docs_df = frame(DOCS_SCHEMA, [(1, "w1 harmless w2 bystander w3", "a")])
    assert tag_documents(docs_df, tagger).first().score < 0.1


def test_learns_toxic_bigrams_from_token_labels(frame):
    rows = [(None, None), (["a"], [True, False]), ([None], [True])]
    for seed in range(60):
        word_a, word_b = generate_text(seed, 2).split()
        rows += [
            ([word_a, "wet", "sock", word_b], [False, True, True, False]),
            ([word_a, "wet", word_b, "sock", word_a], [False] * 5),
        ]
    docs_df = frame(
        DOCS_SCHEMA,
        [(1, "you wet sock you", "a"), (2, "a wet dog and a sock too", "a")],
    )
    tagger = train_tagger(frame(TOKENS_SCHEMA, rows))
    adjacent, separated = tag_documents(docs_df, tagger).sort("doc_id").collect()
    assert [(span.start, span.end) for span in adjacent.spans] == [
        (4, 12)
    ] and not separated.spans


def test_preserves_edge_case_rows(frame, tagger):
    rows = make_edge_case_documents()
    docs_df = frame(
        DOCS_SCHEMA, [*rows, (None, generate_toxic_text(3), None)]
    ).withColumn("score", lit("clash"))
    assert rows_of(drop_toxic(docs_df, tagger)) == to_sorted_tuples(
        (*row, "clash") for row in rows
    )
    blank_df = tag_documents(docs_df.filter("doc_id <= 3 AND doc_id > 0"), tagger)
    assert rows_of(blank_df, "score", "spans") == [(0.0, ())] * 3
    assert drop_toxic(frame(DOCS_SCHEMA), tagger).count() == 0


def test_tagger_trained_on_empty_data_scores_zero(frame):
    untrained_tagger = train_from_documents(frame(DOCS_SCHEMA), frame(LABELS_SCHEMA))
    assert (
        tag_documents(frame(DOCS_SCHEMA, [(1, "blorf", "a")]), untrained_tagger)
        .first()
        .score
        == 0
    )


def test_learns_inflected_insults_and_tolerates_a_single_occurrence(frame):
    def generate_inflected_text(seed: int, length: int, num_insults: int) -> str:
        words = generate_text(seed, length).split()
        for index in random.Random(seed).sample(range(length), num_insults):
            words[index] = f"glum{seed}x{index}"
        return " ".join(words)

    def make_corpus(seeds: range) -> list[tuple]:
        return [
            (
                n,
                (
                    generate_inflected_text(n, 80, 4)
                    if n % 6 == 0
                    else generate_inflected_text(n, 400, n % 12 == 1)
                ),
                "a",
            )
            for n in seeds
        ]

    labels_df = frame(LABELS_SCHEMA, [(n, int(n % 6 == 0)) for n in range(360)])
    tagger = train_from_documents(
        frame(DOCS_SCHEMA, make_corpus(range(360))), labels_df
    )
    for row in tag_documents(
        frame(DOCS_SCHEMA, make_corpus(range(600, 660))), tagger
    ).collect():
        assert (row.score >= 0.5) == (row.doc_id % 6 == 0)
