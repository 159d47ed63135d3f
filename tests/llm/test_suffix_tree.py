"""Test the distributed suffix tree against an in-memory reference implementation."""

from __future__ import annotations

import math
import random
import time
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from loadbay.llm.batches import hash_words_fast
from loadbay.llm.suffix_tree import (
    INTERPOLATION_WEIGHTS,
    score_texts,
    train_suffix_tree,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    make_edge_case_documents,
    generate_text,
    tokenize,
)
from tests.support import to_sorted_tuples, rows_of, measure_shuffle

DEPTH, SHARE = 3, 0.002
STATE_COST = math.log(DEPTH / SHARE)


def generate_patterned_text(seed: int) -> str:
    """Generate a text in which the word after ``x`` depends on the word before ``x``."""
    rng = random.Random(seed)
    phrases = ["a x b", "c x d", "p q x r", *(f"w{n}" for n in range(12))]
    return " ".join([*rng.choices(phrases, k=25), f"rare{rng.randrange(400)}"])


def iter_token_contexts(text: str | None):
    tokens = [None, *tokenize(text), None]
    for position in range(1, len(tokens)):
        lengths = range(min(DEPTH, position) + 1)
        yield tokens[position], [
            tuple(tokens[position - length : position]) for length in lengths
        ]


class ReferenceSuffixTree:
    def __init__(self, texts: list[str | None], state_cost: float = STATE_COST) -> None:
        self.followers = defaultdict(Counter)
        self.shares = {}
        for text in texts:
            for token, contexts in iter_token_contexts(text):
                for context in contexts:
                    self.followers[context][token] += 1
        self.totals = defaultdict(
            int, {key: counts.total() for key, counts in self.followers.items()}
        )
        for context in sorted(self.followers, key=len)[1:]:
            if (total := self.totals[context]) >= 8:
                gain, weight = max(
                    (self.gain(context, weight), weight)
                    for weight in INTERPOLATION_WEIGHTS
                )
                if gain >= max(0.01 * total, state_cost):
                    self.shares[context] = weight

    def chance(self, token: str | None, context: tuple, left_out: int = 0) -> float:
        count = self.followers[context][token] - left_out
        total = self.totals[context] - left_out
        if not context:
            return (count + 1) / (total + len(self.followers[()]) + 1)
        weight = self.shares.get(context, 0)
        weighted_prob = weight and weight * count / total
        return weighted_prob + (1 - weight) * self.chance(token, context[1:], left_out)

    def gain(self, context: tuple, weight: float) -> float:
        leave_one_out_total = self.totals[context] - 1
        return sum(
            count
            * math.log(
                1
                - weight
                + weight
                * (count - 1)
                / leave_one_out_total
                / self.chance(token, context[1:], 1)
            )
            for token, count in self.followers[context].items()
        )

    def scores(self, text: str | None) -> tuple:
        tokens = list(iter_token_contexts(text))
        return (
            len(tokens),
            sum(token in self.followers[()] for token, _ in tokens),
            sum(math.log10(self.chance(token, ())) for token, _ in tokens),
            sum(
                math.log10(self.chance(token, contexts[-1]))
                for token, contexts in tokens
            ),
        )


TRAINING_ROWS = [(n, generate_patterned_text(n % 280), "a") for n in range(300)] + [
    (300, None, None)
]


@pytest.fixture(scope="module", params=[SHARE, 0.1, 1])
def tree(request, frame):
    docs_df = frame(DOCS_SCHEMA, TRAINING_ROWS).repartition(3)
    return train_suffix_tree(docs_df, DEPTH, request.param, state_cost=STATE_COST)


@pytest.fixture(scope="module")
def plain():
    return ReferenceSuffixTree([text for _, text, _ in TRAINING_ROWS])


@pytest.mark.parametrize("common_share", [0, 0.003, 2])
def test_scores_match_reference_for_each_token_lookup_strategy(
    frame, tree, plain, common_share
):
    rows = [
        *((n, generate_patterned_text(n), "a") for n in range(270, 310)),
        *make_edge_case_documents(),
    ]
    docs_df = frame(DOCS_SCHEMA, rows).withColumns(
        {"score": lit("clash"), "row_no": lit(1)}
    )
    expected = to_sorted_tuples(
        (doc_id, *plain.scores(text)) for doc_id, text, _ in rows
    )
    actual = rows_of(score_texts(docs_df, tree, common_share))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3:] for row in actual] == [
        pytest.approx(row[3:], rel=1e-9) for row in expected
    ]


def test_retains_only_informative_contexts(tree, plain):
    assert {("x",), ("a", "x"), ("q", "x")} <= plain.shares.keys()
    assert ("p", "q", "x") not in plain.shares and ("w1", "a") not in plain.shares
    cold_weights = [weight for (weight,) in rows_of(tree.cold_states, "own_share")]
    assert sorted([*filter(None, tree.states.own_shares), *cold_weights]) == sorted(
        plain.shares.values()
    )


def test_learns_context_at_min_count_regardless_of_relative_frequency(frame):
    texts = ["a b " * 1000] * 200 + ["seldom met"] * 8 + ["hardly ever"] * 7
    model = train_suffix_tree(
        frame(DOCS_SCHEMA, [(n, text, "a") for n, text in enumerate(texts)])
    )
    reference = ReferenceSuffixTree(texts, math.log(60_000))
    assert ("seldom",) in reference.shares and ("hardly",) not in reference.shares
    eval_texts = ["seldom met", "a seldom b", "seldom unseen", "hardly ever"]
    scores_df = score_texts(
        frame(DOCS_SCHEMA, [(n, text, "a") for n, text in enumerate(eval_texts)]), model
    )
    expected = [
        pytest.approx((n, *reference.scores(text)), rel=1e-9)
        for n, text in enumerate(eval_texts)
    ]
    assert rows_of(scores_df) == expected


def test_next_token_probabilities_sum_to_one(plain):
    for context in [(), ("x",), ("a", "x"), (None,)]:
        outcomes = [*plain.followers[()], "unseen"]
        assert sum(plain.chance(token, context) for token in outcomes) == pytest.approx(
            1
        )


def test_unseen_text_scores_above_baseline_unless_reversed(frame, tree):
    rows = [
        (1, generate_patterned_text(999), "a"),
        (2, " ".join(generate_patterned_text(999).split()[::-1]), "a"),
    ]
    original_row, reversed_row = (
        score_texts(frame(DOCS_SCHEMA, rows), tree).sort("doc_id").collect()
    )
    assert (
        original_row.score > original_row.base_score + 5
        and reversed_row.score < reversed_row.base_score
    )


def test_handles_empty_tables(frame, tree):
    assert score_texts(frame(DOCS_SCHEMA), tree).count() == 0
    empty_model = train_suffix_tree(frame(DOCS_SCHEMA))
    assert rows_of(
        score_texts(frame(DOCS_SCHEMA, [(1, "a b", None)]), empty_model)
    ) == [(1, 3, 0, 0.0, 0.0)]


def test_multi_pass_training_and_scoring_match_reference(frame, plain):
    model = train_suffix_tree(
        frame(DOCS_SCHEMA, TRAINING_ROWS), DEPTH, 0.1, state_cost=STATE_COST, waves=3
    )
    rows = [
        *((n, generate_patterned_text(n), "a") for n in range(270, 310)),
        *make_edge_case_documents(),
    ]
    expected = to_sorted_tuples(
        (doc_id, *plain.scores(text)) for doc_id, text, _ in rows
    )
    actual = rows_of(score_texts(frame(DOCS_SCHEMA, rows), model, 0.003, waves=2))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3:] for row in actual] == [
        pytest.approx(row[3:], rel=1e-9) for row in expected
    ]


def test_does_not_shuffle_counts_for_contexts_below_min_count(spark, frame):
    num_docs, words_per_doc = 100, 500
    docs_df = frame(
        DOCS_SCHEMA,
        [
            (n, generate_text(n, words_per_doc, vocabulary=10**9), "a")
            for n in range(num_docs)
        ],
    )
    shuffle_metrics = measure_shuffle(
        spark, lambda: train_suffix_tree(docs_df, 1, hot_share=0.1, waves=2)
    )
    # Counting a word and shuffling it as a token cost about 19 bytes. Reshuffling its count would add 5.
    assert 0 < shuffle_metrics.size < 21 * num_docs * words_per_doc


@pytest.mark.parametrize("hot_share", [0.001, 1])
def test_training_handles_edge_case_rows_and_words_at_min_count_boundary(
    frame, hot_share
):
    texts = ["eight x e"] * 8 + ["seven x s"] * 7 + ["eight x single"]
    texts += [f"a once{n} q x t" for n in range(9)] + [
        f"once{n} pair x u" for n in range(8)
    ]
    rows = [
        *TRAINING_ROWS,
        *make_edge_case_documents(),
        *((1, text, "a") for text in texts),
    ]
    docs_df = frame(DOCS_SCHEMA, rows)
    reference = ReferenceSuffixTree([text for _, text, _ in rows])
    assert {("eight", "x"), ("pair", "x")} <= reference.shares.keys()
    model = train_suffix_tree(docs_df, DEPTH, hot_share, state_cost=STATE_COST, waves=2)
    expected = to_sorted_tuples(
        (doc_id, *reference.scores(text)) for doc_id, text, _ in rows
    )
    actual = rows_of(score_texts(docs_df, model))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3:] for row in actual] == [
        pytest.approx(row[3:], rel=1e-9) for row in expected
    ]


def test_training_cleans_up_shuffle_files_and_intermediate_checkpoints(spark, frame):
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir.getPath()).rglob("shuffle_*.data")
        }

    def list_token_shuffle_files() -> set[Path]:
        return {
            file
            for file in list_shuffle_files() - existing_files
            if get_file_size(file) > 100_000
        }

    def get_file_size(file: Path) -> int:
        try:
            return file.stat().st_size
        except FileNotFoundError:
            return 0

    rng = random.Random(0)
    texts = [
        " ".join(f"w{rng.randrange(2000)}" for _ in range(500)) for _ in range(400)
    ]
    docs_df = frame(DOCS_SCHEMA, [(n, text, "a") for n, text in enumerate(texts)])
    existing_files = list_shuffle_files()
    existing_checkpoints = set(checkpoint_dir.glob("*_*"))
    train_suffix_tree(docs_df, hot_share=0.1)
    deadline = time.monotonic() + 5
    while list_token_shuffle_files() and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_token_shuffle_files()
    labels = {
        folder.name.rpartition("_")[0]
        for folder in set(checkpoint_dir.glob("*_*")) - existing_checkpoints
    }
    assert labels == {"contexts", "followers", "cold_states"}


def test_word_hashes_are_consistent_and_do_not_collide():
    affixes = ["x" * length for length in range(26)]
    variants = [
        prefix + char + suffix
        for prefix in affixes
        for char in "xXyéÉ\0"
        for suffix in affixes
    ]
    permutations = [
        "12345678abcdefghABCDEFGI",
        "12345678ABCDEFGIabcdefgh",
        "abcdefgh12345678ABCDEFGI",
    ]
    texts = ["", " ".join(variants), "\t\n", "\r".join(permutations), "x"]
    hashes, offsets = hash_words_fast(pa.array(texts))
    words = [word for text in texts for word in tokenize(text)]
    assert list(offsets[1:] - offsets[:-1]) == [len(tokenize(text)) for text in texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))
