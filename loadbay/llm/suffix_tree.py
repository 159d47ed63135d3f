"""Text scoring with a word-level probabilistic suffix tree.

See Ron, Singer and Tishby, "The Power of Amnesia" (1996). Texts are split on whitespace, with ASCII
letters lowercased and one end-of-text token appended. Words are compared by 64-bit hashes.

A *state* is a context: the last few tokens before a position, or fewer at the start of a text.
States that precede a given fraction of all tokens are *hot*. There are few of them, so every task
holds their structure in memory. Their follower (next-token) counts are materialized in a table
sharded by word, and rare tokens are shuffled to those shards for scoring.

All other states are *cold*. They are materialized in a table of any size, keyed by context hash. A
*branch* is the subtree rooted at a cold state with a hot parent. It covers less than ``hot_share``
of the tokens and is fitted in one task. A token's probability is that in its longest hot state,
times a *lift* for each retained cold state before it: that state's probability over its parent's.

A token with its context is several times larger than the word alone. Texts are therefore stored as
plain word codes, and their tokens are shuffled in sequential *waves*, each cleaning up its shuffle
files before the next starts. A wave processes a range of *buckets*. Contexts are bucketed by their
last word, so a branch never spans buckets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, octet_length, shiftrightunsigned
from pyspark.sql.types import StructType

from loadbay.functions.names import column
from loadbay.llm.batches import (
    HashTable,
    split_batches,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    splitmix64,
    run_start_mask,
    hash_words_fast,
)
from loadbay.llm.frames import (
    num_partitions_for,
    get_shuffle_partitions,
    stored_for_now,
    materialize_and_clean_shuffles,
    text_or_empty,
)
from loadbay.llm.parcels import (
    PARCEL_SCHEMA,
    iter_parcels,
    coalesce_into_parcels,
    sharded_lookup,
    decode_parcels,
    encode_parcels,
)

# Candidate weights for interpolating a state's own counts with its parent's distribution.
INTERPOLATION_WEIGHTS = np.array(
    [0.01, 0.03, 0.06, 0.12, 0.2, 0.3, 0.45, 0.6, 0.75, 0.88, 0.95, 0.99]
)

_ROOT = 0
# End-of-text token. Within a context it marks the start of a text.
_BOUNDARY = np.uint64(1)
# Sentinel that never occurs in a text.
_NO_WORD = np.uint64(0)
_COUNTING_BLOCK_BYTES = 4 << 20
_TEXT_BYTES_PER_SHUFFLED_TOKEN = 8
_TOKENS_PER_SHARD = 4_000_000
_TOKENS_PER_BRANCH_SHARD = 1_000_000
_TOKENS_PER_WAVE = 32_000_000
# Every wave scans all word codes, so the number of waves must not grow with the corpus.
_MAX_WAVES = 8
_NUM_BUCKETS = 64
# Fibonacci hashing constant: 2 ** 64 over the golden ratio, whose multiples spread most evenly.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIN_CONTEXT_COUNT = 8
# By default, a state's gain must cover the cost of identifying it among this many states per level.
_NAMES_PER_LEVEL = 20_000
# Words with at least this fraction of the tokens are encoded by rank, and all others by hash.
_RANKED_SHARE = 5e-7
# Right shift that maps a key to its Bloom filter cell.
_BLOOM_SHIFT = 45


@dataclass(frozen=True)
class HotStates:
    """The hot states, as parallel arrays indexed by state ID. State 0 is the empty context.

    ``words`` holds a state's earliest word, as a hash or, in a trained tree, as a code.
    ``suffixes[n]`` holds a state's suffix of ``n + 1`` tokens, or 0 if the state is shorter.
    ``totals`` counts the tokens after each state. ``own_shares`` is the interpolation weight of its
    own counts against its parent's distribution, and is 0 for a pruned state.
    """

    words: np.ndarray
    suffixes: np.ndarray
    totals: np.ndarray
    own_shares: np.ndarray
    vocabulary_size: int = 0

    @cached_property
    def longest_retained(self) -> np.ndarray:
        """Map each state to its longest retained suffix."""
        longest = np.zeros(len(self.totals), np.int32)
        for suffix in self.suffixes:
            longest = np.where(self.own_shares[suffix] > 0, suffix, longest)
        return longest

    @cached_property
    def _numbers(self) -> HashTable:
        state_ids = np.arange(1, len(self.totals), dtype=np.int32)
        lengths = self.lengths[1:]
        parents = np.where(lengths > 1, self.suffixes[lengths - 2, state_ids], _ROOT)
        return HashTable(_pair_keys(self.words[1:], parents), state_ids)

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.count_nonzero(self.suffixes, axis=0).astype(np.int32)

    def before(self, tokens: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the longest hot state preceding the token at each position."""
        states = np.zeros(len(positions), np.int32)
        idx = np.arange(len(positions))
        matches = states
        for length in range(1, len(self.suffixes) + 1):
            matches = self._numbers[
                _pair_keys(tokens.take(positions - length, mode="wrap"), matches)
            ]
            active = np.flatnonzero(matches > 0)
            idx = idx[active]
            positions = positions[active]
            matches = matches[active]
            states[idx] = matches
        return states

    def root_chance(
        self, counts: np.ndarray, left_out: int | np.ndarray = 0
    ) -> np.ndarray:
        """Return add-one smoothed unigram probabilities, with one outcome for all unseen words."""
        return (counts + 1 - left_out) / (
            self.totals[_ROOT] + self.vocabulary_size + 1 - left_out
        )


@dataclass(frozen=True)
class WordCodes:
    """Dictionary-encodes the hashes in ``ranked`` by index. Any other hash is its own code."""

    ranked: np.ndarray
    counts: np.ndarray

    @cached_property
    def _ranks(self) -> HashTable:
        return HashTable(self.ranked, np.arange(len(self.ranked), dtype=np.uint64))

    def encode(self, words: np.ndarray) -> np.ndarray:
        words = words.view(np.uint64)
        ranks = self._ranks[words]
        return np.where(ranks > 0, ranks, words)

    def count(self, codes: np.ndarray) -> np.ndarray:
        """Return the training count of ranked words, and 0 for reserved and unranked ones."""
        codes = codes.view(np.uint64)
        return self.counts[
            np.where(codes < len(self.counts), codes, _NO_WORD).view(np.int64)
        ]


_UNRANKED = WordCodes(np.array([_NO_WORD]), np.array([0]))


class _BloomFilter:
    """A single-hash Bloom filter of 2 ** 25 bits over a column, to filter tokens before a shuffle.

    There are no false negatives. A false positive shuffles an extra token but changes no result.
    """

    def __init__(self, rows: DataFrame, name: str) -> None:
        cells = (
            rows.groupBy(shiftrightunsigned(name, _BLOOM_SHIFT).alias("cell"))
            .agg(expr(f"bit_or(shiftleft(1L, int({name} & 63)))").alias("bits"))
            .toArrow()
        )
        self._bits = np.zeros(1 << (64 - _BLOOM_SHIFT), np.uint64)
        self._bits[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        return (
            self._bits[(hashes >> _BLOOM_SHIFT).view(np.int64)] >> (hashes & 63)
        ) & 1 > 0


@dataclass(frozen=True)
class SuffixTree:
    """A trained probabilistic suffix tree.

    ``followers`` holds parcels of (word, hot state, count), with all of a word's entries in one.

    ``cold_parcels`` holds parcels of (word code, count, parent probability, branch), sharded by
    bucket. Each retained cold state starts with a header entry of (``_NO_WORD``, key, interpolation
    weight, branch). Its followers come next, with their probabilities in the parent state. A
    probability of 0 stands for the root probability computed from ``codes.count``.
    """

    states: HotStates
    followers: DataFrame
    cold_parcels: DataFrame
    codes: WordCodes

    @property
    def cold_states(self) -> DataFrame:
        """The ``key``, ``branch`` and ``own_share`` of each retained cold state."""

        def extract_headers(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in split_batches(batches, "data"):
                columns = decode_parcels(block.to_pylist(), 4)
                _, keys, weights, branches = columns.view(np.int64)[
                    :, columns[0] == _NO_WORD
                ]
                weights = weights.view(np.float64)
                yield pa.record_batch(
                    {"key": keys, "branch": branches, "own_share": weights}
                )

        return self.cold_parcels.mapInArrow(
            extract_headers, "key long, branch long, own_share double"
        )

    @property
    def train_tokens(self) -> int:
        return int(self.states.totals[_ROOT])


class _FollowerCounts:
    """Follower counts for a subset of words, flattened to one entry per (word, state) pair."""

    def __init__(
        self,
        tree: HotStates,
        words: np.ndarray,
        states: np.ndarray,
        counts: np.ndarray,
        codes: WordCodes = _UNRANKED,
    ) -> None:
        self.tree = tree
        self.words = words
        self.states = states
        self.counts = counts
        self._codes = codes

    @cached_property
    def _counts(self) -> HashTable:
        return HashTable(_pair_keys(self.words, self.states), self.counts)

    def count(self, words: np.ndarray, states: np.ndarray) -> np.ndarray:
        return self._counts[_pair_keys(words, states)]

    def root_count(self, words: np.ndarray) -> np.ndarray:
        """Return unigram counts. Ranked words are read from the word codes and need no entry."""
        counts = self._codes.count(words)
        unranked = np.flatnonzero(counts == 0)
        counts[unranked] = self.count(words[unranked], np.full(len(unranked), _ROOT))
        return counts

    def chance(
        self, words: np.ndarray, states: np.ndarray, left_out: int | np.ndarray = 0
    ) -> np.ndarray:
        """Interpolate probabilities from the root to each state, holding out ``left_out`` counts.

        If ``left_out`` is a column vector, return one row of probabilities for each value.
        """
        tree = self.tree
        probs = tree.root_chance(self.root_count(words), left_out)
        for suffixes in tree.suffixes:
            idx = np.flatnonzero((tree.own_shares[suffixes] > 0)[states])
            suffix = suffixes[states[idx]]
            weight = tree.own_shares[suffix]
            total = tree.totals[suffix]
            empirical_probs = (self.count(words[idx], suffix) - left_out) / (
                total - left_out
            )
            probs[..., idx] = weight * empirical_probs + (1 - weight) * probs.take(
                idx, axis=-1
            )
        return probs


class _TrainingFollowerCounts(_FollowerCounts):
    """Follower counts for training tokens, where a missing pair has an implicit count of 1."""

    def count(self, words: np.ndarray, states: np.ndarray) -> np.ndarray:
        return np.maximum(super().count(words, states), 1)


@dataclass(frozen=True)
class _DivergenceTest:
    """The pruning criterion for both hot and cold states."""

    min_divergence: float
    state_cost: float

    def own_shares(self, gains: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Return each state's best interpolation weight, or 0 if its gain is too small."""
        min_gain = np.maximum(self.min_divergence * totals, self.state_cost)
        return np.where(
            gains.max(axis=1) >= min_gain,
            INTERPOLATION_WEIGHTS[gains.argmax(axis=1)],
            0,
        )


def train_suffix_tree(
    docs: DataFrame,
    max_depth: int = 3,
    hot_share: float = 5e-5,
    min_divergence: float = 0.01,
    text_col: str = "text",
    state_cost: float | None = None,
    waves: int | None = None,
) -> SuffixTree:
    """Train a suffix tree on every token of every text.

    Every context of up to ``max_depth`` tokens that occurs at least eight times is tested. Level by
    level, its counts are interpolated with its parent's distribution, using the weight that
    maximizes the leave-one-out likelihood. It is retained if its leave-one-out divergence from its
    parent is at least ``min_divergence`` nats per token and at least ``state_cost`` in total, which
    defaults to ``log(20,000 * max_depth)``. A pruned state inherits its parent's distribution, and
    longer contexts below it are still tested.

    ``hot_share`` is the frequency threshold for the states that every task holds. More ``waves``
    use less disk but take longer; the default is one to eight, depending on corpus size. Neither
    setting affects the scores.

    Duplicate rows count as often as they occur, and a null or blank text is one end-of-text token.
    A tree trained on no rows treats every word as unseen, with probability 1.
    """
    if max_depth < 1 or not 0 < hot_share <= 1:
        raise ValueError("max_depth must be positive and hot_share in (0, 1]")
    if state_cost is None:
        state_cost = math.log(_NAMES_PER_LEVEL * max_depth)
    criterion = _DivergenceTest(min_divergence, state_cost)
    texts = docs.select(text_or_empty(text_col).alias("text"))
    states, num_tokens = _find_hot_states(texts, max_depth, hot_share)
    wave_buckets = _plan_waves(num_tokens, waves)
    num_shards = _num_shards(docs, num_tokens)
    followers = materialize_and_clean_shuffles(
        _count_followers(texts, states, num_shards), "followers"
    )
    totals, distinct_counts = _sum_per_state(
        followers, states, 2, _token_and_word_counts
    ).T.copy()
    states = replace(states, totals=totals, vocabulary_size=int(distinct_counts[_ROOT]))
    for length in range(1, max_depth + 1):
        is_candidate = (totals >= _MIN_CONTEXT_COUNT) & (states.lengths == length)
        weights = criterion.own_shares(
            _held_out_gains(followers, states, is_candidate), totals
        )
        states = replace(
            states, own_shares=np.where(is_candidate, weights, states.own_shares)
        )
    codes = _build_word_codes(followers, num_tokens)
    states = replace(states, words=codes.encode(states.words))
    with stored_for_now(_encode_texts(texts, codes), "coded_texts") as encoded_texts:
        fitted_waves = [
            _fit_cold_states(
                encoded_texts, buckets, states, followers, codes, num_shards, criterion
            )
            for buckets in wave_buckets
        ]
        cold_parcels = _materialize_waves(fitted_waves, "cold_states")
    return SuffixTree(states, followers, cold_parcels, codes)


def score_texts(
    docs: DataFrame,
    tree: SuffixTree,
    common_share: float = 5e-7,
    id_col: str = "doc_id",
    text_col: str = "text",
    waves: int | None = None,
) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, base_score, score`` for every row.

    ``score`` is the text's log10 probability, with each token conditioned on the longest retained
    state before it. ``base_score`` is the same under the root (unigram) distribution, and
    ``n_known`` counts tokens seen in training.

    Pairs of hot state and word with at least ``common_share`` of the training tokens, of which each
    level has at most ``1 / common_share``, are scored map-side. This keeps all hot keys out of the
    shuffle. The other tokens are shuffled to the shard with their word's counts. The result doesn't
    depend on ``common_share``. Tokens after a retained cold state are also shuffled to its branch
    to compute their lifts. Both shuffles run in ``waves``, as in training.

    A null or blank text is one end-of-text token. Rows are scored independently, even with a null
    or duplicate ID. Other columns are dropped, and empty input produces empty output.
    """
    texts = docs.select(
        column(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_tokens = max(tree.train_tokens, total_bytes // _TEXT_BYTES_PER_SHUFFLED_TOKEN)
    wave_buckets = _plan_waves(num_tokens, waves)
    num_shards = num_partitions_for(_num_shards(docs, num_tokens), len(wave_buckets))
    num_word_shards = num_shards * len(wave_buckets)
    common_scores = _score_common_tokens(texts, tree, common_share, num_word_shards)
    partial_scores = materialize_and_clean_shuffles(common_scores, "part_scores")
    sharded_counts = _partition_counts(
        tree.followers, tree.states, tree.codes, num_word_shards
    )
    with stored_for_now(sharded_counts, "counts") as counts:
        rare_waves = [
            _score_rare_tokens(partial_scores, wave, tree, counts, num_shards)
            for wave in range(len(wave_buckets))
        ]
        rare_scores = _row_totals(
            rare_waves, num_shards, "n_known", "base_score", "score"
        )
    retained_filter = _BloomFilter(tree.cold_states, "key")
    cold_waves = [
        _score_cold_tokens(partial_scores, buckets, tree, retained_filter, num_shards)
        for buckets in wave_buckets
    ]
    sum_cols = ("n_tokens", "n_known", "base_score", "score")
    n_known = col("n_known").cast("bigint")
    return (
        partial_scores.select("row_no", *sum_cols)
        .unionByName(
            rare_scores.withColumn("n_known", n_known), allowMissingColumns=True
        )
        .unionByName(
            _row_totals(cold_waves, num_shards, "score"), allowMissingColumns=True
        )
        .groupBy("row_no")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .join(partial_scores.select("row_no", "doc_id"), "row_no")
        .select("doc_id", *sum_cols)
    )


def _num_shards(docs: DataFrame, num_tokens: int) -> int:
    return max(
        get_shuffle_partitions(docs), num_partitions_for(num_tokens, _TOKENS_PER_SHARD)
    )


def _plan_waves(num_tokens: int, waves: int | None) -> list[range]:
    """Return the range of buckets that each wave processes."""
    if waves is None:
        waves = min(num_partitions_for(num_tokens, _TOKENS_PER_WAVE), _MAX_WAVES)
    if not 1 <= waves <= _NUM_BUCKETS:
        raise ValueError(f"waves must be from 1 to {_NUM_BUCKETS}")
    return [
        range(*bounds)
        for bounds in pairwise(_NUM_BUCKETS * n // waves for n in range(waves + 1))
    ]


def _bucket_ids(last_words: np.ndarray) -> np.ndarray:
    return (last_words * _HASH_MULTIPLIER // np.uint64(2**64 // _NUM_BUCKETS)).view(
        np.int64
    )


def _materialize_waves(waves: list[DataFrame], label: str) -> DataFrame:
    """Materialize waves sequentially, so only one has shuffle files at a time, and union them."""
    return reduce(
        DataFrame.union, [materialize_and_clean_shuffles(df, label) for df in waves]
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = hash_words_fast(texts)
    return np.insert(words, offsets[1:], _BOUNDARY), offsets + np.arange(len(offsets))


def _encode_texts(texts: DataFrame, codes: WordCodes) -> DataFrame:
    """Encode each block of texts as one parcel of word codes, in token order."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, "text"):
            words = codes.encode(_tokenize(block["text"])[0])
            yield encode_parcels(words, 1, words)

    return texts.mapInArrow(encode, PARCEL_SCHEMA)


def _decode_wave_tokens(parcel: dict, buckets: range) -> tuple[np.ndarray, np.ndarray]:
    """Return a text block's word codes and the positions whose contexts fall in ``buckets``."""
    (words,) = decode_parcels([parcel], 1)
    bucket_ids = _bucket_ids(words)
    return words, np.flatnonzero(
        np.roll((bucket_ids >= buckets.start) & (bucket_ids < buckets.stop), 1)
    )


def _pair_keys(words: np.ndarray, states: np.ndarray) -> np.ndarray:
    keys = np.multiply(states, _HASH_MULTIPLIER, dtype=np.uint64, casting="unsafe")
    keys += words.view(np.uint64)
    return keys


def _find_hot_states(
    texts: DataFrame, max_depth: int, hot_share: float
) -> tuple[HotStates, int]:
    """Return the hot states and the total token count.

    The states include every context with ``hot_share`` of the tokens, and number at most
    ``2 / hot_share`` per level. Each block reports only the count in excess of ``hot_share / 2`` of
    its own tokens, which bounds the undercount at that fraction. Exact counts are computed later.
    """

    def emit_excess_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        col_names = ["key", "parent", "word", "length", "excess"]
        for block in split_batches(batches, "text", block_bytes=_COUNTING_BLOCK_BYTES):
            tokens, _ = _tokenize(block["text"])
            yield pa.record_batch([[0], [0], [0], [0], [len(tokens)]], col_names)
            positions, parents = np.arange(len(tokens)), np.zeros(
                len(tokens), np.uint64
            )
            for length in range(1, max_depth + 1):
                earliest_words = tokens[positions - length]
                keys = _child_keys(parents, earliest_words)
                unique_idx, context_ids = _factorize(keys)
                counts = np.bincount(context_ids) - int(hot_share / 2 * len(tokens))
                unique_idx = unique_idx[counts > 0]
                columns = [
                    arr[unique_idx].view(np.int64)
                    for arr in (keys, parents, earliest_words)
                ]
                lengths = np.full(len(unique_idx), length)
                yield pa.record_batch(
                    [*columns, lengths, counts[counts > 0]], col_names
                )
                # Extend only frequent contexts, since none occurs more often than its parent.
                active = np.flatnonzero(
                    (counts > 0)[context_ids] & (earliest_words != _BOUNDARY)
                )
                positions, parents = positions[active], keys[active]

    excess_counts = materialize_and_clean_shuffles(
        texts.mapInArrow(
            emit_excess_counts,
            "key long, parent long, word long, length long, excess long",
        )
        .groupBy("key", "parent", "word", "length")
        .agg(F.sum("excess").alias("excess")),
        "contexts",
    )
    num_tokens = excess_counts.where("length = 0").agg(F.sum("excess")).first()[0] or 0
    hot_contexts = excess_counts.where(
        (col("length") > 0) & (col("excess") >= hot_share / 2 * num_tokens)
    ).toArrow()
    hot_contexts = hot_contexts.sort_by("key")
    keys, parent_keys = (
        hot_contexts[name].to_numpy().view(np.uint64) for name in ("key", "parent")
    )
    state_ids = np.arange(len(keys) + 1, dtype=np.int32)
    parents = np.append(_ROOT, HashTable(keys, state_ids[1:])[parent_keys])
    suffixes = np.zeros((max_depth, len(state_ids)), np.int32)
    for level in range(max_depth):
        level_states = state_ids[1:][hot_contexts["length"].to_numpy() == level + 1]
        suffixes[:, level_states] = suffixes[:, parents[level_states]]
        suffixes[level, level_states] = level_states
    words = np.append(_NO_WORD, hot_contexts["word"].to_numpy().view(np.uint64))
    return (
        HotStates(words, suffixes, np.zeros(len(state_ids)), np.zeros(len(state_ids))),
        num_tokens,
    )


def _count_followers(texts: DataFrame, tree: HotStates, num_shards: int) -> DataFrame:
    """Count each word after its longest hot state, then roll the counts up to shorter states.

    To limit skew, a word that is itself a hot state is pre-aggregated by (word, state), so even the
    most frequent one sends at most one row per state to its shard. Any other word has less than
    ``hot_share`` of the tokens, like a branch, and is shuffled by word, which is more compact.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, "text", block_bytes=_COUNTING_BLOCK_BYTES):
            tokens, _ = _tokenize(block["text"])
            states = tree.before(tokens, np.arange(len(tokens)))
            keys = _pair_keys(tokens, states)
            idx, pair_ids = _factorize(keys)
            words = tokens[idx]
            is_hot = np.roll(states, -1)[idx] != _ROOT
            keys = np.where(is_hot, keys[idx], words)
            yield encode_parcels(
                keys, num_shards, words, states[idx], np.bincount(pair_ids), sort_by=[0]
            )

    def merge_counts(shard: pa.Table) -> pa.Table:
        words, states, counts = decode_parcels(shard.to_pylist(), 3)
        idx, pair_ids = _factorize(_pair_keys(words, states))
        sums = np.bincount(pair_ids, counts)
        return pa.table(
            encode_parcels(
                words[idx], num_shards, words[idx], states[idx], sums, sort_by=[0]
            )
        )

    def roll_up(shard: pa.Table) -> pa.Table:
        words, states, counts = decode_parcels(shard.to_pylist(), 3).view(np.int64)
        word_ids, words = pd.factorize(words)
        suffixes = tree.suffixes[:, states]
        num_states = len(tree.totals)
        levels, entries = np.nonzero(suffixes)
        cells = np.append(
            word_ids * num_states + _ROOT,
            word_ids[entries] * num_states + suffixes[levels, entries],
        )
        cells, inverse = np.unique(cells, return_inverse=True)
        sums = np.bincount(inverse, np.append(counts, counts[entries]))
        words = words[cells // num_states].view(np.uint64)
        return pa.table(
            encode_parcels(words, num_shards, words, cells % num_states, sums)
        )

    return (
        texts.mapInArrow(count_pairs, PARCEL_SCHEMA)
        .repartition(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(merge_counts, PARCEL_SCHEMA)
        .groupBy("shard")
        .applyInArrow(roll_up, PARCEL_SCHEMA)
    )


def _iter_follower_entries(followers: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the words, states and counts of each parcel."""
    return (
        decode_parcels([parcel], 3).view(np.int64) for parcel in iter_parcels(followers)
    )


def _token_and_word_counts(
    part: _FollowerCounts,
) -> tuple[np.ndarray, list[np.ndarray]]:
    return part.states, [part.counts, np.ones(len(part.counts))]


def _sum_per_state(
    followers: DataFrame,
    tree: HotStates,
    num_cols: int,
    terms_fn: Callable[[_FollowerCounts], tuple[np.ndarray, list[np.ndarray]]],
) -> np.ndarray:
    """Sum by state over all words. ``terms_fn`` returns states and ``num_cols`` value columns."""
    sum_cols = [f"sum_{i}" for i in range(num_cols)]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_cols, len(tree.totals)))
        for entries in _iter_follower_entries(batches):
            states, values = terms_fn(_FollowerCounts(tree, *entries))
            sums += [np.bincount(states, value, len(tree.totals)) for value in values]
        nonzero_states = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [nonzero_states, *sums[:, nonzero_states]], ["state", *sum_cols]
        )

    schema = ", ".join(["state long", *(f"{name} double" for name in sum_cols)])
    table = (
        followers.mapInArrow(sum_partition, schema)
        .groupBy("state")
        .sum(*sum_cols)
        .toArrow()
    )
    sums = np.zeros((len(tree.totals), num_cols))
    sums[table["state"].to_numpy()] = np.column_stack(
        [c.to_numpy() for c in table.columns[1:]]
    )
    return sums


def _held_out_gains(
    followers: DataFrame, tree: HotStates, is_candidate: np.ndarray
) -> np.ndarray:
    """Return each candidate's leave-one-out log-likelihood gain over its parent, per weight."""

    def compute_gains(part: _FollowerCounts) -> tuple[np.ndarray, list[np.ndarray]]:
        mask = is_candidate[part.states]
        words = part.words[mask]
        states = part.states[mask]
        counts = part.counts[mask]
        parent_probs = part.chance(words, states, left_out=1)
        ratio = (counts - 1) / (tree.totals[states] - 1) / parent_probs
        return states, [
            counts * np.log1p(weight * (ratio - 1)) for weight in INTERPOLATION_WEIGHTS
        ]

    return _sum_per_state(followers, tree, len(INTERPOLATION_WEIGHTS), compute_gains)


def _build_word_codes(followers: DataFrame, num_tokens: int) -> WordCodes:
    """Rank frequent words by count. The two reserved words come first and encode to themselves."""

    def select_frequent_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for words, states, counts in _iter_follower_entries(batches):
            mask = (
                (states == _ROOT)
                & (counts >= _RANKED_SHARE * num_tokens)
                & (words != int(_BOUNDARY))
            )
            yield pa.record_batch({"word": words[mask], "count": counts[mask]})

    frequent = followers.mapInArrow(
        select_frequent_words, "word long, count long"
    ).toArrow()
    frequent = frequent.sort_by([("count", "descending"), ("word", "ascending")])
    words = frequent["word"].to_numpy().view(np.uint64)
    counts = frequent["count"].to_numpy()
    return WordCodes(np.append([_NO_WORD, _BOUNDARY], words), np.append([0, 0], counts))


def _partition_counts(
    followers: DataFrame,
    tree: HotStates,
    codes: WordCodes,
    num_shards: int,
    buckets: range = range(_NUM_BUCKETS),
    min_count: int = 1,
) -> DataFrame:
    """Shard the follower counts of the root and retained hot states in ``buckets`` by word code."""
    is_selected = (tree.own_shares > 0) & np.isin(
        _bucket_ids(tree.words[tree.suffixes[0]]), buckets
    )
    is_selected[_ROOT] = True

    def emit_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for words, states, counts in _iter_follower_entries(batches):
            mask = is_selected[states] & (counts >= min_count)
            words = codes.encode(words[mask])
            yield words, words, states[mask], counts[mask]

    return followers.mapInArrow(
        lambda batches: coalesce_into_parcels(emit_counts(batches), num_shards),
        PARCEL_SCHEMA,
    )


def _decode_follower_counts(
    held: list[dict], tree: HotStates, codes: WordCodes
) -> _FollowerCounts:
    return _FollowerCounts(tree, *decode_parcels(held, 3).view(np.int64), codes)


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one representative index per distinct key, and a dense group ID for every element."""
    group_ids, unique_keys = pd.factorize(keys)
    unique_idx = np.empty(len(unique_keys), np.int64)
    unique_idx[group_ids] = np.arange(len(keys))
    return unique_idx, group_ids


def _find_frequent_contexts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and dense IDs of all occurrences of contexts frequent enough to test."""
    context_ids, _ = pd.factorize(keys)
    is_frequent = np.bincount(context_ids) >= _MIN_CONTEXT_COUNT
    idx = np.flatnonzero(is_frequent[context_ids])
    return idx, (np.cumsum(is_frequent) - 1)[context_ids[idx]]


def _context_extensions(
    words: np.ndarray, positions: np.ndarray, hot_states: np.ndarray, tree: HotStates
) -> np.ndarray:
    """Return the words preceding the hot state at each position, with one row per step back.

    Extensions stop at the tree's depth or the start of a text, and are padded with ``_NO_WORD``.
    """
    depth = len(tree.suffixes)
    lengths = tree.lengths[hot_states]
    positions, extensions = positions - lengths, np.empty(
        (depth, len(positions)), np.uint64
    )
    can_extend = (lengths == 0) | (words[positions] != _BOUNDARY)
    for step, row in enumerate(extensions, 1):
        prev_words = words.take(positions - step, mode="wrap")
        can_extend &= lengths <= depth - step
        np.multiply(prev_words, can_extend, out=row)
        can_extend &= prev_words != _BOUNDARY
    return extensions


def _child_keys(parents: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hash each cold state's key from its earliest word code and parent key or hot state ID."""
    return splitmix64(_pair_keys(words, parents))


def _fit_cold_states(
    encoded_texts: DataFrame,
    buckets: range,
    tree: HotStates,
    followers: DataFrame,
    codes: WordCodes,
    num_word_shards: int,
    criterion: _DivergenceTest,
) -> DataFrame:
    """Shuffle the tokens in ``buckets`` by branch, fit each branch and return its retained states.

    Each shard is read twice: to request the hot-state counts its branches inherit, and to fit them.
    Only branches large enough to test make requests, and counts of 1 are implicit and never sent.
    """
    depth = len(tree.suffixes)
    num_tokens = int(tree.totals[_ROOT])
    total_shards = max(
        num_word_shards, num_partitions_for(num_tokens, _TOKENS_PER_BRANCH_SHARD)
    )
    num_shards = num_partitions_for(total_shards * len(buckets), _NUM_BUCKETS)
    build_index = partial(_decode_follower_counts, tree=tree, codes=codes)

    def emit_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for parcel in iter_parcels(batches):
            words, positions = _decode_wave_tokens(parcel, buckets)
            hot_states = tree.before(words, positions)
            extensions = _context_extensions(words, positions, hot_states, tree)
            idx = np.flatnonzero(extensions[0])
            hot_states = hot_states[idx]
            extensions = extensions.take(idx, axis=1)
            yield _child_keys(hot_states, extensions[0]), words[
                positions[idx]
            ], hot_states, *extensions

    def decode_candidate_tokens(
        shard: pa.Table,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        columns = decode_parcels(shard.to_pylist(), depth + 2)
        idx, _ = _find_frequent_contexts(_child_keys(columns[1], columns[2]))
        columns = columns.take(idx, axis=1)
        return columns[0], columns[1].view(np.int64), columns[2:]

    def build_requests(shard: pa.Table) -> pa.Table:
        words, hot_states, _ = decode_candidate_tokens(shard)
        suffixes = np.insert(tree.suffixes, 0, _ROOT, axis=0)
        needs_count = (tree.own_shares > 0)[suffixes].take(hot_states, axis=1)
        needs_count[0] = codes.count(words) == 0
        levels, idx = np.divmod(np.flatnonzero(needs_count), len(words))
        words = words[idx]
        states = suffixes[levels, hot_states[idx]]
        idx, _ = _factorize(_pair_keys(words, states))
        words = words[idx]
        states = states[idx]
        source_shards = np.full(len(idx), shard["shard"][0].as_py())
        return pa.table(
            encode_parcels(
                words, num_word_shards, words, states, source_shards, sort_by=[1, 0]
            )
        )

    def lookup_counts(part: _FollowerCounts, parcel: dict) -> tuple[np.ndarray, ...]:
        words, states, source_shards = decode_parcels([parcel], 3)
        counts = part.count(words, states)
        idx = np.flatnonzero(counts)
        return source_shards[idx], words[idx], states[idx], counts[idx]

    def fit_shard(shard: pa.Table, responses: pa.Table) -> pa.Table:
        part = _TrainingFollowerCounts(
            tree, *decode_parcels(responses.to_pylist(), 3).view(np.int64), codes
        )
        return pa.Table.from_batches(
            _fit_branches(part, codes, criterion, *decode_candidate_tokens(shard))
        )

    token_parcels = encoded_texts.mapInArrow(
        lambda batches: coalesce_into_parcels(
            emit_tokens(batches), num_shards, sort_by=[1, 2]
        ),
        PARCEL_SCHEMA,
    )
    grouped_tokens = token_parcels.repartition(num_shards, "shard").groupBy("shard")
    requests = grouped_tokens.applyInArrow(build_requests, PARCEL_SCHEMA)
    counts = _partition_counts(
        followers, tree, codes, num_word_shards, buckets, min_count=2
    )
    inherited_counts = sharded_lookup(
        counts, requests, num_shards, build_index, lookup_counts
    ).repartition(num_shards, "shard")
    return grouped_tokens.cogroup(inherited_counts.groupBy("shard")).applyInArrow(
        fit_shard, PARCEL_SCHEMA
    )


def _fit_branches(
    part: _FollowerCounts,
    codes: WordCodes,
    criterion: _DivergenceTest,
    words: np.ndarray,
    hot_states: np.ndarray,
    extensions: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Fit and prune complete branches level by level, given their tokens and contexts."""
    tree, keys = part.tree, hot_states
    idx = pair_ids = np.arange(len(words))
    probs, held_out_probs = part.chance(
        words, hot_states, left_out=np.array([[0], [1]])
    )
    for earliest_words in extensions:
        active = np.flatnonzero(earliest_words[idx])
        keys = _child_keys(keys[active], earliest_words[idx[active]])
        frequent_idx, states = _find_frequent_contexts(keys)
        keys = keys[frequent_idx]
        active = active[frequent_idx]
        idx = idx[active]
        parent_pair_ids = pair_ids[active]
        unique_idx, pair_ids = _factorize(_pair_keys(words[idx], keys))
        totals = np.bincount(states)
        counts = np.bincount(pair_ids)
        pair_states = states[unique_idx]
        parent_probs = probs[parent_pair_ids[unique_idx]]
        held_out_probs = held_out_probs[parent_pair_ids[unique_idx]]

        ratio = (counts - 1) / (totals[pair_states] - 1) / held_out_probs
        weights = criterion.own_shares(
            _sum_log_gains(pair_states, counts, ratio, len(totals)), totals
        )
        probs = parent_probs + weights[pair_states] * (
            counts / totals[pair_states] - parent_probs
        )
        held_out_probs *= 1 + weights[pair_states] * (ratio - 1)

        retained = np.flatnonzero(weights)
        entries = np.flatnonzero(weights[pair_states])
        entries = entries[np.argsort(pair_states[entries])]
        sizes = np.bincount(pair_states)[retained]
        starts = lengths_to_offsets(sizes)[:-1]
        first_idx = unique_idx[entries[starts]]
        parents = hot_states[idx[first_idx]]
        branch_words = extensions[0, idx[first_idx]]
        last_words = np.where(
            parents == _ROOT, branch_words, tree.words[tree.suffixes[0, parents]]
        )
        next_words = words[idx[unique_idx[entries]]]
        parent_probs = parent_probs[entries]
        parent_probs[parent_probs == tree.root_chance(codes.count(next_words))] = 0
        yield encode_parcels(
            np.repeat(_bucket_ids(last_words), sizes + 1),
            _NUM_BUCKETS,
            np.insert(next_words, starts, _NO_WORD),
            np.insert(counts[entries], starts, keys[first_idx].view(np.int64)),
            np.insert(parent_probs, starts, weights[retained]).view(np.uint64),
            np.insert(
                np.zeros_like(next_words), starts, _child_keys(parents, branch_words)
            ),
        )


def _sum_log_gains(
    states: np.ndarray, counts: np.ndarray, ratio: np.ndarray, num_states: int
) -> np.ndarray:
    """Sum log-likelihood gains per state and interpolation weight. Singletons all have ratio 0."""
    singleton_gains = np.outer(
        np.bincount(states[counts == 1], minlength=num_states),
        np.log1p(-INTERPOLATION_WEIGHTS),
    )
    idx = np.flatnonzero(counts > 1)
    states, counts, excess = states[idx], counts[idx], ratio[idx] - 1
    repeated_gains = [
        np.bincount(states, counts * np.log1p(weight * excess), num_states)
        for weight in INTERPOLATION_WEIGHTS
    ]
    return singleton_gains + np.column_stack(repeated_gains)


def _find_cold_tokens(
    hot_states: np.ndarray, extensions: np.ndarray, retained_filter: _BloomFilter
) -> tuple[np.ndarray, np.ndarray]:
    """Find tokens with a cold state in the filter, and truncate extensions to the longest match."""
    match_lengths = np.zeros(len(hot_states), np.int32)
    idx = np.arange(len(hot_states))
    keys = hot_states
    for step, earliest_words in enumerate(extensions, 1):
        active = np.flatnonzero(earliest_words[idx])
        idx = idx[active]
        keys = _child_keys(keys[active], earliest_words[idx])
        match_lengths[idx[retained_filter.may_hold(keys)]] = step
    idx = np.flatnonzero(match_lengths)
    return idx, extensions.take(idx, axis=1) * (
        np.arange(len(extensions))[:, None] < match_lengths[idx]
    )


def _score_common_tokens(
    texts: DataFrame, model: SuffixTree, common_share: float, num_shards: int
) -> DataFrame:
    """Assign each text a row number and sum the scores of its common tokens.

    The first row of each block also carries the parcels of its ``rare`` tokens and one parcel of
    its ``coded`` texts. These reference ``row_no``, which is stable across retries once they are
    materialized together.
    """
    tree, codes = model.states, model.codes

    def score_common_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for entries in _iter_follower_entries(batches):
            part = _FollowerCounts(tree, *entries)
            is_retained = tree.longest_retained[part.states] == part.states
            mask = is_retained & (part.counts >= common_share * tree.totals[_ROOT])
            words = part.words[mask]
            states = part.states[mask]
            key = _pair_keys(codes.encode(words), states).view(np.int64)
            yield pa.record_batch({"key": key, **_token_scores(part, words, states)})

    schema = "key long, n_known long, base_score double, score double"
    common_pairs = (
        model.followers.mapInArrow(score_common_pairs, schema).drop("n_known").toArrow()
    )
    keys = common_pairs["key"].to_numpy().view(np.uint64)
    scores = {
        name: np.append(0.0, common_pairs[name].to_numpy())
        for name in ("base_score", "score")
    }

    def attach_to_first_row(rows: int, parcels: pa.RecordBatch) -> pa.Array:
        return to_list_array(
            parcels.to_struct_array(), np.append(0, np.full(rows, len(parcels)))
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_index = HashTable(keys, np.arange(1, len(keys) + 1))
        next_row = TaskContext.get().partitionId() << 33
        for block in split_batches(batches, "text", block_bytes=_COUNTING_BLOCK_BYTES):
            tokens, offsets = _tokenize(block["text"])
            row_numbers = next_row + np.arange(len(block))
            token_rows = next_row + offsets_to_parent_indices(offsets)
            next_row += len(block)
            words = codes.encode(tokens)
            states = tree.longest_retained[tree.before(words, np.arange(len(words)))]
            pair_ids = pair_index[_pair_keys(words, states)]
            rare_idx = np.flatnonzero(pair_ids == 0)
            rare_parcels = encode_parcels(
                words[rare_idx],
                num_shards,
                words[rare_idx],
                states[rare_idx],
                token_rows[rare_idx],
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "row_no": row_numbers,
                    "n_tokens": np.diff(offsets),
                    "n_known": np.diff(offsets - np.searchsorted(rare_idx, offsets)),
                    **{
                        name: np.add.reduceat(values[pair_ids], offsets[:-1])
                        for name, values in scores.items()
                    },
                    "rare": attach_to_first_row(len(block), rare_parcels),
                    "coded": attach_to_first_row(
                        len(block), encode_parcels(words, 1, words)
                    ),
                }
            )

    parcel_array_type = f"array<{StructType.fromDDL(PARCEL_SCHEMA).simpleString()}>"
    added_fields = f"""
        row_no long, n_tokens long, n_known long, base_score double, score double,
        rare {parcel_array_type}, coded {parcel_array_type}
    """
    return texts.mapInArrow(
        score_partition,
        StructType([texts.schema["doc_id"], *StructType.fromDDL(added_fields)]),
    )


def _token_scores(
    part: _FollowerCounts, words: np.ndarray, states: np.ndarray
) -> dict[str, np.ndarray]:
    counts = part.root_count(words)
    return {
        "n_known": (counts > 0).astype(np.int64),
        "base_score": np.log10(part.tree.root_chance(counts)),
        "score": np.log10(part.chance(words, states)),
    }


def _sum_per_row(rows: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sum values over each run of tokens from the same row, and key the sums by that row."""
    run_starts = np.flatnonzero(run_start_mask(rows))
    sums = (
        np.add.reduceat(arr, run_starts, dtype=np.float64).view(np.uint64)
        for arr in values
    )
    rows = rows[run_starts].view(np.uint64)
    return splitmix64(rows), rows, *sums


def _row_totals(waves: list[DataFrame], num_shards: int, *sum_cols: str) -> DataFrame:
    """Aggregate the partial sums from all waves into one row per text.

    There can be one partial sum per token, so each wave is aggregated before it is materialized.
    """

    def aggregate_shard(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        rows, *values = decode_parcels(shard.to_pylist(), len(sum_cols) + 1)
        group_ids, rows = pd.factorize(rows)
        return rows, np.stack(
            [np.bincount(group_ids, arr.view(np.float64)) for arr in values]
        )

    def aggregate_to_parcels(shard: pa.Table) -> pa.Table:
        rows, sums = aggregate_shard(shard)
        return pa.table(
            encode_parcels(splitmix64(rows), num_shards, rows, *sums.view(np.uint64))
        )

    def aggregate_to_rows(shard: pa.Table) -> pa.Table:
        rows, sums = aggregate_shard(shard)
        return pa.table([rows.view(np.int64), *sums], ["row_no", *sum_cols])

    grouped_waves = [
        df.repartition(num_shards, "shard").groupBy("shard") for df in waves
    ]
    wave_totals = _materialize_waves(
        [
            grouped.applyInArrow(aggregate_to_parcels, PARCEL_SCHEMA)
            for grouped in grouped_waves
        ],
        "part_scores",
    )
    schema = ", ".join(["row_no long", *(f"{name} double" for name in sum_cols)])
    return wave_totals.groupBy("shard").applyInArrow(aggregate_to_rows, schema)


def _score_rare_tokens(
    partial_scores: DataFrame,
    wave: int,
    model: SuffixTree,
    counts: DataFrame,
    num_shards: int,
) -> DataFrame:
    """Co-partition a wave's counts and rare tokens by word, and score them in their hot states.

    Both inputs use the same word shards, and each wave processes the next ``num_shards`` of them.
    """

    def score_parcel(part: _FollowerCounts, parcel: dict) -> tuple[np.ndarray, ...]:
        words, states, rows = decode_parcels([parcel], 3).view(np.int64)
        return _sum_per_row(rows, *_token_scores(part, words, states).values())

    in_wave = col("shard").between(wave * num_shards, (wave + 1) * num_shards - 1)
    entries = counts.where(in_wave)
    requests = partial_scores.select(inline("rare")).where(in_wave)
    build_index = partial(_decode_follower_counts, tree=model.states, codes=model.codes)
    return sharded_lookup(entries, requests, num_shards, build_index, score_parcel)


def _score_cold_tokens(
    partial_scores: DataFrame,
    buckets: range,
    model: SuffixTree,
    retained_filter: _BloomFilter,
    num_shards: int,
) -> DataFrame:
    """Co-partition the cold states in ``buckets`` and their tokens by branch, and sum log lifts."""
    tree, codes = model.states, model.codes

    def emit_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for parcel in iter_parcels(batches):
            words, positions = _decode_wave_tokens(parcel, buckets)
            hot_states = tree.before(words, positions)
            idx, extensions = _find_cold_tokens(
                hot_states,
                _context_extensions(words, positions, hot_states, tree),
                retained_filter,
            )
            positions = positions[idx]
            hot_states = hot_states[idx]
            rows = parcel["row_no"] + np.searchsorted(
                np.flatnonzero(words == _BOUNDARY), positions
            )
            yield _child_keys(hot_states, extensions[0]), words[
                positions
            ], hot_states, rows, *extensions

    def emit_states(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for parcel in iter_parcels(batches):
            words, counts, probs, branches = decode_parcels([parcel], 4)
            starts = np.flatnonzero(words == _NO_WORD)
            sizes = np.diff(starts, append=len(words))
            yield np.repeat(branches[starts], sizes), words, counts, probs

    def build_index(held: list[dict]) -> tuple[HashTable, HashTable]:
        words, counts, probs = decode_parcels(held, 3)
        probs = probs.view(np.float64)
        is_header = words == _NO_WORD
        keys = counts[is_header]
        weights = probs[is_header]
        idx = np.flatnonzero(~is_header)
        pair_states = np.cumsum(is_header)[idx] - 1
        words = words[idx]
        counts = counts[idx].view(np.int64)
        parent_probs = np.where(
            probs[idx] > 0, probs[idx], tree.root_chance(codes.count(words))
        )
        ratios = counts / np.bincount(pair_states, counts)[pair_states] / parent_probs
        return HashTable(keys, weights), HashTable(
            _pair_keys(words, keys[pair_states]), ratios
        )

    def score_parcel(
        tables: tuple[HashTable, HashTable], parcel: dict
    ) -> tuple[np.ndarray, ...]:
        weights, ratios = tables
        words, keys, rows, *extensions = decode_parcels(
            [parcel], len(tree.suffixes) + 3
        )
        idx = np.arange(len(words))
        scores = np.zeros(len(words))
        for earliest_words in extensions:
            active = np.flatnonzero(earliest_words[idx])
            idx = idx[active]
            keys = _child_keys(keys[active], earliest_words[idx])
            scores[idx] += np.log10(
                1 + weights[keys] * (ratios[_pair_keys(words[idx], keys)] - 1)
            )
        return _sum_per_row(rows, scores)

    states = model.cold_parcels.where(col("shard").between(buckets[0], buckets[-1]))
    entries = states.mapInArrow(
        lambda batches: coalesce_into_parcels(emit_states(batches), num_shards),
        PARCEL_SCHEMA,
    )
    encoded_texts = partial_scores.select("row_no", inline("coded"))
    requests = encoded_texts.mapInArrow(
        lambda batches: coalesce_into_parcels(emit_tokens(batches), num_shards),
        PARCEL_SCHEMA,
    )
    return sharded_lookup(entries, requests, num_shards, build_index, score_parcel)
