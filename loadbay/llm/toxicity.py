"""Toxic span tagging with a linear-chain conditional random field (CRF).

:func:`train_tagger` trains on token-level labels, and :func:`train_from_documents` on
document-level labels. :func:`tag_documents` then scores any corpus in one pass without a shuffle.
A token is a run of letters and digits.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    arrow_udf,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    explode,
    forall,
    least,
    lit,
    log,
    log1p,
    size,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from loadbay.functions.names import column
from loadbay.llm import crf
from loadbay.llm.batches import (
    ALPHANUMERIC,
    WordBatch,
    split_batches,
    hash_strings,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    splitmix64,
    split_words,
    run_start_mask,
    text_bytes,
)
from loadbay.llm.frames import (
    broadcast_if_small,
    materialize,
    text_or_empty,
    unpack_row,
)

TOXICITY_THRESHOLD = 0.5

_FEATURE_BITS = 22
_STEM_LENGTHS = range(3, 9)
_WINDOW_TOKENS = 16
_AGGREGATION_PENALTY = 0.1
_TAGS_SCHEMA = """
    tokens long, expected double, highest double,
    spans array<struct<start: long, end: long, score: double>>
"""


@dataclass(frozen=True)
class SpanTagger:
    """A trained CRF: hashed token feature weights and the coupling between adjacent tags.

    A tagger with no features (e.g. trained without any toxic tokens) tags nothing.
    ``aggregation`` holds the weights that combine token marginals into a document score. If it is
    unset, the score is the maximum marginal.
    """

    features: np.ndarray
    weights: np.ndarray
    coupling: float
    aggregation: tuple[float, ...] | None = None


_UNTRAINED = SpanTagger(np.zeros(0, np.int32), np.zeros(0), 0.0)


def train_from_documents(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 40_000,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> SpanTagger:
    """Derive token labels from binary document labels, fit the CRF, and calibrate its score.

    Samples at most ``max_documents`` labels by id hash, up to half from each class. Null labels
    and ids are ignored. If an id has several labels, the maximum is used.
    """
    doc_labels = (
        labels.select(
            column(doc_id).alias("doc_id"),
            (column(label).cast("int") > 0).alias("toxic"),
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    toxic_df, clean_df = (
        doc_labels.filter(condition)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_documents // 2)
        for condition in ("toxic", "NOT toxic")
    )
    sampled_labels = broadcast_if_small(
        materialize(toxic_df.union(clean_df), "chosen_labels")
    )
    texts = docs.select(
        column(doc_id).alias("doc_id"), text_or_empty(text).alias("text")
    )
    sample = materialize(
        texts.join(sampled_labels, "doc_id").select("text", "toxic").distinct(),
        "labelled_texts",
    )
    return calibrate(train_tagger(label_tokens(sample)), sample, max_documents)


def label_tokens(sample: DataFrame, min_purity: float = 0.75) -> DataFrame:
    """Split a bounded ``text``/``toxic`` sample into short windows of ``tokens`` and ``tags``.

    A token is tagged if its document is toxic and its word, or one of its stems, is a marker.
    A marker has at least ``min_purity`` of its occurrences in toxic documents, and significantly
    more than expected by chance. In toxic documents, a word's count is the smaller of its distinct
    left and right neighbour counts, so benign words in duplicated or templated text don't become
    markers.
    """
    markers = _find_marker_words(sample, min_purity)

    def build_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            words = _tokenize(batch["text"])
            doc_indices = offsets_to_parent_indices(words.offsets)
            is_marker = pc.is_in(words.vocabulary, markers).to_numpy(
                zero_copy_only=False
            )
            tags = (
                is_marker[words.codes]
                & batch["toxic"].to_numpy(zero_copy_only=False)[doc_indices]
            )
            positions = np.arange(len(doc_indices)) - words.offsets[doc_indices]
            offsets = np.append(
                np.flatnonzero(positions % _WINDOW_TOKENS == 0), len(doc_indices)
            )
            tokens = words.vocabulary.cast(pa.string()).take(words.codes)
            yield pa.record_batch(
                {
                    "tokens": to_list_array(tokens, offsets),
                    "tags": to_list_array(tags, offsets),
                }
            )

    return sample.mapInArrow(build_windows, "tokens array<string>, tags array<boolean>")


def train_tagger(
    labelled_df: DataFrame,
    max_sequences: int = 32_000,
    penalty: float = 0.05,
    iterations: int = 60,
) -> SpanTagger:
    """Fit the CRF on short sequences of ``tokens``, with one boolean per token in ``tags``.

    Training runs in a single task on at most ``max_sequences`` rows sampled by hash: up to a
    quarter with a toxic token, and the rest without. The sample is deduplicated. Rows whose arrays
    are null, contain a null or differ in length are ignored.
    """
    valid_df = labelled_df.select("tokens", "tags").filter(
        (size("tokens") == size("tags"))
        & forall("tokens", lambda token: token.isNotNull())
        & forall("tags", lambda tag: tag.isNotNull())
    )
    has_tag = array_contains("tags", True)
    max_positives = max_sequences // 4
    positive_df, negative_df = (
        valid_df.filter(condition).orderBy(xxhash64("tokens", "tags")).limit(limit)
        for condition, limit in (
            (has_tag, max_positives),
            (~has_tag, max_sequences - max_positives),
        )
    )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if all_batches := list(batches):
            tagger = _fit_tagger(
                pa.Table.from_batches(all_batches), penalty, iterations
            )
            yield pa.record_batch(
                {name: [value] for name, value in vars(tagger).items()}
            )

    sample = (
        positive_df.union(negative_df)
        .distinct()
        .repartition(1)
        .sortWithinPartitions("tokens", "tags")
    )
    model_df = sample.mapInArrow(
        fit, "features array<int>, weights array<double>, coupling double"
    )
    for features, weights, coupling in zip(*model_df.toArrow().columns):
        return SpanTagger(
            features.values.to_numpy(), weights.values.to_numpy(), coupling.as_py()
        )
    return _UNTRAINED


def calibrate(
    tagger: SpanTagger, sample: DataFrame, max_documents: int = 40_000
) -> SpanTagger:
    """Fit the document score weights on at most ``max_documents`` rows of ``text`` and ``toxic``.

    The model is a logistic regression on the maximum, sum and density of the token marginals, so
    the labels determine whether an isolated offensive word makes a long text toxic.
    """
    summaries = sample.select("toxic", _make_tagger_udf(tagger)("text").alias("tags"))
    features_df = summaries.select(
        "toxic", array(*_score_aggregates(col("tags"))).alias("evidence")
    )
    table = (
        features_df.orderBy(xxhash64("toxic", "evidence"))
        .limit(max_documents)
        .toArrow()
    )
    labels = table["toxic"].to_numpy()
    if not len(tagger.features) or labels.all() or not labels.any():
        return tagger
    inputs = pc.list_flatten(table["evidence"]).to_numpy().reshape(len(labels), -1)

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = inputs @ weights
        log_normalizer = np.logaddexp(0, log_odds)
        errors = np.exp(log_odds - log_normalizer) - labels
        log_loss = (log_normalizer - labels * log_odds).sum()
        penalty = _AGGREGATION_PENALTY * (weights @ weights) / 2
        return log_loss + penalty, errors @ inputs + _AGGREGATION_PENALTY * weights

    weights = crf.minimize(loss_and_gradient, np.ones(inputs.shape[1]), iterations=200)
    return replace(tagger, aggregation=tuple(weights.tolist()))


def tag_documents(docs: DataFrame, tagger: SpanTagger, text: str = "text") -> DataFrame:
    """Add each document's toxicity ``score`` (0 to 1) and its toxic ``spans``.

    Forward-backward over the whole text gives each token's probability of being toxic, and the
    tagger's aggregation combines those into the score. A span is a run of tokens with probability
    at least 0.5, from code point ``start`` to ``end`` (exclusive), scored by its maximum.

    Text that is null, empty or has no tokens scores 0 and has no spans. Rows are scored
    independently, including duplicates. An empty input gives an empty output.
    """
    tagged_df = docs.select(
        struct("*").alias("row"),
        _make_tagger_udf(tagger)(text_or_empty(text)).alias("tags"),
    )
    tags = col("tags")
    score = tags["highest"]
    if tagger.aggregation:
        log_odds = sum(
            value * weight
            for value, weight in zip(_score_aggregates(tags), tagger.aggregation)
        )
        score = when(tags["tokens"] > 0, 1 / (1 + exp(-log_odds))).otherwise(0.0)
    return unpack_row(tagged_df, score=score, spans=tags["spans"])


def drop_toxic(docs: DataFrame, tagger: SpanTagger, text: str = "text") -> DataFrame:
    """Return the rows that score below :data:`TOXICITY_THRESHOLD`, unchanged."""
    packed_df = docs.select(struct("*").alias("row"), text_or_empty(text).alias("text"))
    return unpack_row(
        tag_documents(packed_df, tagger).filter(col("score") < TOXICITY_THRESHOLD)
    )


def _fit_tagger(sample: pa.Table, penalty: float, iterations: int) -> SpanTagger:
    tags = pc.list_flatten(sample["tags"]).to_numpy()
    if not tags.any():
        return _UNTRAINED
    tokens = pc.list_flatten(sample["tokens"]).combine_chunks().dictionary_encode()
    is_first = run_start_mask(
        offsets_to_parent_indices(
            lengths_to_offsets(pc.list_value_length(sample["tags"]).to_numpy())
        )
    )
    feature_groups = _extract_features(
        _normalize_words(tokens.dictionary), tokens.indices.to_numpy(), is_first
    )
    features = np.stack(
        [ids[codes] for table, codes in feature_groups for ids in table], axis=1
    )
    return SpanTagger(*crf.fit(features, tags, is_first, penalty, iterations))


def _score_aggregates(tags: Column) -> list[Column]:
    """Return the calibration features: intercept, maximum marginal, log sum and log density.

    Density is per 1,000 tokens, with 100 added to the token count to smooth short texts.
    """
    density = 1000 * tags["expected"] / (tags["tokens"] + 100)
    return [lit(1.0), tags["highest"], log1p(tags["expected"]), log1p(density)]


def _make_tagger_udf(tagger: SpanTagger) -> Callable[[Column | str], Column]:
    @arrow_udf(StructType.fromDDL(_TAGS_SCHEMA))
    def tag(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.zeros(1 << _FEATURE_BITS, np.float32)
        weights[tagger.features] = tagger.weights
        for batch in texts:
            parts = split_batches([pa.record_batch({"text": batch})], "text")
            yield pa.concat_arrays(
                [_tag_texts(part["text"], weights, tagger) for part in parts]
            )

    # Prevent the optimizer from evaluating the UDF again for a filter on the score.
    return tag.asNondeterministic()


def _tokenize(texts: pa.Array) -> WordBatch:
    words = split_words(texts, ALPHANUMERIC)
    return words._replace(vocabulary=_normalize_words(words.vocabulary))


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and trim typographic quotes, dashes and similar characters."""
    return pc.utf8_trim(pc.utf8_lower(words), "¡¿«»‘’‚“”„–—… ")


def _extract_features(
    vocabulary: pa.Array, codes: np.ndarray, is_first: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build hashed features for each token: bias, word, stems, and previous and next word.

    Each entry pairs a table of feature ids (one column per distinct word) with each token's column
    index in that table.
    """
    word_hashes = hash_strings(vocabulary)
    lengths = pc.utf8_length(vocabulary).to_numpy()
    stem_hashes = []
    for length in _STEM_LENGTHS:
        prefixes = pc.utf8_slice_codeunits(vocabulary, 0, length).dictionary_encode()
        stem_hashes.append(
            hash_strings(prefixes.dictionary)[prefixes.indices.to_numpy()]
            + (lengths > length)
        )
    padding_code = len(vocabulary)
    padded_hashes = np.append(word_hashes, np.uint64(0))
    hash_groups = [
        ([np.zeros_like(word_hashes), word_hashes, *stem_hashes], codes),
        ([padded_hashes], np.where(is_first, padding_code, np.roll(codes, 1))),
        (
            [padded_hashes],
            np.where(np.roll(is_first, -1), padding_code, np.roll(codes, -1)),
        ),
    ]
    feature_groups = []
    for group_index, (hashes, column_indices) in enumerate(hash_groups):
        salts = splitmix64(
            np.arange(len(hashes), dtype=np.uint64) + np.uint64(group_index << 8)
        )
        ids = splitmix64(np.stack(hashes) ^ salts[:, None]) >> np.uint64(
            64 - _FEATURE_BITS
        )
        feature_groups.append((ids.astype(np.int32), column_indices))
    return feature_groups


def _tag_texts(
    texts: pa.Array, weights: np.ndarray, tagger: SpanTagger
) -> pa.StructArray:
    words = _tokenize(texts)
    doc_indices = offsets_to_parent_indices(words.offsets)
    is_first = run_start_mask(doc_indices)
    marginals = np.zeros(len(doc_indices))
    if len(tagger.features) and len(doc_indices):
        feature_groups = _extract_features(words.vocabulary, words.codes, is_first)
        scores = sum(
            weights[table].sum(axis=0, dtype=float)[codes]
            for table, codes in feature_groups
        )
        marginals = crf.forward_backward(scores, is_first, tagger.coupling).tagged
    max_marginals = np.zeros(len(texts))
    np.maximum.at(max_marginals, doc_indices, marginals)

    toxic_indices = np.flatnonzero(marginals >= TOXICITY_THRESHOLD)
    is_span_start = (
        run_start_mask(toxic_indices - np.arange(len(toxic_indices)))
        | is_first[toxic_indices]
    )
    first_tokens = toxic_indices[is_span_start]
    last_tokens = toxic_indices[np.roll(is_span_start, -1)]
    data, text_offsets = text_bytes(texts)
    continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        text_starts = text_offsets[doc_indices[first_tokens]]
        continuation_counts = np.searchsorted(
            continuation_bytes, [text_starts, text_starts + byte_offsets]
        )
        return byte_offsets - (continuation_counts[1] - continuation_counts[0])

    spans = pa.StructArray.from_arrays(
        [
            to_code_point_offsets(words.byte_starts[first_tokens]),
            to_code_point_offsets(words.byte_ends[last_tokens]),
            np.maximum.reduceat(
                marginals[toxic_indices], np.flatnonzero(is_span_start)
            ),
        ],
        ["start", "end", "score"],
    )
    summary = {
        "tokens": np.diff(words.offsets),
        "expected": np.bincount(doc_indices, marginals, len(texts)).astype(float),
        "highest": max_marginals,
        "spans": to_list_array(spans, np.searchsorted(first_tokens, words.offsets)),
    }
    return pa.record_batch(summary).to_struct_array()


def _count_word_usage(sample: DataFrame) -> DataFrame:
    """Count each word's occurrences in ``clean`` texts and distinct neighbours in ``toxic`` ones."""

    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            words = _tokenize(batch["text"])
            doc_indices = offsets_to_parent_indices(words.offsets)
            hashes = hash_strings(words.vocabulary)[words.codes]
            is_first = run_start_mask(doc_indices)
            prev_hashes = np.roll(hashes, 1) * ~is_first
            next_hashes = np.roll(hashes * ~is_first, -1)
            in_toxic_doc = batch["toxic"].to_numpy(zero_copy_only=False)[doc_indices]
            neighbours = np.append(
                prev_hashes[in_toxic_doc], next_hashes[in_toxic_doc]
            ).view(np.int64)
            clean_codes, clean_counts = np.unique(
                words.codes[~in_toxic_doc], return_counts=True
            )
            parts = words.codes[in_toxic_doc], words.codes[in_toxic_doc], clean_codes
            yield pa.record_batch(
                {
                    "word": words.vocabulary.cast(pa.string()).take(
                        np.concatenate(parts)
                    ),
                    "side": np.repeat([-1, 1, 0], [len(part) for part in parts]),
                    "neighbour": np.pad(neighbours, (0, len(clean_counts))),
                    "clean": np.pad(clean_counts, (len(neighbours), 0)),
                }
            )

    neighbour_count = least(count_if(col("side") < 0), count_if(col("side") > 0))
    return (
        sample.mapInArrow(
            extract_occurrences, "word string, side long, neighbour long, clean long"
        )
        .groupBy("word", "side", "neighbour")
        .agg(F.sum("clean").alias("clean"))
        .groupBy("word")
        .agg(neighbour_count.alias("toxic"), F.sum("clean").alias("clean"))
    )


def _find_marker_words(sample: DataFrame, min_purity: float) -> pa.Array:
    """Collect the words that are markers or have a marker as a stem.

    The result size is bounded by the sample's vocabulary. The significance test uses the Chernoff
    (KL divergence) bound on the binomial tail, with a Bonferroni correction for the words tested.
    """
    word_counts = materialize(_count_word_usage(sample), "word_uses")
    toxic = col("toxic")
    total = col("toxic") + col("clean")
    num_tests, base_rate = word_counts.agg(
        count_if(toxic > 1), avg(toxic / total)
    ).first()
    if not num_tests or base_rate == 1:
        return pa.array([], pa.large_string())

    def kl_term(count_column: str, rate: float) -> Column:
        return coalesce(
            col(count_column) * log(col(count_column) / (total * rate)), lit(0.0)
        )

    stems = (
        when(F.length("word") > length, concat(substring("word", 1, length), lit("-")))
        for length in _STEM_LENGTHS
    )
    forms = word_counts.withColumn(
        "form", explode(array_compact(array("word", *stems)))
    )
    markers = (
        forms.groupBy("form")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(toxic >= max(min_purity, (1 + base_rate) / 2) * total)
        .filter(
            kl_term("toxic", base_rate) + kl_term("clean", 1 - base_rate)
            >= math.log(num_tests)
        )
    )
    matched_df = forms.filter("toxic > clean").join(markers, "form", "left_semi")
    words = matched_df.select("word").distinct()
    return words.toArrow()["word"].combine_chunks().cast(pa.large_string())
