"""Extract the main text of web pages using a decision tree over flattened text blocks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from loadbay.llm.batches import split_batches, lengths_to_offsets
from loadbay.llm.frames import text_or_empty
from loadbay.llm.html_blocks import (
    FEATURES,
    REGION_FEATURES,
    block_features,
    extract_text_blocks,
)

_IS_REGION = np.isin(FEATURES, REGION_FEATURES)


@dataclass(frozen=True)
class Split:
    """A decision tree node. Each child is another split or a boolean leaf (true for main text)."""

    feature: str
    threshold: float
    up_to: Split | bool
    above: Split | bool


def train_block_classifier(
    labeled_df: DataFrame,
    max_depth: int = 8,
    min_samples_leaf: int = 4,
    max_blocks: int = 100_000,
) -> Split | bool:
    """Train a decision tree on block features and a boolean ``is_main`` label, using Gini impurity.

    The tree splits on page region first, so rules learned about word counts and links in one region
    do not affect another.

    At most ``max_blocks`` rows are sampled by hash. Rows containing nulls are ignored. Tied leaves
    predict main text, so empty input produces a tree that keeps every block.
    """
    valid_df = labeled_df.select(*FEATURES, "is_main").dropna()
    sample = valid_df.orderBy(xxhash64(*valid_df.columns)).limit(max_blocks).toArrow()
    features = np.column_stack(
        [sample[name].to_numpy().astype(float) for name in FEATURES]
    )
    return _grow_tree(
        features, sample["is_main"].to_numpy().astype(bool), max_depth, min_samples_leaf
    )


def extract_main_text(
    pages_df: DataFrame, classifier: Split | bool, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with all of a page's main-text blocks, joined by spaces.

    Scripts, styles, comments and hidden elements are excluded. Character references are decoded and
    whitespace is collapsed. Null, empty and boilerplate-only pages produce an empty string, and
    malformed HTML is parsed on a best-effort basis. Rows, including duplicates, are processed
    independently without a shuffle. Empty input produces empty output.
    """

    def iter_main_texts(html_docs: pa.Array) -> Iterator[str]:
        for batch in split_batches([pa.record_batch({"html": html_docs})], "html"):
            parsed_pages = [
                extract_text_blocks(html) for html in batch["html"].to_pylist()
            ]
            is_main = classify(
                classifier, np.concatenate([block_features(p) for p in parsed_pages])
            )
            offsets = lengths_to_offsets([len(page) for page in parsed_pages])
            for page, start in zip(parsed_pages, offsets):
                yield " ".join(block.text for block in compress(page, is_main[start:]))

    @arrow_udf("string")
    def extract(html_docs: pa.Array) -> pa.Array:
        return pa.array(iter_main_texts(html_docs), pa.string())

    return pages_df.withColumn("text", extract(text_or_empty(html_col)))


def classify(tree: Split | bool, features: np.ndarray) -> np.ndarray:
    """Predict whether each row of block features is main text."""
    if isinstance(tree, bool):
        return np.full(len(features), tree)
    is_above = features[:, FEATURES.index(tree.feature)] > tree.threshold
    predictions = np.empty(len(features), bool)
    predictions[is_above] = classify(tree.above, features[is_above])
    predictions[~is_above] = classify(tree.up_to, features[~is_above])
    return predictions


def _grow_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_samples_leaf: int
) -> Split | bool:
    num_samples = len(labels)
    num_positives = int(labels.sum())
    majority_label = 2 * num_positives >= num_samples
    if not max_depth or num_positives in (0, num_samples):
        return majority_label
    order = np.argsort(features, axis=0, kind="stable")
    values = np.take_along_axis(features, order, axis=0)
    left_counts = np.arange(1, num_samples)[:, None]
    left_positives = np.cumsum(labels[order], axis=0)[:-1]
    right_counts = num_samples - left_counts
    right_positives = num_positives - left_positives
    impurity = (
        num_positives
        - left_positives**2 / left_counts
        - right_positives**2 / right_counts
    )
    impurity[
        (values[:-1] == values[1:])
        | (np.minimum(left_counts, right_counts) < min_samples_leaf)
    ] = np.inf
    if np.isfinite(impurity[:, _IS_REGION]).any():
        impurity[:, ~_IS_REGION] = np.inf
    split_idx, feature_idx = np.unravel_index(impurity.argmin(), impurity.shape)
    if impurity[split_idx, feature_idx] == np.inf:
        return majority_label
    threshold = float(values[split_idx : split_idx + 2, feature_idx].mean())
    is_above = features[:, feature_idx] > threshold
    left_child, right_child = (
        _grow_tree(features[mask], labels[mask], max_depth - 1, min_samples_leaf)
        for mask in (~is_above, is_above)
    )
    return (
        left_child
        if left_child == right_child
        else Split(FEATURES[feature_idx], threshold, left_child, right_child)
    )
