"""Test near-duplicate groups and connected components against an all-pairs reference."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from loadbay.llm import near_duplicates
from loadbay.llm.components import connected_components
from loadbay.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from loadbay.llm.shingles import (
    fold_bitmaps,
    minhash_signatures,
    parity_bitmap,
    hash_shingles,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    make_edge_case_documents,
    find_duplicate_components,
    jaccard,
    find_connected_components,
    generate_text,
    get_shingles,
)
from tests.support import to_sorted_tuples, rows_of


def corrupt_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words of a synthetic text with placeholders."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_near_duplicate_corpus() -> list[str]:
    """Generate a shuffled synthetic corpus for deduplication tests.

    Includes variants near the similarity threshold, a chain of overlapping windows,
    texts with a shared prefix, exact duplicates and unrelated texts.
    """
    variants = [
        corrupt_words(generate_text(0, 150), seed, seed % 9) for seed in range(250)
    ]
    chain = [
        " ".join(generate_text(1, 600).split()[start : start + 100])
        for start in range(0, 500, 9)
    ]
    shared_prefix_texts = [
        f"{generate_text(2, 80)} {generate_text(100 + seed, 5 + seed % 40)}"
        for seed in range(120)
    ]
    texts = [
        *variants,
        *chain,
        *shared_prefix_texts,
        *[generate_text(3, 50)] * 300,
        *(generate_text(n, 30) for n in range(500, 550)),
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "likeness",
    [SimilarityConfig(4), SimilarityConfig(5, tile_members=16, first_rays=1)],
)
def test_finds_all_near_duplicates_in_large_buckets(frame, likeness):
    texts = list(enumerate(make_near_duplicate_corpus()))
    expected = find_duplicate_components(texts, likeness.shingle_words)
    groups_df = find_near_duplicate_groups(
        frame("doc_id long, text string", texts), likeness
    )
    assert rows_of(groups_df) == [
        (
            n,
            len(get_shingles(text, likeness.shingle_words)),
            expected[n],
            expected[n] == n,
        )
        for n, text in texts
    ]


@pytest.fixture
def compared(monkeypatch) -> list[list[int]]:
    """Record the document IDs assigned to tiles in each ``_further_stars`` pass."""
    ids_per_pass = []
    original_further_stars = near_duplicates._further_stars

    def spy(tiles_df, *args):
        ids_per_pass.append([row.doc_id for row in tiles_df.select("doc_id").collect()])
        return original_further_stars(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_further_stars", spy)
    return ids_per_pass


def test_only_unresolved_buckets_are_reprocessed(frame, compared):
    spokes = [
        (n, f"{generate_text(0, 100)} {generate_text(n, 15)}") for n in range(1, 40)
    ]
    hub = (99, generate_text(0, 100))
    below_threshold = [
        (n, f"{generate_text(100, 100)} {generate_text(n, 20)}") for n in (101, 102)
    ]
    texts = [*spokes, hub, *below_threshold]
    groups_df = find_near_duplicate_groups(
        frame("doc_id long, text string", texts), SimilarityConfig(first_rays=1)
    )
    expected = find_duplicate_components(texts, 5)
    assert rows_of(groups_df, "doc_id", "component_id") == sorted(expected.items())
    first_pass, *later_passes = compared
    assert (
        101 in first_pass
        and later_passes
        and not any(101 in ids for ids in later_passes)
    )


def test_shared_prefix_does_not_trigger_all_pairs_comparison(frame, compared):
    texts = [
        (n, f"{generate_text(0, 100)} {generate_text(n, 20)}") for n in range(1, 1500)
    ]
    texts.append((1500, f"{texts[700][1]} more"))
    groups_df = find_near_duplicate_groups(
        frame("doc_id long, text string", texts), SimilarityConfig(tile_members=16)
    )
    assert rows_of(groups_df.filter("NOT kept"), "doc_id", "component_id") == [
        (1500, 701)
    ]
    assert sum(map(len, compared)) < 200


def test_similarity_threshold_is_exact(frame):
    words = generate_text(0, 103).split()
    texts = [(1, " ".join(words)), (2, " ".join(words[:83])), (3, " ".join(words[21:]))]
    groups_df = find_near_duplicate_groups(
        frame("doc_id long, text string", texts), SimilarityConfig(4)
    )
    assert rows_of(groups_df) == [
        (1, 100, 1, True),
        (2, 80, 1, False),
        (3, 79, 3, True),
    ]


def test_deduplicates_edge_case_rows(frame):
    rows = [
        *make_edge_case_documents(),
        (20, "ONE ", None),
        (21, "one two", None),
        (22, generate_text(3, 40), None),
    ]
    rows += [
        (23, generate_text(4, 30), None),
        (24, corrupt_words(generate_text(1, 60_000), 0, 500), None),
    ]
    docs_df = frame(DOCS_SCHEMA, rows).withColumns(
        {"root": lit(0), "bucket": lit("b"), "row": lit(1)}
    )
    roots = {8: 7, 20: 4, 22: 7, 24: 6}
    assert rows_of(find_near_duplicate_groups(docs_df)) == to_sorted_tuples(
        (n, len(get_shingles(text, 5)), roots.get(n, n), n not in roots)
        for n, text, _ in rows
    )
    expected_rows = {(*row, 0, "b", 1) for row in rows if row[0] not in roots}
    assert rows_of(drop_near_duplicates(docs_df)) == to_sorted_tuples(expected_rows)


def test_empty_input_returns_no_rows(frame):
    assert drop_near_duplicates(frame(DOCS_SCHEMA)).count() == 0


@pytest.mark.parametrize("length", [8, 60, 2000])
def test_densified_signatures_estimate_jaccard_similarity(length):
    texts = [
        text
        for n in range(150)
        for text in (generate_text(n, length), generate_text(n, length * 3 // 4))
    ]
    signatures = minhash_signatures(hash_shingles(pa.array(texts), 2), 160)
    exact = jaccard(get_shingles(texts[0], 2), get_shingles(texts[1], 2))
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(
        exact, abs=0.02
    )


def test_bitmap_hamming_distance_is_lower_bound_on_symmetric_difference():
    for length in range(100, 160, 3):
        texts = [
            generate_text(length, length),
            corrupt_words(generate_text(length, length + 9), 0, 3),
        ]
        shingle_sets = hash_shingles(pa.array(texts), 4)
        bitmaps = [parity_bitmap(shingles) for shingles in shingle_sets]
        left, right = fold_bitmaps(bitmaps, min(map(len, bitmaps)))
        assert (
            0 < np.bitwise_count(left ^ right).sum() <= len(np.setxor1d(*shingle_sets))
        )


def test_finds_components_of_path_and_star_graphs_across_tasks(spark, stored):
    nodes = list(range(-300, 900))
    random.Random(0).shuffle(nodes)
    edges = [
        *zip(nodes[:399], nodes[1:400]),
        *((10_000, node) for node in nodes[400:1100]),
    ]
    edges += [*zip(nodes[1100::2], nodes[1101::2]), (5, 5), *edges[:50]]
    expected = find_connected_components([*nodes, 10_000], edges)
    components_df = connected_components(
        stored("a long, b long", edges).load(spark), links_per_task=200
    )
    assert rows_of(components_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
