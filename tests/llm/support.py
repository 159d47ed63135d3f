"""Synthetic corpora and pure Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
import string
from itertools import combinations

from pyspark.sql import DataFrame

from tests.support import get_physical_plan

DOCS_SCHEMA = "doc_id long, text string, source string"

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate deterministic synthetic text with ``num_words`` words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_edge_case_documents() -> list[tuple]:
    """Return rows with nulls in each column, blank and long texts, and duplicate texts and IDs."""
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\n\x0b\x0c\r", "a"),
        (4, "One", "b"),
        (5, "ÄÖ straße 😀 漢字 x\x00y", "b"),
        (6, generate_text(1, 60_000), "a"),
        (7, generate_text(2, 40), "c"),
        (7, generate_text(2, 40), "c"),
        (7, generate_text(3, 40), "c"),
        (8, generate_text(2, 40), None),
        (None, generate_text(4, 30), "a"),
        (None, None, None),
        (-(2**63), "x" * 200_000, "b"),
    ]


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def get_shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = tokenize(text)
    starts = range(max(1, len(words) - shingle_size + 1) if words else 0)
    return {tuple(words[start : start + shingle_size]) for start in starts}


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def find_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def find_duplicate_components(
    documents: list[tuple[int, str]], shingle_size: int
) -> dict[int, int]:
    """Link all pairs with Jaccard similarity >= 0.8 and map each ID to its component's minimum."""
    shingle_sets = [
        (doc_id, get_shingles(text, shingle_size)) for doc_id, text in documents
    ]
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingle_sets, 2)
        if left and 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right))
        if 9 * len(left & right) >= 4 * (len(left) + len(right))
    ]
    return find_connected_components([doc_id for doc_id, _ in documents], edges)


def assert_runs_in_jvm(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(df)
    )
