"""Test one-permutation fingerprints against exact Jaccard similarities."""

from __future__ import annotations

from statistics import mean

import pytest
from pyspark.sql.functions import col, lit

from loadbay.llm.fingerprints import Fingerprinter, add_fingerprints, as_hex
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_runs_in_jvm,
    make_edge_case_documents,
    jaccard,
    generate_text,
    get_shingles,
)
from tests.support import get_physical_plan


def estimate_similarities(frame, pairs, fingerprinter) -> list[float]:
    fingerprints_df = frame("one string, other string", pairs).select(
        *(fingerprinter.fingerprint(col(name)).alias(name) for name in ("one", "other"))
    )
    return [
        row[0]
        for row in fingerprints_df.select(
            fingerprinter.likeness(fingerprints_df.one, fingerprints_df.other)
        ).collect()
    ]


@pytest.mark.parametrize("bits", [1, 2, 8])
@pytest.mark.parametrize("length", [12, 400])
def test_similarity_estimate_is_unbiased_even_when_most_bins_are_empty(
    frame, bits, length
):
    pairs = [
        (
            f"{generate_text(n, length)} {generate_text(n + 100, length // 3)}",
            f"{generate_text(n, length)} {generate_text(n + 200, 4)}",
        )
        for n in range(80)
    ]
    exact = [
        jaccard(get_shingles(left, 5), get_shingles(right, 5)) for left, right in pairs
    ]
    errors = [
        a - b
        for a, b in zip(
            estimate_similarities(frame, pairs, Fingerprinter(bits=bits)), exact
        )
    ]
    assert abs(mean(errors)) < 0.025
    assert max(map(abs, errors)) < 0.3


def test_unrelated_short_texts_have_low_similarity(frame):
    pairs = [(f"a{n}", f"b{n}") for n in range(100)]
    assert max(estimate_similarities(frame, pairs, Fingerprinter(bits=2))) < 0.25


def test_fingerprint_depends_only_on_text_for_edge_case_rows(frame):
    docs_df = frame(DOCS_SCHEMA, make_edge_case_documents()).withColumn(
        "FINGERPRINT", lit("old")
    )
    fingerprinted_df = add_fingerprints(docs_df)
    assert fingerprinted_df.columns == ["doc_id", "text", "source", "fingerprint"]
    rows = fingerprinted_df.select("text", as_hex(col("fingerprint"))).collect()
    assert len(rows) == len(make_edge_case_documents()) and {
        len(digest) for _, digest in rows
    } == {256}
    distinct_pairs = {((text or "").strip(), digest) for text, digest in rows}
    assert (
        len(distinct_pairs)
        == len(dict(distinct_pairs))
        == len({digest for _, digest in distinct_pairs})
    )
    assert add_fingerprints(frame(DOCS_SCHEMA)).count() == 0


def test_long_texts_are_not_truncated(frame):
    prefix = generate_text(0, 20_000)
    pair = (
        f"{prefix} {generate_text(1, 20_000)}",
        f"{prefix} {generate_text(2, 20_000)}",
    )
    assert estimate_similarities(frame, [pair], Fingerprinter()) == [
        pytest.approx(1 / 3, abs=0.15)
    ]


def test_fingerprinting_runs_in_jvm_without_shuffle(spark, stored):
    fingerprinted_df = add_fingerprints(stored(DOCS_SCHEMA).load(spark))
    assert_runs_in_jvm(fingerprinted_df)
    assert "Exchange" not in get_physical_plan(fingerprinted_df)


@pytest.mark.parametrize("settings", [{"bits": 3}, {"bins": 100}, {"shingle_words": 0}])
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        Fingerprinter(**settings)
