"""Tests for main-text extraction on synthetic pages with layouts not seen during training."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, pmod, xxhash64

from loadbay.llm.extraction import classify, extract_main_text, train_block_classifier
from loadbay.llm.html_blocks import FEATURES, block_features, extract_text_blocks
from loadbay.llm.html_examples import build_labelled_blocks
from tests.llm.support import generate_text
from tests.support import get_physical_plan, rows_of

PAGES_SCHEMA = "page_id long, html string"
NAV_LINKS_HTML = "".join(f"<li><a href='/{n}'>section {n}</a>" for n in range(6))
FIRST = generate_text(1, 70)
SECOND = generate_text(2, 55)
OTHER = generate_text(3, 45)


@pytest.fixture(scope="module")
def classifier(spark):
    return train_block_classifier(build_labelled_blocks(spark))


def extract_page_texts(frame, classifier, pages: list[str | None]) -> list[str]:
    result = extract_main_text(frame(PAGES_SCHEMA, list(enumerate(pages))), classifier)
    return [text for _, text in rows_of(result, "page_id", "text")]


def test_extracts_article_across_page_layouts(frame, classifier):
    body = f"<h1>A headline</h1><p>{FIRST}</p><p>Short line.</p><p>{SECOND}</p>"
    pages = [
        f"<header>{OTHER}</header><nav>{NAV_LINKS_HTML}</nav><article>{body}</article><footer>{OTHER}",
        f"<div>{OTHER}</div><main>{body}<section id=comments><article>{OTHER}</article></main>",
        f"<body class='has-sidebar'><div class='post'>{body}</div><div class='sidebar'>{OTHER}",
        f"<article>{body}<form>{OTHER}<button>Send</button></form><div class='ad-slot'>{OTHER}",
        f"<ul>{NAV_LINKS_HTML}</ul><div class=x1>{body}</div><ul>{NAV_LINKS_HTML}</ul><div>&copy; Some site</div>",
        f"<div role=dialog>{OTHER}</div><article><header>{body.replace('</h1>', '</h1></header>')}",
        f"<div class=sidebar-layout><article>{body}</article><div class=sidebar>{OTHER}</div>",
        f"<div><p>{OTHER}</div><div>{body}</div><div><div><i>Reader</i><p>{OTHER}</div></div>",
    ]
    assert (
        extract_page_texts(frame, classifier, pages)
        == [f"A headline {FIRST} Short line. {SECOND}"] * 8
    )


def test_keeps_plain_article_paragraphs_of_any_length(frame, classifier):
    articles = [
        [generate_text(n, n) for n in lengths]
        for lengths in product([1, 2, 9, 300], repeat=3)
    ]
    pages = [
        f"<ul>{NAV_LINKS_HTML}</ul><article><div><p>{'</div><p>'.join(paragraphs)}"
        for paragraphs in articles
    ]
    assert extract_page_texts(frame, classifier, pages) == [
        " ".join(paragraphs) for paragraphs in articles
    ]


def test_strips_markup_and_decodes_entities(frame, classifier):
    page = """<title>no</title><script>var a = "</p><article>no";</script><ARTICLE>
        <p title="a > b">Fish &amp;amp; <b>ch</b>ips&nbsp;&lt;3 <!-- <p>no --> 1 < 2<br>caf&#233;
        <p hidden>no<p>next<style>p {}</style><svg><text>no</text></svg></ARTICLE>"""
    assert extract_page_texts(frame, classifier, [page]) == [
        "Fish &amp; chips <3 1 < 2 café next"
    ]


def test_handles_edge_case_pages(frame, classifier):
    long_text = generate_text(0, 100_000)
    pages = [
        None,
        "",
        "<",
        "<article>cut<a href='",
        f"<article>{'<div>' * 50_000}{long_text}",
    ]
    pages += ["<a " * 50_000, "<!--" * 50_000, f"<article>&#{'9' * 5000};"]
    expected = ["", "", "<", "cut", long_text, "", "", "\N{REPLACEMENT CHARACTER}"]
    assert extract_page_texts(frame, classifier, pages) == expected
    duplicates_df = frame(PAGES_SCHEMA, [(None, "<article>twice")] * 2).withColumn(
        "text", lit(1)
    )
    result = extract_main_text(duplicates_df, classifier)
    assert rows_of(result) == [(None, "<article>twice", "twice")] * 2
    assert (
        "Exchange" not in get_physical_plan(result)
        and extract_page_texts(frame, classifier, []) == []
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ / = ' \" p a div script article !-- & x".split() + [" "]
        )
    )
)
def test_blocks_are_non_empty_and_whitespace_normalized(fragments):
    blocks = extract_text_blocks("".join(fragments))
    assert all(
        block.text and block.text == " ".join(block.text.split()) for block in blocks
    )
    assert block_features(blocks).shape == (len(blocks), len(FEATURES))


def test_classifier_is_accurate_on_holdout_set(spark):
    labelled_df = build_labelled_blocks(spark)
    is_holdout = pmod(xxhash64(*FEATURES), lit(4)) == 0
    tree = train_block_classifier(labelled_df.filter(~is_holdout))
    holdout = np.array(labelled_df.filter(is_holdout).collect())
    assert (classify(tree, holdout[:, :-1]) == holdout[:, -1]).mean() > 0.96
    assert "link_density" in repr(tree) and "_words" in repr(tree)


def test_classifier_keeps_all_blocks_when_training_set_is_empty(spark):
    assert train_block_classifier(build_labelled_blocks(spark).limit(0)) is True
