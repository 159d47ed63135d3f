"""Split a web page into text blocks and compute shallow features for each block.

The features follow Kohlschütter, Fankhauser and Nejdl, "Boilerplate Detection Using Shallow Text
Features" (2010), extended with the page region declared by the markup.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np

REGION_FEATURES = ("in_furniture", "in_content", "outside_content")
FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "is_heading",
    "sibling_share",
    *REGION_FEATURES,
)

# HTML elements grouped by how the parser handles them.
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_TEXT = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE = frozenset("aside dialog footer form header menu nav".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_GROUPING = frozenset("blockquote dl ol section ul".split())
_CLOSED_BY_SIBLING = frozenset("dd dt li option td th tr".split())
# Keywords in a class, id or role that indicate boilerplate or main content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sidebar social sponsor sponsored subscribe widget".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())

_MAIN, _ARTICLE = 2, 3

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<closing>/?)(?P<name>[a-zA-Z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}\b[^>]*+>?|\Z", re.IGNORECASE) for name in _RAW_TEXT
}
_STYLE_HIDDEN = re.compile(r"display\s*:\s*none")
# Modifier classes such as has-sidebar or tag-cookies don't indicate the element's own role.
_MODIFIER_CLASS = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")
_LETTERS = re.compile("[a-z]+")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


class Region(NamedTuple):
    """The context of a position in the page, derived from its enclosing elements.

    ``content`` is 0 outside any declared content, 1 where a class or id suggests content, 2 in
    ``<main>`` and 3 in ``<article>``. ``furniture`` counts the enclosing boilerplate elements.
    ``element`` and ``parent`` are the character offsets of the two innermost block-level tags.
    """

    content: int = 0
    furniture: int = 0
    heading: str = ""
    element: int = -1
    parent: int = -1
    is_link: bool = False
    is_unseen: bool = False


class Block(NamedTuple):
    """A run of text between two block-level tags."""

    text: str
    words: int
    link_density: float
    region: Region


def extract_text_blocks(html: str) -> list[Block]:
    """Return a page's non-empty blocks in order, with entities decoded and whitespace collapsed.

    Accepts any input and runs in linear time: unclosed elements end with their parent, unmatched
    closing tags are ignored, and an unterminated tag, comment or script consumes the rest of the
    page.
    """
    blocks: list[Block] = []
    parts: list[tuple[str, Region]] = []
    for text, region in _iter_texts_and_breaks(html):
        if text is not None:
            parts.append((text, region))
        elif parts:
            if words := "".join(part for part, _ in parts).split():
                link_words = sum(
                    len(part.split())
                    for part, part_region in parts
                    if part_region.is_link
                )
                block_region = max(parts, key=lambda part: len(part[0].strip()))[1]
                blocks.append(
                    Block(
                        " ".join(words),
                        len(words),
                        min(1.0, link_words / len(words)),
                        block_region,
                    )
                )
            parts = []
    return blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """Return a row of ``FEATURES`` for each block. Features of a missing neighbour are zero.

    The content region is the most specific content level declared outside boilerplate. Elements
    wrapping an article that contains the headline never count as boilerplate, regardless of markup.
    ``sibling_share`` is the non-link word count under a block's parent divided by the maximum over
    all parents. Words that share a parent with the headline get triple weight.
    """
    regions = [block.region for block in blocks]
    article_regions = [region for region in regions if region.content == _ARTICLE]
    has_headline = any(region.heading == "h1" for region in article_regions)
    wrapper_depth = (
        min(region.furniture for region in article_regions) if has_headline else 0
    )
    content_level = max(
        (r.content for r in regions if r.furniture <= wrapper_depth), default=0
    )
    h1_parents = {region.parent for region in regions if region.heading == "h1"}
    words_by_parent = Counter()
    for _, word_count, link_density, region in blocks:
        if region.furniture <= wrapper_depth:
            weight = 3 if region.parent in h1_parents else 1
            words_by_parent[region.parent] += word_count * (1 - link_density) * weight
    max_parent_words = max([1, *words_by_parent.values()])
    text_features = [
        (0, 0.0),
        *((block.words, block.link_density) for block in blocks),
        (0, 0.0),
    ]
    rows = [
        (
            *text_features[i + 1],
            *text_features[i],
            *text_features[i + 2],
            bool(region.heading),
            words_by_parent[region.parent] / max_parent_words,
            region.furniture > wrapper_depth,
            0 < content_level == region.content,
            region.content < content_level,
        )
        for i, (*_, region) in enumerate(blocks)
    ]
    return np.array(rows, float).reshape(-1, len(FEATURES))


def _iter_texts_and_breaks(html: str) -> Iterator[tuple[str | None, Region]]:
    """Yield each visible text fragment with its region. The text is None at block boundaries."""
    stack = [("", Region())]
    open_counts = Counter()
    pos = 0

    def close_element(name: str) -> None:
        while open_counts[name]:
            closed_name, _ = stack.pop()
            open_counts[closed_name] -= 1
            if closed_name == name:
                return

    while pos < len(html):
        tag = _MARKUP.search(html, pos)
        region = stack[-1][1]
        text = html[pos : tag.start() if tag else None]
        if text and not region.is_unseen:
            yield unescape(_OVERLONG_REFERENCE.sub("�", text)), region
        if not tag:
            break
        pos, name = tag.end(), (tag["name"] or "").lower()
        if name in _RAW_TEXT and not tag["closing"]:
            pos = _RAW_TEXT_END[name].search(html, pos).end()
        elif name == "br":
            yield " ", region
        elif name:
            if name not in _INLINE:
                yield None, region
                close_element("p")
            if tag["closing"]:
                close_element(name)
            elif name not in _VOID and not (
                name in _NON_TEXT and tag["attributes"].endswith("/")
            ):
                if name == "a" or (name in _CLOSED_BY_SIBLING and stack[-1][0] == name):
                    close_element(name)
                stack.append(
                    (name, _child_region(stack[-1][1], name, tag["attributes"], pos))
                )
                open_counts[name] += 1
    yield None, Region()


def _child_region(outer: Region, name: str, attribute_text: str, pos: int) -> Region:
    attributes = dict(_ATTRIBUTE.findall(attribute_text.lower()))
    hints: set[str] = set()
    if attributes and name not in ("html", "body"):
        hint_attributes = (
            ("class", "role") if name in _HEADINGS else ("class", "role", "id")
        )
        hint_text = " ".join(attributes.get(key, "") for key in hint_attributes)
        hints = set(_LETTERS.findall(_MODIFIER_CLASS.sub("", hint_text)))
    content_level = {"article": _ARTICLE, "main": _MAIN}.get(name) or int(
        bool(hints & _CONTENT_WORDS)
    )
    boilerplate_markers = (hints & _BOILERPLATE_WORDS) | ({name} & _BOILERPLATE)
    if outer.content >= _MAIN:
        # An article's own header contains its headline, so it isn't boilerplate.
        boilerplate_markers.discard("header")
    is_container = name not in _INLINE and name not in _GROUPING
    return Region(
        max(outer.content, content_level),
        0 if name == "main" else outer.furniture + bool(boilerplate_markers),
        name if name in _HEADINGS else outer.heading,
        *((pos, outer.element) if is_container else (outer.element, outer.parent)),
        outer.is_link or (name == "a" and "href" in attributes),
        outer.is_unseen
        or name in _NON_TEXT
        or "hidden" in attributes
        or bool(_STYLE_HIDDEN.search(attributes.get("style", ""))),
    )
