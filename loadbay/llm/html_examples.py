"""A small labelled dataset of synthetic pages, used to train the default block classifier.

In a layout, ``{+n}`` is a placeholder for about ``n`` words of main text and ``{-n}`` for about
``n`` words of boilerplate. Each layout is rendered several times with random text lengths.
"""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loadbay.llm.html_blocks import FEATURES, block_features, extract_text_blocks

_MENU = "<ul><li><a href=a>{-1}</a><li><a href=b>{-2}</a><li><a href=c>{-1}</a></ul>"
_TEASERS = (
    "<div><p><a href=a>{-9}</a><p><a href=b>{-12}</a> {-2}<p><a href=c>{-7}</a></div>"
)
_UNMARKED_COMMENTS = (
    "<div><div><b>{-2}</b><p>{-40}</div><div><b>{-2}</b><p>{-15}</div></div>"
)
_COMMENTS = (
    "<div class=comments><h3>{-2}</h3><p>{-3}<p>{-45}<p>{-3}<p>{-120}<p>{-20}</div>"
)
_BODIES = (
    "<h1>{+7}</h1><p>{+70}<p>{+45} <a href=a>{+3}</a><p>{+5}<p>{+110}<h2>{+4}</h2><p>{+60}",
    "<h1>{+2}</h1><p>{+90}<ul><li>{+8}<li>{+10}</ul><p>{+50}<p>{+12}",
    "<h1>{+9}</h1><p>{+150}",
    "<p>{+60}<p>{+35}<blockquote>{+25}</blockquote><p>{+40}",
)
# Bodies that can only be distinguished from boilerplate by their markup.
_SHORT_BODIES = (
    "<h1>{+2}</h1><p>{+3}",
    "<h1><a href=a>{+6}</a></h1><p>{+1}<p>{+2}<p><a href=a>{+4}</a><p>{+30}<p>{+2}",
)
_DECLARED_LAYOUTS = (
    "<header><h1>{-3}</h1><p>{-9}</header><nav>MENU</nav><article>BODY</article><footer>{-25}",
    "<div>{-35}</div>MENU<div>{-8}</div><article>BODY</article><h3>{-3}</h3><p>{-60}TEASERS",
    "MENU<main><article>BODY<div class=ad>{-30}</div>BODYCOMMENTS</article><p>{-40}</main><p>{-9}",
    "<div class=cookie>{-50}</div><main>BODY<aside><h2>{-3}</h2><p>{-70}</aside></main>TEASERS",
    "<div id=menu>MENU</div><div id=content>BODY<form><p>{-20}</form></div><div>{-30}</div>",
)
_OTHER_LAYOUTS = (
    "<div>{-3}</div>MENU<div>BODY</div>TEASERS<div>{-8}</div>",
    "<table><tr><td>MENU<td>BODY<td>TEASERS</table><p>{-5} <a href=a>{-4}</a>",
    "MENU<div>{-4}</div>MENU<div>BODY</div>MENU<h3>{-2}</h3>TEASERS COMMENTS",
    "<nav>MENU</nav>BODY<div class=sidebar><p>{-55}</div><footer>{-14}</footer>",
    "<header><h1>{-2}</h1><p>{-30}</header><div class=notice><p>{-12}<p>{-60}</div>BODYMENU",
    "MENU<div class=ad>{-16}</div>BODY<aside><h2>{-4}</h2><p>{-35}<p>{-80}</aside>",
    "<div><p>{-30}</div>MENU<div>BODY</div>REMARKS<div><h3>{-2}</h3><p>{-35}</div><p>{-12}",
    "MENU<div><div>BODYMENU</div><div><p>{-25}<p>{-20}</div></div>REMARKS<div>{-20}</div>",
    "MENU<article>BODYMENU</article>",
)

_MAIN_WORD = "main"
_BOILERPLATE_WORD = "boilerplate"


def build_labelled_blocks(
    spark: SparkSession, samples_per_layout: int = 4
) -> DataFrame:
    """Return the features and ``is_main`` label of every block in the example pages."""
    layouts = [
        *(
            page.replace("BODY", body)
            for page in _DECLARED_LAYOUTS
            for body in _SHORT_BODIES
        ),
        *(
            page.replace("BODY", body)
            for page in _DECLARED_LAYOUTS + _OTHER_LAYOUTS
            for body in _BODIES
        ),
    ]
    rng = random.Random(0)
    rows = []
    for layout in layouts * samples_per_layout:
        blocks = extract_text_blocks(_fill_layout(layout, rng))
        for block, features in zip(blocks, block_features(blocks).tolist()):
            rows.append(
                {**dict(zip(FEATURES, features)), "is_main": _MAIN_WORD in block.text}
            )
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _fill_layout(layout: str, rng: random.Random) -> str:
    def generate_text(placeholder: re.Match) -> str:
        word_count = max(1, round(int(placeholder[2]) * rng.uniform(0.5, 1.5)))
        return " ".join(
            [_MAIN_WORD if placeholder[1] == "+" else _BOILERPLATE_WORD] * word_count
        )

    snippets = {
        "MENU": _MENU,
        "TEASERS": _TEASERS,
        "REMARKS": _UNMARKED_COMMENTS,
        "COMMENTS": _COMMENTS,
    }
    expanded_layout = re.sub(
        "|".join(snippets), lambda match: snippets[match[0]], layout
    )
    return re.sub(r"\{([+-])(\d+)\}", generate_text, expanded_layout)
