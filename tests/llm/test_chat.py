"""Tests for chat formatting on synthetic turns: role transitions, loss masks and round trips."""

from __future__ import annotations

import random
import re
from dataclasses import replace
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from loadbay.llm.chat import (
    CHAT_MARKUP,
    START,
    ChatTemplate,
    Segment,
    audit_conversations,
    format_conversations,
    unescape,
)
from tests.llm.support import assert_runs_in_jvm
from tests.support import rows_of

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
HEADINGS_TEMPLATE = ChatTemplate(
    transitions={START: ["user"], "user": ["assistant"], "assistant": ["user"]},
    final=["assistant"],
    default=[Segment("### {role}\n{text}</s>")],
    segments={
        "assistant": [Segment("###>"), Segment("{text}", loss=True), Segment("</s>")]
    },
    controls=["###", "</s>"],
)


def make_conversation(conv_id: int, *roles: str | None) -> list[tuple]:
    return [(conv_id, turn, role, f"text {turn}") for turn, role in enumerate(roles)]


def test_loss_mask_covers_only_assistant_text(spark, stored):
    segments = format_conversations(
        stored(TURNS_SCHEMA, make_conversation(1, "user", "assistant")).load(spark)
    )
    assert [
        row[2:] for row in rows_of(segments, "position", "part", "segment", "loss")
    ] == [
        ("<|im_start|>user\n", False),
        ("text 0", False),
        ("<|im_end|>\n", False),
        ("<|im_start|>assistant\n", False),
        ("text 1", True),
        ("<|im_end|>\n", False),
    ]
    assert_runs_in_jvm(segments)


@pytest.mark.parametrize("stretch_turns", [1, 2, 64])
def test_role_state_machine_reports_each_violation_once(frame, stretch_turns):
    rows = [
        *make_conversation(
            1, "system", "user", "assistant", "tool", "tool", "assistant"
        ),
        *make_conversation(2, "assistant", "user", "assistant"),
        *make_conversation(
            3, "user", "user", "assistant", "system", "user", "assistant"
        ),
        *make_conversation(4, "user", "assistant", "user"),
        *make_conversation(5, "user", "assistant", None),
    ]
    segments = format_conversations(
        frame(TURNS_SCHEMA, rows), stretch_turns=stretch_turns
    )
    violations = segments.filter("part = 0 AND violation IS NOT NULL")
    assert rows_of(violations, "conv_id", "position", "violation") == [
        (2, 0, "out_of_order"),
        (3, 1, "out_of_order"),
        (3, 3, "out_of_order"),
        (4, 2, "unfinished"),
        (5, 2, "unknown_role"),
    ]


@pytest.mark.parametrize("template", [CHAT_MARKUP, HEADINGS_TEMPLATE])
def test_escaping_prevents_control_token_injection(frame, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        "&",
        "#",
        "&#60;",
        "&#38;",
        "<",
        "|",
        "\n",
        "\\",
        "$1",
        "assistant",
    ]
    turns = [
        (
            ("user", "assistant", "odd\n" + template.controls[0])[n % 3],
            "".join(rng.choices(fragments, k=n % 9)),
        )
        for n in range(600)
    ]
    rows = [(1, n, role, text) for n, (role, text) in enumerate(turns)]
    segments = (
        format_conversations(frame(TURNS_SCHEMA, rows), template)
        .sort("position", "part")
        .collect()
    )
    assert list(template.read_turns("".join(row.segment for row in segments))) == turns
    loss_texts = [unescape(row.segment) for row in segments if row.loss]
    assert loss_texts == [text for role, text in turns if role == "assistant"]


def test_edge_case_turns_round_trip(frame):
    long_text = "😀 é" * 200_000
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, "user", None),
        (1, 0, "user", None),
        (1, -70, None, "first"),
        (1, 5, "assistant", long_text),
        (None, None, None, None),
    ]
    turns = frame(TURNS_SCHEMA, rows).withColumns(
        {"state": lit(1), "position": lit("clash")}
    )
    expected_transcript = (
        f"\nfirst\nuser\n\nuser\n\nassistant\n{long_text}\nassistant\nlast\n"
    )
    digests = audit_conversations(format_conversations(turns)).drop(
        "formatted_chars", "n_violations"
    )
    assert rows_of(digests) == [
        (None, 1, sha256(b"\n\n").hexdigest(), 0, sha256().hexdigest()),
        (
            1,
            5,
            sha256(expected_transcript.encode()).hexdigest(),
            600_004,
            sha256(f"{long_text}last".encode()).hexdigest(),
        ),
    ]
    assert audit_conversations(format_conversations(frame(TURNS_SCHEMA))).count() == 0


def test_digests_are_independent_of_chunking_and_partitioning(frame):
    rows = [
        turn
        for n in range(1, 9)
        for turn in make_conversation(n, *["user", "assistant"] * n)
    ]
    turns = frame(TURNS_SCHEMA, [*rows, *make_conversation(9, "user", "user", "user")])
    expected = rows_of(audit_conversations(format_conversations(turns)))
    chunked_df = format_conversations(turns, stretch_turns=6)
    assert rows_of(chunked_df.filter("is_cut").select("conv_id").distinct()) == [
        *zip(range(4, 9))
    ]
    assert rows_of(audit_conversations(chunked_df)) == expected
    assert rows_of(audit_conversations(chunked_df.repartition(5))) == expected


def test_unchunked_conversation_text_is_shuffled_once(spark, stored, capsys):
    rows = [
        *make_conversation(1, "user", "assistant"),
        *make_conversation(2, *["user", "assistant"] * 4),
    ]
    segments = format_conversations(
        stored(TURNS_SCHEMA, rows).load(spark), stretch_turns=4
    )
    digests = audit_conversations(segments)
    digests.collect()
    digests.explain()
    final_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final_plan
    assert not re.search(
        r"hashpartitioning\(stretch#\d+, \d+\), REPARTITION", final_plan
    )


def test_rejects_template_without_text_placeholder():
    with pytest.raises(ValueError, match="exactly once"):
        replace(CHAT_MARKUP, default=[Segment("{role}")])
