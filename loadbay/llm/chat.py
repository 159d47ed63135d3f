"""Format conversations for fine-tuning using a declarative chat template.

The output is a table of text segments with loss flags. A conversation's text is its segments
ordered by ``position`` and ``part``. It is never concatenated into a single value, so conversations
can be arbitrarily long.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    floor,
    lag,
    lead,
    lit,
    posexplode,
    regexp_replace,
    row_number,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadbay.functions.names import column
from loadbay.llm.batches import split_batches

START = "<start>"
ROLE, TEXT = "{role}", "{text}"

_FIELDS = re.compile(r"(\{role\}|\{text\})")
_ESCAPE_START = "&#"
_ESCAPED = re.compile(r"&#(\d+);")
_AUDIT_SCHEMA = """
    n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long,
    n_violations long
"""


@dataclass(frozen=True)
class Segment:
    """Part of a turn: a pattern with ``{role}`` and ``{text}`` placeholders, and its loss flag."""

    pattern: str
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A finite-state machine over roles, with the segments to emit on entering each state.

    The state is the previous turn's role, initially ``START``. ``transitions`` lists the roles
    allowed in each state, and ``final`` lists the states in which a conversation may end. A turn is
    rendered with the ``segments`` for its role, falling back to ``default``.

    Within roles and texts, the first character of each control token in ``controls`` is escaped as
    ``&#<code point>;``. The same applies to ``&#`` itself and to newlines in a role. This prevents
    content from opening or closing a turn, and :func:`unescape` restores it exactly.
    """

    transitions: Mapping[str, Sequence[str]]
    final: Sequence[str]
    default: Sequence[Segment]
    segments: Mapping[str, Sequence[Segment]]
    controls: Sequence[str]

    def __post_init__(self) -> None:
        if START not in self.transitions or not all(self.controls):
            raise ValueError(
                "a template needs transitions from START and no empty control string"
            )
        for layout in (self.default, *self.segments.values()):
            if "".join(segment.pattern for segment in layout).count(TEXT) != 1:
                raise ValueError(f"every turn must hold {TEXT} exactly once")

    def read_turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse formatted text and yield the role and text of each turn."""
        layouts = [*self.segments.items(), (None, self.default)]
        patterns = [(role, _turn_pattern(layout)) for role, layout in layouts]
        offset = 0
        while offset < len(formatted):
            for role, pattern in patterns:
                if match := pattern.match(formatted, offset):
                    parsed_role = match.groupdict().get("role", role or "")
                    yield unescape(parsed_role), unescape(match["text"])
                    offset = match.end()
                    break
            else:
                raise ValueError(f"no turn starts at character {offset}")


_HEADER = Segment(f"<|im_start|>{ROLE}\n")
_FOOTER = Segment("<|im_end|>\n")

CHAT_MARKUP = ChatTemplate(
    transitions={
        START: ["system", "user"],
        "system": ["user"],
        "user": ["assistant"],
        "assistant": ["user", "tool"],
        "tool": ["tool", "assistant"],
    },
    final=["assistant"],
    default=[_HEADER, Segment(TEXT), _FOOTER],
    segments={"assistant": [_HEADER, Segment(TEXT, loss=True), _FOOTER]},
    controls=["<|im_start|>", "<|im_end|>", "<|endoftext|>"],
)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = CHAT_MARKUP,
    conv_id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    stretch_turns: int = 4096,
) -> DataFrame:
    """Return ``conv_id, position, part, role, segment, loss, violation`` for every segment.

    Every turn is formatted, valid or not. ``violation`` is null, ``unknown_role``, ``out_of_order``
    or, if the last turn does not reach a final state, ``unfinished``. After a violation the state
    machine continues from that turn's role, so each violation is reported once.

    Turns are sorted in chunks of ``stretch_turns`` turn numbers, each starting from the previous
    chunk's final state and position. This distributes very long conversations across tasks. Two
    additional columns identify a segment's chunk (``stretch``) and whether its conversation spans
    multiple chunks (``is_cut``).

    Null roles and texts are treated as empty strings. Null turn numbers sort last, ties are broken
    by role and text, and duplicate rows are kept as separate turns. Rows with a null conversation
    ID form one conversation. Other columns are dropped, and empty input produces empty output.
    """
    chunked_df = turns_df.select(
        struct(
            column(conv_id_col).alias("conv_id"),
            column(turn_col).isNull().alias("unnumbered"),
            floor(column(turn_col) / stretch_turns).alias("number"),
        ).alias("stretch"),
        column(turn_col).alias("turn"),
        coalesce(column(role_col).cast("string"), lit("")).alias("role"),
        coalesce(column(text_col).cast("string"), lit("")).alias("text"),
    )
    rendered = _render_segments(template, template.default)
    for role, segments in template.segments.items():
        rendered = when(
            col("role") == role, _render_segments(template, segments)
        ).otherwise(rendered)
    return (
        _with_states(chunked_df)
        .withColumn("violation", _violation(template))
        .select("*", posexplode(rendered).alias("part", "emitted"))
        .select(
            "stretch.conv_id",
            "position",
            "part",
            "role",
            "emitted.segment",
            "emitted.loss",
            "violation",
            "stretch",
            "is_cut",
        )
    )


def audit_conversations(
    segments_df: DataFrame, template: ChatTemplate = CHAT_MARKUP
) -> DataFrame:
    """Parse formatted segments and checksum each conversation to verify a lossless round trip.

    ``turns_sha256`` covers the role and text of each turn as parsed from the output, each followed
    by a newline. ``loss_sha256`` and ``loss_chars`` cover the unescaped text selected by the loss
    mask. SHA-256 is sequential, so each conversation streams through one task, one turn at a time.

    When called directly after formatting, single-chunk conversations reuse the existing
    partitioning. Only multi-chunk conversations are shuffled again.
    """
    schema = StructType(
        [segments_df.schema["conv_id"], *StructType.fromDDL(_AUDIT_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for block in split_batches(batches, "segment")
            for row in block.to_pylist()
        )
        digests = (
            {"conv_id": conv_id, **_digest_conversation(conv_rows, template)}
            for conv_id, conv_rows in groupby(rows, itemgetter("conv_id"))
        )
        for digest_batch in batched(digests, 4096):
            yield pa.RecordBatch.from_pylist(list(digest_batch), arrow_schema)

    def audit_by_key(df: DataFrame, key: str) -> DataFrame:
        sorted_df = df.repartition(key).sortWithinPartitions(key, "position", "part")
        projected_df = sorted_df.select(
            "conv_id", "position", "segment", "loss", "violation"
        )
        return projected_df.mapInArrow(audit_partition, schema)

    single_chunk_df = segments_df.where("NOT is_cut")
    multi_chunk_df = segments_df.where("is_cut")
    return audit_by_key(single_chunk_df, "stretch").union(
        audit_by_key(multi_chunk_df, "conv_id")
    )


def unescape(text: str) -> str:
    """Reverse the escaping applied by a chat template."""
    return _ESCAPED.sub(lambda match: chr(int(match[1])), text)


def _with_states(df: DataFrame) -> DataFrame:
    """Add each turn's ``position``, preceding ``state``, and ``is_last`` and ``is_cut`` flags."""
    chunk_window = Window.partitionBy("stretch.conv_id").orderBy("stretch")
    chunk_boundaries_df = (
        df.groupBy("stretch")
        .agg(
            count("*").alias("turns"),
            F.max(struct("turn", "role"))["role"].alias("exit"),
        )
        .select(
            "stretch",
            lag("exit").over(chunk_window).alias("entry"),
            (F.sum("turns").over(chunk_window) - col("turns")).alias("earlier_turns"),
            lead("turns").over(chunk_window).alias("next_turns"),
        )
        .where("earlier_turns > 0 OR next_turns > 0")
    )
    turn_window = Window.partitionBy("stretch").orderBy("turn", "role", "text")
    return df.join(chunk_boundaries_df, "stretch", "left").withColumns(
        {
            "state": coalesce(lag("role").over(turn_window), "entry", lit(START)),
            "position": zeroifnull("earlier_turns")
            + row_number().over(turn_window)
            - 1,
            "is_last": lead("role").over(turn_window).isNull()
            & col("next_turns").isNull(),
            "is_cut": col("earlier_turns").isNotNull(),
        }
    )


def _violation(template: ChatTemplate) -> Column:
    role = col("role")
    is_allowed = lit(False)
    for state, roles in template.transitions.items():
        is_allowed |= (col("state") == state) & role.isin(list(roles))
    known_roles = sorted(
        {name for roles in template.transitions.values() for name in roles}
    )
    return (
        when(~role.isin(known_roles), "unknown_role")
        .when(~is_allowed, "out_of_order")
        .when(col("is_last") & ~role.isin(list(template.final)), "unfinished")
    )


def _render_segments(template: ChatTemplate, layout: Sequence[Segment]) -> Column:
    fields = {
        ROLE: _escape(col("role"), [*template.controls, "\n"]),
        TEXT: _escape(col("text"), template.controls),
    }

    def render_segment(segment: Segment) -> Column:
        parts = (fields.get(part, lit(part)) for part in _FIELDS.split(segment.pattern))
        return struct(concat(*parts).alias("segment"), lit(segment.loss).alias("loss"))

    return array(*map(render_segment, layout))


def _escape(text: Column, control_tokens: Sequence[str]) -> Column:
    for token in (_ESCAPE_START, *control_tokens):
        first_char_pattern = f"{re.escape(token[0])}(?={re.escape(token[1:])})"
        text = regexp_replace(text, first_char_pattern, f"&#{ord(token[0])};")
    return text


def _turn_pattern(layout: Sequence[Segment]) -> re.Pattern:
    fields = {ROLE: "(?P<role>[^\n]*?)", TEXT: "(?P<text>.*?)"}
    parts = _FIELDS.split("".join(segment.pattern for segment in layout))
    return re.compile(
        "".join(fields.get(part) or re.escape(part) for part in parts), re.DOTALL
    )


def _digest_conversation(segments: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(
        ("n_turns", "loss_chars", "formatted_chars", "n_violations"), 0
    )
    for _, group in groupby(segments, itemgetter("position")):
        parts = list(group)
        formatted = "".join(part["segment"] for part in parts)
        for role, text in template.read_turns(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        loss_text = "".join(unescape(part["segment"]) for part in parts if part["loss"])
        loss_hash.update(loss_text.encode())
        counts["loss_chars"] += len(loss_text)
        counts["formatted_chars"] += len(formatted)
        counts["n_violations"] += parts[0]["violation"] is not None
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
