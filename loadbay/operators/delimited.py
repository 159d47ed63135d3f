"""The warehouse's delimited text format: one row per line, positional fields, no quoting.

Spark's CSV reader cannot distinguish empty fields from nulls, so lines are split here instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    nullif,
    split,
    struct,
)
from pyspark.sql.types import StringType, StructType

from loadbay.functions.names import as_schema, column
from loadbay.functions.text import format_text, is_nested, parse_text
from loadbay.operators.evaluation import with_pushdown_barrier
from loadbay.operators.rejects import flag_rejects, with_source_record

FIELD_SEPARATOR = "\x01"
NULL_MARKER = "\\N"
LINE_COLUMN = "line_text"

_FIELDS, _TYPED = "_fields", "_typed"


def parse_lines(
    lines: DataFrame,
    schema: StructType | str,
    separator: str = FIELD_SEPARATOR,
    line_column: str = LINE_COLUMN,
) -> DataFrame:
    """Replace a column of delimited lines with typed columns, keeping all other columns.

    Missing fields become null and extra fields are ignored. An empty field is an empty string in a
    string column and null otherwise. A field that is invalid for its type becomes null and adds a
    reject reason to its row.
    """
    schema = as_schema(schema)
    fields = split(column(line_column), split_pattern(separator))
    split_df = with_source_record(lines).withColumn(_FIELDS, fields)

    values, reject_conditions = [], {}
    for position, field in enumerate(schema):
        text = nullif(get(_FIELDS, position), lit(NULL_MARKER))
        values.append(parse_text(text, field.dataType).alias(field.name))
        if not isinstance(field.dataType, StringType):
            is_invalid = (text != "") & col(_TYPED)[field.name].isNull()
            reject_conditions[
                f"{field.name} is not a valid {field.dataType.simpleString()}"
            ] = is_invalid
    flagged_df = flag_rejects(
        with_pushdown_barrier(split_df, _TYPED, struct(*values)), reject_conditions
    )
    return flagged_df.drop(line_column).select("*", f"{_TYPED}.*").drop(_FIELDS, _TYPED)


def split_pattern(separator: str) -> str:
    """Return a regular expression that matches the separator literally."""
    if len(separator) == 1 and not separator.isprintable():
        # The JVM splits on a single literal character without compiling a regex.
        return separator
    return "".join(rf"\x{{{ord(character):x}}}" for character in separator)


def format_line(schema: StructType, separator: str = FIELD_SEPARATOR) -> Column:
    """Serialize a row as a delimited line that :func:`parse_lines` can read back."""
    fields = [format_text(column(field.name), field.dataType) for field in schema]
    return concat_ws(separator, *(coalesce(text, lit(NULL_MARKER)) for text in fields))


def line_corruption_checks(
    schema: StructType, separator: str = FIELD_SEPARATOR
) -> dict[str, Column]:
    """Return conditions that detect values that would corrupt a line, keyed by reason."""
    checks = {}
    for field in schema:
        is_free_text = isinstance(field.dataType, StringType) or is_nested(
            field.dataType
        )
        text = format_text(column(field.name), field.dataType)
        if is_free_text or separator.isprintable():
            # A value ending in a prefix of a multi-character separator can also shift the split.
            padded = concat(text, lit(separator[:-1])) if len(separator) > 1 else text
            checks[f"{field.name} holds the separator"] = padded.contains(separator)
        if is_free_text:
            checks[f"{field.name} holds a line break"] = text.contains(
                "\n"
            ) | text.contains("\r")
            checks[f"{field.name} equals the null marker"] = text == NULL_MARKER
    return checks
