"""Export tables as editable CSV sheets and import the edited files."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from loadbay.functions.names import column
from loadbay.functions.text import format_text
from loadbay.jobs.publish import import_rows
from loadbay.operators import rejects
from loadbay.operators.conform import cast_string_columns
from loadbay.operators.references import ForeignKey
from loadbay.warehouse import Quarantine, ServingTable
from loadbay.workspace import checkpoint

# Escape quotes by doubling them, and preserve cell contents exactly, including whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_POSITION = "_position"


def export_sheet(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files to a new directory, with nulls left empty and nested values as JSON."""
    string_cols = (
        format_text(column(f.name), f.dataType).alias(f.name) for f in df.schema
    )
    df.select(*string_cols).write.csv(path, quoteAll=True, **_CSV_OPTIONS)


def import_sheet(
    target: ServingTable,
    path: str,
    key: str,
    quarantine: Quarantine,
    get_foreign_keys: Callable[[DataFrame], Sequence[ForeignKey]] = lambda sheet_df: (),
    on_insert: Mapping[str, Column] | None = None,
) -> int:
    """Upsert CSV files into a table by key and return the number of rows applied.

    Columns are matched by header name and cast to the target's types; rows that fail the cast are
    quarantined. ``get_foreign_keys`` receives the typed sheet, so a foreign key can reference the
    sheet itself. For duplicate keys, the last row read is kept. Cells may contain newlines, so each
    file is read by a single task.
    """
    raw_df = target.spark.read.csv(
        path, multiLine=True, enforceSchema=False, mode="FAILFAST", **_CSV_OPTIONS
    )
    typed_df = cast_string_columns(raw_df, target.schema).withColumn(
        _POSITION, monotonically_increasing_id()
    )
    sheet_df = checkpoint(typed_df)
    foreign_keys = get_foreign_keys(rejects.filter_accepted(sheet_df))
    load_id = f"sheet-{target.name.replace('.', '-')}"
    return import_rows(
        target, sheet_df, key, _POSITION, foreign_keys, quarantine, load_id, on_insert
    )
