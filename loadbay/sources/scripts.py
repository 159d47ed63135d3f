"""Sources backed by user-defined SQL or transformations."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, lit

from loadbay.functions.names import quote
from loadbay.plans import LoadWindow, Source


@dataclass(frozen=True)
class ScriptSource:
    """Source that runs Spark SQL with run settings as named parameters, such as ``:yesterday``.

    Reference identifiers as ``IDENTIFIER(:source_table)``, and use ``extra`` for task-specific
    parameters. Values are bound rather than interpolated. The script only receives
    :meth:`parameters`, so connection details and credentials are not exposed to it.

    ``:is_split`` indicates whether the source is sharded. ``:reader_columns`` and
    ``:writer_columns`` are arrays of column names, while ``{reader_columns}`` and
    ``{writer_columns}`` expand to quoted column lists, or to ``*`` when empty.
    """

    script: str
    source_table: str | None = None
    target_table: str | None = None
    update_column: str | None = None
    extra: Mapping[str, object] = field(default_factory=dict)
    is_split: bool = False
    reader_columns: Sequence[str] = ()
    writer_columns: Sequence[str] = ()

    def parameters(self, window: LoadWindow) -> dict[str, object]:
        """Return the named parameters available to the script."""
        return {
            **self.extra,
            "source_table": self.source_table,
            "target_table": self.target_table,
            "update_column": self.update_column,
            "is_split": self.is_split,
            "reader_columns": _string_array_literal(self.reader_columns),
            "writer_columns": _string_array_literal(self.writer_columns),
            "execute_way": window.mode.value,
            "partition_date": window.partition_date,
            "yesterday": _timestamp_literal(window.day_start),
            "today": _timestamp_literal(window.day_end),
            "start_time": _timestamp_literal(window.start),
            "end_time": _timestamp_literal(window.end),
        }

    def read(self, spark: SparkSession, window: LoadWindow) -> DataFrame:
        """Return the script's result."""
        script = self.script
        for side, names in (
            ("reader", self.reader_columns),
            ("writer", self.writer_columns),
        ):
            script = script.replace(
                f"{{{side}_columns}}", ", ".join(map(quote, names)) or "*"
            )
        return spark.sql(script, args=self.parameters(window))


@dataclass(frozen=True)
class TransformedSource:
    """Source that applies ``step(df, window)`` to the output of another source."""

    source: Source
    step: Callable[[DataFrame, LoadWindow], DataFrame]

    def read(self, spark: SparkSession, window: LoadWindow) -> DataFrame:
        """Read the wrapped source and apply the transformation."""
        return self.step(self.source.read(spark, window), window)


def _string_array_literal(names: Sequence[str]) -> Column:
    return array(*map(lit, names))


def _timestamp_literal(timestamp: datetime | None) -> Column | None:
    return expr(f"TIMESTAMP_NTZ '{timestamp}'") if timestamp else None
