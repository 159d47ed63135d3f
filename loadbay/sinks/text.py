"""Sink for warehouse tables stored as delimited text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructType

from loadbay.functions.names import as_schema, column, quote_table
from loadbay.functions.text import JSON_TIME_FORMATS
from loadbay.operators.delimited import (
    FIELD_SEPARATOR,
    LINE_COLUMN,
    format_line,
    line_corruption_checks,
)
from loadbay.plans import LoadWindow
from loadbay.sinks.warehouse import WarehouseSink
from loadbay.warehouse import Table, TextTable
from loadbay.warehouse.tables import describe_table

# By default, Spark's CSV writer trims whitespace and truncates timestamps to milliseconds.
_LOSSLESS_CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **JSON_TIME_FORMATS,
}


@dataclass(frozen=True)
class DelimitedSink(WarehouseSink):
    """Sink that writes headerless UTF-8 delimited files that round-trip losslessly.

    A missing target is created as a :class:`TextTable` using ``schema``, or the batch schema if it
    is unset. An existing :class:`TextTable`, CSV table or Hive text table keeps its columns and
    separator. Rows with values that the target format would alter are rejected.
    """

    compression: str = "gzip"
    separator: str = FIELD_SEPARATOR
    schema: StructType | str | None = None

    def prepare(self, spark: SparkSession, schema: StructType) -> StructType:
        if not spark.catalog.tableExists(quote_table(self.table)):
            fields = self._fields(as_schema(self.schema or schema))
            columns_ddl = ", ".join(
                [fields.toDDL(), *(f"{name} string" for name in self._load_level)]
            )
            partition_columns = [*self._load_level, *self._filing_level]
            TextTable(spark, self.table).create(
                columns_ddl, partition_columns, self.separator, self.compression
            )
        return self._fields(spark.table(quote_table(self.table)).schema)

    def refusals(self, spark: SparkSession, schema: StructType) -> dict[str, Column]:
        if self._is_view(spark):
            return line_corruption_checks(
                schema, TextTable(spark, self.table).separator
            )
        table = Table(spark, self.table)
        if table.file_format == "csv":
            return _lossy_csv_conditions(schema, table.options)
        return line_corruption_checks(
            schema, table.options.get("field.delim", FIELD_SEPARATOR)
        )

    def write(self, batch: DataFrame, window: LoadWindow, load_id: str) -> None:
        spark = batch.sparkSession
        if not self._is_view(spark):
            table_options = Table(spark, self.table).options
            options = {
                key: value
                for key, value in _LOSSLESS_CSV_OPTIONS.items()
                if key.lower() not in table_options
            }
            self._store(Table(spark, self.table, options), batch, window, load_id)
            return
        target = TextTable(spark, self.table)
        fields = self._fields(target.read().schema)
        missing_fields = [
            field for field in fields if field.name.lower() not in batch.columns
        ]
        padded_batch = batch.withColumns(
            {f.name: lit(None).cast(f.dataType) for f in missing_fields}
        )
        lines = padded_batch.select(
            format_line(fields, target.separator).alias(LINE_COLUMN)
        )
        self._store(target.lines, lines, window, load_id)

    def _fields(self, schema: StructType) -> StructType:
        return StructType(
            [field for field in schema if field.name not in self._load_level]
        )

    def _is_view(self, spark: SparkSession) -> bool:
        return describe_table(spark, self.table)["type"] == "VIEW"


def _lossy_csv_conditions(
    schema: StructType, options: dict[str, str]
) -> dict[str, Column]:
    """Map rejection reasons to conditions for values that these CSV options cannot round-trip."""
    is_quoted = options.get("quote", '"') not in ("", "\0")
    separator = options.get("sep", options.get("delimiter", ","))
    conditions = {}
    for field in schema:
        if isinstance(field.dataType, StringType):
            value = column(field.name)
            null_markers = {options.get("nullvalue", ""), *([] if is_quoted else [""])}
            conditions[f"{field.name} would be read as null"] = value.isin(
                *null_markers
            )
            conditions[f"{field.name} holds a line break"] = value.rlike("[\r\n]")
            if not is_quoted:
                conditions[f"{field.name} holds the separator"] = value.contains(
                    separator
                )
    return conditions
