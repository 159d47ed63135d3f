"""Delimited-text tables that can be queried by column name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from loadbay.functions.names import as_schema, quote, quote_table, sql_string
from loadbay.functions.text import is_nested
from loadbay.operators.delimited import (
    FIELD_SEPARATOR,
    LINE_COLUMN,
    NULL_MARKER,
    split_pattern,
)
from loadbay.warehouse.tables import Table, describe_table

_SEPARATOR_PROPERTY = "loadbay.separator"


class TextTable:
    """A table of raw lines, ``<name>__lines``, parsed into typed columns by the view ``name``.

    Unlike a CSV table, it distinguishes empty strings from nulls without quoting. Unlike a Hive
    text table, it needs no Hive libraries.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.name = name
        self.lines = Table(spark, f"{name}__lines")

    def create(
        self,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        separator: str = FIELD_SEPARATOR,
        compression: str = "gzip",
    ) -> TextTable:
        """Create an empty table. An existing table keeps its definition and data."""
        schema = as_schema(schema)
        storage_schema = StructType(
            [StructField(name, StringType()) for name in (LINE_COLUMN, *partition_by)]
        )
        self.lines.create(
            storage_schema, partition_by, "text", {"compression": compression}
        )
        data_fields = (field for field in schema if field.name not in partition_by)
        columns = [_field_sql(index, field) for index, field in enumerate(data_fields)]
        columns += [quote(name) for name in partition_by if name in schema.names]
        split_expr = f"split({LINE_COLUMN}, {sql_string(split_pattern(separator))})"
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {quote_table(self.name)} "
            f"TBLPROPERTIES ({sql_string(_SEPARATOR_PROPERTY)} = {sql_string(separator)}) AS "
            f"SELECT {', '.join(columns)} "
            f"FROM (SELECT *, {split_expr} AS _fields FROM {quote_table(self.lines.name)})"
        )
        return self

    @property
    def separator(self) -> str:
        """The field delimiter."""
        return describe_table(self.spark, self.name)["table_properties"][
            _SEPARATOR_PROPERTY
        ]

    def read(self) -> DataFrame:
        """Read the typed data columns, followed by the partition columns."""
        return self.spark.table(quote_table(self.name))


def _field_sql(index: int, field: StructField) -> str:
    raw_expr = f"nullif(get(_fields, {index}), {sql_string(NULL_MARKER)})"
    dtype = field.dataType
    if isinstance(dtype, BinaryType):
        typed_expr = f"try_to_binary({raw_expr}, 'hex')"
    elif is_nested(dtype):
        typed_expr = f"try_variant_get(try_parse_json({raw_expr}), '$', {sql_string(dtype.simpleString())})"
    else:
        typed_expr = f"try_cast({raw_expr} AS {dtype.simpleString()})"
    return f"{typed_expr} AS {quote(field.name)}"
