"""Quoting and normalisation of column and table names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, lower, translate
from pyspark.sql.types import StructType


def quote(name: str) -> str:
    """Quote one identifier for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def quote_table(name: str) -> str:
    """Quote each part of a qualified table name."""
    return ".".join(quote(part) for part in name.split("."))


def sql_string(text: str) -> str:
    """Format ``text`` as an escaped Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str) -> Column:
    """Reference a top-level column, even if its name contains dots or backticks."""
    return expr(quote(name))


def as_schema(schema: StructType | str) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def normal_name(name: str) -> str:
    """Normalise a column name for matching by lowercasing it and removing backticks."""
    return name.lower().replace("`", "")


def normalized(name: Column) -> Column:
    """Apply :func:`normal_name` to a column of names."""
    return translate(lower(name), "`", "")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
