"""Flagging of rows that cannot be loaded, so they are counted and quarantined instead of dropped.

A load adds a few metadata columns alongside the data. Their names share a prefix, and column rules
pass them through unchanged.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    nullif,
    split,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from loadbay.functions.names import column

log = logging.getLogger(__name__)

_REASON_SEPARATOR = "; "
_METADATA_PREFIX = "_load_"
REJECT_REASON = f"{_METADATA_PREFIX}reject_reason"
SOURCE_RECORD = f"{_METADATA_PREFIX}source_record"
VERSION = f"{_METADATA_PREFIX}version"


def metadata_columns(df: DataFrame) -> list[str]:
    """Return the names of the load's internal metadata columns."""
    return [name for name in df.columns if name.startswith(_METADATA_PREFIX)]


def data_schema(df: DataFrame) -> StructType:
    """Return the schema without metadata columns."""
    return StructType([f for f in df.schema if not f.name.startswith(_METADATA_PREFIX)])


def drop_metadata_columns(df: DataFrame) -> DataFrame:
    """Drop the metadata columns, leaving only the data columns."""
    return df.drop(*metadata_columns(df))


def with_source_record(df: DataFrame) -> DataFrame:
    """Add the original row as a struct column. Spark prunes it when rejects aren't stored."""
    if SOURCE_RECORD in df.columns:
        return df
    return df.withColumn(SOURCE_RECORD, struct(*map(column, data_schema(df).names)))


def flag_rejects(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Append each reject reason to rows matching its condition. Valid rows have a null reason."""
    if not conditions:
        return df
    existing_reasons = [col(REJECT_REASON)] if has_reject_column(df) else []
    new_reasons = [when(condition, reason) for reason, condition in conditions.items()]
    all_reasons = concat_ws(_REASON_SEPARATOR, *existing_reasons, *new_reasons)
    return df.withColumn(REJECT_REASON, nullif(all_reasons, lit("")))


def reject_reason_count() -> Column:
    """Count the validation checks that a row failed."""
    return zeroifnull(array_size(split(REJECT_REASON, _REASON_SEPARATOR)))


def has_reject_column(df: DataFrame) -> bool:
    """Check for the reject reason column, which exists once any validation has been applied."""
    return REJECT_REASON in df.columns


def is_rejected(df: DataFrame) -> Column:
    """Check whether a row has a reject reason."""
    return col(REJECT_REASON).isNotNull() if has_reject_column(df) else lit(False)


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return df.filter(~is_rejected(df)).drop(REJECT_REASON, SOURCE_RECORD)


def rejected(df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, each with its source record."""
    return with_source_record(df.filter(is_rejected(df)))


def row_count_aggregates(df: DataFrame) -> list[Column]:
    """Return the aggregates ``rows_read`` and ``rows_failed``."""
    return [
        count("*").alias("rows_read"),
        count_if(is_rejected(df)).alias("rows_failed"),
    ]


def log_row_counts(df: DataFrame, label: str) -> tuple[int, int]:
    """Log and return the read and rejected row counts, using one scan of the validated columns."""
    rows_read, rows_failed = df.agg(*row_count_aggregates(df)).first()
    level = logging.WARNING if rows_failed else logging.INFO
    log.log(level, "%s: %s rows read, %s rejected", label, rows_read, rows_failed)
    return rows_read, rows_failed
