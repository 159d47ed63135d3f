"""Conform source data to a target schema: column rules, alignment and type conversion."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Container, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from loadbay.functions.dialects import TypeConversion, checked_cast
from loadbay.functions.names import as_schema, column, normal_name
from loadbay.functions.times import timestamp_ntz_lit
from loadbay.operators.rejects import (
    metadata_columns,
    data_schema,
    flag_rejects,
    with_source_record,
)
from loadbay.plans import PARTITION_COLUMN, SYNC_TIME_COLUMN, ColumnRules, LoadWindow

log = logging.getLogger(__name__)


class SchemaDrift(NamedTuple):
    """Columns present in only the source or only the target."""

    missing_in_source: list[str]
    missing_in_target: list[str]


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the listed columns in order, plus any metadata columns. An empty list keeps all."""
    return df.select(*map(column, [*names, *metadata_columns(df)])) if names else df


def exclude_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns by exact name, ignoring names that don't exist."""
    remaining_columns = [name for name in df.columns if name not in names]
    return (
        df
        if remaining_columns == df.columns
        else df.select(*map(column, remaining_columns))
    )


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Apply all renames simultaneously, so that two columns can swap names."""
    return _rename_columns(df, [mapping.get(name, name) for name in df.columns])


def normalize_names(df: DataFrame) -> DataFrame:
    """Lowercase column names and strip backticks, raising if the results collide."""
    return _rename_columns(df, _normalize_name_list(df.columns))


def apply_rules(df: DataFrame, rules: ColumnRules) -> DataFrame:
    """Select, exclude, rename and normalize columns, in that order."""
    selected_df = exclude_columns(select_columns(df, rules.select), rules.exclude)
    return normalize_names(rename_columns(selected_df, rules.rename))


def build_audit_columns(
    window: LoadWindow,
    sync_time_column: str | None = None,
    partition_column: str | None = None,
) -> dict[str, Column]:
    """Return the sync time and partition value expressions, omitting any without a column name."""
    audit_columns = {
        sync_time_column: timestamp_ntz_lit(window.synced_at),
        partition_column: lit(window.partition_date),
    }
    return {normal_name(name): value for name, value in audit_columns.items() if name}


def add_audit_columns(df: DataFrame, audit_columns: Mapping[str, Column]) -> DataFrame:
    """Append the audit columns, replacing any source columns with the same names."""
    return (
        exclude_columns(df, list(audit_columns)).withColumns(dict(audit_columns))
        if audit_columns
        else df
    )


def target_columns(
    target: StructType | str, rules: ColumnRules, kept: Container[str] = ()
) -> StructType:
    """Return the schema of the target columns that a load populates, with normalized names.

    Columns in ``kept`` are populated even if excluded, so a task can drop the source's sync time
    and partition columns and still write its own.
    """
    fields = [
        f for f in as_schema(target) if f.name not in rules.exclude or f.name in kept
    ]
    names = _normalize_name_list(field.name for field in fields)
    return StructType(
        [StructField(name, field.dataType) for name, field in zip(names, fields)]
    )


def find_schema_drift(source: Sequence[str], target: Sequence[str]) -> SchemaDrift:
    """Return the columns missing from each side, given two lists of normalized names."""
    return SchemaDrift(
        missing_in_source=[name for name in target if name not in source],
        missing_in_target=[name for name in source if name not in target],
    )


def align_to_target(
    df: DataFrame, target: StructType, audit_names: Iterable[str] = ()
) -> DataFrame:
    """Align a DataFrame to the target's columns, order and types.

    Target-only columns are filled with null and source-only columns are dropped, both with a
    warning. Rows with a value that cannot be cast are rejected. Columns in ``audit_names`` are
    generated by the load, so they count neither as schema drift nor as a match.
    """
    audit_names = set(audit_names)
    source_names = [name for name in data_schema(df).names if name not in audit_names]
    drift = find_schema_drift(
        source_names, [name for name in target.names if name not in audit_names]
    )
    if drift.missing_in_target == source_names:
        raise ValueError(
            f"no target column matches: {target.names} against {source_names}"
        )
    if drift.missing_in_source:
        log.warning(
            "columns missing in the source: %s", ", ".join(drift.missing_in_source)
        )
    if drift.missing_in_target:
        log.warning(
            "columns missing in the target: %s", ", ".join(drift.missing_in_target)
        )
    return _cast_columns(df, target)


def conform(
    df: DataFrame,
    rules: ColumnRules,
    target: StructType | str,
    window: LoadWindow,
    sync_time_column: str | None = SYNC_TIME_COLUMN,
    partition_column: str | None = PARTITION_COLUMN,
) -> DataFrame:
    """Apply a task's column rules, add the audit columns and align to the target schema."""
    audit_columns = build_audit_columns(window, sync_time_column, partition_column)
    prepared_df = add_audit_columns(apply_rules(df, rules), audit_columns)
    return align_to_target(
        prepared_df, target_columns(target, rules, kept=audit_columns), audit_columns
    )


def cast_to_dialect(
    df: DataFrame, conversion: TypeConversion, declared: StructType | str | None = None
) -> DataFrame:
    """Cast columns to another dialect's types, preferring the target's ``declared`` types.

    A value that cannot be cast becomes null and its row is rejected.
    """
    overrides = {field.name: field for field in as_schema(declared or StructType())}
    converted_schema = conversion.convert_schema(data_schema(df))
    return _cast_columns(
        df, StructType([overrides.get(f.name, f) for f in converted_schema])
    )


def cast_string_columns(df: DataFrame, target: StructType | str) -> DataFrame:
    """Cast string columns, e.g. from an uploaded CSV file, to the target's types by name.

    Empty strings become null, and rows with a value that cannot be cast are rejected. Unlike
    :func:`align_to_target`, this doesn't add missing columns, so an import can leave them unchanged.
    """
    normalized_df = normalize_names(df)
    target_fields = {
        field.name: field for field in target_columns(target, ColumnRules())
    }
    unknown = [name for name in normalized_df.columns if name not in target_fields]
    if unknown:
        raise ValueError(f"the target has no such columns: {', '.join(unknown)}")
    cleaned_df = with_source_record(normalized_df).replace("", None)
    return _cast_columns(
        cleaned_df, StructType([target_fields[name] for name in normalized_df.columns])
    )


def union_shards(shards: Sequence[DataFrame]) -> DataFrame:
    """Union shards by column name, widening types and keeping duplicates.

    Columns missing from a shard are filled with null. The unions form a balanced tree, since
    analyzing a chain of hundreds takes quadratic time.
    """
    if not shards:
        raise ValueError("there are no shards to combine")
    if len(shards) == 1:
        return normalize_names(shards[0])
    middle = len(shards) // 2
    left_df = union_shards(shards[:middle])
    right_df = union_shards(shards[middle:])
    return left_df.unionByName(right_df, allowMissingColumns=True)


def _cast_columns(df: DataFrame, target: StructType) -> DataFrame:
    source_types = {field.name: field.dataType for field in df.schema}
    values, reject_conditions = [], {}
    for field in target:
        source_type = source_types.get(field.name)
        target_type = field.dataType.simpleString()
        if source_type is None:
            values.append(lit(None).cast(field.dataType).alias(field.name))
        elif source_type.simpleString() == target_type:
            values.append(column(field.name))
        else:
            value = checked_cast(column(field.name), source_type, field.dataType)
            values.append(value.alias(field.name))
            cast_failed = column(field.name).isNotNull() & value.isNull()
            reject_conditions[f"{field.name} does not fit {target_type}"] = cast_failed
    flagged_df = flag_rejects(df, reject_conditions)
    return flagged_df.select(*values, *metadata_columns(flagged_df))


def _rename_columns(df: DataFrame, names: list[str]) -> DataFrame:
    return df if names == df.columns else df.toDF(*names)


def _normalize_name_list(names: Iterable[str]) -> list[str]:
    normalized = [normal_name(name) for name in names]
    duplicates = [name for name, count in Counter(normalized).items() if count > 1]
    if duplicates:
        raise ValueError(
            f"column names collide after normalising: {', '.join(duplicates)}"
        )
    return normalized
