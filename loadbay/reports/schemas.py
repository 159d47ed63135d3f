"""Comparing and deriving table schemas, for all tasks at once.

A table's columns stay together in one array, so these jobs join tables and not columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    inline,
    least,
    lit,
    lower,
    map_values,
    map_zip_with,
    sequence,
    struct,
    transform,
    when,
)

from loadbay.functions.arrays import map_from_entries_keep_first, null_safe_contains
from loadbay.functions.ddl import create_table_statement, declared_type
from loadbay.functions.dialects import DIALECTS
from loadbay.functions.names import normalized
from loadbay.operators.tasks import (
    COLUMN_FIELDS,
    included_column_names,
    target_column_name,
    table_columns,
    with_source_and_target_columns,
)
from loadbay.workspace import checkpoint

_SHARDS_PER_CHUNK = 65_536


def schema_drift(tasks: DataFrame, snapshots: DataFrame) -> DataFrame:
    """List the columns that only one side of a task has, once its column rules are applied.

    The partition and sync-time columns, which the load adds itself, are not missing in the source.
    Tasks with a side that has no snapshot are left out.
    """
    source = transform(
        included_column_names("source"),
        lambda name: target_column_name(name, col("renames")),
    )
    target = transform(included_column_names("target"), normalized)
    supplied = concat(source, array("partition_column", "sync_time_column"))

    def missing_in(side: str, names: Column) -> Column:
        return transform(
            names,
            lambda name: struct(
                name.alias("column_name"), lit(side).alias("missing_in")
            ),
        )

    findings = concat(
        missing_in("source", array_except(target, supplied)),
        missing_in("target", array_except(source, target)),
    )
    return with_source_and_target_columns(tasks, snapshots).select(
        "task_id", inline(findings)
    )


def shard_schema_drift(tasks: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compare each numbered shard with its task's first, the only one that a load consults.

    The ``issue`` is a ``missing`` or ``extra`` column, a different ``type``, or ``no_snapshot``.
    """

    def typed_name(entry: Column) -> Column:
        declared = struct(lower(entry["type"]).alias("type"))
        return struct(normalized(entry["name"]).alias("name"), declared.alias("value"))

    named = F.filter("columns", lambda entry: entry["name"].isNotNull())
    types = map_from_entries_keep_first(transform(named, typed_name))
    known = checkpoint(
        table_columns(snapshots, ("name", "type")).withColumn("columns", types)
    )

    def with_types(rows: DataFrame, number: str, name: str, how: str) -> DataFrame:
        table = ["source_type", "source_db", "shard_table"]
        shards = rows.withColumn("shard_table", concat_ws("_", "source_table", number))
        return shards.join(known.toDF(*table, name), table, how)

    def finding(name: Column, issue: Column, first: Column, own: Column) -> Column:
        labels = ("column_name", "issue", "first_type", "shard_type")
        values = (name, issue, first, own)
        return struct(
            *(v.cast("string").alias(label) for v, label in zip(values, labels))
        )

    def compare(name: Column, first: Column, own: Column) -> Column:
        issue = when(own.isNull(), "missing").when(first.isNull(), "extra")
        return finding(
            name, issue.when(first != own, "type"), first["type"], own["type"]
        )

    nothing = lit(None)
    findings = coalesce(
        map_values(map_zip_with("first_types", "own_types", compare)),
        array(finding(nothing, lit("no_snapshot"), nothing, nothing)),
    )
    sharded = tasks.filter(col("tb_first") < col("tb_last"))
    # A range is unfolded in stretches, each in a task of its own, so it may be of any width.
    start = col("stretch_start")
    last = col("tb_last").cast("bigint")
    starts = sequence(col("tb_first").cast("bigint") + 1, last, lit(_SHARDS_PER_CHUNK))
    numbers = sequence(start, least(start + _SHARDS_PER_CHUNK - 1, last)).cast(
        "array<int>"
    )
    later_shards = (
        with_types(sharded, "tb_first", "first_types", "inner")
        .withColumn("stretch_start", explode(starts))
        .repartition(
            tasks.sparkSession.sparkContext.defaultParallelism, "task_id", start
        )
        .withColumn("shard_no", explode(numbers))
    )
    return (
        with_types(later_shards, "shard_no", "own_types", "left")
        .select("task_id", "shard_no", inline(findings))
        .filter(col("issue").isNotNull())
    )


def target_definitions(tasks: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Define the target of every task whose source has a snapshot and whose target has none.

    Each task gets its target's ``columns``, which are the source's without the excluded ones and in
    converted types, and the ``statement`` that creates the table.
    """
    source = col("source_type")
    target = col("target_type")

    def converted(entry: Column, index: Column) -> Column:
        placed = entry.withField("source_position", index + 1)
        return placed.withField("type", declared_type(entry["type"], source, target))

    columns = F.filter(
        transform("source_columns", converted),
        lambda entry: ~null_safe_contains(entry["name"], col("exclude_columns")),
    )
    statement = create_table_statement(
        dialect=target,
        database=col("target_db"),
        table=col("target_table"),
        columns=col("columns"),
        sync_time_column=col("sync_time_column"),
        partition_column=col("partition_column"),
    )
    supported = tasks.filter(source.isin(*DIALECTS) & target.isin(*DIALECTS))
    return (
        with_source_and_target_columns(supported, snapshots, COLUMN_FIELDS)
        .filter(col("source_columns").isNotNull() & col("target_columns").isNull())
        .withColumn("columns", columns)
        .withColumn("statement", statement)
        .select(
            "task_id",
            "target_type",
            "target_db",
            "target_table",
            "columns",
            "statement",
        )
    )
