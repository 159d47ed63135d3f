"""Transitive table-level and column-level lineage across sync tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, inline, lit, struct, transform

from loadbay.functions.names import normalized
from loadbay.operators.evaluation import with_pushdown_barrier
from loadbay.operators.graph import shortest_paths
from loadbay.operators.skew import salted_join
from loadbay.operators.tasks import (
    included_column_names,
    target_column_name,
    qualified_table_name,
    with_source_and_target_columns,
)


def table_lineage(tasks: DataFrame) -> DataFrame:
    """Map each table to all its downstream tables. ``is_origin`` flags tables no task writes to."""
    edges = tasks.select(
        qualified_table_name("source"), qualified_table_name("target")
    ).toDF("source", "target")
    edges = edges.dropna()
    target_tables = edges.select(
        col("target").alias("source"), lit(False).alias("is_origin")
    )
    return (
        salted_join(shortest_paths(edges), target_tables.distinct(), ["source"], "left")
        .fillna({"is_origin": True})
        .toDF("from_table", "to_table", "hops", "is_origin")
    )


def column_lineage(tasks: DataFrame, schema_snapshots: DataFrame) -> DataFrame:
    """Map each column to all its downstream columns, accounting for exclusions and renames."""

    def build_node(side: str, column_name: Column) -> Column:
        return struct(
            qualified_table_name(side).alias("table"), column_name.alias("column")
        ).alias(side)

    def build_edge(source_name: Column) -> Column:
        target_name = target_column_name(source_name, col("renames"))
        return struct(
            build_node("source", normalized(source_name)),
            build_node("target", target_name),
        )

    valid_edges = F.filter(
        transform(included_column_names("source"), build_edge),
        lambda edge: array_contains("target_names", edge["target"]["column"]),
    )
    tasks_with_columns = with_pushdown_barrier(
        with_source_and_target_columns(tasks, schema_snapshots),
        "target_names",
        transform(included_column_names("target"), normalized),
    )
    return (
        shortest_paths(tasks_with_columns.select(inline(valid_edges)))
        .filter("source != target")
        .select("source.*", "target.*", "hops")
        .toDF("from_table", "from_column", "to_table", "to_column", "hops")
    )
