"""DataFrame operations on the task table: source row selection and column mapping.

Jobs and reports that cover thousands of tasks use these expressions in a single join, whereas
building a ``SyncTask`` for each would launch thousands of Spark jobs.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    left,
    length,
    lit,
    struct,
    substring_index,
    transform,
    transform_values,
    try_element_at,
    when,
)

from loadbay.functions.arrays import null_safe_contains, array_or_empty
from loadbay.functions.names import column, normalized
from loadbay.functions.times import parse_load_date
from loadbay.functions.variants import json_array, json_object, variant_text
from loadbay.operators.evaluation import with_pushdown_barrier
from loadbay.operators.skew import salted_join
from loadbay.operators.versions import latest_per_key
from loadbay.plans import LoadMode
from loadbay.workspace import checkpoint

# Maps the internal name of each column metadata field to its key in the schema snapshot JSON.
COLUMN_FIELDS = {
    "name": "name",
    "type": "type",
    "comment": "comment",
    "nullable": "Null",
    "default": "Default",
}
_SHARD_NUMBER_PATTERN = r"_(0|-?[1-9][0-9]{0,17})\z"


def active_tasks(tasks_df: DataFrame, projects_df: DataFrame) -> DataFrame:
    """Return the active tasks of active projects."""
    active_projects_df = projects_df.filter("is_active").select("project_id")
    return tasks_df.filter("is_active").join(
        active_projects_df, "project_id", "left_semi"
    )


def qualified_table_name(side: str) -> Column:
    """Format a task's ``source`` or ``target`` as ``type:database.table``; null without a type."""
    return concat(f"{side}_type", lit(":"), f"{side}_db", lit("."), f"{side}_table")


def with_source_and_target_columns(
    tasks_df: DataFrame, snapshots_df: DataFrame, fields: Iterable[str] = ("name",)
) -> DataFrame:
    """Add ``source_columns``, ``target_columns`` and the parsed ``renames`` to each task.

    Each column array holds structs of the given ``fields`` from the table's latest schema snapshot.
    The array is null if there is no snapshot, and empty if the snapshot cannot be parsed.
    """
    table_key = ("endpoint_type", "db_name", "table_name")
    schemas_df = checkpoint(table_columns(snapshots_df, fields))
    for side in ("source", "target"):
        join_keys = [f"{side}_type", f"{side}_db", f"{side}_table"]
        columns_df = schemas_df.select(*table_key, "columns").toDF(
            *join_keys, f"{side}_columns"
        )
        tasks_df = tasks_df.join(columns_df, join_keys, "left")
    return with_renames(tasks_df)


def with_renames(tasks_df: DataFrame) -> DataFrame:
    """Parse each task's ``rename_columns`` into a ``renames`` map; null if the JSON is invalid."""
    renames = transform_values(
        json_object(col("rename_columns")), lambda _, v: variant_text(v)
    )
    return with_pushdown_barrier(tasks_df, "renames", renames)


def table_columns(snapshots_df: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Return each table's latest schema snapshot with its JSON parsed into a ``columns`` array."""

    def parse_column(entry: Column) -> Column:
        return struct(
            *(variant_text(entry, f"$.{COLUMN_FIELDS[f]}").alias(f) for f in fields)
        )

    table_key = ("endpoint_type", "db_name", "table_name")
    columns = array_or_empty(transform(json_array(col("meta_data")), parse_column))
    latest_df = latest_per_key(
        snapshots_df, table_key, struct("update_time", "schema_id")
    )
    return latest_df.select(*table_key, columns.alias("columns"))


def included_column_names(side: str) -> Column:
    """Return the source or target column names that the task doesn't exclude."""
    return F.filter(
        col(f"{side}_columns.name"),
        lambda name: name.isNotNull()
        & ~null_safe_contains(name, col("exclude_columns")),
    )


def target_column_name(source_name: Column, renames: Column) -> Column:
    """Return the normalised target name of a source column, after applying renames."""
    return normalized(coalesce(try_element_at(renames, source_name), source_name))


def with_window_bounds(runs_df: DataFrame) -> DataFrame:
    """Add the inclusive bounds ``not_before`` and ``not_after`` from each run's mode and dates."""
    mode = col("execute_way")
    day_start = parse_load_date(col("partition_date")).cast("timestamp_ntz")
    day_end = day_start + expr("INTERVAL 1 DAY")
    lower_bound = when(mode == LoadMode.DAILY, day_start).when(
        mode == LoadMode.RANGE, col("window_start")
    )
    upper_bound = (
        when(mode == LoadMode.DAILY, day_end)
        .when(mode == LoadMode.FULL, day_end - expr("INTERVAL 1 MICROSECOND"))
        .when(mode == LoadMode.RANGE, col("window_end"))
    )
    return runs_df.withColumns({"not_before": lower_bound, "not_after": upper_bound})


def in_run_window(timestamp: Column, run: Column) -> Column:
    """Check whether a timestamp is in a run's window; true if the task has no update column."""
    meets_lower_bound = (run["execute_way"] == LoadMode.FULL) | (
        timestamp >= run["not_before"]
    )
    has_no_update_column = coalesce(run["update_column"], lit("")) == ""
    return has_no_update_column | (meets_lower_bound & (timestamp <= run["not_after"]))


def join_source_rows_to_runs(
    source_df: DataFrame, runs_df: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Join source rows to the runs that read them, matching on ``db_name`` and ``table_name``.

    The result has the source columns plus a ``run`` struct. Table names are split into a base name
    and a shard number, so matching a shard range of any size takes two comparisons. The join is
    salted because a single source may hold a large fraction of the rows.
    """
    is_sharded = col("tb_first").isNotNull() & col("tb_last").isNotNull()
    source_table = col("source_table")
    keyed_runs_df = runs_df.select(
        *extra_keys,
        col("source_db").alias("db_name"),
        when(is_sharded, source_table).otherwise(_stem(source_table)).alias("_stem"),
        when(is_sharded, col("tb_first"))
        .otherwise(_number(source_table))
        .alias("_first"),
        when(is_sharded, col("tb_last"))
        .otherwise(_number(source_table))
        .alias("_last"),
        struct("*").alias("run"),
    )
    table_name = col("table_name")
    keyed_source_df = source_df.withColumns(
        {"_stem": _stem(table_name), "_number": _number(table_name)}
    )
    shard_number = col("_number")
    first_shard = col("_first")
    last_shard = col("_last")
    return (
        salted_join(keyed_source_df, keyed_runs_df, [*extra_keys, "db_name", "_stem"])
        .filter(
            shard_number.eqNullSafe(first_shard)
            | shard_number.between(first_shard, last_shard)
        )
        .select(*map(column, source_df.columns), "run")
    )


def _stem(table: Column) -> Column:
    suffix_length = length(substring_index(table, "_", -1)) + 1
    base_name = left(table, length(table) - suffix_length)
    return when(table.rlike(_SHARD_NUMBER_PATTERN), base_name).otherwise(table)


def _number(table: Column) -> Column:
    return when(
        table.rlike(_SHARD_NUMBER_PATTERN),
        substring_index(table, "_", -1).cast("bigint"),
    )
