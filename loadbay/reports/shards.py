"""Audits of sharded sources and of the shard layout."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    date_add,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    nullif,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from loadbay.functions.names import column
from loadbay.functions.routing import SHARD_COUNT, shard_columns, shard_number
from loadbay.functions.times import EPOCH, load_label, timestamp_ntz_lit
from loadbay.operators.filters import filter_window, daily_load_dates
from loadbay.operators.versions import Versioning
from loadbay.plans import PARTITION_COLUMN, LoadWindow, ShardRule, UpdateClock
from loadbay.sources.tables import build_shard_filter


def shard_audit(
    source: DataFrame,
    rules: Mapping[str, ShardRule],
    clock: UpdateClock,
    start_date: str,
    end_date: str,
) -> DataFrame:
    """Count databases, tables, empty tables and rows per shard rule and daily load.

    ``source`` must have ``db_name`` and ``table_name`` columns. It is scanned only once.
    """
    shards_by_rule = {name: rule.shards() for name, rule in rules.items()}
    window = LoadWindow.between(
        LoadWindow.daily(start_date).day, LoadWindow.daily(end_date).day_end, end_date
    )
    in_any_rule = build_shard_filter(
        [shard for shards in shards_by_rule.values() for shard in shards]
    )
    rule_names = array(
        *(
            when(build_shard_filter(shards), name)
            for name, shards in shards_by_rule.items()
        )
    )
    daily_counts = (
        filter_window(source.filter(in_any_rule), clock, window)
        .select("db_name", "table_name", explode(daily_load_dates(clock)).alias("day"))
        .groupBy("db_name", "table_name", "day")
        .count()
        .select(explode(array_compact(rule_names)).alias("shard_rule"), "day", "count")
        .groupBy("shard_rule", "day")
        .agg(count("*").alias("tables_with_rows"), F.sum("count").alias("row_num"))
    )

    rule_sizes = [
        struct(
            lit(name).alias("shard_rule"),
            lit(len({shard.database for shard in shards}))
            .cast("bigint")
            .alias("db_num"),
            lit(len(shards)).cast("bigint").alias("t_num"),
        )
        for name, shards in shards_by_rule.items()
    ]
    day = date_add(timestamp_ntz_lit(window.start).cast("date"), col("id").cast("int"))
    day_offsets = source.sparkSession.range(
        (window.end - window.start).days, numPartitions=1
    )
    return (
        day_offsets.select(day.alias("day"), inline(array(*rule_sizes)))
        .join(daily_counts, ["shard_rule", "day"], "left")
        .select(
            "shard_rule",
            load_label(col("day")).alias(PARTITION_COLUMN),
            "db_num",
            "t_num",
            (col("t_num") - zeroifnull("tables_with_rows")).alias("t_num_0"),
            zeroifnull("row_num").alias("map_input_nums"),
        )
    )


def compute_shard_balance(
    df: DataFrame, routing_ids: Sequence[str], key: str
) -> DataFrame:
    """Compute each candidate routing ID's row distribution over the 256 shards and the null shard.

    ``load_factor`` is 1 for an even share of the rows, and ``key_num`` counts distinct keys.
    """
    routes = [
        struct(lit(name).alias("route_by"), shard_number(column(name)).alias("shard"))
        for name in routing_ids
    ]
    routed_rows = df.select(
        inline(array(*routes)), column(key).alias("key"), lit(1).alias("n")
    )
    all_shards = df.sparkSession.range(-1, SHARD_COUNT, numPartitions=1).select(
        explode(lit(list(routing_ids))).alias("route_by"),
        nullif(col("id").cast("int"), lit(-1)).alias("shard"),
        lit(0).alias("n"),
    )
    total_rows = F.sum("row_num").over(Window.partitionBy("route_by"))
    return (
        routed_rows.unionByName(all_shards, allowMissingColumns=True)
        .groupBy("route_by", "shard")
        .agg(F.sum("n").alias("row_num"), count_distinct("key").alias("key_num"))
        .select(
            "route_by",
            *_prefixed_shard_columns(col("shard")),
            "row_num",
            "key_num",
            try_divide(SHARD_COUNT * col("row_num"), total_rows).alias("load_factor"),
        )
    )


def find_cross_shard_duplicates(
    source: DataFrame, key: str, update_column: str, compare_columns: Sequence[str]
) -> DataFrame:
    """Find primary keys that appear in more than one physical table.

    ``is_conflict`` is true when rows tied on the latest update time differ in ``compare_columns``,
    so they cannot be deduplicated by timestamp. Keys are unique within a table, which bounds the
    size of each shard list. Keys are counted first so that lists are only collected for duplicates.
    """
    updated_at = column(update_column)
    values = struct(*map(column, compare_columns))
    # Both orderings pick the latest update time, but break ties by value in opposite directions.
    max_values = max_by(values, struct(updated_at, values))
    min_values = min_by(
        values,
        struct(updated_at.isNull(), timestamp_ntz_lit(EPOCH) - updated_at, values),
    )
    shards = sort_array(collect_set(concat_ws(".", "db_name", "table_name")))
    duplicate_keys = source.groupBy(key).count().filter(col("count") > 1).select(key)
    return (
        source.join(duplicate_keys, key, "left_semi")
        .groupBy(key)
        .agg(
            count("*").alias("copies"),
            array_join(shards, ",").alias("shards"),
            F.max(updated_at).alias("latest_update"),
            (max_values != min_values).alias("is_conflict"),
        )
    )


def find_stale_shard_copies(
    changes: DataFrame, versioning: Versioning, routing_id: str, change_id: str
) -> DataFrame:
    """Find shards that still hold stale versions of a record after its routing ID changed.

    Versions are first aggregated to one row per record and shard, so each window partition has at
    most 257 rows regardless of the number of versions.
    """
    current_shard = max_by("shard", "newest").over(Window.partitionBy(*versioning.keys))
    return (
        changes.filter(versioning.has_key())
        .groupBy(*versioning.keys, shard_number(column(routing_id)).alias("shard"))
        .agg(
            count_distinct(column(change_id)).alias("versions"),
            F.max(PARTITION_COLUMN).alias("last_partition"),
            F.max(versioning.version()).alias("newest"),
        )
        .withColumn("current", current_shard)
        .filter(~col("shard").eqNullSafe(col("current")))
        .select(
            *versioning.keys,
            *_prefixed_shard_columns(col("shard")),
            *_prefixed_shard_columns(col("current"), prefix="current_"),
            "versions",
            "last_partition",
        )
    )


def _prefixed_shard_columns(shard: Column, prefix: str = "") -> list[Column]:
    return [value.alias(prefix + name) for name, value in shard_columns(shard).items()]
