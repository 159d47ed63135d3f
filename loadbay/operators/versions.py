"""Operators for change data capture (CDC) tables, where a record's latest version is current."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    lead,
    lit,
    max_by,
    percentile_approx,
    row_number,
    struct,
    when,
)

from loadbay.functions.arrays import count_below, double_array_lit
from loadbay.functions.names import column
from loadbay.functions.routing import shard_columns, shard_number
from loadbay.functions.times import EPOCH, seconds_between, timestamp_ntz_lit
from loadbay.operators.skew import MAX_PARTIAL_SKETCHES, build_hot_key_predicate
from loadbay.plans import PARTITION_COLUMN

# If no routing id is given, the first of these columns present in the table is used.
DEFAULT_ROUTING_IDS = ("md5_id", "firm_eid", "id")

_NUM_TIME_BUCKETS = 1024


@dataclass(frozen=True)
class Versioning:
    """The columns that identify a record, order its versions and mark it as deleted.

    Versions are ordered by time and then by the tie-breakers, with nulls sorting lowest.
    """

    keys: Sequence[str] = ("md5_id",)
    time: str = "local_row_update_time"
    tie_breakers: Sequence[str] = ()
    delete_flag: str = "is_delete"

    def order(self) -> list[Column]:
        """Return the sort columns for a record's versions, in order of precedence."""
        return [column(name) for name in dict.fromkeys([self.time, *self.tie_breakers])]

    def version(self) -> Column:
        """Return a non-null sort key that is greater for newer versions."""
        return struct(*self.order())

    def has_key(self) -> Column:
        """Check that all key columns are non-null."""
        return has_key(self.keys)

    def is_deleted(self, record: Column | None = None) -> Column:
        """Check the delete flag of the row, or of the ``record`` struct if given. Never null."""
        flag = column(self.delete_flag) if record is None else record[self.delete_flag]
        return flag.eqNullSafe(1)


def has_key(keys: Sequence[str]) -> Column:
    """Check that all key columns are non-null."""
    condition = column(keys[0]).isNotNull()
    for key in keys[1:]:
        condition &= column(key).isNotNull()
    return condition


def latest_per_key(
    df: DataFrame, keys: Sequence[str], *version_columns: Column
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest version. Null keys form one group.

    ``version_columns`` are compared in order, with nulls sorting lowest. Existing columns add no
    shuffle data, whereas a struct of them is shuffled as an extra copy alongside the row.

    Because the rank filter directly follows the window, Spark reduces each key to one row per input
    task before the shuffle. Even a key with a third of all rows costs no more than any other.
    """
    order_by = [col.desc_nulls_last() for col in version_columns]
    window_spec = Window.partitionBy(*map(column, keys)).orderBy(*order_by)
    ranked_df = df.withColumn("_rank", row_number().over(window_spec))
    return ranked_df.filter(F.col("_rank") == 1).drop("_rank")


def newest(changes_df: DataFrame, versioning: Versioning) -> DataFrame:
    """Return the latest version of each record, including deleted records."""
    return latest_per_key(changes_df, versioning.keys, *versioning.order())


def assign_shards(df: DataFrame, routing_id: str | None = None) -> DataFrame:
    """Add ``db_id`` and ``table_id``; both are null unless the id ends in two hex digits."""
    routing_id = routing_id or next(
        (name for name in DEFAULT_ROUTING_IDS if name in df.columns), None
    )
    if routing_id is None:
        raise ValueError(
            f"name a routing id; the table has none of {DEFAULT_ROUTING_IDS}"
        )
    return df.withColumns(shard_columns(shard_number(column(routing_id))))


def snapshot_diff(
    changes_df: DataFrame,
    versioning: Versioning,
    old_partition: str,
    new_partition: str,
    compare_columns: Sequence[str],
) -> DataFrame:
    """Return the net inserts, updates and deletes between the snapshots as of two partitions.

    A single aggregation computes both states, so no snapshot is materialised and no join is needed.
    Deletes carry the old values of ``compare_columns``; inserts and updates carry the new values.
    """
    partition_column = F.col(PARTITION_COLUMN)
    active_values = when(
        ~versioning.is_deleted(), struct(*map(column, compare_columns))
    )

    def get_values_as_of(partition: str) -> Column:
        return max_by(
            active_values, when(partition_column <= partition, versioning.version())
        )

    old, new = F.col("_old"), F.col("_new")
    change_kind = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return (
        changes_df.filter(
            versioning.has_key()
            & (partition_column <= max(old_partition, new_partition))
        )
        .groupBy(*versioning.keys)
        .agg(
            get_values_as_of(old_partition).alias("_old"),
            get_values_as_of(new_partition).alias("_new"),
        )
        .filter(~old.eqNullSafe(new))
        .select(
            *versioning.keys,
            change_kind.alias("change_kind"),
            *(coalesce(new, old)[name].alias(name) for name in compare_columns),
        )
    )


def version_history(changes_df: DataFrame, versioning: Versioning) -> DataFrame:
    """Build an SCD Type 2 history with version numbers and ``[valid_from, valid_to)`` intervals.

    There is one version per key and distinct timestamp, numbered by a window over the key. Hot keys
    are first split into time buckets. Each bucket is numbered independently, then adjusted using
    the version count of the preceding buckets and the start of the next one.
    """
    keys = list(versioning.keys)
    timestamp = column(versioning.time)
    version = versioning.version()
    valid_df = changes_df.filter(versioning.has_key() & timestamp.isNotNull())
    bucket_defaults = {
        "_span": lit(0),
        "_before": lit(0),
        "_next_start": timestamp_ntz_lit(None),
    }
    bucketed_df = valid_df.withColumns(bucket_defaults)

    is_hot = build_hot_key_predicate(valid_df, keys)
    if is_hot is not None:
        hot_times_df = valid_df.filter(is_hot).select(*keys, timestamp)
        bucket = _time_bucket(hot_times_df, timestamp)
        bucket_stats_df = _time_bucket_neighbours(
            hot_times_df.distinct().withColumn("_span", bucket), keys, timestamp
        )
        # Time bucketing cannot split rows with the same timestamp, so deduplicate them first.
        hot_df = latest_per_key(
            valid_df.filter(is_hot), [*keys, versioning.time], version
        )
        # Safe to broadcast: at most 1 / HOT_KEY_THRESHOLD keys, up to _NUM_TIME_BUCKETS rows each.
        hot_df = hot_df.withColumn("_span", bucket).join(
            broadcast(bucket_stats_df), [*keys, "_span"]
        )
        bucketed_df = bucketed_df.filter(~is_hot).unionByName(hot_df)

    repartitioned_df = bucketed_df.repartition(*keys, "_span")
    versions_df = latest_per_key(
        repartitioned_df, [*keys, "_span", versioning.time], version
    )
    window_spec = Window.partitionBy(*keys, "_span").orderBy(timestamp)
    history_columns = {
        "valid_from": timestamp,
        "valid_to": coalesce(lead(timestamp).over(window_spec), "_next_start"),
        "version_no": row_number().over(window_spec).cast("bigint") + F.col("_before"),
    }
    return (
        versions_df.withColumns(history_columns)
        .withColumn("is_current", F.col("valid_to").isNull())
        .drop(versioning.time, "_span", "_before", "_next_start")
    )


def _time_bucket(df: DataFrame, timestamp: Column) -> Column:
    """Return a time bucket index, using approximate quantiles of ``df`` to balance the buckets."""
    epoch_seconds = seconds_between(timestamp_ntz_lit(EPOCH), timestamp).cast("double")
    quantiles = double_array_lit(
        i / _NUM_TIME_BUCKETS for i in range(1, _NUM_TIME_BUCKETS)
    )
    boundaries = (
        df.coalesce(MAX_PARTIAL_SKETCHES)
        .agg(percentile_approx(epoch_seconds, quantiles))
        .first()
    )
    return count_below(boundaries[0], epoch_seconds)


def _time_bucket_neighbours(
    times_df: DataFrame, keys: list[str], timestamp: Column
) -> DataFrame:
    """For each key and bucket, return the count of earlier versions and the next bucket's start."""
    window_spec = Window.partitionBy(*keys).orderBy("_span")
    return (
        times_df.groupBy(*keys, "_span")
        .agg(count("*").alias("size"), F.min(timestamp).alias("start"))
        .select(
            *keys,
            "_span",
            (F.sum("size").over(window_spec) - F.col("size")).alias("_before"),
            lead("start").over(window_spec).alias("_next_start"),
        )
    )
