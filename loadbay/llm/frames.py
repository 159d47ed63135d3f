"""DataFrame utilities shared by the corpus operators. All of them run in the JVM."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from loadbay.functions.names import column
from loadbay.session import by_default
from loadbay.workspace import make_unique_path

WORD = r"[^\x20\x09-\x0D]+"

# Maximum number of id rows to broadcast, which amounts to a few dozen megabytes.
MAX_BROADCAST_IDS = 2_000_000

_SPANS_PER_PARTITION = 8
_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def text_or_empty(name: str) -> Column:
    """Return the named column as a string, replacing null with the empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back to truncate their lineage."""
    path = make_unique_path(rows.sparkSession, label)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_and_clean_shuffles(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` and have Spark delete their shuffle files without waiting for GC."""
    with by_default(rows.sparkSession, _FREE_SHUFFLES):
        return materialize(rows, label)


@contextmanager
def stored_for_now(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` in a temporary directory that is deleted when the context exits."""
    spark = rows.sparkSession
    path = make_unique_path(spark, label)
    sc = spark.sparkContext
    rows.write.parquet(path)
    try:
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def materialize_with_row_numbers(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` with a unique ``row_no`` that is stable across retries once written."""
    return materialize(rows.withColumn("row_no", monotonically_increasing_id()), label)


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint if it is small enough."""
    return broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def num_partitions_for(total: int, partition_size: int) -> int:
    """Return the partition count: ``total / partition_size`` rounded up, and at least one."""
    return max(1, -(-total // partition_size))


def unit_hash(*cols: Column | str) -> Column:
    """Hash columns to a number uniformly distributed over [0, 1)."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(1 << 53)


def unpack_row(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct, used to avoid column name collisions, and add ``extra_cols``."""
    field_names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return rows.select(
        *(col("row").getField(name).alias(name) for name in field_names),
        *(value.alias(name) for name, value in extra_cols.items()),
    )


def with_running_totals(
    rows: DataFrame,
    group_key: Column,
    place: str,
    tiebreakers: Sequence[str],
    weight: Column,
) -> DataFrame:
    """Add ``before``, the exclusive running sum of ``weight`` per group, and the group ``total``.

    Rows are ordered by ``place``, a column uniformly distributed over [0, 1), and then by
    ``tiebreakers``. That range is split into buckets, each sorted independently and offset by the
    sum of the preceding buckets. This distributes a group of any size across all tasks, and the
    result doesn't depend on the task count. Null keys form their own group.
    """
    num_buckets = _SPANS_PER_PARTITION * get_shuffle_partitions(rows)
    bucketed = rows.withColumns(
        {
            "_group": struct(group_key.alias("value")),
            "_span": floor(col(place) * num_buckets),
            "_weight": weight.cast("bigint"),
        }
    )
    group_window = Window.partitionBy("_group")
    bucket_offsets = (
        bucketed.groupBy("_group", "_span")
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            "_group",
            "_span",
            (
                F.sum("_weight").over(group_window.orderBy("_span")) - col("_weight")
            ).alias("_shift"),
            F.sum("_weight").over(group_window).alias("total"),
        )
    )
    running_window = (
        Window.partitionBy("_group", "_span")
        .orderBy(place, *tiebreakers)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        bucketed.join(bucket_offsets, ["_group", "_span"])
        .withColumn(
            "before",
            col("_shift") + F.sum("_weight").over(running_window) - col("_weight"),
        )
        .drop("_group", "_span", "_weight", "_shift")
    )
