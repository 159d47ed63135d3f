"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from loadbay.functions.names import column

# Minimum fraction of rows for a key to be hot; a table has at most 1 / HOT_KEY_THRESHOLD hot keys.
HOT_KEY_THRESHOLD = 0.002
NUM_SALT_BUCKETS = 256

# Cap on the number of partial sketches, since a single task merges them into the global sketch.
MAX_PARTIAL_SKETCHES = 8192

_SALT_COLUMN = "_salt"


def frequent_values(value: Column, min_fraction: float) -> Column:
    """Aggregate to an array of ``(item, count)`` for values in at least ``min_fraction`` of rows.

    The sketch tracks ten times as many items as can reach that frequency, which bounds each count's
    error by ``0.35 * min_fraction`` times the row count. Null counts as a value.
    """
    max_items = int(1 / min_fraction) + 1
    top_k = call_function("approx_top_k", value, lit(max_items), lit(10 * max_items))
    return F.filter(top_k, lambda entry: entry["count"] >= min_fraction * count("*"))


def row_hash(df: DataFrame) -> Column:
    """Hash all columns of a row, of any type, distinguishing nulls in different positions."""
    hash_inputs = []
    for name, dtype in df.dtypes:
        is_hashable = "map<" not in dtype and "variant" not in dtype
        value = column(name)
        hash_inputs += [value if is_hashable else value.cast("string"), value.isNull()]
    return xxhash64(*hash_inputs)


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Scan the key columns once and return a hot key predicate, or None if there are no hot keys.

    The predicate works on any DataFrame with the same key column names. It only affects how work is
    distributed, so false positives do not change results.
    """
    key_hash = xxhash64(
        *(column(key).try_cast(df.schema[key].dataType) for key in keys)
    )
    hashes_df = df.select(key_hash.alias("key")).coalesce(MAX_PARTIAL_SKETCHES)
    frequent_items = hashes_df.agg(
        frequent_values(col("key"), HOT_KEY_THRESHOLD)
    ).first()[0]
    hot_hashes = [
        entry["item"] for entry in frequent_items if entry["count"] > NUM_SALT_BUCKETS
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    fans_out: bool = False,
) -> DataFrame:
    """Equi-join two DataFrames, salting the hot keys of ``left_df`` to spread them across tasks.

    Only hot key rows of ``right_df`` are replicated, once per salt value. Adaptive query execution
    cannot handle skew when one side was just grouped by the join key, as lookups usually are. The
    salt is a hash of the row and its input partition id, which spreads both duplicate rows and a
    key concentrated in one partition. Set ``fans_out`` when the join outputs far more rows than it
    reads, to prevent its small shuffle partitions from being coalesced.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a salted join cannot keep unmatched right rows, as {how!r} does"
        )
    is_hot = build_hot_key_predicate(left_df, join_keys)
    if is_hot is None:
        return left_df.join(right_df, list(join_keys), how)
    salt_hash = xxhash64(row_hash(left_df), spark_partition_id())
    left_salt = when(is_hot, pmod(salt_hash, NUM_SALT_BUCKETS).cast("int")).otherwise(0)
    right_salts = sequence(lit(0), when(is_hot, NUM_SALT_BUCKETS - 1).otherwise(0))
    salted_df = left_df.withColumn(_SALT_COLUMN, left_salt)
    if fans_out:
        num_partitions = int(
            left_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        salted_df = salted_df.repartition(
            num_partitions, *map(column, join_keys), _SALT_COLUMN
        )
    replicated_df = right_df.withColumn(_SALT_COLUMN, explode(right_salts))
    return salted_df.join(replicated_df, [*join_keys, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )
