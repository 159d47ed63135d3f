"""Cheap estimates for sizing a job before it runs. Only sketches are shuffled, never rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from loadbay.functions.names import column
from loadbay.functions.times import EPOCH, seconds_between, timestamp_ntz_lit
from loadbay.operators.runs import run_seconds, successful_runs_with_duration
from loadbay.operators.skew import MAX_PARTIAL_SKETCHES, frequent_values
from loadbay.plans import PARTITION_COLUMN

# 2^14 HyperLogLog registers give a standard error of 0.8% in 16 KiB.
_HLL_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
_DURATION_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def estimate_partition_cardinality(
    changes: DataFrame, key_column: str, routing_id: str
) -> DataFrame:
    """Estimate distinct keys and routing IDs per partition, plus cumulative distinct keys.

    The cumulative count merges one sketch per partition, so the window input stays small.
    """

    def build_hll_sketch(column_name: str) -> Column:
        # Hash first to support any data type and to count empty strings, which sketches skip.
        hashed_value = when(
            column(column_name).isNotNull(), xxhash64(column(column_name))
        )
        return hll_sketch_agg(hashed_value, _HLL_BITS)

    cumulative_window = Window.orderBy(PARTITION_COLUMN).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        changes.groupBy(PARTITION_COLUMN)
        .agg(
            count("*").alias("row_num"),
            build_hll_sketch(key_column).alias("keys"),
            build_hll_sketch(routing_id).alias("ids"),
        )
        .select(
            PARTITION_COLUMN,
            "row_num",
            hll_sketch_estimate("keys").alias("daily_keys"),
            hll_sketch_estimate("ids").alias("daily_routing_ids"),
            hll_sketch_estimate(hll_union_agg("keys").over(cumulative_window)).alias(
                "full_keys"
            ),
        )
    )


def find_hot_keys(df: DataFrame, key_columns: Sequence[str], share: float) -> DataFrame:
    """Find each key column's values with a relative frequency of at least ``share``, in one scan.

    There are no false negatives, but values with a frequency as low as two thirds of ``share`` may
    also be returned. Each count is accurate to within ``share / 4`` of the total row count.
    """
    frequency_aggs = [
        struct(
            lit(name).alias("key_column"),
            frequent_values(column(name).cast("string"), share * 2 / 3).alias(
                "entries"
            ),
        )
        for name in key_columns
    ]
    return (
        df.coalesce(MAX_PARTIAL_SKETCHES)
        .agg(array(*frequency_aggs).alias("found"))
        .select(inline("found"))
        .select("key_column", inline("entries").alias("key_value", "approx_rows"))
        .filter(col("key_value").isNotNull())
    )


def compute_read_splits(df: DataFrame, update_column: str, ranges: int) -> DataFrame:
    """Compute timestamp boundaries that split a table into ``ranges`` reads of about equal size.

    A quantile sketch estimates the boundaries. A second scan of the update column snaps each one to
    an existing timestamp and computes the exact cumulative row count.
    """
    if ranges < 2:
        raise ValueError("splitting needs at least two ranges")
    update_time = column(update_column)
    epoch_seconds = seconds_between(timestamp_ntz_lit(EPOCH), update_time).cast(
        "double"
    )
    timestamps_df = df.filter(update_time.isNotNull()).select(
        update_time, epoch_seconds.alias("_seconds")
    )
    quantiles = [split_no / ranges for split_no in range(1, ranges)]
    percentiles = percentile_approx("_seconds", quantiles, _QUANTILE_ACCURACY)
    boundaries = timestamps_df.coalesce(MAX_PARTIAL_SKETCHES).agg(percentiles).first()[
        0
    ] or [0.0]

    split_aggs = [
        struct(
            lit(split_no).alias("split_no"),
            F.max(when(col("_seconds") <= boundary, update_time)).alias("boundary"),
            count_if(col("_seconds") <= boundary).alias("rows_upto"),
            count("*").alias("total_rows"),
        )
        for split_no, boundary in enumerate(boundaries, start=1)
    ]
    splits_df = timestamps_df.agg(array(*split_aggs).alias("splits")).select(
        inline("splits")
    )
    return splits_df.filter(col("total_rows") > 0)


def duration_quantiles(
    runs: DataFrame,
    tasks: DataFrame,
    quantiles: Mapping[str, float] = _DURATION_QUANTILES,
) -> DataFrame:
    """Estimate duration quantiles of each project's successful runs (default: p50, p95, p99)."""
    percentiles = percentile_approx(
        run_seconds(), list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        successful_runs_with_duration(runs, tasks)
        .groupBy("project_id")
        .agg(
            count("*").alias("runs"),
            *(percentiles[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )
