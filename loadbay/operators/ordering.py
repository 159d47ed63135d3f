"""Row numbering and pagination over a total order, without a single-partition sort of the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from loadbay.workspace import checkpoint


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column], output_column: str
) -> DataFrame:
    """Prepend a column with each row's 1-based global row number.

    Rows are range-partitioned and numbered within each partition. Only one summary row per
    partition is collected, to compute the offsets that turn local ids into global row numbers.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    offsets, next_row_number = [], 1
    for partition_id, min_id, row_count in sorted(partition_stats):
        offsets += [0] * (partition_id - len(offsets)) + [next_row_number - min_id]
        next_row_number += row_count
    row_number = col("_serial") + get(lit(offsets).cast("array<bigint>"), col("_range"))
    return sorted_df.select(row_number.alias(output_column), "*").drop(
        "_range", "_serial"
    )


def get_page(
    df: DataFrame,
    order_by: Sequence[Column],
    page: int,
    page_size: int,
    output_column: str,
) -> DataFrame:
    """Return the given 1-based page, with the global row number as the first column.

    Each task keeps only its top rows up to the end of the page. ``order_by`` must have no ties, or
    pages could overlap.
    """
    if page < 1 or page_size < 1:
        raise ValueError("pages are numbered from 1 and hold at least one row")
    offset = (page - 1) * page_size
    page_df = df.orderBy(*order_by).offset(offset).limit(page_size)
    sorted_df = page_df.coalesce(1).sortWithinPartitions(*order_by)
    return sorted_df.select(
        (monotonically_increasing_id() + offset + 1).alias(output_column), "*"
    )
