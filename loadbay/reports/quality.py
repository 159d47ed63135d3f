"""Data quality checks to run before and after publishing."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    date_add,
    date_diff,
    inline,
    lit,
    octet_length,
    struct,
    when,
)

from loadbay.functions.names import column
from loadbay.functions.times import parse_load_date
from loadbay.operators.merge import full_outer_join_by_key
from loadbay.operators.versions import Versioning, newest
from loadbay.plans import PARTITION_COLUMN


@dataclass(frozen=True)
class ColumnConstraints:
    """What a target's column accepts. ``numeric_type`` is a Spark type, like ``decimal(18,6)``."""

    name: str
    nullable: bool = True
    max_characters: int | None = None
    max_bytes: int | None = None
    numeric_type: str | None = None

    def finding(self) -> Column:
        """Return the first constraint violation for a row's value, or null if it is valid."""
        value = column(self.name)
        null_length = lit(None).cast("int")
        checks = [(value.isNull() & lit(not self.nullable), "null", null_length)]
        for length_fn, limit in (
            (F.length, self.max_characters),
            (octet_length, self.max_bytes),
        ):
            if limit is not None:
                checks.append((length_fn(value) > limit, "too_long", length_fn(value)))
        if self.numeric_type:
            is_out_of_range = (
                value.isNotNull() & value.try_cast(self.numeric_type).isNull()
            )
            checks.append((is_out_of_range, "out_of_range", null_length))

        def build_violation(problem: str, length: Column) -> Column:
            column_name = lit(self.name).alias("column_name")
            return struct(
                column_name, lit(problem).alias("problem"), length.alias("value_length")
            )

        return coalesce(
            *(
                when(is_violated, build_violation(*details))
                for is_violated, *details in checks
            )
        )


def find_constraint_violations(
    df: DataFrame, id_columns: Sequence[str], constraints: Sequence[ColumnConstraints]
) -> DataFrame:
    """Return the distinct constraint violations for each record identified by ``id_columns``."""
    violations = array_compact(
        array(*(constraint.finding() for constraint in constraints))
    )
    return df.select(*id_columns, inline(violations)).distinct()


def reconcile(
    serving_df: DataFrame, changes: DataFrame, versioning: Versioning
) -> DataFrame:
    """Compare a serving table with the latest records in ``changes`` and return mismatched keys.

    A key is ``missing`` from the table, ``extra`` in it, or ``different`` in the listed columns.
    """
    latest_df = newest(changes.filter(versioning.has_key()), versioning).select(
        *serving_df.columns
    )
    actual, expected = col("_old"), col("_new")
    mismatch_type = (
        when(actual.isNull(), "missing")
        .when(expected.isNull(), "extra")
        .otherwise("different")
    )
    differing_columns = (
        when(~actual[name].eqNullSafe(expected[name]), name)
        for name in serving_df.columns
    )
    return (
        full_outer_join_by_key(serving_df, latest_df, versioning.keys)
        .filter(~actual.eqNullSafe(expected))
        .select(
            *versioning.keys,
            mismatch_type.alias("finding"),
            when(
                mismatch_type == "different", concat_ws(",", *differing_columns)
            ).alias("differing_columns"),
            expected[versioning.time].alias("expected_time"),
            actual[versioning.time].alias("served_time"),
        )
    )


def late_rows_audit(
    changes: DataFrame, update_column: str, change_id_column: str
) -> DataFrame:
    """Count the late, on-time, early, null-timestamp and duplicate rows in each load.

    A row is on time if it was updated between midnight on the load date and the next midnight,
    inclusive. ``repeated_rows`` counts duplicates within the load, and ``reloaded_changes`` counts
    changes already seen in an earlier load. Rows are deduplicated first, so each change's window
    partition holds at most one row per load.
    """
    update_time = col("moment")
    load_date = col("day")
    partition_value = col(PARTITION_COLUMN)
    is_late = update_time < load_date.cast("timestamp_ntz")
    is_early = update_time > date_add(load_date, 1).cast("timestamp_ntz")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    return (
        changes.groupBy(PARTITION_COLUMN, change_id_column)
        .agg(count("*").alias("copies"), F.max(update_column).alias("moment"))
        .withColumn(
            "first_load",
            F.min(partition_value).over(Window.partitionBy(change_id_column)),
        )
        .withColumn("day", parse_load_date(partition_value))
        .filter(load_date.isNotNull())
        .groupBy(PARTITION_COLUMN)
        .agg(
            F.sum("copies").alias("row_num"),
            count_rows_where(is_late).alias("late_rows"),
            count_rows_where(~is_late & ~is_early).alias("on_time_rows"),
            count_rows_where(is_early).alias("early_rows"),
            count_rows_where(update_time.isNull()).alias("untimed_rows"),
            F.max(when(is_late, date_diff(load_date, update_time.cast("date")))).alias(
                "max_late_days"
            ),
            F.sum(col("copies") - 1).alias("repeated_rows"),
            count_if(col("first_load") < partition_value).alias("reloaded_changes"),
        )
    )
