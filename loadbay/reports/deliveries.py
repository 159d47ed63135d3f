"""Delivery progress reports for exported files. Each delivery row is one attempt for one file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    try_divide,
    zeroifnull,
)

from loadbay.operators.ordering import get_page
from loadbay.operators.subscriptions import is_due, filter_active_subscriptions

# File lifecycle statuses: a file is downloaded (sync), then applied (exec).
DELIVERY_STATUSES = (
    "sync_ready",
    "syncing",
    "sync_success",
    "sync_fail",
    "executing",
    "exec_success",
    "exec_fail",
)
PAGE_SIZE = 20

_EXPORT_COLUMNS = ["export_id", "db_name", "table_name", "partition_date"]


def delivery_progress(deliveries: DataFrame) -> DataFrame:
    """Return rows processed, percent complete and attempts by status per customer and export."""
    rows_done, total_rows = (
        col(name).cast("decimal(19,0)") for name in ("rows_done", "total_rows")
    )
    percent_done = F.round(try_divide(rows_done * 100, total_rows), 2).cast(
        "decimal(24,2)"
    )
    group_keys = ["customer_id", "export_id"]
    return (
        deliveries.filter("is_valid")
        .groupBy(*group_keys)
        .agg(
            F.sum(zeroifnull("exec_rows")).alias("rows_done"),
            F.max("row_num").alias("total_rows"),
            *_status_counts(),
        )
        .select(
            *group_keys,
            "rows_done",
            "total_rows",
            percent_done.alias("percent_done"),
            *DELIVERY_STATUSES,
        )
    )


def delivery_status_totals(deliveries: DataFrame) -> DataFrame:
    """Count each customer's delivery attempts, with one row for each of the seven statuses."""
    counts = deliveries.filter("is_valid").groupBy("customer_id").agg(*_status_counts())
    return counts.unpivot(
        "customer_id", list(DELIVERY_STATUSES), "exec_status", "files"
    )


def delivery_backlog(subscriptions: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the exports due for each active subscription that still have unapplied files."""
    valid_deliveries = deliveries.filter("is_valid")
    file_count = count_distinct("file_url")
    exports = valid_deliveries.groupBy(*_EXPORT_COLUMNS).agg(
        file_count.alias("files_total")
    )
    applied_counts = (
        valid_deliveries.filter(col("exec_status") == "exec_success")
        .groupBy("customer_id", *_EXPORT_COLUMNS)
        .agg(file_count.alias("files_done"))
    )
    return (
        exports.join(
            filter_active_subscriptions(subscriptions), ["db_name", "table_name"]
        )
        .filter(is_due(col("partition_date")))
        .join(applied_counts, ["customer_id", *_EXPORT_COLUMNS], "left")
        .fillna({"files_done": 0})
        .filter(col("files_done") < col("files_total"))
        .select(
            "subscription_id",
            "customer_id",
            *_EXPORT_COLUMNS,
            "files_total",
            "files_done",
        )
    )


def recent_deliveries(
    deliveries: DataFrame, number: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return one page of delivery attempts, newest first, each with its ``list_position``."""
    sort_order = [desc_nulls_last("create_time"), desc("delivery_id")]
    return get_page(deliveries, sort_order, number, page_size, "list_position")


def _status_counts() -> list[Column]:
    return [
        count_if(col("exec_status") == status).alias(status)
        for status in DELIVERY_STATUSES
    ]
