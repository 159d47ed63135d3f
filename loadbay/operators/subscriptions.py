"""Filters and predicates for customer subscriptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def filter_active_subscriptions(subscriptions_df: DataFrame) -> DataFrame:
    """Return the subscriptions that are valid and have a customer id."""
    return subscriptions_df.filter(col("is_valid") & col("customer_id").isNotNull())


def is_due(partition: Column) -> Column:
    """Check whether a partition is due for a subscription's full or incremental sync."""
    is_full_sync_due = (col("is_full_syncing") == "1") & (
        partition == col("full_partition")
    )
    has_started = partition >= col("start_partition_date")
    return is_full_sync_due | ((col("is_increment_syncing") == "1") & has_started)
