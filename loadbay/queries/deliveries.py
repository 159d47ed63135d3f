"""Exports, subscriber deliveries and delivery progress reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadbay.functions.names import as_schema
from loadbay.jobs.delivery import Delivery, DeliveryMode
from loadbay.jobs.exports import export_partition, shard_totals
from loadbay.plans import PARTITION_COLUMN
from loadbay.queries import sql
from loadbay.queries.tables import (
    BRANCH_RECORD_FIELDS,
    BRANCH_ROUTING_ID,
    BRANCH_VERSIONING,
    LOAD_DATE,
    TASK_ID,
    dataset,
    read,
    restore_empty_partition_values,
)
from loadbay.reports import deliveries
from loadbay.sources import WarehouseSource
from loadbay.warehouse import Warehouse

_IS_DUE = """(is_full_syncing = '1' AND partition_date = full_partition
    OR is_increment_syncing = '1' AND partition_date >= start_partition_date)"""
_STATUS_COUNTS = ", ".join(
    f"count(*) FILTER (exec_status = '{status}') AS {status}"
    for status in deliveries.DELIVERY_STATUSES
)


def _deliver(spark: SparkSession, data_dir: str, mode: DeliveryMode) -> DataFrame:
    """Deliver the change table to subscribers in the given mode and return their stored rows."""
    warehouse = Warehouse.scratch(spark)
    changes = read(spark, data_dir, "branch_changes")
    delivery = Delivery(
        warehouse, changes, "dwd", "branch_changes", mode, BRANCH_VERSIONING
    )
    delivery.run(read(spark, data_dir, "export_subscriptions"))
    columns = [
        "subscription_id",
        "customer_id",
        *as_schema(BRANCH_RECORD_FIELDS).names,
        PARTITION_COLUMN,
    ]
    return restore_empty_partition_values(delivery.copies.read()).select(*columns)


def _delivered_rows_sql(mode: str) -> str:
    """Build the SQL that selects the rows to deliver to subscribers.

    SQL cannot evaluate a predicate stored in a column, so only ``province='...'`` is supported.
    """
    return f"""
        SELECT subscription_id, customer_id, {sql.RECORD_COLUMNS}, partition_date
        FROM export_subscriptions JOIN branch_changes ON {_IS_DUE}
        WHERE is_valid AND customer_id IS NOT NULL AND sync_config = '{mode}'
            AND db_name = 'dwd' AND table_name = 'branch_changes'
            AND (coalesce(row_filter, '') = '' OR row_filter = 'province=''' || province || '''')
    """


def deliver_upsert_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run upsert deliveries, keeping the latest delivered row per subscription and record key."""
    return _deliver(spark, data_dir, DeliveryMode.UPSERT)


DELIVER_UPSERT_SUBSCRIPTIONS_SQL = f"""
    {_delivered_rows_sql("upsert")} AND md5_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY subscription_id, md5_id ORDER BY partition_date DESC, {sql.NEWEST_FIRST}
    ) = 1
"""


def deliver_append_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run append deliveries, keeping every delivered row."""
    return _deliver(spark, data_dir, DeliveryMode.APPEND)


DELIVER_APPEND_SUBSCRIPTIONS_SQL = _delivered_rows_sql("append")


def deliver_truncate_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run truncate-and-load deliveries, keeping each subscription's latest non-empty delivery."""
    return _deliver(spark, data_dir, DeliveryMode.TRUNCATE)


DELIVER_TRUNCATE_SUBSCRIPTIONS_SQL = f"""
    {_delivered_rows_sql("truncate")}
    QUALIFY partition_date = max(partition_date) OVER (PARTITION BY subscription_id)
"""


def export_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one partition as shard files and return row, file and byte counts per shard."""
    warehouse = Warehouse.scratch(spark)
    source = WarehouseSource(dataset(data_dir, "branch_changes"))
    target = warehouse.table("export")
    manifest = export_partition(
        warehouse, TASK_ID, source, target, LOAD_DATE, BRANCH_ROUTING_ID
    )
    return shard_totals(manifest)


def delivery_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery progress by customer and export."""
    return deliveries.delivery_progress(read(spark, data_dir, "file_deliveries"))


DELIVERY_PROGRESS_SQL = f"""
    SELECT customer_id, export_id, coalesce(sum(exec_rows), 0)::BIGINT AS rows_done,
        max(row_num) AS total_rows,
        (
            sign(rows_done) * sign(total_rows) * 0.01 * (
                (20000 * abs(rows_done::HUGEINT) + abs(total_rows))
                // nullif(2 * abs(total_rows::HUGEINT), 0)
            )::DECIMAL(24, 0)
        )::DECIMAL(24, 2) AS percent_done,
        {_STATUS_COUNTS}
    FROM file_deliveries WHERE is_valid GROUP BY customer_id, export_id
"""


def delivery_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's delivery attempts in each of the seven statuses."""
    return deliveries.delivery_status_totals(read(spark, data_dir, "file_deliveries"))


DELIVERY_STATUS_TOTALS_SQL = f"""
    SELECT * FROM (
        SELECT customer_id, {_STATUS_COUNTS} FROM file_deliveries WHERE is_valid GROUP BY ALL
    ) UNPIVOT (files FOR exec_status IN ({", ".join(deliveries.DELIVERY_STATUSES)}))
"""


def delivery_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each subscription's exports that are due but not fully delivered."""
    subscriptions = read(spark, data_dir, "export_subscriptions")
    return deliveries.delivery_backlog(
        subscriptions, read(spark, data_dir, "file_deliveries")
    )


DELIVERY_BACKLOG_SQL = f"""
    SELECT subscription_id, s.customer_id, export_id, db_name, table_name, partition_date,
        count(DISTINCT file_url) AS files_total,
        count(DISTINCT file_url)
            FILTER (d.customer_id = s.customer_id AND exec_status = 'exec_success') AS files_done
    FROM export_subscriptions s JOIN file_deliveries d USING (db_name, table_name)
    WHERE s.is_valid AND d.is_valid AND s.customer_id IS NOT NULL AND {_IS_DUE}
    GROUP BY ALL HAVING files_done < files_total
"""


def recent_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the third page of delivery attempts, newest first."""
    id_columns = ["delivery_id", "export_id", "customer_id", "file_id"]
    attempts = read(spark, data_dir, "file_deliveries")
    projected = attempts.select(
        *id_columns, "exec_status", "exec_rows", "is_valid", "create_time"
    )
    return deliveries.recent_deliveries(projected, number=3)


RECENT_DELIVERIES_SQL = """
    SELECT row_number() OVER (ORDER BY create_time DESC NULLS LAST, delivery_id DESC)
            AS list_position,
        delivery_id, export_id, customer_id, file_id, exec_status, exec_rows, is_valid, create_time
    FROM file_deliveries QUALIFY list_position BETWEEN 41 AND 60
"""
