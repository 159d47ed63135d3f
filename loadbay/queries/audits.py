"""Shard audits and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadbay.operators.filters import filter_partitions
from loadbay.plans import PARTITION_COLUMN, LoadWindow
from loadbay.queries import sql
from loadbay.queries.tables import (
    BOOKING_CLOCK,
    BOOKING_SHARD_RULES,
    BRANCH_ROUTING_ID,
    BRANCH_VERSIONING,
    FIRST_LOAD,
    LAST_LOAD,
    read,
)
from loadbay.reports import quality, shards
from loadbay.reports.quality import ColumnConstraints

SERVING_CONSTRAINTS = (
    ColumnConstraints("md5_id", nullable=False, max_characters=64),
    ColumnConstraints("firm_eid", max_characters=64),
    ColumnConstraints("br_name", max_characters=255),
    ColumnConstraints("province", max_characters=64),
    ColumnConstraints("reg_cap", numeric_type="decimal(18,6)"),
    ColumnConstraints("ope_scope", max_bytes=65_535),
)


def shard_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shards scanned, empty shards and input rows for each daily load of bookings."""
    bookings = read(spark, data_dir, "booking_shards")
    return shards.shard_audit(
        bookings, BOOKING_SHARD_RULES, BOOKING_CLOCK, FIRST_LOAD, LAST_LOAD
    )


SHARD_AUDIT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{rule}' AS shard_rule, partition_date, {db_count}::BIGINT AS db_num,
        {table_count}::BIGINT AS t_num, {table_count} - count(DISTINCT db_name || table_name) AS t_num_0,
        count(id) AS map_input_nums
    FROM {sql.CALENDAR} LEFT JOIN (SELECT * FROM booking_shards WHERE {condition})
        ON update_time BETWEEN day AND day + INTERVAL 1 DAY
    GROUP BY partition_date
    """
    for rule, db_count, table_count, condition in (
        ("numbered", 1, 17, sql.IN_NUMBERED_SHARDS),
        ("grid", 5, 45, sql.IN_GRID_SHARDS),
        ("suffix", 2, 4, sql.IN_SUFFIX_SHARDS),
    )
)


def shard_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare data skew across shards when routing by firm ID versus record ID."""
    changes = read(spark, data_dir, "branch_changes")
    return shards.compute_shard_balance(
        changes, routing_ids=["firm_eid", "md5_id"], key="md5_id"
    )


SHARD_BALANCE_SQL = " UNION ALL ".join(f"""
    SELECT '{routing_id}' AS route_by, s.db_id, s.table_id, count(unq_id) AS row_num,
        count(DISTINCT md5_id) AS key_num,
        256 * count(unq_id) / (SELECT nullif(count(*), 0) FROM branch_changes) AS load_factor
    FROM (
        SELECT (n >> 4)::INTEGER AS db_id, (n & 15)::INTEGER AS table_id FROM range(256) t(n)
        UNION ALL SELECT NULL, NULL
    ) s
    LEFT JOIN (SELECT *, {sql.shard_ids(routing_id)} FROM branch_changes) c
        ON s.db_id IS NOT DISTINCT FROM c.db_id AND s.table_id IS NOT DISTINCT FROM c.table_id
    GROUP BY s.db_id, s.table_id
    """ for routing_id in ("firm_eid", "md5_id"))


def cross_shard_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find booking IDs duplicated across shards, which would cause primary key collisions."""
    bookings = read(spark, data_dir, "booking_shards")
    compare_columns = ["hotel_id", "order_status", "amount"]
    return shards.find_cross_shard_duplicates(
        bookings, "id", BOOKING_CLOCK.column, compare_columns
    )


CROSS_SHARD_DUPLICATES_SQL = """
    SELECT id, count(*) AS copies, string_agg(shard, ',' ORDER BY shard) AS shards, latest_update,
        count(DISTINCT (hotel_id, order_status, amount))
            FILTER (update_time IS NOT DISTINCT FROM latest_update) > 1 AS is_conflict
    FROM (
        SELECT *, db_name || '.' || table_name AS shard,
            max(update_time) OVER (PARTITION BY id) AS latest_update
        FROM booking_shards
    )
    GROUP BY id, latest_update HAVING copies > 1
"""


def stale_shard_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shards that hold stale versions of a record that has moved to another firm."""
    changes = read(spark, data_dir, "branch_changes")
    return shards.find_stale_shard_copies(
        changes, BRANCH_VERSIONING, BRANCH_ROUTING_ID, "unq_id"
    )


STALE_SHARD_COPIES_SQL = f"""
    SELECT md5_id, c.db_id, c.table_id, n.db_id AS current_db_id, n.table_id AS current_table_id,
        count(DISTINCT unq_id) AS versions, max(partition_date) AS last_partition
    FROM (SELECT *, {sql.shard_ids()} FROM branch_changes) c
    JOIN (SELECT md5_id, {sql.shard_ids()} FROM {sql.latest_changes()}) n USING (md5_id)
    WHERE c.db_id IS DISTINCT FROM n.db_id OR c.table_id IS DISTINCT FROM n.table_id
    GROUP BY ALL
"""


def late_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving, early, null-timestamp and duplicate rows in each partition."""
    changes = read(spark, data_dir, "branch_changes")
    return quality.late_rows_audit(changes, BRANCH_VERSIONING.time, "unq_id")


LATE_ROWS_AUDIT_SQL = f"""
    SELECT partition_date, count(*) AS row_num, count(*) FILTER (moment < day) AS late_rows,
        count(*) FILTER (moment BETWEEN day AND day + INTERVAL 1 DAY) AS on_time_rows,
        count(*) FILTER (moment > day + INTERVAL 1 DAY) AS early_rows,
        count(*) FILTER (moment IS NULL) AS untimed_rows,
        (max(day::DATE - moment::DATE) FILTER (moment < day))::INTEGER AS max_late_days,
        count(*) - count(DISTINCT unq_id) AS repeated_rows,
        count(DISTINCT unq_id) FILTER (first_load < partition_date) AS reloaded_changes
    FROM (
        SELECT partition_date, unq_id, local_row_update_time AS moment, {sql.LOAD_DAY} AS day,
            min(partition_date) OVER (PARTITION BY unq_id) AS first_load
        FROM branch_changes
    )
    WHERE day IS NOT NULL GROUP BY partition_date
"""


def target_fit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in the change table that violate the serving table's column constraints."""
    changes = read(spark, data_dir, "branch_changes")
    return quality.find_constraint_violations(
        changes, ["unq_id", PARTITION_COLUMN], SERVING_CONSTRAINTS
    )


TARGET_FIT_CHECK_SQL = " UNION ".join(
    f"""
    SELECT unq_id, partition_date, '{column}' AS column_name, '{violation}' AS problem,
        {length_expr}::INTEGER AS value_length
    FROM branch_changes WHERE {condition}
    """
    for column, violation, length_expr, condition in (
        ("md5_id", "null", "NULL", "md5_id IS NULL"),
        ("md5_id", "too_long", "length(md5_id)", "value_length > 64"),
        ("firm_eid", "too_long", "length(firm_eid)", "value_length > 64"),
        ("br_name", "too_long", "length(br_name)", "value_length > 255"),
        ("province", "too_long", "length(province)", "value_length > 64"),
        ("reg_cap", "out_of_range", "NULL", "abs(reg_cap) >= 1000000000000"),
        ("ope_scope", "too_long", "strlen(ope_scope)", "value_length > 65535"),
    )
)


def reconcile_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """List keys that differ between the serving table and the warehouse as of 30 January."""
    changes = filter_partitions(
        read(spark, data_dir, "branch_changes"), LoadWindow.full("20240130")
    )
    return quality.reconcile(
        read(spark, data_dir, "branch_serving"), changes, BRANCH_VERSIONING
    )


_DIFFERING_COLUMNS = ", ".join(
    f"CASE WHEN e.{column} IS DISTINCT FROM s.{column} THEN '{column}' END"
    for column in sql.RECORD_COLUMNS.replace(",", " ").split()
)
RECONCILE_SERVING_SQL = f"""
    SELECT * FROM (
        SELECT coalesce(e.md5_id, s.md5_id) AS md5_id,
            CASE WHEN s.md5_id IS NULL THEN 'missing' WHEN e.md5_id IS NULL THEN 'extra'
                ELSE 'different' END AS finding,
            CASE WHEN finding = 'different' THEN concat_ws(',', {_DIFFERING_COLUMNS}) END
                AS differing_columns,
            e.local_row_update_time AS expected_time, s.local_row_update_time AS served_time
        FROM {sql.latest_changes("md5_id IS NOT NULL AND partition_date <= '20240130'")} e
        FULL JOIN branch_serving s ON e.md5_id = s.md5_id
    ) WHERE differing_columns IS DISTINCT FROM ''
"""
