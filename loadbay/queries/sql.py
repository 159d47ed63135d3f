"""DuckDB SQL fragments shared by multiple queries."""

from __future__ import annotations

RECORD_COLUMNS = """md5_id, firm_eid, br_name, province, ope_status, reg_cap, est_date, ope_scope,
    is_delete, local_row_update_time"""
CHANGE_COLUMNS = f"unq_id, {RECORD_COLUMNS}, cdc_sync_date"
BOOKING_COLUMNS = """id, db_name, table_name, hotel_id, order_status, amount, nights, points,
    is_paid, room_no, stay_date, remark, create_time, update_time, update_ms"""
TEXT_COLUMNS = (
    "md5_id, firm_eid, br_name, ope_status, reg_cap, est_date, local_row_update_time"
)
NEWEST_FIRST = "local_row_update_time DESC NULLS LAST, partition_date DESC, unq_id DESC"
AUDIT_COLUMNS = (
    "TIMESTAMP '2024-02-01 00:05:00' AS cdc_sync_date, '20240131' AS partition_date"
)
IN_NUMBERED_SHARDS = """db_name = 'stay'
    AND regexp_full_match(table_name, 'booking_([0-9]|1[0-5]|other)')"""
IN_GRID_SHARDS = """regexp_full_match(db_name, 'stay_([0-3]|other)')
    AND regexp_full_match(table_name, 'booking_([0-7]|other)')"""
IN_SUFFIX_SHARDS = """db_name IN ('agent_east', 'agent_west')
    AND table_name IN ('booking_web', 'booking_app')"""
RUN_SECONDS = "(epoch_us(finished_at) - epoch_us(started_at)) / 1e6"
LOAD_DAY = """CASE WHEN regexp_full_match(partition_date, '[0-9]{8}') AND partition_date >= '0001'
    THEN try_strptime(partition_date, '%Y%m%d') END"""
CALENDAR = """(
    SELECT day, strftime(day, '%Y%m%d') AS partition_date
    FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-02-14', INTERVAL 1 DAY) t(day)
)"""
RUNS = """(
    SELECT *, min(event_time) OVER run AS created_at, max(event_time) OVER run AS updated_at
    FROM run_events
    WINDOW run AS (PARTITION BY task_id, partition_date, execute_way)
    QUALIFY row_number() OVER (run ORDER BY event_time DESC, event_id DESC) = 1
)"""
DAILY_RUNS = f"(SELECT * FROM {RUNS} WHERE execute_way = 'update')"
PARSED_LINES = r"""(
    WITH fields AS (
        SELECT line_id, partition_date,
            list_transform(string_split(line_text, chr(1)), lambda x: nullif(x, '\N')) AS f
        FROM branch_text
    ), typed AS (
        SELECT line_id, partition_date, f, f[1] AS md5_id, f[2] AS firm_eid, f[3] AS br_name,
            CASE WHEN regexp_full_match(f[4], '-?[0-9]+')
                THEN try_cast(f[4] AS INTEGER) END AS ope_status,
            CASE WHEN regexp_full_match(f[5], '-?[0-9]{1,32}(\.[0-9]{1,6})?')
                THEN try_cast(f[5] AS DECIMAL(38, 6)) END AS reg_cap,
            CASE WHEN regexp_full_match(f[6], '\d{4}-\d\d-\d\d') AND f[6] >= '0001'
                THEN try_cast(f[6] AS DATE) END AS est_date,
            CASE WHEN regexp_full_match(f[7], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?')
                AND f[7] >= '0001' AND f[7][12:13] < '24'
                THEN try_cast(f[7] AS TIMESTAMP) END AS local_row_update_time
        FROM fields
    )
    SELECT * EXCLUDE (f),
        coalesce(f[4] <> '' AND ope_status IS NULL, false)::INTEGER
        + coalesce(f[5] <> '' AND reg_cap IS NULL, false)::INTEGER
        + coalesce(f[6] <> '' AND est_date IS NULL, false)::INTEGER
        + coalesce(f[7] <> '' AND local_row_update_time IS NULL, false)::INTEGER AS bad_fields
    FROM typed
)"""


def latest_changes(condition: str = "true", keys: str = "md5_id") -> str:
    """Return SQL for the latest ``branch_changes`` row per key after filtering by ``condition``."""
    return f"""(
        SELECT * FROM branch_changes WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {NEWEST_FIRST}) = 1
    )"""


def shard_ids(routing_id: str = "firm_eid") -> str:
    """Return SQL expressions that derive ``db_id`` and ``table_id`` from a routing ID."""
    return ", ".join(
        f"""CASE WHEN regexp_full_match(right({routing_id}, 2), '[0-9a-fA-F]{{2}}')
        THEN strpos('0123456789abcdef', lower(({routing_id})[{char_index}])) - 1
        END::INTEGER AS {alias}"""
        for alias, char_index in (("db_id", -2), ("table_id", -1))
    )


def upsert_result(batch: str, retain_condition: str = "true") -> str:
    """Return SQL for ``branch_serving`` filtered by ``retain_condition`` with a batch upserted."""
    return f"""
        WITH batch AS (SELECT {RECORD_COLUMNS} FROM {batch})
        SELECT * FROM batch
        UNION ALL
        SELECT {RECORD_COLUMNS} FROM branch_serving
        WHERE ({retain_condition}) AND md5_id NOT IN (SELECT md5_id FROM batch)
    """
