"""Ingestion of relational and warehouse tables into warehouse partitions."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loadbay.functions.dialects import MYSQL, WAREHOUSE, TypeConversion
from loadbay.jobs.ingest import ingest_table
from loadbay.jobs.sync import run_task
from loadbay.plans import (
    PARTITION_COLUMN,
    SYNC_TIME_COLUMN,
    ColumnRules,
    DatedShardRule,
    LoadWindow,
    Source,
    SyncTask,
    UpdateClock,
)
from loadbay.queries import sql
from loadbay.queries.tables import (
    BOOKING_CLOCK,
    BOOKING_SHARD_RULES,
    LOAD_DATE,
    TASK_ID,
    dataset,
    read,
    restore_empty_partition_values,
)
from loadbay.sinks import WarehouseSink, WriteMode
from loadbay.sources import (
    CombinedSource,
    Dataset,
    LabelledShards,
    ScriptSource,
    ShardedSource,
    TableSource,
    WarehouseSource,
)
from loadbay.warehouse import Warehouse

HOTEL_TOTALS_SCRIPT = """
    SELECT hotel_id, order_status, count(*) AS bookings, sum(amount) AS amount,
        :partition_date AS partition_date, :execute_way AS execute_way
    FROM IDENTIFIER(:source_table)
    WHERE IDENTIFIER(:update_column) >= :yesterday AND IDENTIFIER(:update_column) < :today
    GROUP BY hotel_id, order_status
"""


def _booking_shards(data_dir: str) -> LabelledShards:
    return LabelledShards(dataset(data_dir, "booking_shards"))


def _ingest(
    spark: SparkSession,
    source: Source,
    windows: Iterable[LoadWindow],
    mode: WriteMode = WriteMode.REPLACE_PARTITION,
) -> DataFrame:
    """Load each window sequentially into a new bookings table and return its contents."""
    warehouse = Warehouse.scratch(spark)
    target = warehouse.table("bookings")
    for window in windows:
        ingest_table(
            warehouse, TASK_ID, source, WarehouseSink(target.name, mode), window
        )
    return target.read()


def _bookings_sql(condition: str) -> str:
    return f"SELECT {sql.BOOKING_COLUMNS}, {sql.AUDIT_COLUMNS} FROM booking_shards WHERE {condition}"


def ingest_table_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of an unsharded table into an existing target with a different schema."""
    warehouse = Warehouse.scratch(spark)
    target = warehouse.table("branches").create(
        """
        firm_eid string, md5_id string, branch_name string, reg_no string, province string,
        ope_status bigint, reg_cap decimal(38,6), est_date date,
        local_row_update_time timestamp_ntz, cdc_sync_date timestamp_ntz, partition_date string
        """,
        partition_by=[PARTITION_COLUMN],
    )
    source = TableSource(
        dataset(data_dir, "branch_serving"), UpdateClock("local_row_update_time")
    )
    rules = ColumnRules(exclude=["is_delete"], rename={"br_name": "branch_name"})
    window = LoadWindow.full(LOAD_DATE)
    ingest_table(
        warehouse, TASK_ID, source, WarehouseSink(target.name), window, rules=rules
    )
    return target.read()


INGEST_TABLE_FULL_SQL = f"""
    SELECT firm_eid, md5_id, br_name AS branch_name, NULL::VARCHAR AS reg_no, province,
        ope_status::BIGINT AS ope_status, reg_cap, est_date, local_row_update_time,
        {sql.AUDIT_COLUMNS}
    FROM branch_serving WHERE local_row_update_time < '2024-02-01'
"""


def ingest_numbered_shards_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one day of changes from 17 numbered shard tables in one database."""
    source = ShardedSource(
        _booking_shards(data_dir), BOOKING_SHARD_RULES["numbered"], BOOKING_CLOCK
    )
    return _ingest(spark, source, [LoadWindow.daily(LOAD_DATE)])


INGEST_NUMBERED_SHARDS_DAILY_SQL = _bookings_sql(
    f"{sql.IN_NUMBERED_SHARDS} AND update_time BETWEEN '2024-01-31' AND '2024-02-01'"
)


def ingest_grid_shards_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all rows created through 31 January from five databases of nine shard tables each."""
    source = ShardedSource(_booking_shards(data_dir), BOOKING_SHARD_RULES["grid"])
    return _ingest(spark, source, [LoadWindow.full(LOAD_DATE)])


INGEST_GRID_SHARDS_FULL_SQL = _bookings_sql(
    f"{sql.IN_GRID_SHARDS} AND create_time < '2024-02-01'"
)


def ingest_suffix_shards_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two adjacent backfill windows from four suffixed tables to the same partition."""
    source = ShardedSource(
        _booking_shards(data_dir), BOOKING_SHARD_RULES["suffix"], BOOKING_CLOCK
    )
    windows = [
        LoadWindow.between("2024-01-01", "2024-01-24", LOAD_DATE),
        LoadWindow.between("2024-01-24", "2024-02-01", LOAD_DATE),
    ]
    return _ingest(spark, source, windows, WriteMode.APPEND)


INGEST_SUFFIX_SHARDS_RANGE_SQL = " UNION ALL ".join(
    _bookings_sql(
        f"{sql.IN_SUFFIX_SHARDS} AND update_time BETWEEN '{start}' AND '{end}'"
    )
    for start, end in (("2024-01-01", "2024-01-24"), ("2024-01-24", "2024-02-01"))
)


def ingest_dated_shards_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load January's daily journal tables and three monthly archive tables into one partition."""
    rules = [
        DatedShardRule("journal", "booking", "%Y%m%d", start=date(2024, 1, 1)),
        DatedShardRule(
            "archive", "booking", "%Y%m", date(2023, 12, 30), end=date(2024, 2, 2)
        ),
    ]
    source = CombinedSource(
        [ShardedSource(_booking_shards(data_dir), rule) for rule in rules]
    )
    return _ingest(spark, source, [LoadWindow.full(LOAD_DATE)])


INGEST_DATED_SHARDS_FULL_SQL = _bookings_sql("""
    db_name = 'journal' AND regexp_full_match(table_name, 'booking_202401(0[1-9]|[12][0-9]|3[01])')
    OR db_name = 'archive' AND table_name IN ('booking_202312', 'booking_202401', 'booking_202402')
    """)


def ingest_dated_shards_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three daily loads from journal tables that are complete two days after their date."""
    rule = DatedShardRule("journal", "booking", "%Y%m%d", start=date(2024, 1, 1), lag=2)
    windows = map(LoadWindow.daily, ["20240131", "20240201", "20240202"])
    return _ingest(spark, ShardedSource(_booking_shards(data_dir), rule), windows)


INGEST_DATED_SHARDS_DAILY_SQL = f"""
    SELECT {sql.BOOKING_COLUMNS}, day + INTERVAL '1 day 5 minutes' AS cdc_sync_date, partition_date
    FROM booking_shards
    JOIN {sql.CALENDAR} ON table_name = strftime(day - INTERVAL 1 DAY, 'booking_%Y%m%d')
    WHERE db_name = 'journal' AND partition_date IN ('20240131', '20240201', '20240202')
"""


def ingest_dated_shards_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill one week by reading only that week's daily journal tables."""
    rule = DatedShardRule("journal", "booking", "%Y%m%d", start=date(2024, 1, 1))
    window = LoadWindow.between("2024-01-22", "2024-01-29", LOAD_DATE)
    return _ingest(spark, ShardedSource(_booking_shards(data_dir), rule), [window])


INGEST_DATED_SHARDS_RANGE_SQL = _bookings_sql(
    "db_name = 'journal' AND regexp_full_match(table_name, 'booking_2024012[2-8]')"
)


def ingest_epoch_millis_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one day in Asia/Shanghai time, filtering on an epoch-millisecond update column."""
    clock = UpdateClock("update_ms", epoch_zone="Asia/Shanghai")
    source = TableSource(dataset(data_dir, "booking_shards"), clock)
    return _ingest(spark, source, [LoadWindow.daily(LOAD_DATE)])


INGEST_EPOCH_MILLIS_DAILY_SQL = _bookings_sql("""
    update_ms // 1000 + 8 * 3600
    BETWEEN epoch(TIMESTAMP '2024-01-31') AND epoch(TIMESTAMP '2024-02-01')
    """)


def create_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse table from a MySQL table's schema and run the initial load."""
    warehouse = Warehouse.scratch(spark)
    target = warehouse.table("bookings")
    task = SyncTask(
        TASK_ID,
        source=TableSource(dataset(data_dir, "booking_shards"), clock=None),
        sink=WarehouseSink(target.name),
        rules=ColumnRules(exclude=["remark", "rw"]),
        sync_time_column=SYNC_TIME_COLUMN,
        conversion=TypeConversion(MYSQL, WAREHOUSE),
    )
    run_task(task, LoadWindow.full(LOAD_DATE), warehouse)
    return target.read()


CREATE_AND_LOAD_SQL = f"""
    SELECT id, db_name, table_name, hotel_id, order_status, amount::VARCHAR::DOUBLE AS amount,
        nights::BIGINT AS nights, points, is_paid, room_no, stay_date::TIMESTAMP AS stay_date,
        create_time, update_time, update_ms, {sql.AUDIT_COLUMNS}
    FROM booking_shards
"""


def copy_warehouse_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy all change table partitions into one, preserving each row's source partition date."""
    warehouse = Warehouse.scratch(spark)
    changes = read(spark, data_dir, "branch_changes")
    source_table = warehouse.table("branch_changes").create(
        changes.schema, [PARTITION_COLUMN]
    )
    source_table.append(changes)

    target = warehouse.table("branch_changes_copy")
    source = WarehouseSource(Dataset("orc", source_table.location, changes.schema))
    rules = ColumnRules(
        exclude=["ope_scope"], rename={PARTITION_COLUMN: "partition_date1"}
    )
    window = LoadWindow.full(LOAD_DATE)
    ingest_table(
        warehouse, TASK_ID, source, WarehouseSink(target.name), window, rules=rules
    )
    return restore_empty_partition_values(target.read(), "partition_date1")


COPY_WAREHOUSE_TABLE_SQL = f"""
    SELECT unq_id, md5_id, firm_eid, br_name, province, ope_status, reg_cap, est_date, is_delete,
        local_row_update_time, partition_date AS partition_date1, {sql.AUDIT_COLUMNS}
    FROM branch_changes
"""


def custom_script_job(
    spark: SparkSession, data_dir: str, script: str = HOTEL_TOTALS_SCRIPT
) -> DataFrame:
    """Run a SQL script over the bookings as a daily load. The default aggregates by hotel."""
    warehouse = Warehouse.scratch(spark)
    bookings = dataset(data_dir, "booking_shards")
    source_table = warehouse.register(
        "bookings", bookings.path, bookings.format, bookings.schema
    )
    target = warehouse.table("script_result")
    window = LoadWindow.daily(LOAD_DATE)
    source = ScriptSource(script, source_table, target.name, BOOKING_CLOCK.column)
    # An empty result is valid output, and checking for it would run the script twice.
    task = SyncTask(TASK_ID, source, WarehouseSink(target.name), skip_empty=False)
    run_task(task, window, warehouse)
    return target.read().select(*source.read(spark, window).columns)


CUSTOM_SCRIPT_JOB_SQL = """
    SELECT hotel_id, order_status, count(*) AS bookings, sum(amount)::DECIMAL(28, 5) AS amount,
        '20240131' AS partition_date, 'update' AS execute_way
    FROM booking_shards WHERE update_time >= '2024-01-31' AND update_time < '2024-02-01'
    GROUP BY hotel_id, order_status
"""
