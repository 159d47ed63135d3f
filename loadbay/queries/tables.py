"""Schemas, readers and shared settings for the standard tables (``<data_dir>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadbay.operators.runs import current_runs
from loadbay.operators.versions import Versioning
from loadbay.plans import PARTITION_COLUMN, NumberRange, ShardRule, UpdateClock
from loadbay.sources import Dataset
from loadbay.warehouse import Ledger, ServingTable, Warehouse
from loadbay.warehouse.records import COLUMN_LIST_TYPE

# The default partition that queries load, and the task ID their runs are recorded under.
LOAD_DATE = "20240131"
TASK_ID = 1
# The date range of daily loads covered by the reports.
FIRST_LOAD, LAST_LOAD = "20240101", "20240214"

BRANCH_RECORD_FIELDS = """
    md5_id string, firm_eid string, br_name string, province string, ope_status int,
    reg_cap decimal(38,6), est_date date, ope_scope string, is_delete int,
    local_row_update_time timestamp_ntz
"""
BRANCH_TEXT_FIELDS = """
    md5_id string, firm_eid string, br_name string, ope_status int, reg_cap decimal(38,6),
    est_date date, local_row_update_time timestamp_ntz
"""
_FIRM_PROFILE_FIELDS = """
    firm_eid string, object_id struct<oid:string>, firm_name string,
    address struct<province:string,city:string,geo:struct<lat:string,lon:string>>,
    tags array<string>, holders array<struct<sha_name:string,shares:bigint>>, payload string
"""
SCHEMAS = {
    "branch_changes": f"""
        unq_id bigint, {BRANCH_RECORD_FIELDS}, cdc_sync_date timestamp_ntz, partition_date string
    """,
    "branch_serving": BRANCH_RECORD_FIELDS,
    "branch_text": "line_id bigint, partition_date string, line_text string",
    "booking_shards": """
        id bigint, db_name string, table_name string, hotel_id bigint, order_status string,
        amount decimal(18,5), nights int, points bigint, is_paid boolean, room_no string,
        stay_date date, remark string, create_time timestamp_ntz, update_time timestamp_ntz,
        update_ms bigint
    """,
    "firm_documents": f"{_FIRM_PROFILE_FIELDS}, update_time timestamp_ntz",
    "profile_documents": f"""
        id bigint, db_name string, table_name string, {_FIRM_PROFILE_FIELDS}, create_time timestamp_ntz,
        update_time timestamp_ntz
    """,
    "sync_projects": """
        project_id bigint, project_name string, tenant_name string, is_active boolean
    """,
    "sync_tasks": """
        task_id bigint, project_id bigint, task_name string, is_active boolean,
        created_at timestamp_ntz, source_type string, source_db string, source_table string,
        target_type string, target_db string, target_table string, tb_first int, tb_last int,
        update_column string, exclude_columns array<string>, rename_columns string,
        partition_column string, sync_time_column string, upstream_task_id bigint
    """,
    "task_settings": f"""
        task_id bigint, is_delete boolean, key_columns array<string>, source_columns {COLUMN_LIST_TYPE},
        target_columns {COLUMN_LIST_TYPE}
    """,
    "table_schemas": """
        schema_id bigint, endpoint_type string, db_name string, table_name string,
        meta_data string, update_time timestamp_ntz
    """,
    "run_events": """
        event_id bigint, task_id bigint, partition_date string, execute_way string,
        executed_state string, numrows bigint, window_start timestamp_ntz,
        window_end timestamp_ntz, started_at timestamp_ntz, finished_at timestamp_ntz,
        remark string, event_time timestamp_ntz
    """,
    "load_logs": """
        log_path string, task_id bigint, engine_name string, exit_code int, log_text string
    """,
    "export_subscriptions": """
        subscription_id bigint, customer_id bigint, db_name string, table_name string,
        full_partition string, start_partition_date string, is_full_syncing string,
        is_increment_syncing string, sync_config string, row_filter string, is_valid boolean
    """,
    "file_deliveries": """
        delivery_id bigint, export_id bigint, customer_id bigint, db_name string,
        table_name string, partition_date string, row_num bigint, file_id bigint, file_url string,
        exec_status string, exec_rows bigint, is_valid boolean, create_time timestamp_ntz,
        download_begin_time timestamp_ntz, download_end_time timestamp_ntz,
        exec_begin_time timestamp_ntz, exec_end_time timestamp_ntz
    """,
}

BRANCH_VERSIONING = Versioning(
    ["md5_id"], "local_row_update_time", [PARTITION_COLUMN, "unq_id"]
)
BRANCH_ROUTING_ID = "firm_eid"
BOOKING_VERSIONING = Versioning(["id"], "update_time", ["db_name", "table_name"])
BOOKING_CLOCK = UpdateClock("update_time")
BOOKING_SHARD_RULES = {
    "numbered": ShardRule("stay", "booking", tables=NumberRange(0, 15, other=True)),
    "grid": ShardRule(
        "stay",
        "booking",
        databases=NumberRange(0, 3, other=True),
        tables=NumberRange(0, 7, other=True),
    ),
    "suffix": ShardRule(
        "agent",
        "booking",
        database_suffixes=["_east", "_west"],
        table_suffixes=["_web", "_app"],
    ),
}

_ROWS_PER_BUCKET = 2_000_000


def dataset(data_dir: str, table_name: str) -> Dataset:
    """Return the ``Dataset`` for a standard table, with its declared schema."""
    return Dataset("parquet", f"{data_dir}/{table_name}.parquet", SCHEMAS[table_name])


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a standard table."""
    return dataset(data_dir, table_name).load(spark)


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``run_events`` and return the current state of each run."""
    return current_runs(read(spark, data_dir, "run_events"))


def create_ledger(warehouse: Warehouse, data_dir: str) -> Ledger:
    """Seed the warehouse ledger from ``run_events`` so that jobs can append to it."""
    return warehouse.ledger.adopt(read(warehouse.spark, data_dir, "run_events"))


def serving_bucket_count(df: DataFrame) -> int:
    """Return a bucket count that bounds the rows per task for a serving table holding ``df``."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism, df.count() // _ROWS_PER_BUCKET
    )


def create_serving_table(
    warehouse: Warehouse,
    data_dir: str,
    schema: str = BRANCH_RECORD_FIELDS,
    keyed: bool = True,
) -> ServingTable:
    """Seed a serving table from ``branch_serving`` so that loads can modify it."""
    seed_df = read(warehouse.spark, data_dir, "branch_serving")
    bucket_spec = (
        (BRANCH_VERSIONING.keys, serving_bucket_count(seed_df)) if keyed else ()
    )
    serving_table = warehouse.serving_table("branch_serving").create(
        schema, *bucket_spec
    )
    base_table = serving_table.base
    base_table.append(base_table.co_partition(seed_df))
    return serving_table


def restore_empty_partition_values(
    df: DataFrame, partition_column: str = PARTITION_COLUMN
) -> DataFrame:
    """Restore empty partition values, which are stored as null. Assumes there are no real nulls."""
    return df.fillna({partition_column: ""})
