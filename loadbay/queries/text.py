"""Queries that read, load and write delimited text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadbay.functions.names import as_schema
from loadbay.jobs.ingest import ingest_text_partitions
from loadbay.jobs.publish import import_rows, publish_table
from loadbay.jobs.sync import run_task
from loadbay.operators.delimited import FIELD_SEPARATOR, LINE_COLUMN
from loadbay.operators.references import ForeignKey
from loadbay.operators.rejects import reject_reason_count, drop_metadata_columns
from loadbay.operators.versions import Versioning
from loadbay.plans import PARTITION_COLUMN, ColumnRules, LoadWindow, SyncTask
from loadbay.queries import sql
from loadbay.queries.tables import (
    BOOKING_CLOCK,
    BRANCH_RECORD_FIELDS,
    BRANCH_TEXT_FIELDS,
    LOAD_DATE,
    TASK_ID,
    dataset,
    read,
    create_serving_table,
)
from loadbay.sinks import DelimitedSink, ServingSink
from loadbay.sources import Dataset, DelimitedSource, TableSource
from loadbay.warehouse import Table, Warehouse

BOOKING_TEXT_FIELDS = """
    db_name string, table_name string, id bigint, order_status string, amount decimal(18,5),
    is_paid boolean, stay_date date, remark string, update_time timestamp_ntz
"""

_FULL_LOAD_WINDOW = LoadWindow.full(LOAD_DATE)


def _branch_text_source(data_dir: str) -> DelimitedSource:
    return DelimitedSource(
        dataset(data_dir, "branch_text"), BRANCH_TEXT_FIELDS, FIELD_SEPARATOR
    )


def read_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line into typed columns by position and count its invalid fields."""
    parsed_df = _branch_text_source(data_dir).read(spark, _FULL_LOAD_WINDOW)
    return drop_metadata_columns(
        parsed_df.withColumn("bad_fields", reject_reason_count())
    )


READ_DELIMITED_SQL = f"SELECT * FROM {sql.PARSED_LINES}"


def _write_bookings_as_text(
    spark: SparkSession, data_dir: str, **format_options: str
) -> Table:
    warehouse = Warehouse.scratch(spark)
    target = warehouse.text_table("bookings_text")
    task = SyncTask(
        TASK_ID,
        TableSource(dataset(data_dir, "booking_shards"), clock=None),
        DelimitedSink(target.name, **format_options),
        ColumnRules(select=as_schema(BOOKING_TEXT_FIELDS).names),
    )
    run_task(task, _FULL_LOAD_WINDOW, warehouse)
    return target.lines


def write_delimited(
    spark: SparkSession,
    data_dir: str,
    separator: str = FIELD_SEPARATOR,
    compression: str = "gzip",
) -> DataFrame:
    """Write the bookings as delimited text, skipping unserializable rows, and return the lines."""
    table = _write_bookings_as_text(
        spark, data_dir, separator=separator, compression=compression
    )
    return table.read().select(LINE_COLUMN)


_WRITABLE_BOOKINGS = r"""(
    SELECT *, [
        db_name, table_name, id::VARCHAR, order_status, amount::VARCHAR, is_paid::VARCHAR,
        strftime(stay_date, '%Y-%m-%d'), remark, strftime(update_time, '%Y-%m-%d %H:%M:%S.%f')
    ] AS fields
    FROM booking_shards
    WHERE len(list_filter(fields, lambda f: f = '\N' OR regexp_matches(f, '[\x01\r\n]'))) = 0
)"""
WRITE_DELIMITED_SQL = rf"""
    SELECT array_to_string(list_transform(fields, lambda f: coalesce(f, '\N')), chr(1)) AS line_text
    FROM {_WRITABLE_BOOKINGS}
"""


def read_text_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bookings as compressed text, then parse them back from the partition's files."""
    text_dataset = Dataset.text(_write_bookings_as_text(spark, data_dir).location)
    parsed_df = DelimitedSource(text_dataset, BOOKING_TEXT_FIELDS).read(
        spark, LoadWindow.daily(LOAD_DATE)
    )
    return drop_metadata_columns(parsed_df)


READ_TEXT_FOLDERS_SQL = f"""
    SELECT '20240131' AS partition_date, db_name, table_name, id, order_status, amount, is_paid,
        stay_date, remark, update_time
    FROM {_WRITABLE_BOOKINGS}
"""


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all text partitions plus one day with no data, and return the ledger's run metrics."""
    warehouse = Warehouse.scratch(spark)
    lines = read(spark, data_dir, "branch_text")
    target = warehouse.table("branches")
    ingest_text_partitions(
        warehouse, TASK_ID, lines, BRANCH_TEXT_FIELDS, target, expected=["20240215"]
    )
    return warehouse.ledger.runs(TASK_ID).select(
        PARTITION_COLUMN,
        col("numrows").alias("rows_read"),
        col("failed_rows").alias("rows_failed"),
        (col("numrows") - col("failed_rows")).alias("rows_written"),
        col("executed_state").alias("outcome"),
    )


LOAD_METRICS_SQL = f"""
    SELECT partition_date, count(bad_fields) AS rows_read,
        count(*) FILTER (bad_fields > 0) AS rows_failed,
        count(*) FILTER (bad_fields = 0) AS rows_written,
        CASE WHEN max(bad_fields) > 0 THEN 'fail' ELSE 'success' END AS outcome
    FROM (
        SELECT partition_date, bad_fields FROM {sql.PARSED_LINES} UNION ALL SELECT '20240215', NULL
    )
    GROUP BY partition_date
"""


def publish_text_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last valid line for each key into the serving table, replacing the whole row."""
    warehouse = Warehouse.scratch(spark)
    serving_table = create_serving_table(warehouse, data_dir)
    sink = ServingSink(
        serving_table.name, versioning=Versioning(["md5_id"], time="line_id")
    )
    publish_table(
        warehouse, TASK_ID, _branch_text_source(data_dir), sink, _FULL_LOAD_WINDOW
    )
    return serving_table.read()


PUBLISH_TEXT_TABLE_SQL = sql.upsert_result(f"""(
        SELECT *, NULL::VARCHAR AS province, NULL::VARCHAR AS ope_scope, NULL::INTEGER AS is_delete
        FROM {sql.PARSED_LINES} WHERE bad_fields = 0 AND md5_id IS NOT NULL
        QUALIFY line_id = max(line_id) OVER (PARTITION BY md5_id)
    )""")


def import_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert only the imported columns into the serving table, recording the source ``line_id``."""
    warehouse = Warehouse.scratch(spark)
    serving_table = create_serving_table(
        warehouse, data_dir, f"{BRANCH_RECORD_FIELDS}, line_id bigint"
    )
    parsed_df = (
        _branch_text_source(data_dir)
        .read(spark, _FULL_LOAD_WINDOW)
        .drop(PARTITION_COLUMN)
    )
    firm_fk = ForeignKey("firm_eid", read(spark, data_dir, "firm_documents"))
    import_rows(
        serving_table,
        parsed_df,
        "md5_id",
        "line_id",
        [firm_fk],
        warehouse.quarantine,
        "branch_import",
    )
    return serving_table.read()


IMPORT_RECORDS_SQL = f"""
    WITH good AS (
        SELECT * REPLACE (
            nullif(md5_id, '') AS md5_id,
            CASE WHEN firm_eid IN (SELECT firm_eid FROM firm_documents) THEN firm_eid END
                AS firm_eid
        )
        FROM {sql.PARSED_LINES} WHERE bad_fields = 0
    ), applied AS (
        SELECT * FROM good
        QUALIFY md5_id IS NULL OR line_id = max(line_id) OVER (PARTITION BY md5_id)
    )
    SELECT a.md5_id, a.firm_eid, a.br_name, s.province, a.ope_status, a.reg_cap, a.est_date,
        s.ope_scope, s.is_delete, a.local_row_update_time, a.line_id
    FROM applied a LEFT JOIN branch_serving s ON a.md5_id = s.md5_id
    UNION ALL
    SELECT {sql.RECORD_COLUMNS}, NULL FROM branch_serving ANTI JOIN applied USING (md5_id)
"""


def ingest_text_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load, then a daily load, into an existing text table with a different schema."""
    warehouse = Warehouse.scratch(spark)
    target = warehouse.text_table("bookings").create(
        """db_name string, table_name string, id bigint, status string, channel string,
        amount decimal(18,5), nights int, is_paid boolean, stay_date date,
        update_time timestamp_ntz, remark string, partition_date string""",
        [PARTITION_COLUMN],
    )
    task = SyncTask(
        TASK_ID,
        TableSource(dataset(data_dir, "booking_shards"), BOOKING_CLOCK),
        DelimitedSink(target.name),
        ColumnRules(rename={"order_status": "status"}),
    )
    for window in (LoadWindow.full("20240130"), LoadWindow.daily(LOAD_DATE)):
        run_task(task, window, warehouse)
    return target.read()


INGEST_TEXT_TABLE_SQL = r"""
    SELECT db_name, table_name, id, order_status AS status, NULL::VARCHAR AS channel, amount,
        nights, is_paid, stay_date, update_time, remark,
        CASE WHEN update_time < '2024-01-31' THEN '20240130' ELSE '20240131' END AS partition_date
    FROM booking_shards
    WHERE update_time <= '2024-02-01' AND len([
        text FOR text IN [db_name, table_name, order_status, remark]
        IF text = '\N' OR regexp_matches(text, '[\x01\r\n]')
    ]) = 0
"""
