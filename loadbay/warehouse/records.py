"""Store thousands of tables with different schemas in one catalog table, so one job loads them all.

Each row is stored as a record: a map from column name to the exact string form of its value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    exists,
    explode,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    max_by,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from loadbay.functions.dialects import WAREHOUSE
from loadbay.functions.names import as_schema, column, normal_name, quote
from loadbay.functions.text import format_text, parse_text
from loadbay.operators.rejects import REJECT_REASON
from loadbay.operators.skew import salted_join
from loadbay.operators.tasks import in_run_window
from loadbay.operators.versions import latest_per_key
from loadbay.warehouse.tables import Table

TABLE_KEY_COLUMNS = ["endpoint_type", "db_name", "table_name"]
COLUMN_LIST_TYPE = "array<struct<col_name:string,col_type:string>>"

_LOAD_SCHEMA = """
    endpoint_type string, db_name string, table_name string, loaded_at timestamp_ntz,
    task_id bigint, partition_date string, execute_way string, wave int
"""


class RecordStore:
    """An append-only data table, ``rows``, and a metadata table, ``loads``, with one row per load.

    A logical table's current state is resolved on read: the latest loaded record per ``row_key``
    is kept. A load with ``is_delete`` deletes earlier records in its partition or, for a database
    endpoint, in its time window. Rejected rows are stored with their load but excluded from reads.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.rows = Table(spark, name).create(
            f"""record map<string,string>, row_key string, version string, {REJECT_REASON} string,
            {_LOAD_SCHEMA}""",
            ["partition_date", "execute_way", "wave"],
        )
        self.loads = Table(spark, f"{name}_loads").create(
            f"""{_LOAD_SCHEMA}, is_delete boolean, update_column string, not_before timestamp_ntz,
            not_after timestamp_ntz, target_columns {COLUMN_LIST_TYPE}"""
        )

    def read(self, endpoint_type: str, db_name: str, table_name: str) -> DataFrame:
        """Read a logical table using its latest load's schema, falling back to string columns."""
        table_key = (endpoint_type, db_name, table_name)
        loads = self.loads.read(dict(zip(TABLE_KEY_COLUMNS, table_key)))
        records = self.records(loads.select(*TABLE_KEY_COLUMNS).distinct())
        columns = loads.agg(max_by("target_columns", "loaded_at")).first()[0]
        if columns is None:
            names = records.select(explode(map_keys("record"))).distinct().collect()
            columns = [(name, "string") for (name,) in sorted(names)]
        if not columns:
            raise ValueError(f"nothing has been loaded into {'.'.join(table_key)}")
        return from_records(
            records, ", ".join(f"{quote(name)} {dtype}" for name, dtype in columns)
        )

    def records(self, requests: DataFrame, per: Sequence[str] = ()) -> DataFrame:
        """Join each request to the current records of the requested table.

        Multiple requests for the same table must differ in the ``per`` columns. The scan is pruned
        to the ``wave`` partitions that contain loads of the requested tables.
        """
        loads = self.loads.read().join(requests, TABLE_KEY_COLUMNS, "left_semi")
        waves = [row.wave for row in loads.select("wave").distinct().collect()]
        scope_columns = (
            "loaded_at",
            "partition_date",
            "execute_way",
            "update_column",
            "not_before",
            "not_after",
        )
        deletes = collect_list(when(col("is_delete"), struct(*scope_columns))).alias(
            "clears"
        )
        valid_df = self.rows.read().filter(
            col("wave").isin(waves) & col(REJECT_REASON).isNull()
        )
        joined_df = salted_join(
            valid_df,
            requests.join(
                loads.groupBy(*TABLE_KEY_COLUMNS).agg(deletes), TABLE_KEY_COLUMNS
            ),
            TABLE_KEY_COLUMNS,
        )

        has_key = col("row_key").isNotNull()
        order_by = struct("loaded_at", "version", "task_id", map_values("record"))
        latest_df = latest_per_key(
            joined_df.filter(has_key), [*per, *TABLE_KEY_COLUMNS, "row_key"], order_by
        )
        return latest_df.union(joined_df.filter(~has_key)).filter(
            ~exists("clears", _is_removed_by_load)
        )


def to_records(df: DataFrame, endpoint_type: Column) -> DataFrame:
    """Serialize rows to records. ``df`` must have ``db_name`` and ``table_name`` columns."""
    record = map_from_arrays(
        lit([normal_name(field.name) for field in df.schema]),
        array(
            *(format_text(column(field.name), field.dataType) for field in df.schema)
        ),
    )
    return df.select(endpoint_type, "db_name", "table_name", record).toDF(
        *TABLE_KEY_COLUMNS, "record"
    )


def from_records(records: DataFrame, schema: StructType | str) -> DataFrame:
    """Deserialize one table's records into typed columns."""
    return records.select(
        *(
            parse_text(col("record")[normal_name(field.name)], field.dataType).alias(
                field.name
            )
            for field in as_schema(schema)
        )
    )


def _is_removed_by_load(load: Column) -> Column:
    updated_at = try_element_at("record", load["update_column"]).try_cast(
        "timestamp_ntz"
    )
    in_scope = when(
        col("endpoint_type") == WAREHOUSE,
        load["partition_date"] == col("partition_date"),
    ).otherwise(in_run_window(updated_at, load))
    return ((load["loaded_at"] > col("loaded_at")) & in_scope).eqNullSafe(True)
