"""Column rules, type conversion, schema drift and lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from loadbay.functions.dialects import MYSQL, STARROCKS, TypeConversion
from loadbay.operators import conform
from loadbay.operators.rejects import is_rejected, log_row_counts, drop_metadata_columns
from loadbay.operators.tasks import active_tasks
from loadbay.plans import ColumnRules, LoadWindow
from loadbay.queries import sql
from loadbay.queries.tables import LOAD_DATE, read
from loadbay.reports import lineage, schemas
from loadbay.warehouse import Warehouse

BOOKING_KEY = ("id", "db_name", "table_name")
BOOKING_RULES = ColumnRules(
    select=[
        *BOOKING_KEY,
        "hotel_id",
        "amount",
        "nights",
        "remark",
        "create_time",
        "update_time",
    ],
    exclude=["remark", "rw"],
    rename={
        "amount": "Total_Amount",
        "create_time": "update_time",
        "update_time": "create_time",
    },
)
# The first column name contains literal backticks, as reported by some catalogs.
BOOKING_TARGET_SCHEMA = """
    ```ID``` bigint, DB_NAME string, table_name string, total_amount decimal(38,6), nights bigint,
    email string, points bigint, remark string, create_time timestamp_ntz,
    update_time timestamp_ntz, cdc_sync_date timestamp_ntz, partition_date string
"""

_SCHEMA_CTES = """
    snapshots AS (
        SELECT [endpoint_type, db_name, table_name] AS place,
            CASE WHEN json_valid(meta_data) THEN meta_data END AS meta_data
        FROM table_schemas
        QUALIFY row_number() OVER (PARTITION BY place ORDER BY update_time DESC, schema_id DESC) = 1
    ), entries AS (
        SELECT place, (entry.key::INTEGER + 1) AS ordinal, entry.value ->> '$.name' AS name,
            entry.value ->> '$.type' AS type, replace(lower(name), '`', '') AS normal_name
        FROM (SELECT * FROM snapshots WHERE json_type(meta_data) = 'ARRAY'),
            json_each(meta_data) entry
    ), tasks AS (
        SELECT *, [source_type, source_db, source_table] AS source,
            [target_type, target_db, target_table] AS target,
            CASE WHEN json_valid(rename_columns) THEN rename_columns END AS renames
        FROM sync_tasks
    ), sources AS (
        SELECT task_id, place, normal_name AS own_name,
            replace(lower(coalesce(
                renames ->> ('/' || replace(replace(name, '~', '~0'), '/', '~1')), name
            )), '`', '') AS column_name
        FROM tasks JOIN entries ON place = source
        WHERE name IS NOT NULL AND list_contains(exclude_columns, name) IS NOT TRUE
    ), targets AS (
        SELECT task_id, place, normal_name AS column_name FROM tasks JOIN entries ON place = target
        WHERE name IS NOT NULL AND list_contains(exclude_columns, name) IS NOT TRUE
    )
"""
# Breadth-first search over ``links``: each pair keeps the hop count from its first visit.
_SHORTEST_PATHS_CTE = """
    paths(source, target, hops) USING KEY (source, target) AS (
        SELECT DISTINCT source, target, 1 FROM links
        UNION ALL
        SELECT DISTINCT p.source, l.target, p.hops + 1
        FROM paths p JOIN links l ON l.source = p.target
        ANTI JOIN recurring.paths known ON known.source = p.source AND known.target = l.target
    )
"""


def _read_tasks_and_snapshots(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read(spark, data_dir, "sync_tasks"), read(spark, data_dir, "table_schemas")


def conform_columns(
    spark: SparkSession,
    data_dir: str,
    rules: ColumnRules = BOOKING_RULES,
    target_schema: str = BOOKING_TARGET_SCHEMA,
) -> DataFrame:
    """Apply column rules to the bookings and align them to the target schema."""
    bookings = read(spark, data_dir, "booking_shards")
    return drop_metadata_columns(
        conform.conform(bookings, rules, target_schema, LoadWindow.full(LOAD_DATE))
    )


CONFORM_COLUMNS_SQL = f"""
    SELECT id, db_name, table_name, amount::DECIMAL(38, 6) AS total_amount,
        nights::BIGINT AS nights, NULL::VARCHAR AS email, NULL::BIGINT AS points,
        b.update_time AS create_time, b.create_time AS update_time, {sql.AUDIT_COLUMNS}
    FROM booking_shards b
"""


def cast_to_dialect(
    spark: SparkSession,
    data_dir: str,
    source_dialect: str = STARROCKS,
    target_dialect: str = MYSQL,
) -> DataFrame:
    """Cast the bookings to the target dialect's types, flagging rows that fail conversion."""
    value_cols = ["amount", "nights", "points", "is_paid", "room_no", "stay_date"]
    bookings = read(spark, data_dir, "booking_shards").select(*BOOKING_KEY, *value_cols)
    conversion = TypeConversion(source_dialect, target_dialect)
    converted = conform.cast_to_dialect(
        bookings, conversion, declared="id bigint, room_no int"
    )
    log_row_counts(converted, f"bookings from {source_dialect} to {target_dialect}")
    return drop_metadata_columns(
        converted.withColumn("is_rejected", is_rejected(converted))
    )


CAST_TO_DIALECT_SQL = """
    WITH converted AS (
        SELECT *, try_cast(points AS INTEGER) AS new_points,
            CASE WHEN regexp_full_match(room_no, '-?[0-9]+') THEN try_cast(room_no AS INTEGER) END
                AS new_room_no
        FROM booking_shards
    )
    SELECT id, db_name, table_name, amount::VARCHAR::DOUBLE AS amount, nights, new_points AS points,
        is_paid, new_room_no AS room_no, stay_date::TIMESTAMP AS stay_date,
        c.points IS NOT NULL AND new_points IS NULL OR c.room_no IS NOT NULL AND new_room_no IS NULL
            AS is_rejected
    FROM converted c
"""


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns missing from each active task's source or target schema."""
    tasks, snapshots = _read_tasks_and_snapshots(spark, data_dir)
    projects = read(spark, data_dir, "sync_projects")
    return schemas.schema_drift(active_tasks(tasks, projects), snapshots)


SCHEMA_DRIFT_SQL = f"""
    WITH {_SCHEMA_CTES}, differences AS (
        SELECT task_id, column_name, 'target' AS missing_in
        FROM sources ANTI JOIN targets USING (task_id, column_name)
        UNION
        SELECT task_id, column_name, 'source'
        FROM targets ANTI JOIN sources USING (task_id, column_name)
    )
    SELECT d.* FROM differences d JOIN tasks t USING (task_id)
    JOIN sync_projects p USING (project_id)
    WHERE t.is_active AND p.is_active
        AND source IN (SELECT place FROM snapshots) AND target IN (SELECT place FROM snapshots)
        AND (missing_in = 'source' AND column_name IN (partition_column, sync_time_column))
            IS NOT TRUE
"""


def shard_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the schema differences between each numbered shard and its task's first shard."""
    return schemas.shard_schema_drift(*_read_tasks_and_snapshots(spark, data_dir))


SHARD_SCHEMA_DRIFT_SQL = f"""
    WITH {_SCHEMA_CTES}, typed AS (
        SELECT place, normal_name AS column_name, lower(type) AS type FROM entries
        WHERE name IS NOT NULL
        QUALIFY ordinal = min(ordinal) OVER (PARTITION BY place, normal_name)
    ), shards AS (
        SELECT task_id, shard_no::INTEGER AS shard_no,
            [source_type, source_db, source_table || '_' || tb_first] AS first_place,
            [source_type, source_db, source_table || '_' || shard_no] AS own_place,
            own_place IN (SELECT place FROM snapshots) AS is_known
        FROM (SELECT *, unnest(generate_series(tb_first + 1, tb_last)) AS shard_no FROM tasks)
        WHERE first_place IN (SELECT place FROM snapshots)
    )
    SELECT task_id, shard_no, column_name,
        CASE WHEN o.place IS NULL THEN 'missing' WHEN f.place IS NULL THEN 'extra' ELSE 'type' END
            AS issue,
        f.type AS first_type, o.type AS shard_type
    FROM (SELECT * FROM shards JOIN typed ON place = first_place WHERE is_known) f
    FULL JOIN (SELECT * FROM shards JOIN typed ON place = own_place) o
        USING (task_id, shard_no, column_name)
    WHERE f.place IS NULL OR o.place IS NULL OR f.type IS DISTINCT FROM o.type
    UNION ALL
    SELECT task_id, shard_no, NULL, 'no_snapshot', NULL, NULL FROM shards WHERE NOT is_known
"""


def derive_target_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a schema definition for each missing target table and return one row per column."""
    definitions = schemas.target_definitions(
        *_read_tasks_and_snapshots(spark, data_dir)
    )
    table = (
        Warehouse.scratch(spark).table("target_definitions").create(definitions.schema)
    )
    table.overwrite(definitions)
    return (
        table.read()
        .select("task_id", inline("columns"))
        .selectExpr(
            "task_id", "source_position", "name AS column_name", "type AS column_type"
        )
    )


DERIVE_TARGET_SCHEMAS_SQL = f"""
    WITH {_SCHEMA_CTES}, wanted AS (
        SELECT *, split_part(lower(type), '(', 1) AS bare, source_type <> 'hdfs' AS from_database,
            list_position(['mysql', 'starrocks', 'hdfs'], target_type) AS dialect
        FROM tasks JOIN entries ON place = source
        WHERE source_type IN ('mysql', 'starrocks', 'hdfs') AND dialect IS NOT NULL
            AND target NOT IN (SELECT place FROM snapshots)
            AND list_contains(exclude_columns, name) IS NOT TRUE
    ), converted AS (
        SELECT *, CASE WHEN source_type = target_type THEN type
            WHEN bare IN ('tinyint', 'smallint', 'int', 'bigint')
                OR from_database AND bare = 'mediumint'
                OR source_type = 'starrocks' AND bare = 'largeint'
                THEN ['int', 'largeint', 'bigint'][dialect]
            WHEN bare IN ('float', 'double') OR from_database AND bare = 'decimal' THEN 'double'
            WHEN bare IN ('date', 'timestamp') OR from_database AND bare IN ('datetime', 'time')
                THEN ['datetime', 'datetime', 'timestamp'][dialect]
            WHEN from_database AND bare IN ('bit', 'bool')
                OR source_type <> 'mysql' AND bare = 'boolean'
                THEN ['bool', 'boolean', 'boolean'][dialect]
            WHEN from_database AND regexp_full_match(bare, '(tiny|medium|long)?blob|varbinary')
                OR source_type = 'starrocks' AND bare = 'binary'
                THEN ['longblob', 'binary', 'string'][dialect]
            ELSE ['longtext', 'string', 'string'][dialect] END AS new_type
        FROM wanted
    )
    SELECT task_id, ordinal AS source_position, name AS column_name,
        CASE WHEN target_type = 'starrocks' AND contains(new_type, 'string')
            THEN 'varchar(1048576)' ELSE new_type END AS column_type
    FROM converted
"""


def table_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace lineage from each table to all of its downstream tables."""
    return lineage.table_lineage(read(spark, data_dir, "sync_tasks"))


TABLE_LINEAGE_SQL = f"""
    WITH RECURSIVE links AS (
        SELECT concat(source_type, ':', source_db, '.', source_table) AS source,
            concat(target_type, ':', target_db, '.', target_table) AS target
        FROM sync_tasks WHERE source_type IS NOT NULL AND target_type IS NOT NULL
    ), {_SHORTEST_PATHS_CTE}
    SELECT source AS from_table, target AS to_table, hops,
        source NOT IN (SELECT target FROM links) AS is_origin
    FROM paths
"""


def column_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace lineage from each column to all of its downstream columns."""
    return lineage.column_lineage(*_read_tasks_and_snapshots(spark, data_dir))


COLUMN_LINEAGE_SQL = f"""
    WITH RECURSIVE {_SCHEMA_CTES}, links AS (
        SELECT [concat(s.place[1], ':', s.place[2], '.', s.place[3]), own_name] AS source,
            [concat(t.place[1], ':', t.place[2], '.', t.place[3]), column_name] AS target
        FROM sources s JOIN targets t USING (task_id, column_name)
    ), {_SHORTEST_PATHS_CTE}
    SELECT source[1] AS from_table, source[2] AS from_column, target[1] AS to_table,
        target[2] AS to_column, hops
    FROM paths WHERE source <> target
"""
