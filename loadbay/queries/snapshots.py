"""Snapshot and version history queries over the change table ``branch_changes``."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loadbay.jobs.snapshots import compact_layout, dedupe_and_shard
from loadbay.operators import versions
from loadbay.plans import LoadMode, RunResult
from loadbay.queries import sql
from loadbay.queries.tables import (
    BRANCH_ROUTING_ID,
    BRANCH_VERSIONING,
    LOAD_DATE,
    TASK_ID,
    dataset,
    read,
)
from loadbay.sources.warehouse import read_layout
from loadbay.warehouse import Table, Warehouse


def _make_snapshot_job(
    warehouse: Warehouse, data_dir: str
) -> tuple[Callable[..., RunResult], Table]:
    """Return a function that runs one load of the change table, and its sharded target table."""
    changes = dataset(data_dir, "branch_changes")
    source = warehouse.register(
        "branch_changes", changes.path, changes.format, changes.schema
    )
    target = warehouse.table("branch_snapshot")
    job_kwargs = {"versioning": BRANCH_VERSIONING, "routing_id": BRANCH_ROUTING_ID}
    return (
        partial(
            dedupe_and_shard, warehouse, TASK_ID, source, target.name, **job_kwargs
        ),
        target,
    )


def _layout_sql(latest_sql: str, partition_expr: str) -> str:
    return f"""
        SELECT {sql.CHANGE_COLUMNS}, {partition_expr} AS partition_date, {sql.shard_ids()} FROM {latest_sql}
    """


def dedupe_and_shard_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest version of each record as of 31 January, sharded by firm."""
    run_load, snapshot_table = _make_snapshot_job(Warehouse.scratch(spark), data_dir)
    run_load(LoadMode.FULL, LOAD_DATE)
    return read_layout(snapshot_table)


DEDUPE_AND_SHARD_FULL_SQL = _layout_sql(
    sql.latest_changes("partition_date <= '20240131'"), "'20240131'"
)


def dedupe_and_shard_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each day's latest versions for 30 and 31 January, then force a rerun of the 31st."""
    run_load, snapshot_table = _make_snapshot_job(Warehouse.scratch(spark), data_dir)
    run_load(LoadMode.DAILY, "20240130")
    run_load(LoadMode.DAILY, LOAD_DATE)
    run_load(LoadMode.DAILY, LOAD_DATE, force=True)
    return read_layout(snapshot_table)


DEDUPE_AND_SHARD_DAILY_SQL = _layout_sql(
    sql.latest_changes(
        "partition_date IN ('20240130', '20240131')", "partition_date, md5_id"
    ),
    "partition_date",
)


def dedupe_and_shard_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the two weeks of partitions ending on 7 February into that day's partition."""
    run_load, snapshot_table = _make_snapshot_job(Warehouse.scratch(spark), data_dir)
    run_load(LoadMode.RANGE, "20240207", start="20240124", end="20240207")
    return read_layout(snapshot_table)


DEDUPE_AND_SHARD_RANGE_SQL = _layout_sql(
    sql.latest_changes("partition_date > '20240124' AND partition_date <= '20240207'"),
    "'20240207'",
)


def compact_shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the 29 January full snapshot and two daily snapshots, dropping deleted records."""
    warehouse = Warehouse.scratch(spark)
    run_load, snapshot_table = _make_snapshot_job(warehouse, data_dir)
    run_load(LoadMode.FULL, "20240129")
    run_load(LoadMode.DAILY, "20240130")
    run_load(LoadMode.DAILY, LOAD_DATE)
    compacted_table = warehouse.atomic_table("branch_compacted")
    compact_layout(
        snapshot_table, compacted_table, "20240129", LOAD_DATE, BRANCH_VERSIONING
    )
    return read_layout(compacted_table.live)


_COMPACTED_LOADS = (
    "partition_date <= '20240129' OR partition_date IN ('20240130', '20240131')"
)
COMPACT_SHARD_LAYOUT_SQL = f"""
    {_layout_sql(sql.latest_changes(_COMPACTED_LOADS), "'20240131'")}
    WHERE is_delete IS DISTINCT FROM 1
"""


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the inserts, updates and deletes between the 15 January and 14 February snapshots."""
    compare_cols = [
        "firm_eid",
        "br_name",
        "province",
        "ope_status",
        "reg_cap",
        "est_date",
        "ope_scope",
    ]
    changes = read(spark, data_dir, "branch_changes")
    return versions.snapshot_diff(
        changes, BRANCH_VERSIONING, "20240115", "20240214", compare_cols
    )


def _active_records_sql(as_of_date: str) -> str:
    return f"""
        SELECT md5_id, firm_eid, br_name, province, ope_status, reg_cap, est_date, ope_scope
        FROM {sql.latest_changes(f"md5_id IS NOT NULL AND partition_date <= '{as_of_date}'")}
        WHERE is_delete IS DISTINCT FROM 1
    """


SNAPSHOT_DIFF_SQL = f"""
    WITH earlier AS ({_active_records_sql("20240115")}), later AS ({_active_records_sql("20240214")})
    SELECT md5_id,
        CASE WHEN md5_id IN (SELECT md5_id FROM earlier) THEN 'update' ELSE 'insert' END
            AS change_kind,
        * EXCLUDE (md5_id)
    FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
    UNION ALL
    SELECT md5_id, 'delete', * EXCLUDE (md5_id) FROM earlier
    WHERE md5_id NOT IN (SELECT md5_id FROM later)
"""


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record version with its validity interval (SCD Type 2)."""
    scd_cols = ["valid_from", "valid_to", "version_no", "is_current"]
    value_cols = [
        "unq_id",
        "firm_eid",
        "br_name",
        "province",
        "ope_status",
        "reg_cap",
        "is_delete",
    ]
    history = versions.version_history(
        read(spark, data_dir, "branch_changes"), BRANCH_VERSIONING
    )
    return history.select("md5_id", *scd_cols, *value_cols)


_TIMESTAMPED_VERSIONS = sql.latest_changes(
    "md5_id IS NOT NULL AND local_row_update_time IS NOT NULL",
    "md5_id, local_row_update_time",
)
VERSION_HISTORY_SQL = f"""
    SELECT md5_id, local_row_update_time AS valid_from,
        lead(local_row_update_time) OVER history AS valid_to,
        row_number() OVER history AS version_no,
        lead(local_row_update_time) OVER history IS NULL AS is_current,
        unq_id, firm_eid, br_name, province, ope_status, reg_cap, is_delete
    FROM {_TIMESTAMPED_VERSIONS}
    WINDOW history AS (PARTITION BY md5_id ORDER BY local_row_update_time)
"""
