"""Queries that run the configured tasks and find missing or blocked loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, transform

from loadbay.functions.dialects import MYSQL, WAREHOUSE
from loadbay.functions.times import date_range, parse_load_date, load_label
from loadbay.jobs.fleet import backfill_failed, run_scheduled
from loadbay.jobs.nightly import SOURCE_TYPES, NightlySync
from loadbay.operators.documents import normalize_object_id
from loadbay.operators.runs import daily_runs
from loadbay.plans import RUN_KEY, LoadMode, LoadWindow
from loadbay.queries import sql
from loadbay.queries.tables import (
    FIRST_LOAD,
    LAST_LOAD,
    LOAD_DATE,
    dataset,
    read,
    create_ledger,
)
from loadbay.reports import schedule
from loadbay.reports.probes import probe_loads
from loadbay.warehouse import Warehouse
from loadbay.warehouse.records import RecordStore, to_records
from loadbay.workspace import checkpoint

# Maximum row count among the successful loads into the task's source table for the same day.
UPSTREAM_ROWS_PROBE = """
    SELECT max(run.numrows)
    FROM (
        SELECT task_id, partition_date, execute_way,
            max_by(struct(executed_state, numrows), struct(event_time, event_id)) AS run
        FROM {run_events} GROUP BY ALL
    ) JOIN {sync_tasks} USING (task_id)
    WHERE run.executed_state = 'success' AND target_db = :source_db AND target_table = :source_table
        AND partition_date = :partition_date AND execute_way = :execute_way
"""

_READS_SHARD = """
    db_name = source_db AND CASE WHEN tb_first IS NULL OR tb_last IS NULL
        THEN table_name = source_table
        ELSE starts_with(table_name, source_table || '_')
            AND regexp_full_match(table_name[length(source_table) + 2:], '0|-?[1-9][0-9]*')
            AND try_cast(table_name[length(source_table) + 2:] AS BIGINT)
                BETWEEN tb_first AND tb_last END
"""
_UPDATE_TIME = """CASE update_column WHEN 'create_time' THEN create_time
    WHEN 'update_time' THEN update_time END"""
_HAS_NO_UPDATE_COLUMN = "coalesce(update_column, '') = ''"
_OUTSTANDING_LOADS = f"""(
    SELECT t.task_id, c.partition_date, r.executed_state AS last_state, upstream_task_id
    FROM sync_tasks t JOIN {sql.CALENDAR} c ON c.day >= t.created_at::DATE
    LEFT JOIN {sql.DAILY_RUNS} r ON r.task_id = t.task_id AND r.partition_date = c.partition_date
    WHERE t.is_active AND r.executed_state IS DISTINCT FROM 'success'
)"""
_ANCESTORS_CTE = """ancestors(task_id, ancestor, hops, seen) AS (
    SELECT task_id, task_id, 0, [task_id] FROM sync_tasks
    UNION ALL
    SELECT a.task_id, t.upstream_task_id, hops + 1, list_append(seen, t.upstream_task_id)
    FROM ancestors a JOIN sync_tasks t ON t.task_id = a.ancestor
    WHERE NOT list_contains(seen, t.upstream_task_id)
)"""


def _read_tasks_and_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read(spark, data_dir, "sync_tasks"), daily_runs(
        read(spark, data_dir, "run_events")
    )


def _read_mysql_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "sync_tasks").filter(col("source_type") == MYSQL)


def run_scheduled_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one daily load for every task that reads bookings and return the outcomes."""
    warehouse = Warehouse.scratch(spark)
    return run_scheduled(
        ledger=create_ledger(warehouse, data_dir),
        projects=read(spark, data_dir, "sync_projects"),
        tasks=_read_mysql_tasks(spark, data_dir).filter(
            col("source_table") == "booking"
        ),
        source=read(spark, data_dir, "booking_shards"),
        target=warehouse.table("bookings"),
        window=LoadWindow.daily(LOAD_DATE),
    )


RUN_SCHEDULED_TASKS_SQL = f"""
    WITH done AS (
        SELECT task_id FROM {sql.DAILY_RUNS}
        WHERE partition_date = '20240131' AND executed_state = 'success'
    ), decided AS (
        SELECT t.*,
            CASE WHEN task_id IN (SELECT * FROM done) THEN 'skipped'
                WHEN upstream_task_id IS NOT NULL AND upstream_task_id NOT IN (SELECT * FROM done)
                    THEN 'waiting'
                WHEN tb_first > tb_last OR update_column NOT IN ('create_time', 'update_time', '')
                    THEN 'fail'
                ELSE 'success' END AS outcome
        FROM sync_tasks t JOIN sync_projects p USING (project_id)
        WHERE t.is_active AND p.is_active AND source_type = 'mysql' AND source_table = 'booking'
    ), loaded AS (
        SELECT task_id, count(*) AS numrows FROM decided JOIN booking_shards ON {_READS_SHARD}
        WHERE {_HAS_NO_UPDATE_COLUMN} OR {_UPDATE_TIME} BETWEEN '2024-01-31' AND '2024-02-01'
        GROUP BY task_id
    )
    SELECT task_id, outcome, CASE WHEN outcome = 'success' THEN coalesce(numrows, 0) END AS numrows
    FROM decided LEFT JOIN loaded USING (task_id)
"""


def backfill_failed_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry all failed loads from MySQL in one job and return the rows written."""
    warehouse = Warehouse.scratch(spark)
    bookings = read(spark, data_dir, "booking_shards")
    ledger = create_ledger(warehouse, data_dir)
    target = warehouse.table("bookings")
    backfill_failed(ledger, _read_mysql_tasks(spark, data_dir), bookings, target)
    return target.read().select(*RUN_KEY, *bookings.columns)


BACKFILL_FAILED_LOADS_SQL = f"""
    WITH failed AS (
        SELECT task_id, partition_date, execute_way, window_start, window_end, {sql.LOAD_DAY} AS day
        FROM {sql.RUNS}
        WHERE executed_state = 'fail' AND execute_way IN ('update', 'all', 'other')
    )
    SELECT task_id, partition_date, execute_way, {sql.BOOKING_COLUMNS}
    FROM failed JOIN sync_tasks USING (task_id) JOIN booking_shards ON {_READS_SHARD}
    WHERE day IS NOT NULL AND source_type = 'mysql' AND ({_HAS_NO_UPDATE_COLUMN} OR CASE execute_way
        WHEN 'update' THEN {_UPDATE_TIME} BETWEEN day AND day + INTERVAL 1 DAY
        WHEN 'all' THEN {_UPDATE_TIME} < day + INTERVAL 1 DAY
        ELSE {_UPDATE_TIME} BETWEEN window_start AND window_end END)
"""


def missing_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days on which an active task has no successful daily load."""
    return schedule.missing_loads(
        *_read_tasks_and_runs(spark, data_dir), FIRST_LOAD, LAST_LOAD
    )


MISSING_LOADS_SQL = (
    f"SELECT task_id, partition_date, last_state FROM {_OUTSTANDING_LOADS}"
)


def ready_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing daily loads that are not blocked by an upstream dependency."""
    return schedule.ready_loads(
        *_read_tasks_and_runs(spark, data_dir), FIRST_LOAD, LAST_LOAD
    )


READY_LOADS_SQL = f"""
    SELECT task_id, partition_date, upstream_task_id FROM {_OUTSTANDING_LOADS} o
    WHERE upstream_task_id IS NULL OR EXISTS (
        SELECT * FROM {sql.DAILY_RUNS} u
        WHERE u.task_id = o.upstream_task_id AND u.partition_date = o.partition_date
            AND u.executed_state = 'success'
    )
"""


def task_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data freshness and failure streaks for each active task."""
    return schedule.task_freshness(
        *_read_tasks_and_runs(spark, data_dir), as_of=LAST_LOAD
    )


TASK_FRESHNESS_SQL = f"""
    WITH loads AS (
        SELECT * FROM (
            SELECT task_id, executed_state, ({sql.LOAD_DAY})::DATE AS day FROM {sql.DAILY_RUNS}
        ) WHERE day <= '2024-02-14'
    ), successes AS (
        SELECT task_id, max(day) AS last_day FROM loads WHERE executed_state = 'success' GROUP BY 1
    ), failures AS (
        SELECT task_id, day,
            day - (row_number() OVER (PARTITION BY task_id ORDER BY day))::INTEGER AS streak
        FROM loads WHERE executed_state = 'fail'
    ), streaks AS (
        SELECT task_id, count(*) AS days FROM failures GROUP BY task_id, streak
    )
    SELECT t.task_id, strftime(last_day, '%Y%m%d') AS last_success,
        (DATE '2024-02-14' - last_day)::INTEGER AS lag_days,
        (SELECT count(*) FROM failures f
            WHERE f.task_id = t.task_id AND (last_day IS NULL OR day > last_day)) AS failures_since,
        (SELECT coalesce(max(days), 0) FROM streaks s WHERE s.task_id = t.task_id)
            AS longest_fail_streak
    FROM sync_tasks t LEFT JOIN successes USING (task_id) WHERE t.is_active
"""


def dependency_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each task's dependency level, flagging cycles and missing upstream tasks."""
    return schedule.dependency_levels(read(spark, data_dir, "sync_tasks"))


DEPENDENCY_LEVELS_SQL = f"""
    WITH RECURSIVE {_ANCESTORS_CTE}, ends AS (
        SELECT task_id, arg_max(ancestor, hops) AS last_task, max(hops) AS hops
        FROM ancestors GROUP BY task_id
    )
    SELECT e.task_id,
        CASE WHEN t.task_id IS NULL THEN 'missing' WHEN t.upstream_task_id IS NULL THEN 'ok'
            ELSE 'cycle' END AS chain_status,
        CASE WHEN chain_status = 'ok' THEN last_task END AS root_task_id,
        CASE WHEN chain_status = 'ok' THEN hops END AS task_level
    FROM ends e LEFT JOIN sync_tasks t ON t.task_id = last_task
"""


def failure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tasks downstream of each failed daily load, with their run state for that day."""
    return schedule.failure_impact(*_read_tasks_and_runs(spark, data_dir))


FAILURE_IMPACT_SQL = f"""
    WITH RECURSIVE {_ANCESTORS_CTE}, daily AS {sql.DAILY_RUNS}
    SELECT f.partition_date, f.task_id AS failed_task_id, a.task_id, hops,
        d.executed_state AS downstream_state
    FROM daily f JOIN ancestors a ON a.ancestor = f.task_id AND hops > 0
    LEFT JOIN daily d ON d.task_id = a.task_id AND d.partition_date = f.partition_date
    WHERE f.executed_state = 'fail' AND f.partition_date IS NOT NULL
"""


def probe_dependencies(
    spark: SparkSession, data_dir: str, template: str = UPSTREAM_ROWS_PROBE
) -> DataFrame:
    """Run a dependency query to check whether each daily load from the warehouse is ready.

    The template may reference the tables ``{run_events}`` and ``{sync_tasks}``.
    """
    warehouse = Warehouse.scratch(spark)
    for name in ("run_events", "sync_tasks"):
        source = dataset(data_dir, name)
        table = warehouse.register(name, source.path, source.format, source.schema)
        template = template.replace(f"{{{name}}}", table)
    load_dates = date_range(
        parse_load_date(lit(FIRST_LOAD)), parse_load_date(lit(LAST_LOAD))
    )
    loads = (
        read(spark, data_dir, "sync_tasks")
        .filter("is_active")
        .withColumn("partition_date", explode(transform(load_dates, load_label)))
        .withColumn("execute_way", lit(LoadMode.DAILY))
    )
    probe_results = probe_loads(
        loads, template, has_probe=col("source_type") == WAREHOUSE
    )
    return probe_results.select("task_id", "partition_date", "probe_value", "is_ready")


PROBE_DEPENDENCIES_SQL = f"""
    WITH written AS (
        SELECT target_db, target_table, partition_date, max(numrows) AS probe_value
        FROM {sql.DAILY_RUNS} JOIN sync_tasks USING (task_id)
        WHERE executed_state = 'success' GROUP BY ALL
    )
    SELECT task_id, c.partition_date, probe_value,
        source_type IS DISTINCT FROM 'hdfs' OR coalesce(probe_value, 0) > 0 AS is_ready
    FROM sync_tasks t CROSS JOIN {sql.CALENDAR} c
    LEFT JOIN written w ON source_type = 'hdfs' AND w.target_db = source_db
        AND w.target_table = source_table AND w.partition_date = c.partition_date
    WHERE is_active
"""


def sync_all_configured_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 14 February full load for every active task and return the outcomes."""
    warehouse = Warehouse.scratch(spark)
    tasks = read(spark, data_dir, "sync_tasks")
    create_ledger(warehouse, data_dir)
    # The source tables don't record their database type, so take it from the tasks that read them.
    db_types = tasks.filter(col("source_type").isin(*SOURCE_TYPES)).selectExpr(
        "source_db AS db_name", "source_type"
    )
    profiles = normalize_object_id(
        read(spark, data_dir, "profile_documents"), "object_id"
    )
    bookings = read(spark, data_dir, "booking_shards")
    source_records = (
        to_records(bookings, lit(None))
        .union(to_records(profiles, lit(None)))
        .join(checkpoint(db_types.distinct()), "db_name")
        .selectExpr("source_type AS endpoint_type", "db_name", "table_name", "record")
    )
    store = RecordStore(spark, warehouse.qualify("targets"))
    sync_job = NightlySync(warehouse, source_records, store, LoadWindow.full(LAST_LOAD))
    projects, settings = (
        read(spark, data_dir, name) for name in ("sync_projects", "task_settings")
    )
    return sync_job.run(projects, tasks, settings)
