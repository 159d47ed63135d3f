"""Dashboard queries over the ``run_events`` ledger and the archived load logs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadbay.jobs.recovery import RUN_LOG_PATTERN, archive_logs, recover_runs
from loadbay.plans import RUN_KEY, LoadMode, RunState
from loadbay.queries import sql
from loadbay.queries.tables import read, read_runs, create_ledger
from loadbay.reports import logs
from loadbay.reports import runs as dashboard
from loadbay.reports.runs import RunFilter
from loadbay.warehouse import Warehouse
from loadbay.workspace import make_unique_path

DASHBOARD_DATE_FILTER = RunFilter(
    created_from="2024-01-08", created_through="2024-02-11"
)

_IN_DASHBOARD_RANGE = "r.created_at::DATE BETWEEN '2024-01-08' AND '2024-02-11'"
_ENRICHED_RUNS = f"{sql.RUNS} r JOIN sync_tasks USING (task_id) JOIN sync_projects USING (project_id)"
_STATE_COUNTS = """
    count(*) FILTER (executed_state = 'success') AS n_success,
    count(*) FILTER (executed_state = 'fail') AS n_fail,
    count(*) FILTER (executed_state = 'process') AS n_running,
    count(*) FILTER (executed_state = 'bak') AS n_bak,
    count(*) FILTER (executed_state = 'stop') AS n_stop
"""


def _read_enriched_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    tasks = read(spark, data_dir, "sync_tasks")
    projects = read(spark, data_dir, "sync_projects")
    return dashboard.enrich_runs(read_runs(spark, data_dir), tasks, projects)


def current_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each run, derived from its ledger events."""
    return read_runs(spark, data_dir)


CURRENT_RUNS_SQL = f"""
    SELECT task_id, partition_date, execute_way, executed_state, numrows, window_start, window_end,
        started_at, finished_at, remark, created_at, updated_at
    FROM {sql.RUNS}
"""


def enrich_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every run with its task, project, source-to-target path and duration."""
    metadata_cols = ["task_name", "project_name", "tenant_name", "lineage_path"]
    runs = _read_enriched_runs(spark, data_dir)
    return runs.select(
        *RUN_KEY, "executed_state", "numrows", *metadata_cols, "duration_seconds"
    )


ENRICH_RUNS_SQL = f"""
    SELECT task_id, partition_date, execute_way, executed_state, numrows, task_name, project_name,
        tenant_name,
        concat(source_db, '.', source_table, ' → ', target_db, '.', target_table) AS lineage_path,
        {sql.RUN_SECONDS} AS duration_seconds
    FROM {_ENRICHED_RUNS}
"""


def search_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one project's finished daily booking loads for January, newest first."""
    run_filter = RunFilter(
        project_name="stay_ods",
        modes=[LoadMode.DAILY],
        states=[RunState.SUCCESS, RunState.FAIL],
        search="BOOKING 202401",
    )
    output_cols = [*RUN_KEY, "task_name", "executed_state", "created_at", "updated_at"]
    return dashboard.list_runs(
        run_filter.apply(_read_enriched_runs(spark, data_dir)).select(*output_cols)
    )


SEARCH_RUNS_SQL = f"""
    SELECT row_number() OVER (
            ORDER BY r.created_at DESC, updated_at DESC, task_id, partition_date NULLS FIRST
        ) AS list_position,
        task_id, partition_date, execute_way, task_name, executed_state, r.created_at, updated_at
    FROM {_ENRICHED_RUNS}
    WHERE execute_way = 'update' AND executed_state IN ('success', 'fail')
        AND project_name = 'stay_ods'
        AND (translate(task_name, 'BOKING', 'boking') LIKE '%booking%'
            OR translate(partition_date, 'BOKING', 'boking') LIKE '%booking%')
        AND (task_name LIKE '%202401%' OR task_id::VARCHAR LIKE '%202401%'
            OR partition_date LIKE '%202401%')
"""


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of all runs, newest first."""
    output_cols = [*RUN_KEY, "executed_state", "numrows", "created_at", "updated_at"]
    return dashboard.recent_runs(
        read_runs(spark, data_dir).select(*output_cols), number=1
    )


RECENT_RUNS_SQL = f"""
    SELECT row_number() OVER (
            ORDER BY created_at DESC, updated_at DESC, task_id, partition_date NULLS FIRST,
                execute_way
        ) AS list_position,
        task_id, partition_date, execute_way, executed_state, numrows, created_at, updated_at
    FROM {sql.RUNS} QUALIFY list_position <= 100
"""


def run_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dashboard's runs in each of the five states, with each state's share."""
    return dashboard.status_counts(
        DASHBOARD_DATE_FILTER.apply(read_runs(spark, data_dir))
    )


RUN_STATUS_COUNTS_SQL = f"""
    SELECT replace(state, 'process', 'running') AS run_state, count(task_id) AS runs,
        count(task_id) / nullif(sum(count(task_id)) OVER (), 0)::DOUBLE AS state_share
    FROM (VALUES ('success'), ('fail'), ('process'), ('bak'), ('stop')) states(state)
    LEFT JOIN {sql.RUNS} r ON executed_state = state AND {_IN_DASHBOARD_RANGE}
    GROUP BY state
"""


def project_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dashboard's runs by project name and state, with their mean duration."""
    return dashboard.project_stats(
        DASHBOARD_DATE_FILTER.apply(_read_enriched_runs(spark, data_dir))
    )


PROJECT_RUN_STATS_SQL = f"""
    SELECT project_name, {_STATE_COUNTS}, count(*) AS n_total, avg({sql.RUN_SECONDS}) AS avg_seconds
    FROM {_ENRICHED_RUNS} WHERE {_IN_DASHBOARD_RANGE} GROUP BY project_name
"""


def daily_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean duration of all runs, grouped by last update date."""
    return dashboard.daily_stats(read_runs(spark, data_dir))


DAILY_RUN_STATS_SQL = f"""
    SELECT updated_at::DATE AS run_day, count(*) AS runs, avg({sql.RUN_SECONDS}) AS avg_seconds
    FROM {sql.RUNS} GROUP BY run_day
"""


def project_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active project's health status based on the runs created on 1 February."""
    tasks = read(spark, data_dir, "sync_tasks")
    projects = read(spark, data_dir, "sync_projects")
    return dashboard.project_health(
        projects, tasks, read_runs(spark, data_dir), "2024-02-01"
    )


PROJECT_HEALTH_SQL = f"""
    WITH today AS (
        SELECT project_id, r.* FROM {sql.RUNS} r JOIN sync_tasks USING (task_id)
        WHERE r.created_at::DATE = '2024-02-01'
    ), counted AS (
        SELECT p.project_id, project_name, {_STATE_COUNTS},
            (SELECT count(*) FROM sync_tasks t WHERE t.project_id = p.project_id AND t.is_active)
                AS active_tasks,
            (epoch_us(max(updated_at)) - epoch_us(min(created_at))) // 1000000 AS elapsed_seconds
        FROM sync_projects p LEFT JOIN today ON today.project_id = p.project_id
        WHERE p.is_active GROUP BY p.project_id, project_name
    )
    SELECT *,
        CASE WHEN n_success >= active_tasks THEN 'complete'
            WHEN n_running > 0 OR n_fail > 0 THEN 'running_or_failed'
            WHEN n_stop > 0 THEN 'stopped'
            WHEN elapsed_seconds IS NULL THEN 'not_run' ELSE 'partial' END AS verdict
    FROM counted
"""


def expire_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete successful runs older than 30 days from a ledger and return the remaining events."""
    ledger = create_ledger(Warehouse.scratch(spark), data_dir)
    ledger.expire(as_of=datetime(2024, 2, 15, 22))
    return ledger.events().drop("failed_rows")


EXPIRE_RUNS_SQL = f"""
    SELECT event_id, task_id, partition_date, execute_way, executed_state, numrows, window_start,
        window_end, started_at, finished_at, remark, event_time
    FROM run_events e
    WHERE NOT EXISTS (
        SELECT * FROM {sql.RUNS} r
        WHERE r.executed_state = 'success' AND r.created_at < '2024-01-16 22:00:00'
            AND r.task_id = e.task_id AND r.execute_way = e.execute_way
            AND r.partition_date IS NOT DISTINCT FROM e.partition_date
    )
"""


def extract_load_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the row counts from each archived log and determine the run's outcome."""
    return logs.extract_load_outcomes(read(spark, data_dir, "load_logs"))


EXTRACT_LOAD_LOGS_SQL = r"""
    WITH squeezed AS (
        SELECT *, regexp_replace(coalesce(log_text, ''), '[\t-\r\x85\pZ]', '', 'g') AS body
        FROM load_logs
    )
    SELECT log_path, task_id,
        coalesce(try_cast(regexp_extract(body, '读出记录总数:([0-9]+)', 1) AS BIGINT), 0) AS rows_read,
        CASE WHEN engine_name = 'spark' THEN 0
            ELSE coalesce(try_cast(regexp_extract(body, '读写失败总数:([0-9]+)', 1) AS BIGINT), 0)
            END AS rows_failed,
        CASE WHEN engine_name = 'spark' THEN contains(body, '读取数据为空')
            ELSE contains(body, '您尝试读取的文件目录为空') END AS source_empty,
        CASE WHEN rows_failed = 0 AND (exit_code = 0 OR source_empty AND engine_name <> 'spark')
            THEN 'success' ELSE 'fail' END AS outcome
    FROM squeezed
"""


def log_error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines, log files and tasks for each error signature in the archived logs."""
    return logs.error_signatures(read(spark, data_dir, "load_logs"))


LOG_ERROR_SIGNATURES_SQL = r"""
    SELECT regexp_replace(substr(line, strpos(line, ' ERROR ') + 7), '[0-9]+', '#', 'g')
            AS signature,
        count(*) AS error_lines, count(DISTINCT log_path) AS log_files,
        count(DISTINCT task_id) AS tasks
    FROM (
        SELECT log_path, task_id, unnest(regexp_split_to_array(log_text, '\r?\n')) AS line
        FROM load_logs
    )
    WHERE contains(line, ' ERROR ') GROUP BY signature
"""


def rebuild_ledger_from_logs(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Recover runs from the logs in ``log_dir``, by default a new archive of ``load_logs``."""
    run_logs = read(spark, data_dir, "load_logs").filter(
        col("log_path").rlike(rf"\Alogs/{RUN_LOG_PATTERN}")
    )
    if log_dir is None:
        log_dir = make_unique_path(spark, "logs")
        archive_logs(run_logs, log_dir)
    return recover_runs(
        create_ledger(Warehouse.scratch(spark), data_dir), log_dir, run_logs
    )


REBUILD_LEDGER_FROM_LOGS_SQL = rf"""
    SELECT regexp_extract(log_path, '/([0-9]+)[^/]*$', 1)::BIGINT AS task_id,
        split_part(log_path, '/', 2) AS partition_date, split_part(log_path, '/', 3) AS execute_way,
        arg_max(outcome, length(log_path)) AS executed_state,
        arg_max(rows_read, length(log_path)) AS numrows, count(*)::INTEGER AS log_files
    FROM ({EXTRACT_LOAD_LOGS_SQL})
    WHERE regexp_full_match(log_path, 'logs/[0-9]{{8}}/[a-z]+/[1-9][0-9]{{0,17}}(_retry)?\.log')
    GROUP BY 1, 2, 3
"""
