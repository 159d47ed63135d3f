"""Run a sync task: read, conform, validate and write the data, then record the run."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from loadbay.operators import rejects
from loadbay.operators.conform import (
    align_to_target,
    apply_rules,
    build_audit_columns,
    add_audit_columns,
    target_columns,
)
from loadbay.operators.evaluation import MetricsObserver
from loadbay.plans import LoadMode, LoadWindow, RunResult, RunState, SyncTask
from loadbay.plans.task import is_live
from loadbay.warehouse import Warehouse
from loadbay.warehouse.tables import LOAD_ID_COLUMN
from loadbay.workspace import checkpoint

log = logging.getLogger(__name__)


class PartitionConflict(RuntimeError):
    """Raised when a load would overwrite a partition written in a different load mode."""


class DependencyNotMet(RuntimeError):
    """Raised when a task's readiness probe reports that its input is not yet available."""


class StageFailed(RuntimeError):
    """Raised when a stage rejects rows, which prevents downstream stages from starting."""


def run_task(
    task: SyncTask, window: LoadWindow, warehouse: Warehouse, force: bool = False
) -> RunResult:
    """Run one load and record it in the warehouse's ledger.

    Rejected rows are quarantined and mark the run as failed; valid rows are still loaded. Errors
    are recorded and then re-raised.

    Unless ``force`` is set, a load that has already succeeded is skipped, and a failed readiness
    probe raises ``DependencyNotMet``. An unforced daily or range load raises ``PartitionConflict``
    if it would overwrite a partition written in another mode, because a full load's partition
    contains all history. A load that overwrites the whole table reopens the task's runs whose data
    it doesn't cover, so that they are reloaded.
    """
    history = warehouse.ledger.successes(task.task_id, window)
    if not force:
        if history.same_load:
            log.info(
                "task %s has already loaded %s", task.task_id, window.partition_date
            )
            return RunResult(skipped=True)
        is_incremental = window.mode is not LoadMode.FULL
        if history.other_mode and is_incremental and task.sink.erases_partition(window):
            raise PartitionConflict(
                f"task {task.task_id} filled {window.partition_date} in another mode; "
                "force the load to replace it"
            )
        if task.probe and not _probe_succeeded(
            task.probe.read(warehouse.spark, window)
        ):
            raise DependencyNotMet(
                f"task {task.task_id} is not ready for {window.partition_date}"
            )

    load_id = load_name(task.task_id, window)
    with warehouse.ledger.attempt(task.task_id, window) as result:
        batch_df = plan_batch(warehouse.spark, task, window)
        if is_live(task.source) if task.read_once is None else task.read_once:
            batch_df = checkpoint(batch_df)
        count_exprs = rejects.row_count_aggregates(batch_df)
        if not task.skip_empty or not rejects.filter_accepted(batch_df).isEmpty():
            if history.reaching_later and task.sink.erases_table(window):
                warehouse.ledger.reopen_later_runs(task.task_id, window)
            observer = MetricsObserver(batch_df, *count_exprs)
            task.sink.write(rejects.filter_accepted(observer.rows), window, load_id)
            metrics = observer.read()
            result.rows_read, result.rows_failed = (
                metrics["rows_read"],
                metrics["rows_failed"],
            )
        elif rejects.has_reject_column(batch_df):
            result.rows_read, result.rows_failed = batch_df.agg(*count_exprs).first()
        if result.rows_failed:
            warehouse.quarantine.put(batch_df, load_id)
        elif history.was_attempted:
            warehouse.quarantine.clear(load_id)
    return result


def run_stages(
    stages: Sequence[SyncTask], windows: Iterable[LoadWindow], warehouse: Warehouse
) -> None:
    """Run dependent tasks in order for each load window, stopping at the first failure.

    Completed stages are skipped, so a restart resumes at the first incomplete stage.
    """
    for window in windows:
        for stage in stages:
            result = run_task(stage, window, warehouse)
            if result.state is not RunState.SUCCESS:
                raise StageFailed(
                    f"task {stage.task_id} rejected {result.rows_failed} rows "
                    f"of {window.partition_date}"
                )


def plan_batch(spark: SparkSession, task: SyncTask, window: LoadWindow) -> DataFrame:
    """Return a load's rows conformed to the target schema, with a reject reason on invalid rows."""
    source_df = rejects.with_source_record(
        task.source.read(spark, window).drop(LOAD_ID_COLUMN)
    )
    version = task.sink.version()
    if version is not None:
        source_df = source_df.withColumn(rejects.VERSION, version)
    audit_cols = build_audit_columns(window, task.sync_time_column) | task.sink.stamps(
        window
    )
    transformed_df = add_audit_columns(apply_rules(source_df, task.rules), audit_cols)

    incoming_schema = rejects.data_schema(transformed_df)
    if task.conversion:
        incoming_schema = task.conversion.convert_schema(incoming_schema)
    target_cols = target_columns(
        task.sink.prepare(spark, incoming_schema), task.rules, kept=audit_cols
    )
    aligned_df = align_to_target(transformed_df, target_cols, audit_cols)
    return rejects.flag_rejects(aligned_df, task.sink.refusals(spark, target_cols))


def load_name(task_id: int, window: LoadWindow) -> str:
    """Return the name that identifies a load's rows in the quarantine."""
    bounds = [f"{bound:%Y%m%d%H%M%S}" for bound in (window.start, window.end) if bound]
    return "-".join(["task", str(task_id), window.mode, window.partition_date, *bounds])


def _probe_succeeded(probe_df: DataFrame) -> bool:
    row = probe_df.first()
    return row is not None and (row[0] or 0) > 0
