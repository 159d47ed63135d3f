"""Find failed task runs of any type and retry each task from the start."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql.functions import col

from loadbay.functions.times import parse_load_date
from loadbay.jobs.sync import run_task
from loadbay.operators.runs import in_state
from loadbay.plans import LoadMode, LoadWindow, RunState, SyncTask
from loadbay.warehouse import Warehouse

log = logging.getLogger(__name__)


class RetryResult(NamedTuple):
    """The outcome of a retried run."""

    task_id: int
    partition_date: str
    execute_way: str
    state: RunState


def retry_failed(
    warehouse: Warehouse,
    tasks: Sequence[SyncTask],
    synced_at: datetime | str | None = None,
) -> list[RetryResult]:
    """Retry every load of ``tasks`` whose latest run failed, oldest partition first.

    Each load window is rebuilt from the failed run's dates. The retry uses the task's source,
    column rules and sink as usual, and overwrites any output of the failed attempt. ``synced_at``
    is the sync timestamp to write. A failed retry is recorded and logged without stopping the rest.
    """
    tasks_by_id = {task.task_id: task for task in tasks}
    is_load = (
        col("execute_way").isin(*LoadMode)
        & parse_load_date(col("partition_date")).isNotNull()
    )
    failed_runs_df = (
        warehouse.ledger.loads()
        .filter(
            col("task_id").isin(list(tasks_by_id)) & is_load & in_state(RunState.FAIL)
        )
        .sort("partition_date", "task_id", "execute_way", "window_start")
    )
    results = []
    for task_id, partition_date, mode, start, end, _ in failed_runs_df.collect():
        try:
            window = LoadWindow(mode, partition_date, start, end, synced_at)
            state = run_task(tasks_by_id[task_id], window, warehouse).state
        except Exception:
            log.exception("task %s failed again for %s", task_id, partition_date)
            state = RunState.FAIL
        results.append(RetryResult(task_id, partition_date, mode, state))
    return results
