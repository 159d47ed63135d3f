"""The run ledger: an audit log of what each run loaded, when it ran, and its outcome."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import cached_property
from typing import NamedTuple
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when, xxhash64

from loadbay.functions.times import timestamp_ntz_lit
from loadbay.operators.runs import (
    RETENTION_DAYS,
    current_runs,
    drop_expired,
    in_state,
    latest_event_value,
)
from loadbay.plans import RUN_KEY, LoadWindow, RunResult, RunState
from loadbay.session import create_single_row_df
from loadbay.warehouse.tables import AtomicTable, Table
from loadbay.workspace import checkpoint

log = logging.getLogger(__name__)

DEFAULT_TIME_ZONE = "Asia/Shanghai"
EVENT_SCHEMA = """
    event_id bigint, task_id bigint, partition_date string, execute_way string,
    executed_state string, numrows bigint, window_start timestamp_ntz, window_end timestamp_ntz,
    started_at timestamp_ntz, finished_at timestamp_ntz, remark string, event_time timestamp_ntz,
    failed_rows bigint
"""
DECISION_SCHEMA = """
    task_id bigint, partition_date string, execute_way string, outcome string, remark string,
    decided_at timestamp_ntz
"""

_WRITER_COLUMN = "writer"
_BULK_WRITER = "bulk"


class SuccessHistory(NamedTuple):
    """A task's run history for one load, for that load's partition, and for later dates."""

    same_load: bool
    other_mode: bool
    reaching_later: bool
    was_attempted: bool


class Ledger:
    """An append-only table with a start event and an end event for each attempt.

    Each task appends to its own partition, so tasks can run concurrently. Jobs that record runs in
    bulk share one additional partition and must run serially.
    """

    def __init__(
        self, spark: SparkSession, name: str, zone: str = DEFAULT_TIME_ZONE
    ) -> None:
        self._spark = spark
        self._zone = ZoneInfo(zone)
        self._table = AtomicTable(spark, name)
        self._table.create(
            f"{EVENT_SCHEMA}, {_WRITER_COLUMN} string", partition_by=[_WRITER_COLUMN]
        )

    def events(self, task_id: int | None = None) -> DataFrame:
        """Read all events, optionally filtered by task."""
        events_df = self._table.read()
        if task_id is not None:
            writer_filter = col(_WRITER_COLUMN).isin(
                _BULK_WRITER, _task_writer_id(task_id)
            )
            events_df = events_df.filter(writer_filter & (col("task_id") == task_id))
        return events_df.drop(_WRITER_COLUMN)

    def runs(self, task_id: int | None = None) -> DataFrame:
        """Return the current state of each run, optionally filtered by task."""
        return current_runs(self.events(task_id), latest_event_value("failed_rows"))

    def loads(self, task_id: int | None = None) -> DataFrame:
        """Return the latest state of each load. Each range in a partition is a separate load."""
        by_load = self.events(task_id).groupBy(*RUN_KEY, "window_start", "window_end")
        return by_load.agg(latest_event_value("executed_state"))

    def now(self) -> Column:
        """Return the current wall-clock time in the ledger's time zone as a literal."""
        return timestamp_ntz_lit(datetime.now(self._zone).replace(tzinfo=None))

    @cached_property
    def decisions(self) -> Table:
        """Skipped runs and the reasons. Entries are not attempts and do not affect run state."""
        return Table(self._spark, f"{self._table.name}_decisions").create(
            DECISION_SCHEMA
        )

    def successes(self, task_id: int, window: LoadWindow) -> SuccessHistory:
        """Return the success history for a partition. Each range counts as a separate load."""
        is_same_partition = col("partition_date") == window.partition_date
        loads_df = self.loads(task_id).filter(
            is_same_partition | _extends_past_day(window)
        )
        loads = loads_df.withColumn("is_later", _extends_past_day(window)).collect()
        states = {
            (row.execute_way, row.window_start, row.window_end): row.executed_state
            for row in loads
            if row.partition_date == window.partition_date
        }
        load_key = (window.mode, window.start, window.end)
        return SuccessHistory(
            same_load=states.get(load_key) == RunState.SUCCESS,
            other_mode=any(
                k[0] != window.mode and v == RunState.SUCCESS for k, v in states.items()
            ),
            reaching_later=any(
                r.is_later and r.executed_state == RunState.SUCCESS for r in loads
            ),
            was_attempted=load_key in states,
        )

    def reopen_later_runs(self, task_id: int, window: LoadWindow) -> None:
        """Invalidate a task's successful loads that extend past the window's partition date."""
        later_df = self.loads(task_id).filter(
            _extends_past_day(window) & in_state(RunState.SUCCESS)
        )
        self._record(
            checkpoint(later_df),
            _task_writer_id(task_id),
            executed_state=lit(RunState.BAK),
            remark=lit(f"replaced by the load of {window.partition_date}"),
        )

    def note_decisions(self, runs_df: DataFrame) -> None:
        """Append runs with ``outcome``, ``remark`` and the current time to :attr:`decisions`."""
        self.decisions.append(runs_df.withColumn("decided_at", self.now()))

    def adopt(self, events_df: DataFrame) -> Ledger:
        """Import externally recorded events unchanged."""
        self._table.live.append_alongside(events_df, _BULK_WRITER)
        return self

    def record(self, runs_df: DataFrame) -> None:
        """Append one event per row with the current timestamp. Missing columns are set to null."""
        self._record(runs_df, _BULK_WRITER)

    @contextmanager
    def attempt(self, task_id: int, window: LoadWindow) -> Iterator[RunResult]:
        """Track one run, recording the row counts set by the ``with`` block or its exception."""
        run_df = create_single_row_df(
            self._spark,
            task_id=task_id,
            partition_date=window.partition_date,
            execute_way=window.mode,
            window_start=timestamp_ntz_lit(window.start),
            window_end=timestamp_ntz_lit(window.end),
        )
        result = RunResult()
        writer_id = _task_writer_id(task_id)
        with self._watch(run_df, writer_id) as started_df:
            yield result
        counts = {"numrows": result.rows_read, "failed_rows": result.rows_failed}
        self._finish(
            started_df.withColumns({k: lit(v) for k, v in counts.items()}), writer_id
        )
        log.info(
            "task %s, %s %s: %s", task_id, window.mode, window.partition_date, result
        )

    @contextmanager
    def attempts(self, runs_df: DataFrame) -> Iterator[DataFrame]:
        """Record multiple runs as started, and as failed if the ``with`` block raises.

        Yields the runs with ``started_at`` set, for the caller to pass to :meth:`finish`.
        ``runs_df`` is re-evaluated after the ledger changes, so it must not be a view of the ledger.
        """
        with self._watch(runs_df, _BULK_WRITER) as started_df:
            yield started_df

    def finish(self, runs_df: DataFrame) -> None:
        """Record runs as finished, given ``numrows`` and, if rows can fail, ``failed_rows``."""
        self._finish(runs_df, _BULK_WRITER)

    def expire(self, as_of: datetime, days: int = RETENTION_DAYS) -> None:
        """Delete successful runs that started more than ``days`` days before ``as_of``.

        This also compacts the small files created by appends. The rewrite is atomic, but events
        appended concurrently would be lost, so run it between loads.
        """
        self._table.replace(
            drop_expired(self.events(), as_of, days), {_WRITER_COLUMN: _BULK_WRITER}
        )

    @contextmanager
    def _watch(self, runs_df: DataFrame, writer_id: str) -> Iterator[DataFrame]:
        started_df = runs_df.withColumn("started_at", self.now())
        self._record(started_df, writer_id, executed_state=lit(RunState.RUNNING))
        try:
            yield started_df
        except (Exception, KeyboardInterrupt) as error:
            state = (
                RunState.STOP if isinstance(error, KeyboardInterrupt) else RunState.FAIL
            )
            self._record(
                started_df,
                writer_id,
                executed_state=lit(state),
                finished_at=self.now(),
                remark=lit(f"{type(error).__name__}: {error}"),
            )
            raise

    def _finish(self, runs_df: DataFrame, writer_id: str) -> None:
        failed_rows = col("failed_rows") if "failed_rows" in runs_df.columns else lit(0)
        self._record(
            runs_df,
            writer_id,
            executed_state=when(failed_rows > 0, RunState.FAIL).otherwise(
                RunState.SUCCESS
            ),
            failed_rows=failed_rows,
            finished_at=self.now(),
        )

    def _record(self, runs_df: DataFrame, writer_id: str, **columns: Column) -> None:
        now = self.now()
        event_metadata = {"event_time": now, "event_id": xxhash64(*RUN_KEY, now)}
        self._table.live.append_alongside(
            runs_df.withColumns(columns | event_metadata), writer_id
        )


def _extends_past_day(window: LoadWindow) -> Column:
    is_later_day = col("partition_date") > window.partition_date
    return is_later_day | (col("window_end") > timestamp_ntz_lit(window.day_end))


def _task_writer_id(task_id: int) -> str:
    return f"task-{task_id}"
