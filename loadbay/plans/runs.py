"""The key, states and result of a run."""

from __future__ import annotations

from dataclasses import dataclass
from enum import StrEnum

# A run is identified by its task, load partition and mode. Retries write to the same run.
RUN_KEY = ("task_id", "partition_date", "execute_way")


class RunState(StrEnum):
    """The states of a run, as stored in the ledger's ``executed_state`` column."""

    SUCCESS = "success"
    FAIL = "fail"
    RUNNING = "process"
    BAK = "bak"
    STOP = "stop"


@dataclass
class RunResult:
    """The row counts of one attempt, and whether it was skipped due to an earlier success."""

    rows_read: int = 0
    rows_failed: int = 0
    skipped: bool = False

    @property
    def state(self) -> RunState:
        """``FAIL`` if any row failed, otherwise ``SUCCESS``, including for an empty run."""
        return RunState.FAIL if self.rows_failed else RunState.SUCCESS
