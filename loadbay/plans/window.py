"""Load windows that define the time range a run reads from a source.

All bounds derive from the run's partition date rather than the current time, so a rerun or a late
retry reads the same rows as the first attempt.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from enum import StrEnum
from zoneinfo import ZoneInfo

PARTITION_COLUMN = "partition_date"
SYNC_TIME_COLUMN = "cdc_sync_date"
NIGHTLY_START = time(0, 5)
ONE_DAY = timedelta(days=1)


class LoadMode(StrEnum):
    """Full, daily incremental or range load. Values match the ledger's ``execute_way`` column."""

    FULL = "all"
    DAILY = "update"
    RANGE = "other"

    @classmethod
    def parse(cls, text: str) -> LoadMode:
        """Parse a mode from its name (``daily``) or its ledger value (``update``)."""
        for mode in cls:
            if text in (mode.value, mode.name.lower()):
                return mode
        valid_modes = ", ".join(f"{mode.name.lower()} ({mode.value})" for mode in cls)
        raise ValueError(f"unknown load mode {text!r}; expected one of {valid_modes}")


class Closed(StrEnum):
    """Which window bounds are inclusive. With ``BOTH``, a row at midnight is loaded on two days."""

    LEFT = "left"
    RIGHT = "right"
    BOTH = "both"


@dataclass(frozen=True)
class UpdateClock:
    """The column or SQL expression that gives a source row's last-modified time.

    Values are timezone-naive timestamps or, if ``epoch_zone`` is set, epoch milliseconds that are
    compared at second precision in that time zone.
    """

    column: str = "create_time"
    closed: Closed = Closed.BOTH
    epoch_zone: str | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "closed", Closed(self.closed))

    def limits(self, window: LoadWindow) -> list[tuple[str, datetime | int]]:
        """Return the window as ``(operator, bound)`` predicates, such as ``("<", midnight)``.

        A full load's upper bound is inclusive only with ``Closed.RIGHT``. For an epoch column,
        the bounds are converted instead of the column so the query can still use an index on it.
        """
        lower, upper = window.bounds
        if lower is None:
            predicates = [("<=" if self.closed is Closed.RIGHT else "<", upper)]
        else:
            predicates = [
                (">" if self.closed is Closed.RIGHT else ">=", lower),
                ("<" if self.closed is Closed.LEFT else "<=", upper),
            ]
        return (
            [self._in_milliseconds(*pred) for pred in predicates]
            if self.epoch_zone
            else predicates
        )

    def _in_milliseconds(self, op: str, bound: datetime) -> tuple[str, int]:
        elapsed = bound.replace(
            tzinfo=ZoneInfo(self.epoch_zone)
        ) - datetime.fromtimestamp(0, UTC)
        seconds, fraction = divmod(elapsed, timedelta(seconds=1))
        if fraction or op in (">", "<="):
            seconds += 1
        return ">=" if op in (">", ">=") else "<", seconds * 1000


@dataclass(frozen=True)
class LoadWindow:
    """The load mode and time range of a run.

    ``partition_date`` identifies the load's partition and the day that a daily load covers.
    ``start`` and ``end`` bound a range load. ``synced_at`` is the sync timestamp written to loaded
    rows and defaults to the start of the nightly schedule on the following day.
    """

    mode: LoadMode
    partition_date: str
    start: datetime | None = None
    end: datetime | None = None
    synced_at: datetime | None = None

    def __post_init__(self) -> None:
        nightly_start = datetime.combine(
            parse_partition_date(self.partition_date) + ONE_DAY, NIGHTLY_START
        )
        object.__setattr__(self, "mode", LoadMode.parse(self.mode))
        object.__setattr__(self, "start", parse_timestamp(self.start))
        object.__setattr__(self, "end", parse_timestamp(self.end))
        object.__setattr__(
            self, "synced_at", parse_timestamp(self.synced_at) or nightly_start
        )
        if self.mode is LoadMode.RANGE and not (self.start and self.end):
            raise ValueError("a range load needs both a start and an end")
        if self.start and self.end and self.start > self.end:
            raise ValueError(
                f"the window starts at {self.start}, after its end at {self.end}"
            )

    @classmethod
    def full(cls, partition_date: str) -> LoadWindow:
        """Create a full-load window covering all history up to the end of the partition date."""
        return cls(LoadMode.FULL, partition_date)

    @classmethod
    def daily(cls, partition_date: str) -> LoadWindow:
        """Create an incremental window covering changes on the partition date."""
        return cls(LoadMode.DAILY, partition_date)

    @classmethod
    def between(
        cls, start: datetime | str, end: datetime | str, partition_date: str
    ) -> LoadWindow:
        """Create a backfill window from ``start`` to ``end``, written to ``partition_date``."""
        return cls(LoadMode.RANGE, partition_date, start, end)

    @property
    def day(self) -> date:
        """The partition date as a ``date``."""
        return parse_partition_date(self.partition_date)

    @property
    def day_start(self) -> datetime:
        """Midnight at the start of the partition date ("yesterday" for a nightly run)."""
        return datetime.combine(self.day, time.min)

    @property
    def day_end(self) -> datetime:
        """Midnight at the end of the partition date ("today" for a nightly run)."""
        return self.day_start + ONE_DAY

    @property
    def bounds(self) -> tuple[datetime | None, datetime]:
        """The lower and upper bounds as naive datetimes. A full load has no lower bound."""
        if self.mode is LoadMode.RANGE:
            return self.start, self.end
        return (self.day_start if self.mode is LoadMode.DAILY else None), self.day_end


def parse_partition_date(value: str) -> date:
    """Parse a ``yyyyMMdd`` partition date, raising ``ValueError`` for any other format."""
    if not re.fullmatch(r"[0-9]{8}", value):
        raise ValueError(f"a partition date is written yyyyMMdd, not {value!r}")
    return date.fromisoformat(value)


def format_label(day: date) -> str:
    """Format a date as a ``yyyyMMdd`` partition value."""
    return f"{day.year:04}{day.month:02}{day.day:02}"


def parse_timestamp(value: datetime | date | str | None) -> datetime | None:
    """Parse a naive timestamp from a datetime, date or ISO string. Dates map to midnight."""
    if value is None:
        return None
    timestamp = datetime.fromisoformat(
        value if isinstance(value, str) else value.isoformat()
    )
    if timestamp.tzinfo:
        raise ValueError(f"expected a wall-clock time without a zone, not {value}")
    return timestamp


def date_range(start: date, stop: date) -> list[date]:
    """Return the dates from ``start`` (inclusive) to ``stop`` (exclusive)."""
    return [start + timedelta(days=offset) for offset in range((stop - start).days)]
