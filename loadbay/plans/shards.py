"""Sharding rules that resolve a logical table to its physical tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import product
from typing import NamedTuple

from loadbay.plans.window import (
    ONE_DAY,
    LoadMode,
    LoadWindow,
    date_range,
    parse_timestamp,
)


class Shard(NamedTuple):
    """One physical table."""

    database: str
    table: str


@dataclass(frozen=True)
class NumberRange:
    """Unpadded shard suffixes from ``_first`` to ``_last`` inclusive, optionally with ``_other``."""

    first: int | None = None
    last: int | None = None
    other: bool = False

    def __post_init__(self) -> None:
        if self.first is None or self.last is None:
            raise ValueError("a shard range needs both its first and its last number")
        if self.first > self.last:
            raise ValueError(f"the shard range {self.first} to {self.last} is reversed")

    @property
    def suffixes(self) -> list[str]:
        """The suffixes in order."""
        numeric_suffixes = [f"_{number}" for number in range(self.first, self.last + 1)]
        return [*numeric_suffixes, "_other"] if self.other else numeric_suffixes


@dataclass(frozen=True)
class ShardRule:
    """A table sharded across databases and tables with numeric or custom suffixes.

    Every database contains every table. Custom suffixes are appended verbatim and define shards in
    addition to the numbered ones. A rule with neither resolves to the unsharded table.
    """

    database: str
    table: str
    databases: NumberRange | None = None
    tables: NumberRange | None = None
    database_suffixes: Sequence[str] = ()
    table_suffixes: Sequence[str] = ()

    def shards(self, window: LoadWindow | None = None) -> list[Shard]:
        """Return all distinct shards, regardless of the load window."""
        numeric_suffixes = [
            level.suffixes if level else () for level in (self.databases, self.tables)
        ]
        all_shards = [
            *self._grid(*numeric_suffixes),
            *self._grid(self.database_suffixes, self.table_suffixes),
        ]
        return list(dict.fromkeys(all_shards)) or [Shard(self.database, self.table)]

    def _grid(
        self, database_suffixes: Sequence[str], table_suffixes: Sequence[str]
    ) -> list[Shard]:
        if not (database_suffixes or table_suffixes):
            return []
        pairs = product(database_suffixes or [""], table_suffixes or [""])
        return [
            Shard(self.database + db_suffix, self.table + table_suffix)
            for db_suffix, table_suffix in pairs
        ]


@dataclass(frozen=True)
class DatedShardRule:
    """A table sharded by date into ``table_<date>``, with ``date_format`` in ``strftime`` notation.

    A shard is complete ``lag`` days after its date, so a lag of 1 lets a nightly run read
    yesterday's shard. Data is selected by table name only, with no row-level filtering.
    """

    database: str
    table: str
    date_format: str | None = None
    start: date | None = None
    end: date | None = None
    lag: int = 1

    def __post_init__(self) -> None:
        if not self.date_format or self.start is None:
            raise ValueError("a dated shard rule needs a date format and a start")
        object.__setattr__(self, "start", parse_timestamp(self.start).date())
        object.__setattr__(self, "end", self.end and parse_timestamp(self.end).date())

    def shards(self, window: LoadWindow) -> list[Shard]:
        """Return the shards due for ``window``, deduplicating those that span multiple days."""
        suffixes = dict.fromkeys(
            day.strftime(self.date_format) for day in self._days(window)
        )
        return [Shard(self.database, f"{self.table}_{suffix}") for suffix in suffixes]

    def _days(self, window: LoadWindow) -> list[date]:
        latest_complete_day = window.day + ONE_DAY - timedelta(days=self.lag)
        if window.mode is LoadMode.FULL:
            return date_range(self.start, self.end or latest_complete_day + ONE_DAY)
        if window.mode is LoadMode.RANGE:
            last_day = max(window.start, window.end - timedelta.resolution).date()
            return date_range(window.start.date(), last_day + ONE_DAY)
        return [latest_complete_day]
