"""Sync task configuration and the source and sink interfaces."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass, field, is_dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadbay.functions.dialects import TypeConversion
from loadbay.plans.columns import ColumnRules
from loadbay.plans.window import LoadWindow


class Source(Protocol):
    """A data source that provides the rows for a load."""

    def read(self, spark: SparkSession, window: LoadWindow) -> DataFrame:
        """Return a lazily evaluated DataFrame of the rows in ``window``."""


def is_live(source: object) -> bool:
    """Check whether a source or any nested source sets ``is_live``, i.e. may change during a read."""
    children = vars(source).values() if is_dataclass(source) else ()
    children = source if isinstance(source, list | tuple) else children
    return getattr(source, "is_live", False) is True or any(map(is_live, children))


class Sink(ABC):
    """A target table and the strategy for writing batches to it."""

    @abstractmethod
    def prepare(self, spark: SparkSession, schema: StructType) -> StructType:
        """Create the target from ``schema`` if it doesn't exist; return the schema it accepts."""

    @abstractmethod
    def write(self, batch_df: DataFrame, window: LoadWindow, load_id: str) -> None:
        """Write a batch that is already aligned to the target schema, evaluating it only once.

        ``load_id`` is unique to each load and stable across retries.
        """

    def stamps(self, window: LoadWindow) -> dict[str, Column]:
        """Return the columns that are populated by the load rather than read from the source."""
        return {}

    def version(self) -> Column | None:
        """Return the expression that ranks rows with the same key, if the target deduplicates."""
        return None

    def refusals(self, spark: SparkSession, schema: StructType) -> dict[str, Column]:
        """Map each of the target's reject reasons to the condition that triggers it."""
        return {}

    def erases_partition(self, window: LoadWindow) -> bool:
        """Check whether this load would overwrite another load's data in the same partition."""
        return False

    def erases_table(self, window: LoadWindow) -> bool:
        """Check whether this load would overwrite the entire target table."""
        return False


@dataclass(frozen=True)
class SyncTask:
    """A job that copies data from one source to one sink.

    ``conversion`` determines the column types when the target has to be created. With
    ``skip_empty``, an empty read leaves the target unchanged, so an upstream outage cannot wipe it.
    A task with a ``probe`` starts only once the first value the probe reads is greater than zero.

    With ``read_once``, the validated batch is staged in the shared directory, so the written,
    counted and quarantined rows all come from a single read. By default this is enabled for live
    sources, such as databases, and disabled for files, where reads are repeatable.
    """

    task_id: int
    source: Source
    sink: Sink
    rules: ColumnRules = field(default_factory=ColumnRules)
    sync_time_column: str | None = None
    conversion: TypeConversion | None = None
    skip_empty: bool = True
    probe: Source | None = None
    read_once: bool | None = None
