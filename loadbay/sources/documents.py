"""Sources for document collections and search indexes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loadbay.operators.documents import nested_to_json, normalize_object_id
from loadbay.operators.filters import filter_window
from loadbay.plans import Closed, LoadMode, LoadWindow, UpdateClock
from loadbay.plans.window import ONE_DAY, format_label
from loadbay.sources.dataset import Dataset


@dataclass(frozen=True)
class CollectionSource:
    """Source that reads documents as flat rows, with normalized IDs and nested fields as JSON.

    The load window is start-inclusive and end-exclusive. Without ``update_column``, every load
    reads the whole collection.
    """

    dataset: Dataset
    update_column: str | None = "create_time"
    id_column: str = "_id"

    def read(self, spark: SparkSession, window: LoadWindow) -> DataFrame:
        """Return the documents updated within the load window."""
        clock = (
            UpdateClock(self.update_column, Closed.LEFT) if self.update_column else None
        )
        documents = filter_window(self.dataset.load(spark), clock, window)
        return nested_to_json(normalize_object_id(documents, self.id_column))


@dataclass(frozen=True)
class SearchIndexSource:
    """Source that reads a search index in whole-day windows, preserving nested fields.

    Windows are start-exclusive and end-inclusive, so midnight belongs to the previous day. An
    explicit start or end time is truncated to midnight and applies regardless of the load mode.
    """

    dataset: Dataset
    update_column: str = "create_time"

    def read(self, spark: SparkSession, window: LoadWindow) -> DataFrame:
        """Return the documents within the day-aligned load window."""
        clock = UpdateClock(self.update_column, Closed.RIGHT)
        return filter_window(
            self.dataset.load(spark), clock, _align_window_to_days(window)
        )


def _align_window_to_days(window: LoadWindow) -> LoadWindow:
    end_date = (window.end or window.day_end).date()
    if window.mode is LoadMode.FULL:
        return LoadWindow.full(format_label(end_date - ONE_DAY))
    return LoadWindow.between(
        (window.start or window.day_start).date(), end_date, window.partition_date
    )
