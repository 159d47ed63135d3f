"""Helpers that avoid recomputation: observed metrics and a predicate pushdown barrier."""

from __future__ import annotations

from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, explode_outer


class MetricsObserver:
    """Collects aggregate metrics during an action on ``rows``, without a second pass.

    Run exactly one action that consumes all of :attr:`rows`, then call :meth:`read`. Spark counts
    rows again when it recomputes a stage before a shuffle, so counts can be too high after executor
    loss. Use them for reporting; a count of zero is always exact.
    """

    def __init__(self, rows: DataFrame, *aggregates: Column) -> None:
        self._unobserved = rows
        self._aggregates = aggregates
        self._observation = Observation()
        self.rows = rows.observe(self._observation, *aggregates)

    def read(self) -> dict[str, Any]:
        """Return the aggregates by name."""
        try:
            metrics = self._observation.get
        except Py4JJavaError:
            # Adaptive query execution prunes empty plan branches along with their observations.
            metrics = None
        return metrics or self._unobserved.agg(*self._aggregates).first().asDict()


def with_pushdown_barrier(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column without letting downstream filters re-evaluate it.

    The optimizer pushes a filter through an ordinary projection by inlining the column's expression
    at every reference. It cannot do that through a generator.
    """
    return rows.withColumn(name, explode_outer(array(value)))
