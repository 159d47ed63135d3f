"""Quarantine table that stores rejected rows for manual review."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from loadbay.functions.text import json_text
from loadbay.operators.rejects import (
    REJECT_REASON,
    SOURCE_RECORD,
    has_reject_column,
    rejected,
)
from loadbay.warehouse.tables import Table


class Quarantine:
    """A table of each rejected row's ``reason`` and source ``record``, partitioned by ``load``.

    Records are serialized as JSON, so one table supports any source schema.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        schema = "reason string, record string, load string"
        self._table = Table(spark, name).create(schema, partition_by=["load"])

    def read(self) -> DataFrame:
        """Read the rejected rows from all loads."""
        return self._table.read()

    def put(self, df: DataFrame, load_id: str) -> None:
        """Write the rejected rows in ``df``, overwriting those from a previous attempt."""
        self.clear(load_id)
        if has_reject_column(df):
            rejected_df = rejected(df).select(
                REJECT_REASON, json_text(col(SOURCE_RECORD))
            )
            self._table.append_alongside(rejected_df.toDF("reason", "record"), load_id)

    def put_each(
        self, df: DataFrame, load_col: Column, load_ids: Iterable[str]
    ) -> None:
        """Like :meth:`put` for multiple ``load_ids``, with each row's load ID in ``load_col``."""
        self._table.drop_partitions({"load": load_id} for load_id in load_ids)
        rejected_df = rejected(df).select(
            REJECT_REASON, json_text(col(SOURCE_RECORD)), load_col
        )
        self._table.append(rejected_df.toDF("reason", "record", "load"))

    def clear(self, load_id: str) -> None:
        """Delete the rows quarantined by previous attempts of a load."""
        self._table.drop_partitions([{"load": load_id}])
