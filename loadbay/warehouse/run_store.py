"""Load many runs into one table at once, while keeping each run independently replaceable."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, col, lit, struct

from loadbay.functions.names import column
from loadbay.operators.rejects import row_count_aggregates
from loadbay.operators.skew import salted_join
from loadbay.plans import RUN_KEY
from loadbay.warehouse.ledger import Ledger
from loadbay.warehouse.tables import Table
from loadbay.workspace import checkpoint


class RunStore:
    """The partitions that a batch of runs writes to; ``scope`` maps partition columns to values.

    Within a partition, rows are clustered by task through sorting. Partitioning by run would
    create millions of small files and catalog entries.
    """

    def __init__(self, table: Table, scope: Mapping[str, Sequence[object]]) -> None:
        self._table = table
        self._scope = scope
        self._run_key = [name for name in RUN_KEY if name in table.schema.names]

    def load(self, ledger: Ledger, runs: DataFrame, rows: DataFrame) -> DataFrame:
        """Write the rows with :meth:`store` and record the runs in the ledger."""
        with ledger.attempts(runs) as started_runs:
            runs_with_counts = self.store(started_runs, rows)
            ledger.finish(runs_with_counts)
        return runs_with_counts

    def store(self, runs: DataFrame, rows: DataFrame) -> DataFrame:
        """Overwrite the runs' rows and return ``runs`` with ``numrows`` and ``failed_rows``."""
        static_partition = {
            name: values[0] for name, values in self._scope.items() if len(values) == 1
        }
        sort_columns = [
            name for name in self._run_key if name not in self._table.partition_by
        ]
        self.remove(runs)
        self._table.append(rows, static_partition, sort_by=sort_columns)
        stored_df = self._read()
        count_columns = ["numrows", "failed_rows"]
        counts_df = (
            stored_df.groupBy(*self._run_key)
            .agg(*row_count_aggregates(stored_df))
            .toDF(*self._run_key, *count_columns)
        )
        return checkpoint(
            runs.join(counts_df, self._run_key, "left").fillna(0, count_columns)
        )

    def remove(self, runs: DataFrame) -> None:
        """Delete the rows written by previous attempts of these runs.

        A failed write commits nothing, so scanning the key columns usually finds no matches.
        Partitions with only matching rows are dropped; those shared with other runs are rewritten.
        """
        if self._read().isEmpty():
            return
        partition_columns = self._table.partition_by
        keys_to_delete = runs.select(*self._run_key)
        should_delete = col("unwanted").isNotNull()
        affected_partitions = (
            self._read()
            .select(*dict.fromkeys([*partition_columns, *self._run_key]))
            .distinct()
            .join(
                keys_to_delete.withColumn("unwanted", lit(True)), self._run_key, "left"
            )
            .groupBy(struct(*partition_columns).alias("partition"))
            .agg(
                bool_or(should_delete).alias("has_any"),
                bool_and(should_delete).alias("has_only"),
            )
            .filter("has_any")
            .collect()
        )
        shared_partitions = [
            row.partition for row in affected_partitions if not row.has_only
        ]
        if shared_partitions:
            stored_df = RunStore(
                self._table, dict(zip(partition_columns, zip(*shared_partitions)))
            )._read()
            remaining_df = salted_join(
                stored_df, keys_to_delete, self._run_key, "left_anti"
            )
            self._table.overwrite_touched(checkpoint(remaining_df))
        self._table.drop_partitions(
            row.partition.asDict() for row in affected_partitions if row.has_only
        )

    def _read(self) -> DataFrame:
        df = self._table.read()
        for name, values in self._scope.items():
            df = df.filter(column(name).isin(list(values)))
        return df
