"""A keyed table updated incrementally from a stream, at a cost proportional to batch size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from loadbay.functions.names import quote
from loadbay.streaming.files import process_available_batches
from loadbay.warehouse import Warehouse
from loadbay.warehouse.layers import (
    LayeredTable,
    LayerState,
    column_list,
    build_latest_records_sql,
)


class StreamingMergeTable(LayeredTable):
    """A table exposed as the catalog view ``name``, with one row per key, updated every batch.

    Rows are deduplicated by key, keeping the latest by ``newest_by``. Columns in ``totals`` are
    instead aggregated over all rows for the key, using the SQL aggregate function they map to.

    Keys are evenly distributed, so every batch affects every base file. Each batch is therefore
    written as a change layer, and the base is rewritten only every ``compact_every`` batches.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        totals: Mapping[str, str] | None = None,
        partition_by: Sequence[str] = (),
        compact_every: int = 24,
    ) -> None:
        super().__init__(warehouse.spark, warehouse.qualify(name))
        self._keys = keys
        self._newest_by = newest_by
        self._totals = totals or {}
        self._partition_by = partition_by
        self._compact_every = compact_every

    def follow(self, stream_df: DataFrame, checkpoint_dir: str) -> None:
        """Merge new rows since the last checkpoint. Always use the same ``checkpoint_dir``."""
        self.create(stream_df.schema)
        process_available_batches(stream_df, self.apply_batch, checkpoint_dir)

    def create(self, schema: StructType) -> None:
        """Create the backing tables and the view if they do not exist."""
        self._create(schema.toNullable().toDDL(), self._keys, self._partition_by)

    def apply_batch(self, df: DataFrame, batch_id: int) -> None:
        """Merge a batch to one row per key and write it. Replaying a batch is idempotent."""
        state = self.layers
        if batch_id > state.last:
            merged_df = df.sparkSession.sql(
                self._fold_sql("SELECT * FROM {batch}"), batch=df
            )
            self._write_layer(merged_df, batch_id)
            state = replace(state, last=batch_id)
            self._commit(state)
        if state.count >= self._compact_every:
            self.compact()

    def _merge_sql(self, state: LayerState) -> str:
        select = f"SELECT {column_list(self.schema.names)}"
        base_sql = f"{select} {self._from_base(state)}"
        if not state.count:
            return base_sql
        return self._fold_sql(
            f"{base_sql} UNION ALL {select} {self._from_changes(state)}"
        )

    def _fold_sql(self, query: str) -> str:
        if not self._totals:
            return build_latest_records_sql(query, self._keys, self._newest_by)
        cols = self.schema.names
        value_cols = column_list(
            [c for c in cols if c not in self._keys and c not in self._totals]
        )

        def build_select_expr(name: str) -> str:
            if name in self._keys:
                return quote(name)
            if name in self._totals:
                return f"{self._totals[name]}({quote(name)}) AS {quote(name)}"
            latest_record = (
                f"max_by(struct({value_cols}), struct({column_list(self._newest_by)}))"
            )
            return f"{latest_record}.{quote(name)} AS {quote(name)}"

        select_list = ", ".join(map(build_select_expr, cols))
        return f"SELECT {select_list} FROM ({query}) GROUP BY {column_list(self._keys)}"
