"""Exactly-once streaming ingestion into a warehouse table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from loadbay.operators import rejects
from loadbay.operators.evaluation import MetricsObserver
from loadbay.plans import PARTITION_COLUMN
from loadbay.session import create_single_row_df
from loadbay.streaming.files import process_available_batches
from loadbay.warehouse import Warehouse

BATCH_COLUMN = "batch_id"
BATCH_LOG_TABLE = "stream_batches"


class StreamIngest:
    """Appends a stream to the table ``name``, partitioned by each row's ``partition_date``.

    Each batch writes its own subpartitions, which are overwritten on replay. Rejected rows are
    quarantined, and per-batch row counts are logged to ``stream_batches``. Batch IDs are scoped to
    the checkpoint, so a table must always use the same checkpoint directory.
    """

    def __init__(self, warehouse: Warehouse, name: str, checkpoint_dir: str) -> None:
        self._warehouse = warehouse
        self._name = name
        self._checkpoint_folder = checkpoint_dir
        self.table = warehouse.table(name)
        self.batch_log = warehouse.table(BATCH_LOG_TABLE).create(
            f"rows_read bigint, rows_failed bigint, table_name string, {BATCH_COLUMN} bigint, "
            "load string",
            partition_by=["load"],
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Ingest data that arrived since the last call, including across process restarts."""
        schema = rejects.data_schema(stream_df).add(BATCH_COLUMN, "long")
        self.table.create(schema, [PARTITION_COLUMN, BATCH_COLUMN])
        process_available_batches(stream_df, self.load_batch, self._checkpoint_folder)

    def load_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch, overwriting any output from a previous attempt."""
        observer = MetricsObserver(batch_df, *rejects.row_count_aggregates(batch_df))
        valid_df = rejects.filter_accepted(observer.rows)
        self.table.overwrite_touched(valid_df.withColumn(BATCH_COLUMN, lit(batch_id)))

        load_id = f"stream-{self._name}-{batch_id}"
        counts = observer.read()
        if counts["rows_failed"]:
            self._warehouse.quarantine.put(batch_df, load_id)
        self.batch_log.drop_partitions([{"load": load_id}])
        log_df = create_single_row_df(
            self.table.spark, table_name=self._name, batch_id=batch_id, **counts
        )
        self.batch_log.append_alongside(log_df, load_id)

    def read(self) -> DataFrame:
        """Read all rows ingested so far."""
        return self.table.read().drop(BATCH_COLUMN)
