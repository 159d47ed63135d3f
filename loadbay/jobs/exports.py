"""Export a partition as shard files, along with a manifest of the files to fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from loadbay.functions.routing import SHARD_COLUMNS
from loadbay.jobs.sync import run_task
from loadbay.plans import PARTITION_COLUMN, LoadWindow, Source, SyncTask
from loadbay.sinks import ShardLayoutSink
from loadbay.sources import ShardLayoutSource
from loadbay.warehouse import Table, Warehouse

MANIFEST_TABLE = "export_files"
EXPORTS_TABLE = "exports"


def export_partition(
    warehouse: Warehouse,
    task_id: int,
    source: Source,
    layout_table: Table,
    partition_date: str,
    routing_id: str | None = None,
) -> DataFrame:
    """Write every row of a partition to a shard layout, and return the stored manifest.

    Also writes one row per file to ``export_files`` and one summary row to ``exports``.
    """
    window = LoadWindow.daily(partition_date)
    sink = ShardLayoutSink(layout_table.name, routing_id=routing_id)
    run_task(SyncTask(task_id, source, sink), window, warehouse)

    partition_spec = {"table_name": layout_table.name, PARTITION_COLUMN: partition_date}
    exported_df = ShardLayoutSource.of(layout_table).read(warehouse.spark, window)
    manifest = _store(
        warehouse.table(MANIFEST_TABLE),
        build_file_manifest(exported_df),
        partition_spec,
    )
    totals = shard_totals(manifest).agg(
        zeroifnull(F.sum("file_num")).alias("file_num"),
        zeroifnull(F.sum("row_num")).alias("row_num"),
        count("*").alias("shard_num"),
    )
    _store(warehouse.table(EXPORTS_TABLE), totals, partition_spec)
    return manifest


def build_file_manifest(layout_df: DataFrame) -> DataFrame:
    """Return the path, size and row count of each shard file without reading data columns."""
    path = col("_metadata.file_path")
    size = col("_metadata.file_size").alias("size_bytes")
    files = layout_df.select(PARTITION_COLUMN, *SHARD_COLUMNS, path, size)
    return files.groupBy(*files.columns).agg(count("*").alias("row_num"))


def shard_totals(manifest: DataFrame) -> DataFrame:
    """Aggregate a manifest into row, file and byte totals per shard."""
    return manifest.groupBy(PARTITION_COLUMN, *SHARD_COLUMNS).agg(
        F.sum("row_num").alias("row_num"),
        count("*").alias("file_num"),
        F.sum("size_bytes").alias("size_bytes"),
    )


def _store(table: Table, df: DataFrame, partition_spec: dict[str, str]) -> DataFrame:
    with_partition_columns = df.withColumns(
        {name: lit(value) for name, value in partition_spec.items()}
    )
    table.create(with_partition_columns.schema, list(partition_spec)).overwrite(
        df, partition_spec
    )
    return table.read(partition_spec)
