"""Latest-version snapshots of a change table, stored as a 16 by 16 shard layout."""

from __future__ import annotations

from pyspark.sql.functions import col, lit

from loadbay.jobs.sync import run_task
from loadbay.operators.versions import Versioning, newest
from loadbay.plans import PARTITION_COLUMN, LoadMode, LoadWindow, RunResult, SyncTask
from loadbay.sinks import ShardLayoutSink
from loadbay.sources.warehouse import CatalogSource, read_layout
from loadbay.warehouse import AtomicTable, Table, Warehouse


def dedupe_and_shard(
    warehouse: Warehouse,
    task_id: int,
    source: str,
    target: str,
    mode: LoadMode | str,
    partition_date: str,
    *,
    start: str | None = None,
    end: str | None = None,
    versioning: Versioning = Versioning(),
    routing_id: str | None = None,
    force: bool = False,
) -> RunResult:
    """Write the latest version of each record in the source partitions to one sharded partition.

    ``source`` and ``target`` are catalog tables. A full load reads all partitions up to
    ``partition_date`` and overwrites the table. A daily load reads only ``partition_date``, and a
    range load reads the partitions in ``(start, end]``. Both overwrite only their target partition,
    including any shards that no longer have rows.
    """
    window = LoadWindow(mode, partition_date, start, end)
    sink = ShardLayoutSink(
        target, versioning=versioning, routing_id=routing_id, verbatim=True
    )
    return run_task(
        SyncTask(task_id, CatalogSource(source), sink), window, warehouse, force
    )


def compact_layout(
    layout: Table,
    target: AtomicTable,
    full_partition: str,
    end_partition: str,
    versioning: Versioning,
) -> None:
    """Compact a full partition and its increments into ``end_partition``, dropping deleted records.

    Versions are compared across shards, since a record changes shard when its routing ID changes.
    ``layout`` is not modified, and ``target`` is replaced atomically.
    """
    versions_df = read_layout(layout).filter(
        col(PARTITION_COLUMN).between(full_partition, end_partition)
    )
    active_df = newest(versions_df, versioning).filter(~versioning.is_deleted())
    target.create(layout.schema, layout.partition_by)
    target.replace(active_df.withColumn(PARTITION_COLUMN, lit(end_partition)))
