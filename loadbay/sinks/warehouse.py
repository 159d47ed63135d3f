"""Warehouse sinks that write each load to its own partition."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from loadbay.functions.names import column, normal_name
from loadbay.functions.routing import SHARD_COLUMNS
from loadbay.operators.conform import build_audit_columns
from loadbay.operators.rejects import VERSION
from loadbay.operators.versions import Versioning, latest_per_key, assign_shards
from loadbay.plans import PARTITION_COLUMN, LoadMode, LoadWindow, Sink
from loadbay.warehouse import Table
from loadbay.warehouse.tables import LOAD_ID_COLUMN


class WriteMode(StrEnum):
    """How a load handles existing rows in the target table."""

    APPEND = "append"
    REPLACE_PARTITION = "replace_partition"
    REPLACE_TABLE = "replace_table"


@dataclass(frozen=True)
class WarehouseSink(Sink):
    """Sink that writes to an ORC catalog table.

    By default, a load overwrites its own partition. ``full_mode`` overrides ``mode`` for full
    loads. Without a ``partition_column``, the whole table is treated as the load's partition.

    To make appends idempotent, each load writes to its own subpartition, which a retry overwrites.
    This requires ``loadbay_load`` as the last partition column, which the sink adds when it creates
    the table. If an existing table lacks it, loads are indistinguishable and a retry appends
    duplicates.
    """

    table: str
    mode: WriteMode = WriteMode.REPLACE_PARTITION
    full_mode: WriteMode | None = None
    partition_column: str | None = PARTITION_COLUMN
    compression: str = "zstd"

    def prepare(self, spark: SparkSession, schema: StructType) -> StructType:
        return self._create(spark, schema, self._load_level).schema

    def stamps(self, window: LoadWindow) -> dict[str, Column]:
        return build_audit_columns(window, partition_column=self.partition_column)

    def erases_partition(self, window: LoadWindow) -> bool:
        return (
            bool(self.partition_column) and self._mode(window) is not WriteMode.APPEND
        )

    def erases_table(self, window: LoadWindow) -> bool:
        if self.partition_column:
            return self._mode(window) is WriteMode.REPLACE_TABLE
        return self._mode(window) is not WriteMode.APPEND

    def refusals(self, spark: SparkSession, schema: StructType) -> dict[str, Column]:
        return lossy_orc_conditions(schema)

    def write(self, batch: DataFrame, window: LoadWindow, load_id: str) -> None:
        self._store(Table(batch.sparkSession, self.table), batch, window, load_id)

    def _store(
        self, table: Table, df: DataFrame, window: LoadWindow, load_id: str
    ) -> None:
        partition_spec = dict.fromkeys(self._load_level, window.partition_date)
        has_load_id_partition = LOAD_ID_COLUMN in table.partition_by
        if has_load_id_partition:
            df = df.withColumn(LOAD_ID_COLUMN, lit(load_id))
        match self._mode(window):
            case WriteMode.APPEND if has_load_id_partition:
                table.overwrite(df, partition_spec | {LOAD_ID_COLUMN: load_id})
            case WriteMode.APPEND:
                table.append(df, partition_spec)
            case WriteMode.REPLACE_PARTITION:
                table.overwrite(df, partition_spec)
            case WriteMode.REPLACE_TABLE:
                table.replace_all(df, partition_spec)

    @property
    def _filing_level(self) -> list[str]:
        return (
            [LOAD_ID_COLUMN] if WriteMode.APPEND in (self.mode, self.full_mode) else []
        )

    @property
    def _load_level(self) -> list[str]:
        return [normal_name(self.partition_column)] if self.partition_column else []

    def _mode(self, window: LoadWindow) -> WriteMode:
        is_full_load = window.mode is LoadMode.FULL
        return WriteMode(
            self.full_mode if is_full_load and self.full_mode else self.mode
        )

    def _create(
        self, spark: SparkSession, schema: StructType, partition_by: list[str]
    ) -> Table:
        table_schema = StructType(
            [*schema, *(StructField(n, StringType()) for n in self._filing_level)]
        )
        partition_columns = [*partition_by, *self._filing_level]
        options = {"compression": self.compression}
        return Table(spark, self.table).create(
            table_schema, partition_columns, options=options
        )


@dataclass(frozen=True)
class ShardLayoutSink(WarehouseSink):
    """Sink for an ORC table whose partitions are split into 16 x 16 shards by ``routing_id``.

    With ``versioning``, each batch is deduplicated to the latest row per key. A full load
    overwrites the whole table because it supersedes all earlier loads.

    Set ``verbatim`` if the task neither renames columns nor adds a sync-time column. Versions can
    then be ordered by the batch columns directly, which avoids shuffling a copy of them.
    """

    full_mode: WriteMode | None = WriteMode.REPLACE_TABLE
    versioning: Versioning | None = None
    routing_id: str | None = None
    verbatim: bool = False

    def prepare(self, spark: SparkSession, schema: StructType) -> StructType:
        shard_fields = [StructField(name, IntegerType()) for name in SHARD_COLUMNS]
        table_schema = StructType(
            [*(f for f in schema if f.name not in SHARD_COLUMNS), *shard_fields]
        )
        table = self._create(spark, table_schema, [*self._load_level, *SHARD_COLUMNS])
        return StructType(
            [field for field in table.schema if field.name not in SHARD_COLUMNS]
        )

    def version(self) -> Column | None:
        return self.versioning and self.versioning.version()

    def write(self, batch: DataFrame, window: LoadWindow, load_id: str) -> None:
        if self.versioning:
            batch = latest_per_key(
                batch, self.versioning.keys, *self._version_order(batch)
            )
        super().write(assign_shards(batch, self.routing_id), window, load_id)

    def _version_order(self, batch: DataFrame) -> list[Column]:
        """Return sort keys from source values, even if the load overwrote, cast or dropped them."""
        version = col(VERSION)
        if not self.verbatim:
            return [version]
        batch_types = {
            f.name: f.dataType for f in batch.schema if f.name not in self._load_level
        }
        return [
            (
                column(field.name)
                if batch_types.get(field.name) == field.dataType
                else version[field.name]
            )
            for field in batch.schema[VERSION].dataType
        ]


def lossy_orc_conditions(schema: StructType) -> dict[str, Column]:
    """Map rejection reasons to conditions for dates in the Julian-Gregorian cutover gap.

    ORC stores these ten dates as the first day after the gap, 1582-10-15.
    """
    gap_bounds = date(1582, 10, 5), date(1582, 10, 14)
    return {
        f"{field.name} is a date that ORC cannot hold": column(field.name).between(
            *(expr(f"DATE '{day}'") for day in gap_bounds)
        )
        for field in schema
        if isinstance(field.dataType, DateType)
    }
