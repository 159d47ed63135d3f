"""Warehouse table sources, filtered by partition rather than by timestamp."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from loadbay.functions.names import as_schema, column, quote_table
from loadbay.functions.routing import SHARD_COLUMNS
from loadbay.operators.delimited import FIELD_SEPARATOR, parse_lines
from loadbay.operators.filters import filter_partitions
from loadbay.plans import PARTITION_COLUMN, LoadMode, LoadWindow
from loadbay.sources.dataset import Dataset
from loadbay.warehouse import Table


@dataclass(frozen=True)
class WarehouseSource:
    """A file source that reads all partitions for a full load, otherwise only the load's partition.

    An unpartitioned table (``partition_column=None``) is always read in full.
    """

    dataset: Dataset
    partition_column: str | None = PARTITION_COLUMN

    def read(self, spark: SparkSession, window: LoadWindow) -> DataFrame:
        """Read the partitions selected by the load window."""
        df = self.dataset.load(spark)
        if self.partition_column is None:
            return df
        # Spark infers partition values as numbers, and omits the column if the table has no files.
        expects_column = self.partition_column in df.columns or not df.isEmpty()
        partition_value = column(self.partition_column) if expects_column else lit(None)
        df = df.withColumn(self.partition_column, partition_value.cast("string"))
        if window.mode is LoadMode.FULL:
            return df
        return df.filter(column(self.partition_column) == window.partition_date)


@dataclass(frozen=True)
class CatalogSource:
    """A partitioned catalog table, read as of the load's partition date."""

    table: str
    partition_column: str = PARTITION_COLUMN

    def read(self, spark: SparkSession, window: LoadWindow) -> DataFrame:
        """Read partitions up to the load date, on that date, or in range, per the load window."""
        df = spark.table(quote_table(self.table))
        return filter_partitions(df, window, self.partition_column)


@dataclass(frozen=True)
class ShardLayoutSource:
    """ORC files partitioned by ``partition_date``, ``db_id`` and ``table_id``.

    ``db_ids`` and ``table_ids`` select shards through partition pruning. If they are omitted, all
    shards are read, including the null shard.
    """

    path: str
    schema: StructType | str
    db_ids: Sequence[int] | None = None
    table_ids: Sequence[int] | None = None

    @classmethod
    def of(cls, table: Table) -> ShardLayoutSource:
        """Create a source from a table's path, avoiding slower per-partition catalog lookups."""
        return cls(table.location, table.schema)

    def read(self, spark: SparkSession, window: LoadWindow) -> DataFrame:
        """Read the requested shards from the partitions selected by the load window."""
        df = WarehouseSource(self.dataset).read(spark, window)
        for name, shard_ids in zip(SHARD_COLUMNS, (self.db_ids, self.table_ids)):
            if shard_ids is not None:
                df = df.filter(column(name).isin(*shard_ids))
        return df

    @property
    def dataset(self) -> Dataset:
        """The full dataset, with explicit types for the three partition columns."""
        partition_schema = StructType(
            [StructField(PARTITION_COLUMN, StringType())]
            + [StructField(name, IntegerType()) for name in SHARD_COLUMNS]
        )
        data_fields = [
            f for f in as_schema(self.schema) if f.name not in partition_schema.names
        ]
        return Dataset("orc", self.path, StructType([*data_fields, *partition_schema]))


def read_layout(table: Table) -> DataFrame:
    """Read all partitions and shards of a sharded table."""
    return ShardLayoutSource.of(table).dataset.load(table.spark)


@dataclass(frozen=True)
class DelimitedSource:
    """A delimited-text warehouse table whose fields map to the schema by position.

    ``lines`` is a directory of text files (:meth:`Dataset.text`) or any table with a ``line_text``
    column. Lines with an invalid field are flagged as rejected.
    """

    lines: Dataset
    schema: StructType | str
    separator: str = FIELD_SEPARATOR
    partition_column: str | None = PARTITION_COLUMN

    def read(self, spark: SparkSession, window: LoadWindow) -> DataFrame:
        """Read and parse the lines in the partitions selected by the load window."""
        lines_df = WarehouseSource(self.lines, self.partition_column).read(
            spark, window
        )
        return parse_lines(lines_df, self.schema, self.separator)
