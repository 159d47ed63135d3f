"""Wrappers for tables in the Spark catalog.

Data is only overwritten or deleted through SQL statements, so files and catalog entries stay in
sync, and old rows are removed only after the new ones are fully written. As with any file-based
table, only one job may write to a table at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property
from itertools import batched
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, count, lit, nullif, struct
from pyspark.sql.types import StructType

from loadbay.functions.names import as_schema, column, quote, quote_table, sql_string
from loadbay.operators.evaluation import MetricsObserver
from loadbay.session import by_default, is_local_mode
from loadbay.workspace import make_unique_name

Partition = Mapping[str, object]

# Innermost partition column of tables that loads append to, so a retry can overwrite its own load.
LOAD_ID_COLUMN = "loadbay_load"

# By default ORC dictionary-encodes even high-cardinality columns and allocates several 256 KiB
# buffers per column per file. Both slow down writes to hundreds of shards and save little space.
_ORC_OPTIONS = {"orc.dictionary.key.threshold": "0.2", "orc.compress.size": "65536"}
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITIONS_PER_STATEMENT = 200


class Buckets(NamedTuple):
    """A bucketing spec: rows are hashed by key, so joins on that key avoid shuffling the table."""

    keys: Sequence[str]
    number: int


class Table:
    """A file-based catalog table, stored as ORC by default."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        write_options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.name = name
        self._sql_name = quote_table(name)
        self._write_options = write_options or {}

    def create(
        self,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        file_format: str = "orc",
        options: Mapping[str, str] | None = None,
        buckets: Buckets | None = None,
    ) -> Table:
        """Create the table, including column comments. An existing table is left unchanged."""
        columns = as_schema(schema).toNullable().toDDL()
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {self._sql_name} ({columns}) USING {file_format}"
        ]
        options = {**(_ORC_OPTIONS if file_format == "orc" else {}), **(options or {})}
        if options:
            clauses.append(f"OPTIONS ({_format_assignments(options)})")
        if partition_by:
            clauses.append(f"PARTITIONED BY ({', '.join(map(quote, partition_by))})")
        if buckets:
            keys = ", ".join(map(quote, buckets.keys))
            clauses.append(f"CLUSTERED BY ({keys}) INTO {buckets.number} BUCKETS")
        self.spark.sql(" ".join(clauses))
        return self

    @cached_property
    def schema(self) -> StructType:
        """The table schema, with partition columns last."""
        return self.read().schema

    @property
    def partition_by(self) -> list[str]:
        """The partition columns, outermost first."""
        return self._description.get("partition_columns", [])

    @property
    def buckets(self) -> Buckets | None:
        """The bucketing spec, or ``None`` if the table is not bucketed."""
        keys = self._description.get("bucket_columns")
        return Buckets(keys, int(self._description["num_buckets"])) if keys else None

    @property
    def location(self) -> str:
        """The directory containing the table's data files."""
        return self._description["location"]

    @property
    def file_format(self) -> str:
        """The name of the table's data source, such as ``orc``, ``csv`` or ``hive``."""
        return self._description["provider"].lower()

    @property
    def options(self) -> dict[str, str]:
        """The table's file format options, with lowercase keys."""
        properties = self._description.get("storage_properties", {})
        return {key.lower(): value for key, value in properties.items()}

    def read(self, partition_filter: Partition | None = None) -> DataFrame:
        """Read the registered partitions, optionally only those matching ``partition_filter``."""
        df = self.spark.table(self._sql_name)
        for name, value in (partition_filter or {}).items():
            df = df.filter(column(name) == value)
        return df.drop(LOAD_ID_COLUMN)

    def co_partition(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to match the table's bucketing, if any, before a join or write."""
        buckets = self.buckets
        return (
            df.repartition(buckets.number, *map(column, buckets.keys))
            if buckets
            else df
        )

    def partitions(
        self, partition_filter: Partition | None = None
    ) -> list[dict[str, str | None]]:
        """List catalog partitions matching the optional filter, with their values as strings."""
        clause = _partition_clause(partition_filter or {})
        partitions_df = self.spark.sql(f"SHOW PARTITIONS {self._sql_name} {clause}")
        return [_parse_partition(row.partition) for row in partitions_df.collect()]

    def append(
        self,
        df: DataFrame,
        partition: Partition | None = None,
        sort_by: Sequence[str] = (),
    ) -> None:
        """Append rows to the static ``partition`` if given, otherwise use dynamic partitioning.

        Sorting files by ``sort_by`` enables data skipping for queries that filter on those columns.
        """
        self._insert("INTO", df, partition, sort_by=sort_by)

    def overwrite(self, df: DataFrame, partition: Partition | None = None) -> None:
        """Overwrite all partitions matching ``partition``, or the whole table if it is omitted.

        Existing rows are preserved if computing or writing ``df`` fails.
        """
        partition = partition or {}
        if not self.partition_by:
            self._swap_contents(df)
        elif existing_partitions := self.partitions(partition):
            self._replace_partitions(df, partition, existing_partitions)
        elif list(partition) == self.partition_by[: len(partition)]:
            # No committed data is at risk, and this also cleans up files from uncommitted writes.
            self._insert("OVERWRITE", df, partition)
        else:
            self.overwrite_touched(_add_partition_columns(df, partition))

    def refill(self, df: DataFrame) -> None:
        """Truncate the table and then write ``df``. Only safe for a table with no readers."""
        self._insert("OVERWRITE", df, None)

    def replace_all(self, df: DataFrame, partition: Partition | None = None) -> None:
        """Overwrite the whole table. Given a ``partition``, write it before dropping the others."""
        self.overwrite(df, partition)
        if partition:
            written_spec = {
                name: str(value) for name, value in partition.items()
            }.items()
            self.drop_partitions(
                spec for spec in self.partitions() if not written_spec <= spec.items()
            )

    def overwrite_touched(self, df: DataFrame, gather: bool = True) -> None:
        """Dynamically overwrite only the partitions present in ``df``, after all are staged.

        With ``gather=False``, rows aren't shuffled by partition, so each task writes a file to
        every partition it has rows for. Use this for balanced input that spans few partitions.
        """
        with by_default(
            df.sparkSession, {"hive.exec.dynamic.partition.mode": "nonstrict"}
        ):
            self._insert("OVERWRITE", df, None, scope="dynamic", gather=gather)

    def append_alongside(self, df: DataFrame, partition_value: str) -> None:
        """Append rows to one partition, allowing concurrent appends to other partitions.

        ``INSERT`` stages files at the table root, where concurrent jobs delete each other's staging
        files. This write stages them inside the partition. Requires a single partition column.
        """
        if not re.fullmatch(r"[\w-]+", partition_value, re.ASCII):
            raise ValueError(f"{partition_value!r} cannot name a partition folder")
        (name,) = self.partition_by
        data_schema = StructType([field for field in self.schema if field.name != name])
        output_df = self._in_table_order(df, without=[name]).to(data_schema)
        writer = output_df.write.mode("append").format(self.file_format)
        writer.save(f"{self.location}/{name}={partition_value}")
        clause = _partition_clause({name: partition_value})
        self.spark.sql(f"ALTER TABLE {self._sql_name} ADD IF NOT EXISTS {clause}")

    def drop_partitions(self, partitions: Iterable[Partition]) -> None:
        """Drop partitions if they exist. For a managed table, this also deletes their data."""
        for batch in batched(partitions, _PARTITIONS_PER_STATEMENT):
            clauses = ", ".join(map(_partition_clause, batch))
            self.spark.sql(f"ALTER TABLE {self._sql_name} DROP IF EXISTS {clauses}")

    def clear_partition(self, partition: Partition) -> None:
        """Drop a partition, even if an interrupted write never registered it in the catalog."""
        self.spark.sql(
            f"ALTER TABLE {self._sql_name} ADD IF NOT EXISTS {_partition_clause(partition)}"
        )
        self.drop_partitions([partition])

    @cached_property
    def _description(self) -> dict[str, Any]:
        return describe_table(self.spark, self.name)

    def _replace_partitions(
        self,
        df: DataFrame,
        partition: Partition,
        existing_partitions: list[dict[str, str | None]],
    ) -> None:
        """Overwrite the partitions in ``df``, then drop the remaining ``existing_partitions``."""
        dynamic_columns = [name for name in self.partition_by if name not in partition]
        partition_values = (
            nullif(column(name).cast("string"), lit("")).alias(name)
            for name in dynamic_columns
        )
        partitions_metric = collect_set(struct(lit(0), *partition_values)).alias(
            "folders"
        )
        observer = MetricsObserver(
            df, partitions_metric if dynamic_columns else count("*").alias("folders")
        )
        self.overwrite_touched(_add_partition_columns(observer.rows, partition))
        observed = observer.read()["folders"]
        written_partitions = (
            {tuple(row[1:]) for row in observed}
            if dynamic_columns
            else {()} if observed else set()
        )
        self.drop_partitions(
            spec
            for spec in existing_partitions
            if tuple(map(spec.get, dynamic_columns)) not in written_partitions
        )

    def _swap_contents(self, df: DataFrame) -> None:
        """Overwrite an unpartitioned table by writing to ``<name>__previous`` and swapping names.

        An external table must keep its location, and an altered table no longer matches its shadow
        table. Both are instead reloaded from a fully written temporary copy of the new rows.
        """
        temp_table = Table(self.spark, make_unique_name(self.name), self._write_options)
        if self._description["type"] == "MANAGED":
            shadow_table = Table(
                self.spark, f"{self.name}__previous", self._write_options
            )
            shadow_table._create_like(self)
            if (shadow_table.schema, shadow_table.options) == (
                self.schema,
                self.options,
            ):
                shadow_table.refill(df)
                for source, target in (
                    (self, temp_table),
                    (shadow_table, self),
                    (temp_table, shadow_table),
                ):
                    self.spark.sql(
                        f"ALTER TABLE {source._sql_name} RENAME TO {target._sql_name}"
                    )
                return
        temp_table._create_like(self)
        try:
            temp_table.append(df)
            self.refill(temp_table.read())
        finally:
            self.spark.sql(f"DROP TABLE {temp_table._sql_name}")

    def _create_like(self, source: Table) -> Table:
        properties = source._description.get("table_properties")
        properties_clause = (
            f"TBLPROPERTIES ({_format_assignments(properties)})" if properties else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._sql_name} LIKE {source._sql_name} {properties_clause}"
        )
        return self

    def _insert(
        self,
        mode: str,
        df: DataFrame,
        partition: Partition | None,
        scope: str = "static",
        sort_by: Sequence[str] = (),
        gather: bool = True,
    ) -> None:
        partition = partition or {}
        output_df = self._in_table_order(df, without=list(partition))
        dynamic_columns = [name for name in self.partition_by if name not in partition]
        should_rebalance = gather and bool(dynamic_columns)
        if should_rebalance:
            # Shuffle by partition columns so that each task doesn't write to every partition.
            # Unlike repartition, rebalance splits skewed partitions across tasks.
            output_df = output_df.hint("rebalance", *map(column, dynamic_columns))
        if sort_by:
            output_df = output_df.sortWithinPartitions(
                *map(column, [*dynamic_columns, *sort_by])
            )
        options = {**self._write_options, "partitionOverwriteMode": scope}
        target = f"{self._sql_name} WITH ({_format_assignments(options)})"
        statement = f"INSERT {mode} TABLE {target} {_partition_clause(partition, dynamic_columns)}"
        escaped = statement.replace("{", "{{").replace("}", "}}")
        with by_default(
            df.sparkSession,
            _task_sizing_settings(self.spark) if should_rebalance else {},
        ):
            df.sparkSession.sql(escaped + " SELECT * FROM {data}", data=output_df)
        if df.sparkSession is not self.spark:
            # Streaming writes use a separate session, leaving this one's cached file listing stale.
            self.spark.catalog.refreshTable(self._sql_name)

    def _in_table_order(self, df: DataFrame, without: Sequence[str]) -> DataFrame:
        """Align ``df`` to the table's column order by name, filling missing columns with nulls."""
        input_columns = {name.lower() for name in df.columns}
        table_columns = dict.fromkeys([*self.schema.names, *self.partition_by])
        names = [name for name in table_columns if name not in without]
        if input_columns.isdisjoint(
            name.lower() for name in names if name not in self.partition_by
        ):
            raise ValueError(f"no column of {self.name} is among {df.columns}")
        return df.selectExpr(
            *(
                quote(name) if name.lower() in input_columns else f"NULL {quote(name)}"
                for name in names
            )
        )


class AtomicTable:
    """A table that is overwritten atomically, even when the new data is derived from the old.

    Readers query a view over one of two backing tables. New data is written to the standby table,
    and the view is then switched to it. A failed or interrupted write leaves the view unchanged.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.name = name
        self._sides = (Table(spark, f"{name}__a"), Table(spark, f"{name}__b"))

    def create(
        self, schema: StructType | str, partition_by: Sequence[str] = ()
    ) -> AtomicTable:
        """Create an empty table. An existing table keeps its definition and data."""
        initial_table = self._sides[0].create(schema, partition_by)
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self._view_on(initial_table)}")
        return self

    @property
    def live(self) -> Table:
        """The backing table that the view currently points to."""
        view_text = describe_table(self.spark, self.name).get("view_text", "")
        for backing_table in self._sides:
            if quote_table(backing_table.name) in view_text:
                return backing_table
        raise ValueError(
            f"{self.name} exists, but not as a view over its two backing tables"
        )

    def read(self) -> DataFrame:
        """Read the current snapshot, which stays valid until the second subsequent overwrite."""
        # Another process may have written since this session last listed the files.
        self.spark.catalog.refreshTable(quote_table(self.name))
        return self.spark.table(quote_table(self.name))

    def replace(self, df: DataFrame, partition: Partition | None = None) -> None:
        """Atomically overwrite the table with ``df``, keeping its definition."""
        live_table = self.live
        standby_table = next(table for table in self._sides if table is not live_table)
        standby_table.create(live_table.schema, live_table.partition_by).refill(
            _add_partition_columns(df, partition or {})
        )
        self.spark.sql(f"ALTER VIEW {self._view_on(standby_table)}")

    def _view_on(self, backing_table: Table) -> str:
        return f"{quote_table(self.name)} AS SELECT * FROM {quote_table(backing_table.name)}"


def describe_table(spark: SparkSession, name: str) -> dict[str, Any]:
    """Return the catalog metadata for a table or view."""
    return json.loads(
        spark.sql(f"DESCRIBE EXTENDED {quote_table(name)} AS JSON").first()[0]
    )


def _task_sizing_settings(spark: SparkSession) -> dict[str, str]:
    """Return adaptive query execution (AQE) settings that keep small writes parallel.

    AQE would otherwise coalesce a small batch into one task that opens hundreds of files in turn.
    In local mode, even the largest partition would stay below the size threshold for splitting.
    """
    settings = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}
    if is_local_mode(spark):
        settings["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = "8m"
    return settings


def _parse_partition(path: str) -> dict[str, str | None]:
    pairs = (segment.split("=") for segment in path.split("/"))
    return {
        unquote(key): None if value == _NULL_PARTITION else unquote(value)
        for key, value in pairs
    }


def _add_partition_columns(df: DataFrame, partition: Partition) -> DataFrame:
    return df.withColumns({name: lit(value) for name, value in partition.items()})


def _format_assignments(values: Mapping[str, str]) -> str:
    return ", ".join(
        f"{sql_string(key)} = {sql_string(value)}" for key, value in values.items()
    )


def _partition_clause(partition: Partition, dynamic: Sequence[str] = ()) -> str:
    static = [
        f"{quote(name)} = {'NULL' if value is None else sql_string(str(value))}"
        for name, value in partition.items()
    ]
    spec = ", ".join([*static, *map(quote, dynamic)])
    return f"PARTITION ({spec})" if spec else ""
