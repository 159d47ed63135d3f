"""Sources for sharded and unsharded relational tables."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, regexp_extract, replace, url_decode
from pyspark.sql.types import StructType

from loadbay.functions.names import column
from loadbay.operators.conform import union_shards
from loadbay.operators.filters import filter_window
from loadbay.plans import (
    DatedShardRule,
    LoadWindow,
    Shard,
    ShardRule,
    Source,
    UpdateClock,
)
from loadbay.sources.dataset import Dataset


@dataclass(frozen=True)
class TableSource:
    """Source for one table, filtered to the load window by ``clock``, or in full if it is None."""

    dataset: Dataset
    clock: UpdateClock | None = UpdateClock()

    def read(self, spark: SparkSession, window: LoadWindow) -> DataFrame:
        """Return the rows updated within the load window."""
        return filter_window(self.dataset.load(spark), self.clock, window)


class ShardStore(Protocol):
    """Interface for reading physical shard tables by name."""

    def read(
        self,
        spark: SparkSession,
        shards: Sequence[Shard],
        clock: UpdateClock | None,
        window: LoadWindow,
    ) -> DataFrame:
        """Return the rows within the load window from all ``shards``, without deduplicating."""


@dataclass(frozen=True)
class ShardedSource:
    """Source for a logical table sharded across the physical tables defined by ``rule``."""

    store: ShardStore
    rule: ShardRule | DatedShardRule
    clock: UpdateClock | None = UpdateClock()

    def read(self, spark: SparkSession, window: LoadWindow) -> DataFrame:
        """Read each shard for the window once. Date-sharded tables skip the timestamp filter."""
        clock = None if isinstance(self.rule, DatedShardRule) else self.clock
        return self.store.read(spark, self.rule.shards(window), clock, window)


@dataclass(frozen=True)
class CombinedSource:
    """Source that unions multiple sources by column name."""

    sources: Sequence[Source]

    def read(self, spark: SparkSession, window: LoadWindow) -> DataFrame:
        """Return the union of all sources."""
        return union_shards([source.read(spark, window) for source in self.sources])


@dataclass(frozen=True)
class LabelledShards:
    """Shard store backed by one dataset with columns identifying each row's database and table."""

    dataset: Dataset
    database_column: str = "db_name"
    table_column: str = "table_name"

    def read(
        self,
        spark: SparkSession,
        shards: Sequence[Shard],
        clock: UpdateClock | None,
        window: LoadWindow,
    ) -> DataFrame:
        """Read the requested shards in a single filtered scan."""
        shard_filter = build_shard_filter(
            shards, self.database_column, self.table_column
        )
        return filter_window(
            self.dataset.load(spark).filter(shard_filter), clock, window
        )


@dataclass(frozen=True)
class FolderShards:
    """Shard store with one directory per physical table at ``<root>/<database>.db/<table>``.

    An empty directory is an empty shard. A missing directory fails the load to prevent silent data
    loss. If ``labelled`` is set, ``db_name`` and ``table_name`` columns are added.
    """

    root: str
    schema: StructType | str
    format: str = "orc"
    labelled: bool = False

    def read(
        self,
        spark: SparkSession,
        shards: Sequence[Shard],
        clock: UpdateClock | None,
        window: LoadWindow,
    ) -> DataFrame:
        """Read all shard directories in a single scan."""
        shard_paths = [
            f"{self.root}/{shard.database}.db/{shard.table}" for shard in shards
        ]
        df = filter_window(
            spark.read.load(shard_paths, self.format, self.schema), clock, window
        )
        if not self.labelled:
            return df
        path = col("_metadata.file_path")
        pattern = r".*/([^/]+)\.db/([^/]+)/"
        database, table = (regexp_extract(path, pattern, group) for group in (1, 2))
        return df.withColumns({"db_name": database, "table_name": table})


@dataclass(frozen=True)
class PrefixedFolders:
    """Source for an unpartitioned table spread over a database's directories matching ``prefix``.

    ``layout`` is the shard path template relative to ``root``. Every load reads all rows and adds
    the ``db_name`` and ``table_name`` of their directory. The result is empty if nothing matches.
    """

    root: str
    database: str
    prefix: str
    schema: StructType | str
    format: str = "orc"
    layout: str = "{database}.db/{table}"

    def read(self, spark: SparkSession, window: LoadWindow) -> DataFrame:
        """Read all directories matching the prefix glob in a single scan."""
        path_prefix = self.layout.format(database=self.database, table=self.prefix)
        glob = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", f"{self.root}/{path_prefix}") + "*"
        metadata_columns = {
            "db_name": lit(self.database),
            "table_name": lit(self.prefix),
        }
        try:
            df = spark.read.load(
                glob, self.format, self.schema, recursiveFileLookup=True
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return (
                spark.createDataFrame([], self.schema)
                .limit(0)
                .withColumns(metadata_columns)
            )
        suffix = regexp_extract(
            _percent_decode(col("_metadata.file_path")),
            f".*/{re.escape(path_prefix)}([^/]*)/",
            1,
        )
        if "={table}" in self.layout:
            suffix = _percent_decode(suffix)
        return df.withColumns(
            metadata_columns | {"table_name": concat(lit(self.prefix), suffix)}
        )


def build_shard_filter(
    shards: Sequence[Shard],
    database_column: str = "db_name",
    table_column: str = "table_name",
) -> Column:
    """Build a predicate that matches rows in ``shards`` and can be pushed down to the scan.

    Databases with the same tables share one pair of ``IN`` lists, so a uniform database-by-table
    grid needs only one pair.
    """
    tables_by_database = defaultdict(list)
    for shard in shards:
        tables_by_database[shard.database].append(shard.table)
    databases_by_tables = defaultdict(list)
    for database, tables in tables_by_database.items():
        databases_by_tables[tuple(tables)].append(database)

    predicate = lit(False)
    for tables, databases in databases_by_tables.items():
        predicate |= column(database_column).isin(databases) & column(
            table_column
        ).isin(*tables)
    return predicate


def _percent_decode(path: Column) -> Column:
    """Percent-decode a URI or partition directory name, preserving literal plus signs."""
    return url_decode(replace(path, lit("+"), lit("%2B")))
