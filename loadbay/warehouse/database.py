"""A catalog database and the control tables shared by its loads."""

from __future__ import annotations

import os
from functools import cached_property
from urllib.parse import urlparse

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from loadbay.functions.names import as_schema, quote, quote_table, sql_string
from loadbay.warehouse.layers import ServingTable
from loadbay.warehouse.ledger import DEFAULT_TIME_ZONE, Ledger
from loadbay.warehouse.quarantine import Quarantine
from loadbay.warehouse.tables import AtomicTable, Table
from loadbay.warehouse.text_tables import TextTable
from loadbay.workspace import get_shared_folder, make_unique_name


class Warehouse:
    """A database containing a run ledger, a quarantine table and the target tables of loads.

    ``zone`` is the time zone used for ledger timestamps.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        location: str | None = None,
        zone: str = DEFAULT_TIME_ZONE,
    ) -> None:
        self.spark = spark
        self.database = database
        self._zone = zone
        location_clause = f"LOCATION {sql_string(location)}" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)} {location_clause}")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse under the shared folder."""
        database = make_unique_name("loadbay")
        return cls(spark, database, f"{get_shared_folder(spark)}/{database}")

    @cached_property
    def ledger(self) -> Ledger:
        """The run ledger for this warehouse."""
        return Ledger(self.spark, self.qualify("run_ledger"), self._zone)

    @cached_property
    def quarantine(self) -> Quarantine:
        """The quarantine table for rows rejected by this warehouse's loads."""
        return Quarantine(self.spark, self.qualify("quarantine"))

    def qualify(self, name: str) -> str:
        """Return the database-qualified name of a table."""
        return f"{self.database}.{name}"

    def table(self, name: str) -> Table:
        """Return a handle for a table in this database. The table need not exist yet."""
        return Table(self.spark, self.qualify(name))

    def atomic_table(self, name: str) -> AtomicTable:
        """Return a handle for a table in this database whose contents are replaced atomically."""
        return AtomicTable(self.spark, self.qualify(name))

    def serving_table(self, name: str) -> ServingTable:
        """Return a handle for a table in this database that supports in-place updates."""
        return ServingTable(self.spark, self.qualify(name))

    def text_table(self, name: str) -> TextTable:
        """Return a handle for a delimited-text table in this database."""
        return TextTable(self.spark, self.qualify(name))

    def register(
        self, name: str, path: str, file_format: str, schema: StructType | str
    ) -> str:
        """Register existing unpartitioned files as a table and return its qualified name.

        The table is external: Spark doesn't manage its files, so dropping it doesn't delete them.
        """
        # The catalog would resolve a relative path against the database location.
        location = path if urlparse(path).scheme else os.path.abspath(path)
        self.spark.sql(
            f"CREATE TABLE {quote_table(self.qualify(name))} ({as_schema(schema).toDDL()}) "
            f"USING {file_format} LOCATION {sql_string(location)}"
        )
        return self.qualify(name)
