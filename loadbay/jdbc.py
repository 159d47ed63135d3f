"""JDBC access to relational databases.

Executors read and write rows directly. The driver-side connection opened here is used only for
statements such as ``DELETE`` and ``INSERT ... SELECT``.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject, JVMView
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import TimestampNTZType, TimestampType

from loadbay.functions.names import column
from loadbay.functions.times import from_local_time, to_local_time
from loadbay.plans import LoadWindow, UpdateClock
from loadbay.workspace import make_unique_name

URL_SETTING = "spark.loadbay.jdbc.url"


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its Spark JDBC options, such as ``user`` and ``password``.

    JDBC converts timestamps using the JVM time zone. Values are preserved in any time zone, except
    for those that fall in a daylight saving gap.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    is_live = True

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database:
        """Use the database named by ``spark.loadbay.jdbc.url``, or else an embedded one."""
        url = spark.conf.get(URL_SETTING, None)
        return cls(url) if url else cls.embedded(spark)

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an empty in-memory Derby database. Requires Spark local mode."""
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                f"executors cannot reach an embedded database; set {URL_SETTING}"
            )
        _jvm(spark).java.lang.System.setProperty("derby.stream.error.file", os.devnull)
        return cls(f"jdbc:derby:memory:{make_unique_name('loadbay')};create=true")

    @property
    def speaks_mysql(self) -> bool:
        """Whether the URL uses the MySQL protocol, which MariaDB and StarRocks share."""
        return self.url.startswith(("jdbc:mysql", "jdbc:mariadb"))

    def quote(self, name: str) -> str:
        """Quote a column name to match Spark's JDBC dialect for this database."""
        quote_char = "`" if self.speaks_mysql else '"'
        return quote_char + name.replace(quote_char, quote_char * 2) + quote_char

    def read(
        self,
        spark: SparkSession,
        table: str,
        options: Mapping[str, object] | None = None,
    ) -> DataFrame:
        """Read a table or an aliased subquery, converting timestamps to ``timestamp_ntz``."""
        df = spark.read.load(format="jdbc", **self._options(table, options))
        zone = _jvm_zone(spark)
        ts_cols = [
            field.name for field in df.schema if field.dataType == TimestampType()
        ]
        return df.withColumns(
            {name: to_local_time(column(name), zone) for name in ts_cols}
        )

    def create(self, df: DataFrame, table: str, options: Mapping[str, object]) -> None:
        """Create a table with the schema of ``df`` if it does not exist."""
        df.limit(0).write.save(
            format="jdbc", mode="ignore", **self._options(table, options)
        )

    def append(self, df: DataFrame, table: str, options: Mapping[str, object]) -> None:
        """Insert rows using one connection and transaction per Spark task."""
        zone = _jvm_zone(df.sparkSession)
        ts_cols = [
            field.name for field in df.schema if field.dataType == TimestampNTZType()
        ]
        output_df = df.withColumns(
            {name: from_local_time(column(name), zone) for name in ts_cols}
        )
        output_df.write.save(
            format="jdbc", mode="append", **self._options(table, options)
        )

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[Callable[[str], int]]:
        """Yield a function that executes a statement and returns the affected row count.

        The transaction commits when the block exits and rolls back if it raises.
        """
        with closing(self._connect(spark)) as connection:
            connection.setAutoCommit(False)

            def execute(sql: str) -> int:
                with closing(connection.createStatement()) as statement:
                    statement.execute(sql)
                    return statement.getLargeUpdateCount()

            try:
                yield execute
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def empty_copy_sql(self, target: str, source: str, columns: Sequence[str]) -> str:
        """Build a CTAS statement that creates an empty copy of the given ``source`` columns."""
        suffix = "WITH NO DATA" if self.url.startswith("jdbc:derby") else "WHERE 1 = 0"
        return f"CREATE TABLE {target} AS SELECT {self.column_list(columns)} FROM {source} {suffix}"

    def column_list(self, columns: Sequence[str]) -> str:
        """Return a comma-separated list of quoted column names."""
        return ", ".join(map(self.quote, columns))

    def window_sql(
        self, clock: UpdateClock | None, window: LoadWindow, columns: list[str]
    ) -> str:
        """Build the load window predicate. A ``clock.column`` not in ``columns`` is raw SQL."""
        if clock is None:
            return "1 = 1"
        quoted = {name.lower(): self.quote(name) for name in columns}
        expr = quoted.get(clock.column.lower(), f"({clock.column})")
        return " AND ".join(
            (
                f"{expr} {op} {bound}"
                if isinstance(bound, int)
                else f"{expr} {op} '{bound}'"
            )
            for op, bound in clock.limits(window)
        )

    def _options(
        self, table: str, options: Mapping[str, object] | None
    ) -> dict[str, object]:
        return {**self.options, **(options or {}), "url": self.url, "dbtable": table}

    def _connect(self, spark: SparkSession) -> JavaObject:
        properties = _jvm(spark).java.util.Properties()
        for key, value in self.options.items():
            properties.setProperty(key, str(value))
        return _jvm(spark).java.sql.DriverManager.getConnection(self.url, properties)


def _jvm(spark: SparkSession) -> JVMView:
    """Return the Py4J JVM view, since PySpark has no public API for executing JDBC statements."""
    return spark.sparkContext._jvm


def _jvm_zone(spark: SparkSession) -> str:
    return _jvm(spark).java.util.TimeZone.getDefault().getID()
