"""Shared fixtures, including a session-scoped SparkSession and a per-test warehouse."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from loadbay.functions.names import as_schema
from loadbay.session import create_local_session
from loadbay.sources import Dataset
from loadbay.warehouse import Warehouse

pytest.register_assert_rewrite("tests.support")

# The tests run many short jobs, which don't benefit from the JVM's optimising JIT compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    session = create_local_session(
        cores=2,
        settings={
            # Jobs have two tasks per stage but run concurrently. Failed tasks are retried once.
            "spark.master": "local[8,2]",
            "spark.default.parallelism": "2",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            # A time zone with daylight saving exposes unintended conversions of naive timestamps.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a DDL schema and tuples or partial dicts."""

    def make_dataframe(schema: str, rows: Iterable[tuple | dict] = ()) -> DataFrame:
        return spark.createDataFrame(_to_arrow_table(schema, rows), as_schema(schema))

    return make_dataframe


@pytest.fixture(scope="session")
def stored(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Dataset]:
    """Like ``frame``, but the factory writes a Parquet file and returns its ``Dataset``."""

    def make_dataset(schema: str, rows: Iterable[tuple | dict] = ()) -> Dataset:
        path = tmp_path_factory.mktemp("table") / "rows.parquet"
        pq.write_table(_to_arrow_table(schema, rows), path)
        return Dataset("parquet", str(path), schema)

    return make_dataset


def _to_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    arrow_schema = to_arrow_schema(as_schema(schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)
