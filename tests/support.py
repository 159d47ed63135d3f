"""Helpers for building test inputs and comparing results with expected rows or DuckDB output."""

from __future__ import annotations

import io
import itertools
import json
import math
import os
import re
import zlib
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path
from typing import NamedTuple

import duckdb
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import raise_error

from loadbay.plans import Source
from loadbay.sources import TransformedSource
from loadbay.workspace import make_unique_name


def get_data_folder(scale_factor: str) -> str:
    """Return the directory containing the standard tables for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in ``data_dir``; return column names and rows."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(query)
        return result.columns, result.fetchall()


def at(text: str) -> datetime:
    """Parse a string such as ``01-31`` or ``01-31 12:00`` as a naive datetime in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


def get_physical_plan(frame: DataFrame) -> str:
    """Return the formatted physical plan, including scan details."""
    with redirect_stdout(io.StringIO()) as output:
        frame.explain("formatted")
    return output.getvalue()


class ShuffleMetrics(NamedTuple):
    """Total shuffle write records and bytes for a set of jobs."""

    rows: int
    size: int


def measure_shuffle(
    spark: SparkSession, action: Callable[[], object]
) -> ShuffleMetrics:
    """Run an action and return the total shuffle records and bytes written by its jobs."""
    sc = spark.sparkContext
    tag = make_unique_name("measured")
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Spark may already have evicted skipped stages from the status store.
    stages = [
        jvm_sc.statusStore().lastStageAttempt(n)
        for n in stage_ids
        if tracker.getStageInfo(n)
    ]
    return ShuffleMetrics(
        sum(stage.shuffleWriteRecords() for stage in stages),
        sum(stage.shuffleWriteBytes() for stage in stages),
    )


def inject_write_failure(source: Source, column: str) -> Source:
    """Wrap a source to simulate a disk failure when a task evaluates the given string column."""
    error_expr = raise_error("simulated failure").cast("string")
    return TransformedSource(source, lambda df, _: df.withColumn(column, error_expr))


def inject_call_failures(func: Callable, failing_calls: set[int]) -> Callable:
    """Wrap a function to raise instead of running on the given 1-based call numbers."""
    call_counter = itertools.count(1)

    def wrapper(*args: object, **kwargs: object) -> object:
        if next(call_counter) in failing_calls:
            raise PySparkException("simulated failure")
        return func(*args, **kwargs)

    return wrapper


def make_schema_snapshot(
    table: str, columns: list[str | dict], schema_id: int = 1
) -> dict:
    """Build a ``table_schemas`` row for ``type:database.table`` from column names or dicts."""
    column_defs = [
        {"name": column} if isinstance(column, str) else column for column in columns
    ]
    table_key = dict(
        zip(("endpoint_type", "db_name", "table_name"), re.split("[:.]", table))
    )
    return {"schema_id": schema_id, **table_key, "meta_data": json.dumps(column_defs)}


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    return to_sorted_tuples((frame.select(*columns) if columns else frame).collect())


def collect_sorted_values(frame: DataFrame, column: str) -> list:
    """Collect one column as a sorted list, with nulls first."""
    return [row[0] for row in rows_of(frame, column)]


def to_sorted_tuples(rows: Iterable[tuple]) -> list[tuple]:
    """Convert Spark or DuckDB rows to a sorted list of plain tuples."""
    return sorted(map(_normalize_value, rows), key=_sort_key)


def assert_matches_sql(frame: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a DataFrame matches a DuckDB query's columns and rows, including duplicates."""
    columns, rows = run_sql(data_dir, query)
    assert frame.columns == columns
    actual = rows_of(frame)
    expected = to_sorted_tuples(rows)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, Row | tuple | list)
        else value
    )


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    return (1, tuple(map(_sort_key, value)) if isinstance(value, tuple) else value)


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
