"""Verify that failed, retried and subsequent loads do not lose or duplicate rows."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col, raise_error, when

from loadbay import ColumnRules, LoadWindow, SyncTask, run_stages, run_task
from loadbay.jobs.ingest import ingest_text_partitions
from loadbay.jobs.retries import retry_failed
from loadbay.plans import RunResult
from loadbay.plans.task import is_live
from loadbay.sinks import ShardLayoutSink, WarehouseSink
from loadbay.sources import CombinedSource, Dataset, TableSource, TransformedSource
from tests.support import at, rows_of, collect_sorted_values

SCHEMA = "id string, n bigint, create_time timestamp_ntz"
ROWS = [
    ("a1", 1, at("01-31 08:00")),
    ("b2", 2, at("01-31 09:00")),
    ("zz", 3, at("01-31 10:00")),
]
DAILY_WINDOW = LoadWindow.daily("20240131")
OVERWRITE_SINK_FACTORIES = {
    "plain": lambda name: WarehouseSink(name, partition_column=None),
    "external": lambda name: WarehouseSink(name, partition_column=None),
    "partition": WarehouseSink,
    "layout": ShardLayoutSink,
}


def fail_after_first_row(source):
    """Make the source raise on rows with n >= 3, so it fails after the write has started."""
    failing_column = when(col("n") < 3, col("n")).otherwise(
        raise_error("simulated failure")
    )
    return TransformedSource(source, lambda df, _: df.withColumn("n", failing_column))


@pytest.mark.parametrize("kind", OVERWRITE_SINK_FACTORIES)
def test_failed_reload_preserves_existing_rows(
    spark, warehouse, stored, tmp_path, kind
):
    target = warehouse.table("target")
    if kind == "external":
        warehouse.register("target", str(tmp_path), "orc", SCHEMA)
    task = SyncTask(
        1,
        TableSource(stored(SCHEMA, ROWS)),
        OVERWRITE_SINK_FACTORIES[kind](target.name),
    )
    run_task(task, DAILY_WINDOW, warehouse)

    with pytest.raises(Exception, match="simulated failure"):
        run_task(
            replace(task, source=fail_after_first_row(task.source)),
            DAILY_WINDOW,
            warehouse,
            force=True,
        )
    assert collect_sorted_values(target.read(), "n") == [1, 2, 3]

    corrected_source = TableSource(stored(SCHEMA, [("a1", 9, at("01-31 08:00"))]))
    run_task(
        replace(task, source=corrected_source), DAILY_WINDOW, warehouse, force=True
    )
    assert (
        collect_sorted_values(target.read(), "n")
        == collect_sorted_values(spark.read.orc(target.location), "n")
        == [9]
    )
    tables = spark.catalog.listTables(warehouse.database, "target*")
    assert {table.name for table in tables} <= {"target", "target__previous"}


def test_partition_dropped_by_full_load_is_reloaded(warehouse, stored):
    target = warehouse.table("target")
    later_window = LoadWindow.daily("20240201")
    source = TableSource(stored(SCHEMA, [*ROWS, ("c3", 4, at("02-01 08:00"))]))
    task = SyncTask(1, source, WarehouseSink(target.name, full_mode="replace_table"))
    run_stages(
        [task],
        [LoadWindow.daily("20240130"), later_window, LoadWindow.full("20240131")],
        warehouse,
    )
    assert collect_sorted_values(target.read(), "n") == [1, 2, 3]

    assert run_task(task, LoadWindow.daily("20240130"), warehouse).skipped
    assert run_task(task, later_window, warehouse) == RunResult(rows_read=1)
    assert collect_sorted_values(target.read(), "n") == [1, 2, 3, 4]


def test_retry_after_rejected_row_does_not_duplicate_valid_rows(warehouse, stored):
    target = warehouse.table("target")
    rows = [(date(1582, 10, 4),), (date(1582, 10, 10),), (date(1582, 10, 15),)]
    task = SyncTask(
        1,
        TableSource(stored("day date", rows), None),
        WarehouseSink(target.name, "append"),
    )
    for _ in range(3):
        assert run_task(task, DAILY_WINDOW, warehouse) == RunResult(
            rows_read=3, rows_failed=1
        )
    assert rows_of(target.read(), "day") == rows[::2]
    reasons = collect_sorted_values(warehouse.quarantine.read(), "reason")
    assert reasons == ["day is a date that ORC cannot hold"]


def test_loading_later_partition_preserves_quarantined_rows(warehouse, frame):
    def load(*lines):
        lines_df = frame("partition_date string, line_text string", lines)
        ingest_text_partitions(
            warehouse, 1, lines_df, "n int", warehouse.table("target")
        )
        return collect_sorted_values(warehouse.quarantine.read(), "load")

    assert load(("20240101", "x"), ("20240101", "1")) == ["task-1-update-20240101"]
    assert load(("20240102", "2")) == ["task-1-update-20240101"]
    assert load(("20240101", "0"), ("20240101", "1")) == []


def test_live_source_is_read_once(spark, warehouse, stored):
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        yield from batches

    target = warehouse.table("target").create(
        "n int, partition_date string", ["partition_date"]
    )
    file_source = TableSource(stored("n bigint", [(1,), (2**40,)]), None)
    source = TransformedSource(
        file_source, lambda df, _: df.mapInArrow(count_scans, df.schema)
    )
    run_task(
        SyncTask(1, source, WarehouseSink(target.name), read_once=True),
        DAILY_WINDOW,
        warehouse,
    )

    assert (
        scan_count.value,
        target.read().count(),
        warehouse.quarantine.read().count(),
    ) == (1, 1, 1)
    mongo_source = TableSource(
        Dataset.mongodb("mongodb://made-up.invalid", "db", "docs")
    )
    assert is_live(CombinedSource([file_source, mongo_source])) and not is_live(source)


def test_retry_applies_column_rules_and_continues_after_another_task_fails(
    warehouse, stored
):
    valid_source = TableSource(stored(SCHEMA, ROWS))
    rules = ColumnRules(exclude=["id"], rename={"n": "total"})
    failing_tasks = [
        SyncTask(
            n,
            fail_after_first_row(valid_source),
            WarehouseSink(warehouse.qualify(f"t{n}")),
            rules,
        )
        for n in (1, 2)
    ]
    for task in failing_tasks:
        with pytest.raises(Exception, match="simulated failure"):
            run_task(task, DAILY_WINDOW, warehouse)
    fixed_task = replace(failing_tasks[1], source=valid_source)

    retries = retry_failed(warehouse, [failing_tasks[0], fixed_task])

    assert [(retry.task_id, retry.state) for retry in retries] == [
        (1, "fail"),
        (2, "success"),
    ]
    loaded_df = warehouse.table("t2").read()
    assert (
        loaded_df.columns == ["total", "create_time", "partition_date"]
        and loaded_df.count() == 3
    )
    assert retry_failed(warehouse, [fixed_task]) == []
