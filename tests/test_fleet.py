"""Tests for jobs that batch multiple loads, including their restart behavior."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from loadbay import LoadWindow, SyncTask, UpdateClock, run_stages
from loadbay.jobs.fleet import (
    backfill_failed,
    select_rows_for_runs,
    run_scheduled,
    build_runs,
)
from loadbay.jobs.partitions import catch_up, drop_partition, replace_partition
from loadbay.jobs.sync import PartitionConflict
from loadbay.queries.tables import SCHEMAS
from loadbay.sinks import WarehouseSink
from loadbay.sources import TableSource
from loadbay.warehouse import Ledger
from tests.support import (
    at,
    inject_call_failures,
    get_physical_plan,
    rows_of,
    collect_sorted_values,
)

SOURCE_SCHEMA = (
    "db_name string, table_name string, id int, note string, update_time timestamp_ntz"
)
ROWS = [
    ("inn", "booking", 1, "a", at("01-31 08:00")),
    ("inn", "booking", 2, "b", at("01-30 08:00")),
    ("inn", "booking_0", 3, "c", at("01-31")),
    ("inn", "booking_00", 4, "d", at("01-31")),
]
DAILY_WINDOW = LoadWindow.daily("20240131")


def task(task_id, **settings):
    defaults = {
        "project_id": 1,
        "is_active": True,
        "source_type": "mysql",
        "source_db": "inn",
        "source_table": "booking",
        "target_type": "hdfs",
        "target_db": "ods",
        "target_table": f"t{task_id}",
        "update_column": "update_time",
    }
    return {"task_id": task_id, **defaults, **settings}


@pytest.fixture
def projects(frame):
    return frame("project_id bigint, is_active boolean", [(1, True), (2, False)])


def test_rerun_loads_only_waiting_tasks(warehouse, frame, projects):
    tasks = frame(
        SCHEMAS["sync_tasks"],
        [
            task(1),
            task(2, upstream_task_id=1, tb_first=0, tb_last=2_000_000_000),
            task(3, update_column="note"),
            task(4, project_id=2),
        ],
    )
    source = frame(SOURCE_SCHEMA, ROWS)
    target = warehouse.table("loaded")

    def run_job():
        return rows_of(
            run_scheduled(
                warehouse.ledger, projects, tasks, source, target, DAILY_WINDOW
            )
        )

    assert run_job() == [(1, "success", 1), (2, "waiting", None), (3, "fail", None)]
    first_run_files = set(target.read().inputFiles())
    assert run_job() == [(1, "skipped", None), (2, "success", 1), (3, "fail", None)]

    assert first_run_files < set(target.read().inputFiles())
    assert rows_of(target.read(), "task_id", "id") == [(1, 1), (2, 3)]
    recorded_runs = rows_of(
        warehouse.ledger.runs(), "task_id", "executed_state", "numrows"
    )
    assert recorded_runs == [(1, "success", 1), (2, "success", 1), (3, "fail", None)]


def test_backfill_overwrites_output_of_failed_attempts(warehouse, frame, projects):
    tasks = frame(
        SCHEMAS["sync_tasks"], [task(1), task(2), task(3, source_table="booking_0")]
    )
    ledger = warehouse.ledger
    target = warehouse.table("loaded")
    run_scheduled(
        ledger, projects, tasks, frame(SOURCE_SCHEMA, ROWS), target, DAILY_WINDOW
    )
    failed_runs = (
        ledger.runs().filter("task_id > 1").withColumn("executed_state", lit("fail"))
    )
    ledger.record(failed_runs)

    backfill_failed(
        ledger,
        tasks,
        frame(SOURCE_SCHEMA, [("inn", "booking", 9, "z", at("02-01"))]),
        target,
    )

    assert rows_of(target.read(), "task_id", "id") == [(1, 1), (2, 9)]
    recorded_runs = rows_of(ledger.runs(), "task_id", "executed_state", "numrows")
    assert recorded_runs == [(1, "success", 1), (2, "success", 1), (3, "success", 0)]


def test_resumed_catch_up_matches_sequential_daily_loads(
    spark, warehouse, stored, monkeypatch
):
    source = stored(SOURCE_SCHEMA, ROWS)
    clock = UpdateClock("update_time")
    days = ["20240129", "20240130", "20240131", "20240201"]
    daily_table = warehouse.table("one_by_one")
    batch_table = warehouse.table("together")
    sink = WarehouseSink(daily_table.name)
    daily_task = SyncTask(
        1, TableSource(source, clock), sink, sync_time_column="cdc_sync_date"
    )
    run_stages([daily_task], map(LoadWindow.daily, days), warehouse)

    def run_job():
        return catch_up(
            warehouse, 2, source.load(spark), clock, batch_table, days[0], days[-1], 2
        )

    monkeypatch.setattr(Ledger, "finish", inject_call_failures(Ledger.finish, {2}))
    with pytest.raises(PySparkException, match="simulated failure"):
        run_job()
    assert run_job() == days[2:]
    assert run_job() == []

    assert rows_of(batch_table.read()) == rows_of(daily_table.read())
    run_columns = "partition_date", "executed_state", "numrows"
    recorded_runs = [
        rows_of(warehouse.ledger.runs(task_id), *run_columns) for task_id in (1, 2)
    ]
    assert recorded_runs[0] == recorded_runs[1]


def test_catch_up_does_not_overwrite_full_load(warehouse, frame):
    with warehouse.ledger.attempt(1, LoadWindow.full("20240130")):
        pass
    source = frame(SOURCE_SCHEMA, ROWS)
    target = warehouse.table("t")
    with pytest.raises(PartitionConflict, match="20240130"):
        catch_up(
            warehouse,
            1,
            source,
            UpdateClock("update_time"),
            target,
            "20240129",
            "20240131",
        )


def test_replace_and_drop_partition_preserve_other_partition_files(
    spark, warehouse, frame
):
    schema = "n int, partition_date string"
    table = warehouse.table("t").create(schema, ["partition_date"])
    table.append(frame(schema, [(1, "20240101"), (2, "20240102"), (3, "20240103")]))
    unchanged_files = {
        path for path in table.read().inputFiles() if "=20240103" in path
    }

    assert replace_partition(table, "20240101", frame("n int", [(9,)]))
    assert not replace_partition(table, "20240103", frame("n int"))
    drop_partition(table, "20240102")
    drop_partition(table, "19990101")

    assert unchanged_files < set(table.read().inputFiles())
    assert [part["partition_date"] for part in table.partitions()] == [
        "20240101",
        "20240103",
    ]
    assert collect_sorted_values(spark.read.orc(table.location), "n") == [3, 9]


def test_rerun_without_runnable_tasks_leaves_runs_and_target_unchanged(
    warehouse, frame, projects
):
    tasks = [task(1), task(2, upstream_task_id=9), task(3, update_column="note")]
    ledger = warehouse.ledger
    target = warehouse.table("loaded")
    with pytest.raises(OSError), ledger.attempt(2, DAILY_WINDOW):
        raise OSError("simulated failure")

    def run_job():
        run_scheduled(
            ledger,
            projects,
            frame(SCHEMAS["sync_tasks"], tasks),
            frame(SOURCE_SCHEMA, ROWS),
            target,
            DAILY_WINDOW,
        )
        return rows_of(ledger.events()), set(target.read().inputFiles())

    assert run_job() == run_job()
    assert collect_sorted_values(ledger.runs(2), "executed_state") == ["fail"]
    outcomes = collect_sorted_values(ledger.decisions.read(), "outcome")
    assert outcomes == ["fail"] * 2 + ["skipped"] + ["waiting"] * 2


def test_window_filters_for_multiple_runs_are_pushed_down(spark, frame, stored):
    tasks = frame(SCHEMAS["sync_tasks"], [task(1)])
    runs = build_runs(tasks, LoadWindow.daily("20240129")).union(
        build_runs(tasks, DAILY_WINDOW)
    )
    df = select_rows_for_runs(stored(SOURCE_SCHEMA, ROWS).load(spark), runs)
    pushed_filters = next(
        line for line in get_physical_plan(df).splitlines() if "PushedFilters" in line
    )
    assert "GreaterThanOrEqual(update_time,2024-01-29T00:00)" in pushed_filters
    assert "LessThanOrEqual(update_time,2024-02-01T00:00)" in pushed_filters
    assert any(
        "Left keys" in line and "_day" in line
        for line in get_physical_plan(df).splitlines()
    )
    assert rows_of(df, "partition_date", "id") == [("20240131", 1)]
