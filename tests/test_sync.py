"""Tests for the warehouse load lifecycle: reruns, empty reads, failures and the run ledger."""

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest
from pyspark import TaskContext

from loadbay import ColumnRules, LoadWindow, SyncTask, run_stages, run_task
from loadbay.functions.dialects import TypeConversion
from loadbay.jobs.sync import (
    DependencyNotMet,
    PartitionConflict,
    StageFailed,
    plan_batch,
)
from loadbay.operators import rejects
from loadbay.operators.evaluation import MetricsObserver
from loadbay.plans import RunResult
from loadbay.sinks import WarehouseSink, WriteMode
from loadbay.sources import (
    CatalogSource,
    Dataset,
    ScriptSource,
    TableSource,
    TransformedSource,
)
from tests.support import (
    at,
    inject_write_failure,
    get_physical_plan,
    rows_of,
    collect_sorted_values,
)

SCHEMA = "id bigint, name string, create_time timestamp_ntz"
ROWS = [
    (1, "a", at("01-30 08:00")),
    (2, "b", at("01-31 08:00")),
    (3, "c", at("01-31 09:00")),
]
TUESDAY = LoadWindow.daily("20240130")
WEDNESDAY = LoadWindow.daily("20240131")


@pytest.fixture
def target(warehouse):
    return warehouse.table("target")


@pytest.fixture
def task(stored, target):
    return SyncTask(7, TableSource(stored(SCHEMA, ROWS)), WarehouseSink(target.name))


def collect_run_outcomes(warehouse):
    return rows_of(
        warehouse.ledger.runs(), "partition_date", "executed_state", "numrows"
    )


def test_load_registers_partition_and_records_run(warehouse, task, target):
    assert run_task(task, WEDNESDAY, warehouse) == RunResult(rows_read=2)

    assert target.partitions() == [{"partition_date": "20240131"}]
    assert all(path.endswith(".zstd.orc") for path in target.read().inputFiles())
    assert collect_sorted_values(warehouse.ledger.events(), "executed_state") == [
        "process",
        "success",
    ]
    run = warehouse.ledger.runs().first()
    assert (run.task_id, run.execute_way, run.numrows, run.failed_rows) == (
        7,
        "update",
        2,
        0,
    )
    assert run.started_at < run.finished_at


def test_completed_load_is_skipped_and_forced_rerun_overwrites_only_its_partition(
    warehouse, stored, task, target
):
    run_stages([task], [TUESDAY, WEDNESDAY], warehouse)
    [tuesday_file] = collect_sorted_values(
        target.read({"partition_date": "20240130"}), "_metadata.file_path"
    )
    corrected_task = replace(
        task, source=TableSource(stored(SCHEMA, [(9, "z", at("01-31 10:00"))]))
    )

    assert run_task(corrected_task, WEDNESDAY, warehouse).skipped
    assert collect_sorted_values(target.read(), "id") == [1, 2, 3]

    run_task(corrected_task, WEDNESDAY, warehouse, force=True)
    assert collect_sorted_values(target.read(), "id") == [1, 9]
    assert tuesday_file in collect_sorted_values(target.read(), "_metadata.file_path")


def test_empty_source_preserves_target_unless_skip_empty_is_disabled(
    warehouse, stored, task, target
):
    run_task(task, WEDNESDAY, warehouse)
    empty_source_task = replace(task, source=TableSource(stored(SCHEMA)))

    run_task(empty_source_task, WEDNESDAY, warehouse, force=True)
    assert target.read().count() == 2
    assert collect_run_outcomes(warehouse) == [("20240131", "success", 0)]

    run_task(
        replace(empty_source_task, skip_empty=False), WEDNESDAY, warehouse, force=True
    )
    assert target.read().count() == 0


def test_replace_table_mode_drops_old_partitions(warehouse, task, target):
    task = replace(
        task, sink=WarehouseSink(target.name, full_mode=WriteMode.REPLACE_TABLE)
    )
    run_stages([task], [TUESDAY, LoadWindow.full("20240131")], warehouse)
    assert target.partitions() == [{"partition_date": "20240131"}]
    assert collect_sorted_values(warehouse.spark.read.orc(target.location), "id") == [
        1,
        2,
        3,
    ]


def test_daily_load_does_not_overwrite_full_load(warehouse, task, target):
    run_task(task, LoadWindow.full("20240131"), warehouse)
    with pytest.raises(PartitionConflict):
        run_task(task, WEDNESDAY, warehouse)
    assert collect_sorted_values(target.read(), "id") == [1, 2, 3]


def test_each_appended_range_is_loaded_once(warehouse, task, target):
    task = replace(task, sink=WarehouseSink(target.name, WriteMode.APPEND))
    first_window = LoadWindow.between("2024-01-30", "2024-01-31 08:00", "20240131")
    second_window = LoadWindow.between("2024-01-31 08:00", "2024-02-01", "20240131")
    run_stages([task], [first_window, second_window, first_window], warehouse)
    assert collect_sorted_values(target.read(), "id") == [1, 2, 2, 3]


def test_write_failure_is_recorded_raised_and_retryable(warehouse, task, target):
    with pytest.raises(Exception, match="simulated failure"):
        run_task(
            replace(task, source=inject_write_failure(task.source, "name")),
            WEDNESDAY,
            warehouse,
        )
    assert collect_run_outcomes(warehouse) == [("20240131", "fail", None)]
    assert "simulated failure" in warehouse.ledger.runs().first().remark

    run_task(task, WEDNESDAY, warehouse)
    assert collect_run_outcomes(warehouse) == [("20240131", "success", 2)]
    assert collect_sorted_values(target.read(), "id") == [2, 3]


def test_spark_task_retry_does_not_duplicate_rows_or_counts(
    spark, warehouse, task, target
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("simulated loss of an executor")

    df = spark.range(50_000, numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    flaky_task = replace(task, source=TransformedSource(task.source, lambda *_: df))

    assert run_task(flaky_task, WEDNESDAY, warehouse) == RunResult(rows_read=50_000)
    assert collect_sorted_values(target.read(), "id") == list(range(50_000))


def test_missing_source_is_recorded_as_failure(warehouse, task, tmp_path):
    missing_source = TableSource(Dataset("parquet", str(tmp_path / "absent"), SCHEMA))
    with pytest.raises(Exception, match="absent"):
        run_task(replace(task, source=missing_source), WEDNESDAY, warehouse)
    assert collect_run_outcomes(warehouse) == [("20240131", "fail", None)]


def test_interrupted_load_is_recorded_as_stopped(warehouse, task):
    def interrupt(df, window):
        raise KeyboardInterrupt

    interrupted_task = replace(task, source=TransformedSource(task.source, interrupt))
    with pytest.raises(KeyboardInterrupt):
        run_task(interrupted_task, TUESDAY, warehouse)
    assert collect_run_outcomes(warehouse) == [("20240130", "stop", None)]


def test_rows_overflowing_target_type_are_quarantined_until_corrected(
    warehouse, stored, task, target
):
    target.create("id int, partition_date string", ["partition_date"])
    overflow_source = TableSource(
        stored(SCHEMA, [*ROWS, (2**31, "big", at("01-31 10:00"))])
    )

    for _ in range(2):
        result = run_task(replace(task, source=overflow_source), WEDNESDAY, warehouse)
    assert result == RunResult(rows_read=3, rows_failed=1)
    assert collect_run_outcomes(warehouse) == [("20240131", "fail", 3)]
    assert collect_sorted_values(target.read(), "id") == [2, 3]
    [(reason, record, load_id)] = rows_of(warehouse.quarantine.read())
    assert (reason, load_id) == ("id does not fit int", "task-7-update-20240131")
    assert json.loads(record)["id"] == 2**31

    run_task(task, WEDNESDAY, warehouse)
    assert warehouse.quarantine.read().isEmpty()


def test_load_pushes_down_window_filter_and_prunes_columns(spark, task, target):
    target.create("id int, partition_date string", ["partition_date"])
    batch_df = plan_batch(spark, task, WEDNESDAY)
    plan = get_physical_plan(
        rejects.filter_accepted(
            MetricsObserver(batch_df, *rejects.row_count_aggregates(batch_df)).rows
        )
    )
    assert "GreaterThanOrEqual(create_time,2024-01-31T00:00)" in plan
    assert "ReadSchema: struct<id:bigint,create_time:timestamp_ntz>" in plan
    assert "Exchange" not in plan


def test_missing_target_is_created_from_source_schema_with_comments(
    warehouse, stored, target
):
    source = stored("n int COMMENT 'the guest\\'s nights', secret string", [(1, "x")])
    task = SyncTask(
        7,
        TableSource(source, clock=None),
        WarehouseSink(target.name),
        ColumnRules(exclude=["secret"], rename={"n": "Nights"}),
        sync_time_column="synced",
        conversion=TypeConversion("mysql", "hdfs"),
    )
    run_task(task, WEDNESDAY, warehouse)
    columns = warehouse.spark.catalog.listColumns(target.name)
    assert [(c.name, c.dataType, c.description, c.isPartition) for c in columns] == [
        ("nights", "bigint", "the guest's nights", False),
        ("synced", "timestamp_ntz", None, False),
        ("partition_date", "string", None, True),
    ]


def test_stages_stop_on_failure_and_resume_from_failed_stage(warehouse, task, target):
    final_table = warehouse.table("final")
    downstream_task = SyncTask(
        8, CatalogSource(target.name), WarehouseSink(final_table.name)
    )
    failing_task = replace(
        downstream_task, source=inject_write_failure(downstream_task.source, "name")
    )

    with pytest.raises(Exception, match="simulated failure"):
        run_stages([task, failing_task], [TUESDAY, WEDNESDAY], warehouse)
    assert collect_sorted_values(target.read(), "id") == [1]

    run_stages([task, downstream_task], [TUESDAY, WEDNESDAY], warehouse)
    assert collect_sorted_values(final_table.read(), "id") == [1, 2, 3]
    start_events_df = warehouse.ledger.events().filter("executed_state = 'process'")
    assert collect_sorted_values(start_events_df, "task_id") == [7, 7, 8, 8, 8]


def test_stage_with_rejected_rows_blocks_downstream_stage(warehouse, task, target):
    target.create("name int, partition_date string", ["partition_date"])
    downstream_task = SyncTask(
        8, CatalogSource(target.name), WarehouseSink(warehouse.qualify("final"))
    )
    with pytest.raises(StageFailed):
        run_stages([task, downstream_task], [TUESDAY], warehouse)
    assert rows_of(warehouse.ledger.runs(), "task_id", "numrows", "failed_rows") == [
        (7, 1, 1)
    ]


def test_concurrent_tasks_can_share_ledger(warehouse, task):
    ledger = warehouse.ledger
    tasks = [
        SyncTask(n, task.source, WarehouseSink(warehouse.qualify(f"t{n}")))
        for n in range(4)
    ]
    with ThreadPoolExecutor(len(tasks)) as pool:
        list(
            pool.map(lambda sync_task: run_task(sync_task, WEDNESDAY, warehouse), tasks)
        )
    assert ledger.events().count() == 8
    assert collect_run_outcomes(warehouse) == [("20240131", "success", 2)] * 4


@pytest.mark.parametrize("probe", ["SELECT 0", "SELECT NULL", "SELECT 1 WHERE false"])
def test_task_does_not_run_when_dependency_check_fails(warehouse, task, probe):
    with pytest.raises(DependencyNotMet):
        run_task(replace(task, probe=ScriptSource(probe)), TUESDAY, warehouse)
    assert collect_run_outcomes(warehouse) == []


def test_task_runs_when_dependency_check_passes(warehouse, task):
    dependency_check = ScriptSource("SELECT count_if(:partition_date = '20240130')")
    assert (
        run_task(replace(task, probe=dependency_check), TUESDAY, warehouse).rows_read
        == 1
    )


def test_script_binds_run_settings_as_sql_parameters(spark):
    script = """
        SELECT :source_table, :target_table, :update_column, :execute_way, :partition_date,
            :yesterday, :today, :start_time, :end_time
    """
    source = ScriptSource(script, "a'; DROP TABLE b; --", "c.d", "changed")
    window = LoadWindow.between("2024-01-01", "2024-01-05 12:00", "20240310")
    assert rows_of(source.read(spark, window)) == [
        (
            *("a'; DROP TABLE b; --", "c.d", "changed", "other", "20240310"),
            *(at("03-10"), at("03-11"), at("01-01"), at("01-05 12:00")),
        )
    ]


def test_script_receives_split_flag_and_column_lists(spark):
    script = """
        SELECT {reader_columns}, :is_split, :writer_columns FROM VALUES (1, 2, 3) t(a, `b c`, d)
    """
    source = ScriptSource(
        script, is_split=True, reader_columns=["b c", "a"], writer_columns=["x", "y"]
    )
    assert rows_of(source.read(spark, WEDNESDAY)) == [(2, 1, True, ("x", "y"))]
