"""Tests for the nightly sync: task ordering, target schemas, subsequent runs and restarts."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from loadbay import LoadWindow
from loadbay.jobs.nightly import NightlySync
from loadbay.queries.schedule import sync_all_configured_tasks
from loadbay.queries.tables import SCHEMAS
from loadbay.warehouse import Ledger, Table
from loadbay.warehouse.records import RecordStore, to_records
from tests.support import (
    at,
    get_data_folder,
    inject_call_failures,
    rows_of,
    run_sql,
    collect_sorted_values,
)
from tests.test_fleet import DAILY_WINDOW, ROWS, SOURCE_SCHEMA, task


def make_source_config(table):
    return {"source_type": "hdfs", "source_db": "ods", "source_table": table}


def columns(schema_ddl):
    return [tuple(field.split()) for field in schema_ddl.split(", ")]


@pytest.fixture
def store(spark, warehouse):
    return RecordStore(spark, warehouse.qualify("store"))


@pytest.fixture
def night(warehouse, frame, store):
    def run(tasks, window=DAILY_WINDOW, rows=ROWS, retries=0):
        source_records = to_records(frame(SOURCE_SCHEMA, rows), lit("mysql"))
        outcomes = NightlySync(warehouse, source_records, store, window, retries).run(
            frame("project_id bigint, is_active boolean", [(1, True)]),
            *(frame(SCHEMAS[name], tasks) for name in ("sync_tasks", "task_settings")),
        )
        return rows_of(outcomes, "task_id", "wave", "outcome", "numrows")

    return run


def test_downstream_task_waits_for_all_writers_and_casts_to_target_schema(night, store):
    schema = columns(
        "id string, note string, update_time timestamp_ntz, synced timestamp_ntz"
    )
    rules = {
        "exclude_columns": ["update_time"],
        "rename_columns": '{"id": "Note", "note": "ID"}',
    }
    tasks = [
        task(1, tb_first=0, tb_last=3, upstream_task_id=2),
        task(2, target_table="t1", **rules),
        task(
            3,
            **make_source_config("t1"),
            target_type="starrocks",
            sync_time_column="synced",
            target_columns=schema,
        ),
        task(4, target_type=None),
        task(5, upstream_task_id=4),
        task(6, upstream_task_id=6),
        task(7, update_column="gone", source_columns=columns("id int")),
        task(8, **make_source_config("t7")),
    ]

    assert night(tasks) == [
        (1, 1, "success", 1),
        (2, 0, "success", 1),
        (3, 2, "success", 2),
        (4, None, "fail", None),
        (5, None, "waiting", None),
        (6, None, "waiting", None),
        (7, None, "fail", None),
        (8, None, "waiting", None),
    ]
    assert rows_of(store.read("starrocks", "ods", "t3")) == [
        ("3", "c", at("01-31"), at("02-01 00:05")),
        ("a", "1", None, at("02-01 00:05")),
    ]


def test_type_mismatches_are_quarantined_and_block_downstream_tasks(
    warehouse, night, store
):
    rows = [
        ("inn", "booking", 1, "7", at("01-31")),
        ("inn", "booking", 2, "seven", at("01-31")),
    ]
    tasks = [
        task(1, target_columns=columns("note int, id decimal(5,2)")),
        task(2, **make_source_config("t1")),
    ]
    for _ in range(2):
        assert night(tasks, rows=rows) == [
            (1, 0, "fail", 2),
            (2, None, "waiting", None),
        ]
    assert rows_of(store.read("hdfs", "ods", "t1")) == [(7, Decimal("1.00"))]
    assert collect_sorted_values(warehouse.quarantine.read(), "reason") == [
        "note does not fit int"
    ]


def test_daily_load_reads_own_partition_and_full_load_reads_all(night):
    tasks = [task(1), task(2, **make_source_config("t1"))]
    assert [row[3] for row in night(tasks, LoadWindow.daily("20240130"))] == [1, 1]
    assert [row[3] for row in night(tasks, DAILY_WINDOW)] == [1, 1]
    assert [row[3] for row in night(tasks, LoadWindow.full("20240201"))] == [2, 4]


def test_database_targets_upsert_by_key_and_overwrite_by_window(night, store):
    target_config = {
        "target_type": "mysql",
        "target_columns": columns("id int, note string, update_time timestamp_ntz"),
    }
    tasks = [
        task(1, **target_config, key_columns=["id"]),
        task(2, **target_config, is_delete=True),
    ]
    night(tasks, LoadWindow.full("20240131"))
    night(tasks, DAILY_WINDOW, rows=[("inn", "booking", 2, "moved", at("01-31 12:00"))])
    assert collect_sorted_values(store.read("mysql", "ods", "t1"), "note") == [
        "a",
        "moved",
    ]
    assert collect_sorted_values(store.read("mysql", "ods", "t2"), "note") == [
        "b",
        "moved",
    ]


def test_nightly_sync_resumes_after_last_recorded_wave(
    warehouse, night, store, monkeypatch
):
    tasks = [task(1), task(2, **make_source_config("t1"), upstream_task_id=1)]
    monkeypatch.setattr(Ledger, "finish", inject_call_failures(Ledger.finish, {2}))
    with pytest.raises(PySparkException, match="simulated failure"):
        night(tasks)
    recorded_runs = rows_of(warehouse.ledger.runs(), "task_id", "executed_state")
    assert recorded_runs == [(1, "success"), (2, "fail")]

    assert night(tasks) == [(1, None, "skipped", 1), (2, 0, "success", 1)]
    assert collect_sorted_values(store.rows.read(), "task_id") == [1, 2]
    assert rows_of(store.read("hdfs", "ods", "t2"), "id", "note") == [("1", "a")]


def test_failed_wave_is_retried_even_with_empty_source(night, monkeypatch):
    monkeypatch.setattr(Table, "append", inject_call_failures(Table.append, {1}))
    assert night([task(1, source_db="empty")], retries=1) == [(1, 0, "success", 0)]


def test_successful_configured_tasks_read_all_source_rows(spark):
    folder = get_data_folder("sf0.01")
    runs = {
        row.task_id: row for row in sync_all_configured_tasks(spark, folder).collect()
    }
    _, tasks = run_sql(
        folder,
        """
        WITH active AS (
            SELECT t.*, s.is_delete FROM sync_tasks t JOIN sync_projects p USING (project_id)
            LEFT JOIN task_settings s USING (task_id) WHERE t.is_active AND p.is_active
        ), origins AS (
            SELECT db_name, table_name, create_time, update_time FROM booking_shards
            UNION ALL SELECT db_name, table_name, create_time, update_time FROM profile_documents
        )
        SELECT task_id, upstream_task_id, source_type, is_delete,
            (
                SELECT coalesce(list(w.task_id), []) FROM active w WHERE w.task_id <> t.task_id
                    AND (w.target_type, w.target_db, w.target_table)
                        = (t.source_type, t.source_db, t.source_table)
            ),
            (
                SELECT count(*) FROM origins
                WHERE db_name = source_db
                    AND list_contains(coalesce(
                        [source_table || '_' || n FOR n IN generate_series(tb_first, tb_last)],
                        [source_table]
                    ), table_name)
                    AND CASE coalesce(update_column, '') WHEN '' THEN TIMESTAMP '2000-01-01'
                        WHEN 'create_time' THEN create_time WHEN 'update_time' THEN update_time
                    END < TIMESTAMP '2024-02-15' + to_microseconds((source_type = 'es')::INTEGER)
            )
        FROM active t
        """,
    )
    assert sorted(runs) == sorted(row[0] for row in tasks)
    overwrite_ids = {row[0] for row in tasks if row[3] and runs[row[0]].numrows}
    successful_tasks = [row for row in tasks if runs[row[0]].outcome == "success"]
    assert len(successful_tasks) > len(tasks) / 3
    for (
        task_id,
        upstream_id,
        source_type,
        _,
        writer_ids,
        source_row_count,
    ) in successful_tasks:
        run, writers = runs[task_id], [
            runs[n] for n in writer_ids if runs[n].outcome != "skipped"
        ]
        for upstream_run in filter(None, [*writers, runs.get(upstream_id)]):
            assert upstream_run.outcome == "skipped" or (
                upstream_run.outcome == "success" and upstream_run.wave < run.wave
            )
        if not writer_ids:
            assert run.numrows == source_row_count
        elif source_type == "hdfs":
            last_overwrite_wave = max(
                (writer.wave for writer in writers if writer.task_id in overwrite_ids),
                default=0,
            )
            assert run.numrows == sum(
                writer.numrows
                for writer in writers
                if writer.wave >= last_overwrite_wave
            )
