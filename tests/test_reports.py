"""Report edge cases not covered by the SQL comparison tests. The log text is synthetic."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from loadbay.queries.tables import SCHEMAS
from loadbay.reports.logs import extract_load_outcomes
from loadbay.reports.runs import RunFilter, project_health
from loadbay.reports.schemas import schema_drift, target_definitions
from loadbay.sources import read_log_archive
from loadbay.warehouse import Table
from tests.support import (
    at,
    inject_call_failures,
    rows_of,
    make_schema_snapshot,
    collect_sorted_values,
)

SOURCE_COLUMNS = [
    {
        "name": "`id`",
        "type": "BIGINT(20)",
        "Null": "NO",
        "comment": "the guest's \\ id",
    },
    {"name": "secret", "type": "text"},
    {
        "name": "state",
        "type": "varchar(8)",
        "Null": "YES",
        "Default": "new",
        "comment": "",
    },
]
ID_COMMENT = r"COMMENT 'the guest\'s \\ id'"


def task(**settings):
    source = {"source_type": "mysql", "source_db": "inn", "source_table": "booking"}
    target = {"target_type": "hdfs", "target_db": "ods", "target_table": "t"}
    return {"task_id": 1, **source, **target, **settings}


def test_project_health_covers_all_verdicts(frame):
    states = {
        "complete": ["success", "success", "fail"],
        "running_or_failed": ["success", "stop", "process"],
        "stopped": ["success", "stop"],
        "not_run": [],
        "partial": ["success", "bak"],
    }
    projects_df = frame(
        "project_id string, project_name string, is_active boolean",
        [(name, name, True) for name in states],
    )
    tasks_df = frame(
        "task_id string, project_id string, is_active boolean",
        [(name + suffix, name, True) for name in states for suffix in ("", " too")],
    )
    runs_df = frame(
        "task_id string, executed_state string, created_at timestamp_ntz, updated_at timestamp_ntz",
        [
            (name, s, at("02-01"), at("02-01 00:00:01.9"))
            for name in states
            for s in states[name]
        ],
    )
    health_df = project_health(projects_df, tasks_df, runs_df, "2024-02-01")
    assert rows_of(health_df, "project_name", "verdict") == [
        (name, name) for name in sorted(states)
    ]
    assert set(collect_sorted_values(health_df, "elapsed_seconds")) == {None, 1}


def test_run_filter_includes_end_date_and_excludes_next_midnight(frame):
    timestamps = [
        at("01-07 23:59:59"),
        at("01-08"),
        at("01-08 23:59:59.999999"),
        at("01-09"),
    ]
    runs_df = frame("created_at timestamp_ntz", zip(timestamps))
    filtered_df = RunFilter("2024-01-08", "2024-01-08").apply(runs_df)
    assert collect_sorted_values(filtered_df, "created_at") == timestamps[1:3]


@pytest.mark.parametrize("day", ["2024-02-30", "yesterday", "2024/01/08"])
def test_run_filter_rejects_malformed_date(frame, day):
    with pytest.raises(ValueError):
        RunFilter(created_through=day).apply(frame("created_at timestamp_ntz"))


@pytest.mark.parametrize(
    ("search", "expected"),
    [("NIGHT 0131", [1]), ("  4  ", [1, 42]), ("%", [42]), ("É", []), ("load1", [])],
)
def test_search_matches_all_terms_literally(frame, search, expected):
    runs_df = frame(
        "task_id bigint, task_name string, partition_date string",
        [(1, "Nightly load", "20240131"), (42, "100% café", None)],
    )
    assert (
        collect_sorted_values(RunFilter(search=search).apply(runs_df), "task_id")
        == expected
    )


def test_expiry_is_atomic_and_ledger_stays_usable(warehouse, frame, monkeypatch):
    schema = "task_id bigint, executed_state string, event_time timestamp_ntz"
    events = [
        (1, "process", at("01-01")),
        (1, "success", at("03-01")),
        (2, "fail", at("01-01")),
    ]
    ledger = warehouse.ledger.adopt(frame(schema, events))

    monkeypatch.setattr(Table, "refill", inject_call_failures(Table.refill, {1}))
    with pytest.raises(PySparkException, match="simulated failure"):
        ledger.expire(at("03-01"))
    assert collect_sorted_values(ledger.events(), "task_id") == [1, 1, 2]

    ledger.expire(at("03-01"))
    ledger.adopt(frame(schema, [(3, "success", at("01-31"))]))
    ledger.expire(at("03-01"))
    assert collect_sorted_values(ledger.events(), "task_id") == [2, 3]


def test_schema_drift_uses_latest_snapshot(frame):
    snapshots = [
        make_schema_snapshot("mysql:inn.booking", ["id", "dropped"], schema_id=1),
        make_schema_snapshot("mysql:inn.booking", ["id", "added"], schema_id=2),
        make_schema_snapshot("hdfs:ods.t", ["id"]),
    ]
    input_dfs = frame(SCHEMAS["sync_tasks"], [task()]), frame(
        SCHEMAS["table_schemas"], snapshots
    )
    assert rows_of(schema_drift(*input_dfs)) == [(1, "added", "target")]


@pytest.mark.parametrize(
    ("dialect", "columns", "storage"),
    [
        (
            "mysql",
            [
                f"`id` BIGINT(20) NOT NULL {ID_COMMENT}",
                "`state` varchar(8) DEFAULT 'new'",
            ],
            "ENGINE=InnoDB DEFAULT CHARSET=utf8mb4",
        ),
        (
            "starrocks",
            [
                f"`id` largeint NOT NULL {ID_COMMENT}",
                "`state` varchar(1048576) DEFAULT 'new'",
            ],
            "DISTRIBUTED BY HASH(`id`) BUCKETS 256",
        ),
        (
            "hdfs",
            [f"`id` bigint {ID_COMMENT}", "`state` string", "`synced` timestamp"],
            "PARTITIONED BY (`day` string) STORED AS ORC",
        ),
    ],
)
def test_generates_ddl_for_missing_target(frame, dialect, columns, storage):
    rules = {
        "exclude_columns": ["secret"],
        "sync_time_column": "synced",
        "partition_column": "day",
    }
    tasks_df = frame(SCHEMAS["sync_tasks"], [task(target_type=dialect, **rules)])
    source_snapshot = make_schema_snapshot("mysql:inn.booking", SOURCE_COLUMNS)
    snapshots_df = frame(SCHEMAS["table_schemas"], [source_snapshot])
    columns_ddl = ",\n  ".join(columns)
    expected = f"CREATE TABLE IF NOT EXISTS `ods`.`t` (\n  {columns_ddl}\n) {storage}"
    assert collect_sorted_values(
        target_definitions(tasks_df, snapshots_df), "statement"
    ) == [expected]


def test_log_archive_reads_each_log_file_as_one_row(spark, tmp_path):
    log_dir = tmp_path / "20231201" / "update"
    log_dir.mkdir(parents=True)
    summary = "读出记录总数 :\r\n 120\n读写失败总数 : 3".encode()
    (log_dir / "a.log").write_bytes(b"\xff noise\n" * 100_000 + summary)
    (log_dir / "a.json").write_text("{}")

    logs_df = read_log_archive(spark, str(tmp_path))
    metadata_columns = {
        "task_id": lit(1),
        "engine_name": lit("copy"),
        "exit_code": lit(0),
    }

    assert rows_of(logs_df, "partition_date", "execute_way") == [("20231201", "update")]
    outcomes_df = extract_load_outcomes(logs_df.withColumns(metadata_columns))
    assert rows_of(outcomes_df, "rows_read", "rows_failed", "outcome") == [
        (120, 3, "fail")
    ]
