from pathlib import Path

import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql.functions import col, lit

from loadbay import Versioning
from loadbay.functions.names import as_schema
from loadbay.operators.delimited import parse_lines
from loadbay.queries.tables import SCHEMAS
from loadbay.streaming.files import (
    LandingFolder,
    process_available_batches,
    replay_as_stream,
)
from loadbay.streaming.ingest import StreamIngest
from loadbay.streaming.rolling import StreamingMergeTable
from loadbay.streaming.views import (
    update_hourly_counts,
    update_run_states,
    update_snapshot,
)
from loadbay.warehouse import Table
from tests.support import at, inject_call_failures, rows_of, collect_sorted_values


@pytest.fixture
def land(spark, frame, tmp_path):
    """Provide a function that appends one file to the landing folder and returns its stream."""

    def append_file(schema, rows):
        folder = LandingFolder(str(tmp_path / "landing"), schema)
        frame(schema, rows).coalesce(1).write.mode("append").parquet(folder.path)
        return folder.stream(spark)

    return append_file


@pytest.fixture
def progress(tmp_path):
    return str(tmp_path / "checkpoint")


def make_event(event_id, state, event_time, numrows=None):
    run = {
        "task_id": 1,
        "partition_date": None,
        "execute_way": "update",
        "numrows": numrows,
    }
    return {
        "event_id": event_id,
        "executed_state": state,
        "event_time": at(event_time),
        **run,
    }


def test_replay_delivers_each_row_exactly_once_across_batches(
    spark, frame, tmp_path, progress
):
    df = frame("n int", zip([None, *range(8)]))
    boundaries = [lit(n) for n in (2, 4, 6)]
    batches = {}

    def record_batch(batch_df, batch_id):
        batches[batch_id] = collect_sorted_values(batch_df, "n")

    for landing in replay_as_stream(
        df, str(tmp_path / "landing"), col("n"), boundaries
    ):
        process_available_batches(landing.stream(spark), record_batch, progress)
    assert list(batches) == [0, 1, 2, 3]
    assert sorted(sum(batches.values(), []), key=str) == [*range(8), None]


def test_replayed_batch_does_not_duplicate_valid_or_rejected_rows(
    warehouse, land, progress, monkeypatch
):
    schema = "partition_date string, line_text string"
    ingest = StreamIngest(warehouse, "numbers", progress)
    first_batch = [("20240130", "1"), ("20240130", "1"), ("20240131", "x")]

    # Fail the second append, which logs the batch after its valid and rejected rows are written.
    monkeypatch.setattr(
        Table, "append_alongside", inject_call_failures(Table.append_alongside, {2})
    )
    with pytest.raises(StreamingQueryException, match="simulated failure"):
        ingest.catch_up(parse_lines(land(schema, first_batch), "n int"))
    stream_df = parse_lines(land(schema, [("20240130", "2")]), "n int")
    for _ in range(2):
        ingest.catch_up(stream_df)

    assert collect_sorted_values(ingest.read(), "n") == [1, 1, 2]
    assert collect_sorted_values(warehouse.quarantine.read(), "reason") == [
        "n is not a valid int"
    ]
    logged_batches = rows_of(
        ingest.batch_log.read(), "batch_id", "rows_read", "rows_failed"
    )
    assert logged_batches == [(0, 3, 1), (1, 1, 0)]


def test_snapshot_ignores_stale_versions_and_applies_shard_changes(
    warehouse, land, progress
):
    def apply_changes(rows):
        stream_df = land("k string, v int, firm string", rows)
        return update_snapshot(
            warehouse, "s", stream_df, progress, Versioning(["k"], "v"), "firm"
        )

    apply_changes([("a", 2, "11"), ("b", 1, "11"), (None, 1, "11")]).compact()
    snapshot = apply_changes([("a", 1, "22"), ("b", 2, "22"), (None, None, "22")])

    expected = [(None, 1, 1), ("a", 2, 1), ("b", 2, 2)]
    assert rows_of(warehouse.table("s").read(), "k", "v", "db_id") == expected
    snapshot.compact()
    assert rows_of(snapshot.base.read(), "k", "v", "db_id") == expected


def test_view_updates_after_each_batch_and_replay_is_idempotent(
    warehouse, frame, monkeypatch
):
    schema = "k string, v bigint"
    table = StreamingMergeTable(
        warehouse, "t", ["k"], totals={"v": "sum"}, compact_every=2
    )
    table.create(as_schema(schema))
    batch_df = frame(schema, [("a", 1), ("a", 2), (None, 1)])
    table.apply_batch(batch_df, 0)

    monkeypatch.setattr(Table, "refill", inject_call_failures(Table.refill, {1}))
    with pytest.raises(PySparkException, match="simulated failure"):
        table.apply_batch(batch_df, 1)
    for batch_id in (1, 1, 2, 2, 3, 3):
        table.apply_batch(batch_df, batch_id)
        assert rows_of(warehouse.table("t").read()) == [
            (None, batch_id + 1),
            ("a", 3 * batch_id + 3),
        ]
    assert (
        table.layers.count == 0 and len(warehouse.table("t__changes").partitions()) == 2
    )


def test_duplicate_events_count_once_across_replay_without_state_store(
    warehouse, frame, land, progress, monkeypatch
):
    tasks_df = frame("task_id bigint, project_id bigint", [(1, 7)])
    stream_df = land(
        SCHEMAS["run_events"], [make_event(1, "success", "01-01", 5)] * 50_000
    )
    monkeypatch.setattr(
        StreamingMergeTable,
        "apply_batch",
        inject_call_failures(StreamingMergeTable.apply_batch, {1}),
    )
    with pytest.raises(StreamingQueryException, match="simulated failure"):
        update_hourly_counts(warehouse, "counts", stream_df, tasks_df, progress)
    update_hourly_counts(warehouse, "counts", stream_df, tasks_df, progress)
    assert rows_of(warehouse.table("counts").read()) == [(7, at("01-01"), 1, 0, 5)]
    assert not Path(progress, "state").exists()


def test_out_of_order_start_event_does_not_reopen_finished_run(
    warehouse, land, progress
):
    start_event = make_event(1, "process", "01-01 01:00")
    retry_event = make_event(2, "process", "01-01 02:00")
    for events in (
        [start_event, make_event(3, "success", "01-01 03:00", 5)],
        [retry_event, start_event],
    ):
        runs = update_run_states(
            warehouse, "runs", land(SCHEMAS["run_events"], events), progress
        )
    run_states = rows_of(
        runs.read(), "executed_state", "numrows", "attempts", "created_at"
    )
    assert run_states == [("success", 5, 2, at("01-01 01:00"))]


def test_very_late_event_counts_once_in_its_event_time_hour(
    warehouse, frame, land, progress
):
    tasks_df = frame("task_id bigint, project_id bigint", [(1, 7)])
    early_event = make_event(1, "success", "03-10 02:10", 5)
    latest_event = make_event(2, "fail", "12-01 00:00")
    for events in (
        [early_event, latest_event],
        [early_event, make_event(3, "success", "03-10 02:59")],
    ):
        stream_df = land(SCHEMAS["run_events"], events)
        counts = update_hourly_counts(
            warehouse, "counts", stream_df, tasks_df, progress
        )
    assert rows_of(counts.read()) == [
        (7, at("03-10 02:00"), 2, 0, 5),
        (7, at("12-01"), 0, 1, 0),
    ]
