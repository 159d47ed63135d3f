"""Tests for targets with their own schemas: text tables, database tables and sheet imports."""

import pytest

from loadbay import LoadWindow, SyncTask, Versioning, run_task
from loadbay.jobs.sheets import import_sheet
from loadbay.plans import RunResult
from loadbay.sinks import DelimitedSink
from loadbay.sources import TableSource
from tests.support import at, rows_of, collect_sorted_values

DAILY_WINDOW = LoadWindow.daily("20240131")
ID_VERSIONING = Versioning(["id"], "id")
BOOKING = "guest string, id bigint, nights int"


@pytest.mark.parametrize("kind", ["lines", "csv"])
def test_existing_text_table_preserves_schema_and_round_trips_values(
    warehouse, stored, kind
):
    schema = "changed timestamp_ntz, own string, note string, partition_date string"
    if kind == "lines":
        target = warehouse.text_table("text").create(
            schema, ["partition_date"], separator="|"
        )
    else:
        options = {"sep": "|", "nullValue": "\\N"}
        target = warehouse.table("text").create(
            schema, ["partition_date"], "csv", options
        )
    notes = [None, "", " x ", 'a"b', "岚"]
    changed_at = at("03-10 02:30:00.000001")
    rows = [(note, 1, changed_at) for note in [*notes, "a\nb", "\\N"]]
    source = TableSource(
        stored("note string, extra int, changed timestamp_ntz", rows), None
    )

    result = run_task(
        SyncTask(1, source, DelimitedSink(target.name)), DAILY_WINDOW, warehouse
    )

    assert result == RunResult(rows_read=7, rows_failed=2)
    assert rows_of(target.read()) == [
        (changed_at, None, note, "20240131") for note in notes
    ]


def test_append_raises_when_no_columns_match(warehouse, frame):
    with pytest.raises(ValueError, match="no column"):
        warehouse.table("t").create("a int, b int").append(
            frame("line_text string", [("1",)])
        )


def test_sheet_import_matches_columns_by_header_and_is_idempotent(
    warehouse, frame, tmp_path
):
    target = warehouse.serving_table("bookings").create(BOOKING, ["id"])
    target.replace(frame(BOOKING, [("kept", 1, 1)]))
    (tmp_path / "sheet.csv").write_text('Nights,id\n2,1\n"",1\n4,2\nmany,3\n')
    for _ in range(2):
        assert import_sheet(target, str(tmp_path), "id", warehouse.quarantine) == 2
        assert rows_of(target.read()) == [(None, 2, 4), ("kept", 1, None)]
    assert collect_sorted_values(warehouse.quarantine.read(), "reason") == [
        "nights does not fit int"
    ]
