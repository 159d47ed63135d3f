import gzip
import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadbay import LoadWindow, SyncTask, run_task
from loadbay.jobs.ingest import ingest_text_partitions
from loadbay.operators import rejects
from loadbay.operators.delimited import format_line, line_corruption_checks, parse_lines
from loadbay.plans import RunResult
from loadbay.sinks import DelimitedSink
from loadbay.sources import Dataset, DelimitedSource, TableSource
from tests.support import (
    at,
    to_sorted_tuples,
    get_physical_plan,
    rows_of,
    collect_sorted_values,
)

DAILY_WINDOW = LoadWindow.daily("20240131")
SCHEMA = "note string, n bigint, amount decimal(38,8), day date, changed timestamp_ntz, x double"


@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        (
            "int",
            {"-007": -7, "2147483647": 2**31 - 1},
            ["+1", " 1", "1\n", "1.0", "2147483648"],
        ),
        (
            "decimal(4,2)",
            {"-0.5": Decimal("-0.5")},
            ["100", "1.234", ".5", "1.", "1e1"],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "0000-01-01", "2024", "2024-1-1"],
        ),
        (
            "timestamp_ntz",
            {"2024-03-10 02:30:00.5": at("03-10 02:30:00.5")},
            ["2024-01-01", "2024-01-01 24:00:00", "2024-01-01 00:00:00.1234567"],
        ),
        ("boolean", {"true": True}, ["TRUE", "1", "yes"]),
    ],
)
def test_parsing_enforces_strict_format_for_each_type(frame, data_type, good, bad):
    texts = [*good, *bad, "", "\\N"]
    lines_df = frame("text string, line_text string", zip(texts, texts))
    parsed_df = parse_lines(lines_df, f"v {data_type}").select(
        "text", "v", rejects.reject_reason_count()
    )
    assert rows_of(parsed_df) == to_sorted_tuples(
        (text, good.get(text), int(text in bad)) for text in texts
    )


@pytest.mark.parametrize("separator", ["\x01", "\t", "|", ".", "^^", "、"])
def test_maps_fields_to_columns_by_position(frame, separator):
    lines = [
        separator.join(fields)
        for fields in (["a", "", "extra"], [' "b" '], ["", "\\N"])
    ]
    parsed_df = parse_lines(
        frame("line_text string", zip(lines)), "x string, y string", separator
    )
    assert rows_of(parsed_df, "x", "y") == [("", None), (' "b" ', None), ("a", "")]


def test_filtered_plan_splits_each_line_once(spark, stored):
    lines_df = stored("line_text string").load(spark)
    assert (
        get_physical_plan(rejects.filter_accepted(parse_lines(lines_df, SCHEMA))).count(
            "split("
        )
        == 1
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    rows=st.lists(
        st.tuples(
            st.none() | st.text("a \\N\x01\n\r|岚", max_size=3),
            st.none() | st.integers(-(2**63), 2**63 - 1),
            st.none() | st.decimals(-(10**19), 10**19, places=8),
            st.none() | st.dates(),
            st.none() | st.datetimes(datetime(1, 1, 2), datetime(9999, 12, 30)),
            st.none() | st.floats(allow_nan=False),
        ),
        min_size=20,
        max_size=40,
    ),
    separator=st.sampled_from(["\x01", "||", "-"]),
)
def test_accepted_rows_round_trip_exactly(frame, rows, separator):
    df = frame(SCHEMA, rows)
    accepted_df = rejects.filter_accepted(
        rejects.flag_rejects(df, line_corruption_checks(df.schema, separator))
    )
    lines_df = accepted_df.select(format_line(df.schema, separator).alias("line_text"))
    assert rows_of(parse_lines(lines_df, SCHEMA, separator), *df.columns) == rows_of(
        accepted_df
    )


@pytest.mark.parametrize(("compression", "ending"), [("gzip", ".gz"), ("none", ".txt")])
def test_text_tables_round_trip_through_files(
    spark, warehouse, stored, compression, ending
):
    schema = "note string, tags array<string>, blob binary"
    valid_rows = [
        (None, None, None),
        ("", ("a\nb", None), b"\x00\n"),
        (" x ", (), None),
        ('a"b', None, None),
    ]
    invalid_rows = [(note, None, None) for note in ("a|b", "a\nb", "a\rb", "\\N")]
    table = warehouse.text_table("text").lines
    sink = DelimitedSink(
        warehouse.qualify("text"), separator="|", compression=compression
    )

    task = SyncTask(
        1, TableSource(stored(schema, valid_rows + invalid_rows), None), sink
    )
    assert run_task(task, DAILY_WINDOW, warehouse) == RunResult(
        rows_read=8, rows_failed=4
    )

    files = table.read().inputFiles()
    assert all(
        "/partition_date=20240131/" in path and path.endswith(ending) for path in files
    )
    reloaded_df = DelimitedSource(Dataset.text(table.location), schema, "|").read(
        spark, DAILY_WINDOW
    )
    assert rows_of(reloaded_df, "note", "tags", "blob") == valid_rows
    assert (
        rows_of(warehouse.text_table("text").read(), "note", "tags", "blob")
        == valid_rows
    )
    assert collect_sorted_values(warehouse.quarantine.read(), "reason") == [
        "note equals the null marker",
        "note holds a line break",
        "note holds a line break",
        "note holds the separator",
    ]


def test_reads_plain_and_compressed_files_from_partition_directories(spark, tmp_path):
    for partition_date in ("20240130", "20240131"):
        (tmp_path / f"partition_date={partition_date}").mkdir()
    (tmp_path / "partition_date=20240130" / "part").write_text("1\n")
    (tmp_path / "partition_date=20240131" / "part.gz").write_bytes(
        gzip.compress(b"2\n\n")
    )
    source = DelimitedSource(Dataset.text(str(tmp_path)), "n int")

    daily_df = source.read(spark, DAILY_WINDOW)
    assert rows_of(daily_df, "n", "partition_date") == [
        (None, "20240131"),
        (2, "20240131"),
    ]
    assert collect_sorted_values(
        source.read(spark, LoadWindow.full("20240101")), "n"
    ) == [None, 1, 2]


def test_ingests_each_text_partition_as_a_separate_run(warehouse, frame):
    lines_df = frame(
        "partition_date string, line_text string",
        [("20240130", "1"), ("20240131", "2"), ("20240131", "x")],
    )
    target = warehouse.table("typed")
    for _ in range(2):
        ingest_text_partitions(
            warehouse, 1, lines_df, "n int", target, expected=["20240201"]
        )

    assert rows_of(target.read()) == [(1, "20240130"), (2, "20240131")]
    assert rows_of(
        warehouse.ledger.runs(), "partition_date", "executed_state", "numrows"
    ) == [
        ("20240130", "success", 1),
        ("20240131", "fail", 2),
        ("20240201", "success", 0),
    ]
    [record] = collect_sorted_values(warehouse.quarantine.read(), "record")
    assert json.loads(record) == {"partition_date": "20240131", "line_text": "x"}
