"""Tests for publishing to serving tables, both in the catalog and in a database."""

import json
from dataclasses import replace
from datetime import date
from random import Random

import pytest

from loadbay import LoadWindow, Versioning
from loadbay.jobs.publish import import_rows, merge_changes
from loadbay.operators.delimited import parse_lines
from loadbay.operators.references import ForeignKey
from loadbay.warehouse.layers import DELETED
from tests.support import at, rows_of, collect_sorted_values

SCHEMA = "id int, name string, changed timestamp_ntz"
EXISTING_ROWS = [
    (1, "newer", at("02-05")),
    (2, "at midnight", at("02-01")),
    (3, "untimed", None),
    (4, "in the day", at("01-31 12:00")),
]
BATCH_ROWS = [
    (1, "first", at("01-30")),
    (1, None, at("01-31")),
    (5, "new", None),
    (None, "no key", None),
]
VERSIONING = Versioning(["id"], "changed")
DAILY_WINDOW = LoadWindow.daily("20240131")


def test_merge_on_read_matches_in_place_upserts_and_deletes(warehouse, frame):
    table = warehouse.serving_table("serving").create("id int, v int")
    expected, rng = {}, Random(1)
    for step in range(10):
        batch = [
            (key, rng.randrange(4), rng.random() < 0.3)
            for key in rng.sample(range(12), 5)
        ]
        delete_value = rng.choice([None, 0, 1])
        changes_df = frame(
            f"id int, v int, {DELETED} boolean", [*batch, (None, 9, False)]
        )
        table.change(
            changes_df,
            ["id"],
            delete_value is not None and f"v = {delete_value}",
            max_layers=3,
        )

        expected = {
            key: value for key, value in expected.items() if value != delete_value
        }
        expected |= {key: value for key, value, _ in batch}
        expected = {
            key: value
            for key, value in expected.items()
            if (key, value, True) not in batch
        }
        assert rows_of(table.read()) == [(None, 9)] * (step + 1) + sorted(
            expected.items()
        )
    assert table.layers.count == 1


def test_atomic_replace_rejects_regular_table(warehouse, frame):
    warehouse.table("plain").create("id int")
    with pytest.raises(ValueError, match="not as a view"):
        warehouse.atomic_table("plain").replace(frame("id int"))


def test_merge_changes_counts_actions_and_is_idempotent(warehouse, frame):
    table = warehouse.serving_table("serving").create(SCHEMA)
    table.replace(frame(SCHEMA, EXISTING_ROWS))
    changes_df = frame(
        f"{SCHEMA}, is_delete int",
        [
            (1, "outdated delete", at("01-01"), 1),
            (2, "tied delete", at("02-01"), 1),
            (3, "both untimed", None, 0),
            (4, "untimed change", None, 0),
            (5, "new", None, None),
            (6, "never there", at("01-01"), 1),
        ],
    )

    counts = merge_changes(table, changes_df, VERSIONING)
    merged_rows = rows_of(table.read())
    merge_changes(table, changes_df, VERSIONING)

    assert counts == {"inserted": 1, "replaced": 1, "deleted": 1, "unchanged": 2}
    assert [name for _, name, _ in merged_rows] == [
        "newer",
        "both untimed",
        "in the day",
        "new",
    ]
    assert rows_of(table.read()) == merged_rows


def test_import_updates_only_supplied_columns(warehouse, frame):
    schema = "code string, firm string, size int, note string"
    table = warehouse.serving_table("serving").create(schema)
    table.replace(frame(schema, [("a", "f1", 1, "kept"), ("b", "f1", 2, "untouched")]))
    csv_lines = ["a,f1,5", "a,unknown,", "b,f1,x", ",f1,7", "\\N,f1,7"]
    lines_df = frame("line_no int, line_text string", enumerate(csv_lines))
    parsed_df = parse_lines(lines_df, "code string, firm string, size int", ",")
    firm_fk = ForeignKey("firm", frame("eid string", [("f1",), ("f1",)]), key="eid")

    imported_count = import_rows(
        table, parsed_df, "code", "line_no", [firm_fk], warehouse.quarantine, "import"
    )

    assert imported_count == 3
    assert rows_of(table.read()) == [
        (None, "f1", 7, None),
        (None, "f1", 7, None),
        ("a", None, None, "kept"),
        ("b", "f1", 2, "untouched"),
    ]
    assert collect_sorted_values(warehouse.quarantine.read(), "reason") == [
        "size is not a valid int"
    ]
