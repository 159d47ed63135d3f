from datetime import date
from decimal import Decimal

import pytest

from loadbay import ColumnRules, LoadWindow
from loadbay.functions.dialects import TypeConversion
from loadbay.functions.names import as_schema
from loadbay.operators.conform import (
    apply_rules,
    cast_to_dialect,
    conform,
    cast_string_columns,
)
from loadbay.operators.rejects import REJECT_REASON, log_row_counts
from tests.support import at, rows_of

WINDOW = LoadWindow.daily("20240131")
ALL_TYPE_FAMILIES_SCHEMA = (
    "a smallint, b bigint, c decimal(18,5), d date, e boolean, f binary, g array<int>"
)


def test_renames_apply_simultaneously(frame):
    rules = ColumnRules(rename={"a": "b", "b": "a", "unknown": "c"})
    swapped_df = apply_rules(frame("a int, b int", [(1, 2)]), rules)
    assert swapped_df.first().asDict() == {"b": 1, "a": 2}


def test_exclusions_match_source_column_names_exactly(frame):
    rules = ColumnRules(
        exclude=["a", "B", "renamed", "unknown"], rename={"c": "renamed"}
    )
    assert apply_rules(frame("a int, b int, c int"), rules).columns == ["b", "renamed"]


def test_supports_column_names_with_dots_and_backticks(frame):
    df = frame("`A.b` int, ```c``` int", [(1, 2)])
    rules = ColumnRules(select=["`c`", "A.b"])
    assert rows_of(conform(df, rules, "`a.b` int, C int", WINDOW)) == [(1, 2)]


@pytest.mark.parametrize(
    ("source", "target"),
    [("id int, ```ID``` int", "id int"), ("id int", "id int, ID int")],
)
def test_raises_on_column_name_collision_in_source_or_target(frame, source, target):
    with pytest.raises(ValueError, match="collide"):
        conform(frame(source), ColumnRules(), target, WINDOW)


def test_conforms_to_target_schema_and_logs_schema_drift(frame, caplog):
    df = frame("id int, segment string, partition_date string", [(1, "x", "19990101")])
    target_schema = (
        "email string, ID int, cdc_sync_date timestamp_ntz, partition_date string"
    )

    conformed_df = conform(df, ColumnRules(), target_schema, WINDOW)

    assert rows_of(conformed_df) == [(None, 1, at("02-01 00:05"), "20240131")]
    assert caplog.messages == [
        "columns missing in the source: email",
        "columns missing in the target: segment",
    ]


def test_sync_time_is_populated_even_when_excluded(frame):
    schema = "id int, cdc_sync_date timestamp_ntz"
    rules = ColumnRules(exclude=["cdc_sync_date"])
    conformed_df = conform(frame(schema, [(1, at("01-01"))]), rules, schema, WINDOW)
    assert rows_of(conformed_df) == [(1, at("02-01 00:05"))]


def test_raises_when_only_load_metadata_columns_match(frame):
    with pytest.raises(ValueError, match="no target column matches"):
        conform(frame("a int"), ColumnRules(), "b int, partition_date string", WINDOW)


@pytest.mark.parametrize(
    ("source", "value", "target", "expected"),
    [
        ("string", "-012", "int", -12),
        ("string", "x", "int", None),
        ("string", " 1", "int", None),
        ("string", "", "int", None),
        ("bigint", 3_000_000_000, "int", None),
        ("double", 2.0, "bigint", 2),
        ("double", 1.5, "bigint", None),
        ("decimal(38,6)", Decimal("9" * 32), "decimal(18,6)", None),
        ("date", date(2024, 3, 10), "timestamp_ntz", at("03-10")),
        ("array<int>", [1, None], "string", "[1,null]"),
    ],
)
def test_values_are_cast_losslessly_or_rejected(frame, source, value, target, expected):
    df = frame(f"v {source}", [(value,), (None,)])
    reason = f"v does not fit {target}" if expected is None else None
    conformed_df = conform(df, ColumnRules(), f"v {target}", WINDOW)
    assert rows_of(conformed_df, "v", REJECT_REASON) == [
        (None, None),
        (expected, reason),
    ]


@pytest.mark.parametrize(
    ("conversion", "expected"),
    [
        (("mysql", "hdfs"), "bigint bigint double timestamp_ntz boolean string string"),
        (("starrocks", "mysql"), "int int double timestamp_ntz boolean binary string"),
        (("hdfs", "mysql"), "int int double timestamp_ntz boolean string string"),
        (
            ("mysql", "mysql"),
            "smallint bigint decimal(18,5) date boolean binary array<int>",
        ),
        (
            ("starrocks", "mysql", True),
            "int bigint decimal(18,5) timestamp_ntz boolean binary string",
        ),
    ],
)
def test_maps_types_between_dialects(spark, conversion, expected):
    converted_schema = TypeConversion(*conversion).convert_schema(
        as_schema(ALL_TYPE_FAMILIES_SCHEMA)
    )
    assert [
        field.dataType.simpleString() for field in converted_schema
    ] == expected.split()


def test_casts_string_columns_to_target_types(frame):
    target_schema = (
        "id bigint, share double, rules map<string,int>, code string, untouched int"
    )
    rows = [
        ("1", "0.5", '{"a": 1}', "007"),
        ("2", "", None, ""),
        ("3.5", "1", "{", "x"),
    ]
    typed_df = cast_string_columns(
        frame("ID string, share string, rules string, code string", rows), target_schema
    )
    assert rows_of(typed_df, "id", "share", "rules.a", "code", REJECT_REASON) == [
        (
            None,
            1.0,
            None,
            "x",
            "id does not fit bigint; rules does not fit map<string,int>",
        ),
        (1, 0.5, 1, "007", None),
        (2, None, None, None, None),
    ]
    assert "untouched" not in typed_df.columns
    with pytest.raises(ValueError, match="no such columns: typo"):
        cast_string_columns(frame("typo string"), target_schema)


def test_raises_on_unsupported_dialect():
    with pytest.raises(ValueError, match="unsupported target type 'mongo'"):
        TypeConversion("mysql", "mongo")


def test_conversion_reports_rows_read_and_rejected(frame, caplog):
    df = frame("n bigint", [(1,), (2**31,), (None,)])
    converted_df = cast_to_dialect(df, TypeConversion("hdfs", "mysql"))
    assert log_row_counts(converted_df, "numbers") == (3, 1)
    assert caplog.messages == ["numbers: 3 rows read, 1 rejected"]
