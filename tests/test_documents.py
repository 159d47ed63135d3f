"""Tests for nested and schemaless documents. The malformed JSON is synthetic."""

import json

import pytest

from loadbay import LoadWindow
from loadbay.jobs.ingest import ingest_collection, ingest_search_index, parse_payloads
from loadbay.operators.documents import (
    coerce_fields,
    infer_fields,
    nested_to_json,
    normalize_object_id,
)
from loadbay.sources import CollectionSource, Dataset, SearchIndexSource
from tests.support import at, to_sorted_tuples, rows_of, collect_sorted_values

EXPORT_SCHEMA = (
    "_id struct<`$oid`:string>, user struct<id:bigint>, create_time timestamp_ntz"
)


@pytest.fixture
def export(tmp_path):
    documents = [
        {
            "_id": {"$oid": "a1"},
            "user": {"id": 7},
            "create_time": "2024-01-30T08:00:00",
        },
        {"_id": {"$oid": "b2"}, "user": {}, "create_time": "2024-01-31T08:00:00"},
    ]
    (tmp_path / "export.json").write_text("\n".join(map(json.dumps, documents)))
    return Dataset.json_lines(str(tmp_path), EXPORT_SCHEMA)


@pytest.mark.parametrize(
    ("schema", "value", "expected"),
    [
        ("_id struct<oid:string>", {"oid": "abc"}, "abc"),
        ("_id struct<oid:string>", None, None),
        ("_id string", "[abc]", "[abc]"),
        ("_id bigint", 7, "7"),
        (
            "_id struct<day:int,shop:string>",
            {"day": 1, "shop": "x"},
            '{"day":1,"shop":"x"}',
        ),
        ("other int", 7, 7),
    ],
)
def test_normalizes_object_ids_to_strings(frame, schema, value, expected):
    assert rows_of(normalize_object_id(frame(schema, [(value,)]))) == [(expected,)]


def test_serializes_all_nested_columns_to_json(frame):
    schema = (
        "s struct<a:int,t:timestamp_ntz>, list array<string>, m map<string,int>, n int"
    )
    rows = [
        ({"a": None, "t": at("03-10 02:30:00.000001")}, ["岚\n", None], [("k", 1)], 1),
        ({"a": None, "t": None}, [], None, None),
    ]
    assert rows_of(nested_to_json(frame(schema, rows))) == [
        ('{"t":"2024-03-10 02:30:00.000001"}', '["岚\\n",null]', '{"k":1}', 1),
        ("{}", "[]", None, None),
    ]


def test_full_collection_load_flattens_export_and_overwrites_table(warehouse, export):
    table = warehouse.table("flat")
    source = CollectionSource(export)
    ingest_collection(warehouse, 1, source, table.name, LoadWindow.daily("20240130"))
    ingest_collection(warehouse, 1, source, table.name, LoadWindow.full("20240131"))
    assert rows_of(table.read(), "_id", "user", "partition_date") == [
        ("a1", '{"id":7}', "20240131"),
        ("b2", "{}", "20240131"),
    ]


def test_search_index_ingestion_is_idempotent(warehouse, export):
    table = warehouse.table("nested")
    source = SearchIndexSource(export)
    days = ["20240130", "20240131", "20240131", "20240201"]
    results = [
        ingest_search_index(warehouse, 1, source, table.name, "daily", day)
        for day in days
    ]
    assert [result.rows_read for result in results] == [1, 1, 0, 0]
    assert collect_sorted_values(table.read(), "user") == [(None,), (7,)]
    assert len(table.partitions()) == 2


def test_load_fails_on_malformed_export(warehouse, export, tmp_path):
    (tmp_path / "cut.json").write_text(
        '{"_id": {"$oid": "c3"}, "create_time": "2024-01-31T0'
    )
    with pytest.raises(Exception, match="cut.json"):
        source = CollectionSource(export)
        window = LoadWindow.full("20240131")
        ingest_collection(warehouse, 1, source, warehouse.qualify("flat"), window)


@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        (
            "int",
            {"7": 7, '"-007"': -7},
            ["7.0", "1e2", "3000000000", '" 7"', "true", "[7]"],
        ),
        ("double", {"7": 7.0, "1e2": 100.0, '"2.5"': 2.5}, ['"1e2"', '"NaN"', "false"]),
        ("boolean", {"true": True, '"false"': False}, ['"TRUE"', "1"]),
        (
            "array<string>",
            {"[]": (), '["a",null,""]': ("a", None, "")},
            ["[1]", '"[]"', "{}"],
        ),
    ],
)
def test_coerces_fields_only_when_lossless(frame, data_type, good, bad):
    values = [*good, *bad, "null", '""']
    documents = frame(
        "raw string, payload string", [(v, f'{{"V": 1, "v": {v}}}') for v in values]
    )
    coerced_df = coerce_fields(documents, "payload", f"v {data_type}")
    expected = to_sorted_tuples(
        (value, good.get(value), int(value in bad)) for value in values
    )
    assert rows_of(coerced_df, "raw", "v", "bad_fields") == expected


def test_duplicate_keys_in_ignored_field_do_not_affect_parsing(frame):
    payloads = [
        '{"n": 1, "other": {"a": 1, "a": 2}}',
        '{"other": [{"a": 1, "a": 2}], "n": "x"}',
    ]
    coerced_df = coerce_fields(
        frame("payload string", zip([*payloads, '{"n": 1},"n":2'])), "payload", "n int"
    )
    expected = [(None, 0, True), (None, 1, False), (1, 0, False)]
    assert rows_of(coerced_df, "n", "bad_fields", "is_malformed") == expected


def test_malformed_payloads_are_flagged_and_quarantined_with_their_id(warehouse, frame):
    malformed = [
        "",
        "null",
        "[{}]",
        '{"n": 1',
        "{'n': 1}",
        '{"n": 1} x',
        '{"n": 1}]',
        '{"n": 1},2',
    ]
    documents = frame(
        "id int, payload string", enumerate([None, ' {"n": 1}\n', *malformed])
    )
    expected_ids = list(range(2, 2 + len(malformed)))

    parsed_df = parse_payloads(
        documents, "payload", "n int", warehouse.quarantine, "payloads"
    )

    assert collect_sorted_values(parsed_df.filter("is_malformed"), "id") == expected_ids
    assert collect_sorted_values(parsed_df.filter("n = 1"), "id") == [1]
    records = collect_sorted_values(warehouse.quarantine.read(), "record")
    assert sorted(json.loads(record)["id"] for record in records) == expected_ids


def test_infers_field_types_from_json_literals(frame):
    payloads = [
        '{"huge": 1%s, "mixed": 1, "clash": "1", "void": null}' % ("0" * 50),
        '{"mixed": 1.0, "clash": [1], "a\\"123": "x\\\\", "long": "%s"}'
        % ("\\n" * 50_000),
        '{"skipped": 012}',
    ]
    assert rows_of(infer_fields(frame("payload string", zip(payloads)), "payload")) == [
        ('a"123', 1, 0, "string", "string"),
        ("clash", 2, 0, "array,string", "string"),
        ("huge", 1, 0, "integer", "integer"),
        ("long", 1, 0, "string", "string"),
        ("mixed", 2, 0, "double,integer", "double"),
        ("void", 1, 1, "", "string"),
    ]
