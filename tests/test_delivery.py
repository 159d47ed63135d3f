from collections import Counter
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from loadbay import Versioning
from loadbay.jobs import delivery
from loadbay.jobs.delivery import Delivery
from loadbay.jobs.exports import export_partition
from loadbay.queries import sql
from loadbay.queries.deliveries import export_file_manifest
from loadbay.queries.tables import SCHEMAS
from loadbay.sources import WarehouseSource
from loadbay.warehouse import Table
from tests.support import (
    get_data_folder,
    inject_call_failures,
    to_sorted_tuples,
    rows_of,
    run_sql,
    measure_shuffle,
    collect_sorted_values,
)

SCHEMA = "id string, n int, partition_date string"
INITIAL_ROWS = [
    ("a", 9, "20240101"),
    ("b", 1, "20240101"),
    ("a", 2, "20240102"),
    (None, 3, "20240102"),
]
INCREMENTAL_ROWS = [("b", 4, "20240103"), ("c", 0, "20240104")]


def subscription(subscription_id, mode="append", row_filter=None):
    return {
        "subscription_id": subscription_id,
        "customer_id": 100 + subscription_id,
        "is_valid": True,
        "db_name": "dwd",
        "table_name": "t",
        "full_partition": "20240101",
        "start_partition_date": "20240101",
        "is_full_syncing": "1",
        "is_increment_syncing": "1",
        "sync_config": mode,
        "row_filter": row_filter,
    }


@pytest.fixture
def deliver(spark, warehouse, stored, frame):
    def run_delivery(rows, *subscriptions):
        source_df = stored(SCHEMA, rows).load(spark)
        mode = subscriptions[0]["sync_config"]
        job = Delivery(warehouse, source_df, "dwd", "t", mode, Versioning(["id"], "n"))
        return job.run(frame(SCHEMAS["export_subscriptions"], subscriptions))

    return run_delivery


def read_subscription_values(warehouse, subscription_id):
    return collect_sorted_values(
        warehouse.table(f"subscription_{subscription_id}").read(), "n"
    )


@pytest.mark.parametrize(
    ("mode", "after_first", "after_later"),
    [
        ("append", [1, 2, 3, 9], [1, 2, 3, 4, 9]),
        ("upsert", [1, 2], [2, 4]),
        ("truncate", [2, 3], [4]),
    ],
)
def test_delivers_each_partition_exactly_once_across_failures_and_reruns(
    warehouse, deliver, monkeypatch, mode, after_first, after_later
):
    subscription_row = subscription(1, mode, "n > 0")
    monkeypatch.setattr(Table, "append", inject_call_failures(Table.append, {1}))
    with pytest.raises(PySparkException, match="simulated failure"):
        deliver(INITIAL_ROWS, subscription_row)

    deliver(INITIAL_ROWS, subscription_row)
    assert read_subscription_values(warehouse, 1) == after_first
    for _ in range(2):
        deliver(INITIAL_ROWS + INCREMENTAL_ROWS, subscription_row)
        assert read_subscription_values(warehouse, 1) == after_later

    receipts = rows_of(
        warehouse.table("delivery_receipts").read(), "partition_date", "row_num"
    )
    day2_count = 1 if mode == "upsert" else 2
    assert receipts == [
        ("20240101", 2),
        ("20240102", day2_count),
        ("20240103", 1),
        ("20240104", 0),
    ]


def test_upsert_shuffles_about_one_row_per_key_despite_skew(spark, warehouse, deliver):
    num_keys = 2000
    rows = [(key, n, "20240101") for n in range(num_keys) for key in (str(n), "hot")]
    shuffle_metrics = measure_shuffle(
        spark, lambda: deliver(rows, subscription(1, "upsert"))
    )
    assert read_subscription_values(warehouse, 1) == [*range(num_keys), num_keys - 1]
    assert num_keys < shuffle_metrics.rows < 1.1 * num_keys


def test_upsert_keeps_latest_matching_row_with_nulls_and_duplicates(warehouse, deliver):
    rows = [("a", 9, "20240101"), ("a", None, "20240102"), (None, 7, "20240102")]
    rows += [("b", None, "20240102"), ("b", 1, "20240102"), ("", 5, "20240101")]
    filters = [None, "n > 1", "n > 9"]
    deliver(
        rows * 2, *(subscription(n, "upsert", expr) for n, expr in enumerate(filters))
    )
    assert [read_subscription_values(warehouse, n) for n in range(3)] == [
        [None, 1, 5],
        [5, 9],
        [],
    ]


def test_reports_invalid_filters_and_delivers_valid_subscriptions(
    warehouse, deliver, monkeypatch
):
    monkeypatch.setattr(delivery, "SUBSCRIPTIONS_PER_PASS", 5)
    valid_filters = ["id LIKE 'a%' OR n IN (3)", ""]
    invalid_filters = [
        "n =",
        "gone = 1",
        "n",
        "count(*) > 0",
        "id = 1",
        "1 / (n - 2) > 0",
    ]
    filters = dict(enumerate(valid_filters + invalid_filters))

    failures = deliver(
        INITIAL_ROWS, *(subscription(n, row_filter=expr) for n, expr in filters.items())
    )

    assert [
        filters[subscription_id] for subscription_id in sorted(failures)
    ] == invalid_filters
    assert (
        read_subscription_values(warehouse, 0),
        read_subscription_values(warehouse, 1),
    ) == ([2, 3, 9], [1, 2, 3, 9])
    assert set(
        collect_sorted_values(
            warehouse.table("delivery_receipts").read(), "subscription_id"
        )
    ) == {0, 1}


@pytest.mark.parametrize("mode", ["append", "upsert", "truncate"])
def test_runtime_filter_errors_do_not_block_other_subscriptions(
    warehouse, deliver, mode
):
    filters = [
        "n = 2",
        "id RLIKE '('",
        "id LIKE 'a!b' ESCAPE '!'",
        "to_date(id, 'YYYY-ww') IS NULL",
        "n = (SELECT id FROM range(3))",
    ]
    failures = deliver(
        INITIAL_ROWS, *(subscription(n, mode, expr) for n, expr in enumerate(filters))
    )
    assert sorted(failures) == [1, 2, 3, 4] and read_subscription_values(
        warehouse, 0
    ) == [2]


def test_source_failure_is_not_reported_as_filter_error(
    spark, warehouse, stored, frame
):
    source_df = (
        stored(SCHEMA, INITIAL_ROWS)
        .load(spark)
        .withColumn("n", raise_error("lost disk").cast("int"))
    )
    subscriptions_df = frame(
        SCHEMAS["export_subscriptions"], [subscription(0, row_filter="n > 0")]
    )
    with pytest.raises(Exception, match="lost disk"):
        Delivery(warehouse, source_df, "dwd", "t", "append").run(subscriptions_df)


def test_manifest_matches_files_on_disk(warehouse, stored):
    rows = [(key, 1, "20240131") for key in ("3f", "3f", "00", "zz")] + [
        ("3f", 1, "20240130")
    ]
    source = WarehouseSource(stored(SCHEMA, rows))
    target = warehouse.table("export")

    manifest_df = export_partition(warehouse, 1, source, target, "20240131")

    def to_local_path(uri):
        return Path(unquote(urlparse(uri).path))

    file_sizes = {
        path: path.stat().st_size
        for path in to_local_path(target.location).rglob("*.orc")
    }
    assert {
        to_local_path(row.file_path): row.size_bytes for row in manifest_df.collect()
    } == file_sizes
    assert rows_of(manifest_df, "db_id", "row_num") == [(None, 1), (0, 1), (3, 2)]
    export_records = rows_of(warehouse.table("exports").read())
    assert export_records == [(3, 4, 3, target.name, "20240131")]


def test_exported_shards_contain_all_partition_rows(spark):
    data_dir = get_data_folder("sf0.001")
    query = f"SELECT {sql.shard_ids()} FROM branch_changes WHERE partition_date = '20240131'"
    expected_counts = Counter(run_sql(data_dir, query)[1])

    shards_df = export_file_manifest(spark, data_dir)

    actual_counts = rows_of(shards_df, "db_id", "table_id", "row_num")
    assert actual_counts == to_sorted_tuples(
        (*shard, count) for shard, count in expected_counts.items()
    )
    assert shards_df.filter(
        "file_num NOT BETWEEN 1 AND row_num OR size_bytes <= 0"
    ).isEmpty()
