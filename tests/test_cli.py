import json
from pathlib import Path

import pytest

from loadbay import cli
from loadbay.jdbc import Database
from loadbay.task_files import read_task
from tests.support import at, get_data_folder, rows_of

EXAMPLES_DIR = Path(__file__).parent.parent / "examples"


@pytest.fixture
def run(spark, monkeypatch):
    """Return a function that runs a CLI command using the test SparkSession."""
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    return lambda command: cli.main(command.split())


def test_example_tasks_sync_database_shards_to_serving_table(spark, run, monkeypatch):
    database = Database.embedded(spark)
    with database.transaction(spark) as execute:
        for index, suffix in enumerate([*range(16), "other"]):
            table = f'"stay"."booking_{suffix}"'
            execute(f"CREATE TABLE {table} (id INT, amount INT, update_time TIMESTAMP)")
            execute(
                f"INSERT INTO {table} VALUES (1, {index}, '2024-01-31 {index:02}:00:00')"
            )
    monkeypatch.setenv("SOURCE_URL", database.url)
    # Dummy password; the embedded database does not check credentials.
    monkeypatch.setenv("SOURCE_PASSWORD", "unused")
    daily_args = "--warehouse ods --mode daily --partition-date 20240131"

    assert (
        run(f"sync {EXAMPLES_DIR}/publish_bookings.json {daily_args}")
        == cli.EXIT_NOT_READY
    )
    assert run(f"sync {EXAMPLES_DIR}/ingest_bookings.json {daily_args}") == 0
    assert run(f"sync {EXAMPLES_DIR}/publish_bookings.json {daily_args}") == 0

    assert spark.table("ods.bookings").count() == 17
    assert rows_of(spark.table("ods.current_bookings")) == [(1, 16, at("01-31 16:00"))]


def test_snapshot_and_expire(warehouse, frame, run):
    schema = "code string, v int, partition_date string"
    changes = warehouse.table("changes").create(schema)
    target = warehouse.table("layout")
    changes.append(frame(schema, [("3f", 1, "20240101"), ("3f", 2, "20240101")]))
    command = (
        f"snapshot {changes.name} {target.name} --warehouse {warehouse.database} --task-id 1 "
        "--keys code --version-time v --routing-id code --partition-date 20240131 --mode"
    )

    assert run(f"{command} weekly") == cli.EXIT_REFUSED
    assert run(f"{command} full") == 0
    assert run(f"{command} daily") == cli.EXIT_REFUSED
    assert rows_of(target.read()) == [("3f", 2, "20240131", 3, 15)]

    assert run(f"expire --warehouse {warehouse.database} --as-of 2999-01-01") == 0
    assert warehouse.ledger.events().isEmpty()


def test_retry_and_compact(warehouse, frame, run, tmp_path):
    table = warehouse.serving_table("served")
    task_file = tmp_path / "task.json"
    dataset = {"$type": "Dataset", "format": "parquet", "path": str(tmp_path / "late")}
    source = {"$type": "TableSource", "dataset": dataset, "clock": None}
    sink = {"$type": "ServingSink", "table": table.name}
    task_file.write_text(json.dumps({"task_id": 1, "source": source, "sink": sink}))
    task_args = f"{task_file} --warehouse {warehouse.database}"
    for partition_date in ("20240130", "20240131"):
        with pytest.raises(Exception, match="late"):
            run(f"sync {task_args} --mode daily --partition-date {partition_date}")
    assert run(f"retry {task_args}") == cli.EXIT_FAILED

    frame("n int", [(1,)]).write.parquet(dataset["path"])
    assert run(f"retry {task_args}") == run(f"compact {table.name}") == 0
    assert rows_of(table.base.read(), "n") == [(1,), (1,)]


def test_queries_can_be_listed_and_run(spark, run, capsys, tmp_path):
    assert run("list") == 0
    assert "run_status_counts: Count the dashboard's runs" in capsys.readouterr().out

    assert (
        run(
            f"query run_status_counts {get_data_folder('sf0.001')} --output {tmp_path}/out"
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 5


@pytest.mark.parametrize(
    ("source", "message"),
    [
        ('{"$type": "eval"}', "unknown .type 'eval'"),
        ('{"$env": "NOT_SET"}', "NOT_SET is not set"),
    ],
)
def test_read_task_raises_on_unknown_type_or_unset_env_var(tmp_path, source, message):
    (tmp_path / "task.json").write_text(f'{{"task_id": 1, "source": {source}}}')
    with pytest.raises(ValueError, match=message):
        read_task(tmp_path / "task.json")
