"""Tests for dependency probes, shard folders and the log archive. The logs are synthetic."""

import pytest
from pyspark.sql.functions import col, lit

from loadbay import LoadWindow
from loadbay.jobs.recovery import archive_logs, recover_runs
from loadbay.queries.schedule import probe_dependencies
from loadbay.queries.tables import SCHEMAS
from loadbay.reports.probes import probe_loads
from loadbay.sources import PrefixedFolders
from tests.support import get_data_folder, get_physical_plan, rows_of

LOADS_SCHEMA = f"{SCHEMAS['sync_tasks']}, partition_date string, execute_way string"


def test_first_probe_column_determines_readiness(frame):
    loads = frame(
        LOADS_SCHEMA,
        [{"task_id": n, "partition_date": "d", "execute_way": "w"} for n in range(4)],
    )
    template = (
        "SELECT :task_id - 1, ':source_db {}' FROM range(1) WHERE :task_id > 0 -- :why;"
    )
    probe_results = probe_loads(loads, template, has_probe=col("task_id") < 3)
    expected = [(0, None, False), (1, 0, False), (2, 1, True), (3, None, True)]
    assert rows_of(probe_results, "task_id", "probe_value", "is_ready") == expected


@pytest.mark.parametrize("template", [" \n", "SELECT :password"])
def test_rejects_invalid_probe_template(frame, template):
    with pytest.raises(ValueError, match="probe"):
        probe_loads(frame(LOADS_SCHEMA), template, lit(True))


def test_default_probe_uses_equi_joins(spark):
    plan = get_physical_plan(probe_dependencies(spark, get_data_folder("sf0.001")))
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert plan.count("run_events.parquet]") == 1


def test_shard_folders_are_found_by_prefix(spark, frame, tmp_path):
    paths = [
        "stay.db/booking",
        "stay.db/booking_a+ b%20",
        "stay.db/Booking",
        "stay_2.db/booking",
    ]
    for index, path in enumerate(paths):
        frame("n int", [(index,)]).write.orc(str(tmp_path / path))
    window = LoadWindow.daily("20240131")
    shards_df = PrefixedFolders(str(tmp_path), "stay", "booking", "n int").read(
        spark, window
    )
    assert rows_of(shards_df) == [
        (0, "stay", "booking"),
        (1, "stay", "booking_a+ b%20"),
    ]
    assert (
        rows_of(
            PrefixedFolders(str(tmp_path), "sta?", "booking", "n int").read(
                spark, window
            )
        )
        == []
    )


def test_recovery_from_log_archive_is_idempotent(warehouse, frame, tmp_path):
    logs = frame(
        SCHEMAS["load_logs"],
        [
            ("logs/20231201/update/7.log", 7, "copy", 1, None),
            ("logs/20231201/update/7_retry.log", 7, "copy", 0, "读出记录总数: 12"),
            ("logs/20231201/all/8.log", 8, "spark", None, ""),
            ("logs/../9.log", 9, "copy", 0, ""),
        ],
    )
    archive_root = str(tmp_path / "log archive")
    archive_logs(logs, archive_root)
    for _ in range(2):
        assert rows_of(recover_runs(warehouse.ledger, archive_root, logs)) == [
            (7, "20231201", "update", "success", 12, 2),
            (8, "20231201", "all", "fail", 0, 1),
        ]
    states = rows_of(warehouse.ledger.events(), "task_id", "executed_state")
    assert states == [(7, "success"), (8, "fail")]
