"""Validate sketch estimates against exact counts and forecasts against held-out loads."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from random import Random

import pytest

from loadbay.jobs.forecasts import (
    build_failure_features,
    predict_durations,
    predict_failures,
)
from loadbay.operators.runs import current_runs
from loadbay.queries import estimates as queries
from loadbay.queries import sql
from loadbay.queries.tables import SCHEMAS, read
from loadbay.reports.estimates import (
    estimate_partition_cardinality,
    compute_read_splits,
)
from tests.odd_tables import write_edge_case_tables
from tests.support import at, get_data_folder, rows_of, run_sql, collect_sorted_values


@pytest.fixture(scope="module", params=["realistic", "awkward"])
def folder(request, spark, tmp_path_factory):
    if request.param == "realistic":
        return get_data_folder("sf0.1")
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


def assert_is_quantile(value, sorted_values, quantile):
    min_rank = bisect_left(sorted_values, value)
    max_rank = bisect_right(sorted_values, value)
    assert min_rank < max_rank, f"{value} is not among the values"
    assert min_rank <= (quantile + 0.005) * len(sorted_values)
    assert max_rank >= (quantile - 0.005) * len(sorted_values)


def compute_roc_auc(labeled_scores):
    negatives = sorted(score for failed, score in labeled_scores if not failed)
    positives = [score for failed, score in labeled_scores if failed]
    u_statistic = (
        sum(bisect_left(negatives, s) + bisect_right(negatives, s) for s in positives)
        / 2
    )
    return u_statistic / len(positives) / len(negatives)


def test_distinct_key_estimates_are_within_five_percent(spark, folder):
    _, exact_counts = run_sql(
        folder,
        """
        SELECT partition_date, count(*), count(DISTINCT md5_id), count(DISTINCT firm_eid),
            (SELECT count(DISTINCT md5_id) FROM branch_changes
                WHERE partition_date <= c.partition_date)
        FROM branch_changes c GROUP BY 1 ORDER BY 1
        """,
    )
    estimated_counts = rows_of(queries.approx_partition_keys(spark, folder))
    for estimated, exact in zip(estimated_counts, exact_counts, strict=True):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05)


def test_partition_with_only_null_keys_has_zero_cardinality(frame):
    changes = frame(
        "partition_date string, k string", [("1", None), ("2", ""), ("3", None)]
    )
    expected = [("1", 1, 0, 0, 0), ("2", 1, 1, 1, 1), ("3", 1, 0, 0, 1)]
    assert rows_of(estimate_partition_cardinality(changes, "k", "k")) == expected


def test_finds_all_hot_keys_with_counts_within_tolerance(spark, folder):
    hot_keys = queries.approx_hot_keys(spark, folder).collect()
    for name in ("firm_eid", "md5_id"):
        values = [
            value
            for (value,) in run_sql(folder, f"SELECT {name} FROM branch_changes")[1]
        ]
        counts = Counter(value for value in values if value is not None)
        estimates = {
            row.key_value: row.approx_rows for row in hot_keys if row.key_column == name
        }
        assert {
            value for value, n in counts.items() if n >= 0.01 * len(values)
        } <= estimates.keys()
        for value, estimate in estimates.items():
            assert counts[value] >= 0.005 * len(values)
            assert abs(estimate - counts[value]) <= 0.0025 * len(values)


def test_read_splits_are_balanced_with_exact_row_counts(spark, folder):
    statement = "SELECT update_time FROM booking_shards WHERE update_time IS NOT NULL ORDER BY 1"
    times = [time for (time,) in run_sql(folder, statement)[1]]
    splits = rows_of(queries.approx_read_splits(spark, folder))
    assert [split[0] for split in splits] == list(range(1, 16))
    for split_number, boundary, cumulative_rows, total_rows in splits:
        assert_is_quantile(boundary, times, split_number / 16)
        assert (cumulative_rows, total_rows) == (
            bisect_right(times, boundary),
            len(times),
        )


def test_split_boundary_is_exact_beyond_double_precision(frame):
    max_timestamp = datetime(9999, 12, 31, 23, 59, 59, 999_999)
    splits = compute_read_splits(
        frame("t timestamp_ntz", [(max_timestamp,)]), "t", ranges=2
    )
    assert rows_of(splits) == [(1, max_timestamp, 1, 1)]


def test_duration_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    _, exact = run_sql(
        folder,
        f"""
        SELECT project_id, list_sort(list({sql.RUN_SECONDS}))
        FROM {sql.RUNS} JOIN sync_tasks USING (task_id)
        WHERE executed_state = 'success' AND started_at <= finished_at GROUP BY 1 ORDER BY 1
        """,
    )
    estimated = rows_of(queries.approx_run_durations(spark, folder))
    for row, (project_id, durations) in zip(estimated, exact, strict=True):
        assert row[:2] == (project_id, len(durations))
        for value, quantile in zip(row[2:], (0.5, 0.95, 0.99), strict=True):
            assert_is_quantile(value, durations, quantile)


def test_duration_model_trains_only_on_runs_before_cutoff(warehouse, frame):
    loads = [
        (1, "01-01", 10, 25),
        (1, "01-02", 30, 65),
        (1, "02-02", 100, 9999),
        (2, "01-01", 5, 10),
        (2, "01-02", 5, 20),
        (2, "02-02", 100, 1),
        (3, "02-02", 100, 1),
    ]
    events = frame(
        SCHEMAS["run_events"],
        [
            (n, task_id, day, "update", "success", row_count, None, None)
            + (at(day), at(day) + timedelta(seconds=duration))
            for n, (task_id, day, row_count, duration) in enumerate(loads)
        ],
    )
    tasks = frame("task_id bigint, project_id bigint", [(n, n) for n in (1, 2, 3)])
    model = warehouse.table("model")

    scored = predict_durations(current_runs(events), tasks, at("02-01"), model)

    assert rows_of(model.read()) == [(1, 5.0, 2.0, 2), (2, 15.0, 0.0, 2)]
    assert rows_of(scored, "project_id", "predicted_seconds") == [
        (1, 205.0),
        (2, 15.0),
        (3, None),
    ]


def test_failure_model_outperforms_baseline_on_held_out_loads(spark, warehouse):
    folder = get_data_folder("sf0.1")
    model = warehouse.table("model")
    _, loads = run_sql(
        folder,
        f"""
        SELECT task_id, partition_date, bool_or(executed_state = 'fail') FROM run_events
        WHERE execute_way = 'update' AND {sql.LOAD_DAY} IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
        """,
    )
    history, baseline = defaultdict(list), {}
    for task_id, day, failed in loads:
        if day > "20240131":
            baseline[task_id, day, failed] = sum(history[task_id]) / max(
                len(history[task_id]), 1
            )
        history[task_id].append(failed)

    events, tasks = (read(spark, folder, name) for name in ("run_events", "sync_tasks"))
    scored = rows_of(predict_failures(events, tasks, "20240131", model))

    assert [row[:3] for row in scored] == list(baseline)
    model_auc = compute_roc_auc([row[2:] for row in scored])
    baseline_auc = compute_roc_auc(
        [(load[2], score) for load, score in baseline.items()]
    )
    assert model_auc > baseline_auc
    [reported_aucs] = rows_of(model.read(), "model_auc", "baseline_auc")
    assert reported_aucs == pytest.approx((model_auc, baseline_auc))


def test_failure_risk_has_no_target_leakage(warehouse, frame):
    rng = Random(3)
    partition_dates = [
        f"{date(2024, 1, 12) + timedelta(days):%Y%m%d}" for days in range(21)
    ]
    history = [
        (
            0,
            task_id,
            day,
            "update",
            "fail" if rng.random() < task_id / 25 else "success",
        )
        for task_id in range(20)
        for day in partition_dates[:-1]
    ]
    tasks = frame("task_id bigint, project_id bigint", [(n, n % 3) for n in range(15)])

    def predict_with_outcome(state):
        holdout = [
            (0, task_id, partition_dates[-1], "update", state) for task_id in range(21)
        ]
        events = frame(SCHEMAS["run_events"], history + holdout)
        return predict_failures(
            events, tasks, partition_dates[-2], warehouse.table(state)
        )

    success_df = predict_with_outcome("success")
    failure_df = predict_with_outcome("fail")
    assert rows_of(success_df, "task_id", "risk") == rows_of(
        failure_df, "task_id", "risk"
    )
    assert all(0 < risk < 1 for risk in collect_sorted_values(success_df, "risk"))


@pytest.mark.parametrize("train_through", ["20240131", "20240103", "20230101"])
def test_failure_model_fits_small_samples_only_when_both_classes_are_present(
    spark, warehouse, train_through
):
    events, tasks = (
        read(spark, get_data_folder("sf0.001"), name)
        for name in ("run_events", "sync_tasks")
    )
    features = build_failure_features(events, tasks).filter(
        f"partition_date <= '{train_through}'"
    )
    predict_failures(events, tasks, train_through, warehouse.table("model"))
    model = warehouse.table("model").read().first()
    has_both_classes = len(set(collect_sorted_values(features, "failed"))) == 2
    assert model.is_fitted == has_both_classes == (model.intercept is not None)
    assert model.is_fitted or train_through != "20240131"
    if model.is_fitted:
        # With an unregularized intercept, the fitted probabilities sum to the number of failures.
        names = model.__fields__[1:-2]
        rows = features.collect()
        probabilities = [
            1 / (1 + math.exp(-sum(model[name] * row[name] for name in names)))
            for row in rows
        ]
        assert sum(probabilities) == pytest.approx(
            sum(row.failed for row in rows), abs=0.01
        )
