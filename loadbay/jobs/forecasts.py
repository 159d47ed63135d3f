"""Predict load durations and failures from the run history in the ledger.

Fitted models are stored as small tables. Scoring uses native column expressions, so no Python runs
on the executors.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    regr_slope,
    try_divide,
    when,
    zeroifnull,
)

from loadbay.functions.times import parse_load_date, timestamp_ntz_lit
from loadbay.operators.runs import in_state, run_seconds, successful_runs_with_duration
from loadbay.plans import RUN_KEY, LoadMode, RunState
from loadbay.session import create_single_row_df
from loadbay.warehouse import Table
from loadbay.workspace import checkpoint

log = logging.getLogger(__name__)

_FEATURES = ("task_odds", "recent_odds", "project_odds", "failed_last_time")
_PRIOR_FAILURE_SHARE = 0.1
_PRIOR_LOADS = 4
_RECENT_LOADS = 7
_SCORE_DECIMALS = 4


def predict_durations(
    runs: DataFrame, tasks: DataFrame, train_before: datetime, model: Table
) -> DataFrame:
    """Fit and store a per-project linear regression of duration on row count, and score later runs.

    The intercept is the project's startup time and the slope is its seconds per row. If all of a
    project's training runs have the same row count, the prediction is their mean duration. If it
    has no training runs, the prediction is null.
    """
    runs_with_counts = successful_runs_with_duration(runs, tasks).filter(
        col("numrows").isNotNull()
    )
    is_training = col("started_at") < timestamp_ntz_lit(train_before)
    seconds = run_seconds()
    row_count = col("numrows")
    slope = when(
        F.min(row_count) < F.max(row_count), regr_slope(seconds, row_count)
    ).otherwise(0.0)
    coefficients = (
        runs_with_counts.filter(is_training)
        .groupBy("project_id")
        .agg(
            (avg(seconds) - slope * avg(row_count)).alias("intercept"),
            slope.alias("slope"),
            count("*").alias("training_runs"),
        )
    )
    model.create(coefficients.schema).overwrite(coefficients)

    prediction = (col("intercept") + col("slope") * row_count).alias(
        "predicted_seconds"
    )
    return (
        runs_with_counts.filter(~is_training)
        .join(model.read(), "project_id", "left")
        .select(
            *RUN_KEY,
            "project_id",
            "numrows",
            seconds.alias("actual_seconds"),
            prediction,
        )
    )


def predict_failures(
    events: DataFrame, tasks: DataFrame, train_through: str, model: Table
) -> DataFrame:
    """Train on daily loads through ``train_through`` and predict the failure ``risk`` of the rest.

    The model is a logistic regression on features available before a load starts. ``model`` stores
    its weights, along with the holdout ROC AUC of both the model and the baseline, which is the
    task's unsmoothed historical failure rate.

    If the training data has fewer than two classes, no model can be fitted. The stored model then
    has ``is_fitted`` false and null weights, and ``risk`` is the task's smoothed failure rate.
    """
    is_training = col("partition_date") <= train_through
    features_df = checkpoint(build_failure_features(events, tasks))
    weights = _fit_weights(features_df.filter(is_training))
    log_odds = sum(
        col(name) * weight for name, weight in (weights or {"task_odds": 1}).items()
    )
    risk = F.round(1 / (1 + exp(-log_odds)), _SCORE_DECIMALS)
    scored_df = features_df.filter(~is_training).withColumn("risk", risk)

    auc = compute_roc_auc(scored_df, "failed", ["risk", "baseline"])
    log.info(
        "area under the ROC curve: model %s, baseline %s", auc["risk"], auc["baseline"]
    )
    model_values = dict.fromkeys(["intercept", *_FEATURES]) | (weights or {})
    model_values |= {"model_auc": auc["risk"], "baseline_auc": auc["baseline"]}
    model.create(
        ", ".join(["is_fitted boolean", *(f"{name} double" for name in model_values)])
    )
    model.overwrite(
        create_single_row_df(model.spark, is_fitted=bool(weights), **model_values)
    )
    return scored_df.select("task_id", "partition_date", "failed", "risk")


def build_failure_features(events: DataFrame, tasks: DataFrame) -> DataFrame:
    """Build features for each daily load from its task's and project's loads on earlier dates.

    Both windows run over one row per calendar day, regardless of how many tasks a project has.
    """
    loads = (
        events.filter(col("execute_way") == LoadMode.DAILY)
        .filter(parse_load_date(col("partition_date")).isNotNull())
        .groupBy("task_id", "partition_date")
        .agg(bool_or(in_state(RunState.FAIL)).alias("failed"))
        .join(tasks.select("task_id", "project_id"), "task_id", "left")
    )
    project_window = _prior_days_window("project_id")
    task_window = _prior_days_window("task_id")
    project_failure_rate = _smoothed_failure_rate(
        F.sum("failures").over(project_window),
        F.sum("loads").over(project_window),
        _PRIOR_FAILURE_SHARE,
    )
    project_rates_df = (
        loads.groupBy("project_id", "partition_date")
        .agg(count_if("failed").alias("failures"), count("*").alias("loads"))
        .select(
            "project_id", "partition_date", project_failure_rate.alias("project_share")
        )
    )

    prior = coalesce("project_share", lit(_PRIOR_FAILURE_SHARE))
    failure_count = count_if("failed")
    load_count = count("*")
    recent_window = task_window.rowsBetween(-_RECENT_LOADS, -1)
    previous_load_window = task_window.rowsBetween(-1, -1)
    return loads.join(
        project_rates_df, ["project_id", "partition_date"], "left"
    ).select(
        "task_id",
        "partition_date",
        "failed",
        zeroifnull(
            try_divide(failure_count.over(task_window), load_count.over(task_window))
        ).alias("baseline"),
        lit(1.0).alias("intercept"),
        _log_odds(
            _smoothed_failure_rate(
                failure_count.over(task_window), load_count.over(task_window), prior
            )
        ).alias("task_odds"),
        _log_odds(
            _smoothed_failure_rate(
                failure_count.over(recent_window), load_count.over(recent_window), prior
            )
        ).alias("recent_odds"),
        _log_odds(prior).alias("project_odds"),
        failure_count.over(previous_load_window)
        .cast("double")
        .alias("failed_last_time"),
    )


def compute_roc_auc(
    scored_df: DataFrame, label_column: str, score_columns: list[str]
) -> dict[str, float | None]:
    """Return the ROC AUC of each score column, counting tied pairs as 0.5.

    Scores lie between 0 and 1 and are rounded to four decimals, which bounds the size of the
    ranking window. The AUC is ``None`` unless both classes are present.
    """
    positive_count = col("positive")
    negative_count = col("negative")
    cumulative_negatives = F.sum(negative_count).over(
        Window.partitionBy("name").orderBy("score")
    )
    auc_df = (
        scored_df.unpivot(label_column, score_columns, "name", "score")
        .groupBy("name", F.round("score", _SCORE_DECIMALS).alias("score"))
        .agg(
            count_if(label_column).alias("positive"),
            count_if(~col(label_column)).alias("negative"),
        )
        .withColumn(
            "wins", positive_count * (cumulative_negatives - negative_count / 2)
        )
        .groupBy("name")
        .agg(
            try_divide(
                F.sum("wins"),
                F.sum(positive_count).cast("double") * F.sum(negative_count),
            )
        )
    )
    return dict.fromkeys(score_columns) | dict(auc_df.collect())


def _fit_weights(training_df: DataFrame) -> dict[str, float] | None:
    """Fit a regularised logistic regression and return its weights.

    Returns ``None`` if there are fewer than two classes, as no finite solution exists.
    """
    if training_df.select("failed").distinct().count() < 2:
        return None
    assembled_df = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(training_df)
    labelled_df = assembled_df.select(
        "features", col("failed").cast("double").alias("label")
    )
    lr_model = LogisticRegression(regParam=0.001, tol=1e-8).fit(labelled_df)
    weights = {
        "intercept": lr_model.intercept,
        **dict(zip(_FEATURES, lr_model.coefficients)),
    }
    # Round off floating-point noise from the nondeterministic summation order across Spark tasks.
    return {name: round(float(weight), 6) for name, weight in weights.items()}


def _prior_days_window(partition_key: str) -> WindowSpec:
    date_window = Window.partitionBy(partition_key).orderBy("partition_date")
    return date_window.rowsBetween(Window.unboundedPreceding, -1)


def _smoothed_failure_rate(
    failure_count: Column, load_count: Column, prior: Column | float
) -> Column:
    """Return the failure rate smoothed towards ``prior``, whose weight shrinks with more loads."""
    return (zeroifnull(failure_count) + prior * _PRIOR_LOADS) / (
        zeroifnull(load_count) + _PRIOR_LOADS
    )


def _log_odds(probability: Column) -> Column:
    return F.log(probability / (1 - probability))
