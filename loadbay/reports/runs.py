"""Reports for the operations dashboard. ``runs`` is always the output of ``current_runs``."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from loadbay.functions.names import ascii_lower
from loadbay.functions.times import seconds_between, timestamp_ntz_lit
from loadbay.operators.ordering import add_row_numbers, get_page
from loadbay.operators.runs import in_state, run_seconds
from loadbay.plans import RUN_KEY, RunState
from loadbay.plans.window import ONE_DAY

# Display label for each run state; the dashboard shows ``process`` as ``running``.
STATE_LABELS = {state: state.name.lower() for state in RunState}
PAGE_SIZE = 100


@dataclass(frozen=True)
class RunFilter:
    """Filter criteria for the run list. Unset fields are ignored.

    ``created_from`` and ``created_through`` are inclusive ISO dates. Every space-separated term in
    ``search`` must appear in the task name, task ID or partition date, ignoring ASCII case.
    ``project_name`` and ``search`` require the columns added by :func:`enrich_runs`.
    """

    created_from: str | None = None
    created_through: str | None = None
    project_name: str | None = None
    modes: Sequence[str] = ()
    states: Sequence[str] = ()
    partition_dates: Sequence[str] = ()
    search: str = ""

    def apply(self, runs: DataFrame) -> DataFrame:
        """Return the matching runs. A malformed date raises an error instead of being ignored."""
        for condition in self._conditions():
            runs = runs.filter(condition)
        return runs

    def _conditions(self) -> Iterator[Column]:
        if self.created_from:
            yield col("created_at") >= timestamp_ntz_lit(
                date.fromisoformat(self.created_from)
            )
        if self.created_through:
            end_exclusive = date.fromisoformat(self.created_through) + ONE_DAY
            yield col("created_at") < timestamp_ntz_lit(end_exclusive)
        if self.project_name is not None:
            yield col("project_name") == self.project_name
        allowed_values = {
            "execute_way": self.modes,
            "executed_state": self.states,
            "partition_date": self.partition_dates,
        }
        yield from (
            col(name).isin(*values) for name, values in allowed_values.items() if values
        )
        # Search terms contain no spaces, so a match cannot span two concatenated fields.
        searchable_text = ascii_lower(
            concat_ws(" ", "task_name", "task_id", "partition_date")
        )
        for term in filter(None, self.search.split(" ")):
            yield searchable_text.contains(ascii_lower(lit(term)))


def enrich_runs(runs: DataFrame, tasks: DataFrame, projects: DataFrame) -> DataFrame:
    """Add lineage path, duration, task and project details to each run.

    Runs with no matching task or project are dropped.
    """
    table_names = (
        concat_ws(".", f"{side}_db", f"{side}_table") for side in ("source", "target")
    )
    lineage_path = concat_ws(" → ", *table_names)
    task_details = tasks.select(
        "task_id", "project_id", "task_name", lineage_path.alias("lineage_path")
    ).join(projects.select("project_id", "project_name", "tenant_name"), "project_id")
    return runs.join(task_details, "task_id").withColumn(
        "duration_seconds", run_seconds()
    )


def list_runs(runs: DataFrame) -> DataFrame:
    """Add a 1-based ``list_position`` row number to the runs, newest first."""
    return add_row_numbers(runs, _newest_first(), "list_position")


def recent_runs(runs: DataFrame, number: int, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return one page of runs, newest first, without computing row numbers for later pages."""
    return get_page(runs, _newest_first(), number, page_size, "list_position")


def status_counts(runs: DataFrame) -> DataFrame:
    """Return one row for each of the five states, with its run count and share of their total."""
    total = sum(col(f"n_{label}") for label in STATE_LABELS.values())
    state_structs = [
        struct(
            lit(label).alias("run_state"),
            col(f"n_{label}").alias("runs"),
            try_divide(col(f"n_{label}"), total).alias("state_share"),
        )
        for label in STATE_LABELS.values()
    ]
    return runs.agg(*_state_counts()).select(inline(array(*state_structs)))


def project_stats(enriched_runs: DataFrame) -> DataFrame:
    """Return run counts by state and mean duration per project. Same-named projects are merged."""
    return enriched_runs.groupBy("project_name").agg(
        *_state_counts(),
        count("*").alias("n_total"),
        avg(run_seconds()).alias("avg_seconds"),
    )


def daily_stats(runs: DataFrame) -> DataFrame:
    """Return the run count and mean duration, grouped by the date of each run's latest event."""
    return runs.groupBy(col("updated_at").cast("date").alias("run_day")).agg(
        count("*").alias("runs"), avg(run_seconds()).alias("avg_seconds")
    )


def project_health(
    projects: DataFrame, tasks: DataFrame, runs: DataFrame, run_date: str
) -> DataFrame:
    """Return each active project's health based on the runs created on ``run_date``, an ISO date.

    ``verdict`` is ``complete`` if there are at least as many successful runs as active tasks.
    Otherwise it is the first match of ``running_or_failed``, ``stopped``, ``not_run`` and
    ``partial``.
    """
    elapsed_seconds = seconds_between(F.min("created_at"), F.max("updated_at")).cast(
        "bigint"
    )
    run_stats = (
        RunFilter(created_from=run_date, created_through=run_date)
        .apply(runs)
        .join(tasks.select("task_id", "project_id"), "task_id")
        .groupBy("project_id")
        .agg(*_state_counts(), elapsed_seconds.alias("elapsed_seconds"))
    )
    active_task_counts = tasks.groupBy("project_id").agg(
        count_if("is_active").alias("active_tasks")
    )
    count_columns = [*(f"n_{label}" for label in STATE_LABELS.values()), "active_tasks"]
    health_status = (
        when(col("n_success") >= col("active_tasks"), "complete")
        .when(col("n_running") + col("n_fail") > 0, "running_or_failed")
        .when(col("n_stop") > 0, "stopped")
        .when(col("elapsed_seconds").isNull(), "not_run")
        .otherwise("partial")
    )
    return (
        projects.filter("is_active")
        .join(run_stats, "project_id", "left")
        .join(active_task_counts, "project_id", "left")
        .fillna(0, count_columns)
        .select(
            "project_id",
            "project_name",
            *count_columns,
            "elapsed_seconds",
            health_status.alias("verdict"),
        )
    )


def _newest_first() -> list[Column]:
    return [desc("created_at"), desc("updated_at"), *map(asc_nulls_first, RUN_KEY)]


def _state_counts() -> list[Column]:
    return [
        count_if(in_state(state)).alias(f"n_{label}")
        for state, label in STATE_LABELS.items()
    ]
