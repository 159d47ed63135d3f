"""Run nightly tasks of all types in dependency order.

Tasks whose dependencies are satisfied form a wave, which is loaded as one batch. The number of
Spark jobs therefore grows with the depth of the dependency graph, not with the number of tasks.
"""

from __future__ import annotations

import logging
from contextlib import suppress
from itertools import count

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat_ws,
    exists,
    explode,
    expr,
    lit,
    nullif,
    struct,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import DataType

from loadbay.functions.arrays import null_safe_contains
from loadbay.functions.dialects import DIALECTS, WAREHOUSE
from loadbay.functions.names import normalized
from loadbay.functions.text import parse_text
from loadbay.jobs import fleet
from loadbay.operators import record_rules
from loadbay.operators.evaluation import with_pushdown_barrier
from loadbay.operators.rejects import REJECT_REASON, SOURCE_RECORD
from loadbay.operators.tasks import (
    active_tasks,
    join_source_rows_to_runs,
    target_column_name,
    with_renames,
    with_window_bounds,
)
from loadbay.plans import PARTITION_COLUMN, RUN_KEY, LoadMode, LoadWindow, RunState
from loadbay.warehouse import RunStore, Warehouse
from loadbay.warehouse.records import TABLE_KEY_COLUMNS, RecordStore
from loadbay.workspace import checkpoint

log = logging.getLogger(__name__)

COLLECTION, SEARCH_INDEX = "mongo", "es"
SOURCE_TYPES = (*DIALECTS, COLLECTION, SEARCH_INDEX)

_TARGET = ("target_type", "target_db", "target_table")
_SETTINGS = (
    *fleet.RUN_SETTINGS,
    *fleet.SOURCE_SETTINGS,
    *_TARGET,
    *(
        "source_type",
        "not_before",
        "not_after",
        "upstream_task_id",
        "is_delete",
        "key_columns",
    ),
    *(
        "target_columns",
        "exclude_columns",
        "renames",
        "sync_time_column",
        "partition_column",
    ),
)


class NightlySync:
    """Syncs one load window from the origin tables through the task dependency graph.

    ``origins`` holds the records of the tables that no task writes, and ``store`` holds the target
    tables. A task starts once its upstream task and every other active task that writes its source
    have succeeded, so it always reads that night's complete source data.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        origins: DataFrame,
        store: RecordStore,
        window: LoadWindow,
        retries: int = 2,
    ) -> None:
        self._warehouse = warehouse
        self._ledger = warehouse.ledger
        self._origins = origins
        self._store = store
        self._window = window
        self._folder = {
            "partition_date": window.partition_date,
            "execute_way": window.mode.value,
        }
        self._retries = retries

    def run(
        self, projects: DataFrame, tasks: DataFrame, settings: DataFrame
    ) -> DataFrame:
        """Run the active tasks and return each one's wave, outcome, row counts and remark.

        ``settings`` provides each task's key, delete flag and column lists. Tasks that already
        succeeded are skipped, so a restart resumes where the last invocation stopped. Invalid
        settings or rows that don't match the target schema fail only the affected task, and those
        rows are quarantined. Its downstream tasks are left waiting, as are tasks in a dependency
        cycle. A wave that exhausts its retries is recorded as failed and the error is raised.
        """
        configured_tasks = active_tasks(tasks, projects).join(
            settings, "task_id", "left"
        )
        target_types = _target_types(configured_tasks)
        plan = checkpoint(self._plan(configured_tasks, target_types))
        eligible_runs = plan.filter(col("earlier").isNull() & col("problem").isNull())
        # Remove rows from previous attempts, which may have been written under a different wave.
        self._rows_of().remove(eligible_runs)
        inputs = checkpoint(self._inputs(plan))
        transformer = _RowTransformer(self._window, target_types)

        finished_runs = checkpoint(
            fleet.get_succeeded_runs(self._ledger, self._window).select(
                "task_id",
                lit(None).cast("int").alias("wave"),
                "numrows",
                lit(0).alias("failed_rows"),
            )
        )
        for wave in count():
            ready_runs = checkpoint(
                _get_ready_runs(eligible_runs, plan, inputs, finished_runs).withColumn(
                    "wave", lit(wave)
                )
            )
            if ready_runs.isEmpty():
                break
            runs_with_counts = self._run_wave(
                ready_runs, transformer.of(self._read(ready_runs, inputs)), wave
            )
            finished_runs = checkpoint(
                finished_runs.union(runs_with_counts.select(*finished_runs.columns))
            )

        stored_df = self._store.rows.read(self._folder).withColumn(
            SOURCE_RECORD, struct("task_id", "record")
        )
        self._warehouse.quarantine.put(
            stored_df, "-".join(["night", *self._folder.values()])
        )
        return self._outcomes(plan.join(finished_runs, "task_id", "left"))

    def _plan(self, tasks: DataFrame, target_types: dict[str, DataType]) -> DataFrame:
        """Build runs with their bounds, settings error (``problem``) and ``earlier`` success."""
        runs = with_renames(with_window_bounds(fleet.build_runs(tasks, self._window)))
        source_type = col("source_type")
        microsecond = expr("INTERVAL 1 MICROSECOND")
        # The window end is exclusive for collections, and the start is exclusive for search indexes.
        is_index, is_collection = (
            (source_type == endpoint_type).cast("int")
            for endpoint_type in (SEARCH_INDEX, COLLECTION)
        )
        end_offset = is_index if self._window.mode is LoadMode.FULL else -is_collection
        runs = runs.withColumns(
            {
                "update_column": normalized(coalesce("update_column", lit(""))),
                "not_before": col("not_before") + microsecond * is_index,
                "not_after": col("not_after") + microsecond * end_offset,
            }
        )
        planned_runs = runs.select(
            *_SETTINGS, _settings_error(list(target_types)).alias("problem")
        )
        return fleet.with_earlier_success(planned_runs, self._ledger, self._window)

    def _inputs(self, plan: DataFrame) -> DataFrame:
        """List the physical tables each task reads: origins, and existing or planned targets."""
        targets = (
            self._store.loads.read()
            .select(*TABLE_KEY_COLUMNS)
            .union(plan.select(*_TARGET))
        )
        tables = targets.withColumn("is_origin", lit(False)).union(
            self._origins.select(*TABLE_KEY_COLUMNS, lit(True))
        )
        task_sources = plan.select(
            "task_id", *fleet.SOURCE_SETTINGS, _source_endpoint()
        )
        matched_df = join_source_rows_to_runs(
            checkpoint(tables.distinct()), task_sources, ["endpoint_type"]
        )
        return matched_df.select("run.task_id", *TABLE_KEY_COLUMNS, "is_origin")

    def _read(self, runs: DataFrame, inputs: DataFrame) -> DataFrame:
        """Join each ``run`` to every ``record`` of its source, scanning origins only if needed."""
        runs = runs.select(*_SETTINGS, _source_endpoint())
        run_inputs = inputs.join(
            runs.select("task_id", struct("*").alias("run")), "task_id"
        )
        origin_flags = {
            row.is_origin for row in run_inputs.select("is_origin").distinct().collect()
        }
        partition_date = try_element_at("record", lit(PARTITION_COLUMN)).alias(
            PARTITION_COLUMN
        )
        origins = self._origins.filter(lit(True in origin_flags))
        run_records = join_source_rows_to_runs(origins, runs, ["endpoint_type"]).select(
            "run", "record", partition_date
        )
        if False in origin_flags:
            store_inputs = run_inputs.filter("NOT is_origin").withColumnRenamed(
                "task_id", "reader"
            )
            stored_records = self._store.records(store_inputs, per=["reader"])
            run_records = run_records.union(
                stored_records.select("run", "record", PARTITION_COLUMN)
            )
        return run_records

    def _run_wave(self, runs: DataFrame, df: DataFrame, wave: int) -> DataFrame:
        for _ in range(self._retries):
            try:
                return self._load(runs, df, wave)
            except (Py4JError, PySparkException):
                log.warning("wave %s failed and is tried again", wave, exc_info=True)
        return self._load(runs, df, wave)

    def _load(self, runs: DataFrame, df: DataFrame, wave: int) -> DataFrame:
        loaded_at = self._ledger.now()
        with self._ledger.attempts(runs) as started_runs:
            runs_with_counts = self._rows_of(wave=wave).store(
                started_runs, df.withColumn("loaded_at", loaded_at)
            )
            load_metadata = {
                **dict(zip(TABLE_KEY_COLUMNS, map(col, _TARGET))),
                "loaded_at": loaded_at,
                "update_column": target_column_name(
                    col("update_column"), col("renames")
                ),
                "is_delete": col("is_delete") & (col("numrows") > col("failed_rows")),
            }
            self._store.loads.append(runs_with_counts.withColumns(load_metadata))
            self._ledger.finish(runs_with_counts)
        return runs_with_counts

    def _outcomes(self, runs: DataFrame) -> DataFrame:
        has_run = col("wave").isNotNull()
        has_failed_rows = col("failed_rows") > 0
        decisions = fleet.with_run_decisions(
            runs, ~has_run & col("problem").isNull(), col("problem")
        )
        fleet.record_decisions(self._ledger, decisions, self._window)
        outcome = when(has_failed_rows, RunState.FAIL).otherwise(RunState.SUCCESS)
        return decisions.select(
            "task_id",
            "wave",
            coalesce("outcome", outcome).alias("outcome"),
            "numrows",
            "failed_rows",
            coalesce("remark", when(has_failed_rows, "rows were quarantined")).alias(
                "remark"
            ),
        )

    def _rows_of(self, **partition_spec: int) -> RunStore:
        return RunStore(
            self._store.rows,
            {k: [v] for k, v in (self._folder | partition_spec).items()},
        )


class _RowTransformer:
    """Transforms source records into record store rows, building the large expressions once."""

    def __init__(self, window: LoadWindow, target_types: dict[str, DataType]) -> None:
        record = col("record")
        run = col("run")
        aligned = col("aligned")
        self._is_read = record_rules.is_selected_by_run(
            record, run, col(PARTITION_COLUMN)
        )
        self._aligned = record_rules.typed(
            record_rules.conform_record(record, run, window), run, target_types
        )
        key = record_rules.key_values(aligned["record"], run)
        reject_reasons = concat_ws(
            "; ",
            aligned["misfits"],
            when(exists(key, lambda part: part.isNull()), "the key is null"),
            when(
                record_rules.lacks_update_column(record, run), "it has no update column"
            ),
        )
        self._columns = [
            *(
                run[setting].alias(name)
                for setting, name in zip(_TARGET, TABLE_KEY_COLUMNS)
            ),
            when(reject_reasons == "", aligned["record"])
            .otherwise(record)
            .alias("record"),
            to_json(key).alias("row_key"),
            record_rules.update_time(record, run).alias("version"),
            nullif(reject_reasons, lit("")).alias(REJECT_REASON),
            *(run[name].alias(name) for name in RUN_KEY),
        ]

    def of(self, run_records: DataFrame) -> DataFrame:
        selected_df = run_records.filter(self._is_read)
        return with_pushdown_barrier(selected_df, "aligned", self._aligned).select(
            *self._columns
        )


def _get_ready_runs(
    eligible_runs: DataFrame,
    plan: DataFrame,
    inputs: DataFrame,
    finished_runs: DataFrame,
) -> DataFrame:
    """Return the runs that have not been attempted yet and whose dependencies are satisfied."""
    succeeded_tasks = finished_runs.filter("failed_rows = 0").select("task_id")
    pending_writers = (
        plan.join(succeeded_tasks, "task_id", "left_anti")
        .groupBy(*_TARGET)
        .agg(F.min("task_id"), F.max("task_id"))
        .toDF(*TABLE_KEY_COLUMNS, "first", "last")
    )
    blocked_by_writer = inputs.join(pending_writers, TABLE_KEY_COLUMNS).filter(
        "first <> task_id OR last <> task_id"
    )
    blocked_by_upstream = eligible_runs.filter("upstream_task_id IS NOT NULL").join(
        succeeded_tasks.toDF("upstream_task_id"), "upstream_task_id", "left_anti"
    )
    blocked_tasks = blocked_by_writer.select("task_id").union(
        blocked_by_upstream.select("task_id")
    )
    return eligible_runs.join(
        blocked_tasks.union(finished_runs.select("task_id")), "task_id", "left_anti"
    )


def _source_endpoint() -> Column:
    return col("source_type").alias("endpoint_type")


def _target_types(tasks: DataFrame) -> dict[str, DataType]:
    """Map target type names to Spark types, skipping any invalid or not parseable from text."""
    target_types = {}
    for (type_name,) in (
        tasks.select(explode("target_columns.col_type")).dropna().distinct().collect()
    ):
        with suppress(PySparkException, ValueError):
            data_type = DataType.fromDDL(f"array<{type_name}>").elementType
            parse_text(lit(""), data_type)
            target_types[type_name] = data_type
    return target_types


def _settings_error(known_types: list[str]) -> Column:
    update_column = col("update_column")
    source_names = col("source_columns.col_name")
    needs_update_column = (update_column != "") & (col("source_type") != WAREHOUSE)
    lacks_update_column = (array_size(source_names) > 0) & ~null_safe_contains(
        update_column, source_names
    )
    target_names = col("target_columns.col_name")
    known_types_array = lit(known_types).cast("array<string>")
    is_malformed = exists(
        "target_columns.col_type",
        lambda type_name: ~null_safe_contains(type_name, known_types_array),
    ) | (
        array_size(array_distinct(array_compact(target_names)))
        < array_size(target_names)
    )
    return (
        when(
            ~null_safe_contains(col("source_type"), lit([*SOURCE_TYPES])),
            "unsupported source type",
        )
        .when(
            ~null_safe_contains(col("target_type"), lit([*DIALECTS])),
            "unsupported target type",
        )
        .when(col("tb_first") > col("tb_last"), "the shard range is reversed")
        .when(
            needs_update_column & lacks_update_column,
            "the source has no such update column",
        )
        .when(array_size(target_names) == 0, "the target has no columns")
        .when(is_malformed, "the target's columns are malformed")
    )
