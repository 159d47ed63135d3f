"""Archive load logs as files, and use the archive to recover runs missing from the ledger."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, lit, max_by, regexp_extract

from loadbay.plans import RUN_KEY
from loadbay.reports.logs import classify_log_outcomes, summarize_logs
from loadbay.sources.logs import read_log_archive
from loadbay.warehouse import Ledger
from loadbay.workspace import checkpoint

# Matches the end of a run log path: partition date, mode, task id and optional retry suffix.
RUN_LOG_PATTERN = r"([0-9]{8})/([a-z]+)/([1-9][0-9]{0,17})(_retry)?\.log\z"


def archive_logs(logs: DataFrame, root: str) -> None:
    """Write each run's ``log_text`` to ``<root>/<partition_date>/<execute_way>/<name>.log``.

    Spark's writers cannot set output file names, so the executors write the files through Arrow.
    ``root`` must be on storage shared by all executors. Writes are idempotent across task retries.
    """
    relative_path = regexp_extract("log_path", f"(?<![^/]){RUN_LOG_PATTERN}", 0).alias(
        "name"
    )
    files = logs.select(
        relative_path, coalesce("log_text", lit("")).cast("binary")
    ).filter("name <> ''")

    def write_log_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(root)
        for batch in batches:
            for path, content in zip(*batch.to_pydict().values()):
                fs.create_dir(posixpath.dirname(f"{base_path}/{path}"))
                with fs.open_output_stream(f"{base_path}/{path}") as file:
                    file.write(content)
            yield batch.select(["name"])

    files.mapInArrow(write_log_files, "name string").write.mode("append").text(
        f"{root}/_contents"
    )


def recover_runs(ledger: Ledger, root: str, processes: DataFrame) -> DataFrame:
    """Reconstruct runs from the logs under ``root``, and record those missing from the ledger.

    ``processes`` provides the ``engine_name`` and ``exit_code`` for each ``log_path``. A retry log
    takes precedence if present. Returns each run's state, rows read and number of ``log_files``.
    """
    relative_path, partition_date, mode, task_id, retry_suffix = (
        regexp_extract("log_path", f"(?<![^/]){RUN_LOG_PATTERN}", group)
        for group in range(5)
    )
    summaries = summarize_logs(read_log_archive(processes.sparkSession, root))
    files = summaries.withColumn("log_path", relative_path)
    process_metadata = processes.select(
        relative_path.alias("log_path"), "engine_name", "exit_code"
    )
    logs = files.filter("log_path <> ''").join(process_metadata, "log_path", "left")
    runs = checkpoint(
        classify_log_outcomes(logs.withColumn("task_id", task_id.cast("bigint")))
        .groupBy(
            "task_id", partition_date.alias("partition_date"), mode.alias("execute_way")
        )
        .agg(
            max_by("outcome", retry_suffix).alias("executed_state"),
            max_by("rows_read", retry_suffix).alias("numrows"),
            count("*").cast("int").alias("log_files"),
        )
    )
    missing_runs = checkpoint(
        runs.join(ledger.events().select(*RUN_KEY).distinct(), [*RUN_KEY], "left_anti")
    )
    ledger.record(
        missing_runs.withColumn("remark", lit("recovered from the log archive"))
    )
    return runs
