"""Reports parsed from historical load logs. ``logs`` has one row per log file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    when,
    zeroifnull,
)

from loadbay.plans import RunState

# Markers that the load engines log before their row counts, or when the source is empty.
ROWS_READ_MARKER = "读出记录总数:"
ROWS_FAILED_MARKER = "读写失败总数:"
COPY_EMPTY_MARKER = "您尝试读取的文件目录为空"
SPARK_EMPTY_MARKER = "读取数据为空"
ERROR_MARKER = " ERROR "


def extract_load_outcomes(logs: DataFrame) -> DataFrame:
    """Extract the row counts from each log and classify its run as a success or failure."""
    return classify_log_outcomes(summarize_logs(logs))


def summarize_logs(logs: DataFrame) -> DataFrame:
    """Replace ``log_text`` with the row counts and empty-source flags parsed from it.

    Whitespace is removed first because the engines pad their summaries with it.
    """
    log_text = col("log_text")
    metrics = {
        "rows_read": _extract_first_count(log_text, ROWS_READ_MARKER),
        "rows_failed": _extract_first_count(log_text, ROWS_FAILED_MARKER),
        "copy_empty": log_text.contains(COPY_EMPTY_MARKER),
        "spark_empty": log_text.contains(SPARK_EMPTY_MARKER),
    }
    stripped_text = regexp_replace(
        coalesce(log_text, lit("")), r"\p{IsWhite_Space}+", ""
    )
    return (
        logs.withColumn("log_text", stripped_text).withColumns(metrics).drop("log_text")
    )


def classify_log_outcomes(summaries: DataFrame) -> DataFrame:
    """Classify the outcome of each log summary using its ``engine_name`` and ``exit_code``.

    Spark runs are classified by exit code only. Runs on other engines fail if any row failed, and
    otherwise succeed if the exit code is zero or the source was empty.
    """
    is_spark = col("engine_name").eqNullSafe("spark")
    metrics = {
        "rows_failed": when(is_spark, 0).otherwise(col("rows_failed")),
        "source_empty": when(is_spark, col("spark_empty")).otherwise(col("copy_empty")),
    }
    is_exit_ok = col("exit_code").eqNullSafe(0) | (col("source_empty") & ~is_spark)
    is_success = (col("rows_failed") == 0) & is_exit_ok
    outcome = (
        when(is_success, RunState.SUCCESS).otherwise(RunState.FAIL).alias("outcome")
    )
    metrics_df = summaries.withColumns(metrics)
    return metrics_df.select("log_path", "task_id", "rows_read", *metrics, outcome)


def error_signatures(logs: DataFrame) -> DataFrame:
    """Group error lines by their message with numbers masked; count lines, files and tasks."""
    messages = regexp_extract_all(
        "log_text", lit(rf"{ERROR_MARKER}([^\n]*?)(?:\r?\n|\z)")
    )
    return (
        logs.filter(col("log_text").contains(ERROR_MARKER))
        .select("log_path", "task_id", explode(messages).alias("message"))
        .groupBy(regexp_replace("message", "[0-9]+", "#").alias("signature"))
        .agg(
            count("*").alias("error_lines"),
            count_distinct("log_path").alias("log_files"),
            count_distinct("task_id").alias("tasks"),
        )
    )


def _extract_first_count(log_text: Column, marker: str) -> Column:
    digits = nullif(regexp_extract(log_text, f"{marker}([0-9]+)", 1), lit(""))
    return zeroifnull(digits.try_cast("bigint"))
