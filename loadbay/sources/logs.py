"""Reader for archived load logs."""

from __future__ import annotations

from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    regexp_replace,
    split,
    try_element_at,
)


def read_log_archive(spark: SparkSession, root: str) -> DataFrame:
    """Read each ``<root>/<partition_date>/<execute_way>/<name>.log`` file as a single row.

    To determine run outcomes, join the result to a dataset with each run's ``engine_name`` and
    ``exit_code``. Invalid UTF-8 bytes are replaced so that corrupt logs can still be read.
    """
    files = spark.read.load(
        root, "binaryFile", pathGlobFilter="*.log", recursiveFileLookup=True
    )
    # Spark skips empty files when scanning, so recover their paths from the file listing.
    file_listing = pa.table(
        {"path": pa.array([unquote(uri) for uri in files.inputFiles()], pa.string())}
    )
    normalized_path = regexp_replace("path", "^[^/]*:/+", "").alias("place")
    listed_files = spark.createDataFrame(file_listing).select("path", normalized_path)
    empty_files = listed_files.join(
        files.select(normalized_path), "place", "left_anti"
    ).select("path", lit(b""))
    path_parts = split("path", "/")
    all_files = files.select("path", "content").union(empty_files)
    return all_files.select(
        col("path").alias("log_path"),
        try_element_at(path_parts, lit(-3)).alias("partition_date"),
        try_element_at(path_parts, lit(-2)).alias("execute_way"),
        make_valid_utf8(col("content").cast("string")).alias("log_text"),
    )
