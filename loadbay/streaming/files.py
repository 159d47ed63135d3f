"""Landing folder source and helpers for running streams with the available-now trigger."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

_RECURSIVE_LOOKUP_OPTIONS = {"recursiveFileLookup": "true"}


@dataclass(frozen=True)
class LandingFolder:
    """A recursively scanned directory where producers place fully written files.

    ``files_per_batch`` limits the number of files in each micro-batch.
    """

    path: str
    schema: StructType | str
    format: str = "parquet"
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame that reads each new file once."""
        options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return spark.readStream.load(
            self.path, self.format, self.schema, **_RECURSIVE_LOOKUP_OPTIONS, **options
        )

    def count_files(self, spark: SparkSession) -> int:
        """Count the files currently in the landing folder."""
        return len(
            spark.read.load(
                self.path, self.format, self.schema, **_RECURSIVE_LOOKUP_OPTIONS
            ).inputFiles()
        )


def process_available_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
) -> None:
    """Process all data available since the last checkpoint, then stop.

    After a crash, the last batch is replayed with the same batch ID and rows, so ``process_batch``
    must be idempotent, overwriting any earlier output for that ID.
    """
    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay_as_stream(
    df: DataFrame,
    path: str,
    order_col: Column,
    bounds: Sequence[Column],
    parts_per_write: int = 2,
) -> Iterator[LandingFolder]:
    """Replay a table as a file stream, yielding after each write so the stream can process it.

    Rows are split into parts by comparing ``order_col`` to ``bounds``, and each row is written
    once, unchanged. Each yielded folder is configured to read roughly one micro-batch per part.
    """
    part_id = sum(
        (when(order_col >= bound, 1).otherwise(0) for bound in bounds), lit(0)
    )
    landing = LandingFolder(path, df.schema)
    file_count = 0
    for part_ids in batched(range(len(bounds) + 1), parts_per_write):
        chunk_df = df.withColumn("part", part_id).filter(col("part").isin(*part_ids))
        chunk_df.write.save(path, landing.format, mode="append", partitionBy="part")
        new_file_count = landing.count_files(df.sparkSession) - file_count
        file_count += new_file_count
        yield replace(landing, files_per_batch=ceil(new_file_count / len(part_ids)))
