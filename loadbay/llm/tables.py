"""The standard corpus tables, stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

TABLES = ("documents", "labels", "pages", "embeddings", "conversations")
TOKENIZER_FILE = "byte_bpe_50k.json"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(directory: str | None = None) -> str:
    """Return the standard tokenizer's path in ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def in_fold(fold: int, num_folds: int) -> Column:
    """Match rows assigned to ``fold`` by the CRC-32 of ``doc_id`` as text. Null IDs never match."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )
