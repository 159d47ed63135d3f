"""Build packed training sequences from raw documents: filter toxicity, deduplicate, mix and pack.

Each stage is a function of ``(spark, docs, sf_dir)``. All but the last preserve the ``documents``
schema, and each result is materialized as Parquet before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from loadbay.llm.frames import materialize
from loadbay.llm.mixing import assign_cyclic_weights, mix_sources
from loadbay.llm.near_duplicates import drop_near_duplicates
from loadbay.llm.packing import pack_documents
from loadbay.llm.queries import SOURCE_WEIGHT_CYCLE
from loadbay.llm.tables import read, tokenizer_path
from loadbay.llm.toxicity import drop_toxic, train_from_documents


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a span tagger on the labels in ``sf_dir`` and drop the documents it scores as toxic."""
    tagger = train_from_documents(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, tagger)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match source weights cycling through 1, 2, 3."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)
    ).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's token ids, checksum and position."""
    return pack_documents(docs, tokenizer_path()).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
