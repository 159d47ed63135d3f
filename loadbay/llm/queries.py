"""Queries that apply the corpus operators to the standard tables. Each takes ``(spark, data_dir)``.

Where SQL can express all or part of a result, the DuckDB equivalent follows as a constant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, size, to_json

from loadbay.llm.extraction import extract_main_text, train_block_classifier
from loadbay.llm.html_examples import build_labelled_blocks
from loadbay.llm.mixing import assign_cyclic_weights, mix_sources
from loadbay.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from loadbay.llm.packing import pack_documents
from loadbay.llm.search import quantize, top_k_search
from loadbay.llm.sharding import shard_files, text_digests
from loadbay.llm.suffix_tree import score_texts, train_suffix_tree
from loadbay.llm.tables import in_fold, read, tokenizer_path
from loadbay.llm.toxicity import TOXICITY_THRESHOLD, tag_documents, train_from_documents
from loadbay.workspace import make_unique_path

SHARDS = 16
SOURCE_WEIGHT_CYCLE = (1, 2, 3)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 16 equal-sized shards stratified by source and return a digest of each written text."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", "text")
    return shard_files(docs, SHARDS, make_unique_path(spark, "shards")).select(
        "doc_id",
        *text_digests("text"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a suffix tree model trained on six of seven folds."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold(2, 7)
    tree = train_suffix_tree(docs.filter(~held_out))
    return score_texts(docs, tree).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(tree.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


UNIGRAM_SCORES_SQL = r"""
    WITH texts AS (
        SELECT doc_id, coalesce(crc32(doc_id::varchar) % 7 = 2, false) AS held_out,
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ) AS text
        FROM documents
    ),
    tokens AS (
        SELECT doc_id, held_out,
            unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), ' ')) AS token
        FROM texts
    ),
    counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
        (SELECT sum(c)::bigint FROM counts) AS train_tokens,
        sum(log10((coalesce(c, 0) + 1) / (SELECT sum(c) + count(*) + 1 FROM counts))) AS base_score
    FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard similarity of at least 80%."""
    return find_near_duplicate_groups(
        read(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and spans, training on four of five label folds."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold(0, 5)
    tagger = train_from_documents(
        docs, read(spark, data_dir, "labels").filter(~held_out)
    )
    return tag_documents(docs, tagger).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("spans").alias("n_spans"),
        to_json("spans").alias("spans"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with cyclic weights 1, 2 and 3 and return the word usage per document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)).usage()


SOURCE_SIZES_SQL = r"""
    SELECT doc_id, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size,
        (sum(size) OVER (PARTITION BY source))::bigint AS source_size
    FROM documents
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's checksum and position."""
    return pack_documents(read(spark, data_dir, "documents"), tokenizer_path()).select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    classifier = train_block_classifier(build_labelled_blocks(spark))
    return extract_main_text(read(spark, data_dir, "pages"), classifier).select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth embedding by quantized inner product."""
    vectors = read(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding"), 64).alias("vector")
    )
    return top_k_search(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


NEAREST_VECTORS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(64 * x::double) FOR x IN embedding] AS vector FROM embeddings
        WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
    ),
    scored AS (
        SELECT q.vec_id AS query_id, v.vec_id,
            list_inner_product(q.vector, v.vector)::bigint AS score
        FROM vectors q JOIN vectors v ON v.vec_id <> q.vec_id WHERE q.vec_id % 20 = 0
    )
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank,
        vec_id, score
    FROM scored QUALIFY rank <= 20
"""
