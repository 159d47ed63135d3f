"""Test the built-in corpus queries and the pipeline on the standard tables."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

import corpus_pipeline
from loadbay.llm import packing, queries, sharding
from loadbay.llm.frames import materialize
from loadbay.llm.tables import TABLES, read
from tests.llm.support import (
    DOCS_SCHEMA,
    make_edge_case_documents,
    find_duplicate_components,
)
from tests.support import assert_matches_sql, get_data_folder, rows_of, run_sql


@pytest.fixture(scope="module")
def folder() -> str:
    return get_data_folder("sf0.01")


def table(folder: str, sql: str) -> list[tuple]:
    return run_sql(folder, sql)[1]


def test_shards_contain_each_document_exactly_once(spark, folder):
    shards_df = queries.document_shards(spark, folder)
    contents = table(folder, "SELECT doc_id, encode(text) FROM documents ORDER BY 1")
    expected = [(doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in contents]
    assert rows_of(shards_df, "doc_id", "size", "text_crc32") == expected
    assert {count for _, count in shards_df.groupBy("shard").count().collect()} == {
        62,
        63,
    }


@pytest.mark.parametrize(
    "rows", [make_edge_case_documents() * 2, []], ids=["awkward", "empty"]
)
def test_digests_are_read_from_written_shards(spark, frame, tmp_path, rows):
    frame(DOCS_SCHEMA, rows).repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    shards_df = queries.document_shards(spark, str(tmp_path))
    digests_df = frame(DOCS_SCHEMA, rows).select(
        "doc_id", "source", *sharding.text_digests("text")
    )
    expected_df = sharding.interleave_shards(digests_df, queries.SHARDS)
    assert rows_of(shards_df, *expected_df.columns) == rows_of(expected_df)
    files = shards_df.inputFiles()
    assert all("/shard=" in path for path in files)
    assert rows_of(spark.read.schema(DOCS_SCHEMA).parquet(*files)) == rows_of(
        frame(DOCS_SCHEMA, rows)
    )


def test_language_model_matches_sql_counts_and_beats_baseline_on_held_out_texts(
    spark, folder
):
    scores_df = materialize(queries.language_model_scores(spark, folder), "scores")
    assert_matches_sql(scores_df.drop("score"), folder, queries.UNIGRAM_SCORES_SQL)
    model_score, baseline_score = (
        scores_df.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert model_score > 0.97 * baseline_score


def test_duplicate_groups_match_all_pairs_reference(spark, folder):
    expected = find_duplicate_components(
        table(folder, "SELECT doc_id, text FROM documents"), 4
    )
    groups_df = queries.duplicate_groups(spark, folder)
    assert rows_of(groups_df, "doc_id", "component_id") == sorted(expected.items())


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_toxicity_is_accurate_on_held_out_labels(spark, scale):
    scores_df = queries.toxicity_scores(spark, get_data_folder(scale)).filter(
        "held_out"
    )
    labeled_df = scores_df.join(read(spark, get_data_folder(scale), "labels"), "doc_id")
    confusion = Counter(rows_of(labeled_df, "toxic", "predicted"))
    assert (
        confusion[1, 0] <= 0.1 * confusion[1, 1]
        and confusion[0, 1] <= 0.005 * confusion[0, 0]
    )
    # Some low-quality texts are labeled toxic even though they contain no toxic words.
    high_quality_confusion = Counter(
        rows_of(labeled_df.filter("quality = 1"), "toxic", "predicted")
    )
    assert high_quality_confusion[1, 0] <= 0.02 * high_quality_confusion[1, 1]


def test_source_mixture_matches_targets_within_tolerance(spark, folder):
    usage_df = materialize(queries.source_mixture(spark, folder), "usage")
    assert_matches_sql(
        usage_df.select("doc_id", "size", "source_size"),
        folder,
        queries.SOURCE_SIZES_SQL,
    )
    for _, target, sampled_words in (
        usage_df.groupBy("source", "target").sum("taken").collect()
    ):
        assert sampled_words == pytest.approx(target, rel=0.02)


def test_packed_sequence_count_is_near_optimal(spark, folder):
    packed_df = queries.packed_pieces(spark, folder)
    num_sequences, num_tokens = packed_df.agg(
        count_distinct("sequence_id"), F.sum("length")
    ).first()
    assert num_tokens / 2048 <= num_sequences < 1.005 * num_tokens / 2048


def test_token_id_checksums_are_computed_after_packing(spark, monkeypatch):
    original_pack_pieces = packing.pack_pieces

    def pack_and_replace_ids(pieces_df, *args):
        assert "ids" in pieces_df.columns
        # The checksums reflect these dummy IDs only if they are computed after packing.
        return original_pack_pieces(pieces_df, *args).withColumn("ids", lit(b"else"))

    monkeypatch.setattr(packing, "pack_pieces", pack_and_replace_ids)
    packed_df = queries.packed_pieces(spark, get_data_folder("sf0.001"))
    assert set(rows_of(packed_df, "ids_crc32")) == {(zlib.crc32(b"else"),)}


def test_main_texts_extracts_article_content(spark, folder):
    expected = []
    for page_id, page in table(folder, "SELECT page_id, html FROM pages ORDER BY 1"):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        expected.append(
            (page_id, " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split()))
        )
    assert rows_of(queries.main_texts(spark, folder), "page_id", "text") == expected


def test_nearest_vectors_match_reference_sql(spark, folder):
    assert_matches_sql(
        queries.nearest_vectors(spark, folder), folder, queries.NEAREST_VECTORS_SQL
    )


def test_each_pipeline_stage_consumes_previous_stage_output(spark):
    folder = get_data_folder("sf0.001")
    results = [read(spark, folder, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder), name))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    raw, clean, deduplicated, mixed = map(rows_of, results[:-1])

    labels = dict(table(folder, "SELECT doc_id, toxic FROM labels"))
    dropped_ids = {row[0] for row in set(raw) - set(clean)}
    assert dropped_ids & set(labels) == set(filter(labels.get, labels))
    roots = find_duplicate_components([row[:2] for row in clean], 5)
    assert deduplicated == [row for row in clean if roots[row[0]] == row[0]] != clean
    assert set(mixed) < set(deduplicated) and max(Counter(mixed).values()) == 3
    assert rows_of(results[-1].filter("piece = 0"), "doc_id") == [
        row[:1] for row in mixed
    ]


def test_pipeline_handles_edge_case_rows(spark, frame, tmp_path):
    docs_df = frame(DOCS_SCHEMA, make_edge_case_documents()).withColumns(
        {"score": lit(1), "row": lit("clash")}
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    frame("doc_id long, toxic int", [(None, None)]).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).filter("doc_id = 6").count() > 1


def test_pipeline_handles_empty_tables(spark, folder, tmp_path):
    for name in TABLES:
        empty_table = pq.read_schema(f"{folder}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
