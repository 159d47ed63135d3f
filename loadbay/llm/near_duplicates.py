"""Near-duplicate detection using one-permutation MinHash, LSH banding and star graphs.

1. Documents with identical shingle sets are linked first and reduced to one representative.
2. Each signature band hashes to a bucket. A bucket of ``m`` documents yields ``m - 1`` candidate
   edges, from its minimum id (the centre) to the others. Each edge is verified on the full sets.
3. A star misses matches between members that are dissimilar to its centre. If a bucket still spans
   several components, each member outside the largest one also becomes a centre. A bitmap filter
   with no false negatives limits these additional stars to a few edges. Oversized buckets are
   first pruned of members that have too many unique shingles to match any other member.

A match is therefore missed only if the two documents share no band. With the defaults, that has a
probability of about ``(1 - 0.8 ** 5) ** 32`` (3e-6) at the threshold, and far less above it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from loadbay.functions.names import column
from loadbay.llm.batches import split_batches, to_list_array, lengths_to_offsets
from loadbay.llm.components import connected_components
from loadbay.llm.frames import (
    broadcast_if_small,
    materialize,
    text_or_empty,
    unpack_row,
)
from loadbay.llm.shingles import (
    band_keys,
    fold_bitmaps,
    minhash_signatures,
    parity_bitmap,
    intersection_size,
    hash_shingles,
)
from loadbay.operators.skew import row_hash, salted_join

_RAY_GROWTH = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate generation settings.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``percent``. Text is split on ASCII whitespace, and A to Z are lowercased. The last
    two fields only tune the additional star search: a task compares ``tile_members`` documents
    with as many others, and ``first_rays`` is the initial limit on candidate edges per centre,
    which grows as needed.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 5
    tile_members: int = 512
    first_rays: int = 8

    def __post_init__(self) -> None:
        if min(vars(self).values()) < 1 or self.percent > 100:
            raise ValueError("all settings must be positive, and percent at most 100")


def find_near_duplicate_groups(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every row. Ids must be integers.

    ``component_id`` is the minimum id in the row's connected component, and ``kept`` is true if
    that is the row's own id.

    A text shorter than one shingle is treated as a single shingle. Null or blank texts have no
    shingles and never match. Rows with a null id never match and are kept. Rows that share an id
    form one document with all their matches. Other columns are dropped; empty input is allowed.
    """
    sketches, roots = _find_roots(docs, likeness, doc_id, text)
    return sketches.join(roots, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
        col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the input rows that :func:`find_near_duplicate_groups` marks as kept, unchanged.

    Identical rows with a non-null id are also deduplicated.
    """
    sketches, roots = _find_roots(docs, likeness, doc_id, text)
    duplicate_ids = (
        sketches.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL")
    )
    duplicate_ids = materialize(duplicate_ids.select("doc_id"), "repeated_ids")
    retained_docs = docs.select(
        column(doc_id).cast("bigint").alias("doc_id"),
        row_hash(docs).alias("content"),
        struct("*").alias("row"),
    ).join(broadcast_if_small(roots.select("doc_id")), "doc_id", "left_anti")
    if duplicate_ids.isEmpty():
        return unpack_row(retained_docs)
    duplicate_ids = broadcast_if_small(duplicate_ids)
    deduplicated = retained_docs.join(
        duplicate_ids, "doc_id", "left_semi"
    ).dropDuplicates(["doc_id", "content"])
    return unpack_row(
        retained_docs.join(duplicate_ids, "doc_id", "left_anti").union(deduplicated)
    )


def _find_roots(
    docs: DataFrame, likeness: SimilarityConfig, doc_id: str, text: str
) -> tuple[DataFrame, DataFrame]:
    """Return a sketch for every row, and the component ``root`` of every non-root ``doc_id``."""
    texts = docs.select(
        column(doc_id).cast("bigint").alias("doc_id"), text_or_empty(text).alias("text")
    )
    sketches = materialize(_compute_sketches(texts, likeness), "sketches")
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    exact_duplicates = _assign_bucket_centres(
        valid_sketches.select("doc_id", col("digest").alias("bucket"))
    )
    exact_duplicates = exact_duplicates.filter("doc_id <> centre")
    duplicate_keys = broadcast_if_small(
        exact_duplicates.select(xxhash64("doc_id", "bucket").alias("copy"))
    )
    representatives = valid_sketches.join(
        duplicate_keys, xxhash64("doc_id", "digest") == col("copy"), "left_anti"
    )
    members = _assign_bucket_centres(
        representatives.select("doc_id", explode("buckets").alias("bucket"))
    )
    member_ids = broadcast_if_small(
        materialize(members.select("doc_id").distinct(), "member_ids")
    )
    candidates = _with_bitmaps(
        texts.join(member_ids, "doc_id", "left_semi").distinct(), likeness
    )
    candidates = materialize(candidates, "candidate_texts")

    edges = members.filter("doc_id <> centre").select("centre", "doc_id").distinct()
    matches = _verify_edges(materialize(edges, "star_edges"), candidates, likeness)
    matches = matches.union(exact_duplicates.select("centre", "doc_id"))
    roots = connected_components(matches).toDF("doc_id", "root")
    return sketches, _merge_linked_components(roots, members, candidates, likeness)


def _merge_linked_components(
    roots: DataFrame,
    members: DataFrame,
    candidates: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Merge components connected by within-bucket matches that the initial stars missed.

    A bucket is searched again, with a higher edge limit, only if a centre exceeded the limit.
    """
    members = _find_unresolved_members(members, roots, likeness.tile_members)
    if members.filter(_is_oversized_bucket()).count():
        viable_members = _prune_oversized_buckets(members, candidates, likeness)
        members = _find_unresolved_members(viable_members, roots, likeness.tile_members)
    edge_limit = likeness.first_rays
    while True:
        tile_edges = materialize(
            _further_stars(_assign_tiles(members, candidates), likeness, edge_limit),
            "further_edges",
        )
        n_edges, n_unfinished = tile_edges.agg(count("*"), count("unfinished")).first()
        edges = tile_edges.select("centre", "doc_id").distinct()
        if (
            n_edges
            and not (matches := _verify_edges(edges, candidates, likeness)).isEmpty()
        ):
            roots = connected_components(matches.union(roots)).toDF("doc_id", "root")
        if not n_unfinished:
            return roots
        unfinished_buckets = (
            tile_edges.select(col("unfinished").alias("bucket")).dropna().distinct()
        )
        members = members.join(
            materialize(unfinished_buckets, "unfinished_buckets"), "bucket", "left_semi"
        )
        members = _find_unresolved_members(members, roots, likeness.tile_members)
        edge_limit *= _RAY_GROWTH


def _compute_sketches(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            shingle_sets = hash_shingles(batch["text"], likeness.shingle_words)
            signatures = minhash_signatures(
                shingle_sets, likeness.bands * likeness.band_rows
            )
            bucket_keys = band_keys(signatures, likeness.bands)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "buckets": to_list_array(
                        bucket_keys.ravel(),
                        likeness.bands * np.arange(len(shingle_sets) + 1),
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_partition,
        "doc_id long, n_shingles long, digest binary, buckets array<long>",
    )


def _assign_bucket_centres(entries: DataFrame) -> DataFrame:
    """Materialize the entries of multi-document buckets, with the minimum id as ``centre``.

    Centres are aggregated map-side and materialized so Spark can split the join for skewed buckets.
    """
    centres = (
        entries.groupBy("bucket")
        .agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("last"))
        .filter("centre < last")
        .drop("last")
    )
    return materialize(entries.join(materialize(centres, "centres"), "bucket"), "stars")


def _with_bitmaps(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    def add_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            shingle_sets = hash_shingles(batch["text"], likeness.shingle_words)
            with_size = batch.append_column(
                "size", [len(shingles) for shingles in shingle_sets]
            )
            yield with_size.append_column(
                "bitmap", [parity_bitmap(shingles) for shingles in shingle_sets]
            )

    return texts.mapInArrow(
        add_bitmaps, "doc_id long, text string, size long, bitmap binary"
    )


def _verify_edges(
    edges: DataFrame, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Materialize the edges whose exact Jaccard similarity meets the threshold."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "centre_text", "text"):
            texts = pa.concat_arrays(
                [batch["centre_text"], batch["text"]]
            ).dictionary_encode()
            shingle_sets = hash_shingles(texts.dictionary, likeness.shingle_words)
            pairs = texts.indices.to_numpy().reshape(2, -1).T
            intersection_sizes = np.array(
                [
                    intersection_size(shingle_sets[left], shingle_sets[right])
                    for left, right in pairs.tolist()
                ]
            )
            union_sizes = (
                np.array([len(shingles) for shingles in shingle_sets])[pairs].sum(
                    axis=1
                )
                - intersection_sizes
            )
            is_match = 100 * intersection_sizes >= likeness.percent * np.maximum(
                union_sizes, 1
            )
            yield batch.select(["centre", "doc_id"]).filter(pa.array(is_match))

    texts = candidates.select("doc_id", "text")
    with_centre_text = salted_join(
        edges.select("centre", "doc_id"),
        texts.toDF("centre", "centre_text"),
        ["centre"],
    )
    text_pairs = with_centre_text.join(texts, "doc_id")
    return materialize(
        text_pairs.mapInArrow(verify_partition, "centre long, doc_id long"), "links"
    )


def _find_unresolved_members(
    members: DataFrame, roots: DataFrame, tile_members: int
) -> DataFrame:
    """Materialize the members of buckets that span several components, with their ``component``.

    ``inner`` is the chunk count for a bucket's ``largest`` component, and ``outer`` for the rest.
    """
    with_component = members.join(broadcast_if_small(roots), "doc_id", "left").select(
        "bucket", "doc_id", coalesce("root", "doc_id").alias("component")
    )
    component_size = col("count")
    unresolved_buckets = (
        with_component.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("component", struct(component_size, "component")).alias("largest"),
            ceil((F.sum(component_size) - F.max(component_size)) / tile_members).alias(
                "outer"
            ),
            ceil(F.max(component_size) / tile_members).alias("inner"),
        )
        .filter(col("outer") > 0)
    )
    return materialize(
        with_component.join(materialize(unresolved_buckets, "open_buckets"), "bucket"),
        "open_members",
    )


def _is_oversized_bucket() -> Column:
    """Flag buckets with over four ``outer`` chunks; smaller ones are cheaper to compare than prune."""
    return col("outer") > 4


def _prune_oversized_buckets(
    members: DataFrame, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Drop members of oversized buckets that provably have no match there, in linear time.

    These buckets arise from shared passages or templates. A member can only share shingles that
    occur at least twice across all oversized buckets. It is dropped if it has too few of those to
    match even the smallest member of its bucket.
    """

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            shingle_sets = hash_shingles(batch["text"], likeness.shingle_words)
            shingles = to_list_array(
                np.concatenate(shingle_sets).view(np.int64),
                lengths_to_offsets(list(map(len, shingle_sets))),
            )
            yield pa.record_batch(
                {"text_hash": batch["text_hash"], "shingles": shingles}
            )

    oversized = members.filter(_is_oversized_bucket())
    size = col("size")
    percent = likeness.percent
    texts = candidates.join(oversized, "doc_id", "left_semi").drop("bitmap")
    texts = materialize(texts.withColumn("text_hash", xxhash64("text")), "crowd_texts")
    unique_shingle_counts = (
        texts.select("text_hash", "text")
        .mapInArrow(extract_shingles, "text_hash long, shingles array<long>")
        .select("text_hash", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("texts"), F.min("text_hash").alias("text_hash"))
        .filter("texts = 1")
        .groupBy("text_hash")
        .agg(count("*").alias("unshared"))
    )
    sizes = texts.select("doc_id", "size", "text_hash")
    min_sizes = (
        oversized.join(sizes, "doc_id")
        .groupBy("bucket")
        .agg(F.min(size).alias("smallest"))
    )
    max_overlap = size - zeroifnull("unshared")
    viable_members = (
        oversized.join(materialize(min_sizes, "smallest_members"), "bucket")
        .join(sizes.join(unique_shingle_counts, "text_hash", "left"), "doc_id")
        .filter(100 * max_overlap >= percent * size)
        .filter((100 + percent) * max_overlap >= percent * (size + col("smallest")))
    )
    small_bucket_members = members.filter(~_is_oversized_bucket()).select(
        "bucket", "doc_id"
    )
    return materialize(
        small_bucket_members.union(viable_members.select("bucket", "doc_id")),
        "hopeful_members",
    )


def _assign_tiles(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Assign members to tiles, each pairing an ``outer`` chunk with itself or a later chunk."""
    outer = col("outer")
    inner = col("inner")
    member_hash = xxhash64("doc_id", "bucket")
    is_outer = col("component") != col("largest")
    chunk = when(is_outer, pmod(member_hash, outer)).otherwise(
        outer + pmod(member_hash, inner)
    )
    partner_chunks = sequence(
        lit(0), when(is_outer, outer + inner).otherwise(outer) - 1
    )
    first_chunk = least("chunk", "partner")
    second_chunk = greatest("chunk", "partner")
    return (
        members.join(candidates.select("doc_id", "size", "bitmap"), "doc_id")
        .withColumn("chunk", chunk)
        .withColumn("partner", explode(partner_chunks))
        .select(
            xxhash64("bucket", first_chunk, second_chunk).alias("tile"),
            "bucket",
            (col("chunk") == first_chunk).alias("is_centre"),
            (col("chunk") == second_chunk).alias("is_ray"),
            "doc_id",
            "component",
            "size",
            "bitmap",
        )
    )


def _further_stars(
    tiles: DataFrame, likeness: SimilarityConfig, rays: int
) -> DataFrame:
    """Return the top ``rays`` candidate edges for each centre in each tile.

    If a centre's candidates were truncated, its edges carry their bucket key in ``unfinished``.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_columns = (
            batch.to_pydict().values() for batch in split_batches(batches, "bitmap")
        )
        rows = (row for columns in batch_columns for row in zip(*columns))
        rows_by_tile = groupby(rows, itemgetter(0))
        edges = (
            edge
            for _, tile in rows_by_tile
            for edge in _find_tile_edges(list(tile), likeness, rays)
        )
        for edge_batch in batched(edges, 10_000):
            columns = [pa.array(values, pa.int64()) for values in zip(*edge_batch)]
            yield pa.record_batch(columns, ["centre", "doc_id", "unfinished"])

    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile", "doc_id")
        .mapInArrow(search_partition, "centre long, doc_id long, unfinished long")
        .select(*_ordered_pair("centre", "doc_id"), "unfinished")
        .distinct()
    )


def _ordered_pair(first: str, other: str) -> list[Column]:
    return [least(first, other).alias(first), greatest(first, other).alias(other)]


def _find_tile_edges(
    tile: list[tuple], likeness: SimilarityConfig, rays: int
) -> Iterator[tuple[int, int, int | None]]:
    """Yield cross-component candidate edges that pass the size and bitmap filters."""
    if len(tile) < 2:
        return
    _, buckets, *member_columns, bitmaps = zip(*tile)
    is_centre, is_target, ids, components, sizes = map(np.array, member_columns)
    widths = np.array([len(bitmap) for bitmap in bitmaps])
    percent = likeness.percent
    bitmaps_by_width: dict[int, np.ndarray] = {}
    for centre in np.flatnonzero(is_centre):
        min_sizes = np.minimum(sizes, sizes[centre])
        max_sizes = np.maximum(sizes, sizes[centre])
        passes_size_filter = 100 * min_sizes >= percent * max_sizes
        targets = np.flatnonzero(
            is_target & passes_size_filter & (components != components[centre])
        )
        if not len(targets):
            continue
        width = min(widths[centre], widths[targets].min())
        if width not in bitmaps_by_width:
            # Narrower bitmaps are padded only to fill the matrix; they are never compared at this width.
            bitmaps_by_width[width] = fold_bitmaps(
                [bitmap.ljust(width) for bitmap in bitmaps], width
            )
        bits = bitmaps_by_width[width]
        hamming_distances = np.bitwise_count(bits[targets] ^ bits[centre]).sum(
            axis=1, dtype=np.int64
        )
        margin = (100 - percent) * (sizes[targets] + sizes[centre]) - (
            100 + percent
        ) * hamming_distances
        ranked_targets = targets[margin >= 0][
            np.argsort(-margin[margin >= 0], kind="stable")
        ]
        unfinished_bucket = buckets[centre] if len(ranked_targets) > rays else None
        for target in ranked_targets[:rays]:
            yield int(ids[centre]), int(ids[target]), unfinished_bucket
