"""Near-duplicate embedding detection using spherical-cap filters and exact cosine similarity.

Identical vectors are counted and deduplicated first. Each distinct vector is then assigned to a
bucket for every filter it passes. Only its quantised code is shuffled to all of those buckets; the
full vector is sent only where the code cannot rule out a neighbour, and is compared there in tiles.
A pair is attributed to its first shared bucket, so links are counted exactly once without
materialising the full edge list.
"""

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_list,
    to_list_array,
    ragged_indices,
)
from reelmart.llm.cap_filters import CapFilters
from reelmart.llm.coarse_vectors import quantise, may_have_neighbour
from reelmart.llm.frames import read_table, salted_join
from reelmart.llm.tasks import Columns, map_groups, with_computed_columns
from reelmart.llm.tiles import TILE_KEYS, replicate_to_tiles, find_component_roots
from reelmart.operators.components import connected_component_roots
from reelmart.operators.skew import Skew
from reelmart.sources.folders import Scratch

MIN_COSINE = 0.93

_MAX_CAP_SHARE = 1 / 16
# Quantised codes are small, so a screening task can hold this many slices of them.
_SCREENED_SLICES = 4

# DuckDB reference query: links and connected components from all pairs within each label.
EMBEDDING_COMPONENTS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id AND CASE WHEN len(a.vector) = len(b.vector)
        THEN list_cosine_similarity(a.vector, b.vector) >= 0.93 END
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""


def link_similar_embeddings(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label: str | None = "label",
    min_cosine: float = MIN_COSINE,
    recall: float = 0.999,
    filter_rows: int = 128,
    slice_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per input row with its integer id, `n_links`, `component_id` (the smallest id in
    its component) and `kept` (whether the row has that id).

    Vectors with the same label and dimension are linked if their double-precision cosine similarity
    is at least `min_cosine`. There are no false positives. A pair at the threshold is found with
    probability `recall`, closer pairs with higher probability, and exact duplicates always. Filters
    are sized for about `filter_rows` vectors of the largest label, and a task holds two slices of
    `slice_rows` at a time; neither setting affects recall.

    A row has no links if its id, label or vector is null, or the vector is zero or has a null or
    non-finite element. Repeated rows count as exact duplicates; an id shared by several vectors
    merges their components. Other columns are not read.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("min_cosine must lie in (0, 1] and recall in (0, 1)")
    keyed_df = df.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).alias("vector"),
        (F.col(label).cast("string") if label else F.lit("")).alias("label"),
        F.array_size(vector_column).alias("dimension"),
    ).withColumn("content", _content_key())
    with Scratch(df.sparkSession) as scratch:
        distinct_df = scratch.stash(
            keyed_df.where(F.isnotnull("content"))
            .groupBy("content", "label", "dimension")
            .agg(
                F.min("id").alias("first_id"),
                F.count("*").alias("copies"),
                F.any_value("vector").alias("vector"),
            )
            .withColumnRenamed("content", "node")
        )
        filters = {
            dimension: CapFilters(
                dimension, min(filter_rows / max_count, _MAX_CAP_SHARE), seed
            )
            for dimension, max_count in _max_label_counts(distinct_df)
        }
        filters = {
            dim: caps.with_recall(min_cosine, recall) for dim, caps in filters.items()
        }
        bucketed_df = scratch.stash(_assign_buckets(distinct_df, filters))
        scratch.release(distinct_df)
        oversized_df = scratch.stash(
            _find_oversized_buckets(bucketed_df, _SCREENED_SLICES * slice_rows)
        )
        candidates_df = scratch.stash(
            _screen_candidates(bucketed_df, oversized_df, min_cosine)
        )
        matches_df = scratch.stash(
            _compare_within_filters(candidates_df, min_cosine, slice_rows)
        )
        roots_df = connected_component_roots(
            matches_df.select("first_id", "reached_id")
        ).toDF("first_id", "root")
        link_counts_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
        summary_df = (
            bucketed_df.join(link_counts_df, "node", "left")
            .join(roots_df, "first_id", "left")
            .select(
                F.col("node").alias("content"),
                (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                F.coalesce("root", "first_id").alias("root"),
            )
        )
        linked_df = scratch.keep(scratch.stash(summary_df.where(F.col("n_links") > 0)))
    component_id = F.coalesce("root", "id")
    return salted_join(keyed_df, linked_df, "content", "left", spread_by="id").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each embedding's same-label neighbours at cosine >= 0.93 and flag the rows to keep."""
    return link_similar_embeddings(read_table(spark, data_dir, "embeddings"))


def _content_key() -> Column:
    """Return a 128-bit hash of the label and vector, or null for an invalid row."""
    is_valid = (
        F.isnotnull("id")
        & F.isnotnull("label")
        & F.forall("vector", lambda x: F.abs(x) < float("inf"))
        & F.exists("vector", lambda x: x != 0)
    )
    hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(salt), "label", "vector")), 16, "0")
        for salt in (0, 1)
    )
    return F.when(is_valid, F.unhex(F.concat(*hashes)))


def _max_label_counts(distinct_df: DataFrame) -> list[tuple[int, int]]:
    """Return the vector count of the largest label for each dimension."""
    counts_df = distinct_df.groupBy("dimension", "label").count()
    return counts_df.groupBy("dimension").max("count").collect()


def _assign_buckets(
    distinct_df: DataFrame, filters: Mapping[int, CapFilters]
) -> DataFrame:
    """Add the quantised `code`, its `error`, and per-label `buckets` for the filters passed."""
    filters_bc = distinct_df.sparkSession.sparkContext.broadcast(filters)

    def encode_matrix(matrix: np.ndarray) -> Columns:
        filter_ids = to_list_array(*filters_bc.value[matrix.shape[1]].passed_by(matrix))
        codes, errors = quantise(matrix)
        offsets = np.arange(len(codes) + 1) * codes.shape[1]
        return filter_ids, to_binary_array(codes.ravel(), offsets), pa.array(errors)

    def encode_batch(vectors: pa.Array) -> Columns:
        dims = np.diff(flatten_list(vectors)[1])
        groups = [
            encode_matrix(_to_scaled_matrix(vectors.filter(dims == dim)))
            for dim in np.unique(dims)
        ]
        order = np.argsort(np.argsort(dims, kind="stable"))
        return [pa.concat_arrays(column).take(order) for column in zip(*groups)]

    schema = "filters array<long>, code binary, error float"
    encoded_df = with_computed_columns(
        distinct_df, encode_batch, [F.col("vector")], schema
    )
    buckets = F.transform(
        "filters", lambda filter_id: F.xxhash64("label", "dimension", filter_id)
    )
    return encoded_df.withColumn("buckets", buckets).drop("filters")


def _find_oversized_buckets(df: DataFrame, rows: int) -> DataFrame:
    counts_df = (
        df.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count()
    )
    return counts_df.where(F.col("count") > rows).select("bucket")


def _screen_candidates(
    df: DataFrame, oversized_df: DataFrame, min_cosine: float
) -> DataFrame:
    """Return vectors that may have a neighbour, pruning `buckets` to those that may contain one.

    A similar pair keeps all of its shared buckets. Buckets in `oversized_df` are too large for one
    task, so their members skip screening and are all compared in tiles. Vectors are identified by a
    64-bit hash (`tag`) here; a collision only retains extra candidates.
    """
    df = df.withColumn("tag", F.xxhash64("node"))
    bucket = F.explode("buckets").alias("bucket")
    members_df = df.select("tag", bucket, "dimension", "code", "error")
    skew = Skew.measure(members_df, "bucket")
    screenable_df, unscreened_df = (
        skew.join(members_df, oversized_df, ["bucket"], how, ["tag"])
        for how in ("left_anti", "left_semi")
    )
    screen = partial(_screen_buckets, min_cosine=min_cosine)
    candidate_buckets_df = (
        map_groups(
            screenable_df, ["bucket", "dimension"], screen, "tag long, bucket long"
        )
        .union(unscreened_df.select("tag", "bucket"))
        .groupBy("tag")
        .agg(F.collect_set("bucket").alias("hopeful"))
    )
    buckets = F.array_intersect("buckets", "hopeful")
    candidates_df = df.join(candidate_buckets_df, "tag").withColumn("buckets", buckets)
    return candidates_df.drop("tag", "hopeful", "code", "error")


def _screen_buckets(
    rows: pa.RecordBatch, bounds: np.ndarray, min_cosine: float
) -> Columns:
    (data, offsets), errors = flatten_bytes(rows["code"]), rows["error"].to_numpy()
    is_candidate = np.zeros(len(rows), bool)
    for start, end in zip(bounds, bounds[1:]):
        if end - start > 1:
            codes = data[offsets[start] : offsets[end]].reshape(end - start, -1)
            is_candidate[start:end] = may_have_neighbour(
                codes, errors[start:end], min_cosine
            )
    return rows.select(["tag", "bucket"]).filter(is_candidate).columns


def _compare_within_filters(
    df: DataFrame, min_cosine: float, slice_rows: int
) -> DataFrame:
    """Return the link count and smallest reachable id for each linked vector in each tile."""
    members_df = df.select(
        "node",
        F.explode("buckets").alias("bucket"),
        F.lit(1).alias("weight"),
        F.lit(False).alias("settled"),
    )
    tiles_df = replicate_to_tiles(
        members_df, Skew.measure(members_df, "bucket"), slice_rows
    ).join(df, "node")
    earlier_buckets = F.filter("buckets", lambda other: other < F.col("bucket"))
    return map_groups(
        tiles_df.withColumn("earlier_buckets", earlier_buckets).drop("buckets"),
        [*TILE_KEYS, "label", "dimension"],
        partial(_compare_tiles, min_cosine=min_cosine),
        "node binary, first_id long, reached_id long, links long",
    )


def _compare_tiles(
    rows: pa.RecordBatch, bounds: np.ndarray, min_cosine: float
) -> Columns:
    src_chunks, dst_chunks = [], []
    for start, end in zip(bounds, bounds[1:]):
        src, dst = _find_new_links(rows[start:end], min_cosine)
        src_chunks.append(src + start)
        dst_chunks.append(dst + start)
    src = np.concatenate(src_chunks)
    dst = np.concatenate(dst_chunks)
    ids = rows["first_id"].to_numpy()
    copies = rows["copies"].to_numpy()
    n_links = np.bincount(src, copies[dst], len(rows)) + np.bincount(
        dst, copies[src], len(rows)
    )
    linked = np.flatnonzero(n_links)
    roots = find_component_roots(ids, src, dst)
    return (
        rows["node"].take(linked),
        ids[linked],
        roots[linked],
        n_links[linked].astype(np.int64),
    )


def _find_new_links(
    tile: pa.RecordBatch, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of similar pairs in a tile that share no earlier bucket."""
    left, right = (np.flatnonzero(tile[side]) for side in ("on_left", "on_right"))
    vectors = _to_scaled_matrix(tile["vector"])
    norms = np.linalg.norm(vectors, axis=1)
    similar = (
        vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        >= min_cosine
    )
    if len(left) + len(right) > len(tile):
        similar = np.triu(similar, 1)
    if similar.any():
        earlier_buckets, bounds = flatten_list(tile["earlier_buckets"])
        row_idx, _ = ragged_indices(np.diff(bounds))
        has_match = np.isin(
            row_idx, np.r_[left[similar.any(axis=1)], right[similar.any(axis=0)]]
        )
        buckets, bucket_idx = np.unique(earlier_buckets[has_match], return_inverse=True)
        membership = np.zeros((len(tile), len(buckets)), np.float32)
        membership[row_idx[has_match], bucket_idx] = 1
        similar &= membership[left] @ membership[right].T == 0
    left_idx, right_idx = np.nonzero(similar)
    return left[left_idx], right[right_idx]


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as float64 rows, scaled exactly so squares cannot overflow."""
    matrix = flatten_list(vectors)[0].astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
