"""Near-duplicate detection with Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019).

A text is represented as a sequence of word shingles, each labelled with its occurrence index. A
signature consists of the few shingles with the lowest hash values, in text order. Like edit
distance, signatures are therefore sensitive to content, repetition and order.

Texts that share a signature form a bucket, and candidate pairs are verified by banded alignment.
Each member is first compared with the bucket's leader, which connects a group of any size in linear
time. Members that remain disconnected are then compared pairwise in tiles. No candidate edge is
missed, and pairs within an already connected group are skipped.
"""

from dataclasses import dataclass
from functools import cached_property
from math import floor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.llm.alignment import edit_distance
from reelmart.llm.arrays import (
    GOLDEN_GAMMA,
    bounds_of,
    to_list_array,
    mix64,
    run_start_mask,
)
from reelmart.llm.frames import (
    ROW_COLUMN,
    pack_columns,
    read_table,
    salted_join,
    unpack_columns,
    whole_text,
)
from reelmart.llm.tasks import Columns, map_groups, with_computed_columns
from reelmart.llm.tiles import TILE_KEYS, replicate_to_tiles
from reelmart.llm.words import SHINGLE_WORDS, hash_shingles
from reelmart.operators.components import connected_component_roots
from reelmart.operators.skew import Skew
from reelmart.sources.folders import Scratch

# Prevents floating-point error from rejecting a pair that is exactly at the threshold.
_TOLERANCE = 1e-7
_MAX_RANK_CELLS = 1 << 22
# Per-text overhead added to the shingle count when sizing tiles. It also bounds the number of very
# short texts in a tile.
_TEXT_WEIGHT = 200
_LINK_SCHEMA = "one long, other long"


@dataclass(frozen=True)
class OrderMinHash:
    """Computes Order MinHash sketches and verifies near-duplicate candidates.

    A pair must reach `min_similarity` in both content and order. Content similarity is the Jaccard
    similarity of the labelled shingles. Order similarity is one minus the edit distance between the
    shingle sequences, normalised by the longer length. At 0.8, with 16 `signatures` of 3 `samples`,
    only one pair in 100,000 shares no signature, unless parts of the text have been moved.
    """

    min_similarity: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    signatures: int = 16
    samples: int = 3
    seed: int = 0

    def sketch(self, texts: pa.Array) -> Columns:
        """Return each text's shingle sequence digest, shingle count and signatures."""
        sequences = hash_shingles(texts, self.shingle_words)
        sampled = np.stack(
            [self._sample(_label_occurrences(shingles)) for shingles in sequences]
        )
        signatures = np.arange(self.signatures, dtype=np.uint64)
        for sample_index in range(self.samples):
            signatures = mix64(signatures * GOLDEN_GAMMA + sampled[:, :, sample_index])
        bounds = np.arange(len(texts) + 1) * self.signatures
        return (
            list(map(xxhash.xxh3_128_digest, sequences)),
            list(map(len, sequences)),
            to_list_array(signatures.ravel().view(np.int64), bounds),
        )

    def verify_pairs(self, left_texts: pa.Array, right_texts: pa.Array) -> Columns:
        """Return whether the two texts in each row are near duplicates."""
        pairs = zip(
            *(
                hash_shingles(side, self.shingle_words)
                for side in (left_texts, right_texts)
            )
        )
        matches = []
        for left, right in pairs:
            overlap = len(
                np.intersect1d(
                    _label_occurrences(left),
                    _label_occurrences(right),
                    assume_unique=True,
                )
            )
            matches.append(
                self._overlaps(overlap, len(left) + len(right))
                and self._aligns(left, right)
            )
        return [matches]

    def verify_tiles(self, batch: pa.RecordBatch, bounds: np.ndarray) -> Columns:
        """Return enough edges between groups to connect all near duplicates across tile sides."""
        tiles = (batch[start:end] for start, end in zip(bounds, bounds[1:]))
        return list(zip(*(edge for tile in tiles for edge in self._connect(tile))))

    def _connect(self, tile: pa.RecordBatch) -> list[tuple[int, int]]:
        sequences = hash_shingles(tile["text"], self.shingle_words)
        lengths = np.array(list(map(len, sequences)))
        bounds = bounds_of(lengths)
        _, shingle_ids = np.unique(
            np.concatenate(list(map(_label_occurrences, sequences))),
            return_inverse=True,
        )
        groups = np.array(tile["group"])
        is_pending = np.array(tile["on_right"])
        edges = []
        for left in np.flatnonzero(tile["on_left"]):
            is_pending[left] = False
            if not (is_pending & (groups != groups[left])).any():
                continue
            in_left = np.zeros(len(shingle_ids), bool)
            in_left[shingle_ids[bounds[left] : bounds[left + 1]]] = True
            overlap = np.diff(
                np.searchsorted(np.flatnonzero(in_left[shingle_ids]), bounds)
            )
            for right in np.flatnonzero(
                is_pending & self._overlaps(overlap, lengths[left] + lengths)
            ):
                if groups[left] != groups[right] and self._aligns(
                    sequences[left], sequences[right]
                ):
                    edges.append((groups[left], groups[right]))
                    groups[groups == groups[right]] = groups[left]
        return edges

    def _overlaps(self, overlap: int | np.ndarray, total_length: int | np.ndarray):
        return overlap + _TOLERANCE >= self.min_similarity * (total_length - overlap)

    def _aligns(self, left: np.ndarray, right: np.ndarray) -> bool:
        max_distance = floor(
            (1 - self.min_similarity) * max(len(left), len(right)) + _TOLERANCE
        )
        return edit_distance(left, right, max_distance) is not None

    def _sample(self, labelled: np.ndarray) -> np.ndarray:
        """Return the lowest-ranked shingles for each hash function, in text order."""
        if len(labelled) <= self.samples:
            padded = np.pad(labelled, (0, self.samples - len(labelled)))
            return np.tile(padded, (self.signatures, 1))
        positions = np.empty((self.signatures, self.samples), np.intp)
        chunk_size = max(1, _MAX_RANK_CELLS // len(labelled))
        for start in range(0, self.signatures, chunk_size):
            ranks = self._multipliers[start : start + chunk_size] * labelled.astype(
                np.uint32
            )
            for sample_index in range(self.samples):
                positions[start : start + chunk_size, sample_index] = min_positions = (
                    ranks.argmin(axis=1)
                )
                ranks[np.arange(len(ranks)), min_positions] = 0xFFFFFFFF
        positions.sort()
        return labelled[positions]

    @cached_property
    def _multipliers(self) -> np.ndarray:
        rng = np.random.default_rng(self.seed)
        return rng.integers(1 << 32, size=(self.signatures, 1), dtype=np.uint32) | 1


def group_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    method: OrderMinHash = OrderMinHash(),
    slice_shingles: int = 500_000,
) -> DataFrame:
    """Cluster near duplicates and return each input row's integer id, `class_id` and `kept` flag.

    A cluster is a connected component of near duplicates. Its `class_id` is its smallest id, which
    is the one kept. Matching ignores case and the type of whitespace. Null texts and texts without
    words form one cluster. A task holds two slices of about `slice_shingles` shingles at a time.

    Rows with a null id belong to no cluster and are kept. Duplicate rows get the same result, and
    an id shared by several texts may merge their clusters. Other columns are not read.
    """
    texts = docs.select(
        F.col(id_column).cast("long").alias("node"),
        whole_text(text_column).alias("text"),
    )
    schema = "content binary, shingles long, buckets array<long>"
    with Scratch(docs.sparkSession) as scratch:
        sketches = with_computed_columns(
            texts, method.sketch, [F.col("text")], schema
        ).drop("text")
        sketches = scratch.keep(scratch.stash(sketches))
        distinct_sketches = scratch.stash(
            sketches.where(F.isnotnull("node"))
            .groupBy("content", "shingles", "buckets")
            .agg(F.min("node").alias("node"), F.count("*").alias("copies"))
        )
        members = scratch.stash(_find_bucket_members(distinct_sketches))
        texts = scratch.stash(
            texts.join(members.select("node").distinct(), "node").distinct()
        )
        non_leaders = members.where(F.col("node") != F.col("leader"))
        roots = connected_component_roots(_link_to_leaders(non_leaders, texts, method))

        tiles = scratch.stash(
            _tile_unresolved_buckets(non_leaders, roots, slice_shingles)
        )
        if not tiles.isEmpty():
            edges = map_groups(
                tiles.join(texts, "node"), TILE_KEYS, method.verify_tiles, _LINK_SCHEMA
            )
            if not (edges := scratch.stash(edges)).isEmpty():
                roots = connected_component_roots(roots.union(edges))
        clusters = (
            distinct_sketches.join(roots, "node", "left")
            .where((F.col("copies") > 1) | F.isnotnull("root"))
            .select("content", F.coalesce("root", "node").alias("root"))
        )
        clusters = scratch.keep(scratch.stash(clusters))
    class_id = F.when(F.isnotnull("node"), F.coalesce("root", "node"))
    return salted_join(sketches, clusters, "content", "left", spread_by="node").select(
        F.col("node").alias(id_column),
        class_id.alias("class_id"),
        class_id.eqNullSafe(F.col("node")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    method: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Deduplicate `docs` to one document per near-duplicate cluster, preserving all columns.

    If several rows share a kept id, a hash of the text breaks the tie. Rows with a null id are all
    kept.
    """
    representatives = group_near_duplicates(docs, id_column, text_column, method).where(
        "kept"
    )
    packed_docs = pack_columns(
        docs, node=F.col(id_column).cast("long"), draw=F.xxhash64(text_column)
    )
    row_number = F.row_number().over(Window.partitionBy("node").orderBy("draw"))
    deduplicated = (
        packed_docs.where(F.isnotnull("node"))
        .select(ROW_COLUMN, "node", row_number.alias("place"))
        .where(F.col("place") == 1)
        .join(
            representatives.select(F.col("class_id").alias("node")), "node", "left_semi"
        )
    )
    return unpack_columns(deduplicated).union(docs.where(F.isnull(id_column)))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether it is kept."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


def _find_bucket_members(distinct_sketches: DataFrame) -> DataFrame:
    """Return the texts that share a signature with another, each with its bucket's `leader`.

    The leader is chosen by hash, so it most likely belongs to the bucket's largest group.
    """
    members = distinct_sketches.select(
        "node", "shingles", F.explode("buckets").alias("bucket")
    )
    leaders = members.groupBy("bucket").agg(
        F.min_by("node", F.xxhash64("node")).alias("leader"),
        F.count("*").alias("members"),
    )
    return salted_join(
        members, leaders.where(F.col("members") > 1), "bucket", spread_by="node"
    )


def _link_to_leaders(
    non_leaders: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return the (node, leader) pairs that are near duplicates, verifying each pair only once."""
    pairs = non_leaders.select("node", "leader").distinct().join(texts, "node")
    pairs = Skew.measure(non_leaders, "leader").join(
        pairs, texts.toDF("leader", "leader_text"), ["leader"], spread_by=["node"]
    )
    inputs = [F.col("text"), F.col("leader_text")]
    pairs = with_computed_columns(pairs, method.verify_pairs, inputs, "near boolean")
    return pairs.where("near").select("node", "leader")


def _tile_unresolved_buckets(
    non_leaders: DataFrame, roots: DataFrame, slice_weight: int
) -> DataFrame:
    """Build tiles for buckets whose non-leader members span multiple groups.

    The largest group in each bucket is flagged as `settled`.
    """
    non_leaders = non_leaders.where(F.col("members") > 2)
    skew = Skew.measure(non_leaders, "bucket")
    grouped = non_leaders.join(roots, "node", "left").withColumn(
        "group", F.coalesce("root", "node")
    )
    unresolved_buckets = (
        grouped.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "group")).alias("largest"),
            F.count("*").alias("groups"),
        )
        .where(F.col("groups") > 1)
    )
    members = skew.join(
        grouped, unresolved_buckets, ["bucket"], spread_by=["node"]
    ).select(
        "bucket",
        "node",
        "group",
        (F.col("shingles") + _TEXT_WEIGHT).alias("weight"),
        (F.col("group") == F.col("largest.group")).alias("settled"),
    )
    return replicate_to_tiles(members, skew, slice_weight)


def _label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Make repeated shingle hashes unique by mixing in each one's occurrence index."""
    if run_start_mask(np.sort(shingles)).all():
        return shingles
    order = np.argsort(shingles, kind="stable")
    positions = np.arange(len(shingles))
    occurrence_indices = positions - np.maximum.accumulate(
        positions * run_start_mask(shingles[order])
    )
    labelled = shingles.copy()
    labelled[order] += mix64(occurrence_indices.astype(np.uint64))
    return labelled
