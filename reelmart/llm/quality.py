"""A k-nearest-neighbours (k-NN) document quality classifier.

Documents are vectorised by feature hashing their words, word shapes and shape bigrams. A truncated
SVD of the labelled vectors defines the latent semantic space. The labelled embeddings are
broadcast, exact cosine similarity to all of them is computed in blocks, and each document is scored
by a similarity-weighted vote of its nearest neighbours.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.arrays import GOLDEN_GAMMA, to_binary_array, flatten_bytes, mix64
from reelmart.llm.frames import read_table, whole_text
from reelmart.llm.tasks import Columns, with_computed_columns
from reelmart.llm.words import split_words, build_term_vectors
from reelmart.session import broadcast_if_small

MAX_LABELLED = 8000
MIN_QUALITY_SCORE = 0.3

_FOLDS = 5
_WORD_CELLS = 1024
_SHAPE_CELLS = 512
_PAIR_CELLS = 512
_NUM_FEATURES = _WORD_CELLS + _SHAPE_CELLS + _PAIR_CELLS
_BLOCK_ROWS = 256
_POWER_ITERATIONS = 3
# Weights are cosine similarities raised to this power, so one close match outweighs a few weak ones.
_SIMILARITY_EXPONENT = 8

# Word shapes map uppercase to "A", other letters to "0"-free "a" and digits to "0". Symbols are kept.
_BYTE_SHAPES = np.array(
    [
        ord(
            "a"
            if c > "\x7f" or c.islower()
            else "A" if c.isupper() else "0" if c.isdigit() else c
        )
        for c in map(chr, range(256))
    ],
    np.uint64,
)


@dataclass(frozen=True)
class KnnQualityModel:
    """A k-NN model storing labelled documents as unit `vectors` in the space spanned by `basis`."""

    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def vote(self, texts: pa.Array, neighbours: int) -> np.ndarray:
        """Score each text, processing rows in blocks to bound memory usage."""
        blocks = (texts[i : i + _BLOCK_ROWS] for i in range(0, len(texts), _BLOCK_ROWS))
        return np.concatenate([self._vote_block(block, neighbours) for block in blocks])

    def embed(self, terms: np.ndarray) -> np.ndarray:
        """Project term vectors into the latent space and normalise; zero projections stay zero."""
        return _l2_normalise(terms @ self.basis)

    def _vote_block(self, texts: pa.Array, neighbours: int) -> np.ndarray:
        terms = vectorise_documents(texts)
        scores = np.where(terms.any(axis=1), 0.5, 0.0)
        if not len(self.labels):
            return scores
        cosines = self.embed(terms) @ self.vectors.T
        kth = max(len(self.labels) - neighbours, 0)
        row, neighbour = np.divmod(
            np.flatnonzero(cosines >= np.partition(cosines, kth)[:, kth, None]),
            len(self.labels),
        )
        weights = (
            np.maximum(cosines[row, neighbour], 0).astype(np.float64)
            ** _SIMILARITY_EXPONENT
        )
        total_weight = np.bincount(row, weights, len(texts))
        positive_weight = np.bincount(row, weights * self.labels[neighbour], len(texts))
        return np.divide(
            positive_weight, total_weight, out=scores, where=total_weight > 0
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_labelled: int = MAX_LABELLED,
    dimensions: int = 48,
) -> KnnQualityModel:
    """Fit a model on at most `max_labelled` documents, sampled by id hash.

    The limit bounds both the data collected to the driver (4 KB per document) and the broadcast
    size. Labels other than 0 and 1, null ids, labels without a document and texts without words are
    ignored. Duplicate ids use their mean label and their lexicographically smallest text.
    """
    texts = docs.select(F.col(id_column).alias("id"), whole_text(text).alias("text"))
    sampled_labels = (
        labels.select(
            F.col(id_column).alias("id"), F.col(label).cast("double").alias("label")
        )
        .where(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
        .join(texts.select("id").distinct(), "id")
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_labelled)
    )
    sample = texts.join(broadcast_if_small(sampled_labels, max_labelled), "id").groupBy(
        "id", "label"
    )
    sample = sample.agg(F.min("text").alias("text"))
    sample = with_computed_columns(
        sample, _pack_term_vectors, [F.col("text")], "terms binary"
    )
    collected = sample.drop("text").toArrow().sort_by("id")

    packed, _ = flatten_bytes(collected["terms"].combine_chunks())
    terms = packed.view(np.float16).reshape(-1, _NUM_FEATURES).astype(np.float32)
    has_words = terms.any(axis=1)
    terms = terms[has_words]
    basis = _top_singular_vectors(terms, dimensions)
    return KnnQualityModel(
        basis, _l2_normalise(terms @ basis), collected["label"].to_numpy()[has_words]
    )


def score_quality(
    docs: DataFrame, model: KnnQualityModel, text: str = "text", neighbours: int = 9
) -> DataFrame:
    """Add `score`, the similarity-weighted fraction of nearest neighbours labelled 1.

    The score depends only on the text. Ties with the k-th neighbour are included. Null texts and
    texts without words score 0. Other texts score 0.5 if no neighbour is similar or the model is
    empty. Rows are scored independently, so duplicates are kept. An existing `score` is replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        docs,
        lambda texts: [broadcast_model.value.vote(texts, neighbours)],
        [whole_text(text)],
        "score double",
    )


def is_held_out(id_column: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set used to measure accuracy."""
    return F.crc32(F.col(id_column).cast("string")) % _FOLDS == 0


def fit_corpus_quality_model(spark: SparkSession, data_dir: str) -> KnnQualityModel:
    """Fit a model on the `documents` and `labels` in `data_dir`, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the 0.3 threshold to be kept."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, fit_corpus_quality_model(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def vectorise_documents(texts: pa.Array) -> np.ndarray:
    """Build one feature vector per text, weighting words, word shapes and shape bigrams equally.

    A shape encodes a word's first and last byte classes, its bucketed length, and whether it
    repeats the previous word.
    """
    words = split_words(texts)
    hashes = words.hashes()
    first_word_indices = words.bounds[:-1][np.diff(words.bounds) > 0]

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[first_word_indices] = 0
        return shifted

    shape = (
        _BYTE_SHAPES[words.data[words.starts]] << 8
        | _BYTE_SHAPES[words.data[words.ends - 1]]
    )
    shape = shape << 1 | (hashes == lag(hashes))
    length_bucket = np.minimum((words.ends - words.starts) // 3, 7).astype(np.uint64)
    feature_groups = (
        (hashes, _WORD_CELLS),
        (mix64(shape << 3 | length_bucket), _SHAPE_CELLS),
        (mix64(lag(shape) * GOLDEN_GAMMA + shape), _PAIR_CELLS),
    )
    return np.hstack(
        [
            build_term_vectors(terms, words.bounds, buckets)
            for terms, buckets in feature_groups
        ]
    )


def _pack_term_vectors(texts: pa.Array) -> Columns:
    blocks = (texts[i : i + _BLOCK_ROWS] for i in range(0, len(texts), _BLOCK_ROWS))
    terms = np.vstack(
        [vectorise_documents(block).astype(np.float16) for block in blocks]
    )
    return [
        to_binary_array(
            terms.view(np.uint8).ravel(), np.arange(len(texts) + 1) * 2 * _NUM_FEATURES
        )
    ]


def _top_singular_vectors(terms: np.ndarray, rank: int) -> np.ndarray:
    """Return the top right singular vectors as columns, using randomised subspace iteration."""
    subspace = np.random.default_rng(0).standard_normal(
        (_NUM_FEATURES, rank + 16), np.float32
    )
    for _ in range(_POWER_ITERATIONS):
        subspace = np.linalg.qr(terms.T @ (terms @ subspace)).Q
    projected = terms @ subspace
    _, eigenvectors = np.linalg.eigh(projected.T @ projected)
    return subspace @ eigenvectors[:, ::-1][:, :rank]


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=np.zeros_like(vectors), where=norms > 1e-6)
