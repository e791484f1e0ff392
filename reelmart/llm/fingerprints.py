"""Document fingerprints: bottom-k sketches of shingle hashes (Broder, 1997).

A sketch is the ascending array of the `k` smallest distinct hashes of a text's word shingles. It is
a uniform sample, drawn consistently across texts, so sketches can be merged into the sketch of a
union or compared to estimate overlap. Everything except the hashing uses built-in Spark
expressions. Sketches must have the same `k` to be merged or compared.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.arrays import bounds_of, to_list_array, run_start_mask
from reelmart.llm.frames import ROW_COLUMN, pack_columns, unpack_columns, whole_text
from reelmart.llm.tasks import Columns, with_computed_columns
from reelmart.llm.words import SHINGLE_WORDS, hash_shingles

SKETCH_SIZE = 128

# Hashes are truncated to 63 bits to preserve their sort order as Spark's signed longs.
_HASH_RANGE = float(1 << 63)


def with_sketches(
    df: DataFrame,
    text_columns: Sequence[str] = ("text",),
    output_columns: Sequence[str] = ("sketch",),
    k: int = SKETCH_SIZE,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add a sketch for each of `text_columns`, named by the matching entry in `output_columns`.

    Case and whitespace are normalised. Text shorter than a shingle yields one hash; null text or
    text without words yields none. Rows are processed independently, so duplicates are preserved.
    Existing columns with the output names are replaced.
    """

    def sketch_texts(texts: pa.Array) -> pa.Array:
        sorted_hashes = (
            np.sort(hashes >> 1) for hashes in hash_shingles(texts, shingle_words)
        )
        bottom_k = [hashes[run_start_mask(hashes)][:k] for hashes in sorted_hashes]
        bounds = bounds_of(list(map(len, bottom_k)))
        return to_list_array(np.concatenate(bottom_k).view(np.int64), bounds)

    def sketch_batch(*columns: pa.Array) -> Columns:
        return list(map(sketch_texts, columns))

    schema = ", ".join(f"`{name}` array<long>" for name in output_columns)
    return with_computed_columns(
        df, sketch_batch, list(map(whole_text, text_columns)), schema
    )


def merge_sketches(
    df: DataFrame,
    keys: Sequence[str],
    sketch_column: str = "sketch",
    k: int = SKETCH_SIZE,
) -> DataFrame:
    """Merge sketches into one `sketch` per key, e.g. across the pages of a book or a site.

    Null keys form their own group. Null sketches and duplicate rows add no hashes. Each task keeps
    at most `k` hashes per key before the shuffle, so groups can be arbitrarily large.
    """
    hashes_df = pack_columns(df, hash=F.explode_outer(sketch_column))
    hashes_df = hashes_df.withColumn(
        ROW_COLUMN, F.struct(*(F.col(ROW_COLUMN)[key].alias(key) for key in keys))
    )
    rank = F.dense_rank().over(
        Window.partitionBy(ROW_COLUMN).orderBy(F.asc_nulls_last("hash"))
    )
    bottom_k_df = (
        hashes_df.distinct().withColumn("place", rank).where(F.col("place") <= k)
    )
    merged_df = bottom_k_df.groupBy(ROW_COLUMN).agg(
        F.sort_array(F.collect_list("hash")).alias("hashes")
    )
    return unpack_columns(merged_df, sketch=F.col("hashes"))


def merge(left: Column | str, right: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Return the sketch of the union of two texts' shingles."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def estimate_jaccard(
    left: Column | str, right: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two shingle sets, returning 1 if both are empty.

    The result is exact if their union has at most `k` shingles.
    """
    common = F.array_intersect(left, right)
    sample_size = F.least(F.size(left) + F.size(right) - F.size(common), F.lit(k))
    return _ratio_or_one(
        F.size(F.array_intersect(merge(left, right, k), common)), sample_size
    )


def estimate_containment(
    query: Column | str, target: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of `query`'s shingles in `target`, returning 1 if `query` is empty.

    If the `target` sketch is full, only hashes up to its maximum can be compared. The result is
    null if `query` has no such hash, e.g. when comparing a sentence with a book.
    """
    max_hash = F.coalesce(F.get(target, k - 1), F.lit((1 << 63) - 1))
    sample_size = F.size(F.filter(query, lambda value: value <= max_hash))
    n_matches = F.size(F.array_intersect(query, target))
    return F.when(F.size(query) == 0, 1.0).otherwise(
        F.try_divide(n_matches, sample_size)
    )


def estimate_distinct_shingles(sketch: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Estimate shingle cardinality: exact below `k`, else relative error about 1 / sqrt(k - 2)."""
    estimate = (k - 1) * _HASH_RANGE / (F.get(sketch, k - 1) + 1.0)
    return F.coalesce(estimate, F.array_size(sketch).cast("double"))


def sketch_to_hex(sketch: Column | str) -> Column:
    """Serialise a sketch as a string of 16 hex digits per hash, for use as a key or in exports."""
    return F.array_join(
        F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )


def _ratio_or_one(count: Column, total: Column) -> Column:
    return F.when(total == 0, 1.0).otherwise(count / total)
