"""Exact substring deduplication across a corpus, using one suffix array per shard.

A corpus-wide suffix array would not fit on one machine. Identical windows share an anchor, so
sharding by anchor still finds every duplicate.

1. Split texts into chunks by anchor. An anchor that occurs once cannot contain a duplicate, so only
   the chunks of recurring anchors are extracted.
2. Deduplicate identical chunks and keep a count, so each is processed only once.
3. Concatenate each shard's chunks and sort the suffixes. Adjacent suffixes with a long enough
   common prefix are identical windows, and windows that occur at least twice are duplicates.

An anchor whose distinct chunks exceed the shard size limit is not sorted. Its chunks are processed
recursively as texts, using longer anchors (up to the full window) to separate them. Hashes only
determine partitioning; window equality is always checked on the bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.anchors import split_anchored_chunks
from reelmart.llm.arrays import (
    to_binary_array,
    bounds_of,
    flatten_bytes,
    run_start_mask,
)
from reelmart.llm.frames import (
    ROW_COLUMN,
    pack_columns,
    read_table,
    unpack_columns,
    whole_text,
)
from reelmart.llm.suffix_array import build_lcp_array, build_suffix_array
from reelmart.llm.tasks import Columns, map_batches, map_groups, with_computed_columns
from reelmart.operators.skew import Skew
from reelmart.sources.folders import Scratch, freeing_shuffles

MIN_BYTES = 400

_SHARD_BYTES = 1 << 18
_CHUNKS_PER_BATCH = 5000
_TEXT_OFFSET_BOUND = 1 << 32
# Each recursion level divides the number of possible anchor positions in a window by this factor.
_NARROWING_FACTOR = 8
_SPANS_TYPE = "array<struct<start: long, end: long>>"


def remove_repeated_passages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    min_bytes: int = MIN_BYTES,
    whole_characters: bool = False,
    max_anchor_bytes: int = 1 << 20,
) -> DataFrame:
    """Add each text's `kept_bytes` and maximal `removed_spans` (byte offsets, end exclusive).

    A byte is removed if it is in a window of `min_bytes` bytes that also occurs at another position
    in any text, including overlapping positions in the same text. All occurrences are removed, and
    matches never cross text boundaries. With `whole_characters`, partially covered characters are
    kept so the output is valid UTF-8. `max_anchor_bytes` bounds task memory without affecting
    results.

    Null texts are treated as empty. Duplicate rows count as repeats, so their text is removed from
    every copy. Ids are only used to distribute work and may be null or non-unique. Existing columns
    with the output names are replaced.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    content = whole_text(text).cast("binary")
    doc_key = F.concat(
        F.xxhash64(id_column).cast("string"), F.lit(":"), whole_text(text)
    )
    packed = pack_columns(docs, owner=_digest(doc_key))
    texts = docs.select(_digest(doc_key), content, F.lit(1)).toDF(
        "owner", "bytes", "copies"
    )
    with freeing_shuffles(docs.sparkSession):
        spans = _find_repeated_spans(
            texts, min_bytes, min_bytes * 2 // 3, max_anchor_bytes
        )
    deduplicated = with_computed_columns(
        packed.join(spans, "owner", "left"),
        partial(_remove_spans, whole_characters=whole_characters),
        [whole_text(F.col(ROW_COLUMN)[text]), F.col("spans")],
        f"kept_bytes binary, removed_spans {_SPANS_TYPE}",
    )
    return unpack_columns(
        deduplicated,
        kept_bytes=F.col("kept_bytes"),
        removed_spans=F.col("removed_spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the effect of removing all repeated passages of at least 400 bytes.

    Return one row per document with its size, removed byte and span counts, and a hash of the
    remaining bytes.
    """
    size = F.octet_length(whole_text("text")).cast("long")
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, slack: int, max_anchor_bytes: int
) -> DataFrame:
    """Materialise the maximal `spans` covered by repeated windows in each `owner`'s `bytes`.

    Each row of `texts` represents `copies` identical rows. Anchors are `window - slack` bytes long.
    """
    with Scratch(texts.sparkSession) as scratch:
        locations = scratch.stash(_locate_anchors(texts, window, window - slack))
        skew = Skew.measure(locations, "anchor")
        chunks = scratch.stash(_find_candidate_chunks(texts, locations, skew))
        scratch.release(locations)

        hot_anchors = scratch.stash(
            chunks.select("anchor", "digest", "length")
            .distinct()
            .groupBy("anchor")
            .agg(F.sum("length").alias("size"))
            .where((F.col("size") > max_anchor_bytes) & F.lit(slack > 0))
        )
        distinct_chunks = chunks.groupBy("anchor", "digest", "bytes").agg(
            F.sum("copies").alias("copies")
        )
        if hot_anchors.isEmpty():
            chunk_spans = _search_shards(distinct_chunks, window)
        else:
            regular_chunks, hot_chunks = (
                skew.join(distinct_chunks, hot_anchors, ["anchor"], how, ["digest"])
                for how in ("left_anti", "left_semi")
            )
            hot_chunks = scratch.stash(hot_chunks.withColumnRenamed("digest", "owner"))
            hot_spans = _find_repeated_spans(
                hot_chunks, window, slack // _NARROWING_FACTOR, max_anchor_bytes
            )
            chunk_spans = _search_shards(regular_chunks, window).union(hot_spans)

        chunk_spans = scratch.stash(chunk_spans)
        exploded = chunks.join(chunk_spans, "digest").select(
            "owner", "start", F.explode("spans").alias("span")
        )
        span = F.struct(
            *(
                (F.col("start") + F.col("span")[field]).alias(field)
                for field in ("start", "end")
            )
        )
        spans = exploded.groupBy("owner").agg(
            F.sort_array(F.collect_set(span)).alias("spans")
        )
        merged = with_computed_columns(
            spans, _merge_spans, [F.col("spans")], f"spans {_SPANS_TYPE}"
        )
        return scratch.keep(scratch.stash(merged))


def _locate_anchors(texts: DataFrame, window: int, anchor_length: int) -> DataFrame:
    """Return each chunk's location, its anchor, and a lower bound on the anchor's count there."""

    def locate_chunks(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slices:
            blocks = list(
                split_anchored_chunks(
                    *flatten_bytes(batch["bytes"]), window, anchor_length
                )
            )
            if blocks:
                rows, starts, lengths, anchors, is_recurring = map(
                    np.concatenate, zip(*blocks)
                )
                occurrences = batch["copies"].to_numpy()[rows] + is_recurring
                yield batch["owner"].take(rows), starts, lengths, anchors, occurrences

    schema = "owner binary, start int, length int, anchor long, sightings long"
    return map_batches(texts.select("owner", "bytes", "copies"), locate_chunks, schema)


def _find_candidate_chunks(
    texts: DataFrame, locations: DataFrame, skew: Skew
) -> DataFrame:
    """Return the chunks whose anchor occurs more than once, with their `bytes` and `digest`."""
    repeated_anchors = (
        locations.groupBy("anchor")
        .agg(F.sum("sightings").alias("seen"))
        .where("seen > 1")
    )
    candidates = (
        skew.join(
            locations, repeated_anchors, ["anchor"], "left_semi", ["owner", "start"]
        )
        .groupBy("owner")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "length", "anchor"))).alias(
                "wanted"
            )
        )
    )
    schema = (
        "owner binary, copies long, start int, length int, anchor long, bytes binary"
    )
    chunks = map_batches(texts.join(candidates, "owner"), _extract_chunks, schema)
    return chunks.withColumn("digest", _digest(F.col("bytes")))


def _extract_chunks(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Extract chunk bytes, avoiding Spark's `substring`, which copies the whole text per chunk."""
    for batch in slices:
        data, offsets = flatten_bytes(batch["bytes"])
        candidates = batch["wanted"].flatten()
        parent_rows = batch["wanted"].value_parent_indices()
        for batch_start in range(0, len(candidates), _CHUNKS_PER_BATCH):
            selection = slice(batch_start, batch_start + _CHUNKS_PER_BATCH)
            rows, (starts, lengths, anchors) = (
                parent_rows[selection],
                candidates[selection].flatten(),
            )
            flat_starts = offsets[rows] + starts
            chunks = [
                data[start:end].tobytes()
                for start, end in zip(flat_starts, flat_starts + lengths)
            ]
            parent_columns = batch.select(["owner", "copies"]).take(rows).columns
            yield *parent_columns, starts, lengths, anchors, chunks


def _search_shards(distinct_chunks: DataFrame, window: int) -> DataFrame:
    search = partial(_search_shard, window=window)
    return map_groups(
        distinct_chunks,
        ["anchor"],
        search,
        f"digest binary, spans {_SPANS_TYPE}",
        _SHARD_BYTES,
    )


def _search_shard(pieces: pa.RecordBatch, _: np.ndarray, window: int) -> Columns:
    """Return the spans of repeated windows per chunk, omitting chunks that have none."""
    data, offsets = flatten_bytes(pieces["bytes"])
    suffix_array = build_suffix_array(data)
    window_ids = np.cumsum(build_lcp_array(data, suffix_array) < window)
    # Windows that extend past the end of their chunk do not count as occurrences.
    lengths = np.stack(
        [np.diff(offsets) - window + 1, np.full(len(pieces), window - 1)], axis=1
    )
    copies = np.repeat(np.outer(pieces["copies"].to_numpy(), [1, 0]), lengths.ravel())[
        suffix_array
    ]
    is_repeated = np.zeros(len(data), bool)
    is_repeated[
        suffix_array[(np.bincount(window_ids, copies)[window_ids] > 1) & (copies > 0)]
    ] = True

    is_run_start = run_start_mask(is_repeated)
    is_run_start[offsets[:-1]] = True
    run_bounds = np.append(np.flatnonzero(is_run_start), len(data))
    runs = np.flatnonzero(is_repeated[run_bounds[:-1]])
    spans = _group_spans_by_row(
        run_bounds[runs], run_bounds[runs + 1] + window - 1, offsets
    )
    matched_rows = np.flatnonzero(np.diff(spans.offsets))
    return pieces["digest"].take(matched_rows), spans.take(matched_rows)


def _merge_spans(spans: pa.Array) -> Columns:
    """Merge adjacent or overlapping spans in each row. Spans must be sorted."""
    offsets = np.arange(len(spans) + 1) * _TEXT_OFFSET_BOUND
    starts, ends = _flatten_spans(spans, offsets)
    ends = np.maximum.accumulate(ends)
    is_new_span = starts > np.r_[-1, ends[:-1]]
    return [
        _group_spans_by_row(
            starts[is_new_span], ends[np.roll(is_new_span, -1)], offsets
        )
    ]


def _remove_spans(texts: pa.Array, spans: pa.Array, whole_characters: bool) -> Columns:
    """Remove spans from each text and return the remaining bytes and the spans actually removed."""
    data, offsets = flatten_bytes(texts)
    starts, ends = _flatten_spans(spans, offsets)
    if whole_characters:
        is_continuation = np.append((data & 0xC0) == 0x80, False)
        while is_continuation[starts].any() or is_continuation[ends].any():
            starts = starts + is_continuation[starts]
            ends = ends - is_continuation[ends]
        starts, ends = starts[starts < ends], ends[starts < ends]

    run_lengths = np.diff(
        np.stack([starts, ends], axis=1).ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    kept_offsets = offsets - bounds_of(ends - starts)[np.searchsorted(starts, offsets)]
    return to_binary_array(kept_bytes, kept_offsets), _group_spans_by_row(
        starts, ends, offsets
    )


def _flatten_spans(spans: pa.Array, offsets: np.ndarray) -> list[np.ndarray]:
    """Convert row-relative spans to absolute starts and ends, given the row `offsets`."""
    row_starts = offsets[spans.value_parent_indices()]
    return [row_starts + field.to_numpy() for field in spans.flatten().flatten()]


def _group_spans_by_row(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Group sorted spans over concatenated rows into one list of row-relative spans per row."""
    bounds = np.searchsorted(starts, offsets)
    row_starts = np.repeat(offsets[:-1], np.diff(bounds))
    spans = pa.StructArray.from_arrays(
        [starts - row_starts, ends - row_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans)


def _digest(content: Column) -> Column:
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))
