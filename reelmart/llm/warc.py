"""Read and write WARC archives of web pages, with support for segmented records.

A large record is split into a first segment and `continuation` records, which may be in any file.
The reader groups segments by origin record ID, sorts them by segment number and validates the total
length. Chunked transfer encoding is decoded last, because chunks can span segment boundaries.

Reads and writes both stream through Spark's text source, so archives can be of any size, work on
any supported file system, and are committed per task like any other output.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import UUID, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.frames import (
    pack_columns,
    read_table,
    salted_join,
    unpack_columns,
    whole_text,
)
from reelmart.llm.tasks import SLICE_BYTES, Columns, map_batches, with_computed_columns
from reelmart.llm.warc_records import (
    MAGIC,
    encode_chunked,
    format_record,
    gzip_record,
    format_http_head,
    extract_http_payload,
    parse_records,
)
from reelmart.operators.skew import Skew
from reelmart.sources.folders import Folder, Scratch, scratch_path, stash

# Maps the reader's output columns to WARC header fields.
_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "page_id": "warc-page-id",
    "content_type": "content-type",
    "declared_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_SEGMENT_FIELDS = {
    "origin": "warc-segment-origin-id",
    "number": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="

# DuckDB reference query: the expected round-trip result, computed directly from the pages.
ARCHIVED_PAGES_SQL = """
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_revisit THEN first_id END AS refers_to
FROM (
    SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
           min(page_id) OVER (PARTITION BY payload) AS first_id,
           payload_bytes >= 100 AND page_id > first_id AS is_revisit
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
"""


@dataclass(frozen=True)
class ArchiveFormat:
    """WARC writer options. Payloads smaller than `min_revisit_bytes` aren't worth deduplicating."""

    segment_bytes: int = 32 << 10
    chunk_bytes: int = 8 << 10
    min_revisit_bytes: int = 100
    records_per_file: int = 100_000
    gzip_level: int = 1
    content_type: str = "text/html; charset=utf-8"


def write_warc(
    pages: DataFrame,
    path: str,
    id_column: str = "page_id",
    url: str = "url",
    html_column: str = "html",
    layout: ArchiveFormat = ArchiveFormat(),
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row to `*.warc.gz` files in the directory `path`, which must not exist.

    Payloads are deduplicated: the row with the smallest integer ID is the `response`, and its
    duplicates become `revisit` records. Null HTML is written as an empty payload. A null ID or URL
    is omitted from the header, and a row without an ID is never a revisit target. Duplicate rows
    are each written. Other columns are ignored.
    """
    spark = pages.sparkSession
    payload = whole_text(html_column).cast("binary")
    df = pages.select(
        F.col(id_column).cast("long").alias("page_id"),
        F.col(url).alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    df = df.withColumn("key", F.md5(F.to_json(F.struct("page_id", "url", "digest"))))
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with Scratch(spark) as scratch:
        dedup_candidates = df.where(F.length("payload") >= layout.min_revisit_bytes)
        digests = scratch.stash(
            dedup_candidates.select("digest", "page_id", "key").dropna()
        )
        originals = scratch.stash(
            digests.groupBy("digest")
            .agg(
                F.min(F.struct("page_id", "key")).alias("original"),
                F.count("*").alias("copies"),
            )
            .where(F.col("copies") > 1)
        )
        df = Skew.measure(digests, "digest").join(
            df, originals, ["digest"], "left", ["key"]
        )
        original_key = F.when(
            F.col("page_id") > F.col("original.page_id"), F.col("original.key")
        )
        df = df.withColumn("revisited", original_key).drop("original", "copies")
        members = map_batches(
            df, partial(_build_gzip_members, layout=layout, date=date), "member binary"
        )
        # The text writer appends the NUL line separator, restoring each gzip member's last byte.
        writer = members.select(F.col("member").cast("string")).write
        writer.option("maxRecordsPerFile", layout.records_per_file)
        writer.text(path, compression="none", lineSep="\0")
    folder = Folder(spark, path)
    for name in folder.children():
        if name.endswith(".txt"):
            (folder / name).rename(folder / f"{name.removesuffix('.txt')}.warc.gz")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the `*.warc.gz` files under `path`, returning one row per logical record.

    Each row has the main header fields, the `payload`, the number of `segments`, and a `problem`.
    Corrupt records are never dropped: their payload is null and `problem` is `bad_header`,
    `wrong_length`, `missing_segment`, `conflicting_segments` or `bad_framing`. Revisit records also
    have a null payload. Only segments are shuffled, at the cost of scanning the archives twice.
    """
    fragments = spark.read.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    fragments = fragments.text(path, lineSep=MAGIC.decode())
    fragments = fragments.select(
        F.xxhash64("_metadata.file_path"), F.col("value").cast("binary")
    )
    header_schema = ", ".join(f"{name} string" for name in (*_FIELDS, *_SEGMENT_FIELDS))
    unsegmented, segments = (
        map_batches(
            fragments.toDF("file", "piece"),
            partial(_parse_archives, segmented=segmented),
            f"{header_schema}, block binary, problem string",
        )
        for segmented in (False, True)
    )
    records = unsegmented.select(
        *_FIELDS, "block", "problem", F.lit(1).alias("segments")
    )
    decoded = with_computed_columns(
        records.unionByName(_reassemble_segments(segments)),
        _extract_payloads,
        list(map(F.col, ("record_type", "content_type", "block", "problem"))),
        "payload binary, problem string",
    )
    types = {"page_id": "long", "captured_at": "timestamp"}
    return decoded.drop("block").withColumns(
        {n: F.col(n).try_cast(t) for n, t in types.items()}
    )


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an `original` struct with the given `columns` of the response each record refers to.

    The struct is null if no response matches. `records` is scanned more than once, so materialize
    it first.
    """
    responses = (
        records.where(F.col("record_type") == "response")
        .groupBy(F.col("record_id").alias("target"))
        .agg(F.max(F.struct(*columns)).alias("original"))
    )
    packed = pack_columns(records, target=F.col("refers_to"), own=F.col("record_id"))
    revisits = packed.where(F.isnotnull("target"))
    revisits = salted_join(revisits, responses, "target", "left", spread_by="own")
    resolved = revisits.unionByName(
        packed.where(F.isnull("target")), allowMissingColumns=True
    )
    return unpack_columns(resolved, original=F.col("original"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC to show what a downstream reader would get.

    Returns one row per page with the size and SHA-256 of the recovered payload, and whether the
    record is a response or a revisit of another page.
    """
    path = f"{scratch_path(spark, 'archive')}/pages"
    write_warc(read_table(spark, data_dir, "pages"), path)
    payload_stats = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = read_warc(spark, path).withColumns(payload_stats)
    records = stash(
        records.select(
            "record_id", "record_type", "refers_to", "page_id", *payload_stats
        )
    )
    return resolve_revisits(records, ["page_id", *payload_stats]).select(
        "page_id",
        *(F.coalesce(name, f"original.{name}").alias(name) for name in payload_stats),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate each record's segments in segment-number order and validate the result.

    Identical segments are deduplicated. A record is returned once per copy of its first segment.
    """
    segment_number = F.col("number")
    deduplicated = (
        segments.select(
            F.coalesce("origin", "record_id").alias("origin"),
            segment_number.try_cast("int").alias("number"),
            F.col("total_length").try_cast("long").alias("total_length"),
            F.when(F.isnull("origin"), F.struct(*_FIELDS)).alias("head"),
            "block",
            "problem",
        )
        .groupBy("origin", "number", "total_length", "head", "block", "problem")
        .count()
    )
    declared_length = F.max_by("total_length", segment_number)
    has_gaps = (F.min(segment_number) != 1) | (F.max(segment_number) != F.count("*"))
    problem = F.coalesce(
        F.max("problem"),
        F.when(
            F.size(F.collect_set(segment_number)) < F.count("*"), "conflicting_segments"
        ),
        F.when(has_gaps | declared_length.isNull(), "missing_segment"),
        F.when(F.sum(F.length("block")) != declared_length, "wrong_length"),
    )
    records = deduplicated.groupBy("origin").agg(
        F.max("head").alias("head"),
        _concat_binary(
            F.sort_array(F.collect_list(F.struct(segment_number, "block")))["block"]
        ).alias("block"),
        problem.alias("problem"),
        F.count("*").cast("int").alias("segments"),
        F.min_by("count", F.struct(segment_number, "count"))
        .cast("int")
        .alias("copies"),
    )
    return records.select(
        F.explode(F.array_repeat("origin", "copies")).alias("record_id"),
        *(F.col("head")[name].alias(name) for name in _FIELDS if name != "record_id"),
        "block",
        "problem",
        "segments",
    )


def _concat_binary(blocks: Column) -> Column:
    """Concatenate an array of binary values. Spark's string cast preserves arbitrary bytes."""
    return F.array_join(blocks.cast("array<string>"), "").cast("binary")


def _build_gzip_members(
    slices: Iterator[pa.RecordBatch], layout: ArchiveFormat, date: str
) -> Iterator[Columns]:
    for batch in slices:
        records = (
            r
            for row in batch.to_pylist()
            for r in _build_page_records(layout, date, **row)
        )
        yield [[gzip_record(record, layout.gzip_level)[:-1] for record in records]]


def _build_page_records(
    layout: ArchiveFormat,
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    key: str,
    revisited: str | None,
) -> Iterator[bytes]:
    """Serialize one page as a revisit, a response, or a segmented response."""
    record_id = UUID(key, version=3)
    block = format_http_head(layout.content_type)
    common_fields = {
        "WARC-Date": date,
        "WARC-Target-URI": url and quote(url, _URL_SAFE_CHARS),
    }
    fields = {
        "WARC-Type": "revisit" if revisited else "response",
        "WARC-Record-ID": f"<{record_id.urn}>",
        **common_fields,
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if revisited:
        target = f"<{UUID(revisited, version=3).urn}>"
        fields |= {"WARC-Profile": _REVISIT_PROFILE, "WARC-Refers-To": target}
    else:
        block += encode_chunked(payload, layout.chunk_bytes)
    offsets = range(0, len(block), layout.segment_bytes)
    for segment_number, offset in enumerate(offsets, 1):
        if segment_number > 1:
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": f"<{uuid5(record_id, str(segment_number)).urn}>",
                **common_fields,
                "WARC-Segment-Origin-ID": f"<{record_id.urn}>",
                "WARC-Segment-Total-Length": (
                    len(block) if segment_number == len(offsets) else None
                ),
            }
        fields["WARC-Segment-Number"] = segment_number if len(offsets) > 1 else None
        yield format_record(fields, block[offset : offset + layout.segment_bytes])


def _parse_archives(
    slices: Iterator[pa.RecordBatch], segmented: bool
) -> Iterator[Columns]:
    """Yield batches of segments if `segmented` is true, or of unsegmented records otherwise.

    Relies on each task receiving whole files, in order.
    """
    fragments = (row for batch in slices for row in zip(*batch.to_pydict().values()))
    header_names = [*_FIELDS.values(), *_SEGMENT_FIELDS.values()]
    rows = []
    buffered_bytes = 0
    for _, file_fragments in groupby(fragments, itemgetter(0)):
        for fields, block, problem in parse_records(map(itemgetter(1), file_fragments)):
            if (_SEGMENT_FIELDS["number"] in fields) == segmented:
                rows.append((*map(fields.get, header_names), block, problem))
                buffered_bytes += (
                    len(block) + sum(map(len, fields.values())) + len(MAGIC)
                )
            if buffered_bytes > SLICE_BYTES:
                yield list(zip(*rows))
                rows, buffered_bytes = [], 0
    yield list(zip(*rows))


def _extract_payloads(*columns: pa.Array) -> Columns:
    results = []
    for record_type, content_type, block, problem in zip(
        *(c.to_pylist() for c in columns)
    ):
        if problem or record_type == "revisit":
            results.append((None, problem))
        elif (content_type or "").lower().startswith("application/http"):
            payload = extract_http_payload(block)
            results.append((payload, "bad_framing" if payload is None else None))
        else:
            results.append((block, None))
    return list(zip(*results))
