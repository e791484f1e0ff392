"""Tests for WARC round trips and hand-built archives. Corrupt records are synthetic test data."""

import gzip
import zlib
from random import Random

import pytest
from pyspark.errors import AnalysisException

from reelmart.llm.warc import (
    ARCHIVED_PAGES_SQL,
    ArchiveFormat,
    archived_pages,
    read_warc,
    resolve_revisits,
    write_warc,
)
from reelmart.llm.warc_records import gzip_record, extract_http_payload
from reelmart.session import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, query, sample_table
from tests.support import assert_same_rows, collect_rows

SCHEMA = "page_id long, url string, html string"
CHUNKED = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
MESSAGE = (
    CHUNKED
    + b"4;note=x\r\n\xff\x00ab\r\nA\r\n\r\n0\r\n\r\nend\r\n0\r\nTrailer: y\r\n\r\n"
)
PAYLOAD = b"\xff\x00ab\r\n0\r\n\r\nend"


def record(block: bytes, *fields: str, length: object = None) -> bytes:
    headers = [
        "WARC/1.0",
        *fields,
        f"content-length: {len(block) if length is None else length}",
    ]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def segments(
    record_id: str, message: bytes = MESSAGE, total: int | None = None
) -> list[bytes]:
    """Split a response into five-byte WARC segments so its HTTP framing spans segment boundaries."""
    first_block, *continuations = (
        message[i : i + 5] for i in range(0, len(message), 5)
    )
    headers = (
        "WARC-Type: response",
        f"WARC-Record-ID: {record_id}",
        "Content-Type:\r\n application/http",
    )
    records = [record(first_block, *headers, "WARC-Segment-Number: 1")]
    for segment_number, block in enumerate(continuations, 2):
        fields = [
            f"WARC-Segment-Origin-ID: {record_id}",
            f"WARC-Segment-Number: {segment_number}",
        ]
        if segment_number == len(continuations) + 1:
            fields.append(f"WARC-Segment-Total-Length: {total or len(message)}")
        records.append(record(block, "WARC-Type: continuation", *fields))
    return records


@pytest.mark.parametrize(
    "body", [b"", b"5\r\nabc", b"x\r\n", b"2\r\nabc\r\n0\r\n", b"1\r\na\r\n"]
)
def test_malformed_chunked_encoding_returns_no_payload(body):
    assert extract_http_payload(CHUNKED + body) is None
    assert extract_http_payload(b"HTTP/1.1 200 OK\r\n\r\n" + body) == body


def test_large_gzipped_record_ends_with_zero_byte():
    content = bytes(17 << 20)
    assert (
        gzip_record(content, 1)[-1] == 0
        and gzip.decompress(gzip_record(content, 1)) == content
    )


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    valid, gap = segments("sound"), segments("gap")
    records = [*valid, valid[3], *gap[:2], *gap[3:], *segments("short", total=999)]
    records += [
        *segments("headless")[1:],
        *segments("endless")[:-1],
        *segments("twice") * 2,
    ]
    records += [*segments("clash"), segments("clash", MESSAGE.upper())[5]]
    records += segments("torn", MESSAGE[:-20])
    records += [record(b"WARC/1.1 inside", "WARC-Record-ID: plain")]
    records += [record(b"x", "WARC-Record-ID: unsized", length="many")]
    Random(1).shuffle(records)
    for part in range(3):
        truncated_record = (
            record(b"abc", f"WARC-Record-ID: cut {part}", length=99)
            if part < 2
            else b""
        )
        content = b"".join(map(gzip.compress, [*records[part::3], truncated_record]))
        (tmp_path / f"{part}.warc.gz").write_bytes(content)

    result_df = read_warc(spark, str(tmp_path)).coalesce(1)

    assert collect_rows(result_df, "record_id", "payload", "problem") == [
        ("clash", None, "conflicting_segments"),
        ("cut 0", None, "wrong_length"),
        ("cut 1", None, "wrong_length"),
        ("endless", None, "missing_segment"),
        ("gap", None, "missing_segment"),
        ("headless", None, "missing_segment"),
        ("plain", b"WARC/1.1 inside", None),
        ("short", None, "wrong_length"),
        ("sound", PAYLOAD, None),
        ("torn", None, "bad_framing"),
        *[("twice", PAYLOAD, None)] * 2,
        ("unsized", None, "bad_header"),
    ]


def test_edge_case_pages_round_trip_byte_for_byte(spark, tmp_path):
    nested_warc = record(b"a record within a page").decode() * 9
    texts = [
        *EDGE_CASE_TEXTS,
        nested_warc,
        generate_text("long", 100_000),
        "x" * 99,
        "x" * 99,
        *[generate_text(1, 50)] * 30,
    ]
    rows = [
        (page_id, f"http://example.org/{page_id}", text)
        for page_id, text in enumerate(texts)
    ]
    rows += [
        rows[9],
        (None, None, nested_warc),
        (99, "http://example.org/ä b\r\nWARC-Type: x", ""),
    ]
    pages_df = create_local_df(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS digest", "2 AS payload"
    )
    layout = ArchiveFormat(segment_bytes=300, chunk_bytes=70, records_per_file=500)

    write_warc(pages_df, str(tmp_path / "out"), layout=layout)
    records = resolve_revisits(
        read_warc(spark, str(tmp_path / "out")), ["payload"]
    ).collect()

    actual = [(row.page_id, (row.original or row).payload) for row in records]
    assert_same_rows(
        actual, [(page_id, (text or "").encode()) for page_id, _, text in rows]
    )
    assert sum(row.record_type == "revisit" for row in records) == 29
    assert max(row.segments for row in records) > 2000
    assert "http://example.org/%C3%A4%20b%0D%0AWARC-Type:%20x" in {
        row.url for row in records
    }


def test_writes_one_gzip_member_per_record_and_rejects_overwrite(spark, tmp_path):
    pages_df = create_local_df(
        spark, [(1, "a:1", "one"), (2, "a:2", "two")], SCHEMA
    ).coalesce(1)
    write_warc(pages_df, str(tmp_path / "out"))
    remaining = b"".join(
        path.read_bytes() for path in (tmp_path / "out").glob("*.warc.gz")
    )
    for _ in range(2):
        decompressor = zlib.decompressobj(31)
        content = decompressor.decompress(remaining)
        remaining = decompressor.unused_data
        assert (
            content.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
            and decompressor.eof
        )
    assert not remaining
    with pytest.raises(AnalysisException, match="already exists"):
        write_warc(pages_df, str(tmp_path / "out"))


def test_round_trip_matches_reference_sql(spark, small_dir, tmp_path):
    pages_df = spark.read.parquet(f"{small_dir}/pages.parquet")
    duplicates_df = pages_df.selectExpr(
        "-1 - page_id", "url", "IF(page_id % 9 = 0, NULL, html)"
    )
    pages_df.union(duplicates_df).write.parquet(str(tmp_path / "pages.parquet"))
    expected = query(ARCHIVED_PAGES_SQL, pages=sample_table(str(tmp_path), "pages"))
    assert collect_rows(archived_pages(spark, str(tmp_path))) == collect_rows(expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_local_df(spark, [], SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert archived_pages(spark, str(tmp_path)).isEmpty()
