"""Tests for suffix arrays and passage deduplication against brute-force references."""

import re
from collections import Counter
from hashlib import sha256
from itertools import pairwise
from os.path import commonprefix
from random import Random

import numpy as np
import pytest

from reelmart.llm.repeated_passages import remove_repeated_passages, repeated_passages
from reelmart.llm.suffix_array import build_lcp_array, build_suffix_array
from reelmart.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    collect_sorted,
    generate_text,
    sample_table,
)
from tests.support import LARGE_DATA_CONF, collect_rows, with_settings


def reference_passage_dedup(texts: list, window: int) -> list[tuple[bytes, list[dict]]]:
    contents = [(text or "").encode() for text in texts]
    hashes = [
        [hash(c[i : i + window]) for i in range(len(c) - window + 1)] for c in contents
    ]
    counts = Counter(h for doc_hashes in hashes for h in doc_hashes)
    results = []
    for content, doc_hashes in zip(contents, hashes):
        duplicate_mask = bytearray(len(content))
        for start in (start for start, h in enumerate(doc_hashes) if counts[h] > 1):
            duplicate_mask[start : start + window] = b"x" * window
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", duplicate_mask)
        ]
        results.append(
            (
                bytes(
                    byte for byte, masked in zip(content, duplicate_mask) if not masked
                ),
                spans,
            )
        )
    return results


def test_suffix_and_lcp_arrays_match_brute_force():
    rng = Random(1)
    for _ in range(600):
        alphabet = rng.choice([b"a", b"ab", b"abc", b"\x00\xff", bytes(range(256))])
        words = (bytes(rng.choices(alphabet, k=rng.randint(1, 3))) for _ in range(8))
        content = b"".join(word * rng.choice([0, 1, 2, 20]) for word in words)
        content *= rng.randint(0, 3)
        data = np.frombuffer(content, np.uint8)
        expected = sorted(range(len(content)), key=lambda start: content[start:])
        expected_lcp = [
            len(commonprefix([content[a:], content[b:]])) for a, b in pairwise(expected)
        ]
        suffix_array = build_suffix_array(data)
        assert (
            suffix_array.tolist() == expected
            and build_lcp_array(data, suffix_array)[1:].tolist() == expected_lcp
        )


def test_removes_only_duplicate_passages(spark):
    exact, short, split = (
        generate_text(seed, 200).encode("ascii", "ignore").decode() for seed in "abc"
    )
    long_text = generate_text("long", 40_000)
    texts = [
        f"1{exact[:400]}2",
        f"3{exact[:400]}4",
        f"5{short[:399]}6",
        f"7{short[:399]}8",
    ]
    texts += [
        split[:200],
        split[200:400],
        split[:400],
        "z" * 400,
        "y" * 401,
        "xyz" * 134,
    ]
    texts += [
        long_text,
        replace_words(long_text, 300),
        f"{generate_text(1, 90)} between {generate_text(1, 90)}",
        *EDGE_CASE_TEXTS,
    ]
    actual = collect_sorted(
        remove_repeated_passages(documents(spark, texts)), "kept_bytes", "removed_spans"
    )
    assert actual == reference_passage_dedup(texts, 400)
    assert [kept_bytes for kept_bytes, _ in actual[:2]] == [b"12", b"34"]
    assert [bool(spans) for _, spans in actual[2:10]] == [False] * 6 + [True, False]


@pytest.mark.parametrize(
    ("window", "max_anchor_bytes"), [(1, 10**6), (13, 10**6), (60, 300)]
)
def test_splits_skewed_anchors_without_missing_duplicates(
    spark, window, max_anchor_bytes
):
    rng = Random(window)
    shared_text = generate_text("shared", 9)

    def generate_noise() -> str:
        return "".join(rng.choices("abé", k=rng.randint(0, 30)))

    texts = [
        generate_noise() + shared_text[: rng.choice([0, 45, 99])] + generate_noise()
        for _ in range(200)
    ]
    texts += ["a" * 900, "ab" * 300, *[generate_text("copy", 40)] * 100]
    with with_settings(spark, LARGE_DATA_CONF):
        docs_df = documents(spark, texts)
        deduped_df = remove_repeated_passages(
            docs_df, min_bytes=window, max_anchor_bytes=max_anchor_bytes
        )
        assert collect_sorted(
            deduped_df, "kept_bytes", "removed_spans"
        ) == reference_passage_dedup(texts, window)


def test_long_near_duplicates_keep_only_unique_bytes(spark):
    long_text = Random(1).randbytes(2_000_000).hex()
    deduped_df = remove_repeated_passages(
        documents(spark, [f"<{long_text}>", f"[{long_text}]"])
    )
    assert collect_sorted(deduped_df, "kept_bytes") == [b"<>", b"[]"]


def test_handles_edge_case_rows_and_utf8_boundaries(spark):
    rows = [(1, "é shared 😀", "a"), (1, "© shared 😁", "b"), (None, "only here", "c")]
    rows += [(2, "a row twice", "d"), (2, "a row twice", "d"), (None, None, None)]
    docs_df = create_local_df(spark, rows, "doc_id long, text string, owner string")
    docs_df = docs_df.withColumns({"spans": docs_df.owner, "kept_bytes": docs_df.owner})
    deduped_df = remove_repeated_passages(docs_df, min_bytes=6, whole_characters=True)
    assert deduped_df.columns == [
        "doc_id",
        "text",
        "owner",
        "spans",
        "kept_bytes",
        "removed_spans",
    ]
    actual = [
        (owner, kept_bytes.decode())
        for owner, kept_bytes in collect_rows(deduped_df, "spans", "kept_bytes")
    ]
    assert actual == [
        ("a", "é😀"),
        ("b", "©😁"),
        ("c", "only here"),
        ("d", ""),
        ("d", ""),
        (None, ""),
    ]


def test_sample_documents_match_reference(spark, small_dir):
    texts = sample_table(small_dir, "documents")["text"].fill_null("").to_pylist()
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for text, (kept_bytes, spans) in zip(texts, reference_passage_dedup(texts, 400))
    ]
    result_df = repeated_passages(spark, small_dir)
    assert (
        collect_sorted(result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
