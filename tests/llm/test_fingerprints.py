"""Test bottom-k sketch estimates against exact shingle sets."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelmart.llm.fingerprints import (
    sketch_to_hex,
    estimate_containment,
    estimate_distinct_shingles,
    merge,
    merge_sketches,
    estimate_jaccard,
    with_sketches,
)
from reelmart.llm.words import hash_shingles
from reelmart.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    collect_sorted,
    generate_text,
    shingles,
)


def estimate_overlap(spark, pairs: list[tuple], k: int) -> list[tuple]:
    rows = [(pair_id, *pair) for pair_id, pair in enumerate(pairs)]
    df = with_sketches(
        create_local_df(spark, rows, "id int, a string, b string"), "ab", "ab", k
    )
    estimates = (
        estimate_jaccard("a", "b", k),
        estimate_containment("a", "b", k),
        estimate_distinct_shingles("b", k),
    )
    return collect_sorted(df.select("id", *estimates).toDF("id", *"xyz"), *"xyz")


def exact_overlap(left: str | None, right: str | None) -> tuple:
    left, right = set(shingles(left)), set(shingles(right))
    ratios = (
        len(left & right) / len(base) if base else 1.0 for base in (left | right, left)
    )
    return (*ratios, len(right))


def test_shingle_hashes_match_iff_shingles_match():
    long_words = ["x" * 8, "x" * 9, "x" * 16 + "a", "x" * 16 + "b"]
    long_words += ["a" * 8 + "b" * 8, "b" * 8 + "a" * 8]
    texts = ["", "a b c d e f", "A\u00a0b\u2003c\nD  e", "é", "É", "", "b a", "a b"]
    texts += [*long_words, " "]
    actual = [
        value for hashes in hash_shingles(pa.array(texts)) for value in hashes.tolist()
    ]
    expected = [shingle for text in texts for shingle in shingles(text)]
    assert list(map(actual.index, actual)) == list(map(expected.index, expected))


def test_estimates_are_exact_for_short_and_edge_case_texts(spark):
    text = generate_text(1, 50)
    pairs = [
        (text, replace_words(text, 2)),
        (text[:99], text),
        (text.upper(), text),
        (text, "one word"),
    ]
    pairs += [(None, ""), (None, text), (text, None), ("a " * 100_000, "a a a a a")] * 2
    assert estimate_overlap(spark, pairs, 128) == [
        pytest.approx(exact_overlap(*pair)) for pair in pairs
    ]


def test_estimates_are_close_for_long_texts(spark):
    text = generate_text(2, 100_000)
    pairs = [
        (text, replace_words(text, 5000)),
        (text[: len(text) // 3], text),
        (generate_text(3, 9000), text),
    ]
    for actual, pair in zip(estimate_overlap(spark, pairs, 512), pairs, strict=True):
        assert actual == pytest.approx(exact_overlap(*pair), rel=0.15, abs=0.05)


def test_containment_is_null_without_comparable_hashes(spark):
    assert (
        estimate_overlap(spark, [("just one shingle", generate_text(4, 50_000))], 8)[0][
            1
        ]
        is None
    )


def test_merged_sketches_equal_sketch_of_union(spark):
    texts = [generate_text(i % 40, 30) for i in range(60)]
    rows = [(None, text) for text in texts] + [("blank", None), ("blank", "")]
    sketches_df = with_sketches(
        create_local_df(spark, rows, "hash string, text string"), k=16
    )
    all_hashes = {
        int(value) >> 1 for hashes in hash_shingles(pa.array(texts)) for value in hashes
    }
    merged = collect_sorted(
        merge_sketches(sketches_df, ["hash"], k=16), "hash", "sketch"
    )
    assert merged == [("blank", []), (None, sorted(all_hashes)[:16])]

    merge_expr = F.reduce(
        F.collect_list("sketch"), F.first("sketch"), lambda acc, x: merge(acc, x, 16)
    )
    assert sketches_df.agg(merge_expr).first()[0] == sorted(all_hashes)[:16]


def test_equal_texts_have_equal_fingerprints(spark):
    sketches_df = with_sketches(
        documents(spark, EDGE_CASE_TEXTS * 2).withColumn("sketch", F.lit("old"))
    )
    fingerprints = collect_sorted(
        sketches_df.withColumn("print", sketch_to_hex("sketch")), "print"
    )
    assert (
        fingerprints[: len(EDGE_CASE_TEXTS)] * 2 == fingerprints
        and fingerprints[:3] == [""] * 3
    )
    assert len(set(fingerprints)) == len(EDGE_CASE_TEXTS) - 2


def test_empty_input_returns_no_rows(spark):
    assert merge_sketches(with_sketches(documents(spark, [])), ["doc_id"]).isEmpty()
