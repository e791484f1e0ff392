"""Test near-duplicate clustering against brute-force pairwise alignment."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from reelmart.llm.alignment import edit_distance
from reelmart.llm.order_minhash import (
    OrderMinHash,
    drop_near_duplicates,
    group_near_duplicates,
)
from reelmart.session import create_local_df
from tests.llm.corpus import (
    documents,
    replace_words,
    collect_sorted,
    generate_text,
    shingles,
    expected_component_ids,
)
from tests.support import LARGE_DATA_CONF, collect_rows, with_settings


def reference_edit_distance(one, other) -> int:
    row = list(range(len(other) + 1))
    for i, item in enumerate(one, 1):
        previous_row, row = row, [i]
        for j, other_item in enumerate(other):
            substitution_cost = previous_row[j] + (item != other_item)
            row.append(min(previous_row[j + 1] + 1, row[-1] + 1, substitution_cost))
    return row[-1]


def overlap(one: list, other: list) -> bool:
    intersection_size = (Counter(one) & Counter(other)).total()
    return 5 * intersection_size >= 4 * (len(one) + len(other) - intersection_size)


def brute_force_clusters(texts: list) -> list[int]:
    edges = [
        (i, j)
        for (i, one), (j, other) in combinations(enumerate(map(shingles, texts)), 2)
        if overlap(one, other)
        and 5 * reference_edit_distance(one, other) <= max(len(one), len(other))
    ]
    return expected_component_ids(len(texts), edges)


def signature_similarity(one: str, other: str) -> float:
    signatures = (
        OrderMinHash(signatures=2000).sketch(pa.array([one, other]))[2].to_pylist()
    )
    return np.equal(*signatures).mean()


def test_banded_edit_distance_matches_reference_within_limit():
    rng = Random(1)
    for _ in range(1500):
        one, other = (rng.choices(range(3), k=rng.randint(0, 14)) for _ in range(2))
        distance = reference_edit_distance(one, other)
        limit = rng.randint(0, 16)
        actual = edit_distance(np.array(one), np.array(other), limit)
        assert actual == (distance if distance <= limit else None)


def test_signatures_are_sensitive_to_order_and_repetition():
    first = generate_text(1, 2000)
    second = generate_text(2, 2000)
    text = f"{first} {second}"
    assert signature_similarity(text, text.upper()) == 1
    assert signature_similarity(text, f"{second} {first}") == pytest.approx(
        2 / 2**3, abs=0.04
    )
    assert signature_similarity(first, f"{first} {first}") == pytest.approx(
        1 / 2**3, abs=0.04
    )


def test_clusters_match_brute_force_with_small_tiles(spark):
    texts = [generate_text(seed, 110) for seed in range(30)]
    texts += [replace_words(texts[0], 1 + seed % 4, seed) for seed in range(70)]
    for step in range(12):
        texts.append(replace_words(texts[-1] if step else texts[1], 2, step))
    texts += [texts[2]] * 50 + [None, "", " ", "two words", "Two\nwords", "other words"]
    texts += [
        " ".join(np.roll(texts[3].split(), 55)),
        "again " * 50,
        "again " * 55,
        "again " * 99,
    ]
    Random(2).shuffle(texts)
    with with_settings(spark, LARGE_DATA_CONF):
        method = OrderMinHash(signatures=40)
        clusters_df = group_near_duplicates(
            documents(spark, texts), method=method, slice_shingles=2000
        )
        actual = collect_sorted(clusters_df, "class_id", "kept")
    assert actual == [
        (root, root == i) for i, root in enumerate(brute_force_clusters(texts))
    ]


def test_flags_duplicates_at_threshold_and_keeps_documents_below_it(spark):
    originals = [generate_text(seed, 319) for seed in range(300)] + [
        generate_text("long", 150_000)
    ]
    edited = [replace_words(text, 7 + i % 2, text) for i, text in enumerate(originals)]
    duplicate_flags = list(
        map(overlap, map(shingles, originals), map(shingles, edited))
    )
    keep_flags = collect_sorted(
        group_near_duplicates(documents(spark, originals + edited)), "kept"
    )
    assert (
        keep_flags == [True] * len(originals) + [not flag for flag in duplicate_flags]
        and 150 < sum(duplicate_flags) < 250
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 99)
    other = generate_text(2, 99)
    rows = [
        (5, text, "a"),
        (3, replace_words(text, 1), "b"),
        (7, other, "c"),
        (7, other, "c"),
    ]
    rows += [(None, text, "d"), (8, None, None), (9, "", "e")]
    docs = create_local_df(spark, rows, "doc_id long, text string, node string")
    deduplicated_df = drop_near_duplicates(docs.withColumn("row", docs.node))
    assert deduplicated_df.columns == ["doc_id", "text", "node", "row"]
    assert collect_rows(deduplicated_df, "doc_id", "node") == [
        (3, "b"),
        (7, "c"),
        (8, None),
        (None, "d"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
