"""Test token budgets against hand-computed values and sampling against a Python reference."""

import re
from collections import defaultdict
from dataclasses import replace
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from reelmart.llm.mixing import (
    DOMAIN_WEIGHTS,
    MixtureLevel,
    Mixture,
    compute_leaf_budgets,
    mix_sources,
    mixed_documents,
    word_count,
)
from reelmart.session import create_local_df
from tests.support import LARGE_DATA_CONF, get_query_plan, collect_rows, with_settings

SCHEMA = "doc_id long, text string, lang string, source string, size long"
LEVELS = [
    MixtureLevel("lang", {"en": 3, "unwanted": 0}),
    MixtureLevel("source", {("de", "a"): 4}),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Create documents with nulls in every column, duplicates and a third of rows in one source."""
    rng = Random(1)
    rows = [
        (
            rng.choice([doc_id] * 9 + [None]),
            rng.choice([f"text {doc_id}", "", None]),
            rng.choice(["en", "en", "de", None, "unwanted"]),
            rng.choice(["hot"] * 10 + ["a"] * 9 + ["b"] * 9 + ["rare", None]),
            rng.choice([rng.randint(1, 50)] * 9 + [0, -5, None]),
        )
        for doc_id in range(1500)
    ]
    return create_local_df(spark, rows + rows[:100], SCHEMA)


@pytest.mark.parametrize(
    ("total", "expected"),
    [
        (200, {"en a": 75, "en b": 75, "de a": 40, "de b": 10}),
        (400, {"en a": 100, "en b": 200, "de a": 80, "de b": 20}),
        (901, {"en a": 100, "en b": 300, "de a": 401, "de b": 100}),
        (10**15, {"en a": 100, "en b": 300, "de a": 2000, "de b": 2000}),
    ],
    ids=["no shortage", "a sibling fills it", "an uncle fills it", "nobody can"],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(spark, total, expected):
    sizes = {
        "en a": 50,
        "en b": 150,
        "de a": 1000,
        "de b": 1000,
        "de c": 0,
        "unwanted a": 99,
    }
    leaves_df = create_local_df(
        spark, [(0, "", *path.split(), n) for path, n in sizes.items()], SCHEMA
    )
    budgets = compute_leaf_budgets(leaves_df, Mixture(LEVELS, total), "size").collect()
    assert {
        f"{row.lang} {row.source}": row.budget for row in budgets if row.budget
    } == expected


def test_selects_rows_in_epoch_order_until_leaf_budget_is_met(docs):
    mixture = Mixture(LEVELS, corpus_share=1.1, max_epochs=2.5, seed=7)
    rows_by_leaf = defaultdict(list)
    for row in mix_sources(
        docs, replace(mixture, corpus_share=99, max_epochs=3), "size"
    ).collect():
        rows_by_leaf[row.lang, row.source].append(row)
    budgets = compute_leaf_budgets(docs, mixture, "size").collect()
    expected = []
    for leaf in budgets:
        selected_tokens = 0
        sorted_rows = sorted(
            rows_by_leaf[leaf.lang, leaf.source], key=lambda row: row[-2:]
        )
        for (epoch, _), tied_rows in groupby(sorted_rows, lambda row: row[-2:]):
            if (
                selected_tokens < leaf.budget
                or (epoch + 1) * leaf.tokens <= leaf.budget
            ):
                expected += (tied_rows := list(tied_rows))
                selected_tokens += sum(max(row.size or 0, 0) for row in tied_rows)

    actual = mix_sources(docs.repartition(5), mixture, "size").collect()

    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert sum(leaf.budget for leaf in budgets) == int(
        1.1 * sum(leaf.tokens for leaf in budgets)
    )
    assert {row.epoch for row in actual} == {0, 1, 2}


def test_sampling_depends_on_seed_but_not_join_strategy_or_column_conflicts(
    spark, docs, monkeypatch
):
    mixture = Mixture(LEVELS, corpus_share=0.3)
    expected = collect_rows(mix_sources(docs, mixture, "size"), "doc_id", "epoch")
    reseeded_df = mix_sources(docs, replace(mixture, seed=1), "size")
    assert collect_rows(reseeded_df, "doc_id", "epoch") != expected

    monkeypatch.setattr("reelmart.session._MAX_BROADCAST_ROWS", 0)
    conflicting_df = docs.withColumns(
        {name: F.lit("x") for name in ("leaf", "row", "_salt", "epoch")}
    )
    with with_settings(spark, LARGE_DATA_CONF):
        actual = collect_rows(
            mix_sources(conflicting_df, mixture, "size"),
            "doc_id",
            "epoch",
            "leaf",
            "_salt",
        )
    assert actual == [(*row, "x", "x") for row in expected]


def test_corpus_mixture_matches_domain_weights_without_python_udfs_or_shuffle(
    spark, large_dir
):
    mixed_df = mixed_documents(spark, large_dir)
    assert not re.search(r"Python|Arrow|Pandas|\bExchange", get_query_plan(mixed_df))
    tokens = dict(mixed_df.groupBy("domain").sum("n_tokens").collect())
    shares = {domain: count / sum(tokens.values()) for domain, count in tokens.items()}
    assert shares == pytest.approx(DOMAIN_WEIGHTS, abs=0.01)


def test_keeps_over_budget_document_and_handles_empty_input(spark):
    docs = create_local_df(spark, [(1, "word " * 500_000, "en", "a", None)], SCHEMA)
    assert collect_rows(
        mix_sources(docs, Mixture(LEVELS, 10), word_count()), "epoch"
    ) == [(0,)]
    assert mix_sources(docs.limit(0), Mixture(LEVELS), word_count()).isEmpty()


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="lang"):
        MixtureLevel("lang", {"en": -1})
