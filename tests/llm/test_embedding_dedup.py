"""Test spherical cap filters and embedding deduplication against brute-force references."""

import numpy as np
import pytest

from reelmart.llm.cap_filters import CapFilters
from reelmart.llm.coarse_vectors import quantise, may_have_neighbour
from reelmart.llm.embedding_dedup import (
    EMBEDDING_COMPONENTS_SQL,
    embedding_duplicates,
    link_similar_embeddings,
)
from reelmart.session import create_local_df
from tests.llm.corpus import collect_sorted, query, sample_table
from tests.support import LARGE_DATA_CONF, collect_rows, with_settings

SCHEMA = "vec_id long, embedding array<double>, label int"


def vector_with_cosine(
    vector: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= unit * (orthogonal @ unit)
    return cosine * unit + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


@pytest.mark.parametrize(("dimension", "cap_share"), [(64, 0.01), (18, 1e-5)])
def test_list_decoding_matches_brute_force(dimension, cap_share):
    filters = CapFilters(dimension, cap_share, codes=2)
    vectors = np.random.default_rng(1).standard_normal((60, dimension))
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    in_cap = vectors / norms @ filters.directions().T > filters.height
    filter_ids, offsets = filters.passed_by(vectors)
    assert filter_ids.tolist() == np.nonzero(in_cap)[1].tolist()
    assert (
        np.diff(offsets).tolist() == in_cap.sum(axis=1).tolist()
        and 1 < in_cap.sum() / 60 < 4
    )


@pytest.mark.parametrize("dimension", [2, 3, 64, 769])
@pytest.mark.parametrize("cosine", [0.1, 0.93, 1.0])
def test_quantised_prefilter_has_no_false_negatives_at_threshold(dimension, cosine):
    rng = np.random.default_rng(4)
    shape = (100, dimension)
    gaussian = rng.standard_normal(shape)
    heavy_tailed = rng.standard_cauchy(shape)
    for vector in [*gaussian, *heavy_tailed, *np.eye(2, dimension)]:
        pair = np.stack([vector, vector_with_cosine(vector, cosine, rng)])
        assert may_have_neighbour(*quantise(pair), cosine).all()


def test_quantised_prefilter_prunes_unrelated_vectors():
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((500, 64))
    vectors[7] = vector_with_cosine(vectors[3], 0.93, rng)
    codes, errors = quantise(vectors)
    assert codes.shape == (500, 32)
    assert np.flatnonzero(may_have_neighbour(codes, errors, 0.93)).tolist() == [3, 7]


def test_links_and_components_match_brute_force_with_small_tiles(spark):
    rng = np.random.default_rng(2)
    vectors = list(rng.standard_normal((200, 32)))
    vectors += [vector_with_cosine(vectors[0], 0.985, rng) * 7 for _ in range(60)] + [
        vectors[1]
    ] * 120
    for cosine in (0.96, 0.929):
        vectors += [vector_with_cosine(vector, cosine, rng) for vector in vectors[1:20]]
    for _ in range(15):
        vectors.append(vector_with_cosine(vectors[-1], 0.96, rng))
    rows = [(list(vector), 1) for vector in vectors]
    rows += [(list(vectors[1]), label) for label in (2, None, None)]
    edge_cases = [
        None,
        [],
        [0.0] * 32,
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.inf],
        [1.0, 0.1],
        [9.0, 0.0],
    ]
    rows += [(vector, 1) for vector in edge_cases * 2]
    rows_with_ids = [
        (vec_id, *row) for vec_id, row in zip(rng.permutation(len(rows)).tolist(), rows)
    ]
    df = create_local_df(spark, rows_with_ids, SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS content"
    )

    with with_settings(spark, LARGE_DATA_CONF):
        actual = collect_rows(link_similar_embeddings(df, slice_rows=16))
    assert actual == collect_rows(
        query(EMBEDDING_COMPONENTS_SQL, embeddings=df.toArrow())
    )


@pytest.mark.parametrize("filter_rows", [128, 1])
def test_finds_pairs_at_threshold_with_wide_and_narrow_caps(spark, filter_rows):
    rng = np.random.default_rng(3)
    vectors = list(rng.standard_normal((1000, 64)))
    vectors += [vector_with_cosine(vector, 0.930001, rng) for vector in vectors]
    df = create_local_df(
        spark, [(i, list(vector), 0) for i, vector in enumerate(vectors)], SCHEMA
    )
    link_counts = collect_sorted(
        link_similar_embeddings(df, filter_rows=filter_rows), "n_links"
    )
    assert max(link_counts) == 1 and np.mean(link_counts) >= 0.99


def test_handles_duplicate_rows_null_ids_and_extreme_norms(spark):
    rows = [(1, [1e300, 0.0], 1), (2, [1e-300, 0.0], 2), (None, [1.0, 0.0], 1)]
    df = create_local_df(spark, rows + [(3, [0.0, 1.0], None)] * 2, SCHEMA)
    assert collect_rows(link_similar_embeddings(df, label=None)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        *[(3, 1, 3, True)] * 2,
        (None, 0, None, True),
    ]


def test_sample_embedding_duplicates_match_reference_sql(spark, large_dir):
    expected = query(
        EMBEDDING_COMPONENTS_SQL, embeddings=sample_table(large_dir, "embeddings")
    )
    assert collect_rows(embedding_duplicates(spark, large_dir)) == collect_rows(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert link_similar_embeddings(create_local_df(spark, [], SCHEMA)).isEmpty()
