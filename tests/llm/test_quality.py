"""Tests for the quality classifier: held-out accuracy and k-NN scores against a reference loop."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelmart.llm.quality import (
    document_quality,
    vectorise_documents,
    fit_quality_model,
    score_quality,
)
from reelmart.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    sample_table,
)

LABELS = "doc_id long, quality int"


def generate_spam_text(seed: object, num_words: int) -> str:
    return generate_text(seed, num_words).upper().replace(" ", "!! ")


def test_classifies_held_out_documents_without_label_leakage(
    spark, large_dir, tmp_path
):
    result = document_quality(spark, large_dir).toArrow().sort_by("doc_id")
    labelled = result.to_pandas().merge(sample_table(large_dir, "labels").to_pandas())
    held_out = labelled[labelled.held_out]
    assert 0.15 < len(held_out) / len(labelled) < 0.25
    assert (
        (held_out.predicted == held_out.quality).groupby(held_out.quality).mean() > 0.97
    ).all()

    labelled.loc[labelled.held_out, "quality"] = 0
    pq.write_table(
        pa.table(labelled[["doc_id", "quality"]]), tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(Path(large_dir) / "documents.parquet")
    assert (
        collect_sorted(document_quality(spark, str(tmp_path)), "score")
        == result["score"].to_pylist()
    )


def test_score_is_similarity_weighted_average_of_nearest_neighbours(spark):
    texts = [generate_text(seed, 20) for seed in range(400)]
    labels_df = create_local_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(100)], LABELS
    )
    model = fit_quality_model(documents(spark, texts), labels_df, max_labelled=60)
    expected = []
    for vector in model.embed(vectorise_documents(pa.array(texts))):
        similarities, neighbour_labels = zip(
            *sorted(zip(model.vectors @ vector, model.labels))[-5:]
        )
        expected.append(np.average(neighbour_labels, weights=np.power(similarities, 8)))
    scores = collect_sorted(
        score_quality(documents(spark, texts), model, neighbours=5), "score"
    )
    assert len(model.labels) == 60 and scores == pytest.approx(expected, abs=1e-4)


def test_edge_case_rows_get_valid_scores(spark):
    texts = [
        generate_text(1, 80),
        generate_spam_text(2, 80),
        None,
        *["tied | tied |"] * 4,
    ]
    labels = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, None),
        (2, 1),
        (3, 1),
        (4, 0),
        (5, 0),
        (6, 0),
        (None, 1),
    ]
    training_df = documents(spark, texts)
    model = fit_quality_model(
        training_df.union(training_df),
        create_local_df(spark, [*labels, (99, 1)], LABELS),
    )
    unseen_texts = [
        generate_text(3, 200_000),
        generate_spam_text(4, 500),
        "tied | tied |",
        *EDGE_CASE_TEXTS,
    ] * 2
    docs_df = documents(spark, unseen_texts).withColumn("score", F.lit("old"))

    scores = collect_sorted(score_quality(docs_df, model, neighbours=1), "score")

    assert scores[:6] == pytest.approx([1, 0, 0.25, 0, 0, 0])
    assert scores[: len(scores) // 2] * 2 == scores and all(
        0 <= score <= 1 for score in scores
    )


def test_handles_empty_labels_and_documents(spark):
    docs_df = documents(spark, ["some words", None])
    model = fit_quality_model(docs_df, create_local_df(spark, [], LABELS))
    assert collect_sorted(score_quality(docs_df, model), "score") == [0.5, 0.0]
    assert score_quality(documents(spark, []), model).isEmpty()
