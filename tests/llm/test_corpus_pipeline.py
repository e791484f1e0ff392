"""Test the pipeline stages on synthetic cases and end to end on the sample documents."""

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import (
    DOCUMENT_COLUMNS,
    STAGES,
    cut_repeated_passages,
    keep_good_documents,
    keep_one_of_each,
    main,
)
from reelmart.llm.mixing import CORPUS_SHARE
from reelmart.session import create_local_df
from reelmart.sources.folders import stash
from tests.llm.corpus import replace_words, generate_text, sample_table
from tests.support import collect_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def create_documents_df(spark, texts: list[str]):
    rows = [
        (doc_id, text, "en", "src0", len(text)) for doc_id, text in enumerate(texts)
    ]
    return create_local_df(spark, rows, SCHEMA)


def test_removes_low_quality_documents_duplicates_and_repeated_passages(
    spark, small_dir
):
    clean = generate_text("clean", 300)
    passage = generate_text("passage", 51)
    low_quality = generate_text("junk", 200).upper().replace(" ", "!! ")
    with_passage = [
        f"{generate_text(seed, 200)}{seed}\n{passage}\n{seed}" for seed in (1, 2)
    ]
    docs = create_documents_df(
        spark,
        [clean, low_quality, clean, replace_words(clean, 3), *with_passage, passage],
    )

    for stage in (keep_good_documents, keep_one_of_each, cut_repeated_passages):
        docs = stash(stage(spark, docs, small_dir))

    expected = {
        0: clean,
        4: f"{generate_text(1, 200)}11",
        5: f"{generate_text(2, 200)}22",
    }
    assert collect_rows(docs) == [
        (i, text, "en", "src0", len(text)) for i, text in expected.items()
    ]


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("quality_classifier", {3, 4, None}),
        ("minhash_near_dedup", {1, 3, 4, None}),
        ("suffix_array_dedup", {1, 2, 4, None}),
        ("source_mixing", {3, 4, None}),
        ("byte_level_bpe", {1, 2, 3, 4, None}),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, small_dir, stage, kept):
    rows = [
        (1, None, None, None, None),
        (2, "", "en", None, 0),
        (None, generate_text(1, 80), "de", "a", 1),
    ]
    rows += [(3, generate_text(2, 80), None, "src1", 1)] * 2 + [
        (4, generate_text(3, 60_000), "en", "src0", None)
    ]
    conflicting_cols = {
        name: F.lit(0)
        for name in ("score", "row", "kept", "spans", "epoch", "token_ids")
    }
    docs = create_local_df(spark, rows, SCHEMA).withColumns(conflicting_cols)
    run_stage = dict(STAGES)[stage]

    result = run_stage(spark, docs, small_dir)

    assert {doc_id for (doc_id,) in collect_rows(result, "doc_id")} == kept
    assert result.columns == DOCUMENT_COLUMNS or stage == "byte_level_bpe"
    assert run_stage(spark, docs.limit(0), small_dir).isEmpty()


def test_pipeline_produces_tokenized_mixture_from_sample_documents(
    spark, small_dir, tmp_path
):
    main([small_dir, str(tmp_path / "tokens.parquet")])
    result = sample_table(str(tmp_path), "tokens").to_pandas()
    documents = sample_table(small_dir, "documents").to_pandas().set_index("doc_id")
    labels = sample_table(small_dir, "labels").to_pandas()
    assert (
        result.round_trips.all()
        and (result.token_ids.map(len) == result.n_tokens).all()
    )
    assert documents.text[result.doc_id.unique()].is_unique
    assert result.doc_id.isin(labels.doc_id[labels.quality == 0]).mean() < 0.01
    assert 0.4 < result.doc_id.nunique() / len(documents) < CORPUS_SHARE
