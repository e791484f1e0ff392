"""Five-stage pipeline that turns raw documents into a tokenized training mixture.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory containing
`documents` and `labels`, and processes the full output of the previous stage. All stages but the
last return the `documents` schema: doc_id, text, lang, source and n_chars. Other columns are
dropped, and empty input produces empty output.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.byte_bpe import ByteBpe, encode_and_decode
from reelmart.llm.frames import read_table, whole_text
from reelmart.llm.mixing import build_corpus_mixture, mix_sources, word_count
from reelmart.llm.order_minhash import drop_near_duplicates
from reelmart.llm.quality import (
    MIN_QUALITY_SCORE,
    fit_corpus_quality_model,
    score_quality,
)
from reelmart.llm.repeated_passages import remove_repeated_passages
from reelmart.session import build_session
from reelmart.sources.folders import Scratch

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Approximate lower bound on the size of a 50-word passage, including spaces.
PASSAGE_BYTES = 200


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by quality score, which also drops null and empty texts. Does not deduplicate."""
    scored = score_quality(docs, fit_corpus_quality_model(spark, sf_dir))
    return scored.where(F.col("score") >= MIN_QUALITY_SCORE).select(DOCUMENT_COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest id. Null ids are kept."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated passages and recompute `n_chars`.

    Documents left blank by the removal are dropped. Documents with no repeated passages, including
    null and empty texts, pass through unchanged.
    """
    deduplicated = remove_repeated_passages(
        docs.select(DOCUMENT_COLUMNS), min_bytes=PASSAGE_BYTES, whole_characters=True
    )
    is_unchanged = F.size("removed_spans") == 0
    remaining_text = F.col("kept_bytes").cast("string")
    updates = {
        "text": F.when(is_unchanged, F.col("text")).otherwise(remaining_text),
        "n_chars": F.when(is_unchanged, F.col("n_chars")).otherwise(
            F.length(remaining_text)
        ),
    }
    return (
        deduplicated.where(is_unchanged | remaining_text.rlike(r"\S"))
        .withColumns(updates)
        .select(DOCUMENT_COLUMNS)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by the corpus mixture weights, emitting one row per document and epoch.

    A null language or source forms its own group, and duplicate rows are sampled together.
    """
    return mix_sources(docs, build_corpus_mixture(), word_count()).select(
        DOCUMENT_COLUMNS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and flag whether it decodes back to its text. Null text has no tokens."""
    return encode_and_decode(docs, ByteBpe()).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded_bytes") == whole_text("text").cast("binary")).alias(
            "round_trips"
        ),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet for the next stage."""
    raw_docs = docs = read_table(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        for _, stage in STAGES:
            previous, docs = docs, scratch.stash(stage(spark, docs, sf_dir))
            if previous is not raw_docs:
                scratch.release(previous)
        return scratch.keep(docs)


def main(argv: Sequence[str] | None = None) -> None:
    """Run all stages on a data folder and store the tokenized mixture."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    arguments = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    run(spark, arguments.data).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
