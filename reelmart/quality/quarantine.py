"""Quarantine tables for staged rows excluded from silver, with all their rejection reasons.

Unlike the error log, the quarantine is complete: rejected plus clean rows equal staged rows.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.dedup import keep_fullest
from reelmart.operators.skew import COPY, repeat_rows
from reelmart.plans.strict_silver import (
    movie_error_conditions,
    rating_error_conditions,
    stage_movies,
    stage_ratings,
)
from reelmart.sources.dumps import Dumps, per_dump_key
from reelmart.sources.folders import Folder, scratch_path
from reelmart.sources.tables import SnapshotTable


def rejected_rows(df: DataFrame, error_conditions: Mapping[str, Column]) -> DataFrame:
    """Return staged rows dropped by validation or deduplication, with comma-separated `reasons`.

    Identical rows are aggregated with a flag for the retained (most complete) version, so no join
    or window has to process all rows of a skewed id. If that version has exact duplicates, only
    one copy counts as retained.
    """
    deduped_df = keep_fullest(
        df.where(F.isnotnull("movie_id")), per_dump_key(df, "movie_id")
    )
    version_counts_df = (
        df.withColumns({"losers": F.lit(1), "winners": F.lit(0)})
        .unionByName(deduped_df.withColumns({"losers": F.lit(-1), "winners": F.lit(1)}))
        .groupBy(df.columns)
        .agg(F.sum("losers").alias("losers"), F.sum("winners").alias("winners"))
    )
    dedup_outcomes = F.array(
        F.struct(
            F.col("losers").alias("copies"),
            F.isnotnull("movie_id").alias("is_duplicate"),
        ),
        F.struct(F.col("winners").alias("copies"), F.lit(False).alias("is_duplicate")),
    )
    rules = {**error_conditions, "duplicate": F.col("is_duplicate")}
    reasons = F.concat_ws(
        ",", *(F.when(condition, reason) for reason, condition in rules.items())
    )
    rejected_counts_df = (
        version_counts_df.select(*df.columns, F.inline(dedup_outcomes))
        .select(*df.columns, reasons.alias("reasons"), "copies")
        .where(F.col("reasons") != "")
    )
    return repeat_rows(rejected_counts_df, "copies").drop(COPY)


def quarantine(root: str, name: str, rejected_df: DataFrame) -> SnapshotTable:
    """Write rejected rows to `<root>/quarantine/<name>`, replacing those of the previous load."""
    schema = ", ".join(f"{column} {dtype}" for column, dtype in rejected_df.dtypes)
    table = SnapshotTable(
        Folder(rejected_df.sparkSession, root) / "quarantine" / name, schema
    )
    table.replace(rejected_df)
    return table


def rejected_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the latest dump's movie rows that are excluded from silver.

    Values are kept as strings so that each row can be traced and reported to the publisher.
    `reasons` lists the matching `movie_error_conditions`, plus `duplicate` where applicable.
    """
    staged_df = stage_movies(Dumps.at(spark, data_dir).latest().titles)
    rejected_df = rejected_rows(staged_df, movie_error_conditions())
    return quarantine(scratch_path(spark, "warehouse"), "movies", rejected_df).read()


def rejected_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the latest dump's rating rows that are excluded from silver.

    Values are kept as strings. `reasons` lists the matching `rating_error_conditions`, plus
    `duplicate` where applicable.
    """
    staged_df = stage_ratings(Dumps.at(spark, data_dir).latest().ratings)
    rejected_df = rejected_rows(staged_df, rating_error_conditions())
    return quarantine(scratch_path(spark, "warehouse"), "ratings", rejected_df).read()
