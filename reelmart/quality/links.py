"""Referential integrity checks across dumps.

Each side is aggregated to one row per id before joining, so frequent ids cause no skew.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.cells import list_items
from reelmart.operators.skew import Skew
from reelmart.session import union_all
from reelmart.sources.dumps import Dumps, read_cells


def find_people_without_names(dump: Dumps) -> DataFrame:
    """Find credited people in one dump with no person record (`not_listed`) or name (`no_name`)."""
    credit_counts = (
        read_cells(dump.credits, "tconst", person_id="nconst")
        .where(F.isnotnull("person_id"))
        .groupBy("person_id")
        .agg(
            F.count("*").alias("credit_rows"),
            F.count_distinct("tconst").alias("title_count"),
        )
    )
    name_counts = (
        read_cells(dump.people, "primary_name", person_id="nconst")
        .groupBy("person_id")
        .agg(F.count("primary_name").alias("names"))
    )
    reason = F.when(F.isnull("names"), "not_listed").when(
        F.col("names") == 0, "no_name"
    )
    return (
        credit_counts.join(name_counts, "person_id", "left")
        .select("person_id", reason.alias("reason"), "credit_rows", "title_count")
        .where(F.isnotnull("reason"))
    )


def unlisted_titles(dump: Dumps) -> DataFrame:
    """Find orphaned title ids in one dump's ratings and credits, using a single shuffle."""
    sources = {
        "title_rows": dump.titles,
        "rating_rows": dump.ratings,
        "credit_rows": dump.credits,
    }
    title_ids = union_all(
        [
            read_cells(df, "tconst").withColumn("source", F.lit(name))
            for name, df in sources.items()
        ]
    )
    return (
        title_ids.where(F.isnotnull("tconst"))
        .groupBy("tconst")
        .agg(*(F.count_if(F.col("source") == name).alias(name) for name in sources))
        .where(F.col("title_rows") == 0)
        .drop("title_rows")
    )


def check_known_for(dump: Dumps) -> DataFrame:
    """Check whether each known-for title exists and whether the person is credited on it."""
    known_for = (
        read_cells(dump.people, "nconst", "known_for_titles")
        .where(F.isnotnull("nconst"))
        .select("nconst", F.explode(list_items("known_for_titles")).alias("tconst"))
    )
    credits = read_cells(dump.credits, "nconst", "tconst")
    is_known_for = F.col("is_claim")
    credit_flags = (
        known_for.withColumn("is_claim", F.lit(True))
        .unionByName(credits.withColumn("is_claim", F.lit(False)))
        .groupBy("nconst", "tconst")
        .agg(
            F.bool_or(is_known_for).alias("claimed"),
            F.bool_or(~is_known_for).alias("person_credited"),
        )
        .where("claimed")
    )
    titles = (
        read_cells(dump.titles, "tconst").distinct().withColumn("listed", F.lit(True))
    )
    return (
        Skew.measure(known_for, "tconst")
        .join(credit_flags, titles, ["tconst"], "left", spread_by=["nconst"])
        .select(
            "nconst",
            "tconst",
            F.isnotnull("listed").alias("title_listed"),
            "person_credited",
        )
    )


def unmatched_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return credited people with no record or no name in the latest people dump.

    Their credits are dropped or have a null name in silver. Returns one row per person, with the
    `reason` and the number of affected credit rows and titles.
    """
    return find_people_without_names(Dumps.at(spark, data_dir).latest())


def orphan_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rated or credited titles that are missing from the latest title dump.

    Joins silently drop these rows. Returns one row per id, with its rating and credit row counts.
    """
    return unlisted_titles(Dumps.at(spark, data_dir).latest())


def known_for_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the latest known-for lists against the latest titles and credits.

    Returns one row per person and known-for title. A false `title_listed` or `person_credited`
    means that the dumps are out of sync.
    """
    return check_known_for(Dumps.at(spark, data_dir).latest())
