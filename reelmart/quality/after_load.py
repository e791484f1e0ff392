"""Post-load data quality checks on the cleaned tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.cells import leak_problem
from reelmart.operators.snapshots import pair_with_previous_snapshot
from reelmart.plans.dated_gold import lenient_popularity
from reelmart.plans.silver_load import find_problems
from reelmart.plans.strict_silver import (
    DIRECTOR,
    Catalogue,
    CleanedDumps,
    stage_credits,
)
from reelmart.plans.top_rated import best_rated_by_genre
from reelmart.sources.datasets import DATE, TITLES
from reelmart.sources.dumps import Dumps, per_dump_key

SCORE_TOLERANCE = 1e-6


def find_invalid_genres(table_name: str, df: DataFrame, column: str) -> DataFrame:
    """Return movies whose genre string is null or still contains the missing-value token."""
    return df.select(
        F.lit(table_name).alias("table_name"),
        "movie_id",
        F.col(column).alias("genre_text"),
        leak_problem(column).alias("problem"),
    ).where(F.isnotnull("problem"))


def count_roles(cast_crew: DataFrame) -> DataFrame:
    """Return exact credit, person and title counts per role, grouping null roles under ''."""
    return cast_crew.groupBy(F.coalesce("role", F.lit("")).alias("role")).agg(
        F.count("*").alias("credit_count"),
        F.count_distinct("person_id").alias("person_count"),
        F.count_distinct("movie_id").alias("title_count"),
    )


def outranked_credits(catalogue: CleanedDumps, role: str = DIRECTOR) -> DataFrame:
    """Return credits on rated movies where deduplication dropped `role` in favour of `kept_role`.

    People with a null name are excluded, since the merged ranking is keyed by name and skips them.
    """
    raw_df = stage_credits(catalogue.dumps.credits, role="category").where(
        F.col("role") == role
    )
    join_key = per_dump_key(raw_df, "movie_id", "person_id")
    return (
        catalogue.credits_on(catalogue.rated_movies)
        .where((F.col("role") != role) & F.isnotnull("person_name"))
        .join(raw_df.select(join_key).distinct(), join_key, "left_semi")
        .select(*join_key, F.col("role").alias("kept_role"))
    )


def error_trends(dumps: Dumps) -> DataFrame:
    """Count new, recurring and resolved errors by type between consecutive title dumps."""
    errors = find_problems(dumps.on_title_dates())
    in_previous = F.isnotnull("old")
    in_current = F.isnotnull("new")
    return (
        pair_with_previous_snapshot(
            errors, ["error_row", "error_desc"], dumps.title_dates
        )
        .groupBy(F.col(DATE).alias("run_date"), "error_desc")
        .agg(
            F.coalesce(F.sum("new.entries"), F.lit(0)).alias("logged_rows"),
            F.count_if(~in_previous).alias("new_problems"),
            F.count_if(in_previous & in_current).alias("lasting_problems"),
            F.count_if(~in_current).alias("resolved_problems"),
        )
    )


def score_differences(strict_df: DataFrame, lenient_df: DataFrame) -> DataFrame:
    """Return movies that appear in only one input or whose popularity scores differ."""
    join_key = per_dump_key(strict_df, "movie_id")

    def select_scores(df: DataFrame, name: str) -> DataFrame:
        score = F.col("popularity_score").alias(f"{name}_score")
        return df.select(*join_key, score, F.lit(True).alias(f"in_{name}"))

    left = F.col("strict_score")
    right = F.col("lenient_score")
    difference = (
        F.when(F.isnull("in_lenient"), "only_strict")
        .when(F.isnull("in_strict"), "only_lenient")
        .when(
            (left.isNull() != right.isNull()) | (F.abs(left - right) > SCORE_TOLERANCE),
            "score",
        )
    )
    return (
        select_scores(strict_df, "strict")
        .join(select_scores(lenient_df, "lenient"), join_key, "full")
        .select("movie_id", difference.alias("difference"), left, right)
        .where(F.isnotnull("difference"))
    )


def leaked_token_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null genres and missing-value tokens in the clean movies and the top-rated ranking.

    A token left after cleaning would appear in reports as a genre. Returns one row per violation,
    or no rows if both tables are valid.
    """
    catalogue = Catalogue.latest(spark, data_dir)
    ranking = best_rated_by_genre(catalogue.rated_movies)
    return find_invalid_genres("movies", catalogue.movies, "genres").unionByName(
        find_invalid_genres("top_rated_by_genre", ranking, "genre")
    )


def role_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the latest clean credits per role to detect data loss, such as missing directors.

    Roles are matched exactly, so misspelled ones appear as separate rows.
    """
    return count_roles(Catalogue.latest(spark, data_dir).cast_crew)


def hidden_director_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find director credits the rankings miss because only one role is kept per person and title.

    Returns one row per rated clean movie and named person who directed it but is billed higher as
    `kept_role`. Credits that the rankings would skip for any other reason are excluded.
    """
    return outranked_credits(CleanedDumps(Dumps.at(spark, data_dir).latest()))


def new_errors_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize changes in validation errors between loads, for alerting.

    Most errors recur daily, so log growth alone is a weak signal. This counts the new, recurring
    and resolved ids per run and error description.
    """
    return error_trends(Dumps.at(spark, data_dir))


def reconcile_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare popularity scores from strict and lenient cleaning for the latest title dump date.

    The result explains why the two pipelines' rankings differ. A movie's `difference` is
    `only_strict`, `only_lenient` or `score`.
    """
    dumps = Dumps.at(spark, data_dir)
    dumps = dumps.where(F.col(DATE) == F.lit(dumps.latest_date(TITLES)))
    return score_differences(
        CleanedDumps(dumps).rated_movies, lenient_popularity(dumps)
    )
