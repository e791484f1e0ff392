"""Changes to movies and their genre rankings between consecutive title snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.scores import TOP_MOVIES
from reelmart.operators.snapshots import pair_with_previous_snapshot
from reelmart.plans.strict_silver import CleanedDumps, clean_movies
from reelmart.plans.top_rated import best_rated_by_genre
from reelmart.sources.datasets import DATE
from reelmart.sources.dumps import Dumps

_TRACKED_COLUMNS = ("title", "year", "runtime_minutes", "genres")


def detect_movie_changes(dumps: Dumps) -> DataFrame:
    """Return cleaned movies added, removed or changed in each snapshot, with the changed columns."""
    old, new = F.col("old"), F.col("new")
    changed_columns = (
        F.when(~old[name].eqNullSafe(new[name]), name) for name in _TRACKED_COLUMNS
    )
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        pair_with_previous_snapshot(
            clean_movies(dumps.titles), ["movie_id"], dumps.title_dates
        )
        .where(F.isnotnull("previous_date") & ~old.eqNullSafe(new))
        .select(
            DATE,
            "movie_id",
            change_type.alias("change_type"),
            F.when(change_type == "changed", F.concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
            F.coalesce(new["title"], old["title"]).alias("title"),
        )
    )


def compute_rank_changes(dumps: Dumps, top_n: int = TOP_MOVIES) -> DataFrame:
    """Return rank changes for movies in a genre's `top_n` in a snapshot or the previous one."""
    rated_movies = CleanedDumps(dumps.on_title_dates()).rated_movies
    ranks = best_rated_by_genre(rated_movies, top_n).select(
        DATE, "genre", "movie_id", "rank"
    )
    old_rank = F.col("old.rank")
    new_rank = F.col("new.rank")
    movement = (
        F.when(old_rank.isNull(), "entered")
        .when(new_rank.isNull(), "left")
        .when(new_rank < old_rank, "up")
        .when(new_rank > old_rank, "down")
        .otherwise("same")
    )
    return (
        pair_with_previous_snapshot(ranks, ["genre", "movie_id"], dumps.title_dates)
        .where(F.isnotnull("previous_date"))
        .select(
            DATE,
            "genre",
            "movie_id",
            old_rank.alias("old_rank"),
            new_rank.alias("new_rank"),
            movement.alias("movement"),
        )
    )


def title_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the change feed of cleaned movies across all title snapshots.

    Returns one row per date and movie that was `added`, `removed` or `changed`. A movie that became
    invalid counts as removed.
    """
    return detect_movie_changes(Dumps.at(spark, data_dir))


def genre_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track entries, exits and rank changes in each genre's top ten across all title snapshots.

    Returns one row per date, genre and movie in the top ten by rating on that date or the previous
    one, with both ranks.
    """
    return compute_rank_changes(Dumps.at(spark, data_dir))
