"""Streaming updates of movie popularity scores and genre rankings from incoming ratings."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.scores import popularity, published
from reelmart.operators.merge import any_differs, upsert
from reelmart.operators.ranking import top_n_per_group
from reelmart.plans.merged_gold import rank_movies_by_genre
from reelmart.plans.strict_silver import Catalogue, stage_ratings, valid_ratings
from reelmart.session import run_concurrently
from reelmart.sources.datasets import DATE, LOADED, RATINGS
from reelmart.sources.folders import Folder, Scratch, scratch_path
from reelmart.sources.tables import SnapshotTable
from reelmart.sources.warehouse import MOVIE_POPULARITY
from reelmart.streaming.runner import run_available_now, dump_stream

# Deduplication order for a movie's ratings: compare these columns in turn and keep the greatest.
_PRECEDENCE = (DATE, LOADED, "num_votes", "average_rating")
_ARRIVAL_SCHEMA = f"{DATE} date, {LOADED} timestamp"


class LivePopularity:
    """Maintains each movie's latest valid rating and score, and optionally the genre rankings.

    `ratings` stores the latest rating of every title, including non-movies. `scores` can be rebuilt
    from it for any set of movies, so a new title dump does not require replaying the stream.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = Folder(spark, root)
        self.ratings = SnapshotTable(
            self.root / "silver" / "live_ratings",
            f"movie_id string, average_rating double, num_votes int, {_ARRIVAL_SCHEMA}",
            ["movie_id"],
        )
        self.scores = SnapshotTable(
            self.root / "gold" / "live_popularity",
            f"{MOVIE_POPULARITY}, {_ARRIVAL_SCHEMA}",
            ["movie_id"],
        )
        self.ranking = SnapshotTable(
            self.root / "gold" / "live_top_by_genre",
            "genre string, movie_id string, title string, popularity_score double, num_votes int, "
            "rank int",
        )

    def follow(
        self, ratings: DataFrame, movies: DataFrame, *, rank_genres: bool = True
    ) -> None:
        """Reconcile the stored scores with `movies`, then upsert each micro-batch of ratings.

        A stored rating is replaced only by one of higher precedence, so late, older dumps never
        overwrite newer ratings and batch replays are idempotent. The ranking is rebuilt from all
        scores because a top movie's score can drop, allowing any other movie to replace it.
        """

        def compute_scores(ratings_df: DataFrame) -> DataFrame:
            joined_df = ratings_df.join(movies.drop("genres"), "movie_id")
            return joined_df.withColumn("popularity_score", published(popularity()))

        def refresh_ranking() -> None:
            if rank_genres:
                candidates_df = self.scores.read().join(
                    movies.drop("title"), "movie_id"
                )
                self.ranking.replace(rank_movies_by_genre(candidates_df))

        def upsert_batch(df: DataFrame, _batch_id: int) -> None:
            latest_df = top_n_per_group(
                df, ["movie_id"], [F.desc(name) for name in _PRECEDENCE], 1
            )
            upsert_if_newer = partial(
                upsert, update_when=_takes_precedence, sparse=True
            )
            writes = {
                "ratings": partial(upsert_if_newer, self.ratings, latest_df),
                "scores": partial(
                    upsert_if_newer, self.scores, compute_scores(latest_df)
                ),
            }
            run_concurrently(self.root.spark, writes)
            refresh_ranking()

        with Scratch(self.root.spark) as scratch:
            movies = scratch.stash(movies.select("movie_id", "title", "genres"))
            if self.ratings.revision().generation or self.scores.revision().generation:
                has_changed = any_differs("title", *_PRECEDENCE)
                scores_df = compute_scores(self.ratings.read())
                upsert(
                    self.scores, scores_df, update_when=has_changed, delete_missing=True
                )
                refresh_ranking()
            valid_df = valid_ratings(stage_ratings(ratings, keep=[LOADED]))
            run_available_now(
                valid_df.writeStream.foreachBatch(upsert_batch),
                self.root,
                "live_popularity",
            )


def stream_merge_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all ratings into a new popularity table for the latest cleaned movies.

    Returns one row per movie, using the latest dump that has a valid rating for it. Scores are
    updated as ratings arrive, without waiting for the daily run.
    """
    return (
        _run_popularity_stream(spark, data_dir, rank_genres=False)
        .scores.read()
        .drop(LOADED)
    )


def stream_top_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all ratings and return each genre's ten most popular movies after the last batch.

    Unlike the merged ranking, the result excludes movies that have dropped out of the top ten.
    """
    return _run_popularity_stream(spark, data_dir, rank_genres=True).ranking.read()


def _run_popularity_stream(
    spark: SparkSession, data_dir: str, *, rank_genres: bool
) -> LivePopularity:
    job = LivePopularity(spark, scratch_path(spark, "stream"))
    movies = Catalogue.latest(spark, data_dir).movies
    job.follow(dump_stream(spark, data_dir, RATINGS), movies, rank_genres=rank_genres)
    return job


def _takes_precedence(old: Column, new: Column) -> Column:
    existing, incoming = (
        F.struct(*(row[name] for name in _PRECEDENCE)) for row in (old, new)
    )
    return incoming > existing
