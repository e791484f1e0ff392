"""Find recurring collaborations between directors and performers.

Prefix filtering avoids a full director-performer cross join on movies with very large crews. A
partnership requires `min_movies` shared movies, so up to `min_movies - 1` of each person's
highest-fanout movies can be deferred: a qualifying pair still matches on its lowest-fanout shared
movie. Deferred movies are then joined only for these candidate pairs, which keeps the result exact.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.scores import MIN_MOVIES
from reelmart.operators.ranking import top_n_per_group
from reelmart.operators.skew import Skew
from reelmart.plans.strict_silver import DIRECTOR, PERFORMERS, Catalogue
from reelmart.sources.folders import stash

_PAIR_COLUMNS = ["director_id", "actor_id"]
_MOVIE_COLUMNS = ["movie_id", "year", "popularity_score"]


def find_partnerships(
    catalogue: Catalogue, *, min_movies: int = MIN_MOVIES, crowded_pairs: int = 20_000
) -> DataFrame:
    """Return pairs sharing at least `min_movies` rated movies, with year range and mean popularity.

    Movies with more than `crowded_pairs` director-performer pairs are treated as high-fanout. This
    threshold affects only performance, not the result.
    """
    credits = stash(
        catalogue.credits_on(catalogue.rated_movies, DIRECTOR, *PERFORMERS).select(
            "person_id", (F.col("role") == DIRECTOR).alias("directs"), *_MOVIE_COLUMNS
        )
    )
    skew = catalogue.skew.renamed(
        movie_id="movie_id", director_id="person_id", actor_id="person_id"
    )
    is_director = F.col("directs")
    high_fanout_movies = (
        credits.groupBy("movie_id")
        .agg((F.count_if(is_director) * F.count_if(~is_director)).alias("pairs"))
        .where(F.col("pairs") > crowded_pairs)
    )
    if high_fanout_movies.isEmpty():
        collaborations = _find_collaborations(credits)
    else:
        high_fanout_credits = skew.join(
            credits, high_fanout_movies, ["movie_id"], spread_by=["person_id"]
        )
        order_by = [F.desc("pairs"), "movie_id"]
        deferred = stash(
            top_n_per_group(
                high_fanout_credits, ["person_id", "directs"], order_by, min_movies - 1
            )
        )
        matched = stash(
            _find_collaborations(
                credits.join(deferred, ["person_id", "movie_id"], "left_anti")
            )
        )
        collaborations = matched.unionByName(
            _find_deferred_collaborations(
                matched.select(_PAIR_COLUMNS).distinct(), deferred, credits, skew
            )
        )
    return (
        collaborations.groupBy(_PAIR_COLUMNS)
        .agg(
            F.count("*").alias("movie_count"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.avg("popularity_score").alias("avg_popularity"),
        )
        .where(F.col("movie_count") >= min_movies)
    )


def director_actor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return director-performer pairs with three or more shared rated movies in the latest dumps.

    There is one row per pair, with the partnership's first and last year and the mean popularity of
    its movies.
    """
    return find_partnerships(Catalogue.latest(spark, data_dir))


def _split_credits_by_role(credits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split credits into directors and performers. Only director rows keep the movie attributes."""
    person_id = F.col("person_id")
    is_director = F.col("directs")
    return (
        credits.where(is_director).select(
            person_id.alias("director_id"), *_MOVIE_COLUMNS
        ),
        credits.where(~is_director).select(person_id.alias("actor_id"), "movie_id"),
    )


def _find_collaborations(credits: DataFrame) -> DataFrame:
    directors, performers = _split_credits_by_role(credits)
    skew = Skew.measure_pairs(performers, directors, "movie_id")
    return skew.join(performers, directors, ["movie_id"], spread_by=["actor_id"])


def _find_deferred_collaborations(
    pairs: DataFrame, deferred: DataFrame, credits: DataFrame, skew: Skew
) -> DataFrame:
    """Return each pair's shared movies that were deferred for at least one of the two people."""
    by_director, by_performer = (
        skew.join(pairs, role_credits, [join_key], spread_by=_PAIR_COLUMNS).select(
            *_PAIR_COLUMNS, "movie_id"
        )
        for join_key, role_credits in zip(
            _PAIR_COLUMNS, _split_credits_by_role(deferred)
        )
    )
    directors, performers = _split_credits_by_role(credits)
    candidates = by_director.union(by_performer).distinct()
    director_matches = skew.join(
        candidates, directors, ["director_id", "movie_id"], spread_by=_PAIR_COLUMNS
    )
    return skew.join(
        director_matches,
        performers,
        ["actor_id", "movie_id"],
        "left_semi",
        spread_by=_PAIR_COLUMNS,
    )
