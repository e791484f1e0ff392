"""Rating history. Ratings dumps arrive daily, more often than title dumps."""

from bisect import bisect_right

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.functions.scores import TOP_MOVIES, popularity
from reelmart.operators.ranking import top_n_with_rank
from reelmart.operators.snapshots import with_calendar
from reelmart.plans.strict_silver import clean_movies, clean_ratings
from reelmart.session import create_lookup_df
from reelmart.sources.datasets import DATE, RATINGS
from reelmart.sources.dumps import Dumps

_RATING_COLUMNS = ("average_rating", "num_votes")


def build_rating_versions(dumps: Dumps) -> DataFrame:
    """Build SCD Type 2 history, merging consecutive dumps where a title's rating and votes match.

    `valid_to` is the first dump date after the version, or null if it is current. Versions are
    found with gaps-and-islands: dump number minus row number is constant within each one. The
    window and aggregation share one shuffle by title, with at most one valid rating per title and
    dump.
    """
    ratings = with_calendar(clean_ratings(dumps.ratings), dumps.dates(RATINGS))
    value_window = Window.partitionBy("movie_id", *_RATING_COLUMNS).orderBy(
        "dump_number"
    )
    return (
        ratings.repartition("movie_id")
        .withColumn("run", F.col("dump_number") - F.row_number().over(value_window))
        .groupBy("movie_id", *_RATING_COLUMNS, "run")
        .agg(
            F.min(DATE).alias("valid_from"),
            F.max_by("next_date", DATE).alias("valid_to"),
        )
        .select("movie_id", "valid_from", "valid_to", *_RATING_COLUMNS)
    )


def compute_scores_as_of(dumps: Dumps) -> DataFrame:
    """Score each ratings dump against the latest title dump on or before its date.

    The as-of lookup runs on the two date lists, each with at most one entry per day, so the large
    tables only need an equi-join.
    """
    date_pairs = [
        (rating_date, dumps.title_dates[index - 1])
        for rating_date in dumps.dates(RATINGS)
        if (index := bisect_right(dumps.title_dates, rating_date))
    ]
    spark = dumps.titles.sparkSession
    date_lookup = create_lookup_df(
        spark, date_pairs, "rating_date date, catalogue_date date"
    )
    movies = clean_movies(dumps.titles).withColumnRenamed(DATE, "catalogue_date")
    return (
        clean_ratings(dumps.ratings)
        .withColumnRenamed(DATE, "rating_date")
        .join(date_lookup, "rating_date")
        .join(movies, ["movie_id", "catalogue_date"])
        .select(
            "rating_date",
            "movie_id",
            "catalogue_date",
            "title",
            "num_votes",
            popularity().alias("popularity_score"),
        )
    )


def find_top_vote_gainers(dumps: Dumps, top_n: int = TOP_MOVIES) -> DataFrame:
    """Return the top current movies per ratings dump by votes gained since the previous dump."""
    ratings = with_calendar(clean_ratings(dumps.ratings), dumps.dates(RATINGS))
    movie_window = Window.partitionBy("movie_id").orderBy(DATE)
    votes_gained = F.col("num_votes") - F.col("old.num_votes")
    score_change = popularity() - popularity("old.average_rating", "old.num_votes")
    gains = (
        ratings.withColumn(
            "old", F.lag(F.struct(DATE, *_RATING_COLUMNS)).over(movie_window)
        )
        .where((F.col("old")[DATE] == F.col("previous_date")) & (votes_gained > 0))
        .join(clean_movies(dumps.latest().titles), "movie_id")
        .select(
            DATE,
            "movie_id",
            "previous_date",
            "title",
            votes_gained.alias("votes_gained"),
            score_change.alias("score_change"),
        )
    )
    return top_n_with_rank(gains, [DATE], [F.desc("votes_gained"), "movie_id"], top_n)


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 rating history from all ratings dumps.

    A version spans `valid_from` (inclusive) to `valid_to` (exclusive, null if current). A dump with
    no valid rating for the title closes the version, even if the same values reappear later.
    """
    return build_rating_versions(Dumps.at(spark, data_dir))


def popularity_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the point-in-time popularity of every movie on every ratings date.

    Titles arrive less often than ratings, so a same-day join leaves most days empty.
    `catalogue_date` identifies the title dump used instead.
    """
    return compute_scores_as_of(Dumps.at(spark, data_dir))


def vote_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies by votes gained in each ratings dump.

    Unlike total votes, this shows what is trending. A movie needs a valid rating on both dates.
    """
    return find_top_vote_gainers(Dumps.at(spark, data_dir))
