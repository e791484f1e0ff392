"""Reports by genre.

Genre is a low-cardinality, skewed key (one genre covers a third of all movies), so movies are
always pre-aggregated by genre list and only the aggregates are exploded.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.cells import list_items
from reelmart.plans.dated_silver import UNKNOWN_GENRE
from reelmart.plans.strict_silver import Catalogue
from reelmart.sources.folders import stash


def build_genre_bridge(movies: DataFrame) -> DataFrame:
    """Return one row per movie and distinct genre, with its position and occurrence count."""
    occurrences = F.filter(
        F.split("genres", ","), lambda item: F.trim(item) == F.col("genre")
    )
    return movies.select(
        "movie_id", "genres", F.posexplode(list_items("genres")).alias("index", "genre")
    ).select(
        "movie_id",
        "genre",
        (F.col("index") + 1).alias("genre_position"),
        F.size(occurrences).alias("occurrences"),
    )


def summarise_genres_and_years(rated_movies: DataFrame) -> DataFrame:
    """Aggregate counts, votes and averages by genre and year, by genre, by year and overall.

    A plain rollup would count a movie once per genre in the yearly totals. Instead, every movie
    also gets the sentinel genre '' and the sentinel year 0, which mean "all".
    """
    items = list_items("genres")
    genres = F.when(F.size(items) > 0, items).otherwise(F.array(F.lit(UNKNOWN_GENRE)))
    is_all_genres = F.col("genre") == ""
    is_all_years = F.col("year") == 0
    level = (
        F.when(is_all_genres & is_all_years, "total")
        .when(is_all_genres, "year")
        .when(is_all_years, "genre")
        .otherwise("genre_year")
    )
    return (
        _aggregate_totals(rated_movies, "genres", "year")
        .withColumn("genre", F.explode(F.array_append(genres, "")))
        .withColumn("year", F.explode(F.array("year", F.lit(0))))
        .groupBy(level.alias("level"), "genre", "year")
        .agg(
            F.sum("movies").alias("movie_count"),
            F.sum("votes").alias("total_votes"),
            (F.sum("rating_sum") / F.sum("movies")).alias("avg_rating"),
            _avg_popularity(),
        )
    )


def compute_genre_affinity(rated_movies: DataFrame) -> DataFrame:
    """Compute movie count, lift and average popularity for each pair of co-occurring genres."""
    combinations = stash(
        _aggregate_totals(rated_movies, "genres")
        .withColumn("genres", F.sort_array(list_items("genres")))
        .where(F.size("genres") > 0)
    )
    exploded = combinations.select(
        "*", F.posexplode("genres").alias("index", "genre_a")
    )
    remaining_genres = F.slice("genres", F.col("index") + 2, F.size("genres"))
    pairs = (
        exploded.withColumn("genre_b", F.explode(remaining_genres))
        .groupBy("genre_a", "genre_b")
        .agg(F.sum("movies").alias("movie_count"), _avg_popularity())
    )
    genre_counts = exploded.groupBy("genre_a").agg(F.sum("movies"))
    total_movies = combinations.agg(F.sum("movies")).scalar()
    lift = F.col("movie_count") / F.col("movies_a") * total_movies / F.col("movies_b")
    return (
        pairs.join(genre_counts.toDF("genre_a", "movies_a"), "genre_a")
        .join(genre_counts.toDF("genre_b", "movies_b"), "genre_b")
        .select(
            "genre_a", "genre_b", "movie_count", lift.alias("lift"), "avg_popularity"
        )
    )


def movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the movie-to-genre bridge table from the latest cleaned movies.

    Returns one row per movie and genre. `occurrences` above 1 flags a genre list that would produce
    duplicate keys if split naively.
    """
    return build_genre_bridge(Catalogue.latest(spark, data_dir).movies)


def genre_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the latest rated movies by genre and year, with subtotals and a grand total.

    `level` identifies the four aggregation levels; '' means all genres and 0 means all years. A
    movie is counted in each of its genres, but only once in its year and in the grand total.
    """
    return summarise_genres_and_years(Catalogue.latest(spark, data_dir).rated_movies)


def genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report genre co-occurrence among the latest rated movies.

    Returns one row per pair, with the two genres in lexicographic order. A `lift` above 1 means
    they co-occur more often than expected by chance.
    """
    return compute_genre_affinity(Catalogue.latest(spark, data_dir).rated_movies)


def _aggregate_totals(rated_movies: DataFrame, *group_columns: str) -> DataFrame:
    return rated_movies.groupBy(*group_columns).agg(
        F.count("*").alias("movies"),
        F.sum("num_votes").alias("votes"),
        F.sum("average_rating").alias("rating_sum"),
        F.sum("popularity_score").alias("score_sum"),
        F.count("popularity_score").alias("scored"),
    )


def _avg_popularity() -> Column:
    return F.try_divide(F.sum("score_sum"), F.sum("scored")).alias("avg_popularity")
