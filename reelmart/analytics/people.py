"""Reports on directors and other credited people."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.functions.scores import MIN_MOVIES, TOP_PEOPLE, score_desc, popularity
from reelmart.operators.ranking import top_n_with_rank
from reelmart.operators.skew import Skew
from reelmart.plans.strict_silver import DIRECTOR, PERFORMERS, Catalogue
from reelmart.sources.folders import stash


def compute_director_scores(catalogue: Catalogue) -> DataFrame:
    """Compute the average popularity and rated movie count for each director."""
    director_credits = catalogue.credits_on(catalogue.rated_movies, DIRECTOR)
    return director_credits.groupBy("person_id", "person_name").agg(
        *_popularity_aggregates()
    )


def rank_people_by_role(
    catalogue: Catalogue, *, top_n: int = TOP_PEOPLE, min_movies: int = MIN_MOVIES
) -> DataFrame:
    """Return the top people per role by average popularity, requiring `min_movies` rated movies."""
    eligible = (
        catalogue.credits_on(catalogue.rated_movies)
        .where(F.isnotnull("role"))
        .groupBy("role", "person_id", "person_name")
        .agg(*_popularity_aggregates())
        .where(F.col("movie_count") >= min_movies)
    )
    return top_n_with_rank(
        eligible, ["role"], [score_desc("avg_popularity"), "person_id"], top_n
    )


def careers(catalogue: Catalogue) -> DataFrame:
    """Compute yearly and cumulative movie counts and average popularity for each director.

    Running totals use yearly aggregates, so each window partition has one row per active year.
    """
    window = Window.partitionBy("person_id").orderBy("year")
    career_avg = F.try_divide(
        F.sum("score_sum").over(window), F.sum("scored").over(window)
    )
    return (
        catalogue.credits_on(catalogue.rated_movies, DIRECTOR)
        .groupBy("person_id", "year")
        .agg(
            F.count("*").alias("movie_count"),
            F.sum("popularity_score").alias("score_sum"),
            F.count("popularity_score").alias("scored"),
        )
        .select(
            "person_id",
            "year",
            "movie_count",
            F.try_divide("score_sum", "scored").alias("avg_popularity"),
            F.sum("movie_count").over(window).alias("career_movies"),
            career_avg.alias("career_avg_popularity"),
            (F.col("year") - F.lag("year").over(window)).alias("years_since_previous"),
        )
    )


def find_same_name_directors(catalogue: Catalogue) -> DataFrame:
    """Find directors who share a name, with movie counts per director and per name."""
    director_credits = stash(
        catalogue.credits_on(catalogue.rated_movies, DIRECTOR)
        .where(F.isnotnull("person_name"))
        .select("person_id", "person_name", "movie_id")
    )
    directors = director_credits.groupBy("person_id", "person_name").agg(
        F.count("*").alias("movie_count")
    )
    shared_names = (
        director_credits.groupBy("person_name")
        .agg(
            F.count_distinct("person_id").alias("namesake_count"),
            F.count_distinct("movie_id").alias("merged_movie_count"),
        )
        .where(F.col("namesake_count") > 1)
    )
    return (
        Skew.measure(director_credits, "person_name")
        .join(directors, shared_names, ["person_name"], spread_by=["person_id"])
        .select(
            "person_id",
            "person_name",
            "namesake_count",
            "movie_count",
            "merged_movie_count",
        )
    )


def build_movie_facts(catalogue: Catalogue) -> DataFrame:
    """Return every movie, rated or not, with rating, popularity, crew counts and director names.

    Credits are filtered to these movies first, so lists are only collected for rows in the result.
    """
    role = F.col("role")
    director_names = F.sort_array(
        F.collect_list(F.when(role == DIRECTOR, F.col("person_name")))
    )
    movie_credits = catalogue.credits_on(catalogue.movies.select("movie_id"))
    crew_stats = movie_credits.groupBy("movie_id").agg(
        F.count("*").alias("crew_size"),
        F.count_if(role.isin(*PERFORMERS)).alias("performer_count"),
        F.nullif(F.array_join(director_names, "; "), F.lit("")).alias("directors"),
    )
    return (
        catalogue.movies.join(catalogue.ratings, "movie_id", "left")
        .join(crew_stats, "movie_id", "left")
        .select(
            "movie_id",
            "title",
            "year",
            "average_rating",
            "num_votes",
            popularity().alias("popularity_score"),
            "crew_size",
            "performer_count",
            "directors",
        )
        .fillna(0, ["crew_size", "performer_count"])
    )


def all_director_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every director in the latest dumps, with no minimum movie count or top-N limit.

    Useful for checking why someone is missing from the top five. Returns one row per id, so
    directors with the same name are not merged.
    """
    return compute_director_scores(Catalogue.latest(spark, data_dir))


def top_people_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five people per role in the latest dumps.

    Applies the director ranking rules to writers, performers and all other roles: highest average
    popularity over at least three rated movies.
    """
    return rank_people_by_role(Catalogue.latest(spark, data_dir))


def director_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each director's career by year, based on the latest dumps.

    Returns one row per director and year with a rated movie, containing yearly metrics, cumulative
    metrics and the years since the previous movie.
    """
    return careers(Catalogue.latest(spark, data_dir))


def namesake_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List directors in the latest dumps who are merged when ranking by name.

    Returns one row per director who shares a name. The difference between `movie_count` and
    `merged_movie_count` is the number of movies added by other directors with that name.
    """
    return find_same_name_directors(Catalogue.latest(spark, data_dir))


def movie_fact_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a denormalized reporting table with one row per movie in the latest dumps.

    Dashboards can query it without joins. Unrated movies are kept with null ratings, and
    `directors` lists names in lexicographic order.
    """
    return build_movie_facts(Catalogue.latest(spark, data_dir))


def _popularity_aggregates() -> list[Column]:
    return [
        F.avg("popularity_score").alias("avg_popularity"),
        F.count("*").alias("movie_count"),
    ]
