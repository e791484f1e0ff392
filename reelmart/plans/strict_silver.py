"""Strict cleaning rules: deduplicate to the most complete row per key, then validate that row.

If the selected row fails validation, it is dropped with no fallback to another duplicate. Every
function accepts one or more dumps.
"""

from collections.abc import Sequence
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.cells import cell, to_decimal, to_integer
from reelmart.functions.scores import popularity
from reelmart.operators.dedup import keep_fullest
from reelmart.operators.ranking import top_n_per_group
from reelmart.operators.skew import Skew
from reelmart.sources.datasets import CREDITS, PEOPLE, TITLES, Dataset
from reelmart.sources.dumps import Dumps, per_dump_key, read_cells
from reelmart.sources.warehouse import CurrentWarehouse

# Warehouse scope and validation limits.
FIRST_YEAR = 2000
MAX_TITLE_LENGTH = 1000
MAX_NAME_LENGTH = 500
RATING_RANGE = (0, 10)

DIRECTOR = "director"
PERFORMERS = ("actor", "actress")


def stage_movies(titles: DataFrame) -> DataFrame:
    """Select movies from the title dump and apply business column names, without casting."""
    staged = read_cells(
        titles,
        "title_type",
        movie_id="tconst",
        title="primary_title",
        start_year="start_year",
        runtime_minutes="runtime_minutes",
        genres="genres",
    )
    return staged.where(F.col("title_type") == "movie").drop("title_type")


def stage_ratings(ratings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the rating columns as strings with business names, plus the columns in `keep`."""
    columns = (cell(name).alias(name) for name in ("average_rating", "num_votes"))
    return ratings.select(
        per_dump_key(ratings, cell("tconst").alias("movie_id"), *columns, *keep)
    )


def stage_credits(credits: DataFrame, **extra_columns: str) -> DataFrame:
    """Select credits with non-null title and person ids, plus `extra_columns` (`name="source"`)."""
    staged = read_cells(credits, movie_id="tconst", person_id="nconst", **extra_columns)
    return staged.where(F.isnotnull("movie_id") & F.isnotnull("person_id"))


def stage_names(people: DataFrame) -> DataFrame:
    """Select people whose raw name is not null, even if it is a missing-value token."""
    return read_cells(
        people.where(F.isnotnull("primary_name")), "primary_name", person_id="nconst"
    )


def select_dedup_candidates(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Select the rows to deduplicate, with only the columns that count towards completeness."""
    if dataset == CREDITS:
        return stage_credits(raw_df, role="category")
    if dataset == PEOPLE:
        return stage_names(raw_df).dropna(subset="person_id")
    return (stage_movies if dataset == TITLES else stage_ratings)(raw_df).dropna(
        subset="movie_id"
    )


def movie_error_conditions(
    first_year: int = FIRST_YEAR, min_runtime: int = 1
) -> dict[str, Column]:
    """Return error conditions for staged movies. Each is null only if an earlier one is true."""
    year = to_integer("start_year")
    runtime = to_integer("runtime_minutes")
    return {
        "missing_id": F.isnull("movie_id"),
        "bad_year": year.isNull(),
        "before_2000": year < first_year,
        "bad_runtime": F.coalesce(runtime < min_runtime, F.lit(True)),
        "bad_title": F.coalesce(F.length("title") > MAX_TITLE_LENGTH, F.lit(True)),
    }


def rating_error_conditions() -> dict[str, Column]:
    """Return error conditions for staged ratings. Each is null only if an earlier one is true."""
    rating = to_decimal("average_rating")
    votes = to_integer("num_votes")
    return {
        "missing_id": F.isnull("movie_id"),
        "bad_rating": rating.isNull(),
        "rating_out_of_range": ~rating.between(*RATING_RANGE),
        "bad_votes": votes.isNull(),
        "negative_votes": votes < 0,
    }


def clean_movies(
    titles: DataFrame, *, first_year: int = FIRST_YEAR, min_runtime: int = 1
) -> DataFrame:
    """Return one typed row per valid movie: movie_id, title, year, runtime_minutes, genres."""
    deduped = keep_fullest(stage_movies(titles), per_dump_key(titles, "movie_id"))
    return (
        deduped.where(
            ~reduce(or_, movie_error_conditions(first_year, min_runtime).values())
        )
        .withColumns(
            {name: to_integer(name) for name in ("start_year", "runtime_minutes")}
        )
        .withColumnRenamed("start_year", "year")
    )


def valid_ratings(staged: DataFrame) -> DataFrame:
    """Filter staged ratings to valid rows and cast the numeric columns."""
    return staged.where(~reduce(or_, rating_error_conditions().values())).withColumns(
        {
            "average_rating": to_decimal("average_rating"),
            "num_votes": to_integer("num_votes"),
        }
    )


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Return one typed row per title with a valid rating: movie_id, average_rating, num_votes."""
    return valid_ratings(
        keep_fullest(stage_ratings(ratings), per_dump_key(ratings, "movie_id"))
    )


def credit_skew(credits: DataFrame) -> Skew:
    """Detect skewed `movie_id` and `person_id` keys in the raw credits."""
    ids = read_cells(credits, movie_id="tconst", person_id="nconst")
    return Skew.measure(ids, "movie_id", "person_id")


def stage_credits_with_ordering(credits: DataFrame) -> DataFrame:
    """Stage credits with their `role` and their billing order, `ordering`, cast to an integer."""
    staged = stage_credits(credits, role="category", ordering="ordering")
    return staged.withColumn("ordering", to_integer("ordering"))


def select_top_billed(credits: DataFrame, key: Sequence[str]) -> DataFrame:
    """Select the top-billed credit per key, ranking credits with a null role last."""
    return top_n_per_group(
        credits, key, [F.isnull("role"), F.asc_nulls_last("ordering"), "role"], 1
    )


def deduplicate_names(people: DataFrame) -> DataFrame:
    """Keep each person's lexicographically smallest name, or null if all are missing-value tokens.

    Drops people whose selected name is too long or whose raw names are all null.
    """
    return (
        stage_names(people)
        .groupBy(per_dump_key(people, "person_id"))
        .agg(F.min("primary_name").alias("person_name"))
        .where(F.isnull("person_name") | (F.length("person_name") <= MAX_NAME_LENGTH))
    )


def clean_cast_crew(
    credits: DataFrame,
    people: DataFrame,
    skew: Skew | None = None,
    *,
    every_role: bool = False,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Return one row per title and matched person: movie_id, person_id, person_name, role.

    The most complete joined row pairs the best credit with the best name, so both sides are
    deduplicated before the join, which avoids fan-out on duplicate keys. With `every_role`, a
    person keeps one row for each of their roles on a title. With `keep_unmatched`, credits with
    no matching name are kept with a null `person_name`.
    """
    joined = (skew or credit_skew(credits)).join_deduplicated(
        stage_credits_with_ordering(credits),
        lambda df, key: select_top_billed(df, [*key, "role"] if every_role else key),
        deduplicate_names(people),
        per_dump_key(credits, "person_id"),
        "left" if keep_unmatched else "inner",
    )
    return joined.select(
        per_dump_key(credits, "movie_id", "person_id", "person_name", "role")
    )


class Catalogue:
    """Strictly cleaned movies, ratings and cast: the input to the gold tables and all reports.

    Subclasses define the source of the three tables.
    """

    movies: DataFrame
    ratings: DataFrame
    cast_crew: DataFrame

    @staticmethod
    def stored(warehouse: CurrentWarehouse) -> "Catalogue":
        """Build a catalogue from the warehouse's silver tables."""
        tables = (warehouse.silver[name] for name in ("movies", "ratings", "cast_crew"))
        return CleanTables(*(table.read().drop("dw_create_date") for table in tables))

    @staticmethod
    def latest(spark: SparkSession, data_dir: str) -> "Catalogue":
        """Build a catalogue from the latest dumps in `data_dir`, cleaned on the fly."""
        return CleanedDumps(Dumps.at(spark, data_dir).latest())

    @cached_property
    def skew(self) -> Skew:
        """The skewed `movie_id` and `person_id` keys in `cast_crew`."""
        return Skew.measure(self.cast_crew, "movie_id", "person_id")

    @cached_property
    def rated_movies(self) -> DataFrame:
        """Movies inner-joined to their ratings, with an unrounded `popularity_score`."""
        rated = self.movies.join(self.ratings, per_dump_key(self.movies, "movie_id"))
        return rated.withColumn("popularity_score", popularity())

    def credits_on(self, titles: DataFrame, *roles: str) -> DataFrame:
        """Join `cast_crew` to `titles`, optionally filtering to the given roles."""
        credits = (
            self.cast_crew.where(F.col("role").isin(*roles))
            if roles
            else self.cast_crew
        )
        return self.skew.join(credits, titles, per_dump_key(credits, "movie_id"))


class CleanTables(Catalogue):
    """A catalogue of already cleaned tables. Pass `skew` to reuse an existing measurement."""

    def __init__(
        self,
        movies: DataFrame,
        ratings: DataFrame,
        cast_crew: DataFrame,
        skew: Skew | None = None,
    ):
        self.movies = movies
        self.ratings = ratings
        self.cast_crew = cast_crew
        if skew:
            self.skew = skew


class RatedTables(CleanTables):
    """A catalogue whose movies already include nullable rating columns, avoiding a join."""

    def __init__(
        self, movies: DataFrame, cast_crew: DataFrame, skew: Skew | None = None
    ):
        rated = movies.where(F.isnotnull("num_votes"))
        rating_cols = ("average_rating", "num_votes")
        super().__init__(
            movies.drop(*rating_cols),
            rated.select("movie_id", *rating_cols),
            cast_crew,
            skew,
        )
        self.rated_movies = rated.withColumn("popularity_score", popularity())


class CleanedDumps(Catalogue):
    """A catalogue backed by raw dumps. Each table's plan is built lazily on first access."""

    def __init__(self, dumps: Dumps):
        self.dumps = dumps

    @cached_property
    def movies(self) -> DataFrame:
        return clean_movies(self.dumps.titles)

    @cached_property
    def ratings(self) -> DataFrame:
        return clean_ratings(self.dumps.ratings)

    @cached_property
    def cast_crew(self) -> DataFrame:
        return clean_cast_crew(self.dumps.credits, self.dumps.people, self.skew)

    @cached_property
    def skew(self) -> Skew:
        return credit_skew(self.dumps.credits)


def silver_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid movies from 2000 onwards in the latest title dump.

    Keeps the most complete raw row per id, which must have a parseable year, a positive runtime and
    a title of at most 1000 characters. Genres remain a delimited string.
    """
    return Catalogue.latest(spark, data_dir).movies


def silver_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid ratings in the latest ratings dump.

    Keeps the most complete raw row per title of any type, which must have a rating from 0 to 10 and
    a non-negative integer vote count.
    """
    return Catalogue.latest(spark, data_dir).ratings


def silver_cast_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest credits joined to person names, one row per title and person.

    Includes all title types. A person with several roles on a title keeps the top-billed one, and
    credits with no match in the people dump are dropped.
    """
    return Catalogue.latest(spark, data_dir).cast_crew


def full_cast_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest credits with all roles per person, including people without a name.

    Use this instead of `silver_cast_crew` to retain multiple roles, such as writer-director, or
    credits whose person records arrive late.
    """
    dump = Dumps.at(spark, data_dir).latest()
    return clean_cast_crew(
        dump.credits, dump.people, every_role=True, keep_unmatched=True
    )
