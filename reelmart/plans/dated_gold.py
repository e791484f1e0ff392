"""Date-partitioned gold layer: unrounded popularity, plus genre and director rankings per dump."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.cells import distinct_items
from reelmart.functions.scores import (
    MIN_MOVIES,
    MIN_VOTES,
    TOP_MOVIES,
    TOP_PEOPLE,
    score_desc,
    popularity,
)
from reelmart.operators.ranking import top_n_per_group
from reelmart.operators.skew import Skew
from reelmart.plans.dated_silver import (
    build_silver,
    lenient_movies,
    lenient_ratings,
    person_names,
    join_roles,
)
from reelmart.plans.steps import Steps
from reelmart.plans.strict_silver import DIRECTOR, credit_skew
from reelmart.session import run_concurrently, union_all
from reelmart.sources.datasets import DATASETS, DATE
from reelmart.sources.dumps import Dumps, read_cells
from reelmart.sources.folders import scratch_path
from reelmart.sources.text_files import export_csv, flatten_arrays
from reelmart.sources.warehouse import DatedWarehouse

log = logging.getLogger(__name__)

SAMPLE_ROWS = 5


def score_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute popularity for each movie with a rating in the same dump. Null scores are kept."""
    return movies.join(ratings, ["tconst", DATE]).select(
        DATE,
        F.col("tconst").alias("movie_id"),
        F.col("primary_title").alias("title"),
        F.col("start_year").alias("year"),
        popularity().alias("popularity_score"),
        "num_votes",
        "genres",
    )


def lenient_popularity(dumps: Dumps) -> DataFrame:
    """Clean the raw titles and ratings with the lenient rules and apply `score_movies`."""
    ratings = lenient_ratings(dumps.on_title_dates().ratings)
    return score_movies(lenient_movies(dumps.titles), ratings)


def genre_candidates(scored: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Explode movies with at least `min_votes` votes into one row per genre."""
    genre = F.explode(distinct_items("genres")).alias("genre")
    other_cols = (name for name in scored.columns if name != DATE)
    return scored.where(F.col("num_votes") >= min_votes).select(
        DATE, genre, *other_cols
    )


def top_by_genre(
    scored: DataFrame, *, top_n: int = TOP_MOVIES, min_votes: int = MIN_VOTES
) -> DataFrame:
    """Return the `top_n` most popular movies per date and genre."""
    order_by = [score_desc("popularity_score"), "movie_id"]
    return top_n_per_group(
        genre_candidates(scored, min_votes), ["genre", DATE], order_by, top_n
    )


def director_candidates(scored_cast: DataFrame) -> DataFrame:
    """Compute mean popularity and movie count per director and date.

    Grouping by ID keeps directors with the same name separate. `scored_cast` holds credits joined
    to their movie's score. `person_name` is kept if present.
    """
    person_cols = [
        name for name in ("person_id", "person_name") if name in scored_cast.columns
    ]
    return (
        scored_cast.where(F.col("role") == DIRECTOR)
        .groupBy(*person_cols, DATE)
        .agg(
            F.avg("popularity_score").alias("avg_popularity"),
            F.count("*").alias("movie_count"),
        )
    )


def top_directors(
    candidates: DataFrame, *, top_n: int = TOP_PEOPLE, min_movies: int = MIN_MOVIES
) -> DataFrame:
    """Return the `top_n` directors per date among those with at least `min_movies` movies."""
    eligible_df = candidates.where(F.col("movie_count") >= min_movies)
    return top_n_per_group(
        eligible_df, [DATE], [score_desc("avg_popularity"), "person_id"], top_n
    )


def buildable_dates(warehouse: DatedWarehouse, day: date | None = None) -> list[date]:
    """Return the silver dates with both movies and ratings, and warn about skipped dates.

    If `day` is given, only that date is checked.
    """
    partitions = {}
    for name in ("movies", "ratings", "cast_crew"):
        partitions[name] = set(
            map(date.fromisoformat, warehouse.silver[name].partitions())
        )
        if not partitions[name]:
            log.warning("silver %s is missing and counts as empty", name)
    requested = {day} if day else set().union(*partitions.values())
    buildable = requested & partitions["movies"] & partitions["ratings"]
    if requested - buildable or not requested:
        skipped = ", ".join(map(str, sorted(requested - buildable))) or "all dates"
        log.warning("gold is skipped for %s: no movies or no ratings", skipped)
    return sorted(buildable)


def build_gold(
    warehouse: DatedWarehouse, dates: Sequence[date], steps: Steps | None = None
) -> dict[str, int]:
    """Overwrite the `dates` partitions of the three gold tables from the stored silver tables.

    Also clears gold partitions for dates whose movies or ratings were empty after a reload.
    Returns the number of rows written per table.
    """
    empty_dates = {
        day
        for name in ("movies", "ratings")
        for day in warehouse.silver[name].emptied()
    }
    for table in warehouse.gold.values():
        table.empty_partitions(empty_dates)
    if not dates:
        return dict.fromkeys(warehouse.gold, 0)
    warehouse.create("gold")
    steps = steps or Steps(warehouse.spark)
    date_filter = F.col(DATE).isin(*dates)

    def read_silver(name: str) -> DataFrame:
        return warehouse.silver[name].read().where(date_filter)

    def write_gold(name: str, df: DataFrame) -> int:
        return warehouse.gold[name].replace_partitions(df, covering=dates)

    movie_dates = set(map(date.fromisoformat, warehouse.silver["movies"].partitions()))
    ratings = read_silver("ratings").where(
        F.col(DATE).isin(sorted(movie_dates.intersection(dates)))
    )
    scored = score_movies(read_silver("movies"), ratings)
    row_counts = steps.run(
        "gold", {"popularity": partial(write_gold, "popularity", scored)}
    )
    popularity_df = warehouse.gold["popularity"].read().where(date_filter)

    def write_top_directors() -> int:
        cast = read_silver("cast_crew")
        return write_gold(
            "top_directors",
            _with_director_names(
                top_directors(_build_director_candidates(cast, popularity_df)), cast
            ),
        )

    ranking_tasks = {
        "top_by_genre": partial(
            write_gold, "top_by_genre", top_by_genre(popularity_df)
        ),
        "top_directors": write_top_directors,
    }
    return row_counts | steps.run("gold", ranking_tasks)


def publish_gold(
    warehouse: DatedWarehouse,
    dates: Sequence[date],
    steps: Steps | None = None,
    *,
    single_file: bool = True,
) -> dict[str, list[Row]]:
    """Export the `dates` partitions of each gold table as CSV and return sample rows per table."""

    def export_table(name: str) -> list[Row]:
        df = warehouse.gold[name].read().where(F.col(DATE).isin(*dates))
        export = export_csv(df, warehouse.exports, name, single_file=single_file)
        sample = df.take(SAMPLE_ROWS)
        log.info(
            "%s: exported %d rows to %s, such as %s",
            name,
            export.rows,
            export.path,
            sample,
        )
        return sample

    tasks = (
        {name: partial(export_table, name) for name in warehouse.gold} if dates else {}
    )
    return (steps or Steps(warehouse.spark)).run("export", tasks)


def dated_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded popularity of every rated movie in each dump.

    There is one row per date and movie present in both that date's titles and ratings. Rows with
    a null rating or vote count are kept with a null score.
    """
    return flatten_arrays(lenient_popularity(Dumps.at(spark, data_dir)))


def dated_top_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most popular movies with at least 5000 votes per genre and dump.

    The threshold excludes movies rated highly by only a few voters. A movie is ranked in each of
    its genres, or under `Unknown` if it has none.
    """
    return flatten_arrays(top_by_genre(lenient_popularity(Dumps.at(spark, data_dir))))


def dated_top_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five directors by mean popularity in each dump.

    Directors need at least three movies, so a single hit is not enough to qualify. Movies with a
    null score count towards this minimum but are excluded from the mean.
    """
    return _select_top_directors(Dumps.at(spark, data_dir), F.lit(True))


def top_directors_min_votes(
    spark: SparkSession, data_dir: str, min_votes: int = MIN_VOTES
) -> DataFrame:
    """Return the top five directors per dump, using only movies with at least `min_votes` votes.

    Compare with `dated_top_directors` to see how movies with few votes affect that ranking.
    """
    return _select_top_directors(
        Dumps.at(spark, data_dir), F.col("num_votes") >= min_votes
    )


def export_popularity_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export popularity for all dumps to a single CSV file and read it back.

    The file is meant for spreadsheets: it has a header, genres in one field, and empty fields for
    nulls. The result matches `dated_popularity`.
    """
    warehouse = DatedWarehouse(spark, scratch_path(spark, "warehouse"))
    scored = lenient_popularity(Dumps.at(spark, data_dir))
    export_df = scored.select(warehouse.gold["popularity"].columns)
    return export_csv(export_df, warehouse.exports, "popularity").read(spark)


def dated_gold_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and export gold for all dumps, and return each date's status and stage row counts.

    Dates without movies or ratings are marked `skipped`. Candidate counts are taken before each
    ranking's top-N filter, and help trace dropped rows when a table is smaller than expected.
    """
    warehouse = DatedWarehouse(spark, scratch_path(spark, "warehouse"))
    bronze = Dumps.at(spark, data_dir)
    build_silver(warehouse, bronze)
    dates = buildable_dates(warehouse)
    build_gold(warehouse, dates)
    publish_gold(warehouse, dates)

    scored = warehouse.gold["popularity"].read()
    stages = {
        "popularity_rows": scored,
        "genre_candidates": genre_candidates(scored),
        "top_by_genre_rows": warehouse.gold["top_by_genre"].read(),
        "director_candidates": _build_director_candidates(
            warehouse.silver["cast_crew"].read(), scored
        ),
        "top_director_rows": warehouse.gold["top_directors"].read(),
    }
    inputs = {name: bronze[dataset] for name, dataset in DATASETS.items()}
    stage_dfs = [
        df.select(DATE, F.lit(n).alias("stage")) for n, df in (stages | inputs).items()
    ]
    status = F.when(F.col(DATE).isin(dates), "built").otherwise("skipped")
    return (
        union_all(stage_dfs)
        .groupBy(DATE)
        .agg(*(F.count_if(F.col("stage") == name).alias(name) for name in stages))
        .select(DATE, status.alias("status"), *stages)
    )


def _build_director_candidates(cast_crew: DataFrame, scored: DataFrame) -> DataFrame:
    directors = cast_crew.where(F.col("role") == DIRECTOR).drop("person_name")
    skew = Skew.measure(directors, "movie_id", "person_id")
    return director_candidates(skew.join(directors, scored, ["movie_id", DATE]))


def _with_director_names(ranked_df: DataFrame, cast_crew: DataFrame) -> DataFrame:
    """Add names to each date's top directors after ranking, to avoid shuffling all other names."""
    credits = cast_crew.join(F.broadcast(ranked_df), ["person_id", DATE])
    return credits.select(*ranked_df.columns, "person_name").distinct()


def _select_top_directors(dumps: Dumps, movie_filter: Column) -> DataFrame:
    """Rank directors without their names, then look up names for only the top five per date."""
    tasks = {
        "scored": lambda: lenient_popularity(dumps).where(movie_filter),
        "skew": partial(credit_skew, dumps.credits),
        "listed": lambda: read_cells(dumps.people, person_id="nconst"),
    }
    scored, skew, person_ids = run_concurrently(
        dumps.credits.sparkSession, tasks
    ).values()
    candidates = director_candidates(
        join_roles(dumps.credits, scored, "movie_id", skew)
    )
    ranked_df = top_directors(
        candidates.join(person_ids, ["person_id", DATE], "left_semi")
    )
    ranked_df = person_names(dumps.people, F.broadcast(ranked_df))
    return ranked_df.select(
        DATE, "person_id", "person_name", "avg_popularity", "movie_count"
    )
