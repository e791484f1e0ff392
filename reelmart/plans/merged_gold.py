"""Merged gold tables: popularity, top movies by genre and top directors, upserted on each run.

Merges never delete, so rows that drop out of a ranking remain until purged. Audit columns record
both the run date and the run number, since there can be several runs per day.
"""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.cells import list_items
from reelmart.functions.scores import (
    MIN_MOVIES,
    MIN_VOTES,
    TOP_MOVIES,
    TOP_PEOPLE,
    published,
    published_mean,
)
from reelmart.operators.merge import (
    CREATE_RUN,
    CREATED,
    UPDATE_RUN,
    UPDATED,
    MergeCounts,
    upsert,
)
from reelmart.operators.ranking import top_n_with_rank, top_n_per_group
from reelmart.plans.steps import RunJournal, Steps, failures_logged
from reelmart.plans.strict_silver import DIRECTOR, Catalogue, CleanedDumps, RatedTables
from reelmart.session import run_concurrently, create_local_df
from reelmart.sources.datasets import DATE
from reelmart.sources.dumps import Dumps, single_dump
from reelmart.sources.folders import Folder, Scratch, scratch_path, stash
from reelmart.sources.tables import DELETED
from reelmart.sources.warehouse import CurrentWarehouse

log = logging.getLogger(__name__)

RANKINGS = ("top_by_genre", "director_analytics")
MERGED_TABLES = ("movie_popularity", *RANKINGS)
RUN_NUMBERS = (CREATE_RUN, UPDATE_RUN)

# Maps the columns of the three tables to a common schema for the union.
_UNION_COLUMN_RENAMES = {
    "movie_id": "entry_key",
    "director": "entry_key",
    "popularity_score": "score",
    "avg_popularity_score": "score",
    "num_votes": "amount",
    "movie_count": "amount",
}
_ENTRY_KEY_COLUMNS = ("table_name", "genre", "entry_key")


def movie_popularity(catalogue: Catalogue, *more: str) -> DataFrame:
    """Return every rated movie with its published score and any extra columns named in `more`."""
    score = published("popularity_score").alias("popularity_score")
    return catalogue.rated_movies.select(
        "movie_id", "title", "average_rating", "num_votes", score, *more
    )


def rank_movies_by_genre(
    scored: DataFrame, *, top_n: int = TOP_MOVIES, min_votes: int = MIN_VOTES
) -> DataFrame:
    """Rank the most popular movies of each genre, given their published scores and `genres`."""
    candidates = scored.where(F.col("num_votes") >= min_votes).select(
        F.explode(list_items("genres")).alias("genre"),
        "movie_id",
        "title",
        "popularity_score",
        "num_votes",
    )
    return top_n_with_rank(
        candidates, ["genre"], [F.desc("popularity_score"), "movie_id"], top_n
    )


def director_leaders(
    catalogue: Catalogue,
    scored: DataFrame,
    *,
    top_n: int = TOP_PEOPLE,
    min_movies: int = MIN_MOVIES,
) -> DataFrame:
    """Return the top directors by mean published score. Directors sharing a name are combined."""
    movie_scores = scored.select("movie_id", "popularity_score").join(
        catalogue.movies, "movie_id", "left_semi"
    )
    directors = (
        catalogue.credits_on(movie_scores, DIRECTOR)
        .where(F.isnotnull("person_name"))
        .groupBy(F.col("person_name").alias("director"))
        .agg(
            published_mean("popularity_score").alias("avg_popularity_score"),
            F.count_distinct("movie_id").alias("movie_count"),
        )
        .where(F.col("movie_count") >= min_movies)
    )
    return top_n_per_group(
        directors, [], [F.desc_nulls_last("avg_popularity_score"), "director"], top_n
    )


def merge_gold(
    warehouse: CurrentWarehouse,
    catalogue: Catalogue,
    run_date: date,
    rankings: Sequence[str] = RANKINGS,
) -> dict[str, MergeCounts]:
    """Upsert popularity, then upsert the rankings computed from the stored popularity table.

    A movie that is no longer rated therefore still contributes its last score to its director. A
    failed merge is logged and re-raised, and leaves its table unchanged.
    """
    run = _GoldRun(warehouse, catalogue, run_date)
    run.merge_scores()
    return run.merge_rankings(rankings)


def replay_gold(
    warehouse: CurrentWarehouse,
    dumps: Dumps,
    rankings: Sequence[str] = RANKINGS,
    *,
    publish: bool = False,
) -> dict[date, dict[str, MergeCounts]]:
    """Backfill gold with one merge per title dump, oldest first, using only that date's dumps.

    Each run's small ranking tables are merged concurrently with the next run's scores, unless
    `publish` is set, in which case each run is merged and published before the next starts.
    """
    run_counts, pending_tasks = {}, {}
    with Scratch(warehouse.spark) as scratch:
        for day, catalogue in _catalogues_by_date(dumps, scratch):
            if publish:
                run_counts[day] = merge_gold(warehouse, catalogue, day, rankings)
                publish_tables(warehouse)
                continue
            run = _GoldRun(warehouse, catalogue, day)
            run_concurrently(
                warehouse.spark, {"scores": run.merge_scores, **pending_tasks}
            )
            run_counts[day], pending_tasks = run.counts, {
                "rankings": partial(run.merge_rankings, rankings)
            }
        run_concurrently(warehouse.spark, pending_tasks)
    return run_counts


def publish_tables(
    warehouse: CurrentWarehouse, names: Sequence[str] = MERGED_TABLES
) -> dict[str, int]:
    """Copy the current rows of gold tables to `<root>/published/<name>` as plain Parquet.

    The previous copy is overwritten, so readers should wait until publishing completes. Returns
    the row count per table.
    """
    tasks = {
        n: partial(warehouse.published[n].replace, warehouse.gold[n].read())
        for n in names
    }
    with failures_logged(warehouse.error_log, "publish_gold"):
        counts = Steps(warehouse.spark).run("published", tasks)
    log.info("gold tables published: %s", counts)
    return counts


def union_gold_tables(warehouse: CurrentWarehouse, *more: str) -> DataFrame:
    """Union the merged tables into a common schema.

    The columns are table_name, genre, entry_key, score, amount, the audit dates and any in `more`.
    """
    union_df = _align_and_union(
        {name: warehouse.gold[name].read() for name in MERGED_TABLES}
    )
    return union_df.select(
        *_ENTRY_KEY_COLUMNS, "score", "amount", CREATED, UPDATED, *more
    )


def purge_stale(warehouse: CurrentWarehouse) -> DataFrame:
    """Delete and return the merged rows that were missing from the last completed run's source.

    Each merge records its run number on every source row, which identifies stale rows even after
    an empty source or a second run on the same day. Other rows are not rewritten.
    """
    is_stale = _last_run_number() < RunJournal.last_finished(
        _gold_runs_folder(warehouse)
    )
    stale_df = union_gold_tables(warehouse, *RUN_NUMBERS).where(is_stale)
    stale_df = stash(
        stale_df.select(
            *_ENTRY_KEY_COLUMNS,
            "score",
            F.coalesce(UPDATED, CREATED).alias("last_seen"),
        )
    )

    def purge(name: str) -> int:
        table = warehouse.gold[name]
        return table.patch(
            table.read().where(is_stale).withColumn(DELETED, F.lit(True))
        )

    counts = Steps(warehouse.spark).run(
        "gold", {n: partial(purge, n) for n in MERGED_TABLES}
    )
    log.info("stale rows purged: %s", counts)
    return stale_df


def popularity_by_date(dumps: Dumps, *more: str) -> Iterator[tuple[date, DataFrame]]:
    """Compute `movie_popularity` per title dump, oldest first, in one pass over the raw tables."""
    scored = stash(
        movie_popularity(CleanedDumps(dumps.on_title_dates()), *more, DATE), DATE
    )
    return ((day, single_dump(scored, day)) for day in dumps.title_dates)


def merge_movie_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each dump in date order and return the popularity table.

    One row per movie that was ever valid and rated, with its latest values. `dw_create_date` is
    the date of the run that inserted it, and `dw_update_date` that of the last run to update it.
    """
    table = _create_warehouse(spark).gold["movie_popularity"]
    for day, scored in popularity_by_date(Dumps.at(spark, data_dir)):
        upsert(table, scored, day)
    return table.read().drop(*RUN_NUMBERS)


def merge_top_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each dump and return every movie that ever ranked in a genre's top ten.

    One row per genre and movie. A genre can have more than ten rows; the audit columns identify
    the current ones.
    """
    table = _create_warehouse(spark).gold["top_by_genre"]
    for day, scored in popularity_by_date(Dumps.at(spark, data_dir), "genres"):
        upsert(table, rank_movies_by_genre(scored).drop("rank"), day)
    return table.read().drop(*RUN_NUMBERS)


def merge_director_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each dump and return every director who ever ranked in the top five.

    One row per name, with the mean score and movie count from the last run in which it ranked.
    """
    warehouse = _create_warehouse(spark)
    replay_gold(warehouse, Dumps.at(spark, data_dir), ["director_analytics"])
    return warehouse.gold["director_analytics"].read().drop(*RUN_NUMBERS)


def load_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every dump into a new gold layer and count inserted, updated and total rows per run.

    An existing key counts as updated even if its values are unchanged. Nothing is deleted, so a
    table's row count is the sum of its inserts.
    """
    run_counts = replay_gold(_create_warehouse(spark), Dumps.at(spark, data_dir))
    return create_local_df(
        spark,
        [
            (day, name, counts.inserted, counts.updated, counts.written)
            for day, table_counts in run_counts.items()
            for name, counts in table_counts.items()
        ],
        "run_date date, table_name string, inserted_rows bigint, updated_rows bigint, "
        "total_rows bigint",
    )


def purge_stale_gold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every dump into a new gold layer, then delete and return the stale rows.

    Upserts never delete, so outdated ranking entries and movies removed from the source accumulate.
    Each deleted row is returned with its score and `last_seen` date.
    """
    warehouse = _create_warehouse(spark)
    replay_gold(warehouse, Dumps.at(spark, data_dir))
    return purge_stale(warehouse)


def publish_gold_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every dump, publish after each run, and read the output back as plain Parquet.

    A merged table's folder also holds its previous version. The published folder holds only the
    current version, including outdated ranking entries, with the table's original column names.
    """
    warehouse = _create_warehouse(spark)
    if not replay_gold(warehouse, Dumps.at(spark, data_dir), publish=True):
        publish_tables(warehouse)
    paths = {name: warehouse.published[name].folder.path for name in MERGED_TABLES}
    return _align_and_union(
        {name: spark.read.parquet(path) for name, path in paths.items()}
    ).select(
        *_ENTRY_KEY_COLUMNS,
        "title",
        "average_rating",
        "score",
        "amount",
        CREATED,
        UPDATED,
    )


class _GoldRun:
    """A numbered run that merges scores, then rankings. It is complete once rankings are merged."""

    def __init__(
        self, warehouse: CurrentWarehouse, catalogue: Catalogue, run_date: date
    ):
        self._warehouse = warehouse
        self._catalogue = catalogue
        self._date = run_date
        self._journal = RunJournal.open(
            _gold_runs_folder(warehouse), str(run_date), resume=False
        )
        self._scores: DataFrame | None = None
        self.counts: dict[str, MergeCounts] = {}

    def merge_scores(self) -> None:
        """Upsert popularity and keep a snapshot of the resulting table for this run's rankings."""
        self._warehouse.create("gold")
        self._merge({"movie_popularity": partial(movie_popularity, self._catalogue)})
        self._scores = self._warehouse.gold["movie_popularity"].read()

    def merge_rankings(self, names: Sequence[str]) -> dict[str, MergeCounts]:
        """Upsert the named ranking tables and return the merge counts for the whole run."""
        sources = {
            "top_by_genre": self._genre_leaders,
            "director_analytics": partial(
                director_leaders, self._catalogue, self._scores
            ),
        }
        self._merge({name: sources[name] for name in names})
        self._journal.finish()
        return self.counts

    def _genre_leaders(self) -> DataFrame:
        """Rank this run's scores by genre, filtering on run number to avoid rejoining ratings."""
        current_scores = self._scores.where(_last_run_number() == self._journal.number)
        genres = self._catalogue.movies.select("movie_id", "genres")
        return rank_movies_by_genre(current_scores.join(genres, "movie_id")).drop(
            "rank"
        )

    def _merge(self, sources: Mapping[str, Callable[[], DataFrame]]) -> None:
        def upsert_table(name: str) -> MergeCounts:
            table = self._warehouse.gold[name]
            return upsert(table, sources[name](), self._date, self._journal.number)

        with failures_logged(self._warehouse.error_log, "load_gold"):
            tasks = {name: partial(upsert_table, name) for name in sources}
            self.counts |= Steps(self._warehouse.spark).run("gold", tasks)


def _create_warehouse(spark: SparkSession) -> CurrentWarehouse:
    warehouse = CurrentWarehouse(spark, scratch_path(spark, "warehouse"))
    warehouse.create("gold")
    return warehouse


def _gold_runs_folder(warehouse: CurrentWarehouse) -> Folder:
    return warehouse.root / "control" / "gold_runs"


def _last_run_number() -> Column:
    return F.coalesce(UPDATE_RUN, CREATE_RUN)


def _align_and_union(tables: Mapping[str, DataFrame]) -> DataFrame:
    union_df, *other_dfs = (
        df.withColumnsRenamed(_UNION_COLUMN_RENAMES).withColumn(
            "table_name", F.lit(name)
        )
        for name, df in tables.items()
    )
    for other_df in other_dfs:
        union_df = union_df.unionByName(other_df, allowMissingColumns=True)
    return union_df.fillna("", "genre").withColumn(
        "amount", F.col("amount").cast("long")
    )


def _catalogues_by_date(
    dumps: Dumps, scratch: Scratch
) -> Iterator[tuple[date, Catalogue]]:
    """Clean all dumps and join their ratings in one pass; yield a catalogue per date partition."""
    cleaned = CleanedDumps(dumps.on_title_dates())

    def stage_movies() -> DataFrame:
        return scratch.stash(
            cleaned.movies.join(cleaned.ratings, ["movie_id", DATE], "left"), DATE
        )

    def stage_directors() -> DataFrame:
        return scratch.stash(cleaned.cast_crew.where(F.col("role") == DIRECTOR), DATE)

    spark = dumps.titles.sparkSession
    staged_dfs = run_concurrently(
        spark, {"directors": stage_directors, "movies": stage_movies}
    )
    for day in dumps.title_dates:
        movies, directors = (
            single_dump(staged_dfs[name], day) for name in ("movies", "directors")
        )
        yield day, RatedTables(movies, directors, cleaned.skew)
