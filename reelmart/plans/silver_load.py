"""Strict silver load: refresh three tables from bronze and log validation errors."""

import logging
import time
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.cells import cell, to_integer
from reelmart.operators.merge import CREATED, full_refresh
from reelmart.operators.skew import COPY, repeat_rows
from reelmart.plans.steps import Steps, failures_logged
from reelmart.plans.strict_silver import (
    CleanedDumps,
    movie_error_conditions,
    rating_error_conditions,
    stage_movies,
    stage_ratings,
)
from reelmart.session import create_local_df, union_all
from reelmart.sources.datasets import CREDITS, PEOPLE, RATINGS, TITLES, Dataset
from reelmart.sources.dumps import Dumps, per_dump_key, read_cells
from reelmart.sources.folders import scratch_path
from reelmart.sources.tables import LogTable
from reelmart.sources.warehouse import CurrentWarehouse

log = logging.getLogger(__name__)

PROC_NAME = "load_silver"

# Error log descriptions. Alerts match on these strings.
DUPLICATE_MOVIE = "Duplicate movie_id detected"
INVALID_MOVIE = "Invalid year or runtime (including 0 or negative), or title length"
INVALID_RATING = "Invalid average_rating or num_votes"
UNMATCHED_PERSON = "Unmatched nconst in name_basics"

_ERROR_DESCRIPTIONS = {
    "movies": INVALID_MOVIE,
    "ratings": INVALID_RATING,
    "cast_crew": UNMATCHED_PERSON,
}
_SOURCES = {"movies": [TITLES], "ratings": [RATINGS], "cast_crew": [CREDITS, PEOPLE]}
_TOTALS = ("examined", "entries")


@dataclass(frozen=True)
class TableCounts:
    """Row counts for a silver table: before cleaning, after cleaning, and logged as invalid."""

    staged_rows: int
    clean_rows: int
    bad_rows: int


@dataclass(frozen=True)
class SilverReport:
    """Row counts and duration of a silver load."""

    tables: dict[str, TableCounts]
    logged_rows: int
    seconds: float


def find_problems(dumps: Dumps) -> DataFrame:
    """Count the errors a load would log, as `error_row` (the id), `error_desc` and `entries`.

    Missing runtimes and votes are common, so they are quarantined but not logged.
    """
    return _count_validation_errors(dumps).where(F.col("entries") > 0).drop("examined")


def log_problems(error_log: LogTable, dumps: Dumps) -> dict[str, Row]:
    """Append one timestamped log entry per validation error.

    Returns the counts of staged rows `examined` and `entries` logged per error description. To
    avoid a second pass, each error gets one extra copy that is observed during the write but not
    stored, and all valid ids are aggregated into a single group with no entries.
    """
    invalid_id = F.when(F.col("entries") > 0, F.col("error_row")).alias("error_row")
    error_counts = (
        _count_validation_errors(dumps)
        .groupBy(invalid_id, "error_desc")
        .agg(*(F.sum(name).alias(name) for name in _TOTALS))
        .withColumn("copies", F.col("entries") + 1)
    )
    observation = Observation()
    is_metrics_row = F.col(COPY) == 0

    def build_metrics(description: str) -> Column:
        condition = is_metrics_row & (F.col("error_desc") == description)
        sums = (
            F.zeroifnull(F.sum(F.when(condition, F.col(name)))).alias(name)
            for name in _TOTALS
        )
        return F.struct(*sums).alias(description)

    error_log.append(
        repeat_rows(error_counts, "copies")
        .observe(
            observation,
            *map(build_metrics, (DUPLICATE_MOVIE, *_ERROR_DESCRIPTIONS.values()))
        )
        .where(~is_metrics_row)
        .withColumns(
            {"proc_name": F.lit(PROC_NAME), "logged_at": F.current_timestamp()}
        )
    )
    return observation.get


def refresh_silver(
    warehouse: CurrentWarehouse,
    dumps: Dumps | None = None,
    changed: Dataset | None = None,
) -> SilverReport:
    """Overwrite movies, ratings and cast_crew from one dump per dataset (bronze by default).

    Movies and ratings are checked for unique ids before the overwrite. Validation errors and any
    load failure are written to the error log. If `changed` is given, only the table derived from
    that dataset is refreshed and validated.
    """
    start_time = time.monotonic()
    silver = warehouse.silver
    table_names = [
        name for name, sources in _SOURCES.items() if changed in (None, *sources)
    ]
    required_datasets = {dataset for name in table_names for dataset in _SOURCES[name]}
    with failures_logged(warehouse.error_log, PROC_NAME):
        warehouse.create("silver")
        dumps = dumps or warehouse.dumps()
        cleaned = CleanedDumps(dumps)
        to_validate = Dumps(
            lambda ds: dumps[ds] if ds in required_datasets else dumps[ds].limit(0)
        )
        tasks = {
            "cast_crew": lambda: silver["cast_crew"].replace(
                _stamped(cleaned.cast_crew)
            ),
            "error_log": lambda: log_problems(warehouse.error_log, to_validate),
            "movies": lambda: full_refresh(silver["movies"], _stamped(cleaned.movies)),
            "ratings": lambda: full_refresh(
                silver["ratings"], _stamped(cleaned.ratings)
            ),
        }
        pending = {
            name: task
            for name, task in tasks.items()
            if name in (*table_names, "error_log")
        }
        results = Steps(warehouse.spark).run("silver", pending)
    metrics = results["error_log"]
    table_counts = {
        name: TableCounts(
            metrics[description].examined, results[name], metrics[description].entries
        )
        for name, description in _ERROR_DESCRIPTIONS.items()
        if name in table_names
    }
    logged_rows = sum(totals.entries for totals in metrics.values())
    report = SilverReport(table_counts, logged_rows, time.monotonic() - start_time)
    log.info("silver loaded in %.1f seconds: %s", report.seconds, report.tables)
    return report


def load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest dumps into a new silver layer and return row counts per table.

    Clean and bad rows may not sum to staged rows: duplicates count as neither, and some missing
    values are not logged. `rejected_movies` and `rejected_ratings` account for every row.
    """
    warehouse = CurrentWarehouse(spark, scratch_path(spark, "warehouse"))
    report = refresh_silver(warehouse, Dumps.at(spark, data_dir).latest())
    return create_local_df(
        spark,
        [(name, *astuple(counts)) for name, counts in report.tables.items()],
        "table_name string, staged_rows bigint, clean_rows bigint, bad_rows bigint",
    )


def silver_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries that loading the latest dumps appends to an empty error log.

    There is one entry per duplicated movie id, per invalid movie or rating row, and per credit with
    no matching stored name. `error_row` is the affected id.
    """
    error_log = CurrentWarehouse(spark, scratch_path(spark, "warehouse")).error_log
    log_problems(error_log, Dumps.at(spark, data_dir).latest())
    return error_log.read().drop("logged_at")


def _stamped(df: DataFrame) -> DataFrame:
    return df.withColumn(CREATED, F.current_timestamp())


def _count_validation_errors(dumps: Dumps) -> DataFrame:
    """Count the staged rows `examined` and the `entries` to log, per id and error description.

    Rows are pre-aggregated by id before any shuffle, so a very frequent invalid id causes no skew.
    """
    movie_errors = movie_error_conditions()
    rating_errors = rating_error_conditions()
    invalid_movie = (
        movie_errors["bad_year"]
        | movie_errors["before_2000"]
        | movie_errors["bad_title"]
    )
    invalid_movie |= to_integer("runtime_minutes") < 1
    invalid_rating = (
        rating_errors["bad_rating"]
        | rating_errors["rating_out_of_range"]
        | rating_errors["negative_votes"]
    )

    row_count = F.count("*").alias("examined")
    bad_col = F.col("bad")
    movie_counts = (
        stage_movies(dumps.titles)
        .groupBy(per_dump_key(dumps.titles, "movie_id"))
        .agg(row_count, F.count_if(invalid_movie).alias("bad"))
    )
    is_duplicate = F.isnotnull("movie_id") & (F.col("examined") > 1)
    rating_counts = (
        stage_ratings(dumps.ratings)
        .withColumn("bad", invalid_rating)
        .groupBy(
            per_dump_key(
                dumps.ratings, F.when(bad_col, F.col("movie_id")).alias("movie_id")
            )
        )
        .agg(row_count, F.count_if(bad_col).alias("bad"))
    )
    return union_all(
        [
            _explode_findings(
                movie_counts,
                "movie_id",
                {DUPLICATE_MOVIE: is_duplicate, INVALID_MOVIE: bad_col},
            ),
            _explode_findings(rating_counts, "movie_id", {INVALID_RATING: bad_col}),
            _explode_findings(
                _count_name_matches(dumps), "person_id", {UNMATCHED_PERSON: bad_col}
            ),
        ]
    )


def _explode_findings(
    df: DataFrame, id_column: str, entry_counts: dict[str, Column]
) -> DataFrame:
    error_structs = (
        F.struct(
            F.lit(description).alias("error_desc"), count.cast("long").alias("entries")
        )
        for description, count in entry_counts.items()
    )
    error_row = F.col(id_column).alias("error_row")
    return df.select(
        per_dump_key(df, error_row, "examined", F.inline(F.array(*error_structs)))
    )


def _count_name_matches(dumps: Dumps) -> DataFrame:
    """Count total rows and null names per person in a left join of credits to people.

    Multiplies per-key counts to get `examined` and `bad` without materializing the row-level join.
    """
    join_key = per_dump_key(dumps.credits, "person_id")
    credit_counts = (
        read_cells(dumps.credits, person_id="nconst").groupBy(join_key).count()
    )
    name_counts = (
        dumps.people.withColumn("person_id", cell("nconst"))
        .groupBy(join_key)
        .agg(
            F.count("*").alias("examined"),
            F.count_if(F.isnull("primary_name")).alias("bad"),
        )
    )
    return credit_counts.join(name_counts, join_key, "left").withColumns(
        {
            name: F.col("count") * F.coalesce(name, F.lit(1))
            for name in ("examined", "bad")
        }
    )
