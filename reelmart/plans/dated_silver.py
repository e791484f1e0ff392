"""Lenient, date-partitioned silver layer: cast types, then keep the most complete row per key.

Unparseable numbers become null. Only rows with a negative number or a missing key are rejected.
"""

import logging
from collections.abc import Callable
from datetime import date
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.cells import to_decimal, to_integer
from reelmart.operators.dedup import mask_columns_after, keep_fullest
from reelmart.operators.skew import SALT, Skew
from reelmart.plans.steps import Steps
from reelmart.plans.strict_silver import FIRST_YEAR, credit_skew
from reelmart.session import union_all
from reelmart.sources.datasets import (
    CREDITS,
    DATASETS,
    DATE,
    PEOPLE,
    RATINGS,
    TITLES,
    Dataset,
)
from reelmart.sources.dumps import Dumps, read_cells
from reelmart.sources.folders import scratch_path
from reelmart.sources.text_files import flatten_arrays
from reelmart.sources.warehouse import DatedWarehouse

log = logging.getLogger(__name__)

UNKNOWN_GENRE = "Unknown"

_SOURCES = {
    "movies": TITLES,
    "ratings": RATINGS,
    "principals": CREDITS,
    "names": PEOPLE,
    "cast_crew": CREDITS,
}
# Parsers for the numeric columns; all other columns remain strings.
_NUMERIC_PARSERS = {
    "start_year": to_integer,
    "runtime_minutes": to_integer,
    "average_rating": to_decimal,
    "num_votes": to_integer,
    "ordering": to_integer,
}
_CAST_COLUMN_RENAMES = {
    "tconst": "movie_id",
    "nconst": "person_id",
    "primary_name": "person_name",
    "category": "role",
}


def parse_raw_rows(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Trim and cast a raw table, dropping rows with a missing key or a negative number.

    The filter only parses values that start with a minus sign, to avoid parsing every value twice.
    """
    numeric_cols = {
        name: parse(name)
        for name, parse in _NUMERIC_PARSERS.items()
        if name in dataset.columns
    }
    violations = [F.isnull(name) for name in dataset.key]
    violations += [
        F.col(name).startswith("-") & (col < 0) for name, col in numeric_cols.items()
    ]
    is_valid = ~reduce(or_, violations).eqNullSafe(True)
    return (
        read_cells(raw_df, *dataset.columns).where(is_valid).withColumns(numeric_cols)
    )


def preprocess(
    raw_df: DataFrame,
    dataset: Dataset,
    deduplicate: Callable[[DataFrame, list[str]], DataFrame] = keep_fullest,
) -> DataFrame:
    """Parse raw rows and keep the most complete per date and key, via `deduplicate(rows, key)`."""
    value_cols = (name for name in dataset.columns if name not in dataset.key)
    deduplicated_df = deduplicate(parse_raw_rows(raw_df, dataset), [*dataset.key, DATE])
    return deduplicated_df.select(DATE, *dataset.key, *value_cols)


def lenient_movies(titles: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """Return movies since `first_year` with all source columns and genres as a non-empty array."""
    return (
        preprocess(titles, TITLES, _deduplicate_titles)
        .where((F.col("title_type") == "movie") & (F.col("start_year") >= first_year))
        .withColumn("genres", F.split(F.coalesce("genres", F.lit(UNKNOWN_GENRE)), ","))
    )


def lenient_ratings(ratings: DataFrame) -> DataFrame:
    """Return one typed rating per date and title. Nulls and ratings above 10 are kept."""
    return preprocess(ratings, RATINGS)


def lenient_principals(credits: DataFrame) -> DataFrame:
    """Return one credit per date, title and person."""
    return preprocess(credits, CREDITS, _deduplicate_credits)


def lenient_names(people: DataFrame) -> DataFrame:
    """Return one row per date and person, with all source columns as strings."""
    return preprocess(people, PEOPLE)


def join_cast_names(principals: DataFrame, names: DataFrame) -> DataFrame:
    """Join cleaned credits to names on person and date, dropping unmatched credits."""
    join_inputs = (
        df.withColumnsRenamed(_CAST_COLUMN_RENAMES) for df in (principals, names)
    )
    joined_df = (
        credit_skew(principals)
        .sized_for(principals)
        .join(*join_inputs, ["person_id", DATE])
    )
    return joined_df.select(DATE, *_CAST_COLUMN_RENAMES.values())


def person_names(people: DataFrame, requested_df: DataFrame | None = None) -> DataFrame:
    """Return the `person_name` per `person_id` and date, consistent with `lenient_names`.

    If `requested_df` is given, only its people and dates are deduplicated and its columns are kept.
    """
    key = ["person_id", DATE]
    df = parse_raw_rows(people, PEOPLE).withColumnsRenamed(_CAST_COLUMN_RENAMES)
    df = mask_columns_after(df, key, "person_name")
    if requested_df is None:
        return keep_fullest(df, key).select(*key, "person_name")
    return keep_fullest(df.join(requested_df, key), key).select(
        *requested_df.columns, "person_name"
    )


def join_roles(
    credits: DataFrame, lookup: DataFrame, id_column: str, skew: Skew | None = None
) -> DataFrame:
    """Deduplicate roles as in `lenient_principals` and join to `lookup` on a movie or person ID.

    Takes raw credits and shuffles them only once, without their long text values.
    """
    key = ["movie_id", "person_id", DATE]
    df = mask_columns_after(
        parse_raw_rows(credits, CREDITS).withColumnsRenamed(_CAST_COLUMN_RENAMES),
        key,
        "role",
    )
    skew = skew or credit_skew(credits)
    joined_df = skew.join_deduplicated(df, keep_fullest, lookup, [id_column, DATE])
    return joined_df.drop("ordering", "job", "characters")


def build_silver(
    warehouse: DatedWarehouse,
    bronze: Dumps,
    *days: date,
    incremental: bool = False,
    steps: Steps | None = None,
) -> dict[str, int]:
    """Build the five silver tables from bronze for `days`, or for all dates if none are given.

    An incremental run overwrites only the partitions it reads; a requested day is overwritten even
    if it has no valid rows. A full run overwrites each table unless the result would be empty.
    Both skip tables with no input and log a warning. Returns the number of rows written per table.
    """
    warehouse.create("silver")
    silver = warehouse.silver
    steps = steps or Steps(warehouse.spark)
    date_filter = F.col(DATE).isin(*days) if days else F.lit(True)
    bronze = bronze.where(date_filter)

    def write_silver(name: str, rows: DataFrame) -> int:
        if incremental:
            return silver[name].replace_partitions(rows, covering=days)
        return silver[name].replace(rows)

    def build_table(name: str, transform: Callable[[DataFrame], DataFrame]) -> int:
        raw_df = bronze[_SOURCES[name]]
        if raw_df.isEmpty():
            scope = ", ".join(map(str, days)) or "any date"
            log.warning("bronze %s has no rows for %s", _SOURCES[name].name, scope)
            return 0
        return write_silver(name, transform(raw_df))

    transforms = {
        "movies": lenient_movies,
        "ratings": lenient_ratings,
        "principals": lenient_principals,
        "names": lenient_names,
    }
    row_counts = steps.run(
        "silver",
        {name: partial(build_table, name, transforms[name]) for name in transforms},
    )

    def build_cast_crew() -> int:
        if not incremental and 0 in (
            row_counts.get("principals"),
            row_counts.get("names"),
        ):
            log.warning("cast_crew: no credits or no names, nothing written")
            return 0
        principals, names = (
            silver[n].read().where(date_filter) for n in ("principals", "names")
        )
        return write_silver("cast_crew", join_cast_names(principals, names))

    return row_counts | steps.run("silver", {"cast_crew": build_cast_crew})


def dated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leniently cleaned movies for every dump, with genres as a comma-separated string.

    Type and year filters are applied after deduplication. Unlike in `silver_movies`, movies
    without a runtime or title are kept.
    """
    return flatten_arrays(lenient_movies(Dumps.at(spark, data_dir).titles))


def dated_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leniently cleaned ratings for every dump.

    One row per date and title. Rows with a negative number are dropped before deduplication; null
    values and ratings above 10 are kept.
    """
    return lenient_ratings(Dumps.at(spark, data_dir).ratings)


def dated_principals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leniently cleaned credits for every dump.

    One row per date, title and person, so every credited person is kept with one role per title.
    """
    return lenient_principals(Dumps.at(spark, data_dir).credits)


def dated_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leniently cleaned people for every dump.

    One row per date and person, with all source columns as strings. The most complete row is kept
    as is; values are never merged across duplicates.
    """
    return lenient_names(Dumps.at(spark, data_dir).people)


def dated_cast_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credits of every dump, joined to person names from the same dump.

    One row per date, title and person. Credits with no matching person on that date are dropped,
    so loading a new date never affects other partitions.
    """
    dumps = Dumps.at(spark, data_dir)
    cast = join_roles(dumps.credits, person_names(dumps.people), "person_id")
    return cast.select(DATE, *_CAST_COLUMN_RENAMES.values())


def dated_silver_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new silver layer from all dumps and count rows read and written per table and date.

    The difference is the number of rows removed by cleaning. For `cast_crew`, the input count is
    taken from the raw credits.
    """
    warehouse = DatedWarehouse(spark, scratch_path(spark, "warehouse"))
    bronze = Dumps.at(spark, data_dir)
    build_silver(warehouse, bronze)

    def tag_rows(df: DataFrame, tables: list[str], is_stored: bool) -> DataFrame:
        table_name = F.explode(F.lit(tables)).alias("table_name")
        return df.select(table_name, DATE, F.lit(is_stored).alias("stored"))

    tagged_dfs = [
        tag_rows(warehouse.silver[name].read(), [name], True) for name in _SOURCES
    ]
    for dataset in DATASETS.values():
        tables = [name for name, source in _SOURCES.items() if source == dataset]
        tagged_dfs.append(tag_rows(bronze[dataset], tables, False))
    is_stored = F.col("stored")
    return (
        union_all(tagged_dfs)
        .groupBy("table_name", DATE)
        .agg(
            F.count_if(~is_stored).alias("rows_read"),
            F.count_if(is_stored).alias("rows_written"),
        )
    )


def _deduplicate_titles(rows: DataFrame, key: list[str]) -> DataFrame:
    """Apply `keep_fullest`, masking the values of non-movie rows to reduce shuffle size.

    A non-movie row only matters if it outranks a movie with the same key, which depends only on
    its non-null count and title type.
    """
    is_movie = F.col("title_type") == "movie"
    masked_cols = {
        name: F.when(is_movie, F.col(name)).when(
            F.isnotnull(name), 0 if name in _NUMERIC_PARSERS else ""
        )
        for name in rows.columns
        if name not in (*key, "title_type")
    }
    return keep_fullest(rows.withColumns(masked_cols), key)


def _deduplicate_credits(rows: DataFrame, key: list[str]) -> DataFrame:
    """Apply `keep_fullest`, clustering similar rows to improve compression.

    Rows are sorted by role before the shuffle, then partitioned by person for the output files and
    the join to names. A single deduplication key can only be large if there are both hot titles and
    hot people. In that case, plain `keep_fullest` is used to reduce duplicates before the shuffle.
    """
    skew = Skew.measure(rows, *CREDITS.key)
    if all(skew.pieces.values()):
        return keep_fullest(rows, key)
    repartitioned_df = (
        skew.scatter(rows, "nconst")
        .sortWithinPartitions("category", "job", "ordering", "nconst")
        .repartition("nconst", DATE, SALT)
    )
    return keep_fullest(repartitioned_df, [DATE, "nconst", SALT, "tconst"]).drop(SALT)
