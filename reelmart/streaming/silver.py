"""Streaming silver layer: deduplicate titles, validate ratings and join credits to names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.dedup import most_complete_row
from reelmart.operators.skew import Skew
from reelmart.plans.strict_silver import (
    rating_error_conditions,
    stage_credits,
    stage_ratings,
    valid_ratings,
)
from reelmart.session import broadcast_if_small, run_concurrently, union_all
from reelmart.sources.datasets import CREDITS, DATE, PEOPLE, RATINGS, TITLES
from reelmart.sources.dumps import dump_dates, read_cells
from reelmart.sources.folders import Folder, Scratch, scratch_path
from reelmart.sources.tables import SnapshotTable
from reelmart.sources.warehouse import CAST_CREW, ERROR_LOG
from reelmart.streaming.runner import (
    BatchLog,
    CompactedLog,
    run_available_now,
    dump_stream,
    build_upsert_writer,
)

_MOVIE_CELLS = ("primary_title", "start_year", "runtime_minutes", "genres")
_JOIN_KEY = ["person_id", DATE]


def track_most_complete_titles(titles_df: DataFrame, root: str) -> DataFrame:
    """Maintain the most complete movie record and a running row count per dump date and ID.

    State is one row per key regardless of duplicates. Partial aggregation runs before the shuffle.
    """
    folder = Folder(titles_df.sparkSession, root)
    columns_ddl = ", ".join(f"{name} string" for name in _MOVIE_CELLS)
    table = SnapshotTable(
        folder / "silver" / "fullest_titles",
        f"{DATE} date, tconst string, {columns_ddl}, rows_seen bigint",
        ["tconst", DATE],
    )
    most_complete_df = (
        read_cells(titles_df, "tconst", "title_type", *_MOVIE_CELLS)
        .where((F.col("title_type") == "movie") & F.isnotnull("tconst"))
        .groupBy("tconst", DATE)
        .agg(
            most_complete_row(_MOVIE_CELLS).alias("best"),
            F.count("*").alias("rows_seen"),
        )
        .select("*", "best.*")
        .select(table.columns)
    )
    run_available_now(
        build_upsert_writer(most_complete_df, table), folder, "fullest_titles"
    )
    return table.read()


def route_ratings(ratings_df: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write typed, valid ratings to the clean table and log invalid ones with their first error.

    Returns the clean table and the error log.
    """
    folder = Folder(ratings_df.sparkSession, root)
    clean_table = BatchLog(
        folder / "silver" / "valid_ratings",
        "movie_id string, average_rating double, num_votes int",
    )
    error_log = BatchLog(folder / "silver" / "rating_error_log", ERROR_LOG)
    error_columns = {
        "proc_name": F.lit("route_ratings"),
        "error_row": F.col("movie_id"),
        "error_desc": F.coalesce(
            *(
                F.when(condition, error)
                for error, condition in rating_error_conditions().items()
            )
        ),
        "logged_at": F.current_timestamp(),
    }

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        invalid_df = batch_df.withColumns(error_columns).where(
            F.isnotnull("error_desc")
        )
        writes = {
            "clean": lambda: clean_table.add(valid_ratings(batch_df), batch_id),
            "errors": lambda: error_log.add(invalid_df, batch_id),
        }
        run_concurrently(folder.spark, writes)

    run_available_now(
        stage_ratings(ratings_df).writeStream.foreachBatch(route_batch),
        folder,
        "route_ratings",
    )
    return clean_table.read(), error_log.read()


def count_outcomes(clean_df: DataFrame, errors_df: DataFrame) -> DataFrame:
    """Count the rows in both outputs of `route_ratings` by dump date and outcome."""
    return (
        clean_df.select(DATE, F.lit("clean").alias("outcome"))
        .unionByName(errors_df.select(DATE, F.col("error_desc").alias("outcome")))
        .groupBy(DATE, "outcome")
        .agg(F.count("*").alias("row_count"))
    )


def link_credits(
    credits_df: DataFrame, people_df: DataFrame, root: str, fan_in: int = 16
) -> DataFrame:
    """Incrementally join credits to names from the same dump and append the distinct matches.

    Either side can arrive arbitrarily late, so state can never be evicted. A stream-stream join
    would keep everything in the state store, with all credits of the placeholder person skewed into
    one partition. Both sides are persisted in a table instead: each batch reads only the dates it
    writes to, filters stored rows to its own person IDs before any shuffle, and joins on salted
    keys. A date's rows are compacted after every `fan_in` batches that write to it.
    """
    folder = Folder(credits_df.sparkSession, root)
    state_schema = f"{CAST_CREW}, side string"
    state_log = CompactedLog(
        folder / "silver" / "seen_rows", state_schema, "side", fan_in=fan_in
    )
    links_log = BatchLog(folder / "silver" / "credit_links", CAST_CREW)

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(folder.spark) as scratch:
            new_df = batch_df.distinct()
            if batch_id:
                new_df = scratch.stash(new_df)
                history_df = state_log.before(batch_id, dump_dates(new_df)).select(
                    batch_df.columns
                )
                new_df = new_df.subtract(
                    prefilter_by_batch(history_df, new_df, batch_df.columns)
                )
            state_log.add(new_df, batch_id)

        new_credits_df, new_names_df = _split_credits_and_names(
            state_log.of_batch(batch_id)
        )
        join_inputs = [(new_credits_df, new_names_df)]
        if batch_id:
            old_credits_df, old_names_df = _split_credits_and_names(history_df)
            all_names_df = new_names_df.unionByName(
                prefilter_by_batch(old_names_df, new_credits_df, _JOIN_KEY)
            )
            join_inputs = [
                (new_credits_df, all_names_df),
                (
                    prefilter_by_batch(old_credits_df, new_names_df, _JOIN_KEY),
                    new_names_df,
                ),
            ]
        joined_dfs = [
            Skew.measure(left_df, "person_id", "movie_id").join(
                left_df, right_df, _JOIN_KEY
            )
            for left_df, right_df in join_inputs
        ]
        links_log.add(union_all(joined_dfs), batch_id)

    names_df = read_cells(
        people_df, person_id="nconst", person_name="primary_name"
    ).dropna()
    combined_df = (
        stage_credits(credits_df, role="category")
        .withColumn("side", F.lit("credit"))
        .unionByName(
            names_df.withColumn("side", F.lit("name")), allowMissingColumns=True
        )
    )
    run_available_now(
        combined_df.writeStream.foreachBatch(join_batch), folder, "link_credits"
    )
    return links_log.read().select(DATE, "movie_id", "person_id", "person_name", "role")


def prefilter_by_batch(
    stored_df: DataFrame, batch_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Semi-join stored rows to a materialised batch on a hash of `columns`.

    Hash collisions may let extra rows through. If the batch is small, its hashes are broadcast so
    that unmatched stored rows are dropped before any shuffle.
    """
    hashes_df = broadcast_if_small(
        batch_df.select(F.xxhash64(*columns).alias("touch")), batch_df.count()
    )
    return stored_df.join(
        hashes_df, F.xxhash64(*columns) == F.col("touch"), "left_semi"
    )


def stream_fullest_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all titles and return the most complete movie record per dump date and ID.

    Values are not validated yet. `rows_seen` is the row count before deduplication.
    """
    titles_df = dump_stream(spark, data_dir, TITLES)
    return track_most_complete_titles(titles_df, scratch_path(spark, "stream"))


def stream_rating_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all ratings through validation and return row counts by dump date and outcome.

    The outcome is `clean` or the row's first validation error. Counts sum to the input row count.
    """
    ratings_df = dump_stream(spark, data_dir, RATINGS)
    return count_outcomes(*route_ratings(ratings_df, scratch_path(spark, "stream")))


def stream_link_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all credits and names and return the distinct joined rows.

    Conflicts are not resolved: a person with two roles or two names on a title gets a row for each.
    """
    credits_df, people_df = (
        dump_stream(spark, data_dir, dataset) for dataset in (CREDITS, PEOPLE)
    )
    return link_credits(credits_df, people_df, scratch_path(spark, "stream"))


def _split_credits_and_names(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a combined DataFrame into credits and names using the `side` column."""
    return (
        df.where(F.col("side") == "credit").drop("side", "person_name"),
        df.where(F.col("side") == "name").drop("side", "movie_id", "role"),
    )
