"""Incremental merges that write only changed rows, for tables too large to rewrite daily."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.merge import (
    MergeCounts,
    any_differs,
    apply_matches,
    match_rows,
    upsert,
)
from reelmart.plans.merged_gold import popularity_by_date
from reelmart.plans.strict_silver import CleanedDumps
from reelmart.sources.datasets import CREDITS, DATE
from reelmart.sources.dumps import Dumps, single_dump
from reelmart.sources.folders import Folder, Scratch, scratch_path, stash
from reelmart.sources.tables import PartitionedTable, SnapshotTable
from reelmart.sources.warehouse import CAST_CREW, MOVIE_POPULARITY, AUDIT_DATES_SCHEMA


class TrackedPopularity:
    """Popularity table with a change data feed and audit dates that reflect only actual changes."""

    def __init__(self, spark: SparkSession, root: str):
        gold = Folder(spark, root) / "gold"
        self.table = SnapshotTable(
            gold / "tracked_popularity",
            f"{MOVIE_POPULARITY}, {AUDIT_DATES_SCHEMA}",
            ["movie_id"],
        )
        self.feed = PartitionedTable(
            gold / "popularity_changes",
            "run_date date, movie_id string, action string, old_score double, new_score double, "
            "old_votes int, new_votes int, based_on string",
            partition_by=["based_on"],
        )

    def merge(self, scores: DataFrame, run_date: date) -> MergeCounts:
        """Upsert the movies that are new or whose title, rating or votes changed.

        The change feed is written first, partitioned by the table revision it was computed from.
        If the run fails before the table is updated, the next run overwrites that partition.
        """
        base_revision = "{}-{}".format(*self.table.revision())
        has_changed = any_differs("title", "average_rating", "num_votes")
        matches = match_rows(
            self.table.read(), scores, self.table.key, update_when=has_changed
        )
        with Scratch(self.table.spark) as scratch:
            changes = scratch.stash(matches.where(F.col("action") != "keep"))
            feed_df = changes.withColumns(
                {
                    "run_date": F.lit(run_date),
                    "old_score": F.col("old.popularity_score"),
                    "new_score": F.col("new.popularity_score"),
                    "old_votes": F.col("old.num_votes"),
                    "new_votes": F.col("new.num_votes"),
                    "based_on": F.lit(base_revision),
                }
            )
            self.feed.replace_partitions(feed_df, covering=[base_revision])
            return apply_matches(self.table, changes, run_date)

    def changes(self) -> DataFrame:
        """Return all changes that were committed to the table."""
        current_revision = "{}-{}".format(*self.table.revision())
        return (
            self.feed.read()
            .where(F.col("based_on") != current_revision)
            .drop("based_on")
        )


class MergedCastCrew:
    """Cast table kept in sync with the latest dump through inserts, updates and deletes."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = SnapshotTable(
            Folder(spark, root) / "silver" / "merged_cast_crew",
            f"{CAST_CREW}, {AUDIT_DATES_SCHEMA}",
            ["movie_id", "person_id"],
        )

    def merge(self, cast_crew: DataFrame, run_date: date) -> MergeCounts:
        """Merge one dump's cleaned cast. A deleted credit that reappears counts as an insert."""
        has_changed = any_differs("person_name", "role")
        return upsert(
            self.table,
            cast_crew,
            run_date,
            update_when=has_changed,
            delete_missing=True,
        )


def merge_popularity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each dump into the popularity table in order and return the change feed.

    Consumers can read the inserts and updates from this feed instead of diffing whole tables. Each
    row has the run date, the `action`, and the movie's old and new score and votes.
    """
    popularity = TrackedPopularity(spark, scratch_path(spark, "warehouse"))
    for day, scores in popularity_by_date(Dumps.at(spark, data_dir)):
        popularity.merge(scores, day)
    return popularity.changes()


def merge_silver_cast_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each credits dump in order and return the cast table with its audit columns.

    This is the largest table and few of its rows change, so only inserts, updates and deletes are
    written. Apart from the audit columns, the result equals the cast in the latest dump.
    """
    dumps = Dumps.at(spark, data_dir)
    merged = MergedCastCrew(spark, scratch_path(spark, "warehouse"))
    cast_crew = stash(CleanedDumps(dumps).cast_crew, DATE)
    for day in dumps.dates(CREDITS):
        merged.merge(single_dump(cast_crew, day), day)
    return merged.table.read()
