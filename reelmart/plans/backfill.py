"""Backfill of the date-partitioned silver and gold tables for late-arriving bronze data."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.skew import SALT, Skew
from reelmart.plans.dated_gold import build_gold
from reelmart.plans.dated_silver import build_silver
from reelmart.plans.steps import failures_logged
from reelmart.session import create_local_df, union_all, tasks_for
from reelmart.sources.coverage import Coverage
from reelmart.sources.datasets import DATASETS, DATE
from reelmart.sources.dumps import dump_dates
from reelmart.sources.folders import Scratch
from reelmart.sources.tables import COMPACT_CODEC
from reelmart.sources.warehouse import DatedWarehouse

log = logging.getLogger(__name__)

# Each table's unique key within a date partition. Credits are stored by person.
_KEYS = {
    "movies": ["tconst"],
    "ratings": ["tconst"],
    "principals": ["nconst", "tconst"],
    "names": ["nconst"],
    "cast_crew": ["person_id", "movie_id"],
    "popularity": ["movie_id"],
    "top_by_genre": ["genre", "movie_id"],
    "top_directors": ["person_id"],
}
_PARTITION = ["table_name", DATE]


def backfill(warehouse: DatedWarehouse) -> DataFrame:
    """Rebuild every date whose bronze files changed since the last backfill, regardless of age.

    The first run builds all dates. Unchanged dates are neither read nor rewritten, so a backfill
    with no new data is a no-op. Returns `rows_before`, `rows_after` and the number of keys added
    and removed for each rebuilt date and table.
    """
    bronze = warehouse.dumps()
    coverage = Coverage(warehouse.root / "control" / "covered_bronze")
    with (
        failures_logged(warehouse.error_log, "backfill"),
        Scratch(warehouse.spark) as scratch,
        coverage.changed_dates(bronze, *DATASETS.values()) as dates,
    ):
        log.info("dates to rebuild: %s", ", ".join(map(str, dates)) or "none")
        keys_before = scratch.stash(
            _stored_keys(warehouse, dates), compression=COMPACT_CODEC
        )
        if dates:
            build_silver(warehouse, bronze, *dates, incremental=True)
            build_gold(warehouse, dates)
        report = _compare_keys(keys_before, _stored_keys(warehouse, dates), dates)
        return scratch.keep(scratch.stash(report))


def _stored_keys(warehouse: DatedWarehouse, dates: Sequence[date]) -> DataFrame:
    """Return the `key` of each silver and gold row for `dates`, with `subkey` if composite."""
    return union_all(
        [
            table.read()
            .where(F.col(DATE).isin(dates))
            .select(F.lit(name), DATE, *[*_KEYS[name], F.lit("")][:2])
            .toDF(*_PARTITION, "key", "subkey")
            for name, table in {**warehouse.silver, **warehouse.gold}.items()
        ]
    )


def _compare_keys(
    before: DataFrame, after: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Count rows before and after the rebuild, and keys added and removed, per table and date.

    All keys of a previously empty date are new, so they are counted without being shuffled.
    """
    had_rows = F.col(DATE).isin(dump_dates(before))
    in_before = F.col("was")
    in_after = F.col("still")
    before = before.withColumns({"was": F.lit(True), "still": F.lit(False)})
    after = after.withColumns({"was": F.lit(False), "still": F.lit(True)})
    counts = (
        union_all(
            [
                _merge_key_versions(union_all([before, after.where(had_rows)])),
                after.where(~had_rows),
            ]
        )
        .groupBy(_PARTITION)
        .agg(
            F.count_if(in_before).alias("rows_before"),
            F.count_if(in_after).alias("rows_after"),
            F.count_if(~in_before).alias("added_keys"),
            F.count_if(~in_after).alias("removed_keys"),
        )
    )
    partitions = [(name, day) for name in _KEYS for day in dates]
    partitions = create_local_df(
        before.sparkSession, partitions, f"table_name string, {DATE} date"
    )
    return partitions.join(counts, _PARTITION, "left").fillna(0)


def _merge_key_versions(keys: DataFrame) -> DataFrame:
    """Merge each key's old and new rows, co-locating a person's credits for better compression."""
    return (
        Skew.measure(keys, "key")
        .scatter(keys, "key", ["subkey"])
        .repartition(
            tasks_for(keys.sparkSession, keys.count()), *_PARTITION, "key", SALT
        )
        .groupBy(*_PARTITION, "key", "subkey", SALT)
        .agg(F.bool_or("was").alias("was"), F.bool_or("still").alias("still"))
        .drop(SALT)
    )
