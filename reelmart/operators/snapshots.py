"""Operators for comparing consecutive snapshots."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.session import create_lookup_df
from reelmart.sources.datasets import DATE


def with_calendar(df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Add `dump_number`, `previous_date` and `next_date` columns based on the sorted `dates`.

    The calendar is broadcast, as it has at most one row per day regardless of dump size.
    """
    padded = [None, *dates, None]
    calendar = create_lookup_df(
        df.sparkSession,
        [
            (day, index, padded[index], padded[index + 2])
            for index, day in enumerate(dates)
        ],
        f"{DATE} date, dump_number int, previous_date date, next_date date",
    )
    return df.join(calendar, DATE)


def pair_with_previous_snapshot(
    df: DataFrame, key: Sequence[str], dates: Sequence[date]
) -> DataFrame:
    """Return the current row (`new`) and previous row (`old`) as structs for each date and key.

    A struct is null if its snapshot lacks the key; key matching is null-safe. `df` must have one
    row per date and key. It is scanned once and shuffled once by key, with at most one row per
    snapshot for each key. Each row is then reused for comparison with both adjacent snapshots.
    """
    values = F.struct(*(name for name in df.columns if name not in (DATE, *key)))
    comparisons = F.array(
        F.struct(F.col(DATE), F.col("previous_date"), F.lit(True).alias("is_new")),
        F.struct(
            F.col("next_date").alias(DATE),
            F.col(DATE).alias("previous_date"),
            F.lit(False).alias("is_new"),
        ),
    )
    is_new, row = F.col("is_new"), F.col("row")
    return (
        with_calendar(df.repartition(*key), dates)
        .select(*key, values.alias("row"), F.inline(comparisons))
        .where(F.isnotnull(DATE))
        .groupBy(*key, DATE, "previous_date")
        .agg(
            F.first(F.when(~is_new, row), ignorenulls=True).alias("old"),
            F.first(F.when(is_new, row), ignorenulls=True).alias("new"),
        )
    )
