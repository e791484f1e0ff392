"""Deduplication that keeps the most complete row for each key.

The row with the fewest nulls is kept. Ties are broken by the smallest values in column order,
nulls last, so the result is deterministic regardless of row order or task retries.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.ranking import top_n_per_group


def missing_count(columns: Sequence[str]) -> Column:
    """Count the null values across `columns` in each row."""
    return reduce(add, (F.isnull(name).cast("int") for name in columns))


def keep_fullest(frame: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the fewest nulls in the non-key columns.

    Each task shuffles at most one row per key.
    """
    value_cols = [name for name in frame.columns if name not in key]
    return top_n_per_group(
        frame, key, [missing_count(value_cols), *map(F.asc_nulls_last, value_cols)], 1
    )


def mask_columns_after(
    frame: DataFrame, key: Sequence[str], last_unmasked: str
) -> DataFrame:
    """Replace non-key columns after `last_unmasked` with true/null flags to reduce shuffle size.

    Masked columns still count towards completeness, and ties among them cannot affect the values
    selected for earlier columns.
    """
    trailing_cols = frame.columns[frame.columns.index(last_unmasked) + 1 :]
    flags = {
        name: F.when(F.isnotnull(name), True)
        for name in trailing_cols
        if name not in key
    }
    return frame.withColumns(flags)


def most_complete_row(columns: Sequence[str]) -> Column:
    """Aggregate to a struct with the most complete row's `columns`, for streaming deduplication."""
    sort_keys = [missing_count(columns).alias("missing_count")]
    for name in columns:
        sort_keys += [F.isnull(name).alias(f"lacks_{name}"), F.col(name)]
    return F.min(F.struct(*sort_keys))
