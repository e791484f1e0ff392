"""Deterministic row sampling for fast development runs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.skew import COPY, repeat_rows

_HASH_RANGE = 1 << 32


@dataclass(frozen=True)
class Sample:
    """Samples each row with probability `fraction`. The same `seed` selects the same rows."""

    fraction: float = 0.05
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.fraction <= 1:
            raise ValueError(f"{self.fraction} is not a fraction")

    def draw(self, df: DataFrame, hash_cols: Sequence[str] = ()) -> DataFrame:
        """Sample `df` by hashing `hash_cols`, which defaults to all columns.

        The hash covers the seed, those columns and the row's index among its exact duplicates.
        Duplicates are therefore sampled independently, and the result does not depend on file
        names or input partitioning. Counting the duplicates requires one shuffle.
        """
        row_json = F.to_json(F.struct(*(hash_cols or df.columns)), {"timeZone": "UTC"})

        def is_sampled(copy_index: Column) -> Column:
            row_hash = F.xxhash64(F.lit(self.seed), row_json, copy_index.cast("long"))
            return F.pmod(row_hash, F.lit(_HASH_RANGE)) < self.fraction * _HASH_RANGE

        row_counts = df.groupBy(df.columns).agg(F.count("*").alias("_copies"))
        candidates = row_counts.where((F.col("_copies") > 1) | is_sampled(F.lit(0)))
        return (
            repeat_rows(candidates, "_copies").where(is_sampled(F.col(COPY))).drop(COPY)
        )
