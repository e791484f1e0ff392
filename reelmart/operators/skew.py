"""Joins and row expansions that stay parallel on skewed data.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle.
Here the small side is almost always the output of a deduplication or an aggregation, so hot keys
are detected up front and salted explicitly.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.session import shuffle_partitions, tasks_for

SALT = "_salt"
COPY = "copy"

# Session config key for the fraction of rows sampled to detect hot keys.
PROBE_FRACTION = "spark.reelmart.skew.probeFraction"
DEFAULT_PROBE_FRACTION = "0.02"

_MIN_SAMPLE_COUNT = 30
_SALT_BUCKETS_PER_PARTITION = 4
_COPIES_PER_BLOCK = 50_000


@dataclass(frozen=True)
class Skew:
    """Skew statistics: the hot keys of each measured column and their salt bucket counts.

    `tasks`, if set, overrides Spark's choice of partition count for a join. The statistics only
    affect partitioning and never change the result of a join.
    """

    pieces: Mapping[str, Mapping[object, int]]
    tasks: int | None = None

    @classmethod
    def measure(cls, df: DataFrame, *columns: str) -> "Skew":
        """Detect hot keys in `columns`, which must all have the same data type.

        Pass the cheapest DataFrame with the right key distribution, such as the scan before
        deduplication. One small job counts a sample of the keys. Every key with more than one
        shuffle partition's share of the rows is salted.
        """
        fraction = float(
            df.sparkSession.conf.get(PROBE_FRACTION, DEFAULT_PROBE_FRACTION)
        )
        sample_df = df.select(*columns).sample(fraction=fraction, seed=0)
        keys_df = sample_df.select(
            F.posexplode(F.array(*columns)).alias("column", "value")
        )
        num_partitions = shuffle_partitions(df.sparkSession)
        hot_keys, _ = _find_hot_keys(
            keys_df.withColumn("load", F.lit(1)), columns, num_partitions
        )
        return cls(hot_keys)

    @classmethod
    def measure_pairs(cls, left: DataFrame, right: DataFrame, column: str) -> "Skew":
        """Detect hot keys by the number of rows they produce in a many-to-many join.

        A key's output size is its left count times its right count, so it can be hot with a tiny
        share of the input. Both sides are therefore counted in full rather than sampled.

        Spark sizes join tasks by their input, not their output. If the output is too large for one
        wave of tasks, the task count is derived from the output row count instead.
        """
        left_counts, right_counts = (
            df.groupBy(F.col(column).alias("value")).agg(
                F.count("*").cast("double").alias(name)
            )
            for df, name in ((left, "lefts"), (right, "rights"))
        )
        pair_counts = left_counts.join(right_counts, "value").select(
            F.lit(0).alias("column"),
            "value",
            (F.col("lefts") * F.col("rights")).alias("load"),
        )
        spark = left.sparkSession
        hot_keys, total_pairs = _find_hot_keys(
            pair_counts, [column], shuffle_partitions(spark)
        )
        if (
            num_tasks := tasks_for(spark, total_pairs)
        ) <= spark.sparkContext.defaultParallelism:
            return cls(hot_keys)
        if num_tasks > shuffle_partitions(spark):
            hot_keys, _ = _find_hot_keys(pair_counts, [column], num_tasks)
        return cls(hot_keys, num_tasks)

    def sized_for(self, facts: DataFrame) -> "Skew":
        """Derive the task count from the row count of materialized `facts` if it exceeds one wave.

        Spark sizes tasks by compressed bytes, so highly compressible data produces oversized tasks.
        """
        spark = facts.sparkSession
        num_tasks = tasks_for(spark, facts.count())
        return (
            Skew(self.pieces, num_tasks)
            if num_tasks > spark.sparkContext.defaultParallelism
            else self
        )

    def renamed(self, **aliases: str) -> "Skew":
        """Return the same hot keys under new column names, given as `new_name="measured_name"`."""
        return Skew(
            {new_name: self.pieces[old_name] for new_name, old_name in aliases.items()}
        )

    def join(
        self,
        facts: DataFrame,
        lookup: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        """Perform an inner, left, semi or anti join, salting the hot keys of `on[0]`.

        `spread_by` names the columns hashed into the salt. They should vary within a hot key and
        default to the measured columns. Only lookup rows with hot keys are replicated.
        """
        facts, lookup, on = self._salted(facts, lookup, on, how, spread_by)
        return facts.join(lookup, on, how).drop(SALT)

    def join_deduplicated(
        self,
        facts: DataFrame,
        deduplicate: Callable[[DataFrame, list[str]], DataFrame],
        lookup: DataFrame,
        on: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Apply `deduplicate(facts, key)`, then `join`. The key is `on` plus the measured columns.

        The join already co-locates rows with the same key, so both steps share one shuffle and one
        sort. A single deduplication key can be hot only if every measured column has hot keys. In
        that case deduplication runs separately, which drops those duplicates before the shuffle.
        """
        extra_cols = [name for name in self.pieces if name not in on]
        if all(self.pieces.values()):
            return self.join(deduplicate(facts, [*on, *extra_cols]), lookup, on, how)
        facts, lookup, on = self._salted(facts, lookup, on, how)
        return (
            deduplicate(facts.repartition(*on), [*on, *extra_cols])
            .join(lookup, on, how)
            .drop(SALT)
        )

    def scatter(
        self, facts: DataFrame, column: str, spread_by: Sequence[str] = ()
    ) -> DataFrame:
        """Add a salt column, derived from a row hash so it is deterministic across task retries."""
        row_hash = F.xxhash64(*(spread_by or self.pieces))
        return facts.withColumn(
            SALT, F.pmod(row_hash, self._piece_count(column)).cast("int")
        )

    def replicate(self, lookup: DataFrame, column: str) -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        salts = F.sequence(F.lit(0), self._piece_count(column) - 1)
        return lookup.withColumn(SALT, F.explode(salts))

    def _salted(
        self,
        facts: DataFrame,
        lookup: DataFrame,
        on: Sequence[str],
        how: str,
        spread_by: Sequence[str] = (),
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"a salted join would repeat unmatched lookup rows in a {how} join"
            )
        column = on[0]
        if self.pieces[column]:
            facts, lookup = self.scatter(facts, column, spread_by), self.replicate(
                lookup, column
            )
            on = [*on, SALT]
        if self.tasks:
            facts, lookup = (df.repartition(self.tasks, *on) for df in (facts, lookup))
        return facts, lookup, list(on)

    def _piece_count(self, column: str) -> Column:
        hot_keys = self.pieces[column]
        if not hot_keys:
            return F.lit(1)
        bucket_counts = F.map_from_arrays(
            F.lit(list(hot_keys)), F.lit(list(hot_keys.values()))
        )
        return F.when(
            F.col(column).isin(*hot_keys), bucket_counts[F.col(column)]
        ).otherwise(1)


def _find_hot_keys(
    key_loads: DataFrame, columns: Sequence[str], num_partitions: int
) -> tuple[dict[str, dict[object, int]], float]:
    """Return the salt bucket count for each column's hot keys, along with the total `load`.

    A key is hot if it exceeds one partition's share of the load. All columns have the same total,
    and each has fewer hot keys than there are partitions, so collecting the top `num_partitions`
    rows per column covers the totals and every hot key.
    """
    top_rows = (
        key_loads.groupingSets([["column", "value"], ["column"]], "column", "value")
        .agg(F.sum("load").alias("load"), F.grouping("value").alias("is_total"))
        .where(F.col("load") >= _MIN_SAMPLE_COUNT)
        .orderBy(F.desc("load"), F.desc("is_total"))
        .limit(num_partitions * len(columns))
        .collect()
    )
    hot_keys = {name: {} for name in columns}
    for row in top_rows:
        skew_ratio = row.load * num_partitions / top_rows[0].load
        if row.value is not None and skew_ratio > 1:
            hot_keys[columns[row.column]][row.value] = ceil(
                skew_ratio * _SALT_BUCKETS_PER_PARTITION
            )
    return hot_keys, top_rows[0].load if top_rows else 0


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times, replacing that column with a 0-based `copy` index.

    Large counts are split into blocks and repartitioned across the cluster before being exploded.
    """
    count = F.col(count_col)
    start = F.col("_block_start")
    block_starts = F.sequence(F.lit(0), count - 1, F.lit(_COPIES_PER_BLOCK))
    blocks = df.where(count > 0).withColumn("_block_start", F.explode(block_starts))
    copy_indices = F.sequence(start, F.least(count, start + _COPIES_PER_BLOCK) - 1)
    return (
        blocks.repartition(
            df.sparkSession.sparkContext.defaultParallelism, *blocks.columns
        )
        .withColumn(COPY, F.explode(copy_indices))
        .drop(count_col, "_block_start")
    )
