"""Top-N rows per group, without shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.session import shuffle_partitions


def top_n_with_rank(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group with a 1-based `rank` column.

    Spark plans a filter on `row_number` as a partial `WindowGroupLimit`: every task limits each
    group to `n` rows before the shuffle, so a skewed group costs no more than any other. If `n` is
    too large for that optimization, the limit is first applied within salted subgroups.
    """
    spark = df.sparkSession
    if n >= int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(shuffle_partitions(spark)))
        df = _filter_by_row_number(df, [*group_by, salt], order_by, n).drop("rank")
    return _filter_by_row_number(df, group_by, order_by, n)


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, or of the whole DataFrame if `group_by` is empty."""
    if not group_by:
        return df.orderBy(*order_by).limit(n)
    return top_n_with_rank(df, group_by, order_by, n).drop("rank")


def _filter_by_row_number(
    df: DataFrame,
    group_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", row_number).where(F.col("rank") <= n)
