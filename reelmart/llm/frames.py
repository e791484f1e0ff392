"""DataFrame helpers that isolate a caller's columns from an operator's working columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.skew import Skew

ROW_COLUMN = "row"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def whole_text(column: Column | str) -> Column:
    """Coerce a text column to valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def pack_columns(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions with `working_columns`."""
    aliased = (column.alias(name) for name, column in working_columns.items())
    return df.select(F.struct("*").alias(ROW_COLUMN), *aliased)


def unpack_columns(packed_df: DataFrame, **results: Column) -> DataFrame:
    """Restore the packed columns and append `results`, replacing columns of the same name."""
    names = packed_df.schema[ROW_COLUMN].dataType.names
    return packed_df.select(
        *(
            F.col(ROW_COLUMN)[name].alias(name)
            for name in names
            if name.lower() not in results
        ),
        *(column.alias(name) for name, column in results.items()),
    )


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "inner",
    *,
    spread_by: str,
) -> DataFrame:
    """Join on `join_key`, salting hot keys by `spread_by` to distribute their rows across tasks.

    `fact_df` is first scanned for hot keys, so it should be materialised.
    """
    return Skew.measure(fact_df, join_key).join(
        fact_df, lookup_df, [join_key], how, [spread_by]
    )
