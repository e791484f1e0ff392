"""Spark session configuration and shared helpers."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from math import ceil
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

T = TypeVar("T")

_MAX_BROADCAST_ROWS = 100_000
_ROWS_PER_TASK = 500_000

# Performance tuning only; job results do not depend on these settings.
_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. Cluster size and memory are left to `spark-submit`."""
    builder = SparkSession.builder.appName("reelmart").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def tasks_for(spark: SparkSession, row_count: float) -> int:
    """Return a task count for `row_count` narrow rows such that each partition fits in memory."""
    return max(spark.sparkContext.defaultParallelism, ceil(row_count / _ROWS_PER_TASK))


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small local relation, which has exact statistics and needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def create_lookup_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a lookup DataFrame from narrow Python rows, with a broadcast hint if small enough.

    Larger lookups use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return broadcast_if_small(create_local_df(spark, rows, schema), len(rows))


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if `row_count` is within the threshold. Assumes narrow rows."""
    return F.broadcast(df) if row_count <= _MAX_BROADCAST_ROWS else df


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. All must have the same columns."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def run_concurrently(
    spark: SparkSession, tasks: Mapping[str, Callable[[], T]], max_workers: int = 6
) -> dict[str, T]:
    """Run independent Spark actions concurrently, so one can start while another is finishing.

    Waits for every task that has started, then raises the first failure.
    """
    if min(max_workers, len(tasks)) <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(task))
            for name, task in tasks.items()
        }
    return {name: future.result() for name, future in futures.items()}
