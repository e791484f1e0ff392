"""File streaming sources and idempotent sinks that are safe under micro-batch replay."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from reelmart.operators.merge import any_differs, upsert
from reelmart.session import union_all
from reelmart.sources.datasets import DATE, Dataset
from reelmart.sources.folders import Folder
from reelmart.sources.tables import PartitionedTable, SnapshotTable

BATCH = "batch_id"

_MERGED = "_merged"
_COMPLETE = "_complete"


def table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` as a file stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark ignores files a week older than the newest one, which can skip copied files.
    reader = reader.option("maxFileAge", "36500d")
    table = Folder(spark, data_dir) / f"{name}.parquet"
    # A streaming path must be a directory or a glob, so pass a single-file table as a glob.
    return reader.parquet(
        f"{data_dir}/{{{table.name}}}" if table.is_file() else table.path
    )


def dump_stream(
    spark: SparkSession,
    data_dir: str,
    dataset: Dataset,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a raw dataset as a stream using its bronze schema."""
    return table_stream(
        spark, data_dir, dataset.name, dataset.bronze_schema, files_per_batch
    )


def run_available_now(writer: DataStreamWriter, root: Folder, job_name: str) -> None:
    """Process all input available since the job's last checkpoint, then stop the query."""
    checkpoint = root / "control" / "progress" / job_name
    query = (
        writer.option("checkpointLocation", checkpoint.path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def build_upsert_writer(
    aggregate_df: DataFrame, table: SnapshotTable
) -> DataStreamWriter:
    """Build a writer that syncs `table` with a streaming aggregate by upserting changed groups."""
    has_changed = any_differs(
        *(name for name in table.columns if name not in table.key)
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        upsert(table, batch_df, update_when=has_changed, sparse=True)

    return aggregate_df.writeStream.outputMode("update").foreachBatch(upsert_batch)


class BatchLog(PartitionedTable):
    """A table partitioned by date and batch ID; a replayed batch overwrites its own partitions."""

    def __init__(self, folder: Folder, columns: str, *extra_partition_cols: str):
        schema = f"{columns}, {DATE} date, {BATCH} bigint"
        super().__init__(folder, schema, [DATE, BATCH, *extra_partition_cols])

    def add(self, df: DataFrame, batch_id: int) -> int:
        """Write the rows of one micro-batch."""
        return self.replace_partitions(df.withColumn(BATCH, F.lit(batch_id)))


class CompactedLog(BatchLog):
    """A batch log with tiered compaction, so reads avoid opening a directory per earlier batch.

    Every `fan_in` batch partitions of a date are merged into one partition of a hidden log, which
    is compacted recursively. Reads open fewer than `fan_in` partitions per tier, and each row is
    copied once per tier. Partitions are immutable afterwards, so batches can be replayed safely.
    """

    def __init__(
        self, folder: Folder, columns: str, *extra_partition_cols: str, fan_in: int
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        super().__init__(folder, columns, *extra_partition_cols)
        self._layout = (columns, *extra_partition_cols)
        self._fan_in = fan_in

    def of_batch(self, batch_id: int) -> DataFrame:
        """Return the rows written by the given batch."""
        parts = (
            self._part(date.fromisoformat(day), batch_id) for day in self._folders()
        )
        return self._read_parts([part for part in parts if part.exists()])

    def before(self, batch_id: int, days: Sequence[date]) -> DataFrame:
        """Return earlier batches' rows for these dates. All earlier batches must be committed."""
        return union_all(
            [self._before(batch_id, day) for day in days] or [self._read_parts([])]
        )

    def _before(self, batch_id: int, day: date) -> DataFrame:
        partition_specs = (
            child.partition("=") for child in self._partition(str(day)).children()
        )
        stored_ids = sorted(
            int(value) for column, _, value in partition_specs if column == BATCH
        )
        parts = [
            self._part(day, stored_id)
            for stored_id in stored_ids
            if stored_id < batch_id
        ]
        num_groups = len(parts) // self._fan_in
        uncompacted_df = self._read_parts(parts[num_groups * self._fan_in :])
        if not num_groups:
            return uncompacted_df
        next_tier = CompactedLog(
            self.folder / _MERGED, *self._layout, fan_in=self._fan_in
        )
        completed = (
            n
            for n in reversed(range(num_groups))
            if (next_tier._part(day, n) / _COMPLETE).exists()
        )
        for group_id in range(next(completed, -1) + 1, num_groups):
            group_df = self._read_parts(
                parts[group_id * self._fan_in :][: self._fan_in]
            )
            next_tier.add(group_df.hint("rebalance"), group_id)
            next_tier._part(day, group_id).mark(_COMPLETE)
        return uncompacted_df.unionByName(next_tier._before(num_groups, day))

    def _part(self, day: date, batch_id: int) -> Folder:
        return self._partition(str(day)) / f"{BATCH}={batch_id}"

    def _read_parts(self, parts: Sequence[Folder]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        df = (
            reader.parquet(*(part.path for part in parts)) if parts else self._no_rows()
        )
        return df.select(self.columns).drop(BATCH)
