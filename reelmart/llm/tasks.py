"""Helpers for running NumPy code in Spark tasks on size-limited slices of Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import reelmart
from reelmart.sources.folders import Folder, scratch_path

# Intermediate arrays are tens of times larger than the input; at this size they fit in CPU cache.
SLICE_BYTES = 1 << 20

# Spark defaults to 64 MB per batch, and both the JVM and the worker hold several copies per task.
_BATCH_LIMIT_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

Columns = Sequence[pa.Array | np.ndarray | Sequence]
Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)

_initialised_contexts: WeakSet[SparkContext] = WeakSet()


def with_computed_columns(
    df: DataFrame,
    compute: Callable[..., Columns],
    inputs: Sequence[Column],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema` using an Arrow UDF, replacing columns with the same names.

    `compute` receives one Arrow array per input and must return the same number of rows. All other
    columns stay in the JVM.
    """
    spark_schema, arrow_schema = _prepare(df.sparkSession, schema)

    @F.arrow_udf(spark_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _iter_slices(batches, slice_bytes):
            yield _to_record_batch(
                compute(*batch.flatten()), arrow_schema
            ).to_struct_array()

    temp_column = "_" * (1 + max(map(len, df.columns)))
    input_struct = F.struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    # The `inline` generator blocks filter pushdown, which would evaluate the UDF more than once.
    return (
        df.withColumn(temp_column, compute_udf(input_struct))
        .drop(*spark_schema.names)
        .select("*", F.inline(F.array(temp_column)))
        .drop(temp_column)
    )


def map_batches(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Transform each partition with `compute`, which receives its batch slices in order."""
    spark_schema, arrow_schema = _prepare(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in compute(_iter_slices(batches, slice_bytes)):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    compute: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Repartition by `keys` and apply `compute` to batches of complete groups.

    `compute` receives the rows and group boundaries, which avoids a separate call per small group.
    The caller must ensure that keys are non-null and group sizes are bounded.
    """

    def process_groups(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending_group = None
        for batch in slices:
            batch = (
                batch
                if pending_group is None
                else pa.concat_batches([pending_group, batch])
            )
            key_changed = reduce(
                pc.or_, (pc.not_equal(batch[k][1:], batch[k][:-1]) for k in keys)
            )
            bounds = np.flatnonzero(
                np.r_[True, key_changed.to_numpy(zero_copy_only=False)]
            )
            if len(bounds) > 1:
                yield compute(batch[: bounds[-1]], bounds)
            pending_group = batch[bounds[-1] :]
        if pending_group is not None:
            yield compute(pending_group, np.array([0, len(pending_group)]))

    grouped = df.repartition(*keys).sortWithinPartitions(*keys)
    return map_batches(grouped, process_groups, schema, slice_bytes)


def _iter_slices(batches: Iterable[Rows], max_bytes: int) -> Iterator[Rows]:
    """Yield a partition in slices, then release unused memory because workers are reused."""
    yield from chain.from_iterable(_split_batch(batch, max_bytes) for batch in batches)
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _split_batch(batch: Rows, max_bytes: int) -> Iterator[Rows]:
    """Recursively halve a batch until each slice fits in `max_bytes` or has a single row."""
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from _split_batch(batch[: len(batch) // 2], max_bytes)
        yield from _split_batch(batch[len(batch) // 2 :], max_bytes)
    elif len(batch):
        yield batch


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema. Empty `columns` produce an empty batch."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns or [[]] * len(schema), schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def _prepare(spark: SparkSession, schema: str) -> tuple[StructType, pa.Schema]:
    """Parse the output schema and ship this package to executors once per SparkContext.

    Also set the session's Arrow batch size limit if it is not already configured.
    """
    if spark.conf.get(_BATCH_LIMIT_KEY, None) is None:
        spark.conf.set(_BATCH_LIMIT_KEY, _BATCH_BYTES)
    if spark.sparkContext not in _initialised_contexts:
        package_dir = Path(reelmart.__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as zip_file:
            for source in package_dir.rglob("*.py"):
                zip_file.write(source, source.relative_to(package_dir.parent))
        folder = Folder(spark, scratch_path(spark, "code"))
        archive = folder / f"{folder.name}.zip"
        archive.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(archive.path)
        _initialised_contexts.add(spark.sparkContext)
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)
