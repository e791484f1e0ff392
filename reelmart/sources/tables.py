"""Parquet tables with explicit schemas: append-only, full overwrite, partitioned and snapshot.

All tables read as empty until their first write. Row counts are observed during the write to avoid
a second job. Concurrent writes to the same table are not supported.
"""

import logging
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.operators.ranking import top_n_per_group
from reelmart.session import create_local_df
from reelmart.sources.datasets import DATE
from reelmart.sources.folders import Folder

log = logging.getLogger(__name__)

DELETED = "deleted"

# Partitioned tables retain every dump, so compression ratio matters more than codec speed.
COMPACT_CODEC = "zstd"

# Marker files for empty partitions: reloaded with no rows, or absent from a full overwrite.
_EMPTIED = "_emptied"
_DROPPED = "_dropped"

_PATCH = "patch"
_COMMIT = "_commit"
_MAX_PATCHES = 12


class Table:
    """A directory of Parquet files with a DDL schema string."""

    def __init__(self, folder: Folder, schema: str):
        self.folder = folder
        self.schema = schema
        self.spark = folder.spark
        self.name = folder.name.removesuffix(".parquet")

    @cached_property
    def columns(self) -> list[str]:
        return self._struct.names

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self.folder.create()

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if it does not exist."""
        if not self.folder.exists():
            return self._no_rows()
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.folder.path)
            .select(self.columns)
        )

    @cached_property
    def _struct(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _no_rows(self) -> DataFrame:
        return create_local_df(self.spark, [], self.schema)

    def _conformed(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        casts = (
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self._struct
        )
        return df.selectExpr(*casts, *extra_exprs)


class LogTable(Table):
    """An append-only table."""

    def append(self, df: DataFrame) -> int:
        """Append `df` and return the number of rows written."""
        return _write(self._conformed(df), self.folder, "append")


class PlainTable(Table):
    """A directory containing only Parquet files, always overwritten in full."""

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table. Empty input still writes one file containing the schema."""
        self.folder.require_only("part-")
        return _write(self._conformed(df), self.folder, "overwrite")


class PartitionedTable(Table):
    """A Hive-style partitioned table that any Parquet reader can open."""

    def __init__(
        self, folder: Folder, schema: str, partition_by: Sequence[str] = (DATE,)
    ):
        super().__init__(folder, schema)
        self.partition_by = partition_by

    def partitions(self) -> list[str]:
        """Return the values of the non-empty top-level partitions as strings."""
        return [
            value
            for value in self._folders()
            if not self._marked(value, _EMPTIED, _DROPPED)
        ]

    def emptied(self) -> list[str]:
        """Return the values of the partitions that were reloaded with no rows."""
        return [value for value in self._folders() if self._marked(value, _EMPTIED)]

    def count_partitions(self, values: Sequence[object]) -> dict[object, int]:
        """Return row counts for the given partition values, using the Parquet footers."""
        column = F.col(self.partition_by[0])
        return dict(
            self.read().where(column.isin(*values)).groupBy(column).count().collect()
        )

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table. Empty input is skipped, so it never truncates the table.

        Stale partitions are cleared only after the write, and only if its row count is nonzero.
        """
        self.folder.require_only(f"{self.partition_by[0]}=")
        if not (existing_partitions := self.partitions()):
            return self._overwrite(df, "static")
        row_count, stale_partitions = self._overwrite_among(df, existing_partitions)
        if row_count:
            self._clear(stale_partitions, _DROPPED)
        return row_count

    def replace_partitions(self, df: DataFrame, covering: Iterable[object] = ()) -> int:
        """Overwrite the partitions present in `df` and leave the others untouched.

        `covering` lists values of the first partition column for which `df` holds the complete
        data. Any of these partitions that exist but have no rows in `df` are truncated.
        """
        if not (covered_partitions := self._stored_among(covering)):
            return self._overwrite(df, "dynamic")
        row_count, stale_partitions = self._overwrite_among(df, covered_partitions)
        self._clear(stale_partitions, _EMPTIED)
        return row_count

    def empty_partitions(self, values: Iterable[object]) -> None:
        """Truncate the given partitions."""
        self._clear(self._stored_among(values), _EMPTIED)

    def _folders(self) -> list[str]:
        prefix = f"{self.partition_by[0]}="
        children = self.folder.children()
        return [
            child.removeprefix(prefix) for child in children if child.startswith(prefix)
        ]

    def _partition(self, value: str) -> Folder:
        return self.folder / f"{self.partition_by[0]}={value}"

    def _marked(self, value: str, *markers: str) -> bool:
        return any((self._partition(value) / marker).exists() for marker in markers)

    def _stored_among(self, values: Iterable[object]) -> list[str]:
        existing = (
            value for value in map(str, values) if self._partition(value).exists()
        )
        return [
            value for value in existing if not self._marked(value, _EMPTIED, _DROPPED)
        ]

    def _clear(self, values: Iterable[str], marker: str) -> None:
        for value in values:
            _write(
                self._no_rows().drop(self.partition_by[0]),
                self._partition(value),
                "overwrite",
            )
            self._partition(value).mark(marker)

    def _overwrite_among(
        self, df: DataFrame, values: Iterable[str]
    ) -> tuple[int, set[str]]:
        """Overwrite the partitions in `df`; return the row count and the `values` not in `df`."""
        column = F.col(self.partition_by[0]).cast("string")
        metrics = Observation()
        df = df.observe(
            metrics, F.concat_ws(",", F.collect_set(column)).alias("values")
        )
        return self._overwrite(df, "dynamic"), set(values) - set(
            metrics.get["values"].split(",")
        )

    def _overwrite(self, df: DataFrame, mode: str) -> int:
        df = self._conformed(df)
        row_count = _write(
            df, self.folder, "overwrite", self.partition_by, mode, COMPACT_CODEC
        )
        return self._report(row_count)

    def _report(self, row_count: int) -> int:
        if row_count:
            log.info("%s: wrote %d rows", self.name, row_count)
        else:
            log.warning("%s: no rows, nothing written", self.name)
        return row_count


class Revision(NamedTuple):
    """A committed version of a `SnapshotTable`: its base snapshot generation and patch count."""

    generation: int
    patches: int


class SnapshotTable(Table):
    """A table with atomic writes whose input may be derived from the table itself.

    Parquet files cannot be overwritten while being read, so the table alternates between two
    directories. A new snapshot is written to the inactive one and committed with a marker file. A
    failed or rejected write leaves no marker, so readers still see the previous revision. A
    DataFrame returned by `read` stays valid until the second subsequent overwrite.
    """

    def __init__(self, folder: Folder, schema: str, key: Sequence[str] = ()):
        super().__init__(folder, schema)
        self.key = key

    def revision(self) -> Revision:
        """Return the latest committed revision, or generation 0 if there is none."""
        markers = [
            child.split("-")[1:]
            for generation in (0, 1)
            for child in self._slot(generation).children()
            if child.startswith(_COMMIT)
        ]
        return max(
            (Revision(*map(int, marker)) for marker in markers), default=Revision(0, 0)
        )

    def read(self) -> DataFrame:
        generation, patch_count = self.revision()
        if not generation:
            return self._no_rows()
        df = self.spark.read.schema(
            f"{self.schema}, {DELETED} boolean, {_PATCH} int"
        ).parquet(self._slot(generation).path)
        base_df = df.where(F.col(_PATCH) == 0).select(self.columns)
        if not patch_count:
            return base_df
        changes_df = df.where(F.col(_PATCH).between(1, patch_count))
        latest_df = top_n_per_group(changes_df, self.key, [F.desc(_PATCH)], 1).where(
            ~F.col(DELETED)
        )
        unchanged_df = base_df.join(
            changes_df.select(*self.key), list(self.key), "left_anti"
        )
        return latest_df.select(self.columns).unionByName(unchanged_df)

    def replace(self, df: DataFrame, check: Callable[[], None] = lambda: None) -> int:
        """Overwrite the table. `check` runs after the write and can raise to abort the commit."""
        revision = Revision(self.revision().generation + 1, 0)
        df = self._conformed(df, f"0 AS {_PATCH}")
        row_count = _write(df, self._slot(revision.generation), "overwrite", [_PATCH])
        check()
        self._commit(revision)
        return row_count

    def patch(
        self, changes_df: DataFrame, check: Callable[[], None] = lambda: None
    ) -> int:
        """Write `changes_df` (one row per key, with a `deleted` flag) without rewriting other rows.

        Patches are periodically compacted into a new base snapshot to keep reads cheap.
        """
        generation, patch_count = self.revision()
        if not generation:
            return self.replace(changes_df.where(~F.col(DELETED)), check)
        revision = Revision(generation, patch_count + 1)
        folder = self._slot(generation) / f"{_PATCH}={revision.patches}"
        row_count = _write(self._conformed(changes_df, DELETED), folder, "overwrite")
        check()
        if row_count:
            self._commit(revision)
            if revision.patches >= _MAX_PATCHES:
                self.replace(self.read())
        return row_count

    def _slot(self, generation: int) -> Folder:
        return self.folder / f"slot_{generation % 2}"

    def _commit(self, revision: Revision) -> None:
        self._slot(revision.generation).mark(
            f"{_COMMIT}-{revision.generation}-{revision.patches}"
        )


def _write(
    df: DataFrame,
    folder: Folder,
    mode: str,
    partition_by: Sequence[str] = (),
    partition_overwrite_mode: str = "static",
    compression: str | None = None,
) -> int:
    metrics = Observation()
    writer = df.observe(metrics, F.count("*").alias("rows")).write.mode(mode)
    writer.option("partitionOverwriteMode", partition_overwrite_mode).partitionBy(
        *partition_by
    )
    writer.parquet(folder.path, compression=compression)
    return metrics.get["rows"]
