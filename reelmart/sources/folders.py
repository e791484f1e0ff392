"""Hadoop file system helpers and shared scratch storage for intermediate results."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_MAX_LINE_BYTES = 1 << 20
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class Folder:
    """A local, HDFS or object-store path, accessed with the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, child: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{child}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._file_system.mkdirs(self._location)

    def children(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._location)
        return sorted(entry.getPath().getName() for entry in entries)

    def holds_data(self) -> bool:
        """Return whether the folder has a non-hidden entry. Listing stops at the first match."""
        entries = self._file_system.listStatusIterator(self._location)
        while entries.hasNext():
            if not entries.next().getPath().getName().startswith(("_", ".")):
                return True
        return False

    def mark(self, name: str) -> None:
        """Create an empty marker file. Fails if it already exists."""
        self._file_system.create((self / name)._location, False).close()

    def write_bytes(self, content: bytes) -> None:
        """Write a small file at this path. Fails if it already exists."""
        stream = self._file_system.create(self._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, target: "Folder") -> None:
        """Rename this path within the same file system. Fails if `target` already exists."""
        if target.exists() or not self._file_system.rename(
            self._location, target._location
        ):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def is_file(self) -> bool:
        return self._file_system.isFile(self._location)

    def files(self) -> dict["Folder", int]:
        """Recursively list non-hidden files at or under this path, with their sizes in bytes."""
        file_sizes = {}
        for entry in self._file_system.listStatus(self._location):
            child = Folder(self.spark, entry.getPath().toString())
            if not child.name.startswith(("_", ".")):
                file_sizes |= (
                    child.files() if entry.isDirectory() else {child: entry.getLen()}
                )
        return file_sizes

    def uri(self) -> str:
        """Return the URI-encoded path, matching the encoding of `_metadata.file_path`."""
        return self._location.toUri().toString()

    def first_line(self) -> str | None:
        """Read up to the first line feed, decompressing if needed. An empty file returns None."""
        hadoop = self.spark._jvm.org.apache.hadoop
        codec_factory = hadoop.io.compress.CompressionCodecFactory(
            self._file_system.getConf()
        )
        stream = self._file_system.open(self._location)
        line = hadoop.io.Text()
        try:
            if codec := codec_factory.getCodec(self._location):
                stream = codec.createInputStream(stream)
            bytes_read = hadoop.util.LineReader(stream, b"\n").readLine(
                line, _MAX_LINE_BYTES
            )
        finally:
            stream.close()
        return (
            line.toString().removeprefix("\N{BYTE ORDER MARK}") if bytes_read else None
        )

    def require_only(self, prefix: str) -> None:
        """Raise if the folder contains a non-hidden entry whose name does not start with `prefix`.

        Writers call this before overwriting, so a mistyped root path cannot delete unrelated files.
        """
        allowed_prefixes = (prefix, "_", ".")
        if unexpected := [
            name for name in self.children() if not name.startswith(allowed_prefixes)
        ]:
            raise FileExistsError(
                f"{self.path} holds {unexpected[0]!r}; it is not overwritten"
            )

    def temporary_child(self, prefix: str) -> "Folder":
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = self / f"{prefix}-{uuid4().hex}"
        child.create()
        child._file_system.deleteOnExit(child._location)
        return child

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under `spark.checkpoint.dir`, which lasts as long as the application."""
    return (
        Folder(spark, _get_checkpoint_root(spark))
        .temporary_child(f"reelmart-{purpose}")
        .path
    )


def stash(frame: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize `frame` to shared scratch storage and read it back.

    This truncates the lineage in a way that survives executor loss, and gives downstream joins
    accurate size statistics.
    """
    with Scratch(frame.sparkSession) as scratch:
        return scratch.keep(scratch.stash(frame, *partition_by))


class Scratch:
    """Context manager for temporary tables, which are deleted when the `with` block exits.

    Only folders created by this instance are ever deleted.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, Folder] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self.release(*self._folders)

    def stash(self, frame: DataFrame, *partition_by: str, **options: str) -> DataFrame:
        """Materialize `frame` to a new scratch folder with writer `options` and read it back."""
        folder = Folder(self._spark, scratch_path(self._spark, "stash"))
        writer = frame.write.mode("append").options(**options)
        writer.partitionBy(*partition_by).parquet(folder.path)
        materialized_df = self._spark.read.schema(frame.schema).parquet(folder.path)
        self._folders[materialized_df] = folder
        return materialized_df

    def release(self, *materialized_dfs: DataFrame) -> None:
        """Delete the files backing the given temporary tables, which must not be read again."""
        for folder in map(self._folders.pop, materialized_dfs):
            folder._file_system.delete(folder._location, True)
            folder._file_system.cancelDeleteOnExit(folder._location)

    def keep(self, materialized_df: DataFrame) -> DataFrame:
        """Retain a temporary table beyond the `with` block, until the application exits."""
        del self._folders[materialized_df]
        return materialized_df


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query for the duration of the `with` block.

    A job that materializes each step then needs disk space only for its largest shuffle, rather
    than for all shuffles combined.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelmart-"))
    return sc.getCheckpointDir()
