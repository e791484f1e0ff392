"""Readers for the raw tables, and helpers for selecting dumps by date.

Library-wide convention: a DataFrame with an `ingestion_date` column holds multiple dumps, which
jobs process independently; a DataFrame without that column is a single dump.
"""

from collections.abc import Callable
from datetime import date
from functools import cache, cached_property
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.cells import cell
from reelmart.sources.datasets import (
    CREDITS,
    DATASETS,
    DATE,
    PEOPLE,
    RATINGS,
    TITLES,
    Dataset,
)
from reelmart.sources.folders import Folder
from reelmart.sources.tables import PartitionedTable


class Dumps:
    """The four raw tables, loaded lazily so that a job accesses only those it needs."""

    def __init__(self, reader: Callable[[Dataset], DataFrame]):
        self._read = cache(reader)
        self._opening = {name: Lock() for name in DATASETS}

    @staticmethod
    def at(spark: SparkSession, data_dir: str) -> "StoredDumps":
        """Return the tables stored at `<data_dir>/<dataset>.parquet`, each a file or a folder."""
        return StoredDumps(Folder(spark, data_dir))

    def __getitem__(self, dataset: Dataset) -> DataFrame:
        with self._opening[dataset.name]:
            return self._read(dataset)

    @property
    def titles(self) -> DataFrame:
        return self[TITLES]

    @property
    def ratings(self) -> DataFrame:
        return self[RATINGS]

    @property
    def credits(self) -> DataFrame:
        return self[CREDITS]

    @property
    def people(self) -> DataFrame:
        return self[PEOPLE]

    @cached_property
    def title_dates(self) -> list[date]:
        """The dates that have a title dump, oldest first."""
        return self.dates(TITLES)

    def dates(self, dataset: Dataset) -> list[date]:
        """Return a table's distinct ingestion dates, oldest first."""
        return dump_dates(self[dataset])

    def where(self, condition: Column) -> "Dumps":
        """Apply the same filter to every table."""
        return Dumps(lambda dataset: self[dataset].where(condition))

    def on_title_dates(self) -> "Dumps":
        """Filter to dates with a title dump, skipping most of the more frequent ratings dumps."""
        return self.where(F.col(DATE).isin(self.title_dates))

    def on(self, day: date | None) -> "Dumps":
        """Select each table's dump for the given date."""
        return Dumps(lambda dataset: self._dump(dataset, day))

    def latest(self) -> "Dumps":
        """Select each table's latest dump. Dates may differ between tables."""
        return Dumps(lambda dataset: self._dump(dataset, self.latest_date(dataset)))

    def latest_date(self, dataset: Dataset) -> date | None:
        """Return a table's latest date with rows. As a literal, it enables predicate pushdown."""
        return self[dataset].agg(F.max(DATE)).collect()[0][0]

    def _dump(self, dataset: Dataset, day: date | None) -> DataFrame:
        return single_dump(self[dataset], day)


class StoredDumps(Dumps):
    """Raw tables stored as Parquet in a data folder.

    For date-partitioned tables, dates come from the partition folder names, and a single dump is
    read without listing or opening the other partitions.
    """

    def __init__(self, root: Folder):
        super().__init__(lambda dataset: self._scan(dataset, self.folder(dataset)))
        self._root = root

    def folder(self, dataset: Dataset) -> Folder:
        """Return a table's storage location."""
        return self._root / f"{dataset.name}.parquet"

    def dates(self, dataset: Dataset) -> list[date]:
        if not (days := self._partitions(dataset)):
            return super().dates(dataset)
        return [day for day in days if self._partition(dataset, day).holds_data()]

    def latest_date(self, dataset: Dataset) -> date | None:
        if not (days := self._partitions(dataset)):
            return super().latest_date(dataset)
        return next(
            (day for day in reversed(days) if not self._dump(dataset, day).isEmpty()),
            None,
        )

    def _dump(self, dataset: Dataset, day: date | None) -> DataFrame:
        partition = self._partition(dataset, day)
        if not partition.exists():
            return super()._dump(dataset, day)
        return single_dump(
            self._scan(dataset, partition, basePath=self.folder(dataset).path), day
        )

    def _partition(self, dataset: Dataset, day: date | None) -> Folder:
        return self.folder(dataset) / f"{DATE}={day}"

    def _partitions(self, dataset: Dataset) -> list[date]:
        table = PartitionedTable(self.folder(dataset), dataset.bronze_schema)
        return list(map(date.fromisoformat, table.partitions()))

    def _scan(self, dataset: Dataset, folder: Folder, **options: str) -> DataFrame:
        return folder.spark.read.load(
            folder.path, "parquet", dataset.bronze_schema, **options
        )


def dump_dates(df: DataFrame) -> list[date]:
    """Collect the distinct ingestion dates, oldest first: at most one value per calendar day."""
    return sorted(row[DATE] for row in df.select(DATE).distinct().collect())


def single_dump(df: DataFrame, day: date | None) -> DataFrame:
    """Filter to one ingestion date and drop the date column. Returns no rows if `day` is None."""
    return df.where(F.col(DATE) == F.lit(day)).drop(DATE)


def per_dump_key(df: DataFrame, *columns: str | Column) -> list:
    """Return `columns` plus the ingestion date column if present, to scope a key to each dump."""
    return [*columns, DATE] if DATE in df.columns else list(columns)


def read_cells(raw: DataFrame, *columns: str, **aliases: str) -> DataFrame:
    """Select trimmed source columns with missing values as null. Alias with `new_name="source"`."""
    mapping = {**{name: name for name in columns}, **aliases}
    return raw.select(
        per_dump_key(raw, *(cell(old).alias(new) for new, old in mapping.items()))
    )
