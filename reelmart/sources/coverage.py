"""Input file tracking for incremental loads, so derived tables reprocess only changed dates."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.session import union_all
from reelmart.sources.datasets import DATE, Dataset
from reelmart.sources.dumps import StoredDumps, dump_dates
from reelmart.sources.folders import Folder, Scratch
from reelmart.sources.tables import SnapshotTable

# Fields of Spark's `_metadata` column that together identify a file version.
_FILE_METADATA_COLUMNS = ["file_path", "file_size", "file_modification_time"]


class Coverage:
    """Tracks processed raw files and the ingestion dates they contain."""

    def __init__(self, folder: Folder):
        self._table = SnapshotTable(
            folder,
            f"file_path string, file_size bigint, file_modification_time timestamp, {DATE} date",
        )

    @contextmanager
    def changed_dates(
        self, dumps: StoredDumps, *datasets: Dataset
    ) -> Iterator[list[date]]:
        """Yield all dates, however old, affected by new, modified or deleted files.

        Processed files are listed but not opened. The others are recorded as processed only when
        the `with` block succeeds, so an interrupted update is retried on the next run.
        """
        processed_df = self._table.read()
        with Scratch(processed_df.sparkSession) as scratch:
            files_df = scratch.stash(
                union_all([_list_files(dumps, ds) for ds in datasets])
            )
            new_files_df = files_df.join(
                processed_df, _FILE_METADATA_COLUMNS, "left_anti"
            )
            paths = dict(
                new_files_df.groupBy("dataset")
                .agg(F.collect_list("file_path"))
                .collect()
            )
            file_date_dfs = [
                _dates_in_files(dumps[ds], paths.get(ds.name, [])) for ds in datasets
            ]
            added_df = scratch.stash(
                new_files_df.join(union_all(file_date_dfs), "file_path", "left").select(
                    *_FILE_METADATA_COLUMNS, DATE
                )
            )
            changes_df = added_df.unionByName(
                processed_df.join(files_df, _FILE_METADATA_COLUMNS, "left_anti")
            )
            dates = dump_dates(changes_df.dropna(subset=DATE))
            yield dates
            if dates or paths:
                self._table.replace(
                    added_df.unionByName(
                        processed_df.join(files_df, _FILE_METADATA_COLUMNS, "left_semi")
                    )
                )


def _list_files(dumps: StoredDumps, dataset: Dataset) -> DataFrame:
    folder = dumps.folder(dataset)
    files_df = folder.spark.read.format("binaryFile").load(
        folder.path, recursiveFileLookup=True
    )
    return files_df.select(
        F.lit(dataset.name).alias("dataset"),
        *(f"_metadata.{name}" for name in _FILE_METADATA_COLUMNS),
    )


def _dates_in_files(raw: DataFrame, paths: list[str]) -> DataFrame:
    file_dates_df = raw.select("_metadata.file_path", DATE)
    return file_dates_df.where(F.col("file_path").isin(paths)).distinct()
