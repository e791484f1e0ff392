"""Ingestion from the landing zone into bronze tables, with all source columns stored as strings."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.cells import MISSING_TOKEN
from reelmart.operators.ranking import top_n_per_group
from reelmart.operators.sampling import Sample
from reelmart.plans.steps import Steps, failures_logged
from reelmart.session import create_local_df, union_all
from reelmart.sources.datasets import DATASETS, DATE, LOADED, Dataset
from reelmart.sources.dumps import Dumps
from reelmart.sources.folders import Folder, scratch_path
from reelmart.sources.landing import (
    ByHeader,
    Delivery,
    LandedLines,
    Landing,
    changed_deliveries,
    is_known_dataset,
)
from reelmart.sources.tables import LogTable, PartitionedTable, Table
from reelmart.sources.warehouse import CurrentWarehouse, DatedWarehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestCounts:
    """Counts of rows read from source files and found in their partitions, also by file path."""

    rows_read: int
    rows_written: int
    rows_per_file: Mapping[str, int] = field(default_factory=dict, compare=False)


class LoadLedger(LogTable):
    """Control table of loaded files that persists each dataset's high-water mark between runs."""

    def __init__(self, root: Folder, name: str = "loaded_files"):
        schema = f"file_id bigint, dataset string, file_date bigint, {DATE} date"
        super().__init__(root / "control" / name, schema)

    def newer(self, deliveries: Sequence[Delivery]) -> list[Delivery]:
        """Return the deliveries whose file date is later than any loaded for their dataset."""
        watermarks = dict(self.read().groupBy("dataset").max("file_date").collect())
        return [
            d
            for d in deliveries
            if d.dataset.name not in watermarks
            or d.file_date > watermarks[d.dataset.name]
        ]

    def record(self, deliveries: Sequence[Delivery]) -> None:
        """Mark files as loaded. Call this last so an interrupted load is retried on the next run."""
        rows = [
            (d.file_id, d.dataset.name, d.file_date, d.landed_on) for d in deliveries
        ]
        if rows:
            self.append(create_local_df(self.spark, rows, self.schema).coalesce(1))


def ingest_dumps(
    warehouse: DatedWarehouse,
    landing: Landing,
    day: date | None = None,
    *,
    incremental: bool = False,
    sample: Sample | None = None,
    steps: Steps | None = None,
) -> dict[str, IngestCounts]:
    """Load each dataset's last file of `day` (default: every day) into that day's bronze partition.

    An incremental load preserves other partitions; a full load overwrites the table. A dataset with
    no files is skipped with a warning. If `sample` is given, only sampled rows are written.
    """
    warehouse.create("bronze", "silver", "gold")
    deliveries = landing.last_of_each_day(day)

    def ingest(dataset: Dataset) -> IngestCounts:
        table = warehouse.bronze[dataset.name]
        files = _filter_deliveries(dataset, deliveries)
        if not files:
            log.warning("%s: no file landed, nothing written", dataset.name)
            return IngestCounts(0, 0)
        write = table.replace_partitions if incremental else table.replace
        df = landing.rows(dataset, files)
        rows_read = write(
            _with_load_timestamp(sample.draw(df, dataset.columns) if sample else df)
        )
        rows_per_date = (
            table.count_partitions([d.landed_on for d in files]) if rows_read else {}
        )
        rows_per_file = {d.path: rows_per_date.get(d.landed_on, 0) for d in files}
        counts = IngestCounts(rows_read, sum(rows_per_file.values()), rows_per_file)
        log.info("%s: %s", dataset.name, counts)
        return counts

    tasks = {name: partial(ingest, dataset) for name, dataset in DATASETS.items()}
    return (steps or Steps(warehouse.spark)).run("bronze", tasks)


def reload_dumps(
    warehouse: CurrentWarehouse,
    landing: Landing,
    until: date | None = None,
    *,
    only_changed: bool = False,
) -> dict[str, int]:
    """Overwrite each bronze table with its dataset's latest file that landed on or before `until`.

    Columns are mapped by header name, and files with an invalid header are skipped. Missing values
    are stored as `MISSING_TOKEN` and missing columns as null. A table with no file is truncated.
    With `only_changed`, a table is modified only if its file date is new. Returns the row count of
    each reloaded table.
    """
    deliveries = [d for d in landing.deliveries if not until or d.landed_on <= until]
    return reload_from(warehouse, landing, deliveries, only_changed=only_changed)


def reload_from(
    warehouse: CurrentWarehouse,
    landing: Landing,
    deliveries: Sequence[Delivery],
    *,
    only_changed: bool = False,
) -> dict[str, int]:
    """Reload bronze like `reload_dumps`, considering only the given deliveries."""
    warehouse.create("bronze")
    landing, ledger, loaded_files = ByHeader(landing), LoadLedger(warehouse.root), []
    if only_changed:
        deliveries = ledger.newer(deliveries)

    def reload(dataset: Dataset) -> int | None:
        if latest_file := landing.newest(_filter_deliveries(dataset, deliveries)):
            loaded_files.append(latest_file)
            df = landing.rows(dataset, [latest_file], MISSING_TOKEN)
        elif only_changed:
            return None
        else:
            df = create_local_df(warehouse.spark, [], dataset.text_schema)
        return warehouse.bronze[dataset.name].replace(_with_load_timestamp(df))

    tasks = {name: partial(reload, dataset) for name, dataset in DATASETS.items()}
    with failures_logged(warehouse.error_log, "reload_bronze"):
        results = Steps(warehouse.spark).run("bronze", tasks)
        ledger.record(loaded_files)
    counts = {
        name: row_count for name, row_count in results.items() if row_count is not None
    }
    log.info("bronze tables reloaded: %s", counts)
    return counts


class DeliveryArchive:
    """Bronze archive of every changed file, for sources that often redeliver the same file."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.ledger = LoadLedger(Folder(spark, root))
        self.bronze = {
            name: PartitionedTable(
                Folder(spark, root) / "bronze" / name,
                f"{dataset.bronze_schema}, file_id bigint",
                partition_by=[DATE, "file_id"],
            )
            for name, dataset in DATASETS.items()
        }

    def load_changed(self, landing: Landing) -> DataFrame:
        """Load files with a new file date and return `action` and `rows_loaded` for every file."""
        deliveries = changed_deliveries(
            self.ledger.newer(landing.deliveries), landing.accepts
        )

        def load(dataset: Dataset) -> int:
            df = landing.rows(dataset, _filter_deliveries(dataset, deliveries))
            return self.bronze[dataset.name].replace_partitions(
                _with_load_timestamp(df)
            )

        tasks = {d.dataset.name: partial(load, d.dataset) for d in deliveries}
        Steps(self.spark).run("bronze", tasks)
        self.ledger.record(deliveries)

        is_loaded = F.col("file_id").isin([d.file_id for d in deliveries])
        bronze_df = union_all(
            [table.read().select("file_id") for table in self.bronze.values()]
        )
        action = (
            F.when(is_loaded, "loaded")
            .when(is_known_dataset(), "skipped")
            .otherwise("ignored")
        )
        return landing.manifest.join(
            bronze_df.where(is_loaded).groupBy("file_id").count(), "file_id", "left"
        ).select(
            "file_id",
            "dataset",
            action.alias("action"),
            F.coalesce("count", F.lit(0)).alias("rows_loaded"),
        )

    def dumps(self) -> Dumps:
        """Return the archive as raw tables, using the latest file loaded each day as its dump."""
        latest_df = top_n_per_group(
            self.ledger.read(), ["dataset", DATE], [F.desc("file_date")], 1
        )
        return Dumps(
            lambda dataset: self.bronze[dataset.name]
            .read()
            .join(latest_df, "file_id", "left_semi")
            .drop("file_id")
        )


def skip_unchanged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the changed deliveries into a new archive and return each file's load status.

    Publishers redeliver files, and loading one twice would duplicate its rows. A file is `loaded`
    if its date is the latest so far for its dataset, `skipped` if not, and `ignored` if the
    dataset is unknown.
    """
    archive = DeliveryArchive(spark, scratch_path(spark, "archive"))
    return archive.load_changed(LandedLines.at(spark, data_dir))


def ingest_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the changed deliveries in the `drifted` zone, handling schema drift between files.

    Columns are mapped by header name, and missing columns are null. A rejected file does not count
    as delivered, so a corrected version is loaded even if it has the same file date.
    Returns the stored rows: dataset, file_id, ingestion_date and the values in schema order.
    """
    archive = DeliveryArchive(spark, scratch_path(spark, "archive"))
    archive.load_changed(ByHeader(LandedLines.at(spark, data_dir, "drifted")))
    return union_dataset_tables(archive.bronze, "file_id", DATE)


def union_dataset_tables(tables: Mapping[str, Table], *columns: str) -> DataFrame:
    """Union the dataset tables into a common schema: `dataset`, `columns`, and `cell_1` onwards."""
    return union_all(
        [
            tables[name]
            .read()
            .select(F.lit(name).alias("dataset"), *columns, *dataset.numbered_cells())
            for name, dataset in DATASETS.items()
        ]
    )


def _filter_deliveries(
    dataset: Dataset, deliveries: Sequence[Delivery]
) -> list[Delivery]:
    return [d for d in deliveries if d.dataset == dataset]


def _with_load_timestamp(df: DataFrame) -> DataFrame:
    return df.withColumn(LOADED, F.current_timestamp())
