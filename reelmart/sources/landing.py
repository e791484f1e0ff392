"""Landing zone access for delivered dump files awaiting ingestion.

The manifest has one row per delivery, so only a few rows a day regardless of file size. Jobs collect
this metadata and the headers of candidate files to the driver; all other lines stay in Spark.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.functions.times import to_utc_date, utc_midnight
from reelmart.session import create_lookup_df
from reelmart.sources.datasets import DATASETS, DATE, Dataset, Layout
from reelmart.sources.folders import Folder
from reelmart.sources.text_files import numbered_lines

log = logging.getLogger(__name__)

ZIPPED_BYTES_PER_TASK = 32 << 20

MANIFEST_SCHEMA = "file_id bigint, dataset string, file_path string, modified_at timestamp, landed_at timestamp"
LINES_SCHEMA = "file_id bigint, line_no bigint, line_text string"


@dataclass(frozen=True)
class Delivery:
    """A landed file of a known dataset. `file_date` is the publisher's timestamp in epoch micros."""

    file_id: int
    dataset: Dataset
    path: str
    file_date: int
    landed_on: date


class Landing(ABC):
    """Base class for reading the deliveries listed in a manifest."""

    def __init__(self, manifest: DataFrame):
        self.manifest = manifest
        self.spark = manifest.sparkSession

    @abstractmethod
    def header(self, delivery: Delivery) -> str | None:
        """Return the first line of a file, or None if there is none."""

    @abstractmethod
    def lines_of(self, deliveries: Sequence[Delivery]) -> DataFrame:
        """Return all lines of the given files as `file_id`, `line_no` and `line_text`."""

    @cached_property
    def deliveries(self) -> list[Delivery]:
        """The deliveries of known datasets, in arrival order."""
        return parse_manifest(self.manifest)

    def days(self) -> list[date]:
        """Return the distinct UTC landing dates in ascending order."""
        dates_df = self.manifest.select(to_utc_date("landed_at")).distinct()
        return sorted(day for (day,) in dates_df.collect())

    def last_of_each_day(self, day: date | None = None) -> list[Delivery]:
        """Return the last accepted delivery per dataset and landing date, only for `day` if given."""
        latest = {}
        for delivery in reversed(self.deliveries):
            key = (delivery.dataset, delivery.landed_on)
            if (
                day in (None, delivery.landed_on)
                and key not in latest
                and self.accepts(delivery)
            ):
                latest[key] = delivery
        return list(latest.values())

    def newest(self, deliveries: Iterable[Delivery]) -> Delivery | None:
        """Return the accepted delivery with the latest file date, taking the first on a tie."""
        newest_first = sorted(deliveries, key=lambda d: -d.file_date)
        return next(filter(self.accepts, newest_first), None)

    def accepts(self, delivery: Delivery) -> bool:
        """Return whether a file can be loaded. Positional column mapping accepts every file."""
        return True

    def layout(self, delivery: Delivery) -> Layout:
        """Return the layout used to parse a file's lines into rows."""
        return delivery.dataset.by_position(self.header(delivery))

    def rows(
        self,
        dataset: Dataset,
        deliveries: Sequence[Delivery],
        fill_value: str | None = None,
    ) -> DataFrame:
        """Parse one or more files into the source columns, `file_id` and `ingestion_date`.

        Lines are split on tabs only, and cells are not trimmed. Extra cells are dropped, empty or
        missing cells become `fill_value`, and columns missing from the file are null. Headers and
        lines containing only spaces and tabs are skipped.
        """
        layouts = {d: self.layout(d) for d in deliveries}
        text = F.col("line_text")
        crlf = _lookup_by_file({d: layout.crlf for d, layout in layouts.items()})
        header_error = F.raise_error("the parts of a dump differ in their first lines")
        line = (
            F.when(
                F.col("line_no") == 1,
                F.when(~self._same_header(deliveries, crlf), header_error),
            )
            .when(crlf & text.endswith("\r"), F.left(text, F.length(text) - 1))
            .otherwise(text)
        )
        max_position = max(
            pos or 0 for layout in layouts.values() for pos in layout.places
        )
        df = self.lines_of(deliveries).where(_has_data(line))
        df = df.select("file_id", F.split(line, "\t", max_position + 2).alias("cells"))

        def extract_column(index: int) -> Column:
            pos = _lookup_by_file(
                {d: layout.places[index] for d, layout in layouts.items()}
            )
            return F.when(
                pos.isNotNull(), F.coalesce(cell_at(pos.cast("int")), F.lit(fill_value))
            )

        return df.select(
            *(
                extract_column(index).alias(name)
                for index, name in enumerate(dataset.columns)
            ),
            "file_id",
            _lookup_by_file({d: d.landed_on for d in deliveries}).alias(DATE),
        )

    def _same_header(self, deliveries: Sequence[Delivery], crlf: Column) -> Column:
        """Check that a part file's header matches its dump's in everything the layout depends on."""
        return F.col("line_text").endswith("\r") == crlf


class LandedFiles(Landing):
    """Deliveries stored as gzipped TSV files at the manifest's `file_path`.

    A path may also be a directory of part files that each start with the header.
    """

    def __init__(self, manifest: DataFrame):
        super().__init__(manifest)
        self._listings: dict[Delivery, dict[Folder, int]] = {}

    @classmethod
    def scan(cls, spark: SparkSession, landing_dir: str, today: date) -> "LandedFiles":
        """Build a manifest of the dumps under `landing_dir` without opening them.

        A dump is a file named `*.tsv.gz`, or a directory of that name with gzipped part files. The
        name identifies the dataset and the latest modification time is the file date. The landing
        date comes from the nearest `YYYY-MM-DD` parent directory and defaults to `today`.
        """
        decoded_path = F.url_decode(F.replace(F.col("path"), F.lit("+"), F.lit("%2B")))
        dumps_df = (
            spark.read.format("binaryFile")
            .options(pathGlobFilter="*.gz", recursiveFileLookup=True)
            .load(landing_dir)
            .groupBy(
                F.regexp_extract(decoded_path, r"(.*?\.tsv\.gz)(/|$)", 1).alias(
                    "file_path"
                )
            )
            .agg(
                F.max("modificationTime").alias("modified_at"),
                F.sum("length").alias("size"),
            )
            .where(F.col("file_path") != "")
        )
        file_name = F.substring_index("file_path", "/", -1)
        dataset_cases = (
            F.when(file_name == ds.file_name, ds.name) for ds in DATASETS.values()
        )
        path_date = F.regexp_extract("file_path", r".*/(\d{4}-\d\d-\d\d)/", 1).try_cast(
            "date"
        )
        midnight = utc_midnight(F.coalesce(path_date, F.lit(today)))
        day_window = Window.partitionBy(file_name, midnight).orderBy(
            "modified_at", "file_path"
        )
        landed_at = F.timestamp_micros(
            F.unix_micros(midnight) + F.row_number().over(day_window)
        )
        return cls(
            dumps_df.select(
                F.xxhash64("file_path", "modified_at", "size").alias("file_id"),
                F.coalesce(*dataset_cases, file_name).alias("dataset"),
                "file_path",
                "modified_at",
                landed_at.alias("landed_at"),
            )
        )

    def header(self, delivery: Delivery) -> str | None:
        parts = sorted(self._parts(delivery), key=lambda part: part.path)
        return next(
            (line for line in map(Folder.first_line, parts) if line is not None), None
        )

    def lines_of(self, deliveries: Sequence[Delivery]) -> DataFrame:
        """Read all lines, repartitioning large single-file dumps because gzip is not splittable."""
        parts = {d: self._parts(d) for d in deliveries}
        lines = numbered_lines(self.spark, [d.path for d in deliveries])
        if len(deliveries) == 1:
            lines = lines.withColumn(
                "file_id", F.lit(deliveries[0].file_id).cast("long")
            )
        else:
            id_lookup = [
                (part.uri(), d.file_id) for d in deliveries for part in parts[d]
            ]
            id_lookup = create_lookup_df(
                self.spark, id_lookup, "file_uri string, file_id bigint"
            )
            unlisted_error = F.raise_error(
                F.concat("file_uri", F.lit(" arrived during the load"))
            )
            lines = lines.join(id_lookup, "file_uri", "left")
            lines = lines.withColumn("file_id", F.coalesce("file_id", unlisted_error))
        lines = lines.select("file_id", "line_no", "line_text")
        task_counts = [
            sum(sizes.values()) // ZIPPED_BYTES_PER_TASK for sizes in parts.values()
        ]
        needs_repartition = any(
            len(sizes) == 1 < n for sizes, n in zip(parts.values(), task_counts)
        )
        return lines.repartition(sum(task_counts)) if needs_repartition else lines

    def _parts(self, delivery: Delivery) -> dict[Folder, int]:
        if delivery not in self._listings:
            files = Folder(self.spark, delivery.path).files()
            self._listings[delivery] = {
                part: size for part, size in files.items() if size
            }
        return self._listings[delivery]


class LandedLines(Landing):
    """Deliveries decompressed on arrival into a single table of numbered lines."""

    def __init__(self, manifest: DataFrame, lines: DataFrame):
        super().__init__(manifest)
        self.lines = lines

    @classmethod
    def at(
        cls, spark: SparkSession, data_dir: str, zone: str = "landed"
    ) -> "LandedLines":
        """Load the `<zone>_files.parquet` and `<zone>_lines.parquet` tables from `data_dir`."""
        return cls(
            spark.read.schema(MANIFEST_SCHEMA).parquet(
                f"{data_dir}/{zone}_files.parquet"
            ),
            spark.read.schema(LINES_SCHEMA).parquet(f"{data_dir}/{zone}_lines.parquet"),
        )

    def header(self, delivery: Delivery) -> str | None:
        return self._headers.get(delivery.file_id)

    def lines_of(self, deliveries: Sequence[Delivery]) -> DataFrame:
        return self.lines.where(F.col("file_id").isin([d.file_id for d in deliveries]))

    @cached_property
    def _headers(self) -> dict[int, str]:
        headers_df = self.lines_of(self.deliveries).where(F.col("line_no") == 1)
        return dict(headers_df.select("file_id", "line_text").collect())


class ByHeader(Landing):
    """Landing zone wrapper that maps columns by header name instead of by position.

    This tolerates reordered, missing and extra columns. A file whose header is rejected is skipped
    with a warning and treated as not delivered.
    """

    def __init__(self, landing: Landing):
        super().__init__(landing.manifest)
        self._landing = landing

    @property
    def deliveries(self) -> list[Delivery]:
        return self._landing.deliveries

    def header(self, delivery: Delivery) -> str | None:
        return self._landing.header(delivery)

    def lines_of(self, deliveries: Sequence[Delivery]) -> DataFrame:
        return self._landing.lines_of(deliveries)

    def accepts(self, delivery: Delivery) -> bool:
        layout = self.layout(delivery)
        if layout.refusal:
            log.warning(
                "%s is passed over: its header %s", delivery.path, layout.refusal
            )
        elif layout.unknown:
            log.warning(
                "%s: unknown columns are dropped: %s", delivery.path, layout.unknown
            )
        return not layout.refusal

    def layout(self, delivery: Delivery) -> Layout:
        return delivery.dataset.by_name(self.header(delivery))

    def _same_header(self, deliveries: Sequence[Delivery], crlf: Column) -> Column:
        return F.col("line_text") == _lookup_by_file(
            {d: self.header(d) for d in deliveries}
        )


def is_known_dataset() -> Column:
    """Check whether a manifest row belongs to one of the four known datasets."""
    return F.col("dataset").isin(*DATASETS)


def dataset_property(getter: Callable[[Dataset], object]) -> Column:
    """Return a property of a manifest row's dataset, or null for an unknown dataset."""
    dataset_col = F.col("dataset")
    return F.coalesce(
        *(F.when(dataset_col == name, getter(ds)) for name, ds in DATASETS.items())
    )


def changed_deliveries(
    deliveries: Iterable[Delivery],
    is_accepted: Callable[[Delivery], bool] = lambda _: True,
) -> list[Delivery]:
    """Return the accepted deliveries that advance their dataset's latest accepted file date."""
    changed, latest_dates = [], {}
    for d in deliveries:
        is_new = d.dataset not in latest_dates or d.file_date > latest_dates[d.dataset]
        if is_new and is_accepted(d):
            changed.append(d)
            latest_dates[d.dataset] = d.file_date
    return changed


def parse_manifest(manifest: DataFrame) -> list[Delivery]:
    """Collect the manifest rows of known datasets as `Delivery` objects, in arrival order."""
    files_df = manifest.where(is_known_dataset()).select(
        F.unix_micros("landed_at"),
        "file_id",
        "dataset",
        "file_path",
        F.unix_micros("modified_at"),
        to_utc_date("landed_at"),
    )
    sorted_rows = sorted(files_df.collect())
    return [
        Delivery(file_id, DATASETS[name], *rest)
        for _, file_id, name, *rest in sorted_rows
    ]


def is_data_line() -> Column:
    """Check that a numbered line is neither the header nor blank (only spaces and tabs)."""
    return (F.col("line_no") != 1) & _has_data(F.col("line_text"))


def split_data_lines(lines: DataFrame) -> DataFrame:
    """Filter to data lines and split their text on tabs into a `cells` array."""
    cells = F.split("line_text", "\t").alias("cells")
    return lines.where(is_data_line()).select("file_id", "line_no", cells)


def cell_at(index: Column | int) -> Column:
    """Return the element of `cells` at a zero-based index, or null if it is empty or missing."""
    return F.nullif(F.get("cells", index), F.lit(""))


def _has_data(line: Column) -> Column:
    return line.rlike("[^ \t]")


def _lookup_by_file(values: Mapping[Delivery, object]) -> Column:
    """Look up a value by `file_id`, using a literal in the common case that all values are equal."""
    first, *others = values.values()
    if all(other == first for other in others):
        return F.lit(first)
    file_ids = F.lit([d.file_id for d in values]).cast("array<bigint>")
    return F.map_from_arrays(file_ids, F.lit([first, *others]))[F.col("file_id")]
