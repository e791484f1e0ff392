"""Text file I/O for the warehouse: reading TSV dumps and writing CSV exports."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from reelmart.sources.folders import Folder

# The lower 33 bits of `monotonically_increasing_id` hold the row's offset within its partition.
_ROW_OFFSET_MASK = (1 << 33) - 1

# RFC 4180 quoting for spreadsheet compatibility: quotes are doubled and backslashes are literal.
_EXPORT_FORMAT = {
    "header": True,
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def numbered_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the given files or directories in one scan as `file_uri`, `line_no` and `line_text`.

    LF is the only line separator. Each file is read as its own partition, so the row offset gives
    the line number and headers can be identified by position rather than by content.
    """
    reader = _create_file_per_task_session(spark).read.options(
        lineSep="\n", recursiveFileLookup=True
    )
    lines = reader.text(list(paths)).select(
        "_metadata.file_path",
        F.monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK) + 1,
        "value",
    )
    # The union binds the scan to the caller's session, so downstream planning uses its config.
    return spark.sql("SELECT '' file_uri, 0L line_no, '' line_text WHERE false").union(
        lines
    )


@lru_cache(1)
def _create_file_per_task_session(spark: SparkSession) -> SparkSession:
    """Create a separate session whose scans read exactly one whole file per task."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1t")
    session.conf.set("spark.sql.files.openCostInBytes", "1t")
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session


@dataclass(frozen=True)
class CsvExport:
    """Metadata of a completed CSV export."""

    path: str
    schema: StructType
    rows: int
    has_line_breaks: bool

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the export with its schema. Files are splittable unless a value spans lines."""
        reader = spark.read.schema(self.schema).options(**_EXPORT_FORMAT)
        return reader.csv(self.path, multiLine=self.has_line_breaks)


def flatten_arrays(df: DataFrame) -> DataFrame:
    """Convert every array column to a comma-separated string."""
    array_cols = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    return df.withColumns({name: F.array_join(name, ",") for name in array_cols})


def export_csv(
    df: DataFrame, export_dir: Folder, name: str, *, single_file: bool = True
) -> CsvExport:
    """Write `df` to `<export_dir>/<name>.csv/`, with a header even if it has no rows.

    Overwrites any existing export of that name. A single file must be written by a single task;
    repartitioning first keeps the upstream stages parallel. Disable `single_file` for exports too
    large for a spreadsheet.
    """
    target = export_dir / f"{name}.csv"
    target.require_only("part-")
    flat_df = flatten_arrays(df)
    metrics = Observation()
    string_cols = [column for column, dtype in flat_df.dtypes if dtype == "string"]
    output_df = (flat_df.repartition(1) if single_file else flat_df).observe(
        metrics,
        F.count("*").alias("rows"),
        F.count_if(F.concat_ws("", *string_cols).contains("\n")).alias("broken"),
    )
    output_df.write.mode("overwrite").options(**_EXPORT_FORMAT).csv(target.path)
    return CsvExport(
        target.path, flat_df.schema, metrics.get["rows"], metrics.get["broken"] > 0
    )
