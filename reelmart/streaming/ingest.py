"""Streaming jobs that ingest landed lines into bronze and monitor the credits load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.cells import cell
from reelmart.functions.times import days_late
from reelmart.session import create_lookup_df
from reelmart.sources.datasets import CREDITS, DATE, LOADED, MAX_WIDTH
from reelmart.sources.folders import Folder, scratch_path
from reelmart.sources.landing import (
    LINES_SCHEMA,
    LandedLines,
    cell_at,
    changed_deliveries,
    parse_manifest,
    split_data_lines,
)
from reelmart.sources.tables import SnapshotTable, Table
from reelmart.streaming.runner import (
    run_available_now,
    dump_stream,
    build_upsert_writer,
    table_stream,
)

_CELLS = [f"cell_{i + 1}" for i in range(MAX_WIDTH)]


def ingest_lines(lines: DataFrame, manifest: DataFrame, root: str) -> DataFrame:
    """Append the data lines of changed files to bronze exactly once and return the table.

    A file must be in `manifest` before its lines arrive. The lines are joined only to a small
    lookup table of file metadata, which avoids a shuffle.
    """
    folder = Folder(lines.sparkSession, root)
    cells_schema = ", ".join(f"{name} string" for name in _CELLS)
    bronze = Table(
        folder / "bronze" / "lines",
        f"file_id bigint, line_no bigint, dataset string, {DATE} date, {cells_schema}",
    )
    changed_files_df = create_lookup_df(
        lines.sparkSession,
        [
            (d.file_id, d.dataset.name, len(d.dataset.columns), d.landed_on)
            for d in changed_deliveries(parse_manifest(manifest))
        ],
        f"file_id bigint, dataset string, width int, {DATE} date",
    )
    cell_exprs = {
        name: F.when(F.col("width") > i, cell_at(i)) for i, name in enumerate(_CELLS)
    }
    df = (
        split_data_lines(lines)
        .join(changed_files_df, "file_id")
        .withColumns(cell_exprs)
    )
    writer = (
        df.select(bronze.columns)
        .writeStream.format("parquet")
        .partitionBy(DATE, "dataset")
    )
    run_available_now(writer.option("path", bronze.folder.path), folder, "ingest_lines")
    return bronze.read()


def monitor_load(
    credits: DataFrame, root: str, window: str = "10 minutes"
) -> DataFrame:
    """Count total, late and missing-ID credit rows per ingestion date and load-time window."""
    folder = Folder(credits.sparkSession, root)
    metrics_table = SnapshotTable(
        folder / "gold" / "load_windows",
        f"window_start timestamp, {DATE} date, row_count bigint, late_rows bigint, "
        "missing_id_rows bigint",
        ["window_start", DATE],
    )
    counts_df = (
        credits.groupBy(F.window(LOADED, window), DATE)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(days_late() > 0).alias("late_rows"),
            F.count_if(cell("tconst").isNull() | cell("nconst").isNull()).alias(
                "missing_id_rows"
            ),
        )
        .withColumn("window_start", F.col("window.start"))
        .select(metrics_table.columns)
    )
    run_available_now(
        build_upsert_writer(counts_df, metrics_table), folder, "monitor_load"
    )
    return metrics_table.read()


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed lines into a new bronze table, skipping unchanged deliveries.

    Returns one row per file and data line, with raw cell values.
    """
    lines = table_stream(spark, data_dir, "landed_lines", LINES_SCHEMA)
    manifest = LandedLines.at(spark, data_dir).manifest
    return ingest_lines(lines, manifest, scratch_path(spark, "stream"))


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all credits through the load monitor and return the counts per ten-minute window.

    A missing window indicates a stalled load. A spike in late rows or missing IDs indicates a
    faulty load.
    """
    return monitor_load(
        dump_stream(spark, data_dir, CREDITS), scratch_path(spark, "stream")
    )
