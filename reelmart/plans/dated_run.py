"""Entry point of the date-partitioned pipeline: load a day's files into bronze, silver and gold."""

import logging
import time
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.sampling import Sample
from reelmart.plans.bronze import ingest_dumps
from reelmart.plans.dated_gold import (
    SAMPLE_ROWS,
    build_gold,
    buildable_dates,
    publish_gold,
)
from reelmart.plans.dated_silver import build_silver
from reelmart.plans.steps import RunJournal, Steps, failures_logged
from reelmart.plans.strict_silver import DIRECTOR
from reelmart.session import union_all
from reelmart.sources.datasets import DATASETS, DATE
from reelmart.sources.dumps import Dumps
from reelmart.sources.folders import scratch_path
from reelmart.sources.landing import Landing
from reelmart.sources.warehouse import DatedWarehouse

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class RunOptions:
    """Configuration for a pipeline run.

    `layer` is bronze, silver, gold or all. An `incremental` run overwrites only the process date's
    partition; a full run overwrites all of bronze and silver. If `date_filter` is false, silver
    processes every bronze date instead of just the process date. `split_exports` writes each CSV
    export as multiple part files in parallel. If `sample` is set, only sampled lines are loaded.
    """

    process_date: date
    layer: str = "all"
    incremental: bool = False
    date_filter: bool = True
    split_exports: bool = False
    sample: Sample | None = None

    def __post_init__(self) -> None:
        if self.layer not in (*LAYERS, "all"):
            raise ValueError(f"unknown layer {self.layer!r}")

    @property
    def layers(self) -> tuple[str, ...]:
        return LAYERS if self.layer == "all" else (self.layer,)

    @property
    def label(self) -> str:
        """Run label derived from the options. A run can only resume one with the same label."""
        mode = "incremental" if self.incremental else "full"
        scope = "one-date" if self.date_filter else "all-dates"
        sample_suffix = (
            f"_sample-{self.sample.fraction}-{self.sample.seed}" if self.sample else ""
        )
        return f"{self.process_date}_{self.layer}_{mode}_{scope}{sample_suffix}"


@dataclass
class RunReport:
    """Rows written per layer and table, sample rows, and a director credit count as a sanity check.

    A resumed run reports only the steps it executed.
    """

    rows_written: dict[str, dict[str, int]] = field(default_factory=dict)
    samples: dict[str, list[Row]] = field(default_factory=dict)
    director_credits: int | None = None
    seconds: float = 0.0


def run_layers(
    warehouse: DatedWarehouse,
    options: RunOptions,
    landing: Landing | None = None,
    *,
    resume: bool = True,
    workers: int = 6,
) -> RunReport:
    """Run the selected layers, each reading the previous layer's tables. Bronze requires `landing`.

    Failures are appended to the error log and re-raised. A retry resumes after the last table
    written, unless `resume` is false. Files redelivered since the failed attempt are reloaded, and
    all downstream layers are rebuilt. Up to `workers` tables are written concurrently.
    """
    start_time, report = time.monotonic(), RunReport()
    day = options.process_date
    incremental = options.incremental
    runs_folder = warehouse.root / "control" / "runs"

    with failures_logged(warehouse.error_log, "run_layers"):
        inputs = (
            _bronze_inputs(landing, day)
            if landing and "bronze" in options.layers
            else {}
        )
        journal = RunJournal.open(
            runs_folder, options.label, resume=resume, inputs=inputs
        )
        steps = Steps(warehouse.spark, journal, workers)
        if "bronze" in options.layers and not journal.has("bronze"):
            if landing is None:
                raise ValueError("the bronze layer needs a landing zone")
            counts = ingest_dumps(
                warehouse,
                landing,
                day,
                incremental=incremental,
                sample=options.sample,
                steps=steps,
            )
            report.rows_written["bronze"] = {
                n: stats.rows_written for n, stats in counts.items()
            }
            journal.record("bronze")
        if "silver" in options.layers:
            days = [day] if options.date_filter else []
            report.rows_written["silver"] = build_silver(
                warehouse,
                warehouse.dumps(),
                *days,
                incremental=incremental,
                steps=steps,
            )
        if "gold" in options.layers:
            dates = buildable_dates(warehouse, day if incremental else None)
            report.rows_written["gold"] = build_gold(warehouse, dates, steps)
            report.samples = publish_gold(
                warehouse, dates, steps, single_file=not options.split_exports
            )
        if options.layer != "bronze":
            directors = (
                warehouse.silver["cast_crew"].read().where(F.col("role") == DIRECTOR)
            )
            directors = (
                directors.where(F.col(DATE) == day) if incremental else directors
            )
            report.director_credits = directors.count()
            report.samples["director_credits"] = directors.take(SAMPLE_ROWS)

    journal.finish()
    report.seconds = time.monotonic() - start_time
    log.info("%s: %s", options.label, report)
    return report


def load_date_partition(
    warehouse: DatedWarehouse, bronze: Dumps, day: date
) -> dict[str, int]:
    """Load one date from `bronze` into silver and gold, overwriting any existing partition."""
    silver_counts = build_silver(warehouse, bronze, day, incremental=True)
    return silver_counts | build_gold(warehouse, buildable_dates(warehouse, day))


def union_gold_tables(warehouse: DatedWarehouse) -> DataFrame:
    """Union the gold tables into a common schema.

    The columns are table_name, genre, entry_id, entry_name, score, amount and the partition date.
    """
    movie_cols = (
        "movie_id",
        "title",
        "popularity_score",
        F.col("num_votes").cast("long"),
    )
    projections = {
        "popularity": (F.lit(""), *movie_cols),
        "top_by_genre": ("genre", *movie_cols),
        "top_directors": (
            F.lit(""),
            "person_id",
            "person_name",
            "avg_popularity",
            "movie_count",
        ),
    }
    return union_all(
        [
            warehouse.gold[name]
            .read()
            .select(F.lit(name), *cols, DATE)
            .toDF(
                "table_name", "genre", "entry_id", "entry_name", "score", "amount", DATE
            )
            for name, cols in projections.items()
        ]
    )


def partition_counts(warehouse: DatedWarehouse) -> DataFrame:
    """Count the rows in each date partition of every silver and gold table."""
    tables = {**warehouse.silver, **warehouse.gold}
    dfs = [
        t.read().select(F.lit(name).alias("table_name"), DATE)
        for name, t in tables.items()
    ]
    return (
        union_all(dfs).groupBy("table_name", DATE).agg(F.count("*").alias("row_count"))
    )


def run_incremental_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all earlier dumps, then load the latest date twice to simulate a retry.

    The returned counts match a full run: the load is idempotent and leaves history unchanged.
    """
    warehouse = DatedWarehouse(spark, scratch_path(spark, "warehouse"))
    bronze = Dumps.at(spark, data_dir)
    if latest_date := max(
        filter(None, map(bronze.latest_date, DATASETS.values())), default=None
    ):
        build_silver(warehouse, bronze.where(F.col(DATE) < latest_date))
        build_gold(warehouse, buildable_dates(warehouse))
        load_date_partition(warehouse, bronze, latest_date)
        load_date_partition(warehouse, bronze, latest_date)
    return partition_counts(warehouse)


def _bronze_inputs(landing: Landing, day: date) -> dict[str, str]:
    return {
        f"bronze.{delivery.dataset.name}": f"{delivery.file_id}-{delivery.file_date}"
        for delivery in landing.last_of_each_day(day)
    }
