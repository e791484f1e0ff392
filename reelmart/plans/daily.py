"""Current-state pipeline from landing files to merged gold, run daily or once per delivery."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.merge import MergeCounts
from reelmart.plans.bronze import LoadLedger, reload_dumps, reload_from
from reelmart.plans.merged_gold import (
    RUN_NUMBERS,
    merge_gold,
    purge_stale,
    union_gold_tables,
)
from reelmart.plans.silver_load import SilverReport, refresh_silver
from reelmart.plans.strict_silver import Catalogue
from reelmart.sources.datasets import Dataset
from reelmart.sources.folders import scratch_path, stash
from reelmart.sources.landing import LandedLines, Landing, changed_deliveries
from reelmart.sources.warehouse import CurrentWarehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyReport:
    """Metrics for one run. `reloaded` holds row counts for the bronze tables with a new file."""

    run_date: date
    reloaded: dict[str, int]
    silver: SilverReport
    gold: dict[str, MergeCounts]
    error_log_grew: bool
    seconds: float


def run_daily(
    warehouse: CurrentWarehouse, landing: Landing, run_date: date
) -> DailyReport:
    """Reload bronze tables with a new file as of `run_date`, rebuild silver, and merge gold."""
    reload_bronze = partial(
        reload_dumps, warehouse, landing, until=run_date, only_changed=True
    )
    return _refresh(warehouse, reload_bronze, run_date)


def run_per_delivery(
    warehouse: CurrentWarehouse, landing: Landing
) -> list[DailyReport]:
    """Run the pipeline once for each unprocessed changed file, in arrival order.

    Each run reloads one bronze table and its downstream silver table, then merges gold.
    """
    ledger = LoadLedger(warehouse.root, "refreshed_files")
    reports = []
    for delivery in changed_deliveries(ledger.newer(landing.deliveries)):
        reload_bronze = partial(
            reload_from, warehouse, landing, [delivery], only_changed=True
        )
        reports.append(
            _refresh(warehouse, reload_bronze, delivery.landed_on, delivery.dataset)
        )
        ledger.record([delivery])
    return reports


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline for each delivery date and return the union of the three gold tables.

    This replays the full history from the landing zone. Rows missing from a later run's source are
    retained, with the audit columns set by the last run that included them.
    """
    warehouse = CurrentWarehouse(spark, scratch_path(spark, "warehouse"))
    landing = LandedLines.at(spark, data_dir)
    for day in landing.days():
        run_daily(warehouse, landing, day)
    return union_gold_tables(warehouse)


def refresh_per_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run once per changed file and return the gold rows, flagging those a purge then deletes.

    `create_run` and `update_run` distinguish runs on the same date. A row is flagged as `purged`
    if it was missing from the last run's source.
    """
    warehouse = CurrentWarehouse(spark, scratch_path(spark, "warehouse"))
    run_per_delivery(warehouse, LandedLines.at(spark, data_dir))
    pre_purge_df = stash(union_gold_tables(warehouse, *RUN_NUMBERS))
    purge_stale(warehouse)
    join_keys = ["table_name", "genre", "entry_key"]
    post_purge_df = union_gold_tables(warehouse).select(
        *join_keys, F.lit(False).alias("purged")
    )
    return pre_purge_df.join(post_purge_df, join_keys, "left").fillna(True, "purged")


def _refresh(
    warehouse: CurrentWarehouse,
    reload_bronze: Callable[[], dict[str, int]],
    run_date: date,
    changed_dataset: Dataset | None = None,
) -> DailyReport:
    start_time = time.monotonic()
    bronze_counts = reload_bronze()
    silver = refresh_silver(warehouse, changed=changed_dataset)
    gold = merge_gold(warehouse, Catalogue.stored(warehouse), run_date)
    elapsed = time.monotonic() - start_time
    report = DailyReport(
        run_date, bronze_counts, silver, gold, silver.logged_rows > 0, elapsed
    )
    log.info("%s", report)
    return report
