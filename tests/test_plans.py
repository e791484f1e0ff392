"""Tests for the physical plan properties that keep the main jobs efficient on large tables."""

import re

import pytest

from reelmart.history.ratings import rating_history
from reelmart.plans.dated_gold import (
    dated_popularity,
    dated_top_by_genre,
    dated_top_directors,
)
from reelmart.plans.strict_silver import clean_movies, silver_cast_crew, silver_movies
from reelmart.quality.after_load import reconcile_popularity
from reelmart.quality.links import orphan_titles
from reelmart.sources.dumps import Dumps
from reelmart.sources.warehouse import DatedWarehouse
from tests.support import (
    LARGE_DATA_CONF,
    corrupt_parquet_files,
    get_query_plan,
    collect_rows,
    with_settings,
)


def count_shuffles(spark, job, data_dir: str) -> int:
    with with_settings(
        spark, {**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": "64"}
    ):
        plan = get_query_plan(job(spark, data_dir))
    assert not re.search("NestedLoop|Cartesian|Python|SinglePartition", plan)
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("job", "usually", "with_a_flood_of_copies"),
    [
        (silver_movies, 1, 1),
        (orphan_titles, 1, 1),
        (dated_popularity, 2, 2),
        (rating_history, 2, 2),
        (dated_top_by_genre, 3, 3),
        (silver_cast_crew, 3, 4),
        (reconcile_popularity, 4, 4),
        (dated_top_directors, 7, 9),
    ],
)
def test_shuffle_count(
    spark, large_dir, rough_dir, job, usually, with_a_flood_of_copies
):
    assert count_shuffles(spark, job, large_dir) == usually
    assert count_shuffles(spark, job, rough_dir) == with_a_flood_of_copies


def test_window_group_limits_are_applied_before_shuffle(spark, rough_dir):
    plan = get_query_plan(dated_top_by_genre(spark, rough_dir))
    assert re.findall(r"row_number\(\), (\d+), Partial", plan) == ["1", "1", "10"]


def test_scans_push_down_date_filter_and_prune_columns(spark, rough_dir):
    plan = get_query_plan(silver_cast_crew(spark, rough_dir))
    assert len(re.findall(r"PushedFilters: .*EqualTo\(ingestion_date,", plan)) == 2
    assert not re.search(
        "ReadSchema: .*(characters|known_for_titles|dw_load_date)", plan
    )


def test_bronze_scan_uses_partition_pruning(spark, rough_dir, tmp_path):
    bronze = DatedWarehouse(spark, str(tmp_path)).bronze
    bronze["title_basics"].replace(Dumps.at(spark, rough_dir).titles)
    plan = get_query_plan(silver_movies(spark, str(tmp_path / "bronze")))
    assert re.search(r"PartitionFilters: .*ingestion_date#\d+ = \d{4}-", plan)


def test_latest_dump_is_found_without_reading_older_partitions(
    spark, rough_dir, tmp_path
):
    table = DatedWarehouse(spark, str(tmp_path)).bronze["title_basics"]
    dumps = Dumps.at(spark, rough_dir)
    table.replace(dumps.titles)
    *older_dates, latest_date, empty_date = dumps.title_dates
    table.empty_partitions([empty_date])
    for day in older_dates:
        corrupt_parquet_files(
            tmp_path / "bronze" / "title_basics.parquet" / f"ingestion_date={day}"
        )
    expected = collect_rows(clean_movies(dumps.on(latest_date).titles))
    assert (
        collect_rows(silver_movies(spark, str(tmp_path / "bronze"))) == expected != []
    )


def test_bronze_partition_dates_are_listed_without_reading_files(
    spark, rough_dir, tmp_path
):
    table = DatedWarehouse(spark, str(tmp_path)).bronze["title_basics"]
    dumps = Dumps.at(spark, rough_dir)
    table.replace(dumps.titles)
    empty_date, *remaining_dates = dumps.title_dates
    table.empty_partitions([empty_date])
    (table.folder / "ingestion_date=2030-01-01").create()
    corrupt_parquet_files(tmp_path / "bronze")
    assert (
        Dumps.at(spark, str(tmp_path / "bronze")).title_dates == remaining_dates != []
    )


def test_names_are_resolved_only_for_top_directors(spark, rough_dir):
    with with_settings(spark, LARGE_DATA_CONF):
        plan = get_query_plan(dated_top_directors(spark, rough_dir))
    tree = plan.partition("\n\n")[0]
    assert (
        tree.index("Exchange")
        < tree.index("BroadcastHashJoin")
        < tree.index("Scan parquet")
    )
    assert len(re.findall(r"\) Exchange\nInput .*person_name", plan)) == 1
