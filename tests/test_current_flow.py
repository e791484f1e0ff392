"""Integration tests for the current flow: repeated loads, merges, purges and failure handling."""

import pyarrow.parquet as pq
import pytest

from reelmart.operators.merge import MergeCounts
from reelmart.plans.change_merges import MergedCastCrew, TrackedPopularity
from reelmart.plans.daily import run_daily, run_per_delivery
from reelmart.plans.merged_gold import (
    merge_gold,
    publish_tables,
    purge_stale,
    union_gold_tables,
)
from reelmart.plans.silver_load import TableCounts, refresh_silver
from reelmart.plans.steps import StepFailed
from reelmart.plans.strict_silver import CleanedDumps, CleanTables
from reelmart.plans.top_rated import refresh_top_rated
from reelmart.session import create_local_df
from reelmart.sources.landing import LandedFiles
from reelmart.sources.warehouse import CAST_CREW, MOVIE_POPULARITY, CurrentWarehouse
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    credit,
    create_dumps,
    land_day,
    outage,
    rating,
    collect_rows,
    make_director_dump,
    title,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return CurrentWarehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def dump(spark, tmp_path_factory):
    return lambda tables: create_dumps(
        spark, tmp_path_factory.mktemp("dump"), **tables
    ).on(DAY_1)


def test_silver_reload_overwrites_tables_and_appends_to_error_log(warehouse, dump):
    tables = make_director_dump()
    tables["title_basics"] += [title("tt1"), title("old", year="1950")]
    tables["title_ratings"] += [rating(None, "11"), rating(None, "11")]
    tables["title_principals"] += [credit("tt1", "unlisted")]
    for load_count in (1, 2):
        report = refresh_silver(warehouse, dump(tables))
        assert report.tables == {
            "movies": TableCounts(staged_rows=5, clean_rows=3, bad_rows=1),
            "ratings": TableCounts(5, 3, 2),
            "cast_crew": TableCounts(4, 3, 1),
        }
        assert report.logged_rows == 5
        assert (
            warehouse.error_log.read().dropna(subset="logged_at").count()
            == 5 * load_count
        )
    assert all(
        table.read().dropna().count() == 3 for table in warehouse.silver.values()
    )


def test_silver_load_failure_is_logged_and_raised(warehouse, dump, monkeypatch):
    monkeypatch.setattr(warehouse.silver["movies"], "replace", outage)
    with pytest.raises(StepFailed):
        refresh_silver(warehouse, dump(make_director_dump()))
    log_rows = collect_rows(warehouse.error_log.read(), "proc_name", "error_row")
    assert log_rows == [("load_silver", "silver.movies")]


def test_gold_merge_with_duplicate_keys_logs_error_and_leaves_tables_unchanged(
    warehouse, dump
):
    valid = CleanedDumps(dump(make_director_dump()))
    merge_gold(warehouse, valid, DAY_1)
    rows_before = collect_rows(union_gold_tables(warehouse))
    duplicated = CleanTables(
        valid.movies, valid.ratings.union(valid.ratings), valid.cast_crew
    )
    with pytest.raises(StepFailed, match="repeated"):
        merge_gold(warehouse, duplicated, DAY_2)
    assert collect_rows(union_gold_tables(warehouse)) == rows_before
    assert collect_rows(warehouse.error_log.read(), "error_row") == [
        ("gold.movie_popularity",)
    ]


def test_stale_gold_rows_are_retained_until_purged(warehouse, dump):
    merge_gold(warehouse, CleanedDumps(dump(make_director_dump())), DAY_1)
    merge_gold(warehouse, CleanedDumps(dump(make_director_dump(movies=2))), DAY_2)
    assert union_gold_tables(warehouse).count() == 7

    purged_df = purge_stale(warehouse)

    assert collect_rows(purged_df, "table_name", "entry_key", "last_seen") == [
        ("director_analytics", "Some Name", DAY_1),
        ("movie_popularity", "tt3", DAY_1),
        ("top_by_genre", "tt3", DAY_1),
    ]
    remaining = collect_rows(
        union_gold_tables(warehouse), "entry_key", "dw_create_date", "dw_update_date"
    )
    assert remaining == [("tt1", DAY_1, DAY_2)] * 2 + [("tt2", DAY_1, DAY_2)] * 2


@pytest.mark.parametrize("movies", [1, 0])
def test_purge_after_same_day_rerun_keeps_only_latest_run(warehouse, dump, movies):
    merge_gold(warehouse, CleanedDumps(dump(make_director_dump())), DAY_1)
    merge_gold(
        warehouse,
        CleanedDumps(dump(make_director_dump("100000", movies=movies))),
        DAY_1,
    )
    assert purge_stale(warehouse).count() == 7 - 2 * movies
    assert (
        collect_rows(union_gold_tables(warehouse), "entry_key", "score")
        == [("tt1", 35.0)] * 2 * movies
    )


def test_published_tables_match_gold_when_read_as_plain_parquet(
    warehouse, dump, tmp_path
):
    def assert_published(expected_counts: list[int]) -> None:
        row_counts = publish_tables(warehouse)
        assert list(row_counts.values()) == expected_counts
        for name in row_counts:
            arrow_table = pq.read_table(tmp_path / "warehouse" / "published" / name)
            assert arrow_table.column_names == warehouse.gold[name].columns
            assert collect_rows(arrow_table) == collect_rows(
                warehouse.gold[name].read()
            )

    assert_published([0, 0, 0])
    merge_gold(warehouse, CleanedDumps(dump(make_director_dump())), DAY_1)
    merge_gold(
        warehouse, CleanedDumps(dump(make_director_dump("100000", movies=2))), DAY_2
    )
    assert_published([3, 3, 1])
    purge_stale(warehouse)
    assert_published([2, 2, 0])


def test_top_rated_table_is_fully_refreshed(warehouse, dump):
    catalogue = CleanedDumps(dump(make_director_dump(movies=7)))
    report = refresh_top_rated(warehouse, catalogue)
    assert (report.rows, report.suspect_genres) == (7, 0)
    assert [row.rank for row in report.first_rows] == [1, 2, 3, 4, 5]
    refresh_top_rated(warehouse, catalogue, top_n=2)
    top_rated_df = warehouse.gold["top_rated_by_genre"].read()
    assert collect_rows(top_rated_df, "movie_id", "rank") == [("tt1", 1), ("tt2", 2)]


def test_daily_run_reloads_changed_files_and_reports_new_errors(
    spark, warehouse, tmp_path
):
    land_day(tmp_path / "landing", DAY_1, **make_director_dump())
    land_day(
        tmp_path / "landing",
        DAY_2,
        title_ratings=[rating("tt1", "8"), rating("tt2", "80")],
    )
    landing = LandedFiles.scan(spark, str(tmp_path / "landing"), DAY_2)

    first_run, second_run = (
        run_daily(warehouse, landing, day) for day in (DAY_1, DAY_2)
    )

    assert len(first_run.reloaded) == 4 and not first_run.error_log_grew
    assert second_run.reloaded == {"title_ratings": 2} and second_run.error_log_grew
    directors_df = warehouse.gold["director_analytics"].read()
    assert collect_rows(directors_df) == [("Some Name", 29.33, 3, DAY_1, DAY_2, 1, 2)]


def test_changed_files_are_processed_exactly_once_after_failure(
    spark, warehouse, tmp_path, monkeypatch
):
    def refresh() -> list:
        landing = LandedFiles.scan(spark, str(tmp_path / "landing"), DAY_2)
        return [list(run.silver.tables) for run in run_per_delivery(warehouse, landing)]

    land_day(tmp_path / "landing", DAY_1, title_basics=[title("tt1")])
    land_day(tmp_path / "landing", DAY_2, title_ratings=[rating("tt1")])
    with monkeypatch.context() as patched, pytest.raises(StepFailed):
        patched.setattr(warehouse.silver["ratings"], "replace", outage)
        refresh()

    assert refresh() == [["ratings"]] and refresh() == []
    scores_df = warehouse.gold["movie_popularity"].read()
    assert collect_rows(
        scores_df, "popularity_score", "dw_create_date", "create_run"
    ) == [(28.0, DAY_2, 2)]


def test_change_feed_records_changes_exactly_once_after_failure(
    spark, tmp_path, monkeypatch
):
    def make_popularity_df(votes: int):
        return create_local_df(
            spark, [("tt1", "A title", 7.0, votes, 7.0)], MOVIE_POPULARITY
        )

    def read_change_feed() -> list[tuple]:
        return collect_rows(
            popularity.changes(), "action", "run_date", "old_votes", "new_votes"
        )

    popularity = TrackedPopularity(spark, str(tmp_path))
    popularity.merge(make_popularity_df(10), DAY_1)
    with monkeypatch.context() as patched:
        patched.setattr(popularity.table, "patch", outage)
        with pytest.raises(OSError):
            popularity.merge(make_popularity_df(20), DAY_2)
    assert read_change_feed() == [("insert", DAY_1, None, 10)]

    popularity.merge(make_popularity_df(20), DAY_2)
    assert popularity.merge(make_popularity_df(20), DAY_2) == MergeCounts(0, 0, 0, 0)
    assert read_change_feed() == [
        ("insert", DAY_1, None, 10),
        ("update", DAY_2, 10, 20),
    ]


def test_deleted_credit_is_reinserted_as_new_row(spark, tmp_path):
    def merge(day, *rows) -> MergeCounts:
        return cast_crew.merge(create_local_df(spark, rows, CAST_CREW), day)

    cast_crew = MergedCastCrew(spark, str(tmp_path))
    unchanged = ("tt1", "nm1", None, "actor")
    reinserted = ("tt1", "nm2", "Bo", None)
    merge(DAY_1, unchanged, reinserted)
    assert merge(DAY_2, unchanged) == MergeCounts(
        inserted=0, updated=0, deleted=1, written=1
    )
    assert merge(DAY_2, unchanged) == MergeCounts(0, 0, 0, 0)
    merge(DAY_3, unchanged, reinserted)
    assert collect_rows(cast_crew.table.read()) == [
        (*unchanged, DAY_1, None),
        (*reinserted, DAY_3, None),
    ]
