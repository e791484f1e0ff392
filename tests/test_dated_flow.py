"""Integration tests for the dated flow: single-layer runs, incremental loads and failure recovery."""

from random import Random

import pytest

from reelmart.plans.backfill import backfill
from reelmart.plans.dated_run import LAYERS, RunOptions, run_layers, union_gold_tables
from reelmart.plans.dated_silver import build_silver, dated_movies
from reelmart.plans.steps import StepFailed
from reelmart.sources.datasets import RATINGS
from reelmart.sources.dumps import Dumps
from reelmart.sources.landing import LandedFiles
from reelmart.sources.warehouse import DatedWarehouse
from tests.support import (
    DAY_1,
    DAY_2,
    add_rows,
    credit,
    data_files,
    land_day,
    outage,
    person,
    collect_rows,
    shuffle_writes,
    shuffled_rows,
    make_director_dump,
    title,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return DatedWarehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def deliver(spark, tmp_path):
    def write_landing_files(day, tables, modified=None) -> LandedFiles:
        land_day(tmp_path / "landing", day, modified, **tables)
        return LandedFiles.scan(spark, str(tmp_path / "landing"), day)

    return write_landing_files


def gold(warehouse) -> set[tuple]:
    columns = "ingestion_date", "table_name", "entry_id", "score"
    return set(collect_rows(union_gold_tables(warehouse), *columns))


def expected_gold_rows(day, score: float) -> set[tuple]:
    movies = [
        (table, f"tt{n}") for table in ("popularity", "top_by_genre") for n in (1, 2, 3)
    ]
    return {(day, *entry, score) for entry in [*movies, ("top_directors", "nm1")]}


def test_layers_can_run_individually(warehouse, deliver, tmp_path):
    landing = deliver(DAY_1, make_director_dump())
    reports = [
        run_layers(warehouse, RunOptions(DAY_1, layer), landing) for layer in LAYERS
    ]

    assert gold(warehouse) == expected_gold_rows(DAY_1, 28.0)
    assert [list(report.rows_written) for report in reports] == [
        [layer] for layer in LAYERS
    ]
    assert (
        reports[2].director_credits == 3 and len(reports[2].samples["popularity"]) == 3
    )
    for name, row_count in reports[2].rows_written["gold"].items():
        (export_path,) = (tmp_path / "warehouse" / "exports" / f"{name}.csv").glob(
            "*.csv"
        )
        assert len(export_path.read_text().splitlines()) == 1 + row_count


def test_incremental_run_overwrites_only_its_date_partition(
    warehouse, deliver, tmp_path
):
    run_layers(warehouse, RunOptions(DAY_1), deliver(DAY_1, make_director_dump()))
    files_before = data_files(tmp_path / "warehouse")
    options = RunOptions(DAY_2, incremental=True)

    run_layers(warehouse, options, deliver(DAY_2, make_director_dump("100000")))
    assert gold(warehouse) == expected_gold_rows(DAY_1, 28.0) | expected_gold_rows(
        DAY_2, 35.0
    )

    run_layers(warehouse, options, deliver(DAY_2, make_director_dump("100", movies=1)))
    assert gold(warehouse) == expected_gold_rows(DAY_1, 28.0) | {
        (DAY_2, "popularity", "tt1", 14.0)
    }
    assert files_before.items() <= data_files(tmp_path / "warehouse").items()


def test_rerun_clears_partition_when_corrected_file_has_no_valid_movies(
    warehouse, deliver, caplog
):
    options = RunOptions(DAY_1, incremental=True)
    run_layers(warehouse, options, deliver(DAY_1, make_director_dump()))
    run_layers(
        warehouse,
        options,
        deliver(DAY_1, {"title_basics": [title("tt1", year="1950")]}),
    )
    assert warehouse.silver["movies"].read().isEmpty() and not gold(warehouse)
    assert f"gold is skipped for {DAY_1}" in caplog.text


def test_date_filter_controls_which_silver_partitions_are_built(warehouse, deliver):
    for day in (DAY_1, DAY_2):
        run_layers(
            warehouse,
            RunOptions(day, "bronze", incremental=True),
            deliver(day, make_director_dump()),
        )
    run_layers(warehouse, RunOptions(DAY_2, "silver", date_filter=False))
    assert warehouse.silver["cast_crew"].partitions() == [str(DAY_1), str(DAY_2)]
    run_layers(warehouse, RunOptions(DAY_2, "silver"))
    assert warehouse.silver["cast_crew"].partitions() == [str(DAY_2)]


def test_gold_is_skipped_for_date_without_ratings(warehouse, deliver, caplog):
    landing = deliver(DAY_1, {"title_basics": make_director_dump()["title_basics"]})
    report = run_layers(warehouse, RunOptions(DAY_1), landing)
    assert not gold(warehouse) and report.director_credits == 0
    assert "bronze title_ratings has no rows" in caplog.text
    assert f"gold is skipped for {DAY_1}" in caplog.text


def test_failed_run_resumes_without_landing_files(
    warehouse, deliver, tmp_path, monkeypatch
):
    with monkeypatch.context() as patched:
        patched.setattr(warehouse.silver["ratings"], "replace", outage)
        with pytest.raises(StepFailed, match="made-up outage"):
            run_layers(
                warehouse, RunOptions(DAY_1), deliver(DAY_1, make_director_dump())
            )
    files_before = data_files(tmp_path / "warehouse")

    report = run_layers(warehouse, RunOptions(DAY_1), landing=None)

    assert set(report.rows_written["silver"]) == {"ratings", "cast_crew"}
    assert files_before.items() <= data_files(tmp_path / "warehouse").items()
    assert gold(warehouse) == expected_gold_rows(DAY_1, 28.0)
    (entry,) = warehouse.error_log.read().collect()
    assert (
        entry.error_row == "silver.ratings"
        and "outage" in entry.error_desc
        and entry.logged_at
    )


def test_resumed_run_reloads_redelivered_files(warehouse, deliver, tmp_path):
    deliver(DAY_1, make_director_dump(movies=1))
    # Corrupt the file to force a load failure.
    (tmp_path / "landing" / str(DAY_1) / RATINGS.file_name).write_bytes(b"not gzip")
    with pytest.raises(StepFailed, match="bronze.title_ratings"):
        run_layers(warehouse, RunOptions(DAY_1), deliver(DAY_1, {}))

    redelivered = {
        name: rows
        for name, rows in make_director_dump().items()
        if name != "name_basics"
    }
    report = run_layers(
        warehouse, RunOptions(DAY_1), deliver(DAY_1, redelivered, modified=DAY_2)
    )

    assert set(report.rows_written["bronze"]) == set(redelivered)
    assert gold(warehouse) == expected_gold_rows(DAY_1, 28.0)


def test_full_rerun_does_not_increase_shuffle_volume(spark, warehouse, rough_dir):
    shuffle_totals = []
    for _ in range(2):
        with shuffled_rows(spark) as rows_per_stage:
            build_silver(warehouse, Dumps.at(spark, rough_dir))
        shuffle_totals.append(sum(rows_per_stage))
    assert 0 < shuffle_totals[1] <= shuffle_totals[0]


def test_backfill_rebuilds_only_partitions_with_late_rows(warehouse, tmp_path):
    bronze_dir = tmp_path / "warehouse" / "bronze"
    for day in (DAY_1, DAY_2):
        add_rows(bronze_dir, **make_director_dump(day=day))
    assert backfill(warehouse).count() == 16
    files_before = data_files(tmp_path / "warehouse")

    add_rows(
        bronze_dir,
        title_basics=[title("tt3", year="1950"), title("new"), title("newer")],
    )
    report = {row[0]: row[1:] for row in collect_rows(backfill(warehouse))}

    assert len(report) == 8 and report["movies"] == (DAY_1, 3, 4, 2, 1)
    assert report["names"] == (DAY_1, 1, 1, 0, 0) and report["top_directors"] == (
        DAY_1,
        1,
        0,
        0,
        1,
    )
    files_after = data_files(tmp_path / "warehouse")
    assert all(
        files_after[path] == files_before[path]
        for path in files_before
        if str(DAY_2) in str(path)
    )
    assert (
        backfill(warehouse).isEmpty()
        and data_files(tmp_path / "warehouse") == files_after
    )


def test_backfill_shuffles_keys_only_for_previously_populated_partitions(
    spark, warehouse, tmp_path
):
    bronze_dir = tmp_path / "warehouse" / "bronze"
    person_ids = [f"nm{n}" for n in range(20)]
    credits = [
        credit(f"tt{n}", person_id, "actor")
        for n in range(100)
        for person_id in person_ids
    ]
    add_rows(
        bronze_dir, title_principals=credits, name_basics=map(person, person_ids[1:])
    )
    with shuffled_rows(spark) as rows_per_stage:
        report = {row[0]: row[2:] for row in collect_rows(backfill(warehouse))}
    assert report["principals"] == (0, 2000, 2000, 0) and report["cast_crew"] == (
        0,
        1900,
        1900,
        0,
    )
    assert max(rows_per_stage) <= len(credits)

    add_rows(
        bronze_dir, title_principals=[credit(f"tt{n}", "nm1") for n in range(50, 1100)]
    )
    add_rows(bronze_dir, **make_director_dump(day=DAY_2))
    report = {row[:2]: row[2:] for row in collect_rows(backfill(warehouse))}
    assert report["cast_crew", DAY_1] == (1900, 2900, 1000, 0)
    assert report["cast_crew", DAY_2] == (0, 3, 3, 0)


def test_deduplicates_across_title_types_without_shuffling_non_movie_text(
    spark, tmp_path
):
    def make_short(tconst: str, name: str | None) -> tuple:
        return (tconst, "short", *title(tconst, name)[2:])

    duplicates = [
        title("ousted", None),
        make_short("ousted", "A"),
        title("tie", "Z"),
        make_short("tie", "A"),
    ]
    duplicates += [title("fuller", genres=None), make_short("fuller", None)]
    shorts = [make_short(f"tt{n}", Random(n).randbytes(500).hex()) for n in range(500)]
    movies_df = dated_movies(
        spark, add_rows(tmp_path, title_basics=duplicates + shorts)
    )
    assert (
        sum(num_bytes for _, num_bytes in shuffle_writes(spark, movies_df.collect))
        < 100_000
    )
    assert collect_rows(movies_df, "tconst", "primary_title") == [
        ("fuller", "A title"),
        ("tie", "Z"),
    ]


def test_rejects_unknown_layer():
    with pytest.raises(ValueError, match="platinum"):
        RunOptions(DAY_1, "platinum")
