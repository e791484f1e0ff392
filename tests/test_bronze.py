"""Tests for ingesting real gzipped files from a landing directory into the bronze layer."""

from dataclasses import replace

import pytest

from reelmart.operators.sampling import Sample
from reelmart.plans.bronze import (
    DeliveryArchive,
    IngestCounts,
    ingest_dumps,
    reload_dumps,
)
from reelmart.plans.steps import StepFailed
from reelmart.sources.datasets import RATINGS
from reelmart.sources.landing import ByHeader, LandedFiles
from reelmart.sources.warehouse import CurrentWarehouse, DatedWarehouse
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    at,
    data_files,
    land_day,
    land_file,
    rating,
    collect_rows,
)


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "landing zone + more"


@pytest.fixture
def scan(spark, folder):
    return lambda: LandedFiles.scan(spark, str(folder), DAY_3)


@pytest.fixture
def current(spark, tmp_path):
    return CurrentWarehouse(spark, str(tmp_path / "warehouse"))


def test_ingests_latest_file_per_day(spark, tmp_path, folder, scan, caplog):
    land_file(
        folder / str(DAY_1) / "early", RATINGS, [rating("replaced")], at(DAY_1, 1)
    )
    land_file(
        folder / str(DAY_1) / "late",
        RATINGS,
        [rating("tt1"), rating("tt1")],
        at(DAY_1, 9),
    )
    land_file(folder, RATINGS, [rating("undated")], at(DAY_2))
    land_file(
        folder,
        replace(RATINGS, file_name="other.tsv.gz"),
        [rating("unknown")],
        at(DAY_2),
    )
    warehouse = DatedWarehouse(spark, str(tmp_path / "warehouse"))

    counts = ingest_dumps(warehouse, scan())

    actual = collect_rows(warehouse.dumps().ratings, "tconst", "ingestion_date")
    assert actual == [("tt1", DAY_1), ("tt1", DAY_1), ("undated", DAY_3)]
    assert counts["title_ratings"] == IngestCounts(rows_read=3, rows_written=3)
    assert (
        counts["title_basics"] == IngestCounts(0, 0)
        and "title_basics: no file" in caplog.text
    )


def test_loads_dump_from_directory_of_part_files(folder, scan, current):
    for part in "abc":
        part_dataset = replace(RATINGS, file_name=f"part-{part}.tsv.gz")
        land_file(
            folder / str(DAY_1) / RATINGS.file_name,
            part_dataset,
            [rating(part)],
            at(DAY_1),
        )
    reload_dumps(current, scan(), only_changed=True)
    assert collect_rows(current.dumps().ratings, "tconst") == [("a",), ("b",), ("c",)]


def test_reload_overwrites_previous_load(folder, scan, current):
    land_day(folder, DAY_1, title_ratings=[rating("old")])
    reload_dumps(current, scan())
    land_day(folder, DAY_2, title_ratings=[rating("new", "", "NULL")])
    land_day(folder, DAY_3, modified=DAY_1, title_ratings=[rating("outdated")])
    for _ in range(2):
        reload_dumps(current, scan())
        (row,) = current.dumps().ratings.collect()
        assert row[:3] == ("new", "\\N", "NULL") and row.dw_load_date


def test_corrupt_file_leaves_table_unchanged_and_is_retried(folder, scan, current):
    land_day(folder, DAY_1, title_ratings=[rating("old")])
    reload_dumps(current, scan(), only_changed=True)
    rows = [rating(f"tt{i}") for i in range(5000)]
    path = land_file(folder / str(DAY_2), RATINGS, rows, at(DAY_2))
    # Truncate the file to simulate an interrupted download.
    path.write_bytes(path.read_bytes()[: path.stat().st_size // 2])

    with pytest.raises(StepFailed, match="bronze.title_ratings"):
        reload_dumps(current, scan(), only_changed=True)
    assert collect_rows(current.dumps().ratings, "tconst") == [("old",)]
    assert collect_rows(current.error_log.read(), "error_row") == [
        ("bronze.title_ratings",)
    ]

    land_day(folder, DAY_2, title_ratings=rows)
    assert reload_dumps(current, scan(), only_changed=True) == {"title_ratings": 5000}
    assert reload_dumps(current, scan(), only_changed=True) == {}


def test_archive_persists_modification_times_across_runs(spark, tmp_path, folder, scan):
    def load() -> list[tuple]:
        archive = DeliveryArchive(spark, str(tmp_path / "archive"))
        return collect_rows(archive.load_changed(scan()), "action", "rows_loaded")

    land_day(folder, DAY_1, title_ratings=[rating("tt1")])
    assert load() == [("loaded", 1)]
    files_before = data_files(tmp_path / "archive")
    land_day(folder, DAY_2, modified=DAY_1, title_ratings=[rating("same date")])
    assert (
        load() == [("skipped", 0)] * 2
        and data_files(tmp_path / "archive") == files_before
    )

    land_day(folder, DAY_3, title_ratings=[rating("tt2"), rating("tt3")])
    assert load() == [("loaded", 2), ("skipped", 0), ("skipped", 0)]
    ratings_df = (
        DeliveryArchive(spark, str(tmp_path / "archive")).dumps().latest().ratings
    )
    assert collect_rows(ratings_df, "tconst") == [("tt2",), ("tt3",)]


@pytest.mark.parametrize(
    ("header", "expected"),
    [
        (("numVotes", " TCONST ", "averageRating"), ("b", "c", "a")),
        (("tconst", "numVotes"), ("a", None, "b")),
        (("tconst", "note", "num_votes", "note", "average_rating"), ("a", "\\N", "c")),
        (("\ufefftconst", "average_rating", "num_votes\r"), ("a", "b", "c")),
    ],
    ids=["swapped", "fewer", "more", "byte order mark and CRLF"],
)
def test_maps_fields_to_columns_by_header_name(
    folder, scan, current, caplog, header, expected
):
    land_file(
        folder, replace(RATINGS, columns=header), [("a", "b", "c", "d")], at(DAY_1)
    )
    reload_dumps(current, scan(), only_changed=True)
    assert collect_rows(current.dumps().ratings, *RATINGS.columns) == [expected]
    assert ("unknown columns" in caplog.text) == ("note" in header)


@pytest.mark.parametrize(
    ("header", "fault"),
    [
        (("tconst", "num_votes", "numVotes"), "names num_votes twice"),
        (("tt7", "9.5", "100"), "lacks tconst"),
        (("",), "lacks tconst"),
    ],
    ids=["repeated", "a row of data", "empty"],
)
def test_skips_file_with_invalid_header(folder, scan, current, caplog, header, fault):
    land_day(folder, DAY_1, title_ratings=[rating("sound")])
    land_file(
        folder / str(DAY_2),
        replace(RATINGS, columns=header),
        [rating("bad")],
        at(DAY_2),
    )
    reload_dumps(current, scan(), only_changed=True)
    assert collect_rows(current.dumps().ratings, "tconst") == [("sound",)]
    assert f"is passed over: its header {fault}" in caplog.text

    land_day(folder, DAY_3, modified=DAY_2, title_ratings=[rating("corrected")])
    assert reload_dumps(current, scan(), only_changed=True) == {"title_ratings": 1}


def test_ingests_files_with_different_schemas_in_one_scan(
    spark, tmp_path, folder, scan
):
    for day, header in (
        (DAY_1, ("tconst", "numVotes")),
        (DAY_2, ("averageRating", "tconst")),
    ):
        land_file(
            folder / str(day), replace(RATINGS, columns=header), [("a", "b")], at(day)
        )
    warehouse = DatedWarehouse(spark, str(tmp_path / "warehouse"))
    ingest_dumps(warehouse, ByHeader(scan()))
    actual = collect_rows(warehouse.dumps().ratings, *RATINGS.columns, "ingestion_date")
    assert actual == [("a", None, "b", DAY_1), ("b", "a", None, DAY_2)]


def test_rejects_part_files_with_mismatched_headers(folder, scan, current):
    for part, header in (("a", RATINGS.columns), ("b", RATINGS.columns[::-1])):
        part_dataset = replace(RATINGS, file_name=f"part-{part}.tsv.gz", columns=header)
        land_file(folder / RATINGS.file_name, part_dataset, [rating(part)], at(DAY_1))
    with pytest.raises(StepFailed, match="differ in their first lines"):
        reload_dumps(current, scan(), only_changed=True)


def test_sampling_is_independent_of_file_partitioning(spark, tmp_path, folder, scan):
    rows = [rating(f"tt{i}") for i in range(1000)] + [rating("copy")] * 1000
    land_file(folder / str(DAY_1), RATINGS, rows, at(DAY_1))
    for part in range(3):
        part_dataset = replace(RATINGS, file_name=f"{part}.gz")
        land_file(
            folder / str(DAY_2) / RATINGS.file_name,
            part_dataset,
            rows[part::3],
            at(DAY_2),
        )
    warehouse = DatedWarehouse(spark, str(tmp_path / "warehouse"))

    counts = ingest_dumps(warehouse, scan(), sample=Sample(0.1, seed=3))[
        "title_ratings"
    ]

    single_file_rows, multipart_rows = (
        collect_rows(warehouse.dumps().on(day).ratings, "tconst")
        for day in (DAY_1, DAY_2)
    )
    assert (
        single_file_rows == multipart_rows
        and list(counts.rows_per_file.values()) == [len(single_file_rows)] * 2
    )
    assert (
        60 < single_file_rows.count(("copy",)) < 140
        and 60 < len(set(single_file_rows)) < 140
    )
