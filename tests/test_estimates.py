"""Tests that approximate aggregates and samples are within tolerance of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import pytest

from reelmart.analytics.estimates import (
    CreditSketches,
    approx_credits_to_date,
    approx_frequent_people,
    approx_people_per_genre,
    approx_vote_quantiles,
)
from reelmart.operators.sampling import Sample
from reelmart.quality.profiles import sample_titles
from reelmart.session import create_local_df
from reelmart.sources.datasets import CREDITS
from reelmart.sources.dumps import Dumps
from tests.support import (
    DAY_1,
    credit,
    expected_rows,
    corrupt_parquet_files,
    collect_rows,
    with_settings,
)


@pytest.fixture(params=["large_dir", "rough_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def approx_estimate(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_people_per_genre(spark, data_dir):
    exact = expected_rows("exact_people_per_genre", data_dir)
    estimated = collect_rows(approx_people_per_genre(spark, data_dir))
    assert estimated == [(*row[:3], approx_estimate(row[3])) for row in exact]


def test_credits_to_date(spark, data_dir):
    exact = expected_rows("exact_credits_to_date", data_dir)
    estimated = collect_rows(approx_credits_to_date(spark, data_dir))
    assert estimated == [
        (*row[:2], approx_estimate(row[2]), approx_estimate(row[3])) for row in exact
    ]


def test_vote_quantiles(spark, data_dir):
    exact = dict(expected_rows("votes_per_genre", data_dir))
    estimated = collect_rows(approx_vote_quantiles(spark, data_dir))
    assert [row[0] for row in estimated] == list(exact)
    for genre, movie_count, qualifying_count, *quantiles in estimated:
        votes = exact[genre]
        assert (movie_count, qualifying_count) == (
            len(votes),
            sum(count >= 5000 for count in votes),
        )
        assert quantiles == sorted(quantiles) and set(quantiles) <= set(votes)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert bisect_left(votes, value) <= (probability + 0.005) * movie_count
            assert bisect_right(votes, value) >= (probability - 0.005) * movie_count


def test_frequent_people(spark, data_dir):
    exact = dict(expected_rows("rows_per_person", data_dir))
    total = sum(exact.values())
    estimated = dict(collect_rows(approx_frequent_people(spark, data_dir)))
    assert {
        person_id for person_id, count in exact.items() if count >= 0.0005 * total
    } <= set(estimated)
    for person_id, count in estimated.items():
        assert exact[person_id] >= 0.00025 * total >= abs(count - exact[person_id])


def test_sketch_update_counts_late_rows_and_skips_unchanged_partitions(spark, tmp_path):
    sketches = CreditSketches(spark, str(tmp_path))
    table_path = tmp_path / "title_principals.parquet"
    days = [DAY_1 + timedelta(offset) for offset in (0, 10, 40)]

    def ingest(*credits: tuple) -> list[tuple]:
        credits_df = create_local_df(spark, credits, CREDITS.bronze_schema)
        credits_df.write.parquet(str(table_path), "append", "ingestion_date")
        sketches.update(Dumps.at(spark, str(tmp_path)))
        return [row[1:] for row in sorted(sketches.totals().collect())]

    on_time_credits = zip(["nm1", None, "nm1"], days)
    totals = ingest(
        *(credit("tt1", nconst, day=day) for nconst, day in on_time_credits)
    )
    assert totals == [(1, 1, 1), (1, 0, 1), (1, 1, 1)]
    for unchanged_day in (days[0], days[2]):
        corrupt_parquet_files(table_path / f"ingestion_date={unchanged_day}")

    assert ingest(credit("tt2", "30 days late", day=days[1])) == [
        (1, 1, 1),
        (2, 1, 2),
        (1, 1, 2),
    ]


def test_sample_contains_five_percent_of_each_dump_and_title_type(spark, data_dir):
    sample_df = sample_titles(spark, data_dir)
    sample = collect_rows(sample_df)
    population = collect_rows(Dumps.at(spark, data_dir).titles, *sample_df.columns)
    assert Counter(sample) <= Counter(population)
    for get_stratum in (lambda row: row[-1], lambda row: (row[-1], row[1])):
        sample_counts = Counter(map(get_stratum, sample))
        for key, size in Counter(map(get_stratum, population)).items():
            assert abs(sample_counts[key] - 0.05 * size) <= 5 + 1.5 * size**0.5
    with with_settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        assert collect_rows(sample_titles(spark, data_dir)) == sample


def test_sample_is_deterministic_across_file_layouts_and_formats(
    spark, rough_dir, tmp_path
):
    titles_df = Dumps.at(spark, rough_dir).titles
    titles_df.repartition(3).write.parquet(str(tmp_path / "title_basics.parquet"))
    assert collect_rows(sample_titles(spark, str(tmp_path))) == collect_rows(
        sample_titles(spark, rough_dir)
    )

    ids_df = spark.range(2000).selectExpr("string(id % 500) AS id")
    ids_df.write.csv(str(tmp_path / "ids"), sep="\t")
    tsv_df = spark.read.csv(str(tmp_path / "ids"), ids_df.schema, sep="\t")
    assert collect_rows(Sample().draw(tsv_df)) == collect_rows(Sample().draw(ids_df))
    assert collect_rows(Sample(seed=1).draw(tsv_df)) != collect_rows(
        Sample().draw(ids_df)
    )
