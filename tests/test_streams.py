"""Tests that streaming jobs match batch results regardless of arrival order or restarts."""

import random

import pytest

from reelmart.plans.strict_silver import Catalogue
from reelmart.session import create_local_df
from reelmart.sources.datasets import CREDITS, PEOPLE, RATINGS, TITLES
from reelmart.sources.folders import Folder
from reelmart.sources.landing import LINES_SCHEMA, LandedLines
from reelmart.streaming.gold import LivePopularity
from reelmart.streaming.ingest import ingest_lines, monitor_load
from reelmart.streaming.runner import CompactedLog, dump_stream, table_stream
from reelmart.streaming.silver import (
    count_outcomes,
    link_credits,
    route_ratings,
    track_most_complete_titles,
)
from tests.rough_data import DirtyDataGenerator
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    add_rows,
    assert_same_rows,
    at,
    credit,
    data_files,
    expected_rows,
    outage,
    person,
    rating,
    collect_rows,
    scratch_tables,
    shuffled_rows,
    make_director_dump,
    title,
)


@pytest.fixture
def interrupted(spark, tmp_path):
    """Run a job on shuffled dirty tables, three files each, with a restart and a batch replay."""
    data_dir = tmp_path / "arrivals"
    root = tmp_path / "root"

    def run_with_restart(job, *table_names: str):
        tables = DirtyDataGenerator().tables()
        scratch_before = scratch_tables(spark)
        for name in table_names:
            random.Random(name).shuffle(tables[name])
        add_rows(data_dir, **{name: tables[name][0::3] for name in table_names})
        job(str(data_dir), str(root))

        # Delete the checkpoint commit to simulate a crash just after the batch was written.
        (commits_dir,) = root.glob("control/progress/*/commits")
        for entry in commits_dir.iterdir():
            entry.unlink()

        for part in (1, 2):
            add_rows(data_dir, **{name: tables[name][part::3] for name in table_names})
        result = job(str(data_dir), str(root))
        assert {"0", "1", "2"} <= {entry.name for entry in commits_dir.iterdir()}
        assert scratch_tables(spark) == scratch_before
        return result

    return run_with_restart


def test_landed_lines_are_ingested_into_bronze_exactly_once(
    spark, interrupted, rough_dir
):
    def job(data_dir, root):
        lines = table_stream(
            spark, data_dir, "landed_lines", LINES_SCHEMA, files_per_batch=1
        )
        return ingest_lines(lines, LandedLines.at(spark, rough_dir).manifest, root)

    result_df = interrupted(job, "landed_lines")
    assert_same_rows(
        collect_rows(result_df), expected_rows("stream_ingest_files", rough_dir)
    )


def test_load_windows_count_every_row(spark, interrupted, rough_dir):
    def job(data_dir, root):
        return monitor_load(
            dump_stream(spark, data_dir, CREDITS, files_per_batch=1), root
        )

    windows = interrupted(job, CREDITS.name)
    assert_same_rows(
        collect_rows(windows), expected_rows("stream_load_monitor", rough_dir)
    )


def test_most_complete_title_is_kept_regardless_of_arrival_order(
    spark, interrupted, rough_dir
):
    def job(data_dir, root):
        return track_most_complete_titles(
            dump_stream(spark, data_dir, TITLES, files_per_batch=1), root
        )

    titles = interrupted(job, TITLES.name)
    assert_same_rows(
        collect_rows(titles), expected_rows("stream_fullest_titles", rough_dir)
    )


def test_each_rating_is_routed_to_one_sink_exactly_once(spark, interrupted, rough_dir):
    def job(data_dir, root):
        return route_ratings(
            dump_stream(spark, data_dir, RATINGS, files_per_batch=1), root
        )

    outcomes = count_outcomes(*interrupted(job, RATINGS.name))
    assert_same_rows(
        collect_rows(outcomes), expected_rows("stream_rating_rejects", rough_dir)
    )


@pytest.mark.parametrize("fan_in", [2, 16])
def test_joined_credits_are_written_exactly_once(spark, interrupted, rough_dir, fan_in):
    def job(data_dir, root):
        credits = dump_stream(spark, data_dir, CREDITS, files_per_batch=1)
        people = dump_stream(spark, data_dir, PEOPLE, files_per_batch=1)
        return link_credits(credits, people, root, fan_in)

    joined_df = interrupted(job, CREDITS.name, PEOPLE.name)
    assert_same_rows(
        collect_rows(joined_df), expected_rows("stream_link_credits", rough_dir)
    )


def test_popularity_scores_and_ranking_reflect_latest_ratings(
    spark, interrupted, rough_dir
):
    def job(data_dir, root):
        popularity = LivePopularity(spark, root)
        movies = Catalogue.latest(spark, rough_dir).movies
        popularity.follow(
            dump_stream(spark, data_dir, RATINGS, files_per_batch=1), movies
        )
        return popularity

    popularity = interrupted(job, RATINGS.name)
    scores = popularity.scores.read().drop("dw_load_date")
    assert_same_rows(
        collect_rows(scores), expected_rows("stream_merge_popularity", rough_dir)
    )
    assert_same_rows(
        collect_rows(popularity.ranking.read()),
        expected_rows("stream_top_by_genre", rough_dir),
    )


def test_unmatched_credit_joins_late_person_from_same_dump_after_restart(
    spark, tmp_path
):
    def append_and_run(**tables) -> list[tuple]:
        data_dir = add_rows(tmp_path / "arrivals", **tables)
        streams = (
            dump_stream(spark, data_dir, dataset) for dataset in (CREDITS, PEOPLE)
        )
        return collect_rows(link_credits(*streams, str(tmp_path / "root")))

    other_dump = [person("nm1", "Renamed", day=DAY_2)]
    assert (
        append_and_run(
            title_principals=[credit("tt1", "nm1")] * 2, name_basics=other_dump
        )
        == []
    )
    assert append_and_run(name_basics=[person("nm1", "Ann")]) == [
        (DAY_1, "tt1", "nm1", "Ann", "director")
    ]


def test_ranking_replaces_downrated_movie_and_ignores_stale_dump(spark, tmp_path):
    def run_and_get_top_ids(**tables) -> set[str]:
        data_dir = add_rows(tmp_path / "arrivals", **tables)
        popularity = LivePopularity(spark, str(tmp_path / "root"))
        popularity.follow(
            dump_stream(spark, data_dir, RATINGS),
            Catalogue.latest(spark, data_dir).movies,
        )
        return {
            movie_id
            for (movie_id,) in collect_rows(popularity.ranking.read(), "movie_id")
        }

    movie_ids = {f"tt{i}" for i in range(1, 12)}
    assert run_and_get_top_ids(**make_director_dump(movies=11)) == movie_ids - {"tt9"}
    assert run_and_get_top_ids(
        title_ratings=[rating("tt1", "1.0", day=DAY_2)]
    ) == movie_ids - {"tt1"}
    stale_rating = rating("tt1", "10", day=DAY_1, loaded=at(DAY_3))
    assert run_and_get_top_ids(title_ratings=[stale_rating]) == movie_ids - {"tt1"}


def test_restart_after_new_title_dump_matches_fresh_run(spark, tmp_path):
    def run_stream(root: str) -> tuple[list, list]:
        popularity = LivePopularity(spark, str(tmp_path / root))
        data_dir = str(tmp_path / "arrivals")
        popularity.follow(
            dump_stream(spark, data_dir, RATINGS),
            Catalogue.latest(spark, data_dir).movies,
        )
        return collect_rows(popularity.scores.read()), collect_rows(
            popularity.ranking.read(), "movie_id", "title"
        )

    ratings = [rating(movie_id) for movie_id in ("withdrawn", "renamed", "new")]
    titles = [title("withdrawn"), title("renamed", "Old")]
    add_rows(tmp_path / "arrivals", title_basics=titles, title_ratings=ratings)
    run_stream("restarted")
    titles = [title("new", "Fresh", day=DAY_2), title("renamed", "Other", day=DAY_2)]
    add_rows(tmp_path / "arrivals", title_basics=titles)

    scores, ranking = run_stream("restarted")
    assert ranking == [("new", "Fresh"), ("renamed", "Other")]
    assert (scores, ranking) == run_stream("fresh")


def test_small_batch_shuffles_only_matching_stored_rows(spark, tmp_path):
    def append_and_run(**tables):
        data_dir = add_rows(tmp_path / "arrivals", **tables)
        streams = (
            dump_stream(spark, data_dir, dataset) for dataset in (CREDITS, PEOPLE)
        )
        return link_credits(*streams, str(tmp_path / "root"))

    ids = [f"nm{i}" for i in range(3000)]
    append_and_run(
        title_principals=[credit("tt1", person_id) for person_id in ids],
        name_basics=map(person, ids[1:]),
    )
    with shuffled_rows(spark) as rows_per_stage:
        joined_df = append_and_run(
            title_principals=[credit("tt2", "nm1")], name_basics=[person("nm0")]
        )
    assert 0 < sum(rows_per_stage) < 50 and joined_df.count() == 3001


def test_previous_batches_are_compacted_even_after_crash(spark, tmp_path, monkeypatch):
    log = CompactedLog(Folder(spark, str(tmp_path)), "number int", fan_in=2)
    for i in range(6):
        batch_df = create_local_df(
            spark, [(i, DAY_1)], "number int, ingestion_date date"
        )
        log.add(batch_df, batch_id=i * 3)
    with monkeypatch.context() as patched:
        patched.setattr(Folder, "mark", outage)
        with pytest.raises(OSError, match="made-up outage"):
            log.before(15, [DAY_1])

    previous_df = log.before(15, [DAY_1, DAY_2])
    files_before = data_files(tmp_path)

    assert collect_rows(previous_df) == [(i, DAY_1) for i in range(5)]
    assert len(previous_df.inputFiles()) == 2
    assert (
        collect_rows(log.before(15, [DAY_1])) == collect_rows(previous_df)
        and data_files(tmp_path) == files_before
    )
    assert collect_rows(log.of_batch(15)) == [(5, DAY_1)] and log.read().count() == 6
    assert log.before(15, []).isEmpty() and log.of_batch(1).isEmpty()
