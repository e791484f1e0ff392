"""Test history, validation and report jobs on small synthetic datasets with hand-computed results.

Most vote counts are powers of ten, so the score, rating * log10(votes), is easy to verify.
"""

from datetime import timedelta
from math import log10

import pytest

from reelmart.jobs import discover_jobs
from reelmart.sources.datasets import RATINGS
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    add_rows,
    assert_same_rows,
    at,
    credit,
    person,
    rating,
    collect_rows,
    title,
)

DAY_0 = DAY_1 - timedelta(1)

# Ratings have four daily dumps and titles have two. The rating for b is missing on DAY_2 and
# reappears on DAY_3.
HISTORY = {
    "title_basics": [
        *(title(title_id, title_id.upper()) for title_id in ("a", "b", "gone")),
        title("blank", genres=None),
        title("a", "A2", "2011", day=DAY_3),
        title("b", "B", day=DAY_3),
        title("new", "NEW", day=DAY_3),
        title("gone", year="1950", day=DAY_3),
        title("blank", genres="\\N", day=DAY_3),
    ],
    "title_ratings": [
        *(rating("a", "7", "10", day=day) for day in (DAY_0, DAY_1)),
        rating("a", "7", "100", day=DAY_2),
        rating("a", "9", "1000", day=DAY_3),
        *(rating("b", "8", "0", day=day) for day in (DAY_1, DAY_3)),
        *(rating("gone", "9", "10", day=day) for day in (DAY_1, DAY_2, DAY_3)),
        rating("new", "1", "10", day=DAY_2),
        rating("new", "8.5", "910", day=DAY_3),
    ],
}
HISTORY_RESULTS = {
    "title_changes": [
        (DAY_3, "a", "changed", "title,year", "A2"),
        (DAY_3, "gone", "removed", None, "GONE"),
        (DAY_3, "new", "added", None, "NEW"),
    ],
    "rating_history": [
        ("a", DAY_0, DAY_2, 7.0, 10),
        ("a", DAY_2, DAY_3, 7.0, 100),
        ("a", DAY_3, None, 9.0, 1000),
        ("b", DAY_1, DAY_2, 8.0, 0),
        ("b", DAY_3, None, 8.0, 0),
        ("gone", DAY_1, None, 9.0, 10),
        ("new", DAY_2, DAY_3, 1.0, 10),
        ("new", DAY_3, None, 8.5, 910),
    ],
    "popularity_as_of": [
        (DAY_1, "a", DAY_1, "A", 10, 7.0),
        (DAY_1, "b", DAY_1, "B", 0, None),
        (DAY_1, "gone", DAY_1, "GONE", 10, 9.0),
        (DAY_2, "a", DAY_1, "A", 100, 14.0),
        (DAY_2, "gone", DAY_1, "GONE", 10, 9.0),
        (DAY_3, "a", DAY_3, "A2", 1000, 27.0),
        (DAY_3, "b", DAY_3, "B", 0, None),
        (DAY_3, "new", DAY_3, "NEW", 910, 8.5 * log10(910)),
    ],
    "vote_gainers": [
        (DAY_2, "a", DAY_1, "A2", 90, 7.0, 1),
        (DAY_3, "a", DAY_2, "A2", 900, 13.0, 1),
        (DAY_3, "new", DAY_2, "NEW", 900, 8.5 * log10(910) - 1, 2),
    ],
    "genre_rank_moves": [
        (DAY_3, "Drama", "a", 3, 1, "up"),
        (DAY_3, "Drama", "b", 2, 3, "down"),
        (DAY_3, "Drama", "gone", 1, None, "left"),
        (DAY_3, "Drama", "new", None, 2, "entered"),
    ],
}

# The scores for m1 to m4 are 20, 40, null and 30. Two directors are named Ann, and Bo's actor
# credits precede Bo's director credits in billing order.
SINGLE_DUMP = {
    "title_basics": [
        title("m1", "One", "2001", genres="Drama,, Comedy,Drama"),
        title("m2", "Two", "2001", genres="Drama,\\N"),
        title("m3", "Three", "2004", genres=None),
        title("m4", "Four", "2009", genres="War"),
        title("unrated", "Five", "2009", genres="drama"),
        title("old", year="1950"),
    ],
    "title_ratings": [
        rating("m1", "5"),
        rating("m2", "8", "100000"),
        rating("m3", "6", "0"),
        rating("m4", "7.5"),
        rating("old"),
    ],
    "title_principals": [
        *(credit(title_id, "ann") for title_id in ("m1", "m2", "m3", "m4", "old")),
        *(
            credit(title_id, "bo", "actor")
            for title_id in ("m1", "m2", "m3", "unrated", "old")
        ),
        *(
            credit(title_id, "bo", ordering="2")
            for title_id in ("m1", "unrated", "old")
        ),
        credit("m1", "namesake"),
        credit("m2", "nameless"),
        credit("m4", "nameless", "writer"),
        credit("m4", "nameless", ordering="2"),
        credit("m4", "bo", None, characters='["Broken'),
        credit(
            "m3",
            "namesake",
            "Director",
            characters='[" X ", "X", null, "", "a, \\"b\\""]',
        ),
    ],
    "name_basics": [
        person("ann", "Ann"),
        person("namesake", "Ann"),
        person("bo", "Bo"),
        person("nameless", "\\N"),
    ],
}
SINGLE_DUMP_RESULTS = {
    "movie_genres": [
        ("m1", "Drama", 1, 2),
        ("m1", "Comedy", 2, 1),
        ("m2", "Drama", 1, 1),
        ("m4", "War", 1, 1),
        ("unrated", "drama", 1, 1),
    ],
    "genre_pairs": [("Comedy", "Drama", 1, 1 * 3 / (1 * 2), 20.0)],
    "genre_year_summary": [
        *(
            (level, genre, year if level == "genre_year" else 0, *metrics)
            for level in ("genre_year", "genre")
            for genre, year, *metrics in [
                ("Comedy", 2001, 1, 10_000, 5.0, 20.0),
                ("Drama", 2001, 2, 110_000, 6.5, 30.0),
                ("Unknown", 2004, 1, 0, 6.0, None),
                ("War", 2009, 1, 10_000, 7.5, 30.0),
            ]
        ),
        ("year", "", 2001, 2, 110_000, 6.5, 30.0),
        ("year", "", 2004, 1, 0, 6.0, None),
        ("year", "", 2009, 1, 10_000, 7.5, 30.0),
        ("total", "", 0, 4, 120_000, 6.625, 30.0),
    ],
    "movie_fact_sheet": [
        ("m1", "One", 2001, 5.0, 10_000, 20.0, 3, 1, "Ann; Ann"),
        ("m2", "Two", 2001, 8.0, 100_000, 40.0, 3, 1, "Ann"),
        ("m3", "Three", 2004, 6.0, 0, None, 3, 1, "Ann"),
        ("m4", "Four", 2009, 7.5, 10_000, 30.0, 3, 0, "Ann"),
        ("unrated", "Five", 2009, None, None, None, 1, 1, None),
    ],
    "top_people_by_role": [
        ("actor", "bo", "Bo", 30.0, 3, 1),
        ("director", "ann", "Ann", 30.0, 4, 1),
    ],
    "director_careers": [
        ("ann", 2001, 2, 30.0, 2, 30.0, None),
        ("ann", 2004, 1, None, 3, 30.0, 3),
        ("ann", 2009, 1, 30.0, 4, 30.0, 5),
        ("nameless", 2001, 1, 40.0, 1, 40.0, None),
        ("namesake", 2001, 1, 20.0, 1, 20.0, None),
    ],
    "all_director_scores": [
        ("ann", "Ann", 30.0, 4),
        ("nameless", None, 40.0, 1),
        ("namesake", "Ann", 20.0, 1),
    ],
    "namesake_directors": [("ann", "Ann", 2, 4, 4), ("namesake", "Ann", 2, 1, 4)],
    "character_credits": [("m3", "namesake", "X"), ("m3", "namesake", 'a, "b"')],
    "top_directors_min_votes": [(DAY_1, "ann", "Ann", 30.0, 3)],
    "director_actor_pairs": [("ann", "bo", 3, 2001, 2004, 30.0)],
    "role_counts": [
        ("", 1, 1, 1),
        ("Director", 1, 1, 1),
        ("actor", 5, 1, 5),
        ("director", 7, 3, 5),
        ("writer", 1, 1, 1),
    ],
    "leaked_token_check": [
        ("movies", "m2", "Drama,\\N", "token"),
        ("movies", "m3", None, "null"),
    ],
    "hidden_director_credits": [("m1", "bo", "actor")],
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: collect_rows(
        discover_jobs()[job](spark, add_rows(tmp_path, **tables))
    )


@pytest.mark.parametrize("job", HISTORY_RESULTS)
def test_history_job_returns_expected_rows(run, job):
    assert_same_rows(run(job, **HISTORY), HISTORY_RESULTS[job])


@pytest.mark.parametrize("job", SINGLE_DUMP_RESULTS)
def test_report_job_returns_expected_rows(run, job):
    assert_same_rows(run(job, **SINGLE_DUMP), SINGLE_DUMP_RESULTS[job])


def test_validate_landed_files_counts_lines_by_type_and_handles_empty_files(run):
    datasets = [RATINGS.name, RATINGS.name, RATINGS.name, "unknown"]
    files = [
        (file_id, name, "path", at(DAY_1), at(DAY_1))
        for file_id, name in enumerate(datasets)
    ]
    raw_lines = [RATINGS.header, "a\tb\tc", "a\tb\tc", " \t", '"a\tb"', "a\t\t\t"]
    lines = [(0, line_number, text) for line_number, text in enumerate(raw_lines, 1)]
    lines += [(1, 1, RATINGS.header.upper()), (3, 2, "a")]
    assert run("validate_landed_files", landed_files=files, landed_lines=lines) == [
        (0, RATINGS.name, True, 4, 1, 1, 1),
        (1, RATINGS.name, False, 0, 0, 0, 0),
        (2, RATINGS.name, False, 0, 0, 0, 0),
    ]


def test_column_profile_classifies_raw_string_values(run):
    values = [None, "\\N", " NULL ", "", " ", "a", " a", "A", "😀😀"]
    profile = run(
        "column_profile", title_ratings=[rating("tt1", value, None) for value in values]
    )
    assert [row[2:] for row in profile] == [
        ("average_rating", 9, 1, 2, 2, 1, 3, 2),
        ("num_votes", 9, 9, 0, 0, 0, 0, None),
        ("tconst", 9, 0, 0, 0, 0, 1, 3),
    ]


def test_load_duration_counts_second_boundaries_crossed(run):
    loads = [(DAY_1, at(DAY_1) + timedelta(seconds=offset)) for offset in (0.9, 1.1)]
    loads += [(DAY_2, at(DAY_2, 23)), (DAY_2, at(DAY_3, 0))]
    ratings = [rating("tt1", day=day, loaded=loaded_at) for day, loaded_at in loads]
    assert run("load_duration_report", title_ratings=ratings) == [
        (RATINGS.name, DAY_1, 2, 1, 0, 0),
        (RATINGS.name, DAY_2, 2, 49 * 3600, 1, 3),
    ]


def test_duplicate_keys_distinguishes_identical_from_conflicting_rows(run):
    ratings = [
        rating("copy", None),
        rating(" copy", "\\N"),
        rating("once"),
        *[rating(None)] * 2,
    ]
    credits = [
        credit("tt1", "nm1"),
        credit("tt1", "nm1", "Director"),
        credit("tt1", "nm2"),
    ]
    assert run("duplicate_keys", title_ratings=ratings, title_principals=credits) == [
        ("title_principals", DAY_1, "tt1", "nm1", 2, 2),
        ("title_ratings", DAY_1, "copy", "", 2, 1),
    ]


def test_title_is_orphaned_only_if_missing_from_latest_dump(run):
    orphans = run(
        "orphan_titles",
        title_basics=[title("dropped"), title("invalid", year="x", day=DAY_2)],
        title_ratings=[
            rating("dropped"),
            rating("dropped "),
            rating("invalid"),
            rating("\\N"),
        ],
        title_principals=[credit("never", None)],
    )
    assert orphans == [("dropped", 2, 0), ("never", 0, 1)]


def test_errors_with_null_ids_are_matched_across_runs(run):
    invalid_ids = {DAY_1: [None, "fixed"], DAY_2: [None, "\\N", "fresh"]}
    trends = run(
        "new_errors_alert",
        title_basics=[title("tt1", day=day) for day in (DAY_1, DAY_2, DAY_3)],
        title_ratings=[
            rating(title_id, "11", day=day)
            for day in invalid_ids
            for title_id in invalid_ids[day]
        ],
    )
    counts = [(day, *metrics) for day, _, *metrics in trends]
    assert counts == [(DAY_1, 2, 2, 0, 0), (DAY_2, 3, 1, 1, 1), (DAY_3, 0, 0, 0, 2)]


def test_reconcile_popularity_classifies_strict_vs_lenient_differences(run):
    duplicate_as_short = (
        "retyped",
        "short",
        "A title",
        "A title",
        "0",
        "2010",
        "2011",
        "90",
        "Drama",
    )
    titles = [
        *map(title, ("same", "rerated", "retyped")),
        title("timeless", runtime=None),
    ]
    ratings = [*map(rating, ("same", "retyped", "timeless"))]
    differences = run(
        "reconcile_popularity",
        title_basics=[*titles, (*duplicate_as_short, DAY_1, at(DAY_1))],
        title_ratings=[*ratings, rating("rerated", "10"), rating("rerated", "9")],
    )
    assert differences == [
        ("rerated", "score", 40.0, 36.0),
        ("retyped", "only_strict", 28.0, None),
        ("timeless", "only_lenient", None, 28.0),
    ]


def test_known_for_check_merges_and_deduplicates_titles_across_rows(run):
    known_for_values = ["listed, both,,\\N", "both,credited", None]
    results = run(
        "known_for_check",
        name_basics=[
            ("nm1", *[None] * 4, known_for, DAY_1, at(DAY_1))
            for known_for in known_for_values
        ],
        title_basics=[title("listed"), title("both"), title("both")],
        title_principals=map(
            credit, ["both", "credited", "listed"], ["nm1", "nm1", "nm2"]
        ),
    )
    assert results == [
        ("nm1", "both", True, True),
        ("nm1", "credited", False, True),
        ("nm1", "listed", True, False),
    ]


def test_unmatched_people_distinguishes_missing_records_from_missing_names(run):
    credits = [credit("tt1", "absent")] * 2 + [
        credit(None, "absent"),
        credit("tt1", None),
    ]
    unmatched = run(
        "unmatched_people",
        title_principals=[*credits, credit("tt1", "blank"), credit("tt1", "named")],
        name_basics=map(
            person, ["blank", "blank", "named", "named"], [None, "\\N", "", "Ann"]
        ),
    )
    assert unmatched == [("absent", "not_listed", 3, 1), ("blank", "no_name", 1, 1)]


def test_deduplication_keeps_most_complete_row_under_each_rule(run):
    best_lenient_row = (
        "tt1",
        "movie",
        "Rich",
        "Original",
        "0",
        "2010",
        "2011",
        "90",
        None,
        DAY_1,
        at(DAY_1),
    )
    best_strict_row = (
        "tt1",
        "movie",
        "Lean",
        None,
        None,
        "2010",
        None,
        "90",
        "Drama",
        DAY_1,
        at(DAY_1),
    )
    tables = {
        "title_basics": [best_lenient_row, best_strict_row],
        "title_ratings": [rating("tt1", "7,5", "12K")],
    }
    profile = run("completeness_profile", **tables)
    assert [
        (dataset, rule, completeness, share)
        for dataset, rule, _, completeness, _, share in profile
    ] == [
        ("title_basics", "lenient", 5, 0.5),
        ("title_basics", "lenient", 7, 0.5),
        ("title_basics", "strict", 3, 0.5),
        ("title_basics", "strict", 4, 0.5),
        ("title_ratings", "lenient", 0, 1.0),
        ("title_ratings", "strict", 2, 1.0),
    ]
    assert run("silver_movies")[0][1] == "Lean" and run("dated_movies")[0][3] == "Rich"


def test_dump_is_flagged_truncated_when_over_ten_percent_of_keys_are_removed(run):
    ids_by_day = {DAY_1: range(10), DAY_2: [*range(1, 11), 10], DAY_3: range(3, 11)}
    ratings = [
        rating(f"tt{number}", day=day)
        for day in ids_by_day
        for number in ids_by_day[day]
    ]
    assert run("dump_turnover", title_ratings=[*ratings, rating(None, day=DAY_2)]) == [
        (RATINGS.name, DAY_2, DAY_1, 9, 1, 1, False),
        (RATINGS.name, DAY_3, DAY_2, 8, 0, 2, True),
    ]
