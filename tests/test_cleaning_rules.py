"""Tests for the strict and lenient cleaning rules, using hand-written rows with synthetic errors."""

import pytest

from reelmart.plans.dated_gold import lenient_popularity, top_by_genre
from reelmart.plans.dated_silver import lenient_movies, lenient_ratings
from reelmart.plans.merged_gold import director_leaders, movie_popularity
from reelmart.plans.strict_silver import (
    CleanedDumps,
    clean_cast_crew,
    clean_movies,
    clean_ratings,
    movie_error_conditions,
    stage_movies,
)
from reelmart.quality.quarantine import rejected_rows
from tests.support import (
    credit,
    create_dumps,
    person,
    rating,
    collect_rows,
    make_director_dump,
    title,
)

TITLES = [
    title("at_bounds", "x" * 1000, "2000", "1"),
    title("too_old", year="1999"),
    title("no_year", year="abc"),
    title("no_runtime", runtime="\\N"),
    title("zero_runtime", runtime="0"),
    title("negative_runtime", runtime="-5"),
    title("long_title", "x" * 1001),
    title(" padded ", genres=" \\N "),
    title("twice"),
    title("twice"),
    title("fuller_is_invalid", runtime="-5"),
    title("fuller_is_invalid", genres="NULL"),
    title("\\N", " ", "1980"),
]
RATINGS = [
    rating("lowest", "0", "0"),
    rating("highest", "10"),
    rating("too_high", "10.1"),
    rating("negative", "-1"),
    rating("comma", "7,5"),
    rating("no_votes", votes="\\N"),
    rating("tie", "9.0"),
    rating("tie", "10.0"),
]


@pytest.fixture(scope="module")
def dumps(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("rules")
    return create_dumps(spark, data_dir, title_basics=TITLES, title_ratings=RATINGS)


def ids(df, column="movie_id") -> list[str]:
    return [value for (value,) in collect_rows(df, column)]


def test_strict_movies_are_validated_after_deduplication(dumps):
    valid_ids = ["at_bounds", "padded", "twice"]
    assert ids(clean_movies(dumps.titles)) == valid_ids
    relaxed_df = clean_movies(dumps.titles, first_year=1999, min_runtime=0)
    assert ids(relaxed_df) == sorted([*valid_ids, "too_old", "zero_runtime"])


def test_lenient_movies_allow_nulls_and_default_missing_genres(dumps):
    genres = dict(collect_rows(lenient_movies(dumps.titles), "tconst", "genres"))
    drama_ids = ["at_bounds", "no_runtime", "zero_runtime", "long_title", "twice"]
    unknown_ids = ["padded", "fuller_is_invalid"]
    assert genres == dict.fromkeys(drama_ids, ["Drama"]) | dict.fromkeys(
        unknown_ids, ["Unknown"]
    )


def test_staged_movies_are_valid_or_quarantined_with_reasons(dumps):
    rejected_df = rejected_rows(stage_movies(dumps.titles), movie_error_conditions())
    assert collect_rows(rejected_df, "movie_id", "reasons") == [
        ("fuller_is_invalid", "bad_runtime"),
        ("fuller_is_invalid", "duplicate"),
        ("long_title", "bad_title"),
        ("negative_runtime", "bad_runtime"),
        ("no_runtime", "bad_runtime"),
        ("no_year", "bad_year"),
        ("too_old", "before_2000"),
        ("twice", "duplicate"),
        ("zero_runtime", "bad_runtime"),
        (None, "missing_id,before_2000,bad_title"),
    ]
    assert rejected_df.count() + clean_movies(dumps.titles).count() == len(TITLES)


def test_rating_tiebreak_is_lexicographic_for_strict_and_numeric_for_lenient(dumps):
    strict = dict(
        collect_rows(clean_ratings(dumps.ratings), "movie_id", "average_rating")
    )
    lenient = dict(
        collect_rows(lenient_ratings(dumps.ratings), "tconst", "average_rating")
    )
    assert strict == {"lowest": 0, "highest": 10, "tie": 10}
    assert lenient == strict | {
        "tie": 9,
        "too_high": 10.1,
        "comma": None,
        "no_votes": 7,
    }


def test_cast_crew_keeps_top_billed_role_unless_every_role_is_set(spark, tmp_path):
    credits = [
        credit("tt1", "both", "director", "10"),
        credit("tt1", "both", "writer", "9"),
        *(
            credit("tt1", nconst, "actor")
            for nconst in ("token", "null", "long", "unlisted")
        ),
    ]
    names = {"both": "Ann", "token": "\\N", "null": None, "long": "n" * 501}
    people = [person(*item) for item in names.items()]
    dump = create_dumps(
        spark, tmp_path, title_principals=credits, name_basics=people
    ).latest()

    def collect_cast_crew(**options) -> set[tuple]:
        cleaned_df = clean_cast_crew(dump.credits, dump.people, **options)
        return set(collect_rows(cleaned_df, "person_id", "person_name", "role"))

    default_rows = {("both", "Ann", "writer"), ("token", None, "actor")}
    unmatched_rows = {
        (nconst, None, "actor") for nconst in ("null", "long", "unlisted")
    }
    assert collect_cast_crew() == default_rows
    assert collect_cast_crew(every_role=True) == default_rows | {
        ("both", "Ann", "director")
    }
    assert collect_cast_crew(keep_unmatched=True) == default_rows | unmatched_rows


def test_vote_threshold_is_inclusive_and_ties_break_by_lowest_id(spark, tmp_path):
    tied_ids = [f"tt{number}" for number in range(10, 21)]
    dumps = create_dumps(
        spark,
        tmp_path,
        title_basics=[
            title(tconst, genres="Drama,Drama") for tconst in ["tt0", *tied_ids]
        ],
        title_ratings=[
            rating("tt0", "10", "4999"),
            *(rating(tconst, "5", "5000") for tconst in tied_ids),
        ],
    )
    assert ids(top_by_genre(lenient_popularity(dumps))) == tied_ids[:10]


def test_director_ranking_groups_by_name(spark, tmp_path):
    tables = make_director_dump() | {
        "title_principals": [
            credit("tt1", "nm1"),
            credit("tt2", "nm1"),
            credit("tt3", "nm2"),
        ]
        + [credit("tt1", "nm2"), credit("tt1", "nm3"), credit("tt2", "nm3")],
        "name_basics": [
            person("nm1", "Same"),
            person("nm2", "Same"),
            person("nm3", "Other"),
        ],
    }
    catalogue = CleanedDumps(create_dumps(spark, tmp_path, **tables).latest())
    assert collect_rows(director_leaders(catalogue, movie_popularity(catalogue))) == [
        ("Same", 28.0, 3)
    ]
