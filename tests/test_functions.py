"""Unit tests for the parsing, scoring and time functions. Malformed inputs are synthetic."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from reelmart.functions.cells import (
    cell,
    json_strings,
    leak_problem,
    list_items,
    to_decimal,
    to_integer,
)
from reelmart.functions.scores import score_desc, popularity, published, published_mean
from reelmart.functions.times import to_utc_date, utc_midnight
from reelmart.session import create_local_df

PARSER_CASES = {
    cell: {
        " a b ": "a b",
        "\ta": "\ta",
        "None": "None",
        "NA": "NA",
        "null": "null",
        **dict.fromkeys([None, "", "  ", "\\N", " \\N ", "NULL"]),
    },
    to_integer: {
        "+7": 7,
        "-007": -7,
        "2147483647": 2147483647,
        **dict.fromkeys(
            [None, "2147483648", "310.0", "12K", "1e3", "\t1", "1\n", "１", "-"]
        ),
    },
    to_decimal: {
        "7": 7.0,
        "7.": 7.0,
        "-.5": -0.5,
        "75e-1": 7.5,
        **dict.fromkeys([None, "7,5", "NaN", "Infinity", "1e999", "7d", "0x1p3", "."]),
    },
    list_items: {
        "Drama,, Comedy,Drama": ["Drama", "Comedy"],
        "drama,Drama,\\N,NULL": ["drama", "Drama"],
        ",": [],
        None: None,
    },
    json_strings: {
        '["a, \\"b\\u00e9\\"", null]': ['a, "bé"', None],
        "[]": [],
        **dict.fromkeys(
            [None, "Bare", '"A"', '["A', '["A",1]', '["A"]x', "['A']", '[["A"]]']
        ),
    },
    leak_problem: {None: "null", "Drama,\\N": "token", "Drama": None, "\\n": None},
}


@pytest.mark.parametrize("read", PARSER_CASES, ids=lambda parser: parser.__name__)
def test_parser_returns_expected_values(spark, read):
    input_df = create_local_df(
        spark, [(text,) for text in PARSER_CASES[read]], "text string"
    )
    assert dict(input_df.select("text", read("text")).collect()) == PARSER_CASES[read]


def test_large_json_array_is_parsed_without_truncation(spark):
    text = "[" + ",".join(['"a\\"b"'] * 20_000) + "]"
    input_df = create_local_df(spark, [(text,)], "text string")
    assert input_df.select(F.size(json_strings("text"))).first()[0] == 20_000


def test_popularity_is_null_without_votes_and_zero_for_one_vote(spark):
    rows = [(8.0, 0), (8.0, 1), (8.0, 1000), (1.005, 10)]
    ratings_df = create_local_df(spark, rows, "average_rating double, num_votes int")
    scores = dict(ratings_df.select("num_votes", published(popularity())).collect())
    assert scores == {0: None, 1: 0.0, 1000: 24.0, 10: 1.01}


def test_published_mean_rounds_half_up(spark):
    rows = [("half", 28.01), ("half", 28.02), ("half", None), ("none", None)]
    scores_df = create_local_df(spark, rows, "kind string, score double")
    means = dict(scores_df.groupBy("kind").agg(published_mean("score")).collect())
    assert means == {"half": 28.02, "none": None}


def test_ranking_ignores_floating_point_error(spark):
    rows = [("b", 0.1 + 0.2), ("a", 0.3), ("0", None), ("c", 0.31)]
    ranked_df = create_local_df(spark, rows, "id string, score double").orderBy(
        score_desc("score"), "id"
    )
    assert [row.id for row in ranked_df.collect()] == ["c", "a", "b", "0"]


def test_dates_use_utc_regardless_of_session_time_zone(spark):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999_999, UTC) for year in (1969, 2024)
    ]
    input_df = create_local_df(spark, [(ts,) for ts in timestamps], "at timestamp")
    rows = input_df.select(
        to_utc_date("at"), F.unix_seconds(utc_midnight(to_utc_date("at")))
    ).collect()
    assert dict(rows) == {
        date(1969, 12, 31): -86_400,
        date(2024, 12, 31): 1_735_603_200,
    }
