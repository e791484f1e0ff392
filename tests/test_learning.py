"""Tests for the ML jobs: holdout accuracy, data leakage and edge cases."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmart.learning.casting import (
    PLACEHOLDER_IDS,
    recommend_cast,
    recommend_performers,
)
from reelmart.learning.genres import predict_genres, predict_missing_genre
from reelmart.learning.ratings import predict_movie_rating, predict_ratings
from reelmart.learning.segments import cluster_movies
from reelmart.plans.strict_silver import PERFORMERS, Catalogue, CleanTables
from reelmart.sources.folders import stash
from tests.support import (
    add_rows,
    assert_same_rows,
    credit,
    person,
    collect_rows,
    shuffle_writes,
    shuffled_rows,
    make_director_dump,
    title,
    with_settings,
)

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def rough(spark, rough_dir) -> Catalogue:
    catalogue = Catalogue.latest(spark, rough_dir)
    return CleanTables(
        *map(stash, (catalogue.movies, catalogue.ratings, catalogue.cast_crew))
    )


def items(genres: str | None) -> set[str]:
    return {genre.strip(" ") for genre in (genres or "").split(",")} - {
        "",
        "\\N",
        "NULL",
    }


def is_held_out(predictions: list[tuple]):
    return F.col("movie_id").isin([row[0] for row in predictions if row[2] == "test"])


def test_rating_model_outperforms_mean_baseline(spark, large_dir):
    predictions = predict_movie_rating(spark, large_dir).toArrow().to_pandas()
    train = predictions[predictions.subset == "train"]
    test = predictions[predictions.subset == "test"]
    rmse = np.sqrt(((test.predicted_rating - test.actual_rating) ** 2).mean())
    baseline_rmse = np.sqrt(
        ((train.actual_rating.mean() - test.actual_rating) ** 2).mean()
    )
    assert 0.15 <= len(test) / (len(test) + len(train)) <= 0.25
    assert rmse <= 0.95 * baseline_rmse


def test_rating_model_has_no_leakage_from_test_ratings_or_vote_counts(rough):
    rows = collect_rows(predict_ratings(rough))
    assert [row[:1] for row in rows] == collect_rows(rough.movies, "movie_id")
    for _, actual, subset, predicted in rows:
        assert 0 <= predicted <= 10 and (actual is None) == (subset == "unrated")

    perturbed_rating = F.when(is_held_out(rows), 0.5).otherwise(F.col("average_rating"))
    ratings_df = rough.ratings.withColumns(
        {"average_rating": perturbed_rating, "num_votes": F.lit(1)}
    )
    perturbed_rows = collect_rows(
        predict_ratings(CleanTables(rough.movies, ratings_df, rough.cast_crew))
    )
    assert perturbed_rows != rows and [row[2:] for row in perturbed_rows] == [
        row[2:] for row in rows
    ]


def test_genre_model_outperforms_most_frequent_baseline(spark, large_dir):
    rows = collect_rows(predict_missing_genre(spark, large_dir))
    train = [items(genres) for _, genres, subset, _ in rows if subset == "train"]
    test = [
        (items(genres), predicted)
        for _, genres, subset, predicted in rows
        if subset == "test"
    ]
    ((most_frequent, _),) = Counter(
        genre for genres in train for genre in genres
    ).most_common(1)
    hit_rate = np.mean([predicted in genres for genres, predicted in test])
    baseline_hit_rate = np.mean([most_frequent in genres for genres, _ in test])
    assert 0.15 <= len(test) / (len(test) + len(train)) <= 0.25
    assert hit_rate >= baseline_hit_rate + 0.05


def test_genre_model_has_no_leakage_from_test_labels(rough):
    rows = collect_rows(predict_genres(rough))
    train_genres = set().union(
        *(items(genres) for _, genres, subset, _ in rows if subset == "train")
    )
    assert [row[:2] for row in rows] == collect_rows(rough.movies, "movie_id", "genres")
    for _, genres, subset, predicted in rows:
        assert predicted in train_genres and (not items(genres)) == (
            subset == "unlabelled"
        )

    perturbed_genres = F.when(is_held_out(rows), "Leaked").otherwise(F.col("genres"))
    movies_df = rough.movies.withColumn("genres", perturbed_genres)
    perturbed_rows = collect_rows(
        predict_genres(CleanTables(movies_df, rough.ratings, rough.cast_crew))
    )
    assert perturbed_rows != rows and [row[2:] for row in perturbed_rows] == [
        row[2:] for row in rows
    ]


def test_genre_vote_fan_out_is_distributed_across_tasks(spark, tmp_path):
    genres = [f"Genre {number:03}" for number in range(200)]
    titles = [
        title(f"tt{n}", "A very long title", genres=genres[n % 200])
        for n in range(10_000)
    ]
    data_dir = add_rows(tmp_path, title_basics=titles)
    rows = []
    coalesce_conf = {"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    with with_settings(spark, NO_BROADCASTS | coalesce_conf):
        predictions_df = predict_missing_genre(spark, data_dir)
        task_metrics = shuffle_writes(
            spark, lambda: rows.extend(collect_rows(predictions_df))
        )
    genre_counts = Counter(genre for _, genre, subset, _ in rows if subset == "train")
    assert [row[3] for row in rows] == [max(genres, key=genre_counts.get)] * 10_000
    assert max(row_count for row_count, _ in task_metrics) < 1_500_000


def test_models_handle_empty_training_set(spark, tmp_path):
    data_dir = add_rows(tmp_path, title_basics=[title("tt1", genres=",")])
    assert collect_rows(predict_movie_rating(spark, data_dir)) == [
        ("tt1", None, "unrated", 5.0)
    ]
    assert collect_rows(predict_missing_genre(spark, data_dir)) == [
        ("tt1", ",", "unlabelled", None)
    ]


def test_models_handle_identical_movies(spark, tmp_path):
    data_dir = add_rows(tmp_path, **make_director_dump("12345", movies=7))
    assert (
        collect_rows(predict_movie_rating(spark, data_dir), "predicted_rating")
        == [(7.0,)] * 7
    )
    assert [row[1:] for row in collect_rows(cluster_movies(spark, data_dir))] == [
        (0, 7, 0.0)
    ] * 7


def test_recommendations_exclude_past_collaborators_and_match_exhaustive_search(rough):
    movies_by_person = defaultdict(set)
    credits_by_role = defaultdict(set)
    for movie_id, person_id, _, role in collect_rows(rough.cast_crew):
        movies_by_person[person_id].add(movie_id)
        credits_by_role[role].add((person_id, movie_id))
    movies = {movie_id for (movie_id,) in collect_rows(rough.movies, "movie_id")}
    directors = {
        person_id
        for person_id, movie_id in credits_by_role["director"]
        if movie_id in movies
    }
    performers = {
        person_id for role in PERFORMERS for person_id, _ in credits_by_role[role]
    }

    exhaustive_rows = collect_rows(
        recommend_performers(rough, depth=len(performers) + 1)
    )

    assert {row[0] for row in exhaustive_rows} == directors
    for director in directors:
        candidates = {
            p
            for p in performers
            if not movies_by_person[p] & movies_by_person[director]
        }
        ranks = {row[1]: row[4] for row in exhaustive_rows if row[0] == director}
        assert set(ranks) <= candidates
        assert sorted(ranks.values()) == list(range(1, min(10, len(candidates)) + 1))
    assert_same_rows(
        collect_rows(recommend_performers(rough, depth=4)), exhaustive_rows
    )


def create_crew_dump(data_dir, crews: dict[str, list[str]]) -> str:
    """Write a dump from each title's crew. IDs starting with "d" are directors; the rest are actors."""
    credits = [
        credit(
            movie_id, person_id, "director" if person_id.startswith("d") else "actor"
        )
        for movie_id, crew in crews.items()
        for person_id in crew
    ]
    people = [
        person(person_id, person_id.upper())
        for person_id in set().union(*crews.values())
    ]
    titles = map(title, crews)
    return add_rows(
        data_dir, title_basics=titles, title_principals=credits, name_basics=people
    )


def test_candidates_do_not_fan_out_with_credit_count(spark, tmp_path):
    crews = {
        f"tt{n}-{k}": [f"d{n:02}", f"p{n:02}"] for n in range(40) for k in range(100)
    }
    data_dir = create_crew_dump(tmp_path, crews)
    with with_settings(spark, NO_BROADCASTS), shuffled_rows(spark) as rows_per_stage:
        recommendations = collect_rows(
            recommend_cast(spark, data_dir), "director_id", "performer_name"
        )
    expected = {n: [other for other in range(40) if other != n][:10] for n in range(40)}
    assert recommendations == [
        (f"d{n:02}", f"P{other:02}") for n in expected for other in expected[n]
    ]
    assert max(rows_per_stage) <= 2 * sum(map(len, crews.values()))


def test_past_collaborators_are_excluded_for_titles_with_many_directors(
    spark, tmp_path
):
    def make_ids(prefix: str, group: int) -> list[str]:
        return [f"{prefix}{group % 12:02}-{n:02}" for n in range(70)]

    crews = {
        f"tt{n}": make_ids("d", n) + make_ids("p", n)[:5] + make_ids("p", n + 1)[:5]
        for n in range(12)
    }
    crews["small"] = ["d05-00", "p00-00"]
    recommendations = collect_rows(
        recommend_cast(spark, create_crew_dump(tmp_path, crews)),
        "director_id",
        "performer_id",
    )
    assert (
        list(Counter(director for director, _ in recommendations).values())
        == [10] * 12 * 70
    )
    for members in map(set, crews.values()):
        assert not any(map(members.issuperset, recommendations))


def test_recommendations_predict_held_out_collaborations(spark, large_dir):
    catalogue = Catalogue.latest(spark, large_dir)
    cast_df = stash(catalogue.cast_crew)
    is_test = F.pmod(F.hash("movie_id"), F.lit(5)) == 0
    train = CleanTables(catalogue.movies, catalogue.ratings, cast_df.where(~is_test))
    recommendations = set(
        collect_rows(recommend_performers(train), "director_id", "performer_id")
    )

    def get_collaborations(credits_df) -> set[tuple]:
        directors_df = credits_df.where("role = 'director'").withColumnRenamed(
            "person_id", "director_id"
        )
        pairs_df = credits_df.where(F.col("role").isin(*PERFORMERS)).join(
            directors_df, "movie_id"
        )
        return set(collect_rows(pairs_df.select("director_id", "person_id")))

    train_pairs = get_collaborations(train.cast_crew)
    test_pairs = get_collaborations(cast_df.where(is_test))
    acting_credits = collect_rows(
        train.cast_crew.where(F.col("role").isin(*PERFORMERS)), "person_id"
    )
    most_credited = [
        person_id for (person_id,), _ in Counter(acting_credits).most_common(200)
    ]
    baseline = {
        pair
        for director in {director for director, _ in recommendations}
        for pair in [
            (director, p) for p in most_credited if (director, p) not in train_pairs
        ][:10]
    }
    assert most_credited[0] in PLACEHOLDER_IDS and most_credited[0] not in {
        p for _, p in recommendations
    }
    assert len(recommendations & test_pairs) > 3 * len(baseline & test_pairs) > 0


@pytest.mark.parametrize(
    "job", [predict_movie_rating, predict_missing_genre, cluster_movies, recommend_cast]
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
