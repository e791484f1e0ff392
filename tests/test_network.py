"""Tests comparing the network jobs with brute-force Python implementations."""

import random
from collections import defaultdict
from itertools import combinations, pairwise

import pytest

from reelmart.network.distance import collaboration_distance
from reelmart.network.graph import CreditGraph, credit_edges
from reelmart.network.groups import collaboration_groups
from reelmart.network.influence import people_influence
from reelmart.network.partnerships import find_partnerships
from reelmart.network.similar_titles import find_similar_crews
from reelmart.operators.skew import Skew
from reelmart.plans.strict_silver import Catalogue
from reelmart.sources.dumps import Dumps
from tests.support import (
    LARGE_DATA_CONF,
    add_rows,
    assert_same_rows,
    credit,
    create_dumps,
    expected_rows,
    collect_rows,
    scratch_tables,
    with_settings,
)


class Network:
    """In-memory reference graph built from the latest credits in a data directory."""

    def __init__(self, data_dir: str):
        self.crews = defaultdict(set)
        self.careers = defaultdict(set)
        for movie_id, person_id in expected_rows("credit_edges", data_dir):
            self.crews[movie_id].add(person_id)
            self.careers[person_id].add(movie_id)

    def distances(self, source: str) -> dict[str, int]:
        distances, queue = {source: 0}, [source]
        for current in queue:
            neighbors = set().union(
                *(self.crews[movie_id] for movie_id in self.careers[current])
            )
            for neighbor in neighbors - set(distances):
                distances[neighbor] = distances[current] + 1
                queue.append(neighbor)
        return distances

    def groups(self) -> list[tuple]:
        rows, unvisited = [], set(self.careers)
        while unvisited:
            component = set(self.distances(min(unvisited)))
            rows += [(member, min(component), len(component)) for member in component]
            unvisited -= component
        return rows

    def influences(self) -> list[tuple]:
        uniform_rank = 1 / len(self.careers)
        ranks = dict.fromkeys(self.careers, uniform_rank)
        for _ in range(20):
            contributions = {
                movie_id: sum(
                    ranks[member] / len(self.careers[member]) for member in crew
                )
                / len(crew)
                for movie_id, crew in self.crews.items()
            }
            ranks = {
                person_id: 0.15 * uniform_rank
                + 0.85 * sum(contributions[movie_id] for movie_id in movie_ids)
                for person_id, movie_ids in self.careers.items()
            }
        return [
            (person_id, len(self.careers[person_id]), ranks[person_id])
            for person_id in ranks
        ]


def make_costar_chain(people: list[str]) -> list[tuple]:
    """Build acting credits that link each person to the next through a shared movie."""
    return [
        credit("+".join(pair), person_id, "actor")
        for pair in pairwise(people)
        for person_id in pair
    ]


def test_dirty_data_has_skewed_person_and_title_keys(spark, rough_dir):
    edges = credit_edges(Dumps.at(spark, rough_dir).latest().credits)
    salt_buckets = Skew.measure(edges, "person_id", "movie_id").pieces
    assert (list(salt_buckets["person_id"]), list(salt_buckets["movie_id"])) == (
        ["nm1"],
        ["tt1"],
    )


def test_graph_partition_count_scales_with_size(spark):
    edges = spark.range(300_000).selectExpr("id % 50000 AS movie_id", "id AS person_id")
    with with_settings(spark, {"spark.sql.shuffle.partitions": "64"}), CreditGraph(
        edges
    ) as graph:
        # Spark only knows the edges' partitioning once the first step materializes the cache.
        assert graph.send(edges.select("person_id"), "person_id").count() == 300_000
        messages = graph.send(edges.select("person_id"), "person_id")
        assert messages.selectExpr("spark_partition_id()").distinct().count() >= 30


def test_groups_match_reference_on_dirty_data(spark, rough_dir):
    with with_settings(spark, LARGE_DATA_CONF):
        groups = collect_rows(collaboration_groups(spark, rough_dir))
    assert_same_rows(groups, Network(rough_dir).groups())


def test_groups_handle_long_chains_and_isolated_nodes(spark, tmp_path):
    people = random.Random(2).sample([f"nm{i}" for i in range(400)], 400)
    edge_cases = [
        credit("solo", " alone "),
        credit("\\N", "untitled"),
        credit("solo", None),
    ]
    credits = (
        make_costar_chain(people[:350])
        + make_costar_chain(people[350:])
        + make_costar_chain(["😀", "ｚ"])
        + edge_cases * 2
    )
    data_dir = add_rows(tmp_path, title_principals=credits)
    scratch_before = scratch_tables(spark)
    groups = collect_rows(collaboration_groups(spark, data_dir))
    assert len(scratch_tables(spark) - scratch_before) == 2
    assert_same_rows(groups, Network(data_dir).groups())
    assert {size for _, _, size in groups} == {350, 50, 2, 1}


def test_distances_match_reference_on_dirty_data(spark, rough_dir):
    rows = collect_rows(collaboration_distance(spark, rough_dir))
    network = Network(rough_dir)
    distances = network.distances("nm1")
    assert_same_rows(
        rows,
        [(person_id, "nm1", distances.get(person_id)) for person_id in network.careers],
    )


def test_distances_have_no_depth_limit_and_break_source_ties_by_lowest_id(
    spark, tmp_path
):
    people = [f"nm{i:02d}" for i in range(25)]
    director_credits = [credit("a", "nm00"), credit("b", "nm05"), credit("b", "nm05")]
    other_credits = [credit(movie_id, "far", "Director") for movie_id in "cd"]
    data_dir = add_rows(
        tmp_path,
        title_principals=make_costar_chain(people) + director_credits + other_credits,
    )
    expected = [
        ("far", "nm00", None),
        *((person_id, "nm00", n) for n, person_id in enumerate(people)),
    ]
    assert collect_rows(collaboration_distance(spark, data_dir)) == expected


def test_influence_matches_reference_on_dirty_data(spark, rough_dir):
    rows = collect_rows(people_influence(spark, rough_dir))
    assert_same_rows(rows, Network(rough_dir).influences())
    assert sum(influence for _, _, influence in rows) == pytest.approx(1)


@pytest.mark.parametrize(
    "job", [collaboration_groups, collaboration_distance, people_influence]
)
def test_empty_credits_produce_empty_output(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("crowded_pairs", [0, 4, 100])
def test_deferring_high_fanout_movies_preserves_partnerships(
    spark, rough_dir, crowded_pairs
):
    pairs = find_partnerships(
        Catalogue.latest(spark, rough_dir), crowded_pairs=crowded_pairs
    )
    assert_same_rows(
        collect_rows(pairs), expected_rows("director_actor_pairs", rough_dir)
    )


@pytest.mark.parametrize(
    ("similarity", "largest_sorted"), [(0.75, 100), (0.75, 6), (0.5, 100)]
)
def test_similar_crews_match_brute_force(spark, tmp_path, similarity, largest_sorted):
    rng = random.Random(4)
    crew_pools = [range(start, start + 9) for start in range(0, 72, 8)]
    credits = [
        credit(f"tt{movie_idx}", f"nm{person_idx}")
        for movie_idx in range(300)
        for person_idx in [
            -1,
            *rng.sample(crew_pools[movie_idx % 9], rng.randint(2, 9)),
        ]
    ]
    edges = credit_edges(
        create_dumps(spark, tmp_path, title_principals=credits).latest().credits
    )
    crews = sorted(Network(str(tmp_path)).crews.items())
    expected = [
        (a, b, len(crew_a & crew_b), len(crew_a & crew_b) / len(crew_a | crew_b))
        for (a, crew_a), (b, crew_b) in combinations(crews, 2)
        if len(crew_a & crew_b) >= max(4, similarity * len(crew_a | crew_b))
    ]
    result_df = find_similar_crews(
        edges, min_similarity=similarity, largest_sorted_crew=largest_sorted
    )
    assert len(expected) > 100
    assert_same_rows(collect_rows(result_df), expected)
