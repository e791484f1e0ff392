"""Recommend performers to directors using communities (`circle`) in the credit graph.

A director's `affinity` is the fraction of their titles that belong to a community. A performer's
`standing` is their share of the community's acting credits. A pair's score is the maximum product
of the two over all communities. The whole catalogue acts as a fallback community with a small
affinity for everyone, so new and isolated directors also get a full list.

The search avoids scoring all pairs. It starts with the top performers of a director's communities,
then expands only the communities that could still change that director's results, until none
remain. Each expansion splits a community's candidates into more hash buckets and takes the top of
each, so no task has to rank a long list. Collaborations are indexed once, so the cost of checking
a candidate does not depend on how many credits either person has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.learning.acquaintances import PAIR_COLUMNS, CollaborationIndex
from reelmart.learning.circles import detect_title_communities
from reelmart.network.graph import PERSON_ID, TITLE_ID
from reelmart.operators.ranking import top_n_with_rank, top_n_per_group
from reelmart.operators.skew import SALT, Skew
from reelmart.plans.strict_silver import DIRECTOR, PERFORMERS, Catalogue
from reelmart.session import run_concurrently, union_all, tasks_for
from reelmart.sources.folders import Scratch, stash

# Ids the publisher uses for uncredited work. They are not real people and cannot be cast.
PLACEHOLDER_IDS = ("nm0000000",)

_GLOBAL_COMMUNITY = 0
_MIN_AFFINITY = 1e-6
_DEPTH_GROWTH_FACTOR = 8
_CANDIDATE_LIST_KEYS = ["circle", "crowd"]


def recommend_performers(
    catalogue: Catalogue,
    *,
    top_n: int = 10,
    depth: int = 60,
    placeholders: Sequence[str] = PLACEHOLDER_IDS,
) -> DataFrame:
    """For each director of a cleaned movie, recommend `top_n` performers they share no title with.

    Returns director_id, performer_id, performer_name, score and rank. `depth` is the number of
    candidates evaluated per hash bucket of a community; it affects cost but not results. Ids in
    `placeholders` are never recommended.
    """
    skew = catalogue.skew
    cast = stash(catalogue.cast_crew)
    is_castable = F.col("role").isin(*PERFORMERS) & ~F.col(PERSON_ID).isin(
        *placeholders
    )
    person_stats = cast.groupBy(PERSON_ID).agg(
        F.count("*").alias("titles"),
        F.bool_or(F.col("role") == DIRECTOR).alias("directs"),
        F.bool_or(is_castable).alias("performs"),
    )
    with Scratch(cast.sparkSession) as scratch:
        edges = scratch.stash(
            skew.join(
                cast.select(TITLE_ID, PERSON_ID, "role"), person_stats, [PERSON_ID]
            )
        )
        relevant_edges = edges.where("directs OR performs")
        community_credits = scratch.stash(
            skew.join(
                relevant_edges, detect_title_communities(edges), [TITLE_ID], "left"
            )
        )
        directors = community_credits.where("directs")
        performers = community_credits.where("performs")
        builders = {
            "interests": lambda: scratch.stash(
                _compute_affinities(directors, catalogue.movies, skew)
            ),
            "standings": lambda: scratch.stash(
                _standings(community_credits.where(is_castable))
            ),
            "acquaintances": lambda: CollaborationIndex(
                directors, performers, skew, scratch
            ),
        }
        affinities, standings, collaboration_index = run_concurrently(
            cast.sparkSession, builders
        ).values()
        search = _CandidateSearch(
            standings, collaboration_index, performers, skew, depth, scratch
        )
        recommendations = search.best_strangers(affinities, top_n)
    names = cast.where(is_castable).groupBy(PERSON_ID).agg(F.min("person_name"))
    return (
        Skew.measure(recommendations, "performer_id")
        .join(
            recommendations,
            names.toDF("performer_id", "performer_name"),
            ["performer_id"],
            spread_by=PAIR_COLUMNS,
        )
        .select(*PAIR_COLUMNS, "performer_name", "score", "rank")
    )


def recommend_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each director in the latest snapshots, recommend ten performers they have not worked with.

    Performers rank higher if they have many credits in the director's communities. Scores are
    comparable only within one director's recommendations.
    """
    return recommend_performers(Catalogue.latest(spark, data_dir))


def _explode_communities() -> Column:
    return F.explode(F.array_compact(F.array("circle", F.lit(_GLOBAL_COMMUNITY))))


def _compute_affinities(
    community_credits: DataFrame, movies: DataFrame, skew: Skew
) -> DataFrame:
    """Compute `affinity` per director and community. `crowd` is a hot-key title of theirs, or ''."""
    directing_credits = skew.join(
        community_credits.where(F.col("role") == DIRECTOR),
        movies,
        [TITLE_ID],
        "left_semi",
    )
    hot_title_credits = community_credits.where(
        F.col(TITLE_ID).isin(list(skew.pieces[TITLE_ID]))
    )
    directors = (
        directing_credits.select(PERSON_ID)
        .distinct()
        .join(
            hot_title_credits.groupBy(PERSON_ID).agg(F.max(TITLE_ID).alias("crowd")),
            PERSON_ID,
            "left",
        )
        .fillna("")
    )
    grouped_credits = community_credits.withColumn(
        "circle", _explode_communities()
    ).groupBy(PERSON_ID, "titles", "circle")
    affinity = F.when(F.col("circle") == _GLOBAL_COMMUNITY, _MIN_AFFINITY).otherwise(
        F.col("count") / F.col("titles")
    )
    return (
        skew.join(grouped_credits.count(), directors, [PERSON_ID], spread_by=["circle"])
        .select(PERSON_ID, "titles", "crowd", "circle", affinity)
        .toDF("director_id", "director_titles", "crowd", "circle", "affinity")
    )


def _standings(acting_credits: DataFrame) -> DataFrame:
    """Compute `standing`, each performer's share of a community's acting credits."""
    acting_credits = acting_credits.withColumn("circle", _explode_communities())
    community_sizes = acting_credits.groupBy("circle").agg(F.count("*").alias("size"))
    credit_counts = acting_credits.groupBy("circle", PERSON_ID).count()
    return (
        Skew.measure(acting_credits, "circle")
        .join(credit_counts, community_sizes, ["circle"], spread_by=[PERSON_ID])
        .select("circle", PERSON_ID, F.col("count") / F.col("size"))
        .toDF("circle", "performer_id", "standing")
    )


def _score_candidates(affinities: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join director affinities to their candidate lists and compute a `score` for each match."""
    return (
        Skew.measure_pairs(affinities, candidates, "circle")
        .join(affinities, candidates, _CANDIDATE_LIST_KEYS, spread_by=["director_id"])
        .withColumn("score", F.col("affinity") * F.col("standing"))
    )


class _CandidateSearch:
    """Iterative top-N search of communities for performers a director has not worked with."""

    def __init__(
        self,
        standings: DataFrame,
        acquaintances: CollaborationIndex,
        performers: DataFrame,
        skew: Skew,
        depth: int,
        scratch: Scratch,
    ):
        self._standings = standings
        self._acquaintances = acquaintances
        self._circles = Skew.measure(standings, "circle")
        self._directors = skew.renamed(director_id=PERSON_ID)
        hot_title_credits = performers.where(
            F.col(TITLE_ID).isin(list(skew.pieces[TITLE_ID]))
        )
        self._crowds = hot_title_credits.select(TITLE_ID, PERSON_ID).toDF(
            "crowd", "performer_id"
        )
        self._depth, self._scratch = depth, scratch

    def best_strangers(self, affinities: DataFrame, top_n: int) -> DataFrame:
        """Return each director's `top_n` with `score` and `rank`. Results survive scratch cleanup."""
        num_buckets = 1
        final_results = []
        partial_results = []
        while True:
            candidates = self._scratch.stash(self._lists(affinities, num_buckets))
            within_depth = F.col("rank") <= self._depth
            shortlist = candidates.where(within_depth)
            frontier = candidates.where(~within_depth)
            scored_pairs = _score_candidates(affinities, shortlist).select(
                *PAIR_COLUMNS, "score"
            )
            eligible_pairs = self._strangers(
                union_all([scored_pairs, *partial_results])
            )
            order = [F.desc("score"), "performer_id"]
            top_pairs = stash(
                top_n_with_rank(eligible_pairs, ["director_id"], order, top_n)
            )
            affinities = self._scratch.stash(
                self._open(affinities, frontier, top_pairs, top_n)
            )
            if affinities.isEmpty():
                return union_all([*final_results, top_pairs])
            pending_directors = stash(affinities.select("director_id").distinct())
            final_results.append(
                top_pairs.join(pending_directors, "director_id", "left_anti")
            )
            partial_results = [
                top_pairs.join(pending_directors, "director_id", "left_semi").drop(
                    "rank"
                )
            ]
            self._acquaintances.narrow_to(pending_directors)
            num_buckets *= _DEPTH_GROWTH_FACTOR

    def _lists(self, affinities: DataFrame, num_buckets: int) -> DataFrame:
        """Return each bucket's top `depth` candidates, plus the next as an upper bound on the rest.

        The cast of a hot-key title is excluded once rather than once per director.
        """
        list_keys = affinities.select(_CANDIDATE_LIST_KEYS).distinct()
        eligible = self._circles.join(
            self._standings, list_keys, ["circle"], spread_by=["performer_id"]
        ).join(self._crowds, ["performer_id", "crowd"], "left_anti")
        order = [F.desc("standing"), "performer_id"]
        bucketed = eligible.withColumn(
            "slice", F.pmod(F.xxhash64("performer_id"), F.lit(num_buckets))
        )
        return top_n_with_rank(
            bucketed, [*_CANDIDATE_LIST_KEYS, "slice"], order, self._depth + 1
        )

    def _strangers(self, scored_pairs: DataFrame) -> DataFrame:
        """Drop past collaborators and keep each pair's top score, using one shuffle for both."""
        collaborations = self._acquaintances.covering(scored_pairs).withColumn(
            "has_met", F.lit(True)
        )
        combined = scored_pairs.unionByName(collaborations, allowMissingColumns=True)
        return (
            self._directors.scatter(combined, "director_id", ["performer_id"])
            .repartition(
                tasks_for(combined.sparkSession, combined.count()), "director_id", SALT
            )
            .groupBy(*PAIR_COLUMNS, SALT)
            .agg(F.max("score").alias("score"), F.count("has_met").alias("meetings"))
            .where(F.col("meetings") == 0)
            .select(*PAIR_COLUMNS, "score")
        )

    def _open(
        self,
        affinities: DataFrame,
        frontier: DataFrame,
        top_pairs: DataFrame,
        top_n: int,
    ) -> DataFrame:
        """Return the affinities whose best unevaluated candidate would make the director's top N."""
        next_candidates = top_n_per_group(
            frontier, _CANDIDATE_LIST_KEYS, [F.desc("standing"), "performer_id"], 1
        )
        cutoffs = top_pairs.where(F.col("rank") == top_n).select(*PAIR_COLUMNS, "score")
        candidates_with_cutoff = self._directors.join(
            _score_candidates(affinities, next_candidates),
            cutoffs.toDF("director_id", "last_id", "last_score"),
            ["director_id"],
            "left",
            ["circle"],
        )
        return candidates_with_cutoff.where(
            "last_id IS NULL OR score > last_score OR score = last_score AND performer_id < last_id"
        ).select(affinities.columns)
