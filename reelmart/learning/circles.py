"""Community detection: group titles that share much of their cast and crew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.scores import score_desc
from reelmart.network.graph import PERSON_ID, TITLE_ID, CreditGraph
from reelmart.operators.ranking import top_n_per_group
from reelmart.sources.folders import stash

# Title count at which a person's vote weight is halved.
_PROLIFIC_TITLE_THRESHOLD = 150


def detect_title_communities(edges: DataFrame, num_iterations: int = 3) -> DataFrame:
    """Assign each title a community (`circle`) by weighted label propagation.

    `edges` must be materialised and include each person's title count, `titles`. A title starts
    with the label of its highest-weighted person. In each iteration, people take the most common
    label among their titles, and titles take the label with the most weight among their crew.

    Every credit counts. Weight grows with title count, then decays for very prolific people, whose
    incidental links to everyone would otherwise merge all communities into one.
    """
    weight = F.log1p("titles") / (
        1 + F.pow(F.col("titles") / _PROLIFIC_TITLE_THRESHOLD, 2)
    )
    weighted_edges = edges.select(TITLE_ID, PERSON_ID, weight.alias("voice"))
    seed_label = F.max(F.struct("voice", F.xxhash64(PERSON_ID).alias("circle")))
    title_labels = weighted_edges.groupBy(TITLE_ID).agg(
        seed_label["circle"].alias("circle")
    )
    with CreditGraph(weighted_edges) as graph:
        for _ in range(num_iterations):
            person_labels = _weighted_majority_vote(
                graph.send(title_labels, TITLE_ID), PERSON_ID, F.lit(1)
            )
            title_labels = _weighted_majority_vote(
                graph.send(person_labels, PERSON_ID), TITLE_ID, F.col("voice")
            )
        return stash(title_labels)


def _weighted_majority_vote(
    votes: DataFrame, vertex_key: str, weight: Column
) -> DataFrame:
    vote_totals = votes.groupBy(vertex_key, "circle").agg(
        F.sum(weight).alias("support")
    )
    return top_n_per_group(
        vote_totals, [vertex_key], [score_desc("support"), "circle"], 1
    ).drop("support")
