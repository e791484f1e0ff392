"""PageRank of people over the bipartite person-title graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.network.graph import PERSON_ID, TITLE_ID, CreditGraph, credit_edges
from reelmart.operators.skew import Skew
from reelmart.sources.dumps import Dumps
from reelmart.sources.folders import stash

_CHECKPOINT_INTERVAL = 4


def rank_people(
    edges: DataFrame, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each person's `title_count` and PageRank score, `influence`. The scores sum to 1.

    Each iteration distributes a person's score evenly across their titles, then each title's total
    evenly across its people. The iterations use numeric surrogate keys, which are cheaper to sort,
    hash and shuffle than the original IDs.
    """
    people = _assign_numeric_ids(edges, PERSON_ID, "person_number")
    titles = _assign_numeric_ids(edges, TITLE_ID, "title_number")
    skew = Skew.measure(edges, PERSON_ID, TITLE_ID)
    indexed_edges = skew.join(skew.join(edges, people, [PERSON_ID]), titles, [TITLE_ID])
    indexed_edges = stash(
        indexed_edges.select("person_number", "title_number").toDF(PERSON_ID, TITLE_ID)
    )
    ranks = _run_pagerank(indexed_edges, people.count(), iterations, damping)
    ranks = ranks.withColumnRenamed(PERSON_ID, "person_number")
    return people.join(ranks, "person_number").drop("person_number")


def people_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank influence of every person credited in the latest dump.

    Unlike a title count, this score rewards working with well-connected people.
    """
    return rank_people(credit_edges(Dumps.at(spark, data_dir).latest().credits))


def _assign_numeric_ids(
    edges: DataFrame, id_column: str, output_column: str
) -> DataFrame:
    """Assign a numeric surrogate key to each distinct ID.

    The keys depend on row order, so they are materialized immediately to stay stable on retries.
    """
    return stash(
        edges.select(id_column)
        .distinct()
        .withColumn(output_column, F.monotonically_increasing_id())
    )


def _run_pagerank(
    edges: DataFrame, num_people: int, iterations: int, damping: float
) -> DataFrame:
    uniform_rank = 1 / max(num_people, 1)
    title_count = F.count("*").alias("title_count")
    contribution = (F.col("influence") / F.col("title_count")).alias("share")
    influence = ((1 - damping) * uniform_rank + damping * F.sum("share")).alias(
        "influence"
    )
    ranks = edges.groupBy(PERSON_ID).agg(
        title_count, F.lit(uniform_rank).alias("influence")
    )
    with CreditGraph(edges) as graph:
        for remaining in reversed(range(iterations)):
            person_contribs = graph.send(
                ranks.select(PERSON_ID, contribution), PERSON_ID
            )
            title_contribs = person_contribs.groupBy(TITLE_ID).agg(
                F.avg("share").alias("share")
            )
            ranks = (
                graph.send(title_contribs, TITLE_ID)
                .groupBy(PERSON_ID)
                .agg(title_count, influence)
            )
            if remaining % _CHECKPOINT_INTERVAL == 0:
                ranks = stash(ranks)
    return ranks
