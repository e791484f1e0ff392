"""Bipartite graph of people and titles, built from credits.

Messages are passed from people to titles and back. Person-to-person edges are never materialized,
so the cost per title is linear in its crew size rather than quadratic.
"""

from pyspark.sql import DataFrame

from reelmart.operators.skew import SALT, Skew
from reelmart.plans.strict_silver import stage_credits
from reelmart.session import shuffle_partitions
from reelmart.sources.folders import stash

PERSON_ID = "person_id"
TITLE_ID = "movie_id"

# Cached partitions are never coalesced, so avoid over-partitioning small graphs.
_MIN_EDGES_PER_PARTITION = 10_000


def credit_edges(credits: DataFrame) -> DataFrame:
    """Materialize the distinct (title, person) pairs of a raw dump, across all roles, for reuse."""
    return stash(stage_credits(credits).distinct())


class CreditGraph:
    """Materialized edges, cached for repeated joins. Use as a context manager to unpersist on exit.

    One copy per side is salted, partitioned, sorted and cached once, so each step shuffles only
    the messages. Lost cache blocks are recomputed from the materialized edges.
    """

    def __init__(self, edges: DataFrame):
        self._skew = Skew.measure(edges, PERSON_ID, TITLE_ID)
        num_partitions = _choose_partition_count(edges)
        self._by_side = {
            side: self._laid_out(edges, side, num_partitions)
            for side in (PERSON_ID, TITLE_ID)
        }

    def __enter__(self) -> "CreditGraph":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        for edges in self._by_side.values():
            edges.unpersist()

    def send(self, messages: DataFrame, side: str) -> DataFrame:
        """Join per-vertex `messages` to their edges on `side`, the person or title ID column."""
        if self._skew.pieces[side]:
            messages = self._skew.replicate(messages, side)
        return self._by_side[side].join(messages.hint("merge"), self._key(side))

    def _key(self, side: str) -> list[str]:
        return [side, SALT] if self._skew.pieces[side] else [side]

    def _laid_out(self, edges: DataFrame, side: str, num_partitions: int) -> DataFrame:
        if self._skew.pieces[side]:
            edges = self._skew.scatter(edges, side)
        join_keys = self._key(side)
        return (
            edges.repartition(num_partitions, *join_keys)
            .sortWithinPartitions(*join_keys)
            .persist()
        )


def _choose_partition_count(edges: DataFrame) -> int:
    spark = edges.sparkSession
    full_partitions = edges.count() // _MIN_EDGES_PER_PARTITION
    return min(
        shuffle_partitions(spark),
        max(full_partitions, spark.sparkContext.defaultParallelism),
    )
