"""Compute degrees of separation using breadth-first search (BFS)."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.network.graph import PERSON_ID, TITLE_ID, CreditGraph, credit_edges
from reelmart.plans.strict_silver import DIRECTOR, stage_credits
from reelmart.session import create_local_df, union_all
from reelmart.sources.dumps import Dumps
from reelmart.sources.folders import Folder, scratch_path
from reelmart.sources.tables import LogTable, Table


def find_most_prolific_director(credits: DataFrame) -> str | None:
    """Return the ID of the director with the most titles in a raw dump (smallest ID on ties)."""
    top_director = (
        stage_credits(credits, role="category")
        .where(F.col("role") == DIRECTOR)
        .groupBy(PERSON_ID)
        .agg(F.count_distinct(TITLE_ID).alias("titles"))
        .orderBy(F.desc("titles"), PERSON_ID)
        .first()
    )
    return top_director[PERSON_ID] if top_director else None


def compute_shortest_distances(edges: DataFrame, source_id: str) -> DataFrame:
    """Return each person's distance from `source_id` in shared-title hops, or null if unreachable.

    Each BFS level is written to shared storage until the frontier is empty. A level's neighbours
    are in the same or an adjacent level, so only the last two are needed to exclude visited people.
    """
    spark = edges.sparkSession
    folder = Folder(spark, scratch_path(spark, "distances"))
    frontier = create_local_df(spark, [(source_id,)], f"{PERSON_ID} string")
    recent_levels = []
    with CreditGraph(edges) as graph:
        for distance in count():
            level = LogTable(folder / f"distance={distance}", f"{PERSON_ID} string")
            if not level.append(frontier):
                break
            recent_levels = [level.read(), *recent_levels[:1]]
            titles = graph.send(recent_levels[0], PERSON_ID).select(TITLE_ID).distinct()
            neighbours = graph.send(titles, TITLE_ID).select(PERSON_ID).distinct()
            frontier = neighbours.exceptAll(union_all(recent_levels))
    distances = Table(folder, f"{PERSON_ID} string, distance int").read()
    people = (
        edges.select(PERSON_ID).distinct().withColumn("source_id", F.lit(source_id))
    )
    return people.join(distances, PERSON_ID, "left")


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's distance from the most prolific director in the latest dump.

    A shared title counts as one hop. `distance` is 0 for that director (`source_id`) and null for
    unreachable people.
    """
    credits = Dumps.at(spark, data_dir).latest().credits
    source_id = find_most_prolific_director(credits)
    if source_id is None:
        return create_local_df(
            spark, [], f"{PERSON_ID} string, source_id string, distance int"
        )
    return compute_shortest_distances(credit_edges(credits), source_id)
