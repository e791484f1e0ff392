"""Connected components of the collaboration graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.network.graph import PERSON_ID, TITLE_ID, credit_edges
from reelmart.operators.components import connected_component_roots
from reelmart.operators.skew import Skew
from reelmart.sources.dumps import Dumps


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each person's `group_id` (the smallest ID in their component) and `group_size`."""
    anchors = edges.groupBy(TITLE_ID).agg(F.min(PERSON_ID).alias("anchor"))
    anchor_edges = Skew.measure(edges, TITLE_ID, PERSON_ID).join(
        edges, anchors, [TITLE_ID]
    )
    roots = connected_component_roots(anchor_edges.select(PERSON_ID, "anchor")).toDF(
        PERSON_ID, "group_id"
    )
    members = (
        edges.select(PERSON_ID)
        .distinct()
        .join(roots, PERSON_ID, "left")
        .withColumn("group_id", F.coalesce("group_id", PERSON_ID))
    )
    non_root_counts = roots.groupBy("group_id").count()
    return (
        Skew.measure(roots, "group_id", PERSON_ID)
        .join(members, non_root_counts, ["group_id"], "left")
        .select(
            PERSON_ID,
            "group_id",
            (F.coalesce("count", F.lit(0)) + 1).alias("group_size"),
        )
    )


def collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the people in the latest dump into components connected by shared titles.

    Small components indicate isolated communities or IDs that failed to link. Returns one row per
    person; each component is identified by its smallest person ID.
    """
    return find_connected_components(
        credit_edges(Dumps.at(spark, data_dir).latest().credits)
    )
