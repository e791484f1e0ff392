"""Connected components of a graph represented as an edge list.

The algorithm alternates large-star and small-star steps (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014). The edge count never increases, and the number of iterations is
logarithmic in the length of a path, whereas label propagation would need one iteration per edge.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reelmart.sources.folders import Scratch


def connected_component_roots(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest id in its connected component.

    `edges` has two id columns, in either order. Roots do not get a row of their own. Edges with a
    null endpoint are ignored. At most two copies of the edges are stored at any time.
    """
    id_cols = edges.columns
    oriented = edges.select(
        F.greatest(*id_cols).alias("high"),
        F.least(*id_cols).alias("low"),
        F.lit(True).alias("moved"),
    ).where(F.col("high") != F.col("low"))
    with Scratch(edges.sparkSession) as scratch:
        current, num_changed = _checkpoint_edges(scratch, oriented)
        while num_changed:
            previous = current
            current, num_changed = _checkpoint_edges(
                scratch, _small_star(_large_star(previous))
            )
            scratch.release(previous)
        return scratch.keep(current).toDF("node", "root")


def _checkpoint_edges(scratch: Scratch, edges: DataFrame) -> tuple[DataFrame, int]:
    """Write the deduplicated edges to scratch storage and return them with the number changed."""
    observation = Observation()
    deduplicated = edges.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))
    observed = deduplicated.observe(observation, F.count_if("moved").alias("moves"))
    return scratch.stash(observed.drop("moved")), observation.get["moves"]


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `lowest` neighbour, if that neighbour has a smaller id.

    `node` is an aggregate rather than the grouping key, so joining on it forces a new shuffle.
    AQE needs that shuffle to split the skewed partitions of high-degree nodes, which change
    between iterations.
    """
    min_df = edges.groupBy("high").agg(
        F.max("high").alias("node"), F.min("low").alias("lowest")
    )
    return min_df.drop("high")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    return edges.join(
        _min_neighbours(edges), F.col("low") == F.col("node"), "left"
    ).select(
        "high",
        F.coalesce("lowest", "low").alias("low"),
        F.isnotnull("lowest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to the smallest of them."""
    is_rewired = F.col("low") != F.col("lowest")
    return edges.join(_min_neighbours(edges), F.col("high") == F.col("node")).select(
        F.when(is_rewired, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("lowest").alias("low"),
        (F.col("moved") | is_rewired).alias("moved"),
    )
