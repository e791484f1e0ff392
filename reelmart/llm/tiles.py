"""Pairwise comparison within arbitrarily large buckets, using tiles of bounded size.

Each bucket is split into slices, and a tile is a pair of slices. A task compares the two slices and
emits only connected components, rather than all pairs. A small bucket fits in a single tile.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.skew import Skew

TILE_KEYS = ["bucket", "left_slice", "right_slice"]


def replicate_to_tiles(members: DataFrame, skew: Skew, slice_weight: int) -> DataFrame:
    """Replicate each member to its tiles, flagged as `on_left`, `on_right` or both.

    `members` must have `bucket`, `node`, `weight` and boolean `settled` columns. Each pair in a
    bucket is compared in exactly one tile, unless both are `settled`. `skew` must have been
    measured on `bucket`.
    """

    def count_slices(condition):
        return F.ceil(
            F.sum(F.when(condition, F.col("weight")).otherwise(0)) / slice_weight
        )

    is_settled = F.col("settled")
    slice_id = F.col("slice")
    open_slices = F.col("open_slices")
    settled_slices = F.col("settled_slices")
    buckets = (
        members.groupBy("bucket")
        .agg(
            count_slices(~is_settled).alias("open_slices"),
            count_slices(is_settled).alias("settled_slices"),
            F.count("*").alias("members"),
        )
        .where((F.col("members") > 1) & (open_slices > 0))
    )
    node_hash = F.xxhash64("node")
    settled_slice_id = F.when(
        is_settled, open_slices + F.pmod(node_hash, settled_slices)
    )
    num_tiles = open_slices + F.when(is_settled, 0).otherwise(settled_slices)
    return (
        skew.join(members, buckets, ["bucket"], spread_by=["node"])
        .withColumn("slice", settled_slice_id.otherwise(F.pmod(node_hash, open_slices)))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .select(
            *(name for name in members.columns if name not in ("weight", "settled")),
            F.least(slice_id, "partner").alias("left_slice"),
            F.greatest(slice_id, "partner").alias("right_slice"),
            (slice_id <= F.col("partner")).alias("on_left"),
            (slice_id >= F.col("partner")).alias("on_right"),
        )
    )


def find_component_roots(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component. Edges `src`, `dst` index into `nodes`."""
    unique_nodes, inverse = np.unique(nodes, return_inverse=True)
    roots = np.arange(len(unique_nodes))
    src = inverse[src]
    dst = inverse[dst]
    while (src != dst).any():
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
    return unique_nodes[roots[inverse]]
