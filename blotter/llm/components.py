"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.staging import staged


def _hung_from_smallest(edges: DataFrame, own: bool) -> DataFrame:
    """Link each neighbour of a node, and with ``own`` the node, to the smallest of them all.

    The smallest neighbour is an aggregate that Spark combines before it
    shuffles, and the join back is one that it can split, so a node with very
    many links does not gather them in one task.
    """
    lowest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    hung = edges.join(lowest, "a")
    if own:
        return hung.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
    return hung.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node that it reaches.

    ``links`` has two long columns a and b; repeated links, links in both
    directions and links of a node with itself are harmless. Returns node and
    component_id, one row per node that has a link to another. Large-star and
    small-star rounds alternate until nothing changes; their number grows with
    the logarithm of the longest path.
    """
    edges = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        edges = staged(_hung_from_smallest(_hung_from_smallest(both, own=False), own=True), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
    return nodes.union(edges.select("b", "b").distinct())
