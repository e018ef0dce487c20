"""Connected components of a graph of links, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arlake.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every end of the links (a, b) with its component: columns node, component.

    The component is named by its smallest node. Each round merges every node
    into the neighbour that comes first in a random order of its own, and
    carries the links over to the merged nodes; links within one node are
    done. The random order shrinks long chains as fast as stars, so the rounds
    grow with the logarithm of the longest chain. Every step is a join or an
    aggregation that combines before it shuffles.
    """
    merged = None
    links = links.select("a", "b")
    turn = 0
    while merged is None or not links.isEmpty():
        def ranked(node: Column, turn: int = turn) -> Column:
            return F.struct(F.xxhash64(node, F.lit(turn)).alias("rank"), node.alias("node"))

        both = links.union(links.select("b", "a"))
        step = stored(both.groupBy(F.col("a").alias("node")).agg(F.min(ranked(F.col("b"))).alias("first"))
                      .select("node", F.least("first", ranked(F.col("node"))).getField("node").alias("into")), "component-round")
        if merged is None:
            merged = step
        else:
            merged = stored(merged.join(step.toDF("into", "next"), "into", "left")
                            .select("node", F.coalesce("next", "into").alias("into")), "component-nodes")
        links = stored(links.join(step.toDF("a", "new_a"), "a").join(step.toDF("b", "new_b"), "b")
                       .where("new_a <> new_b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct(), "component-links")
        turn += 1
    names = merged.groupBy("into").agg(F.min("node").alias("component"))
    return merged.join(names, "into").select("node", "component")
