"""Connected components of a graph held as DataFrames.

Edges are rewired in alternating star steps until every node points straight at the least
node of its component.  A large step links each node's larger neighbours to its least
neighbour; a small step does the same for its smaller ones.  Long chains halve with every
round, so the number of rounds grows with the logarithm of the component size, not with its
diameter.  Each round is written to the shared work folder, which cuts the lineage: a lost
executor recomputes one round, not the whole loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.session import stage


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("_least"))
    return (
        both.where(F.col("dst") > F.col("src"))
        .join(least, "src")
        .select(F.col("dst").alias("src"), F.least("src", "_least").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("src").agg(F.min("dst").alias("_least"))
    moved = edges.join(least, "src").where(F.col("dst") != F.col("_least"))
    return moved.select(F.col("dst").alias("src"), F.col("_least").alias("dst")).unionByName(
        least.select("src", F.col("_least").alias("dst"))
    ).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first())


def component_labels(edges: DataFrame) -> DataFrame:
    """``node, component`` of every node that has an edge to another node.

    ``edges`` has ``src, dst`` in either direction; loops, repeats and null ends are ignored.
    """
    edges = stage(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct(),
        "edges",
    )
    before = _fingerprint(edges)
    while before[0]:
        edges = stage(_small_star(_large_star(edges)), "edges")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("dst").alias("node")).distinct()
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(
        roots.withColumn("component", F.col("node"))
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component`` where component is the least node id in the node's component.

    ``nodes`` has one column ``node``; ``edges`` has ``src, dst`` (either direction is
    enough).  Isolated nodes are their own component.
    """
    return (
        nodes.select("node")
        .distinct()
        .join(component_labels(edges), "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )
