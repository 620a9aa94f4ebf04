"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.workspace import cut_lineage


def _stars(edges: DataFrame) -> DataFrame:
    """Point every larger end at the smallest node it can see in one step, from both sides."""
    both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.min("low").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    outer = both.where("low > node").join(least, "node").select(F.col("low").alias("node"), F.col("least").alias("low"))
    # A node's own smallest neighbour keeps the node itself attached.
    outer = outer.unionByName(least.select("node", F.col("least").alias("low"))).where("node > low").distinct()
    least = outer.groupBy("node").agg(F.min("low").alias("least"))
    inner = outer.join(least, "node").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return inner.unionByName(least.select("node", F.col("least").alias("low"))).where("node > low").distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Label every linked node with the smallest node it is connected to.

    ``links`` names two nodes in columns ``a`` and ``b``, of one orderable
    type; direction, repeats, loops and links with a null end do not matter.
    Returns ``node, component`` for every node with a link to another one,
    the smallest node of each component included. Each round halves path
    lengths or better and is checkpointed, so a lost executor costs one round.
    """
    ends = [F.col(a), F.col(b)]
    edges = links.where(ends[0].isNotNull() & ends[1].isNotNull() & (ends[0] != ends[1]))
    edges = cut_lineage(edges.select(F.greatest(*ends).alias("node"), F.least(*ends).alias("low")).distinct())
    digest = [F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "low"))]
    before = edges.agg(*digest).first()
    while before[0]:
        edges = cut_lineage(_stars(edges))
        after = edges.agg(*digest).first()
        if after == before:
            break
        before = after
    roots = edges.select(F.col("low").alias("node")).distinct()
    return edges.select("node", F.col("low").alias("component")).unionByName(roots.select("node", F.col("node").alias("component")))
