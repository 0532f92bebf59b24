"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfan.sources.work import checkpoint_frame


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` can reach, as ``node, component``.

    ``links`` has two columns of one comparable type, in any direction; repeated links
    and links of a node with itself are fine, rows with a null are ignored.  Each round
    hangs every node's larger neighbours, then its smaller ones, under the smallest node
    it knows.  That at least halves long chains, so a chain of n nodes takes about log2(n)
    rounds, and the loop ends when a round changes nothing.  The links shrink to one per
    node; each round's are written to the checkpoint folder.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = (
        links.where(a.isNotNull() & b.isNotNull())
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
        .distinct()
    )
    edges = checkpoint_frame(edges)
    loops = edges.where("node = component")
    edges = edges.where("node != component")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first()
        if tuple(now) == state or not now[0]:
            break
        state = tuple(now)
        both = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
        smallest = both.groupBy("node").agg(F.min("component").alias("least"))
        larger = (
            both.where("component > node")
            .join(smallest, "node")
            .select(F.col("component").alias("node"), F.least("node", "least").alias("component"))
            .distinct()
        )
        least = larger.groupBy("node").agg(F.min("component").alias("least"))
        smaller = larger.join(least, "node").where("component != least").select(F.col("component").alias("node"), "least")
        edges = checkpoint_frame(smaller.unionByName(least).withColumnRenamed("least", "component").distinct())
    roots = edges.select(F.col("component").alias("node"), "component").unionByName(loops).distinct()
    return edges.unionByName(roots.join(edges, "node", "left_anti"))
