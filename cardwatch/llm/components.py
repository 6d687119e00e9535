"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the smallest node it is linked to.

    Each pass hangs a node's larger neighbours below its smallest neighbour, then each
    node and its smaller neighbours below the smallest of them.  Components become stars
    around their smallest node in a few passes, even for long chains.  Each pass is
    written to the session's checkpoint folder, so a lost executor costs one pass.
    """
    checkpoint_root(links.sparkSession)
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    pairs = pairs.distinct().checkpoint()
    before = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("root").alias("node"), F.col("node").alias("root")))
        smallest = both.groupBy("node").agg(F.min("root").alias("least"))
        smallest = smallest.select(F.col("node").alias("hub"), F.least("node", "least").alias("least"))
        # Larger neighbours of a hub hang below the hub's smallest neighbour.
        large = pairs.join(smallest, pairs.root == smallest.hub).select("node", F.col("least").alias("root")).distinct()
        # A node's remaining smaller neighbours hang, like the node, below the smallest of them.
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").select(F.explode(F.array(
            F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root")),
        )).alias("p")).select("p.*").where("node <> root").distinct()
        pairs = small.checkpoint()
        after = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    return pairs.unionByName(pairs.select(F.col("root").alias("node"), "root").distinct())
