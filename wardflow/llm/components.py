"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.session import checkpoint_dir


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` of every node named in ``links``; ``component``
    is the smallest node reachable.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest neighbour, then its smaller ones. Both are a
    partial minimum and a join, so a node with very many neighbours is split
    by Spark's skew-join handling and no neighbour list is ever gathered.
    Each pass is checkpointed to shared storage.
    """
    checkpoint_dir(links.sparkSession)
    x, y = F.col(a), F.col(b)
    edges = links.filter(x != y).select(F.greatest(x, y).alias("u"), F.least(x, y).alias("v"))
    while True:
        both = edges.select(F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v"))))
                            .alias("e")).select("e.*")
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.filter("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = larger.groupBy("u").agg(F.min("v").alias("m"))
        edges = (larger.join(low, "u")
                 .select(F.when(F.col("v") != F.col("m"), F.col("v")).otherwise(F.col("u")).alias("u"), F.col("m").alias("v"))
                 .distinct().checkpoint())
        # done when every node is either the centre of a star or one of its points
        ends = edges.select(F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("below")),
                                              F.struct(F.col("v").alias("node"), F.lit(0).alias("below")))).alias("e"))
        if ends.groupBy("e.node").agg(F.sum("e.below").alias("n"), F.count("*").alias("all")).filter(
                "n > 1 or (n = 1 and all > 1)").isEmpty():
            break
    return edges.toDF("node", "component").unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
