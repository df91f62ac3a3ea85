"""Connected components of graphs held as edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.session import saved


def _fingerprint(links: DataFrame) -> tuple:
    hashed = F.xxhash64("node", "label").cast("decimal(38,0)")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(hashed)).first())


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every endpoint of ``edges``; component is the smallest
    node id that a path of edges reaches.

    Alternates two steps until no link changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours.  The number of
    rounds grows with the logarithm of the graph's size, long chains included.
    Each round is written under the checkpoint folder, so lineage stays short.
    """
    ends = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a is not null and b is not null")
    pairs = saved(ends.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("label")).distinct(),
                  "component-pairs")
    links = pairs.where("node <> label")
    before = None
    while (now := _fingerprint(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("label").alias("node"), F.col("node").alias("label")))
        low = both.groupBy("node").agg(F.min("label").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = (both.where("label > node").join(low, "node")
                  .select(F.col("label").alias("node"), F.col("low").alias("label")).distinct())
        low = larger.groupBy("node").agg(F.min("label").alias("low"))
        smaller = larger.join(low, "node").where("label <> low").select(F.col("label").alias("node"), "low")
        links = saved(smaller.unionByName(low).distinct().withColumnRenamed("low", "label"), "component-links")
    nodes = pairs.select("node").unionByName(pairs.select(F.col("label").alias("node"))).distinct()
    return nodes.join(links, "node", "left").select("node", F.coalesce("label", "node").alias("component"))
