"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalflow.llm.frames import stored


def components(links: DataFrame, name: str = "components") -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a`` and
    ``b``), where the component is its smallest node.

    A distributed union-find: in turn, every node hangs its larger and then
    its smaller neighbours on the smallest one it knows, until all nodes of a
    component hang on its smallest and nothing changes. Groups are reduced to
    their minimum before the shuffle, so a node with very many links does not
    gather them in one task. Null ends and links of a node to itself are
    ignored."""
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, state = stored(edges, name), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        hung = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        hung = hung.join(lowest, "a")
        edges = stored(
            hung.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(),
            name,
        )
