"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.session import discard, stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links (a, b); component is the
    smallest node that can be reached.  A link of a node to itself is ignored.

    Each round ties a node's neighbours to the smallest of them, first the
    larger neighbours, then the others, until every component is a star.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).where("node > component").distinct(), "links")
    state = None
    while True:
        last = edges
        both = edges.union(edges.select("component", "node")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("node"), F.col("m").alias("component")).distinct()
        least = edges.groupBy("node").agg(F.min("component").alias("m"))
        tied = edges.join(least, "node")
        edges = stored(tied.where("component > m").select(F.col("component").alias("node"), F.col("m").alias("component")).union(least).distinct(), "links")
        discard(last)
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if new == state:
            return edges
        state = new
