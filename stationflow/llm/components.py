"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.common import staged


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (a, b), as (node, root).

    Alternates large-star and small-star steps: each node's neighbours are re-linked to the
    smallest node next to it, until every component is a star. The number of links never
    grows, and only minima are aggregated, so a node with very many links is no burden. Links
    from a node to itself keep it in the result; links with a null end are left out.
    """
    given = links.select("a", "b").dropna()
    edges = staged(given.where("a <> b").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("node", "next")
        least = both.groupBy("node").agg(F.min("next").alias("low")).select("node", F.least("node", "low").alias("low"))
        edges = both.where("next > node").join(least, "node").select(F.col("next").alias("a"), F.col("low").alias("b"))
        edges = edges.distinct()
        # Every link now leads from a larger node to a smaller one.
        least = edges.groupBy("a").agg(F.min("b").alias("low"))
        again = edges.join(least, "a")
        edges = again.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.toDF("a", "b"))
        edges = staged(edges.distinct(), "links")
        seen = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b"))).first()
        if seen == state:
            break
        state = seen
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root"))
    lone = given.where("a = b").select("a", "b")
    return edges.union(roots).union(lone).toDF("node", "root").groupBy("node").agg(F.min("root").alias("root"))
