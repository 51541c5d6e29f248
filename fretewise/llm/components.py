"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fretewise.llm.tables import staged


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(``node``, ``component``): every node of ``links`` with the smallest node that it reaches.

    Each round links a node's neighbours to the smallest of them, first the
    larger ones, then the smaller ones, until every component is a star
    around its smallest node.  Smallest neighbours are aggregates, so a node
    with very many links is never gathered in one place.  Every round is
    written to the shared folder, which keeps the lineage short.
    """
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct()
    seen = None
    while True:
        edges = staged(edges, "component-links")
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == seen or not state[0]:
            break
        seen = state
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        larger = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).where("u != v").distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("low"))
        edges = larger.join(least, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).where("u != v").union(
            least.select("u", F.col("low").alias("v"))).distinct()
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
