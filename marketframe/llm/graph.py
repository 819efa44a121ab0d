"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.session import reuse


def components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every id in ``links(a, b)``.

    ``component_id`` is the smallest id that links lead to. Self-links, repeated
    links and nulls add nothing. Each round points every node at the smallest
    neighbour known to it, first for larger and then for smaller neighbours,
    until every node points at its component's smallest id.
    """
    edges = reuse(links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                  .distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        both = edges.union(edges.select("lo", "hi")).toDF("at", "to")
        least = both.groupBy("at").agg(F.least("at", F.min("to")).alias("low"))
        large = both.join(least, "at").where("to > at and to <> low").select(F.col("to").alias("hi"), F.col("low").alias("lo"))
        large = large.distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("low"))
        small = (large.join(least, "hi").where("lo <> low").select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
                 .union(least.select("hi", "low")))
        edges = reuse(small.distinct())
    return edges.select(F.col("hi").alias("id"), F.col("lo").alias("component_id")).union(
        edges.select("lo", "lo").distinct())
