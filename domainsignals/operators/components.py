"""Connected components of a graph held as an edge table.

Alternates the large-star and small-star steps: every node points its larger, then its
smaller neighbours at the smallest node it sees. The rounds grow with the logarithm of
the longest chain, each is two aggregations and two joins on node ids, and neither a group nor
a component is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domainsignals.session import written


def _summary(edges: DataFrame) -> tuple:
    """Changes whenever the set of edges does."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of ``edges``; a component is named by its smallest
    node. Edges that are repeated, reversed, null or from a node to itself do no harm, but a
    node that only points to itself is not returned."""
    u, v = F.col("u"), F.col("v")
    edges = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"),
                         (F.col(a).isNotNull() & F.col(b).isNotNull()).alias("whole"))
    edges = written(edges.where("whole").select("u", "v").where(u != v).distinct(), "edges")
    before = _summary(edges)
    while before[0]:
        both = edges.union(edges.select(v.alias("u"), u.alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), u).alias("m"))
        large = both.join(smallest, "u").where(v > u).select(v.alias("u"), F.col("m").alias("v")).distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(smallest, "u").where(v != F.col("m")).select(v.alias("u"), F.col("m").alias("v"))
                 .union(smallest.select("u", F.col("m").alias("v"))).distinct())
        edges = written(small, "edges")
        after = _summary(edges)
        if after == before:
            break
        before = after
    return edges.select(u.alias("node"), v.alias("component")).union(edges.select(v, v).distinct())
