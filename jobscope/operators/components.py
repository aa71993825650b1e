"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.plans.workspace import written


def _stars(edges: DataFrame, out: DataFrame) -> DataFrame:
    """``out``'s rows with each node's least neighbour, itself included."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return out.join(least, "a").withColumn("least", F.least("a", "least"))


def components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges(a, b)`` with the least node it can reach: (node, component).

    Alternates two steps that hook neighbours onto smaller nodes until nothing changes.
    The rounds grow with the logarithm of the graph's size, not with its diameter, and
    no node's neighbours are ever gathered in one place.  Self-loops are ignored; a node
    without other edges is not in the result.
    """
    edges = written(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _stars(both, both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _stars(large, large)
        small = small.select(F.col("b").alias("a"), F.col("least").alias("b")).union(small.select("a", "least"))
        edges = written(small.filter("a <> b").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
