"""Connected components of a link table, computed by joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logframe.llm.frames import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links(a, b)``; the component is its smallest node.

    Alternates two steps until the links no longer change: every node hands its
    larger neighbours to the smallest node it knows, then its smaller ones. This
    turns each component into a star around its smallest node in a number of
    passes that grows with the logarithm of the longest chain. Links with a NULL
    end and links from a node to itself are ignored.
    """
    edges = saved(_ordered(links.select("a", "b")))
    mark = _mark(edges)
    while mark[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = _ordered(larger)
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a")
        edges = saved(_ordered(smaller.select(F.col("b").alias("a"), F.col("low").alias("b")).union(low)))
        before, mark = mark, _mark(edges)
        if mark == before:
            break
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from the larger to the smaller node."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _mark(edges: DataFrame) -> tuple:
    """Tells two sets of links apart: their number and a sum of their hashes."""
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    return row[0], row[1]
