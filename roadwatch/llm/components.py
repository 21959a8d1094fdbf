"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.common import stored


def _state(links: DataFrame) -> tuple:
    """Number of links and a checksum, equal only for equal sets of links."""
    mixed = F.xxhash64("a", "b")
    halves = (F.sum(mixed.bitwiseAND(0xFFFFFFFF)), F.sum(F.shiftrightunsigned(mixed, 32)))
    return tuple(links.agg(F.count("*"), *halves).first())


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """(b, least): the smallest node linked to each ``b``."""
    return stored(links.groupBy("b").agg(F.min("a").alias("least")), "component-minima")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is
    its smallest node.

    Alternates two steps until the links are stars around the smallest nodes:
    every node's larger neighbours are linked to its smallest neighbour, then
    its smaller ones are.  The number of links never grows, each step is an
    aggregation to one minimum per node and a join, and the number of rounds
    grows with the logarithm of the longest path.
    """
    # every link as (a, b) with a < b
    ordered = links.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    links = stored(ordered.distinct(), "component-links")
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # larger neighbours of b go to the smallest of b and its neighbours
        least = _smallest_neighbour(both)
        to_least = both.filter("a > b").join(least, "b").select(F.least("least", "b").alias("a"), F.col("a").alias("b"))
        links = stored(to_least.distinct(), "component-links")
        # smaller neighbours of b, and b, go to the smallest of them
        least = _smallest_neighbour(links)
        moved = links.join(least, "b").filter("a <> least").select(F.col("least").alias("a"), F.col("a").alias("b"))
        links = stored(moved.union(least.select("least", "b")).distinct(), "component-links")
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("a").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).union(roots)
