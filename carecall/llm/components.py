"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecall.llm.tables import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a long, b long); component is the smallest node reached.

    Each round points nodes at the smallest neighbour, first from their larger
    and then from their smaller neighbours, until the edges form stars. The
    number of rounds grows with the logarithm of the longest path. Minima are
    aggregated before they are joined back, and both sides of that join are
    files, so that adaptive execution can split a hub. NULL ends are ignored;
    no edges give no rows.
    """
    links = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                  "edges")
    before = None
    while (now := _checksum(links)) != before:
        before = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _towards_lowest(both, both.where("b > a"), "b")
        links = _towards_lowest(links, links, "b", keep_node=True)
    roots = links.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _towards_lowest(neighbours: DataFrame, moved: DataFrame, end: str, keep_node: bool = False) -> DataFrame:
    """Link the `end` of each moved edge to the lowest neighbour of the edge's node."""
    lowest = saved(neighbours.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("low")),
                   "lowest")
    linked = moved.join(lowest, moved["a"] == lowest["node"]).select(F.col(end).alias("a"), F.col("low").alias("b"))
    if keep_node:
        linked = linked.union(lowest.select(F.col("node").alias("a"), F.col("low").alias("b")))
    return saved(linked.where("a <> b").distinct(), "edges")


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
