"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.steps import kept


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """Edges (a, b) with the least node among a and its neighbours. Aggregated before the join, so hubs don't gather."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    return edges.join(least, "a").withColumn("m", F.least("a", "m"))


def _two_each(edges: DataFrame, one: tuple[str, str], other: tuple[str, str]) -> DataFrame:
    """Two edges (a, b) for each row, from the columns named in `one` and `other`. The rows are computed once only."""
    return edges.select(F.inline(F.array(*(F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in (one, other)))))


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node a has one edge only, and that to a node without smaller neighbours."""
    ends = edges.select(F.inline(F.array(*(F.struct(F.col(end).alias("node"), F.lit(end == "a").alias("larger")) for end in ("a", "b")))))
    nodes = ends.groupBy("node").agg(F.count("node").alias("edges"), F.max("larger").alias("larger"))
    return nodes.where("larger and edges > 1").agg(F.count("node")).first()[0] == 0


def components(edges: DataFrame) -> DataFrame:
    """`node` and `label`, the least node it is connected with, for every node of the edges (`a`, `b`).

    Alternates two steps until every node is linked with its label alone: each node's larger neighbours, then its
    smaller ones, are linked with the least node around it. Edges that are so from the start need no step. Needs a
    checkpoint folder. No edges give an empty table.
    """
    edges = kept(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    while not _are_stars(edges):
        large = _least_neighbour(_two_each(edges, ("a", "b"), ("b", "a"))).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = kept(_two_each(_least_neighbour(large), ("a", "m"), ("b", "m")).where("a > b").distinct())
    return _two_each(edges, ("a", "b"), ("b", "b")).distinct().toDF("node", "label")
