"""Connected components of a graph given as a table of edges, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firewx.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (columns ``a`` and ``b``).

    Every round moves each node to its smallest neighbour, or leaves it where it
    is smaller itself, and then draws the edges between the places that remain.
    Rounds end when no edge is left; nodes never meet in one task or on the
    driver.  The component is named by one of its nodes.
    """
    edges = materialize(edges.where("a != b").distinct(), "edges")
    ends = edges.select(F.col("a").alias("node")).union(edges.select("b"))
    labels = materialize(ends.distinct().withColumn("component", F.col("node")), "labels")
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("at")).agg(F.min("b").alias("to"))
        moves = materialize(least.where("to < at"), "moves")
        place = lambda side: F.coalesce("to", side)
        labels = materialize(labels.join(moves, F.col("component") == F.col("at"), "left")
                             .select("node", place("component").alias("component")), "labels")
        for side, other in (("a", "b"), ("b", "a")):
            edges = edges.join(moves, F.col(side) == F.col("at"), "left").select(place(side).alias(side), other)
        edges = materialize(edges.where("a != b").select("a", "b").distinct(), "edges")
    return labels
