"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """For each node of the edges (longs ``a``, ``b``) its ``component``: the smallest node that it reaches.

    Each round gives every node the smallest component among its neighbours, then that component's own,
    so long chains close in few rounds. Rounds are written down, and lost tasks do not repeat them.
    """
    both = materialize(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    now = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("component")).withColumnRenamed("a", "node"), "components")
    while True:
        near = both.join(now, both.b == now.node).groupBy("a").agg(F.min("component").alias("near"))
        nearest = now.join(near, now.node == near.a).select("node", "component", F.least("component", "near").alias("near"))
        further = now.select(F.col("node").alias("via"), F.col("component").alias("far"))
        moved = nearest.join(further, nearest.near == further.via, "left").select(
            "node", F.least("near", "far").alias("component"), (F.least("near", "far") < F.col("component")).alias("changed")
        )
        moved = materialize(moved, "components")
        now = moved.select("node", "component")
        if moved.filter("changed").isEmpty():
            return now
