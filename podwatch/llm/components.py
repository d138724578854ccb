"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Component of every linked node: ``node``, ``component`` (its smallest node).

    A union-find over tables: each round hangs every node below the smallest
    neighbour of its parent, first for larger and then for smaller neighbours,
    until each component is a star around its smallest node. The number of
    rounds grows with the logarithm of the longest chain. The links of a round
    are kept in the shared checkpoint folder, so lost executors cost one round.
    Null ends and loops are ignored; no links give no rows.
    """
    shared_dir(links.sparkSession)
    edges = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near"))
             .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") != F.col("near"))).distinct()
             .checkpoint())
    before = None
    while True:
        edges = _attach(_attach(edges, larger=True), larger=False).checkpoint()
        # Parents only ever get smaller, so equal sums and counts mean that nothing moved.
        now = edges.agg(F.count("*"), F.sum(F.col("near").cast("decimal(38,0)")),
                        F.sum(F.hash("node", "near").cast("long"))).first()
        if now == before:
            roots = edges.select(F.col("near").alias("node")).distinct()
            return edges.select("node", F.col("near").alias("component")).union(
                roots.select("node", F.col("node").alias("component")))
        before = now


def _attach(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or smaller) neighbours of each node to the smallest one around it."""
    if larger:
        around = edges.union(edges.select("near", "node"))
    else:
        around = edges
    around = around.toDF("centre", "other")
    smallest = around.groupBy("centre").agg(F.min("other").alias("low")).withColumn("low", F.least("low", "centre"))
    linked = around.join(smallest, "centre")
    if larger:
        moved = linked.filter(F.col("other") > F.col("centre")).select(F.col("other").alias("node"), "low")
    else:
        moved = linked.select(F.col("other").alias("node"), "low").union(smallest.select("centre", "low"))
    return moved.toDF("node", "near").filter(F.col("node") != F.col("near")).distinct()
