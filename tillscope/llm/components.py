"""Connected components of a graph given as links, by alternating star steps.

A *large star* step points every larger neighbour of a node at the smallest
node it knows; a *small star* step does so for the smaller neighbours.  They
repeat until nothing changes, which takes a number of steps that grows with the
logarithm of the longest path.  Every step is an aggregation and a join; adaptive
execution can split the join for a node with very many neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.tables import written


def _stars(links: DataFrame, large: bool) -> DataFrame:
    """One star step over links (high, low)."""
    around = links.union(links.select("low", "high")) if large else links
    around = around.toDF("node", "other")
    lowest = around.groupBy("node").agg(F.min("other").alias("lowest"))
    lowest = lowest.select("node", F.least("node", "lowest").alias("lowest"))
    told = around.join(lowest, "node")
    if large:
        told = told.where("other > node").select(F.col("other").alias("high"), F.col("lowest").alias("low"))
    else:
        told = told.select(F.col("other").alias("high"), F.col("lowest").alias("low")).union(lowest)
    return told.where("high > low").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches, as (node, root).

    ``links`` has two columns of one orderable type; direction, repeats and
    links of a node with itself do not matter.  Nodes without links are absent.
    """
    a, b = links.columns
    pairs = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")
    )
    now, seen = written(pairs.distinct(), "links"), None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            break
        seen = mark
        now = written(_stars(_stars(now, True), False), "links")
    roots = now.select(F.col("high").alias("node"), F.col("low").alias("root"))
    return roots.union(now.select("low", "low").distinct())
