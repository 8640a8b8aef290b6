"""Connected components of a graph held as a table of links.

Alternates two steps until nothing changes: every node's larger neighbours
are linked to its smallest neighbour, then every node's smaller neighbours
are. The number of steps grows with the logarithm of the longest chain. Each
step's links go to the shared checkpoint folder, so a lost executor repeats
one step at most, and no node, link or component passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.plans.workspace import shared_root


def _hook(links: DataFrame, larger: bool) -> DataFrame:
    """One step: link the larger, or the smaller, neighbours of every node
    (and the node itself) to the smallest node around it."""
    if larger:
        around = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = around.join(least, "a")
    if larger:
        new = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        new = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b")))
    return new.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node that has links, where ``links`` has
    the columns a and b of one orderable type and root is the smallest node
    reachable. Roots themselves are left out. No links: an empty table."""
    shared_root(links.sparkSession)
    now = links.where("a != b").select("a", "b").distinct().checkpoint()
    mark = None
    while True:
        now = _hook(_hook(now, larger=True), larger=False).checkpoint()
        # Count and order-free sum of hashes: equal when no link has changed.
        at = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if at == mark or not at[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = at
