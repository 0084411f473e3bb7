"""Connected components of a large set of links, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.work_tables import write_table


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours on each node's smallest neighbour.

    ``larger``: the neighbours above the node move; otherwise those below it, and the node itself.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if larger else both.where("b < a")
    least = near.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = near.join(least, "a")
    if larger:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = (moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
               .union(least.select("a", F.col("least").alias("b"))))
    return out.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b); a component is named by its smallest node.

    Each pass writes its links to the shared folder, so a lost executor costs
    one pass at most. The number of passes grows with the logarithm of the
    longest chain of links.
    """
    links = write_table(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = seen
        links = write_table(_stars(_stars(links, larger=True), larger=False), "links")
