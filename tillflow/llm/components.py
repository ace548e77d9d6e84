"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.lineage import cut


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Give every node that has a link the smallest node reachable from it: (node, component).

    Links are turned into stars around ever smaller nodes: each step hooks a
    node's larger neighbours, then its smaller ones, onto its smallest
    neighbour. Chains shorten by a constant factor per step. Links from a node
    to itself and links with a null end are left out.
    """
    stars = cut(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("hub"))
        .distinct()
    )
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "hub").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars.select("node", F.col("hub").alias("component")).union(
                stars.select(F.col("hub").alias("node"), F.col("hub").alias("component")).distinct()
            )
        before = state
        stars = cut(_hook(_hook_larger(stars)))


def _hook_larger(stars: DataFrame) -> DataFrame:
    """Join the larger neighbours of every node to the smallest of its neighbours and itself."""
    smallest = stars.groupBy("node").agg(F.min("hub").alias("least"))
    inner = stars.join(smallest.withColumnRenamed("node", "hub"), "hub", "left")
    return inner.select("node", F.coalesce("least", "hub").alias("hub")).distinct()


def _hook(stars: DataFrame) -> DataFrame:
    """Join every node and its smaller neighbours to the smallest of them."""
    smallest = stars.groupBy("node").agg(F.min("hub").alias("least"))
    rest = stars.join(smallest, "node").where(F.col("hub") != F.col("least"))
    return smallest.select("node", F.col("least").alias("hub")).union(
        rest.select(F.col("hub").alias("node"), F.col("least").alias("hub"))
    ).distinct()
