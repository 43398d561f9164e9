"""Connected components of an edge table, as Spark joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadwork.session import materialize


def _with_least_neighbour(links: DataFrame) -> DataFrame:
    """Each row (u, v) with the least id ``m`` among u and all of u's neighbours."""
    least = links.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return links.join(least, "u")


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Give every linked node the least node of its component: (node, component).

    Alternates two steps until the links stop changing: all larger neighbours
    of a node are linked to its least neighbour, then all smaller ones are.
    Both keep every component connected and end with each node linked to its
    component's least node, after about log(n) rounds. A hub's neighbours are
    never gathered: its minimum is aggregated before the shuffle and joined
    back, and adaptive execution can split that join. Each round is written to
    the checkpoint folder. Null ends and links to itself are ignored; the
    nodes need an ordered type. No links give an empty result.
    """
    now = materialize(
        links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
        .distinct(), "component-links")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 30))).first()
        if state == before or state[0] == 0:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                now.select("v", "v").distinct())
        before = state
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_with_least_neighbour(both).where(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        small = _with_least_neighbour(large)
        now = materialize(
            small.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(small.select("u", "m")).where(F.col("u") != F.col("v")).distinct(),
            "component-links")
