"""How deep in the forum's core each user is, by the replies users exchange.

Users are linked if one replied to the other. The core number of a user is the
largest k for which the user belongs to a group in which everyone is linked to
at least k others of the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadwork.operators.activity import reply_graph
from threadwork.session import materialize


def reply_links(comments: DataFrame) -> DataFrame:
    """``user_id, other_id``: both directions of each pair of different users with replies between them."""
    pairs = reply_graph(comments).where("from_user_id <> to_user_id").select(
        F.explode(F.array(F.struct(F.col("from_user_id").alias("user_id"), F.col("to_user_id").alias("other_id")),
                          F.struct(F.col("to_user_id").alias("user_id"), F.col("from_user_id").alias("other_id"))))
        .alias("link"))
    return pairs.select("link.*").distinct()


def core_numbers(links: DataFrame) -> DataFrame:
    """``user_id, links, core_number`` for every user of ``links`` (both directions, without repeats).

    Each user starts with the number of links as an upper bound. A bound of k
    holds only if k of the linked users have a bound of k or more, so it falls
    to the largest such k, until no bound falls any more. That takes as many
    rounds as users have to drop out one after the other.

    What matters of the linked users is only how many have which bound, up to
    one's own. They are counted by bound before they meet, so a user with very
    many links is not gathered in one task.
    """
    links = materialize(links, "reply-links")
    now = materialize(links.groupBy("user_id").agg(F.count(F.lit(1)).alias("links"))
                      .withColumn("core", F.col("links")), "core-bounds")
    total = now.agg(F.sum("core")).first()[0]
    at_least = Window.partitionBy("user_id").orderBy(F.desc("level"))
    while total is not None:
        others = now.select(F.col("user_id").alias("other_id"), F.col("core").alias("level"))
        own = now.select("user_id", "links", F.col("core").alias("bound"))
        levels = (links.join(others, "other_id").join(own, "user_id")
                  .groupBy("user_id", "links", F.least("level", "bound").alias("level"))
                  .agg(F.count(F.lit(1)).alias("users")))
        now = materialize(levels.withColumn("reached", F.least("level", F.sum("users").over(at_least)))
                          .groupBy("user_id", "links").agg(F.max("reached").alias("core")), "core-bounds")
        before, total = total, now.agg(F.sum("core")).first()[0]
        if total == before:
            break
    return now.select("user_id", "links", F.col("core").cast("int").alias("core_number"))
