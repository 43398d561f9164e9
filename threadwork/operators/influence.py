"""Users ranked by influence: replies count more when they come from influential users.

Each user passes 85 % of their influence on to the users they replied to, in
proportion to the replies. The rest, and all that users who replied to nobody
would pass on, is shared equally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadwork.operators.activity import reply_graph
from threadwork.session import materialize

PASSED_ON = 0.85
PAIRS_PER_PARTITION = 500_000


def user_influence(comments: DataFrame, tolerance: float = 5e-6) -> DataFrame:
    """``user_id, influence, replies_received`` for every user who exchanged replies with another.

    ``tolerance`` bounds the relative error of every single value. A step
    shrinks the sum of all errors to 85 % or less, so the last change of the
    values tells how far they can still be from the solution; the steps end
    when that is small even for the least influential user.

    A step joins the pairs of users with one number per user and adds up by
    receiver before rows move, so users with very many replies are no burden.
    The pairs are dealt by sender once and stay where they are. Joins are
    merge joins: a broadcast would send all users through the driver each step.
    """
    pairs = materialize(reply_graph(comments).where("from_user_id <> to_user_id"), "reply-pairs")
    sent = pairs.groupBy(F.col("from_user_id").alias("user_id")).agg(F.sum("replies").alias("sent"))
    received = pairs.groupBy(F.col("to_user_id").alias("user_id")).agg(F.sum("replies").alias("replies_received"))
    users = materialize(sent.join(received, "user_id", "full").select(
        "user_id", "sent", F.coalesce("replies_received", F.lit(0)).alias("replies_received")), "reply-users")
    size = users.count()
    if size == 0:
        return users.select("user_id", F.lit(0.0).alias("influence"), "replies_received")

    dealt = pairs.repartition(1 + pairs.count() // PAIRS_PER_PARTITION, "from_user_id").sortWithinPartitions(
        "from_user_id").persist()
    now = users.withColumn("influence", F.lit(1.0 / size))
    idle = users.where("sent IS NULL").count() / size
    least = (1 - PASSED_ON) / size
    while True:
        givers = now.where("sent IS NOT NULL").select(
            F.col("user_id").alias("from_user_id"), (F.col("influence") / F.col("sent")).alias("per_reply"))
        gained = (dealt.join(givers.hint("merge"), "from_user_id").groupBy(F.col("to_user_id").alias("user_id"))
                  .agg(F.sum(F.col("per_reply") * F.col("replies")).alias("gained")))
        after = now.withColumnRenamed("influence", "before").join(gained.hint("merge"), "user_id", "left").withColumn(
            "influence", F.lit(least + PASSED_ON * idle / size) + PASSED_ON * F.coalesce("gained", F.lit(0.0)))
        now = materialize(after.drop("gained"), "influence")
        idle, change = now.agg(F.coalesce(F.sum(F.when(F.col("sent").isNull(), F.col("influence"))), F.lit(0.0)),
                               F.sum(F.abs(F.col("influence") - F.col("before")))).first()
        now = now.drop("before")
        if change * PASSED_ON / (1 - PASSED_ON) <= max(tolerance * least, 1e-15):
            dealt.unpersist()
            return now.select("user_id", "influence", "replies_received")
