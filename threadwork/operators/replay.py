"""Apply post submissions and delete requests in the order they happened.

Each change has to see the forum as the changes before it left it, but nothing
is applied one by one. Users and topics are only ever removed, at the time of
the first request for them, so for each name there is at most one stretch of
time in which exactly one id holds it. That settles which submissions are
accepted and what they refer to. Removals do not depend on each other's order,
except that a request cannot remove a post that was not there yet; with such
requests left out, all others are carried out together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadwork import schema as S
from threadwork.operators.deletes import DeleteOutcome, plan_deletes
from threadwork.operators.submissions import arrival_order, judge, new_posts, number_accepted
from threadwork.session import materialize


def sole_holders(table: DataFrame, column: str, removals: DataFrame) -> DataFrame:
    """``name, id, alone_after, until``: when a name belongs to one id only, and to which.

    ``removals`` has ``id`` and ``gone_at``. The sole holder of a name is the
    one removed last (or never), from the moment when the last but one goes.
    NULL times are open ends. Only two rows of a name matter, so a name that
    very many ids share is cut down before the shuffle.
    """
    last_first = Window.partitionBy("name").orderBy(F.col("gone_at").desc_nulls_first(), "id")
    last_two = (table.where(F.col(column).isNotNull()).select("id", F.col(column).alias("name")).distinct()
                .join(removals, "id", "left")
                .withColumn("_place", F.row_number().over(last_first)).where("_place <= 2"))
    last, other = F.col("_place") == 1, F.col("_place") == 2
    return (last_two.groupBy("name").agg(
                F.max(F.when(last, F.col("id"))).alias("id"), F.max(F.when(last, F.col("gone_at"))).alias("until"),
                F.max(F.when(other, F.col("gone_at"))).alias("alone_after"), F.count(F.lit(1)).alias("_ids"))
            .where("_ids = 1 OR alone_after IS NOT NULL").drop("_ids"))


def replay(forum: S.Forum, subs: DataFrame, requests: DataFrame, first_id: int) -> tuple[DataFrame, DeleteOutcome]:
    """The numbered submissions, and the tables after all changes with the log of removals.

    A submission at the same time as a request comes before it. Accepted
    submissions get ids from ``first_id`` on, in order of receipt.
    """
    first = requests.groupBy("entity", F.col("entity_id").alias("id")).agg(F.min("requested_at").alias("gone_at"))

    def removals(entity: str) -> DataFrame:
        return first.where(F.col("entity") == entity).select("id", "gone_at")

    def at_the_time(rows: DataFrame, table: DataFrame, column: str, entity: str, name: str, out: str) -> DataFrame:
        holders = sole_holders(table, column, removals(entity)).withColumnRenamed("name", name)
        holds = (F.coalesce(F.col("received_at") > F.col("alone_after"), F.lit(True))
                 & F.coalesce(F.col("received_at") <= F.col("until"), F.lit(True)))
        return (rows.join(holders, name, "left").withColumn(out, F.when(holds, F.col("id")))
                .drop("id", "alone_after", "until"))

    def resolve(rows: DataFrame) -> DataFrame:
        rows = at_the_time(rows, forum.topics, "name", "topic", "_topic", "topic_id")
        return at_the_time(rows, forum.users, "username", "user", "_author", "user_id")

    numbered = materialize(number_accepted(judge(subs, resolve), first_id, arrival_order()), "numbered-submissions")
    arrived = numbered.where("accepted").select(F.lit("post").alias("entity"), F.col("post_id").alias("entity_id"),
                                                "received_at")
    in_time = F.col("received_at").isNull() | (F.col("requested_at") >= F.col("received_at"))
    effective = (requests.join(arrived, ["entity", "entity_id"], "left").where(in_time)
                 .select(*requests.columns))
    posts = forum.posts.unionByName(new_posts(numbered))
    return numbered, plan_deletes(forum.with_tables(posts=posts), effective)
