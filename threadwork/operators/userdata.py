"""Everything the forum holds about a user, to be handed over before the account goes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadwork import schema as S
from threadwork.operators.lookups import distinct_users
from threadwork.sources.layouts import clustered

COLUMNS = {"user_id": "bigint", "table_name": "string", "id": "bigint", "name": "string",
           "last_logged_in_at": "timestamp", "post_id": "bigint", "title": "string", "url": "string",
           "text_content": "string", "vote": "smallint"}


def user_data(forum: S.Forum, ids: DataFrame) -> DataFrame:
    """One row per forum row that belongs to one of the users in ``ids``, in ``COLUMNS``.

    Ids without an account are left out, and so is what others wrote or voted
    on a user's posts. Columns that a table lacks are NULL.
    """
    accounts = distinct_users(forum.users).join(ids.select("id").distinct(), "id", "left_semi")
    wanted = accounts.select(F.col("id").alias("user_id")).distinct()

    def owned(rows: DataFrame, table: str) -> DataFrame:
        have = rows.join(wanted, "user_id", "left_semi").withColumn("table_name", F.lit(table))
        return have.select(*[(F.col(c) if c in have.columns else F.lit(None)).cast(t).alias(c)
                             for c, t in COLUMNS.items()])

    topics = forum.topics.select("id", "name", F.col("description").alias("text_content"),
                                 F.col("creator_user_id").alias("user_id"))
    return reduce(DataFrame.unionByName, [
        owned(accounts.select("id", F.col("id").alias("user_id"), F.col("username").alias("name"),
                              "last_logged_in_at"), "users"),
        owned(topics, "topics"), owned(forum.posts, "posts"),
        owned(forum.comments, "comments"), owned(forum.votes, "votes")])


def store_user_data(rows: DataFrame, path: str) -> None:
    """Store each user's rows in a folder of their own, ``user_id=<id>``.

    Rows are sorted by user first, so a task writes few folders and a user
    with very many rows is written by several tasks.
    """
    order = [F.col(c) for c in ("user_id", "table_name", "id")]
    clustered(rows, order).write.mode("errorifexists").partitionBy("user_id").parquet(path)


def read_user_data(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows of all users."""
    declared = ", ".join(f"{c} {t}" for c, t in COLUMNS.items())
    return spark.read.schema(declared).parquet(path).select(*COLUMNS)
