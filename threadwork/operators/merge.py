"""Migrate the legacy export into a forum that already has content.

Legacy names and topics that the forum knows keep the forum's ids; the others
are added. Posts, comments and votes get new ids above those in use, and
everything that refers to them follows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadwork import schema as S
from threadwork.functions.keys import assign_dense_ids
from threadwork.functions.text import stripped_or_null
from threadwork.operators.migrate import (build_comments, build_posts, build_votes, legacy_names,
                                          unpivot_votes)
from threadwork.session import materialize


@dataclass(frozen=True)
class Merge:
    """Rows to add to the five tables, and the new id of every legacy post and comment."""
    added: S.Forum
    rows: DataFrame


def _known_and_new(names: DataFrame, table: DataFrame, column: str, first_id: int) -> tuple[DataFrame, DataFrame]:
    """``id`` and name of all ``names``, and of those that ``table`` lacks.

    A name held by several rows means the one with the smallest id.
    """
    names = materialize(names.distinct(), "legacy-names")
    held = (table.join(names, column, "left_semi").groupBy(column).agg(F.min("id").alias("id"))
            .select("id", column))
    new = assign_dense_ids(names.join(held, column, "left_anti"), [F.col(column)], start=first_id) \
        .select("id", column)
    return held.unionByName(new), new


def merge_legacy(legacy: S.Legacy, forum: S.Forum, first_ids: dict[str, int]) -> Merge:
    """New rows for ``forum``; ``first_ids`` has the first free id of each table."""
    users, new_users = _known_and_new(legacy_names(legacy), forum.users, "username", first_ids["users"])
    topic_names = legacy.bad_posts.select(stripped_or_null("topic").alias("name")).where("name IS NOT NULL")
    topics, new_topics = _known_and_new(topic_names, forum.topics, "name", first_ids["topics"])
    users, topics = materialize(users, "merged-users"), materialize(topics, "merged-topics")

    def renumbered(rows: DataFrame, table: str) -> DataFrame:
        rows = rows.withColumnRenamed("id", "legacy_id")
        return materialize(assign_dense_ids(rows, [F.col("legacy_id")], start=first_ids[table]),
                           f"merged-{table}")

    posts = renumbered(build_posts(legacy.bad_posts, topics, users), "posts")
    new_id = posts.select(F.col("legacy_id").alias("post_id"), F.col("id").alias("_post"))

    def on_new_posts(rows: DataFrame) -> DataFrame:
        moved = [F.col("_post").alias(c) if c == "post_id" else F.col(c) for c in rows.columns]
        return rows.join(new_id, "post_id").select(*moved)

    comments = build_comments(legacy.bad_comments, posts.select(F.col("legacy_id").alias("id")), users)
    comments = renumbered(on_new_posts(comments), "comments")
    votes = build_votes(on_new_posts(unpivot_votes(legacy.bad_posts)), users, first_ids["votes"])
    none = F.lit(None)
    added = S.Forum(
        users=new_users.withColumn("last_logged_in_at", none.cast("timestamp")),
        topics=new_topics.select("id", "name", none.cast("string").alias("description"),
                                 none.cast("long").alias("creator_user_id")),
        posts=posts.select(*forum.posts.columns), comments=comments.select(*forum.comments.columns), votes=votes)
    rows = posts.select(F.lit("posts").alias("table_name"), "legacy_id", "id",
                        none.cast("long").alias("post_id"), "topic_id", "user_id").unionByName(
        comments.select(F.lit("comments").alias("table_name"), "legacy_id", "id", "post_id",
                        none.cast("long").alias("topic_id"), "user_id"))
    return Merge(added, rows)
