"""Bring drifted forum tables back under every declared rule.

Rows whose own values break a rule go first, then rows that share a unique
key, then rows that lost what they belong to: posts of unknown topics, comments
and votes of unknown posts, and replies below a missing parent at any depth.
A reference to an unknown user is cleared instead. Loops of parent links within
one post break no rule and stay.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadwork import schema as S
from threadwork.operators.constraints import breaks_own_rule, check_parent_same_post
from threadwork.operators.deletes import CLEARED, REMOVED, USER_REFERENCES, comment_closure, log_rows
from threadwork.session import materialize


@dataclass(frozen=True)
class Repair:
    """The repaired tables, the change log and, per table, the removed rows unchanged."""
    forum: S.Forum
    changes: DataFrame
    quarantine: dict[str, DataFrame]


def _sound(df: DataFrame, table: str) -> DataFrame:
    return df.where(~breaks_own_rule(table))


def _one_per_key(df: DataFrame, key: list[str]) -> DataFrame:
    """Of rows that share a key without NULLs, the one with the smallest id."""
    shared = (df.groupBy(*key).agg(F.min("id").alias("_least"), F.count(F.lit(1)).alias("_rows"))
              .where("_rows > 1").drop("_rows"))
    return (df.join(shared, key, "left").where(F.col("_least").isNull() | (F.col("id") == F.col("_least")))
            .select(*df.columns))


def _clear_unknown_users(df: DataFrame, table: str, users: DataFrame) -> DataFrame:
    """``df`` without references to unknown users; ``_cleared`` marks the changed rows."""
    column = USER_REFERENCES[table]
    known = users.select(F.col("id").alias(column), F.lit(True).alias("_known"))
    unknown = F.col(column).isNotNull() & F.col("_known").isNull()
    return df.join(known, column, "left").select(
        *[F.when(~unknown, F.col(c)).alias(c) if c == column else F.col(c) for c in df.columns],
        unknown.alias("_cleared"))


def _belonging(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    return df.join(parents.select(F.col("id").alias(column)), column, "left_semi").select(*df.columns)


def _lost_replies(comments: DataFrame) -> DataFrame:
    """``id`` of the replies without a parent on their post, and of all replies below them."""
    orphans = materialize(check_parent_same_post(comments).select(F.col("row_id").alias("id")), "orphaned-replies")
    posts = comments.join(orphans, "id", "left_semi").select("post_id").distinct()
    # The walk to the replies below reads its input many times, so it gets only the posts that need it.
    threads = materialize(comments.select("id", "post_id", "parent_comment_id").join(posts, "post_id", "left_semi"),
                          "threads-with-orphans")
    return comment_closure(threads, orphans)


def repair_forum(forum: S.Forum) -> Repair:
    """Repair all five tables. Repeating it on its own result changes nothing.

    Rows of ``users`` that share an id are copies and become one row, which
    the log does not mention.
    """
    users = materialize(_one_per_key(_sound(forum.users, "users").dropDuplicates(["id"]), ["username"]),
                        "repaired-users")
    fixed = {"topics": _one_per_key(_sound(forum.topics, "topics"), ["name"])}
    fixed["topics"] = materialize(_clear_unknown_users(fixed["topics"], "topics", users), "repaired-topics")
    posts = _belonging(_sound(forum.posts, "posts"), "topic_id", fixed["topics"])
    fixed["posts"] = materialize(_clear_unknown_users(posts, "posts", users), "repaired-posts")
    comments = _belonging(_sound(forum.comments, "comments"), "post_id", fixed["posts"])
    comments = materialize(_clear_unknown_users(comments, "comments", users), "comments-of-posts")
    lost = materialize(_lost_replies(comments), "lost-replies")
    fixed["comments"] = materialize(comments.join(lost, "id", "left_anti").select(*comments.columns),
                                    "repaired-comments")
    votes = _belonging(_sound(forum.votes, "votes"), "post_id", fixed["posts"])
    fixed["votes"] = materialize(_one_per_key(_clear_unknown_users(votes, "votes", users),
                                              ["post_id", "user_id"]), "repaired-votes")

    kept = {"users": users, **fixed}
    quarantine = {t: materialize(df.join(kept[t].select("id"), "id", "left_anti").select(*df.columns), f"removed-{t}")
                  for t, df in forum.tables().items()}
    changes = None
    for table in S.FORUM_TABLES:
        parts = [log_rows(quarantine[table].select("id").distinct(), table, REMOVED)]
        if table in fixed:
            parts.append(log_rows(fixed[table].where("_cleared"), table, CLEARED))
        for part in parts:
            changes = part if changes is None else changes.unionByName(part)
    return Repair(S.Forum(**{t: df.drop("_cleared") for t, df in kept.items()}), changes, quarantine)
