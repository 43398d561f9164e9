"""Activity reports over the forum tables.

Every report aggregates the large tables by their own key first (partial
aggregation on the map side), and only then joins the much smaller results,
so the hot keys of a forum (a vote bot, a megathread, a popular topic) are
reduced to one row per task before any shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadwork import schema as S
from threadwork.functions.text import strip_spaces
from threadwork.operators.lookups import (DEFAULT_AS_OF, distinct_users, inactive_users,
                                          post_scores, vote_totals)


def _count_by(df: DataFrame, key: str, out: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(out))


def user_activity(forum: S.Forum) -> DataFrame:
    """Per user: posts, comments, votes cast, and karma (score of their posts)."""
    users = distinct_users(forum.users).select(F.col("id").alias("user_id"), "username")
    posts = _count_by(forum.posts, "user_id", "posts")
    comments = _count_by(forum.comments, "user_id", "comments")
    votes = _count_by(forum.votes, "user_id", "votes_cast")
    per_post = vote_totals(forum.votes).select(F.col("post_id").alias("id"), "score")
    karma = (forum.posts.where(F.col("user_id").isNotNull()).select("id", "user_id")
             .join(per_post, "id", "inner")
             .groupBy("user_id").agg(F.sum("score").alias("karma")))
    out = users
    for part in (posts, comments, votes, karma):
        out = out.join(part, "user_id", "left")
    return out.select("user_id", "username",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ("posts", "comments", "votes_cast", "karma")])


def topic_activity(forum: S.Forum) -> DataFrame:
    """Per topic: posts, comments and votes on them, and their total score."""
    comments = _count_by(forum.comments, "post_id", "_c").withColumnRenamed("post_id", "id")
    votes = vote_totals(forum.votes).withColumnRenamed("post_id", "id")
    per_topic = (forum.posts.select("id", "topic_id")
                 .join(comments, "id", "left").join(votes, "id", "left")
                 .groupBy("topic_id")
                 .agg(F.count(F.lit(1)).alias("posts"), F.sum("_c").alias("comments"),
                      F.sum("votes").alias("votes"), F.sum("score").alias("score")))
    return (forum.topics.select(F.col("id").alias("topic_id"), "name")
            .join(per_topic, "topic_id", "left")
            .select("topic_id", "name",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("posts", "comments", "votes", "score")]))


def top_scored_posts_per_topic(forum: S.Forum, n: int = 10) -> DataFrame:
    """Per topic, its n best-scored posts (ties: newer id first)."""
    scores = post_scores(forum).withColumnRenamed("post_id", "id")
    posts = (forum.posts.select("id", "topic_id")
             .join(forum.topics.select(F.col("id").alias("topic_id")), "topic_id", "left_semi")
             .join(scores, "id", "inner"))
    w = Window.partitionBy("topic_id").orderBy(F.col("score").desc(), F.col("id").desc())
    return (posts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("topic_id", F.col("id").alias("post_id"), "title", "score",
                    F.col("rank").cast("int")))


def post_vote_summaries(votes_posts: S.Forum) -> DataFrame:
    """Per post: upvotes, downvotes, other non-NULL values, and the score."""
    v = votes_posts.votes.groupBy("post_id").agg(
        F.count_if(F.col("vote") == 1).alias("upvotes"),
        F.count_if(F.col("vote") == -1).alias("downvotes"),
        F.count_if(~F.col("vote").isin(1, -1)).alias("invalid"),
        F.sum("vote").alias("score"))
    return (votes_posts.posts.select(F.col("id").alias("post_id")).join(v, "post_id", "left")
            .select("post_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                 for c in ("upvotes", "downvotes", "invalid", "score")]))


def inactive_user_content(forum: S.Forum, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Inactive users with the number of posts, comments and votes they hold."""
    users = inactive_users(forum.users, as_of).select(
        F.col("id").alias("user_id"), "username", "last_logged_in_at")
    out = users
    for df, name in ((forum.posts, "posts"), (forum.comments, "comments"), (forum.votes, "votes")):
        out = out.join(_count_by(df, "user_id", name), "user_id", "left")
    return out.select("user_id", "username", "last_logged_in_at",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ("posts", "comments", "votes")])


def username_case_collisions(users: DataFrame) -> DataFrame:
    """User ids whose names collide once spaces are stripped and case is folded."""
    folded = (distinct_users(users).where(F.col("username").isNotNull())
              .select(F.lower(strip_spaces("username")).alias("folded_name"),
                      F.col("id").alias("user_id"), "username"))
    shared = folded.groupBy("folded_name").agg(F.count(F.lit(1)).alias("_n")) \
        .where(F.col("_n") > 1).select("folded_name")
    return folded.join(shared, "folded_name", "left_semi")


def shared_links(posts: DataFrame) -> DataFrame:
    """URLs posted two or more times: posts, distinct authors, first post id."""
    return (posts.where(F.col("url").isNotNull()).groupBy("url")
            .agg(F.count(F.lit(1)).alias("posts"), F.count_distinct("user_id").alias("authors"),
                 F.min("id").alias("first_post_id"))
            .where(F.col("posts") > 1))


def reply_graph(comments: DataFrame) -> DataFrame:
    """``(from_user_id, to_user_id, replies)``: replies between known authors.

    Replies are counted per (parent, author) before the self join, so a user
    replying many times under one comment is a single row in the shuffle.
    """
    replies = (comments.where(F.col("parent_comment_id").isNotNull()
                              & F.col("user_id").isNotNull())
               .groupBy(F.col("parent_comment_id").alias("_parent"),
                        F.col("user_id").alias("from_user_id"))
               .agg(F.count(F.lit(1)).alias("_n")))
    parents = comments.where(F.col("user_id").isNotNull()).select(
        F.col("id").alias("_parent"), F.col("user_id").alias("to_user_id"))
    return (replies.join(parents, "_parent", "inner")
            .groupBy("from_user_id", "to_user_id").agg(F.sum("_n").alias("replies")))


def stale_topics(forum: S.Forum) -> DataFrame:
    """Topics whose newest post is older than that of more than half of all topics with posts.

    Newest means the highest post id. ``post_id_gap`` is the distance to the
    newest post of all; the largest gap has rank 1. One row per topic is all
    that is ordered in one place.
    """
    newest = forum.posts.groupBy(F.col("topic_id").alias("id")).agg(F.max("id").alias("newest_post_id"))
    compared = forum.topics.select("id", "name").distinct().join(newest, "id")
    everything = Window.partitionBy()
    return (compared
            .withColumn("post_id_gap", F.max("newest_post_id").over(everything) - F.col("newest_post_id"))
            .withColumn("topics", F.count("*").over(everything))
            .withColumn("rank", F.row_number().over(Window.orderBy("newest_post_id")))
            .where((F.col("topics") - F.col("rank")) * 2 > F.col("topics"))
            .select(F.col("id").alias("topic_id"), "name", "newest_post_id", "post_id_gap", "rank"))
