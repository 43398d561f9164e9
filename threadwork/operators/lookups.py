"""Activity and moderation lookups, for one key or for every key at once.

Presentation sorts break ties by id, so a sort key shared by many rows is
still split across range partitions. Single-key lookups first resolve a name
to its ids and filter by those as literals, so the filter reaches the Parquet
scan; they join author and topic names only onto the few rows that survive
the filter or the top-n. Whole-table forms rank with a
window per key; ``row_number() <= n`` lets Spark keep only the top n rows per
key on the map side (``WindowGroupLimit``) before the shuffle, so a very
active user or topic does not load one task with all of its rows.

Repeated identical user rows count once: rows sharing an id are whole copies,
so user rows are deduplicated with ``distinct()`` (a hash aggregate with a
map-side partial step), after any filter on them.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadwork import schema as S
from threadwork.functions.text import cut
from threadwork.session import materialize

DEFAULT_AS_OF = datetime(2027, 1, 1, tzinfo=timezone.utc)

# Up to this many keys are written into a filter; more are joined.
MAX_LITERALS = 1000


def rows_with(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` is one of ``keys`` (a DataFrame of one column)."""
    keys = keys.toDF(column).where(F.col(column).isNotNull()).distinct()
    found = [r[0] for r in keys.limit(MAX_LITERALS + 1).collect()]
    if len(found) > MAX_LITERALS:
        return df.join(keys, column, "left_semi")
    return df.where(F.col(column).isin(found))


def distinct_users(users: DataFrame) -> DataFrame:
    """One row per user id (rows sharing an id are copies)."""
    return users.distinct()


def with_usernames(df: DataFrame, users: DataFrame, user_col: str = "user_id",
                   out: str = "username", how: str = "left", few: bool = True) -> DataFrame:
    """Attach the name of the user whose id is ``user_col``.

    With ``few`` (a lookup's handful of rows) only the users referenced by
    ``df`` are deduplicated and joined, a slice small enough to broadcast;
    this reads ``df`` twice, so rows that are costly to find are stored first.
    Whole-table forms pass ``few=False`` and join the deduplicated users
    directly, so ``df`` is computed once.
    """
    if few:
        ids = df.select(F.col(user_col).alias("id")).where(F.col("id").isNotNull())
        users = users.join(ids, "id", "left_semi")
    names = (users.select("id", "username").distinct()
             .select(F.col("id").alias(user_col), F.col("username").alias(out)))
    return df.join(names, user_col, how)


def _ids_named(users: DataFrame, username: str) -> DataFrame:
    return users.where(F.col("username") == F.lit(cut(username, 25))).select(
        F.col("id").alias("user_id")).distinct()


def cutoff(as_of: datetime):
    """One calendar year before ``as_of`` (29 February maps to 28 February)."""
    return F.lit(as_of).cast("timestamp") - F.expr("INTERVAL 1 YEAR")


# ---------------------------------------------------------------------------
# Users and topics


def inactive_users(users: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Users never logged in, or last logged in strictly before the cutoff; by name."""
    return (users.where(F.col("last_logged_in_at").isNull()
                        | (F.col("last_logged_in_at") < cutoff(as_of)))
            .select("id", "username", "last_logged_in_at").distinct()
            .orderBy(F.col("username").asc_nulls_last(), "id"))


def users_without_posts(forum: S.Forum) -> DataFrame:
    """Users no post names as author; by name."""
    authors = forum.posts.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("id"))
    return (distinct_users(forum.users).join(authors, "id", "left_anti")
            .select("id", "username").orderBy(F.col("username").asc_nulls_last(), "id"))


def user_by_name(users: DataFrame, username: str) -> DataFrame:
    """Users whose name equals the argument cut to 25 characters."""
    return (users.where(F.col("username") == F.lit(cut(username, 25)))
            .select("id", "username", "last_logged_in_at").distinct())


def topics_without_posts(forum: S.Forum) -> DataFrame:
    """Topics no post belongs to; by name."""
    used = forum.posts.select(F.col("topic_id").alias("id"))
    return (forum.topics.join(used, "id", "left_anti").select("id", "name")
            .orderBy(F.col("name").asc_nulls_last(), "id"))


def topic_by_name(topics: DataFrame, name: str) -> DataFrame:
    """Topics whose name equals the argument cut to 30 characters."""
    return topics.where(F.col("name") == F.lit(cut(name, 30))) \
        .select("id", "name", "description", "creator_user_id")


# ---------------------------------------------------------------------------
# Posts


def latest_posts_in_topic(forum: S.Forum, name: str, n: int = 20) -> DataFrame:
    """The n newest posts of the topic(s) with this name, with author names."""
    topic_ids = forum.topics.where(F.col("name") == F.lit(cut(name, 30))).select("id")
    newest = (rows_with(forum.posts, "topic_id", topic_ids)
              .select("id", "title", "url", "text_content", "user_id")
              .orderBy(F.col("id").desc()).limit(n))
    return (with_usernames(materialize(newest, "newest-posts"), forum.users)
            .select("id", "title", "url", "text_content", "username")
            .orderBy(F.col("id").desc()))


def latest_posts_by_user(forum: S.Forum, username: str, n: int = 20) -> DataFrame:
    """The n newest posts of the user(s) with this name that have a known topic."""
    topics = forum.topics.select(F.col("id").alias("topic_id"), F.col("name").alias("topic_name"))
    newest = (rows_with(forum.posts, "user_id", _ids_named(forum.users, username))
              .join(topics, "topic_id", "inner")
              .select("id", "title", "topic_name")
              .orderBy(F.col("id").desc()).limit(n))
    return newest


def posts_by_url(forum: S.Forum, url: str) -> DataFrame:
    """Posts whose url equals the argument exactly, with author and topic names."""
    topics = forum.topics.select(F.col("id").alias("topic_id"), F.col("name").alias("topic_name"))
    hits = (forum.posts.where(F.col("url") == F.lit(cut(url, 4000)))
            .select("id", "title", "user_id", "topic_id")
            .join(topics, "topic_id", "inner"))
    return (with_usernames(materialize(hits, "posts-by-url"), forum.users)
            .select("id", "title", "username", "topic_name").orderBy("id"))


def post_score(forum: S.Forum, post_id: int) -> DataFrame:
    """One post's score (sum of its non-NULL votes, 0 without any)."""
    post = forum.posts.where(F.col("id") == F.lit(post_id)).select(
        F.col("id").alias("post_id"), "title")
    total = forum.votes.where(F.col("post_id") == F.lit(post_id)) \
        .groupBy("post_id").agg(F.sum("vote").alias("_s"))
    return post.join(total, "post_id", "left").select(
        "post_id", "title", F.coalesce("_s", F.lit(0)).cast("long").alias("score"))


def vote_totals(votes: DataFrame) -> DataFrame:
    """Per voted post: ``post_id, score`` (NULL votes skipped) and ``votes`` (rows)."""
    return votes.groupBy("post_id").agg(F.sum("vote").cast("long").alias("score"),
                                        F.count(F.lit(1)).alias("votes"))


def post_scores(forum: S.Forum) -> DataFrame:
    """Every post's score; votes are summed per post before the join."""
    totals = vote_totals(forum.votes).select("post_id", F.col("score").alias("_s"))
    return (forum.posts.select(F.col("id").alias("post_id"), "title")
            .join(totals, "post_id", "left")
            .select("post_id", "title", F.coalesce("_s", F.lit(0)).cast("long").alias("score")))


def latest_posts_per_topic(forum: S.Forum, n: int = 20) -> DataFrame:
    """For every topic, its n newest posts with author names."""
    w = Window.partitionBy("topic_id").orderBy(F.col("id").desc())
    top = (forum.posts.select("id", "topic_id", "title", "url", "text_content", "user_id")
           .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn"))
    topics = forum.topics.select(F.col("id").alias("topic_id"), F.col("name").alias("topic_name"))
    return (with_usernames(top.join(topics, "topic_id", "inner"), forum.users, few=False)
            .select("topic_id", "topic_name", "id", "title", "url", "text_content", "username"))


def latest_posts_per_user(forum: S.Forum, n: int = 20) -> DataFrame:
    """For every user, their n newest posts that have a known topic.

    Posts are ranked before users are joined, so each task keeps n rows of a
    user at most before any shuffle by user.
    """
    topics = forum.topics.select(F.col("id").alias("topic_id"), F.col("name").alias("topic_name"))
    users = distinct_users(forum.users).select(F.col("id").alias("user_id"), "username")
    w = Window.partitionBy("user_id").orderBy(F.col("id").desc())
    top = (forum.posts.where(F.col("user_id").isNotNull())
           .select("id", "title", "topic_id", "user_id")
           .join(topics, "topic_id", "inner")
           .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n))
    return top.join(users, "user_id", "inner").select("user_id", "username", "id", "title",
                                                      "topic_name")


# ---------------------------------------------------------------------------
# Comments


def top_level_comments(forum: S.Forum, post_id: int) -> DataFrame:
    """A post's comments without parent, newest first, with author names."""
    roots = forum.comments.where((F.col("post_id") == F.lit(post_id))
                                 & F.col("parent_comment_id").isNull()) \
        .select("id", "text_content", "user_id")
    return (with_usernames(materialize(roots, "top-level-comments"), forum.users)
            .select("id", "text_content", "username")
            .orderBy(F.col("id").desc()))


def first_top_level_comment(comments: DataFrame, post_id: int = 1) -> DataFrame:
    """One row ``parent_id``: the smallest top-level comment id of a post."""
    return comments.where((F.col("post_id") == F.lit(post_id))
                          & F.col("parent_comment_id").isNull()) \
        .agg(F.min("id").alias("parent_id"))


def comment_replies(forum: S.Forum, parent_id: int | None = None,
                    top_level: DataFrame | None = None) -> DataFrame:
    """Direct replies to one comment, on any post, oldest first.

    Without an argument the parent is the first top-level comment of post 1,
    looked up in ``top_level`` if that copy of such comments is given.
    """
    if parent_id is None:
        replies = rows_with(forum.comments, "parent_comment_id",
                            first_top_level_comment(forum.comments if top_level is None else top_level))
    else:
        replies = forum.comments.where(F.col("parent_comment_id") == F.lit(parent_id))
    replies = replies.select("id", "post_id", "text_content", "user_id")
    return (with_usernames(materialize(replies, "replies"), forum.users)
            .select("id", "post_id", "text_content", "username").orderBy("id"))


def latest_comments_by_user(forum: S.Forum, username: str, n: int = 20) -> DataFrame:
    """The n newest comments, at any depth, of the user(s) with this name."""
    return (rows_with(forum.comments, "user_id", _ids_named(forum.users, username))
            .select("id", "post_id", "text_content")
            .orderBy(F.col("id").desc()).limit(n))


def latest_comments_per_user(forum: S.Forum, n: int = 20) -> DataFrame:
    """For every user, their n newest comments at any depth; ranked before users are joined."""
    users = distinct_users(forum.users).select(F.col("id").alias("user_id"), "username")
    w = Window.partitionBy("user_id").orderBy(F.col("id").desc())
    top = (forum.comments.where(F.col("user_id").isNotNull())
           .select("id", "post_id", "text_content", "user_id")
           .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n))
    return top.join(users, "user_id", "inner").select("user_id", "username", "id", "post_id",
                                                      "text_content")
