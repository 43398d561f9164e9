"""Incoming post submissions: resolve names to keys, validate, number new posts.

A submission names its topic and author by text. Both are stripped of spaces
and matched exactly against the forum's names; an author name held by
several user ids is ambiguous and leaves the post without author. A
submission is rejected without a topic, with a blank or over-long title, or
unless exactly one non-blank content source (url or text) is present.
Accepted submissions are numbered above the highest existing post id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadwork import schema as S
from threadwork.functions.keys import assign_dense_ids, next_id
from threadwork.functions.text import is_blank, stripped_or_null, too_long
from threadwork.session import materialize
from threadwork.sources.store import TableStore

RESULT_COLUMNS = ["submission_id", "post_id", "topic_id", "user_id", "accepted"]


def resolve_submissions(subs: DataFrame, topics: DataFrame, users: DataFrame) -> DataFrame:
    """One row per submission id with ``topic_id``, ``user_id`` and ``accepted``."""
    topic_keys = (topics.where(F.col("name").isNotNull())
                  .groupBy(F.col("name").alias("_topic")).agg(F.min("id").alias("topic_id")))
    author_keys = (users.where(F.col("username").isNotNull()).select("id", "username").distinct()
                   .groupBy(F.col("username").alias("_author"))
                   .agg(F.count(F.lit(1)).alias("_ids"), F.min("id").alias("_uid"))
                   .select("_author", F.when(F.col("_ids") == 1, F.col("_uid")).alias("user_id")))
    return judge(subs, lambda rows: rows.join(topic_keys, "_topic", "left").join(author_keys, "_author", "left"))


def judge(subs: DataFrame, resolve: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """One row per submission id, with the keys that ``resolve`` adds and ``accepted``.

    ``resolve`` finds ``topic_id`` and ``user_id`` for the stripped names
    ``_topic`` and ``_author``.
    """
    resolved = resolve(subs.dropDuplicates(["submission_id"])
                       .withColumn("_topic", stripped_or_null("topic"))
                       .withColumn("_author", stripped_or_null("username")))
    has_url, has_text = F.col("url").isNotNull(), F.col("text_content").isNotNull()
    ok = (F.col("topic_id").isNotNull()
          & ~F.coalesce(is_blank("title") | too_long("title", 150), F.lit(True))
          & (has_url != has_text)
          & ~F.coalesce(is_blank("url"), F.lit(False))
          & ~F.coalesce(is_blank("text_content"), F.lit(False)))
    return resolved.withColumn("accepted", ok).drop("_topic", "_author")


def number_accepted(resolved: DataFrame, first_id: int, order: list[Column]) -> DataFrame:
    """Assign post ids ``first_id, first_id+1, ...`` to accepted rows in ``order``."""
    accepted = resolved.where("accepted")
    numbered = assign_dense_ids(accepted, order, id_col="post_id", start=first_id)
    rejected = resolved.where(~F.col("accepted")).withColumn("post_id", F.lit(None).cast("long"))
    return numbered.unionByName(rejected)


def submission_results(numbered: DataFrame) -> DataFrame:
    """The per-submission report; keys are NULL for rejected submissions."""
    return numbered.select(
        "submission_id", "post_id",
        F.when(F.col("accepted"), F.col("topic_id")).alias("topic_id"),
        F.when(F.col("accepted"), F.col("user_id")).alias("user_id"),
        "accepted")


def new_posts(numbered: DataFrame) -> DataFrame:
    """Accepted submissions as rows of the posts table."""
    return numbered.where("accepted").select(
        F.col("post_id").alias("id"), "topic_id", "user_id", "title", "url", "text_content")


def submitted_order() -> list[Column]:
    """Numbering order of batch appends: client submission time, then id."""
    return [F.col("submitted_at").asc(), F.col("submission_id").asc()]


def arrival_order() -> list[Column]:
    """Numbering order of streamed appends: server receipt time, then id."""
    return [F.col("received_at").asc(), F.col("submission_id").asc()]


def append_submissions(subs: DataFrame, forum: S.Forum, already: DataFrame | None = None,
                       order: list[Column] | None = None,
                       first_id: int = 1) -> tuple[DataFrame, DataFrame]:
    """Resolve and number submissions not in ``already``; return (results, new posts).

    New ids start at ``first_id`` or above the highest post id, whichever is
    larger, so that the ids of deleted posts are not used again.

    ``already`` is an earlier result table; its submissions are skipped so a
    rerun appends nothing twice.
    """
    if already is not None:
        subs = subs.join(already.select("submission_id"), "submission_id", "left_anti")
    resolved = resolve_submissions(subs, forum.topics, forum.users)
    numbered = materialize(number_accepted(resolved, max(first_id, next_id(forum.posts)),
                                           order or submitted_order()), "numbered-submissions")
    return submission_results(numbered), new_posts(numbered)


def append_to_store(store: TableStore, subs: DataFrame, order: list[Column], meta: dict) -> None:
    """Append submissions that the store has not handled yet, as one new version.

    Only new posts and results are written; the mark of the next post id
    moves on.
    """
    already = store.read("submission_results") if store.has("submission_results") else None
    marks = store.next_ids()
    results, added = append_submissions(subs, store.read_forum(), already, order, marks.get("posts", 1))
    top = added.agg(F.max("id")).first()[0]
    if top is not None:
        marks["posts"] = int(top) + 1
    store.change(added={"posts": added, "submission_results": results}, meta={**meta, "next_ids": marks})


def late_submissions(subs: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Submissions received more than ``max_delay_seconds`` after they were made.

    One row per submission id (repeated deliveries are copies):
    ``submission_id, submitted_at, received_at, delay_seconds``, the delay in
    whole seconds between client and server time.
    """
    delay = F.unix_seconds("received_at") - F.unix_seconds("submitted_at")
    return (subs.select("submission_id", "submitted_at", "received_at").distinct()
            .withColumn("delay_seconds", delay.cast("long"))
            .where(F.col("delay_seconds") > max_delay_seconds))
