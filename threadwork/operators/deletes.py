"""Delete requests carried out with the forum's cascade and set-null rules.

* removing a topic removes its posts;
* removing a post removes its comments and votes;
* removing a comment removes its replies on the same post, at any depth;
* removing a user clears ``user_id`` (and a topic's ``creator_user_id``)
  wherever it names that user.

Requests for ids that exist nowhere change nothing. The result is a change log
``(table_name, id, change)`` and the five tables after the change, derived
from that log by anti joins. Reply closures only look at the posts that hold
a requested comment, since replies across posts never cascade.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadwork import schema as S
from threadwork.operators.ancestry import ROOT, follow_parents, same_post_parents
from threadwork.session import materialize
from threadwork.sources.store import TableStore

ENTITIES = ("user", "topic", "post", "comment")
REMOVED, CLEARED = "removed", "user_cleared"

# Per table the column that names a user; it is cleared when the user goes.
USER_REFERENCES = {"topics": "creator_user_id", "posts": "user_id", "comments": "user_id", "votes": "user_id"}


@dataclass(frozen=True)
class DeleteOutcome:
    forum: S.Forum
    changes: DataFrame


def requested(requests: DataFrame, entity: str) -> DataFrame:
    """Distinct ``id`` values requested for one entity."""
    return requests.where(F.col("entity") == F.lit(entity)).select(
        F.col("entity_id").alias("id")).distinct()


def comment_closure(comments: DataFrame, seeds: DataFrame) -> DataFrame:
    """``id`` of the seed comments and all their same-post replies at any depth.

    The seeds' own parent links are cut, so a comment goes exactly when its
    walk upward ends at a seed.
    """
    seed_rows = comments.join(seeds, "id", "left_semi").select("id", "post_id").distinct()
    scope = comments.join(seed_rows.select("post_id").distinct(), "post_id", "left_semi")
    cut = seed_rows.select("id", F.lit(True).alias("_seed"))
    links = same_post_parents(scope).join(cut, "id", "left").select(
        "id", "post_id", F.when(F.col("_seed").isNull(), F.col("parent")).alias("parent"))
    return (follow_parents(links).where(F.col("status") == ROOT)
            .join(seed_rows.select(F.col("id").alias("last")), "last", "left_semi")
            .select("id").distinct())


def log_rows(df: DataFrame, table: str, change: str) -> DataFrame:
    """``table_name, id, change`` for every row of ``df``."""
    return df.select(F.lit(table).alias("table_name"), F.col("id").cast("long").alias("id"),
                     F.lit(change).alias("change"))


def plan_deletes(forum: S.Forum, requests: DataFrame,
                 entities: tuple[str, ...] = ENTITIES) -> DeleteOutcome:
    """Apply the requests of the given entity kinds; return the log and new tables."""
    spark = forum.users.sparkSession
    none = spark.range(0).select(F.col("id").cast("long"))
    want = {e: (requested(requests, e) if e in entities else none) for e in ENTITIES}

    gone_users = forum.users.join(want["user"], "id", "left_semi").select("id").distinct()
    gone_topics = forum.topics.join(want["topic"], "id", "left_semi").select("id").distinct()
    by_topic = forum.posts.join(gone_topics.select(F.col("id").alias("topic_id")),
                                "topic_id", "left_semi")
    gone_posts = (forum.posts.join(want["post"], "id", "left_semi").select("id")
                  .unionByName(by_topic.select("id")).distinct())
    post_keys = gone_posts.select(F.col("id").alias("post_id"))
    gone_comments = forum.comments.join(post_keys, "post_id", "left_semi").select("id")
    if "comment" in entities:
        gone_comments = gone_comments.unionByName(comment_closure(forum.comments, want["comment"]))
    gone_comments = gone_comments.distinct()
    gone_votes = forum.votes.join(post_keys, "post_id", "left_semi").select("id").distinct()

    removed = {"users": gone_users, "topics": gone_topics, "posts": gone_posts,
               "comments": gone_comments, "votes": gone_votes}
    removal_log = None
    for table, ids in removed.items():
        part = log_rows(ids, table, REMOVED)
        removal_log = part if removal_log is None else removal_log.unionByName(part)
    removal_log = materialize(removal_log, "removed-rows")

    def gone(table: str) -> DataFrame:
        return removal_log.where(F.col("table_name") == table).select("id")

    user_keys = gone("users")
    kept = {t: forum.tables()[t].join(gone(t), "id", "left_anti") for t in S.FORUM_TABLES}
    cleared_log = None
    new_tables = {"users": kept["users"]}
    for table, col in USER_REFERENCES.items():
        flag = user_keys.select(F.col("id").alias(col), F.lit(True).alias("_gone"))
        marked = kept[table].join(flag, col, "left")
        cleared = marked.where(F.col("_gone")).select("id").distinct()
        part = log_rows(cleared, table, CLEARED)
        cleared_log = part if cleared_log is None else cleared_log.unionByName(part)
        cols = [F.when(F.col("_gone"), F.lit(None).cast("long")).otherwise(F.col(c)).alias(c)
                if c == col else F.col(c) for c in forum.tables()[table].columns]
        new_tables[table] = marked.select(*cols)
    changes = removal_log.unionByName(cleared_log)
    return DeleteOutcome(forum=S.Forum(**new_tables), changes=changes)


def after_changes(rows: DataFrame, table: str, changes: DataFrame) -> DataFrame:
    """What a change log leaves of some rows of a table."""
    own = changes.where(F.col("table_name") == table)
    left = rows.join(own.where(F.col("change") == REMOVED).select("id"), "id", "left_anti")
    if table in USER_REFERENCES:
        cleared = own.where(F.col("change") == CLEARED).select("id", F.lit(True).alias("_cleared"))
        left = left.join(cleared, "id", "left").select(
            *[F.when(F.col("_cleared").isNull(), F.col(c)).alias(c) if c == USER_REFERENCES[table] else F.col(c)
              for c in rows.columns])
    return left.select(*rows.columns)


def change_store(store: TableStore, changes: DataFrame, added: dict[str, DataFrame] | None = None,
                 meta: dict | None = None, copies: DataFrame | None = None) -> int:
    """Publish what a change log leaves of a store's tables, with the log as table ``changes``.

    Only files that hold an affected row are written anew; all others are
    carried by path. ``added`` rows are appended after the changes. ``copies``
    has ids of users of which only one row shall stay.
    """
    changes = materialize(changes, "change-log")
    added, kept = dict(added or {}), {}
    for table in S.FORUM_TABLES:
        ids = changes.where(F.col("table_name") == table).select("id")
        if copies is not None and table == "users":
            ids = ids.unionByName(copies.select("id"))
        without, having = store.split_files(table, ids)
        if having:
            rows = after_changes(store.spark.read.parquet(*having), table, changes)
            if copies is not None and table == "users":
                rows = rows.dropDuplicates(["id"])
            kept[table] = without
            added[table] = rows.unionByName(added[table]) if table in added else rows
    return store.change(replaced={"changes": changes}, added=added, meta=meta, kept=kept)


def _effects(df: DataFrame, entity: Column | str, key: str, **counts: Column) -> DataFrame:
    """What a request for ``(entity, key)`` does, as one count per table and of cleared users."""
    return df.where(F.col(key).isNotNull()).select(
        F.lit(entity).alias("entity"), F.col(key).cast("long").alias("entity_id"),
        *[counts.get(c, F.lit(0)).cast("long").alias(c) for c in (*S.FORUM_TABLES, CLEARED)])


def preview_deletes(forum: S.Forum, requests: DataFrame) -> DataFrame:
    """What each distinct request would remove if it alone were carried out.

    ``entity, entity_id, requests`` (how many requests name the row), the
    number of rows removed per table, and ``user_cleared``. Comments and votes
    are counted per post before anything is joined, so neither a busy post nor
    a request for a busy topic brings its rows into one task.
    """
    named = materialize(requests.groupBy("entity", "entity_id").agg(
        F.countDistinct("request_id").alias("requests")), "named-rows")
    one = F.lit(1)

    def per(df: DataFrame, column: str, out: str) -> DataFrame:
        return df.groupBy(F.col(column).alias("id")).agg(F.count(one).alias(out))

    posts = (forum.posts.select("id", "topic_id")
             .join(per(forum.comments, "post_id", "_comments"), "id", "left")
             .join(per(forum.votes, "post_id", "_votes"), "id", "left")
             .select(F.explode(F.array(F.struct(F.lit("post").alias("entity"), F.col("id").alias("of")),
                                       F.struct(F.lit("topic").alias("entity"), F.col("topic_id").alias("of"))))
                     .alias("by"), F.coalesce("_comments", F.lit(0)).alias("_comments"),
                     F.coalesce("_votes", F.lit(0)).alias("_votes"))
             .select("by.*", "_comments", "_votes"))
    comments = forum.comments.join(requested(requests, "comment"), "id", "left_semi")
    scope = forum.comments.join(comments.select("post_id").distinct(), "post_id", "left_semi")
    threads = follow_parents(same_post_parents(scope), counts=True)
    parts = [
        _effects(forum.users.select("id").distinct(), "user", "id", users=one),
        _effects(forum.topics, "topic", "id", topics=one),
        _effects(posts, F.col("entity"), "of", posts=one, comments=F.col("_comments"), votes=F.col("_votes")),
        _effects(threads, "comment", "id", comments=F.col("descendants") + 1),
        *[_effects(per(forum.tables()[t], column, "_rows"), "user", "id", user_cleared=F.col("_rows"))
          for t, column in USER_REFERENCES.items()],
    ]
    key, counted = ["entity", "entity_id"], [*S.FORUM_TABLES, CLEARED]
    totals = (reduce(DataFrame.unionByName, parts).join(named, key, "left_semi")
              .groupBy(*key).agg(*[F.sum(c).alias(c) for c in counted]))
    # Rows may name a user or topic that does not exist; a request for it does nothing.
    unknown = (((F.col("entity") == "user") & (F.col("users") == 0))
               | ((F.col("entity") == "topic") & (F.col("topics") == 0)))
    return (named.join(totals.where(~unknown), key, "left")
            .select(*key, "requests", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counted]))
