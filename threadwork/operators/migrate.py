"""Migration of the denormalized legacy export into the five forum tables.

Names and topics are trimmed of spaces (U+0020) and compared exactly. Users
and topics get dense ids in code-point order of their name; posts and
comments keep their legacy ids; votes are numbered in
``(post_id, user_id, vote DESC)`` order. Every step is a DataFrame plan: the
voter lists are exploded in a single scan of ``bad_posts``, names are resolved
with equi-joins, and ids come from :func:`assign_dense_ids`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadwork import schema as S
from threadwork.functions import keys
from threadwork.functions.keys import assign_dense_ids
from threadwork.functions.lists import explode_list
from threadwork.functions.text import is_blank, rstrip_spaces, strip_spaces, stripped_or_null

# ---------------------------------------------------------------------------
# Voter lists


def voter_tokens(bad_posts: DataFrame) -> DataFrame:
    """One row per named voter piece: ``post_id, list, position, token``.

    Lists are split at every comma; pieces are numbered from 1 with empty
    pieces counted, trimmed of spaces, and dropped when empty. Both lists are
    handled in one pass over the table.
    """
    lists = bad_posts.select(
        F.col("id").alias("post_id"),
        F.explode(F.array(
            F.struct(F.lit("upvotes").alias("list"), F.col("upvotes").alias("voters")),
            F.struct(F.lit("downvotes").alias("list"), F.col("downvotes").alias("voters")),
        )).alias("l")).select("post_id", "l.list", "l.voters")
    return explode_list(lists, "voters", position_col="position") \
        .select("post_id", "list", "position", "token")


def unpivot_votes(bad_posts: DataFrame) -> DataFrame:
    """Ballots ``post_id, username, vote``: +1 per upvoter, -1 per downvoter.

    Repeats are kept, so a name listed twice gives two ballots.
    """
    return voter_tokens(bad_posts).select(
        "post_id", F.col("token").alias("username"),
        F.when(F.col("list") == "upvotes", 1).otherwise(-1).cast("smallint").alias("vote"))


def legacy_names(legacy: S.Legacy) -> DataFrame:
    """Every trimmed, non-empty name of the export, repeats included (``username``).

    Authors and voters of a post come from one scan.
    """
    voters = [F.split(F.coalesce(F.col(c), F.lit("")), ",", -1) for c in ("upvotes", "downvotes")]
    named = legacy.bad_posts.select(F.explode(F.concat(F.array("username"), *voters)).alias("username"))
    return (named.unionByName(legacy.bad_comments.select("username"))
            .select(stripped_or_null("username").alias("username")).where(F.col("username").isNotNull()))


# ---------------------------------------------------------------------------
# Target tables


def build_users(legacy: S.Legacy) -> DataFrame:
    """Distinct names, ids 1..N in code-point order, no login time."""
    names = legacy_names(legacy).distinct()
    return (assign_dense_ids(names, [F.col("username")])
            .select("id", "username", F.lit(None).cast("timestamp").alias("last_logged_in_at")))


def build_topics(bad_posts: DataFrame) -> DataFrame:
    """Distinct trimmed topics, ids 1..N in code-point order."""
    names = (bad_posts.select(stripped_or_null("topic").alias("name"))
             .where(F.col("name").isNotNull()).distinct())
    return (assign_dense_ids(names, [F.col("name")])
            .select("id", "name", F.lit(None).cast("string").alias("description"),
                    F.lit(None).cast("bigint").alias("creator_user_id")))


def build_posts(bad_posts: DataFrame, topics: DataFrame, users: DataFrame) -> DataFrame:
    """Legacy posts with a topic; names replaced by keys, content copied as is."""
    p = bad_posts.select("id", stripped_or_null("topic").alias("_topic"),
                         stripped_or_null("username").alias("_author"),
                         "title", "url", "text_content")
    t = topics.select(F.col("id").alias("topic_id"), F.col("name").alias("_topic"))
    u = users.select(F.col("id").alias("user_id"), F.col("username").alias("_author"))
    return (p.join(t, "_topic", "inner")
            .join(u, "_author", "left")
            .select("id", "topic_id", "user_id", "title", "url", "text_content"))


def build_comments(bad_comments: DataFrame, posts: DataFrame, users: DataFrame) -> DataFrame:
    """Legacy comments on migrated posts, all top-level, authors resolved."""
    c = bad_comments.select("id", "post_id", stripped_or_null("username").alias("_author"),
                            "text_content")
    u = users.select(F.col("id").alias("user_id"), F.col("username").alias("_author"))
    return (c.join(posts.select(F.col("id").alias("post_id")), "post_id", "left_semi")
            .join(u, "_author", "left")
            .select("id", "post_id", "user_id",
                    F.lit(None).cast("bigint").alias("parent_comment_id"), "text_content"))


def build_votes(ballots: DataFrame, users: DataFrame, first_id: int = 1) -> DataFrame:
    """Ballots with voters resolved, ids from ``first_id`` in ``(post_id, user_id, vote DESC)`` order."""
    u = users.select(F.col("id").alias("user_id"), "username")
    resolved = ballots.join(u, "username", "inner").select("post_id", "user_id", "vote")
    order = [F.col("post_id").asc(), F.col("user_id").asc(), F.col("vote").desc()]
    return assign_dense_ids(resolved, order, start=first_id).select("id", "post_id", "user_id", "vote")


def migrate(legacy: S.Legacy) -> S.Forum:
    """All five tables, built in dependency order (no checks, nothing written)."""
    users = build_users(legacy)
    topics = build_topics(legacy.bad_posts)
    posts = build_posts(legacy.bad_posts, topics, users)
    comments = build_comments(legacy.bad_comments, posts, users)
    votes = build_votes(unpivot_votes(legacy.bad_posts), users)
    return S.Forum(users=users, topics=topics, posts=posts, comments=comments, votes=votes)


def next_ids(forum: S.Forum) -> DataFrame:
    """Next post and comment id: max + 1, or 2 for an empty table."""
    return next_ids_of(forum.posts, forum.comments)


def next_ids_of(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """``table_name, next_id`` for the given post and comment rows (only ``id`` is read)."""
    def one(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.coalesce(F.max("id") + 1, F.lit(2)).cast("long").alias("next_id")) \
                 .select(F.lit(name).alias("table_name"), "next_id")
    return one("posts", posts).unionByName(one("comments", comments))


def next_ids_of_export(legacy: S.Legacy) -> DataFrame:
    """:func:`next_ids` of the migration, from the legacy rows it keeps.

    Posts keep their ids when their trimmed topic is non-empty and comments
    keep theirs when their post is kept, so no key needs to be assigned.
    """
    return next_ids_of(kept_posts(legacy.bad_posts), kept_comments(legacy))


def kept_posts(bad_posts: DataFrame) -> DataFrame:
    """``id`` of the legacy posts that are migrated: those with a topic."""
    return bad_posts.where(stripped_or_null("topic").isNotNull()).select("id")


def kept_comments(legacy: S.Legacy) -> DataFrame:
    """``id`` of the legacy comments that are migrated: those on a migrated post."""
    posts = kept_posts(legacy.bad_posts).select(F.col("id").alias("post_id"))
    return legacy.bad_comments.join(posts, "post_id", "left_semi").select("id")


def append_rows(table: DataFrame, rows: DataFrame, order: list,
                next_id: int | None = None) -> DataFrame:
    """``table`` plus ``rows`` numbered above every id already used.

    New ids start at ``next_id`` when a high-water mark was recorded (ids of
    deleted rows are never reused), otherwise at the table's largest id + 1.
    """
    numbered = assign_dense_ids(rows, order, start=keys.next_id(table) if next_id is None else next_id)
    return table.unionByName(numbered.select(*table.columns))


# ---------------------------------------------------------------------------
# Rows that block or miss the migration


def migration_blockers(legacy: S.Legacy) -> DataFrame:
    """Legacy rows that would make the migration reject the load, with the rule.

    Content rules (title, url, text, exactly one of url and text) only matter
    for posts that are migrated, i.e. that have a topic; names of every row
    become users, so name lengths matter everywhere.
    """
    bp = legacy.bad_posts
    topic = stripped_or_null("topic")
    kept = topic.isNotNull()
    tokens = voter_tokens(bp)
    voter_stats = tokens.groupBy("post_id").agg(
        F.max(F.length("token")).alias("_longest"),
        F.count(F.lit(1)).alias("_pieces"),
        F.countDistinct("token").alias("_names"))
    posts = bp.join(voter_stats.withColumnRenamed("post_id", "id"), "id", "left")
    rules = [
        ("author_too_long", F.length(strip_spaces("username")) > 25),
        ("voter_too_long", F.col("_longest") > 25),
        ("topic_too_long", F.length(topic) > 30),
        ("title_missing", kept & F.col("title").isNull()),
        ("title_too_long", kept & (F.length(rstrip_spaces("title")) > 150)),
        ("url_too_long", kept & (F.length(rstrip_spaces("url")) > 4000)),
        ("title_blank", kept & is_blank("title")),
        ("url_blank", kept & is_blank("url")),
        ("text_blank", kept & is_blank("text_content")),
        ("content_not_exactly_one",
         kept & (F.col("url").isNull() == F.col("text_content").isNull())),
        ("repeated_voter", F.col("_pieces") > F.col("_names")),
        ("votes_on_dropped_post", ~kept & (F.coalesce(F.col("_pieces"), F.lit(0)) > 0)),
    ]
    post_rows = _tagged(posts, "bad_posts", rules)

    migrated = legacy.bad_comments.join(
        bp.where(kept).select(F.col("id").alias("post_id")), "post_id", "left_semi")
    comment_rows = _tagged(legacy.bad_comments, "bad_comments",
                           [("author_too_long", F.length(strip_spaces("username")) > 25)]) \
        .unionByName(_tagged(migrated, "bad_comments", [
            ("text_missing", F.col("text_content").isNull()),
            ("text_blank", is_blank("text_content"))]))
    return post_rows.unionByName(comment_rows)


def _tagged(df: DataFrame, table: str, rules: list) -> DataFrame:
    """One ``(table_name, id, reason)`` row per rule that holds for a row, in one pass."""
    reasons = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return (df.select("id", F.explode(F.array_compact(reasons)).alias("reason"))
            .select(F.lit(table).alias("table_name"), "id", "reason"))


def unmigrated_rows(legacy: S.Legacy) -> tuple[DataFrame, DataFrame]:
    """Legacy posts without a topic and comments without a migrated post, unchanged."""
    bp = legacy.bad_posts
    lost_posts = bp.where(stripped_or_null("topic").isNull())
    kept_ids = bp.where(stripped_or_null("topic").isNotNull()).select(F.col("id").alias("post_id"))
    lost_comments = legacy.bad_comments.join(kept_ids, "post_id", "left_anti") \
        .select(*legacy.bad_comments.columns)
    return lost_posts, lost_comments


def unmigrated_legacy_rows(legacy: S.Legacy) -> DataFrame:
    """``(table_name, id, reason)`` for every legacy row the migration leaves out."""
    return label_unmigrated(*unmigrated_rows(legacy))


def label_unmigrated(lost_posts: DataFrame, lost_comments: DataFrame) -> DataFrame:
    """Tag left-out posts with ``no_topic`` and left-out comments with ``no_post``."""
    return (lost_posts.select(F.lit("bad_posts").alias("table_name"), "id",
                              F.lit("no_topic").alias("reason"))
            .unionByName(lost_comments.select(F.lit("bad_comments").alias("table_name"), "id",
                                              F.lit("no_post").alias("reason"))))


def voter_only_users(legacy: S.Legacy) -> DataFrame:
    """Names that only ever vote, with the number of ballots carrying them."""
    authors = (legacy.bad_posts.select(stripped_or_null("username").alias("username"))
               .unionByName(legacy.bad_comments.select(
                   stripped_or_null("username").alias("username")))
               .where(F.col("username").isNotNull()))
    ballots = (voter_tokens(legacy.bad_posts).groupBy(F.col("token").alias("username"))
               .agg(F.count(F.lit(1)).alias("ballots")))
    return ballots.join(authors, "username", "left_anti")


def overlong_titles(bad_posts: DataFrame, limit: int = 100) -> DataFrame:
    """Legacy posts whose stored title has more than ``limit`` characters."""
    return (bad_posts.select("id", F.length("title").cast("int").alias("title_length"))
            .where(F.col("title_length") > limit))
