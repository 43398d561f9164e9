"""Reconciliation of a migration with its legacy source, and table counts.

Each check is a ``(check_name, expected, actual, ok)`` row. The expected
side is computed from the legacy tables directly (for votes without going
through the tokenizer the migration uses), the actual side from the
migrated tables. All counts are partial aggregates merged into one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadwork import schema as S
from threadwork.functions.text import is_blank, strip_spaces, stripped_or_null
from threadwork.operators.migrate import legacy_names

CHECK_ORDER = ("users", "topics", "posts", "comments", "votes",
               "content_source", "blank_comments", "vote_values", "duplicate_votes")


def _check(name: str, expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Combine two one-row counts into a check row (a union and one aggregate)."""
    sides = (expected.select(F.col(expected.columns[0]).cast("long").alias("expected"),
                             F.lit(None).cast("long").alias("actual"))
             .unionByName(actual.select(F.lit(None).cast("long").alias("expected"),
                                        F.col(actual.columns[0]).cast("long").alias("actual"))))
    return (sides.agg(F.max("expected").alias("expected"), F.max("actual").alias("actual"))
            .select(F.lit(name).alias("check_name"), "expected", "actual",
                    (F.col("expected") == F.col("actual")).alias("ok")))


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def reconcile_users(legacy: S.Legacy, users: DataFrame) -> DataFrame:
    expected = legacy_names(legacy).agg(F.count_distinct("username").alias("n"))
    return _check("users", expected, _count(users))


def reconcile_topics(legacy: S.Legacy, topics: DataFrame) -> DataFrame:
    expected = legacy.bad_posts.agg(F.count_distinct(stripped_or_null("topic")).alias("n"))
    return _check("topics", expected, _count(topics))


def reconcile_posts(legacy: S.Legacy, posts: DataFrame) -> DataFrame:
    return _check("posts", _count(legacy.bad_posts), _count(posts))


def reconcile_comments(legacy: S.Legacy, comments: DataFrame) -> DataFrame:
    return _check("comments", _count(legacy.bad_comments), _count(comments))


def named_voters() -> Column:
    """Sum of non-empty trimmed voter pieces over both lists, repeats counted."""
    def pieces(c: str):
        kept = F.filter(F.split(c, ",", -1), lambda x: F.length(strip_spaces(x)) > 0)
        return F.coalesce(F.size(kept), F.lit(0))
    return F.coalesce(F.sum(pieces("upvotes") + pieces("downvotes")), F.lit(0))


def reconcile_votes(legacy: S.Legacy, votes: DataFrame) -> DataFrame:
    return _check("votes", legacy.bad_posts.agg(named_voters().alias("n")), _count(votes))


def _wrong_content() -> Column:
    return F.col("url").isNull() == F.col("text_content").isNull()


def _wrong_vote() -> Column:
    return ~F.col("vote").isin(-1, 1)


def invalid_content_posts(posts: DataFrame) -> DataFrame:
    """Posts with both or neither of url and text; empty strings count as present."""
    return posts.where(_wrong_content())


def blank_comments(comments: DataFrame) -> DataFrame:
    """Comments whose text is present but empty after stripping spaces."""
    return comments.where(is_blank("text_content"))


def invalid_votes(votes: DataFrame) -> DataFrame:
    """Votes whose non-NULL value is neither -1 nor 1."""
    return votes.where(_wrong_vote())


def duplicate_votes(votes: DataFrame) -> DataFrame:
    """``(post_id, user_id, votes)`` for users who voted more than once on a post."""
    return (votes.where(F.col("user_id").isNotNull())
            .groupBy("post_id", "user_id").agg(F.count(F.lit(1)).alias("votes"))
            .where(F.col("votes") > 1))


class ValidationFailed(AssertionError):
    """Raised in strict mode by the first failing check."""


def _as_rows(counts: DataFrame, side: str, other: str) -> DataFrame:
    """One row per column of a one-row table of counts, named after the column."""
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("check_name"), F.col(c).cast("long").alias(side),
                 F.lit(None).cast("long").alias(other)) for c in counts.columns])).alias("c")).select("c.*")


def validate_migration(legacy: S.Legacy, forum: S.Forum, strict: bool = False) -> DataFrame:
    """The nine checks in their fixed order; ``strict`` raises on the first failure.

    All counts of a table that need no grouping come from one scan of it.
    """
    one = F.count(F.lit(1))
    expected = [
        legacy_names(legacy).agg(F.count_distinct("username").alias("users")),
        legacy.bad_posts.agg(F.count_distinct(stripped_or_null("topic")).alias("topics"), one.alias("posts"),
                             named_voters().alias("votes"),
                             *[F.lit(0).alias(c) for c in CHECK_ORDER[5:]]),
        legacy.bad_comments.agg(one.alias("comments")),
    ]
    actual = [
        forum.users.agg(one.alias("users")),
        forum.topics.agg(one.alias("topics")),
        forum.posts.agg(one.alias("posts"), F.count_if(_wrong_content()).alias("content_source")),
        forum.comments.agg(one.alias("comments"), F.count_if(is_blank("text_content")).alias("blank_comments")),
        forum.votes.agg(one.alias("votes"), F.count_if(_wrong_vote()).alias("vote_values")),
        duplicate_votes(forum.votes).agg(one.alias("duplicate_votes")),
    ]
    sides = [_as_rows(df, "expected", "actual") for df in expected] + [
        _as_rows(df, "actual", "expected") for df in actual]
    place = F.array_position(F.lit(list(CHECK_ORDER)), F.col("check_name"))
    report = (reduce(DataFrame.unionByName, sides).groupBy("check_name")
              .agg(F.max("expected").alias("expected"), F.max("actual").alias("actual"))
              .orderBy(place).withColumn("ok", F.col("expected") == F.col("actual")))
    if strict:
        rows = {r.check_name: r for r in report.collect()}
        for name in CHECK_ORDER:
            r = rows[name]
            if not r.ok:
                raise ValidationFailed(f"{name}: expected {r.expected}, found {r.actual}")
    return report


def table_counts(forum: S.Forum) -> DataFrame:
    """One row with the stored row count of each of the five tables."""
    tagged = None
    for name, df in forum.tables().items():
        one = df.select(F.lit(name).alias("_table"))
        tagged = one if tagged is None else tagged.unionByName(one)
    return tagged.agg(*[F.count_if(F.col("_table") == name).alias(name)
                        for name in forum.tables()])
