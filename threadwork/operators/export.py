"""The forum written back as the two flat legacy tables, and value-by-value audits of a migration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadwork import schema as S
from threadwork.functions.text import stripped_or_null


def _names(users: DataFrame) -> DataFrame:
    return users.select(F.col("id").alias("user_id"), "username").distinct()


def voter_lists(votes: DataFrame, users: DataFrame) -> DataFrame:
    """Per post (``post_id``) the names of its up- and downvoters as arrays, by user id.

    One entry per vote row. Left out are values other than 1 and -1, unknown
    voters, and names that a comma-separated list cannot hold: NULL, only
    spaces, or with a comma.
    """
    named = (votes.where(F.col("vote").isin(1, -1)).join(_names(users), "user_id")
             .where(stripped_or_null("username").isNotNull() & ~F.contains("username", F.lit(","))))

    def names(vote: int) -> Column:
        entries = F.array_sort(F.collect_list(F.when(F.col("vote") == vote, F.struct("user_id", "username"))))
        return F.transform(entries, lambda e: e["username"])

    return named.groupBy("post_id").agg(names(1).alias("upvotes"), names(-1).alias("downvotes"))


def flat_posts(forum: S.Forum) -> DataFrame:
    """Posts with the columns of the legacy export; voter lists NULL if empty."""
    lists = voter_lists(forum.votes, forum.users).select(
        F.col("post_id").alias("id"),
        *[F.nullif(F.array_join(c, ","), F.lit("")).alias(c) for c in ("upvotes", "downvotes")])
    topics = forum.topics.select(F.col("id").alias("topic_id"), F.col("name").alias("topic"))
    return (forum.posts.join(_names(forum.users), "user_id", "left").join(topics, "topic_id", "left")
            .join(lists, "id", "left").select(*S.BAD_POSTS.fieldNames()))


def flat_comments(forum: S.Forum) -> DataFrame:
    """Comments with the columns of the legacy export."""
    return forum.comments.join(_names(forum.users), "user_id", "left").select(*S.BAD_COMMENTS.fieldNames())


def _voters(column: str) -> Column:
    """The trimmed, non-empty names of a comma-separated list, sorted; empty for NULL."""
    names = F.transform(F.split(F.coalesce(column, F.lit("")), ","), lambda name: F.trim(name))
    return F.array_sort(F.filter(names, lambda name: name != ""))


def audit_values(legacy: S.Legacy, migrated: S.Forum) -> DataFrame:
    """Per legacy column, how many values the migration kept, trimmed or lost.

    Returns table_name, column_name, unchanged, trimmed and lost. A row that
    was not migrated loses every column. Voter lists are compared as lists of
    names in any order.
    """
    lists = voter_lists(migrated.votes, migrated.users).withColumnRenamed("post_id", "id")
    posts = (flat_posts(migrated).drop("upvotes", "downvotes").join(lists, "id", "left")
             .withColumns({c: F.array_sort(F.coalesce(c, F.array().cast("array<string>")))
                           for c in ("upvotes", "downvotes")}))
    parts = []
    for table, old, new in (("bad_posts", legacy.bad_posts, posts),
                            ("bad_comments", legacy.bad_comments, flat_comments(migrated))):
        columns = [c for c in old.columns if c != "id"]
        both = old.join(new.select("id", F.lit(True).alias("_kept"), *[F.col(c).alias(f"_{c}") for c in columns]),
                        "id", "left")
        states = []
        for c in columns:
            same, close = F.col(c).eqNullSafe(F.col(f"_{c}")), F.lit(False)
            if c in ("upvotes", "downvotes"):
                same = _voters(c) == F.col(f"_{c}")
            elif c != "post_id":
                close = stripped_or_null(c).eqNullSafe(stripped_or_null(f"_{c}"))
            states.append(F.when(F.col("_kept").isNull(), "lost").when(same, "unchanged")
                          .when(close, "trimmed").otherwise("lost"))
        counts = both.select(*[s.alias(c) for s, c in zip(states, columns)]).agg(*[
            F.struct(*[F.count(F.when(F.col(c) == state, 1)).alias(state)
                       for state in ("unchanged", "trimmed", "lost")]).alias(c) for c in columns])
        parts.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     *[F.col(f"{c}.{state}").alias(state) for state in ("unchanged", "trimmed", "lost")])
            for c in columns])).alias("row")).select("row.*"))
    return parts[0].unionByName(parts[1])
