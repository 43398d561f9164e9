"""Declared schemas of the legacy export and the normalized forum tables."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame
from pyspark.sql import types as T

L, S, TS, SH = T.LongType(), T.StringType(), T.TimestampType(), T.ShortType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


BAD_POSTS = _struct(("id", L), ("topic", S), ("username", S), ("title", S), ("url", S),
                    ("text_content", S), ("upvotes", S), ("downvotes", S))
BAD_COMMENTS = _struct(("id", L), ("username", S), ("post_id", L), ("text_content", S))

USERS = _struct(("id", L), ("username", S), ("last_logged_in_at", TS))
TOPICS = _struct(("id", L), ("name", S), ("description", S), ("creator_user_id", L))
POSTS = _struct(("id", L), ("topic_id", L), ("user_id", L), ("title", S), ("url", S),
                ("text_content", S))
COMMENTS = _struct(("id", L), ("post_id", L), ("user_id", L), ("parent_comment_id", L),
                   ("text_content", S))
VOTES = _struct(("id", L), ("post_id", L), ("user_id", L), ("vote", SH))

POST_SUBMISSIONS = _struct(("submission_id", L), ("submitted_at", TS), ("received_at", TS),
                           ("topic", S), ("username", S), ("title", S), ("url", S),
                           ("text_content", S))
DELETE_REQUESTS = _struct(("request_id", L), ("requested_at", TS), ("entity", S),
                          ("entity_id", L))

# Normalized table name -> schema, in dependency order (parents first).
FORUM_SCHEMAS: dict[str, T.StructType] = {
    "users": USERS, "topics": TOPICS, "posts": POSTS, "comments": COMMENTS, "votes": VOTES,
}
FORUM_TABLES = tuple(FORUM_SCHEMAS)

# Declared limits, in characters, of the bounded text columns.
MAX_LENGTHS = {
    ("users", "username"): 25,
    ("topics", "name"): 30,
    ("topics", "description"): 500,
    ("posts", "title"): 150,
    ("posts", "url"): 4000,
}


@dataclass(frozen=True)
class Legacy:
    """The denormalized export the migration reads."""
    bad_posts: DataFrame
    bad_comments: DataFrame


@dataclass(frozen=True)
class Forum:
    """The five normalized forum tables."""
    users: DataFrame
    topics: DataFrame
    posts: DataFrame
    comments: DataFrame
    votes: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def with_tables(self, **changed: DataFrame) -> "Forum":
        return replace(self, **changed)
