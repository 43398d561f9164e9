"""Merging a legacy export into a forum with content, on worked rows."""

from __future__ import annotations

import pytest

from threadwork import schema as S
from threadwork.operators.constraints import ConstraintViolation
from threadwork.plans import jobs
from threadwork.sources.store import TableStore

POSTS = [(7, "Cats", "ann", "One", "http://a.example/", None, "bob, new", ""),
         (5, " Dogs ", None, "Two", None, "text", None, "twin")]
COMMENTS = [(9, "new", 7, "hello"), (3, "ann", 5, "hi"), (4, "bob", 99, "its post is gone")]
FORUM = {
    "users": [(1, "ann", None), (4, "twin", None), (2, "twin", None), (6, "other", None)],
    "topics": [(30, "Cats", None, None)],
    "posts": [(50, 30, 1, "Old", None, "text")],
    "comments": [(80, 50, 1, None, "old")],
    "votes": [(90, 50, 1, 1)],
}


def store_tables(spark, folder, posts):
    spark.createDataFrame(posts, S.BAD_POSTS).write.parquet(f"{folder}/bad_posts.parquet")
    spark.createDataFrame(COMMENTS, S.BAD_COMMENTS).write.parquet(f"{folder}/bad_comments.parquet")
    for table, rows in FORUM.items():
        spark.createDataFrame(rows, S.FORUM_SCHEMAS[table]).write.parquet(f"{folder}/forum_{table}.parquet")


def test_known_new_and_shared_names(spark, out_dir):
    store_tables(spark, out_dir, POSTS)
    root = f"{out_dir}/store"
    found = {tuple(r) for r in jobs.merge_legacy_into_forum(spark, out_dir, root).collect()}
    # Users bob and new get 7 and 8, topic Dogs 31; posts and comments are numbered in the order of their old ids.
    assert found == {("posts", 5, 51, None, 31, None), ("posts", 7, 52, None, 30, 1),
                     ("comments", 3, 81, 51, None, 1), ("comments", 9, 82, 52, None, 8)}
    merged = TableStore(spark, root).read_forum()
    users = {tuple(r) for r in merged.users.select("id", "username").collect()}
    assert users == {(1, "ann"), (2, "twin"), (4, "twin"), (6, "other"), (7, "bob"), (8, "new")}
    votes = {tuple(r) for r in merged.votes.select("post_id", "user_id", "vote").collect()}
    assert votes == {(50, 1, 1), (52, 7, 1), (52, 8, 1), (51, 2, -1)}  # the smaller id of the name twin


def test_rejected_export_leaves_the_forum_alone(spark, out_dir):
    store_tables(spark, out_dir, [*POSTS, (8, "Cats", "ann", "Both", "http://b.example/", "text", None, None)])
    with pytest.raises(ConstraintViolation):
        jobs.merge_legacy_into_forum(spark, out_dir, f"{out_dir}/store")
    assert TableStore(spark, f"{out_dir}/store").latest() is None
