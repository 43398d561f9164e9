"""Replayed changes against a plain loop that applies them one by one."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from threadwork.plans import jobs
from threadwork.sources.store import TableStore
from threadwork.sources.tables import read_delete_requests, read_forum, read_submissions


def one_by_one(forum, subs, requests):
    """Posts left as {id: (submission_id, topic_id, user_id)}, and the next post id."""
    users = {(r.id, r.username) for r in forum.users.collect()}
    topics = {(r.id, r.name) for r in forum.topics.collect()}
    posts = {r.id: (None, r.topic_id, r.user_id) for r in forum.posts.collect()}
    following = max(posts) + 1
    events = [(r.received_at, 0, r.submission_id, r) for r in set(subs.collect())]
    events += [(r.requested_at, 1, r.request_id, r) for r in set(requests.collect())]
    for _, is_request, number, r in sorted(events, key=lambda e: e[:3]):
        if not is_request:
            named = [i for i, name in topics if name is not None and name == (r.topic or "").strip(" ")]
            authors = [i for i, name in users if name is not None and name == (r.username or "").strip(" ")]
            title = (r.title or "").rstrip(" ")
            content = [c for c in (r.url, r.text_content) if c is not None]
            if len(named) == 1 and title and len(title) <= 150 and len(content) == 1 and content[0].strip(" "):
                posts[following] = (number, named[0], authors[0] if len(authors) == 1 else None)
                following += 1
        elif r.entity == "user" and any(i == r.entity_id for i, _ in users):
            users = {u for u in users if u[0] != r.entity_id}
            posts = {k: (s, t, None if u == r.entity_id else u) for k, (s, t, u) in posts.items()}
        elif r.entity == "topic" and any(i == r.entity_id for i, _ in topics):
            topics = {t for t in topics if t[0] != r.entity_id}
            posts = {k: p for k, p in posts.items() if p[1] != r.entity_id}
        elif r.entity == "post":
            posts.pop(r.entity_id, None)
    return posts, following


def written(spark, root, **tables):
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def left(df):
    return {r.id: (r.submission_id, r.topic_id, r.user_id) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_matches_one_by_one(spark, folder, out_dir):
    path = data_dir(folder)
    want, following = one_by_one(read_forum(spark, path), read_submissions(spark, path),
                                 read_delete_requests(spark, path))
    assert left(jobs.replay_forum_changes(spark, path, out_dir)) == want
    assert TableStore(spark, out_dir).next_ids()["posts"] == following
    assert left(jobs.replay_forum_changes(spark, path, out_dir)) == want  # nothing is applied twice


def test_changes_see_what_earlier_ones_left(spark, out_dir):
    """Made-up changes: names that become unique, a removed new post, a request that comes too early."""
    forum = {
        "forum_users": ("id bigint, username string, last_logged_in_at timestamp",
                        [(1, "ann", None), (2, "ann", None), (2, "ann", None), (3, "bob", None)]),
        "forum_topics": ("id bigint, name string, description string, creator_user_id bigint",
                         [(1, "db", None, None), (2, "db", None, 3), (3, "art", None, None)]),
        "forum_posts": ("id bigint, topic_id bigint, user_id bigint, title string, url string, text_content string",
                        [(10, 3, 3, "old", None, "x"), (11, 2, 1, "old", None, "x")]),
        "forum_comments": ("id bigint, post_id bigint, user_id bigint, parent_comment_id bigint, text_content string",
                           [(1, 10, 3, None, "x"), (2, 11, 1, None, "x")]),
        "forum_votes": ("id bigint, post_id bigint, user_id bigint, vote smallint", [(1, 10, 3, 1)]),
    }
    subs = [(1, 1, "db", "bob"), (2, 3, "db", "ann"), (3, 5, "db", "ann"), (4, 5, "art", "bob"), (5, 7, "art", "bob"),
            (6, 9, "db", "bob")]
    requests = [(1, 2, "topic", 2), (2, 4, "user", 1), (3, 4, "post", 14), (4, 6, "user", 3), (5, 6, "post", 13),
                (6, 9, "topic", 1), (7, 9, "topic", 77)]
    tables = {name: spark.createDataFrame(rows, kind) for name, (kind, rows) in forum.items()}
    tables["post_submissions"] = spark.createDataFrame(subs, "submission_id bigint, at int, topic string, username string") \
        .selectExpr("submission_id", "timestamp_seconds(at) AS submitted_at", "timestamp_seconds(at) AS received_at",
                    "topic", "username", "'new' AS title", "CAST(NULL AS string) AS url", "'text' AS text_content")
    tables["delete_requests"] = spark.createDataFrame(
        requests, "request_id bigint, at int, entity string, entity_id bigint").selectExpr(
        "request_id", "timestamp_seconds(at) AS requested_at", "entity", "entity_id")
    path = written(spark, out_dir, **tables)
    # Submission 1 names two topics; 2, 3 and 6 go with topic 1, as 12, 13 and 16; 14 was asked for too early.
    want = {10: (None, 3, None), 14: (4, 3, None), 15: (5, 3, None)}
    assert one_by_one(read_forum(spark, path), read_submissions(spark, path),
                      read_delete_requests(spark, path)) == (want, 17)
    assert left(jobs.replay_forum_changes(spark, path, f"{out_dir}/store")) == want
    store = TableStore(spark, f"{out_dir}/store")
    assert [r.id for r in store.read("comments").collect()] == [1]
    assert store.next_ids()["posts"] == 17
