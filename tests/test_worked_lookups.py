"""Lookups and validation lists on a small forum with worked-out results: NULLs,
repeated users, ties, the exact login cutoff, and reads from stored layouts."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from threadwork import schema as S
from threadwork.operators import constraints, lookups, threads, validate
from threadwork.sources import layouts


def at(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def forum(spark):
    users = [(1, "ann", at(2026, 1, 1)), (1, "ann", at(2026, 1, 1)),      # a repeated user row
             (2, "bob", at(2025, 12, 31, 23, 59, 59)), (3, "cy", None), (4, None, None)]
    topics = [(1, "db", "about", 1), (2, "art", None, None), (3, "db", None, 2)]
    posts = [(1, 1, 1, "a", "http://a.example", None), (2, 3, None, "b", None, "text"),
             (3, 1, 2, "c", "http://a.example", "both"), (4, 9, 1, "lost topic", None, None)]
    comments = [(1, 1, 1, None, "root"), (2, 1, None, 1, " "), (3, 2, 2, 1, "other post"),
                (4, 1, 2, None, None), (5, 1, 1, 2, "\t")]
    votes = [(1, 1, 1, 1), (2, 1, 1, -1), (3, 1, None, 1), (4, 1, None, 1), (5, 2, 1, 2),
             (6, 2, 2, None)]
    return S.Forum(users=spark.createDataFrame(users, S.USERS),
                   topics=spark.createDataFrame(topics, S.TOPICS),
                   posts=spark.createDataFrame(posts, S.POSTS),
                   comments=spark.createDataFrame(comments, S.COMMENTS),
                   votes=spark.createDataFrame(votes, S.VOTES))


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_users_and_topics(forum):
    # The cutoff itself, one year before the given time, still counts as active.
    idle = lookups.inactive_users(forum.users, at(2027, 1, 1))
    assert rows(idle, "id") == [(2,), (3,), (4,)]
    assert rows(lookups.user_by_name(forum.users, "ann"), "id") == [(1,)]
    assert rows(lookups.user_by_name(forum.users, "Ann"), "id") == []
    assert sorted(rows(lookups.topic_by_name(forum.topics, "db"), "id")) == [(1,), (3,)]
    assert rows(lookups.topics_without_posts(forum), "id") == [(2,)]


def check_post_and_comment_lookups(forum):
    assert rows(lookups.latest_posts_in_topic(forum, "db", 2), "id", "username") == [
        (3, "bob"), (2, None)]
    assert rows(lookups.latest_posts_in_topic(forum, "none"), "id") == []
    assert rows(lookups.latest_posts_by_user(forum, "ann"), "id", "topic_name") == [(1, "db")]
    assert rows(lookups.top_level_comments(forum, 1), "id", "username") == [(4, "bob"), (1, "ann")]
    assert rows(lookups.comment_replies(forum), "id", "post_id", "username") == [
        (2, 1, None), (3, 2, "bob")]
    assert rows(lookups.comment_replies(forum, 99), "id") == []
    assert rows(lookups.latest_comments_by_user(forum, "ann", 1), "id") == [(5,)]


def test_posts_and_comments(forum):
    check_post_and_comment_lookups(forum)


def test_many_keys_are_joined_with_the_same_result(forum, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_LITERALS", 0)
    check_post_and_comment_lookups(forum)


def test_layouts_give_the_same_rows(spark, forum, out_dir):
    layouts.write_lookup_layouts(spark, forum, out_dir)
    check_post_and_comment_lookups(layouts.from_layouts(
        forum, out_dir, posts="posts_by_topic", comments="comments_by_parent"))


def test_validation_lists(forum):
    assert sorted(rows(validate.invalid_content_posts(forum.posts), "id")) == [(3,), (4,)]
    assert rows(validate.blank_comments(forum.comments), "id") == [(2,)]
    assert rows(validate.invalid_votes(forum.votes), "id") == [(5,)]
    assert rows(validate.duplicate_votes(forum.votes), "post_id", "user_id", "votes") == [(1, 1, 2)]


def test_rule_checks_name_each_broken_row(forum):
    def broken(df):
        return sorted(rows(df, "table_name", "rule", "row_id"))

    assert broken(constraints.check_not_null(forum)) == [
        ("comments", "text_content_not_null", 4), ("users", "username_not_null", 4),
        ("votes", "vote_not_null", 6)]
    assert broken(constraints.check_not_blank(forum)) == [("comments", "text_content_blank", 2)]
    assert broken(constraints.check_exactly_one_content(forum)) == [
        ("posts", "exactly_one_content", 3), ("posts", "exactly_one_content", 4)]
    assert broken(constraints.check_vote_domain(forum)) == [("votes", "vote_domain", 5)]
    assert broken(constraints.check_primary_keys(forum)) == [("users", "primary_key", 1)]
    assert broken(constraints.check_unique_keys(forum)) == [
        ("topics", "name_unique", 1), ("topics", "name_unique", 3),
        ("users", "username_unique", 1), ("votes", "user_id_post_id_unique", 1),
        ("votes", "user_id_post_id_unique", 2)]
    assert broken(constraints.check_foreign_keys(forum)) == [("posts", "topic_id_fk", 4)]
    assert broken(constraints.check_parent_same_post(forum.comments)) == [
        ("comments", "parent_same_post", 3)]


def test_each_row_is_searched_once(forum, spark, out_dir, monkeypatch):
    """Scans of the stored tables, counted in every plan that a lookup runs or returns."""
    stored = {}
    for name in ("posts", "comments"):
        path = f"{out_dir}/stored_{name}"
        forum.tables()[name].write.parquet(path)
        stored[name] = spark.read.parquet(path)
    forum = forum.with_tables(**stored)
    plans = []

    def noted(df, name, keep=lookups.materialize):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return keep(df, name)

    monkeypatch.setattr(lookups, "materialize", noted)
    monkeypatch.setattr(threads, "materialize", noted)

    def scans(df, table):
        text = "\n".join([*plans, df._jdf.queryExecution().executedPlan().toString()])
        plans.clear()
        return [line for line in text.splitlines() if "FileScan" in line and f"stored_{table}" in line]

    found = scans(lookups.latest_posts_in_topic(forum, "db"), "posts")
    assert len(found) == 1 and "In(topic_id, [" in found[0]
    assert len(scans(threads.comment_tree(forum, 1), "comments")) == 3
    assert len(scans(lookups.top_level_comments(forum, 1), "comments")) == 1


def test_layouts_are_written_anew_only_after_a_change(spark, forum, out_dir):
    def stored(names):
        return S.Forum(**{t: spark.read.parquet(f"{out_dir}/{names[t]}") for t in S.FORUM_TABLES})

    names = {t: t for t in S.FORUM_TABLES}
    for table, df in forum.tables().items():
        df.write.parquet(f"{out_dir}/{table}")
    first = layouts.current_layouts(spark, stored(names), f"{out_dir}/layouts")
    assert layouts.current_layouts(spark, stored(names), f"{out_dir}/layouts") == first
    forum.votes.limit(2).write.parquet(f"{out_dir}/newer")
    second = layouts.current_layouts(spark, stored({**names, "votes": "newer"}), f"{out_dir}/layouts")
    assert second != first
    assert spark.read.parquet(f"{second}/votes_by_post").count() == 2
