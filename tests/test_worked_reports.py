"""Reports, repairs and rejection rules with results worked out by hand."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from threadwork import schema as S
from threadwork.operators import activity, ancestry, constraints, deletes, migrate, repair, submissions

NOW = datetime(2027, 1, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def forum(spark):
    users = [(1, "ann", NOW), (1, "ann", NOW), (2, "bob", NOW - timedelta(days=366)), (3, "cy", None), (4, None, None)]
    topics = [(1, "db", "about", 1), (2, "art", None, None), (3, "db", None, 2)]
    posts = [(1, 1, 1, "a", "http://a.example", None), (2, 3, None, "b", None, "text"),
             (3, 1, 2, "c", "http://a.example", "both"), (4, 9, 1, "lost topic", None, None)]
    comments = [(1, 1, 1, None, "root"), (2, 1, None, 1, " "), (3, 2, 2, 1, "other post"),
                (4, 1, 2, None, None), (5, 1, 1, 2, "\t")]
    votes = [(1, 1, 1, 1), (2, 1, 1, -1), (3, 1, None, 1), (4, 1, None, 1), (5, 2, 1, 2), (6, 2, 2, None)]
    return S.Forum(users=spark.createDataFrame(users, S.USERS), topics=spark.createDataFrame(topics, S.TOPICS),
                   posts=spark.createDataFrame(posts, S.POSTS), comments=spark.createDataFrame(comments, S.COMMENTS),
                   votes=spark.createDataFrame(votes, S.VOTES))


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=str)


def test_activity_of_users_and_topics(forum):
    assert rows(activity.user_activity(forum)) == [
        (1, "ann", 2, 2, 3, 2), (2, "bob", 1, 2, 1, 0), (3, "cy", 0, 0, 0, 0), (4, None, 0, 0, 0, 0)]
    assert rows(activity.topic_activity(forum)) == [(1, "db", 2, 4, 4, 2), (2, "art", 0, 0, 0, 0), (3, "db", 1, 1, 2, 2)]
    assert rows(activity.inactive_user_content(forum, NOW), "user_id", "posts", "comments", "votes") == [
        (2, 1, 2, 1), (3, 0, 0, 0), (4, 0, 0, 0)]


def test_scores_and_links(forum):
    columns = ["topic_id", "post_id", "score", "rank"]
    assert rows(activity.top_scored_posts_per_topic(forum, 1), *columns) == [(1, 1, 2, 1), (3, 2, 2, 1)]
    assert rows(activity.top_scored_posts_per_topic(forum), *columns) == [(1, 1, 2, 1), (1, 3, 0, 2), (3, 2, 2, 1)]
    assert rows(activity.post_vote_summaries(forum)) == [(1, 3, 1, 0, 2), (2, 0, 0, 1, 2), (3, 0, 0, 0, 0), (4, 0, 0, 0, 0)]
    assert rows(activity.shared_links(forum.posts)) == [("http://a.example", 2, 2, 1)]
    assert rows(activity.reply_graph(forum.comments)) == [(2, 1, 1)]


def test_names_that_differ_by_case_or_spaces(spark):
    users = spark.createDataFrame([(1, " Ann ", None), (2, "ann", None), (2, "ann", None), (3, "bob", None),
                                   (3, "bob", None), (4, None, None), (5, None, None)], S.USERS)
    assert rows(activity.username_case_collisions(users)) == [("ann", 1, " Ann "), ("ann", 2, "ann")]


def test_thread_reports(forum):
    depths = ancestry.comment_depths(ancestry.comment_ancestry(forum.comments, counts=False))
    assert rows(ancestry.post_thread_stats(forum.posts, forum.comments, depths)) == [
        (1, 4, 2, 3), (2, 1, 0, 2), (3, 0, 0, None), (4, 0, 0, None)]
    assert rows(ancestry.thread_depth_profile(depths)) == [(1, 1, 2), (1, 2, 1), (1, 3, 1), (2, 2, 1)]


def test_delete_preview(spark, forum):
    named = [("user", 1), ("user", 1), ("topic", 1), ("post", 2), ("comment", 1), ("comment", 2), ("topic", 9), ("User", 1)]
    requests = spark.createDataFrame([(i, NOW, e, k) for i, (e, k) in enumerate(named)] + [(0, NOW, "user", 1)],
                                     S.DELETE_REQUESTS)
    assert rows(deletes.preview_deletes(forum, requests)) == [
        ("User", 1, 1, 0, 0, 0, 0, 0, 0), ("comment", 1, 1, 0, 0, 0, 3, 0, 0), ("comment", 2, 1, 0, 0, 0, 2, 0, 0),
        ("post", 2, 1, 0, 0, 1, 1, 2, 0), ("topic", 1, 1, 0, 1, 2, 4, 4, 0), ("topic", 9, 1, 0, 0, 0, 0, 0, 0),
        ("user", 1, 2, 1, 0, 0, 0, 0, 8)]


def test_repair(forum):
    done = repair.repair_forum(forum)
    gone = {"users": [4], "topics": [3], "posts": [2, 3, 4], "comments": [2, 3, 4, 5], "votes": [2, 5, 6]}
    assert rows(done.changes) == sorted((t, i, "removed") for t, ids in gone.items() for i in ids)
    assert rows(done.quarantine["votes"]) == [(2, 1, 1, -1), (5, 2, 1, 2), (6, 2, 2, None)]
    constraints.check_constraints(done.forum, strict=True)
    assert rows(repair.repair_forum(done.forum).changes) == []
    for df in (done.forum.comments, *done.quarantine.values()):  # read several times, so stored once
        assert "Join" not in df._jdf.queryExecution().executedPlan().toString()


def test_replies_lost_with_their_parents(spark):
    links = [(1, 1, None), (2, 1, 1), (3, 1, 9), (4, 1, 3), (4, 1, 3), (5, 2, 1), (6, 2, 5), (7, 2, None), (3, 3, None),
             (8, 3, 3), (None, 3, 3), (10, 4, 11), (11, 4, 10)]
    comments = spark.createDataFrame([(i, post, None, parent, "x") for i, post, parent in links], S.COMMENTS)
    orphans = constraints.check_parent_same_post(comments).selectExpr("row_id AS id")
    lost = {r.id for r in repair._lost_replies(comments).collect()}
    assert lost == {3, 4, 5, 6, 8, None} == {r.id for r in deletes.comment_closure(comments, orphans).collect()}


def test_reasons_that_block_a_migration(spark):
    posts = [(1, "a", "x" * 26, "t", None, "b", None, None), (2, "a", "u", "t", "u", "b", None, None),
             (3, " ", "u", "t", None, "b", "v", None), (4, "a", "u", "  ", None, " ", "v,v", None),
             (5, "t" * 31, "u", "t" * 151, "", None, None, "w" * 26), (6, "a", "u", None, "x" * 4001, None, None, None),
             (7, "a", " " + "x" * 25 + " ", "t" * 150 + "  ", None, "b", "v, ,w", "x")]
    comments = [(1, "u" * 26, 1, None), (2, "u", 1, " "), (3, "u", 3, None), (4, "u", 7, "\t")]
    found = migrate.migration_blockers(S.Legacy(spark.createDataFrame(posts, S.BAD_POSTS),
                                                spark.createDataFrame(comments, S.BAD_COMMENTS)))
    want = {1: ["author_too_long"], 2: ["content_not_exactly_one"], 3: ["votes_on_dropped_post"],
            4: ["title_blank", "text_blank", "repeated_voter"],
            5: ["topic_too_long", "title_too_long", "url_blank", "voter_too_long"], 6: ["title_missing", "url_too_long"]}
    assert rows(found.where("table_name = 'bad_posts'"), "id", "reason") == sorted(
        (i, reason) for i, reasons in want.items() for reason in reasons)
    assert rows(found.where("table_name = 'bad_comments'"), "id", "reason") == [
        (1, "author_too_long"), (1, "text_missing"), (2, "text_blank")]


def test_submissions_that_are_rejected_or_late(spark, forum):
    given = {1: (" art ", "ann", "t", None, "x"), 2: ("Art", "ann", "t", None, "x"), 3: (None, "ann", "t", None, "x"),
             4: ("art", "ann", "  ", None, "x"), 5: ("art", "ann", "t" * 151, None, "x"),
             6: ("art", "ann", "t", "http://a.example", "x"), 7: ("art", "ann", "t", None, None),
             8: ("art", "ann", "t", " ", None), 9: ("art", "nobody", "t" * 150 + "  ", None, "x")}
    subs = spark.createDataFrame([(i, NOW, NOW + timedelta(seconds=3592 + i), *s) for i, s in given.items()] * 2,
                                 S.POST_SUBMISSIONS)
    found = submissions.resolve_submissions(subs, forum.topics, forum.users)
    assert found.count() == 9
    assert rows(found.where("accepted"), "submission_id", "topic_id", "user_id") == [(1, 2, 1), (9, 2, None)]
    assert rows(submissions.late_submissions(subs), "submission_id", "delay_seconds") == [(9, 3601)]
