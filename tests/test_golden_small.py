"""A hand-sized legacy export with worked-out results: migration, lookups,
trees and deletes, including NULLs, padding, empty lists and row order."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from threadwork import schema as S
from threadwork.operators import deletes, lookups, migrate, threads
from threadwork.operators.constraints import ConstraintViolation, check_constraints

POSTS = [
    (1, "db", " ann ", "first", "http://a.example", None, "bob, cy,,", "Zed"),
    (2, " db ", None, "second", None, "hello", None, ""),
    (5, "DB", "bob", " third ", "http://a.example", None, "ann", "bob,cy"),
]
COMMENTS = [
    (1, "dee", 1, "root"),
    (2, "  ", 1, 'say "hi"'),
    (3, "ann", 1, "deep"),
    (4, "bob", 1, "deeper"),
    (9, "ann", 5, "other"),
]


def legacy(spark, posts=POSTS, comments=COMMENTS):
    return S.Legacy(bad_posts=spark.createDataFrame(posts, S.BAD_POSTS),
                    bad_comments=spark.createDataFrame(comments, S.BAD_COMMENTS))


@pytest.fixture(scope="module")
def forum(spark):
    built = migrate.migrate(legacy(spark))
    return built.with_tables(**{n: spark.createDataFrame(df.collect(), df.schema)
                                for n, df in built.tables().items()})


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_users_and_topics_follow_code_point_order(forum):
    assert rows(forum.users, "id", "username") == [
        (1, "Zed"), (2, "ann"), (3, "bob"), (4, "cy"), (5, "dee")]
    assert rows(forum.topics, "id", "name") == [(1, "DB"), (2, "db")]


def test_posts_keep_ids_and_untrimmed_content(forum):
    got = sorted((r.id, r.topic_id, r.user_id) for r in forum.posts.collect())
    assert got == [(1, 2, 2), (2, 2, None), (5, 1, 3)]
    assert forum.posts.where("id = 5").first().title == " third "


def test_comments_and_votes(forum):
    assert rows(forum.comments, "id", "post_id", "user_id") == [
        (1, 1, 5), (2, 1, None), (3, 1, 2), (4, 1, 3), (9, 5, 2)]
    assert rows(forum.votes, "id", "post_id", "user_id", "vote") == [
        (1, 1, 1, -1), (2, 1, 3, 1), (3, 1, 4, 1), (4, 5, 2, 1), (5, 5, 3, -1), (6, 5, 4, -1)]
    assert check_constraints(forum).where("violations > 0").count() == 0


def test_next_ids(forum):
    assert dict(migrate.next_ids(forum).collect()) == {"posts": 6, "comments": 10}


def test_next_ids_of_empty_tables(spark):
    empty = migrate.migrate(legacy(spark, [], []))
    assert dict(migrate.next_ids(empty).collect()) == {"posts": 2, "comments": 2}
    assert all(df.count() == 0 for df in empty.tables().values())


def test_lookups_in_presented_order(forum):
    assert [r.username for r in lookups.users_without_posts(forum).collect()] == [
        "Zed", "cy", "dee"]
    latest = lookups.latest_posts_in_topic(forum, "db").collect()
    assert [(r.id, r.username) for r in latest] == [(2, None), (1, "ann")]
    assert [r.id for r in lookups.posts_by_url(forum, "http://a.example").collect()] == [1, 5]


def test_post_score(forum):
    scores = {r.post_id: r.score for r in lookups.post_scores(forum).collect()}
    assert scores == {1: 1, 2: 0, 5: -1}
    assert lookups.post_score(forum, 99).count() == 0
    assert lookups.post_score(forum, 2).first().score == 0


def test_empty_trees(forum):
    assert threads.comment_tree(forum, 2).first().comment_tree == "[]"
    assert threads.comment_tree(forum, 99).first().comment_tree == "[]"


@pytest.fixture(scope="module")
def threaded(spark, forum):
    # Make comment 2 a reply to 1, 3 a reply to 2, and 4 a reply to 3.
    comments = forum.comments.withColumn(
        "parent_comment_id",
        F.when(F.col("id") == 2, 1).when(F.col("id") == 3, 2).when(F.col("id") == 4, 3)
        .cast("long"))
    return forum.with_tables(comments=comments)


def test_three_level_tree_json(threaded):
    got = json.loads(threads.comment_tree(threaded, 1).first().comment_tree)
    assert got == [{"comment_id": 1, "username": "dee", "text_content": "root", "children": [
        {"comment_id": 2, "username": None, "text_content": 'say "hi"', "children": [
            {"comment_id": 3, "username": "ann", "text_content": "deep"}]}]}]


def test_full_tree_keeps_every_level(threaded):
    trees = {r.post_id: json.loads(r.comment_tree)
             for r in threads.full_comment_trees(threaded).collect()}
    leaf = trees[1][0]["children"][0]["children"][0]["children"]
    assert leaf == [{"comment_id": 4, "username": "bob", "text_content": "deeper", "children": []}]
    assert trees[2] == []


def _requests(spark, *pairs):
    return spark.createDataFrame(
        [(i, None, e, v) for i, (e, v) in enumerate(pairs)], S.DELETE_REQUESTS)


def test_delete_users_clears_references(spark, forum):
    out = deletes.plan_deletes(forum, _requests(spark, ("user", 3), ("user", 4), ("user", 77)))
    votes = out.forum.votes.collect()
    assert len(votes) == 6 and sum(v.user_id is None for v in votes) == 4
    assert {r.post_id: r.score for r in lookups.post_scores(out.forum).collect()} == {
        1: 1, 2: 0, 5: -1}
    assert rows(out.forum.users, "id") == [(1,), (2,), (5,)]


def test_delete_topic_cascades(spark, forum):
    out = deletes.plan_deletes(forum, _requests(spark, ("topic", 2)))
    assert rows(out.forum.posts, "id") == [(5,)]
    assert rows(out.forum.comments, "id") == [(9,)]
    assert rows(out.forum.votes, "id") == [(4,), (5,), (6,)]


def test_delete_comment_removes_reply_chain(spark, threaded):
    out = deletes.plan_deletes(threaded, _requests(spark, ("comment", 2)))
    assert rows(out.forum.comments, "id") == [(1,), (9,)]


def test_repeated_voter_rejects_the_load(spark):
    doubled = [POSTS[0][:6] + ("bob, bob", "Zed")] + POSTS[1:]
    with pytest.raises(ConstraintViolation):
        check_constraints(migrate.migrate(legacy(spark, doubled)), strict=True)
    blockers = migrate.migration_blockers(legacy(spark, doubled)).collect()
    assert ("bad_posts", 1, "repeated_voter") in [tuple(r) for r in blockers]


def test_blank_topic_with_votes_rejects_the_load(spark):
    blank = [(1, "  ") + POSTS[0][2:]] + POSTS[1:]
    with pytest.raises(ConstraintViolation):
        check_constraints(migrate.migrate(legacy(spark, blank)), strict=True)


def test_blank_topic_without_votes_is_left_out(spark):
    blank = [POSTS[0], (2, " ") + POSTS[1][2:], POSTS[2]]
    built = migrate.migrate(legacy(spark, blank))
    check_constraints(built, strict=True)
    assert built.posts.count() == 2
    lost = migrate.unmigrated_legacy_rows(legacy(spark, blank)).collect()
    assert [tuple(r) for r in lost] == [("bad_posts", 2, "no_topic")]


@pytest.mark.parametrize("length, ok", [(150, True), (151, False)])
def test_title_length_limit(spark, length, ok):
    changed = [POSTS[0][:3] + ("x" * length,) + POSTS[0][4:]] + POSTS[1:]
    report = check_constraints(migrate.migrate(legacy(spark, changed)))
    broken = report.where("rule = 'title_too_long'").first().violations
    assert (broken == 0) == ok


def test_tab_is_content_but_space_is_blank(spark):
    tab = COMMENTS[:4] + [(9, "ann", 5, "\t")]
    space = COMMENTS[:4] + [(9, "ann", 5, " ")]
    assert check_constraints(migrate.migrate(legacy(spark, comments=tab)), strict=True)
    with pytest.raises(ConstraintViolation):
        check_constraints(migrate.migrate(legacy(spark, comments=space)), strict=True)


def test_append_rows_continues_above_the_high_water_mark(spark, forum):
    new = spark.createDataFrame([(1, None, None, "n1", None, "a"), (1, None, None, "n0", None, "b")],
                                "topic_id long, user_id long, x long, title string, url string, "
                                "text_content string").drop("x")
    out = migrate.append_rows(forum.posts, new, [F.col("title")])
    added = sorted((r.id, r.title) for r in out.where("id > 5").collect())
    assert added == [(6, "n0"), (7, "n1")]
    kept = migrate.append_rows(forum.posts, new, [F.col("title")], next_id=40)
    assert sorted(r.id for r in kept.where("id > 5").collect()) == [40, 41]


def test_explode_list_keeps_repeats_and_positions(spark):
    from threadwork.functions.lists import explode_list
    df = spark.createDataFrame([(1, " a ,, b,a,"), (2, None), (3, "")], "k long, v string")
    got = sorted(tuple(r) for r in explode_list(df, "v", position_col="pos").collect())
    assert got == [(1, "a", 1), (1, "a", 4), (1, "b", 3)]
