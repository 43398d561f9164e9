"""Frequent reply pairs against exact counts."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace

import pytest

from tests.conftest import data_dir
from threadwork.operators import approx
from threadwork.plans.jobs import read_forum


def exact_counts(forum):
    topic = {r.id: r.topic_id for r in forum.posts.collect()}
    rows = forum.comments.collect()
    author = {r.id: r.user_id for r in rows}
    counts = {}
    for r in rows:
        to = author.get(r.parent_comment_id)
        if r.user_id is None or to is None or topic.get(r.post_id) is None:
            continue
        for scope in (topic[r.post_id], None):
            counts.setdefault(scope, Counter())[r.user_id, to] += 1
    return counts


def check_bounds(forum, share, tracked):
    counts = exact_counts(forum)
    found = approx.frequent_reply_pairs(forum, share, 3, tracked).collect()
    seen = {(r.topic_id, r.from_user_id, r.to_user_id) for r in found}
    assert len(seen) == len(found) > 0
    for r in found:
        assert r.at_least <= counts[r.topic_id][r.from_user_id, r.to_user_id] <= r.at_most
        assert r.replies == counts[r.topic_id].total()
    for scope, pairs in counts.items():
        for pair, n in pairs.items():
            assert n < 3 or n < share * pairs.total() or (scope, *pair) in seen
    return found


def test_bounds_hold_when_pairs_outnumber_the_sketch(spark):
    rng = random.Random(4)
    users = 300
    rows = [(i, i % 2 + 1, i % users, None, "x") for i in range(users)]
    for i in range(users, 12_000):
        often = rng.random() < 0.3
        parent = rng.choice([7, 8]) if often else rng.randrange(users)
        rows.append((i, parent % 2 + 1, 5 if often else rng.randrange(users), parent, "x"))
    rows.append((20_000, 1, None, 7, "x"))
    sample = read_forum(spark, data_dir("sf0.001"))
    forum = replace(
        sample, comments=spark.createDataFrame(rows, sample.comments.schema),
        posts=spark.createDataFrame([(1, 1, 1, "a", None, "x"), (2, 2, 1, "b", None, "x")], sample.posts.schema))
    found = check_bounds(forum, 1 / 20, 128)
    assert any(r.at_least < r.at_most for r in found)
    assert approx.frequent_reply_pairs(replace(forum, comments=forum.comments.limit(0))).count() == 0
    with pytest.raises(ValueError):
        approx.frequent_reply_pairs(forum, 1 / 1000, tracked=128)


def test_frequent_pairs_of_the_test_tables(spark):
    check_bounds(read_forum(spark, data_dir("sf0.01")), 1 / 500, approx.PAIRS_TRACKED)
