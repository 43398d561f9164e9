"""Most alike voters against all pairs, and influence against a linear solver."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from threadwork import schema as S
from threadwork.operators import influence
from threadwork.operators.alike import _Block, users_voting_alike
from threadwork.operators.influence import user_influence
from threadwork.session import materialize


def most_alike(votes, min_ballots):
    held: dict = {}
    for _, post, user, vote in votes:
        if user is not None and vote in (1, -1):
            held.setdefault(user, set()).add((post, vote))
    held = {u: b for u, b in held.items() if len(b) >= min_ballots}
    out = {}
    for u, mine in held.items():
        best = max(((len(mine & b) / len(mine | b), -v, len(mine & b)) for v, b in held.items() if v != u), default=None)
        if best and best[2]:
            out[u] = (-best[1], best[2], pytest.approx(best[0]))
    return out


@pytest.mark.parametrize("block_ballots", [1_000_000, 150])
def test_most_alike_voters_equal_all_pairs(spark, block_ballots):
    rng = random.Random(3)
    rows = [(rng.choice([1, 1, 2, rng.randrange(3, 60)]), rng.randrange(50), rng.choice([1, 1, -1, 0, None]))
            for _ in range(900)]
    rows += [(post, 7, 1) for post in range(55)]  # one user votes on nearly everything
    rows += [(post, user, 1) for user in (900, 901) for post in range(1000, 1006)]  # two equal voters
    rows += [(post, 950, 1) for post in range(2000, 2006)] + [(1, None, 1), (1, 960, 1)]
    votes = [(i, *row) for i, row in enumerate(rows)]
    got = users_voting_alike(spark.createDataFrame(votes, S.VOTES), 5, block_ballots).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == most_alike(votes, 5)
    assert len(got) == len({r[0] for r in got})


def test_a_user_is_compared_only_with_users_who_share_a_ballot():
    block = _Block(pd.DataFrame({"user_id": [4, 2, 9], "ballots": [np.array([1, 3]), np.array([5]), np.array([3, 1])]}))
    users, shared = block.shared_with(np.array([1, 3, 7]))
    assert (block.ids[users].tolist(), shared.tolist()) == ([4, 9], [2, 2])
    for none in (np.array([8]), np.zeros(0, np.int64)):
        assert len(block.shared_with(none)[0]) == 0


def test_ballots_are_joined_with_each_other_only_for_busy_users(spark):
    votes = spark.createDataFrame([(i, i % 9, i // 9, 1) for i in range(90)], S.VOTES)
    for block_ballots, joined in ((1_000_000, False), (8, True)):
        plan = users_voting_alike(votes, 5, block_ballots)._jdf.queryExecution().executedPlan().toString()
        assert ("Join" in plan) == joined


def test_votes_without_a_post_count_but_are_not_shared(spark):
    rows = [(post, user, 1) for user in (1, 2) for post in range(4)] + [(None, 1, 1), (None, 2, -1), (0, 3, 1)]
    votes = spark.createDataFrame([(i, *row) for i, row in enumerate(rows + rows)], S.VOTES)
    got = {tuple(r) for r in users_voting_alike(votes, 5).collect()}
    assert got == {(1, 2, 4, 1.0), (2, 1, 4, 1.0)}


def test_no_votes_no_partners(spark):
    assert users_voting_alike(spark.createDataFrame([], S.VOTES)).count() == 0


def solved(replies):
    users = sorted({u for pair in replies for u in pair})
    place, n = {u: i for i, u in enumerate(users)}, len(users)
    passed = np.zeros((n, n))
    for (giver, taker), count in replies.items():
        passed[place[taker], place[giver]] = count
    sent = passed.sum(axis=0)
    passed = np.where(sent > 0, passed / np.where(sent > 0, sent, 1), 1 / n)
    return dict(zip(users, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))))


@pytest.mark.parametrize("others", [0, 25])
def test_influence_equals_the_solution(spark, others):
    rng = random.Random(11)
    comments = [(1, 1, 1, None, "a"), (2, 1, 2, 1, "b"), (3, 1, 1, 2, "c"), (4, 1, None, 2, "d"), (5, 1, 2, 2, "e")]
    for i in range(6, 6 + 8 * others):
        comments.append((i, 1, rng.randrange(others) if rng.random() < 0.9 else 100 + i, rng.randrange(1, i), "x"))
    author = {c[0]: c[2] for c in comments}
    replies: dict = {}
    for _, _, user, parent, _ in comments:
        if parent and None not in (user, author[parent]) and user != author[parent]:
            replies[user, author[parent]] = replies.get((user, author[parent]), 0) + 1
    got = {r.user_id: r for r in user_influence(spark.createDataFrame(comments, S.COMMENTS)).collect()}
    assert {u: r.influence for u, r in got.items()} == pytest.approx(solved(replies), rel=1e-5)
    assert sum(r.influence for r in got.values()) == pytest.approx(1)
    assert sum(r.replies_received for r in got.values()) == sum(replies.values())


def test_no_replies_no_influence(spark):
    assert user_influence(spark.createDataFrame([], S.COMMENTS)).count() == 0


def test_influence_steps_send_no_table_through_the_driver(spark, monkeypatch):
    plans = []

    def recorded(df, name):
        plans.append((name, df._jdf.queryExecution().executedPlan().toString()))
        return materialize(df, name)

    monkeypatch.setattr(influence, "materialize", recorded)
    rows = [(1, 1, None), (2, 2, 1), (3, 3, 1), (4, 1, 2)]
    comments = spark.createDataFrame(rows, "id bigint, user_id bigint, parent_comment_id bigint")
    total = sum(r.influence for r in influence.user_influence(comments).collect())
    steps = [plan for name, plan in plans if name == "influence"]
    assert abs(total - 1) < 1e-9 and steps
    assert not any("Broadcast" in plan for plan in steps)
    assert all("InMemoryTableScan" in plan for plan in steps)
