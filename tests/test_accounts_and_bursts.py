"""Merged accounts, data handed over per user, and bursts read in any order of arrival."""

from __future__ import annotations

import datetime as dt
import os
import random

from tests.conftest import data_dir
from threadwork import schema as S
from threadwork.operators import accounts, userdata
from threadwork.plans import jobs
from threadwork.sources.store import TableStore, open_forum_store
from threadwork.streaming import bursts

DAY1, DAY2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
USERS = [(1, "Ann", DAY1), (2, " ann", DAY2), (2, " ann", DAY2), (3, "ANN ", None), (4, "bob", None), (5, " ", None),
         (6, "", None), (7, None, None), (8, None, None)]
VOTES = [(1, 1, 3, 1), (2, 1, 1, -1), (3, 2, 2, 1), (4, 2, 4, 1), (5, 2, 4, 1), (6, 3, None, 1)]


def small_forum(spark):
    return S.Forum(users=spark.createDataFrame(USERS, S.USERS),
                   topics=spark.createDataFrame([(1, "t", "about t", 3), (2, "s", None, 1)], S.TOPICS),
                   posts=spark.createDataFrame([(1, 1, 2, "p", None, "x"), (2, 1, None, "q", None, "y")], S.POSTS),
                   comments=spark.createDataFrame([(1, 1, 4, None, "c"), (2, 1, 3, 1, "d")], S.COMMENTS),
                   votes=spark.createDataFrame(VOTES, S.VOTES))


def test_accounts_with_one_name_become_one(spark, out_dir):
    store = open_forum_store(spark, out_dir, small_forum(spark))
    changed = {tuple(r) for r in accounts.merge_accounts(store).collect()}
    assert changed == {("users", 1, "updated", 1), ("users", 2, "removed", 1), ("users", 3, "removed", 1),
                       ("topics", 1, "updated", 1), ("posts", 1, "updated", 1), ("comments", 2, "updated", 1),
                       ("votes", 1, "updated", 1), ("votes", 2, "removed", 1), ("votes", 3, "updated", 1)}
    after = store.read_forum()
    assert {(r.id, r.username) for r in after.users.collect()} == {(u[0], u[1]) for u in USERS if u[0] not in (2, 3)}
    assert after.users.where("id = 1").first().last_logged_in_at == DAY2
    assert sorted((r.id, r.creator_user_id) for r in after.topics.collect()) == [(1, 1), (2, 1)]
    assert sorted((r.id, r.user_id, r.text_content) for r in after.posts.collect()) == [(1, 1, "x"), (2, None, "y")]
    assert sorted((r.id, r.user_id) for r in after.comments.collect()) == [(1, 4), (2, 1)]
    assert {tuple(r) for r in after.votes.collect()} == {(1, 1, 1, 1), (3, 2, 1, 1), *VOTES[3:]}
    assert accounts.merge_accounts(store).count() == 0


def test_data_of_each_user_is_stored_apart(spark, out_dir):
    ids = spark.createDataFrame([(3,), (3,), (4,), (99,)], "id long")
    root = os.path.join(out_dir, "data")
    userdata.store_user_data(userdata.user_data(small_forum(spark), ids), root)
    assert {f for f in os.listdir(root) if f[0] not in "._"} == {"user_id=3", "user_id=4"}
    rows = spark.read.parquet(os.path.join(root, "user_id=3")).collect()
    assert {(r.table_name, r.id, r.name, r.text_content) for r in rows} == {
        ("users", 3, "ANN ", None), ("topics", 1, "t", "about t"), ("comments", 2, None, "d"), ("votes", 1, None, None)}
    nobody = os.path.join(out_dir, "nobody")
    userdata.store_user_data(userdata.user_data(small_forum(spark), ids.limit(0)), nobody)
    assert userdata.read_user_data(spark, nobody).count() == 0


def test_bursts_do_not_depend_on_arrival_and_resume(spark, out_dir):
    subs = spark.read.parquet(os.path.join(data_dir("sf0.001"), "post_submissions.parquet")).collect()
    want = sorted(jobs.submission_bursts(spark, data_dir("sf0.001")).collect())
    assert sum(r.submissions for r in want) == len({r.submission_id for r in subs if (r.topic or "").strip(" ")})
    random.Random(5).shuffle(subs)
    folder, root = os.path.join(out_dir, "in"), os.path.join(out_dir, "bursts")
    arrivals = os.path.join(folder, "post_submissions.parquet")
    for part in (subs[:len(subs) // 2], subs[len(subs) // 3:]):  # some are delivered in both
        spark.createDataFrame(part, S.POST_SUBMISSIONS).coalesce(1).write.mode("append").parquet(arrivals)
        got = sorted(bursts.submission_bursts(spark, folder, root).collect())
    assert got == want
    versions = TableStore(spark, root).committed()
    assert sorted(bursts.submission_bursts(spark, folder, root).collect()) == want
    assert TableStore(spark, root).committed() == versions


def test_a_late_submission_joins_two_bursts(spark):
    def at(hours, topic="a"):
        return (int(hours), dt.datetime(2026, 1, 1) + dt.timedelta(hours=hours), None, topic, None, "t", None, None)

    def found(*subs):
        rows = bursts.bursts(bursts.slots_of(spark.createDataFrame(list(subs), S.POST_SUBMISSIONS))).collect()
        return sorted((r.topic, (r.started_at - dt.datetime(2026, 1, 1)).total_seconds() / 3600, r.submissions)
                      for r in rows)

    assert found(at(0), at(24), at(71), at(72), at(90, " b "), at(91, None), at(92, "  ")) == [
        ("a", 0, 1), ("a", 24, 1), ("a", 71, 2), ("b", 90, 1)]
    assert found(at(0), at(24), at(71), at(72), at(48.5), at(12)) == [("a", 0, 3), ("a", 48.5, 3)]
