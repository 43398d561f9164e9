"""Dense keys, declared-schema reads, estimates and physical plans."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from threadwork.functions.keys import assign_dense_ids
from threadwork.plans import jobs
from threadwork.sources.tables import SchemaMismatch, read_declared
from threadwork import schema as S


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_dense_ids_do_not_depend_on_partitioning(spark, parts):
    names = spark.createDataFrame([(f"n{i % 97:03d}", i % 5) for i in range(2000)],
                                  "name string, k int").repartition(parts)
    out = assign_dense_ids(names, [F.col("name"), F.col("k").desc()], num_partitions=7)
    rows = sorted((r.id, r.name, r.k) for r in out.collect())
    assert [r[0] for r in rows] == list(range(1, 2001))
    keys = [(r[1], -r[2]) for r in rows]
    assert keys == sorted(keys)


def test_dense_ids_start_offset(spark):
    out = assign_dense_ids(spark.range(10).withColumnRenamed("id", "x"), [F.col("x")],
                           start=500)
    assert sorted(r.id for r in out.collect()) == list(range(500, 510))


def test_read_fails_on_a_column_of_another_type(spark, out_dir):
    path = os.path.join(out_dir, "bad_posts.parquet")
    spark.createDataFrame([("1", "t")], "id string, topic string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_declared(spark, path, S.BAD_POSTS)


def test_distinct_voter_estimates_are_within_five_percent(spark):
    folder = data_dir("sf0.01")
    forum = jobs.read_forum(spark, folder)
    exact = (forum.votes.where("user_id IS NOT NULL")
             .join(forum.posts.selectExpr("id AS post_id", "topic_id"), "post_id")
             .groupBy("topic_id").agg(F.count_distinct("user_id").alias("exact")))
    est = jobs.approx_distinct_voters_per_topic(spark, folder).join(exact, "topic_id", "left")
    for r in est.collect():
        want = r.exact or 0
        assert abs(r.voters - want) <= 0.05 * want


def test_legacy_name_estimate_is_within_two_percent(spark):
    folder = data_dir("sf0.1")
    exact = jobs.reconcile_users(spark, folder).first().expected
    est = jobs.approx_legacy_user_count(spark, folder).first().names
    assert abs(est - exact) <= 0.02 * exact


def test_score_quantiles_fall_in_the_allowed_ranks(spark):
    folder = data_dir("sf0.01")
    scores = jobs.post_scores(spark, folder).join(
        jobs.read_forum(spark, folder).posts.selectExpr("id AS post_id", "topic_id"), "post_id")
    by_topic = {}
    for r in scores.collect():
        by_topic.setdefault(r.topic_id, []).append(r.score)
    for r in jobs.approx_score_quantiles_per_topic(spark, folder).collect():
        values = sorted(by_topic[r.topic_id])
        m = len(values)
        assert r.posts == m
        for q, got in ((0.5, r.median), (0.9, r.p90)):
            lo, hi = int((q - 0.01) * m), -(-int(((q + 0.01) * m) * 1000) // 1000)
            allowed = set(values[max(lo, 1) - 1:min(max(hi, 1), m)])
            assert got in allowed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark):
    plan = _plan(jobs.shared_links(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<id:bigint,user_id:bigint,url:string>" in plan


def test_no_python_functions_in_plans(spark):
    folder = data_dir("sf0.01")
    for name in ("user_activity", "comment_trees", "check_constraints", "latest_posts_per_user",
                 "reply_graph", "post_vote_summaries"):
        plan = _plan(getattr(jobs, name)(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_per_key_top_n_is_limited_before_the_shuffle(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (jobs.latest_comments_per_user, jobs.latest_posts_per_user):
            lines = _plan(job(spark, data_dir("sf0.01"))).splitlines()
            limits = [n for n, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line]
            shuffles = [n for n, line in enumerate(lines) if "Exchange hashpartitioning(user_id" in line]
            # A plan is printed from its end: the partial limit stands below the shuffle by user.
            assert limits and any(n < limits[0] for n in shuffles)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
