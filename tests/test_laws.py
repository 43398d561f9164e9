"""Laws linking the whole-table forms to the single-key lookups, and
properties of keys and deletes on real tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import data_dir
from threadwork import schema as S
from threadwork.operators import deletes, lookups, migrate, threads
from threadwork.operators.constraints import check_constraints
from threadwork.plans import jobs
from threadwork.sources.tables import read_forum, read_legacy


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_per_key_forms_match_single_key_lookups(spark):
    forum = read_forum(spark, data_dir("sf0.01"))
    topic = jobs.DEFAULT_TOPIC
    per_topic = lookups.latest_posts_per_topic(forum).where(F.col("topic_name") == topic)
    one = lookups.latest_posts_in_topic(forum, topic)
    cols = ("id", "title", "url", "text_content", "username")
    assert _rows(per_topic, *cols) == _rows(one, *cols)

    name = jobs.DEFAULT_USERNAME
    assert forum.users.where(F.col("username") == name).select("id").distinct().count() == 1
    per_user = lookups.latest_posts_per_user(forum).where(F.col("username") == name)
    assert _rows(per_user, "id", "title", "topic_name") == _rows(
        lookups.latest_posts_by_user(forum, name), "id", "title", "topic_name")
    per_user_c = lookups.latest_comments_per_user(forum).where(F.col("username") == name)
    assert _rows(per_user_c, "id", "post_id", "text_content") == _rows(
        lookups.latest_comments_by_user(forum, name), "id", "post_id", "text_content")


def test_whole_table_scores_and_trees_match_single_posts(spark):
    forum = read_forum(spark, data_dir("sf0.01"))
    scores = {r.post_id: r.score for r in lookups.post_scores(forum).collect()}
    for post in (1, 2, 3):
        assert lookups.post_score(forum, post).first().score == scores[post]
    trees = {r.post_id: r.comment_tree for r in threads.comment_trees(forum).collect()}
    for post in (1, 2):
        assert threads.comment_tree(forum, post).first().comment_tree == trees[post]


def test_user_ids_do_not_depend_on_input_partitioning(spark):
    legacy = read_legacy(spark, data_dir("sf0.01"))
    reshuffled = S.Legacy(bad_posts=legacy.bad_posts.repartition(5, "title"),
                          bad_comments=legacy.bad_comments.repartition(3))
    assert _rows(migrate.build_users(legacy), "id", "username") == _rows(
        migrate.build_users(reshuffled), "id", "username")


def test_deletes_keep_a_clean_forum_clean(spark):
    built = migrate.migrate(read_legacy(spark, data_dir("sf0.001")))
    forum = built.with_tables(**{n: spark.createDataFrame(df.collect(), df.schema)
                                 for n, df in built.tables().items()})
    assert sum(r.violations for r in check_constraints(forum).collect()) == 0
    # Requests built for the test from the migrated rows.
    picks = (forum.users.select(F.lit("user").alias("entity"), "id").limit(7)
             .unionByName(forum.topics.select(F.lit("topic").alias("entity"), "id").limit(2))
             .unionByName(forum.posts.select(F.lit("post").alias("entity"), "id").limit(9))
             .unionByName(forum.comments.select(F.lit("comment").alias("entity"), "id").limit(9)))
    requests = picks.select(F.lit(None).cast("long").alias("request_id"),
                            F.lit(None).cast("timestamp").alias("requested_at"),
                            "entity", F.col("id").alias("entity_id"))
    out = deletes.plan_deletes(forum, spark.createDataFrame(requests.collect(), S.DELETE_REQUESTS))
    after = out.forum.with_tables(**{n: spark.createDataFrame(df.collect(), df.schema)
                                     for n, df in out.forum.tables().items()})
    assert sum(r.violations for r in check_constraints(after).collect()) == 0
    removed = {(r.table_name, r.id) for r in out.changes.collect() if r.change == "removed"}
    for name, df in after.tables().items():
        assert not {(name, r.id) for r in df.select("id").collect()} & removed
