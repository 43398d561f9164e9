"""Versioned publishing, restart safety of the write jobs, and streams that
resume after a stop without losing or repeating rows."""

from __future__ import annotations

import glob
import os
import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.conftest import data_dir
from threadwork.operators import deletes
from threadwork.plans import jobs
from threadwork.sources.store import TableStore, open_forum_store
from threadwork.streaming import scores, submissions


def test_readers_never_see_an_unfinished_version(spark, out_dir):
    store = TableStore(spark, os.path.join(out_dir, "store"))
    first = store.publish({"a": spark.range(3), "b": spark.range(5)})
    # A publish that stopped midway: the folder exists but holds no marker.
    spark.range(100).write.parquet(os.path.join(store.version_path(first + 1), "a"))
    assert store.latest() == first
    assert store.read("a").count() == 3
    second = store.publish({"a": spark.range(7), "b": spark.range(1)})
    assert second == first + 2
    assert store.counts() == {"a": 7, "b": 1}


def test_reload_twice_gives_the_same_tables(spark, out_dir):
    folder = data_dir("sf0.001")
    root = os.path.join(out_dir, "forum")
    one = sorted(jobs.reload_tables(spark, folder, store_root=root).collect())
    store = TableStore(spark, root)
    users_one = sorted(store.read("users").collect())
    two = sorted(jobs.reload_tables(spark, folder, store_root=root).collect())
    assert one == two
    assert sorted(store.read("users").collect()) == users_one
    assert len(store.committed()) == 2
    assert store.manifest()["meta"]["next_ids"]["posts"] > 1


def test_append_submissions_twice_appends_once(spark, out_dir):
    folder = data_dir("sf0.01")
    root = os.path.join(out_dir, "forum")
    first = sorted(jobs.append_post_submissions(spark, folder, store_root=root).collect())
    posts_after_first = TableStore(spark, root).read("posts").count()
    second = sorted(jobs.append_post_submissions(spark, folder, store_root=root).collect())
    assert first == second
    assert TableStore(spark, root).read("posts").count() == posts_after_first
    # Only the new posts were written; the table copied at first is carried as a part.
    assert len(TableStore(spark, root).table_paths("posts")) == 3
    accepted = [r for r in first if r.accepted]
    base = spark.read.parquet(os.path.join(folder, "forum_posts.parquet"))
    assert posts_after_first == base.count() + len(accepted)


def test_changes_to_one_store_keep_each_other(spark, out_dir):
    folder, root = os.path.join(out_dir, "src"), os.path.join(out_dir, "forum")
    shutil.copytree(data_dir("sf0.01"), folder)
    os.chmod(folder, 0o755)
    store = TableStore(spark, root)
    results = sorted(map(tuple, jobs.append_post_submissions(spark, folder, store_root=root).collect()), key=str)
    posts = sorted(r.id for r in store.read("posts").select("id").collect())
    gone = {r.id for r in jobs.delete_comments(spark, folder, store_root=root).collect()}
    users = {r.id for r in jobs.delete_users(spark, folder, store_root=root)
             .where("table_name = 'users'").collect()}
    assert gone and users
    # Files of the source no longer matter once the store has its copy.
    for name in ("forum_posts", "forum_comments", "forum_users"):
        path = os.path.join(folder, f"{name}.parquet")
        os.chmod(path, 0o644)
        pq.write_table(pq.read_table(path).slice(0, 0), path)
    assert sorted(r.id for r in store.read("posts").select("id").collect()) == posts
    assert not gone & {r.id for r in store.read("comments").select("id").collect()}
    assert not users & {r.id for r in store.read("users").select("id").collect()}
    assert sorted(map(tuple, store.read("submission_results").collect()), key=str) == results


def test_ids_of_deleted_posts_are_not_used_again(spark, out_dir):
    src = data_dir("sf0.001")
    store = open_forum_store(spark, os.path.join(out_dir, "forum"), jobs.read_forum(spark, src))
    top = store.read("posts").agg(F.max("id")).first()[0]
    store.change(replaced={"posts": store.read("posts").where(F.col("id") < top)})
    added = jobs.append_post_submissions(spark, src, store_root=store.root)
    assert added.agg(F.min("post_id")).first()[0] == top + 1


def _split_table(src: str, dst_dir: str, parts: int) -> list[str]:
    """Copy a Parquet table as a folder of ``parts`` files; return their paths."""
    table = pq.read_table(src)
    os.makedirs(dst_dir)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dst_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_score_stream_resumes_without_counting_twice(spark, out_dir):
    folder = os.path.join(out_dir, "src")
    os.makedirs(folder)
    paths = _split_table(os.path.join(data_dir("sf0.01"), "forum_votes.parquet"),
                         os.path.join(folder, "forum_votes.parquet"), 3)
    held = os.path.join(out_dir, "held.parquet")
    shutil.move(paths[-1], held)
    out = os.path.join(out_dir, "scores")
    scores.start_post_scores(spark, folder, out).awaitTermination()
    # The job stops; more rows arrive; the job restarts from its progress.
    shutil.move(held, paths[-1])
    scores.start_post_scores(spark, folder, out).awaitTermination()
    scores.start_post_scores(spark, folder, out).awaitTermination()
    got = sorted(tuple(r) for r in scores.read_post_scores(spark, out).collect())
    votes = spark.read.parquet(os.path.join(data_dir("sf0.01"), "forum_votes.parquet"))
    want = sorted(tuple(r) for r in votes.groupBy("post_id").agg(
        F.coalesce(F.sum("vote"), F.lit(0)).cast("long").alias("score"),
        F.count(F.lit(1)).alias("votes")).collect())
    assert got == want


def test_submission_stream_numbers_in_arrival_order_across_restarts(spark, out_dir):
    src = data_dir("sf0.01")
    folder = os.path.join(out_dir, "src")
    os.makedirs(folder)
    paths = _split_table(os.path.join(src, "post_submissions.parquet"),
                         os.path.join(folder, "post_submissions.parquet"), 2)
    held = os.path.join(out_dir, "held.parquet")
    shutil.move(paths[-1], held)
    forum = jobs.read_forum(spark, src)
    out = os.path.join(out_dir, "subs")
    submissions.start_submissions(spark, folder, forum, out).awaitTermination()
    shutil.move(held, paths[-1])
    submissions.start_submissions(spark, folder, forum, out).awaitTermination()
    got = {r.submission_id: tuple(r) for r in
           submissions.read_submission_results(spark, out).collect()}
    whole = {r.submission_id: tuple(r) for r in
             jobs.stream_post_submissions(spark, src, os.path.join(out_dir, "one")).collect()}
    assert got == whole
    ids = sorted(r[1] for r in got.values() if r[4])
    posts = [r.id for r in TableStore(spark, out).read("posts").select("id").collect()]
    assert sorted(posts) == sorted([r.id for r in forum.posts.select("id").collect()] + ids)
    top = forum.posts.agg(F.max("id")).first()[0]
    assert ids == list(range(top + 1, top + 1 + len(ids)))


def test_create_tables_publishes_empty_typed_tables(spark, out_dir):
    from threadwork import schema as S
    store = TableStore(spark, os.path.join(out_dir, "store"))
    store.create_tables()
    forum = store.read_forum()
    for name, df in forum.tables().items():
        assert df.count() == 0
        assert [f.name for f in df.schema] == [f.name for f in S.FORUM_SCHEMAS[name]]


def test_delete_stream_in_two_batches_equals_applying_all_at_once(spark, out_dir):
    from threadwork.streaming import deletes as stream_deletes
    src = data_dir("sf0.01")
    folder = os.path.join(out_dir, "src")
    os.makedirs(folder)
    paths = _split_table(os.path.join(src, "delete_requests.parquet"),
                         os.path.join(folder, "delete_requests.parquet"), 2)
    held = os.path.join(out_dir, "held.parquet")
    shutil.move(paths[-1], held)
    base = jobs.read_forum(spark, src)
    out = os.path.join(out_dir, "deletes")
    stream_deletes.start_delete_requests(spark, folder, base, out).awaitTermination()
    shutil.move(held, paths[-1])
    stream_deletes.start_delete_requests(spark, folder, base, out).awaitTermination()
    streamed = sorted(tuple(r) for r in stream_deletes.read_change_log(spark, out).collect())
    at_once = sorted(tuple(r) for r in jobs.apply_delete_requests(
        spark, src, os.path.join(out_dir, "once")).collect())
    assert streamed == at_once
    final = TableStore(spark, os.path.join(out, "tables")).read_forum()
    once = TableStore(spark, os.path.join(out_dir, "once")).read_forum()
    for name in ("users", "topics", "posts", "comments", "votes"):
        assert sorted(map(tuple, getattr(final, name).collect()), key=str) == \
            sorted(map(tuple, getattr(once, name).collect()), key=str)


def test_streams_over_empty_tables_give_empty_results(spark, out_dir):
    from threadwork import schema as S
    folder = os.path.join(out_dir, "src")
    spark.createDataFrame([], S.VOTES).write.parquet(os.path.join(folder, "forum_votes.parquet"))
    spark.createDataFrame([], S.POST_SUBMISSIONS).write.parquet(
        os.path.join(folder, "post_submissions.parquet"))
    assert scores.stream_post_scores(spark, folder, os.path.join(out_dir, "s")).count() == 0
    forum = jobs.read_forum(spark, data_dir("sf0.001"))
    got = submissions.stream_post_submissions(spark, folder, forum, os.path.join(out_dir, "p"))
    assert got.count() == 0
    assert got.columns == ["submission_id", "post_id", "topic_id", "user_id", "accepted"]


def test_comment_deletes_carry_unchanged_tables(spark, out_dir):
    folder = data_dir("sf0.01")
    root = os.path.join(out_dir, "forum")
    removed = jobs.delete_comments(spark, folder, store_root=root).count()
    store = TableStore(spark, root)
    manifest = store.manifest()
    assert set(manifest["paths"]) == {"users", "topics", "posts", "comments", "votes"}
    assert all(len(parts) == 1 for table, parts in manifest["paths"].items() if table != "comments")
    assert not os.path.exists(os.path.join(store.version_path(store.latest()), "posts"))
    base = jobs.read_forum(spark, folder)
    assert store.read("posts").count() == base.posts.count()
    assert store.read("comments").count() == base.comments.count() - removed


def test_only_files_with_changed_rows_are_written_anew(spark, out_dir):
    forum = jobs.read_forum(spark, data_dir("sf0.01"))
    store = TableStore(spark, os.path.join(out_dir, "forum"))
    first = store.publish({**forum.tables(), "comments": forum.comments.repartitionByRange(6, "id")})
    files = glob.glob(os.path.join(store.version_path(first), "comments", "*.parquet"))
    gone = forum.comments.agg(F.max("id")).first()[0]
    user = forum.comments.where("user_id is not null").agg(F.min("id")).first()[0]
    changes = spark.createDataFrame([("comments", gone, deletes.REMOVED), ("comments", user, deletes.CLEARED)],
                                    "table_name string, id long, change string")
    deletes.change_store(store, changes)
    carried = store.table_paths("comments")
    kept = {os.path.basename(p) for p in carried if p.endswith(".parquet")}
    assert len(files) == 6 and len(kept) == 4 and kept < {os.path.basename(f) for f in files}
    assert store.table_paths("posts") == [f"{store.version_path(first)}/posts"]
    before = {r.id: r for r in forum.comments.collect()}
    after = {r.id: r for r in store.read("comments").collect()}
    assert {i for i in before if before[i] != after.get(i)} == {gone, user}
    assert gone not in after and after[user].user_id is None


def test_posts_are_found_by_id_in_one_file(spark, out_dir):
    folder = data_dir("sf0.01")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        jobs.lookups_from_layouts(spark, folder, out_dir)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    store = TableStore(spark, out_dir)
    files = glob.glob(os.path.join(store.version_path(store.latest()), "posts_by_id", "*.parquet"))
    ranges = [pq.read_metadata(f).row_group(0).column(0).statistics for f in files]
    assert len(files) > 4 and sum(r.min <= 1 <= r.max for r in ranges) == 1
