"""Runnable jobs: each reads the tables of one folder and returns a DataFrame.

A folder holds the legacy export (``bad_posts``, ``bad_comments``), the live
forum tables (``forum_users`` ... ``forum_votes``), ``post_submissions`` and
``delete_requests``, one Parquet dataset each. Every function here takes
``(spark, folder)`` and composes operators from :mod:`threadwork.operators`.
Jobs that write (migration, deletes, appends, layouts, streams) take an
output root; by default a new folder under the session's checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadwork.functions.keys import next_id
from threadwork.operators import (accounts, activity, alike, ancestry, approx, compare, constraints, cores, deletes,
                                  export, influence, lookups)
from threadwork.operators import migrate as mig
from threadwork.operators import submissions as subs_ops
from threadwork.operators import merge, repair, replay, search, subtrees, threads, userdata, validate
from threadwork.session import materialize, scratch_path
from threadwork.sources import layouts
from threadwork.sources.store import TableStore, open_forum_store
from threadwork.sources.tables import (legacy_rows, read_delete_requests, read_forum,
                                       read_legacy, read_submissions, table_path)
from threadwork.streaming import bursts as stream_bursts
from threadwork.streaming import deletes as stream_deletes
from threadwork.streaming import scores as stream_scores
from threadwork.streaming import submissions as stream_subs

# Default lookup arguments.
DEFAULT_USERNAME = "Thread.Warden"
DEFAULT_TOPIC = "Daily Talk"
DEFAULT_URL = "https://news.velmar.example/daily"
DEFAULT_POST_ID = 1


def _out(spark: SparkSession, out_root: str | None, name: str) -> str:
    return out_root or scratch_path(spark, name)


def _store_counts(store: TableStore, names) -> DataFrame:
    """``(table_name, row_count)`` counted from the stored tables."""
    out = None
    for name in names:
        one = store.read(name).agg(F.count(F.lit(1)).alias("row_count")) \
            .select(F.lit(name).alias("table_name"), "row_count")
        out = one if out is None else out.unionByName(one)
    return out


# ---------------------------------------------------------------------------
# Legacy export and migration


def read_legacy_job(spark, folder):
    return legacy_rows(read_legacy(spark, folder))


def voter_tokens(spark, folder):
    return mig.voter_tokens(read_legacy(spark, folder).bad_posts)


def unpivot_votes(spark, folder):
    return mig.unpivot_votes(read_legacy(spark, folder).bad_posts)


def build_users(spark, folder):
    return mig.build_users(read_legacy(spark, folder))


def build_topics(spark, folder):
    return mig.build_topics(read_legacy(spark, folder).bad_posts)


def build_posts(spark, folder):
    legacy = read_legacy(spark, folder)
    return mig.build_posts(legacy.bad_posts, mig.build_topics(legacy.bad_posts),
                           mig.build_users(legacy))


def build_comments(spark, folder):
    legacy = read_legacy(spark, folder)
    users = mig.build_users(legacy)
    posts = mig.build_posts(legacy.bad_posts, mig.build_topics(legacy.bad_posts), users)
    return mig.build_comments(legacy.bad_comments, posts, users)


def build_votes(spark, folder):
    legacy = read_legacy(spark, folder)
    return mig.build_votes(mig.unpivot_votes(legacy.bad_posts), mig.build_users(legacy))


def next_ids(spark, folder):
    return mig.next_ids_of_export(read_legacy(spark, folder))


def migration_blockers(spark, folder):
    return mig.migration_blockers(read_legacy(spark, folder))


def unmigrated_legacy_rows(spark, folder, quarantine_root: str | None = None):
    """Left-out legacy rows; the rows themselves are written unchanged to a quarantine."""
    legacy = read_legacy(spark, folder)
    root = _out(spark, quarantine_root, "quarantine")
    lost_posts, lost_comments = mig.unmigrated_rows(legacy)
    lost_posts.write.mode("errorifexists").parquet(f"{root}/bad_posts")
    lost_comments.write.mode("errorifexists").parquet(f"{root}/bad_comments")
    return mig.label_unmigrated(spark.read.parquet(f"{root}/bad_posts"),
                                spark.read.parquet(f"{root}/bad_comments"))


def voter_only_users(spark, folder):
    return mig.voter_only_users(read_legacy(spark, folder))


def overlong_titles(spark, folder):
    return mig.overlong_titles(read_legacy(spark, folder).bad_posts)


def approx_legacy_user_count(spark, folder):
    return approx.approx_legacy_user_count(read_legacy(spark, folder))


def reconcile_users(spark, folder):
    legacy = read_legacy(spark, folder)
    return validate.reconcile_users(legacy, mig.build_users(legacy))


def reconcile_topics(spark, folder):
    legacy = read_legacy(spark, folder)
    return validate.reconcile_topics(legacy, mig.build_topics(legacy.bad_posts))


def reconcile_posts(spark, folder):
    legacy = read_legacy(spark, folder)
    return validate.reconcile_posts(legacy, mig.kept_posts(legacy.bad_posts))


def reconcile_comments(spark, folder):
    legacy = read_legacy(spark, folder)
    return validate.reconcile_comments(legacy, mig.kept_comments(legacy))


def reconcile_votes(spark, folder):
    legacy = read_legacy(spark, folder)
    return validate.reconcile_votes(legacy, build_votes(spark, folder))


def validate_migration(spark, folder):
    legacy = read_legacy(spark, folder)
    built = mig.migrate(legacy)
    return validate.validate_migration(legacy, built.with_tables(
        posts=materialize(built.posts, "migrated-posts"),
        comments=materialize(built.comments, "migrated-comments")))


def audit_migration_values(spark, folder):
    """How many legacy values of each column the migration kept, trimmed or lost."""
    legacy = read_legacy(spark, folder)
    built = mig.migrate(legacy)
    return export.audit_values(legacy, built.with_tables(
        posts=materialize(built.posts, "migrated-posts"), votes=materialize(built.votes, "migrated-votes")))


def migrate_into(spark: SparkSession, folder: str, store_root: str) -> TableStore:
    """Build, check (strictly) and publish the five tables as one store version.

    The built tables are checked and only then published; any broken rule
    raises before the store gets a new version. The next post and comment ids
    are recorded in the version's manifest.
    """
    legacy = read_legacy(spark, folder)
    built = mig.migrate(legacy)
    # Users, topics and votes read their ids from rows already written by the
    # key assignment; posts and comments come out of joins over the export,
    # so they are written once here instead of being re-joined by every check.
    forum = built.with_tables(posts=materialize(built.posts, "migrated-posts"),
                              comments=materialize(built.comments, "migrated-comments"))
    constraints.check_constraints(forum, strict=True)
    following = {r.table_name: r.next_id for r in mig.next_ids(forum).collect()}
    store = TableStore(spark, store_root)
    used = store.next_ids()  # a refresh never goes back to ids that were given out
    store.publish(forum.tables(), meta={"next_ids": {t: max(n, used.get(t, 1)) for t, n in following.items()}})
    return store


def migrate_legacy(spark, folder, store_root: str | None = None):
    store = migrate_into(spark, folder, _out(spark, store_root, "forum-store"))
    return _store_counts(store, ("users", "topics", "posts", "comments", "votes"))


def reload_tables(spark, folder, store_root: str | None = None):
    """Full refresh into ``store_root``: a new complete version replaces the last."""
    store = migrate_into(spark, folder, _out(spark, store_root, "forum-store"))
    return _store_counts(store, ("users", "topics", "posts", "comments", "votes"))


# ---------------------------------------------------------------------------
# Forum lookups. With ``layout_root``, the folder of write_lookup_layouts, they read
# the copy that is sorted for them.


def inactive_users(spark, folder, layout_root: str | None = None):
    forum = layouts.from_layouts(read_forum(spark, folder), layout_root, users="users_by_login")
    return lookups.inactive_users(forum.users)


def users_without_posts(spark, folder):
    return lookups.users_without_posts(read_forum(spark, folder))


def user_by_name(spark, folder, username: str = DEFAULT_USERNAME):
    return lookups.user_by_name(read_forum(spark, folder).users, username)


def topics_without_posts(spark, folder):
    return lookups.topics_without_posts(read_forum(spark, folder))


def topic_by_name(spark, folder, name: str = DEFAULT_TOPIC):
    return lookups.topic_by_name(read_forum(spark, folder).topics, name)


def latest_posts_in_topic(spark, folder, name: str = DEFAULT_TOPIC, n: int = 20,
                          layout_root: str | None = None):
    forum = layouts.from_layouts(read_forum(spark, folder), layout_root, posts="posts_by_topic")
    return lookups.latest_posts_in_topic(forum, name, n)


def latest_posts_by_user(spark, folder, username: str = DEFAULT_USERNAME, n: int = 20,
                         layout_root: str | None = None):
    forum = layouts.from_layouts(read_forum(spark, folder), layout_root, posts="posts_by_user")
    return lookups.latest_posts_by_user(forum, username, n)


def posts_by_url(spark, folder, url: str = DEFAULT_URL,
                 layout_root: str | None = None):
    forum = layouts.from_layouts(read_forum(spark, folder), layout_root, posts="link_posts")
    return lookups.posts_by_url(forum, url)


def top_level_comments(spark, folder, post_id: int = DEFAULT_POST_ID,
                       layout_root: str | None = None):
    forum = layouts.from_layouts(read_forum(spark, folder), layout_root, comments="top_level_comments")
    return lookups.top_level_comments(forum, post_id)


def comment_replies(spark, folder, parent_id: int | None = None,
                    layout_root: str | None = None):
    stored = read_forum(spark, folder)
    forum = layouts.from_layouts(stored, layout_root, comments="comments_by_parent")
    top_level = layouts.from_layouts(stored, layout_root, comments="top_level_comments").comments
    return lookups.comment_replies(forum, parent_id, top_level)


def latest_comments_by_user(spark, folder, username: str = DEFAULT_USERNAME, n: int = 20,
                            layout_root: str | None = None):
    forum = layouts.from_layouts(read_forum(spark, folder), layout_root, comments="comments_by_user")
    return lookups.latest_comments_by_user(forum, username, n)


def post_score(spark, folder, post_id: int = DEFAULT_POST_ID,
               layout_root: str | None = None):
    forum = layouts.from_layouts(read_forum(spark, folder), layout_root,
                                 posts="posts_by_topic", votes="votes_by_post")
    return lookups.post_score(forum, post_id)


def lookups_from_layouts(spark, folder, layout_store: str | None = None):
    """The ids that eight lookups find with their default arguments, read from stored layouts.

    Layouts are written if ``layout_store`` has none or older ones than the
    tables. ``score`` is set for ``post_score`` only.
    """
    root = layouts.current_layouts(spark, read_forum(spark, folder), _out(spark, layout_store, "layout-store"))
    none = F.lit(None).cast("long")
    by_id = layouts.from_layouts(read_forum(spark, folder), root, posts="posts_by_id", votes="votes_by_post")
    found = [lookups.post_score(by_id, DEFAULT_POST_ID).select(
        F.lit("post_score").alias("lookup"), F.col("post_id").alias("id"), "score")]
    for lookup in (latest_posts_in_topic, latest_posts_by_user, posts_by_url, top_level_comments, comment_replies,
                   latest_comments_by_user, inactive_users):
        found.append(lookup(spark, folder, layout_root=root).select(
            F.lit(lookup.__name__).alias("lookup"), "id", none.alias("score")))
    return reduce(DataFrame.unionByName, found)


def post_scores(spark, folder):
    return lookups.post_scores(read_forum(spark, folder))


def latest_posts_per_topic(spark, folder, n: int = 20):
    return lookups.latest_posts_per_topic(read_forum(spark, folder), n)


def latest_posts_per_user(spark, folder, n: int = 20):
    return lookups.latest_posts_per_user(read_forum(spark, folder), n)


def latest_comments_per_user(spark, folder, n: int = 20):
    return lookups.latest_comments_per_user(read_forum(spark, folder), n)


def comment_tree(spark, folder, post_id: int = DEFAULT_POST_ID,
                 layout_root: str | None = None):
    forum = layouts.from_layouts(read_forum(spark, folder), layout_root, comments="comments_by_parent")
    return threads.comment_tree(forum, post_id)


def comment_trees(spark, folder):
    return threads.comment_trees(read_forum(spark, folder))


def full_comment_trees(spark, folder):
    return threads.full_comment_trees(read_forum(spark, folder))


def search_posts(spark, folder, index_root: str | None = None, top: int = 20):
    """The posts that fit each topic's name best, found with a stored word index of all posts."""
    forum = read_forum(spark, folder)
    index = search.write_index(spark, forum.posts, _out(spark, index_root, "word-index"))
    names = forum.topics.select(F.col("id").alias("search_id"), F.col("name").alias("text"))
    return search.search(index, names, top).withColumnRenamed("search_id", "topic_id")


# ---------------------------------------------------------------------------
# Activity reports and estimates


def user_activity(spark, folder):
    return activity.user_activity(read_forum(spark, folder))


def topic_activity(spark, folder):
    return activity.topic_activity(read_forum(spark, folder))


def top_scored_posts_per_topic(spark, folder, n: int = 10):
    return activity.top_scored_posts_per_topic(read_forum(spark, folder), n)


def post_vote_summaries(spark, folder):
    return activity.post_vote_summaries(read_forum(spark, folder))


def inactive_user_content(spark, folder):
    return activity.inactive_user_content(read_forum(spark, folder))


def username_case_collisions(spark, folder):
    return activity.username_case_collisions(read_forum(spark, folder).users)


def shared_links(spark, folder):
    return activity.shared_links(read_forum(spark, folder).posts)


def stale_topics(spark, folder):
    return activity.stale_topics(read_forum(spark, folder))


def reply_graph(spark, folder):
    return activity.reply_graph(read_forum(spark, folder).comments)


def reply_core_numbers(spark, folder):
    """Each user's place in the core of regulars, by who exchanges replies with whom."""
    return cores.core_numbers(cores.reply_links(read_forum(spark, folder).comments))


def user_influence(spark, folder):
    """Each user's share of the influence in discussions, by who replies to whom."""
    return influence.user_influence(read_forum(spark, folder).comments)


def users_voting_alike(spark, folder):
    """For each voter the other user whose votes are most alike, to find vote rings and double accounts."""
    return alike.users_voting_alike(read_forum(spark, folder).votes)


def approx_distinct_voters_per_topic(spark, folder):
    return approx.approx_distinct_voters_per_topic(read_forum(spark, folder))


def approx_score_quantiles_per_topic(spark, folder):
    return approx.approx_score_quantiles_per_topic(read_forum(spark, folder))


def frequent_reply_pairs(spark, folder):
    """Who replies to whom most, per topic and in the whole forum, with bounds on each count."""
    return approx.frequent_reply_pairs(read_forum(spark, folder))


# ---------------------------------------------------------------------------
# Thread structure


def comment_depths(spark, folder):
    comments = read_forum(spark, folder).comments
    return ancestry.comment_depths(ancestry.comment_ancestry(comments, counts=False))


def comment_descendant_counts(spark, folder):
    comments = read_forum(spark, folder).comments
    return ancestry.comment_descendant_counts(ancestry.comment_ancestry(comments))


def parent_cycles(spark, folder):
    comments = read_forum(spark, folder).comments
    return ancestry.parent_cycles(ancestry.comment_ancestry(comments, counts=False))


def post_thread_stats(spark, folder):
    forum = read_forum(spark, folder)
    depths = ancestry.comment_depths(ancestry.comment_ancestry(forum.comments, counts=False))
    return ancestry.post_thread_stats(forum.posts, forum.comments, depths)


def thread_depth_profile(spark, folder):
    comments = read_forum(spark, folder).comments
    return ancestry.thread_depth_profile(
        ancestry.comment_depths(ancestry.comment_ancestry(comments, counts=False)))


def comment_subtrees(spark, folder, thread_root: str | None = None):
    """Each comment's place in its thread's reading order, and that of the last comment beneath it.

    The comments are stored in that order; :func:`threadwork.operators.subtrees.replies_beneath`
    reads all replies beneath one of them as a range.
    """
    comments = read_forum(spark, folder).comments
    return subtrees.store_threads(spark, comments, _out(spark, thread_root, "threads")).read(subtrees.PLACES)


# ---------------------------------------------------------------------------
# Integrity checks and validation lists


def check_not_null(spark, folder):
    return constraints.check_not_null(read_forum(spark, folder))


def check_max_length(spark, folder):
    return constraints.check_max_length(read_forum(spark, folder))


def check_not_blank(spark, folder):
    return constraints.check_not_blank(read_forum(spark, folder))


def check_exactly_one_content(spark, folder):
    return constraints.check_exactly_one_content(read_forum(spark, folder))


def check_vote_domain(spark, folder):
    return constraints.check_vote_domain(read_forum(spark, folder))


def check_primary_keys(spark, folder):
    return constraints.check_primary_keys(read_forum(spark, folder))


def check_unique_keys(spark, folder):
    return constraints.check_unique_keys(read_forum(spark, folder))


def check_foreign_keys(spark, folder):
    return constraints.check_foreign_keys(read_forum(spark, folder))


def check_parent_same_post(spark, folder):
    return constraints.check_parent_same_post(read_forum(spark, folder).comments)


def check_constraints(spark, folder, strict: bool = False):
    return constraints.check_constraints(read_forum(spark, folder), strict=strict)


def invalid_content_posts(spark, folder):
    return validate.invalid_content_posts(read_forum(spark, folder).posts)


def blank_comments(spark, folder):
    return validate.blank_comments(read_forum(spark, folder).comments)


def invalid_votes(spark, folder):
    return validate.invalid_votes(read_forum(spark, folder).votes)


def duplicate_votes(spark, folder):
    return validate.duplicate_votes(read_forum(spark, folder).votes)


def table_counts(spark, folder):
    return validate.table_counts(read_forum(spark, folder))


# ---------------------------------------------------------------------------
# Deletes, appends and layouts (these write)


def _deletes(entities):
    def job(spark, folder, store_root: str | None = None):
        store = open_forum_store(spark, _out(spark, store_root, "forum-store"), read_forum(spark, folder))
        outcome = deletes.plan_deletes(store.read_forum(), read_delete_requests(spark, folder), entities)
        deletes.change_store(store, outcome.changes, meta={"deleted": list(entities)})
        return store.read("changes")
    return job


delete_users = _deletes(("user",))
delete_topics = _deletes(("topic",))
delete_posts = _deletes(("post",))
delete_comments = _deletes(("comment",))
apply_delete_requests = _deletes(deletes.ENTITIES)


def preview_delete_requests(spark, folder):
    """What each delete request would remove on its own; nothing is written."""
    return deletes.preview_deletes(read_forum(spark, folder), read_delete_requests(spark, folder))


def repair_forum(spark, folder, store_root: str | None = None):
    """Remove or mend all rows that break a rule; removed rows go to ``quarantine_<table>``.

    The repaired tables are checked against every rule and then published as
    one version of the store. Files without a broken row are carried over.
    """
    store = open_forum_store(spark, _out(spark, store_root, "forum-store"), read_forum(spark, folder))
    forum = store.read_forum()
    outcome = repair.repair_forum(forum)
    constraints.check_constraints(outcome.forum, strict=True)
    deletes.change_store(store, outcome.changes, copies=forum.users.groupBy("id").count().where("count > 1"),
                         added={f"quarantine_{t}": df for t, df in outcome.quarantine.items()})
    return store.read("changes")


def append_post_submissions(spark, folder, store_root: str | None = None):
    """Append accepted submissions to the posts table in a new store version.

    A store without versions starts from the tables of ``folder``. Only the
    new posts and their results are written. A rerun skips submissions that
    have a result, so nothing is appended twice.
    """
    store = open_forum_store(spark, _out(spark, store_root, "forum-store"), read_forum(spark, folder))
    subs_ops.append_to_store(store, read_submissions(spark, folder), subs_ops.submitted_order(),
                             {"appended": "post_submissions"})
    return store.read("submission_results")


def replay_forum_changes(spark, folder, store_root: str | None = None):
    """Submissions and delete requests applied in the order they happened; returns the posts left.

    A later run starts from the newest version of the store and leaves out
    submissions and requests that an earlier one handled.
    """
    store = open_forum_store(spark, _out(spark, store_root, "forum-store"), read_forum(spark, folder))
    subs, requests = read_submissions(spark, folder), read_delete_requests(spark, folder)
    if store.has("submission_results"):
        subs = subs.join(store.read("submission_results"), "submission_id", "left_anti")
    if store.has("handled_requests"):
        requests = requests.join(store.read("handled_requests"), "request_id", "left_anti")
    forum, marks = store.read_forum(), store.next_ids()
    numbered, outcome = replay.replay(forum, subs, requests, max(marks.get("posts", 1), next_id(forum.posts)))
    top = numbered.agg(F.max("post_id")).first()[0]
    if top is not None:
        marks["posts"] = int(top) + 1
    changes = materialize(outcome.changes, "replayed-changes")
    deletes.change_store(store, changes, meta={"next_ids": marks},
                         added={"posts": deletes.after_changes(subs_ops.new_posts(numbered), "posts", changes),
                                "submission_results": subs_ops.submission_results(numbered),
                                "handled_requests": requests.select("request_id").distinct()})
    origin = (store.read("submission_results").where("accepted")
              .select(F.col("post_id").alias("id"), "submission_id"))
    return store.read("posts").join(origin, "id", "left").select("id", "submission_id", "topic_id", "user_id")


def compare_store_versions(spark, folder, store_root: str | None = None, feed_root: str | None = None):
    """Every row that replaying submissions and delete requests added, removed or changed.

    The new values are stored under ``feed_root`` for copies that follow the forum.
    """
    root = _out(spark, store_root, "forum-store")
    store = open_forum_store(spark, root, read_forum(spark, folder))
    old = store.latest()
    replay_forum_changes(spark, folder, root)
    feed = TableStore(spark, _out(spark, feed_root, "forum-feed"))
    return compare.publish_feed(feed, compare.compare_versions(store, old, store.latest()))


def merge_legacy_into_forum(spark, folder, store_root: str | None = None):
    """The legacy export added to the live forum; returns the new id of every post and comment.

    Nothing is written if the export has rows that a migration would reject,
    or if an added row breaks a rule. A store takes the export once: a rerun
    returns what the first run added.
    """
    root, legacy = _out(spark, store_root, "forum-store"), read_legacy(spark, folder)
    if TableStore(spark, root).has("merged_rows"):
        return TableStore(spark, root).read("merged_rows")
    constraints.raise_if_broken(mig.migration_blockers(legacy).groupBy("table_name", F.col("reason").alias("rule"))
                                .agg(F.count(F.lit(1)).alias("violations")))
    store = open_forum_store(spark, root, read_forum(spark, folder))
    forum, marks = store.read_forum(), store.next_ids()
    first_ids = {t: max(marks.get(t, 1), next_id(df)) for t, df in forum.tables().items()}
    merged = merge.merge_legacy(legacy, forum, first_ids)
    constraints.check_added_rows(merged.added, forum)
    following = {t: max(first_ids[t], next_id(merged.added.tables()[t])) for t in ("posts", "comments")}
    store.change(added={**merged.added.tables(), "merged_rows": merged.rows},
                 meta={"next_ids": {**marks, **following}})
    return store.read("merged_rows")


def merge_user_accounts(spark, folder, store_root: str | None = None):
    """Accounts with the same name but for case and spaces merged into one; returns the changed rows."""
    return accounts.merge_accounts(open_forum_store(spark, _out(spark, store_root, "forum-store"),
                                                    read_forum(spark, folder)))


def export_user_data(spark, folder, root: str | None = None):
    """All forum rows of users who are to be deleted, stored in one folder per user under ``root``."""
    root = _out(spark, root, "user-data")
    ids = deletes.requested(read_delete_requests(spark, folder), "user")
    userdata.store_user_data(userdata.user_data(read_forum(spark, folder), ids), root)
    return userdata.read_user_data(spark, root)


def export_legacy_tables(spark, folder, root: str | None = None):
    """Write the forum as the two flat legacy tables under ``root``; return their rows."""
    forum, root = read_forum(spark, folder), _out(spark, root, "legacy-export")
    export.flat_posts(forum).write.parquet(table_path(root, "bad_posts"))
    export.flat_comments(forum).write.parquet(table_path(root, "bad_comments"))
    return legacy_rows(read_legacy(spark, root)).select(
        "table_name", "id", "topic", "username", "post_id", "title", "url", "text_content", "upvotes", "downvotes")


def late_submissions(spark, folder):
    return subs_ops.late_submissions(read_submissions(spark, folder))


def write_lookup_layouts(spark, folder, root: str | None = None):
    return layouts.write_lookup_layouts(spark, read_forum(spark, folder),
                                        _out(spark, root, "layouts"))


# ---------------------------------------------------------------------------
# Streams


def stream_post_scores(spark, folder, out_root: str | None = None):
    return stream_scores.stream_post_scores(spark, folder, _out(spark, out_root, "scores"))


def stream_post_submissions(spark, folder, out_root: str | None = None):
    return stream_subs.stream_post_submissions(spark, folder, read_forum(spark, folder),
                                               _out(spark, out_root, "submissions"))


def stream_delete_requests(spark, folder, out_root: str | None = None):
    return stream_deletes.stream_delete_requests(spark, folder, read_forum(spark, folder),
                                                 _out(spark, out_root, "deletes"))


def submission_bursts(spark, folder, out_root: str | None = None):
    return stream_bursts.submission_bursts(spark, folder, _out(spark, out_root, "bursts"))
