"""Where the parent links of comments lead, by pointer jumping.

Threads nest to any depth and the stored parent links may dangle or loop.
Following links one level per join would take as many rounds as the deepest
thread; instead every comment keeps one pointer to an ancestor and doubles its
distance each round, so a thread of depth d takes about log2(d) rounds. A row
keeps a fixed number of values, however deep its thread is.

A comment's walk upward ends in one of three ways, recorded in ``status``:

* ``root``    at a comment whose parent is NULL (``last``; the comment itself
              when it has no parent);
* ``missing`` at a parent id that is no comment (``last``);
* ``cycle``   never, because it enters a loop. ``cycle_length`` is set when
              the comment itself lies on the loop.

Each round writes the rows whose walk is still open to the shared checkpoint
folder, which keeps the lineage short. Pointers may lead to rows that ended in
any earlier round, so those are read again but not rewritten.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadwork.session import materialize

ROOT, MISSING, CYCLE = "root", "missing", "cycle"


def parent_links(comments: DataFrame) -> DataFrame:
    """``id, post_id, parent`` as stored."""
    return comments.select("id", "post_id", F.col("parent_comment_id").alias("parent"))


def same_post_parents(comments: DataFrame) -> DataFrame:
    """``id, post_id, parent``: the parent link kept only if the parent is on the same post."""
    parents = comments.select(F.col("id").alias("parent"), F.col("post_id").alias("_pp"),
                              F.lit(True).alias("_ok"))
    return (parent_links(comments).join(parents, "parent", "left")
            .select("id", "post_id",
                    F.when(F.col("_ok") & (F.col("_pp") == F.col("post_id")), F.col("parent"))
                    .alias("parent")))


def comment_ancestry(comments: DataFrame, counts: bool = True) -> DataFrame:
    """:func:`follow_parents` over the stored parent links."""
    return follow_parents(parent_links(comments), counts)


def follow_parents(links: DataFrame, counts: bool = False) -> DataFrame:
    """``id, post_id, last, steps, distance, status, cycle_length`` for every link row.

    ``links`` has ``id, post_id, parent`` and may have ``weight``. ``steps``
    is the number of links from the comment to ``last`` and ``distance`` the
    sum of their weights. With ``counts`` there is also ``descendants``, the
    number of other comments whose walk passes through the comment.
    """
    weight = F.col("weight") if "weight" in links.columns else F.lit(1)
    top = F.col("parent").isNull()
    state = materialize(links.select(
        "id", "post_id", F.col("parent").alias("jump"), F.coalesce("parent", "id").alias("last"),
        F.when(top, 0).otherwise(1).cast("long").alias("steps"),
        F.when(top, 0).otherwise(weight).cast("long").alias("distance"),
        F.when(top, F.lit(ROOT)).alias("status"),
        F.col("id").alias("low"), F.lit(1).cast("long").alias("size")), "ancestry")
    ended, rounds, reach, only_loops = [], [], 1, False
    while True:
        ended.append(state.where(F.col("jump").isNull()))
        pending = state.where(F.col("jump").isNotNull())
        n_ended, n_open = state.agg(F.count_if(F.col("jump").isNull()), F.count("jump")).first()
        # A walk of finite length above ``reach`` passes a comment whose walk ended in
        # this round; if none did, every open walk leads into a loop.
        only_loops = only_loops or (reach > 1 and n_ended == 0)
        if n_open == 0 or (only_loops and reach >= n_open):
            break
        rounds.append(pending)
        state = materialize(_double(pending, _union(ended + [pending]), counts), "ancestry")
        reach *= 2
    result = _union(ended).select("id", "post_id", "last", "steps", "distance", "status",
                                  F.lit(None).cast("int").alias("cycle_length"),
                                  F.lit(None).cast("long").alias("_around"))
    if n_open:
        result = result.unionByName(_loops(pending))
    if not counts:
        return result.drop("_around")
    if not rounds:
        return result.withColumn("descendants", F.lit(0).cast("long")).drop("_around")
    below = (_union(rounds).groupBy(F.col("jump").alias("id")).agg(F.sum("size").alias("_below")))
    return (result.join(below, "id", "left")
            .withColumn("descendants", F.coalesce("_around", "_below", F.lit(0)).cast("long"))
            .drop("_around", "_below"))


def _double(pending: DataFrame, known: DataFrame, counts: bool) -> DataFrame:
    """Move every open pointer on by the pointer of the comment it leads to.

    ``low`` is the least id among the comments passed, and ``size`` the number
    of comments that reach this one in fewer links than its pointer spans.
    """
    ahead = known.select(
        F.col("id").alias("jump"), F.col("jump").alias("_jump"), F.col("last").alias("_last"),
        F.col("steps").alias("_steps"), F.col("distance").alias("_distance"),
        F.col("status").alias("_status"), F.col("low").alias("_low"), F.lit(True).alias("_found"))
    # Once few walks are open, their targets are few enough to broadcast, and the
    # known rows are filtered in place instead of shuffled.
    ahead = ahead.join(pending.select("jump").distinct(), "jump", "left_semi")
    rows = pending.join(ahead, "jump", "left")
    size = F.col("size")
    if counts:
        arrived = pending.groupBy(F.col("jump").alias("id")).agg(F.sum("size").alias("_arrived"))
        rows = rows.join(arrived, "id", "left")
        size = size + F.coalesce("_arrived", F.lit(0))
    return rows.select(
        "id", "post_id", F.col("_jump").alias("jump"), F.coalesce("_last", "last").alias("last"),
        (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps"),
        (F.col("distance") + F.coalesce("_distance", F.lit(0))).alias("distance"),
        F.when(F.col("_found"), F.col("_status")).otherwise(F.lit(MISSING)).alias("status"),
        F.least("low", "_low").alias("low"), size.alias("size"))


def _loops(rows: DataFrame) -> DataFrame:
    """Result rows of comments on or below a loop.

    Their pointers span more links than there are such comments, so each leads
    to a comment on the loop, every loop comment is led to, and ``low`` of a
    loop comment is the least id of its loop.
    """
    led_to = rows.groupBy(F.col("jump").alias("id")).agg(F.count(F.lit(1)).alias("_led"))
    on_loop = rows.select("id", "low").join(led_to, "id")
    sizes = on_loop.groupBy("low").agg(F.count(F.lit(1)).cast("int").alias("cycle_length"),
                                       (F.sum("_led") - 1).alias("_around"))
    loop_rows = on_loop.select("id", "low").join(sizes, "low").select("id", "cycle_length", "_around")
    return (rows.join(loop_rows, "id", "left")
            .select("id", "post_id", "last", "steps", "distance", F.lit(CYCLE).alias("status"),
                    "cycle_length", "_around"))


def comment_depths(ancestry: DataFrame) -> DataFrame:
    """``id, post_id, root_id, depth``; NULL root and depth off a root."""
    at_root = F.col("status") == ROOT
    return ancestry.select("id", "post_id", F.when(at_root, F.col("last")).alias("root_id"),
                           F.when(at_root, F.col("steps") + 1).cast("int").alias("depth"))


def comment_descendant_counts(ancestry: DataFrame) -> DataFrame:
    """``id, descendants``: comments whose walk upward passes through each comment."""
    return ancestry.select("id", "descendants")


def parent_cycles(ancestry: DataFrame) -> DataFrame:
    """``id, cycle_length`` for comments that are their own ancestor."""
    return ancestry.where(F.col("cycle_length").isNotNull()).select("id", "cycle_length")


def post_thread_stats(posts: DataFrame, comments: DataFrame, depths: DataFrame) -> DataFrame:
    """Per post: comments, top-level comments and the deepest depth among them."""
    per_post = (comments.select("id", "post_id", "parent_comment_id")
                .join(depths.select("id", "depth"), "id", "left")
                .groupBy("post_id")
                .agg(F.count(F.lit(1)).alias("comments"),
                     F.count_if(F.col("parent_comment_id").isNull()).alias("top_level"),
                     F.max("depth").alias("max_depth")))
    return (posts.select(F.col("id").alias("post_id")).join(per_post, "post_id", "left")
            .select("post_id", F.coalesce("comments", F.lit(0)).cast("long").alias("comments"),
                    F.coalesce("top_level", F.lit(0)).cast("long").alias("top_level"),
                    F.col("max_depth").cast("int")))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def thread_depth_profile(depths: DataFrame) -> DataFrame:
    """``post_id, depth, comments``: how many comments of each post sit at each depth.

    Comments off a root (under a missing parent or on a loop) have no depth
    and are not counted.
    """
    return (depths.where(F.col("depth").isNotNull()).groupBy("post_id", "depth")
            .agg(F.count(F.lit(1)).alias("comments")))
