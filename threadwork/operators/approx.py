"""Sketch-based estimates: distinct counts (HyperLogLog sketches), score quantiles and frequent pairs.

The sketches merge across partitions, so each estimate is one partial
aggregate per task plus a merge, whatever the size of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadwork import schema as S
from threadwork.operators.lookups import vote_totals
from threadwork.operators.migrate import legacy_names
from threadwork.session import materialize

# Sketch sizes, as log2 of the HLL register count: about 0.8% standard error
# for voters per topic and about 0.4% for the legacy name count.
VOTERS_LG_K = 14
NAMES_LG_K = 16

# Pairs tracked by a sketch of reply pairs. A count is too high by at most
# PAIR_ERROR / PAIRS_TRACKED of all replies in the sketch, merged or not.
PAIRS_TRACKED = 4096
PAIR_ERROR = 2.625


def approx_distinct_voters_per_topic(forum: S.Forum, lg_k: int = VOTERS_LG_K) -> DataFrame:
    """Per topic, the estimated number of distinct users voting on its posts.

    Votes are first folded into one mergeable HyperLogLog sketch per post, so
    the join with posts carries one row per post instead of every vote; the
    post sketches are then unioned per topic.
    """
    per_post = (forum.votes.where(F.col("user_id").isNotNull())
                .groupBy(F.col("post_id").alias("id"))
                .agg(F.hll_sketch_agg("user_id", lg_k).alias("_sk")))
    per_topic = (forum.posts.select("id", "topic_id").join(per_post, "id", "inner")
                 .groupBy("topic_id").agg(F.hll_union_agg("_sk").alias("_sk")))
    return (forum.topics.select(F.col("id").alias("topic_id"))
            .join(per_topic, "topic_id", "left")
            .select("topic_id", F.coalesce(F.hll_sketch_estimate("_sk"), F.lit(0))
                    .cast("double").alias("voters")))


def approx_legacy_user_count(legacy: S.Legacy, lg_k: int = NAMES_LG_K) -> DataFrame:
    """One row: the estimated number of distinct names in the legacy export.

    Each task folds its names into a HyperLogLog sketch; only the sketches
    are merged, so no exact distinct set is ever built.
    """
    return legacy_names(legacy).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("username", lg_k)).cast("double").alias("names"))


def approx_score_quantiles_per_topic(forum: S.Forum, accuracy: int = 10000) -> DataFrame:
    """Per topic with posts: the number of posts and approximate median and p90 score."""
    totals = vote_totals(forum.votes).select(F.col("post_id").alias("id"), F.col("score").alias("_s"))
    scored = (forum.posts.select("id", "topic_id")
              .join(forum.topics.select(F.col("id").alias("topic_id")), "topic_id", "left_semi")
              .join(totals, "id", "left")
              .select("topic_id", F.coalesce("_s", F.lit(0)).cast("long").alias("score")))
    q = scored.groupBy("topic_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.percentile_approx("score", [0.5, 0.9], accuracy).alias("_q"))
    return q.select("topic_id", "posts", F.col("_q")[0].cast("long").alias("median"),
                    F.col("_q")[1].cast("long").alias("p90"))


def frequent_reply_pairs(forum: S.Forum, share: float = 1 / 500, least_replies: int = 3,
                         tracked: int = PAIRS_TRACKED) -> DataFrame:
    """Who replies to whom most, per topic and in the whole forum (``topic_id`` NULL).

    Returns ``topic_id, from_user_id, to_user_id, at_least, at_most, replies``;
    the true count lies between the two bounds, and ``replies`` is the number
    of all replies there. Every pair with ``share`` of them or more, and with
    ``least_replies``, is listed; some listed pairs may have slightly fewer.
    Replies without a known author on both sides or on a post without topic
    are left out.

    Each task folds its replies into one sketch per topic. The forum's sketch
    is merged from those of the topics, without reading replies again.
    """
    if share * tracked < 2 * PAIR_ERROR:
        raise ValueError(f"a share of {share} needs {int(2 * PAIR_ERROR / share) + 1} or more tracked pairs")
    comments = forum.comments.where(F.col("user_id").isNotNull())
    topics = (forum.posts.where(F.col("topic_id").isNotNull())
              .select(F.col("id").alias("post_id"), "topic_id").dropDuplicates(["post_id"]))
    parents = comments.select(F.col("id").alias("parent_comment_id"), F.col("user_id").alias("to_user_id"))
    pairs = (comments.where(F.col("parent_comment_id").isNotNull())
             .select("post_id", "parent_comment_id", F.col("user_id").alias("from_user_id"))
             .join(parents, "parent_comment_id").join(topics, "post_id")
             .select("topic_id", F.concat_ws(" ", "from_user_id", "to_user_id").alias("pair")))
    per_topic = materialize(pairs.groupBy("topic_id").agg(
        F.count(F.lit(1)).alias("replies"), F.expr(f"approx_top_k_accumulate(pair, {tracked})").alias("sketch")),
        "reply-pair-sketches")

    def merged(sketches: DataFrame) -> DataFrame:
        return sketches.agg(F.sum("replies").alias("replies"), F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {tracked}), {tracked})").alias("found"))

    found = merged(per_topic.groupBy("topic_id")).unionByName(
        # A constant key, because combining without one fails on an empty partition.
        merged(per_topic.groupBy(F.lit(0).alias("all"))).select(F.lit(None).cast("bigint").alias("topic_id"), "replies", "found"))
    user = F.split("pair.item", " ")
    error = F.floor(F.col("replies") * PAIR_ERROR / tracked)
    return (found.select("topic_id", "replies", F.explode("found").alias("pair"))
            .where((F.col("pair.count") >= F.col("replies") * share) & (F.col("pair.count") >= least_replies))
            .select("topic_id", user[0].cast("bigint").alias("from_user_id"), user[1].cast("bigint").alias("to_user_id"),
                    F.greatest(F.lit(1), F.col("pair.count") - error).alias("at_least"),
                    F.col("pair.count").alias("at_most"), "replies"))
