"""For every voter the other user whose votes are most alike.

Two voters can share nothing but votes on the most popular posts, where a join
by post would give a row for nearly every pair of users. So users are put into
blocks instead, and one task compares two blocks with counters in memory. Only
the best partner of each user leaves a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadwork.session import materialize

BLOCK_BALLOTS = 1_000_000
_BEST = "user_id bigint, alike_user_id bigint, shared_ballots bigint, likeness double"


def ballots_of(votes: DataFrame) -> DataFrame:
    """``user_id, ballot``: the distinct up and down votes; a ballot is a post and a direction in one number."""
    ballot = F.shiftleft("post_id", 1).bitwiseOR(F.when(F.col("vote") == 1, 1).otherwise(0).cast("long"))
    return (votes.where("user_id IS NOT NULL AND vote IN (1, -1)")
            .select("user_id", ballot.alias("ballot")).distinct())


class _Block:
    """The ballots of some users, also indexed by ballot. Users are in order of id."""

    def __init__(self, rows: pd.DataFrame):
        rows = rows.sort_values("user_id")
        self.ids = rows["user_id"].to_numpy()
        self.ballots = list(rows["ballots"])
        self.sizes = np.array([len(b) for b in self.ballots], dtype=np.int64)
        every = np.concatenate(self.ballots)
        order = np.argsort(every, kind="stable")
        self.index, self.holders = every[order], np.repeat(np.arange(len(self.ids), dtype=np.int32), self.sizes)[order]

    def shared_with(self, ballots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of the users who hold any of the ballots, in order, and how many each of them holds."""
        first, last = np.searchsorted(self.index, ballots, "left"), np.searchsorted(self.index, ballots, "right")
        met = np.concatenate([self.holders[:0], *(self.holders[a:b] for a, b in zip(first.tolist(), last.tolist()))])
        return np.unique(met, return_counts=True)


def _compare_blocks(key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    low, high = key
    rows = pd.concat(list(batches))
    if low != high and rows["block"].nunique() < 2:
        return
    left, right = _Block(rows[rows["block"] == low]), _Block(rows[rows["block"] == high])
    best = {"likeness": np.zeros(len(right.ids)), "shared": np.zeros(len(right.ids), np.int64),
            "other": np.zeros(len(right.ids), np.int64)}
    found = []
    for i, (user, ballots) in enumerate(zip(left.ids, left.ballots)):
        others, shared = right.shared_with(ballots)
        if low == high:
            others, shared = others[others != i], shared[others != i]
        if not len(others):
            continue
        likeness = shared / (right.sizes[others] + len(ballots) - shared)
        # Both sides meet the others in order of id, so the first of equal partners has the smallest.
        top = int(likeness.argmax())
        found.append((user, right.ids[others[top]], shared[top], likeness[top]))
        if low != high:
            better = likeness > best["likeness"][others]
            places = others[better]
            best["likeness"][places], best["shared"][places], best["other"][places] = (
                likeness[better], shared[better], user)
    names = ["user_id", "alike_user_id", "shared_ballots", "likeness"]
    yield pd.DataFrame(found, columns=names)
    some = best["shared"] > 0
    yield pd.DataFrame(dict(zip(names, (right.ids[some], best["other"][some], best["shared"][some],
                                        best["likeness"][some]))))


def _compare_busy(every: DataFrame, sizes: DataFrame, busy: DataFrame) -> DataFrame:
    """The likeness of each busy user to everybody who shares a ballot, as a row for either of the two."""
    mine = every.join(busy, "user_id")
    others = every.join(sizes, "user_id").select(
        "ballot", F.col("user_id").alias("other"), F.col("size").alias("other_size"))
    shared = (mine.join(others, "ballot").where("user_id <> other")
              .groupBy("user_id", "size", "other", "other_size").agg(F.count(F.lit(1)).alias("shared_ballots"))
              .withColumn("likeness", F.expr("shared_ballots / (size + other_size - shared_ballots)")))
    return shared.select(F.explode(F.array(F.struct("user_id", F.col("other").alias("alike_user_id")),
                                           F.struct(F.col("other").alias("user_id"),
                                                    F.col("user_id").alias("alike_user_id")))).alias("pair"),
                         "shared_ballots", "likeness").select("pair.*", "shared_ballots", "likeness")


def users_voting_alike(votes: DataFrame, min_ballots: int = 5, block_ballots: int = BLOCK_BALLOTS) -> DataFrame:
    """``user_id, alike_user_id, shared_ballots, likeness`` for users with ``min_ballots`` or more.

    Likeness is the number of shared ballots divided by the number that either
    user holds. Of equally alike users the smallest id is given.

    A block has about ``block_ballots`` ballots, so a task holds twice that.
    Users with more than a quarter of a block are few; they are compared with
    everybody by counting shared ballots in a join. Work grows with the number
    of pairs of users per ballot, rows moved with ballots times blocks.
    """
    every = materialize(ballots_of(votes), "ballots")
    count = F.count(F.lit(1)).alias("size")
    sizes = materialize(every.groupBy("user_id").agg(count).where(F.col("size") >= min_ballots), "ballot-counts")
    is_busy = F.col("size") > block_ballots // 4
    busy = sizes.where(is_busy)
    n_busy, n_ballots = sizes.agg(F.count_if(is_busy), F.sum(F.when(~is_busy, F.col("size")))).first()

    blocks = -(-(n_ballots or 0) // block_ballots)
    own = F.pmod(F.xxhash64("user_id"), F.lit(max(blocks, 1))).cast("int")
    others = every.join(busy, "user_id", "left_anti") if n_busy else every
    users = (others.groupBy("user_id").agg(F.collect_list("ballot").alias("ballots"), count)
             .where(F.col("size") >= min_ballots).drop("size")
             .withColumn("block", own)
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.lit(max(blocks, 1) - 1)))))
    compared = (users.withColumn("low", F.least("block", "with")).withColumn("high", F.greatest("block", "with"))
                .groupBy("low", "high").applyInPandas(_compare_blocks, _BEST))

    if n_busy:
        compared = compared.unionByName(_compare_busy(every, sizes, busy))
    best = F.max(F.struct("likeness", (-F.col("alike_user_id")).alias("first"), "alike_user_id", "shared_ballots"))
    return (compared.groupBy("user_id").agg(best.alias("best"))
            .select("user_id", "best.alike_user_id", "best.shared_ballots", "best.likeness"))
