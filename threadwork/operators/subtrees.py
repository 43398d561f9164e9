"""Comments stored in reading order, so that all replies beneath one are one range.

In reading order each comment is followed by its direct replies in ascending
id, and each of those at once by everything beneath it. A comment's subtree is
then the stretch from its own position to its last one, whatever its depth,
and a stored copy sorted by thread and position gives it with a range filter
instead of following links level by level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadwork.operators.threads import preorder, subtree_sizes
from threadwork.sources.layouts import clustered
from threadwork.sources.store import TableStore

THREADS, PLACES = "threads", "places"


def comment_ranges(comments: DataFrame) -> DataFrame:
    """``id, root_id, position, last_position`` of every comment that belongs to a thread.

    A thread's top-level comment has position 1. ``last_position`` is that of
    the last comment beneath, or the comment's own. Comments on loops or under
    missing parents belong to no thread.
    """
    sizes = subtree_sizes(comments)
    position = F.col("place") + 1
    return (preorder(sizes).join(sizes.select("id", "size"), "id")
            .select("id", "root_id", position.alias("position"),
                    (position + F.col("size") - 1).alias("last_position")))


def store_threads(spark: SparkSession, comments: DataFrame, root: str) -> TableStore:
    """Publish the comments twice: whole ones in reading order, and each one's range by id.

    Comments outside threads are kept too, with a NULL range.
    """
    ranged = comments.join(comment_ranges(comments), "id", "left").select(
        *comments.columns, "root_id", "position", "last_position")
    store = TableStore(spark, root)
    version = store.publish({THREADS: clustered(ranged, [F.col("root_id"), F.col("position"), F.col("id")])})
    places = store.read(THREADS, version).select("id", "post_id", "root_id", "position", "last_position")
    store.change(added={PLACES: clustered(places, [F.col("id")])})
    return store


def replies_beneath(store: TableStore, comment_id: int) -> DataFrame:
    """All replies beneath a comment at any depth, in reading order, as stored.

    A comment outside threads, or an unknown one, has none.
    """
    threads = store.read(THREADS)
    place = store.read(PLACES).where(F.col("id") == F.lit(comment_id)).first()
    if place is None or place["root_id"] is None:
        return threads.limit(0)
    return threads.where((F.col("root_id") == F.lit(place["root_id"]))
                         & F.col("position").between(place["position"] + 1, place["last_position"])).orderBy("position")
