"""Appending post submissions as they arrive.

Every micro-batch drops submissions already handled (and repeats within
itself), resolves and validates the rest, numbers the accepted ones in arrival
order above every post id ever used, and publishes them with the old posts and
the per-submission results as the next version of a store. A batch that was
published before a stop is not applied again. Late submissions are never
dropped: there is no watermark.

The store may be the one that batch appends and deletes use; one writer at a
time. The whole backlog is one batch, because ids follow the time of receipt
and stored files need not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadwork import schema as S
from threadwork.operators.submissions import append_to_store, arrival_order
from threadwork.sources.store import TableStore, open_forum_store
from threadwork.streaming import table_stream


def start_submissions(spark: SparkSession, folder: str, forum: S.Forum, store_root: str,
                      available_now: bool = True):
    """Start the stream over ``post_submissions``; returns the ``StreamingQuery``.

    A store without versions starts from a copy of ``forum``.
    """
    subs = table_stream(spark, folder, "post_submissions", S.POST_SUBMISSIONS)
    store = open_forum_store(spark, store_root, forum)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if store.manifest()["meta"].get("submission_batch", -1) < batch_id:
            append_to_store(store, batch, arrival_order(), {"submission_batch": batch_id})

    writer = (subs.writeStream.foreachBatch(handle)
              .option("checkpointLocation", f"{store_root.rstrip('/')}/_submission_progress"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_submission_results(spark: SparkSession, store_root: str) -> DataFrame:
    """One row per handled submission."""
    store = TableStore(spark, store_root)
    if store.has("submission_results"):
        return store.read("submission_results")
    return spark.createDataFrame([], "submission_id bigint, post_id bigint, topic_id bigint, "
                                     "user_id bigint, accepted boolean")


def stream_post_submissions(spark: SparkSession, folder: str, forum: S.Forum,
                            store_root: str) -> DataFrame:
    """Run the stream over everything available, then return the results."""
    start_submissions(spark, folder, forum, store_root).awaitTermination()
    return read_submission_results(spark, store_root)
