"""Bursts of incoming posts per topic, from a stream of submissions.

Time is cut into slots as long as the pause that ends a burst. Submissions of
one topic in one slot always belong together, so a slot is kept as its first
and last time and a count. Slots of several batches add up in any order, and a
late submission only changes its own slot. Bursts are put together from the
slots when they are read; a topic has few of them, however many its posts.

Submission ids seen before are kept in the stream's state for good, since a
repeated delivery may come at any time. Slots are published in a store that
also records the batch, so a batch repeated after a stop is not added twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadwork import schema as S
from threadwork.functions.text import stripped_or_null
from threadwork.sources.store import TableStore
from threadwork.streaming import table_stream

DAY = 24 * 3600
MAX_PARTS = 50  # Slots stored in more parts than this are added up into one.
_SLOTS = "topic string, slot bigint, started_at timestamp, ended_at timestamp, submissions bigint"


def slots_of(subs: DataFrame, gap_seconds: int = DAY) -> DataFrame:
    """``topic, slot, started_at, ended_at, submissions`` of distinct submissions with a topic."""
    at, gap = F.unix_micros("submitted_at"), F.lit(gap_seconds * 1_000_000)
    return (subs.select(stripped_or_null("topic").alias("topic"), (at - F.pmod(at, gap)).alias("slot"), "submitted_at")
            .where("topic IS NOT NULL AND submitted_at IS NOT NULL").groupBy("topic", "slot")
            .agg(F.min("submitted_at").alias("started_at"), F.max("submitted_at").alias("ended_at"),
                 F.count(F.lit(1)).alias("submissions")))


def add_up(slots: DataFrame, *key: str) -> DataFrame:
    """Slots (or parts of bursts) with the same key as one row."""
    return slots.groupBy(*key).agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                                   F.sum("submissions").alias("submissions"))


def bursts(slots: DataFrame, gap_seconds: int = DAY) -> DataFrame:
    """``topic, started_at, ended_at, submissions``: runs of slots without a pause of the gap or longer."""
    in_time = Window.partitionBy("topic").orderBy("slot")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_time))
    starts = F.when(pause >= gap_seconds * 1_000_000, 1).otherwise(0)
    numbered = (add_up(slots, "topic", "slot").withColumn("starts", starts)
                .withColumn("burst", F.sum("starts").over(in_time)))
    return add_up(numbered, "topic", "burst").drop("burst")


def start_bursts(spark: SparkSession, folder: str, store_root: str, gap_seconds: int = DAY,
                 available_now: bool = True, files_per_batch: int = 100):
    """Start the stream over ``post_submissions``; returns the ``StreamingQuery``.

    A store keeps the gap it was started with; another one raises an error.
    """
    store = TableStore(spark, store_root)
    if store.latest() is None:
        store.publish({"slots": spark.createDataFrame([], _SLOTS)}, meta={"gap_seconds": gap_seconds})
    elif store.manifest()["meta"]["gap_seconds"] != gap_seconds:
        raise ValueError(f"the bursts under {store_root} were started with another gap")
    subs = (table_stream(spark, folder, "post_submissions", S.POST_SUBMISSIONS, files_per_batch)
            .select("submission_id", "submitted_at", "topic").dropDuplicates(["submission_id"]))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if store.manifest()["meta"].get("batch", -1) >= batch_id:
            return
        new, meta = slots_of(batch, gap_seconds), {"batch": batch_id}
        if len(store.table_paths("slots")) < MAX_PARTS:
            store.change(added={"slots": new}, meta=meta)
        else:
            store.change(replaced={"slots": add_up(store.read("slots").unionByName(new), "topic", "slot")}, meta=meta)

    writer = (subs.writeStream.foreachBatch(handle)
              .option("checkpointLocation", f"{store_root.rstrip('/')}/_progress"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def submission_bursts(spark: SparkSession, folder: str, store_root: str, gap_seconds: int = DAY) -> DataFrame:
    """Run the stream over everything available, then return the bursts so far."""
    start_bursts(spark, folder, store_root, gap_seconds).awaitTermination()
    return bursts(TableStore(spark, store_root).read("slots"), gap_seconds)
