"""Running post scores from a stream of votes.

The stream keeps per-post running totals in Spark's state store (an update
mode aggregation); every micro-batch appends the totals of the posts it
changed to the result table. The current score of a post is its row from the
highest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadwork import schema as S
from threadwork.streaming import batch_folder, exists, table_stream


def start_post_scores(spark: SparkSession, folder: str, out_root: str,
                      available_now: bool = True, files_per_batch: int = 100):
    """Start the stream; returns the ``StreamingQuery``."""
    votes = table_stream(spark, folder, "forum_votes", S.VOTES, files_per_batch)
    totals = votes.groupBy("post_id").agg(F.sum("vote").cast("long").alias("score"),
                                          F.count(F.lit(1)).alias("votes"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(batch_folder(out_root, "totals", batch_id))

    writer = (totals.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", f"{out_root.rstrip('/')}/_progress"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_post_scores(spark: SparkSession, out_root: str) -> DataFrame:
    """``post_id, score, votes`` as of the latest batch that touched each post."""
    path = f"{out_root.rstrip('/')}/totals"
    if not exists(spark, path):
        return spark.createDataFrame([], "post_id bigint, score bigint, votes bigint")
    rows = spark.read.parquet(path)
    latest = rows.groupBy("post_id").agg(
        F.max_by(F.struct("score", "votes"), "batch").alias("_t"))
    return latest.select("post_id", F.coalesce(F.col("_t.score"), F.lit(0)).alias("score"),
                         F.col("_t.votes").alias("votes"))


def stream_post_scores(spark: SparkSession, folder: str, out_root: str) -> DataFrame:
    """Run the stream over everything available, then return the result table."""
    start_post_scores(spark, folder, out_root).awaitTermination()
    return read_post_scores(spark, out_root)
