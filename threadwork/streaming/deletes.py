"""Carrying out delete requests as they arrive.

Each micro-batch applies its requests to the newest published version of the
forum tables and publishes the result, with the batch's change log, as the
next version of a :class:`TableStore`; files without an affected row are
carried over by reference. A batch replayed
after a stop meets tables that already hold its effect, so it changes
nothing more. The overall change log is the union of the versions' logs,
one row per ``(table_name, id)``; a row that was cleared and later removed is
reported as removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadwork import schema as S
from threadwork.operators.deletes import CLEARED, ENTITIES, REMOVED, change_store, plan_deletes
from threadwork.sources.store import TableStore, open_forum_store
from threadwork.streaming import table_stream

LOG = "changes"


def start_delete_requests(spark: SparkSession, folder: str, base: S.Forum, out_root: str,
                          available_now: bool = True, files_per_batch: int = 100):
    """Start the stream over ``delete_requests``; returns the ``StreamingQuery``.

    The store starts from a copy of ``base``. Each batch rewrites only files
    that hold a row it changes.
    """
    store = open_forum_store(spark, f"{out_root.rstrip('/')}/tables", base)
    requests = table_stream(spark, folder, "delete_requests", S.DELETE_REQUESTS, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        known = batch.where(F.col("entity").isin(*ENTITIES))
        present = {r.entity for r in known.select("entity").distinct().collect()}
        kinds = tuple(e for e in ENTITIES if e in present)
        change_store(store, plan_deletes(store.read_forum(), batch, kinds).changes, meta={"batch_id": batch_id})

    writer = (requests.writeStream.foreachBatch(handle)
              .option("checkpointLocation", f"{out_root.rstrip('/')}/_progress"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_change_log(spark: SparkSession, out_root: str) -> DataFrame:
    """One row per affected ``(table_name, id)`` over all published batches."""
    store = TableStore(spark, f"{out_root.rstrip('/')}/tables")
    paths = sorted({path for v in store.committed() if store.has(LOG, v)
                    for path in store.table_paths(LOG, v)})
    if not paths:
        return spark.createDataFrame([], "table_name string, id bigint, change string")
    logs = spark.read.parquet(*paths)
    return (logs.groupBy("table_name", "id")
            .agg(F.max((F.col("change") == REMOVED).cast("int")).alias("_gone"))
            .select("table_name", "id",
                    F.when(F.col("_gone") == 1, F.lit(REMOVED)).otherwise(F.lit(CLEARED))
                    .alias("change")))


def stream_delete_requests(spark: SparkSession, folder: str, base: S.Forum,
                           out_root: str) -> DataFrame:
    start_delete_requests(spark, folder, base, out_root).awaitTermination()
    return read_change_log(spark, out_root)
