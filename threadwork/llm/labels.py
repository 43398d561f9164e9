"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """doc_id, text and label of about ``rows`` labelled documents, or all if there are fewer.

    ``labels`` has doc_id and label. Ids are picked by hash, so reruns pick the
    same ones. The picked ids are few, so they are sent to the documents
    instead of moving texts. Null ids and labels are left out; a null text
    counts as empty.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("label").isNotNull())
             .select("doc_id", F.col("label").cast("int").alias("label")).distinct())
    parts = 1 << 20
    total = known.count()
    picked = known if total <= rows else known.where(
        F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(parts)) < int(parts * rows / total))
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(picked), "doc_id")
