"""Runnable jobs of the corpus operators: ``job(spark, folder)`` returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadwork.llm import (collocations, decontaminate, licenses, mixing, passages, quality, simhash, toxicity,
                            warc)
from threadwork.session import materialize, scratch_path
from threadwork.sources.tables import table_path


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    found = simhash.near_duplicate_groups(docs, shingle_words=3, max_distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                        "component_id")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a weighted mix of all sources takes."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    sized = materialize(docs.select("doc_id", "source", mixing.word_count("text").alias("size")),
                        "document-sizes")
    return mixing.mix_sources(sized).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def _held_out(parts: int, kept_out: int) -> Column:
    """Whether a document is kept out of fitting, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == kept_out,
                      F.lit(False))


def training_labels(spark: SparkSession, folder: str, column: str, parts: int, kept_out: int) -> DataFrame:
    """(doc_id, label) of the documents that a classifier may learn from."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    return labels.where(~_held_out(parts, kept_out)).select("doc_id", F.col(column).alias("label"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is kept out to test with."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    model = quality.fit_quality(docs, training_labels(spark, folder, "quality", 5, 0))
    return (quality.score_quality(docs.select("doc_id", "text"), model)
            .select("doc_id", _held_out(5, 0).alias("held_out"), "score",
                    (F.col("score") >= 0.3).cast("int").alias("predicted")))


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return passages.repeated_passages(docs, least_words=50).select(
        "doc_id", "start_word", "n_words", "first_doc_id")


def documents_with_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, verbatim or with other values."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    items = spark.read.parquet(table_path(folder, "benchmark"))
    return decontaminate.contaminated_documents(docs, items).select(
        "doc_id", "item_id", "matched_words", "item_words", "verbatim")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence texts and notices found in documents."""
    return licenses.find_licenses(spark.read.parquet(table_path(folder, "documents")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a third of the labels is kept out to test with."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    model = toxicity.fit_toxicity(docs, training_labels(spark, folder, "toxic", 3, 1))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", _held_out(3, 1).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 most surprising phrases of every language."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return collocations.collocations(docs, top=2000)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as archives, read these back, and list how each page is stored."""
    root = scratch_path(spark, "archives")
    warc.write_archives(spark.read.parquet(table_path(folder, "pages")), root)
    return warc.read_archives(spark, root, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
