"""Corpus preparation: from raw documents to a weighted training mix.

``run(spark, folder)`` applies the stages to ``documents`` in order. Each
stage's result is written to the checkpoint folder and read again, so a lost
executor costs at most the work of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadwork.llm import decontaminate, mixing, passages, quality, simhash
from threadwork.llm.jobs import training_labels
from threadwork.session import materialize
from threadwork.sources.tables import table_path

LEAST_QUALITY = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, training_labels(spark, folder, "quality", 5, 0))
    score = "_" + max(docs.columns, key=len)  # a name that no column has
    return quality.score_quality(docs, model, score).where(F.col(score) >= LEAST_QUALITY).drop(score)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of each group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has too."""
    return passages.cut_passages(docs, passages.repeated_passages(docs, least_words=50))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(table_path(folder, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and sample documents so that sources meet their target weights.

    Adds size, source_size, target, taken and copy; columns of these names are replaced.
    """
    sized = docs.withColumn("size", mixing.word_count("text"))
    return mixing.repeat_documents(mixing.mix_sources(sized))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_documents),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The mixed corpus made from ``<folder>/documents.parquet``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
