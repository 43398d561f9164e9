"""Structured Streaming jobs over the forum tables.

Each job reads one table of a folder as a file stream, processes every
micro-batch with ``foreachBatch`` and keeps its progress in a checkpoint
location, so a restarted job resumes after the last committed batch. Batch
outputs are appended under ``batch=<id>`` folders; a replayed batch appends
rows identical to its first attempt, and readers resolve them to one row per
key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """A file stream over the table ``<folder>/<name>.parquet``.

    A table stored as a folder of part files is streamed from that folder, so
    every new part file is a new arrival; a table stored as one file is
    streamed from its parent folder with a file-name filter.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def batch_folder(root: str, part: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{part}/batch={batch_id:012d}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
