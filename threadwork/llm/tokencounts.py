"""Count the tokens of every document in flat, unindexed token files.

A token file is one stream of fixed-width little-endian token ids in which an
end-of-document id closes each document. Files of any size are read in Spark's
ordinary file splits, here called blocks. Each block is searched for the end
id in one vectorised pass, without knowing where in the file it begins. Adding
up the block lengths then gives every block's position, which tells real end
ids from accidental ones that lie across two tokens, and carries documents
over block boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadwork.session import materialize


def _search(batches: Iterator[pa.RecordBatch], end: bytes, cut: bytes, label_bytes: int) -> Iterator[pa.RecordBatch]:
    """Document starts in each block, as (file, block, at, label), and one row (.., size) per piece.

    Rows are the bytes between two ``cut`` bytes. Neither the end id nor a
    label has such a byte, so no start is torn apart.
    """
    current, position = None, 0
    for batch in batches:
        files, blocks = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        values = batch.column(2).to_pylist()
        changes = np.flatnonzero((np.diff(files) != 0) | (np.diff(blocks) != 0)) + 1
        edges = [0, *changes.tolist(), len(values)] if values else [0]
        for a, b in zip(edges, edges[1:]):
            key = int(files[a]), int(blocks[a])
            if key != current:
                current, position = key, 0
            piece = cut.join(values[a:b]) + cut
            data = np.frombuffer(piece, dtype=np.uint8)
            found = np.flatnonzero(data[:len(data) - len(end) + 1] == end[0])
            for k in range(1, len(end)):
                found = found[data[found + k] == end[k]]
            starts = found + len(end)
            if key[1] == 0 and position == 0:
                starts = np.concatenate([[0], starts])
            n = len(starts) + 1
            labels = [piece[s:s + label_bytes] for s in starts.tolist()] + [None]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, key[0])), pa.array(np.full(n, key[1])),
                 pa.array([*(starts + position).tolist(), None], pa.int64()), pa.array(labels, pa.binary()),
                 pa.array([None] * (n - 1) + [len(piece)], pa.int64())],
                ["file", "block", "at", "label", "size"])
            position += len(piece)


def document_token_counts(spark: SparkSession, path: str, end_id: int, token_bytes: int = 2,
                          label_tokens: int = 0) -> DataFrame:
    """One row per document of the token files under ``path``.

    Returns file, first_token (its place in the file), n_tokens without the
    end id, ended (false for tokens after a file's last end id) and label: the
    bytes of the document's first ``label_tokens`` tokens, which n_tokens
    leaves out. Labels must not contain the byte 10. Empty documents have 0
    tokens, empty files no documents.
    """
    end = int(end_id).to_bytes(token_bytes, "little")
    cut = next(c for c in "\n\t\v\f" if ord(c) not in end)
    lines = spark.read.option("lineSep", cut).text(path).select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary").alias("value"))
    found = materialize(lines.mapInArrow(
        lambda batches: _search(batches, end, cut.encode(), label_tokens * token_bytes),
        "file bigint, block bigint, at bigint, label binary, size bigint"), "document-starts")
    names = spark.read.format("binaryFile").load(path).select(
        F.xxhash64("path").alias("file"), F.col("path").alias("name"), F.col("length").alias("file_size"))
    in_file = Window.partitionBy("file").orderBy("block")
    blocks = (found.where("size is not null").groupBy("file", "block").agg(F.sum("size").alias("size"))
              .join(names, "file")
              .withColumn("before", F.sum("size").over(in_file) - F.col("size"))
              # Spark's reader drops a leading byte order mark of three bytes, if the first ids look like one.
              .withColumn("skipped", F.when(F.col("file_size") - F.sum("size").over(Window.partitionBy("file")) >= 2, 3)
                          .otherwise(0)))
    placed = (found.where("at is not null").join(blocks, ["file", "block"])
              .withColumn("start", F.when((F.col("block") == 0) & (F.col("at") == 0), F.lit(0))
                          .otherwise(F.col("before") + F.col("skipped") + F.col("at")))
              .where(F.col("start") % token_bytes == 0)
              .select("file", "name", "file_size", "block", "start", "label"))
    # The next start is in the same block, or the first one of the blocks after it.
    firsts = placed.groupBy("file", "block").agg(F.min("start").alias("first"))
    carried = firsts.withColumn("next_block_start", F.lead("first").over(in_file)).drop("first")
    following = F.lead("start").over(Window.partitionBy("file", "block").orderBy("start"))
    after = F.coalesce("following", "next_block_start")
    size = F.coalesce(after - token_bytes, "file_size") - F.col("start")
    return (placed.withColumn("following", following).join(carried, ["file", "block"])
            .where(after.isNotNull() | (F.col("start") < F.col("file_size")))
            .select(F.col("name").alias("file"), F.expr(f"start div {token_bytes}").alias("first_token"),
                    (F.floor(size / token_bytes) - label_tokens).alias("n_tokens"),
                    after.isNotNull().alias("ended"), "label"))
