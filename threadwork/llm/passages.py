"""Passages that repeat across documents, found by sorting sparse suffixes.

Of all positions of a text, only those are kept whose following words have the
least hash of their neighbourhood. Equal passages keep the same positions, and
any passage of ``least_words`` words keeps at least one. The kept suffixes are
sorted by the hash of their first words, over range partitions, and each is
compared with its neighbours, also across partition edges: equal suffixes of
different texts are a match. A match is extended word by word to both sides:
every run of ``least_words`` words around the position is looked up in all
documents, and runs that overlap are one passage.

Texts that are exact copies are searched once; each later copy is one passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadwork.llm.wordscan import TextBlock, Words, find_words, hash_runs, hash_spans, text_blocks
from threadwork.session import materialize

LEAST_WORDS = 50
SUFFIX_WORDS = 16
_TOP = np.uint64(0xFFFFFFFFFFFFFFFF)


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of ``values[i:i + width]`` for every full stretch."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def _kept_positions(hashes: np.ndarray, row: np.ndarray, width: int) -> np.ndarray:
    """Indexes of hashes that are the least of some ``width`` neighbours in their row."""
    if not len(hashes):
        return np.zeros(0, dtype=np.int64)
    # Padding between rows keeps neighbourhoods from reaching over.
    place = np.arange(len(hashes)) + (row - row[0] + 1) * width
    padded = np.full(int(place[-1]) + width + 1, _TOP, dtype=np.uint64)
    padded[place] = hashes
    least = _slide(padded, width, np.minimum)
    least[least == _TOP] = 0
    highest = _slide(np.concatenate([np.zeros(width - 1, np.uint64), least]), width, np.maximum)
    return np.flatnonzero(highest[place] == hashes)


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), values)


def _word_hashes(block: TextBlock) -> tuple[Words, np.ndarray]:
    words = find_words(block)
    return words, hash_spans(block.data, words.starts, words.ends)


def _suffixes(docs: DataFrame, least_words: int, suffix_words: int) -> DataFrame:
    """Per document its number of words and the hashes and positions of its kept suffixes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(2)):
                words, hashes = _word_hashes(block)
                runs, at = hash_runs(hashes, words.row_first, suffix_words, short_rows=False)
                row = np.searchsorted(words.row_first, at, side="right") - 1
                kept = _kept_positions(runs, row, least_words - suffix_words + 1)
                places = (at - words.row_first[row])[kept].astype(np.int32)
                counts = np.bincount(row[kept], minlength=block.rows)
                own = batch.slice(block.first_row, block.rows)
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), own.column(1), pa.array(np.diff(words.row_first)),
                     _lists(runs[kept].view(np.int64), counts), _lists(places, counts)],
                    ["doc_id", "text_key", "n_words", "suffixes", "places"])

    return docs.select("doc_id", "text_key", "text").mapInArrow(
        run, "doc_id bigint, text_key bigint, n_words bigint, suffixes array<bigint>, places array<int>")


def _shared_suffixes(suffixes: DataFrame) -> DataFrame:
    """Suffixes that two texts or more have, from their neighbours in sorted order.

    ``suffixes`` has suffix, text_key and doc_id. All three deal the rows, so a
    very common suffix, and one of a text with many copies, is spread over
    partitions. Each partition also returns its first and last suffix, and
    those that different texts have on both sides of an edge are shared.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        first = last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            suffix, text = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            if last is not None:
                suffix, text = np.append(last[0], suffix), np.append(last[1], text)
            first = (suffix[0], text[0]) if first is None else first
            last = suffix[-1], text[-1]
            found = np.unique(suffix[1:][(suffix[1:] == suffix[:-1]) & (text[1:] != text[:-1])])
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.nulls(len(found), pa.int64()),
                                              pa.nulls(len(found), pa.int32())], ["suffix", "edge_text", "part"])
        if first is not None:
            edges = np.array([first, last], dtype=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(edges[:, 0]), pa.array(edges[:, 1]),
                                              pa.array([part, part], pa.int32())], ["suffix", "edge_text", "part"])

    ranged = suffixes.repartitionByRange("suffix", "text_key", "doc_id").sortWithinPartitions("suffix", "text_key")
    found = materialize(ranged.mapInArrow(run, "suffix bigint, edge_text bigint, part int"), "suffix-neighbours")
    # Two rows for each partition.
    across = (found.where("part is not null").groupBy("suffix")
              .agg(F.min("edge_text").alias("a"), F.max("edge_text").alias("b")).where("a <> b"))
    return found.where("part is null").select("suffix").union(across.select("suffix")).distinct()


def _runs_around(docs: DataFrame, least_words: int, suffix_words: int) -> DataFrame:
    """Every run of ``least_words`` words that holds one of the given ``places``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(2)):
                words, hashes = _word_hashes(block)
                given = batch.column(3).slice(block.first_row, block.rows)
                places = given.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                row = np.repeat(np.arange(block.rows), given.value_lengths().to_numpy(zero_copy_only=False))
                first, end = words.row_first[row], words.row_first[row + 1]
                place = first + places
                edges = np.zeros(len(hashes) + 1, dtype=np.int64)
                np.add.at(edges, np.maximum(first, place + suffix_words - least_words), 1)
                np.add.at(edges, np.minimum(place, end - least_words) + 1, -1)
                wanted = np.cumsum(edges) > 0
                runs, at = hash_runs(hashes, words.row_first, least_words, short_rows=False)
                keep = wanted[at]
                runs, at = runs[keep], at[keep]
                row = np.searchsorted(words.row_first, at, side="right") - 1
                owner = pa.array(row + block.first_row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(owner), batch.column(1).take(owner),
                     pa.array((at - words.row_first[row]).astype(np.int32)),
                     pa.array(runs.view(np.int64))], ["doc_id", "text_key", "start", "run"])

    return docs.select("doc_id", "text_key", "text", "places").mapInArrow(
        run, "doc_id bigint, text_key bigint, start int, run bigint")


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text_key", F.xxhash64("text"))


def _free_names(docs: DataFrame, *names: str) -> list[str]:
    """The names, each after more underscores than begin any column of ``docs``."""
    longest = max((len(c) - len(c.lstrip("_")) for c in docs.columns), default=0)
    return ["_" * (longest + 1) + name for name in names]


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS,
                      suffix_words: int = SUFFIX_WORDS) -> DataFrame:
    """All passages of ``least_words`` words or more that an earlier document has too.

    Returns doc_id, text_key (a hash of the text), start_word, n_words and
    first_doc_id, the least id of a document that shares words of the passage.
    The document with the least id keeps a passage and is not listed for it.
    Repetition inside one document does not count. Words are compared as
    written, whatever white space lies between them.

    Rows with a null id, and null, empty or short texts, have no passages.
    Repeated rows count as one document. Other columns are ignored.
    """
    known = _keyed(docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
                   .select("doc_id", "text"))
    texts = materialize(_suffixes(known, least_words, suffix_words).where(F.col("n_words") >= least_words),
                        "kept-suffixes")
    leaders = texts.groupBy("text_key").agg(F.min("doc_id").alias("leader"))
    each = (texts.select("doc_id", "text_key", F.explode(F.arrays_zip("suffixes", "places")).alias("s"))
            .select("doc_id", "text_key", F.col("s.suffixes").alias("suffix"), F.col("s.places").alias("place")))
    # Written out, so that the join reads both sides anew and a very common suffix can be split.
    once = texts.select(F.explode(F.array_distinct("suffixes")).alias("suffix"), "text_key", "doc_id")
    shared = materialize(_shared_suffixes(once), "shared-suffixes")
    places = (each.join(shared, "suffix").groupBy("doc_id", "text_key")
              .agg(F.collect_set("place").alias("places")))
    searched = places.join(leaders, "text_key").where("doc_id = leader").drop("leader")
    runs = materialize(_runs_around(known.join(searched, ["doc_id", "text_key"]), least_words,
                                    suffix_words), "passage-runs")
    first = materialize(runs.groupBy("run").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"))
                        .where("first_doc_id < last").drop("last"), "repeated-runs")
    hits = runs.join(first, "run").where("doc_id > first_doc_id")
    by_start = Window.partitionBy("doc_id", "text_key").orderBy("start")
    apart = F.col("start") > F.coalesce(F.lag("start").over(by_start), F.lit(-1 << 30)) + least_words
    passages = (hits.withColumn("apart", apart.cast("int"))
                .withColumn("passage", F.sum("apart").over(by_start))
                .groupBy("doc_id", "text_key", "passage")
                .agg(F.min("start").cast("bigint").alias("start_word"),
                     (F.max("start") - F.min("start") + least_words).cast("bigint").alias("n_words"),
                     F.min("first_doc_id").alias("first_doc_id")))
    copies = (texts.select("doc_id", "text_key", "n_words").distinct().join(leaders, "text_key")
              .where("doc_id > leader"))
    columns = ["doc_id", "text_key", "start_word", "n_words", "first_doc_id"]
    return passages.select(*columns).unionByName(copies.select(
        "doc_id", "text_key", F.lit(0).cast("bigint").alias("start_word"), "n_words",
        F.col("leader").alias("first_doc_id")))


def _without(text: str, cuts: list[tuple[int, int]]) -> str:
    """The text without the given stretches of words (first word, number of words)."""
    words = list(re.finditer(r"[^\x20\x09-\x0D]+", text))
    kept, at = [], 0
    for first, count in sorted(cuts):
        kept.append(text[at:words[first].start()])
        after = first + count
        at = words[after].start() if after < len(words) else len(text)
    return "".join(kept) + text[at:]


def cut_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """The documents without the words of their passages, columns unchanged.

    ``passages`` is a result of :func:`repeated_passages` for the same
    documents. ``n_chars``, if there, is counted anew for changed texts. A
    document of which nothing is left is dropped; one that was blank before
    stays. Rows without passages, null ids included, stay as they are.
    """
    columns = docs.columns
    key, stretches = _free_names(docs, "key", "cuts")
    cuts = passages.groupBy("doc_id", F.col("text_key").alias(key)).agg(
        F.collect_list(F.struct("start_word", "n_words")).alias(stretches))

    @F.pandas_udf("string")
    def shorten(texts: pd.Series, cuts: pd.Series) -> pd.Series:
        return pd.Series([None if c is None else _without(t, [(x["start_word"], x["n_words"]) for x in c])
                          for t, c in zip(texts, cuts)], dtype=object)

    # Only texts with passages are sent to Python.
    shortened = shorten(F.when(F.col(stretches).isNotNull(), F.col("text")), stretches)
    joined = (docs.withColumn(key, F.xxhash64("text")).join(cuts, ["doc_id", key], "left")
              .withColumn("text", F.coalesce(shortened, "text"))
              .where(F.col(stretches).isNull() | (F.trim("text") != "")))
    if "n_chars" in columns:
        joined = joined.withColumn("n_chars", F.when(F.col(stretches).isNull(), F.col("n_chars"))
                                   .otherwise(F.length("text").cast("bigint")))
    return joined.select(*columns)
