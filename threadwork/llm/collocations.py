"""Word phrases that occur more often than their parts suggest.

Texts are split at punctuation and line breaks into pieces, and pieces into
words. A phrase can only be frequent if its parts are, so frequent words come
first, then pairs of them, then longer phrases made of frequent pairs.

Frequent words get numbers, and a phrase is counted as the numbers of its words.
So a phrase is never spelled out while it is counted: only those found frequent
are, from the table of words. Word numbers are looked up by 64-bit hashes, which
every task holds for the frequent words (8 bytes each).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadwork.llm.wordscan import TextBlock, Words, find_words, hash_spans, mix, text_blocks
from threadwork.session import materialize

LEAST_COUNT = 100
MOST_WORDS = 5
UNKNOWN = "und"
FILTER_BITS = 26
BLOCK_BYTES = 1 << 21
BUFFER_KEYS = 1 << 21
HELD_ROWS = 1 << 19

# A-Z as a-z, and the signs that end a piece as line breaks.
_READ = np.arange(256, dtype=np.uint8)
_READ[65:91] += 32
_READ[list(b".,;:!?")] = 10


@dataclass
class Phrases:
    """The words of a block, ready to be joined to phrases.

    ``goes_on`` tells for each word whether the next one follows in the same
    piece; ``lang`` is a hash of its text's language.
    """
    block: TextBlock
    words: Words
    hashes: np.ndarray
    goes_on: np.ndarray
    lang: np.ndarray

    def word_keys(self) -> np.ndarray:
        """A key for each word in its language."""
        return mix(self.hashes ^ self.lang)


def _phrases(batch: pa.RecordBatch) -> Iterator[Phrases]:
    """Blocks of phrases of a batch of (lang, text)."""
    langs = batch.column(0).dictionary_encode()
    known = np.array([int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little")
                      for name in langs.dictionary.to_pylist()], dtype=np.uint64)
    codes = langs.indices.to_numpy()
    for raw in text_blocks(batch.column(1), BLOCK_BYTES):
        block = TextBlock(raw.first_row, _READ[raw.data], raw.offsets)
        words = find_words(block)
        if not len(words.starts):
            continue
        breaks = np.cumsum((block.data >= 10) & (block.data <= 13))[words.starts]
        goes_on = np.zeros(len(words.starts), dtype=bool)
        goes_on[:-1] = breaks[1:] == breaks[:-1]
        last = words.row_first[1:] - 1
        goes_on[last[last >= 0]] = False
        row = np.repeat(np.arange(block.rows), np.diff(words.row_first)) + block.first_row
        yield Phrases(block, words, hash_spans(block.data, words.starts, words.ends), goes_on, known[codes[row]])


def _holds(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether keys may be in a bit table; never false for one that is."""
    slot = keys >> np.uint64(64 - FILTER_BITS)
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def _bit_table(keys: DataFrame) -> np.ndarray:
    """A table of fixed size with a bit for the leading bits of each key.

    More keys fill it more; what it then lets by is dropped by the counts.
    """
    slot = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    rows = keys.groupBy(F.shiftright(slot, 6).cast("int").alias("at")).agg(
        F.expr(f"bit_or(shiftleft(1L, cast(shiftrightunsigned(key, {64 - FILTER_BITS}) & 63 as int)))")
        .alias("bits")).toArrow()
    table = np.zeros(1 << (FILTER_BITS - 6), dtype=np.uint64)
    table[rows.column("at").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return table


def _texts_at(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte spans as strings."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    taken = data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(taken))


def _count_words(texts: DataFrame) -> DataFrame:
    """(lang, word, count) of all words; a row with a null word has the number of all words of a language."""
    names = ["lang", "word"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for phrases in _phrases(batch):
                words = phrases.words
                per_row = np.diff(words.row_first)
                rows = np.arange(phrases.block.rows) + phrases.block.first_row
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.nulls(len(rows), pa.string()), pa.array(per_row)],
                    [*names, "count"])
                _, first, counts = np.unique(phrases.word_keys(), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.repeat(rows, per_row)[first])),
                     _texts_at(phrases.block.data, words.starts[first], words.ends[first]), pa.array(counts)],
                    [*names, "count"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add up what the blocks of a task have in common before it moves."""
        held, n_held = [], 0
        for rows in count(batches):
            held.append(rows)
            n_held += rows.num_rows
            if n_held >= HELD_ROWS:
                held = added_up(held)
                n_held = sum(rows.num_rows for rows in held)
                if n_held >= HELD_ROWS // 2:
                    yield from held
                    held, n_held = [], 0
        if held:
            yield from added_up(held)

    def added_up(rows: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        return (pa.Table.from_batches(rows).group_by(names, use_threads=False).aggregate([("count", "sum")])
                .rename_columns([*names, "count"]).to_batches())

    return (texts.mapInArrow(run, "lang string, word string, count bigint")
            .groupBy(*names).agg(F.sum("count").alias("count")))


def _keys_of(words: pa.RecordBatch) -> np.ndarray:
    """The key of each row of (lang, word)."""
    return np.concatenate([np.zeros(0, np.uint64), *(phrases.word_keys() for phrases in _phrases(words))])


def _numbers(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The place of each key in the sorted ``known``, from 1; 0 for other keys."""
    if not len(known):
        return np.zeros(len(keys), dtype=np.int64)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, at + 1, 0)


def _added_up(columns: list[np.ndarray]) -> list[np.ndarray]:
    """The distinct rows of the columns, in order, and how often each occurs."""
    if len(columns) == 1:
        return list(np.unique(columns[0], return_counts=True))
    order = np.lexsort(columns[::-1])
    columns = [column[order] for column in columns]
    new = np.ones(len(order), dtype=bool)
    new[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    first = np.flatnonzero(new)
    return [*(column[first] for column in columns), np.diff(first, append=len(order))]


def _count_phrases(texts: DataFrame, sizes: range, known: np.ndarray, pairs: np.ndarray | None = None) -> DataFrame:
    """Counts of phrases of frequent words and, if given, of pairs that the bit table ``pairs`` holds.

    Columns ``words0``, ``words1`` and so on have the numbers of two words each; 0 stands after the last word.
    """
    names = [f"words{k}" for k in range(sizes.stop // 2)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_held = [], 0

        def rows() -> pa.RecordBatch:
            found = _added_up([np.concatenate(column) for column in zip(*held)])
            return pa.RecordBatch.from_arrays([pa.array(column) for column in found], [*names, "count"])

        for batch in batches:
            for phrases in _phrases(batch):
                numbers = _numbers(known, phrases.word_keys())
                twos = numbers[:-1] << 32 | numbers[1:]
                joined = phrases.goes_on[:-1] & (numbers[:-1] > 0) & (numbers[1:] > 0)
                if pairs is not None:
                    joined &= _holds(pairs, mix(twos.view(np.uint64)))
                at = np.flatnonzero(joined)
                for n in range(2, sizes.stop):
                    if n > 2:  # Goes on from the phrases that are one word shorter.
                        at = at[at + n - 2 < len(joined)]
                        at = at[joined[at + n - 2]]
                    if n in sizes:
                        held.append([twos[at + 2 * k] if 2 * k + 1 < n else
                                     numbers[at + 2 * k] << 32 if 2 * k < n else np.zeros(len(at), np.int64)
                                     for k in range(len(names))])
                        n_held += len(at)
                if n_held >= BUFFER_KEYS:
                    yield rows()
                    held, n_held = [], 0
        if n_held:
            yield rows()

    # Tasks have added up their rows already; doing so again before the shuffle would save little.
    return (texts.mapInArrow(run, ", ".join(f"{name} bigint" for name in [*names, "count"]))
            .repartition(*names).groupBy(*names).agg(F.sum("count").alias("count")))


def _spelled_out(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """(lang, n_words, phrase, count) of phrases given as numbers of ``words``."""
    names = [name for name in phrases.columns if name != "count"]
    numbers = F.array(*(half for name in names for half in (F.shiftright(name, 32), F.col(name).bitwiseAND(0xFFFFFFFF))))
    return (phrases.select("*", F.posexplode(numbers).alias("at", "number")).where("number > 0")
            .join(words, "number").groupBy(*names, "count")
            .agg(F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
            .select("lang", F.size("words").alias("n_words"), F.array_join("words.word", " ").alias("phrase"), "count"))


class Summary:
    """Misra-Gries counters of one partition; summaries of other rows can be merged into it.

    ``counts`` are too low by at most ``error``.
    """

    def __init__(self, capacity: int):
        self.capacity, self.error = capacity, 0
        self.keys, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.keys, at = np.unique(np.concatenate([self.keys, keys]), return_inverse=True)
        totals = np.zeros(len(self.keys), dtype=np.int64)
        np.add.at(totals, at, np.concatenate([self.counts, counts]))
        self.counts = totals
        if len(self.keys) > self.capacity:
            # Taking the largest count that doesn't fit from all leaves at most ``capacity`` of them.
            less = int(np.partition(self.counts, len(self.counts) - self.capacity - 1)[-self.capacity - 1])
            left = self.counts > less
            self.keys, self.counts = self.keys[left], self.counts[left] - less
            self.error += less

    def may_reach(self, least: int) -> np.ndarray:
        """Keys whose true count may be ``least`` or more."""
        return self.keys[self.counts + self.error >= least]


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, most_words: int = MOST_WORDS) -> DataFrame:
    """All phrases of 1 to ``most_words`` words with at least ``least`` occurrences in a language.

    ``docs`` has text and lang. Returns lang, n_words, phrase (words joined by
    a space) and count, which is exact; a row with n_words 0 and a null phrase
    has the number of all words of a language. Overlapping occurrences count.
    A-Z count as a-z. Null texts are empty, a null lang is ``und``. Repeated
    rows count each time. An empty table gives an empty result.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"),
                        F.coalesce("text", F.lit("")).alias("text"))
    words = materialize(_count_words(texts).where(F.col("word").isNull() | (F.col("count") >= least)),
                        "frequent-words")
    found = words.select("lang", F.col("word").isNotNull().cast("int").alias("n_words"),
                         F.col("word").alias("phrase"), "count")
    if most_words < 2:
        return found

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_keys_of(batch).view(np.int64))], ["key"])

    named = words.where("word is not null").select("lang", "word")
    known = np.sort(named.mapInArrow(keyed, "key bigint").toArrow().column("key").to_numpy().view(np.uint64))

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_numbers(known, _keys_of(batch))), *batch.columns],
                                             ["number", "lang", "word"])

    def mixed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array(mix(batch.column(0).to_numpy().view(np.uint64)).view(np.int64))], ["key"])

    named = named.mapInArrow(numbered, "number bigint, lang string, word string")
    pairs = materialize(_count_phrases(texts, range(2, 3), known).where(F.col("count") >= least), "frequent-pairs")
    found = found.unionByName(_spelled_out(pairs, named))
    if most_words > 2:
        table = _bit_table(pairs.select("words0").mapInArrow(mixed, "key bigint"))
        longer = _count_phrases(texts, range(3, most_words + 1), known, table).where(F.col("count") >= least)
        found = found.unionByName(_spelled_out(longer, named))
    return found


def _part(words: str, first: int | str, count: str) -> F.Column:
    return F.expr(f"array_join(slice({words}, {first}, {count}), ' ')")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, most_words: int = MOST_WORDS,
                 held_percent: int = 100, top: int | None = None) -> DataFrame:
    """Frequent phrases of two words or more, the most surprising ones first.

    A phrase of count ``a`` is cut where its parts, of counts ``l`` and ``r``,
    explain it best; ``score`` is 1000 * a * n / (l * r) without fraction, with
    ``n`` words in the language. A phrase is left out if a longer one that
    holds it has at least ``held_percent`` percent of its count.

    Returns lang, rank, phrase, a, l, r, n and score, per language ranked by
    score, a and phrase; ``top`` limits the ranks. Odd rows count as in
    :func:`frequent_phrases`.
    """
    found = materialize(frequent_phrases(docs, least, most_words), "phrase-counts")
    sizes = found.where("n_words = 0").select("lang", F.col("count").alias("n"))
    phrases = found.where("n_words > 1").select("lang", "phrase", "n_words", F.col("count").alias("a"),
                                                F.split("phrase", " ").alias("words"))
    parts = found.where("n_words > 0")
    left = parts.select("lang", F.col("phrase").alias("first_part"), F.col("count").alias("l"))
    right = parts.select("lang", F.col("phrase").alias("last_part"), F.col("count").alias("r"))
    wide = "decimal(19,0)"
    score = (F.lit(1000).cast("decimal(4,0)") * F.col("a").cast("decimal(15,0)") * F.col("n").cast(wide)).alias("over")
    scored = (phrases.withColumn("k", F.explode(F.expr("sequence(1, n_words - 1)")))
              .withColumn("first_part", _part("words", 1, "k"))
              .withColumn("last_part", _part("words", "k + 1", "n_words - k"))
              .join(left, ["lang", "first_part"]).join(right, ["lang", "last_part"]).join(sizes, "lang")
              .withColumn("over", score).withColumn("under", F.col("l").cast(wide) * F.col("r").cast(wide))
              .withColumn("score", F.expr("over div under"))
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inside = (phrases.where("n_words > 2")
              .withColumn("size", F.explode(F.expr("sequence(2, n_words - 1)")))
              .withColumn("at", F.explode(F.expr("sequence(1, n_words - size + 1)")))
              .select("lang", _part("words", "at", "size").alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    left_over = scored.join(inside, ["lang", "phrase"], "left").where(
        F.coalesce(F.col("longer") * 100 < F.col("a") * held_percent, F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = left_over.withColumn("rank", F.row_number().over(order))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", F.col("cut.l").alias("l"),
                         F.col("cut.r").alias("r"), "n", F.col("cut.score").cast("bigint").alias("score"))
