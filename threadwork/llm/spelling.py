"""Group words that differ by one character with their most common spelling.

Every word is marked with a terminator and turned around at every character.
Words that differ in one character are equal in a rotation that begins after
it, up to that character, which comes last. Skipping this last character makes
equal prefixes of all spellings with another one there, or none. Sorted by
that prefix they are neighbours, and one scan over each group gives every word
its number of near words and the most common of them. A group holds at most
one word for each character of the alphabet, and no pairs are made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadwork.functions.keys import assign_dense_ids
from threadwork.llm.wordscan import TextBlock, Words, hash_spans, lower_ascii, text_blocks
from threadwork.session import materialize

LEAST_LETTERS = 5
LEAST_COUNT = 3
BLOCK_BYTES = 1 << 22
#: Longer prefixes are compared by digest, so that a word's rotations take room in proportion to its length.
LONG_PREFIX = 60
#: Marks the end of a word in its rotations; no word may have it.
TERMINATOR = "\\u0000"

_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True


def find_runs(block: TextBlock) -> Words:
    """Maximal runs of the letters A-Z, a-z and U+00C0 to U+00FF.

    In UTF-8 the last ones are the byte C3 and a byte from 80 on, which never
    begins a character.
    """
    data = block.data
    inside = np.zeros(len(data) + 2, dtype=bool)
    accented = np.flatnonzero(data[:-1] == 0xC3)
    inside[1:-1] = _LETTER[data]
    inside[accented + 1] = inside[accented + 2] = True
    begins = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    cuts = block.offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[cuts + 1]
    closes[cuts - 1] = inside[cuts]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, block.offsets))


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): how often each run of letters occurs in column text, A-Z as a-z.

    Whole texts are read; null and empty texts have no words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0), BLOCK_BYTES):
                words = find_runs(block)
                data = lower_ascii(block.data)
                _, first, n = np.unique(hash_spans(data, words.starts, words.ends), return_index=True,
                                        return_counts=True)
                starts, sizes = words.starts[first], (words.ends - words.starts)[first]
                offsets = np.concatenate([[0], np.cumsum(sizes)])
                taken = data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
                yield pa.RecordBatch.from_arrays(
                    [pa.StringArray.from_buffers(len(n), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(taken)),
                     pa.array(n)], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _rotations(words: DataFrame) -> DataFrame:
    """(prefix, whole, shortens, id, n): the rotations of each word.

    A ``whole`` rotation begins at any place and has all characters. The
    others lack the character before the place they begin at. Leaving it out
    shortens the word; among equal neighbours only the first one counts, as all
    give the same shorter word.
    """
    places = words.withColumn("at", F.explode(F.sequence(F.lit(0), F.length("word"))))
    whole = f"concat(substring(word, at + 1), '{TERMINATOR}', substring(word, 1, at))"
    skipped = f"concat(substring(word, at + 1), '{TERMINATOR}', substring(word, 1, at - 1))"
    forms = places.select("id", "n", F.explode(F.array(
        F.struct(F.expr(whole).alias("prefix"), F.lit(True).alias("whole"), F.lit(False).alias("shortens")),
        F.when(F.col("at") > 0, F.struct(
            F.expr(skipped).alias("prefix"), F.lit(False).alias("whole"),
            F.expr("at = 1 or substring(word, at, 1) <> substring(word, at - 1, 1)").alias("shortens"))))).alias("form"))
    prefix = F.when(F.length("form.prefix") > LONG_PREFIX, F.sha2("form.prefix", 256)).otherwise(F.col("form.prefix"))
    return forms.where("form is not null").select(prefix.alias("prefix"), "form.whole", "form.shortens", "id", "n")


def near_words(words: DataFrame) -> DataFrame:
    """Per word (id, word, n) with near words: their number ``n_near`` and the best one.

    Two words are near if one inserted, deleted or replaced character makes
    them equal. ``best`` (less, id) is the near word with the largest n, and of
    those the one with the smallest id; ``less`` is n below zero.
    """
    group = Window.partitionBy("prefix")
    same = Window.partitionBy("prefix", "whole")
    own = F.struct((-F.col("n")).alias("less"), "id")
    scanned = (_rotations(words).withColumn("own", own)
               .withColumn("place", F.row_number().over(same.orderBy("own")))
               .withColumn("next", F.lead("own").over(same.orderBy("own")))
               .withColumn("top", F.min("own").over(same))
               .withColumn("others", F.count("*").over(same) - 1)
               .withColumn("shorter", F.min(F.when(F.col("whole"), F.col("own"))).over(group))
               .withColumn("longer", F.min(F.when(F.col("shortens"), F.col("own"))).over(group))
               .withColumn("n_longer", F.count(F.when(F.col("shortens"), 1)).over(group)))
    replaced = F.when(F.col("place") > 1, F.col("top")).otherwise(F.col("next"))
    met = scanned.select(
        "id",
        F.when(F.col("whole"), F.col("n_longer"))
        .otherwise(F.col("others") + (F.col("shortens") & F.col("shorter").isNotNull()).cast("int")).alias("n_near"),
        F.when(F.col("whole"), F.col("longer"))
        .when(F.col("shortens"), F.least(replaced, "shorter")).otherwise(replaced).alias("best"))
    return (met.where("n_near > 0").groupBy("id")
            .agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best")))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``form`` from word to word ends.

    Each round doubles the steps that are followed. Forms become more common
    at every step, so they never lead back.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = materialize(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")), "spelling-roots")


def spelling_variants(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT,
                      times: int = 2) -> DataFrame:
    """Each word's more common spelling, if there is one.

    ``words`` has word and n, its number of occurrences; rows of one word are
    added up and other columns ignored. Words under ``least_letters``
    characters or ``least_count`` occurrences, and null ones, are left out.

    Returns word, n, n_near (how many words are near, see :func:`near_words`),
    form, form_n and root. The form is the most common near word if it is at
    least ``times`` as common (2 or more), else null. The root is reached by
    following forms to the last one; a word without form is its own root.
    """
    counted = (words.where(F.length("word") >= least_letters).groupBy("word")
               .agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))
    known = materialize(assign_dense_ids(counted, ["word"]), "spelling-words")
    best = -F.col("best.less")
    names = known.select(F.col("id").alias("form_id"), F.col("word").alias("form"))
    found = materialize(
        known.join(near_words(known), "id", "left")
        .withColumn("form_n", F.when(best >= F.col("n") * max(times, 2), best))
        # Words without a form look for an id that no word has, each for another one.
        .withColumn("form_id", F.when(F.col("form_n").isNotNull(), F.col("best.id")).otherwise(-F.col("id")))
        .join(names, "form_id", "left")
        .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form", "form_n"),
        "spelling-forms")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
