"""Find benchmark questions in documents, also with other numbers and names.

Texts are read as templates: numbers, units and names become typed
placeholders. Windows of template words, and of plain words for verbatim
copies, are hashed and joined between the benchmark and the documents. What
agrees in the same order is added up, and the values in the placeholders are
compared: a re-used question gives each value one other value throughout,
while unrelated texts of a like shape do not.
"""

from __future__ import annotations

from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadwork.llm.wordscan import (BASE, TextBlock, find_words, hash_runs, hash_spans, lower_ascii, mix,
                                     text_blocks)
from threadwork.session import materialize

WINDOW_WORDS = 8
LEAST_WORDS = 4
ENOUGH_WORDS = 13
FILTER_BITS = 24
#: Words by which a changed value may move what follows it.
MOST_MOVED = 8
#: Documents are not folded around placeholders of more words.
LONG_PLACEHOLDER = 16

#: Words read as units when they follow a number.
UNITS = ("mm cm m km inch inches ft foot feet yard yards mile miles mg g kg ton tons tonnes lb lbs oz "
         "ounces pounds ml l liter liters litre litres gallon gallons s sec second seconds min minute "
         "minutes h hour hours day days week weeks month months year years dollar dollars euro euros "
         "cent cents percent degrees mph kmh km/h m/s watts volts").split()

NUMBER, UNIT, NAME = (np.uint64(k) for k in (0xA1, 0xA2, 0xA3))

_EDGE = np.zeros(256, dtype=bool)
_EDGE[list(b".,;:!?'\"()[]{}*_")] = True
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[48:58] = True
_SENTENCE_END = np.zeros(256, dtype=bool)
_SENTENCE_END[list(b".!?:")] = True


def _hash_words(words: list[str]) -> np.ndarray:
    data = np.frombuffer("".join(words).encode(), dtype=np.uint8)
    ends = np.cumsum([len(w.encode()) for w in words])
    return hash_spans(data, ends - [len(w.encode()) for w in words], ends)


_UNIT_HASHES = np.sort(_hash_words(UNITS))


@dataclass
class Reading:
    """One way to read the words of a block: placeholders and literal words in order.

    ``template`` has a hash per entry and ``value`` that of a placeholder's
    words, 0 for literal words. The lowest bit of a value tells that it may be
    no name but the first word of a sentence. ``first`` has each entry's first
    word and then the number of words, ``row_first`` the first entry of each row.
    Windows without an entry that is ``own`` are the same in an earlier reading.
    """
    template: np.ndarray
    value: np.ndarray
    first: np.ndarray
    row_first: np.ndarray
    own: np.ndarray


def readings(block: TextBlock) -> tuple[list[Reading], np.ndarray, np.ndarray]:
    """The plain words, and two readings as templates; the first word of each row; and a code per word.

    Stretches with equal codes read alike in every way.

    A word with a leading digit (after signs such as $) is a number; a unit is
    a known word after a number; a name is a capitalised word. One that begins
    a sentence or line is a literal word in the second reading and a name in
    the third. Neighbouring names, or numbers, without a sign between them are
    one placeholder. Letter case and punctuation around a word do not count.
    """
    words = find_words(block)
    starts, ends = words.starts.copy(), words.ends.copy()
    if not len(starts):
        return [], words.row_first, np.zeros(0, np.uint64)
    data = block.data
    for _ in range(3):
        starts += (starts < ends) & _EDGE[data[starts]]
        ends -= (starts < ends) & _EDGE[data[ends - 1]]
        starts = np.minimum(starts, len(data) - 1)
    ends = np.maximum(starts, ends)
    plain = hash_spans(lower_ascii(data), starts, ends)
    head = data[starts]
    signed = ((head == ord("$")) | (head == ord("-")) | (head == ord("+"))) & (ends - starts > 1)
    number = _DIGIT[np.where(signed, data[np.minimum(starts + 1, len(data) - 1)], head)] & (ends > starts)
    begins = np.zeros(len(number), dtype=bool)
    begins[words.row_first[:-1][np.diff(words.row_first) > 0]] = True
    after_number = np.zeros(len(number), dtype=bool)
    after_number[1:] = number[:-1] & ~begins[1:]
    unit = after_number & ~number & np.isin(plain, _UNIT_HASHES)
    opens = begins.copy()
    opens[1:] |= _SENTENCE_END[data[words.ends[:-1] - 1]] | (data[words.starts[1:] - 1] == 10)
    joined = ~begins & (starts == words.starts)
    joined[1:] &= ends[:-1] == words.ends[:-1]
    capital = (head >= 65) & (head <= 90) & (ends > starts) & ~number & ~unit
    even = plain & ~np.uint64(1)

    def read(name: np.ndarray, unsure: np.ndarray) -> Reading:
        template = np.select([number, unit, name], [NUMBER, UNIT, NAME], plain)
        follows = np.zeros(len(name), dtype=bool)
        follows[1:] = joined[1:] & ((name[1:] & name[:-1]) | (number[1:] & number[:-1]))
        first = np.flatnonzero(~follows)
        held = number | unit | name
        value = np.add.reduceat(np.where(held, even, np.uint64(0)), first)
        doubt = np.logical_or.reduceat(unsure, first)
        return Reading(template[first], value | doubt, np.append(first, len(name)),
                       np.searchsorted(first, words.row_first), doubt if name is capital else value != 0)

    inner = read(capital & ~opens, np.zeros(len(number), dtype=bool))
    every = read(capital, capital & opens)
    literal = Reading(plain, np.where(number | unit | (capital & ~opens), even, np.uint64(0)),
                      np.arange(len(plain) + 1), words.row_first, np.ones(len(plain), dtype=bool))
    looks = sum(flag.astype(np.uint64) << np.uint64(k) for k, flag in enumerate((number, unit, capital, opens, joined)))
    long = np.repeat(np.diff(every.first) > LONG_PLACEHOLDER, np.diff(every.first))
    code = mix(plain + mix(looks + np.where(long, np.arange(32, len(plain) + 32, dtype=np.uint64) << np.uint64(5),
                                            np.uint64(0))))
    return [literal, inner, every], words.row_first, code


def first_of_their_kind(code: np.ndarray, row_first: np.ndarray, row: np.ndarray, at: np.ndarray,
                        reach: int) -> np.ndarray:
    """Which of the words ``at`` have no earlier word in their row with the same ``reach`` words on both sides."""
    span, around = 1, code
    while span < 2 * reach and len(around) > span:
        around = mix(around[:-span] * BASE + around[span:])
        span *= 2
    begin = at - span // 2
    whole = np.flatnonzero((begin >= row_first[row]) & (begin + span <= row_first[row + 1]) & (span >= 2 * reach))
    keep = np.ones(len(at), dtype=bool)
    keep[whole] = False
    keep[whole[np.unique(around[begin[whole]] + mix(row[whole].astype(np.uint64)), return_index=True)[1]]] = True
    return keep


def _windows(texts: DataFrame, sizes: list[int], wanted: np.ndarray | None = None, reach: int = 0) -> DataFrame:
    """Windows of all readings: key columns a and b, window, places, values, entries, n_words.

    ``places`` has the first word of each entry and the word after the last.
    With ``wanted``, a bit table over the hashes' leading bits, windows that
    cannot match are left out, and so are windows that stand between the same
    ``reach`` words as an earlier one of the text: whatever they are part of is
    there before.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(2)):
                found, first_word, code = readings(block)
                for kind, size in ((k, size) for k in range(len(found)) for size in sizes):
                    r = found[kind]
                    runs, at = hash_runs(r.template, r.row_first, size, short_rows=False)
                    own = np.concatenate([[0], np.cumsum(r.own)])
                    keep = own[at + size] > own[at]
                    if kind:  # Templates of little but placeholders fit too much; their plain words are looked up.
                        literal = np.concatenate([[0], np.cumsum(r.value == 0)])
                        keep &= 2 * (literal[at + size] - literal[at]) >= size
                    if wanted is not None:
                        slot = runs >> np.uint64(64 - FILTER_BITS)
                        keep &= (wanted[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
                    runs, at = runs[keep], at[keep]
                    row = np.searchsorted(r.row_first, at, side="right") - 1
                    if wanted is not None and len(at):
                        keep = first_of_their_kind(code, first_word, row, r.first[at], reach)
                        runs, at, row = runs[keep], at[keep], row[keep]
                    values = r.value[at[:, None] + np.arange(size)].view(np.int64).reshape(-1)
                    places = (r.first[at[:, None] + np.arange(size + 1)] - first_word[row][:, None]).reshape(-1)
                    owner = pa.array(row + block.first_row)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(owner), batch.column(1).take(owner), pa.array(runs.view(np.int64)),
                         pa.ListArray.from_arrays(np.arange(0, len(places) + 1, size + 1, dtype=np.int32), places),
                         pa.ListArray.from_arrays(np.arange(0, len(values) + 1, size, dtype=np.int32), values),
                         pa.array(np.diff(r.row_first)[row]), pa.array(np.diff(first_word)[row])],
                        ["a", "b", "window", "places", "values", "entries", "n_words"])

    return texts.mapInArrow(run, "a bigint, b bigint, window bigint, places array<bigint>, "
                                 "values array<bigint>, entries bigint, n_words bigint")


def _judge(chain: list[tuple], points: dict) -> tuple[int, bool] | None:
    """Matched words and whether no value was changed; None if a value stands for several."""
    sure, unsure = {}, defaultdict(Counter)
    for p in chain:
        doubt, given, found = points[p]
        if given and not doubt and sure.setdefault(given, found) != found:
            return None
        if doubt:
            unsure[given][found] += 1
    n, verbatim = 0, True
    for p in chain:
        doubt, given, found = points[p]
        # The first word of a sentence that does not fit as a name is a word that differs.
        if not doubt or found == sure.get(given, unsure[given].most_common(1)[0][0]):
            n += p[1] - p[0]
            verbatim &= given == found
    return n, verbatim


def agreement(windows: list[dict], item_words: int, enough: int) -> tuple[int, bool] | None:
    """The most words of an item that a document has in order, and whether no value was changed.

    ``windows`` are the pairs of equal windows. Words that agree at one shift
    are taken together, from the shift with most words on; those at other
    shifts are added where they fit between or beside them. None if under
    ``enough`` words agree or the values do not correspond.
    """
    points: dict[tuple, tuple] = {}
    for w in windows:
        place, at = w["place"], w["at"]
        for k, (given, found) in enumerate(zip(w["given"], w["found"])):
            doubt = (given | found) & 1
            if not given or not found:  # the same word, read as a name on one side at most
                given = found = given & ~1
                doubt = 0
            p, new = (place[k], place[k + 1], at[k], at[k + 1]), (doubt, given & ~1, found & ~1)
            old = points.get(p)
            if old is None or (old[0], not old[1]) > (new[0], not new[1]):
                points[p] = new
    shifts = defaultdict(list)
    for p in points:
        shifts[p[2] - p[0]].append(p)
    order = sorted(shifts, key=lambda s: (-len(shifts[s]), s))
    best, used = None, set()
    for seed in order:
        if best == (item_words, True):
            break
        if seed in used:
            continue
        chain: list[tuple] = []
        near, tried = [seed], {seed}
        while near:
            shift = near.pop(0)
            for p in sorted(shifts[shift], key=lambda p: (p[0], -p[1])):
                k = bisect(chain, p)
                if (k == 0 or (chain[k - 1][1] <= p[0] and chain[k - 1][3] <= p[2])) and (
                        k == len(chain) or (p[1] <= chain[k][0] and p[3] <= chain[k][2])):
                    chain.insert(k, p)
                    used.add(shift)
            if shift == seed:
                alone = _judge(chain, points)
                if alone and alone[0] >= enough and (best is None or alone > best):
                    best = alone
            more = [s for s in range(shift - MOST_MOVED, shift + MOST_MOVED + 1)
                    if s in shifts and s not in tried and abs(s - seed) <= item_words]
            tried.update(more)
            near = sorted(near + more, key=lambda s: (-len(shifts[s]), s))
        whole = _judge(chain, points)
        if whole and whole[0] >= enough and (best is None or whole > best):
            best = whole
    return best


def contaminated_documents(docs: DataFrame, benchmark: DataFrame,
                           window_words: int = WINDOW_WORDS) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Returns
    doc_id, text_key (a hash of the text), item_id, matched_words, item_words
    and verbatim (no value was changed). A pair counts if at least 13 words or
    two thirds of the item agree in order, as templates or word for word, and
    each value of the item has one value in the document throughout. Two
    values of the item may have the same value there.

    Items shorter than a window are looked up whole; under 4 words they say
    too little and match nothing. Windows that are mostly placeholders are
    looked up with their own values only. Null texts match nothing. Documents
    with a null id are searched like others. Repeated rows and repeated items
    count once. What a text repeats is compared once.
    """
    items = benchmark.where(F.col("text").isNotNull()).select(
        F.col("item_id").cast("bigint").alias("a"), F.xxhash64("text").alias("b"), "text").distinct()
    sizes = list(range(LEAST_WORDS, window_words + 1))
    asked = materialize(_windows(items, sizes).where(
        F.size("values") == F.least("entries", F.lit(window_words))), "benchmark-windows")
    sizes = [r[0] for r in asked.select(F.size("values")).distinct().collect()]
    # Words that agree with an item lie within three times its length.
    longest = asked.agg(F.coalesce(F.max("n_words"), F.lit(0))).first()[0]
    reach = 3 * longest + window_words * LONG_PLACEHOLDER
    # A table of fixed size: a larger benchmark fills it more, and the join below drops what it lets by.
    slots = asked.select(F.shiftrightunsigned("window", 64 - FILTER_BITS).alias("slot")).distinct()
    bits = slots.groupBy(F.shiftright("slot", 3).cast("int").alias("byte")).agg(
        F.sum(F.expr("shiftleft(1, cast(slot & 7 as int))")).cast("int").alias("bits")).toPandas()
    wanted = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)
    wanted[bits["byte"].to_numpy(dtype=np.int64)] = bits["bits"].to_numpy(dtype=np.uint8)
    texts = docs.where(F.col("text").isNotNull()).select(
        F.col("doc_id").cast("bigint").alias("a"), F.xxhash64("text").alias("b"), "text")
    found = _windows(texts, sizes, wanted, reach).select(
        F.col("a").alias("doc_id"), F.col("b").alias("text_key"), "window",
        F.col("places").alias("at"), F.col("values").alias("found"))
    asked = asked.select(F.col("a").alias("item_id"), F.col("b").alias("item_key"), "window",
                         F.col("places").alias("place"), F.col("values").alias("given"),
                         F.col("n_words").alias("item_words"))
    pair = ["doc_id", "text_key", "item_id", "item_key", "item_words"]
    enough = F.least(F.lit(ENOUGH_WORDS), F.ceil(F.col("item_words") * 2 / 3)).cast("int")
    matches = found.join(asked, "window").groupBy(*pair).agg(
        F.collect_set(F.struct("place", "at", "given", "found")).alias("windows"))

    @F.pandas_udf("matched_words bigint, verbatim boolean")
    def agree(windows: pd.Series, item_words: pd.Series, enough: pd.Series) -> pd.DataFrame:
        found = [agreement(*pair) or (None, None) for pair in zip(windows, item_words, enough)]
        return pd.DataFrame({"matched_words": pd.array([f[0] for f in found], "Int64"),
                             "verbatim": pd.array([f[1] for f in found], "boolean")})

    best = F.row_number().over(Window.partitionBy("doc_id", "text_key", "item_id").orderBy(
        F.desc("matched_words"), F.desc("verbatim"), "item_key"))
    return (matches.select(*pair, agree("windows", "item_words", enough).alias("m")).select(*pair, "m.*")
            .where(F.col("matched_words").isNotNull())
            .withColumn("rank", best).where("rank = 1")
            .select("doc_id", "text_key", "item_id", "matched_words", "item_words", "verbatim"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """The documents that hold no benchmark item, columns unchanged."""
    held = contaminated_documents(docs, benchmark, window_words).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key"))
    return docs.join(held, same, "left_anti")
