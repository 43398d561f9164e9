"""Near-duplicate documents by SimHash: 64-bit fingerprints compared exactly.

A fingerprint bit is 1 where more than half of the XXH64 hashes (seed 42) of a
text's word shingles have that bit. Documents whose fingerprints differ in at
most ``max_distance`` bits are linked. Equal fingerprints are one node, so
copies of a text are never compared with each other.

The distinct fingerprints are cut into tiles of one population count (number
of 1 bits) and bounded size. Two fingerprints within the distance have counts
within it too, so only tile pairs with close counts meet, each pair in one
task that compares them by exclusive-or and bit counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadwork.llm.components import connected_components
from threadwork.llm.wordscan import find_words, joined_words, lower_ascii, text_blocks
from threadwork.llm.xxh64 import xxh64
from threadwork.session import materialize

SEED = 42
TILE_ROWS = 1 << 15
_EVERY_EIGHTH_BIT = np.uint64(0x0101010101010101)


def _majority_bits(hashes: np.ndarray, row_first: np.ndarray) -> np.ndarray:
    """Per row, the bits set in over half of its hashes; 0 for a row without any."""
    counts = np.diff(row_first)
    out = np.zeros(len(counts), dtype=np.uint64)
    filled = np.flatnonzero(counts)
    if not len(filled):
        return out
    # Eight counters of one byte fit in a word: add up at most 255 hashes at a time.
    pieces = (counts[filled] + 254) // 255
    last = np.cumsum(pieces)
    owner = np.repeat(np.arange(len(filled)), pieces)
    within = np.arange(last[-1]) - np.repeat(last - pieces, pieces)
    at = row_first[filled][owner] + within * 255
    ones = np.empty((len(filled), 64), dtype=np.int64)
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & _EVERY_EIGHTH_BIT, at)
        per_byte = sums.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64)
        ones[:, bit::8] = np.add.reduceat(per_byte, last - pieces, axis=0)
    majority = ones * 2 > counts[filled][:, None]
    out[filled] = np.packbits(majority, axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def _fingerprints_of(column: pa.Array, shingle_words: int) -> np.ndarray:
    out = np.zeros(len(column), dtype=np.uint64)
    for block in text_blocks(column):
        words = find_words(block)
        joined, to = joined_words(block, words)
        counts = np.diff(words.row_first)
        n_shingles = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
        first = np.concatenate([[0], np.cumsum(n_shingles)])
        begin = np.repeat(words.row_first[:-1] - first[:-1], n_shingles) + np.arange(first[-1])
        last = begin + np.repeat(np.minimum(counts, shingle_words), n_shingles) - 1
        starts = to - (words.ends - words.starts)
        hashes = xxh64(lower_ascii(joined), starts[begin], to[last], SEED)
        out[block.first_row:block.first_row + block.rows] = _majority_bits(hashes, first)
    return out


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """The id and SimHash fingerprint (a signed long) of every row.

    A text shorter than a shingle is one shingle; a text without words, empty
    or null has fingerprint 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _fingerprints_of(batch.column(1), shingle_words).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["id", "bits"])

    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(run, f"id {kind}, bits bigint"))


def _find_root(parent: np.ndarray, i: int) -> int:
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = parent[i]
    return i


def _comparable(values: np.ndarray, left: np.ndarray, right: np.ndarray,
                max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Left fingerprints, each time with all right ones that may be within the distance.

    The population counts of the four quarters of two fingerprints together
    differ by no more than the fingerprints do.
    """
    quarters = np.stack([np.bitwise_count(values >> np.uint64(k) & np.uint64(0xFFFF)) for k in (0, 16, 32, 48)],
                        axis=1).astype(np.int8)
    counts, kind = np.unique(quarters, axis=0, return_inverse=True)
    left = left[np.argsort(kind[left], kind="stable")]
    kinds, first = np.unique(kind[left], return_index=True)
    for k, rows in zip(kinds, np.split(left, first[1:])):
        close = np.abs(counts - counts[k]).sum(axis=1) <= max_distance
        near = right[close[kind[right]]]
        if len(near):
            yield rows, near


def _forest(values: np.ndarray, left: np.ndarray, right: np.ndarray,
            max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between two sets of fingerprints.

    ``left`` and ``right`` index ``values``.
    """
    parent = np.arange(len(values))
    us, vs = [], []
    for rows, near in _comparable(values, left, right, max_distance):
        near_values = values[near]
        step = max(1, (1 << 18) // len(near))
        for k in range(0, len(rows), step):
            part = rows[k:k + step]
            differ = np.bitwise_count(values[part][:, None] ^ near_values)
            i, j = np.nonzero(differ <= max_distance)
            for u, v in zip(part[i].tolist(), near[j].tolist()):
                ru, rv = _find_root(parent, u), _find_root(parent, v)
                if ru != rv:
                    parent[max(ru, rv)] = min(ru, rv)
                    us.append(u)
                    vs.append(v)
    return np.array(us, dtype=np.int64), np.array(vs, dtype=np.int64)


def near_links(bits: DataFrame, max_distance: int = 3, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links (left, right) that connect all fingerprints within ``max_distance`` bits.

    ``bits`` has distinct values in column ``bits``. Within a tile pair only a
    spanning forest of the links is returned, which joins the same groups
    without one row per pair.
    """
    spark = bits.sparkSession
    counted = bits.select("bits", F.bit_count("bits").alias("ones"))
    # One row for each of at most 65 population counts.
    tiles = {r["ones"]: -(-r["count"] // tile_rows) for r in counted.groupBy("ones").count().collect()}
    first, total = {}, 0
    for ones in sorted(tiles):
        first[ones], total = total, total + tiles[ones]
    if not tiles:
        return spark.createDataFrame([], "left bigint, right bigint")
    plan = spark.createDataFrame(
        [(o, first[o], tiles[o],
          min(first[p] for p in tiles if abs(p - o) <= max_distance),
          max(first[p] + tiles[p] - 1 for p in tiles if abs(p - o) <= max_distance))
         for o in tiles], "ones int, first long, tiles long, lowest long, highest long")
    placed = (counted.join(F.broadcast(plan), "ones")
              .withColumn("tile", F.col("first") + F.pmod(F.xxhash64("bits"), "tiles"))
              .select("bits", "tile", F.explode(F.sequence("lowest", "highest")).alias("other")))
    pairs = placed.select("bits", "tile", F.least("tile", "other").alias("a"),
                          F.greatest("tile", "other").alias("b"))

    def compare(group: pa.Table) -> pa.Table:
        values = group.column("bits").to_numpy().view(np.uint64)
        tile = group.column("tile").to_numpy()
        a, b = group.column("a")[0].as_py(), group.column("b")[0].as_py()
        u, v = _forest(values, np.flatnonzero(tile == a), np.flatnonzero(tile == b), max_distance)
        signed = values.view(np.int64)
        return pa.table({"left": signed[u], "right": signed[v]})

    return pairs.groupBy("a", "b").applyInArrow(compare, "left bigint, right bigint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: its id, fingerprint (``bits``) and ``component_id``.

    ``component_id`` is the least id among all rows reachable over links, the
    row's own included. Null, empty and blank texts share fingerprint 0 and
    are linked like any other. Repeated rows come back once each; a null id
    never names a component unless all ids of it are null. Other columns of
    ``docs`` are ignored. An empty table gives an empty result.
    """
    found = materialize(fingerprints(docs, shingle_words, id_column, text_column), "fingerprints")
    nodes = materialize(found.groupBy("bits").agg(F.min("id").alias("least_id")), "fingerprint-nodes")
    groups = connected_components(near_links(nodes, max_distance), "left", "right")
    named = nodes.join(groups.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "least_id", F.coalesce("component", "bits").alias("component"))
    least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    members = named.join(least, "component").select("bits", "component_id")
    return found.join(members, "bits").select(F.col("id").alias(id_column), "bits", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One document of each near-duplicate group, the one with the least doc_id; columns unchanged.

    Of repeated rows one stays; different texts under that one id all stay.
    Rows with a null id cannot be told apart and all stay.
    """
    named = docs.where(F.col("doc_id").isNotNull())
    kept = near_duplicate_groups(named, shingle_words, max_distance).where(
        "doc_id = component_id").select("doc_id").distinct()
    return (named.join(kept, "doc_id", "left_semi").withColumn("_text", F.xxhash64("text"))
            .dropDuplicates(["doc_id", "_text"]).drop("_text")
            .unionByName(docs.where(F.col("doc_id").isNull())))
