"""One-permutation MinHash fingerprints of texts, packed to low-order bits.

Every word shingle is hashed once. The hash's leading part names a bin, and
each bin keeps the least of the rest. An empty bin takes the value of the
first filled bin in a fixed random order of its own (optimal densification),
so any two texts fill a bin alike with the probability of their likeness. Of
each bin only the lowest bits are stored; bins that agree by chance are
corrected for when two fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadwork.llm.wordscan import (BASE, TextBlock, find_words, hash_runs, hash_spans,
                                     lower_ascii, mix, text_blocks)

BINS = 512
BITS = 4
SHINGLE_WORDS = 5
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
# Stands for the shingles of a text without words, so that such texts equal each other only.
_NO_WORDS = np.uint64(0x5851F42D4C957F2D)


@lru_cache(maxsize=4)
def _donor_orders(bins: int) -> tuple[np.ndarray, np.ndarray]:
    """For each bin its random order of donors, and each donor's place in that order."""
    rng = np.random.default_rng(7)
    order = np.argsort(rng.random((bins, bins)), axis=1).astype(np.int32)
    place = np.empty_like(order)
    np.put_along_axis(place, order, np.arange(bins, dtype=np.int32)[None, :], axis=1)
    return order, place


def _densify(table: np.ndarray) -> None:
    """Fill the empty bins of every row in place; each row has a filled bin."""
    bins = table.shape[1]
    order, place = _donor_orders(bins)
    filled = table != _EMPTY
    rows, empty = np.nonzero(~filled)
    for attempt in range(16):
        donors = order[empty, attempt]
        found = filled[rows, donors]
        table[rows[found], empty[found]] = table[rows[found], donors[found]]
        rows, empty = rows[~found], empty[~found]
    # Rows with few filled bins: look up which of them comes first for each empty bin.
    cuts = np.flatnonzero(np.diff(rows)) + 1
    for some in np.split(empty, cuts) if len(rows) else []:
        row = rows[0]
        rows = rows[len(some):]
        donors = np.flatnonzero(filled[row])
        table[row, some] = table[row, donors[place[np.ix_(some, donors)].argmin(axis=1)]]


def _minima(block: TextBlock, shingle_words: int, bins: int) -> np.ndarray:
    words = find_words(block)
    hashes = hash_spans(lower_ascii(block.data), words.starts, words.ends)
    shingles, at = hash_runs(hashes, words.row_first, shingle_words)
    row = np.searchsorted(words.row_first, at, side="right") - 1
    blank = np.flatnonzero(np.diff(words.row_first) == 0)
    shingles = np.concatenate([shingles, np.full(len(blank), _NO_WORDS)])
    row = np.concatenate([row, blank])
    shift = np.uint64(bins.bit_length() - 1)
    table = np.full(block.rows * bins, _EMPTY, dtype=np.uint64)
    cell = row * bins + (shingles >> (np.uint64(64) - shift)).astype(np.int64)
    np.minimum.at(table, cell, shingles & (_EMPTY >> shift))
    return table.reshape(block.rows, bins)


def pack_fingerprints(column: pa.Array, shingle_words: int = SHINGLE_WORDS, bins: int = BINS,
                      bits: int = BITS) -> np.ndarray:
    """One row of ``bins * bits / 8`` bytes for every text of a column."""
    out = np.empty((len(column), bins * bits // 8), dtype=np.uint8)
    for block in text_blocks(column, max_rows=1024):
        table = _minima(block, shingle_words, bins)
        _densify(table)
        # A value copied to several bins gets other low bits in each, so that
        # agreeing by chance in one bin says nothing about the next.
        table = mix(table + np.arange(bins, dtype=np.uint64) * BASE)
        low = (table[:, :, None] >> np.arange(bits, dtype=np.uint64)) & np.uint64(1)
        out[block.first_row:block.first_row + block.rows] = np.packbits(
            low.astype(np.uint8).reshape(block.rows, -1), axis=1)
    return out


def packed_likeness(a: np.ndarray, b: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Estimated Jaccard likeness, 0 to 1, of the texts behind two sets of fingerprints.

    A share of ``2**-bits`` of differing bins agrees by chance; the estimate
    takes it out.
    """
    differ = np.unpackbits(a ^ b, axis=1).reshape(len(a), -1, bits).any(axis=2)
    chance = 2.0 ** -bits
    return np.clip((1 - differ.mean(axis=1) - chance) / (1 - chance), 0.0, 1.0)


def _hex(packed: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes().hex() for row in packed], pa.string())


def with_fingerprints(rows: DataFrame, text_columns: Sequence[str],
                      compare: Sequence[tuple[str, str, str]] = (), keep: Sequence[str] = (),
                      shingle_words: int = SHINGLE_WORDS, bins: int = BINS,
                      bits: int = BITS) -> DataFrame:
    """Fingerprint text columns of every row, and compare some of them.

    Returns the columns ``keep``, a hexadecimal ``<column>_fingerprint`` for
    each text column, and for each ``(name, a, b)`` of ``compare`` the
    estimated likeness of columns a and b. ``bins`` is a power of two. Equal
    texts have equal fingerprints. A text shorter than a shingle is one
    shingle. Null, empty and blank texts equal each other and nothing else.
    Rows are independent: repeated rows and null ids pass through.
    """
    text_columns, compare, keep = list(text_columns), list(compare), list(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = {name: pack_fingerprints(batch.column(len(keep) + i), shingle_words, bins, bits)
                      for i, name in enumerate(text_columns)}
            made = [_hex(packed[name]) for name in text_columns]
            made += [pa.array(packed_likeness(packed[a], packed[b], bits)) for _, a, b in compare]
            yield pa.RecordBatch.from_arrays(batch.columns[:len(keep)] + made, names)

    names = keep + [f"{c}_fingerprint" for c in text_columns] + [name for name, _, _ in compare]
    kinds = [rows.schema[c].dataType.simpleString() for c in keep]
    kinds += ["string"] * len(text_columns) + ["double"] * len(compare)
    schema = ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds))
    return rows.select(*keep, *[F.col(c).cast("string") for c in text_columns]).mapInArrow(run, schema)
