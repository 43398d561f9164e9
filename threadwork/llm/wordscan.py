"""Words of whole Arrow string columns as numpy arrays: bounds and 64-bit hashes.

A word is a maximal run of characters other than space, tab, newline, vertical
tab, form feed and carriage return. All six are single bytes in UTF-8, so the
scan works on the column's byte buffer without decoding it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATORS = b" \t\n\v\f\r"
BLOCK_BYTES = 1 << 20

# Odd multiplier of the polynomial word hash and its inverse modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(SEPARATORS)] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@dataclass
class TextBlock:
    """Some consecutive rows of a batch: their UTF-8 bytes and row offsets."""
    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES,
                max_rows: int = 4096) -> Iterator[TextBlock]:
    """Cut a string column into blocks of whole rows of about ``limit`` bytes.

    A null counts as an empty text. A row longer than ``limit`` is a block of
    its own, so memory follows the longest text, not the batch.
    """
    if len(column) == 0:
        return
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[
        column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), row + max_rows, len(column))
        yield TextBlock(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z."""
    return _LOWER[data]


@dataclass
class Words:
    """Byte bounds of every word of a block and the first word of each row.

    ``row_first`` has one entry more than the block has rows: row ``r`` owns
    the words ``row_first[r]`` up to ``row_first[r + 1]``.
    """
    starts: np.ndarray
    ends: np.ndarray
    row_first: np.ndarray


def find_words(block: TextBlock) -> Words:
    n = len(block.data)
    if n == 0:
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, np.zeros(block.rows + 1, dtype=np.int64))
    inside = _IS_WORD[block.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    # Rows follow each other without a separator: a row's end closes its word.
    cuts = block.offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < n)]
    begins[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, block.offsets))


def joined_words(block: TextBlock, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """All words with one space after each, and where in it each word ends."""
    ends = np.cumsum(words.ends - words.starts + 1) - 1
    joined = np.full(int(ends[-1]) + 1 if len(ends) else 0, 32, dtype=np.uint8)
    letters = np.ones(len(joined), dtype=bool)
    letters[ends] = False
    joined[letters] = block.data[_IS_WORD[block.data]]
    return joined, ends


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the base and of its inverse, kept for the next call."""
    if len(_powers[0]) <= n:
        for k, base in enumerate((BASE, BASE_INVERSE)):
            table = np.full(max(n, BLOCK_BYTES) + 1, base, dtype=np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table)
    return _powers[0], _powers[1]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; spans are given in ascending order."""
    return hash_prefixes(data, starts, ends, [])[0]


def hash_prefixes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, sizes: list[int]) -> np.ndarray:
    """Hashes of whole spans, then of their first ``size`` bytes for each of ``sizes``.

    A span is its own prefix if it is shorter.
    Prefix sums of ``byte * base**position`` give any span's hash by one
    subtraction. They are built over about ``BLOCK_BYTES`` at a time.
    """
    out = np.empty((len(sizes) + 1, len(starts)), dtype=np.uint64)
    i = 0
    while i < len(starts):
        origin = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, origin + BLOCK_BYTES, side="right")))
        piece = data[origin:int(ends[j - 1])]
        powers, inverse = _power_tables(len(piece))
        sums = np.empty(len(piece) + 1, dtype=np.uint64)
        sums[0] = 0
        # Bytes count from 1, so that a leading zero byte changes the hash.
        np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * powers[:len(piece)], out=sums[1:])
        s, e = starts[i:j] - origin, ends[i:j] - origin
        before, scale = sums[s], inverse[s]
        out[0, i:j] = (sums[e] - before) * scale
        for k, size in enumerate(sizes, start=1):
            out[k, i:j] = (sums[np.minimum(e, s + size)] - before) * scale
        i = j
    return mix(out)


def hash_runs(hashes: np.ndarray, row_first: np.ndarray, n: int,
              short_rows: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``n`` consecutive words within a row.

    Returns the hashes and the index of each run's first word, in order. With
    ``short_rows`` a row of 1 to ``n - 1`` words yields one run of all its
    words; a row without words never yields one.
    """
    total = len(hashes)
    counts = np.diff(row_first)
    if total >= n:
        runs = np.zeros(total - n + 1, dtype=np.uint64)
        for k in range(n):
            runs = runs * BASE + hashes[k:total - n + 1 + k]
        valid = np.ones(len(runs), dtype=bool)
        # A run may not reach over its row's end: drop the last n-1 starts of each row.
        for k in range(1, n):
            at = row_first[1:][counts >= k] - k
            valid[at[at < len(runs)]] = False
        at = np.flatnonzero(valid)
        runs = runs[at]
    else:
        at, runs = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    if short_rows:
        short = np.flatnonzero((counts > 0) & (counts < n))
        if len(short):
            more = np.zeros(len(short), dtype=np.uint64)
            for k in range(n - 1):
                has = counts[short] > k
                more[has] = more[has] * BASE + hashes[row_first[short[has]] + k]
            at = np.concatenate([at, row_first[short]])
            runs = np.concatenate([runs, more])
            order = np.argsort(at, kind="stable")
            at, runs = at[order], runs[order]
    return mix(runs), at
