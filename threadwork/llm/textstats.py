"""Statistics of a text's surface: letters, signs, word lengths, repetition."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from threadwork.llm.wordscan import TextBlock, find_words, hash_runs, hash_spans, text_blocks

#: Groups of bytes whose share of a text is a statistic.
BYTE_GROUPS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digits": b"0123456789",
    "spaces": b" \t\v\f\r",
    "breaks": b"\n",
    "points": b".,;:'\"()-",
    "calls": b"!?",
    "signs": b"#$%&*+/<=>@[\\]^_`{|}~",
    "other": bytes(range(128, 256)),
}
NAMES = [*BYTE_GROUPS, "log_bytes", "log_words", "word_bytes", "word_spread", "distinct_words",
         "same_as_before", "distinct_runs", "capitals", "lone_signs"]

_GROUP_OF = np.full(256, len(BYTE_GROUPS), dtype=np.int64)
for _i, _group in enumerate(BYTE_GROUPS.values()):
    _GROUP_OF[list(_group)] = _i


def _distinct(hashes: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """How many different hashes each row has; rows number less than 2**16."""
    keys = np.sort((row.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16)))
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    return np.bincount((keys[new] >> np.uint64(48)).astype(np.int64), minlength=rows)


def _of_block(block: TextBlock) -> np.ndarray:
    rows = block.rows
    out = np.zeros((rows, len(NAMES)))
    sizes = np.diff(block.offsets)
    groups = len(BYTE_GROUPS) + 1
    byte_row = np.repeat(np.arange(rows) * groups, sizes)
    counts = np.bincount(byte_row + _GROUP_OF[block.data], minlength=rows * groups).reshape(rows, groups)
    share = counts[:, :-1] / np.maximum(sizes, 1)[:, None]
    words = find_words(block)
    n = np.diff(words.row_first)
    some = np.maximum(n, 1)
    row = np.repeat(np.arange(rows), n)
    lengths = words.ends - words.starts
    mean = np.bincount(row, lengths, rows) / some
    spread = np.sqrt(np.maximum(np.bincount(row, lengths.astype(float) ** 2, rows) / some - mean ** 2, 0))
    hashes = hash_spans(block.data, words.starts, words.ends)
    same = np.zeros(len(row), dtype=bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    runs, at = hash_runs(hashes, words.row_first, 5)
    run_row = np.searchsorted(words.row_first, at, side="right") - 1
    first = _GROUP_OF[block.data[words.starts]]
    names = list(BYTE_GROUPS)
    capital = first == names.index("upper")
    sign = (first == names.index("signs")) & (lengths == 1)
    columns = [np.log1p(sizes), np.log1p(n), mean, spread, _distinct(hashes, row, rows) / some,
               np.bincount(row, same, rows) / some,
               _distinct(runs, run_row, rows) / np.maximum(np.bincount(run_row, minlength=rows), 1),
               np.bincount(row, capital, rows) / some, np.bincount(row, sign, rows) / some]
    out[:, :len(BYTE_GROUPS)] = share
    out[:, len(BYTE_GROUPS):] = np.stack(columns, axis=1)
    return out


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of statistics, ordered as ``NAMES``, per text; all 0 for an empty or null text."""
    out = np.zeros((len(column), len(NAMES)))
    for block in text_blocks(column):
        out[block.first_row:block.first_row + block.rows] = _of_block(block)
    return out
