"""Toxicity scores by a bidirectional recurrent network over overlapping windows.

The network reads a text word by word. Its inputs are embeddings of the word
and of its characters, trained with the network, and evidence: how much more
often toxic documents have the word, its endings and its stretches of several
lengths from every character on. Long runs without spaces are read in pieces
that cover all their characters. Windows overlap by half, every window of a
text is scored, and a text is as toxic as its worst window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadwork.llm import gru
from threadwork.llm.labels import labelled_sample
from threadwork.llm.wordscan import TextBlock, find_words, hash_prefixes, lower_ascii, mix, text_blocks
from threadwork.session import materialize

WINDOW = 32
STEP = 16
PREFIX_BYTES = [4, 5, 6, 7, 8]
PIECE_BYTES = 24
CLUES = len(PREFIX_BYTES) + 1
#: Numbers per embedding, and bits of a hash that choose its row in the table.
EMBEDDING = 4
ROW_BITS = 16
INPUTS = CLUES + 2 * EMBEDDING
#: Windows taken at random from each clean document, beside the one with most evidence.
CLEAN_WINDOWS = 4
HIDDEN = 6
FOLDS = 4
SLOT_BITS = 20

_SIGN = np.zeros(256, dtype=bool)
_SIGN[[k for k in range(33, 127) if not chr(k).isalnum()]] = True


def _clues(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of what follows each character of a word: all of it, and its beginnings.

    Also the first character of each row, of each piece (a word, or part of a
    long one), and the first piece of each row. Letter case and signs around a
    word do not count. A beginning that is no shorter than the rest is 0. Of
    the characters after a word's first, those with under 4 bytes left are
    left out.
    """
    words = find_words(block)
    if not len(words.starts):
        return np.zeros((CLUES, 0), np.uint64), words.row_first, np.zeros(0, np.int64), words.row_first
    data = lower_ascii(block.data)
    # Accented capitals of Latin-1 are C3 80 to C3 9E in UTF-8, 32 below their small letters.
    accented = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)) + 1
    data[accented] += 32
    starts, ends = words.starts.copy(), words.ends.copy()
    for _ in range(2):
        starts += (starts < ends - 1) & _SIGN[data[starts]]
    for _ in range(5):
        ends -= (starts < ends - 1) & _SIGN[data[ends - 1]]
    sizes = ends - starts
    into = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    starts, ends = np.repeat(starts, sizes) + into, np.repeat(ends, sizes)
    used = (into == 0) | (((data[starts] & 0xC0) != 0x80) & (ends - starts >= PREFIX_BYTES[0]))
    starts, ends, into = starts[used], ends[used], into[used]
    first = np.append(np.flatnonzero(into == 0), len(into))[words.row_first]
    opens = into == 0
    opens[1:] |= into[1:] // PIECE_BYTES > into[:-1] // PIECE_BYTES
    pieces = np.flatnonzero(opens)
    hashes = hash_prefixes(data, starts, ends, PREFIX_BYTES)
    for k, size in enumerate(PREFIX_BYTES, start=1):
        hashes[k] = np.where(ends - starts > size, mix(hashes[k] + np.uint64(k)), np.uint64(0))
    return hashes, first, pieces, np.searchsorted(pieces, first)


def _windows(row_first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word indexes (windows, WINDOW) of all windows, which of them are inside the row, and first window per row."""
    n = np.diff(row_first)
    per_row = np.maximum(1, -(-(n - WINDOW) // STEP) + 1)
    first = np.concatenate([[0], np.cumsum(per_row)])
    row = np.repeat(np.arange(len(n)), per_row)
    begin = row_first[row] + (np.arange(first[-1]) - first[row]) * STEP
    at = begin[:, None] + np.arange(WINDOW)
    return at, at < row_first[row + 1][:, None], first


def _rows(hashes: np.ndarray, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of all pieces, and their places: 2k for the word of piece k, 2k + 1 for its characters.

    Characters are read in runs of four bytes or more, one from each character on.
    """
    runs = np.where(hashes[1] != 0, hashes[1], hashes[0])
    shift = np.uint64(64 - ROW_BITS)
    owner = np.repeat(np.arange(len(pieces)), np.diff(np.append(pieces, hashes.shape[1])))
    return (np.concatenate([mix(hashes[0][pieces]) >> shift, mix(runs + np.uint64(9)) >> shift]).astype(np.int64),
            np.concatenate([2 * np.arange(len(pieces)), 2 * owner + 1]))


@dataclass
class ToxicityModel:
    """Clue hashes with their weights, the network and its embeddings; a few megabytes at most."""
    clues: np.ndarray
    weights: np.ndarray
    network: gru.Weights
    embeddings: np.ndarray
    _table: tuple[np.ndarray, np.ndarray] | None = field(default=None, repr=False)

    def evidence(self, hashes: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Greatest weight in every piece, 0 without known clues: (pieces + 1, CLUES), ending in a row of zeros."""
        if self._table is None:
            slot = self.clues >> np.uint64(64 - SLOT_BITS)
            known, weight = np.zeros(1 << SLOT_BITS, np.uint64), np.zeros(1 << SLOT_BITS, np.float32)
            order = np.argsort(np.abs(self.weights))  # of two clues in one slot the stronger stays
            known[slot[order]], weight[slot[order]] = self.clues[order], self.weights[order]
            self._table = known, weight
        known, weight = self._table
        out = np.zeros((len(pieces) + 1, CLUES), dtype=np.float32)
        for k in range(CLUES if len(pieces) else 0):
            slot = hashes[k] >> np.uint64(64 - SLOT_BITS)
            out[:-1, k] = np.maximum.reduceat(weight[slot] * (known[slot] == hashes[k]) * (hashes[k] != 0), pieces)
        return out

    def score(self, column: pa.Array) -> np.ndarray:
        out = np.empty(len(column))
        for block in text_blocks(column):
            hashes, _, pieces, row_first = _clues(block)
            learned = gru.embed(self.embeddings, *_rows(hashes, pieces), 2 * len(pieces) + 2)
            found = np.concatenate([self.evidence(hashes, pieces), learned.reshape(len(pieces) + 1, -1)], axis=1)
            at, inside, first = _windows(row_first)
            odds = np.empty(len(at), dtype=np.float32)
            for k in range(0, len(at), 2048):
                some = inside[k:k + 2048]
                odds[k:k + 2048] = gru.forward(self.network, found[np.where(some, at[k:k + 2048], -1)], some)
            worst = np.maximum.reduceat(odds, first[:-1])
            out[block.first_row:block.first_row + block.rows] = 1 / (1 + np.exp(-worst.astype(float)))
        return out


def _weights(toxic: np.ndarray, clean: np.ndarray, rate: float) -> np.ndarray:
    """Smoothed log-odds of toxic over clean documents, against the overall odds."""
    return (np.log((toxic + 2 * rate) / (clean + 2 * (1 - rate))) - np.log(rate / (1 - rate))).astype(np.float32)


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 16_000, least_documents: int = 3,
                 steps: int = 900, seed: int = 5) -> ToxicityModel:
    """Fit on at most about ``sample_rows`` labelled documents.

    ``docs`` has doc_id and text, ``labels`` doc_id and label (1: toxic). Clues
    are taken from toxic documents, at least ``least_documents`` of them. When
    the network is trained on a document, its clues are weighed by the other
    documents only, so it does not learn to trust clues seen once. From each
    document the network gets the window with most evidence, and from clean
    ones some others at random. An empty ``docs`` gives an untrained model; other
    documents need both labels.
    """
    sample = materialize(labelled_sample(docs, labels, sample_rows), "toxicity-sample")
    table = (np.random.default_rng(seed).standard_normal((1 << ROW_BITS, EMBEDDING)) * 0.05).astype(np.float32)
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(sizes) < 2:
        if not docs.isEmpty():
            raise ValueError("toxic and other documents are needed to learn from")
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0, np.float32), gru.new_weights(INPUTS, HIDDEN, seed),
                             table)
    rate = sizes[1] / (sizes[0] + sizes[1])

    def folds(ids: pa.Array) -> np.ndarray:
        return (mix(ids.to_numpy().astype(np.uint64)) % np.uint64(FOLDS)).astype(np.int64)

    def list_clues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fold = folds(batch.column(0))
            for block in text_blocks(batch.column(1)):
                hashes, row_first, _, _ = _clues(block)
                for r in range(block.rows):
                    own = np.unique(hashes[:, row_first[r]:row_first[r + 1]])
                    own = own[own != 0].view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own), pa.array(np.full(len(own), fold[block.first_row + r]))], ["clue", "fold"])

    per_fold = [F.count(F.when(F.col("fold") == f, 1)).alias(f"f{f}") for f in range(FOLDS)]
    common = (sample.where("label = 1").select("doc_id", "text").mapInArrow(list_clues, "clue bigint, fold bigint")
              .groupBy("clue").agg(*per_fold, F.count("*").alias("n")).where(F.col("n") >= least_documents)
              .toPandas().sort_values("clue"))
    clues = common["clue"].to_numpy(dtype=np.int64)
    toxic = common[[f"f{f}" for f in range(FOLDS)]].to_numpy(dtype=float).T

    def count_clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((FOLDS, len(clues)), dtype=np.int32)
        for batch in batches:
            fold = folds(batch.column(0))
            for block in text_blocks(batch.column(1)):
                hashes, row_first, _, _ = _clues(block)
                signed = hashes.view(np.int64)
                place = np.minimum(np.searchsorted(clues, signed), max(len(clues) - 1, 0))
                known = clues[place] == signed if len(clues) else np.zeros(signed.shape, bool)
                for r in range(block.rows):
                    own = slice(row_first[r], row_first[r + 1])
                    counts[fold[block.first_row + r], np.unique(place[:, own][known[:, own]])] += 1
        yield pa.RecordBatch.from_arrays([pa.array([counts.tobytes()])], ["counts"])

    parts = sample.where("label = 0").select("doc_id", "text").coalesce(8).mapInArrow(
        count_clean, "counts binary").collect()
    clean = sum(np.frombuffer(p["counts"], np.int32).reshape(FOLDS, -1) for p in parts).astype(float)
    total = _weights(toxic.sum(axis=0), clean.sum(axis=0), rate)
    useful = total > 1
    clues, toxic, clean = clues[useful].view(np.uint64), toxic[:, useful], clean[:, useful]
    others = [_weights(toxic.sum(axis=0) - toxic[f], clean.sum(axis=0) - clean[f], rate) for f in range(FOLDS)]

    def pick_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = [ToxicityModel(clues, w, {}, table[:0]) for w in others]
        rng = np.random.default_rng(seed)
        for batch in batches:
            fold, label = folds(batch.column(0)), batch.column(2).to_numpy()
            for block in text_blocks(batch.column(1)):
                hashes, _, pieces, row_first = _clues(block)
                found = [m.evidence(hashes, pieces) for m in models]
                at, inside, first = _windows(row_first)
                slots, places = _rows(hashes, pieces)
                order = np.argsort(places, kind="stable")
                slots, places = slots[order], places[order]
                picked = []
                for r in range(block.rows):
                    toxic = label[block.first_row + r]
                    heat = found[fold[block.first_row + r]]
                    own = np.where(inside[first[r]:first[r + 1]], at[first[r]:first[r + 1]], -1)
                    chosen = {int(heat[own].sum(axis=(1, 2)).argmax())}
                    if not toxic:
                        chosen.update(rng.integers(len(own), size=CLEAN_WINDOWS).tolist())
                    for k in sorted(chosen):
                        begin, words = 2 * at[first[r] + k, 0], inside[first[r] + k]
                        part = slice(*np.searchsorted(places, [begin, begin + 2 * words.sum()]))
                        picked.append((heat[own[k]].tobytes(), words.tobytes(), slots[part].astype(np.uint16).tobytes(),
                                       (places[part] - begin).astype(np.uint8).tobytes(), toxic))
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array([p[k] for p in picked], pa.binary()) for k in range(4)),
                     pa.array([p[4] for p in picked], pa.int32())], ["x", "inside", "slots", "places", "label"])

    # A few windows of about a kilobyte for each document of the bounded sample.
    rows = sample.select("doc_id", "text", "label").mapInArrow(
        pick_windows, "x binary, inside binary, slots binary, places binary, label int").toPandas()
    x = np.frombuffer(b"".join(rows["x"]), np.float32).reshape(-1, WINDOW, CLUES)
    inside = np.frombuffer(b"".join(rows["inside"]), bool).reshape(-1, WINDOW)
    network, table = gru.train(
        gru.new_weights(INPUTS, HIDDEN, seed), table, x, inside, [np.frombuffer(v, np.uint16) for v in rows["slots"]],
        [np.frombuffer(v, np.uint8).astype(np.int32) for v in rows["places"]],
        rows["label"].to_numpy(dtype=np.float32), steps, seed)
    return ToxicityModel(clues, total[useful], network, table)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score, the probability that a document is toxic.

    All windows of whole texts are scored. Null, empty and blank texts have
    the score of a text without evidence. Null ids and repeated rows pass
    through; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(model.score(batch.column(1)))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")
