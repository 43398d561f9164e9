"""XXH64 of many byte spans at once, in numpy."""

from __future__ import annotations

import numpy as np

# The five primes of the published XXH64 algorithm.
P1 = np.uint64(0x9E3779B185EBCA87)
P2 = np.uint64(0xC2B2AE3D27D4EB4F)
P3 = np.uint64(0x165667B19E3779F9)
P4 = np.uint64(0x85EBCA77C2B2AE63)
P5 = np.uint64(0x27D4EB2F165667C5)


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _round(state: np.ndarray | np.uint64, lane: np.ndarray) -> np.ndarray:
    return _turn(state + lane * P2, 31) * P1


def _of_length(words: np.ndarray, at: np.ndarray, length: int, seed: np.uint64) -> np.ndarray:
    """Digests of spans of one length; ``words`` has the 8 bytes from every position."""
    k = 0
    if length >= 32:
        states = [np.full(len(at), x) for x in (seed + P1 + P2, seed + P2, seed, seed - P1)]
        while k + 32 <= length:
            states = [_round(s, words[at + (k + 8 * i)]) for i, s in enumerate(states)]
            k += 32
        h = sum((_turn(s, r) for s, r in zip(states, (1, 7, 12, 18))), np.uint64(0))
        for s in states:
            h = (h ^ _round(np.uint64(0), s)) * P1 + P4
    else:
        h = np.full(len(at), seed + P5)
    h = h + np.uint64(length)
    while k + 8 <= length:
        h = _turn(h ^ _round(np.uint64(0), words[at + k]), 27) * P1 + P4
        k += 8
    if k + 4 <= length:
        h = _turn(h ^ ((words[at + k] & np.uint64(0xFFFFFFFF)) * P1), 23) * P2 + P3
        k += 4
    for k in range(k, length):
        h = _turn(h ^ ((words[at + k] & np.uint64(0xFF)) * P5), 11) * P1
    h = (h ^ (h >> np.uint64(33))) * P2
    h = (h ^ (h >> np.uint64(29))) * P3
    return h ^ (h >> np.uint64(32))


def xxh64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
    """The XXH64 digest of ``data[starts[i]:ends[i]]`` for every i."""
    out = np.empty(len(starts), dtype=np.uint64)
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    words = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded.data, strides=(1,))
    lengths = ends - starts
    # Numbers of one or two bytes are sorted in linear time.
    order = np.argsort(lengths.astype(np.min_scalar_type(lengths.max(initial=0))), kind="stable")
    kinds, first = np.unique(lengths[order], return_index=True)
    with np.errstate(over="ignore"):  # arithmetic is modulo 2**64
        for length, rows in zip(kinds.tolist(), np.split(order, first[1:])):
            out[rows] = _of_length(words, starts[rows], length, np.uint64(seed))
    return out
