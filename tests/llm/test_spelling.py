"""Spelling variants against a comparison of all pairs, on small made-up words with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

from threadwork.llm.spelling import spelling_variants, word_counts


def near(a, b):
    """Whether one inserted, deleted or replaced character makes the words equal."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_brute_force(counts, least_letters, least_count):
    words = {w: n for w, n in counts.items() if len(w) >= least_letters and n >= least_count}
    forms, out = {}, {}
    for w, n in words.items():
        others = [v for v in words if near(w, v)]
        best = min(others, key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best is not None and words[best] >= 2 * n else None
        out[w] = len(others)
    rows = []
    for w in words:
        root = w
        while forms[root]:
            root = forms[root]
        rows.append((w, forms[w], root, words[w], out[w], words.get(forms[w])))
    return sorted(rows)


def test_variants_equal_brute_force(spark):
    rng = random.Random(5)
    counts = Counter({"aabbb": 4, "aaabbb": 9, "aabbbb": 9, "abbb": 40, "ááááá": 3, "áááá": 6, "ÿaaaa": 12,
                      "aaaa": 50, "baaaa": 24, "bcaaaa": 11, "bcdaaaa": 5, "bcdeaaaa": 2, "a" * 3000: 5, "a" * 3001: 10,
                      "a" * 1500 + "b" + "a" * 1500: 3, "b" * 90: 7, "b" * 89 + "c": 3})
    for _ in range(400):
        counts["".join(rng.choices("abcé", k=rng.randint(3, 7)))] += rng.randint(1, 40)
    rows = [(w, n, "x") for w, n in counts.items()] + [("aaaa", 1, "y"), (None, 8, "z"), ("", 9, "z")]
    words = spark.createDataFrame(rows, "word string, n bigint, form string")
    counts["aaaa"] += 1
    found = spelling_variants(words, least_letters=4, least_count=3)
    assert sorted(map(tuple, found.collect())) == by_brute_force(counts, 4, 3)
    assert spelling_variants(words.limit(0)).count() == 0


def test_words_are_runs_of_latin_letters(spark):
    texts = ["Ab,ab ÀB àb×ÿ ÷", "ăab xÃ", None, "", "5", "ab" * 60_000, "é", "é", "abÃ", "ă", "c"]
    expected = Counter("".join(c.lower() if "A" <= c <= "Z" else c for c in w)
                       for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    docs = spark.createDataFrame([(t, "w") for t in texts], "text string, word string").coalesce(1)
    assert dict(map(tuple, word_counts(docs).collect())) == expected
