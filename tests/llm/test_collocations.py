"""Phrases against a count in plain Python, on small made-up texts with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from threadwork.llm.collocations import Summary, collocations, frequent_phrases


def by_brute_force(rows, least, most_words, top):
    n, counts = Counter(), defaultdict(Counter)
    for _, text, lang in rows:
        lang = lang or "und"
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", low):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for i in range(len(words)):
                for k in range(1, most_words + 1):
                    if i + k <= len(words):
                        counts[lang][tuple(words[i:i + k])] += 1
    out = []
    for lang, found in counts.items():
        kept = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = set()
        for p, a in kept.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p) and a >= found[p[i:j]]:
                        inside.add(p[i:j])
        lines = []
        for p, a in kept.items():
            cuts = [(1000 * a * n[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            if p not in inside:
                lines.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(lines)[:top], start=1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


def made_up_rows():
    rng = random.Random(8)
    words = ["ka", "Lo", "mi", "ter", "un", "é", "os", "É", "x" * 40]
    fixed = ["new york city", "in spite of the", "ka ka ka"]
    rows = []
    for i in range(300):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randint(0, 30))]
        rows.append((i, "".join(p + rng.choice([" ", " ", "  ", "\t", ", ", "\n", "! "]) for p in parts),
                     rng.choice(["en", "en", "de", None, "und"])))
    return rows + [(None, None, "en"), (900, "", None), (901, " ?\n", "fr"), (902, "ka lo " * 20_000, "de"),
                   (1, "ka lo", "en"), (1, "ka lo", "en")]


def test_collocations_equal_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "s", 1) for r in rows],
                                 "doc_id bigint, text string, lang string, phrase string, n int").repartition(5)
    for top in (3, 1000):
        found = sorted(tuple(r) for r in collocations(docs, least=12, most_words=5, top=top).collect())
        assert found == by_brute_force(rows, 12, 5, top)
    assert collocations(docs.limit(0)).count() == 0


def test_phrases_of_other_lengths_equal_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([r[1:] for r in rows], "text string, lang string")
    for most_words in (2, 6):
        found = sorted(tuple(r) for r in collocations(docs, least=15, most_words=most_words).collect())
        assert found == by_brute_force(rows, 15, most_words, None)
    assert {r.n_words for r in frequent_phrases(docs, 15, 1).collect()} == {0, 1}


def test_tasks_do_not_spell_phrases_out(spark):
    # If they did, every task would send its own copy of every frequent phrase.
    docs = spark.createDataFrame([("ka lo mi " * 9, "en")] * 4, "text string, lang string")
    plan = frequent_phrases(docs, 12)._jdf.queryExecution().executedPlan().toString()
    steps = [line for line in plan.splitlines() if "MapInArrow" in line]
    assert steps and not any("phrase" in line for line in steps)


def test_summaries_keep_every_frequent_key():
    rng = np.random.default_rng(3)
    for capacity in (1, 7, 40):
        keys = np.minimum(rng.zipf(1.4, 5000), 800).astype(np.int64)
        summary = Summary(capacity)
        for part in np.array_split(keys, 23):
            summary.merge(*np.unique(part, return_counts=True))
        assert len(summary.keys) <= capacity
        true = Counter(keys.tolist())
        assert summary.error <= len(keys) / (capacity + 1)
        least = len(keys) // capacity + 1
        assert {k for k, c in true.items() if c >= least} <= set(summary.may_reach(least).tolist())
