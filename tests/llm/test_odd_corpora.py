"""Empty tables, clashing columns, sources without weights, and calibration."""

from __future__ import annotations

import numpy as np

from threadwork.llm import mixing, passages, quality, toxicity


def test_calibration_rises_and_equals_the_closest_levels():
    rng = np.random.default_rng(2)
    for _ in range(200):
        raw = np.round(rng.standard_normal(rng.integers(1, 60)), 1)
        label = (rng.random(len(raw)) < 1 / (1 + np.exp(-raw))).astype(float)
        at, levels = quality.isotonic_steps(raw, label)
        assert (np.diff(levels) > 0).all() and (np.diff(at) >= 0).all()
        assert ((levels >= 0) & (levels <= 1)).all()
        # The closest rising level of a row is the greatest of the least means of stretches around it.
        sums = np.concatenate([[0], np.cumsum(label[np.argsort(raw, kind="stable")])])
        n = len(raw)
        best = [max(min((sums[j] - sums[i]) / (j - i) for j in range(k + 1, n + 1)) for i in range(k + 1))
                for k in range(n)]
        _, plain = quality.isotonic_steps(raw, label, prior=0.0)
        np.testing.assert_allclose(plain, np.unique(np.round(best, 12)), atol=1e-9)


def test_classifiers_without_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id bigint, label int")
    assert quality.score_quality(docs, quality.fit_quality(docs, labels)).count() == 0
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).count() == 0


def test_sources_without_weight_stay_and_give_nothing(spark):
    docs = spark.createDataFrame([(i, "abc"[i % 3], 10) for i in range(30)] + [(99, None, 10)],
                                 "doc_id bigint, source string, size bigint")
    weights = spark.createDataFrame([("a", 1.0), ("b", 3.0)], "source string, weight double")
    taken = {}
    for r in mixing.mix_sources(docs, weights, total=200.0).collect():
        taken.setdefault(r.source, []).append(r.taken)
    assert {s: (len(t), sum(t)) for s, t in taken.items()} == {"a": (10, 50), "b": (10, 150), "c": (10, 0), None: (1, 0)}


def test_shared_suffixes_across_partition_edges(spark):
    rows = [(s, t, d) for s in range(40) for t in range(s % 4) for d in range(t, 60, 7)] + [(99, 5, d) for d in range(500)]
    expected = {s for s, _, _ in rows if len({t for s2, t, _ in rows if s2 == s}) > 1}
    table = spark.createDataFrame(rows, "suffix long, text_key long, doc_id long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for parts in ("2", "31"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        found = [r.suffix for r in passages._shared_suffixes(table).collect()]
        assert sorted(found) == sorted(expected)
    spark.conf.set("spark.sql.shuffle.partitions", before)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_cut_passages_keep_columns_of_any_name(spark):
    shared = " ".join(f"w{k}" for k in range(60))
    docs = spark.createDataFrame([(1, shared, "a", "b", "c"), (2, "x " + shared + " y", "d", "e", "f")],
                                 "doc_id bigint, text string, text_key string, _key string, cuts string")
    left = passages.cut_passages(docs, passages.repeated_passages(docs)).orderBy("doc_id").collect()
    assert [tuple(r) for r in left] == [(1, shared, "a", "b", "c"), (2, "x y", "d", "e", "f")]
