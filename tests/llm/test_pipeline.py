"""The corpus pipeline on small made-up tables: planted cases, odd rows and an empty table."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, text_key string"
SYLLABLES = ["ka", "lo", "mi", "ter", "un", "é", "os", "ing", "ra", "da", "vu", "pel"]


def prose(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(n))


def store(spark, folder, rows):
    docs = spark.createDataFrame([(i, t, "en", s, len(t or ""), "k") for i, t, s in rows], SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    return docs


def test_stages_act_on_planted_rows(spark, out_dir):
    rng = random.Random(3)
    good = [(i, prose(rng, rng.randint(60, 200)), f"s{i % 3}") for i in range(150)]
    junk = [(1000 + i, "### $$$ " * rng.randint(20, 90) + prose(rng, 5).upper(), "s1") for i in range(60)]
    item, shared = prose(rng, 30), prose(rng, 70)
    planted = [(2000, good[3][1], "s0"), (2001, good[3][1], None), (2002, prose(rng, 80) + " " + item, "s1"),
               (2003, shared + " " + prose(rng, 90), "s0"), (2004, prose(rng, 90) + " " + shared, "s2"),
               (None, prose(rng, 100), "s1"), (2005, None, "s1"), (2006, "", "s1"), (2003, None, None)]
    docs = store(spark, out_dir, good + junk + planted)
    spark.createDataFrame([(i, int(i < 1000)) for i, _, _ in good + junk], "doc_id bigint, quality int").write.parquet(
        f"{out_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{out_dir}/benchmark.parquet")
    seen = {}
    kept = docs
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, kept, out_dir).cache()
        seen[name] = {r.doc_id for r in kept.select("doc_id").collect()}
        assert name == "source mix" or kept.schema == docs.schema
    clean = {i for i, _, _ in good}
    assert clean <= seen["quality classifier"] and not any(1000 <= (i or 0) < 1060 for i in seen["quality classifier"])
    assert clean <= seen["near duplicates"] and not {2000, 2001} & seen["near duplicates"]
    assert {2002, 2003, 2004} <= seen["repeated passages"]
    assert 2002 not in seen["benchmark decontamination"] and clean <= seen["benchmark decontamination"]
    assert not any(shared in r.text for r in kept.where("doc_id = 2004").collect())


def test_no_documents(spark, out_dir):
    store(spark, out_dir, [])
    spark.createDataFrame([(1, 1)], "doc_id bigint, quality int").write.parquet(f"{out_dir}/labels.parquet")
    spark.createDataFrame([(1, "text")], "item_id bigint, text string").write.parquet(f"{out_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, out_dir).count() == 0
