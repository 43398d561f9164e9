"""Cutting repeated passages out of documents."""

from __future__ import annotations

from threadwork.llm import passages


def test_only_texts_with_passages_are_sent_to_python(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (2, "x b c y"), (3, None), (None, "b c")], "doc_id bigint, text string")
    cuts = docs.where("doc_id = 2").selectExpr("doc_id", "xxhash64(text) AS text_key", "1L AS start_word", "2L AS n_words")
    done = passages.cut_passages(docs, cuts)
    assert {tuple(r) for r in done.collect()} == {(1, "a b c d"), (2, "x y"), (3, None), (None, "b c")}
    assert "shorten(CASE WHEN" in done._jdf.queryExecution().optimizedPlan().toString()
