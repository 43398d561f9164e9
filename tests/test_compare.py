"""Comparing stored versions: worked rows, and a copy that follows the stored feed."""

from __future__ import annotations

from tests.conftest import data_dir
from threadwork import schema as S
from threadwork.operators import compare
from threadwork.plans import jobs
from threadwork.sources.store import TableStore


def test_worked_rows(spark):
    old = [(1, "ann", None), (2, "bob", None), (2, "bob", None), (3, None, None), (4, "x ", None), (5, "gone", None)]
    new = [(1, "ann", None), (2, "bob", None), (3, "", None), (4, "x", None), (6, None, None)]
    found = compare.compare_rows(*[spark.createDataFrame(rows, S.USERS) for rows in (old, new)])
    assert {tuple(r) for r in found.drop("last_logged_in_at").collect()} == {
        (3, "changed", "username", ""), (4, "changed", "username", "x"), (5, "removed", None, None),
        (6, "added", None, None)}


def test_a_copy_follows_the_feed(spark, out_dir):
    listed = jobs.compare_store_versions(spark, data_dir("sf0.001"), f"{out_dir}/store", f"{out_dir}/feed")
    store, feed = TableStore(spark, f"{out_dir}/store"), TableStore(spark, f"{out_dir}/feed")
    first, last = store.committed()[0], store.latest()
    seen = {(r.table_name, r.id): r.change for r in listed.collect()}
    assert len(seen) == listed.count() and set(seen.values()) == {"added", "removed", "changed"}
    for table in S.FORUM_TABLES:
        old, new = ({tuple(r) for r in store.read(table, v).collect()} for v in (first, last))
        assert {i for t, i in seen if t == table} == {r[0] for r in old ^ new}
        followed = compare.follow_feed(store.read(table, first), feed.read(table))
        assert {tuple(r) for r in followed.collect()} == new
    assert all(df.isEmpty() for df in compare.compare_versions(store, last, last).values())
