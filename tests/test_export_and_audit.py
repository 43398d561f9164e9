"""Legacy export of the forum, audit of a migration, and stale topics."""

from __future__ import annotations

from tests.conftest import data_dir
from threadwork import schema as S
from threadwork.operators import activity, export
from threadwork.plans import jobs


def small_forum(spark):
    def table(name, rows):
        return spark.createDataFrame(rows, S.FORUM_SCHEMAS[name])
    return S.Forum(
        users=table("users", [(1, "ann", None), (2, "b,c", None), (3, " ", None), (4, "dan", None), (4, "dan", None)]),
        topics=table("topics", [(i, f"t{i}", None, None) for i in range(1, 7)]),
        posts=table("posts", [(10, 1, 1, "a", None, "x"), (20, 2, 9, "b", "u", None), (30, 3, None, None, None, None),
                              (40, 4, 4, "c", None, "y"), (11, 1, 4, "d", None, "z"), (50, 99, 1, "e", None, "w")]),
        comments=table("comments", [(1, 10, 4, None, "hi"), (2, 10, 9, 1, None)]),
        votes=table("votes", [(1, 10, 4, 1), (2, 10, 1, 1), (3, 10, 1, 1), (4, 10, 2, 1), (5, 10, 3, 1), (6, 10, 4, -1),
                              (7, 20, 1, 0), (8, 20, 9, 1), (9, 40, None, 1)]))


def test_flat_tables(spark):
    forum = small_forum(spark)
    posts = {r.id: tuple(r)[1:] for r in export.flat_posts(forum).collect()}
    assert posts == {10: ("t1", "ann", "a", None, "x", "ann,ann,dan", "dan"), 11: ("t1", "dan", "d", None, "z", None, None),
                     20: ("t2", None, "b", "u", None, None, None), 30: ("t3", None, None, None, None, None, None),
                     40: ("t4", "dan", "c", None, "y", None, None), 50: (None, "ann", "e", None, "w", None, None)}
    assert {tuple(r) for r in export.flat_comments(forum).collect()} == {(1, "dan", 10, "hi"), (2, None, 10, None)}


def test_stale_topics(spark):
    # Newest posts: t1 11, t2 20, t3 30, t4 40; t5 and t6 have none. Only t1 is behind more than half of the four.
    assert [tuple(r) for r in activity.stale_topics(small_forum(spark)).collect()] == [(1, "t1", 11, 29, 1)]


def test_audit_loses_exactly_the_unmigrated_rows(spark):
    for name in ("sf0.001", "odd"):
        folder = data_dir(name)
        lost = {r.table_name: r["count"] for r in
                jobs.unmigrated_legacy_rows(spark, folder).groupBy("table_name").count().collect()}
        rows = jobs.audit_migration_values(spark, folder).collect()
        assert len(rows) == 10
        assert [(r.table_name, r.column_name, r.lost) for r in rows] == [
            (r.table_name, r.column_name, lost.get(r.table_name, 0)) for r in rows]


def test_exported_tables_can_be_read_as_legacy(spark, out_dir):
    folder = data_dir("sf0.001")
    rows = jobs.export_legacy_tables(spark, folder, out_dir).collect()
    listed = sum(len((r[c] or "").split(",")) for r in rows for c in ("upvotes", "downvotes") if r[c])
    assert jobs.unpivot_votes(spark, out_dir).count() == listed > 0
