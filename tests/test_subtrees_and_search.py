"""Subtrees as ranges, and word search, on worked rows and stored tables."""

from __future__ import annotations

import math
import re

from tests.conftest import data_dir
from threadwork import schema as S
from threadwork.operators import search, subtrees
from threadwork.plans import jobs
from threadwork.sources.store import TableStore


def test_subtree_is_one_range(spark, out_dir):
    folder = data_dir("sf0.01")
    jobs.comment_subtrees(spark, folder, f"{out_dir}/threads")
    store = TableStore(spark, f"{out_dir}/threads")
    rows = {r.id: r for r in spark.read.parquet(f"{folder}/forum_comments.parquet").collect()}
    replies: dict = {}
    for r in sorted(rows.values(), key=lambda r: r.id):
        replies.setdefault(r.parent_comment_id, []).append(r.id)

    def beneath(top):
        out, todo = [], list(reversed(replies.get(top, [])))
        while todo:
            out.append(todo.pop())
            todo += reversed(replies.get(out[-1], []))
        return out

    places = {r.id: r for r in store.read("places").collect()}
    assert set(places) == set(rows)
    inside = [i for i, p in places.items() if p.root_id is not None]
    widest = max(inside, key=lambda i: places[i].last_position - places[i].position)
    deepest = max(inside, key=lambda i: places[i].position)
    outside = next(i for i, p in places.items() if p.root_id is None)
    for comment in (widest, deepest, replies[widest][-1], inside[0]):
        found = subtrees.replies_beneath(store, comment)
        assert [r.id for r in found.collect()] == beneath(comment)
        plan = found._jdf.queryExecution().explainString(
            spark.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(position", plan) or not beneath(comment)
    assert subtrees.replies_beneath(store, outside).count() == 0
    assert subtrees.replies_beneath(store, -5).count() == 0


def test_search_worked_rows(spark, out_dir):
    texts = [(1, "Red apple", None), (2, None, "APPLE apple; äpple pie!"), (3, "pie", "chart 42"), (4, "", None)]
    posts = spark.createDataFrame([(i, 1, 1, t, None, x) for i, t, x in texts], S.FORUM_SCHEMAS["posts"])
    index = search.write_index(spark, posts, f"{out_dir}/index")
    searches = spark.createDataFrame([(1, "apple Apple"), (2, "Pie-42"), (3, "plum"), (4, "?!"), (5, None), (6, "ÄPPLE")],
                                     "search_id long, text string")

    def weight(n, f, length):
        return math.log(1 + (4 - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / (9 / 4)))

    found = {(r.search_id, r.rank): (r.post_id, r.score) for r in search.search(index, searches).collect()}
    assert found == {
        (1, 1): (1, round(weight(2, 1, 2), 6)) if weight(2, 1, 2) > weight(2, 2, 4) else (2, round(weight(2, 2, 4), 6)),
        (1, 2): (2, round(weight(2, 2, 4), 6)) if weight(2, 1, 2) > weight(2, 2, 4) else (1, round(weight(2, 1, 2), 6)),
        (2, 1): (3, round(weight(2, 1, 3) + weight(1, 1, 3), 6)), (2, 2): (2, round(weight(2, 1, 4), 6)),
        (6, 1): (2, round(weight(1, 1, 4), 6))}
    assert search.search(index, searches, top=1).count() == 3
