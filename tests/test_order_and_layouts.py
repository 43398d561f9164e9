"""Row order of presented results, and sortedness of the stored layouts."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from threadwork.plans import jobs
from threadwork.sources.layouts import LOOKUP_LAYOUTS


def _key(value):
    return (value is None, value)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_name_ordered_lists(spark, folder):
    path = data_dir(folder)
    for name, col in (("inactive_users", "username"), ("users_without_posts", "username"),
                      ("topics_without_posts", "name")):
        values = [r[col] for r in getattr(jobs, name)(spark, path).collect()]
        assert values, name
        assert [_key(v) for v in values] == sorted(_key(v) for v in values), name


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_id_ordered_lists(spark, folder):
    path = data_dir(folder)
    for name, descending in (("latest_posts_in_topic", True), ("latest_posts_by_user", True),
                             ("top_level_comments", True), ("latest_comments_by_user", True),
                             ("posts_by_url", False), ("comment_replies", False)):
        ids = [r.id for r in getattr(jobs, name)(spark, path).collect()]
        assert ids == sorted(ids, reverse=descending), name
        assert len(ids) == len(set(ids)), name


def test_newest_lists_are_capped_at_n(spark):
    path = data_dir("sf0.01")
    assert jobs.latest_posts_in_topic(spark, path, n=5).count() == 5
    per_topic = jobs.latest_posts_per_topic(spark, path, n=3)
    assert max(r["count"] for r in per_topic.groupBy("topic_id").count().collect()) <= 3


def test_layouts_are_sorted_within_each_file(spark, out_dir):
    root = os.path.join(out_dir, "layouts")
    counts = dict(jobs.write_lookup_layouts(spark, data_dir("sf0.01"), root).collect())
    assert set(counts) == set(LOOKUP_LAYOUTS)
    for name, (_, _, order) in LOOKUP_LAYOUTS.items():
        col, direction = order[0].split()
        second, second_dir = order[1].split()
        files = glob.glob(os.path.join(root, name, "*.parquet"))
        total = 0
        for f in files:
            t = pq.read_table(f, columns=[col, second]).to_pylist()
            total += len(t)
            # Ascending layout keys place NULL first.
            keys = [((r[col] is not None, r[col]), r[second] if second_dir == "ASC" else -r[second])
                    for r in t]
            assert keys == sorted(keys), (name, f)
        assert total == counts[name]
