"""The command-line runner writes a job's result."""

from __future__ import annotations

import os

from tests.conftest import data_dir
from threadwork.__main__ import main


def test_cli_writes_the_result(spark, out_dir):
    out = os.path.join(out_dir, "counts")
    assert main(["table_counts", data_dir("sf0.001"), "--output", out]) == 0
    row = spark.read.parquet(out).first()
    assert row.posts == spark.read.parquet(
        os.path.join(data_dir("sf0.001"), "forum_posts.parquet")).count()
