"""Core numbers against peeling one user at a time."""

from __future__ import annotations

import random

from tests.conftest import data_dir
from threadwork.operators import cores
from threadwork.plans import jobs


def peeled(links):
    near: dict = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
    degree = {a: len(others) for a, others in near.items()}
    out, k = {}, 0
    while degree:
        user = min(degree, key=degree.get)
        k = max(k, degree.pop(user))
        out[user] = (len(near[user]), k)
        for other in near[user] & degree.keys():
            degree[other] -= 1
    return out


def test_core_numbers_equal_peeling(spark):
    rng = random.Random(7)
    pairs = {(rng.randrange(60), rng.randrange(60)) for _ in range(260)}
    pairs |= {(0, b) for b in range(100, 160)} | {(b, b + 1) for b in range(200, 212)}
    pairs |= {(a, b) for a in range(300, 307) for b in range(300, a)}
    links = {(a, b) for a, b in pairs if a != b} | {(b, a) for a, b in pairs if a != b}
    table = spark.createDataFrame(sorted(links), "user_id long, other_id long")
    assert {r[0]: (r[1], r[2]) for r in cores.core_numbers(table).collect()} == peeled(links)
    assert cores.core_numbers(table.limit(0)).count() == 0


def test_forum_core(spark):
    folder = data_dir("sf0.01")
    graph = jobs.reply_graph(spark, folder).collect()
    links = {p for r in graph if r.from_user_id != r.to_user_id
             for p in ((r.from_user_id, r.to_user_id), (r.to_user_id, r.from_user_id))}
    assert {r[0]: (r[1], r[2]) for r in jobs.reply_core_numbers(spark, folder).collect()} == peeled(links)
