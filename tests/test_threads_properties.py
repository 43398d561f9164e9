"""Thread structure against brute force on built graphs with odd shapes:
deep chains, loops, parents on other posts and parents that do not exist."""

from __future__ import annotations

import json

import pytest

from threadwork import schema as S
from threadwork.operators import ancestry, deletes, threads

# (id, post_id, parent_comment_id)
EDGES = [
    (1, 10, None), (2, 10, 1), (3, 10, 2), (4, 10, 1), (5, 10, 4),
    (6, 11, 2),                      # reply on another post than its parent
    (7, 10, 99),                     # parent that is no comment
    (8, 10, 7),                      # below a missing parent
    (20, 12, 21), (21, 12, 20),      # two comments that are each other's parent
    (22, 12, 20),                    # leads into the loop
    (30, 12, 30),                    # its own parent
    (40, 13, None),
]
CHAIN = [(100 + i, 14, (100 + i - 1) if i else None) for i in range(150)]


def comments_df(spark, edges):
    return spark.createDataFrame(
        [(i, p, (i % 3) or None, parent, f"text {i}") for i, p, parent in edges], S.COMMENTS)


def brute(edges):
    parent = {i: par for i, _, par in edges}
    out = {}
    for i, _, _ in edges:
        seen, cur, walk = {i}, parent[i], []
        status = None
        while True:
            if cur is None:
                status = "root"
                break
            if cur not in parent:
                status = "missing"
                break
            if cur in seen:
                status = "cycle"
                break
            seen.add(cur)
            walk.append(cur)
            cur = parent[cur]
        if status == "cycle" and cur == i:
            loop = walk.index(i) + 1 if i in walk else len(walk) + 1
        else:
            loop = None
        out[i] = (status, walk, loop)
    return out


@pytest.fixture(scope="module")
def graph(spark):
    edges = EDGES + CHAIN
    return edges, ancestry.comment_ancestry(comments_df(spark, edges)).collect()


def test_depth_and_root(graph, spark):
    edges, anc = graph
    expect = brute(edges)
    depths = {r.id: (r.root_id, r.depth) for r in ancestry.comment_depths(
        spark.createDataFrame(anc)).collect()}
    for i, (status, walk, _) in expect.items():
        if status == "root":
            assert depths[i] == ((walk[-1] if walk else i), len(walk) + 1)
        else:
            assert depths[i] == (None, None)
    assert depths[249] == (100, 150)


def test_cycles(graph, spark):
    edges, anc = graph
    got = {r.id: r.cycle_length for r in ancestry.parent_cycles(spark.createDataFrame(anc)).collect()}
    assert got == {20: 2, 21: 2, 30: 1}


def test_descendants_count_each_walker_once(graph, spark):
    edges, anc = graph
    expect = brute(edges)
    counts = {i: 0 for i, _, _ in edges}
    for i, (_, walk, _) in expect.items():
        for a in set(walk):
            if a in counts and a != i:
                counts[a] += 1
    got = {r.id: r.descendants for r in ancestry.comment_descendant_counts(
        spark.createDataFrame(anc)).collect()}
    assert got == counts
    assert got[20] == 2 and got[21] == 2 and got[100] == 149


def _requests(spark, ids):
    return spark.createDataFrame([(n, None, "comment", i) for n, i in enumerate(ids)],
                                 S.DELETE_REQUESTS)


def test_delete_closure_follows_same_post_replies_only(spark):
    comments = comments_df(spark, EDGES + CHAIN)
    gone = {r.id for r in deletes.comment_closure(comments, _requests(spark, [1, 20, 100])
                                                  .selectExpr("entity_id AS id")).collect()}
    assert gone == {1, 2, 3, 4, 5, 20, 21, 22} | {100 + i for i in range(150)}
    assert 6 not in gone


def test_delete_of_unknown_comment_changes_nothing(spark):
    comments = comments_df(spark, EDGES)
    assert deletes.comment_closure(comments, spark.range(5000, 5001)).count() == 0


def _tree(edges, users, roots_post, depth_cap=None):
    kids = {}
    for i, _, par in edges:
        kids.setdefault(par, []).append(i)

    def node(i, depth):
        obj = {"comment_id": i, "username": users.get(i), "text_content": f"text {i}"}
        if depth_cap is None or depth < depth_cap:
            obj["children"] = [node(c, depth + 1) for c in sorted(kids.get(i, []))]
        return obj
    roots = sorted(i for i, p, par in edges if par is None and p == roots_post)
    return [node(r, 1) for r in roots]


def test_full_and_three_level_trees_match_brute_force(spark):
    edges = EDGES + CHAIN
    users_rows = [(1, "one", None), (2, "two", None), (2, "two", None)]  # a repeated user row
    names = {i: {1: "one", 2: "two"}.get(i % 3) for i, _, _ in edges}
    forum = S.Forum(users=spark.createDataFrame(users_rows, S.USERS),
                    topics=spark.createDataFrame([], S.TOPICS),
                    posts=spark.createDataFrame(
                        [(p, 1, None, "t", None, "x") for p in (10, 11, 12, 13, 14, 15)], S.POSTS),
                    comments=comments_df(spark, edges), votes=spark.createDataFrame([], S.VOTES))
    full = {r.post_id: json.loads(r.comment_tree)
            for r in threads.full_comment_trees(forum).collect()}
    three = {r.post_id: json.loads(r.comment_tree) for r in threads.comment_trees(forum).collect()}
    for post in (10, 11, 12, 13, 14, 15):
        assert full[post] == _tree(edges, names, post)
        assert three[post] == _tree(edges, names, post, depth_cap=3)


def test_trees_assembled_over_many_id_ranges_keep_order(spark, monkeypatch):
    monkeypatch.setattr(threads, "ASSEMBLY_ID_RANGE", 3)
    test_full_and_three_level_trees_match_brute_force(spark)


@pytest.mark.parametrize("seed", [3, 11])
def test_random_parent_graphs_match_brute_force(spark, seed):
    import random
    rnd = random.Random(seed)
    n = 60
    edges = []
    for i in range(1, n + 1):
        roll = rnd.random()
        if roll < 0.2:
            parent = None
        elif roll < 0.25:
            parent = 1000 + i          # a parent id that is no comment
        else:
            parent = rnd.randint(1, n)  # anywhere, loops included
        edges.append((i, rnd.randint(1, 4), parent))
    anc = ancestry.comment_ancestry(comments_df(spark, edges))
    expect = brute(edges)
    depths = {r.id: (r.root_id, r.depth) for r in ancestry.comment_depths(anc).collect()}
    loops = {r.id: r.cycle_length for r in ancestry.parent_cycles(anc).collect()}
    below = {r.id: r.descendants for r in ancestry.comment_descendant_counts(anc).collect()}
    counts = {i: 0 for i, _, _ in edges}
    for i, (status, walk, loop) in expect.items():
        if status == "root":
            assert depths[i] == ((walk[-1] if walk else i), len(walk) + 1)
        else:
            assert depths[i] == (None, None)
        assert loops.get(i) == loop
        for a in set(walk):
            if a in counts and a != i:
                counts[a] += 1
    assert below == counts


@pytest.mark.parametrize("seed", [5])
def test_random_delete_closures_match_brute_force(spark, seed):
    import random
    rnd = random.Random(seed)
    n = 60
    edges = [(i, rnd.randint(1, 3), None if rnd.random() < 0.2 else rnd.randint(1, n))
             for i in range(1, n + 1)]
    seeds = rnd.sample(range(1, n + 1), 4) + [999]
    post = {i: p for i, p, _ in edges}
    gone, frontier = set(), [s for s in seeds if s in post]
    while frontier:
        gone |= set(frontier)
        frontier = [i for i, p, par in edges
                    if par in set(frontier) and post.get(par) == p and i not in gone]
    got = {r.id for r in deletes.comment_closure(
        comments_df(spark, edges), spark.createDataFrame([(s,) for s in seeds], "id long"))
        .collect()}
    assert got == gone
