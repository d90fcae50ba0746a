"""Connected components against a plain union-find."""

from __future__ import annotations

import random

from tunefeed.operators.graph import connected_components


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def components(spark, nodes, edges):
    found = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node long"), spark.createDataFrame(edges, "src long, dst long")
    )
    return {r.node: r.component for r in found.collect()}


def test_long_chain_in_any_order(spark):
    order = random.Random(1).sample(range(2000), 2000)
    edges = list(zip(order, order[1:])) + [(n, n + 1) for n in range(3000, 3400)]
    nodes = [*range(2000), *range(3000, 3402)]
    assert components(spark, nodes, edges) == union_find(nodes, edges)


def test_random_graph_with_loops_repeats_and_loners(spark):
    rng = random.Random(2)
    nodes = list(range(400))
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(150)] * 2 + [(7, 7)] + [(399, n) for n in range(40)]
    assert components(spark, nodes, edges) == union_find(nodes, edges)


def test_no_edges(spark):
    assert components(spark, [3, 4], []) == {3: 3, 4: 4}
