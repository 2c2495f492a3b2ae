"""Connected components against a plain union-find, on chains, stars and repeated edges."""

import random

from wayfold.operators.graph import connected_components


def _expected(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    chain = list(range(100, 164))
    rng.shuffle(chain)
    edges = list(zip(chain, chain[1:]))
    edges += [(7, n) for n in range(8, 30)] + [(3, 3), (7, 8), (8, 7)]
    edges += [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)]
    nodes = sorted({n for e in edges for n in e} | {1, 2, 3})
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node long"), spark.createDataFrame(edges, "src long, dst long")
    )
    assert {r.node: r.component for r in got.collect()} == _expected(nodes, edges)


def test_no_edges(spark):
    nodes = spark.createDataFrame([(4,), (5,)], "node long")
    got = connected_components(nodes, spark.createDataFrame([], "src long, dst long"))
    assert {tuple(r) for r in got.collect()} == {(4, 4), (5, 5)}
