"""Links and groups of vectors against a comparison of all pairs."""

import numpy as np

from wayfold.llm import vector_graph
from wayfold.llm.vector_graph import near_duplicate_vectors


def _expected(rows, least=0.95):
    ids = [i for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    v = np.array([dict(rows)[i] for i in ids], np.float64)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    linked = v @ v.T >= least
    group = np.array(ids)
    for _ in ids:
        group = np.where(linked, group[None, :], max(ids)).min(axis=1)
    out = {i: (0, i) for i, _ in rows}
    return out | {i: (int(n) - 1, int(g)) for i, n, g in zip(ids, linked.sum(axis=1), group)}


def test_matches_all_pairs(spark, monkeypatch):
    """Made-up vectors: scattered ones, groups of near and exact copies, a chain, and unusable ones."""
    monkeypatch.setattr(vector_graph, "SHARD_SIZE", 100)
    rng = np.random.default_rng(7)
    vectors = [rng.normal(size=16) for _ in range(400)]
    for size in (2, 3, 30, 150):
        base = rng.normal(size=16)
        vectors += [base + rng.normal(size=16) * 0.05 for _ in range(size)]
    vectors += [vectors[0]] * 20 + [vectors[1] * 3, -vectors[1]]
    a, b = np.linalg.qr(rng.normal(size=(16, 2)))[0].T
    vectors += [np.cos(t) * a + np.sin(t) * b for t in np.arange(0, 1.2, 0.2)]
    lists = [[float(np.float32(x)) for x in v] for v in vectors]
    lists += [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    order = rng.permutation(len(lists)).tolist()
    rows = [(i * 3, lists[k]) for i, k in enumerate(order)]
    table = spark.createDataFrame([(i, v, 0, 0) for i, v in rows], "vec_id long, embedding array<float>, shard int, links int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(table, least_recall=1.0).collect()}
    assert got == _expected(rows)


def test_empty_and_unusable(spark):
    table = spark.createDataFrame([(1, None), (2, [0.0, 0.0])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, near_duplicate_vectors(table).collect())) == [(1, 0, 1), (2, 0, 2)]
    assert near_duplicate_vectors(table.where("false")).count() == 0
    one = spark.createDataFrame([(5, [1.0, 0.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in near_duplicate_vectors(one).collect()] == [(5, 0, 5)]
