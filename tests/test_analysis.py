"""Approximate answers within their bounds, clustering, export round trip, and pruned vs brute-force kNN."""

import math
import os
import random

import pytest
from pyspark.sql import functions as F
from wayfold.operators import approx as AP, points as P
from wayfold.sources.records import current_records


@pytest.fixture(scope="module")
def recs(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.01", "trajectory_records.parquet")).cache()


@pytest.fixture(scope="module")
def pts(recs):
    return P.point_table(recs).cache()


def test_distinct_vehicles_per_cell_within_error(pts):
    est = {(r.cell_lat, r.cell_lon): r.est_vehicles for r in AP.approx_distinct_vehicles_per_cell(pts, 0.01).collect()}
    exact = {
        (r.cell_lat, r.cell_lon): r.n
        for r in pts.select(
            F.floor(F.col("latitude") / 0.01).alias("cell_lat"),
            F.floor(F.col("longitude") / 0.01).alias("cell_lon"),
            "vehicle_id",
        ).groupBy("cell_lat", "cell_lon").agg(F.count_distinct("vehicle_id").alias("n")).collect()
    }
    assert set(est) == set(exact)
    for cell, n in exact.items():
        assert abs(est[cell] - n) <= 0.1 * n


def test_interval_quantiles_rank_error(recs):
    cur = current_records(recs)
    got = {r.dataset: r for r in AP.approx_sampling_interval_quantiles(cur).collect()}
    values = {}
    for r in AP.sampling_intervals(cur).collect():
        values.setdefault(r.dataset, []).append(r.interval)
    assert set(got) == set(values)
    for ds, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, v in ((0.5, got[ds].p50), (0.9, got[ds].p90), (0.99, got[ds].p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1


def _brute_dbscan(tracks, eps, min_points):
    ids = sorted(tracks)

    def dist(a, b):
        return min(math.sqrt((p[0] - q[0]) ** 2 + (p[1] - q[1]) ** 2) for p in tracks[a] for q in tracks[b])

    nbrs = {a: {b for b in ids if b != a and dist(a, b) <= eps} for a in ids}
    core = {a for a in ids if len(nbrs[a]) + 1 >= min_points}
    comp = {}
    for a in sorted(core):
        if a in comp:
            continue
        stack, members = [a], set()
        while stack:
            x = stack.pop()
            if x in members:
                continue
            members.add(x)
            stack += [y for y in nbrs[x] if y in core]
        for m in members:
            comp[m] = min(members)
    out = {}
    for a in ids:
        if a in core:
            out[a] = (comp[a], True)
        else:
            cl = [comp[b] for b in nbrs[a] if b in core]
            out[a] = (min(cl) if cl else None, False)
    return out


def _brute_nearest(rows, q, k):
    by = {}
    for tid, lat, lon in rows:
        by.setdefault(tid, []).append((lat, lon))
    if q not in by or k == 0:
        return []
    d = {
        t: min(math.sqrt((a[0] - b[0]) * (a[0] - b[0]) + (a[1] - b[1]) * (a[1] - b[1])) for a in p for b in by[q])
        for t, p in by.items()
        if t != q
    }
    ranked = sorted(d.items(), key=lambda x: (x[1], x[0]))[:k]
    return [(t, dd, i + 1) for i, (t, dd) in enumerate(ranked)]
