"""Hand-built records with the awkward cases: corners, repeats, nulls, short locations, ties."""

import math

import pytest
from pyspark.sql import functions as F

from wayfold import Box
from wayfold.operators import points as P
from wayfold.schemas import TRAJECTORY


def s(lat, lon, t):
    return {"location": [lat, lon] if lon is not None else [lat], "timestamp": t}


EDGE_RECORDS = [
    (1, 7, [s(15.0, 35.0, 200), s(10.0, 30.0, 100), s(25.0, 35.0, 150), s(12.0, 32.0, 201)]),
    (2, 7, [s(15.0, 36.0, 99), s(15.0, 36.0, 120), s(15.0, 36.0, 120)]),
    (3, 8, [s(16.0, 35.0, 130)]),
    (3, 10, [s(16.0, 35.0, 130)]),
    (4, 9, [s(25.0, 35.0, 900)]),
    (4, 9, [s(60.0, 60.0, 910)]),
    (5, 9, [s(35.0, 15.0, 140)]),
    (6, 9, []),
    (7, 9, None),
    (8, None, [s(20.0, 39.0, 160)]),
    (9, 9, [s(15.0, None, 170)]),
    (10, 9, [s(11.0, 39.0, None)]),
]


@pytest.fixture(scope="module")
def records(spark):
    return spark.createDataFrame(EDGE_RECORDS, TRAJECTORY)


@pytest.fixture(scope="module")
def points(records):
    return P.to_points(records).cache()


BOX = Box(lat_min=10.0, lon_min=30.0, lat_max=20.0, lon_max=40.0)


def range_rows(df):
    return {(r.trajectory_id, r.vehicle_id): list(r.timestamp) for r in df.collect()}


def test_point_table_drops_unusable_samples(points):
    assert points.count() == 14


def test_parallel_arrays_keep_nulls_and_lengths(spark):
    recs = spark.createDataFrame([(1, 1, [s(1.0, 2.0, 3), None]), (2, 1, None), (3, 1, [])], TRAJECTORY)
    rows = {r.trajectory_id: (r.location, r.timestamp) for r in P.parallel_arrays(recs).collect()}
    assert rows[1] == ([[1.0, 2.0], None], [3, None])
    assert rows[2] == (None, None)
    assert rows[3] == ([], [])


def test_distinct_trajectories_ignores_vehicle(records):
    got = P.distinct_trajectories(records).where("trajectory_id IN (3, 4)").count()
    assert got == 3


def test_unnest_counts_every_element(records):
    assert P.unnest_samples(records).count() == 15
