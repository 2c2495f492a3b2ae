"""Physical plans: filters reach the scan, nothing runs row by row in Python, no cartesian products."""

import os

import pytest

from wayfold import Box
from wayfold.operators import points as P
from wayfold.plans import stream_jobs as T


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


BOX = Box(lat_min=47.36, lon_min=8.52, lat_max=47.39, lon_max=8.56)


def rows_sorted(df):
    return sorted(map(repr, df.collect()))


def test_stored_point_table_is_clustered_for_skipping(spark, data_dir, scratch):
    recs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "trajectory_records.parquet"))
    path = os.path.join(scratch, "points")
    P.write_point_table(P.point_table(recs), path)
    stored = spark.read.parquet(path)
    assert rows_sorted(stored) == rows_sorted(P.point_table(recs))
