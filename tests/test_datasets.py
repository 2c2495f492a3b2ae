"""Dataset exposure and storage helpers."""

import os

from pyspark.sql import functions as F

from tests.helpers import rows_of
from wayfold.operators.points import load_trajectories, to_points
from wayfold.sources.records import dataset_scan, register_dataset_views
from wayfold.streaming import fixes as FX


def test_views_expose_nested_and_flat_forms(spark, data_dir):
    recs = spark.read.parquet(os.path.join(data_dir, "odd", "trajectory_records.parquet"))
    register_dataset_views(recs, "metro_all", "metro_nested", "metro_points")
    assert rows_of(spark.table("metro_nested")) == rows_of(dataset_scan(recs, "metro_all"))
    assert rows_of(spark.table("metro_points")) == rows_of(load_trajectories(recs, "metro_all"))


def test_unknown_dataset_reads_empty(spark, data_dir):
    recs = spark.read.parquet(os.path.join(data_dir, "odd", "trajectory_records.parquet"))
    assert dataset_scan(recs, "no such dataset").count() == 0
    assert dataset_scan(recs, "METRO_ALL").count() == 0


def test_assembled_trips_are_valid_dataset_input(spark, data_dir, scratch):
    clean = FX.final_fixes(spark.read.parquet(os.path.join(data_dir, "odd", "gps_fixes.parquet")))
    assembled = FX.trajectory_assembly(clean)
    path = os.path.join(scratch, "assembled")
    FX.write_assembled_dataset(assembled, path, "live")
    stored = spark.read.parquet(path).where(F.col("dataset") == "live")
    pts = to_points(stored.select("trajectory_id", "vehicle_id", "trajectory"))
    expected = clean.where(F.col("trajectory_id").isNotNull())
    assert pts.count() == expected.count()
    assert rows_of(pts.select("trajectory_id", "vehicle_id", "timestamp", "latitude", "longitude")) == rows_of(
        expected.select("trajectory_id", "vehicle_id", "timestamp", "latitude", "longitude")
    )
