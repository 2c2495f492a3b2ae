"""The stored point table: reused while its source is unchanged, rewritten when it changes, pruned by scans."""

import os

from pyspark.sql import functions as F

from tests.helpers import rows_of
from wayfold.operators.points import WEEK_SECONDS, point_table, write_point_table
from wayfold.plans.core_jobs import spatial_range_job
from wayfold.session import scoped_conf
from wayfold.sources.point_store import stored_points

RECORD = (
    "dataset string, batch_id bigint, uploaded_at timestamp, trajectory_id bigint, vehicle_id bigint, "
    "trajectory array<struct<location:array<double>,timestamp:bigint>>"
)


def _batch(spark, batch_id, latitude):
    row = ("city", batch_id, None, 1, 2, [([latitude, 8.5], 100), ([float("nan"), 8.5], 101), None])
    rows = spark.createDataFrame([row], RECORD)
    return rows.withColumn("uploaded_at", F.timestamp_seconds("batch_id"))


def test_points_are_stored_once_and_follow_new_files(spark, scratch):
    path = os.path.join(scratch, "trajectory_records.parquet")
    _batch(spark, 1, 47.0).write.parquet(path)
    first, again = stored_points(spark, scratch), stored_points(spark, scratch)
    assert first.inputFiles() == again.inputFiles()
    _batch(spark, 2, 48.0).write.mode("append").parquet(path)
    renewed = stored_points(spark, scratch)
    assert [r.latitude for r in renewed.collect()] == [48.0]
    assert rows_of(renewed) == rows_of(point_table(spark.read.parquet(path)))


def test_a_table_without_records_has_no_points(spark, scratch):
    spark.createDataFrame([], RECORD).write.parquet(os.path.join(scratch, "trajectory_records.parquet"))
    assert stored_points(spark, scratch).count() == 0


def test_the_range_job_pushes_its_box_into_the_scan(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = spatial_range_job(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan.split("PushedFilters")[1]
    assert "GreaterThanOrEqual(latitude" in pushed and "LessThanOrEqual(longitude" in pushed


def _files(spark, path):
    """Rows and range of times of each stored file."""
    stored = spark.read.parquet(path).groupBy(F.col("_metadata.file_path"))
    return stored.agg(F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last")).collect()


def test_crowded_cells_are_split_and_weeks_are_kept_apart(spark, scratch):
    # Made-up points of eight weeks, half of them in one map cell.
    points = spark.range(40_000).select(
        F.lit("city").alias("dataset"), F.col("id").alias("trajectory_id"),
        F.when(F.col("id") % 2 == 0, 47.01 + F.rand(1) / 100).otherwise(46 + F.rand(2) * 2).alias("latitude"),
        F.when(F.col("id") % 2 == 0, 8.01 + F.rand(3) / 100).otherwise(8 + F.rand(4) * 2).alias("longitude"),
        (F.rand(5) * 8 * WEEK_SECONDS).cast("long").alias("timestamp"),
    )
    path = os.path.join(scratch, "points")
    with scoped_conf(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        write_point_table(points, path)
    files = _files(spark, path)
    assert len(files) == 8 and max(f.n for f in files) < 1.5 * 40_000 / len(files)
    week = range(3 * WEEK_SECONDS, 4 * WEEK_SECONDS)
    assert sum(f.n for f in files if f.last >= week[0] and f.first <= week[-1]) < 40_000 / 2
