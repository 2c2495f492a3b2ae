"""A store of named trajectory datasets on shared storage.

Each ingest writes one version folder under ``root`` (see ``wayfold.sources.versions``):

- ``quarantine/`` the uploads it rejected, with the reason;
- ``trajectories/`` nested records of the datasets it replaced, clustered by dataset;
- ``points/`` the point table derived from them, clustered for range scans;
- ``catalog/`` one row per stored dataset, naming its upload and the version that holds it.

The catalog is written last and lists every dataset, also those of earlier ingests.  An ingest that
is stopped therefore changes nothing, and running it again gives the state it would have given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.geometry import Box
from wayfold.operators.points import to_points, write_point_table
from wayfold.operators.ranges import box_filter, regroup, time_filter
from wayfold.session import new_work_path
from wayfold.sources import json_bodies as J
from wayfold.sources.versions import finished_versions, new_version

CATALOG = "dataset string, upload_id bigint, uploaded_at timestamp, n_records bigint, version string"
STORED_RECORDS = (
    "dataset string, upload_id bigint, uploaded_at timestamp, trajectory_id bigint, vehicle_id bigint, "
    "trajectory array<struct<location:array<double>,timestamp:bigint>>"
)
STORED_POINTS = (
    "dataset string, upload_id bigint, trajectory_id bigint, vehicle_id bigint, point_idx int, timestamp bigint, "
    "latitude double, longitude double"
)
QUARANTINE = (
    "upload_id bigint, dataset string, reason string, uploaded_at timestamp, content_type string, body string"
)


def rejected_uploads(judged: DataFrame, bodies: DataFrame) -> DataFrame:
    """Uploads that were judged unusable, with the reason and what was sent."""
    return (
        judged.where(~F.col("accepted"))
        .select("upload_id", "dataset", "reason")
        .join(bodies.select("upload_id", "uploaded_at", "content_type", "body"), "upload_id")
    )


def ingest_uploads(spark: SparkSession, bodies: DataFrame, root: str) -> DataFrame:
    """Validate upload bodies and store each valid name's latest upload as the dataset of that name.

    A stored dataset stays while the new uploads for its name are not later than its own.  Bodies are
    judged once; only those that become a dataset are parsed again, for their records.  Returns the
    catalog of the store.
    """
    versions = finished_versions(spark, root, "catalog")
    path = new_version(root, versions)
    known, seen = catalog(spark, root), quarantine(spark, root).select("upload_id")

    judged_path = new_work_path(spark, "judged-uploads")
    judged = J.upload_validation(bodies).join(bodies.select("upload_id", "uploaded_at"), "upload_id")
    judged.write.parquet(judged_path)
    judged = spark.read.schema(judged.schema).parquet(judged_path)
    rejected = rejected_uploads(judged.join(seen, "upload_id", "left_anti"), bodies)
    rejected.write.parquet(os.path.join(path, "quarantine"))

    stored = known.select("dataset", F.struct("uploaded_at", "upload_id").alias("stored"))
    latest = (
        judged.where("accepted")
        .groupBy("dataset")
        .agg(F.max(F.struct("uploaded_at", "upload_id", "n_records")).alias("v"))
        .join(stored, "dataset", "left")
        .where(F.col("stored").isNull() | (F.struct("v.uploaded_at", "v.upload_id") > F.col("stored")))
        .select("dataset", "v.*")
    )
    records = J.typed_records(bodies.join(latest.select("upload_id"), "upload_id", "left_semi"))
    by = ["dataset", "trajectory_id"]
    records.repartitionByRange(*by).sortWithinPartitions(*by).write.parquet(os.path.join(path, "trajectories"))
    written = spark.read.schema(STORED_RECORDS).parquet(os.path.join(path, "trajectories"))
    write_point_table(to_points(written), os.path.join(path, "points"))

    added = latest.select(
        "dataset", "upload_id", "uploaded_at", F.col("n_records").cast("long"), F.lit(os.path.basename(path)).alias("version")
    )
    known.join(added, "dataset", "left_anti").unionByName(added).write.parquet(os.path.join(path, "catalog"))
    return catalog(spark, root)


def catalog(spark: SparkSession, root: str) -> DataFrame:
    """One row per stored dataset; none if nothing was ingested yet."""
    versions = finished_versions(spark, root, "catalog")
    if not versions:
        return spark.createDataFrame([], CATALOG)
    return spark.read.schema(CATALOG).parquet(os.path.join(versions[-1], "catalog"))


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every upload that the store has rejected, once, with the reason and what was sent."""
    folders = [os.path.join(v, "quarantine") for v in finished_versions(spark, root, "catalog")]
    return spark.read.schema(QUARANTINE).parquet(*folders) if folders else spark.createDataFrame([], QUARANTINE)


def _stored(spark: SparkSession, root: str, table: str, schema: str, name: str | None) -> DataFrame:
    """Rows of a stored table that belong to the catalogued uploads, of one dataset or of all."""
    listed = catalog(spark, root)
    if name is not None:
        listed = listed.where(F.col("dataset") == F.lit(name))
    folders = [os.path.join(root, r.version, table) for r in listed.select("version").distinct().collect()]
    if not folders:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*folders)
    if name is not None:
        rows = rows.where(F.col("dataset") == F.lit(name))
    return rows.join(listed.select("dataset", "upload_id"), ["dataset", "upload_id"], "left_semi")


def stored_trajectories(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """Nested records of every stored dataset, or of one by its exact name, with the upload they came from."""
    return _stored(spark, root, "trajectories", STORED_RECORDS, name)


def open_dataset(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Nested records of one stored dataset (exact name); an unknown name gives no rows."""
    return stored_trajectories(spark, root, name).select("trajectory_id", "vehicle_id", "trajectory")


def open_points(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """Point table of every stored dataset, or of one by its exact name."""
    return _stored(spark, root, "points", STORED_POINTS, name).drop("upload_id")


def stored_range(
    spark: SparkSession, root: str, box: Box, interval: tuple[int, int] | None = None, name: str | None = None
) -> DataFrame:
    """Samples of every stored dataset (or of one) in a box, and in a closed time interval if one is given.

    One row per dataset, trajectory and vehicle with aligned timestamp and location arrays, as
    ``wayfold.operators.ranges`` gives them for one dataset.  Box and interval reach the scan of the
    stored points.
    """
    points = open_points(spark, root, name)
    if not box.is_valid():
        return regroup(points.where(F.lit(False)), keys=["dataset"])
    inside = box_filter(points, box)
    return regroup(time_filter(inside, *interval) if interval else inside, keys=["dataset"])
