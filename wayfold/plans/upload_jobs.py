"""Jobs over raw upload requests: judging bodies, scanning them and ingesting datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.plans import params
from wayfold.session import new_work_path, read_table, stage
from wayfold.sources import datasets as DS
from wayfold.sources import json_bodies as J


def bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "upload_bodies")


def upload_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every upload request judged, with the reason a rejected one cannot become a dataset.

    Rejected uploads are quarantined with what was sent.
    """
    uploads = bodies(spark, tables_dir)
    judged = stage(J.upload_validation(uploads), "judged-uploads")
    DS.rejected_uploads(judged, uploads).write.parquet(new_work_path(spark, "upload-quarantine"))
    return judged


def json_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every upload body read with the declared schema, one row per record found."""
    return J.json_scan(bodies(spark, tables_dir))


def dataset_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every upload into a fresh dataset store and list the records that it then holds."""
    root = new_work_path(spark, "datasets")
    DS.ingest_uploads(spark, bodies(spark, tables_dir), root)
    return DS.stored_trajectories(spark, root).select(
        "dataset",
        "upload_id",
        "trajectory_id",
        "vehicle_id",
        F.when(F.col("trajectory").isNotNull(), F.size("trajectory")).cast("int").alias("n_samples"),
    )


def uploaded_dataset_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every upload, then answer a downtown box query from each stored dataset."""
    root = new_work_path(spark, "datasets")
    DS.ingest_uploads(spark, bodies(spark, tables_dir), root)
    return DS.stored_range(spark, root, params.UPLOAD_BOX)
