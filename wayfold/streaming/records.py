"""Upload batches of trajectory records arriving as a stream.

Each micro-batch's rows are stored under ``dataset=/batch_id=/epoch=``
partitions with dynamic overwrite, so a replayed micro-batch rewrites only
its own epoch.  Rows of a batch older than the dataset's stored current batch
are not written at all.  A small catalog of (dataset, batch_id, uploaded_at)
per epoch records what arrived; a dataset's current batch is always the one
with the latest ``uploaded_at`` (ties to the larger batch id), so a batch
arriving late with an older stamp never replaces a newer one, and a batch
split over several micro-batches is read whole.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.operators.knn import nearest_ids
from wayfold.operators.points import to_points
from wayfold.session import dynamic_overwrite, read_parquet_or_empty
from wayfold.sources.records import current_batches

CATALOG_SCHEMA = "dataset string, batch_id bigint, uploaded_at timestamp, epoch bigint"
STORED_SCHEMA = (
    "trajectory_id bigint, vehicle_id bigint, "
    "trajectory array<struct<location:array<double>,timestamp:bigint>>, uploaded_at timestamp, "
    "dataset string, batch_id bigint, epoch bigint"
)
POINTS_SCHEMA = (
    "trajectory_id bigint, vehicle_id bigint, point_idx int, timestamp bigint, latitude double, "
    "longitude double, dataset string, batch_id bigint, epoch bigint"
)


def _paths(store: str) -> dict[str, str]:
    return {k: os.path.join(store, k) for k in ("records", "points", "catalog", "answer")}


def read_catalog(spark: SparkSession, store: str) -> DataFrame:
    return read_parquet_or_empty(spark, _paths(store)["catalog"], CATALOG_SCHEMA)


def stored_current_records(spark: SparkSession, store: str) -> DataFrame:
    """Each stored dataset's current batch rows: dataset, batch_id, trajectory_id, vehicle_id, trajectory."""
    cur = current_batches(read_catalog(spark, store)).select("dataset", "batch_id")
    rows = read_parquet_or_empty(spark, _paths(store)["records"], STORED_SCHEMA)
    return rows.join(cur, ["dataset", "batch_id"], "left_semi").select(
        "dataset", "batch_id", "trajectory_id", "vehicle_id", "trajectory"
    )


def stored_current_points(spark: SparkSession, store: str, dataset: str) -> DataFrame:
    """Point table of one stored dataset's current batch (partition-pruned)."""
    cur = current_batches(read_catalog(spark, store).where(F.col("dataset") == dataset)).select("dataset", "batch_id")
    pts = read_parquet_or_empty(spark, _paths(store)["points"], POINTS_SCHEMA).where(F.col("dataset") == dataset)
    return pts.join(cur, ["dataset", "batch_id"], "left_semi").drop("epoch")


def store_record_batch(batch: DataFrame, epoch: int, store: str) -> DataFrame:
    """Store one micro-batch of records; returns the (dataset, batch_id) pairs written."""
    with dynamic_overwrite(batch.sparkSession):
        return _store_record_batch(batch, epoch, store)


def _store_record_batch(batch: DataFrame, epoch: int, store: str) -> DataFrame:
    spark = batch.sparkSession
    paths = _paths(store)
    arrived = batch.groupBy("dataset", "batch_id").agg(F.max("uploaded_at").alias("uploaded_at"))
    known = read_catalog(spark, store)
    stored_current = current_batches(known).select(
        "dataset", F.struct("uploaded_at", "batch_id").alias("_cur")
    )
    newer = (
        arrived.join(stored_current, "dataset", "left")
        .where(F.col("_cur").isNull() | (F.struct("uploaded_at", "batch_id") >= F.col("_cur")))
        .select("dataset", "batch_id", "uploaded_at")
        .cache()
    )
    kept = batch.join(newer.select("dataset", "batch_id"), ["dataset", "batch_id"], "left_semi").withColumn(
        "epoch", F.lit(int(epoch)).cast("bigint")
    )
    kept.select(
        "trajectory_id", "vehicle_id", "trajectory", "uploaded_at", "dataset", "batch_id", "epoch"
    ).write.mode("overwrite").partitionBy("dataset", "batch_id", "epoch").parquet(paths["records"])
    to_points(kept.select("dataset", "batch_id", "epoch", "trajectory_id", "vehicle_id", "trajectory")).write.mode(
        "overwrite"
    ).partitionBy("dataset", "batch_id", "epoch").parquet(paths["points"])
    arrived.withColumn("epoch", F.lit(int(epoch)).cast("bigint")).write.mode("overwrite").partitionBy(
        "epoch"
    ).parquet(paths["catalog"])
    return newer


def start_record_ingest(records_stream: DataFrame, store: str, checkpoint: str, available_now: bool = True):
    """Keep the stored datasets of ``store`` current as record batches stream in."""

    def write_batch(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        store_record_batch(batch, epoch, store)
        batch.unpersist()

    writer = records_stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_knn_answer(spark: SparkSession, store: str) -> DataFrame:
    return read_parquet_or_empty(spark, _paths(store)["answer"], "trajectory_id bigint, distance double, rank int")


def start_knn_monitor(records_stream: DataFrame, store: str, checkpoint: str, dataset: str,
                      query_id: int, k: int, available_now: bool = True):
    """Ingest record batches and rewrite the standing nearest-trajectory answer when ``dataset`` changes.

    The answer is written to a staging folder and then copied over the
    stored answer, so readers never see a partial answer.
    """
    paths = _paths(store)

    def write_batch(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        newer = store_record_batch(batch, epoch, store)
        touched = newer.where(F.col("dataset") == dataset).limit(1).count() > 0
        batch.unpersist()
        if touched:
            spark = batch.sparkSession
            answer = nearest_ids(stored_current_points(spark, store, dataset), query_id, k)
            staged = paths["answer"] + f".epoch-{epoch}"
            answer.write.mode("overwrite").parquet(staged)
            spark.read.parquet(staged).write.mode("overwrite").parquet(paths["answer"])

    writer = records_stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
