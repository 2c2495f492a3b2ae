"""The live GPS fix feed: clean ingest and the reports built on it.

A fix is usable when its timestamp is present and its location has two
coordinates, neither null nor NaN.  It is late when it arrives more than an
hour after its own timestamp.  The clean point table holds one row per
distinct (vehicle_id, trajectory_id, timestamp, latitude, longitude) among
usable, timely fixes, with the earliest arrival.

The stream appends each micro-batch's clean rows (already de-duplicated
within the batch) to a folder named after the batch id, overwriting it on
replay, and quarantines unusable and late fixes the same way.  Restarts
resume from the checkpoint and a replayed batch rewrites its own folder, so
nothing is lost or doubled.  Readers collapse repeats across batches with a
grouped minimum of the arrival time, which is exact whatever the batch
boundaries were.

Per-vehicle sequence reports (trips, zone entries) need each fix's
predecessor.  One vehicle may send a large share of the feed, so they use
the sliced sequence helpers of ``wayfold.operators.sequences``: no task ever
orders a whole vehicle's history.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.geometry import Box
from wayfold.operators.boxjoin import box_point_join
from wayfold.operators.sequences import SLICE_SECONDS, number_runs, with_previous
from wayfold.operators.zones import enters_box, zone_boxes
from wayfold.session import dynamic_overwrite, finished_folders, read_parquet_or_empty

LATE_AFTER_SECONDS = 3600
FIX_KEY = ["vehicle_id", "trajectory_id", "timestamp", "latitude", "longitude"]
WINDOW_SECONDS = 300


def _lat() -> Column:
    return F.get(F.col("location"), 0)


def _lon() -> Column:
    return F.get(F.col("location"), 1)


def usable() -> Column:
    lat, lon = _lat(), _lon()
    return (
        F.col("timestamp").isNotNull()
        & lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
    )


def late() -> Column:
    """Arrived more than an hour after its own timestamp.

    Whole seconds are compared first, so a device that sends microseconds does not overflow.
    """
    arrived = F.unix_seconds("received_at") - F.lit(LATE_AFTER_SECONDS)
    part = F.unix_micros("received_at") % F.lit(1_000_000) != 0
    return (arrived > F.col("timestamp")) | ((arrived == F.col("timestamp")) & part)


def fix_status() -> Column:
    return F.when(~usable(), F.lit("unusable")).when(late(), F.lit("late")).otherwise(F.lit("clean"))


def clean_rows(fixes: DataFrame) -> DataFrame:
    """Usable, timely fixes as typed rows (repeats still present)."""
    return fixes.where(usable() & ~late()).select(
        "vehicle_id", "trajectory_id", "timestamp",
        _lat().alias("latitude"), _lon().alias("longitude"), "received_at",
    )


def dedup_fixes(rows: DataFrame) -> DataFrame:
    """One row per fix key with its earliest arrival (null trajectory ids group together)."""
    return rows.groupBy(*FIX_KEY).agg(F.min("received_at").alias("received_at"))


def final_fixes(fixes: DataFrame) -> DataFrame:
    """The clean point table the stream converges to, computed from all fixes at once."""
    return dedup_fixes(clean_rows(fixes))


def quarantined_fixes(fixes: DataFrame) -> DataFrame:
    """Unusable and late fixes with the reason."""
    return fixes.withColumn("reason", fix_status()).where(F.col("reason") != "clean")


def start_fix_ingest(fixes_stream: DataFrame, store: str, checkpoint: str, available_now: bool = True,
                     after_batch=None):
    """Start the clean ingest of a fix stream into ``store``; returns the StreamingQuery.

    ``store/clean/batch=<id>`` and ``store/quarantine/batch=<id>`` hold each
    micro-batch's output, written with overwrite so a replay is idempotent.
    ``after_batch(batch, batch_id)``, when given, runs after each batch is
    stored, for reports kept current with the feed.
    """
    clean_dir = os.path.join(store, "clean")
    quarantine_dir = os.path.join(store, "quarantine")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        dedup_fixes(clean_rows(batch)).write.mode("overwrite").parquet(
            os.path.join(clean_dir, f"batch={batch_id}")
        )
        quarantined_fixes(batch).write.mode("overwrite").parquet(
            os.path.join(quarantine_dir, f"batch={batch_id}")
        )
        if after_batch is not None:
            after_batch(batch, batch_id)
        batch.unpersist()

    writer = fixes_stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


FIX_TABLE_SCHEMA = (
    "vehicle_id bigint, trajectory_id bigint, timestamp bigint, latitude double, longitude double, "
    "received_at timestamp, batch int"
)


def read_fix_table(spark: SparkSession, store: str) -> DataFrame:
    """The clean point table of a store: repeats across batches collapsed to the first arrival."""
    rows = read_parquet_or_empty(spark, os.path.join(store, "clean"), FIX_TABLE_SCHEMA)
    return dedup_fixes(rows.drop("batch"))


# --- reports over the clean point table ----------------------------------------------


def late_fix_report(fixes: DataFrame) -> DataFrame:
    """Per vehicle and UTC day of arrival: rows, unusable, late, repeats and the largest lag."""
    is_usable = usable()
    clean = is_usable & ~late()
    key = F.struct(F.col("trajectory_id"), F.col("timestamp"), _lat(), _lon())
    lag = F.try_subtract(F.unix_seconds("received_at"), F.col("timestamp"))
    return (
        fixes.withColumn("day", F.to_date(F.to_utc_timestamp("received_at", F.current_timezone())))
        .groupBy("vehicle_id", "day")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(~is_usable, 1)).alias("n_unusable"),
            F.count(F.when(is_usable & late(), 1)).alias("n_late"),
            (F.count(F.when(clean, 1)) - F.count_distinct(F.when(clean, key))).alias("n_repeats"),
            F.max(F.when(F.col("timestamp").isNotNull(), lag)).cast("long").alias("max_lag_seconds"),
        )
    )


def range_monitor(clean: DataFrame, box: Box, time_min: int, time_max: int) -> DataFrame:
    """Standing spatio-temporal range answer over the clean fixes, arrays in time order."""
    b = box.sorted()
    matched = clean.where(
        F.col("latitude").between(b.lat_min, b.lat_max)
        & F.col("longitude").between(b.lon_min, b.lon_max)
        & F.col("timestamp").between(F.lit(int(time_min)), F.lit(int(time_max)))
    )
    grouped = matched.groupBy("trajectory_id", "vehicle_id").agg(
        F.array_sort(F.collect_list(F.struct("timestamp", "latitude", "longitude"))).alias("pts")
    )
    return grouped.select(
        "trajectory_id", "vehicle_id",
        F.transform("pts", lambda p: p.getField("timestamp")).alias("timestamp"),
        F.transform("pts", lambda p: F.array(p.getField("latitude"), p.getField("longitude"))).alias("location"),
    )


def zone_window_counts(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Fixes and distinct vehicles per zone and 300-second window of fix time."""
    boxes = zone_boxes(zones).select("zone_id", "lat_lo", "lat_hi", "lon_lo", "lon_hi")
    inside = box_point_join(clean, boxes)
    return (
        inside.withColumn(
            "window_start",
            (F.floor(F.col("timestamp") / F.lit(WINDOW_SECONDS)) * F.lit(WINDOW_SECONDS)).cast("long"),
        )
        .groupBy("zone_id", "window_start")
        .agg(F.count(F.lit(1)).alias("n_fixes"), F.count_distinct("vehicle_id").alias("n_vehicles"))
    )


def trajectory_assembly(clean: DataFrame) -> DataFrame:
    """Clean fixes with a trip id assembled into nested trajectory records, in time order."""
    grouped = (
        clean.where(F.col("trajectory_id").isNotNull())
        .groupBy("trajectory_id", "vehicle_id")
        .agg(F.array_sort(F.collect_list(F.struct("timestamp", "latitude", "longitude"))).alias("pts"))
    )
    return grouped.select(
        "trajectory_id",
        "vehicle_id",
        F.transform(
            "pts",
            lambda p: F.struct(
                F.array(p.getField("latitude"), p.getField("longitude")).alias("location"),
                p.getField("timestamp").alias("timestamp"),
            ),
        ).alias("trajectory"),
    )


def write_assembled_dataset(assembled: DataFrame, path: str, dataset: str) -> None:
    """Store assembled records as a named dataset, replacing that dataset's partition."""
    with dynamic_overwrite(assembled.sparkSession):
        assembled.withColumn("dataset", F.lit(dataset)).write.mode("overwrite").partitionBy("dataset").parquet(path)


def vehicle_positions(clean: DataFrame) -> DataFrame:
    """Each vehicle's distinct (timestamp, latitude, longitude), trip ids ignored."""
    return clean.select("vehicle_id", "timestamp", "latitude", "longitude").distinct()


def sessionize(clean: DataFrame, gap_seconds: int = 600, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Cut each vehicle's fixes into trips wherever it is silent longer than ``gap_seconds``.

    Trip numbers are running counts of trip starts, computed per
    (vehicle, slice) and offset by the starts of earlier slices, so no
    window spans a whole vehicle.
    """
    rows = with_previous(vehicle_positions(clean), ["vehicle_id"], slice_seconds)
    starts = rows.withColumn(
        "_start",
        (F.col("prev_ts").isNull() | ((F.col("timestamp") - F.col("prev_ts")) > F.lit(int(gap_seconds)))).cast("int"),
    )
    numbered = number_runs(starts, ["vehicle_id"], "_start", "session_no", slice_seconds)
    return numbered.groupBy("vehicle_id", "session_no").agg(
        F.min("timestamp").alias("start_ts"),
        F.max("timestamp").alias("end_ts"),
        F.count(F.lit(1)).alias("n_points"),
    )


def vehicle_last_position(clean: DataFrame) -> DataFrame:
    """Each vehicle's latest fix: greatest time, then latitude, longitude, known trip id first."""
    best = F.max(
        F.struct(
            "timestamp", "latitude", "longitude",
            F.col("trajectory_id").isNotNull().alias("_has_trip"),
            "trajectory_id", "received_at",
        )
    )
    return clean.groupBy("vehicle_id").agg(best.alias("b")).select(
        "vehicle_id", "b.trajectory_id", "b.timestamp", "b.latitude", "b.longitude", "b.received_at"
    )


def upsert_last_positions(batch_positions: DataFrame, table: str) -> DataFrame:
    """Merge newer positions into a stored per-vehicle table; an older fix never wins.

    Each merge writes a new version of the table and readers take the last complete one, so a stop
    at any moment leaves the positions readable.  Returns the merged positions.
    """
    spark = batch_positions.sparkSession
    versions = finished_folders(spark, os.path.join(table, "version-*"))
    rows = batch_positions
    if versions:
        rows = spark.read.schema(batch_positions.schema).parquet(versions[-1]).unionByName(rows)
    path = os.path.join(table, f"version-{len(versions):08d}-{uuid.uuid4().hex}")
    vehicle_last_position(dedup_fixes(rows)).write.parquet(path)
    return read_last_positions(spark, table)


def read_last_positions(spark: SparkSession, table: str) -> DataFrame:
    """The last complete version of a stored per-vehicle table."""
    versions = finished_folders(spark, os.path.join(table, "version-*"))
    return read_parquet_or_empty(spark, versions[-1] if versions else table, FIX_TABLE_SCHEMA.rpartition(",")[0])


def zone_entry_alerts(clean: DataFrame, zones: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """One alert per zone entry: a fix inside a zone whose predecessor was outside it (or absent)."""
    rows = with_previous(vehicle_positions(clean), ["vehicle_id"], slice_seconds)
    entries = box_point_join(rows, zone_boxes(zones).drop("zone_name")).where(enters_box())
    return entries.select(
        "zone_id", "vehicle_id", F.col("timestamp").alias("entry_ts"), "latitude", "longitude"
    )


def final_zone_windows(spark: SparkSession, store: str, zones: DataFrame, batch_id: int, out: str) -> None:
    """Emit the zone windows that became final with this batch into ``out/batch=<id>``.

    A window is final once the feed has delivered a fix received more than
    an hour after the window's end: any later fix of that window would be
    late.  Arrival high-water marks are kept per batch, so each window is
    emitted exactly once, and a replayed batch rewrites only its own output.
    """
    marks_dir = os.path.join(out, "_marks")
    clean = read_fix_table(spark, store)
    hwm = clean.agg(F.max(F.unix_seconds("received_at")).alias("hwm")).first()["hwm"]
    marks = read_parquet_or_empty(spark, marks_dir, "batch bigint, hwm bigint")
    prev = marks.where(F.col("batch") < batch_id).agg(F.max("hwm")).first()[0]
    spark.createDataFrame([(int(batch_id), hwm)], "batch bigint, hwm bigint").write.mode("overwrite").parquet(
        os.path.join(marks_dir, f"part-batch={batch_id}")
    )
    if hwm is None:
        return
    close = F.col("window_start") + F.lit(WINDOW_SECONDS + LATE_AFTER_SECONDS)
    ready = close <= F.lit(int(hwm))
    if prev is not None:
        ready = ready & (close > F.lit(int(prev)))
    zone_window_counts(clean, zones).where(ready).write.mode("overwrite").parquet(
        os.path.join(out, f"batch={batch_id}")
    )
