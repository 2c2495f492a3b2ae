"""Live feeds: restart without loss or repeats, late batches, final windows, sequence slicing."""

import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import duck_rows, rows_of
from wayfold.operators.points import to_points
from wayfold.plans import stream_jobs as T
from wayfold.sources.records import current_records
from wayfold.streaming import fixes as FX, records as RS
from wayfold.streaming.sources import stream_parquet


def _split_into_files(df, order_col, n, folder):
    """Write ``df`` as ``n`` Parquet files in ``order_col`` order; returns the file paths in order."""
    df.repartitionByRange(n, order_col).sortWithinPartitions(order_col).write.parquet(folder)
    files = [os.path.join(folder, f) for f in sorted(os.listdir(folder)) if f.endswith(".parquet")]
    _in_order(files)
    return files


def _in_order(files):
    """A file stream takes files oldest first, so stamp them one second apart in order."""
    base = 1_700_000_000
    for i, f in enumerate(files):
        os.utime(f, (base + i, base + i))


def _copy(spark, src, dst_folder, name):
    spark.read.parquet(src).write.mode("overwrite").parquet(os.path.join(dst_folder, name))


def test_fix_ingest_survives_a_restart(spark, data_dir, scratch):
    fixes = spark.read.parquet(os.path.join(data_dir, "odd", "gps_fixes.parquet"))
    parts = _split_into_files(fixes, "received_at", 4, os.path.join(scratch, "parts"))
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    store, ck = os.path.join(scratch, "store"), os.path.join(scratch, "ck")

    def run():
        stream = stream_parquet(spark, feed, fixes.schema, max_files_per_trigger=1)
        FX.start_fix_ingest(stream, store, ck).awaitTermination()

    for i, p in enumerate(parts[:2]):
        os.link(p, os.path.join(feed, f"part-{i}.parquet"))
    run()
    for i, p in enumerate(parts[2:], start=2):
        os.link(p, os.path.join(feed, f"part-{i}.parquet"))
    run()
    run()
    assert rows_of(FX.read_fix_table(spark, store)) == rows_of(FX.final_fixes(fixes))
    quarantined = spark.read.parquet(os.path.join(store, "quarantine"))
    assert quarantined.count() == fixes.where(~(FX.usable() & ~FX.late())).count()


def test_zone_windows_are_emitted_once_when_final(spark, data_dir, scratch):
    fixes = spark.read.parquet(os.path.join(data_dir, "odd", "gps_fixes.parquet"))
    zones = spark.read.parquet(os.path.join(data_dir, "odd", "zones.parquet"))
    feed = os.path.join(scratch, "feed")
    _split_into_files(fixes, "received_at", 5, feed)
    store, ck, out = os.path.join(scratch, "store"), os.path.join(scratch, "ck"), os.path.join(scratch, "out")

    def after(batch, batch_id):
        FX.final_zone_windows(spark, store, zones, batch_id, out)

    stream = stream_parquet(spark, feed, fixes.schema, max_files_per_trigger=1)
    FX.start_fix_ingest(stream, store, ck, after_batch=after).awaitTermination()
    emitted = spark.read.parquet(out)
    keys = emitted.groupBy("zone_id", "window_start").count()
    assert keys.where("count > 1").count() == 0
    final = FX.zone_window_counts(FX.final_fixes(fixes), zones)
    hwm = FX.read_fix_table(spark, store).agg(F.max(F.unix_seconds("received_at"))).first()[0]
    closed = final.where(F.col("window_start") + 3900 <= hwm)
    assert rows_of(emitted.drop("batch")) == rows_of(closed)
    assert closed.count() > 0


def test_record_stream_keeps_newest_batch_even_when_an_older_one_arrives_late(spark, data_dir, scratch):
    recs = spark.read.parquet(os.path.join(data_dir, "odd", "trajectory_records.parquet"))
    feed = os.path.join(scratch, "feed")
    batches = [r.batch_id for r in recs.select("batch_id", "uploaded_at").distinct().orderBy("uploaded_at").collect()]
    # Deliver batches in upload order, except the oldest, which arrives last.
    order = batches[1:] + batches[:1]
    for i, b in enumerate(order):
        recs.where(F.col("batch_id") == b).write.parquet(os.path.join(feed, f"f{i:03d}"))
    files = []
    for i in range(len(order)):
        sub = os.path.join(feed, f"f{i:03d}")
        files += [os.path.join(sub, f) for f in sorted(os.listdir(sub)) if f.endswith(".parquet")]
    flat = os.path.join(scratch, "flat")
    os.makedirs(flat)
    linked = []
    for i, f in enumerate(files):
        linked.append(os.path.join(flat, f"part-{i:05d}.parquet"))
        os.link(f, linked[-1])
    _in_order(linked)
    store, ck = os.path.join(scratch, "store"), os.path.join(scratch, "ck")
    stream = stream_parquet(spark, flat, recs.schema, max_files_per_trigger=1)
    RS.start_record_ingest(stream, store, ck).awaitTermination()
    got = RS.stored_current_records(spark, store)
    want = current_records(recs).select("dataset", "batch_id", "trajectory_id", "vehicle_id", "trajectory")
    assert rows_of(got) == rows_of(want)


@pytest.mark.parametrize("slice_seconds", [600, 86_400])
def test_sessions_do_not_depend_on_slicing(spark, data_dir, slice_seconds):
    sf = os.path.join(data_dir, "odd")
    clean = FX.final_fixes(spark.read.parquet(os.path.join(sf, "gps_fixes.parquet")))
    got = FX.sessionize(clean, 600, slice_seconds=slice_seconds)
    cols, expected = duck_rows(sf, T.TRAJECTORY_SESSIONIZATION_SQL)
    assert rows_of(got) == expected


@pytest.mark.parametrize("slice_seconds", [600, 86_400])
def test_zone_entries_do_not_depend_on_slicing(spark, data_dir, slice_seconds):
    sf = os.path.join(data_dir, "odd")
    clean = FX.final_fixes(spark.read.parquet(os.path.join(sf, "gps_fixes.parquet")))
    zones = spark.read.parquet(os.path.join(sf, "zones.parquet"))
    got = FX.zone_entry_alerts(clean, zones, slice_seconds=slice_seconds)
    cols, expected = duck_rows(sf, T.ZONE_ENTRY_ALERTS_STREAM_SQL)
    assert rows_of(got) == expected


def test_last_position_upsert_never_goes_back_in_time(spark, data_dir, scratch):
    clean = FX.final_fixes(spark.read.parquet(os.path.join(data_dir, "odd", "gps_fixes.parquet")))
    newer = clean.where(F.col("timestamp") % 2 == 0)
    older_later = clean.where(F.col("timestamp") % 2 == 1)
    table = os.path.join(scratch, "last")
    FX.upsert_last_positions(newer, table)
    merged = FX.upsert_last_positions(older_later, table)
    assert rows_of(merged) == rows_of(FX.vehicle_last_position(clean))
