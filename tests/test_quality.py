"""Per-record quality operators checked against plain-Python loops over the dirty table."""

import math
import os

import pytest

from wayfold.operators import quality as Q


@pytest.fixture(scope="module")
def records(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "odd", "trajectory_records.parquet")).cache()


def usable(smp):
    if smp is None or smp.location is None or len(smp.location) < 2:
        return False
    lat, lon = smp.location[0], smp.location[1]
    return lat is not None and lon is not None and not math.isnan(lat) and not math.isnan(lon)


def key(smp):
    if smp is None:
        return None
    loc = None if smp.location is None else tuple("nan" if (x is not None and math.isnan(x)) else x for x in smp.location)
    return (loc, smp.timestamp)


def issues(r):
    t = r.trajectory
    out = set()
    if r.trajectory_id is None:
        out.add("null_id")
    if r.vehicle_id is None:
        out.add("null_vehicle")
    if t is None:
        out.add("null_array")
        return sorted(out)
    if len(t) == 0:
        out.add("empty_array")
    stamps = []
    for smp in t:
        if smp is None or smp.location is None or len(smp.location) < 2:
            out.add("bad_sample")
        if smp is None:
            continue
        if smp.timestamp is None:
            out.add("null_timestamp")
        else:
            stamps.append(smp.timestamp)
        if smp.location is not None and len(smp.location) >= 2:
            lat, lon = smp.location[0], smp.location[1]
            if lat is None or lon is None or (
                math.isnan(lat) or math.isnan(lon) or not -90 <= lat <= 90 or not -180 <= lon <= 180
                or (lat == 0 and lon == 0)
            ):
                out.add("bad_coordinate")
    if any(b < a for a, b in zip(stamps, stamps[1:])):
        out.add("unsorted")
    keys = [key(x) for x in t]
    if len(set(keys)) < len(keys):
        out.add("repeated_sample")
    if any(x > 100_000_000_000 for x in stamps):
        out.add("milliseconds")
    return sorted(out)


def test_record_validation(records):
    got = sorted(((r.trajectory_id, r.vehicle_id, r.n_samples, r.n_points, tuple(r.issues))
                  for r in Q.record_issues(records).collect()), key=repr)
    expected = sorted((
        (
            r.trajectory_id,
            r.vehicle_id,
            None if r.trajectory is None else len(r.trajectory),
            0 if r.trajectory is None else sum(usable(x) for x in r.trajectory),
            tuple(issues(r)),
        )
        for r in records.collect()
    ), key=repr)
    assert got == expected
    assert any(row[4] for row in got) and any(not row[4] for row in got)


def test_sample_dedup(records):
    got = sorted(((r.trajectory_id, r.n_removed,
                   repr([key(x) for x in r.trajectory]) if r.trajectory is not None else None)
                  for r in Q.sample_dedup(records).collect()), key=repr)
    expected = []
    for r in records.collect():
        if r.trajectory is None:
            expected.append((r.trajectory_id, 0, None))
            continue
        seen, kept = set(), []
        for x in r.trajectory:
            if key(x) not in seen:
                seen.add(key(x))
                kept.append(key(x))
        expected.append((r.trajectory_id, len(r.trajectory) - len(kept), repr(kept)))
    assert got == sorted(expected, key=repr)


def test_path_length(records):
    got = sorted(((r.trajectory_id, r.n_points, None if r.length is None else round(r.length, 9))
                  for r in Q.path_length(records).collect()), key=repr)
    expected = []
    for r in records.collect():
        pts = [x.location for x in (r.trajectory or []) if usable(x)]
        length = None
        if pts:
            length = 0.0
            for a, b in zip(pts, pts[1:]):
                length += math.sqrt((b[0] - a[0]) ** 2 + (b[1] - a[1]) ** 2)
            length = round(length, 9)
        expected.append((r.trajectory_id, len(pts), length))
    assert got == sorted(expected, key=repr)


def test_clean_and_quarantine_split(records, scratch):
    clean_path, bad_path = os.path.join(scratch, "clean"), os.path.join(scratch, "bad")
    Q.write_validated_records(records, clean_path, bad_path)
    spark = records.sparkSession
    n_clean = spark.read.parquet(clean_path).count()
    n_bad = spark.read.parquet(bad_path).count()
    assert n_clean + n_bad == records.count()
    assert n_clean == sum(1 for r in records.collect() if not issues(r))
