"""Track repair, stops, routes and travel times against plain Python, on made-up tracks and the odd table."""

import math
import os
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import rows_of
from wayfold.operators.feed_history import feed_history
from wayfold.operators.routes import same_route_pairs
from wayfold.operators.sharing import shareable_trajectories
from wayfold.operators.stops import vehicle_stops
from wayfold.operators.thinning import thin_tracks
from wayfold.operators.tracks import repair_records, repaired_tracks
from wayfold.operators.travel_time import predict_travel_times
from wayfold.sources.point_store import STORED_TRACKS, stored_tracks


def _track(track_id, samples, dataset="d", vehicle=1):
    return (dataset, track_id, vehicle, [([lat, lon], t) for lat, lon, t in samples])


def test_repair_mends_known_faults_and_changes_nothing_the_second_time(spark):
    # Made-up samples: milliseconds and microseconds, exchanged axes, repeats, strays, disorder and gaps.
    samples = [
        ([47.5, 8.5], 1_773_000_010_999), ([8.5, 47.25], 1_773_000_000), ([47.5, 8.5, 400.0], 1_773_000_010),
        ([47.5, 8.5], 1_773_000_005_000_000), ([0.0, 0.0], 1), ([60.0, 30.0], 2), ([47.5, None], 3), ([47.5], 4),
        ([47.5, 8.5], None), None, (None, 5), ([55.0, 20.0], 100_000_000_000), ([40.0, 0.0], 100_000_000_001),
        ([float("nan"), 8.5], 6),
    ]
    rows = [("d", 1, 2, samples), ("d", 1, 2, samples[::-1]), ("d", None, None, [([0.0, 0.0], 1)]), ("d", 3, 4, None)]
    records = spark.createDataFrame(rows, STORED_TRACKS)
    expected = [
        ([40.0, 0.0], 100_000_000), ([47.25, 8.5], 1_773_000_000), ([47.5, 8.5], 1_773_000_005),
        ([47.5, 8.5], 1_773_000_010), ([55.0, 20.0], 100_000_000_000),
    ]
    tracks = repaired_tracks(records)
    assert [tuple((s.location, s.timestamp) for s in r.trajectory) for r in tracks.collect()] == [tuple(expected)]
    assert repair_records(records).count() == 2
    assert rows_of(repaired_tracks(tracks)) == rows_of(tracks)


def _plain_stops(samples, radius=0.002, stay=300):
    found, i = [], 0
    while i < len(samples):
        lat, lon, t = samples[i]
        j = i
        while j < len(samples) and math.sqrt((samples[j][0] - lat) ** 2 + (samples[j][1] - lon) ** 2) <= radius:
            j += 1
        if samples[j - 1][2] - t >= stay:
            run = samples[i:j]
            found.append((t, run[-1][2], statistics.fmean(s[0] for s in run), statistics.fmean(s[1] for s in run), j - i))
            i = j
        else:
            i += 1
    return found


def test_stops_equal_a_plain_scan(spark, data_dir):
    rng = np.random.default_rng(1)
    made = []
    for k in range(60):  # Made-up walks that linger now and then; some samples share a time.
        n = int(rng.integers(1, 900))
        step = rng.normal(0, 0.0006, (n, 2)) * (rng.random((n, 1)) < rng.choice([0.05, 0.3, 1.0]))
        places = np.array([47.4, 8.5]) + step.cumsum(axis=0)
        times = 1_773_000_000 + rng.integers(0, 30, n).cumsum()
        made.append(_track(k, zip(places[:, 0].tolist(), places[:, 1].tolist(), times.tolist())))
    tracks = spark.createDataFrame(made, STORED_TRACKS).unionByName(stored_tracks(spark, os.path.join(data_dir, "odd")))
    expected = []
    for r in tracks.collect():
        samples = [(*s.location, s.timestamp) for s in r.trajectory]
        expected += [(r.dataset, r.trajectory_id, r.vehicle_id, *stop) for stop in _plain_stops(samples)]
    got = rows_of(vehicle_stops(tracks))
    assert len(got) > 50
    assert got == rows_of(spark.createDataFrame(expected, vehicle_stops(tracks).schema))


def test_routes_need_their_whole_length_in_common(spark):
    eps = 2.0**-8  # Made-up tracks on a grid of binary fractions, so that distances are exact.
    line = [(47.0 + i * 2.0**-10, 8.0, i) for i in range(1500)]
    tracks = [
        _track(1, line), _track(2, [(a, b + eps / 2, t) for a, b, t in reversed(line)]), _track(3, line[:700]),
        _track(4, [(a, b + eps, t) for a, b, t in line[:600]]), _track(4, [(a, b + eps, t) for a, b, t in line[600:700]]),
        _track(None, line), _track(5, [(47.0, 8.0, 0)]), _track(6, [(47.0, 8.0, 0)] * 3),
        _track(7, [(47.0 + eps, 8.0, 0), (47.0, 8.0, 0)]),
    ]
    frame = spark.createDataFrame(tracks, STORED_TRACKS)
    got = {(r.id_a, r.id_b): r.distance for r in same_route_pairs(frame, eps).collect()}
    assert got == {(1, 2): eps / 2, (3, 4): eps, (5, 6): 0.0, (5, 7): eps, (6, 7): eps}
    fewer = same_route_pairs(frame, eps * 0.99).select("id_a", "id_b").collect()
    assert set(map(tuple, fewer)) == {(1, 2), (5, 6)}


def test_predicted_durations_beat_the_median(spark, data_dir):
    tracks, split = stored_tracks(spark, os.path.join(data_dir, "sf0.1")), 1774224000
    rows = predict_travel_times(tracks, split).collect()
    past = [r.trajectory[-1].timestamp - r.trajectory[0].timestamp for r in tracks.collect() if r.trajectory[0].timestamp < split]
    usual = statistics.median(d for d in past if d > 0)
    error = statistics.median(abs(r.predicted_seconds - r.actual_seconds) for r in rows)
    assert len(rows) > 100 and all(r.predicted_seconds > 0 for r in rows)
    assert error < 0.6 * statistics.median(abs(usual - r.actual_seconds) for r in rows)
    assert {r.predicted_seconds for r in predict_travel_times(tracks, 0).collect()} == {None}


def _plain_thinning(samples, eps=0.0002):
    if len(samples) < 3:
        return samples
    (lat, lon, t), (lat2, lon2, t2) = samples[0], samples[-1]

    def error(s):
        part = (s[2] - t) / (t2 - t) if t2 > t else 0
        return math.sqrt((s[0] - lat - part * (lat2 - lat)) ** 2 + (s[1] - lon - part * (lon2 - lon)) ** 2)

    worst = max(range(1, len(samples) - 1), key=lambda k: (error(samples[k]), -k))
    if error(samples[worst]) <= eps:
        return [samples[0], samples[-1]]
    return _plain_thinning(samples[: worst + 1], eps)[:-1] + _plain_thinning(samples[worst:], eps)


def test_thinned_tracks_equal_a_plain_recursion(spark, data_dir):
    tracks = stored_tracks(spark, os.path.join(data_dir, "sf0.01"))
    expected = []
    for r in tracks.collect():
        kept = _plain_thinning([(*s.location, s.timestamp) for s in r.trajectory])
        expected.append((r.dataset, r.trajectory_id, r.vehicle_id, kept, len(r.trajectory) - len(kept)))
    got = [(r[0], r[1], r[2], [(*s.location, s.timestamp) for s in r[3]], r[4]) for r in thin_tracks(tracks).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, expected))
    assert sum(x[4] for x in expected) > 1000


def _plain_release(tracks, radius, cell, least):
    owner = lambda k, t: ("track", k) if t[2] is None else t[2]
    ends, left, busy = {}, {}, {}
    for k, t in enumerate(tracks):
        ends.setdefault(owner(k, t), set()).update({tuple(t[3][0][0]), tuple(t[3][-1][0])})
    for k, t in enumerate(tracks):
        for place, when in t[3]:
            if all(math.sqrt((place[0] - a) ** 2 + (place[1] - b) ** 2) > radius for a, b in ends[owner(k, t)]):
                at = (math.floor(place[0] / cell), math.floor(place[1] / cell))
                left.setdefault(k, []).append((place, when, at))
                busy.setdefault(at, set()).update([t[2]] if t[2] is not None else [])
    released = ([(p, w) for p, w, at in own if len(busy[at]) >= least] for own in left.values())
    return sorted(repr(r) for r in released if r)


def test_released_tracks_hide_ends_and_lonely_places(spark, data_dir):
    tracks = stored_tracks(spark, os.path.join(data_dir, "sf0.01"))
    plain = [(r[0], r[1], r[2], [(list(s.location), s.timestamp) for s in r[3]]) for r in tracks.collect()]
    for least in (2, 5):
        released = shareable_trajectories(tracks, least_vehicles=least).collect()
        assert len({r.trajectory_id for r in released}) == len(released) > 0
        got = sorted(repr([(list(s.location), s.timestamp) for s in r.trajectory]) for r in released)
        assert got == _plain_release(plain, 0.002, 0.01, least)


def test_feed_history_keeps_late_fixes_and_mends_clocks(spark):
    # Made-up fixes: vehicle 1 runs an hour fast, 2 is right but late at times, 3 sends milliseconds and no trip.
    start = 1_773_000_000
    rows = [(1, 10, start + 3600 + i, [47.0 + i / 100, 8.0], start + i + 2.25) for i in (2, 0, 1, 1)]
    rows += [(2, 20, start + i, [8.0, 47.0 + i / 100], start + i + d) for i, d in ((0, 1), (1, 90_000), (2, 1.5))]
    rows += [(3, None, (start + 5) * 1000, [47.5, 8.5], start + 6), (3, None, None, [47.5, 8.5], start), (2, 21, start, [47.0], start)]
    rows = [(*r[:4], float(r[4])) for r in rows]
    fixes = spark.createDataFrame(rows, "vehicle_id long, trajectory_id long, timestamp long, location array<double>, at double")
    fixes = fixes.withColumn("received_at", F.timestamp_micros((F.col("at") * 1_000_000).cast("long")))
    got = {(r.trajectory_id, r.vehicle_id): [(s.location[0], s.timestamp - start) for s in r.trajectory] for r in feed_history(fixes).collect()}
    assert got == {
        (10, 1): [(47.0, 0), (47.01, 1), (47.02, 2)], (20, 2): [(47.0, 0), (47.01, 1), (47.02, 2)], (None, 3): [(47.5, 5)],
    }
