"""Device times of odd units and sessions outside UTC, against hand-made rows."""

import datetime as dt

from wayfold.session import scoped_conf
from wayfold.streaming.fixes import late_fix_report


def test_lag_and_day(spark):
    at = 1_772_409_600  # 2026-03-02 00:00:00 UTC
    rows = [(1, at - 10, 300_000), (1, at - 3600, 1), (1, at * 1000, 0), (2, at * 1_000_000, 0), (2, None, 0), (3, at - 3600, 0)]
    with scoped_conf(spark, "spark.sql.session.timeZone", "America/New_York"):
        fixes = spark.createDataFrame(rows, "vehicle_id long, timestamp long, part long").selectExpr(
            "vehicle_id", "1L AS trajectory_id", "timestamp", "array(47.3D, 8.5D) AS location",
            f"timestamp_micros({at} * 1000000L + part) AS received_at",
        )
        got = {r.vehicle_id: (r.day, r.n_rows, r.n_unusable, r.n_late, r.max_lag_seconds) for r in late_fix_report(fixes).collect()}
    day = dt.date(2026, 3, 2)
    assert got == {1: (day, 3, 0, 1, 3600), 2: (day, 2, 1, 0, at - at * 1_000_000), 3: (day, 1, 0, 0, 3600)}
