"""Data-quality operators that work inside each record's sample array.

All of these evaluate higher-order functions over one record at a time, so
they run in the scan's stage: no explode of the whole table, no shuffle, and
no need for a synthetic record id to keep samples of repeated records apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.functions import samples as S
from wayfold.functions.spatial import planar_distance


def _n_samples():
    return F.when(F.col("trajectory").isNull(), F.lit(None)).otherwise(F.size("trajectory")).cast("int")


def issues_column():
    """Sorted distinct issue codes of the record in the current row (empty when clean).

    Codes: null_id, null_vehicle, null_array, empty_array, bad_sample (null
    element, or location null or shorter than two), null_timestamp,
    bad_coordinate (null or NaN, latitude outside [-90, 90], longitude outside
    [-180, 180], or both exactly 0), unsorted (a timestamp smaller than an
    earlier one), repeated_sample (two equal elements) and milliseconds (a
    timestamp above 1e11).
    """
    traj = F.col("trajectory")

    def coord_bad(s):
        lat = S.sample_latitude(s)
        lon = S.sample_longitude(s)
        return (F.size(s.getField("location")) >= 2) & (
            lat.isNull() | lon.isNull() | F.isnan(lat) | F.isnan(lon)
            | (lat < -90) | (lat > 90) | (lon < -180) | (lon > 180) | ((lat == 0) & (lon == 0))
        )

    stamps = F.transform(
        F.filter(traj, lambda s: s.isNotNull() & s.getField("timestamp").isNotNull()),
        lambda s: s.getField("timestamp"),
    )
    checks = [
        ("null_id", F.col("trajectory_id").isNull()),
        ("null_vehicle", F.col("vehicle_id").isNull()),
        ("null_array", traj.isNull()),
        ("empty_array", F.size(traj) == 0),
        (
            "bad_sample",
            F.exists(
                traj,
                lambda s: s.isNull() | s.getField("location").isNull()
                | (F.size(s.getField("location")) < 2),
            ),
        ),
        ("null_timestamp", F.exists(traj, lambda s: s.isNotNull() & s.getField("timestamp").isNull())),
        ("bad_coordinate", F.exists(traj, lambda s: s.isNotNull() & coord_bad(s))),
        ("unsorted", F.exists(S.consecutive_pairs(stamps, lambda a, b: b < a), lambda x: x)),
        ("repeated_sample", S.has_repeats(traj)),
        ("milliseconds", F.exists(stamps, lambda t: t > F.lit(S.MILLISECOND_THRESHOLD))),
    ]
    flags = F.array(*[F.when(cond, F.lit(code)) for code, cond in checks])
    return F.array_sort(F.filter(flags, lambda x: x.isNotNull()))


def record_issues(records: DataFrame) -> DataFrame:
    """Flag every record with its data problems, repeats kept (see ``issues_column``)."""
    keys = [c for c in ("dataset", "batch_id") if c in records.columns]
    return records.select(
        *keys,
        "trajectory_id",
        "vehicle_id",
        _n_samples().alias("n_samples"),
        F.coalesce(F.size(S.indexed_points(F.col("trajectory"))), F.lit(0)).cast("int").alias("n_points"),
        issues_column().alias("issues"),
    )


def split_by_issues(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean records, quarantined records with their ``issues``)."""
    with_issues = records.withColumn("issues", issues_column())
    clean = with_issues.where(F.size("issues") == 0).drop("issues")
    quarantined = with_issues.where(F.size("issues") > 0)
    return clean, quarantined


def write_validated_records(records: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Store clean records and quarantined ones (with their issues) apart."""
    clean, quarantined = split_by_issues(records)
    clean.write.mode("overwrite").parquet(clean_path)
    quarantined.write.mode("overwrite").parquet(quarantine_path)


def duplicate_trajectory_ids(current: DataFrame) -> DataFrame:
    """Trajectory ids occurring in more than one current record, and how they differ."""
    return (
        current.where(F.col("trajectory_id").isNotNull())
        .groupBy("dataset", "trajectory_id")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_distinct("vehicle_id").alias("n_vehicles"),
            F.count_distinct(F.struct("trajectory")).alias("n_arrays"),
            F.count_distinct(F.struct("vehicle_id", "trajectory")).alias("_n_distinct"),
        )
        .where(F.col("n_records") >= 2)
        .select(
            "dataset", "trajectory_id", "n_records", "n_vehicles", "n_arrays",
            (F.col("n_records") - F.col("_n_distinct")).alias("n_exact_repeats"),
        )
    )


def sample_dedup(records: DataFrame) -> DataFrame:
    """Drop elements equal to an earlier element of the same array (nulls equal nulls)."""
    kept = S.without_repeats(F.col("trajectory")).alias("kept")
    return records.select("trajectory_id", "vehicle_id", F.size("trajectory").alias("n"), kept).select(
        "trajectory_id",
        "vehicle_id",
        F.col("kept").alias("trajectory"),
        F.coalesce(F.when(F.col("kept").isNotNull(), F.col("n") - F.size("kept")), F.lit(0)).cast("int").alias("n_removed"),
    )


def _timed_points(traj):
    return F.filter(S.indexed_points(traj), lambda p: p.getField("timestamp").isNotNull())


def sampling_gaps(records: DataFrame, gap_seconds: int) -> DataFrame:
    """Gaps longer than ``gap_seconds`` between consecutive timed points of each record.

    Points are sorted by timestamp, then stored position.
    """
    if gap_seconds is None or gap_seconds < 0:
        raise ValueError("gap_seconds must be >= 0")
    ordered = F.array_sort(
        F.transform(
            _timed_points(F.col("trajectory")),
            lambda p: F.struct(p.getField("timestamp").alias("t"), p.getField("point_idx").alias("i")),
        )
    )
    gaps = S.consecutive_pairs(
        ordered,
        lambda a, b: F.struct(
            a.getField("t").alias("gap_start"),
            b.getField("t").alias("gap_end"),
            (b.getField("t") - a.getField("t")).alias("gap_seconds"),
        ),
    )
    long_gaps = F.filter(gaps, lambda g: g.getField("gap_seconds") > F.lit(int(gap_seconds)))
    return records.select("trajectory_id", "vehicle_id", F.explode(long_gaps).alias("g")).select(
        "trajectory_id", "vehicle_id", "g.gap_start", "g.gap_end", "g.gap_seconds"
    )


def gps_jumps(records: DataFrame, max_rate: float) -> DataFrame:
    """Consecutive timed points (stored order) whose implied speed is impossible.

    A pair is flagged when time does not advance but the position moves, or
    when distance / time exceeds ``max_rate`` degrees per second.
    """
    if max_rate is None or max_rate <= 0:
        raise ValueError("max_rate must be > 0")

    def step(a, b):
        d = planar_distance(
            b.getField("latitude"), b.getField("longitude"), a.getField("latitude"), a.getField("longitude")
        )
        dt = b.getField("timestamp") - a.getField("timestamp")
        return F.struct(b.getField("point_idx").alias("point_idx"), d.alias("d"), dt.alias("dt"))

    steps = S.consecutive_pairs(_timed_points(F.col("trajectory")), step)
    bad = F.filter(
        steps,
        lambda s: ((s.getField("dt") <= 0) & (s.getField("d") > 0))
        | ((s.getField("dt") > 0) & (s.getField("d") / s.getField("dt") > F.lit(float(max_rate)))),
    )
    return records.select("trajectory_id", "vehicle_id", F.explode(bad).alias("s")).select(
        "trajectory_id", "vehicle_id", "s.point_idx", "s.d", "s.dt"
    )


def path_length(records: DataFrame) -> DataFrame:
    """Travelled length of each record over its points in stored order, in degrees.

    0 for one point, null for none; time is ignored.
    """
    pts = S.indexed_points(F.col("trajectory"))
    legs = S.consecutive_pairs(
        pts,
        lambda a, b: planar_distance(
            b.getField("latitude"), b.getField("longitude"), a.getField("latitude"), a.getField("longitude")
        ),
    )
    n = F.coalesce(F.size(pts), F.lit(0))
    total = F.aggregate(legs, F.lit(0.0), lambda acc, x: acc + x)
    return records.select(
        "trajectory_id",
        "vehicle_id",
        n.cast("int").alias("n_points"),
        F.when(n > 0, total).alias("length"),
    )


def time_sorted_trajectories(points: DataFrame) -> DataFrame:
    """One clean, time-ordered sample array per (trajectory_id, vehicle_id).

    Points with a null timestamp are dropped and exact repeats of
    (timestamp, latitude, longitude) removed; ``collect_set`` removes them
    map-side before the shuffle.
    """
    grouped = (
        points.where(F.col("timestamp").isNotNull())
        .groupBy("trajectory_id", "vehicle_id")
        .agg(F.array_sort(F.collect_set(F.struct("timestamp", "latitude", "longitude"))).alias("pts"))
    )
    return grouped.select(
        "trajectory_id",
        "vehicle_id",
        F.transform("pts", lambda p: p.getField("timestamp")).alias("timestamp"),
        F.transform("pts", lambda p: F.array(p.getField("latitude"), p.getField("longitude"))).alias("location"),
        F.size("pts").cast("int").alias("n_points"),
    )
