"""Repaired tracks, and what the fleet did on them.

Devices send milliseconds for seconds, exchange latitude and longitude, repeat samples and lose
their order.  ``repair_records`` mends these known faults inside each record's sample array, without
a shuffle; the reports below build on the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.functions import samples as S
from wayfold.functions.spatial import great_circle_metres, grid_cell
from wayfold.geometry import Box
from wayfold.schemas import SAMPLES_DDL

TRACK_COLUMNS = ["dataset", "trajectory_id", "vehicle_id", "trajectory"]

#: The region that the fleet serves; samples that lie outside it whichever way round are dropped.
SERVICE_AREA = Box(lat_min=40.0, lon_min=0.0, lat_max=55.0, lon_max=20.0)


def in_seconds(timestamp: Column) -> Column:
    """Epoch seconds: a time above 10^11 is divided by 1000 until it no longer is, and floored each time."""
    too_large = S.MILLISECOND_THRESHOLD + 1
    divisor = (
        F.when(timestamp >= too_large * 10**6, 10**9)
        .when(timestamp >= too_large * 10**3, 10**6)
        .when(timestamp >= too_large, 10**3)
        .otherwise(1)
    )
    return F.call_function("div", timestamp, divisor.cast("long"))


def _inside(lat: Column, lon: Column, area: Box) -> Column:
    return lat.between(area.lat_min, area.lat_max) & lon.between(area.lon_min, area.lon_max)


def _repaired_points(trajectory: Column, area: Box) -> Column:
    """Usable samples as ``struct(timestamp, latitude, longitude)`` in seconds, inside ``area``, in order."""

    def mended(s: Column) -> Column:
        lat, lon = S.sample_latitude(s), S.sample_longitude(s)
        as_sent = _inside(lat, lon, area)
        return F.when(
            S.is_usable(s) & s["timestamp"].isNotNull() & (as_sent | _inside(lon, lat, area)),
            F.struct(
                in_seconds(s["timestamp"]).alias("timestamp"),
                F.when(as_sent, lat).otherwise(lon).alias("latitude"),
                F.when(as_sent, lon).otherwise(lat).alias("longitude"),
            ),
        )

    return F.array_sort(F.filter(F.transform(trajectory, mended), lambda p: p.isNotNull()))


def repair_records(records: DataFrame, area: Box = SERVICE_AREA) -> DataFrame:
    """Every record's samples repaired: in seconds, the right way round, in order and without repeats.

    Samples that are unusable, without a time or outside ``area`` are dropped, and records without
    samples left with them.  Columns other than ``trajectory`` are kept; repeated records stay.
    Repairing the result again changes nothing.
    """
    others = [c for c in records.columns if c != "trajectory"]
    points = records.select(*others, _repaired_points(F.col("trajectory"), area).alias("points"))
    different = F.filter("points", lambda p, i: (i == 0) | (p != F.get("points", i - 1)))
    samples = F.transform(
        different,
        lambda p: F.struct(F.array(p["latitude"], p["longitude"]).alias("location"), p["timestamp"].alias("timestamp")),
    ).cast(SAMPLES_DDL)
    # Exploding a list of none or one repairs each record once; a filter would be pushed below and repair it again.
    left = F.explode(F.filter(F.array(samples), lambda t: F.size(t) > 0))
    return points.select(*others, left.alias("trajectory")).select(*records.columns)


def repaired_tracks(records: DataFrame, area: Box = SERVICE_AREA) -> DataFrame:
    """The tracks of ``records``: one row per different (dataset, trajectory_id, vehicle_id, repaired samples)."""
    return repair_records(records.select(*TRACK_COLUMNS), area).distinct()


def _legs(tracks: DataFrame, longest: int) -> DataFrame:
    """Consecutive samples of each track that lie more than 0 and at most ``longest`` seconds apart."""
    pairs = S.consecutive_pairs(F.col("trajectory"), lambda a, b: F.struct(a.alias("a"), b.alias("b")))

    def seconds(leg: Column) -> Column:
        return leg["b"]["timestamp"] - leg["a"]["timestamp"]

    near_in_time = F.filter(pairs, lambda leg: (seconds(leg) > 0) & (seconds(leg) <= longest))
    legs = tracks.select("vehicle_id", F.explode(near_in_time).alias("leg"))
    ends = {
        f"{end}_{axis}": F.col("leg")[end]["location"][k]
        for end in ("a", "b")
        for k, axis in enumerate(("lat", "lon"))
    }
    return legs.select(
        "vehicle_id",
        F.col("leg.a.timestamp").alias("start_ts"),
        seconds(F.col("leg")).alias("seconds"),
        *(c.alias(name) for name, c in ends.items()),
        great_circle_metres(*ends.values()).alias("metres"),
    )


def hour_of_day(timestamp: Column) -> Column:
    """The UTC hour of an epoch time, whatever the session's time zone."""
    return F.floor(F.pmod(timestamp, F.lit(86_400)) / 3600).cast("int")


def traffic_speed_grid(tracks: DataFrame, cell: float = 0.01, longest_leg: int = 120) -> DataFrame:
    """Average speed per map cell and hour of day, from the legs between consecutive samples.

    A leg counts wholly for the cell and hour of its earlier sample.  Legs over ``longest_leg`` seconds
    are left out, as they hide the way taken.  Standing vehicles count.
    """
    return (
        _legs(tracks, longest_leg)
        .groupBy(
            grid_cell(F.col("a_lat"), cell).alias("cell_lat"),
            grid_cell(F.col("a_lon"), cell).alias("cell_lon"),
            hour_of_day(F.col("start_ts")).alias("hour"),
        )
        .agg(
            F.count(F.lit(1)).alias("n_legs"),
            F.count_distinct("vehicle_id").alias("n_vehicles"),
            (3.6 * F.sum("metres") / F.sum("seconds")).alias("mean_kmh"),
        )
    )


def trips(tracks: DataFrame) -> DataFrame:
    """First and last sample of every track: where and when the trip began and ended."""
    first, last = F.get("trajectory", F.lit(0)), F.element_at("trajectory", -1)
    return tracks.select(
        "dataset",
        "trajectory_id",
        "vehicle_id",
        F.size("trajectory").alias("n_samples"),
        first["timestamp"].alias("start_ts"),
        last["timestamp"].alias("end_ts"),
        first["location"][0].alias("from_latitude"),
        first["location"][1].alias("from_longitude"),
        last["location"][0].alias("to_latitude"),
        last["location"][1].alias("to_longitude"),
    )


def origin_destination_flows(tracks: DataFrame, cell: float = 0.01) -> DataFrame:
    """Trips between map cells by hour of departure, with their vehicles and mean duration.

    A trip is a track of two or more samples; those that end in their first cell count.
    """
    return (
        trips(tracks)
        .where("n_samples >= 2")
        .groupBy(
            grid_cell(F.col("from_latitude"), cell).alias("from_lat"),
            grid_cell(F.col("from_longitude"), cell).alias("from_lon"),
            grid_cell(F.col("to_latitude"), cell).alias("to_lat"),
            grid_cell(F.col("to_longitude"), cell).alias("to_lon"),
            hour_of_day(F.col("start_ts")).alias("hour"),
        )
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            F.count_distinct("vehicle_id").alias("n_vehicles"),
            F.avg(F.col("end_ts") - F.col("start_ts")).alias("mean_seconds"),
        )
    )
