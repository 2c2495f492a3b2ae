"""Tracks that can be published: they show traffic, but not who drove or where trips start and end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.functions.spatial import grid_cell, planar_distance
from wayfold.session import stage


def shareable_trajectories(tracks: DataFrame, radius: float = 0.002, cell: float = 0.01, least_vehicles: int = 5) -> DataFrame:
    """``trajectory_id, trajectory`` of every repaired track, without the samples that could give someone away.

    Samples within ``radius`` of the first or last place of any track of the same vehicle go first (of
    the own track, if the vehicle is unknown), then those in cells where fewer than ``least_vehicles``
    known vehicles are left.  Ids are new and drawn at random; tracks without samples are left out.
    """
    # The random numbers are stored, so that a repeated task cannot draw others.
    numbered = stage(tracks.select("vehicle_id", "trajectory", F.expr("uuid()").alias("track")), "numbered-tracks")
    owner = F.coalesce(F.concat(F.lit("v"), F.col("vehicle_id")), F.concat(F.lit("t"), F.col("track"))).alias("owner")
    samples = numbered.select("track", "vehicle_id", owner, F.posexplode("trajectory").alias("at", "sample")).withColumns(
        {"latitude": F.col("sample.location")[0], "longitude": F.col("sample.location")[1]}
    )
    reach = F.lit(radius * (1 + 1e-9))
    ends = (
        numbered.select(owner, F.explode(F.array(F.col("trajectory")[0], F.element_at("trajectory", -1))).alias("end"))
        .select("owner", F.col("end.location")[0].alias("end_lat"), F.col("end.location")[1].alias("end_lon"))
        .distinct()
    )
    for name, axis in (("y", "end_lat"), ("x", "end_lon")):
        middle = F.floor(F.col(axis) / reach)
        ends = ends.withColumn(name, F.explode(F.sequence(middle - 1, middle + 1)))
    placed = samples.withColumns({"y": F.floor(F.col("latitude") / reach), "x": F.floor(F.col("longitude") / reach)})
    near = planar_distance(placed["latitude"], placed["longitude"], ends["end_lat"], ends["end_lon"]) <= radius
    same = [placed[c] == ends[c] for c in ("owner", "y", "x")]
    away = placed.join(ends, [*same, near], "left_anti").select(
        "track", "vehicle_id", "at", "sample",
        grid_cell(F.col("latitude"), cell).alias("cell_lat"), grid_cell(F.col("longitude"), cell).alias("cell_lon"),
    )
    busy = (
        away.groupBy("cell_lat", "cell_lon")
        .agg(F.count_distinct("vehicle_id").alias("vehicles"))
        .where(F.col("vehicles") >= least_vehicles)
    )
    left = away.join(busy, ["cell_lat", "cell_lon"], "left_semi")
    released = left.groupBy("track").agg(F.array_sort(F.collect_list(F.struct("at", "sample"))).alias("samples"))
    return released.select(F.monotonically_increasing_id().alias("trajectory_id"), F.col("samples.sample").alias("trajectory"))
