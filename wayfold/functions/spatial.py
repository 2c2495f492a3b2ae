"""Planar geometry on latitude/longitude columns, in degrees.

Distances are planar Euclidean distances in degrees,
``sqrt(dlat^2 + dlon^2)``, the metric of the nearest-trajectory queries.
They are written as ``sqrt`` of a sum of squares (not ``hypot``) so results
are reproducible across engines bit for bit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wayfold.geometry import Box


def squared_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    dlat = lat1 - lat2
    dlon = lon1 - lon2
    return dlat * dlat + dlon * dlon


def planar_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    return F.sqrt(squared_distance(lat1, lon1, lat2, lon2))


def in_box(lat: Column, lon: Column, box: Box, boundary: str = "closed") -> Column:
    """Point-in-rectangle test against literal bounds (pushed to Parquet scans).

    ``boundary="closed"`` includes the edges; ``"open"`` excludes them.
    """
    b = box.sorted()
    if boundary == "closed":
        return lat.between(F.lit(b.lat_min), F.lit(b.lat_max)) & lon.between(
            F.lit(b.lon_min), F.lit(b.lon_max)
        )
    if boundary == "open":
        return (lat > b.lat_min) & (lat < b.lat_max) & (lon > b.lon_min) & (lon < b.lon_max)
    raise ValueError(f"boundary must be 'closed' or 'open', not {boundary!r}")


def in_box_columns(lat: Column, lon: Column, lat_lo: Column, lat_hi: Column,
                   lon_lo: Column, lon_hi: Column) -> Column:
    """Closed point-in-rectangle test against bound columns already sorted."""
    return (lat >= lat_lo) & (lat <= lat_hi) & (lon >= lon_lo) & (lon <= lon_hi)


def grid_cell(value: Column, cell_size: float) -> Column:
    """Index of the grid cell holding ``value``: ``floor(value / cell_size)``."""
    return F.floor(value / F.lit(float(cell_size))).cast("bigint")


def wkt_point(lon: Column, lat: Column) -> Column:
    """Well-known text of a point, longitude first, six decimals, half up.

    Rounding goes through DECIMAL so halves round away from zero on the
    decimal value of the double, and ``format_number`` is avoided because it
    inserts thousands separators.
    """

    def six(c: Column) -> Column:
        return F.round(c.cast("decimal(38,18)"), 6).cast("decimal(38,6)").cast("string")

    return F.concat(F.lit("POINT ("), six(lon), F.lit(" "), six(lat), F.lit(")"))


def great_circle_metres(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere of radius 6,371,000 m, by the haversine formula."""
    half_lat = F.sin(F.radians(lat2 - lat1) / 2)
    half_lon = F.sin(F.radians(lon2 - lon1) / 2)
    h = half_lat * half_lat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half_lon * half_lon
    return 2 * 6_371_000.0 * F.asin(F.least(F.lit(1.0), F.sqrt(h)))
