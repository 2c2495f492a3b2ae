"""Expressions over one record's sample array, evaluated row by row.

Working inside the array with higher-order functions keeps per-record
computations (consecutive differences, sorting, de-duplication) map-side:
no explode, no shuffle and no record identifier are needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamps above this value are read as milliseconds by the quality reports.
MILLISECOND_THRESHOLD = 100_000_000_000


def sample_latitude(sample: Column) -> Column:
    return F.get(sample.getField("location"), 0)


def sample_longitude(sample: Column) -> Column:
    return F.get(sample.getField("location"), 1)


def is_usable(sample: Column) -> Column:
    """A sample becomes a point when it and both coordinates are present and not NaN."""
    lat = sample_latitude(sample)
    lon = sample_longitude(sample)
    return (
        sample.isNotNull()
        & lat.isNotNull()
        & lon.isNotNull()
        & ~F.isnan(lat)
        & ~F.isnan(lon)
    )


def indexed_points(trajectory: Column) -> Column:
    """The usable samples of an array as ``struct(point_idx, timestamp, latitude, longitude)``.

    ``point_idx`` is the zero-based position in the stored array; the stored
    order is kept.
    """
    tagged = F.transform(
        trajectory,
        lambda s, i: F.struct(
            i.alias("point_idx"),
            s.getField("timestamp").alias("timestamp"),
            sample_latitude(s).alias("latitude"),
            sample_longitude(s).alias("longitude"),
            is_usable(s).alias("usable"),
        ),
    )
    kept = F.filter(tagged, lambda p: p.getField("usable"))
    return F.transform(
        kept,
        lambda p: F.struct(
            p.getField("point_idx").alias("point_idx"),
            p.getField("timestamp").alias("timestamp"),
            p.getField("latitude").alias("latitude"),
            p.getField("longitude").alias("longitude"),
        ),
    )


def consecutive_pairs(arr: Column, fn) -> Column:
    """``fn(previous, next)`` for each consecutive pair of an array, in order.

    An array of fewer than two elements gives an empty array; null stays null.
    """
    m = F.greatest(F.size(arr) - 1, F.lit(0))
    return F.zip_with(F.slice(arr, F.lit(1), m), F.slice(arr, F.lit(2), m), fn)


def _numbered(arr: Column) -> Column:
    """Elements with their position, equal ones next to each other and in order."""
    return F.array_sort(F.transform(arr, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))


def has_repeats(arr: Column) -> Column:
    """Whether two elements of an array are equal, nulls and NaN included, by sorting it once."""

    def repeated(ordered: Column) -> Column:
        return F.exists(consecutive_pairs(ordered, lambda a, b: a["x"].eqNullSafe(b["x"])), lambda same: same)

    # Through an array of one, the sorted array is a variable instead of an expression worked out at each use.
    return F.exists(F.array(_numbered(arr)), repeated)


def without_repeats(arr: Column) -> Column:
    """The first of each set of equal elements, in stored order.

    ``array_distinct`` compares all pairs of structs; this sorts them instead.
    """

    def first_ones(ordered: Column) -> Column:
        new = F.filter(ordered, lambda e, k: (k == 0) | ~e["x"].eqNullSafe(F.get(ordered, k - 1)["x"]))
        return F.transform(
            F.array_sort(F.transform(new, lambda e: F.struct(e["i"].alias("i"), e["x"].alias("x")))), lambda e: e["x"]
        )

    return F.when(arr.isNotNull(), F.get(F.transform(F.array(_numbered(arr)), first_ones), 0))
