"""Approximate answers with stated error bounds, cheaper than the exact jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.functions import samples as S
from wayfold.functions.spatial import grid_cell

# Relative standard error of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error is at most 1 / accuracy of n.
QUANTILE_ACCURACY = 10_000


def approx_distinct_vehicles_per_cell(points: DataFrame, cell_size: float) -> DataFrame:
    """Estimated distinct non-null vehicles per grid cell (exact cell keys).

    HyperLogLog++ sketches merge map-side, so the shuffle carries one small
    sketch per cell per task instead of the (cell, vehicle) pairs.
    """
    if cell_size is None or cell_size <= 0:
        raise ValueError("cell_size must be > 0")
    return (
        points.select(
            grid_cell(F.col("latitude"), cell_size).alias("cell_lat"),
            grid_cell(F.col("longitude"), cell_size).alias("cell_lon"),
            "vehicle_id",
        )
        .groupBy("cell_lat", "cell_lon")
        .agg(F.approx_count_distinct("vehicle_id", rsd=DISTINCT_RSD).cast("long").alias("est_vehicles"))
    )


def sampling_intervals(records: DataFrame) -> DataFrame:
    """Per record, the differences of consecutive non-null point timestamps in stored order.

    Differences above 1e11 are dropped; computed inside each array.
    """
    stamps = F.filter(
        F.transform(S.indexed_points(F.col("trajectory")), lambda p: p.getField("timestamp")),
        lambda t: t.isNotNull(),
    )
    diffs = S.consecutive_pairs(stamps, lambda a, b: b - a)
    kept = F.filter(diffs, lambda d: d <= F.lit(S.MILLISECOND_THRESHOLD))
    keys = [c for c in ("dataset",) if c in records.columns]
    return records.select(*keys, F.explode(kept).alias("interval"))


def approx_sampling_interval_quantiles(records: DataFrame) -> DataFrame:
    """p50, p90 and p99 of sampling intervals per dataset, from a mergeable quantile sketch."""
    q = F.percentile_approx("interval", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        sampling_intervals(records)
        .groupBy("dataset")
        .agg(q.alias("_q"))
        .select(
            "dataset",
            F.col("_q")[0].cast("long").alias("p50"),
            F.col("_q")[1].cast("long").alias("p90"),
            F.col("_q")[2].cast("long").alias("p99"),
        )
    )
