"""From nested records to the flat point table.

``unnest_samples`` emits one row per array element; ``extract_coordinates``
types them; ``to_points`` keeps the usable ones.  All are narrow
transformations (``posexplode`` plus projections) that run in the scan's
stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.functions import samples as S
from wayfold.schemas import POINT_COLUMNS
from wayfold.sources.records import current_records, dataset_records

# Stored points are clustered by week, and within it by cells of this side in degrees.
WEEK_SECONDS = 604_800
CLUSTER_CELL = 0.05


def _keys(df: DataFrame, wanted: list[str]) -> list[str]:
    return [c for c in wanted if c in df.columns]


def unnest_samples(records: DataFrame) -> DataFrame:
    """One row per array element with both ids and its zero-based position.

    A null element gives a row with null location and timestamp; null and
    empty arrays give no rows.  Extra key columns (dataset, batch_id) are kept.
    """
    keys = _keys(records, ["dataset", "batch_id", "trajectory_id", "vehicle_id"])
    exploded = records.select(*keys, F.posexplode("trajectory").alias("point_idx", "sample"))
    return exploded.select(
        *keys,
        "point_idx",
        F.col("sample.location").alias("location"),
        F.col("sample.timestamp").alias("timestamp"),
    )


def extract_coordinates(records: DataFrame) -> DataFrame:
    """Every element as typed columns; nothing dropped or repaired.

    latitude = location[0] and longitude = location[1], null when the element,
    the location or that position is missing.  NaN stays NaN.
    """
    keys = _keys(records, ["dataset", "file", "upload_id", "batch_id", "epoch", "trajectory_id", "vehicle_id"])
    exploded = records.select(*keys, F.posexplode("trajectory").alias("point_idx", "sample"))
    return exploded.select(
        *keys,
        "point_idx",
        F.col("sample.timestamp").alias("timestamp"),
        S.sample_latitude(F.col("sample")).alias("latitude"),
        S.sample_longitude(F.col("sample")).alias("longitude"),
    )


def to_points(records: DataFrame) -> DataFrame:
    """The typed point table: one row per usable sample, in stored order.

    A sample is skipped when it is null, its location is null or shorter than
    two, or a coordinate is null or NaN.  A third coordinate is ignored.
    Repeated records give repeated rows.  Storage keys (``dataset``, ``file``,
    ``upload_id``, ``batch_id``, ``epoch``) are kept when present.
    """
    keys = _keys(records, ["dataset", "file", "upload_id", "batch_id", "epoch"])
    flat = extract_coordinates(records)
    usable = (
        F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & ~F.isnan("latitude")
        & ~F.isnan("longitude")
    )
    return flat.where(usable).select(*keys, *POINT_COLUMNS)


def load_trajectories(records: DataFrame, dataset: str) -> DataFrame:
    """Point table of one dataset's current version (exact name match)."""
    return to_points(dataset_records(records, dataset).select("trajectory_id", "vehicle_id", "trajectory"))


def point_table(records: DataFrame) -> DataFrame:
    """Point table of every dataset's current version, with the dataset name."""
    current = current_records(records).select("dataset", "trajectory_id", "vehicle_id", "trajectory")
    return to_points(current)


def write_point_table(points: DataFrame, path: str) -> None:
    """Store a point table as Parquet, clustered for range scans.

    Rows are ordered by dataset, week and grid cell, so the statistics of files, row groups and
    pages let a dataset, an interval or a box skip most of the table.  A crowded cell is split at
    its coordinates and times, so no task writes more of it than others write of theirs.
    """
    from wayfold.functions.spatial import grid_cell

    keyed = points.withColumns(
        {
            "_week": F.floor(F.col("timestamp") / F.lit(WEEK_SECONDS)),
            "_cell_lat": grid_cell(F.col("latitude"), CLUSTER_CELL),
            "_cell_lon": grid_cell(F.col("longitude"), CLUSTER_CELL),
        }
    )
    by = [*_keys(keyed, ["dataset"]), "_week", "_cell_lat", "_cell_lon", "latitude", "longitude", "timestamp"]
    ordered = keyed.repartitionByRange(*by).sortWithinPartitions(*by)
    ordered.drop("_week", "_cell_lat", "_cell_lon").write.parquet(path)


def parallel_arrays(records: DataFrame) -> DataFrame:
    """Split each record's sample array into aligned location and timestamp arrays.

    Stored order and length are kept; a null element gives null in both, a
    null array gives null arrays.  This is a pure projection.
    """
    keys = _keys(records, ["trajectory_id", "vehicle_id"])
    return records.select(
        *keys,
        F.transform("trajectory", lambda s: s.getField("location")).alias("location"),
        F.transform("trajectory", lambda s: s.getField("timestamp")).alias("timestamp"),
    )


def distinct_trajectories(records: DataFrame) -> DataFrame:
    """One row per distinct (trajectory_id, trajectory), the vehicle ignored.

    Arrays are equal when their elements are equal in order, nulls equal to
    nulls.  Map-side partial de-duplication shrinks the shuffle to the
    distinct pairs.
    """
    return records.select("trajectory_id", "trajectory").distinct()


def fetch_trajectories(records: DataFrame, ids: DataFrame) -> DataFrame:
    """Records whose trajectory_id is in ``ids`` (a one-column DataFrame).

    A left semi join: repeated ids do not multiply rows, nulls never match.
    """
    wanted = ids.select(F.col(ids.columns[0]).alias("trajectory_id")).where(
        F.col("trajectory_id").isNotNull()
    )
    return records.join(wanted, "trajectory_id", "left_semi").select(
        "trajectory_id", "vehicle_id", "trajectory"
    )
