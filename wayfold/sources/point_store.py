"""Tables derived from a folder's trajectory records: written once, then read by every job.

- the point table of every dataset's current version, clustered so that boxes, intervals and dataset
  names skip most of it in the scan;
- the nested records of those versions, and the tracks repaired from them, clustered by dataset.

Each is named after the record files it came from, with their sizes and times, so new or changed
files lead to a new table and never to stale rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.operators.points import point_table, write_point_table
from wayfold.operators.tracks import TRACK_COLUMNS, repaired_tracks
from wayfold.schemas import RECORD_TABLE, SAMPLES_DDL
from wayfold.session import checkpoint_root, finished_folders, new_work_path, read_table
from wayfold.sources.records import current_records

STORED_POINTS = (
    "dataset string, trajectory_id bigint, vehicle_id bigint, point_idx int, timestamp bigint, "
    "latitude double, longitude double"
)
STORED_TRACKS = f"dataset string, trajectory_id bigint, vehicle_id bigint, trajectory {SAMPLES_DDL}"


def source_key(records: DataFrame) -> str:
    """A key of the files behind ``records``; it changes when a file is added, removed or rewritten."""
    files = records.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).distinct()
    total = F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))
    n, digest = files.agg(F.count(F.lit(1)), total).first()
    return f"{n}-{digest or 0}"


def _derived(
    spark: SparkSession, tables_dir: str, label: str, schema: str, write: Callable[[DataFrame, str], None]
) -> DataFrame:
    """A table derived from ``trajectory_records`` in ``tables_dir``, written first if it is not stored yet."""
    records = read_table(spark, tables_dir, "trajectory_records", RECORD_TABLE)
    name = f"{label}-{source_key(records)}"
    found = finished_folders(spark, os.path.join(checkpoint_root(spark), f"{name}-*"))
    if not found:
        found = [new_work_path(spark, name)]
        write(records, found[0])
    return spark.read.schema(schema).parquet(found[0])


def stored_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The points of every dataset's current version."""
    return _derived(spark, tables_dir, "points", STORED_POINTS, lambda r, path: write_point_table(point_table(r), path))


def stored_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nested records of every dataset's current version, unchanged."""

    def write(records: DataFrame, path: str) -> None:
        by = ["dataset", "trajectory_id"]
        current_records(records).select(*TRACK_COLUMNS).repartitionByRange(*by).sortWithinPartitions(*by).write.parquet(path)

    return _derived(spark, tables_dir, "records", STORED_TRACKS, write)


def stored_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repaired tracks of every dataset's current version."""

    def write(records: DataFrame, path: str) -> None:
        repaired_tracks(current_records(records)).sortWithinPartitions("dataset").write.parquet(path)

    return _derived(spark, tables_dir, "tracks", STORED_TRACKS, write)
