"""Dataset versions over the stored trajectory-record table.

The record table holds every upload batch of every named dataset.  A
dataset's current version is the batch with the latest ``uploaded_at`` (ties
go to the larger ``batch_id``); it replaces all earlier batches.

Finding it aggregates to one row per (dataset, batch) with map-side partial
aggregation, so the shuffle carries a handful of rows per batch, never the
records.  The records are then joined back on (dataset, batch_id): the
version table is tiny, and adaptive execution turns the join into a
broadcast after measuring it, with a sort-merge join (and skew splitting for a
hot dataset) beyond that size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

RECORD_COLUMNS = ["trajectory_id", "vehicle_id", "trajectory"]


def batch_versions(records: DataFrame) -> DataFrame:
    """One row per (dataset, batch_id) with its upload time, newest first per dataset.

    ``version_rank`` is 1 for the current batch, 2 for the batch it replaced,
    and so on.
    """
    batches = records.groupBy("dataset", "batch_id").agg(
        F.max("uploaded_at").alias("uploaded_at"), F.count(F.lit(1)).alias("n_records")
    )
    # One row per batch: the window sorts batches, not records.
    w = Window.partitionBy("dataset").orderBy(F.col("uploaded_at").desc(), F.col("batch_id").desc())
    return batches.withColumn("version_rank", F.row_number().over(w))


def current_batches(records: DataFrame) -> DataFrame:
    """(dataset, batch_id, uploaded_at) of each dataset's current batch."""
    latest = records.groupBy("dataset").agg(
        F.max(F.struct("uploaded_at", "batch_id")).alias("v")
    )
    return latest.select(
        "dataset",
        F.col("v.batch_id").alias("batch_id"),
        F.col("v.uploaded_at").alias("uploaded_at"),
    )


def current_records(records: DataFrame) -> DataFrame:
    """The rows of trajectory_records that belong to each dataset's current batch."""
    current = current_batches(records).select("dataset", "batch_id")
    return records.join(current, ["dataset", "batch_id"], "left_semi")


def dataset_records(records: DataFrame, dataset: str) -> DataFrame:
    """Current rows of one dataset, matched by exact name.

    The name filter is pushed into the scan, and the version is resolved over
    that dataset's rows only.
    """
    rows = records.where(F.col("dataset") == F.lit(dataset))
    return current_records(rows)


def dataset_scan(records: DataFrame, dataset: str) -> DataFrame:
    """Open a stored dataset by name: its nested records, unchanged, repeats kept.

    An unknown name gives no rows.
    """
    return dataset_records(records, dataset).select(*RECORD_COLUMNS)


def register_dataset_views(records: DataFrame, dataset: str, nested_view: str,
                           points_view: str) -> tuple[DataFrame, DataFrame]:
    """Expose a dataset's nested records and its point table as temp views.

    The caller picks both view names, so concurrent jobs on one session do not
    read each other's data.
    """
    from wayfold.operators.points import to_points

    nested = dataset_scan(records, dataset)
    points = to_points(nested)
    nested.createOrReplaceTempView(nested_view)
    points.createOrReplaceTempView(points_view)
    return nested, points


def current_version_report(records: DataFrame) -> DataFrame:
    """Per dataset: the current batch, its size, and how many batches it replaced."""
    batches = records.groupBy("dataset", "batch_id").agg(
        F.max("uploaded_at").alias("uploaded_at"),
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("trajectory_id").alias("n_trajectories"),
    )
    w = Window.partitionBy("dataset").orderBy(F.col("uploaded_at").desc(), F.col("batch_id").desc())
    ranked = batches.withColumn("_rank", F.row_number().over(w)).withColumn(
        "n_replaced", F.count(F.lit(1)).over(Window.partitionBy("dataset")) - 1
    )
    return ranked.where(F.col("_rank") == 1).select(
        "dataset", "batch_id", "uploaded_at", "n_records", "n_trajectories", "n_replaced"
    )


def dataset_diff(records: DataFrame) -> DataFrame:
    """What each dataset's current batch changed against the batch it replaced.

    Per non-null trajectory_id in either batch, the record set is the
    multiset of (vehicle_id, trajectory); ids whose sets differ are reported
    as 'added', 'removed' or 'changed'.  Each side's multiset is compared as
    one sorted array per id.
    """
    versions = batch_versions(records).where(F.col("version_rank") <= 2)
    rows = records.join(
        versions.select("dataset", "batch_id", "version_rank"), ["dataset", "batch_id"]
    ).where(F.col("trajectory_id").isNotNull())

    def side(rank: int, name: str) -> DataFrame:
        return (
            rows.where(F.col("version_rank") == rank)
            .groupBy("dataset", "trajectory_id")
            .agg(F.sort_array(F.collect_list(F.struct("vehicle_id", "trajectory"))).alias(name))
        )

    with_previous = versions.where(F.col("version_rank") == 2).select("dataset")
    both = side(1, "cur").join(side(2, "prev"), ["dataset", "trajectory_id"], "full_outer").join(
        with_previous, "dataset", "left_semi"
    )
    change = (
        F.when(F.col("prev").isNull(), F.lit("added"))
        .when(F.col("cur").isNull(), F.lit("removed"))
        .when(F.col("cur") != F.col("prev"), F.lit("changed"))
    )
    return both.select("dataset", "trajectory_id", change.alias("change")).where(
        F.col("change").isNotNull()
    )
