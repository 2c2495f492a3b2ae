"""Jobs for the service's own operations: loading, range queries and nearest trajectories.

Each job reads ``trajectory_records`` (and other tables where named) from
``tables_dir`` and runs one operation with the standard parameters of
``wayfold.plans.params``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.operators import knn, points as P, ranges as R
from wayfold.plans import params
from wayfold.plans.sql_common import CURRENT_POINTS_CTE, CURRENT_RECORDS_CTE
from wayfold.schemas import POINT_COLUMNS, RECORD_TABLE
from wayfold.session import read_table
from wayfold.sources import records as REC
from wayfold.sources.point_store import stored_points


def _f(x: float) -> str:
    return f"CAST({x!r} AS DOUBLE)"


_D = f"'{params.DATASET}'"
_B = params.BOX
_IN_BOX = (
    f"latitude BETWEEN {_f(_B.lat_min)} AND {_f(_B.lat_max)} "
    f"AND longitude BETWEEN {_f(_B.lon_min)} AND {_f(_B.lon_max)}"
)
_IN_TIME = f"timestamp BETWEEN {params.TIME_MIN} AND {params.TIME_MAX}"
_ORDER = "point_idx, timestamp NULLS FIRST, latitude, longitude"


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trajectory_records", RECORD_TABLE)


def dataset_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard dataset's points, read from the stored point table."""
    points = stored_points(spark, tables_dir)
    return points.where(F.col("dataset") == F.lit(params.DATASET)).select(*POINT_COLUMNS)


def default_query_id(points: DataFrame) -> int | None:
    """The standard query trajectory: the smallest id with a point in the dataset."""
    return points.agg(F.min("trajectory_id")).first()[0]


# --- loading -----------------------------------------------------------------

def load_trajectories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point table of the standard dataset's current version."""
    return dataset_points(spark, tables_dir)


LOAD_TRAJECTORIES_SQL = f"""
WITH {CURRENT_POINTS_CTE}
SELECT trajectory_id, vehicle_id, point_idx, timestamp, latitude, longitude
FROM pts WHERE dataset = {_D}
"""


def dataset_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested records of the standard dataset's current version.

    They and their points are also open to SQL, as the views ``<dataset>_records`` and ``<dataset>_points``.
    """
    nested, _ = REC.register_dataset_views(
        records(spark, tables_dir), params.DATASET, f"{params.DATASET}_records", f"{params.DATASET}_points"
    )
    return nested


DATASET_SCAN_SQL = f"""
WITH {CURRENT_RECORDS_CTE}
SELECT trajectory_id, vehicle_id, trajectory FROM cur WHERE dataset = {_D}
"""


def unnest_samples_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per array element of every stored record, all batches."""
    return P.unnest_samples(records(spark, tables_dir))


UNNEST_SAMPLES_SQL = """
SELECT dataset, batch_id, trajectory_id, vehicle_id, CAST(i - 1 AS INTEGER) AS point_idx,
       trajectory[i].location AS location, trajectory[i].timestamp AS timestamp
FROM trajectory_records, range(1, len(trajectory_records.trajectory) + 1) AS t(i)
"""


def extract_coordinates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed columns for every stored sample, all batches, nothing dropped."""
    return P.extract_coordinates(records(spark, tables_dir))


EXTRACT_COORDINATES_SQL = """
SELECT dataset, batch_id, trajectory_id, vehicle_id, CAST(i - 1 AS INTEGER) AS point_idx,
       trajectory[i].timestamp AS timestamp,
       trajectory[i].location[1] AS latitude, trajectory[i].location[2] AS longitude
FROM trajectory_records, range(1, len(trajectory_records.trajectory) + 1) AS t(i)
"""


def point_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point table of every dataset's current version."""
    return stored_points(spark, tables_dir)


POINT_TABLE_SQL = f"""
WITH {CURRENT_POINTS_CTE}
SELECT dataset, trajectory_id, vehicle_id, point_idx, timestamp, latitude, longitude FROM pts
"""


def parallel_arrays_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned location and timestamp arrays of each current record of the dataset."""
    return P.parallel_arrays(REC.dataset_scan(records(spark, tables_dir), params.DATASET))


PARALLEL_ARRAYS_SQL = f"""
WITH {CURRENT_RECORDS_CTE}
SELECT trajectory_id, vehicle_id,
       list_transform(trajectory, lambda s: s.location) AS location,
       list_transform(trajectory, lambda s: s.timestamp) AS timestamp
FROM cur WHERE dataset = {_D}
"""


def distinct_trajectories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (trajectory_id, sample array) pairs of the dataset."""
    return P.distinct_trajectories(REC.dataset_scan(records(spark, tables_dir), params.DATASET))


DISTINCT_TRAJECTORIES_SQL = f"""
WITH {CURRENT_RECORDS_CTE}
SELECT DISTINCT trajectory_id, trajectory FROM cur WHERE dataset = {_D}
"""

# --- range queries -------------------------------------------------------------


def box_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points of every current dataset inside the standard box."""
    return R.box_filter(stored_points(spark, tables_dir), params.BOX)


BOX_FILTER_SQL = f"""
WITH {CURRENT_POINTS_CTE}
SELECT dataset, trajectory_id, vehicle_id, point_idx, timestamp, latitude, longitude
FROM pts WHERE {_IN_BOX}
"""


def time_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points of every current dataset inside the standard week."""
    return R.time_filter(stored_points(spark, tables_dir), params.TIME_MIN, params.TIME_MAX)


TIME_FILTER_SQL = f"""
WITH {CURRENT_POINTS_CTE}
SELECT dataset, trajectory_id, vehicle_id, point_idx, timestamp, latitude, longitude
FROM pts WHERE {_IN_TIME}
"""


def regroup_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All points of the dataset regrouped per trajectory and vehicle."""
    return R.regroup_points(dataset_points(spark, tables_dir))


REGROUP_POINTS_SQL = f"""
WITH {CURRENT_POINTS_CTE}
SELECT trajectory_id, vehicle_id,
       list(timestamp ORDER BY {_ORDER}) AS timestamp,
       list([latitude, longitude] ORDER BY {_ORDER}) AS location,
       CAST(count(*) AS INTEGER) AS n_points
FROM pts WHERE dataset = {_D}
GROUP BY trajectory_id, vehicle_id
"""


def spatial_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples of the dataset inside the standard box, per trajectory and vehicle."""
    return R.spatial_range(dataset_points(spark, tables_dir), params.BOX)


SPATIAL_RANGE_SQL = f"""
WITH {CURRENT_POINTS_CTE}
SELECT trajectory_id, vehicle_id,
       list(timestamp ORDER BY {_ORDER}) AS timestamp,
       list([latitude, longitude] ORDER BY {_ORDER}) AS location
FROM pts WHERE dataset = {_D} AND {_IN_BOX}
GROUP BY trajectory_id, vehicle_id
"""


def spatiotemporal_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples of the dataset inside the standard box and week."""
    return R.spatiotemporal_range(
        dataset_points(spark, tables_dir), params.BOX, params.TIME_MIN, params.TIME_MAX
    )


SPATIOTEMPORAL_RANGE_SQL = f"""
WITH {CURRENT_POINTS_CTE}
SELECT trajectory_id, vehicle_id,
       list(timestamp ORDER BY {_ORDER}) AS timestamp,
       list([latitude, longitude] ORDER BY {_ORDER}) AS location
FROM pts WHERE dataset = {_D} AND {_IN_BOX} AND {_IN_TIME}
GROUP BY trajectory_id, vehicle_id
"""


def range_points_wkt_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box matches of the dataset one point per row, with x, y and WKT."""
    return R.range_points_wkt(dataset_points(spark, tables_dir), params.BOX)


RANGE_POINTS_WKT_SQL = f"""
WITH {CURRENT_POINTS_CTE}
SELECT trajectory_id, vehicle_id, point_idx, timestamp, latitude, longitude,
       longitude AS x, latitude AS y,
       'POINT (' || CAST(round(CAST(longitude AS DECIMAL(38,18)), 6) AS DECIMAL(38,6)) || ' '
                 || CAST(round(CAST(latitude AS DECIMAL(38,18)), 6) AS DECIMAL(38,6)) || ')' AS wkt
FROM pts WHERE dataset = {_D} AND {_IN_BOX}
"""


def interval_overlap_trajectories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trajectories of the dataset with a sample in the standard week."""
    return R.interval_overlap_trajectories(
        dataset_points(spark, tables_dir), params.TIME_MIN, params.TIME_MAX
    )


INTERVAL_OVERLAP_TRAJECTORIES_SQL = f"""
WITH {CURRENT_POINTS_CTE}
SELECT trajectory_id, vehicle_id, count(*) AS n_matching, min(timestamp) AS first_ts,
       max(timestamp) AS last_ts
FROM pts WHERE dataset = {_D} AND {_IN_TIME}
GROUP BY trajectory_id, vehicle_id
"""

# --- nearest trajectories --------------------------------------------------------

_KNN_CTE = f"""
WITH {CURRENT_POINTS_CTE},
dp AS (SELECT * FROM pts WHERE dataset = {_D}),
qid AS (SELECT min(trajectory_id) AS q FROM dp),
qp AS (SELECT point_idx AS query_point_idx, latitude AS qlat, longitude AS qlon
       FROM dp WHERE trajectory_id = (SELECT q FROM qid)),
cp AS (SELECT * FROM dp WHERE trajectory_id IS NOT NULL AND trajectory_id <> (SELECT q FROM qid)),
mind AS (
  SELECT trajectory_id,
         min(sqrt((latitude - qlat) * (latitude - qlat) + (longitude - qlon) * (longitude - qlon)))
           AS distance
  FROM cp, qp GROUP BY trajectory_id
),
nearest AS (
  SELECT trajectory_id, distance,
         CAST(row_number() OVER (ORDER BY distance, trajectory_id) AS INTEGER) AS rank
  FROM mind QUALIFY rank <= {params.K}
)"""


def query_candidate_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dataset's points labelled as the standard query trajectory or candidates."""
    pts = dataset_points(spark, tables_dir)
    return knn.query_candidate_split(pts, default_query_id(pts))


QUERY_CANDIDATE_SPLIT_SQL = _KNN_CTE + """
SELECT CASE WHEN trajectory_id = (SELECT q FROM qid) THEN 'query' ELSE 'candidate' END AS side,
       trajectory_id, vehicle_id, point_idx, timestamp, latitude, longitude
FROM dp WHERE trajectory_id IS NOT NULL
"""


def point_pair_distances_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate point paired with every point of the query trajectory."""
    pts = dataset_points(spark, tables_dir)
    return knn.point_pair_distances(pts, default_query_id(pts))


POINT_PAIR_DISTANCES_SQL = _KNN_CTE + """
SELECT trajectory_id, point_idx, query_point_idx,
       sqrt((latitude - qlat) * (latitude - qlat) + (longitude - qlon) * (longitude - qlon)) AS distance
FROM cp, qp
"""


def trajectory_min_distance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each candidate's least distance to the standard query trajectory."""
    pts = dataset_points(spark, tables_dir)
    return knn.trajectory_min_distance(pts, default_query_id(pts))


TRAJECTORY_MIN_DISTANCE_SQL = _KNN_CTE + """
SELECT trajectory_id, distance FROM mind
"""


def nearest_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The K nearest trajectories to the standard query trajectory, ranked."""
    pts = dataset_points(spark, tables_dir)
    return knn.nearest_ids(pts, default_query_id(pts), params.K)


NEAREST_IDS_SQL = _KNN_CTE + """
SELECT trajectory_id, distance, rank FROM nearest
"""


def fetch_trajectories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full records of the dataset for the ids chosen by the nearest-id ranking."""
    recs = REC.dataset_scan(records(spark, tables_dir), params.DATASET)
    pts = dataset_points(spark, tables_dir)
    ids = knn.nearest_ids(pts, default_query_id(pts), params.K).select("trajectory_id")
    return P.fetch_trajectories(recs, ids)


FETCH_TRAJECTORIES_SQL = _KNN_CTE + f"""
SELECT trajectory_id, vehicle_id, trajectory FROM cur
WHERE dataset = {_D} AND trajectory_id IN (SELECT trajectory_id FROM nearest)
"""


def knn_trajectories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The K nearest trajectories of the standard query, returned in full."""
    recs = REC.dataset_scan(records(spark, tables_dir), params.DATASET)
    pts = dataset_points(spark, tables_dir)
    return knn.knn_trajectories(recs, pts, default_query_id(pts), params.K)


KNN_TRAJECTORIES_SQL = _KNN_CTE + f"""
SELECT trajectory_id,
       list_transform(trajectory, lambda s: s.location) AS location,
       list_transform(trajectory, lambda s: s.timestamp) AS timestamp
FROM (SELECT DISTINCT trajectory_id, trajectory FROM cur
      WHERE dataset = {_D} AND trajectory_id IN (SELECT trajectory_id FROM nearest))
"""


def nearest_trajectories_to_point_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The K trajectories of the dataset passing closest to a downtown location."""
    return knn.nearest_trajectories_to_point(
        dataset_points(spark, tables_dir), params.POINT_LAT, params.POINT_LON, params.K
    )


NEAREST_TRAJECTORIES_TO_POINT_SQL = f"""
WITH {CURRENT_POINTS_CTE},
d AS (
  SELECT trajectory_id,
         min(sqrt((latitude - {_f(params.POINT_LAT)}) * (latitude - {_f(params.POINT_LAT)})
                + (longitude - {_f(params.POINT_LON)}) * (longitude - {_f(params.POINT_LON)}))) AS distance
  FROM pts WHERE dataset = {_D} AND trajectory_id IS NOT NULL GROUP BY trajectory_id
)
SELECT trajectory_id, distance,
       CAST(row_number() OVER (ORDER BY distance, trajectory_id) AS INTEGER) AS rank
FROM d QUALIFY rank <= {params.K}
"""


def knn_self_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every trajectory of the dataset, its K nearest other trajectories."""
    return knn.knn_self_join(dataset_points(spark, tables_dir), params.K)


KNN_SELF_JOIN_SQL = f"""
WITH {CURRENT_POINTS_CTE},
dp AS (SELECT trajectory_id, latitude, longitude FROM pts
       WHERE dataset = {_D} AND trajectory_id IS NOT NULL),
pair AS (
  SELECT a.trajectory_id AS query_id, b.trajectory_id,
         min(sqrt((a.latitude - b.latitude) * (a.latitude - b.latitude)
                + (a.longitude - b.longitude) * (a.longitude - b.longitude))) AS distance
  FROM dp a JOIN dp b ON a.trajectory_id <> b.trajectory_id
  GROUP BY 1, 2
)
SELECT query_id, trajectory_id, distance,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY distance, trajectory_id) AS INTEGER) AS rank
FROM pair QUALIFY rank <= {params.K}
"""
