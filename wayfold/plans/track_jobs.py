"""Jobs on repaired tracks: stops, traffic, flows, routes and travel times.

They read the stored tracks of every dataset's current version, which the first of them writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.operators import stops, tracks as T
from wayfold.operators.feed_history import feed_history
from wayfold.operators.routes import same_route_pairs
from wayfold.operators.sharing import shareable_trajectories
from wayfold.operators.thinning import thin_tracks
from wayfold.operators.travel_time import predict_travel_times
from wayfold.plans import params
from wayfold.plans.sql_common import TRACKS_CTE
from wayfold.session import read_table, stage
from wayfold.sources.point_store import stored_tracks


def dataset_repair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dataset's current records with known device faults repaired, stored as tracks."""
    return stored_tracks(spark, tables_dir)


DATASET_REPAIR_SQL = f"""
WITH {TRACKS_CTE}
SELECT dataset, trajectory_id, vehicle_id, trajectory FROM tracks
"""


def vehicle_stops_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops of at least five minutes within about 200 m, on every track."""
    return stops.vehicle_stops(stored_tracks(spark, tables_dir))


def traffic_speed_grid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average driving speed per map cell and hour of day."""
    return T.traffic_speed_grid(stored_tracks(spark, tables_dir), params.CELL)


TRAFFIC_SPEED_GRID_SQL = f"""
WITH {TRACKS_CTE},
legs AS (
  SELECT vehicle_id, trajectory[i].timestamp AS t, trajectory[i + 1].timestamp - trajectory[i].timestamp AS seconds,
         trajectory[i].location[1] AS lat, trajectory[i].location[2] AS lon,
         trajectory[i + 1].location[1] AS lat2, trajectory[i + 1].location[2] AS lon2
  FROM tracks, range(1, len(tracks.trajectory)) AS r(i)
)
SELECT CAST(floor(lat / {params.CELL}) AS BIGINT) AS cell_lat, CAST(floor(lon / {params.CELL}) AS BIGINT) AS cell_lon,
       CAST(floor((((t % 86400) + 86400) % 86400) / 3600) AS INTEGER) AS hour,
       count(*) AS n_legs, count(DISTINCT vehicle_id) AS n_vehicles,
       3.6 * sum(2 * 6371000.0 * asin(least(1.0, sqrt(
         pow(sin(radians(lat2 - lat) / 2), 2)
         + cos(radians(lat)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon) / 2), 2))))) / sum(seconds) AS mean_kmh
FROM legs WHERE seconds BETWEEN 1 AND 120 GROUP BY ALL
"""


def origin_destination_flows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips between map cells by hour of departure."""
    return T.origin_destination_flows(stored_tracks(spark, tables_dir), params.CELL)


ORIGIN_DESTINATION_FLOWS_SQL = f"""
WITH {TRACKS_CTE}
SELECT CAST(floor(trajectory[1].location[1] / {params.CELL}) AS BIGINT) AS from_lat,
       CAST(floor(trajectory[1].location[2] / {params.CELL}) AS BIGINT) AS from_lon,
       CAST(floor(trajectory[-1].location[1] / {params.CELL}) AS BIGINT) AS to_lat,
       CAST(floor(trajectory[-1].location[2] / {params.CELL}) AS BIGINT) AS to_lon,
       CAST(floor((((trajectory[1].timestamp % 86400) + 86400) % 86400) / 3600) AS INTEGER) AS hour,
       count(*) AS n_trips, count(DISTINCT vehicle_id) AS n_vehicles,
       avg(trajectory[-1].timestamp - trajectory[1].timestamp) AS mean_seconds
FROM tracks WHERE len(trajectory) >= 2 GROUP BY ALL
"""


def same_route_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of the standard dataset's trajectories that follow the same route within about 500 m."""
    tracks = stored_tracks(spark, tables_dir).where(F.col("dataset") == F.lit(params.DATASET))
    return same_route_pairs(tracks, params.ROUTE_EPS)


SAME_ROUTE_PAIRS_SQL = f"""
WITH {TRACKS_CTE},
p AS (SELECT DISTINCT trajectory_id AS id, s.location[1] AS lat, s.location[2] AS lon
      FROM (SELECT trajectory_id, unnest(trajectory) AS s FROM tracks
            WHERE dataset = '{params.DATASET}' AND trajectory_id IS NOT NULL)),
nearest AS (
  SELECT a.id AS id_a, b.id AS id_b, min(sqrt((a.lat - b.lat) * (a.lat - b.lat) + (a.lon - b.lon) * (a.lon - b.lon))) AS d
  FROM p a JOIN p b ON a.id <> b.id GROUP BY a.id, b.id, a.lat, a.lon
)
SELECT least(id_a, id_b) AS id_a, greatest(id_a, id_b) AS id_b, max(d) AS distance
FROM nearest GROUP BY 1, 2 HAVING max(d) <= {params.ROUTE_EPS}
"""


def travel_time_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted and actual duration of the last week's trips, learned from those before."""
    return predict_travel_times(stored_tracks(spark, tables_dir), params.LEARN_BEFORE)


def thinned_trajectories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All tracks thinned to an error of about 20 m, stored apart from the full ones."""
    return stage(thin_tracks(stored_tracks(spark, tables_dir)).sortWithinPartitions("dataset"), "thinned-tracks")


def shareable_trajectories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All tracks made fit for publication, stored apart from the datasets."""
    return stage(shareable_trajectories(stored_tracks(spark, tables_dir)), "released-tracks")


def live_feed_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete trips from the whole live feed, stored as a dataset."""
    return stage(feed_history(read_table(spark, tables_dir, "gps_fixes")), "feed-history")
