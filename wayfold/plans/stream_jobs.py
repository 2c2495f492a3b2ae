"""Jobs over the live fix feed and the stream of uploaded record batches.

The ingest jobs run their Structured Streaming query to the end of the
available input (``availableNow``) into a fresh store under the shared work
folder and return the stored result.  Standing answers are built on the table
that the stream stores.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wayfold.plans import params
from wayfold.plans.core_jobs import NEAREST_IDS_SQL
from wayfold.plans.sql_common import CURRENT_RECORDS_CTE
from wayfold.session import new_work_path, read_table
from wayfold.streaming import fixes as FX, records as RS
from wayfold.streaming.sources import stream_parquet


def _fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "gps_fixes")


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FX.final_fixes(_fixes(spark, tables_dir))


def _streamed(spark: SparkSession, tables_dir: str, store: str, after_batch=None) -> DataFrame:
    """Stream the fix feed into ``store`` to its end and return the clean point table."""
    path = os.path.join(tables_dir, "gps_fixes.parquet")
    stream = stream_parquet(spark, path, _fixes(spark, tables_dir).schema)
    FX.start_fix_ingest(stream, store, os.path.join(store, "_checkpoint"), after_batch=after_batch).awaitTermination()
    return FX.read_fix_table(spark, store)


def fix_stream_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the fix feed into a clean point table (with quarantine) and return the table."""
    return _streamed(spark, tables_dir, new_work_path(spark, "fixes"))


FIX_STREAM_INGEST_SQL = """
SELECT vehicle_id, trajectory_id, timestamp, location[1] AS latitude, location[2] AS longitude,
       min(received_at) AS received_at
FROM gps_fixes
WHERE timestamp IS NOT NULL AND location[1] IS NOT NULL AND location[2] IS NOT NULL
  AND NOT isnan(location[1]) AND NOT isnan(location[2])
  AND epoch_us(received_at) <= (timestamp + 3600) * 1000000
GROUP BY 1, 2, 3, 4, 5
"""

_CLEAN_CTE = "clean AS (" + FIX_STREAM_INGEST_SQL + ")"


def late_fix_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late, repeated and unusable fixes per vehicle and day."""
    return FX.late_fix_report(_fixes(spark, tables_dir))


LATE_FIX_REPORT_SQL = """
WITH f AS (
  SELECT *, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day,
         timestamp IS NOT NULL AND location[1] IS NOT NULL AND location[2] IS NOT NULL
           AND NOT isnan(location[1]) AND NOT isnan(location[2]) AS ok,
         epoch_us(received_at) > (timestamp + 3600) * 1000000 AS is_late
  FROM gps_fixes
)
SELECT vehicle_id, day, count(*) AS n_rows, count(*) FILTER (WHERE NOT ok) AS n_unusable,
       count(*) FILTER (WHERE ok AND is_late) AS n_late,
       count(*) FILTER (WHERE ok AND NOT is_late)
         - count(DISTINCT CASE WHEN ok AND NOT is_late
                          THEN {'t': trajectory_id, 's': timestamp, 'a': location[1], 'o': location[2]} END)
         AS n_repeats,
       CAST(max(CASE WHEN timestamp IS NOT NULL
                THEN epoch_us(received_at) // 1000000 - timestamp END) AS BIGINT)
         AS max_lag_seconds
FROM f GROUP BY vehicle_id, day
"""


def fix_stream_range_monitor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standing range answer (standard box and week) over the clean fix feed."""
    return FX.range_monitor(fix_stream_ingest_job(spark, tables_dir), params.BOX, params.TIME_MIN, params.TIME_MAX)


_B = params.BOX

FIX_STREAM_RANGE_MONITOR_SQL = f"""
WITH {_CLEAN_CTE}
SELECT trajectory_id, vehicle_id,
       list(timestamp ORDER BY timestamp, latitude, longitude) AS timestamp,
       list([latitude, longitude] ORDER BY timestamp, latitude, longitude) AS location
FROM clean
WHERE latitude BETWEEN {_B.lat_min!r} AND {_B.lat_max!r} AND longitude BETWEEN {_B.lon_min!r} AND {_B.lon_max!r}
  AND timestamp BETWEEN {params.TIME_MIN} AND {params.TIME_MAX}
GROUP BY trajectory_id, vehicle_id
"""


def zone_window_counts_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixes and vehicles per zone and five-minute window of the clean feed.

    The stream emits each window once, when no fix can join it any more; the result also counts
    the windows still open when the feed ends.
    """
    zones, store = read_table(spark, tables_dir, "zones"), new_work_path(spark, "fixes")

    def emit(batch: DataFrame, batch_id: int) -> None:
        FX.final_zone_windows(spark, store, zones, batch_id, os.path.join(store, "windows"))

    return FX.zone_window_counts(_streamed(spark, tables_dir, store, emit), zones)


_ZONES = """z AS (SELECT zone_id, least(lat_min, lat_max) AS lat_lo, greatest(lat_min, lat_max) AS lat_hi,
             least(lon_min, lon_max) AS lon_lo, greatest(lon_min, lon_max) AS lon_hi FROM zones)"""

ZONE_WINDOW_COUNTS_STREAM_SQL = f"""
WITH {_CLEAN_CTE}, {_ZONES}
SELECT z.zone_id, CAST(floor(c.timestamp / 300) * 300 AS BIGINT) AS window_start,
       count(*) AS n_fixes, count(DISTINCT c.vehicle_id) AS n_vehicles
FROM z JOIN clean c ON c.latitude BETWEEN z.lat_lo AND z.lat_hi AND c.longitude BETWEEN z.lon_lo AND z.lon_hi
GROUP BY 1, 2
"""


def trajectory_assembly_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean fixes assembled into nested trajectory records and stored as the dataset ``live``."""
    path = new_work_path(spark, "assembled")
    assembled = FX.trajectory_assembly(fix_stream_ingest_job(spark, tables_dir))
    FX.write_assembled_dataset(assembled, path, "live")
    return spark.read.schema(assembled.schema).parquet(path).select(*assembled.columns)


TRAJECTORY_ASSEMBLY_STREAM_SQL = f"""
WITH {_CLEAN_CTE}
SELECT trajectory_id, vehicle_id,
       list({{'location': [latitude, longitude], 'timestamp': timestamp}}
            ORDER BY timestamp, latitude, longitude) AS trajectory
FROM clean WHERE trajectory_id IS NOT NULL GROUP BY trajectory_id, vehicle_id
"""


def trajectory_sessionization_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's clean fixes cut into trips at silences longer than the standard gap."""
    return FX.sessionize(_clean(spark, tables_dir), params.SESSION_GAP)


TRAJECTORY_SESSIONIZATION_SQL = f"""
WITH {_CLEAN_CTE},
d AS (SELECT DISTINCT vehicle_id, timestamp, latitude, longitude FROM clean),
s AS (SELECT *, CASE WHEN lag(timestamp) OVER w IS NULL OR timestamp - lag(timestamp) OVER w > {params.SESSION_GAP}
                     THEN 1 ELSE 0 END AS st
      FROM d WINDOW w AS (PARTITION BY vehicle_id ORDER BY timestamp, latitude, longitude)),
n AS (SELECT *, sum(st) OVER (PARTITION BY vehicle_id ORDER BY timestamp, latitude, longitude
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM s)
SELECT vehicle_id, CAST(session_no AS INTEGER) AS session_no, min(timestamp) AS start_ts,
       max(timestamp) AS end_ts, count(*) AS n_points
FROM n GROUP BY vehicle_id, session_no
"""


def vehicle_last_position_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's latest known position, kept in a stored table as the feed streams in."""
    store = new_work_path(spark, "fixes")
    positions = os.path.join(store, "positions")
    _streamed(spark, tables_dir, store, lambda batch, _: FX.upsert_last_positions(FX.clean_rows(batch), positions))
    return FX.read_last_positions(spark, positions)


VEHICLE_LAST_POSITION_SQL = f"""
WITH {_CLEAN_CTE}
SELECT vehicle_id, trajectory_id, timestamp, latitude, longitude, received_at FROM clean
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY timestamp DESC, latitude DESC, longitude DESC,
                                                            (trajectory_id IS NOT NULL) DESC,
                                                            trajectory_id DESC, received_at DESC) = 1
"""


def zone_entry_alerts_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An alert for each time a vehicle's clean fixes show it entering a zone."""
    return FX.zone_entry_alerts(fix_stream_ingest_job(spark, tables_dir), read_table(spark, tables_dir, "zones"))


ZONE_ENTRY_ALERTS_STREAM_SQL = f"""
WITH {_CLEAN_CTE}, {_ZONES},
d AS (SELECT DISTINCT vehicle_id, timestamp, latitude, longitude FROM clean),
p AS (SELECT *, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon, lag(timestamp) OVER w AS pts
      FROM d WINDOW w AS (PARTITION BY vehicle_id ORDER BY timestamp, latitude, longitude))
SELECT z.zone_id, p.vehicle_id, p.timestamp AS entry_ts, p.latitude, p.longitude
FROM z JOIN p ON p.latitude BETWEEN z.lat_lo AND z.lat_hi AND p.longitude BETWEEN z.lon_lo AND z.lon_hi
WHERE p.pts IS NULL OR NOT (p.plat BETWEEN z.lat_lo AND z.lat_hi AND p.plon BETWEEN z.lon_lo AND z.lon_hi)
"""


def record_stream_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the record batches into a dataset store and return each dataset's current rows."""
    recs = read_table(spark, tables_dir, "trajectory_records")
    stream = stream_parquet(spark, os.path.join(tables_dir, "trajectory_records.parquet"), recs.schema)
    store = new_work_path(spark, "records")
    RS.start_record_ingest(stream, store, os.path.join(store, "_checkpoint")).awaitTermination()
    return RS.stored_current_records(spark, store)


RECORD_STREAM_INGEST_SQL = f"""
WITH {CURRENT_RECORDS_CTE}
SELECT dataset, batch_id, trajectory_id, vehicle_id, trajectory FROM cur
"""


def knn_monitor_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the standard nearest-trajectory answer current as record batches stream in."""
    from wayfold.plans.core_jobs import dataset_points, default_query_id

    query_id = default_query_id(dataset_points(spark, tables_dir))
    recs = read_table(spark, tables_dir, "trajectory_records")
    stream = stream_parquet(spark, os.path.join(tables_dir, "trajectory_records.parquet"), recs.schema)
    store = new_work_path(spark, "knn-monitor")
    RS.start_knn_monitor(
        stream, store, os.path.join(store, "_checkpoint"), params.DATASET, query_id, params.K
    ).awaitTermination()
    return RS.read_knn_answer(spark, store)


# The standing answer equals the nearest-id ranking over the final current batch.
KNN_MONITOR_STREAM_SQL = NEAREST_IDS_SQL
