"""SQL fragments shared by the SQL statements of the jobs (DuckDB dialect).

``CURRENT_RECORDS_CTE`` computes each dataset's current batch rows and
``CURRENT_POINTS_CTE`` their usable points; both are ``WITH`` list items.
"""

CURRENT_RECORDS_CTE = """
cur_batch AS (
  SELECT dataset, batch_id FROM (
    SELECT dataset, batch_id,
           row_number() OVER (PARTITION BY dataset ORDER BY uploaded_at DESC, batch_id DESC) AS rn
    FROM (SELECT dataset, batch_id, max(uploaded_at) AS uploaded_at
          FROM trajectory_records GROUP BY dataset, batch_id))
  WHERE rn = 1
),
cur AS (
  SELECT r.* FROM trajectory_records r JOIN cur_batch c USING (dataset, batch_id)
)"""

CURRENT_POINTS_CTE = CURRENT_RECORDS_CTE + """,
elems AS (
  SELECT dataset, batch_id, trajectory_id, vehicle_id, CAST(i - 1 AS INTEGER) AS point_idx,
         trajectory[i].timestamp AS timestamp,
         trajectory[i].location[1] AS latitude,
         trajectory[i].location[2] AS longitude
  FROM cur, range(1, len(cur.trajectory) + 1) AS t(i)
),
pts AS (
  SELECT dataset, trajectory_id, vehicle_id, point_idx, timestamp, latitude, longitude
  FROM elems
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
)"""

# The tracks: usable samples with a time, in seconds, inside the service area whichever way round.
_SECONDS = "timestamp"
for _ in range(3):
    _SECONDS = f"(CASE WHEN {_SECONDS} > 100000000000 THEN {_SECONDS} // 1000 ELSE {_SECONDS} END)"

TRACKS_CTE = CURRENT_RECORDS_CTE + f""",
numbered AS (SELECT row_number() OVER () AS rec, * FROM cur),
samples AS (
  SELECT rec, {_SECONDS} AS ts, latitude AS a, longitude AS b
  FROM (SELECT rec, s.timestamp AS timestamp, s.location[1] AS latitude, s.location[2] AS longitude
        FROM (SELECT rec, unnest(trajectory) AS s FROM numbered))
  WHERE timestamp IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND NOT isnan(latitude) AND NOT isnan(longitude)
),
mended AS (
  SELECT DISTINCT rec, ts, a AS latitude, b AS longitude FROM samples WHERE a BETWEEN 40 AND 55 AND b BETWEEN 0 AND 20
  UNION
  SELECT rec, ts, b, a FROM samples
  WHERE NOT (a BETWEEN 40 AND 55 AND b BETWEEN 0 AND 20) AND b BETWEEN 40 AND 55 AND a BETWEEN 0 AND 20
),
tracks AS (
  SELECT DISTINCT dataset, trajectory_id, vehicle_id, trajectory
  FROM (SELECT rec, list({{'location': [latitude, longitude], 'timestamp': ts}} ORDER BY ts, latitude, longitude) AS trajectory
        FROM mended GROUP BY rec)
  JOIN (SELECT rec, dataset, trajectory_id, vehicle_id FROM numbered) USING (rec)
)"""
