"""wayfold: vehicle-trajectory analytics as lazy Spark DataFrame jobs.

Nested GPS trajectory records (an id, a vehicle and an array of
``{location: [latitude, longitude], timestamp}`` samples) are flattened into a
typed point table, and the classic trajectory queries are answered over it:
spatial range, spatio-temporal range and k nearest trajectories, plus the
validation, versioning, zone, proximity, summary and streaming jobs a data
team runs around them.

Every function takes and returns DataFrames on the caller's session and is
built from Spark's built-in expressions, so Catalyst can push filters into the
Parquet scan and keep the work inside whole-stage code generation.
"""

from wayfold.geometry import Box

__all__ = ["Box"]
