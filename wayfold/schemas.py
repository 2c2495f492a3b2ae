"""Declared schemas of the nested records, the point table and results."""

from pyspark.sql import types as T

SAMPLE = T.StructType(
    [
        T.StructField("location", T.ArrayType(T.DoubleType())),
        T.StructField("timestamp", T.LongType()),
    ]
)

SAMPLES = T.ArrayType(SAMPLE)

# One stored trajectory record, as uploaded.
TRAJECTORY = T.StructType(
    [
        T.StructField("trajectory_id", T.LongType()),
        T.StructField("vehicle_id", T.LongType()),
        T.StructField("trajectory", SAMPLES),
    ]
)

# The stored record table: every upload batch of every named dataset.
RECORD_TABLE = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("uploaded_at", T.TimestampType()),
        *TRAJECTORY.fields,
    ]
)

SAMPLES_DDL = "array<struct<location:array<double>,timestamp:bigint>>"

# The typed point table every range and distance query reads.
POINT_COLUMNS = ["trajectory_id", "vehicle_id", "point_idx", "timestamp", "latitude", "longitude"]
