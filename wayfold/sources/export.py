"""Exporting query results as JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_json_lines(result: DataFrame) -> DataFrame:
    """One JSON object per row, one member per column; nulls written, never omitted."""
    return result.select(
        F.to_json(F.struct(*result.columns), {"ignoreNullFields": "false"}).alias("json")
    )


def export_json(result: DataFrame, path: str) -> None:
    """Write result rows as JSON Lines part files into the folder ``path``.

    Each task writes its own part file, so the export is as parallel as the
    result; doubles are written so they read back to the same value.
    """
    result.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_json_lines(spark, path: str, schema) -> DataFrame:
    """Read exported lines back with the result's schema."""
    return spark.read.schema(schema).json(path)
