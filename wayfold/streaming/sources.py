"""Streaming readers over folders (or single files) of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def stream_parquet(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``path``: a folder that receives new Parquet files, or one file.

    A single file is read through a one-file glob, since a file stream needs
    a folder as its base path.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if path.endswith(".parquet") and not os.path.isdir(path):
        folder, name = os.path.split(path)
        return reader.option("basePath", folder).parquet(os.path.join(folder, name[:-1] + "[" + name[-1] + "]"))
    return reader.parquet(path)
