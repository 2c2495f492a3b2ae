"""Session-level helpers: table loading and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Settings the library relies on.  Spark's defaults already enable adaptive
# execution; these are applied by ``configure`` for callers who build their
# own session.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the library's plans assume (UTC, AQE, skew join)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read the Parquet table ``name`` from ``tables_dir``, with a declared schema if one is given."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and staged tables.

    It is the cluster's ``spark.checkpoint.dir``.  When that is unset, the
    session's warehouse folder is used, which on a cluster is shared storage
    as well.  A machine-local temporary folder is never chosen here.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "wayfold-work")
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared work folder."""
    return os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex}")


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared work folder and read it back.

    This cuts the lineage like a checkpoint, but keeps the rows columnar and compressed.
    """
    path = new_work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a glob ``pattern`` whose write was completed, in the order of their names."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(pattern, "_SUCCESS"))
    fs = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(found.getPath().getParent().toString() for found in fs.globStatus(marks) or [])


def empty_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files of no bytes in ``folder``, which Spark's file sources pass over."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in fs.listStatus(path) if f.isFile() and not f.getLen()]


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet folder with a declared schema; an absent folder reads as no rows."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


class scoped_conf:
    """Set a session setting for the duration of a ``with`` block, then restore it."""

    def __init__(self, spark: SparkSession, key: str, value: str):
        self.spark, self.key, self.value = spark, key, value

    def __enter__(self):
        self.previous = self.spark.conf.get(self.key, None)
        self.spark.conf.set(self.key, self.value)
        return self

    def __exit__(self, *exc):
        if self.previous is None:
            self.spark.conf.unset(self.key)
        else:
            self.spark.conf.set(self.key, self.previous)
        return False


def dynamic_overwrite(spark: SparkSession) -> scoped_conf:
    """Overwrite only the partitions a write touches, for the duration of a block."""
    return scoped_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic")
