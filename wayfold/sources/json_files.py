"""Folders of trajectory JSON files, whichever valid layout each file has.

A file may hold a JSON array of records, a single record object, or JSON Lines with one record object
on each non-blank line.  It loads whole or not at all, so a damaged file never leaves half its records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.operators.points import to_points
from wayfold.session import empty_files
from wayfold.sources.json_bodies import as_array, one_json_value, record_fields, record_ok

#: White space that JSON allows around values.
_BLANKS = " \t\n\r"


def _layout_and_records(text: Column) -> Column:
    """``struct(layout, records)``: how ``text`` is laid out, and its records as variants; null if it is neither."""
    value = F.try_parse_json(text)
    kind = F.schema_of_variant(value)
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_BLANKS)) != "")
    single = F.coalesce(one_json_value(text), F.lit(False))
    all_lines = F.forall(lines, lambda line: F.coalesce(one_json_value(line), F.lit(False)))

    def found(layout: str, records: Column) -> Column:
        return F.struct(F.lit(layout).alias("layout"), records.alias("records"))

    return (
        F.when(single & kind.startswith("ARRAY"), found("array", as_array(value)))
        .when(single & kind.startswith("OBJECT"), found("object", F.array(value)))
        .when(~single & all_lines, found("lines", F.transform(lines, lambda line: F.try_parse_json(line))))
    )


def scan_json_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file in ``folder`` with its records, or with the reason why it does not load.

    Returns ``file`` (its name), ``layout``, ``reason`` and the record's ``trajectory_id, vehicle_id,
    trajectory``: one row per record, and one row without a record for a file that has none.  Reasons:
    ``not_utf8``, ``empty`` (nothing but white space), ``not_json`` (cut off, or no known layout) and
    ``bad_type`` (a record is not an object, or a field's type does not fit).  Each file is read by one
    task and may hold up to 2 GB.
    """
    text = F.col("content").cast("string")
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    files = files.union(spark.createDataFrame([(f, b"") for f in empty_files(spark, folder)], files.schema))
    read = files.select(
        F.element_at(F.split("path", "/"), -1).alias("file"),
        F.is_valid_utf8(text).alias("utf8"),
        (F.btrim(text, F.lit(_BLANKS)) == "").alias("blank"),
        F.when(F.is_valid_utf8(text), _layout_and_records(text)).alias("found"),
    )
    reason = (
        F.when(~F.col("utf8"), F.lit("not_utf8"))
        .when(F.col("blank"), F.lit("empty"))
        .when(F.col("found").isNull(), F.lit("not_json"))
        .when(~F.forall("found.records", record_ok), F.lit("bad_type"))
    )
    judged = read.select("file", "found", reason.alias("reason"))
    records = F.when(F.col("reason").isNull(), F.col("found.records"))
    return judged.select("file", "found.layout", "reason", F.explode_outer(records).alias("record")).select(
        "file", "layout", "reason", F.col("record").isNotNull().alias("has_record"), *record_fields(F.col("record"))
    )


def file_report(scanned: DataFrame) -> DataFrame:
    """One row per scanned file: ``file, layout, reason, n_records``; ``reason`` is null if it loads."""
    return scanned.groupBy("file", "layout", "reason").agg(F.count_if("has_record").alias("n_records"))


def json_file_points(scanned: DataFrame) -> DataFrame:
    """The point table of all scanned files that load, with the name of each point's ``file``."""
    return to_points(scanned.where("has_record").select("file", "trajectory_id", "vehicle_id", "trajectory"))
