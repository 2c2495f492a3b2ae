"""Parsing and judging raw JSON upload bodies with Spark's VARIANT functions.

Each body is parsed once per row (``try_parse_json``) and inspected with
``schema_of_variant`` / ``try_variant_get``; higher-order functions walk the
records and samples inside the row.  Nothing is exploded until the accepted
records are emitted, so judging a body is a map-only step whatever its size.

``try_parse_json`` stops after the first JSON value and ignores what follows,
so JSON Lines or two concatenated objects would pass.  A body is therefore
also parsed wrapped as ``[<body>, <sentinel>]``: it is exactly one JSON value
only if that wrapper parses to a two-element array ending in the sentinel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.schemas import SAMPLES_DDL

# A JSON string no real body ends with; control characters are not allowed in JSON strings.
_SENTINEL = "~wayfold:end-of-body:7f3a9c~"
_INTEGER_TYPES = ("BIGINT",)


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _is_null_or_absent(t: Column) -> Column:
    return t.isNull() | (t == F.lit("VOID"))


def _is_integer(t: Column) -> Column:
    return t.isin(*_INTEGER_TYPES)


def _is_number(t: Column) -> Column:
    return t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def as_array(v: Column) -> Column:
    """The elements of a variant array; null for any other variant."""
    return F.try_variant_get(v, "$", "array<variant>")


def one_json_value(body: Column) -> Column:
    """True when ``body`` is exactly one JSON value (whitespace around it allowed)."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{_SENTINEL}"]')))
    items = as_array(wrapped)
    return (
        wrapped.isNotNull()
        & (F.size(items) == 2)
        & (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_SENTINEL))
    )


def _sample_ok(s: Column) -> Column:
    loc = _field(s, "location")
    ts_type = F.schema_of_variant(_field(s, "timestamp"))
    loc_type = F.schema_of_variant(loc)
    loc_ok = _is_null_or_absent(loc_type) | (
        loc_type.startswith("ARRAY")
        & F.forall(as_array(loc), lambda x: _is_number(F.schema_of_variant(x)))
    )
    return F.schema_of_variant(s).startswith("OBJECT") & loc_ok & (
        _is_null_or_absent(ts_type) | _is_integer(ts_type)
    )


def record_ok(e: Column) -> Column:
    """Whether a variant is a record object whose ids, times and locations have the declared types."""
    tid_t = F.schema_of_variant(_field(e, "trajectory_id"))
    vid_t = F.schema_of_variant(_field(e, "vehicle_id"))
    traj = _field(e, "trajectory")
    traj_t = F.schema_of_variant(traj)
    traj_ok = _is_null_or_absent(traj_t) | (
        traj_t.startswith("ARRAY") & F.forall(as_array(traj), _sample_ok)
    )
    return (
        F.schema_of_variant(e).startswith("OBJECT")
        & (_is_null_or_absent(tid_t) | _is_integer(tid_t))
        & (_is_null_or_absent(vid_t) | _is_integer(vid_t))
        & traj_ok
    )


def valid_dataset_name(name: Column) -> Column:
    """A name is one path segment: non-null, non-empty, no '/', not '.' or '..'."""
    return (
        name.isNotNull()
        & (name != F.lit(""))
        & ~name.contains("/")
        & ~name.isin(".", "..")
    )


def _parsed(bodies: DataFrame) -> DataFrame:
    body = F.col("body")
    single = one_json_value(body)
    v = F.when(single, F.try_parse_json(body))
    return bodies.withColumn("_single", F.coalesce(single, F.lit(False))).withColumn("_v", v).withColumn(
        "_type", F.schema_of_variant(F.col("_v"))
    )


def upload_validation(bodies: DataFrame) -> DataFrame:
    """Judge every upload: accepted, or the first failing check as ``reason``.

    Checks in order: bad_name, null_body, not_json (not exactly one JSON
    value), not_array, bad_type (an element is not an object, or an id,
    trajectory, location or timestamp has a type the schema does not allow).
    ``n_records`` is the array length when the body is an array.
    """
    p = _parsed(bodies)
    is_array = F.col("_type").startswith("ARRAY")
    elements = as_array(F.col("_v"))
    reason = (
        F.when(~valid_dataset_name(F.col("dataset")), F.lit("bad_name"))
        .when(F.col("body").isNull(), F.lit("null_body"))
        .when(~F.col("_single"), F.lit("not_json"))
        .when(~is_array, F.lit("not_array"))
        .when(~F.forall(elements, record_ok), F.lit("bad_type"))
    )
    return p.select(
        "upload_id",
        "dataset",
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
        F.when(is_array, F.size(elements)).cast("int").alias("n_records"),
    )


def json_scan(bodies: DataFrame) -> DataFrame:
    """Read bodies with the declared trajectory schema, one row per record found.

    An array body gives one row per element at ``record_idx``; a single
    object gives one row at index 0; any other body (null, truncated, several
    values, a scalar) gives one row with ``parsed = false``.  Ids count only
    when they are JSON integers; ``n_samples`` is the trajectory array length.
    """
    p = _parsed(bodies)
    t = F.col("_type")
    elements = (
        F.when(t.startswith("ARRAY"), as_array(F.col("_v")))
        .when(t.startswith("OBJECT"), F.array(F.col("_v")))
        .otherwise(F.array(F.lit(None).cast("variant")))
    )
    exploded = p.select("upload_id", F.posexplode(elements).alias("record_idx", "e"))
    e = F.col("e")
    is_obj = F.coalesce(F.schema_of_variant(e).startswith("OBJECT"), F.lit(False))

    def int_field(name):
        f = _field(e, name)
        return F.when(is_obj & _is_integer(F.schema_of_variant(f)), F.try_variant_get(f, "$", "bigint"))

    traj = _field(e, "trajectory")
    n_samples = F.when(
        is_obj & F.schema_of_variant(traj).startswith("ARRAY"), F.size(as_array(traj))
    )
    return exploded.select(
        "upload_id",
        F.col("record_idx").cast("int"),
        is_obj.alias("parsed"),
        int_field("trajectory_id").alias("trajectory_id"),
        int_field("vehicle_id").alias("vehicle_id"),
        n_samples.cast("int").alias("n_samples"),
    )


def record_fields(e: Column) -> list[Column]:
    """The typed columns of a record variant."""
    return [
        F.try_variant_get(e, "$.trajectory_id", "bigint").alias("trajectory_id"),
        F.try_variant_get(e, "$.vehicle_id", "bigint").alias("vehicle_id"),
        F.try_variant_get(e, "$.trajectory", SAMPLES_DDL).alias("trajectory"),
    ]


def typed_records(bodies: DataFrame) -> DataFrame:
    """Typed records of bodies that were accepted before: dataset, upload_id, uploaded_at, record columns."""
    elements = as_array(F.try_parse_json(F.col("body")))
    return bodies.select("dataset", "upload_id", "uploaded_at", F.explode(elements).alias("e")).select(
        "dataset", "upload_id", "uploaded_at", *record_fields(F.col("e"))
    )
