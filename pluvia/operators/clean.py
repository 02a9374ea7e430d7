"""Cleaning: coordinates for stores and sensors, typed rain readings, quarantine.

All rules are per-row column expressions (no shuffle), so they fuse into
the scan's whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvia.functions.parse import (
    coordinate_part,
    strict_double,
    strict_double_stripped,
    strict_int,
    strict_int_stripped,
    strict_timestamp_ntz,
    strip_ws,
)
from pluvia.sources.documents import split_packed

READING_TEXT_COLUMNS = ("id", "sensor_id", "value", "ts")


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Remove rows with NULL (or NaN, for floating columns) in ``subset`` or in any column."""
    return df.dropna(how="any", subset=subset)


def parse_coordinates(df: DataFrame, location: str = "location") -> DataFrame:
    """Add lat and lon from the first two comma-separated parts of ``location``.

    Rows where either part is missing or not a finite number are dropped;
    further parts (an altitude) are ignored and ranges are not checked.
    """
    out = df.withColumn("lat", coordinate_part(location, 0)).withColumn("lon", coordinate_part(location, 1))
    return drop_incomplete(out, ["lat", "lon"])


def store_clean(stores: DataFrame) -> DataFrame:
    """Stores whose location parses, all columns unchanged plus lat and lon."""
    return parse_coordinates(stores.select("id", "region_id", "size_id", "employees", "location"))


def stores_without_coordinates(stores: DataFrame) -> DataFrame:
    """Stores that store_clean drops (the complement), with their location text."""
    lat, lon = coordinate_part("location", 0), coordinate_part("location", 1)
    return stores.where(lat.isNull() | lon.isNull()).select("id", "location")


def sensor_clean(sensor_sites: DataFrame) -> DataFrame:
    """Sensor registration documents whose location parses; ``_id`` kept only as doc_id.

    A moved sensor keeps both documents, each with its own point.  A
    snapshot already stripped of ``_id`` gives a NULL doc_id.
    """
    doc_id = F.col("_id") if "_id" in sensor_sites.columns else F.lit(None).cast("string")
    docs = sensor_sites.select(doc_id.alias("doc_id"), "id", "name", "location", "region_id")
    return parse_coordinates(docs)


def type_readings(unpacked: DataFrame) -> DataFrame:
    """Typed values of unpacked readings; a value that does not parse becomes NULL.

    The white-space-stripped texts are projected first, so each regex runs
    once per value.
    """
    stripped = unpacked.select(
        "doc_id",
        "field",
        strip_ws("id").alias("_id"),
        strip_ws("sensor_id").alias("_sensor_id"),
        strip_ws("value").alias("_value"),
        F.col("ts").alias("_ts"),
    )
    return stripped.select(
        "doc_id",
        "field",
        strict_int_stripped("_id").alias("id"),
        strict_int_stripped("_sensor_id").alias("sensor_id"),
        strict_double_stripped("_value").alias("value"),
        strict_timestamp_ntz("_ts").alias("ts"),
    )


def keep_where(df: DataFrame, cond: F.Column) -> DataFrame:
    """Rows where ``cond`` holds, without re-evaluating the expressions behind their columns.

    A plain filter on computed columns is pushed below the projections (and
    aggregates) that compute them, with every expression inlined into it, so
    the work is done twice or more.  A generator that yields the row or
    nothing keeps the computed values as they are.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.inline(F.when(cond, F.array(row)))).select(*df.columns)


def keep_complete(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows whose ``cols`` are all non-NULL (see keep_where)."""
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    return keep_where(df, complete)


def reading_clean(unpacked: DataFrame) -> DataFrame:
    """Complete readings only: 32-bit ids, finite rain and a valid wall-clock time.

    Negative rain, repeated readings and unknown sensors are kept.
    """
    return keep_complete(type_readings(unpacked), list(READING_TEXT_COLUMNS))


def reading_quarantine(fields: DataFrame) -> DataFrame:
    """Every (document, field) that yields no clean reading, with the first failing rule."""
    s = split_packed(fields)
    reason = (
        F.when(~F.col("parts_match"), "part_count")
        .when(
            F.col("id").isNull() | F.col("sensor_id").isNull() | F.col("value").isNull() | F.col("ts").isNull(),
            "missing_field",
        )
        .when(strict_int("id").isNull(), "bad_id")
        .when(strict_int("sensor_id").isNull(), "bad_sensor")
        .when(strict_double("value").isNull(), "bad_value")
        .when(strict_timestamp_ntz("ts").isNull(), "bad_time")
    )
    out = s.select("doc_id", "field", reason.alias("reason"), "value_text")
    return keep_where(out, F.col("reason").isNotNull())
