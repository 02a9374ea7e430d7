"""Rain-reading queries: from exported documents to clean readings and daily rain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pluvia.functions.parse import object_id_time
from pluvia.operators import clean
from pluvia.plans.build import SourceBuild, chain_sql
from pluvia.sources import documents

LATE_AFTER_SECONDS = 24 * 3600
YEAR = 2024


def reading_docs_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The reading collection rebuilt from its export: one row per document id, with copies."""
    return documents.dedup_documents(SourceBuild(spark, root).src.reading_docs)


def document_field_names(spark: SparkSession, root: str) -> DataFrame:
    """Field names of the reading documents, their storage-safe names and collisions."""
    return documents.field_name_report(SourceBuild(spark, root).reading_fields)


def unpack_readings(spark: SparkSession, root: str) -> DataFrame:
    """Packed reading fields unpacked into all-text (id, sensor_id, value, ts) rows."""
    return SourceBuild(spark, root).unpacked_readings


def reading_clean(spark: SparkSession, root: str) -> DataFrame:
    """Complete, typed readings."""
    return SourceBuild(spark, root).reading_clean


def reading_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every reading field that yields no clean reading, with the first reason."""
    return clean.reading_quarantine(SourceBuild(spark, root).reading_fields)


def daily_rain(spark: SparkSession, root: str) -> DataFrame:
    """Mean, maximum and minimum rain per sensor and day."""
    return SourceBuild(spark, root).daily_rain


def sensor_reading_profile(spark: SparkSession, root: str) -> DataFrame:
    """Volume, time range, negative values and repeated hours of each sensor's readings.

    Two aggregation levels, (sensor, hour) then sensor, both partial, so a
    sensor that reports far more than others does not skew the work.
    """
    b = SourceBuild(spark, root)
    per_hour = b.reading_clean.groupBy("sensor_id", "ts").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("value") < 0).alias("_neg")
    )
    prof = per_hour.groupBy("sensor_id").agg(
        F.sum("_n").alias("readings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum("_neg").alias("negative_values"),
        F.count_if(F.col("_n") >= 2).alias("repeated_hours"),
    )
    registered = b.src.sensor_sites.where(F.col("id").isNotNull()).select(
        F.col("id").alias("_sid"), F.lit(True).alias("_reg")
    ).distinct()
    out = prof.join(registered, prof.sensor_id == registered._sid, "left")
    return out.select(
        "sensor_id", "readings", "first_ts", "last_ts", "negative_values", "repeated_hours",
        F.coalesce("_reg", F.lit(False)).alias("registered"),
    )


def _with_arrival(readings: DataFrame) -> DataFrame:
    arrived = object_id_time("doc_id")
    return readings.withColumn("arrived_at", arrived).withColumn(
        "_delay_s", F.timestamp_diff("SECOND", F.col("ts"), F.col("arrived_at"))
    )


def late_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings that arrived more than a day after they were taken, with the delay in hours."""
    r = _with_arrival(SourceBuild(spark, root).reading_clean)
    return r.where(F.col("_delay_s") > LATE_AFTER_SECONDS).select(
        "doc_id", "field", "sensor_id", "ts", "arrived_at", (F.col("_delay_s") / 3600.0).alias("delay_hours")
    )


def late_reading_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Sensor-days whose daily rain changes once late readings count: on-time beside final values."""
    r = _with_arrival(SourceBuild(spark, root).reading_clean)
    on_time = F.col("_delay_s") <= LATE_AFTER_SECONDS
    v = F.when(on_time, F.col("value"))
    out = r.groupBy("sensor_id", F.to_date("ts").alias("day")).agg(
        F.count_if(on_time).alias("on_time_readings"),
        F.avg(v).alias("on_time_avg"),
        F.max(v).alias("on_time_max"),
        F.min(v).alias("on_time_min"),
        F.count_if(~on_time).alias("late_readings"),
        F.avg("value").alias("final_avg"),
        F.max("value").alias("final_max"),
        F.min("value").alias("final_min"),
    )
    return out.where(F.col("late_readings") > 0)


def sensor_gap_days(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    """Days of ``year`` without a clean reading of a registered sensor, with the outage each belongs to.

    A sensor's days are collected as a set, which holds a year's days at most.
    """
    b = SourceBuild(spark, root)
    day = F.to_date("ts")
    seen = b.reading_clean.select(F.col("sensor_id").cast("bigint").alias("sensor_id"), day.alias("day"))
    seen = seen.where(F.year("day") == year).groupBy("sensor_id").agg(F.collect_set("day").alias("seen"))
    sensors = b.src.sensor_sites.where("id IS NOT NULL").select(F.col("id").alias("sensor_id")).distinct()
    calendar = F.sequence(F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.make_date(F.lit(year), F.lit(12), F.lit(31)))
    gaps = sensors.join(seen, "sensor_id", "left").select(
        "sensor_id", F.explode(F.array_except(calendar, F.coalesce("seen", F.array().cast("array<date>")))).alias("day")
    )
    # consecutive days less their rank give one date per outage
    rank = F.row_number().over(Window.partitionBy("sensor_id").orderBy("day"))
    outage = Window.partitionBy("sensor_id", "run")
    return gaps.withColumn("run", F.date_sub("day", rank)).select(
        "sensor_id", "day", F.min("day").over(outage).alias("outage_start"), F.count("day").over(outage).alias("outage_days")
    )


# Reference SQL (DuckDB) for the reading queries; used by the tests as an oracle.
_INT_RE = r"'^\s*[+-]?[0-9]+\s*$'"
_DEC_RE = r"'^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$'"
_TS_RE = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$'"
_ARRIVAL = "make_timestamp(CAST(('0x' || substr(doc_id, 1, 8)) AS BIGINT) * 1000000)"

READING_DOCS_DEDUP_SQL = chain_sql("SELECT doc_id, doc, copies FROM reading_docs_distinct")

DOCUMENT_FIELD_NAMES_SQL = chain_sql(r"""
, names AS (
  SELECT field, count(*) AS documents,
         regexp_replace(regexp_replace(field, '[;{}()=,\n\t]', '_', 'g'), '^\s+|\s+$', '', 'g') AS column_name
  FROM reading_fields GROUP BY field)
SELECT field, column_name, documents, count(*) OVER (PARTITION BY column_name) > 1 AS collides FROM names
""")

UNPACK_READINGS_SQL = chain_sql("SELECT doc_id, field, id, sensor_id, value, ts FROM unpacked")

READING_CLEAN_SQL = chain_sql("SELECT doc_id, field, id, sensor_id, value, ts FROM reading_clean")

READING_QUARANTINE_SQL = chain_sql(rf"""
, checked AS (
  SELECT doc_id, field, value_text,
    CASE WHEN NOT parts_match THEN 'part_count'
         WHEN id IS NULL OR sensor_id IS NULL OR value IS NULL OR ts IS NULL THEN 'missing_field'
         WHEN NOT regexp_matches(id, {_INT_RE})
              OR TRY_CAST(regexp_replace(id, '^\s+|\s+$', '', 'g') AS INTEGER) IS NULL THEN 'bad_id'
         WHEN NOT regexp_matches(sensor_id, {_INT_RE})
              OR TRY_CAST(regexp_replace(sensor_id, '^\s+|\s+$', '', 'g') AS INTEGER) IS NULL THEN 'bad_sensor'
         WHEN NOT regexp_matches(value, {_DEC_RE})
              OR NOT isfinite(TRY_CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN 'bad_value'
         WHEN NOT regexp_matches(ts, {_TS_RE}) OR try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_time'
    END AS reason
  FROM reading_named)
SELECT doc_id, field, reason, value_text FROM checked WHERE reason IS NOT NULL
""")

DAILY_RAIN_SQL = chain_sql("SELECT sensor_id, day, rain_avg, rain_max, rain_min FROM daily_rain")

SENSOR_READING_PROFILE_SQL = chain_sql("""
, per_hour AS (
  SELECT sensor_id, ts, count(*) AS n, count_if(value < 0) AS neg FROM reading_clean GROUP BY sensor_id, ts)
SELECT sensor_id, CAST(sum(n) AS BIGINT) AS readings, min(ts) AS first_ts, max(ts) AS last_ts,
       CAST(sum(neg) AS BIGINT) AS negative_values, count_if(n >= 2) AS repeated_hours,
       sensor_id IN (SELECT id FROM sensor_sites WHERE id IS NOT NULL) AS registered
FROM per_hour GROUP BY sensor_id
""")

LATE_READINGS_SQL = chain_sql(f"""
, arrivals AS (
  SELECT doc_id, field, sensor_id, ts, value, {_ARRIVAL} AS arrived_at FROM reading_clean)
SELECT doc_id, field, sensor_id, ts, arrived_at, date_diff('second', ts, arrived_at) / 3600.0 AS delay_hours
FROM arrivals WHERE date_diff('second', ts, arrived_at) > {LATE_AFTER_SECONDS}
""")

LATE_READING_RESTATEMENT_SQL = chain_sql(f"""
, arrivals AS (
  SELECT sensor_id, ts, value,
         date_diff('second', ts, {_ARRIVAL}) <= {LATE_AFTER_SECONDS} AS on_time
  FROM reading_clean)
SELECT sensor_id, CAST(ts AS DATE) AS day,
       count_if(on_time) AS on_time_readings,
       avg(CASE WHEN on_time THEN value END) AS on_time_avg,
       max(CASE WHEN on_time THEN value END) AS on_time_max,
       min(CASE WHEN on_time THEN value END) AS on_time_min,
       count_if(NOT on_time) AS late_readings,
       avg(value) AS final_avg, max(value) AS final_max, min(value) AS final_min
FROM arrivals GROUP BY sensor_id, CAST(ts AS DATE)
HAVING count_if(NOT on_time) > 0
""")

SENSOR_GAP_DAYS_SQL = chain_sql(f"""
, gaps AS (
  SELECT s.id AS sensor_id, CAST(d.day AS DATE) AS day
  FROM (SELECT DISTINCT id FROM sensor_sites WHERE id IS NOT NULL) s,
       range(DATE '{YEAR}-01-01', DATE '{YEAR + 1}-01-01', INTERVAL 1 DAY) d(day)
  WHERE NOT EXISTS (SELECT 1 FROM reading_clean r WHERE r.sensor_id = s.id AND CAST(r.ts AS DATE) = CAST(d.day AS DATE))),
starts AS (
  SELECT *, lag(day) OVER (PARTITION BY sensor_id ORDER BY day) IS DISTINCT FROM day - 1 AS first FROM gaps),
runs AS (SELECT *, sum(CAST(first AS INTEGER)) OVER (PARTITION BY sensor_id ORDER BY day) AS run FROM starts)
SELECT sensor_id, day, min(day) OVER (PARTITION BY sensor_id, run) AS outage_start,
       count(*) OVER (PARTITION BY sensor_id, run) AS outage_days
FROM runs
""")
