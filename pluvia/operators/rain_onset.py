"""Sales in the hours around the start of rain, beside the same hours a week earlier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOURS = range(-3, 6)


def rain_onsets(readings: DataFrame) -> DataFrame:
    """(sensor_id, onset): times with rain whose previous reading of the sensor had none; readings of one time are averaged."""
    at_once = readings.groupBy("sensor_id", "ts").agg(F.avg("value").alias("rain"))
    before = F.lag("rain").over(Window.partitionBy("sensor_id").orderBy("ts"))
    return at_once.withColumn("before", before).where("rain > 0 AND before <= 0").select(
        F.col("sensor_id").cast("bigint").alias("sensor_id"), F.col("ts").alias("onset"))


def _clock_hour(time: Column) -> Column:
    return F.struct(F.to_date(time).alias("day"), F.hour(time).alias("hour"))


def onset_sales(lines: DataFrame, readings: DataFrame, since: str) -> DataFrame:
    """Lines per channel and hour around all onsets from the day ``since`` on, and those of the week before.

    ``lines`` needs sensor_id, channel_id and sold_at.  A line counts once for each onset
    that it lies near.  Lines and the hours around an onset meet by sensor and
    clock hour, so a busy sensor is spread over its hours.
    """
    sold = lines.where("sensor_id IS NOT NULL AND sold_at IS NOT NULL").groupBy("sensor_id", "channel_id", "sold_at").agg(F.count("*").alias("n"))
    onsets = rain_onsets(readings).where(F.col("onset") >= F.lit(since).cast("timestamp_ntz"))
    hours = F.array(*[F.struct(F.lit(h).alias("hour_offset"), F.lit(w).alias("weeks")) for h in HOURS for w in (0, 1)])
    start = F.col("onset") + F.make_dt_interval(-7 * F.col("weeks"), F.col("hour_offset"))
    last = F.col("start") + F.expr("INTERVAL '59:59.999999' MINUTE TO SECOND")
    spans = onsets.select("sensor_id", "onset", F.inline(hours)).select("sensor_id", "hour_offset", "weeks", start.alias("start"))
    spans = spans.withColumn("last", last).withColumn("clock", F.explode(F.array_distinct(F.array(_clock_hour(F.col("start")), _clock_hour(F.col("last"))))))
    met = sold.withColumn("clock", _clock_hour(F.col("sold_at"))).join(spans, ["sensor_id", "clock"]).where("sold_at BETWEEN start AND last")
    counted = met.groupBy("channel_id", "hour_offset").agg(
        F.sum(F.when(F.col("weeks") == 0, F.col("n"))).alias("lines"), F.sum(F.when(F.col("weeks") == 1, F.col("n"))).alias("lines_week_before"))
    every = sold.select("channel_id").distinct().select("channel_id", F.explode(F.array(*map(F.lit, HOURS))).alias("hour_offset"))
    every = every.select("*", F.lit(0).cast("bigint").alias("lines"), F.lit(0).cast("bigint").alias("lines_week_before"))
    both = every.unionByName(counted).groupBy("channel_id", "hour_offset").agg(*(F.sum(c).alias(c) for c in ("lines", "lines_week_before")))
    return both.withColumn("change_pct", F.try_divide(100.0 * (F.col("lines") - F.col("lines_week_before")), F.col("lines_week_before")))
