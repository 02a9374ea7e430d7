"""Daily sale lines per store, forecast from the store's recent level and the chain's weekly pattern."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Days whose mean gives a store's level, which follows the season.
RECENT_DAYS = 84
#: Weight, in days, of the store's mean over all earlier days; it steadies stores with few sales.
LONG_DAYS = 28


def forecast_lines(lines: DataFrame, first: dt.date, days: int = 28) -> DataFrame:
    """Per store and day of the ``days`` from ``first`` on: forecast, actual lines and those of ``days`` earlier.

    ``lines`` has store_id and day.  Only lines before ``first`` shape the forecast; a store
    without any is left out.  Days without lines count as 0.
    """
    counts = lines.where("store_id IS NOT NULL AND day IS NOT NULL").groupBy("store_id", "day").agg(F.count("*").alias("n"))
    start = F.lit(first)
    past = counts.where(F.col("day") < start)
    span = past.agg(F.min("day").alias("since"))
    calendar = span.where("since IS NOT NULL").select(F.explode(F.sequence("since", F.date_sub(start, 1))).alias("day"))
    by_day = calendar.join(past.groupBy("day").agg(F.sum("n").alias("n")), "day", "left")
    weekdays = by_day.groupBy(F.dayofweek("day").alias("weekday")).agg(F.avg(F.coalesce("n", F.lit(0))).alias("mean"))
    overall = by_day.agg(F.avg(F.coalesce("n", F.lit(0))).alias("overall"), F.count("*").alias("past_days"))

    recent = F.least(F.lit(RECENT_DAYS), "past_days")
    stores = past.groupBy("store_id").agg(
        F.sum("n").alias("all"), F.sum(F.when(F.col("day") >= F.date_sub(start, RECENT_DAYS), F.col("n")).otherwise(0)).alias("late"))
    ahead = stores.select("*", F.explode(F.sequence(start, F.date_add(start, days - 1))).alias("day")).withColumn("weekday", F.dayofweek("day"))
    # seven rows and one row
    pattern = weekdays.join(F.broadcast(overall), F.col("mean").isNotNull())
    level = (F.col("late") + LONG_DAYS * F.col("all") / F.col("past_days")) / (recent + LONG_DAYS)
    expected = ahead.join(F.broadcast(pattern), "weekday", "left").select(
        "store_id", "day", F.coalesce(level * F.col("mean") / F.col("overall"), F.lit(0.0)).alias("forecast"))

    zero = F.lit(0).cast("bigint")
    seen = counts.select("store_id", "day", F.col("n").alias("actual"), zero.alias("naive")).unionByName(
        counts.select("store_id", F.date_add("day", days).alias("day"), zero.alias("actual"), F.col("n").alias("naive")))
    seen = seen.where(F.col("day").between(start, F.date_add(start, days - 1))).groupBy("store_id", "day").agg(F.sum("actual").alias("actual"), F.sum("naive").alias("naive"))
    return expected.join(seen, ["store_id", "day"], "left").fillna(0, ["actual", "naive"])
