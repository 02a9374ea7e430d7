"""Silver enrichment: daily rain per sensor, sale lines, nearest sensors and rain on the sale day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvia.operators.joins import left_join_nonnull
from pluvia.operators.nearest import nearest_candidates, top_rank_per_group

SALE_LINE_COLUMNS = ("sale_id", "store_id", "invoice_id", "sold_at", "day", "product_id", "channel_id")
SALES_WEATHER_COLUMNS = SALE_LINE_COLUMNS + (
    "sensor_id",
    "sensor_name",
    "distance_km",
    "rain_avg",
    "rain_max",
    "rain_min",
)
NEAREST_COLUMNS = ("store_id", "store_location", "store_lat", "store_lon", "sensor_id", "sensor_name", "distance_km")


def daily_rain(readings: DataFrame) -> DataFrame:
    """Mean, maximum and minimum rain per sensor and calendar day of the reading time.

    Every reading counts (repeats and negatives too); it is a mean, not a
    total.  The aggregate is computed partially before the shuffle, so a
    sensor that reports far more often than others does not skew it.
    """
    return readings.groupBy("sensor_id", F.to_date("ts").alias("day")).agg(
        F.avg("value").alias("rain_avg"), F.max("value").alias("rain_max"), F.min("value").alias("rain_min")
    )


def sale_lines(receipts: DataFrame, ticket_lines: DataFrame) -> DataFrame:
    """Each receipt with its ticket lines by invoice; receipts without lines stay once.

    Nothing is de-duplicated: repeated lines and receipts sharing an invoice
    multiply rows, as the source does.
    """
    r = receipts.select(F.col("id").alias("sale_id"), "store_id", "invoice_id")
    t = ticket_lines.select("invoice_id", "product_id", "channel_id", "sold_at")
    joined = left_join_nonnull(r, t, ["invoice_id"])
    return joined.select(
        "sale_id", "store_id", "invoice_id", "sold_at", F.to_date("sold_at").alias("day"), "product_id", "channel_id"
    )


def store_points(store_clean: DataFrame) -> DataFrame:
    return store_clean.select(
        F.col("id").alias("store_id"),
        F.col("location").alias("store_location"),
        F.col("lat").alias("store_lat"),
        F.col("lon").alias("store_lon"),
        F.col("region_id").alias("store_region_id"),
    )


def sensor_points(sensor_clean: DataFrame) -> DataFrame:
    """Sensor documents that can be matched (a NULL sensor id is not a candidate)."""
    return sensor_clean.where(F.col("id").isNotNull()).select(
        F.col("doc_id").alias("sensor_doc_id"),
        F.col("id").alias("sensor_id"),
        F.col("name").alias("sensor_name"),
        F.col("lat").alias("s_lat"),
        F.col("lon").alias("s_lon"),
        F.col("region_id").alias("sensor_region_id"),
    )


def nearest_sensor_all_ties(store_clean: DataFrame, sensor_clean: DataFrame) -> DataFrame:
    """Each store with every sensor id at its smallest distance (ties kept).

    When two documents of one sensor id both tie, the lowest document id
    supplies the name.  Carries store_region_id, sensor_region_id,
    sensor_doc_id and min_distance_km for audits.
    """
    cand = nearest_candidates(store_points(store_clean), sensor_points(sensor_clean))
    return top_rank_per_group(cand, ["store_id", "sensor_id"], ["sensor_doc_id", "s_lat", "s_lon", "sensor_name"], ties="first")


def nearest_sensor(store_clean: DataFrame, sensor_clean: DataFrame, ties: DataFrame | None = None) -> DataFrame:
    """One sensor per store: the nearest, ties broken by lowest sensor id then document id."""
    if ties is None:
        ties = nearest_sensor_all_ties(store_clean, sensor_clean)
    return top_rank_per_group(ties, ["store_id"], ["sensor_id", "sensor_doc_id", "s_lat", "s_lon", "sensor_name"], ties="first")


def attach_sensor(lines: DataFrame, nearest: DataFrame) -> DataFrame:
    """Left join of sale lines to the store's nearest sensor (one row per store)."""
    n = nearest.select("store_id", "sensor_id", "sensor_name", "distance_km")
    joined = left_join_nonnull(lines, n, ["store_id"])
    return joined.select(*lines.columns, "sensor_id", "sensor_name", "distance_km")


def sales_weather(lines_with_sensor: DataFrame, rain: DataFrame) -> DataFrame:
    """Sale lines with the rain their store's sensor measured on the sale day.

    Joined on the same sensor and the same day only; a sensor-day without
    readings gives NULL rain.  Rows without a sensor or a day bypass the
    shuffle (they cannot match).
    """
    joined = left_join_nonnull(lines_with_sensor, rain, ["sensor_id", "day"])
    return joined.select(*SALES_WEATHER_COLUMNS)


def sales_weather_for_receipts(
    receipts: DataFrame, ticket_lines: DataFrame, nearest: DataFrame, rain: DataFrame
) -> DataFrame:
    """Silver sales rows of the given receipts (for loading receipts in increments)."""
    return sales_weather(attach_sensor(sale_lines(receipts, ticket_lines), nearest), rain)
