"""Gold star schema: product, channel, store and calendar dimensions and the sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvia.operators.joins import left_join_nonnull

FACT_COLUMNS = (
    "sale_id",
    "store_id",
    "invoice_id",
    "day",
    "product_id",
    "channel_id",
    "sensor_id",
    "sensor_name",
    "distance_km",
    "rain_avg",
    "rain_max",
    "rain_min",
    "region_id",
    "region_name",
    "size_id",
    "employees",
)


def dim_product(products: DataFrame) -> DataFrame:
    """Every product as (product_id, product_name), names unchanged, no de-duplication."""
    return products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))


def dim_channel(channels: DataFrame) -> DataFrame:
    """Every purchase channel as (channel_id, channel_name)."""
    return channels.select(F.col("id").alias("channel_id"), F.col("name").alias("channel_name"))


def dim_store(stores: DataFrame, regions: DataFrame) -> DataFrame:
    """Every source store with its region; region columns come from the region side.

    The region table is a fixed-size lookup (it never grows), so it is
    broadcast and the stores are never shuffled.
    """
    r = F.broadcast(
        regions.select(F.col("id").alias("_rid"), F.col("name").alias("region_name"), F.lit(True).alias("_hit"))
    )
    s = stores.select(F.col("id").alias("store_id"), F.col("region_id").alias("_rid"), "size_id", "employees", "location")
    joined = s.join(r, "_rid", "left")
    return joined.select(
        "store_id",
        F.when(F.col("_hit"), F.col("_rid")).alias("region_id"),
        "region_name",
        "size_id",
        "employees",
        "location",
    )


def dim_date(days: DataFrame) -> DataFrame:
    """Distinct observed days with calendar parts (weekday 1 = Sunday … 7 = Saturday).

    A NULL day yields one all-NULL row.  The distinct is computed partially
    on every partition before a small shuffle.
    """
    d = days.select("day").distinct()
    return d.select(
        "day",
        F.year("day").alias("year"),
        F.month("day").alias("month"),
        F.dayofmonth("day").alias("day_of_month"),
        F.dayofweek("day").alias("weekday"),
        F.quarter("day").alias("quarter"),
    )


def fact_sales(sales_weather: DataFrame, dim_store_df: DataFrame) -> DataFrame:
    """Silver sales lines with their store's region, size and headcount, without sold_at."""
    d = dim_store_df.select("store_id", "region_id", "region_name", "size_id", "employees")
    joined = left_join_nonnull(sales_weather.drop("sold_at"), d, ["store_id"])
    return joined.select(*FACT_COLUMNS)


LINE_FACT_COLUMNS = (
    "sale_id", "store_id", "invoice_id", "day", "product_id", "channel_id",
    "region_id", "region_name", "size_id", "employees",
)


def fact_lines(sale_lines_df: DataFrame, dim_store_df: DataFrame) -> DataFrame:
    """The sales fact without its sensor and rain columns, row for row.

    The full fact adds sensor and rain through left joins with tables that
    hold one row per key (one nearest sensor per store, one daily-rain row
    per sensor and day), so those joins never add or drop rows.  Measures
    that read no sensor or rain column therefore get identical results from
    this narrower fact, which skips reading and parsing the rain documents.
    """
    d = dim_store_df.select("store_id", "region_id", "region_name", "size_id", "employees")
    joined = left_join_nonnull(sale_lines_df.drop("sold_at"), d, ["store_id"])
    return joined.select(*LINE_FACT_COLUMNS)
