"""Sales queries: sale lines, the Silver sales-weather table and source validation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvia.operators import baskets, forecast, rain_match, rain_onset
from pluvia.plans.build import SourceBuild, chain_sql
from pluvia.sources.lake import lake_for
from pluvia.sources.layers import table_replace

# The validation checks, in report order.
INTEGRITY_CHECKS = (
    "line_without_receipt",
    "receipt_without_lines",
    "receipt_null_store",
    "receipt_unknown_store",
    "receipt_null_invoice",
    "shared_invoice",
    "line_null_product",
    "line_unknown_product",
    "line_null_channel",
    "line_unknown_channel",
    "line_null_time",
    "store_unknown_region",
    "store_null_region",
    "reading_unknown_sensor",
)


def sale_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each receipt with its ticket lines (receipts without lines kept once) and the sale day."""
    return SourceBuild(spark, root).sale_lines


def sale_lines_sensor(spark: SparkSession, root: str) -> DataFrame:
    """Sale lines with their store's nearest sensor and its distance."""
    return SourceBuild(spark, root).sale_lines_sensor


def sales_weather(spark: SparkSession, root: str) -> DataFrame:
    """The Silver sales table: sale lines with the sensor's rain on the sale day; written to Silver."""
    df = SourceBuild(spark, root).sales_weather
    return table_replace(df, lake_for(spark, root).silver("sales_weather"))


def rain_gaps_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Per store, sale days and lines that found no rain data for the store's sensor."""
    sw = SourceBuild(spark, root).sales_weather.where(F.col("day").isNotNull())
    per_day = sw.groupBy("store_id", "day").agg(F.count_if(F.col("rain_avg").isNull()).alias("_dry"))
    return per_day.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("sale_days"),
        F.count_if(F.col("_dry") > 0).alias("days_without_rain"),
        F.sum("_dry").alias("lines_without_rain"),
    )


def store_day_lines_rain(spark: SparkSession, root: str) -> DataFrame:
    """Sale lines per store and day beside that day's rain at the store's sensor."""
    sw = SourceBuild(spark, root).sales_weather
    sw = sw.where(F.col("store_id").isNotNull() & F.col("day").isNotNull())
    return sw.groupBy("store_id", "day").agg(
        F.count(F.lit(1)).alias("lines"), F.max("rain_avg").alias("rain_avg"), F.max("rain_max").alias("rain_max")
    )


def sales_rain_at_sale(spark: SparkSession, root: str) -> DataFrame:
    """Every sale line with its sensor's latest rain reading at the time of sale."""
    b = SourceBuild(spark, root)
    sale_days = b.src.ticket_lines.select(F.to_date("sold_at").alias("day")).distinct()
    return rain_match.rain_at_sale(b.sale_lines_sensor, b.reading_clean, sale_days)


def store_day_rain_filled(spark: SparkSession, root: str) -> DataFrame:
    """Store-days with the rain of the nearest sensor that reported that day."""
    b = SourceBuild(spark, root)
    return rain_match.fill_store_rain(store_day_lines_rain(spark, root), b.nearest_sensor, b.store_clean, b.sensor_clean, b.daily_rain)


def basket_rules(spark: SparkSession, root: str) -> DataFrame:
    """Products that customers buy together, as rules with support, confidence and lift."""
    return baskets.basket_rules(SourceBuild(spark, root).src.ticket_lines)


def rain_onset_sales(spark: SparkSession, root: str) -> DataFrame:
    """Lines per channel in the hours around the start of rain, against the same hours a week earlier.

    Rain that starts in the first week of the data has no week before and is left out.
    """
    b = SourceBuild(spark, root)
    return rain_onset.onset_sales(b.sale_lines_sensor, b.reading_clean, since="2024-01-09")


def sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Every store's daily lines in the last four weeks of 2024, forecast from the days before."""
    return forecast.forecast_lines(SourceBuild(spark, root).sale_lines, dt.date(2024, 12, 4))


def repeated_rows(rows: DataFrame, task_rows: int = 1_000_000) -> DataFrame:
    """Rows that occur more than once with identical values (NULLs equal), with their number of ``copies``.

    Nearly all rows differ, so counting them holds nearly all of a task's input in memory.
    Rows are therefore dealt out by value first, to tasks of about ``task_rows`` rows; a
    compressed input file can hold many times that.
    """
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // task_rows))
    return rows.repartition(tasks, *rows.columns).groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies")).where("copies >= 2")


def duplicate_ticket_lines(spark: SparkSession, root: str) -> DataFrame:
    """Ticket lines that occur more than once with identical values (NULLs equal)."""
    return repeated_rows(SourceBuild(spark, root).src.ticket_lines.select("invoice_id", "product_id", "channel_id", "sold_at"))


def _flag(keys: DataFrame, key: str, flag: str) -> DataFrame:
    return keys.where(F.col(key).isNotNull()).select(F.col(key).alias("_k_" + flag)).distinct().withColumn(flag, F.lit(True))


def referential_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Broken and missing references across the sources, one row per check (0 when none).

    Each table is scanned once: membership flags come from left joins with
    the distinct keys of the other side (lookup tables are broadcast), and
    all checks of a table are conditional counts of one aggregation.
    """
    b = SourceBuild(spark, root)
    s = b.src
    receipt_invoices = _flag(s.receipts, "invoice_id", "has_receipt")
    line_invoices = _flag(s.ticket_lines, "invoice_id", "has_lines")
    store_ids = _flag(s.stores, "id", "known_store")
    product_ids = F.broadcast(_flag(s.products, "id", "known_product"))
    channel_ids = F.broadcast(_flag(s.channels, "id", "known_channel"))
    region_ids = F.broadcast(_flag(s.market_regions, "id", "known_region"))
    sensor_ids = _flag(s.sensor_sites, "id", "known_sensor")

    lines = (
        s.ticket_lines.join(receipt_invoices, F.col("invoice_id") == F.col("_k_has_receipt"), "left")
        .join(product_ids, F.col("product_id") == F.col("_k_known_product"), "left")
        .join(channel_ids, F.col("channel_id") == F.col("_k_known_channel"), "left")
    )
    line_counts = lines.agg(
        F.count_if(F.col("has_receipt").isNull()).alias("line_without_receipt"),
        F.count_if(F.col("product_id").isNull()).alias("line_null_product"),
        F.count_if(F.col("product_id").isNotNull() & F.col("known_product").isNull()).alias("line_unknown_product"),
        F.count_if(F.col("channel_id").isNull()).alias("line_null_channel"),
        F.count_if(F.col("channel_id").isNotNull() & F.col("known_channel").isNull()).alias("line_unknown_channel"),
        F.count_if(F.col("sold_at").isNull()).alias("line_null_time"),
    )
    receipts = s.receipts.join(line_invoices, F.col("invoice_id") == F.col("_k_has_lines"), "left").join(
        store_ids, F.col("store_id") == F.col("_k_known_store"), "left"
    )
    receipt_counts = receipts.agg(
        F.count_if(F.col("has_lines").isNull()).alias("receipt_without_lines"),
        F.count_if(F.col("store_id").isNull()).alias("receipt_null_store"),
        F.count_if(F.col("store_id").isNotNull() & F.col("known_store").isNull()).alias("receipt_unknown_store"),
        F.count_if(F.col("invoice_id").isNull()).alias("receipt_null_invoice"),
    )
    shared = (
        s.receipts.where(F.col("invoice_id").isNotNull())
        .groupBy("invoice_id").agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count_if(F.col("_n") >= 2).alias("shared_invoice"))
    )
    stores = s.stores.join(region_ids, F.col("region_id") == F.col("_k_known_region"), "left")
    store_counts = stores.agg(
        F.count_if(F.col("region_id").isNotNull() & F.col("known_region").isNull()).alias("store_unknown_region"),
        F.count_if(F.col("region_id").isNull()).alias("store_null_region"),
    )
    readings = b.reading_clean.join(sensor_ids, F.col("sensor_id") == F.col("_k_known_sensor"), "left")
    reading_counts = readings.agg(F.count_if(F.col("known_sensor").isNull()).alias("reading_unknown_sensor"))

    parts = [line_counts, receipt_counts, shared, store_counts, reading_counts]
    rows = []
    for p in parts:
        rows.append(p.unpivot([], p.columns, "check_name", "rows"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.select("check_name", F.col("rows").cast("bigint").alias("rows"))


# Reference SQL (DuckDB) for the sales queries; used by the tests as an oracle.
SALE_LINES_SQL = chain_sql("SELECT sale_id, store_id, invoice_id, sold_at, day, product_id, channel_id FROM sale_lines")

SALE_LINES_SENSOR_SQL = chain_sql("""
SELECT sale_id, store_id, invoice_id, sold_at, day, product_id, channel_id, sensor_id, sensor_name, distance_km
FROM sale_lines_sensor
""")

SALES_WEATHER_SQL = chain_sql("SELECT * FROM sales_weather")

RAIN_GAPS_BY_STORE_SQL = chain_sql("""
SELECT store_id, count(DISTINCT day) AS sale_days,
       count(DISTINCT CASE WHEN rain_avg IS NULL THEN day END) AS days_without_rain,
       CAST(count_if(rain_avg IS NULL) AS BIGINT) AS lines_without_rain
FROM sales_weather WHERE day IS NOT NULL GROUP BY store_id
""")

STORE_DAY_LINES_RAIN_SQL = chain_sql("""
SELECT store_id, day, count(*) AS lines, max(rain_avg) AS rain_avg, max(rain_max) AS rain_max
FROM sales_weather WHERE store_id IS NOT NULL AND day IS NOT NULL GROUP BY store_id, day
""")

SALES_RAIN_AT_SALE_SQL = chain_sql("""
, at_once AS (SELECT sensor_id, ts, avg(value) AS rain FROM reading_clean GROUP BY sensor_id, ts)
SELECT l.sale_id, l.store_id, l.invoice_id, l.sold_at, l.product_id, l.channel_id, l.sensor_id,
       r.ts AS reading_ts, r.rain, date_diff('microsecond', r.ts, l.sold_at) / 3600e6 AS age_hours
FROM sale_lines_sensor l ASOF LEFT JOIN at_once r ON l.sensor_id = r.sensor_id AND l.sold_at >= r.ts
""")

STORE_DAY_RAIN_FILLED_SQL = chain_sql("""
, store_days AS (
  SELECT store_id, day, count(*) AS lines FROM sales_weather
  WHERE store_id IN (SELECT id FROM store_clean) AND day IS NOT NULL GROUP BY store_id, day),
reported AS (
  SELECT p.store_id, d.day, d.sensor_id, min(p.distance_km) AS distance_km,
         any_value(d.rain_avg) AS rain_avg, any_value(d.rain_max) AS rain_max
  FROM store_sensor_pairs p JOIN daily_rain d ON p.sensor_id = d.sensor_id GROUP BY 1, 2, 3),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY store_id, day ORDER BY round(distance_km, 8), sensor_id) AS place FROM reported)
SELECT s.store_id, s.day, s.lines, CAST(r.sensor_id AS BIGINT) AS sensor_id, r.distance_km, r.rain_avg, r.rain_max,
       coalesce(r.sensor_id <> n.sensor_id, false) AS filled
FROM store_days s LEFT JOIN ranked r ON s.store_id = r.store_id AND s.day = r.day AND r.place = 1
LEFT JOIN nearest_sensor n ON s.store_id = n.store_id
""")

DUPLICATE_TICKET_LINES_SQL = """
SELECT invoice_id, product_id, channel_id, sold_at, count(*) AS copies
FROM ticket_lines GROUP BY ALL HAVING count(*) >= 2
"""

REFERENTIAL_INTEGRITY_REPORT_SQL = chain_sql("""
SELECT 'line_without_receipt' AS check_name,
       (SELECT count(*) FROM ticket_lines t WHERE t.invoice_id NOT IN (SELECT invoice_id FROM receipts WHERE invoice_id IS NOT NULL)) AS rows
UNION ALL SELECT 'receipt_without_lines',
       (SELECT count(*) FROM receipts r WHERE r.invoice_id IS NULL OR r.invoice_id NOT IN (SELECT invoice_id FROM ticket_lines))
UNION ALL SELECT 'receipt_null_store', (SELECT count(*) FROM receipts WHERE store_id IS NULL)
UNION ALL SELECT 'receipt_unknown_store',
       (SELECT count(*) FROM receipts WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT id FROM stores))
UNION ALL SELECT 'receipt_null_invoice', (SELECT count(*) FROM receipts WHERE invoice_id IS NULL)
UNION ALL SELECT 'shared_invoice',
       (SELECT count(*) FROM (SELECT invoice_id FROM receipts WHERE invoice_id IS NOT NULL GROUP BY invoice_id HAVING count(*) >= 2))
UNION ALL SELECT 'line_null_product', (SELECT count(*) FROM ticket_lines WHERE product_id IS NULL)
UNION ALL SELECT 'line_unknown_product',
       (SELECT count(*) FROM ticket_lines WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products))
UNION ALL SELECT 'line_null_channel', (SELECT count(*) FROM ticket_lines WHERE channel_id IS NULL)
UNION ALL SELECT 'line_unknown_channel',
       (SELECT count(*) FROM ticket_lines WHERE channel_id IS NOT NULL AND channel_id NOT IN (SELECT id FROM channels))
UNION ALL SELECT 'line_null_time', (SELECT count(*) FROM ticket_lines WHERE sold_at IS NULL)
UNION ALL SELECT 'store_unknown_region',
       (SELECT count(*) FROM stores WHERE region_id IS NOT NULL AND region_id NOT IN (SELECT id FROM market_regions))
UNION ALL SELECT 'store_null_region', (SELECT count(*) FROM stores WHERE region_id IS NULL)
UNION ALL SELECT 'reading_unknown_sensor',
       (SELECT count(*) FROM reading_clean WHERE sensor_id NOT IN (SELECT id FROM sensor_sites WHERE id IS NOT NULL))
""")

BASKET_RULES_SQL = """
WITH items AS (SELECT DISTINCT invoice_id, product_id AS p FROM ticket_lines WHERE product_id IS NOT NULL),
total AS (SELECT count(DISTINCT invoice_id) AS n FROM items),
one AS (SELECT p, count(*) AS n FROM items GROUP BY p),
two AS (SELECT a.p AS x, b.p AS y, count(*) AS n FROM items a JOIN items b ON a.invoice_id = b.invoice_id AND a.p < b.p GROUP BY 1, 2),
three AS (
  SELECT a.p AS x, b.p AS y, c.p AS z, count(*) AS n
  FROM items a JOIN items b ON a.invoice_id = b.invoice_id AND a.p < b.p JOIN items c ON a.invoice_id = c.invoice_id AND b.p < c.p
  GROUP BY 1, 2, 3),
rules AS (
  SELECT x AS i, CAST(NULL AS BIGINT) AS a, y AS t, n FROM two UNION ALL SELECT y, NULL, x, n FROM two
  UNION ALL SELECT x, y, z, n FROM three UNION ALL SELECT x, z, y, n FROM three UNION ALL SELECT y, z, x, n FROM three)
SELECT i AS if_product, a AS and_product, t AS then_product, r.n AS baskets, r.n / total.n AS support,
       r.n / coalesce(two.n, o.n) AS confidence, r.n / coalesce(two.n, o.n) / (one.n / total.n) AS lift
FROM rules r CROSS JOIN total JOIN one ON one.p = t JOIN one o ON o.p = i LEFT JOIN two ON two.x = i AND two.y = a
WHERE 1000 * r.n >= total.n
"""

RAIN_ONSET_SALES_SQL = chain_sql("""
, at_once AS (SELECT sensor_id, ts, avg(value) AS rain FROM reading_clean GROUP BY 1, 2),
onsets AS (
  SELECT sensor_id, ts FROM at_once QUALIFY rain > 0 AND lag(rain) OVER (PARTITION BY sensor_id ORDER BY ts) <= 0),
sold AS (SELECT sensor_id, channel_id, sold_at FROM sale_lines_sensor WHERE sensor_id IS NOT NULL AND sold_at IS NOT NULL),
spans AS (
  SELECT sensor_id, h, w, ts + to_hours(h) - to_days(CAST(7 * w AS INTEGER)) AS start
  FROM onsets, (SELECT unnest(range(-3, 6)) AS h), (SELECT unnest([0, 1]) AS w) WHERE ts >= TIMESTAMP '2024-01-09'),
met AS (
  SELECT s.channel_id, h, count_if(w = 0) AS lines, count_if(w = 1) AS earlier
  FROM spans p JOIN sold s ON s.sensor_id = p.sensor_id AND s.sold_at >= start AND s.sold_at < start + to_hours(1) GROUP BY 1, 2)
SELECT c.channel_id, CAST(c.h AS INTEGER) AS hour_offset, CAST(coalesce(lines, 0) AS BIGINT) AS lines,
       CAST(coalesce(earlier, 0) AS BIGINT) AS lines_week_before, 100.0 * (lines - earlier) / nullif(earlier, 0) AS change_pct
FROM (SELECT DISTINCT channel_id, h FROM sold, (SELECT unnest(range(-3, 6)) AS h)) c
LEFT JOIN met ON met.channel_id IS NOT DISTINCT FROM c.channel_id AND met.h = c.h
""")
