"""Report queries over the Gold sales fact, each a function of (spark, source folder).

Queries that read no sensor or rain column use the narrower line fact,
which has the same rows (see pluvia.operators.star.fact_lines).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pluvia.operators import measures, rain_effect, slicing, star
from pluvia.operators import model as sales_model
from pluvia.operators.slicing import Request
from pluvia.plans.build import SourceBuild, chain_sql
from pluvia.plans.sales import store_day_lines_rain
from pluvia.plans.star import fact_sales
from pluvia.sources.lake import lake_for
from pluvia.sources.layers import table_replace

#: The standing requests of the report.
REPORT_REQUESTS = (
    Request(1, "lines", ("size_id", "quarter")),
    Request(2, "lines", ("region_name",), {"channel_name": "En línea", "weekday": 7}),
    Request(3, "mean_rain", ("product_name",), {"quarter": 2}),
    Request(4, "mean_distance_km", ("month", "channel_name")),
    Request(5, "actual_total", ("region_name",)),
    Request(6, "actual_total", ("weekday",)),
)


def rain_vs_sales_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Sale lines and line-weighted mean daily rain per region: does rain follow sales?"""
    return measures.rain_vs_sales_by_region(SourceBuild(spark, root).fact_sales)


def channel_mix_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Each region's lines split into in-person, online and other channels."""
    b = SourceBuild(spark, root)
    return measures.channel_mix_by_region(b.fact_lines, b.src.channels)


def region_month_panel(spark: SparkSession, root: str) -> DataFrame:
    """Report measures by region and month."""
    b = SourceBuild(spark, root)
    return measures.region_month_panel(b.fact_sales, b.src.channels)


def star_slice_product_region(spark: SparkSession, root: str) -> DataFrame:
    """Lines, channel split and weighted mean rain per product and region."""
    b = SourceBuild(spark, root)
    return measures.star_slice_product_region(b.fact_sales, b.dim_product, b.src.channels)


def top_products(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """The best-selling products by lines, with their share of all lines."""
    b = SourceBuild(spark, root)
    return measures.top_products(b.fact_lines, b.dim_product, k)


def weekday_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Lines per region and weekday, with the weekday's share of the region."""
    return measures.weekday_pattern(SourceBuild(spark, root).fact_lines)


def sales_count_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Lines and distinct sales per store."""
    return measures.sales_count_by_store(SourceBuild(spark, root).fact_lines)


def sales_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Lines per weekday (1 = Sunday)."""
    return measures.sales_by_weekday(SourceBuild(spark, root).fact_lines)


def sales_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Lines per calendar day."""
    return measures.sales_by_day(SourceBuild(spark, root).fact_lines)


def sales_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Lines and sale days per year and month."""
    return measures.sales_by_month(SourceBuild(spark, root).fact_lines)


def rain_intensity_sales(spark: SparkSession, root: str) -> DataFrame:
    """Lines per store-day by rain-intensity band and region."""
    return measures.rain_intensity_sales(SourceBuild(spark, root).fact_sales)


def rain_lag_sales(spark: SparkSession, root: str) -> DataFrame:
    """Lines per store-day by the previous day's rain band and region."""
    b = SourceBuild(spark, root)
    return measures.rain_lag_sales(b.fact_sales, b.daily_rain)


def store_day_rain_elasticity(spark: SparkSession, root: str) -> DataFrame:
    """Lines that a store gains or loses per extra millimetre of daily mean rain, per region."""
    return measures.rain_elasticity(store_day_lines_rain(spark, root), SourceBuild(spark, root).dim_store)


def rain_effect_significance(spark: SparkSession, root: str) -> DataFrame:
    """Whether rain and sales are related, per region, with store size and weekday held constant."""
    return rain_effect.rain_significance(store_day_lines_rain(spark, root), SourceBuild(spark, root).dim_store)


def rain_mix_shift(spark: SparkSession, root: str) -> DataFrame:
    """Whether customers choose other channels or products on wet days."""
    return rain_effect.rain_mix_shift(SourceBuild(spark, root).sales_weather)


def _dimensions(b: SourceBuild) -> dict[str, DataFrame]:
    """The dimensions by name; the calendar comes from the sale days alone, which needs no rain."""
    return {"dim_date": star.dim_date(b.sale_lines), "dim_product": b.dim_product, "dim_store": b.dim_store, "dim_channel": b.dim_channel}


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Report measures for every combination of date, store, channel and product attributes; written to Gold."""
    b = SourceBuild(spark, root)
    return table_replace(slicing.sales_cube(b.fact_sales, _dimensions(b)), lake_for(spark, root).gold("sales_cube"))


def star_requests(spark: SparkSession, root: str, requests: Sequence[Request] = REPORT_REQUESTS) -> DataFrame:
    """Answers to a list of report requests, each with a measure, attributes and filters.

    The sales fact is written to Gold first, as the predictions and the calendar are derived from it too.
    """
    b = SourceBuild(spark, root)
    fact = fact_sales(spark, root)
    actual = sales_model.model_features(sales_model.training_set(fact)).withColumnRenamed("label", "actual")
    dims = _dimensions(b) | {"dim_date": star.dim_date(fact)}
    return slicing.answer_requests({"sales": fact, "predictions": actual}, dims, requests)


# Reference SQL (DuckDB) for the report queries, over the chain of
# pluvia.plans.build.SOURCE_CHAIN_SQL; used by the tests as an oracle.
_IN_PERSON = "count_if(channel_name = 'Presencial')"
_ONLINE = "count_if(channel_name = 'En línea')"

RAIN_VS_SALES_BY_REGION_SQL = chain_sql("""
SELECT region_id, region_name, count(*) AS lines, avg(rain_avg) AS mean_rain
FROM fact_sales GROUP BY region_id, region_name
""")

CHANNEL_MIX_BY_REGION_SQL = chain_sql(f"""
SELECT region_id, region_name, {_IN_PERSON} AS in_person, {_ONLINE} AS online,
       count(*) - {_IN_PERSON} - {_ONLINE} AS other
FROM fact_channels GROUP BY region_id, region_name
""")

REGION_MONTH_PANEL_SQL = chain_sql(f"""
SELECT region_id, max(region_name) AS region_name, CAST(month(day) AS INTEGER) AS month, count(*) AS lines,
       avg(rain_avg) AS mean_rain, avg(distance_km) AS mean_distance_km,
       {_IN_PERSON} AS in_person, {_ONLINE} AS online
FROM fact_channels GROUP BY region_id, month(day)
""")

STAR_SLICE_PRODUCT_REGION_SQL = chain_sql(f"""
SELECT f.product_id, f.region_id, p.name AS product_name, count(*) AS lines,
       {_IN_PERSON} AS in_person, {_ONLINE} AS online, avg(rain_avg) AS mean_rain
FROM fact_channels f LEFT JOIN products p ON f.product_id = p.id
GROUP BY f.product_id, f.region_id, p.name
""")

TOP_PRODUCTS_SQL = chain_sql("""
, per_product AS (SELECT product_id, count(*) AS lines FROM fact_sales GROUP BY product_id),
total AS (SELECT sum(lines) AS t FROM per_product),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY lines DESC, product_id) AS INTEGER) AS rank, product_id, lines
  FROM per_product WHERE product_id IS NOT NULL)
SELECT r.rank, r.product_id, p.name AS product_name, r.lines, 100.0 * r.lines / total.t AS share_pct
FROM ranked r LEFT JOIN products p ON r.product_id = p.id, total
WHERE r.rank <= 2
""")

WEEKDAY_PATTERN_SQL = chain_sql("""
SELECT region_id, CAST(dayofweek(day) + 1 AS INTEGER) AS weekday, count(*) AS lines,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY region_id) AS share_pct
FROM fact_sales GROUP BY region_id, dayofweek(day)
""")

SALES_COUNT_BY_STORE_SQL = chain_sql("""
SELECT store_id, count(*) AS lines, count(DISTINCT sale_id) AS sales FROM fact_sales GROUP BY store_id
""")

SALES_BY_WEEKDAY_SQL = chain_sql("""
SELECT CAST(dayofweek(day) + 1 AS INTEGER) AS weekday, count(*) AS lines FROM fact_sales GROUP BY dayofweek(day)
""")

SALES_BY_DAY_SQL = chain_sql("SELECT day, count(*) AS lines FROM fact_sales GROUP BY day")

SALES_BY_MONTH_SQL = chain_sql("""
SELECT CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, count(*) AS lines,
       count(DISTINCT day) AS sale_days
FROM fact_sales GROUP BY year(day), month(day)
""")

RAIN_INTENSITY_SALES_SQL = chain_sql("""
, per_day AS (
  SELECT store_id, day, region_id, region_name, count(*) AS lines, max(rain_avg) AS rain
  FROM fact_sales WHERE store_id IS NOT NULL AND day IS NOT NULL
  GROUP BY store_id, day, region_id, region_name),
banded AS (
  SELECT *, CASE WHEN rain IS NULL THEN 'no data' WHEN rain <= 0 THEN 'dry' WHEN rain < 2.5 THEN 'light'
                 WHEN rain < 7.6 THEN 'moderate' ELSE 'heavy' END AS rain_band
  FROM per_day)
SELECT region_id, region_name, rain_band, count(*) AS store_days, CAST(sum(lines) AS BIGINT) AS lines,
       sum(lines) / count(*) AS lines_per_store_day
FROM banded GROUP BY region_id, region_name, rain_band
""")

RAIN_LAG_SALES_SQL = chain_sql("""
, per_day AS (
  SELECT store_id, day, region_id, region_name, sensor_id, count(*) AS lines
  FROM fact_sales WHERE store_id IS NOT NULL AND day IS NOT NULL
  GROUP BY store_id, day, region_id, region_name, sensor_id),
banded AS (
  SELECT p.*, CASE WHEN r.rain_avg IS NULL THEN 'no data' WHEN r.rain_avg <= 0 THEN 'dry'
                   WHEN r.rain_avg < 2.5 THEN 'light' WHEN r.rain_avg < 7.6 THEN 'moderate' ELSE 'heavy' END
              AS prev_day_rain_band
  FROM per_day p LEFT JOIN daily_rain r ON p.sensor_id = r.sensor_id AND p.day = r.day + INTERVAL 1 DAY)
SELECT region_id, region_name, prev_day_rain_band, count(*) AS store_days, CAST(sum(lines) AS BIGINT) AS lines,
       sum(lines) / count(*) AS lines_per_store_day
FROM banded GROUP BY region_id, region_name, prev_day_rain_band
""")

STORE_DAY_RAIN_ELASTICITY_SQL = chain_sql("""
, per_day AS (
  SELECT store_id, count(*) AS lines, max(rain_avg) AS rain
  FROM sales_weather WHERE store_id IS NOT NULL AND day IS NOT NULL GROUP BY store_id, day)
SELECT region_id, region_name, count(*) AS store_days,
       CASE WHEN min(rain) < max(rain) THEN regr_slope(lines, rain) END AS slope
FROM per_day LEFT JOIN (SELECT DISTINCT store_id, region_id, region_name FROM dim_store) USING (store_id)
WHERE rain IS NOT NULL GROUP BY region_id, region_name
""")

RAIN_EFFECT_SIGNIFICANCE_SQL = chain_sql("""
, per_day AS (
  SELECT store_id, dayofweek(day) AS weekday, count(*) AS lines, max(rain_avg) AS rain
  FROM sales_weather WHERE store_id IS NOT NULL AND day IS NOT NULL GROUP BY store_id, day HAVING max(rain_avg) IS NOT NULL),
centred AS (
  SELECT d.region_id, p.store_id, p.weekday,
         p.lines - avg(p.lines) OVER cell AS y,
         CASE WHEN min(p.rain) OVER cell < max(p.rain) OVER cell THEN p.rain - avg(p.rain) OVER cell ELSE 0 END AS x
  FROM per_day p LEFT JOIN dim_store d ON p.store_id = d.store_id
  WINDOW cell AS (PARTITION BY p.store_id, p.weekday)),
slopes AS (SELECT region_id, sum(x * y) / nullif(sum(x * x), 0) AS slope FROM centred GROUP BY region_id),
fitted AS (
  SELECT c.region_id, count(*) AS store_days, count(DISTINCT (c.store_id, c.weekday)) AS cells, any_value(s.slope) AS slope,
         sum((y - s.slope * x) ^ 2) AS left_over, sum(x * x) AS xx
  FROM centred c JOIN slopes s ON c.region_id IS NOT DISTINCT FROM s.region_id GROUP BY c.region_id),
errors AS (
  SELECT *, CASE WHEN slope IS NOT NULL AND store_days - cells >= 2 THEN sqrt(left_over / (store_days - cells - 1) / xx) END AS std_error
  FROM fitted)
SELECT region_id, store_days, cells, slope, std_error, slope / nullif(std_error, 0) AS t_value FROM errors
""")

RAIN_MIX_SHIFT_SQL = chain_sql("""
, members AS (
  SELECT 'channel' AS dimension, channel_id AS member_id, rain_max > 0 AS wet FROM fact_sales WHERE rain_max IS NOT NULL
  UNION ALL SELECT 'product', product_id, rain_max > 0 FROM fact_sales WHERE rain_max IS NOT NULL)
SELECT dimension, member_id, count_if(wet) AS wet_lines, count_if(NOT wet) AS dry_lines,
       100.0 * count_if(wet) / nullif(sum(count_if(wet)) OVER (PARTITION BY dimension), 0) AS wet_share_pct,
       100.0 * count_if(NOT wet) / nullif(sum(count_if(NOT wet)) OVER (PARTITION BY dimension), 0) AS dry_share_pct
FROM members GROUP BY dimension, member_id
""")

_NAMED_FACT = """
, named AS (
  SELECT CAST(quarter(f.day) AS INTEGER) AS quarter, CAST(dayofweek(f.day) + 1 AS INTEGER) AS weekday, CAST(month(f.day) AS INTEGER) AS month,
         f.region_name, f.size_id, c.name AS channel_name, p.name AS product_name, f.rain_avg, f.distance_km
  FROM fact_sales f LEFT JOIN channels c ON f.channel_id = c.id LEFT JOIN products p ON f.product_id = p.id)
"""

SALES_CUBE_SQL = chain_sql(_NAMED_FACT + """
SELECT concat_ws(',', CASE WHEN grouping(quarter) = 0 THEN 'quarter' END, CASE WHEN grouping(weekday) = 0 THEN 'weekday' END,
                 CASE WHEN grouping(region_name) = 0 THEN 'region_name' END,
                 CASE WHEN grouping(channel_name) = 0 THEN 'channel_name' END,
                 CASE WHEN grouping(product_name) = 0 THEN 'product_name' END) AS sliced_by,
       quarter, weekday, region_name, channel_name, product_name,
       count(*) AS lines, avg(rain_avg) AS mean_rain, avg(distance_km) AS mean_distance_km
FROM named GROUP BY CUBE (quarter, weekday, region_name, channel_name, product_name)
""")

STAR_REQUESTS_SQL = chain_sql(_NAMED_FACT + """
, actual AS (
  SELECT store_id, count(sale_id) AS actual FROM fact_sales
  WHERE store_id IS NOT NULL AND day IS NOT NULL AND region_id IS NOT NULL AND size_id IS NOT NULL
    AND channel_id IS NOT NULL AND rain_avg IS NOT NULL AND rain_max IS NOT NULL
  GROUP BY store_id)
SELECT CAST(1 AS INTEGER) AS request_id, CAST(size_id AS VARCHAR) AS member_1, CAST(quarter AS VARCHAR) AS member_2,
       CAST(count(*) AS DOUBLE) AS value, 'ok' AS status FROM named GROUP BY size_id, quarter
UNION ALL SELECT 2, region_name, NULL, count(*), 'ok' FROM named WHERE channel_name = 'En línea' AND weekday = 7 GROUP BY region_name
UNION ALL SELECT 3, product_name, NULL, avg(rain_avg), 'ok' FROM named WHERE quarter = 2 GROUP BY product_name
UNION ALL SELECT 4, CAST(month AS VARCHAR), channel_name, avg(distance_km), 'ok' FROM named GROUP BY month, channel_name
UNION ALL SELECT 5, region_name, NULL, sum(actual), 'ok' FROM actual LEFT JOIN dim_store USING (store_id) GROUP BY region_name
UNION ALL SELECT 6, NULL, NULL, NULL, 'unreachable'
""")
