"""Gold star-schema queries; each writes its Gold table and returns it as read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvia.plans.build import SourceBuild, chain_sql
from pluvia.sources.lake import lake_for
from pluvia.sources.layers import table_replace


def _publish(spark: SparkSession, root: str, name: str, df: DataFrame) -> DataFrame:
    return table_replace(df, lake_for(spark, root).gold(name))


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension, unchanged from the source (repeated and NULL names stay)."""
    return _publish(spark, root, "dim_product", SourceBuild(spark, root).dim_product)


def dim_channel(spark: SparkSession, root: str) -> DataFrame:
    """Purchase-channel dimension."""
    return _publish(spark, root, "dim_channel", SourceBuild(spark, root).dim_channel)


def dim_store(spark: SparkSession, root: str) -> DataFrame:
    """Store dimension: every store with its region, size, headcount and location text."""
    return _publish(spark, root, "dim_store", SourceBuild(spark, root).dim_store)


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Calendar dimension of observed sale days."""
    return _publish(spark, root, "dim_date", SourceBuild(spark, root).dim_date)


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """Gold sales fact: Silver sales lines with their store's attributes, without sold_at."""
    return _publish(spark, root, "fact_sales", SourceBuild(spark, root).fact_sales)


# Reference SQL (DuckDB) for the star schema; used by the tests as an oracle.
DIM_PRODUCT_SQL = "SELECT id AS product_id, name AS product_name FROM products"

DIM_CHANNEL_SQL = "SELECT id AS channel_id, name AS channel_name FROM channels"

DIM_STORE_SQL = chain_sql("SELECT store_id, region_id, region_name, size_id, employees, location FROM dim_store")

DIM_DATE_SQL = chain_sql("""
SELECT day, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
       CAST(dayofmonth(day) AS INTEGER) AS day_of_month, CAST(dayofweek(day) + 1 AS INTEGER) AS weekday,
       CAST(quarter(day) AS INTEGER) AS quarter
FROM (SELECT DISTINCT day FROM sales_weather)
""")

FACT_SALES_SQL = chain_sql("SELECT * FROM fact_sales")
