"""Lazy assembly of the pipeline's intermediate tables from one source folder.

``SourceBuild`` names every derived table once (readings, clean stores and
sensors, nearest sensors, daily rain, sale lines, Silver sales, the star
schema) as a DataFrame built from the source tables.  Nothing runs until a
query asks for a result; Catalyst then prunes and pushes down through the
whole chain.  The nearest-sensor match is the only step that runs jobs as
it is built (its grid search is iterative); it is checkpointed and shared
by every query of the session on the same source files.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pluvia.operators import clean, enrich, star
from pluvia.sources import documents
from pluvia.sources.tables import Sources


_MATCH_CACHE: dict[tuple, DataFrame] = {}


def _fingerprint(df: DataFrame) -> tuple:
    """Names of the files behind a source, with size and time where the file is local."""
    out = []
    for f in sorted(df.inputFiles()):
        local = f[len("file:"):] if f.startswith("file:") else f
        try:
            st = os.stat(local)
            out.append((f, st.st_size, st.st_mtime_ns))
        except OSError:
            out.append((f,))
    return tuple(out)


class SourceBuild:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.src = Sources(spark, root)

    # readings -----------------------------------------------------------
    @cached_property
    def reading_fields(self) -> DataFrame:
        """(doc_id, field, value_text) of every distinct reading document."""
        return documents.document_fields(self.src.reading_docs)

    @cached_property
    def unpacked_readings(self) -> DataFrame:
        return documents.unpack_packed_fields(self.reading_fields)

    @cached_property
    def complete_records(self) -> DataFrame:
        """The unpacked fields that name all parts of a reading; no other field can become one."""
        return documents.unpack_packed_fields(documents.document_fields(self.src.reading_docs, header=documents.READING_HEADER_NAMES))

    @cached_property
    def reading_clean(self) -> DataFrame:
        return clean.reading_clean(self.complete_records)

    @cached_property
    def daily_rain(self) -> DataFrame:
        return enrich.daily_rain(self.reading_clean)

    # places -------------------------------------------------------------
    @cached_property
    def store_clean(self) -> DataFrame:
        return clean.store_clean(self.src.stores)

    @cached_property
    def sensor_clean(self) -> DataFrame:
        return clean.sensor_clean(self.src.sensor_sites)

    @cached_property
    def nearest_all_ties(self) -> DataFrame:
        """Checkpointed store-to-sensor match, shared by every query of the session on these sources."""
        key = (self.spark.sparkContext.applicationId, self.root, _fingerprint(self.src.stores), _fingerprint(self.src.sensor_sites))
        if key not in _MATCH_CACHE:
            _MATCH_CACHE[key] = enrich.nearest_sensor_all_ties(self.store_clean, self.sensor_clean)
        return _MATCH_CACHE[key]

    @cached_property
    def nearest_sensor(self) -> DataFrame:
        return enrich.nearest_sensor(self.store_clean, self.sensor_clean, ties=self.nearest_all_ties)

    # sales --------------------------------------------------------------
    @cached_property
    def sale_lines(self) -> DataFrame:
        return enrich.sale_lines(self.src.receipts, self.src.ticket_lines)

    @cached_property
    def sale_lines_sensor(self) -> DataFrame:
        return enrich.attach_sensor(self.sale_lines, self.nearest_sensor)

    @cached_property
    def sales_weather(self) -> DataFrame:
        return enrich.sales_weather(self.sale_lines_sensor, self.daily_rain)

    # star schema --------------------------------------------------------
    @cached_property
    def dim_store(self) -> DataFrame:
        return star.dim_store(self.src.stores, self.src.market_regions)

    @cached_property
    def dim_product(self) -> DataFrame:
        return star.dim_product(self.src.products)

    @cached_property
    def dim_channel(self) -> DataFrame:
        return star.dim_channel(self.src.channels)

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.sales_weather)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return star.fact_sales(self.sales_weather, self.dim_store)

    @cached_property
    def fact_lines(self) -> DataFrame:
        """Fact rows without sensor and rain columns (same rows as fact_sales)."""
        return star.fact_lines(self.sale_lines, self.dim_store)


# The same chain of derived tables, written independently as DuckDB SQL over
# views named like the source tables.  Queries append a SELECT to
# "WITH" + SOURCE_CHAIN_SQL; the tests compare those results with Spark's.
# It matches sensors by brute force over every store-sensor pair, which is
# the definition the grid search must reproduce.
SOURCE_CHAIN_SQL = r"""
reading_docs_distinct AS (
  SELECT _id AS doc_id, any_value(doc) AS doc, count(*) AS copies FROM reading_docs GROUP BY _id
),
reading_fields AS (
  SELECT d.doc_id, j.key AS field,
         CASE WHEN j.type = 'VARCHAR' THEN json_extract_string(j.value, '$')
              ELSE CAST(j.value AS VARCHAR) END AS value_text
  FROM reading_docs_distinct d, json_each(d.doc) j
  WHERE j.key <> '_id'
),
reading_parts AS (
  SELECT doc_id, field, value_text,
         list_reverse(string_split(field, ';')) AS rh,
         list_reverse(string_split(value_text, ';')) AS rv,
         len(string_split(field, ';')) = len(string_split(value_text, ';')) AS parts_match
  FROM reading_fields
),
reading_named AS (
  SELECT doc_id, field, value_text, parts_match,
         CASE WHEN parts_match AND list_position(rh, 'id') > 0 THEN rv[list_position(rh, 'id')] END AS id,
         CASE WHEN parts_match AND list_position(rh, 'Sensor_id') > 0 THEN rv[list_position(rh, 'Sensor_id')] END AS sensor_id,
         CASE WHEN parts_match AND list_position(rh, 'valor') > 0 THEN rv[list_position(rh, 'valor')] END AS value,
         CASE WHEN parts_match AND list_position(rh, 'fecha') > 0 THEN rv[list_position(rh, 'fecha')] END AS ts
  FROM reading_parts
),
unpacked AS (
  SELECT doc_id, field, id, sensor_id, value, ts FROM reading_named WHERE parts_match
),
reading_typed AS (
  SELECT doc_id, field,
    CASE WHEN regexp_matches(id, '^\s*[+-]?[0-9]+\s*$')
         THEN TRY_CAST(regexp_replace(id, '^\s+|\s+$', '', 'g') AS INTEGER) END AS id,
    CASE WHEN regexp_matches(sensor_id, '^\s*[+-]?[0-9]+\s*$')
         THEN TRY_CAST(regexp_replace(sensor_id, '^\s+|\s+$', '', 'g') AS INTEGER) END AS sensor_id,
    CASE WHEN regexp_matches(value, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')
              AND isfinite(TRY_CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE))
         THEN TRY_CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value,
    CASE WHEN regexp_matches(ts, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
         THEN try_strptime(ts, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM unpacked
),
reading_clean AS (
  SELECT * FROM reading_typed
  WHERE id IS NOT NULL AND sensor_id IS NOT NULL AND value IS NOT NULL AND ts IS NOT NULL
),
daily_rain AS (
  SELECT sensor_id, CAST(ts AS DATE) AS day, avg(value) AS rain_avg, max(value) AS rain_max, min(value) AS rain_min
  FROM reading_clean GROUP BY 1, 2
),
store_coords AS (
  SELECT id, region_id, size_id, employees, location,
    regexp_replace(string_split(location, ',')[1], '^\s+|\s+$', '', 'g') AS lat_t,
    regexp_replace(string_split(location, ',')[2], '^\s+|\s+$', '', 'g') AS lon_t
  FROM stores
),
store_clean AS (
  SELECT id, region_id, size_id, employees, location,
         CAST(lat_t AS DOUBLE) AS lat, CAST(lon_t AS DOUBLE) AS lon
  FROM store_coords
  WHERE regexp_matches(lat_t, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
    AND regexp_matches(lon_t, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
    AND isfinite(TRY_CAST(lat_t AS DOUBLE)) AND isfinite(TRY_CAST(lon_t AS DOUBLE))
),
sensor_coords AS (
  SELECT _id AS doc_id, id, name, location, region_id,
    regexp_replace(string_split(location, ',')[1], '^\s+|\s+$', '', 'g') AS lat_t,
    regexp_replace(string_split(location, ',')[2], '^\s+|\s+$', '', 'g') AS lon_t
  FROM sensor_sites
),
sensor_clean AS (
  SELECT doc_id, id, name, location, region_id,
         CAST(lat_t AS DOUBLE) AS lat, CAST(lon_t AS DOUBLE) AS lon
  FROM sensor_coords
  WHERE regexp_matches(lat_t, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
    AND regexp_matches(lon_t, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
    AND isfinite(TRY_CAST(lat_t AS DOUBLE)) AND isfinite(TRY_CAST(lon_t AS DOUBLE))
),
store_sensor_pairs AS (
  SELECT s.id AS store_id, s.location AS store_location, s.lat AS store_lat, s.lon AS store_lon,
         s.region_id AS store_region_id,
         c.doc_id AS sensor_doc_id, c.id AS sensor_id, c.name AS sensor_name, c.region_id AS sensor_region_id,
         c.lat AS s_lat, c.lon AS s_lon,
         2 * 6371.0 * atan2(sqrt(least(greatest(h, 0.0), 1.0)), sqrt(1 - least(greatest(h, 0.0), 1.0))) AS distance_km
  FROM store_clean s
  CROSS JOIN sensor_clean c,
  LATERAL (SELECT pow(sin(radians(c.lat - s.lat) / 2), 2)
                  + cos(radians(s.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lon - s.lon) / 2), 2) AS h)
),
nearest_pairs AS (
  SELECT *, min(distance_km) OVER (PARTITION BY store_id) AS min_distance_km
  FROM store_sensor_pairs WHERE sensor_id IS NOT NULL
),
nearest_all_ties AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, sensor_id ORDER BY sensor_doc_id) AS rn
    FROM nearest_pairs WHERE distance_km <= min_distance_km + 1e-9)
  WHERE rn = 1
),
nearest_sensor AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY sensor_id, sensor_doc_id) AS rn
    FROM nearest_all_ties)
  WHERE rn = 1
),
sale_lines AS (
  SELECT r.id AS sale_id, r.store_id, r.invoice_id, t.sold_at, CAST(t.sold_at AS DATE) AS day,
         t.product_id, t.channel_id
  FROM receipts r LEFT JOIN ticket_lines t ON r.invoice_id = t.invoice_id
),
sale_lines_sensor AS (
  SELECT l.*, n.sensor_id, n.sensor_name, n.distance_km
  FROM sale_lines l LEFT JOIN nearest_sensor n ON l.store_id = n.store_id
),
sales_weather AS (
  SELECT l.sale_id, l.store_id, l.invoice_id, l.sold_at, l.day, l.product_id, l.channel_id,
         l.sensor_id, l.sensor_name, l.distance_km, d.rain_avg, d.rain_max, d.rain_min
  FROM sale_lines_sensor l LEFT JOIN daily_rain d ON l.sensor_id = d.sensor_id AND l.day = d.day
),
dim_store AS (
  SELECT s.id AS store_id, r.id AS region_id, r.name AS region_name, s.size_id, s.employees, s.location
  FROM stores s LEFT JOIN market_regions r ON s.region_id = r.id
),
fact_sales AS (
  SELECT w.sale_id, w.store_id, w.invoice_id, w.day, w.product_id, w.channel_id, w.sensor_id, w.sensor_name,
         w.distance_km, w.rain_avg, w.rain_max, w.rain_min, d.region_id, d.region_name, d.size_id, d.employees
  FROM sales_weather w LEFT JOIN dim_store d ON w.store_id = d.store_id
),
fact_channels AS (
  SELECT f.*, c.name AS channel_name FROM fact_sales f LEFT JOIN channels c ON f.channel_id = c.id
)
"""


def chain_sql(select: str) -> str:
    """A complete DuckDB statement: the derived-table chain followed by ``select``."""
    return "WITH " + SOURCE_CHAIN_SQL.strip() + "\n" + select
