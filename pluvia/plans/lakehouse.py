"""Lakehouse jobs: Bronze snapshots, Silver and Gold builds, catalog publishing, audits.

Each job is a function of (spark, source folder) that writes its layer
tables under the session's lake (see pluvia.sources.lake) and returns one
row per written table: its name, the row count read back and a status.
Jobs read one layer and write the next, so no job overwrites a table it
is reading.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvia.operators import star
from pluvia.operators.model import regression_metrics
from pluvia.plans.build import SourceBuild
from pluvia.plans.model import fit_and_score_rows, score_all_rows
from pluvia.sources import documents
from pluvia.sources.lake import Lake, lake_for
from pluvia.sources.layers import (
    AUDIT_SCHEMA,
    publish_tables,
    row_count_audit,
    table_overwrite,
    table_replace,
    table_scan,
)
from pluvia.sources.tables import RELATIONAL_TABLES, SOURCE_TABLES, read_source, source_path

log = logging.getLogger(__name__)

SILVER_TABLES = ("store_clean", "sensor_clean", "sales_weather")
GOLD_TABLES = ("fact_sales", "dim_store", "dim_date", "dim_product", "dim_channel", "predictions")
CATALOG_PREFIX = "gold_"
BRONZE_READINGS = "readings"
#: What Bronze keeps of a sensor document.
SENSOR_FIELDS = "id bigint, name string, location string, region_id bigint"


def list_source_tables(spark: SparkSession, root: str) -> list[str]:
    """Names of the tables present under ``root`` (folders or files named <table>.parquet).

    The listing is Spark's own distributed file listing; file contents are
    never read.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root.rstrip("/"))
        .select("path")
    )
    pattern = r"/([^/]+)\.parquet(/|$)"
    names = files.select(F.regexp_extract("path", pattern, 1).alias("t")).where("t != ''").distinct()
    return sorted(r["t"] for r in names.collect())


def _status_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def snapshot_tables(
    spark: SparkSession, readers: dict[str, Callable[[], DataFrame]], lake: Lake, available: set[str] | None = None
) -> DataFrame:
    """Copy each table whole into Bronze (rows replaced, schema kept) and count it back.

    A table that is missing, unreadable or has changed schema gets status
    'error' and NULL rows; the others still run.
    """
    rows = []
    for name, read in readers.items():
        try:
            if available is not None and name not in available:
                raise FileNotFoundError(name)
            back = table_overwrite(read(), lake.bronze(name))
            rows.append((name, back.count(), "ok"))
        except Exception as exc:
            log.warning("bronze snapshot of %s failed: %s", name, exc)
            rows.append((name, None, "error"))
    return _status_rows(spark, rows)


def bronze_relational_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot the seven sales-database tables whole into Bronze; one status row per table."""
    available = set(list_source_tables(spark, root))
    readers = {t: (lambda t=t: read_source(spark, root, t)) for t in RELATIONAL_TABLES}
    return snapshot_tables(spark, readers, lake_for(spark, root), available)


def jdbc_ingest(
    spark: SparkSession,
    url: str,
    tables: list[str],
    lake: Lake,
    properties: dict[str, str] | None = None,
    partitioning: dict[str, tuple[str, int, int, int]] | None = None,
) -> DataFrame:
    """Snapshot relational tables over JDBC into Bronze, one status row per table.

    ``partitioning`` maps a table to (column, lower, upper, partitions) so
    that large tables are read by many executors in parallel ranges
    instead of through one connection.
    """
    props = dict(properties or {})
    parts = partitioning or {}

    def reader(t: str) -> Callable[[], DataFrame]:
        if t in parts:
            col, lo, hi, n = parts[t]
            return lambda: spark.read.jdbc(url, t, column=col, lowerBound=lo, upperBound=hi, numPartitions=n, properties=props)
        return lambda: spark.read.jdbc(url, t, properties=props)

    return snapshot_tables(spark, {t: reader(t) for t in tables}, lake)


def _sensor_registrations(sensor_sites: DataFrame) -> DataFrame:
    return documents.sanitize_columns(documents.drop_columns(sensor_sites, ("_id",)))


def _load_collections(spark: SparkSession, lake: Lake, readers: dict[str, Callable[[], DataFrame]]) -> DataFrame:
    """Replace each Bronze table by what its reader returns; a failure leaves that table as it was and the others run."""
    rows = []
    for name, read in readers.items():
        try:
            rows.append((name, table_replace(read(), lake.bronze(name)).count(), "ok"))
        except Exception as exc:
            log.warning("bronze load of %s failed: %s", name, exc)
            rows.append((name, None, "error"))
    return _status_rows(spark, rows)


def bronze_document_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot sensor registrations (no _id, safe names) and unpacked readings into Bronze."""
    return _load_collections(spark, lake_for(spark, root), {
        "sensor_sites": lambda: _sensor_registrations(read_source(spark, root, "sensor_sites")),
        BRONZE_READINGS: lambda: documents.unpack_packed_fields(documents.document_fields(read_source(spark, root, "reading_docs"))),
    })


def document_export_ingest(spark: SparkSession, sensors: str, readings: str, lake: Lake) -> DataFrame:
    """Load the JSON-lines exports of both document collections into Bronze; one status row per table.

    ``sensors`` and ``readings`` are files or folders of files.  The tables equal
    those of bronze_document_snapshot.
    """
    return _load_collections(spark, lake, {
        "sensor_sites": lambda: documents.document_columns(documents.read_document_export(spark, sensors), SENSOR_FIELDS),
        BRONZE_READINGS: lambda: documents.unpack_packed_fields(documents.document_fields(documents.read_document_export(spark, readings))),
    })


class _LayerTables:
    """Bronze copies under the source-table names."""

    def __init__(self, spark: SparkSession, lake: Lake):
        self.spark = spark
        self.lake = lake

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_TABLES:
            return table_scan(self.spark, self.lake.bronze(name))
        raise AttributeError(name)


class BronzeBuild(SourceBuild):
    """The derived-table chain computed from Bronze instead of the sources."""

    def __init__(self, spark: SparkSession, root: str, lake: Lake):
        super().__init__(spark, root)
        self.lake = lake
        self.src = _LayerTables(spark, lake)

    @cached_property
    def unpacked_readings(self) -> DataFrame:
        return table_scan(self.spark, self.lake.bronze(BRONZE_READINGS))

    @cached_property
    def complete_records(self) -> DataFrame:
        return self.unpacked_readings


class SilverBuild(BronzeBuild):
    """Gold inputs: the Silver sales table plus Bronze lookups."""

    @cached_property
    def sales_weather(self) -> DataFrame:
        return table_scan(self.spark, self.lake.silver("sales_weather"))


def _write_and_count(tables: dict[str, DataFrame], path: Callable[[str], str]) -> list[tuple]:
    rows = []
    for name, df in tables.items():
        rows.append((name, table_replace(df, path(name)).count(), "ok"))
    return rows


def silver_build(spark: SparkSession, root: str) -> DataFrame:
    """Build Silver from Bronze: clean stores and sensors and the sales-weather table.

    Bronze is snapshotted first when it is not there yet.
    """
    lake = lake_for(spark, root)
    _ensure_bronze(spark, root, lake)
    b = BronzeBuild(spark, root, lake)
    rows = _write_and_count(
        {"store_clean": b.store_clean, "sensor_clean": b.sensor_clean.drop("doc_id"), "sales_weather": b.sales_weather}, lake.silver
    )
    return _status_rows(spark, rows)


def _ensure_bronze(spark: SparkSession, root: str, lake: Lake) -> None:
    needed = list(RELATIONAL_TABLES) + ["sensor_sites", BRONZE_READINGS]
    missing = [t for t in needed if not _readable(spark, lake.bronze(t))]
    if missing:
        rows = bronze_relational_snapshot(spark, root).collect() + bronze_document_snapshot(spark, root).collect()
        if failed := [r["table_name"] for r in rows if r["status"] != "ok"]:
            raise RuntimeError(f"ingest failed for {', '.join(failed)}; Silver stays as it was")


def _readable(spark: SparkSession, path: str) -> bool:
    try:
        table_scan(spark, path).schema
        return True
    except Exception:
        return False


def gold_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the Gold star schema and predictions from Silver and Bronze, audit and publish them.

    Silver is built first when it is not there yet.  The held-out metrics
    of the forest are written beside the model state and logged.
    """
    lake = lake_for(spark, root)
    if not all(_readable(spark, lake.silver(t)) for t in SILVER_TABLES):
        silver_build(spark, root).collect()
    b = SilverBuild(spark, root, lake)
    dims = {
        "dim_store": b.dim_store,
        "dim_product": b.dim_product,
        "dim_channel": b.dim_channel,
        "dim_date": star.dim_date(b.sales_weather),
    }
    _write_and_count(dims, lake.gold)
    dim_store_back = table_scan(spark, lake.gold("dim_store"))
    fact = table_replace(star.fact_sales(b.sales_weather, dim_store_back), lake.gold("fact_sales"))
    model, rows = fit_and_score_rows(spark, fact)
    predictions = table_replace(score_all_rows(model, rows), lake.gold("predictions"))
    metrics = table_replace(regression_metrics(predictions.where("is_test")), lake.state("model_metrics"))
    log.info("held-out metrics: %s", metrics.first())
    paths = {t: lake.gold(t) for t in GOLD_TABLES}
    audit = row_count_audit(spark, paths)
    publish_gold(spark, lake)
    return audit


def publish_gold(spark: SparkSession, lake: Lake) -> DataFrame:
    """Register the six Gold tables in the catalog as gold_<name>, replacing earlier entries."""
    return publish_tables(spark, {CATALOG_PREFIX + t: lake.gold(t) for t in GOLD_TABLES})


def gold_catalog_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish the Gold tables of these sources to the catalog (building them when absent)."""
    lake = lake_for(spark, root)
    if not all(_readable(spark, lake.gold(t)) for t in GOLD_TABLES):
        gold_build(spark, root).collect()
    return publish_gold(spark, lake)


def lakehouse_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Sources → Bronze → Silver → Gold, stopping before Silver when any ingest failed."""
    lake = lake_for(spark, root)
    bronze = bronze_relational_snapshot(spark, root).unionByName(bronze_document_snapshot(spark, root))
    bronze_rows = bronze.collect()
    layer = [("bronze", r["table_name"], r["rows"], r["status"]) for r in bronze_rows]
    if any(r["status"] != "ok" for r in bronze_rows):
        return spark.createDataFrame(layer, "layer string, table_name string, rows bigint, status string")
    for r in silver_build(spark, root).collect():
        layer.append(("silver", r["table_name"], r["rows"], r["status"]))
    for r in gold_build(spark, root).collect():
        layer.append(("gold", r["table_name"], r["rows"], r["status"]))
    return spark.createDataFrame(layer, "layer string, table_name string, rows bigint, status string")


def layer_row_count_audit(spark: SparkSession, root: str) -> DataFrame:
    """Re-read each of the nine source tables and report its row count or its error."""
    return row_count_audit(spark, {t: source_path(root, t) for t in SOURCE_TABLES})


# Reference SQL (DuckDB) for the audit and the layer writers; used by the tests as an oracle.
LAYER_ROW_COUNT_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, 'ok' AS status FROM {t}" for t in SOURCE_TABLES
)
LAYER_OVERWRITE_CHECKED_SQL = "SELECT invoice_id, product_id, channel_id, sold_at FROM ticket_lines"
LAYER_REPLACE_SQL = "SELECT id, store_id, invoice_id FROM receipts"
