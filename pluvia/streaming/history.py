"""The store dimension's history: one row per store and unbroken run of equal snapshots.

Versions that ended are kept by the day on which they ended, and such a day is not
written again by later snapshots.  Only the table of open versions is replaced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvia.sources.lake import ensure_checkpoint_dir
from pluvia.sources.layers import table_exists, table_replace, table_scan
from pluvia.streaming.upsert import read_merged, schema_of, upsert_partitions

TRACKED = ("region_id", "size_id", "employees", "location")
SCHEMA = schema_of("store_id bigint, valid_from date, valid_to date, region_id bigint, size_id bigint, employees bigint, location string")
KEYS = ["store_id", "valid_from"]


def _open_versions(spark: SparkSession, folder: str) -> DataFrame:
    return table_scan(spark, f"{folder}/open") if table_exists(spark, f"{folder}/open") else spark.createDataFrame([], SCHEMA)


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """All versions; valid_to is the day from which a version no longer holds, NULL for those that still do."""
    ended = read_merged(spark, f"{folder}/ended", SCHEMA)
    return _open_versions(spark, folder).join(ended.select(*KEYS), KEYS, "left_anti").unionByName(ended)


def apply_snapshot(stores: DataFrame, day: dt.date, folder: str) -> None:
    """Bring the history under ``folder`` up to the snapshot ``stores`` of ``day``; snapshots come in the order of their days.

    A store that changed or is missing ends its version; one that is new, changed or back
    starts one.  Loading a snapshot again changes nothing, and completes a load that stopped halfway.
    """
    spark = stores.sparkSession
    ensure_checkpoint_dir(spark)
    now = stores.select(F.col("id").alias("store_id"), F.struct(*TRACKED).alias("now"))
    old = _open_versions(spark, folder).select("store_id", "valid_from", F.struct(*TRACKED).alias("old"))
    both = old.join(now, "store_id", "full").withColumn("same", F.col("old").eqNullSafe(F.col("now"))).checkpoint()
    today = F.lit(day)
    ended = both.where(~F.col("same") & (F.col("valid_from") < today)).select("store_id", "valid_from", today.alias("valid_to"), "old.*")
    if not ended.isEmpty():
        upsert_partitions(ended, f"{folder}/ended", KEYS, "valid_to", SCHEMA)
    since = F.when(F.col("same"), F.col("valid_from")).otherwise(today)
    table_replace(both.where("now IS NOT NULL").select("store_id", since.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), "now.*"), f"{folder}/open")


def lines_per_version(history: DataFrame, sale_lines: DataFrame) -> DataFrame:
    """``history`` with the sale lines of the days on which each version held."""
    sold = sale_lines.where("store_id IS NOT NULL AND day IS NOT NULL").groupBy("store_id", "day").agg(F.count("*").alias("n"))
    held = (F.col("day") >= F.col("valid_from")) & F.coalesce(F.col("day") < F.col("valid_to"), F.lit(True))
    counted = history.select(*KEYS, "valid_to").join(sold, "store_id").where(held).groupBy(*KEYS).agg(F.sum("n").alias("lines"))
    return history.join(counted, KEYS, "left").select(*history.columns, F.coalesce("lines", F.lit(0)).alias("lines"))
