"""Largest great-circle distance between points that share a key (e.g. one sensor's registrations).

Points of a key are spread over hash blocks of at most ``block_size``
points; each pair of blocks is reduced to its largest distance by one
Arrow-batched pandas task, so no task ever holds more than two blocks and
no pair is ever materialised as a row.  Work is still quadratic in a
key's point count, which is the nature of a maximum over pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvia.functions.geo import EARTH_RADIUS_KM


def _haversine_matrix(a_lat, a_lon, b_lat, b_lon) -> np.ndarray:
    p1 = np.radians(a_lat)[:, None]
    p2 = np.radians(b_lat)[None, :]
    dphi = np.radians(b_lat[None, :] - a_lat[:, None])
    dlam = np.radians(b_lon[None, :] - a_lon[:, None])
    h = np.sin(dphi / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(dlam / 2) ** 2
    h = np.clip(h, 0.0, 1.0)
    return 2 * EARTH_RADIUS_KM * np.arctan2(np.sqrt(h), np.sqrt(1 - h))


def _block_pair_max(pdf: pd.DataFrame) -> pd.DataFrame:
    left = pdf[pdf["_side"] == 0]
    right = pdf[pdf["_side"] == 1]
    best = np.nan
    if len(left) and len(right):
        d = _haversine_matrix(
            left["lat"].to_numpy(float), left["lon"].to_numpy(float),
            right["lat"].to_numpy(float), right["lon"].to_numpy(float),
        )
        best = float(np.nanmax(d)) if d.size else np.nan
    return pd.DataFrame({"key": [pdf["key"].iloc[0]], "max_km": [best]})


def max_separation(points: DataFrame, key: str, block_size: int = 1024) -> DataFrame:
    """(key, max_separation_km) for keys with two or more points; others are absent."""
    p = points.select(F.col(key).alias("key"), "lat", "lon", F.xxhash64("lat", "lon").alias("_h"))
    sizes = p.groupBy("key").agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2")
    sizes = sizes.withColumn("_nb", F.ceil(F.col("_n") / block_size).cast("int"))
    p = p.join(sizes, "key").withColumn("_b", F.pmod(F.col("_h"), F.col("_nb")).cast("int"))
    # every point meets every block of its key: as the left side of (b, j) when b <= j
    # and as the right side of (j, b) when j <= b
    other = F.explode(F.sequence(F.lit(0), F.col("_nb") - 1))
    p = p.withColumn("_j", other)
    left = p.where(F.col("_b") <= F.col("_j")).select("key", F.col("_b").alias("_bi"), F.col("_j").alias("_bj"), "lat", "lon", F.lit(0).alias("_side"))
    right = p.where(F.col("_j") <= F.col("_b")).select("key", F.col("_j").alias("_bi"), F.col("_b").alias("_bj"), "lat", "lon", F.lit(1).alias("_side"))
    tagged = left.unionByName(right)
    per_pair = tagged.groupBy("key", "_bi", "_bj").applyInPandas(
        _block_pair_max, schema=f"key {points.schema[key].dataType.simpleString()}, max_km double"
    )
    return per_pair.groupBy("key").agg(F.max("max_km").alias("max_separation_km")).withColumnRenamed("key", key)
