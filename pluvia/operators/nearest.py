"""Exact nearest-neighbour matching of stores to sensors without a cross join.

A store × sensor cross join grows with the product of both tables.  Here
points are placed in a hierarchy of latitude/longitude grids (level k has
cells of 360/2^k degrees).  At each level a store only meets the sensors
in the 3×3 block of cells around it, through an equi-join on cell keys.
Its best candidate is accepted when it is provably closer than any point
outside the block (a lower bound from the block's edges); otherwise the
store moves on to the next, twice coarser level.  Level 1 covers the whole
sphere, so every store with at least one sensor is resolved exactly.

Each round only carries the still-unresolved stores.  A round's result
(ties of resolved stores, one row per unresolved store) is checkpointed
to the shared checkpoint folder and the next round starts from it, so
lineage stays flat and a lost executor only recomputes one round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvia.functions.geo import (
    canonical_lat_lon,
    haversine_km,
    min_distance_beyond_latitude_km,
    min_distance_beyond_longitude_km,
)
from pluvia.sources.lake import ensure_checkpoint_dir

FINEST_LEVEL = 20  # cells of 360/2^20 degrees, about 38 m at the equator
TIE_TOLERANCE_KM = 1e-9  # distances this close to the smallest count as equal
ACCEPT_MARGIN_KM = 1e-6  # slack for floating error in the grid bounds
INF = float("inf")


def _cell(clat: Column, clon: Column, level: int) -> tuple[Column, Column, Column, Column]:
    """Cell indices (cx, cy) at ``level`` and the point's offsets inside its cell."""
    n = 2**level
    size = 360.0 / n
    n_lat = max(n // 2, 1)
    cx_raw = F.floor((clon + 180.0) / size)
    cx = F.pmod(cx_raw, F.lit(n)).cast("long")
    cy = F.least(F.greatest(F.floor((clat + 90.0) / size), F.lit(0)), F.lit(n_lat - 1)).cast("long")
    lon_offset = (clon + 180.0) - cx_raw * size
    return cx, cy, lon_offset, F.lit(size)


def _safe_radius(clat: Column, cy: Column, lon_offset: Column, level: int) -> Column:
    """Distance below which nothing outside the store's 3×3 block can lie."""
    n = 2**level
    size = 360.0 / n
    lat_low = (cy - 1) * size - 90.0
    lat_high = (cy + 2) * size - 90.0
    south = F.when(lat_low <= -90.0, F.lit(INF)).otherwise(min_distance_beyond_latitude_km(clat - lat_low))
    north = F.when(lat_high >= 90.0, F.lit(INF)).otherwise(min_distance_beyond_latitude_km(lat_high - clat))
    if n <= 3:
        lon = F.lit(INF)
    else:
        delta = F.least(lon_offset + size, 2 * size - lon_offset)
        lon = min_distance_beyond_longitude_km(clat, delta)
    return F.least(south, north, lon)


def _with_canonical(df: DataFrame, lat: str, lon: str) -> DataFrame:
    clat, clon = canonical_lat_lon(F.col(lat), F.col(lon))
    return df.withColumn("_clat", clat).withColumn("_clon", clon)


def choose_start_level(sensors: DataFrame, min_per_cell: float = 2.0) -> int:
    """Finest grid level whose occupied cells hold ``min_per_cell`` sensors on average.

    One small aggregation over the sensor table (one row per level comes back).
    """
    levels = list(range(2, FINEST_LEVEL + 1))
    s = _with_canonical(sensors, "s_lat", "s_lon")
    keyed = s.select(
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("level"), *[c.alias(nm) for c, nm in zip(_cell(F.col("_clat"), F.col("_clon"), k)[:2], ("cx", "cy"))]) for k in levels])
        ).alias("c")
    ).select("c.*")
    stats = keyed.groupBy("level").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("cx", "cy").alias("cells")).collect()
    best = 2
    for row in stats:
        if row["cells"] and row["n"] / row["cells"] >= min_per_cell:
            best = max(best, int(row["level"]))
    return best


def nearest_candidates(
    stores: DataFrame,
    sensors: DataFrame,
    start_level: int | None = None,
    within: tuple[str, ...] = (),
) -> DataFrame:
    """Every sensor document within TIE_TOLERANCE_KM of each store's smallest distance.

    ``stores`` needs store_id, store_lat, store_lon; ``sensors`` needs
    sensor_doc_id, s_lat, s_lon.  Other columns of both are carried along.
    Adds distance_km and min_distance_km.  Stores without any sensor are absent.
    With ``within``, columns of both sides that are never NULL, a store has a row per
    value and is matched to the sensors with the same value only, such as those of one day.
    """
    spark = stores.sparkSession
    ensure_checkpoint_dir(spark)
    if start_level is None:
        start_level = choose_start_level(sensors)
    sensors_c = _with_canonical(sensors, "s_lat", "s_lon")
    pending = _with_canonical(stores, "store_lat", "store_lon")
    store_cols = stores.columns
    sensor_cols = [c for c in sensors.columns if c not in within]
    rounds: list[DataFrame] = []
    for level in range(start_level, 0, -1):
        n = 2**level
        n_lat = max(n // 2, 1)
        cx, cy, lon_off, _ = _cell(F.col("_clat"), F.col("_clon"), level)
        probe = pending.withColumn("_cx", cx).withColumn("_cy", cy)
        probe = probe.withColumn("_safe", _safe_radius(F.col("_clat"), F.col("_cy"), lon_off, level))
        offsets = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]
        keys = F.array_distinct(
            F.array(*[F.struct(F.pmod(F.col("_cx") + dx, F.lit(n)).alias("kx"), (F.col("_cy") + dy).alias("ky")) for dx, dy in offsets])
        )
        probe = probe.withColumn("_k", F.explode(keys)).where((F.col("_k.ky") >= 0) & (F.col("_k.ky") < n_lat))
        probe = probe.select(*store_cols, "_clat", "_clon", "_safe", F.col("_k.kx").alias("_kx"), F.col("_k.ky").alias("_ky"))
        scx, scy, _, _ = _cell(F.col("_clat"), F.col("_clon"), level)
        cells = sensors_c.select(*within, *sensor_cols, scx.alias("_kx"), scy.alias("_ky"))
        # a left join keeps stores whose block holds no sensor, so they stay pending
        cand = probe.join(cells, [*within, "_kx", "_ky"], "left").drop("_kx", "_ky")
        cand = cand.withColumn(
            "distance_km", haversine_km(F.col("store_lat"), F.col("store_lon"), F.col("s_lat"), F.col("s_lon"))
        )
        by_store = Window.partitionBy("store_id", *within)
        cand = cand.withColumn("min_distance_km", F.min("distance_km").over(by_store))
        accepted = F.coalesce(F.col("min_distance_km") + ACCEPT_MARGIN_KM < F.col("_safe"), F.lit(False))
        is_tie = F.col("distance_km") <= F.col("min_distance_km") + TIE_TOLERANCE_KM
        first = F.row_number().over(by_store.orderBy("distance_km")) == 1
        cand = cand.withColumn("_ok", accepted).withColumn("_tie", is_tie).withColumn("_first", first)
        cand = cand.where((F.col("_ok") & F.col("_tie")) | (~F.col("_ok") & F.col("_first"))).drop("_tie", "_first")
        cand = cand.select(*store_cols, *[c for c in cand.columns if c not in store_cols]).checkpoint(eager=True)
        rounds.append(cand.where("_ok").drop("_safe", "_ok", "_clat", "_clon"))
        pending = cand.where(~F.col("_ok")).select(*store_cols, "_clat", "_clon")
        if pending.isEmpty():
            break
    result = rounds[0]
    for r in rounds[1:]:
        result = result.unionByName(r)
    return result


def top_rank_per_group(df: DataFrame, by: list[str], order: list, ties: str = "all") -> DataFrame:
    """The first rows of each group by ``order``: every tied first row (``ties="all"``) or one.

    With ``ties="first"`` the order must end in a unique tie-breaker.  The
    filter sits directly on the rank, so Spark plans a per-group limit
    before the shuffle.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    rank = F.rank() if ties == "all" else F.row_number()
    if ties not in ("all", "first"):
        raise ValueError("ties must be 'all' or 'first'")
    return df.withColumn("_rank", rank.over(w)).where("_rank = 1").drop("_rank")


def nearest_others(points: DataFrame, k: int) -> DataFrame:
    """(sensor_id, neighbour_id, distance_km): the ``k`` other sensor ids nearest to each, all if there are fewer.

    ``points`` has sensor_doc_id, sensor_id, s_lat and s_lon.  Two ids are as far apart as their
    closest documents; equal distances go to the lower id.  The search widens like that for
    stores: a document is done when its k-th neighbour is nearer than anything outside its block.
    """
    ensure_checkpoint_dir(points.sparkSession)
    placed = _with_canonical(points.select("sensor_doc_id", "sensor_id", "s_lat", "s_lon"), "s_lat", "s_lon").checkpoint()
    pending, rounds = placed, []
    for level in range(choose_start_level(points), 0, -1):
        n = 2**level
        cx, cy, lon_off, _ = _cell(F.col("_clat"), F.col("_clon"), level)
        block = F.array_distinct(F.array(*[
            F.struct(F.pmod(F.col("_cx") + dx, F.lit(n)).alias("_kx"), (F.col("_cy") + dy).alias("_ky")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]))
        probe = pending.withColumn("_cx", cx).withColumn("_cy", cy).withColumn("_safe", _safe_radius(F.col("_clat"), F.col("_cy"), lon_off, level))
        probe = probe.select("sensor_doc_id", "sensor_id", "s_lat", "s_lon", "_safe", F.inline(block))
        cells = placed.select(F.col("sensor_id").alias("neighbour_id"), F.col("s_lat").alias("n_lat"), F.col("s_lon").alias("n_lon"), cx.alias("_kx"), cy.alias("_ky"))
        far = F.when(F.col("sensor_id") != F.col("neighbour_id"), haversine_km(F.col("s_lat"), F.col("s_lon"), F.col("n_lat"), F.col("n_lon")))
        # every document meets itself, so one without neighbours in its block stays pending
        pairs = probe.join(cells, ["_kx", "_ky"]).groupBy("sensor_doc_id", "sensor_id", "neighbour_id").agg(F.min(far).alias("distance_km"), F.first("_safe").alias("_safe"))
        document = Window.partitionBy("sensor_doc_id")
        place = F.row_number().over(document.orderBy(F.col("distance_km").isNull(), F.round("distance_km", 8), "neighbour_id"))
        found = pairs.withColumn("_place", place).where(F.col("_place") <= k)
        reach = F.max(F.when(F.col("_place") == k, F.col("distance_km"))).over(document)
        done = (F.col("_safe") == INF) | F.coalesce(reach + ACCEPT_MARGIN_KM < F.col("_safe"), F.lit(False))
        found = found.withColumn("_done", done).checkpoint()
        rounds.append(found.where("_done AND distance_km IS NOT NULL").select("sensor_id", "neighbour_id", "distance_km"))
        pending = placed.join(found.where("NOT _done").select("sensor_doc_id").distinct(), "sensor_doc_id", "left_semi")
        if pending.isEmpty():
            break
    between = reduce(DataFrame.unionByName, rounds).groupBy("sensor_id", "neighbour_id").agg(F.min("distance_km").alias("distance_km"))
    place = F.row_number().over(Window.partitionBy("sensor_id").orderBy(F.round("distance_km", 8), "neighbour_id"))
    return between.withColumn("_place", place).where(F.col("_place") <= k).drop("_place")
