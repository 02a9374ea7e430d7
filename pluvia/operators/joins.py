"""Join helpers that keep skew and broadcast size under control."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count of a side that may be broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000


NULL_KEY_SPREAD = 1024  # partitions' worth of salt for rows whose join key is NULL


def left_join_nonnull(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left equi-join in which rows with a NULL key are spread instead of piling up.

    A NULL key never matches, but a shuffle join hashes every NULL key to
    the same partition, so a table where many rows lack a key would leave
    one straggler task.  The join carries a salt: 0 for every right row
    and every keyed left row (so matching is unchanged), and a hash of the
    row for left rows without a key, which scatters them over partitions.
    The input is read once; nothing is split into branches.
    """
    has_keys = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    salt = F.when(has_keys, F.lit(0)).otherwise(F.pmod(F.xxhash64(*left.columns), F.lit(NULL_KEY_SPREAD)))
    salted = left.withColumn("_null_salt", salt.cast("int"))
    # always 0, but not a constant to the optimizer, which would take a constant out of the shuffle key
    target = right.withColumn("_null_salt", F.pmod(F.hash(*keys), F.lit(1)))
    return salted.join(target, keys + ["_null_salt"], "left").drop("_null_salt")


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is checked to be small.

    Counting costs one job, so this is meant for dimension-like tables that
    are small in practice but not bounded by construction.  Above the limit
    the planner is left to choose (shuffle join, with adaptive skew handling).
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
