"""Where the Bronze, Silver and Gold layers live.

The layers are written under a shared folder that every executor can
reach.  It comes from the session: ``pluvia.lake.dir`` when set, otherwise
a folder inside ``spark.checkpoint.dir`` (the cluster's shared scratch
area).  Only a local-mode session with neither setting falls back to a
fresh local folder, which is safe because driver and executors share one
machine there.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

LAKE_DIR_CONF = "pluvia.lake.dir"
LAYERS = ("bronze", "silver", "gold")


def shared_dir(spark: SparkSession) -> str:
    """The shared scratch folder named by the session, set only where unset in local mode."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="pluvia-checkpoints-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir (a folder shared by all executors) or " + LAKE_DIR_CONF)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure DataFrame.checkpoint() has a reliable target."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd")


def _tag(source_root: str) -> str:
    name = os.path.basename(source_root.rstrip("/")) or "root"
    digest = hashlib.sha1(source_root.encode("utf-8")).hexdigest()[:10]
    safe = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in name)
    return f"{safe}-{digest}"


class Lake:
    """Paths of the layer tables built from one source folder."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, layer: str, table: str) -> str:
        if layer not in LAYERS and not layer.startswith("_"):
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.root}/{layer}/{table}"

    def bronze(self, table: str) -> str:
        return self.path("bronze", table)

    def silver(self, table: str) -> str:
        return self.path("silver", table)

    def gold(self, table: str) -> str:
        return self.path("gold", table)

    def state(self, name: str) -> str:
        """Folder for streaming checkpoints and other job state."""
        return f"{self.root}/_state/{name}"


def lake_for(spark: SparkSession, source_root: str) -> Lake:
    """The lake that holds the layers built from ``source_root``."""
    base = spark.conf.get(LAKE_DIR_CONF, None) or (shared_dir(spark) + "/pluvia-lake")
    return Lake(f"{base.rstrip('/')}/{_tag(source_root)}")
