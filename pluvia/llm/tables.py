"""Helpers shared by the operators: table reads, written intermediates, safe column names."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvia.sources.lake import shared_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ARROW_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_kept: dict[int, Any] = {}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a source folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder in the shared scratch area."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared scratch area and read back.

    This cuts the lineage: a lost executor costs a re-read, not the work
    that led here, and several readers do not repeat it.  The shuffle files of
    the write are removed when it ends.
    """
    spark = df.sparkSession
    path, before = run_folder(spark, name), spark.conf.get(CLEAN_SHUFFLES)
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.select("*").write.parquet(path)  # a new query takes up the setting
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove the files of tables that ``written`` made and that nothing reads any more."""
    for table in tables:
        jvm = table.sparkSession.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def new_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def kept_for_stage(make: Callable[[], Any]) -> Any:
    """The result of ``make``, which a Python worker keeps for all its tasks of one stage."""
    stage = TaskContext.get().stageId()
    if stage not in _kept:
        _kept[stage] = make()
    return _kept[stage]


def drop_earlier_stages() -> None:
    """Forget what this Python worker kept for stages other than the present one."""
    for stage in _kept.keys() - {TaskContext.get().stageId()}:
        del _kept[stage]


def return_memory() -> None:
    """Give memory that is free but still held by Arrow or the C library back to the system."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def map_batches(df: DataFrame, task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``df.mapInArrow`` for columns of texts, with little memory per task.

    Batches end at ``BATCH_BYTES`` instead of Spark's 64 MB, of which the JVM and
    the Python worker hold several copies each; this applies to the whole
    session, unless it has a value of its own.  Unused memory is returned before and
    after a task, as Python workers outlive their tasks.
    """
    conf = df.sparkSession.conf
    if conf.get(ARROW_BYTES, None) is None:
        conf.set(ARROW_BYTES, BATCH_BYTES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drop_earlier_stages()
        return_memory()
        yield from task(batches)
        return_memory()

    return df.mapInArrow(run, schema)
