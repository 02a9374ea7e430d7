"""Layer tables: scan, checked overwrite, replace, catalog publishing and row-count audits.

Tables are path-based datasets in a columnar format (Parquet by default;
any format Spark has a writer for, such as Delta where installed, can be
passed).  Writers are distributed: every executor writes its own files.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

DEFAULT_FORMAT = "parquet"
AUDIT_SCHEMA = StructType(
    [StructField("table_name", StringType()), StructField("rows", LongType()), StructField("status", StringType())]
)


#: Start of the names of version folders; they sort by time.
VERSION = "version-"


class SchemaMismatchError(ValueError):
    """Raised when an overwrite would change a table's schema."""


def _current(spark: SparkSession, path: str, fmt: str) -> str | None:
    """The folder with a table's current rows, or None when there is no such table.

    Every write of a plain-file table is a new version folder; the newest one
    whose write finished (it has the success mark) is current.  Versions stay, so
    earlier results and catalog entries remain readable.  Storage errors are raised.
    """
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(folder):
        return None
    names = [s.getPath().getName() for s in store.listStatus(folder)]
    if fmt == "delta" or not any(n.startswith(VERSION) for n in names):
        return path if names else None
    done = [n for n in names if n.startswith(VERSION) and store.exists(jvm.org.apache.hadoop.fs.Path(folder, f"{n}/_SUCCESS"))]
    return f"{path}/{max(done)}" if done else None


def table_exists(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> bool:
    """Whether a layer table has been written completely at least once."""
    return _current(spark, path, fmt) is not None


def table_scan(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Current contents of a layer table."""
    return spark.read.format(fmt).load(_current(spark, path, fmt) or path)


def _schema_key(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def table_overwrite(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT, partition_by: list[str] | None = None) -> DataFrame:
    """Replace a table's rows, keeping its schema; a different schema is refused.

    The check happens before anything is written, so a refused write leaves
    the old rows readable.  Returns the table as read back.
    """
    spark = df.sparkSession
    if _current(spark, path, fmt):
        old = table_scan(spark, path, fmt).schema
        if _schema_key(old) != _schema_key(df.schema):
            raise SchemaMismatchError(f"schema of {path} is {old.simpleString()}, refusing {df.schema.simpleString()}")
    _write(df, path, fmt, partition_by)
    return table_scan(spark, path, fmt)


def table_replace(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT, partition_by: list[str] | None = None) -> DataFrame:
    """Replace a table's rows and schema together; returns the table as read back."""
    _write(df, path, fmt, partition_by, replace_schema=True)
    return table_scan(df.sparkSession, path, fmt)


def _write(df: DataFrame, path: str, fmt: str, partition_by: list[str] | None, replace_schema: bool = False) -> None:
    w = df.write.format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt != "delta":
        w.save(f"{path}/{VERSION}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
        return
    if replace_schema:
        w = w.option("overwriteSchema", "true")
    w.mode("overwrite").save(path)


def publish_tables(spark: SparkSession, tables: dict[str, str], fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Register layer tables in the catalog under the given names, replacing earlier entries.

    Each entry points at the current version of the layer table's files (an
    external table), so publishing copies no data however large the table.  An
    earlier external entry of the same name is dropped; an earlier managed table is
    renamed to ``<name>_replaced_<number>``, which keeps its data.  Returns (table_name, rows) counted back
    through the catalog.
    """
    counts = []
    for name, path in tables.items():
        if spark.catalog.tableExists(name):
            if spark.catalog.getTable(name).tableType != "EXTERNAL":
                spark.sql(f"ALTER TABLE {name} RENAME TO {name}_replaced_{time.time_ns()}")
            else:
                spark.sql(f"DROP TABLE {name}")  # an external entry: only the catalog entry goes
        spark.catalog.createTable(name, path=_current(spark, path, fmt) or path, source=fmt)
        counts.append(spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows"))
    return _union_all(counts)


def row_count_audit(spark: SparkSession, tables: dict[str, str], fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Re-read each table and report (table_name, rows, status); unreadable tables give 'error'.

    Counting is distributed (a partial count per file split); a failure in
    one table does not stop the others.
    """
    rows = []
    for name, path in tables.items():
        try:
            n = table_scan(spark, path, fmt).count()
            rows.append((name, n, "ok"))
        except Exception:
            rows.append((name, None, "error"))
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out
