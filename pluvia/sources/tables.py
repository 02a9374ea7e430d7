"""Source tables of the sales database and the document store.

Every job takes the folder that holds the source tables as an argument;
each table is one Parquet dataset named ``<table>.parquet`` in that folder.
Reads are lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of the relational sales database, in the order they are snapshotted.
RELATIONAL_TABLES = (
    "receipts",
    "ticket_lines",
    "stores",
    "products",
    "channels",
    "market_regions",
    "store_sizes",
)
# Collections of the document store (exported as rows).
DOCUMENT_COLLECTIONS = ("sensor_sites", "reading_docs")
SOURCE_TABLES = RELATIONAL_TABLES + DOCUMENT_COLLECTIONS

# Channel names used by the report's in-person and online measures.
IN_PERSON_CHANNEL = "Presencial"
ONLINE_CHANNEL = "En línea"


def source_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily read one source table from ``root``."""
    return spark.read.parquet(source_path(root, name))


class Sources:
    """Lazy handles on all source tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_TABLES:
            return read_source(self.spark, self.root, name)
        raise AttributeError(name)
