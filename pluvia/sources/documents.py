"""Document-store collections: export de-duplication, field listing and unpacking.

Rain readings arrive as documents that pack a whole record into one field:
the field *name* is a ';'-separated header and its value is the matching
';'-separated text, e.g. ``"id;Sensor_id;valor;fecha": "81;4;3.20;2024-03-09 17:00:00"``.
Everything here is a narrow DataFrame transformation (JSON parse, explode,
split) followed at most by one shuffle keyed on the document id, which is
uniformly distributed.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvia.functions.parse import sanitize_name

# Header names of the packed reading fields and the columns they feed.
READING_HEADER_NAMES = {"id": "id", "Sensor_id": "sensor_id", "valor": "value", "fecha": "ts"}
PACKED_SEPARATOR = ";"
DOCUMENT_ID_FIELD = "_id"


def read_document_export(spark, path: str) -> DataFrame:
    """A collection exported as JSON lines, one document per line, as (_id, doc) rows.

    The whole line is kept as ``doc`` (the document's JSON text) and the
    id is taken from ``{"_id": {"$oid": ...}}`` or a plain string ``_id``.
    Empty lines are skipped; a line that is no JSON document stops the read, as
    the export was then cut off or damaged.  Reading is split across executors
    like any text input.
    """
    lines = spark.read.text(path).where(F.length(F.trim("value")) > 0)
    whole = F.get_json_object("value", "$").startswith("{")
    doc = F.when(whole, F.col("value")).otherwise(F.raise_error(F.lit(f"{path} has a line that is no JSON document")))
    oid = F.coalesce(F.get_json_object("doc", "$._id.$oid"), F.get_json_object("doc", "$._id"))
    return lines.select(doc.cast("string").alias("doc")).select(oid.alias("_id"), "doc")


def document_columns(docs: DataFrame, schema: str) -> DataFrame:
    """The named top-level fields of each document as columns; NULL where a document lacks the field."""
    return docs.select(F.from_json("doc", schema).alias("d")).select("d.*")


def dedup_documents(docs: DataFrame, id_col: str = "_id", doc_col: str = "doc") -> DataFrame:
    """One row per document id with the number of export rows that carried it.

    Rows sharing an id are copies, so grouping by id and text together
    gives the same groups while keeping a hash aggregate (no per-group text
    buffer); it is partial on each partition before the shuffle.
    """
    return docs.groupBy(F.col(id_col).alias("doc_id"), F.col(doc_col).alias("doc")).agg(
        F.count(F.lit(1)).alias("copies")
    )


def spread_for_parsing(df: DataFrame) -> DataFrame:
    """Spread an input with fewer splits than task slots before CPU-heavy parsing.

    A large input already arrives in many splits and is left alone; a few
    big files (one Parquet row group each) would otherwise be parsed by one
    task while the other cores idle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots) if df.rdd.getNumPartitions() < slots else df


def document_fields(docs: DataFrame, id_col: str = "_id", doc_col: str = "doc", header: Iterable[str] = ()) -> DataFrame:
    """Explode each JSON document into (doc_id, field, value_text), without ``_id``.

    A string value is returned as is; any other JSON value as its JSON text.
    Export copies of a document are removed after parsing, so only the
    exploded rows are shuffled.  With ``header``, only fields whose packed header
    has all these names are kept, so long notes stay out of that shuffle.
    """
    parsed = spread_for_parsing(docs).select(
        F.col(id_col).alias("doc_id"),
        F.explode(F.from_json(F.col(doc_col), "map<string,string>")).alias("field", "value_text"),
    ).where(F.col("field") != DOCUMENT_ID_FIELD)
    for name in header:
        parsed = parsed.where(F.array_contains(F.split("field", PACKED_SEPARATOR), name))
    parsed = parsed.withColumn("value_text", F.coalesce("value_text", F.lit("null")))
    # copies of a document are identical, so a distinct over all three columns removes them;
    # with every column a grouping key this is a hash aggregate (no per-row string buffers)
    return parsed.distinct()


def split_packed(fields: DataFrame) -> DataFrame:
    """Add header/value parts, whether their counts agree, and the named reading values.

    Each intermediate (the split parts, their reversals, each name's
    position) is its own projected column, so Catalyst keeps it computed
    once per row instead of inlining it into every expression that uses it.
    """
    out = fields.select(
        "*",
        F.split("field", PACKED_SEPARATOR).alias("_h"),
        F.split("value_text", PACKED_SEPARATOR).alias("_v"),
    )
    out = out.select(
        "*",
        F.reverse("_h").alias("_rh"),
        F.reverse("_v").alias("_rv"),
        (F.size("_h") == F.size("_v")).alias("parts_match"),
    )
    # the last header part with a given name wins, so look it up in the reversed parts
    out = out.select("*", *[F.array_position("_rh", name).alias("_p_" + col) for name, col in READING_HEADER_NAMES.items()])
    values = [
        F.when(F.col("parts_match") & (F.col("_p_" + col) > 0), F.get("_rv", (F.col("_p_" + col) - 1).cast("int"))).alias(col)
        for col in READING_HEADER_NAMES.values()
    ]
    return out.select(*fields.columns, "parts_match", *values)


def unpack_packed_fields(fields: DataFrame) -> DataFrame:
    """Keep the (document, field) pairs whose header and value have equal part counts.

    Returns all-text columns doc_id, field, id, sensor_id, value, ts; header
    parts other than the four reading names are ignored.
    """
    return split_packed(fields).where("parts_match").select("doc_id", "field", *READING_HEADER_NAMES.values())


def field_name_report(fields: DataFrame) -> DataFrame:
    """Distinct field names, the column name each gets, document counts and collisions."""
    # fields holds each (document, field) pair once, so a plain count is a distinct count
    names = fields.groupBy("field").agg(F.count(F.lit(1)).alias("documents"))
    names = names.withColumn("column_name", sanitize_name("field"))
    same_column = Window.partitionBy("column_name")
    return names.select(
        "field", "column_name", "documents", (F.count(F.lit(1)).over(same_column) > 1).alias("collides")
    )


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename columns to storage-safe names; two names that become equal is an error."""
    new = [re.sub(r"[;{}()=,\n\t]", "_", c).strip() for c in df.columns]
    seen: dict[str, str] = {}
    for old, name in zip(df.columns, new):
        if name in seen:
            raise ValueError(f"columns {seen[name]!r} and {old!r} both sanitize to {name!r}")
        seen[name] = old
    return df.toDF(*new)


def drop_columns(df: DataFrame, cols: tuple[str, ...] = ("_id",)) -> DataFrame:
    """Drop the given columns when present (no error when absent)."""
    return df.drop(*[c for c in cols if c in df.columns])
