"""Exact duplicates of texts, with frequent texts settled before the shuffle.

A frequent-items sketch (the Misra-Gries family, mergeable across
partitions) names at most ``FREQUENT`` candidate digests.  Their exact
counts and winners are then computed and broadcast, so the copies of a text
that fills a large part of the corpus are settled where they lie.  All other
digests are shuffled as usual; by the sketch's guarantee their groups are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pluvia.llm.tables import ascii_lower, new_name, read_table, written

#: Digests that may be broadcast at most, and counters of the sketch; the
#: sketch can miss no digest with more than about 1 / COUNTERS of the rows.
FREQUENT = 1000
COUNTERS = 16384


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of the text with A-Z lower-cased; null counts as empty."""
    return F.sha2(ascii_lower(text), 256)


def frequent_winners(digests: DataFrame) -> DataFrame:
    """(digest, keep_id, group_size) of the most frequent digests, exact, at most ``FREQUENT`` rows.

    ``digests`` has the columns id and digest.
    """
    short = F.xxhash64("digest")
    heads = digests.agg(F.expr(f"approx_top_k(xxhash64(digest), {FREQUENT}, {COUNTERS})").alias("top")).select(
        F.explode("top.item").alias("head")
    )
    return (
        digests.join(F.broadcast(heads), short == F.col("head"))
        .groupBy("digest")
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )


def mark_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after lower-casing A-Z; null
    counts as empty.  The row with the largest id of a group is kept (rows
    without an id lose to any other).  Rows that repeat both id and text get the
    same marks; ``drop_exact_duplicates`` keeps one of them.  An empty table gives no rows.
    """
    digests = written(docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest")), "digests")
    marked = digests.join(F.broadcast(frequent_winners(digests)), "digest", "left")
    group = Window.partitionBy("digest")
    rare = marked.where("group_size IS NULL").select(
        "digest", "id", F.max("id").over(group).alias("keep_id"), F.count("*").over(group).alias("group_size")
    )
    return marked.where("group_size IS NOT NULL").unionByName(rare).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with exactly one row per text, the one with the largest id; columns unchanged.

    Copies of frequent texts are dropped before the shuffle, except rows
    that repeat the winner's id; the row number over each digest settles
    those and all rarer texts.
    """
    digest, place, best = (new_name(docs, x) for x in ("text_digest", "digest_place", "frequent_best"))
    digests = written(docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest")), "digests")
    winners = frequent_winners(digests).select(F.col("digest").alias(digest), F.struct("keep_id").alias(best))
    order = Window.partitionBy(digest).orderBy(F.col(id_col).desc_nulls_last())
    return (
        docs.withColumn(digest, text_digest(F.col(text_col)))
        .join(F.broadcast(winners), digest, "left")
        .where(F.col(best).isNull() | F.col(id_col).eqNullSafe(F.col(f"{best}.keep_id")))
        .withColumn(place, F.row_number().over(order))
        .where(F.col(place) == 1)
        .select(*docs.columns)
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for its text."""
    return mark_exact_duplicates(read_table(spark, folder, "documents"))


#: The same marks in DuckDB SQL over a view named documents.
EXACT_DUPLICATES_SQL = """
WITH d AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER w AS keep_id,
       count(*) OVER w AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER w AS kept,
       text_sha256
FROM d
WINDOW w AS (PARTITION BY text_sha256)
"""
