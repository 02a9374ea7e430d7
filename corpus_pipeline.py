"""A text corpus made ready for training, stage by stage.

Toxic documents go, then exact copies, then near copies, then documents that
hold benchmark passages; the rest is packed into token sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvia.llm.decontaminate import find_passages
from pluvia.llm.exact_dedup import drop_exact_duplicates
from pluvia.llm.packing import pack_documents
from pluvia.llm.similar import drop_similar
from pluvia.llm.tables import discard, read_table, written
from pluvia.llm.toxicity import drop_toxic, fit_chain, label_documents


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier chain, fitted on the labels of these documents, does not call toxic."""
    return drop_toxic(docs, fit_chain(label_documents(docs, read_table(spark, sf_dir, "labels"))))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document per text."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document per group of texts that share at least 80 % of their five-word shingles."""
    return drop_similar(docs, percent=80, width=5)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of ten words from a benchmark item, nor a shorter item as a whole."""
    found = find_passages(docs, read_table(spark, sf_dir, "benchmark"))
    ranges = found.columns[len(docs.columns) + 1]
    return found.where(F.size(ranges) == 0).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in token sequences of a fixed length."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact copies", remove_exact_copies),
    ("near copies", remove_near_copies),
    ("benchmark leaks", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents; each result is written before the next stage reads it.

    A stage's input is removed once its result is written.  Null texts count as
    empty: one of the empty documents stays and is packed as an end mark alone.  An
    empty table of documents gives no pieces, and without labels no document is toxic.
    """
    docs, previous = read_table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        if previous is not None:
            discard(previous)
        previous = docs
    return docs
