"""All stages of the corpus pipeline in a row. All documents and labels are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline

from pluvia.llm import toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def corpus(spark, folder, docs, benchmark, labels):
    tables = {
        "documents": spark.createDataFrame([(i, t, "en", None, None) for i, t in docs], DOCS),
        "benchmark": spark.createDataFrame(benchmark, "item_id string, text string"),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_each_stage_removes_its_own(spark, scratch):
    chance = random.Random(2)

    def words(n):
        return [f"word{chance.randrange(5000)}" for _ in range(n)]

    clean = {i: words(60) for i in range(300)}
    toxic = {i: [*words(40), "dreadful", *words(20)] for i in range(300, 400)}
    item = words(12)
    docs = {i: " ".join(w) for i, w in (clean | toxic).items()}
    docs |= {1000: docs[0].upper(), 1001: " ".join([*clean[1], "end"]), 1002: " ".join([*words(30), *item, *words(30)]), 1003: None, 1004: ""}
    labels = [(i, 1, int(i in toxic)) for i in docs if i < 390]
    left = corpus_pipeline.run(spark, corpus(spark, scratch, docs.items(), [("a", " ".join(item))], labels))
    kept = {r.doc_id for r in left.select("doc_id").distinct().collect()}
    assert kept == set(range(1, 300)) | {1000, 1004}


def test_empty_tables_and_missing_labels(spark, scratch):
    assert corpus_pipeline.run(spark, corpus(spark, scratch + "/none", [], [], [])).count() == 0
    some = [(1, "one two"), (2, None)]
    assert corpus_pipeline.run(spark, corpus(spark, scratch + "/some", some, [], [])).count() == 2


def test_chain_on_equal_texts(spark):
    rows = [("same text", 1, 0)] * 5 + [("same text", 1, 1)]
    chain = toxicity.fit_chain(spark.createDataFrame(rows, "text string, quality int, toxic int"))
    quality, toxic = chain.probabilities("same text")
    assert quality > 0.99 and 0 < toxic < 1
