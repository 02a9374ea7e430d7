"""Toxicity by a classifier chain of linear models.

Categories are predicted one after another.  The model of a category sees the
words of a text and the probabilities of the categories before it.  In training
those probabilities are out-of-fold predictions, so later models learn from
values of the quality they will get for new texts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvia.llm.tables import map_batches, new_name, read_table, written
from pluvia.llm.words import words_of

#: Labelled texts that a chain is fitted on at most, and its features.
TRAIN_ROWS = 10_000
FEATURES = 4096
FOLDS = 3
#: The categories of the label table, in the order of the chain: whether a text is prose at all tells much about the next.
CATEGORIES = ("quality", "toxic")
#: Documents without any toxic word stay far below this probability, those with a single one above it.
THRESHOLD = 0.08
#: Log odds that stand for certainty.
SURE = 50.0


def features_of(text: str | None) -> set[bytes]:
    """The distinct words of a text and the stems of its longer words."""
    words = set(words_of(text))
    return words | {w[:n] + b"*" for w in words if len(w) > 5 for n in (4, 5)}


@dataclass(frozen=True)
class Chain:
    """Weights of one linear model per category; ``fed`` are those of the earlier categories' probabilities."""

    categories: tuple[str, ...]
    weights: dict[bytes, tuple[float, ...]]
    fed: tuple[tuple[float, ...], ...]
    intercepts: tuple[float, ...]

    def probabilities(self, text: str | None) -> list[float]:
        """The probability of every category; a text without words has those of the intercepts."""
        sums = list(self.intercepts)
        for feature in self.weights.keys() & features_of(text):
            for k, w in enumerate(self.weights[feature]):
                sums[k] += w
        out: list[float] = []
        for total, fed in zip(sums, self.fed):
            total += sum(w * p for w, p in zip(fed, out))
            out.append(1 / (1 + math.exp(-max(min(total, 500), -500))))
        return out


def _vocabulary(train: DataFrame, categories: Sequence[str]) -> list[bytes]:
    """The features whose presence depends most on the categories, by the chi-squared statistic."""
    k = len(categories)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [Counter() for _ in range(k + 1)]
        for batch in batches:
            texts, *labels = (c.to_pylist() for c in batch.columns)
            for text, *marks in zip(texts, *labels):
                found = features_of(text)
                seen[k].update(found)
                for i, mark in enumerate(marks):
                    if mark:
                        seen[i].update(found)
        names = list(seen[k])
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.binary()), *(pa.array([c[n] for n in names], pa.int64()) for c in seen)],
            ["feature", *(f"n{i}" for i in range(k + 1))],
        )

    columns = ["text", *categories]
    counts = map_batches(train.select(columns), count, "feature binary, " + ", ".join(f"n{i} long" for i in range(k + 1)))
    totals = train.agg(F.count("*"), *(F.sum(c) for c in categories)).first()
    rows = totals[0] or 1
    score = F.lit(0.0)
    for i in range(k):
        expected = F.col(f"n{k}") * ((totals[i + 1] or 0) / rows)
        score = F.greatest(score, F.try_divide(F.pow(F.col(f"n{i}") - expected, 2), expected * (1 - (totals[i + 1] or 0) / rows)))
    best = (
        counts.groupBy("feature").agg(*(F.sum(f"n{i}").alias(f"n{i}") for i in range(k + 1)))
        .where(F.col(f"n{k}") >= 3).orderBy(score.desc_nulls_last(), "feature").limit(FEATURES)
    )
    return [bytes(r.feature) for r in best.select("feature").collect()]


def fit_chain(labelled: DataFrame, categories: Sequence[str] = CATEGORIES) -> Chain:
    """Fit a chain on ``labelled`` (text and one 0/1 column per category).

    At most ``TRAIN_ROWS`` rows are used, picked by a hash of the text.  Rows with
    a null category are left out.  A category that has only one value is
    predicted as that value.  Without any labelled row every probability is 0.
    """
    categories = tuple(categories)
    rows = labelled.dropna(subset=list(categories)).select(F.coalesce("text", F.lit("")).alias("text"), *categories)
    digest = F.xxhash64("text")
    # only digests are sorted; the texts of those that are picked follow
    last = rows.select(digest.alias("digest")).orderBy("digest").limit(TRAIN_ROWS).agg(F.max("digest")).first()[0]
    if last is None:
        return Chain(categories, {}, tuple((0.0,) * i for i in range(len(categories))), (-SURE,) * len(categories))
    train = written(rows.where(digest <= last).limit(TRAIN_ROWS).repartition(8), "labelled")
    vocabulary = _vocabulary(train, categories)
    place = {f: i for i, f in enumerate(vocabulary)}
    size = len(vocabulary)

    @F.udf(VectorUDT())
    def vector(text, *fed):
        found = sorted(place[f] for f in place.keys() & features_of(text))
        return Vectors.sparse(size + len(fed), [*found, *range(size, size + len(fed))], [1.0] * len(found) + list(fed))

    data = train.withColumn("fold", F.pmod(F.xxhash64("text", F.lit(1)), F.lit(FOLDS)))
    weights, fed, intercepts, held = [], [], [], []
    for i, category in enumerate(categories):
        earlier = [f"p{j}" for j in range(i)]
        data = data.withColumn("x", vector("text", *earlier)).withColumn("y", F.col(category).cast("double")).persist()
        held.append(data)
        model = _fit(data, size + i)
        weights.append([float(w) for w in model[0][:size]])
        fed.append(tuple(float(w) for w in model[0][size:]))
        intercepts.append(model[1])
        if i + 1 < len(categories):
            folds = [_fit(data.where(F.col("fold") != k), size + i) for k in range(FOLDS)]

            @F.udf("double")
            def held_out(x, fold, folds=folds):
                coefficients, intercept = folds[fold]
                total = intercept + sum(coefficients[j] * v for j, v in zip(x.indices.tolist(), x.values.tolist()))
                return 1 / (1 + math.exp(-max(min(total, 500), -500)))

            data = data.withColumn(f"p{i}", held_out("x", "fold"))
    for data in held:
        data.unpersist()
    used = {f: w for f, w in zip(vocabulary, zip(*weights)) if any(w)}
    return Chain(categories, used, tuple(fed), tuple(intercepts))


def _fit(data: DataFrame, size: int) -> tuple[list[float], float]:
    """Coefficients and intercept of a sparse logistic regression over ``size`` features.

    Rows of one kind only, or none, give a constant: that kind, or an even chance.
    """
    low, high = data.agg(F.min("y"), F.max("y")).first()
    if low == high or not size:
        return [0.0] * size, 0.0 if low != high or low is None else SURE if low else -SURE
    model = LogisticRegression(featuresCol="x", labelCol="y", maxIter=50, regParam=0.002, elasticNetParam=1.0).fit(data.select("x", "y"))
    return model.coefficientMatrix.toArray()[0].tolist(), max(min(float(model.interceptVector[0]), SURE), -SURE)


def score_texts(docs: DataFrame, chain: Chain, text_col: str = "text", prefix: str = "p_") -> DataFrame:
    """``docs`` with one probability column per category, named ``prefix`` and the category (lengthened if taken)."""
    names = [new_name(docs, prefix + c) for c in chain.categories]
    at = docs.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(chain)
    wide = docs.select("*", *(F.lit(0.0).alias(n) for n in names))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.probabilities(t.as_py()) for t in batch.column(at)]
            columns = [pa.array([s[k] for s in scores], pa.float64()) for k in range(len(names))]
            yield pa.RecordBatch.from_arrays([*batch.columns[: -len(names)], *columns], schema=batch.schema)

    return map_batches(wide, score, wide.schema)


def label_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of ``docs`` with their ``labels`` (doc_id and the categories), for training.

    At most four times ``TRAIN_ROWS`` labels are joined, so they can be broadcast.
    """
    some = labels.dropna().dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id")).limit(4 * TRAIN_ROWS)
    return docs.select("doc_id", "text").join(F.broadcast(some), "doc_id")


def drop_toxic(docs: DataFrame, chain: Chain, category: str = "toxic", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows whose probability of ``category`` reaches ``threshold``; columns unchanged."""
    scored = score_texts(docs, chain)
    name = scored.columns[len(docs.columns) + chain.categories.index(category)]
    return scored.where(F.col(name) < threshold).select(*docs.columns)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's category probabilities and whether it is toxic."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    chain = fit_chain(label_documents(docs, read_table(spark, folder, "labels")))
    scored = score_texts(docs, chain)
    return scored.select("doc_id", "p_quality", "p_toxic", (F.col("p_toxic") >= THRESHOLD).alias("toxic"))
