"""Sales-model queries: training rows, features, split, forest predictions and evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvia.operators import measures, rain_effect
from pluvia.operators import model as m
from pluvia.plans.build import SourceBuild, _fingerprint, chain_sql
from pluvia.sources.lake import ensure_checkpoint_dir, lake_for
from pluvia.sources.layers import table_replace

PREDICTION_COLUMNS = (
    "store_id", "day", "rain_avg", "rain_max", "weekday", "month", "actual", "predicted", "channel_id", "is_test",
)
_FIT_CACHE: dict[tuple, tuple] = {}


def training_set(spark: SparkSession, root: str) -> DataFrame:
    """The model's training rows: lines per store, day and channel with that day's rain."""
    return m.training_set(SourceBuild(spark, root).fact_sales)


def model_features(spark: SparkSession, root: str) -> DataFrame:
    """Feature array and label per complete training row."""
    return m.model_features(training_set(spark, root))


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """About 80% training and 20% test rows by a seeded hash of each row's key."""
    return m.holdout_split(model_features(spark, root)).select("store_id", "day", "channel_id", "is_test")


_CONTENT_CACHE: dict[tuple, tuple] = {}


def _content_key(rows: DataFrame) -> tuple:
    """Order-independent checksum of the training rows: (count, sum of row hashes), one pass.

    Doubles are rounded to 9 decimals first: daily means summed in another
    partition order differ only in their last bits and count as equal.
    """
    cols = []
    for f in rows.schema.fields:
        t = f.dataType.simpleString()
        if t == "double":
            cols.append(F.round(f.name, 9))
        elif t == "array<double>":
            cols.append(F.transform(f.name, lambda x: F.round(x, 9)))
        else:
            cols.append(F.col(f.name))
    h = F.xxhash64(*cols)
    r = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(h.cast("decimal(38,0)")).alias("s")).first()
    return (r["n"], str(r["s"]))


def fit_and_score_rows(spark: SparkSession, fact: DataFrame, params: m.ForestParams = m.ForestParams()):
    """(model, rows with features, label and is_test) for a sales fact.

    The fact is read once and its training rows are checkpointed.  Fits are shared within a session: by the fact's input
    files, and by a checksum of the training rows, so a fact rebuilt from
    the layers with the same content reuses the forest.
    """
    key = (spark.sparkContext.applicationId, params, _fingerprint(fact))
    if key not in _FIT_CACHE:
        ensure_checkpoint_dir(spark)
        rows = m.holdout_split(m.model_features(m.training_set(fact))).checkpoint()
        content = (spark.sparkContext.applicationId, params, _content_key(rows))
        if content not in _CONTENT_CACHE:
            _CONTENT_CACHE[content] = (m.fit_forest(rows.where(~F.col("is_test")), params), rows)
        _FIT_CACHE[key] = _CONTENT_CACHE[content]
    return _FIT_CACHE[key]


def _scored_rows(spark: SparkSession, root: str, params: m.ForestParams = m.ForestParams()):
    return fit_and_score_rows(spark, SourceBuild(spark, root).fact_sales, params)


def score_all_rows(model, rows: DataFrame) -> DataFrame:
    """Prediction rows (training and test) in the Gold predictions layout."""
    rain = [F.get("features", F.lit(m.FEATURES.index(c))).alias(c) for c in ("rain_avg", "rain_max")]
    return m.predict(model, rows).select(
        "store_id", "day", *rain, F.dayofweek("day").alias("weekday"), F.month("day").alias("month"),
        F.col("label").alias("actual"), "predicted", "channel_id", "is_test",
    )


def held_out_metrics(model, rows: DataFrame) -> DataFrame:
    scored = m.predict(model, rows.where("is_test")).withColumnRenamed("label", "actual")
    return m.regression_metrics(scored)


def forest_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Gold predictions: the forest fitted on training rows scores every row; written to Gold."""
    model, rows = _scored_rows(spark, root)
    return table_replace(score_all_rows(model, rows), lake_for(spark, root).gold("predictions"))


def holdout_metrics(spark: SparkSession, root: str) -> DataFrame:
    """MAE and R² of the forest on the held-out rows."""
    model, rows = _scored_rows(spark, root)
    return held_out_metrics(model, rows)


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """The eight features ranked by the forest's impurity-based importance."""
    model, _ = _scored_rows(spark, root)
    return m.feature_importance(model, spark)


def prediction_totals_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Actual and predicted totals per store with the error of totals."""
    b = SourceBuild(spark, root)
    return measures.prediction_totals(forest_predictions(spark, root), b.dim_store, ["store_id"])


def prediction_error_total(spark: SparkSession, root: str) -> DataFrame:
    """Chain-wide actual and predicted totals with the error of totals."""
    b = SourceBuild(spark, root)
    return measures.prediction_totals(forest_predictions(spark, root), b.dim_store, [])


def rain_scenario_sales(spark: SparkSession, root: str) -> DataFrame:
    """What the forest expects each region to sell without rain, with the observed rain and with twice as much."""
    return rain_effect.rain_scenarios(*_scored_rows(spark, root))


def backtest_by_quarter(features: DataFrame, params: m.ForestParams = m.ForestParams()) -> DataFrame:
    """Forecast errors per calendar quarter of a forest that saw only the days before it.

    ``features`` are model features; the earliest quarter has nothing to learn from
    and is left out.  ``baseline_mae`` is the error of always predicting the mean
    training label.  A quarter's row depends on no later day.  Only the list of
    quarters, one forest and a row of results per quarter pass through the driver.
    """
    spark = features.sparkSession
    ensure_checkpoint_dir(spark)
    rows = features.withColumn("quarter_start", F.trunc("day", "quarter")).checkpoint()
    sizes = [(r["quarter_start"], r["n"]) for r in rows.groupBy("quarter_start").agg(F.count(F.lit(1)).alias("n")).orderBy("quarter_start").collect()]
    found = []
    for i, (quarter, _) in enumerate(sizes[1:], 1):
        n_before = sum(n for _, n in sizes[:i])
        train = rows.where(F.col("quarter_start") < F.lit(quarter))
        mean = train.agg(F.avg("label")).first()[0]
        test = rows.where(F.col("quarter_start") == F.lit(quarter))
        r = m.regression_metrics(m.predict(m.fit_forest(train, params), test), actual="label").first()
        baseline = test.agg(F.avg(F.abs(F.col("label") - F.lit(mean)))).first()[0]
        found.append((quarter, n_before, r["test_rows"], r["mae"], r["r2"], baseline))
    return spark.createDataFrame(found, "quarter_start date, train_rows bigint, test_rows bigint, mae double, r2 double, baseline_mae double")


def forest_time_backtest(spark: SparkSession, root: str) -> DataFrame:
    """The sales forest tested on each quarter after learning from all earlier days."""
    return backtest_by_quarter(model_features(spark, root))


def store_mean_baseline_metrics(spark: SparkSession, root: str) -> DataFrame:
    """A per-store mean baseline scored with the forest's metrics and totals (exact reference values)."""
    feats = m.holdout_split(model_features(spark, root))
    train = feats.where(~F.col("is_test"))
    per_store = train.groupBy("store_id").agg(F.avg("label").alias("_store_mean"))
    overall = train.agg(F.avg("label").alias("_all_mean")).withColumn("_k", F.lit(0))
    scored = (
        feats.join(per_store, "store_id", "left")
        .withColumn("_k", F.lit(0))
        .join(F.broadcast(overall), "_k")
        .select(
            F.col("label").alias("actual"), "is_test",
            F.coalesce("_store_mean", "_all_mean").alias("predicted"),
        )
    )
    err = F.col("actual").cast("double") - F.col("predicted")
    test = F.col("is_test")
    return scored.agg(
        F.count_if(test).alias("test_rows"),
        F.avg(F.when(test, F.abs(err))).alias("mae"),
        (F.lit(1.0) - F.try_divide(F.avg(F.when(test, err * err)), F.var_pop(F.when(test, F.col("actual").cast("double"))))).alias("r2"),
        F.sum("actual").alias("actual_total"),
        F.sum("predicted").alias("predicted_total"),
    ).withColumn("error_pct", m.error_of_totals(F.col("actual_total"), F.col("predicted_total")))


# Reference SQL (DuckDB) for the exactly stated model queries; used by the tests as an oracle.
_TRAINING = """
, training_set AS (
  SELECT store_id, day, region_id, size_id, channel_id, rain_avg, rain_max, line_count,
         CAST(dayofweek(day) + 1 AS INTEGER) AS weekday, CAST(month(day) AS INTEGER) AS month
  FROM (SELECT store_id, day, region_id, size_id, channel_id, rain_avg, rain_max, count(sale_id) AS line_count
        FROM fact_sales GROUP BY ALL)
  WHERE store_id IS NOT NULL AND day IS NOT NULL AND region_id IS NOT NULL AND size_id IS NOT NULL
    AND channel_id IS NOT NULL AND rain_avg IS NOT NULL AND rain_max IS NOT NULL),
model_features AS (
  SELECT store_id, day, channel_id,
         [CAST(store_id AS DOUBLE), CAST(region_id AS DOUBLE), CAST(size_id AS DOUBLE), CAST(channel_id AS DOUBLE),
          rain_avg, rain_max, CAST(weekday AS DOUBLE), CAST(month AS DOUBLE)] AS features,
         line_count AS label
  FROM training_set),
split AS (
  SELECT *, CAST(('0x' || substr(md5('42|' || store_id || '|' || strftime(day, '%Y-%m-%d') || '|' || channel_id), 1, 8))
                 AS UBIGINT) % 100 < 20 AS is_test
  FROM model_features)
"""

TRAINING_SET_SQL = chain_sql(_TRAINING + "SELECT * FROM training_set")

MODEL_FEATURES_SQL = chain_sql(_TRAINING + "SELECT * FROM model_features")

HOLDOUT_SPLIT_SQL = chain_sql(_TRAINING + "SELECT store_id, day, channel_id, is_test FROM split")

STORE_MEAN_BASELINE_METRICS_SQL = chain_sql(_TRAINING + """
, store_mean AS (SELECT store_id, avg(label) AS m FROM split WHERE NOT is_test GROUP BY store_id),
all_mean AS (SELECT avg(label) AS m FROM split WHERE NOT is_test),
scored AS (
  SELECT s.label AS actual, s.is_test, coalesce(sm.m, am.m) AS predicted
  FROM split s LEFT JOIN store_mean sm ON s.store_id = sm.store_id, all_mean am)
SELECT count_if(is_test) AS test_rows,
       avg(CASE WHEN is_test THEN abs(actual - predicted) END) AS mae,
       1 - avg(CASE WHEN is_test THEN (actual - predicted) ^ 2 END)
           / nullif(var_pop(CASE WHEN is_test THEN CAST(actual AS DOUBLE) END), 0) AS r2,
       CAST(sum(actual) AS BIGINT) AS actual_total, sum(predicted) AS predicted_total,
       coalesce(100.0 * abs(sum(actual) - sum(predicted)) / nullif(sum(actual), 0), 0) AS error_pct
FROM scored
""")
