"""Sales model: exact parts against reference SQL, the forest against its laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pluvia.plans import model
from tests.conftest import data_dir
from tests.oracle import assert_matches

ROOT = "sf0.01"

EXACT = [
    (model.training_set, model.TRAINING_SET_SQL),
    (model.model_features, model.MODEL_FEATURES_SQL),
    (model.holdout_split, model.HOLDOUT_SPLIT_SQL),
    (model.store_mean_baseline_metrics, model.STORE_MEAN_BASELINE_METRICS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", EXACT, ids=[q.__name__ for q, _ in EXACT])
def test_exact_model_queries(spark, folder, query, sql):
    root = data_dir(folder)
    assert_matches(query(spark, root), sql, root)


def _mean_predictor_mae(spark, root):
    split = model.holdout_split(spark, root)
    feats = model.model_features(spark, root).join(split, ["store_id", "day", "channel_id"])
    mean_train = feats.where(~F.col("is_test")).agg(F.avg("label")).first()[0]
    return feats.where("is_test").agg(F.avg(F.abs(F.col("label") - F.lit(mean_train)))).first()[0]


def test_forest_predictions_laws(spark):
    root = data_dir(ROOT)
    p = model.forest_predictions(spark, root)
    assert p.columns == list(model.PREDICTION_COLUMNS)
    assert p.count() == model.model_features(spark, root).count()
    lo, hi = p.where(~F.col("is_test")).agg(F.min("actual"), F.max("actual")).first()
    bad = p.where(F.isnan("predicted") | (F.col("predicted") < lo) | (F.col("predicted") > hi)).count()
    assert bad == 0
    mae = p.where("is_test").agg(F.avg(F.abs(F.col("actual") - F.col("predicted")))).first()[0]
    assert mae < _mean_predictor_mae(spark, root)


def test_holdout_metrics_laws(spark):
    root = data_dir(ROOT)
    row = model.holdout_metrics(spark, root).first()
    assert row["test_rows"] == model.holdout_split(spark, root).where("is_test").count()
    assert row["mae"] >= 0 and row["r2"] <= 1
    assert row["mae"] < _mean_predictor_mae(spark, root)


def test_feature_importance_laws(spark):
    rows = model.feature_importance(spark, data_dir(ROOT)).orderBy("rank").collect()
    assert sorted(r["feature"] for r in rows) == sorted(model.m.FEATURES)
    assert all(r["importance"] >= 0 for r in rows)
    assert abs(sum(r["importance"] for r in rows) - 1.0) < 1e-9
    assert [r["rank"] for r in rows] == list(range(1, 9))
    imps = [r["importance"] for r in rows]
    assert imps == sorted(imps, reverse=True)


def test_prediction_totals(spark):
    root = data_dir(ROOT)
    total = model.prediction_error_total(spark, root).first()
    assert total["actual_total"] == model.model_features(spark, root).agg(F.sum("label")).first()[0]
    by_store = model.prediction_totals_by_store(spark, root)
    agg = by_store.agg(F.sum("actual_total"), F.sum("predicted_total")).first()
    assert agg[0] == total["actual_total"]
    assert abs(agg[1] - total["predicted_total"]) < 1e-6
    expected = 100 * abs(total["actual_total"] - total["predicted_total"]) / total["actual_total"]
    assert abs(total["error_pct"] - expected) < 1e-9


def test_rain_scenarios_laws(spark):
    root = data_dir(ROOT)
    found = {(r.region_id, r.scenario): r for r in model.rain_scenario_sales(spark, root).collect()}
    observed = model.training_set(spark, root).select("store_id", "day", "channel_id", "region_id").join(
        model.forest_predictions(spark, root), ["store_id", "day", "channel_id"]
    ).groupBy("region_id").agg(F.sum("predicted").alias("total"), F.count(F.lit(1)).alias("n")).collect()
    assert len(found) == 3 * len(observed)
    for r in observed:
        base = found[r.region_id, "observed"]
        assert base.predicted_total == pytest.approx(r.total) and base.change_pct == 0
        for s in ("dry", "double"):
            row = found[r.region_id, s]
            assert row.rows == base.rows == r.n
            assert row.change_pct == pytest.approx(100 * (row.predicted_total / base.predicted_total - 1), abs=1e-9)


def test_backtest_learns_from_earlier_days_only(spark):
    """Labels follow the store; those of the last quarter are then changed."""
    days = [f"2024-{month:02d}-{day:02d}" for month in (2, 5, 8) for day in range(1, 21)]
    rows = [(s, d, 1, [float(s), 1.0, 1.0, 1.0, float(i % 3), 0.0, 1.0, 1.0], 10 * s) for i, d in enumerate(days) for s in (1, 2, 3)]
    features = spark.createDataFrame(rows, "store_id bigint, day string, channel_id bigint, features array<double>, label bigint")
    features = features.withColumn("day", F.to_date("day"))
    params = model.m.ForestParams(num_trees=5)
    first = model.backtest_by_quarter(features, params).orderBy("quarter_start").collect()
    assert [(str(r.quarter_start), r.train_rows, r.test_rows) for r in first] == [("2024-04-01", 60, 60), ("2024-07-01", 120, 60)]
    assert all(r.mae < 1 and r.r2 > 0.9 and r.baseline_mae == pytest.approx(20 / 3) for r in first)
    late = F.col("day") >= "2024-07-01"
    second = model.backtest_by_quarter(features.withColumn("label", F.when(late, 7).otherwise(F.col("label"))), params)
    second = second.orderBy("quarter_start").collect()
    assert second[0] == first[0] and second[1].r2 is None and second[1].mae != first[1].mae
    assert model.backtest_by_quarter(features.limit(0), params).count() == 0


def test_forest_adds_up_rows_that_no_split_tells_apart(spark):
    """Labels follow the store and whether it rains; ten times the days give no more groups, and no row is lost."""
    def rows(copies):
        day = F.col("id").cast("int")
        store, rain = (F.col("id") % 40 + 1).cast("double"), F.when(F.col("id") % 3 == 0, 0.0).otherwise(1.0 + F.col("id") % 7)
        values = [store, *[F.lit(1.0)] * 3, rain, rain, *[F.lit(1.0)] * 2]
        return spark.range(840 * copies).select(
            store.cast("bigint").alias("store_id"), F.date_add(F.lit("2000-01-01"), day).alias("day"), F.lit(1).cast("bigint").alias("channel_id"),
            F.array(*values).alias("features"), (F.when(store > 20, 10).otherwise(2) + F.when(rain > 0, 0).otherwise(4)).alias("label"),
        )

    forest_params = model.m.ForestParams(num_trees=5)
    limits = model.m.range_limits(rows(1), forest_params.max_bins)
    assert [bool(x) for x in limits] == [True] + [False] * 7  # only stores have more values than ranges
    few, many = (model.m.sum_alike(rows(n), limits).cache() for n in (1, 10))
    assert few.count() == many.count() <= 32 * 8
    assert many.agg(F.sum("weight"), F.sum(F.col("weight") * F.col("label"))).first() == rows(10).agg(F.count("label").cast("double"), F.sum("label").cast("double")).first()
    assert many.rdd.getNumPartitions() == model.m.SUMMED_PARTITIONS
    for forest in (model.m.fit_forest(rows(10), forest_params, single_rows=100), model.m.fit_forest(rows(10), forest_params)):
        assert model.m.predict(forest, rows(1)).where(F.abs(F.col("predicted") - F.col("label")) > 0.5).count() == 0
