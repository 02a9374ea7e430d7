"""Joins that keep rows without a key apart."""

from __future__ import annotations

from pluvia.operators.joins import left_join_nonnull


def test_rows_without_a_key_are_spread(spark):
    left = spark.range(2000).selectExpr("CASE WHEN id < 10 THEN id END AS k", "id AS v")
    right = spark.range(5).selectExpr("id AS k", "id * 2 AS w")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = left_join_nonnull(left, right, ["k"])
        assert sorted((r.v, r.w) for r in joined.where("w IS NOT NULL").collect()) == [(i, 2 * i) for i in range(5)]
        assert joined.count() == 2000
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "hashpartitioning(k" in plan and "_null_salt" in plan.split("hashpartitioning(k", 1)[1].split(")", 1)[0]
