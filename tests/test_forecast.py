"""The sales forecast learns from earlier days only and beats repeating the last four weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pluvia.operators.forecast import forecast_lines
from pluvia.plans import sales
from pluvia.plans.build import SourceBuild
from tests.conftest import data_dir

FIRST = dt.date(2024, 12, 4)


def test_error_is_below_that_of_the_same_weekday_before(spark):
    found = sales.sales_forecast(spark, data_dir("sf0.01")).toPandas()
    assert (found.forecast >= 0).all() and found.forecast.notna().all() and not found.duplicated(["store_id", "day"]).any()
    assert ((found.forecast - found.actual) ** 2).mean() < ((found.naive - found.actual) ** 2).mean()


def test_later_sales_change_no_forecast(spark):
    lines = SourceBuild(spark, data_dir("sf0.001")).sale_lines.select("store_id", "day")
    later = F.coalesce(F.col("day") >= F.lit(FIRST), F.lit(False))
    whole, cut = (forecast_lines(x, FIRST).select("store_id", "day", F.round("forecast", 9)) for x in (lines, lines.where(~later)))
    assert whole.count() == cut.count() > 0 and whole.exceptAll(cut).isEmpty()


def test_counts_of_one_store_and_no_lines(spark):
    rows = [(7, FIRST - dt.timedelta(days=d)) for d in (1, 28, 28, 300)] + [(7, FIRST), (8, FIRST), (None, FIRST), (7, None)]
    lines = spark.createDataFrame(rows, "store_id long, day date")
    found = {r.day: r for r in forecast_lines(lines, FIRST).collect()}
    assert len(found) == 28 and {r.store_id for r in found.values()} == {7}
    assert (found[FIRST].actual, found[FIRST].naive) == (1, 2) and sum(r.actual + r.naive for r in found.values()) == 4
    assert forecast_lines(lines.limit(0), FIRST).isEmpty()
