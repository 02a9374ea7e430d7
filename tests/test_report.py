"""Report queries equal their DuckDB reference SQL on sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pluvia.operators.slicing import Request
from pluvia.plans import report
from pluvia.sources.lake import lake_for
from pluvia.sources.layers import table_scan
from tests.conftest import data_dir
from tests.oracle import assert_matches, canon_rows, duck, duck_rows

CASES = [
    (report.rain_vs_sales_by_region, report.RAIN_VS_SALES_BY_REGION_SQL),
    (report.channel_mix_by_region, report.CHANNEL_MIX_BY_REGION_SQL),
    (report.region_month_panel, report.REGION_MONTH_PANEL_SQL),
    (report.star_slice_product_region, report.STAR_SLICE_PRODUCT_REGION_SQL),
    (report.top_products, report.TOP_PRODUCTS_SQL),
    (report.weekday_pattern, report.WEEKDAY_PATTERN_SQL),
    (report.sales_count_by_store, report.SALES_COUNT_BY_STORE_SQL),
    (report.sales_by_weekday, report.SALES_BY_WEEKDAY_SQL),
    (report.sales_by_day, report.SALES_BY_DAY_SQL),
    (report.sales_by_month, report.SALES_BY_MONTH_SQL),
    (report.rain_intensity_sales, report.RAIN_INTENSITY_SALES_SQL),
    (report.rain_lag_sales, report.RAIN_LAG_SALES_SQL),
    (report.store_day_rain_elasticity, report.STORE_DAY_RAIN_ELASTICITY_SQL),
    (report.star_requests, report.STAR_REQUESTS_SQL),
    (report.rain_effect_significance, report.RAIN_EFFECT_SIGNIFICANCE_SQL),
    (report.rain_mix_shift, report.RAIN_MIX_SHIFT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_report_query_matches_sql(spark, folder, query, sql):
    root = data_dir(folder)
    assert_matches(query(spark, root), sql, root)


def test_requests_derive_predictions_and_calendar_from_the_written_fact(spark, tmp_path):
    """The sales fact is expensive to build, so it is written once and the answers read nothing but Gold and lookups."""
    before = spark.conf.get("pluvia.lake.dir", None)
    spark.conf.set("pluvia.lake.dir", str(tmp_path))
    try:
        root = data_dir("odd")
        answers = report.star_requests(spark, root)
        fact = table_scan(spark, lake_for(spark, root).gold("fact_sales"))
    finally:
        spark.conf.unset("pluvia.lake.dir") if before is None else spark.conf.set("pluvia.lake.dir", before)
    assert fact.count() == answers.where("request_id = 1").agg(F.sum("value")).first()[0]
    assert not [f for f in answers.inputFiles() if "reading_docs" in f or "ticket_lines" in f]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cube_matches_sql(spark, folder):
    """Values are compared row by row: many means end in an exact 5, which rounded texts would split."""
    root = data_dir(folder)
    cube = report.sales_cube(spark, root)
    columns, rows = duck_rows(duck(root), report.SALES_CUBE_SQL)
    got, want = ({tuple(r[:6]): tuple(r[6:]) for r in found} for found in (cube.collect(), rows))
    assert cube.columns == columns and len(got) == len(rows) == cube.count() and got.keys() == want.keys()
    for key, values in want.items():
        assert [v is None for v in got[key]] == [v is None for v in values], key
        assert [v for v in got[key] if v is not None] == pytest.approx([v for v in values if v is not None], rel=1e-9), key


def test_every_cube_row_equals_its_slice(spark):
    """One request per subset of two attributes and the total gives the rows of the cube."""
    root = data_dir("odd")
    subsets = [(), ("quarter",), ("region_name", "product_name"), ("weekday", "channel_name")]
    requests = [Request(i, "mean_rain", by) for i, by in enumerate(subsets)]
    cube = report.sales_cube(spark, root)
    slices = canon_rows([tuple(r) for r in report.star_requests(spark, root, requests).select("request_id", "member_1", "member_2", "value").collect()])
    wanted = []
    for i, by in enumerate(subsets):
        for r in cube.where(cube.sliced_by == ",".join(by)).collect():
            wanted.append((i, *([str(r[a]) if r[a] is not None else None for a in by] + [None, None])[:2], r.mean_rain))
    assert slices == canon_rows(wanted)
