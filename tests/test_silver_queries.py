"""Reading, place, sales and star-schema queries equal their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from pluvia.plans import sales, star
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_line_fact_has_the_rows_of_the_full_fact(spark, folder):
    from pluvia.operators.star import LINE_FACT_COLUMNS
    from pluvia.plans.build import SourceBuild

    b = SourceBuild(spark, data_dir(folder))
    full = b.fact_sales.select(*LINE_FACT_COLUMNS)
    lean = b.fact_lines
    assert full.exceptAll(lean).count() == 0 and lean.exceptAll(full).count() == 0


def test_repeated_rows_are_counted_in_tasks_of_a_bounded_size(spark):
    """More rows mean more tasks, not larger ones; equal rows with NULLs still meet."""
    n = 20_000
    rows = spark.range(n).selectExpr("IF(id < 3, NULL, id) AS a", "id div n AS b".replace("n", str(n)))
    found = sales.repeated_rows(rows, task_rows=500)
    assert found.rdd.getNumPartitions() == n // 500
    assert [tuple(r) for r in found.collect()] == [(None, 0, 3)]
