"""Layer writers, catalog publishing and the measure helpers that guard their inputs."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F
from pluvia.sources.layers import SchemaMismatchError, publish_tables, row_count_audit, table_overwrite, table_replace, table_scan


def test_overwrite_keeps_schema_and_refuses_changes(spark, scratch):
    path = f"{scratch}/t"
    table_replace(spark.createDataFrame([(1, "a"), (1, "a")], "k bigint, v string"), path)
    back = table_overwrite(spark.createDataFrame([(2, None), (3, "c")], "k bigint, v string"), path)
    assert sorted(map(tuple, back.collect()), key=repr) == [(2, None), (3, "c")]
    with pytest.raises(SchemaMismatchError):
        table_overwrite(spark.createDataFrame([(1,)], "k int"), path)
    assert back.count() == 2


def test_replace_changes_schema(spark, scratch):
    path = f"{scratch}/t"
    table_replace(spark.createDataFrame([(1, "a")], "k bigint, v string"), path)
    back = table_replace(spark.createDataFrame([(1.5,), (1.5,)], "x double"), path)
    assert back.columns == ["x"] and back.count() == 2


def test_publish_twice_leaves_one_entry(spark, scratch):
    path = f"{scratch}/t"
    table_replace(spark.createDataFrame([(1,), (2,)], "k bigint"), path)
    publish_tables(spark, {"pluvia_test_published": path}).collect()
    rows = publish_tables(spark, {"pluvia_test_published": path}).collect()
    assert rows[0]["rows"] == 2
    assert [t.name for t in spark.catalog.listTables() if t.name == "pluvia_test_published"] == ["pluvia_test_published"]


def test_earlier_results_and_published_tables_survive_a_rewrite(spark, scratch):
    path = f"{scratch}/t"
    first = table_replace(spark.createDataFrame([(1,), (2,)], "k bigint"), path)
    publish_tables(spark, {"pluvia_test_kept": path}).collect()
    second = table_replace(spark.createDataFrame([(3,)], "k bigint"), path)
    assert first.count() == 2 and second.count() == 1 and spark.table("pluvia_test_kept").count() == 2


def test_a_failed_write_keeps_the_old_rows(spark, scratch):
    path = f"{scratch}/t"
    table_replace(spark.createDataFrame([(1,)], "k bigint"), path)
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table_replace(spark.range(3).select(F.raise_error(F.lit("stop")).cast("bigint").alias("k")), path)
    assert [r.k for r in table_scan(spark, path).collect()] == [1]


def test_an_earlier_managed_table_is_renamed(spark, scratch):
    path, name = f"{scratch}/t", f"pluvia_managed_{uuid.uuid4().hex[:8]}"
    spark.createDataFrame([(7,)], "k bigint").write.saveAsTable(name)
    table_replace(spark.createDataFrame([(1,), (2,)], "k bigint"), path)
    assert publish_tables(spark, {name: path}).first()["rows"] == 2
    kept = [t.name for t in spark.catalog.listTables() if t.name.startswith(f"{name}_replaced_")]
    assert len(kept) == 1 and spark.table(kept[0]).first()["k"] == 7


def test_audit_reports_unreadable_tables(spark, scratch):
    path = f"{scratch}/t"
    table_replace(spark.createDataFrame([(1,)], "k bigint"), path)
    rows = {r["table_name"]: (r["rows"], r["status"]) for r in row_count_audit(spark, {"a": path, "b": f"{scratch}/missing"}).collect()}
    assert rows == {"a": (1, "ok"), "b": (None, "error")}
