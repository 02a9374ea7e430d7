"""Where layer tables go: the session decides, and each source folder gets its own lake."""

from __future__ import annotations

import pytest

from pluvia.sources.lake import LAKE_DIR_CONF, Lake, lake_for, shared_dir


def test_lake_location_follows_the_session(spark, scratch):
    base = shared_dir(spark)
    a = lake_for(spark, "/data/one/sf1")
    b = lake_for(spark, "/data/two/sf1")
    assert a.root.startswith(base) and b.root.startswith(base)
    assert a.root != b.root
    spark.conf.set(LAKE_DIR_CONF, scratch)
    try:
        assert lake_for(spark, "/data/one/sf1").root.startswith(scratch)
    finally:
        spark.conf.unset(LAKE_DIR_CONF)


def test_layer_paths():
    lake = Lake("/shared/lake/x")
    assert lake.bronze("receipts") == "/shared/lake/x/bronze/receipts"
    assert lake.gold("fact_sales") == "/shared/lake/x/gold/fact_sales"
    assert lake.state("ingest") == "/shared/lake/x/_state/ingest"
    with pytest.raises(ValueError):
        lake.path("platinum", "t")
