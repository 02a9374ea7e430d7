"""The store history over snapshots that change, drop and bring back stores."""

from __future__ import annotations

import datetime as dt

from pluvia.streaming import history

JAN, APR, JUL = (dt.date(2024, m, 1) for m in (1, 4, 7))


def stores(spark, rows):
    return spark.createDataFrame([(i, region, 1, staff, "1, 2") for i, region, staff in rows], "id long, region_id long, size_id long, employees long, location string")


def versions(spark, folder):
    return sorted((r.store_id, r.valid_from, r.valid_to, r.region_id, r.employees) for r in history.read_history(spark, folder).collect())


def test_versions_end_start_and_return(spark, scratch):
    first, second = stores(spark, [(1, 1, 5), (2, None, 5), (3, 1, 5)]), stores(spark, [(1, 1, 6), (2, None, 5)])
    history.apply_snapshot(first, JAN, scratch)
    history.apply_snapshot(second, APR, scratch)
    expected = [(1, JAN, APR, 1, 5), (1, APR, None, 1, 6), (2, JAN, None, None, 5), (3, JAN, APR, 1, 5)]
    assert versions(spark, scratch) == expected
    history.apply_snapshot(second, APR, scratch)
    assert versions(spark, scratch) == expected
    history.apply_snapshot(first, JUL, scratch)
    assert versions(spark, scratch) == sorted([
        (1, JAN, APR, 1, 5), (1, APR, JUL, 1, 6), (1, JUL, None, 1, 5), (2, JAN, None, None, 5), (3, JAN, APR, 1, 5), (3, JUL, None, 1, 5)], key=lambda v: v[:2])


def test_a_load_that_stopped_halfway_is_completed(spark, scratch, monkeypatch):
    history.apply_snapshot(stores(spark, [(1, 1, 5), (2, 1, 5)]), JAN, scratch)
    changed = stores(spark, [(1, 2, 5), (2, 1, 5)])

    def stop(*_):
        raise OSError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(history, "table_replace", stop)
        try:
            history.apply_snapshot(changed, APR, scratch)
        except OSError:
            pass
    assert versions(spark, scratch) == [(1, JAN, APR, 1, 5), (2, JAN, None, 1, 5)]
    history.apply_snapshot(changed, APR, scratch)
    assert versions(spark, scratch) == [(1, JAN, APR, 1, 5), (1, APR, None, 2, 5), (2, JAN, None, 1, 5)]


def test_lines_fall_into_the_version_of_their_day(spark, scratch):
    history.apply_snapshot(stores(spark, [(1, 1, 5), (2, 1, 5)]), JAN, scratch)
    history.apply_snapshot(stores(spark, [(1, 2, 5), (2, 1, 5)]), APR, scratch)
    days = [(1, dt.date(2023, 12, 31)), (1, JAN), (1, dt.date(2024, 3, 31)), (1, APR), (None, APR), (1, None)]
    found = history.lines_per_version(history.read_history(spark, scratch), spark.createDataFrame(days, "store_id long, day date"))
    assert {(r.store_id, r.valid_from): r.lines for r in found.collect()} == {(1, JAN): 2, (1, APR): 1, (2, JAN): 0}
