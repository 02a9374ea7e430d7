"""The grid nearest-sensor search equals brute force over every pair, on points built here."""

from __future__ import annotations

import math
import random

import pytest

from pluvia.operators.enrich import nearest_sensor, nearest_sensor_all_ties

R = 6371.0


def _hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = math.sin(math.radians(b[0] - a[0]) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    h = min(max(h, 0.0), 1.0)
    return 2 * R * math.atan2(math.sqrt(h), math.sqrt(1 - h))


def _points(seed):
    rnd = random.Random(seed)
    stores, sensors = [], []
    for i in range(60):
        kind = i % 6
        if kind == 0:
            lat, lon = rnd.uniform(-90, 90), rnd.uniform(-180, 180)
        elif kind == 1:
            lat, lon = rnd.uniform(85, 90), rnd.uniform(-180, 180)
        elif kind == 2:
            lat, lon = rnd.uniform(-5, 5), rnd.choice([-1, 1]) * rnd.uniform(178, 180)
        elif kind == 3:
            lat, lon = 4.5 + rnd.uniform(-0.5, 0.5), -74 + rnd.uniform(-0.5, 0.5)
        elif kind == 4:
            lat, lon = rnd.uniform(90, 100), rnd.uniform(170, 200)
        else:
            lat, lon = rnd.uniform(-89.9, -80), rnd.uniform(-180, 180)
        stores.append((i + 1, f"{lat}, {lon}", lat, lon, 1))
    for j in range(25):
        lat, lon = (4.5 + rnd.uniform(-0.5, 0.5), -74 + rnd.uniform(-0.5, 0.5)) if j % 2 else (rnd.uniform(-90, 90), rnd.uniform(-180, 180))
        sensors.append((f"doc{j:03d}", j + 1, f"s{j}", f"{lat}, {lon}", 1, lat, lon))
    # an exact tie: two sensors at the same point, and one sensor id registered twice
    sensors.append(("doc900", 900, "twin-a", "4.5, -74.0", 1, 4.5, -74.0))
    sensors.append(("doc901", 901, "twin-b", "4.5, -74.0", 1, 4.5, -74.0))
    sensors.append(("doc902", 900, "twin-a moved", "4.5, -74.0", 1, 4.5, -74.0))
    stores.append((999, "4.5, -74.0", 4.5, -74.0, 1))
    return stores, sensors


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_grid_search_equals_brute_force(spark, seed):
    stores, sensors = _points(seed)
    sdf = spark.createDataFrame(stores, "id bigint, location string, lat double, lon double, region_id bigint")
    sdf = sdf.selectExpr("id", "region_id", "CAST(NULL AS BIGINT) AS size_id", "CAST(NULL AS BIGINT) AS employees", "location", "lat", "lon")
    cdf = spark.createDataFrame(sensors, "doc_id string, id bigint, name string, location string, region_id bigint, lat double, lon double")
    ties = {(r.store_id, r.sensor_id) for r in nearest_sensor_all_ties(sdf, cdf).collect()}
    first = {r.store_id: (r.sensor_id, r.sensor_name) for r in nearest_sensor(sdf, cdf).collect()}
    want_ties, want_first = set(), {}
    for s in stores:
        d = [(_hav((s[2], s[3]), (c[5], c[6])), c[1], c[0], c[2]) for c in sensors]
        best = min(x[0] for x in d)
        near = sorted((x[1], x[2], x[3]) for x in d if x[0] <= best + 1e-9)
        want_ties |= {(s[0], sid) for sid, _, _ in near}
        want_first[s[0]] = (near[0][0], near[0][2])
    assert ties == want_ties
    assert first == want_first
    assert first[999] == (900, "twin-a")


def test_nearest_others_equal_brute_force(spark):
    from pluvia.operators.nearest import nearest_others

    rng = random.Random(5)
    spots = [(rng.uniform(-3, 3), rng.uniform(-3, 3)) for _ in range(40)] + [(80.0, 179.9), (80.0, -179.9), (-60.0, 10.0), (1.0, 1.0), (1.0, 1.0)]
    rows = [(f"d{i}", i % 38, lat, lon) for i, (lat, lon) in enumerate(spots)]
    found = nearest_others(spark.createDataFrame(rows, "sensor_doc_id string, sensor_id long, s_lat double, s_lon double"), 3).collect()

    def km(a, b):
        p, q = math.radians(a[2]), math.radians(b[2])
        h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[3] - a[3]) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))

    expected = set()
    for i in range(38):
        near = {}
        for a in rows:
            for b in rows:
                if a[1] == i != b[1]:
                    near[b[1]] = min(near.get(b[1], 1e9), round(km(a, b), 8))
        expected |= {(i, j) for _, j in sorted((d, j) for j, d in near.items())[:3]}
    assert {(r.sensor_id, r.neighbour_id) for r in found} == expected
    assert len(found) == len(expected)
