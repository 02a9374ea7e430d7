"""Column functions and document helpers on small rows built here (including odd ones)."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pluvia.functions.geo import haversine_km
from pluvia.functions.parse import coordinate_part, sanitize_name, strict_double, strict_int, strict_timestamp_ntz
from pluvia.sources import documents


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,expected",
    [(" 12 ", 12), ("-7", -7), ("+3", 3), ("12.0", None), ("12.5", None), ("S-12", None), ("", None),
     ("2147483648", None), ("2147483647", 2147483647), (None, None)],
)
def test_strict_int(spark, text, expected):
    assert _one(spark, strict_int(F.col("v")), text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [("3.20", 3.2), (" 0.00 ", 0.0), ("-4.33", -4.33), ("n/a", None), ("NaN", None), ("-", None), ("error", None),
     ("0,00", None), ("", None), ("Infinity", None), ("1e999", None), ("4.6d", None), (".5", 0.5)],
)
def test_strict_double(spark, text, expected):
    assert _one(spark, strict_double(F.col("v")), text) == expected


@pytest.mark.parametrize(
    "text,ok",
    [("2024-03-09 17:00:00", True), ("2024-02-30 10:00:00", False), ("2024/03/09 17:00:00", False),
     ("2024-03-09", False), ("2024-03-09 17:00:00.5", False), ("", False), ("2024-1-01 10:00:00", False),
     ("2024-01-01 24:00:00", False)],
)
def test_strict_timestamp(spark, text, ok):
    assert (_one(spark, strict_timestamp_ntz(F.col("v")), text) is not None) == ok


@pytest.mark.parametrize(
    "loc,lat,lon",
    [("4.6, -74.1", 4.6, -74.1), ("4.6,-74.1,2600", 4.6, -74.1), ("4.6;-74.1", None, None), ("4.6", 4.6, None),
     ("sin coordenadas", None, None), ("", None, None), (None, None, None), (" 4.6 ,  -74.1 ", 4.6, -74.1)],
)
def test_coordinates(spark, loc, lat, lon):
    assert _one(spark, coordinate_part(F.col("v"), 0), loc) == lat
    assert _one(spark, coordinate_part(F.col("v"), 1), loc) == lon


def _dist(spark, a, b):
    df = spark.createDataFrame([tuple(float(v) for v in (*a, *b))], "a double, b double, c double, d double")
    return df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]


def test_distance_known_values(spark):
    assert _dist(spark, (0, 0), (0, 0)) == 0
    assert abs(_dist(spark, (0, 0), (0, 1)) - 111.194927) < 1e-6
    assert abs(_dist(spark, (0, 179.5), (0, -179.5)) - 111.194927) < 1e-6
    assert abs(_dist(spark, (0, 0), (0, 180)) - 20015.086796) < 1e-6


@settings(max_examples=25, deadline=None)
@given(
    st.floats(-90, 90), st.floats(-180, 180), st.floats(-90, 90), st.floats(-180, 180),
)
def test_distance_is_symmetric_and_bounded(spark, a, b, c, d):
    x, y = _dist(spark, (a, b), (c, d)), _dist(spark, (c, d), (a, b))
    assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    assert 0 <= x <= math.pi * 6371.0 + 1e-6


def test_sanitize_names(spark):
    assert _one(spark, sanitize_name(F.col("v")), "id;Sensor_id;valor;fecha ") == "id_Sensor_id_valor_fecha"
    assert _one(spark, sanitize_name(F.col("v")), "a (b) = {c},\td") == "a _b_ _ _c___d"


def test_sanitize_columns_refuses_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`a;b` int, `a,b` int")
    with pytest.raises(ValueError):
        documents.sanitize_columns(df)
    assert documents.sanitize_columns(spark.createDataFrame([(1,)], "`x y;z` int")).columns == ["x y_z"]


def test_unpack_rules(spark):
    # documents made up for the test: reordered header, extra part, repeated header name, a note, a number
    docs = spark.createDataFrame(
        [
            ("d1", '{"_id": {"$oid": "d1"}, "id;Sensor_id;valor;fecha": "1;2;3.5;2024-01-01 01:00:00"}'),
            ("d2", '{"_id": {"$oid": "d2"}, "Sensor_id;id;fecha;valor": "2;1;2024-01-01 02:00:00;0.5"}'),
            ("d3", '{"_id": {"$oid": "d3"}, "id;Sensor_id;valor;fecha": "1;2;3.5;2024-01-01 01:00:00;extra"}'),
            ("d4", '{"_id": {"$oid": "d4"}, "id;id;valor;fecha;Sensor_id": "1;9;3.5;2024-01-01 01:00:00;4"}'),
            ("d5", '{"_id": {"$oid": "d5"}, "nota": "texto libre", "id;Sensor_id;valor;fecha": 13381}'),
            ("d1", '{"_id": {"$oid": "d1"}, "id;Sensor_id;valor;fecha": "1;2;3.5;2024-01-01 01:00:00"}'),
        ],
        "_id string, doc string",
    )
    rows = {(r.doc_id, r.field): r for r in documents.unpack_packed_fields(documents.document_fields(docs)).collect()}
    assert set(rows) == {("d1", "id;Sensor_id;valor;fecha"), ("d2", "Sensor_id;id;fecha;valor"),
                         ("d4", "id;id;valor;fecha;Sensor_id"), ("d5", "nota")}
    assert rows[("d2", "Sensor_id;id;fecha;valor")].value == "0.5"
    assert rows[("d4", "id;id;valor;fecha;Sensor_id")].id == "9"
    assert rows[("d5", "nota")].id is None


def test_document_export_reader(spark, scratch):
    path = f"{scratch}/export.jsonl"
    with open(path, "w") as fh:
        # made-up export lines for the test
        fh.write('{"_id": {"$oid": "65b1508e3e7b090f0000057f"}, "id;Sensor_id;valor;fecha": "1;2;0.5;2024-01-01 01:00:00"}\n')
        fh.write("\n")
        fh.write('{"_id": "plain-id", "nota": "x"}\n')
    got = {r["_id"] for r in documents.read_document_export(spark, path).collect()}
    assert got == {"65b1508e3e7b090f0000057f", "plain-id"}


def test_with_distance_and_top_rank(spark):
    from pluvia.functions.geo import with_distance
    from pluvia.operators.nearest import top_rank_per_group

    df = spark.createDataFrame(
        [(1, 0.0, 0.0, 0.0, 1.0, "a"), (1, 0.0, 0.0, 0.0, 1.0, "b"), (1, 0.0, 0.0, 0.0, 2.0, "c"), (2, 0.0, 0.0, None, 1.0, "d")],
        "g int, la double, lo double, lb double, lob double, tag string",
    )
    d = with_distance(df, "la", "lo", "lb", "lob")
    assert d.where("tag = 'd'").first()["distance_km"] is None
    ties = {r["tag"] for r in top_rank_per_group(d.where("g = 1"), ["g"], ["distance_km"], "all").collect()}
    assert ties == {"a", "b"}
    one = top_rank_per_group(d.where("g = 1"), ["g"], ["distance_km", "tag"], "first").collect()
    assert [r["tag"] for r in one] == ["a"]
