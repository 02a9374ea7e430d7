"""The layer jobs from sources to Gold, on small copies of the source tables that a test may break."""

from __future__ import annotations

import json
import os
import shutil

import pytest

from pluvia.plans import lakehouse, model, readings
from pluvia.sources.lake import Lake
from pluvia.sources.layers import table_scan
from pluvia.sources.tables import SOURCE_TABLES, source_path
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def sources(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("sources"))
    for name in SOURCE_TABLES:
        shutil.copyfile(source_path(data_dir("sf0.001"), name), os.path.join(folder, f"{name}.parquet"))
    return folder


# Documents made up for the test: a repeated one, one without most fields, one with accents and a note.
READINGS = [
    {"_id": {"$oid": "a1"}, "id;Sensor_id;valor;fecha": "1;4;0.50;2024-03-09 17:00:00"},
    {"_id": {"$oid": "a1"}, "id;Sensor_id;valor;fecha": "1;4;0.50;2024-03-09 17:00:00"},
    {"_id": "a2", "fecha;id": " mañana ;2", "nota": "x" * 5000},
]
SENSORS = [{"_id": {"$oid": "s1"}, "id": 4, "name": "Río", "location": "1.5, -70", "region_id": 2}, {"_id": {"$oid": "s2"}, "name": "solo"}]


def _export(folder, name, docs, end=""):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n\n".join(json.dumps(d, ensure_ascii=False) for d in docs) + "\n" + end)
    return path


def test_exports_are_loaded_one_by_one(spark, scratch):
    lake = Lake(f"{scratch}/lake")
    sensors, docs = _export(scratch, "sensors.json", SENSORS), _export(scratch, "readings.json", READINGS)
    assert [tuple(r) for r in lakehouse.document_export_ingest(spark, sensors, docs, lake).collect()] == [("sensor_sites", 2, "ok"), ("readings", 3, "ok")]
    sites = table_scan(spark, lake.bronze("sensor_sites"))
    assert sites.columns == ["id", "name", "location", "region_id"]
    assert {tuple(r) for r in sites.collect()} == {(4, "Río", "1.5, -70", 2), (None, "solo", None, None)}
    rows = {(r.doc_id, r.field): tuple(r)[2:] for r in table_scan(spark, lake.bronze("readings")).collect()}
    assert rows == {
        ("a1", "id;Sensor_id;valor;fecha"): ("1", "4", "0.50", "2024-03-09 17:00:00"),
        ("a2", "fecha;id"): ("2", None, None, " mañana "),
        ("a2", "nota"): (None, None, None, None),
    }
    cut_off = _export(scratch, "cut-off.json", READINGS[:1], end='{"_id": {"$oid": "a9"}, "id;Sen')
    status = lakehouse.document_export_ingest(spark, _export(scratch, "more.json", SENSORS[:1]), cut_off, lake).collect()
    assert [tuple(r) for r in status] == [("sensor_sites", 1, "ok"), ("readings", None, "error")]
    assert table_scan(spark, lake.bronze("readings")).count() == 3
