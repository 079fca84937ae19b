"""WKT and WKB decoding and encoding, including malformed input."""

from __future__ import annotations

import json

import pytest

from pyspark.sql import functions as F

from geoweave.functions import geometry as G
from geoweave.sources import codec


def test_parse_wkt_kinds_and_dimensions():
    assert codec.parse_wkt("POINT (1 2)")[0] == 1
    k, z, m, parts = codec.parse_wkt("linestring m (0 0 0, 3 4 5)")
    assert (k, z, m) == (2, False, True)
    assert parts[0][0].shape == (2, 4)
    k, z, m, parts = codec.parse_wkt("  MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)), ((5 5, 6 5, 6 6, 5 5)))  ")
    assert k == 6 and len(parts) == 2
    k, _, _, parts = codec.parse_wkt("POLYGON EMPTY")
    assert k == 3 and parts == []


def test_parse_wkt_rejects_broken_text():
    # made-up broken inputs: cut mid-coordinate, unbalanced, unknown keyword
    for bad in ["LINESTRING (0 0, 1", "POLYGON ((0 0, 1 0, 1 1, 0 0)", "BLOB (1 2)", "POINT (1 x)"]:
        with pytest.raises(codec.MalformedGeometry):
            codec.parse_wkt(bad)
        assert codec._wkt_error(bad) == "malformed"


def test_wkt_wkb_round_trip(spark):
    texts = ["POINT (1.5 -2.25)", "LINESTRING M (0 0 1, 3 4 2)", "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 1 2, 2 2, 1 1))",
             "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)), ((5 5, 6 5, 6 6, 5 5)))", "MULTILINESTRING ((0 0, 1 1), (2 2, 3 3))",
             "MULTIPOINT ((0 0), (1 1))", "POLYGON EMPTY", None, "LINESTRING (0 0, 1"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, wkt string")
    g = df.withColumn("g", codec.from_wkt("wkt"))
    out = g.select("id", "wkt", codec.as_wkt("g").alias("w2"), codec.as_wkb("g").alias("b"))
    back = out.withColumn("g2", codec.from_wkb("b")).select("id", "wkt", "w2", codec.as_wkt("g2").alias("w3"))
    rows = {r["id"]: r for r in back.collect()}
    for i, t in enumerate(texts):
        r = rows[i]
        if t is None or t.endswith("(0 0, 1"):
            assert r["w2"] is None
        else:
            assert r["w2"] == r["w3"]
            assert codec.parse_wkt(r["w2"])[0] == codec.parse_wkt(t)[0]


def test_geojson_export(spark):
    df = spark.createDataFrame([("POLYGON ((0 0, 2 0, 2 2, 0 0))",)], "w string")
    js = df.select(codec.as_geojson(codec.from_wkt("w")).alias("j")).first()["j"]
    obj = json.loads(js)
    assert obj["type"] == "Polygon" and obj["coordinates"][0][1] == [2.0, 0.0]


def test_measures_after_decode(spark):
    df = spark.createDataFrame([("POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 1 2, 2 2, 2 1, 1 1))",)], "w string")
    r = df.select(G.area(codec.from_wkt("w")).alias("a"), G.perimeter(codec.from_wkt("w")).alias("p")).first()
    assert r["a"] == 15.0 and r["p"] == 20.0
