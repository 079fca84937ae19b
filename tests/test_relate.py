"""Relations of shapes of all kinds: matrices worked out by hand, and predicates through the join."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from geoweave.functions import geometry as G
from geoweave.layer import tag
from geoweave.operators import spatial as S
from geoweave.operators import topology as TP
from geoweave.operators.relate import holds, relate
from geoweave.sources.codec import from_wkt

SQUARE = "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0))"
RING = "POLYGON ((0 0, 9 0, 9 9, 0 9, 0 0), (3 3, 6 3, 6 6, 3 6, 3 3))"
LARGE = "POLYGON ((0 0, 500000 0, 500000 500000, 0 500000, 0 0))"
LARGE_RING = "POLYGON ((0 0, 500000 0, 500000 500000, 0 500000, 0 0), (100 100, 200 100, 200 200, 100 200, 100 100))"

MATRICES = [
    (SQUARE, SQUARE, "2FFF1FFF2"),
    (SQUARE, "POLYGON ((2 2, 6 2, 6 6, 2 6, 2 2))", "212101212"),
    (SQUARE, "POLYGON ((4 0, 8 0, 8 4, 4 4, 4 0))", "FF2F11212"),
    (SQUARE, "POLYGON ((4 4, 8 4, 8 8, 4 8, 4 4))", "FF2F01212"),
    (SQUARE, "POLYGON ((1 1, 2 1, 2 2, 1 2, 1 1))", "212FF1FF2"),
    (SQUARE, "POLYGON ((0 0, 2 0, 2 2, 0 2, 0 0))", "212F11FF2"),
    (SQUARE, "POLYGON ((7 7, 8 7, 8 8, 7 7))", "FF2FF1212"),
    (RING, "POLYGON ((4 4, 5 4, 5 5, 4 5, 4 4))", "FF2FF1212"),
    (RING, "POLYGON ((3 3, 6 3, 6 6, 3 6, 3 3))", "FF2F112F2"),
    ("LINESTRING (1 1, 3 3)", SQUARE, "1FF0FF212"),
    ("LINESTRING (2 2, 6 2)", SQUARE, "1010F0212"),
    ("LINESTRING (0 0, 4 0)", SQUARE, "F1FF0F212"),
    ("LINESTRING (-1 5, 1 3, 5 3)", SQUARE, "101FF0212"),
    ("LINESTRING (0 0, 2 2)", "LINESTRING (0 2, 2 0)", "0F1FF0102"),
    ("LINESTRING (0 0, 2 0)", "LINESTRING (2 0, 3 1)", "FF1F00102"),
    ("LINESTRING (0 0, 2 0)", "LINESTRING (1 0, 3 0)", "1010F0102"),
    ("LINESTRING (0 0, 3 0)", "LINESTRING (1 0, 2 0)", "101FF0FF2"),
    ("POINT (2 2)", SQUARE, "0FFFFF212"),
    ("POINT (4 2)", SQUARE, "F0FFFF212"),
    ("MULTIPOINT (2 2, 4 2, 9 9)", SQUARE, "000FFF212"),
    ("POINT (1 0)", "LINESTRING (0 0, 2 0)", "0FFFFF102"),
    ("POINT (0 0)", "LINESTRING (0 0, 2 0)", "F0FFFF102"),
    ("MULTIPOINT (0 0, 1 1)", "MULTIPOINT (1 1, 0 0)", "0FFFFFFF2"),
    ("MULTIPOINT (0 0, 1 1)", "POINT (1 1)", "0F0FFFFF2"),
]


def _pairs(spark, rows):
    df = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "k int, a string, b string")
    return df.withColumns({"a": from_wkt("a"), "b": from_wkt("b")})


def test_matrices_both_ways(spark):
    got = _pairs(spark, [r[:2] for r in MATRICES]).select("k", relate(F.col("a"), F.col("b")).alias("ab"), relate(F.col("b"), F.col("a")).alias("ba"))
    for r in got.collect():
        a, b, want = MATRICES[r.k]
        assert r.ab == want, (a, b, r.ab)
        assert r.ba == "".join(want[3 * j + i] for i in range(3) for j in range(3)), (b, a)


@pytest.mark.parametrize(("a", "b", "true", "false"), [
    ("POLYGON ((9 9, 14 9, 14 14, 9 14, 9 9))", LARGE, "intersects within covered_by within_properly", "touches overlaps equals disjoint"),
    ("POLYGON ((110 110, 115 110, 115 115, 110 115, 110 110))", LARGE_RING, "disjoint", "intersects covered_by within touches"),
    ("POLYGON ((10 -0.005, 20 -0.005, 20 10, 10 10, 10 -0.005))", LARGE, "intersects overlaps", "covered_by within touches"),
    ("LINESTRING (0 0, 2 2)", "LINESTRING (0 2, 2 0)", "crosses intersects", "touches overlaps within"),
    ("LINESTRING (0 0, 2 0)", "LINESTRING (1 0, 3 0)", "overlaps intersects", "crosses touches"),
    ("LINESTRING (2 2, 6 2)", SQUARE, "crosses", "within overlaps"),
    ("LINESTRING (0 0, 4 0)", SQUARE, "covered_by touches", "within crosses"),
    ("POINT (1 1)", "POINT (1 1)", "equals within contains", "touches overlaps disjoint"),
])
def test_predicates(spark, a, b, true, false):
    names = true.split() + false.split()
    row = _pairs(spark, [(a, b)]).select(relate(F.col("a"), F.col("b")).alias("m")).select(*[holds(F.col("m"), n).alias(n) for n in names]).first()
    assert {n for n in names if row[n]} == set(true.split())


def test_null_and_empty_shapes_have_no_relation(spark):
    got = _pairs(spark, [(None, SQUARE), (SQUARE, "POLYGON EMPTY")]).select(relate(F.col("a"), F.col("b")).alias("m"))
    assert [r.m for r in got.collect()] == [None, None]


def test_joins_take_all_kinds(spark):
    def layer(rows):
        df = spark.createDataFrame(rows, "gid string, w string").withColumn("geom", from_wkt("w")).drop("w")
        return tag(df, "geom", "EPSG:3857")

    x = layer([("line", "LINESTRING (1 1, 3 3)"), ("points", "MULTIPOINT (1 1, 2 2)"), ("point", "POINT (3 1)"), ("across", "LINESTRING (1 3, 9 3)")])
    y = layer([("square", SQUARE), ("diagonal", "LINESTRING (0 4, 4 0)")])

    def pairs(a, b, predicate):
        return {(r.id_x, r.id_y) for r in S.predicate_pairs(a, b, predicate, "gid", "gid").collect()}

    inside = {("line", "square"), ("points", "square"), ("point", "square"), ("point", "diagonal")}
    assert pairs(x, y, "within") == inside
    assert pairs(y, x, "contains") == {(b, a) for a, b in inside}
    assert pairs(x, y, "crosses") == {("line", "diagonal"), ("across", "square"), ("points", "diagonal")}
    assert pairs(x, y, "touches") == {("across", "diagonal")}


@pytest.mark.parametrize(("wkt", "area", "parts"), [
    ("MULTIPOLYGON (((0 0, 2 0, 2 2, 0 2, 0 0)), ((2 0, 4 0, 4 2, 2 2, 2 0)))", 8, 1),  # parts share an edge
    ("POLYGON ((0 0, 6 0, 6 6, 0 6, 0 0), (0 2, 2 2, 2 4, 0 4, 0 2))", 32, 1),  # the hole lies on the shell
    ("POLYGON ((0 0, 6 0, 6 6, 0 6, 0 0), (3 0, 4 3, 3 6, 2 3, 3 0))", 30, 2),  # the hole cuts the interior in two
])
def test_shared_edges_and_cut_interiors_are_invalid_and_repaired(spark, wkt, area, parts):
    g = F.col("geom")
    df = spark.createDataFrame([(wkt,)], "w string").select(from_wkt("w").alias("geom"))
    row = df.select(TP.is_valid(g).alias("before"), TP.make_valid(g).alias("geom")).select("before", TP.is_valid(g).alias("after"), G.area(g).alias("area"), F.size(g["parts"]).alias("n")).first()
    assert (row.before, row.after, row.n) == (False, True, parts)
    assert row.area == pytest.approx(area)


@pytest.mark.parametrize("wkt", [
    "MULTIPOLYGON (((0 0, 2 0, 2 2, 0 2, 0 0)), ((2 2, 4 2, 4 4, 2 4, 2 2)))",
    "POLYGON ((0 0, 6 0, 6 6, 0 6, 0 0), (0 0, 2 1, 1 2, 0 0), (3 3, 4 3, 4 4, 3 3))",
    "POLYGON ((0 0, 9 0, 9 9, 0 9, 0 0), (0 0, 3 1, 3 2, 0 0), (0 0, 2 3, 1 3, 0 0))",
])
def test_rings_may_touch_in_single_points(spark, wkt):
    assert spark.createDataFrame([(wkt,)], "w string").select(TP.is_valid(from_wkt("w"))).first()[0]


@pytest.mark.parametrize(("a", "b", "op", "want"), [
    ("LINESTRING (-1 1, 5 1, 5 3, -1 3)", SQUARE, "intersection", ["0 1,4 1", "4 3,0 3"]),
    ("LINESTRING (-1 1, 2 1, 6 1)", SQUARE, "difference", ["-1 1,0 1", "4 1,6 1"]),
    (SQUARE, "LINESTRING (2 2, 2 9)", "intersection", ["2 2,2 4"]),
    ("LINESTRING (0 0, 2 2)", "LINESTRING (0 2, 2 0)", "intersection", ["1 1"]),
    ("MULTIPOINT (1 1, 7 7)", SQUARE, "intersection", ["1 1"]),
    ("MULTIPOINT (1 1, 7 7)", SQUARE, "difference", ["7 7"]),
])
def test_overlay_of_lines_and_points(spark, a, b, op, want):
    g = _pairs(spark, [(a, b)]).select(TP.overlay(F.col("a"), F.col("b"), op).alias("g")).first().g
    assert sorted(",".join(f"{v.x:g} {v.y:g}" for v in part[0]) for part in g.parts) == sorted(want)
    assert g.kind == (2 if "," in want[0] else 1) + 3 * (len(want) > 1)


def test_buffer_of_a_polygon_keeps_its_inside(spark):
    row = spark.createDataFrame([(SQUARE,)], "w string").select(TP.buffer(from_wkt("w"), 1.0, 32).alias("g")).select(G.area("g").alias("area"), G.n_holes(F.col("g")).alias("holes")).first()
    assert row.area == pytest.approx(16 + 16 + math.pi, rel=1e-3) and row.holes == 0
