"""Parcels and the roads near them, on a made-up map with one very long road."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geoweave.operators import topology as TP
from geoweave.operators.relate import holds, relate
from geoweave.plans import parcel_pairs
from geoweave.sources.codec import from_wkt


def _square(x, y, side=10.0):
    return f"POLYGON (({x} {y}, {x + side} {y}, {x + side} {y + side}, {x} {y + side}, {x} {y}))"


@pytest.fixture
def layers(spark, monkeypatch):
    """A road in steps along the diagonal: its box holds every parcel, the road itself comes near few."""
    steps = ", ".join(f"{k * 100} {k * 100}, {k * 100 + 100} {k * 100}" for k in range(40))
    parcels = [(k, f"P{k}", _square(k * 100.0 + 20, k * 100.0 + 5)) for k in range(40)] \
        + [(100 + k, "far", _square(k * 20.0, 3500.0)) for k in range(100)] + [(7, "P7", _square(720.0, 705.0))]
    roads = [(1, f"LINESTRING ({steps})"), (2, "LINESTRING (22 7, 24 9)"), (3, "LINESTRING (-50 0, -5 0, -5 0)")]
    p = spark.createDataFrame(parcels, "parcel_id long, cadastral_ref string, w string").withColumn("geom", from_wkt("w"))
    r = spark.createDataFrame(roads, "road_id long, w string").withColumn("geom", from_wkt("w"))
    monkeypatch.setattr(parcel_pairs.tb, "parcels", lambda *a, **k: p)
    monkeypatch.setattr(parcel_pairs.tb, "roads", lambda *a, **k: r)
    return p, r


def test_a_long_road_meets_only_the_parcels_near_it(spark, layers):
    p, r = layers
    near = parcel_pairs._near_road_segments(p.select("parcel_id", "geom"), r.select("road_id", "geom"), 25.0)
    assert near.count() < 200  # its box alone would give 141 parcels with all 79 segments
    got = {x.parcel_id: x.n_roads for x in parcel_pairs.parcels_near_roads(spark, "").collect()}
    assert got == {0: 2} | {k: 1 for k in range(1, 40)}


def test_distances_are_the_least_over_a_road(spark, layers):
    got = sorted(tuple(x) for x in parcel_pairs.parcel_road_distances(spark, "", within=30.0).collect())
    want = [(k, 1, 5.0) for k in range(40)] + [(7, 1, 5.0), (0, 2, 0.0), (0, 3, 25.495097567963924)]
    assert got == [(a, b, pytest.approx(d)) for a, b, d in sorted(want)]


def test_parcels_apart_from_some_road(spark, layers):
    assert parcel_pairs.parcels_disjoint_from_some_road(spark, "").count() == 141


def test_shapes_meet_as_their_matrix_says(spark):
    shapes = [_square(0, 0), _square(10, 10), _square(2, 2, 3.0), _square(10.5, 0), "POLYGON ((1 1, 1 1, 1 1, 1 1))",
              "POLYGON ((0 0, 30 0, 30 30, 0 30, 0 0), (1 1, 29 1, 29 29, 1 29, 1 1))", "POLYGON EMPTY", None]
    s = spark.createDataFrame([(k, w) for k, w in enumerate(shapes)], "k int, w string").withColumn("g", from_wkt("w"))
    x, y = s.selectExpr("k a", "g ga"), s.selectExpr("k b", "g gb")
    pairs = x.crossJoin(y).select("a", "b", TP.meets("ga", "gb").alias("meets"), holds(relate(x["ga"], y["gb"]), "intersects").alias("want"))
    rows = pairs.collect()
    assert len(rows) == 64 and [r for r in rows if r.meets != r.want] == []


def test_overlaps_and_areas_of_many_pairs_at_once(spark):
    shapes = [_square(0, 0), _square(5, 5), _square(10, 0), _square(2, 2, 3.0), _square(1e-7, 0), _square(0, 0),
              "POLYGON ((0 0, 10 10, 10 0, 0 10, 0 0))", "POLYGON ((1 1, 1 1, 1 1, 1 1))", "POLYGON ((0 0, 8 8, 0 0))",
              "POLYGON ((-5 -5, 30 -5, 30 30, -5 30, -5 -5), (0 0, 10 0, 10 10, 0 10, 0 0))", "POLYGON EMPTY", None]
    s = spark.createDataFrame([(k, w) for k, w in enumerate(shapes)], "k int, w string").withColumn("g", from_wkt("w")).coalesce(1)
    x, y = s.selectExpr("k a", "g ga"), s.selectExpr("k b", "g gb")
    pairs = x.crossJoin(y).select("a", "b", TP.overlaps("ga", "gb").alias("got"), holds(relate(x["ga"], y["gb"]), "overlaps").alias("want"),
                                  TP.pair_areas("ga", "gb").alias("rel"), TP.relation("ga", "gb").alias("im"), relate(x["ga"], y["gb"]).alias("exact"))
    rows = pairs.collect()
    assert len(rows) == 144 and [r for r in rows if r.got != r.want or r.im != r.exact] == []
    areas = {(r.a, r.b): r.rel and tuple(r.rel) for r in rows}
    assert areas[0, 1] == pytest.approx((25, 75, 75)) and areas[0, 2] == pytest.approx((0, 100, 100))
    assert areas[0, 3] == pytest.approx((9, 91, 0)) and areas[0, 5] == pytest.approx((100, 0, 0))
    assert areas[0, 6] == pytest.approx((50, 50, 0)) and areas[0, 9] == pytest.approx((0, 100, 1125))
    assert areas[0, 10] == pytest.approx((0, 100, 0)) and areas[0, 11] == (None,) * 3


def test_distance_to_a_segment_is_the_distance_to_it_as_a_line(spark):
    shapes = [_square(0, 0), "POLYGON ((0 0, 9 0, 9 9, 0 9, 0 0), (3 3, 3 6, 6 6, 6 3, 3 3))", "MULTIPOLYGON (((0 0, 4 0, 0 4, 0 0)), ((20 20, 24 20, 20 24, 20 20)))"]
    segments = [(4.0, 4.0, 5.0, 5.0), (1.0, 1.0, 2.0, 2.0), (30.0, 5.0, 30.0, 40.0), (-5.0, 5.0, 50.0, 5.0), (12.0, 3.0, 12.0, 3.0)]
    df = spark.createDataFrame([(w, *s) for w in [None, *shapes] for s in segments], "w string, ax double, ay double, bx double, by double")
    df = df.withColumn("g", from_wkt("w")).withColumn("line", from_wkt(F.format_string("LINESTRING (%s %s, %s %s)", "ax", "ay", "bx", "by")))
    rows = df.select(TP.distance_to_segment("g", "ax", "ay", "bx", "by").alias("quick"), TP.distance("g", "line").alias("whole")).collect()
    assert [r.quick for r in rows] == [r.whole for r in rows]
