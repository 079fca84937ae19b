"""Table-level spatial operators against direct computation on small made-up layers."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from geoweave.functions import geometry as G
from geoweave.layer import point, tag
from geoweave.operators import spatial as S
from geoweave.operators import topology as TP
from geoweave.sources.codec import from_wkt


def _squares(spark, cells, crs="EPSG:3857"):
    rows = [(i, f"POLYGON (({x} {y}, {x + 1} {y}, {x + 1} {y + 1}, {x} {y + 1}, {x} {y}))") for i, (x, y) in cells]
    df = spark.createDataFrame(rows, "gid int, w string").withColumn("geom", from_wkt("w")).drop("w")
    return tag(df, "geom", crs)


def _points(spark, pts, crs="EPSG:3857"):
    df = spark.createDataFrame(pts, "pid int, x double, y double")
    return tag(df.withColumn("geom", point(F.col("x"), F.col("y"))), "geom", crs)


def _lattice(spark):
    return _squares(spark, [(i * 3 + j, (i, j)) for i in range(3) for j in range(3)])


def test_join_and_filter_points_in_squares(spark):
    rnd = random.Random(11)
    pts = [(k, rnd.uniform(-0.5, 3.5), rnd.uniform(-0.5, 3.5)) for k in range(300)]
    pts += [(1000, 1.0, 1.0), (1001, 2.0, 0.5), (1002, 1.0, 1.0)]  # corner, edge, and a repeat of the corner
    p, sq = _points(spark, pts), _lattice(spark)

    def within(x, y, gid):
        i, j = divmod(gid, 3)
        return i < x < i + 1 and j < y < j + 1

    def covered(x, y, gid):
        i, j = divmod(gid, 3)
        return i <= x <= i + 1 and j <= y <= j + 1

    for predicate, test in (("within", within), ("intersects", covered), ("covered_by", covered)):
        got = {(r.pid, r.gid) for r in S.spatial_join(p, sq, predicate).collect()}
        want = {(k, g) for k, x, y in pts for g in range(9) if test(x, y, g)}
        assert got == want, predicate
    got = {r.pid for r in S.spatial_filter(p, sq, "intersects").collect()}
    assert got == {k for k, x, y in pts if 0 <= x <= 3 and 0 <= y <= 3}
    # the point on the corner of four squares: disjoint from some square, so kept
    dis = {r.pid for r in S.spatial_filter(p, sq, "disjoint").collect()}
    assert 1000 in dis and dis == {k for k, _, _ in pts}


def test_polygon_predicates_on_a_lattice(spark):
    sq = _lattice(spark)
    touch = {(r.id_x, r.id_y) for r in S.predicate_pairs(sq, sq, "touches", "gid", "gid").collect()}
    want = set()
    for a in range(9):
        for b in range(9):
            ia, ja, ib, jb = *divmod(a, 3), *divmod(b, 3)
            if a != b and abs(ia - ib) <= 1 and abs(ja - jb) <= 1:
                want.add((a, b))
    assert touch == want
    eq = {(r.id_x, r.id_y) for r in S.predicate_pairs(sq, sq, "equals", "gid", "gid").collect()}
    assert eq == {(a, a) for a in range(9)}
    dis = S.predicate_pairs(sq, sq, "disjoint", "gid", "gid").count()
    assert dis == 81 - 9 - len(want)
    m = S.relation_matrix(sq, sq, "intersects", "gid", "gid").collect()
    assert [r["id_x"] for r in m] == list(range(9)) and m[4]["0"] and not m[0]["8"]


def test_distance_tables(spark):
    pts = [(1, 0.0, 0.0), (2, 3.0, 4.0), (3, -1.0, 2.0)]
    p = _points(spark, pts)
    got = {(r.id_x, r.id_y): r.distance for r in S.distance_table(p, p, "pid", "pid").collect()}
    for a, xa, ya in pts:
        for b, xb, yb in pts:
            assert got[(a, b)] == pytest.approx(math.hypot(xb - xa, yb - ya))
    with pytest.raises(ValueError):
        S.distance_table(_points(spark, pts, "EPSG:4326"), _points(spark, pts, "EPSG:4326"), "pid", "pid", "planar")
    with pytest.raises(ValueError):
        S.spatial_join(p, _points(spark, pts, "EPSG:4326"))
    sq = _squares(spark, [(0, (5, 0))])
    d = S.distance_table(p, sq, "pid", "gid").collect()
    assert {r.id_x: round(r.distance, 9) for r in d} == {1: 5.0, 2: round(math.hypot(2, 3), 9), 3: round(math.hypot(6, 1), 9)}
    lines = S.shortest_lines(p, sq).collect()
    assert {r.pid: round(r.length, 9) for r in lines} == {1: 5.0, 2: round(math.hypot(2, 3), 9), 3: round(math.hypot(6, 1), 9)}


def test_pairwise_overlay_and_unions(spark):
    a = _squares(spark, [(1, (0, 0))])
    b = _squares(spark, [(2, (0.5, 0)), (3, (5, 5))])
    inter = S.intersection(a, b).select(G.area("geom").alias("a")).collect()
    assert [round(r.a, 9) for r in inter] == [0.5]
    diff = {round(r.a, 9) for r in S.difference(a, b).select(G.area("geom").alias("a")).collect()}
    assert diff == {0.5, 1.0}  # against the far square x is unchanged
    sym = sorted(round(r.a, 9) for r in S.sym_difference(a, b).select(G.area("geom").alias("a")).collect())
    assert sym == [1.0, 2.0]
    u = S.union_rows(a.withColumn("k", F.lit(1)), b.where(F.col("gid") == 2).withColumn("k", F.lit(1)), "k")
    assert round(u.select(G.area("geom")).first()[0], 9) == 1.5
    ul = S.union_layers(a, b)
    assert round(ul.select(G.area("geom")).first()[0], 9) == 2.5


def test_transforms_keep_areas_and_pivots(spark):
    sq = _squares(spark, [(1, (0, 0)), (2, (2, 0))])
    for moved in (S.rotate(sq, 30), S.rotate(sq, 90, by_feature=True), S.shear(sq, 0.2), S.flip(sq)):
        assert sorted(round(r.a, 9) for r in moved.select(G.area("geom").alias("a")).collect()) == [1.0, 1.0]
    f = S.flip(sq).select("gid", G.xmin("geom").alias("x")).collect()
    assert {r.gid: round(r.x, 9) for r in f} == {1: 2.0, 2: 0.0}
    sc = S.scale(sq, 0.5, 0.8, by_feature=True).select(G.area("geom").alias("a")).collect()
    assert [round(r.a, 9) for r in sc] == [0.4, 0.4]
    wgs = S.transform(sq, "EPSG:4326")
    back = S.transform(wgs, "EPSG:3857").select(G.xmax("geom").alias("x")).collect()
    assert sorted(round(r.x, 6) for r in back) == [1.0, 3.0]
    r3 = S.rotate_3d(_points(spark, [(1, 0.0, 1.0)]), 90).select(F.col("geom")["parts"][0][0][0].alias("v")).first().v
    assert (round(r3.x, 9), round(r3.y, 9), round(r3.z, 9)) == (0.0, 0.0, 1.0)


def test_layer_housekeeping(spark):
    sq = _lattice(spark)
    assert S.geometry_column(sq) == "geom"
    assert S.drop_geometry(sq).columns == ["gid"]
    m = S.materialize(sq)
    assert m.count() == 9 and S.geometry_column(m) == "geom"
    plain = spark.createDataFrame([(1, bytearray(b"\x01"))], "id int, shape binary")
    assert S.geometry_column(plain) == "shape"


def test_dissolve_joins_shapes_on_both_sides_of_the_axes(spark):
    from geoweave.operators.dissolve import dissolve
    layer = _squares(spark, list(enumerate((x, y) for x in range(-40, 40) for y in (-1, 0))))
    out = dissolve(layer, []).select(G.area("geom").alias("a")).collect()
    assert len(out) == 1 and out[0]["a"] == pytest.approx(160)


def test_small_shapes_in_very_large_ones(spark):
    def layer(name, *texts):
        df = spark.createDataFrame(list(enumerate(texts)), f"{name} int, w string")
        return tag(df.withColumn("geom", from_wkt("w")).drop("w"), "geom", "EPSG:3857")

    def square(x, y, side):
        return f"({x} {y}, {x + side} {y}, {x + side} {y + side}, {x} {y + side}, {x} {y})"
    large = layer("big", f"POLYGON ({square(0, 0, 500000)}, {square(1000, 1000, 1000)})")
    small = layer("small", f"POLYGON ({square(300000, 300000, 5)})", f"POLYGON ({square(1500, 1500, 5)})")

    def found(predicate):
        return {r["small"] for r in S.spatial_join(small, large, predicate).collect()}
    assert found("intersects") == {0} == found("covered_by")
    # five millimetres outside a tract of ten kilometres
    tract, parcel = layer("big", f"POLYGON ({square(0, 0, 10000)})"), layer("small", f"POLYGON ({square(9990.005, 200, 10)})")
    assert S.spatial_join(parcel, tract, "covered_by").count() == 0
    assert S.spatial_join(parcel, tract, "overlaps").count() == 1


def test_row_numbers_follow_the_order_without_gaps(spark):
    from pyspark.sql import functions as F

    from geoweave.operators.spatial import with_row_numbers
    # a third of the rows share one key, some rows are equal, and some keys are missing
    df = spark.range(3000).select(F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 50 == 1, None).otherwise(F.col("id") % 900).alias("k"),
                                  (F.col("id") % 1000).alias("v"))
    numbered = with_row_numbers(df, "k")
    got = sorted((r.row_id, r.k) for r in numbered.collect())
    assert [n for n, _ in got] == list(range(1, 3001))
    keys = [k for _, k in got]
    assert keys == sorted(keys, key=lambda k: (k is not None, k or 0))
    again = {r.row_id: (r.k, r.v) for r in numbered.repartition(5).collect()}
    assert again == {r.row_id: (r.k, r.v) for r in numbered.collect()}
    assert with_row_numbers(df.where("false"), "k").count() == 0


def test_centre_of_a_small_shape_far_from_the_origin(spark):
    """A triangle's centre is the mean of its corners, also where coordinates are a million times its size."""
    corners = [(800000.13, 6000000.57), (800001.13, 6000000.9), (800000.38, 6000001.57)]
    ring = ", ".join(f"{x} {y}" for x, y in [*corners, corners[0]])
    r = spark.createDataFrame([(f"POLYGON (({ring}))",)], "w string").select(TP.region(from_wkt("w")).alias("r")).first()["r"]
    assert r["cx"] == pytest.approx(sum(x for x, _ in corners) / 3, abs=1e-6, rel=0)
    assert r["cy"] == pytest.approx(sum(y for _, y in corners) / 3, abs=1e-6, rel=0)
