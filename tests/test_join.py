"""Grid spatial joins against brute-force pair enumeration."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from geoweave.operators.join import box_pairs, broadcast_if_small, cells, grid_for, points_in_polygons
from geoweave.sources import codec


def _inside(px, py, ring):
    """Even-odd crossing test, written out independently of the library."""
    c = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:]):
        if (ay > py) != (by > py) and px < (bx - ax) * (py - ay) / (by - ay) + ax:
            c = not c
    return c


def _on_edge(px, py, ring):
    for (ax, ay), (bx, by) in zip(ring, ring[1:]):
        if ((bx - ax) * (py - ay) - (by - ay) * (px - ax)) == 0 and min(ax, bx) <= px <= max(ax, bx) \
                and min(ay, by) <= py <= max(ay, by):
            return True
    return False


def _polys():
    # a 3 x 3 lattice of unit squares sharing edges, a triangle and a square with a hole
    out = []
    pid = 0
    for i in range(3):
        for j in range(3):
            ring = [(i, j), (i + 1, j), (i + 1, j + 1), (i, j + 1), (i, j)]
            out.append((pid, [ring]))
            pid += 1
    out.append((pid, [[(0.5, 0.5), (2.5, 0.5), (1.5, 2.5), (0.5, 0.5)]]))
    out.append((pid + 1, [[(4, 0), (7, 0), (7, 3), (4, 3), (4, 0)], [(5, 1), (6, 1), (6, 2), (5, 2), (5, 1)]]))
    return out


def _wkt(rings):
    return "POLYGON (" + ", ".join("(" + ", ".join(f"{x} {y}" for x, y in r) + ")" for r in rings) + ")"


def test_points_in_polygons_matches_brute_force(spark):
    rnd = random.Random(7)
    pts = [(k, rnd.uniform(-0.5, 7.5), rnd.uniform(-0.5, 3.5)) for k in range(600)]
    # points exactly on shared edges and corners, and inside the hole
    pts += [(1000, 1.0, 1.0), (1001, 1.0, 0.5), (1002, 5.5, 1.5), (1003, 4.0, 1.0), (1004, None, 1.0)]
    polys = _polys()
    pdf = spark.createDataFrame(pts, "pid int, x double, y double")
    gdf = spark.createDataFrame([(i, _wkt(r)) for i, r in polys], "gid int, w string") \
        .withColumn("geom", codec.from_wkt("w")).drop("w")
    for predicate in ("intersects", "within", "touches"):
        got = {(r.pid, r.gid) for r in points_in_polygons(pdf, gdf, x="x", y="y", predicate=predicate,
                                                          cell=0.7).collect()}
        want = set()
        for pid, x, y in pts:
            if x is None:
                continue
            for gid, rings in polys:
                ins = sum(_inside(x, y, r) for r in rings) % 2 == 1
                edge = any(_on_edge(x, y, r) for r in rings)
                ok = {"intersects": ins or edge, "within": ins and not edge, "touches": edge}[predicate]
                if ok:
                    want.add((pid, gid))
        assert got == want, predicate


def test_box_pairs_each_pair_once(spark):
    rnd = random.Random(3)
    def boxes(n, off):
        out = []
        for k in range(n):
            x, y = rnd.uniform(0, 20), rnd.uniform(0, 20)
            w, h = rnd.uniform(0, 4), rnd.uniform(0, 4)
            out.append((k + off, x, y, x + w, y + h))
        out.append((off + n, None, None, None, None))
        return out
    a, b = boxes(200, 0), boxes(150, 10000)
    adf = spark.createDataFrame(a, "a int, axmin double, aymin double, axmax double, aymax double")
    bdf = spark.createDataFrame(b, "b int, bxmin double, bymin double, bxmax double, bymax double")
    got = box_pairs(adf, bdf, cell=1.3, lbox=("axmin", "aymin", "axmax", "aymax"),
                    rbox=("bxmin", "bymin", "bxmax", "bymax")).select("a", "b").collect()
    want = {(i, j) for i, *p in a for j, *q in b if p[0] is not None and q[0] is not None
            and p[0] <= q[2] and q[0] <= p[2] and p[1] <= q[3] and q[1] <= p[3]}
    assert len(got) == len(want)
    assert {(r.a, r.b) for r in got} == want


def _frames(spark, a, b):
    return (spark.createDataFrame(a, "a int, ax0 double, ay0 double, ax1 double, ay1 double"),
            spark.createDataFrame(b, "b int, bx0 double, by0 double, bx1 double, by1 double"))


def _meeting(a, b):
    return sorted((i, j) for i, *p in a for j, *q in b if p[0] <= q[2] and q[0] <= p[2] and p[1] <= q[3] and q[1] <= p[3])


A_BOX, B_BOX = ("ax0", "ay0", "ax1", "ay1"), ("bx0", "by0", "bx1", "by1")


def test_boxes_of_very_unequal_size_meet_once(spark):
    rnd = random.Random(11)

    def boxes(n):
        out = []
        for k in range(n):
            side = 10 ** rnd.uniform(-1, 4.5)  # from a tenth of a unit to three times the whole map
            x, y = rnd.uniform(-5000, 5000), rnd.uniform(-5000, 5000)
            out.append((k, x, y, x + side, y + side * rnd.random()))
        return out + [(n, 0.0, 0.0, 0.0, 0.0), (n + 1, 0.0, 0.0, 64.0, 64.0), (n + 2, 64.0, 64.0, 576.0, 576.0)]
    a, b = boxes(250), boxes(200)
    adf, bdf = _frames(spark, a, b)
    for cell in (None, 8.0):
        got = box_pairs(adf, bdf, cell=cell, lbox=A_BOX, rbox=B_BOX).select("a", "b").collect()
        assert sorted(map(tuple, got)) == _meeting(a, b)
    shuffled = box_pairs(bdf, adf, lbox=B_BOX, rbox=A_BOX, broadcast_right=False).select("b", "a").collect()
    assert sorted(map(tuple, shuffled)) == _meeting(b, a)


def test_country_among_parcels_takes_few_cells(spark):
    parcels = [(k, float(k % 100) * 30, float(k // 100) * 30, float(k % 100) * 30 + 25, float(k // 100) * 30 + 25) for k in range(5000)]
    country = [(9999, -1e6, -1e6, 1e6, 1e6)]
    adf, bdf = _frames(spark, country, parcels + country)
    grid = grid_for(bdf, B_BOX)
    x0, y0, x1, y1 = (F.col(c) for c in A_BOX)
    n = adf.select(F.size(cells(x0, y0, x1, y1, grid.size(grid.level(F.greatest(x1 - x0, y1 - y0)))))).first()[0]
    assert n <= 81
    assert box_pairs(adf, bdf, lbox=A_BOX, rbox=B_BOX).count() == 5001


def test_points_meet_polygons_of_unequal_size(spark):
    squares = [(k, float(k), 0.0, float(k + 1), 1.0) for k in range(40)] + [(99, -1000.0, -1000.0, 1000.0, 1000.0)]
    gdf = spark.createDataFrame([(i, _wkt([[(a, b), (c, b), (c, d), (a, d), (a, b)]])) for i, a, b, c, d in squares], "gid int, w string") \
        .withColumn("geom", codec.from_wkt("w")).drop("w")
    pdf = spark.createDataFrame([(1, 0.5, 0.5), (2, -900.0, 900.0), (3, 39.5, 0.25), (4, 2000.0, 0.0)], "pid int, x double, y double")
    got = sorted((r.pid, r.gid) for r in points_in_polygons(pdf, gdf, x="x", y="y").collect())
    assert got == [(1, 0), (1, 99), (2, 99), (3, 39), (3, 99)]


def test_empty_sides_give_no_pairs(spark):
    adf, bdf = _frames(spark, [(1, 0.0, 0.0, 1.0, 1.0)], [])
    assert box_pairs(adf, bdf, lbox=A_BOX, rbox=B_BOX).count() == 0
    assert box_pairs(bdf, adf, lbox=B_BOX, rbox=A_BOX).count() == 0


def test_wide_rows_are_not_broadcast(spark):
    df = spark.range(10).select("id", F.repeat(F.lit("x"), 1000).alias("t"), F.array(F.lit("ab"), F.lit(None)).alias("l"))

    def hinted(d):
        return "broadcast" in d._jdf.queryExecution().logical().toString().lower()
    assert hinted(broadcast_if_small(df, max_bytes=10_200))
    assert not hinted(broadcast_if_small(df, max_bytes=10_000))
    assert not hinted(broadcast_if_small(df, max_rows=9))
