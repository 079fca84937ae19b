"""Geometry collections survive writing, reading and splitting; site plans hold what is near."""

from __future__ import annotations

import json
import math
import os
import struct

import pyarrow.parquet as pq

from geoweave.functions.collections import collection_members
from geoweave.plans import sites
from geoweave.sources import codec

SHAPES = ["POINT (1 2)", "LINESTRING (0 0, 3 4)", "POLYGON ((0 0, 4 0, 4 4, 0 0), (2 1, 3 1, 3 2, 2 1))",
          "MULTIPOINT ((1 1), (2 2))", "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)), ((5 5, 6 5, 6 6, 5 5)))"]


def test_nested_big_endian_and_broken_collections(spark):
    point = struct.pack(">BIdd", 0, 1, 7.0, 8.0)
    inner = struct.pack(">BII", 0, 7, 1) + point
    outer = struct.pack("<BII", 1, 7, 2) + inner + point
    df = spark.createDataFrame([(1, outer), (2, outer[:-3]), (3, point), (4, b"")], "id int, g binary")
    got = {r.id: r.m and [m.parts[0][0][0].x for m in r.m] for r in df.select("id", collection_members("g").alias("m")).collect()}
    assert got == {1: [7.0, 7.0], 2: None, 3: [7.0], 4: None}


def _gap(px, py, line):
    """Distance from a point to a line through its segments."""
    best = math.inf
    for (ax, ay), (bx, by) in zip(line, line[1:]):
        dx, dy = bx - ax, by - ay
        t = max(0.0, min(1.0, ((px - ax) * dx + (py - ay) * dy) / (dx * dx + dy * dy))) if dx or dy else 0.0
        best = min(best, math.hypot(ax + t * dx - px, ay + t * dy - py))
    return best


def _inside(px, py, rings):
    return sum((ay > py) != (by > py) and px < (bx - ax) * (py - ay) / (by - ay) + ax
               for r in rings for (ax, ay), (bx, by) in zip(r, r[1:])) % 2 == 1


def test_site_plans_hold_everything_near(spark, small):
    distance = 3000.0
    got = {r.site_id: r for r in sites.site_surroundings(spark, small, distance)
           .select("*", collection_members("geom").alias("m")).collect()}
    places = [s for s in pq.read_table(os.path.join(small, "service_sites.parquet")).to_pylist() if None not in (s["lon"], s["lat"])]
    lines, areas = [], []
    for w in pq.read_table(os.path.join(small, "road_links.parquet")).column("geom_wkt").to_pylist():
        try:
            g = codec.parse_wkt(w)
        except codec.MalformedGeometry:
            continue
        if g and g[3]:
            lines.append([[(v[0], v[1]) for v in ring] for part in g[3] for ring in part])
    for w in pq.read_table(os.path.join(small, "land_parcels.parquet")).column("geom").to_pylist():
        g = codec.parse_wkb(w)
        if g and g[3]:
            areas.append([[(v[0], v[1]) for v in ring] for part in g[3] for ring in part])
    assert set(got) == {s["site_id"] for s in places}
    found = 0
    for s in places:
        x = 6378137 * math.radians(s["lon"])
        y = 6378137 * math.log(math.tan(math.pi / 4 + math.radians(s["lat"]) / 2))
        near = [sum(min(_gap(x, y, r) for r in rings) <= distance or (polygons and _inside(x, y, rings)) for rings in shapes)
                for shapes, polygons in ((lines, False), (areas, True))]
        r = got[s["site_id"]]
        assert [r.n_roads, r.n_parcels] == near
        assert len(r.m) == 1 + sum(near) and r.m[0].kind == 1
        found += sum(near)
    assert found > 0
