"""Counts spread over grid cells, against polygons cut at the cells' sides."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from geoweave.functions import geometry as G
from geoweave.plans import tracts
from geoweave.sources import codec


def _cut_area(ring, x0, y0, x1, y1):
    """Area of a ring after cutting it at each side of the box in turn."""
    for axis, bound, sign in ((0, x0, 1), (0, x1, -1), (1, y0, 1), (1, y1, -1)):
        out = []
        for a, b in zip(ring, ring[1:] + ring[:1]):
            da, db = sign * (a[axis] - bound), sign * (b[axis] - bound)
            if da >= 0:
                out.append(a)
            if da * db < 0:
                t = da / (da - db)
                out.append((a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1])))
        ring = out
    return abs(sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:] + ring[:1]))) / 2 if ring else 0.0


def test_area_within_boxes_matches_cut_polygons(spark):
    rnd = random.Random(5)
    rows = []
    for k in range(150):
        turns = sorted(rnd.uniform(0, 2 * math.pi) for _ in range(9))
        star = [(10 + rnd.uniform(3, 9) * math.cos(t), 10 + rnd.uniform(3, 9) * math.sin(t)) for t in turns]
        shell = [(0.0, 0.0), (20.0, 0.0), (20.0, 20.0), (0.0, 20.0)]
        rings = [star] if k % 3 else [shell, star[:: 1 if k % 2 else -1]]
        x0, y0 = rnd.uniform(-2, 18), rnd.uniform(-2, 18)
        box = (x0, y0, x0 + rnd.uniform(0.5, 12), y0 + rnd.uniform(0.5, 12))
        wkt = "POLYGON (" + ", ".join("(" + ", ".join(f"{x!r} {y!r}" for x, y in r + r[:1]) + ")" for r in rings) + ")"
        first, *holes = (_cut_area(r, *box) for r in rings)
        rows.append((wkt, *box, first - sum(holes)))
    df = spark.createDataFrame(rows, "w string, x0 double, y0 double, x1 double, y1 double, want double")
    df = df.withColumn("g", codec.from_wkt("w"))
    got = df.select("want", G.area_within_box("g", *(F.col(c) for c in ("x0", "y0", "x1", "y1"))).alias("a")).collect()
    assert max(r.want for r in got) > 10
    assert [r.a for r in got] == pytest.approx([r.want for r in got], abs=1e-9)


def test_grid_keeps_the_whole_population(spark, tiny):
    from geoweave.plans import tables as tb
    total = tb.tracts(spark, tiny).agg(F.sum("total_pop")).first()[0]
    grid = tracts.population_km_grid(spark, tiny)
    r = grid.agg(F.sum("total_pop").alias("t"), F.count("*").alias("n"), F.countDistinct("cell_code").alias("codes"), F.min("total_pop").alias("least")).first()
    assert r.t == pytest.approx(total, rel=1e-9)
    assert r.n == r.codes > 1000 and r.least >= 0
