"""Regions of random rectangles, compared square by square."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from geoweave.operators.spatial import spatial_filter
from geoweave.operators.topology import is_valid, make_valid, overlay
from geoweave.sources.codec import from_wkt, as_wkt

SIDE = 12


def box(r, least=1):
    x0, y0 = r.integers(0, SIDE - least, 2)
    return int(x0), int(y0), int(r.integers(x0 + least, SIDE + 1)), int(r.integers(y0 + least, SIDE + 1))


def ring(x0, y0, x1, y1):
    return f"({x0} {y0}, {x1} {y0}, {x1} {y1}, {x0} {y1}, {x0} {y0})"


def with_hole(r):
    """A rectangle, often with a hole that may touch its edge in a point or not at all."""
    x0, y0, x1, y1 = box(r, 4)
    if r.random() < 0.3:
        return f"POLYGON ({ring(x0, y0, x1, y1)})"
    cx, cy = (x0 + x1) // 2, (y0 + y1) // 2
    return f"POLYGON ({ring(x0, y0, x1, y1)}, {ring(cx - 1, cy - 1, cx + 1, cy + 1)})"


def test_disjoint_filter_counts_repeated_rows_once(spark):
    points = spark.createDataFrame([(1, "POINT (1 1)"), (1, "POINT (1 1)"), (2, "POINT (9 9)"), (3, "POINT (3 3)")], "id int, wkt string").withColumn("geom", from_wkt("wkt"))
    areas = spark.createDataFrame([(f"POLYGON ({ring(0, 0, 4, 4)})",), (f"POLYGON ({ring(2, 2, 5, 5)})",)], "wkt string").withColumn("geom", from_wkt("wkt"))
    assert sorted(x["id"] for x in spatial_filter(points, areas.select("geom"), "disjoint").select(F.col("id")).collect()) == [1, 2]
