"""Polygon-to-polygon joins as Spark plans.

Candidate pairs come from the grid join on bounding boxes (``join.box_pairs``);
only those pairs reach the Arrow steps that relate and measure them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.functions import geometry as G
from geoweave.operators.join import box_pairs
from geoweave.operators.relate import holds
from geoweave.operators.topology import meets, overlaps, pair_areas, relation


def with_box(df: DataFrame, g: str, prefix: str) -> DataFrame:
    return df.withColumns({f"{prefix}xmin": G.xmin(g), f"{prefix}ymin": G.ymin(g),
                           f"{prefix}xmax": G.xmax(g), f"{prefix}ymax": G.ymax(g)})


def polygon_pairs(x: DataFrame, y: DataFrame, *, x_geom: str = "geom_x", y_geom: str = "geom_y",
                  predicate: str | None = "intersects", cell: float | None = None,
                  broadcast_right: bool = True) -> DataFrame:
    """Pairs of polygonal rows whose shapes satisfy ``predicate`` (None keeps all box pairs).

    Adds ``im``, the pair's DE-9IM matrix, and ``rel`` = struct<inter, a_only, b_only>,
    the areas of x∩y, x−y and y−x; Spark computes both only where they are
    used. Column names of the two sides must not clash.
    """
    xb = with_box(x.where(F.col(x_geom).isNotNull() & (F.size(F.col(x_geom)["parts"]) > 0)), x_geom, "_x")
    yb = with_box(y.where(F.col(y_geom).isNotNull() & (F.size(F.col(y_geom)["parts"]) > 0)), y_geom, "_y")
    pairs = box_pairs(xb, yb, cell=cell, lbox=("_xxmin", "_xymin", "_xxmax", "_xymax"),
                      rbox=("_yxmin", "_yymin", "_yxmax", "_yymax"), broadcast_right=broadcast_right)
    pairs = pairs.drop("_xxmin", "_xymin", "_xxmax", "_xymax", "_yxmin", "_yymin", "_yxmax", "_yymax")
    pairs = pairs.withColumn("im", relation(x_geom, y_geom))
    if predicate is not None:
        quick = {"intersects": meets, "overlaps": overlaps}.get(predicate)
        pairs = pairs.where(quick(x_geom, y_geom) if quick else holds(F.col("im"), predicate))
    return pairs.withColumn("rel", pair_areas(x_geom, y_geom))
