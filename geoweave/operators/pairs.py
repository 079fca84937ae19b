"""All-pairs tables: distances, bearings and connector lines.

These outputs hold every (x, y) pair by definition, so no index can shrink
them. The second side is broadcast only when its measured size allows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.operators.join import broadcast_if_small


def all_pairs(x: DataFrame, y: DataFrame) -> DataFrame:
    """Every (x row, y row) combination.

    ``y`` is broadcast when its rows and bytes are proven small; otherwise
    Spark joins the partitions of both sides pairwise.
    """
    return x.crossJoin(broadcast_if_small(y))


def nearest_on_edges(es: Column, px: Column, py: Column) -> Column:
    """Closest point of a set of segments to (px, py): struct<d, x, y>."""
    def proj(e):
        dx, dy = e["bx"] - e["ax"], e["by"] - e["ay"]
        ll = dx * dx + dy * dy
        t = F.when(ll == 0, 0.0).otherwise(
            F.least(F.greatest(((px - e["ax"]) * dx + (py - e["ay"]) * dy) / ll, F.lit(0.0)), F.lit(1.0)))
        cx, cy = e["ax"] + t * dx, e["ay"] + t * dy
        return F.struct(F.hypot(px - cx, py - cy).alias("d"), cx.alias("x"), cy.alias("y"))

    init = F.struct(F.lit(float("inf")).alias("d"), F.lit(None).cast("double").alias("x"),
                    F.lit(None).cast("double").alias("y"))
    return F.aggregate(es, init, lambda acc, e: F.when(proj(e)["d"] < acc["d"], proj(e)).otherwise(acc))
