"""Points within a distance on the ellipsoid of lines drawn in web Mercator.

Points and single segments meet in the grid join on boxes, so a long line costs
only the segments near a point. Mercator keeps angles, so the nearest point of a
segment can be found in the plane: across a few kilometres its scale changes by
less than a thousandth, which moves that point by so little that the distance to
it changes by well under a millimetre. That distance is then taken exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.functions import geodesic
from geoweave.functions import geometry as G
from geoweave.operators.join import auto_cell_size, box_pairs

WORLD = 2 * G.EARTH_RADIUS_MERCATOR * 3.141592653589793


def points_near_lines(points: DataFrame, lines: DataFrame, distance: float, point_id: str, line_id: str,
                      lon: str = "lon", lat: str = "lat", geom: str = "geom") -> DataFrame:
    """(point_id, line_id, distance_m) for points within ``distance`` metres (a few kilometres at most) of a line.

    Points are given in degrees, lines in EPSG:3857. Each pair comes once, with
    the least distance over all parts of the line; lines across ±180° are found
    from both sides. Null coordinates and shapes take no part, and a line that
    is a single point counts as that point.
    """
    x, y = G.lonlat_to_mercator_xy(F.col(lon), F.col(lat))
    # metres in the plane for a metre on the ground, with room for the ellipsoid and the change of scale
    reach = distance * 1.02 / F.cos(F.radians(F.least(F.abs(F.col(lat)) + distance / 1e5, F.lit(89.9))))
    site = points.where(F.col(lon).isNotNull() & F.col(lat).isNotNull()).select(
        F.col(point_id).alias("point"), F.col(lon).alias("plon"), F.col(lat).alias("plat"), x.alias("px"), y.alias("py"), reach.alias("reach"))
    around = F.filter(F.array(F.col("px"), F.col("px") - WORLD, F.col("px") + WORLD), lambda v: F.abs(v) <= WORLD / 2 + F.col("reach"))
    site = site.withColumn("px", F.explode(around)).withColumns({
        "sx0": F.col("px") - F.col("reach"), "sx1": F.col("px") + F.col("reach"), "sy0": F.col("py") - F.col("reach"), "sy1": F.col("py") + F.col("reach")})

    def both(r):
        ends = F.struct(r[0]["x"].alias("ax"), r[0]["y"].alias("ay"), r[0]["x"].alias("bx"), r[0]["y"].alias("by"))
        return F.when(F.size(r) == 1, F.array(ends)).otherwise(G._pairs(r, lambda a, b: F.struct(
            a["x"].alias("ax"), a["y"].alias("ay"), b["x"].alias("bx"), b["y"].alias("by"))))
    segment = lines.where(F.col(geom).isNotNull()).select(F.col(line_id).alias("line"), F.explode(F.flatten(F.transform(G.rings(geom), both))).alias("e")).select("line", "e.*")
    segment = segment.withColumns({"x0": F.least("ax", "bx"), "x1": F.greatest("ax", "bx"), "y0": F.least("ay", "by"), "y1": F.greatest("ay", "by")})

    cell = max(auto_cell_size(segment, "x0", "y0", "x1", "y1"), 2 * distance)
    near = box_pairs(segment, site, cell=cell, lbox=("x0", "y0", "x1", "y1"), rbox=("sx0", "sy0", "sx1", "sy1"))
    dx, dy = F.col("bx") - F.col("ax"), F.col("by") - F.col("ay")
    long = dx * dx + dy * dy
    t = F.when(long == 0, 0.0).otherwise(F.least(F.greatest(((F.col("px") - F.col("ax")) * dx + (F.col("py") - F.col("ay")) * dy) / long, F.lit(0.0)), F.lit(1.0)))
    near = near.withColumn("t", t).withColumns({"nx": F.col("ax") + F.col("t") * dx, "ny": F.col("ay") + F.col("t") * dy})
    near = near.where(F.hypot(F.col("nx") - F.col("px"), F.col("ny") - F.col("py")) <= F.col("reach"))
    nlon, nlat = G.mercator_to_lonlat(F.col("nx"), F.col("ny"))
    exact = near.select("point", "line", geodesic.distance(F.col("plon"), F.col("plat"), nlon, nlat).alias("d"))
    return exact.groupBy("point", "line").agg(F.min("d").alias("distance_m")).where(F.col("distance_m") <= distance) \
        .select(F.col("point").alias(point_id), F.col("line").alias(line_id), "distance_m")
