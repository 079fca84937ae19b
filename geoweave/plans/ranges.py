"""Tracker ranges and service catchments: hulls of daily reports and Voronoi cells.

Convex hulls need only the reports that can be hull corners. One native
aggregate finds each tracker-day's eight extreme reports (least and greatest
x, y, x + y and x − y); every report strictly inside the octagon they span
is dropped by a native test (the Akl–Toussaint filter), so only the few
survivors per tracker-day are gathered, and one Arrow batch step builds
many hulls at a time. A tracker sending a tenth of all reports is reduced on
every executor like any other.

Catchments are the sites' Voronoi polygons, cut from a box by one half-plane
per other generator; reports find their nearest site through a grid join on
the cells' boxes and an exact distance comparison among those candidates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.layer import GEOMETRY
from geoweave.operators import planar as P
from geoweave.operators.join import DEFAULT_BROADCAST_ROWS
from geoweave.plans import tables as tb
from geoweave.sources.codec import _Builder, encode_wkb

def _hull_shape(h: np.ndarray):
    full = np.full((len(h), 4), np.nan)
    full[:, 0:2] = h
    if len(h) == 1:
        return (1, False, False, [[full]])
    if len(h) == 2:
        return (2, False, False, [[full]])
    return (3, False, False, [[np.vstack([full, full[:1]])]])


_HULL = T.StructType([T.StructField("n_vertices", T.IntegerType()), T.StructField("area_deg2", T.DoubleType()),
                      T.StructField("geom", GEOMETRY)])


@F.arrow_udf(_HULL)
def _hull_udf(xs: pa.Array, ys: pa.Array) -> pa.Array:
    b, nv, ar = _Builder(), [], []
    for x, y in zip(xs.to_pylist(), ys.to_pylist()):
        h = P.convex_hull(np.column_stack([np.asarray(x, dtype=float), np.asarray(y, dtype=float)]))
        b.add(_hull_shape(h))
        nv.append(len(h))
        ar.append(abs(P.signed_area(np.vstack([h, h[:1]]))) if len(h) >= 3 else 0.0)
    g = b.finish()
    return pa.StructArray.from_arrays([pa.array(nv, pa.int32()), pa.array(ar, pa.float64()), g],
                                      fields=[pa.field("n_vertices", pa.int32()), pa.field("area_deg2", pa.float64()),
                                              pa.field("geom", g.type)])


def hull_candidates(points: DataFrame, keys: list[str], x: str = "lon", y: str = "lat") -> DataFrame:
    """The points of each group that can be corners of its convex hull.

    Points strictly inside the octagon of the group's extreme points in x,
    y, x + y and x − y are dropped; what remains contains every hull corner.
    """
    px, py = F.col(x), F.col(y)
    pt = F.struct(px.alias("x"), py.alias("y"))
    ext = points.groupBy(*keys).agg(
        F.min_by(pt, px).alias("e0"), F.min_by(pt, px + py).alias("e1"), F.min_by(pt, py).alias("e2"),
        F.max_by(pt, px - py).alias("e3"), F.max_by(pt, px).alias("e4"), F.max_by(pt, px + py).alias("e5"),
        F.max_by(pt, py).alias("e6"), F.min_by(pt, px - py).alias("e7"))
    corners = [F.col(f"e{k}") for k in range(8)]
    inside = None
    for k in range(8):  # counter-clockwise octagon: strictly left of every edge
        a, b = corners[k], corners[(k + 1) % 8]
        left = (b["x"] - a["x"]) * (py - a["y"]) - (b["y"] - a["y"]) * (px - a["x"]) > 0
        inside = left if inside is None else inside & left
    return points.join(ext, keys).where(~inside).select(*keys, x, y)


def device_range_hulls(spark: SparkSession, folder: str) -> DataFrame:
    """Convex hull of each tracker's clean reports per day (polygon, line or point)."""
    p = tb.clean_pings(spark, folder, ["device_id", "recorded_at", "lon", "lat"])
    p = p.select("device_id", F.to_date("recorded_at").alias("day"), "lon", "lat")
    cand = hull_candidates(p, ["device_id", "day"])
    grouped = cand.groupBy("device_id", "day").agg(F.collect_list("lon").alias("xs"), F.collect_list("lat").alias("ys"))
    h = grouped.select("device_id", "day", _hull_udf(F.col("xs"), F.col("ys")).alias("h"))
    return encode_wkb(h.select("device_id", "day", "h.n_vertices", "h.area_deg2", F.col("h.geom").alias("geom")), "geom")


# ---------------------------------------------------------------- catchments

def _voronoi_cell(gx: float, gy: float, others: np.ndarray, box: tuple[float, float, float, float]) -> np.ndarray:
    """The box cut by the half-plane closer to (gx, gy) than to each other generator."""
    x0, y0, x1, y1 = box
    poly = np.array([[x0, y0], [x1, y0], [x1, y1], [x0, y1]], dtype=float)
    g = np.array([gx, gy])
    for o in others:
        n = o - g
        c = float(n @ (g + o) / 2.0)
        if len(poly) == 0:
            break
        s = poly @ n - c  # <= 0 keeps the side of g
        out = []
        for k in range(len(poly)):
            a, b = poly[k], poly[(k + 1) % len(poly)]
            sa, sb = s[k], s[(k + 1) % len(poly)]
            if sa <= 0:
                out.append(a)
            if (sa < 0 < sb) or (sb < 0 < sa):
                t = sa / (sa - sb)
                out.append(a + t * (b - a))
        poly = np.array(out) if out else np.zeros((0, 2))
    return poly



@F.arrow_udf(GEOMETRY)
def _cells_udf(gx: pa.Array, gy: pa.Array, all_x: pa.Array, all_y: pa.Array, box: pa.Array) -> pa.Array:
    b = _Builder()
    for i in range(len(gx)):
        xs = np.asarray(all_x[i].as_py(), dtype=float)
        ys = np.asarray(all_y[i].as_py(), dtype=float)
        x, y = gx[i].as_py(), gy[i].as_py()
        keep = (xs != x) | (ys != y)
        bx = box[i].as_py()
        cell = _voronoi_cell(x, y, np.column_stack([xs[keep], ys[keep]]), (bx["x0"], bx["y0"], bx["x1"], bx["y1"]))
        if len(cell) < 3:
            b.add((3, False, False, []))
            continue
        ring = np.vstack([cell, cell[:1]])
        if P.signed_area(ring) < 0:
            ring = ring[::-1]
        full = np.full((len(ring), 4), np.nan)
        full[:, 0:2] = ring
        b.add((3, False, False, [[full]]))
    return b.finish()


def site_generators(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct site locations, each represented by the smallest site_id standing there."""
    s = tb.sites(spark, folder).where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    return s.groupBy("lon", "lat").agg(F.min("site_id").alias("site_id"))


def site_catchments(spark: SparkSession, folder: str) -> DataFrame:
    """Reports and trackers per site catchment (nearest generator, planar degrees) and its Voronoi cell.

    The cells are computed first. A report's nearest generator owns a cell
    holding the report, so the cells' boxes (grown by a small margin) serve
    as the candidate index of a grid join, and the exact least distance, ties
    to the smallest site_id, decides among the candidates. Reports outside
    every cell box (beyond the cells' clipping box) are compared with all
    generators instead.
    """
    from geoweave.functions import geometry as G
    from geoweave.operators.join import box_pairs
    from geoweave.session import scratch_dir
    gens = site_generators(spark, folder)
    n = gens.count()
    if n > DEFAULT_BROADCAST_ROWS // 100:
        raise ValueError(f"{n} site generators is too many to carry as one array")
    ext = gens.agg(F.min("lon").alias("a"), F.min("lat").alias("b"), F.max("lon").alias("c"), F.max("lat").alias("d"))
    grow = F.greatest(F.col("c") - F.col("a"), F.col("d") - F.col("b"))
    box = ext.select(F.struct((F.col("a") - grow).alias("x0"), (F.col("b") - grow).alias("y0"),
                              (F.col("c") + grow).alias("x1"), (F.col("d") + grow).alias("y1")).alias("box"))
    all_xy = gens.agg(F.collect_list("lon").alias("ax"), F.collect_list("lat").alias("ay"))
    cells = gens.crossJoin(F.broadcast(box.crossJoin(all_xy))).select(
        "site_id", F.col("lon").alias("glon"), F.col("lat").alias("glat"),
        _cells_udf(F.col("lon"), F.col("lat"), F.col("ax"), F.col("ay"), F.col("box")).alias("cell_geom"))
    scratch_dir(spark, "catchments")
    cells = cells.checkpoint(eager=True)
    eps = 1e-9
    idx = G.with_bbox(cells.select("site_id", "glon", "glat", "cell_geom"), "cell_geom", "c_") \
        .where(F.col("c_xmin").isNotNull())
    idx = idx.withColumns({"c_xmin": F.col("c_xmin") - eps, "c_ymin": F.col("c_ymin") - eps,
                           "c_xmax": F.col("c_xmax") + eps, "c_ymax": F.col("c_ymax") + eps}).drop("cell_geom")
    p = tb.clean_pings(spark, folder, ["device_id", "lon", "lat"])
    pb = p.select("ping_id", "device_id", "lon", "lat", F.col("lon").alias("p_x0"), F.col("lat").alias("p_y0"),
                  F.col("lon").alias("p_x1"), F.col("lat").alias("p_y1"))
    cand = box_pairs(pb, idx, lbox=("p_x0", "p_y0", "p_x1", "p_y1"), rbox=("c_xmin", "c_ymin", "c_xmax", "c_ymax"))
    d2 = (F.col("glon") - F.col("lon")) * (F.col("glon") - F.col("lon")) \
        + (F.col("glat") - F.col("lat")) * (F.col("glat") - F.col("lat"))
    near = cand.groupBy("ping_id", "device_id").agg(F.min(F.struct(d2.alias("d2"), "site_id")).alias("n")) \
        .select("ping_id", "device_id", F.col("n.site_id").alias("site_id"))
    rest = p.join(near.select("ping_id"), "ping_id", "left_anti")
    arr = F.broadcast(gens.agg(F.array_sort(F.collect_list(F.struct("site_id", "lon", "lat"))).alias("gens")))
    far = rest.crossJoin(arr).select("ping_id", "device_id", F.array_min(F.transform("gens", lambda g: F.struct(
        ((g["lon"] - F.col("lon")) * (g["lon"] - F.col("lon")) + (g["lat"] - F.col("lat")) * (g["lat"] - F.col("lat")))
        .alias("d2"), g["site_id"].alias("site_id"))))["site_id"].alias("site_id"))
    counts = near.unionByName(far).groupBy("site_id") \
        .agg(F.count("*").alias("n_pings"), F.countDistinct("device_id").alias("n_devices"))
    out = cells.join(counts, "site_id", "left").select(
        "site_id", F.coalesce("n_pings", F.lit(0)).alias("n_pings"), F.coalesce("n_devices", F.lit(0)).alias("n_devices"),
        "cell_geom")
    return encode_wkb(out, "cell_geom")


# ---------------------------------------------------------------- concave ranges

_CONCAVE = T.StructType([T.StructField("n_holes", T.IntegerType()), T.StructField("area_deg2", T.DoubleType()),
                         T.StructField("geom", GEOMETRY)])


def _concave_udf(ratio: float, allow_holes: bool):
    @F.arrow_udf(_CONCAVE)
    def run(xs: pa.Array, ys: pa.Array) -> pa.Array:
        b, nh, ar = _Builder(), [], []
        for x, y in zip(xs.to_pylist(), ys.to_pylist()):
            pts = np.column_stack([np.asarray(x, dtype=float), np.asarray(y, dtype=float)])
            polys = P.concave_hull(pts, ratio, allow_holes)
            if polys:
                full = [[np.column_stack([r, np.full((len(r), 2), np.nan)]) for r in poly] for poly in polys]
                b.add((3, False, False, full) if len(full) == 1 else (6, False, False, full))
                ar.append(sum(abs(P.signed_area(p[0])) - sum(abs(P.signed_area(h)) for h in p[1:]) for p in polys))
                nh.append(sum(len(p) - 1 for p in polys))
            else:  # fewer than three points or all on one line: the convex hull (a point or a line)
                b.add(_hull_shape(P.convex_hull(pts)))
                ar.append(0.0)
                nh.append(0)
        g = b.finish()
        return pa.StructArray.from_arrays([pa.array(nh, pa.int32()), pa.array(ar, pa.float64()), g],
                                          fields=[pa.field("n_holes", pa.int32()), pa.field("area_deg2", pa.float64()),
                                                  pa.field("geom", g.type)])
    return run


def device_concave_ranges(spark: SparkSession, folder: str, ratio: float = 0.5, allow_holes: bool = True) -> DataFrame:
    """Concave hull of each tracker's distinct daily report positions (Delaunay edge-length ratio, holes allowed).

    Repeated positions are collapsed by a map-side aggregate first. The
    triangulation of one tracker-day then runs on one row, since a concave
    hull, unlike a convex one, cannot be assembled from partial hulls; many
    tracker-days share each Arrow batch.
    """
    p = tb.clean_pings(spark, folder, ["device_id", "recorded_at", "lon", "lat"])
    pts = p.select("device_id", F.to_date("recorded_at").alias("day"), "lon", "lat").distinct()
    grouped = pts.groupBy("device_id", "day").agg(F.collect_list("lon").alias("xs"), F.collect_list("lat").alias("ys"))
    h = grouped.select("device_id", "day", F.size("xs").cast("int").alias("n_points"),
                       _concave_udf(ratio, allow_holes)(F.col("xs"), F.col("ys")).alias("h"))
    return encode_wkb(h.select("device_id", "day", "n_points", "h.n_holes", "h.area_deg2",
                               F.col("h.geom").alias("geom")), "geom")


# ---------------------------------------------------------------- SQL (DuckDB) stating the results

SITE_CATCHMENT_COUNTS_SQL = f"""
WITH {tb.CLEAN_PINGS_SQL},
g AS (SELECT lon, lat, min(site_id) AS site_id FROM service_sites
      WHERE lon IS NOT NULL AND lat IS NOT NULL GROUP BY lon, lat),
near AS (SELECT c.ping_id, c.device_id, g.site_id FROM clean c, g
         QUALIFY row_number() OVER (PARTITION BY c.ping_id
                                    ORDER BY (g.lon - c.lon) * (g.lon - c.lon) + (g.lat - c.lat) * (g.lat - c.lat),
                                             g.site_id) = 1)
SELECT g.site_id, count(near.ping_id) AS n_pings, count(DISTINCT near.device_id) AS n_devices
FROM g LEFT JOIN near USING (site_id) GROUP BY g.site_id"""
