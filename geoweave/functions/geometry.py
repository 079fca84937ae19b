"""Geometry expressions as native Spark Columns.

Everything here compiles to Catalyst expressions over the nested geometry
struct (``geoweave.layer.GEOMETRY``): no Python worker is involved, so these
run inside the JVM next to scans, joins and aggregates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from geoweave.layer import KIND_NAMES, PARTS, make_geometry, vertex

EARTH_RADIUS_MERCATOR = 6378137.0


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a lambda-bound variable).

    Referencing one large expression several times would otherwise copy
    the whole subtree into the plan each time.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


# ---------------------------------------------------------------- structure

def rings(g: Column | str) -> Column:
    """All rings or lines of all parts, in order."""
    return F.flatten(_c(g)["parts"])


def vertices(g: Column | str) -> Column:
    """All vertices of all parts, in order, repeats kept."""
    return F.flatten(rings(g))


def npoints(g: Column | str) -> Column:
    g = _c(g)
    return F.when(g.isNotNull(), F.size(vertices(g)))


def is_empty(g: Column | str) -> Column:
    g = _c(g)
    return F.when(g.isNotNull(), F.size(g["parts"]) == 0)


def ngeometries(g: Column | str) -> Column:
    """1 for a non-empty single kind, the member count for MULTI kinds, 0 when empty."""
    g = _c(g)
    n = F.size(g["parts"])
    return F.when(g.isNull(), None).when(g["kind"] <= 3, F.least(n, F.lit(1))).otherwise(n)


def geometry_type(g: Column | str) -> Column:
    g = _c(g)
    m = F.create_map(*[x for k, v in KIND_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return m[g["kind"]]


def dimension(g: Column | str) -> Column:
    g = _c(g)
    d = (F.when(g["kind"].isin(1, 4), 0).when(g["kind"].isin(2, 5), 1).otherwise(2))
    return F.when(g.isNull(), None).when(F.size(g["parts"]) == 0, -1).otherwise(d)


def n_holes(g: Column | str) -> Column:
    g = _c(g)
    return F.aggregate(g["parts"], F.lit(0), lambda acc, p: acc + F.greatest(F.size(p) - 1, F.lit(0)))


# ---------------------------------------------------------------- bounds

def _ords(g: Column, name: str) -> Column:
    return F.filter(F.transform(vertices(g), lambda v: v[name]), lambda a: a.isNotNull())


def xmin(g): return F.array_min(_ords(_c(g), "x"))
def xmax(g): return F.array_max(_ords(_c(g), "x"))
def ymin(g): return F.array_min(_ords(_c(g), "y"))
def ymax(g): return F.array_max(_ords(_c(g), "y"))
def zmin(g): return F.array_min(_ords(_c(g), "z"))
def zmax(g): return F.array_max(_ords(_c(g), "z"))
def mmin(g): return F.array_min(_ords(_c(g), "m"))
def mmax(g): return F.array_max(_ords(_c(g), "m"))


def with_bbox(df, g: str = "geom", prefix: str = ""):
    """Add xmin, ymin, xmax, ymax columns (NULL for NULL or empty shapes)."""
    return df.withColumns({f"{prefix}xmin": xmin(g), f"{prefix}ymin": ymin(g),
                           f"{prefix}xmax": xmax(g), f"{prefix}ymax": ymax(g)})


# ---------------------------------------------------------------- measures

def _pairs(r: Column, f) -> Column:
    """Apply f(a, b) to each consecutive vertex pair of a ring or line."""
    k = F.greatest(F.size(r) - 1, F.lit(0))
    return F.zip_with(F.slice(r, 1, k), F.slice(r, 2, k), f)


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda a, b: a + b)


def ring_signed_area(r: Column) -> Column:
    """Shoelace signed area (counter-clockwise positive), translated to the first vertex."""
    o = r[0]
    return _sum(_pairs(r, lambda a, b: (a["x"] - o["x"]) * (b["y"] - o["y"])
                       - (b["x"] - o["x"]) * (a["y"] - o["y"]))) / 2.0


def line_length(r: Column) -> Column:
    return _sum(_pairs(r, lambda a, b: F.hypot(b["x"] - a["x"], b["y"] - a["y"])))


def area(g: Column | str) -> Column:
    """Planar area: per polygon |shell| minus |holes| as stored; 0 for points and lines."""
    g = _c(g)
    poly = F.aggregate(g["parts"], F.lit(0.0), lambda acc, p: acc + _sum(F.transform(
        p, lambda r, i: F.when(i == 0, F.abs(ring_signed_area(r))).otherwise(-F.abs(ring_signed_area(r))))))
    return F.when(g.isNull(), None).when(g["kind"].isin(3, 6), poly).otherwise(F.lit(0.0))


def area_within_box(g: Column | str, x0: Column, y0: Column, x1: Column, y1: Column) -> Column:
    """The area that valid polygons share with an axis-parallel rectangle, without cutting them.

    Each edge adds the strip between itself and the rectangle's lower side;
    strips of a ring's forward and backward edges cancel outside the ring.
    """
    def clamp(v, low, high):
        return F.least(F.greatest(v, low), high)

    def strip(a, b):
        slope = (b["y"] - a["y"]) / (b["x"] - a["x"])
        xa, xb = clamp(a["x"], x0, x1), clamp(b["x"], x0, x1)
        ends = F.struct((xb - xa).alias("dx"), (a["y"] + (xa - a["x"]) * slope).alias("a"), (a["y"] + (xb - a["x"]) * slope).alias("b"))

        def mean_height(e):
            ca, cb = clamp(e["a"], y0, y1), clamp(e["b"], y0, y1)
            sloped = ((cb - ca) * ((ca + cb) / 2 - y0) + (y1 - y0) * (F.greatest(e["b"], y1) - F.greatest(e["a"], y1))) / (e["b"] - e["a"])
            return e["dx"] * F.when(e["a"] == e["b"], ca - y0).otherwise(sloped)
        return F.when(xa == xb, 0.0).otherwise(let(ends, mean_height))

    def ring(r, k):
        inside = F.abs(_sum(_pairs(r, strip)))
        return F.when(k == 0, inside).otherwise(-inside)
    return _sum(F.transform(_c(g)["parts"], lambda part: _sum(F.transform(part, ring))))


def perimeter(g: Column | str) -> Column:
    """Summed length of all polygon rings; 0 for other kinds."""
    g = _c(g)
    return F.when(g.isNull(), None).when(
        g["kind"].isin(3, 6), _sum(F.transform(rings(g), line_length))).otherwise(F.lit(0.0))


def length(g: Column | str) -> Column:
    """Planar length of lines; 0 for points and polygons."""
    g = _c(g)
    return F.when(g.isNull(), None).when(
        g["kind"].isin(2, 5), _sum(F.transform(rings(g), line_length))).otherwise(F.lit(0.0))


def centroid_xy(g: Column | str) -> Column:
    """Centre of mass of a polygonal shape (shells minus holes) as struct<x, y>.

    Each ring's moments are signed so shells add and holes subtract whatever
    their stored orientation. For lines, the length-weighted midpoint; for
    points, the mean.
    """
    g = _c(g)

    def ring_moments(r, sign):
        o = r[0]
        terms = _pairs(r, lambda a, b: F.struct(
            ((a["x"] - o["x"]) * (b["y"] - o["y"]) - (b["x"] - o["x"]) * (a["y"] - o["y"])).alias("c"),
            (a["x"] - o["x"] + b["x"] - o["x"]).alias("sx"),
            (a["y"] - o["y"] + b["y"] - o["y"]).alias("sy")))
        s = F.aggregate(terms, F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my")),
                        lambda acc, t: F.struct((acc["a"] + t["c"]).alias("a"),
                                                (acc["mx"] + t["c"] * t["sx"]).alias("mx"),
                                                (acc["my"] + t["c"] * t["sy"]).alias("my")))
        # moments about the origin from moments about o: M = M_o + A * o (times 6 for 2A scaling)
        return let(s, lambda s: F.struct(
            (sign * F.signum(s["a"]) * s["a"]).alias("a"),
            (sign * F.signum(s["a"]) * (s["mx"] + 3.0 * s["a"] * o["x"])).alias("mx"),
            (sign * F.signum(s["a"]) * (s["my"] + 3.0 * s["a"] * o["y"])).alias("my")))

    zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
    tot = F.aggregate(g["parts"], zero, lambda acc, p: F.aggregate(
        F.transform(p, lambda r, i: ring_moments(r, F.when(i == 0, 1.0).otherwise(-1.0))), acc,
        lambda a2, m: F.struct((a2["a"] + m["a"]).alias("a"), (a2["mx"] + m["mx"]).alias("mx"),
                               (a2["my"] + m["my"]).alias("my"))))
    poly = let(tot, lambda t: F.struct((t["mx"] / (3.0 * t["a"])).alias("x"), (t["my"] / (3.0 * t["a"])).alias("y")))

    def seg_moments(r):
        return _pairs(r, lambda a, b: F.struct(
            F.hypot(b["x"] - a["x"], b["y"] - a["y"]).alias("l"),
            ((a["x"] + b["x"]) / 2).alias("x"), ((a["y"] + b["y"]) / 2).alias("y")))

    segs = F.flatten(F.transform(rings(g), seg_moments))
    ls = F.aggregate(segs, zero, lambda acc, s: F.struct(
        (acc["a"] + s["l"]).alias("a"), (acc["mx"] + s["l"] * s["x"]).alias("mx"),
        (acc["my"] + s["l"] * s["y"]).alias("my")))
    line = let(ls, lambda t: F.struct((t["mx"] / t["a"]).alias("x"), (t["my"] / t["a"]).alias("y")))
    vs = vertices(g)
    pts = F.struct((_sum(F.transform(vs, lambda v: v["x"])) / F.size(vs)).alias("x"),
                   (_sum(F.transform(vs, lambda v: v["y"])) / F.size(vs)).alias("y"))
    return (F.when(g.isNull() | (F.size(g["parts"]) == 0), None)
            .when(g["kind"].isin(3, 6), poly).when(g["kind"].isin(2, 5), line).otherwise(pts))


# ---------------------------------------------------------------- editing

def map_vertices(g: Column | str, fn, has_z: Column | bool | None = None,
                 has_m: Column | bool | None = None) -> Column:
    """Apply ``fn(vertex) -> vertex`` to every vertex, keeping ring structure."""
    g = _c(g)
    parts = F.transform(g["parts"], lambda p: F.transform(p, lambda r: F.transform(r, fn)))
    out = make_geometry(g["kind"], parts, g["has_z"] if has_z is None else has_z,
                        g["has_m"] if has_m is None else has_m)
    return F.when(g.isNotNull(), out)


def affine(g: Column | str, a: float, b: float, xoff: float, d: float, e: float, yoff: float) -> Column:
    """x' = a·x + b·y + xoff, y' = d·x + e·y + yoff; Z and M pass through."""
    return map_vertices(g, lambda v: vertex(a * v["x"] + b * v["y"] + xoff,
                                            d * v["x"] + e * v["y"] + yoff, v["z"], v["m"]))


def affine_cols(g: Column | str, a: Column, b: Column, xoff: Column, d: Column, e: Column,
                yoff: Column) -> Column:
    """As ``affine`` with Column coefficients, e.g. a per-row or broadcast pivot."""
    return map_vertices(g, lambda v: vertex(a * v["x"] + b * v["y"] + xoff,
                                            d * v["x"] + e * v["y"] + yoff, v["z"], v["m"]))


def shift(g, dx: float = 0.0, dy: float = 0.0) -> Column:
    return affine(g, 1.0, 0.0, dx, 0.0, 1.0, dy)


def flip_coordinates(g) -> Column:
    return map_vertices(g, lambda v: vertex(v["y"], v["x"], v["z"], v["m"]))


def force_2d(g) -> Column:
    return map_vertices(g, lambda v: vertex(v["x"], v["y"]), F.lit(False), F.lit(False))


def to_web_mercator(g) -> Column:
    """EPSG:4326 longitude/latitude degrees to EPSG:3857 metres (spherical Mercator)."""
    R = EARTH_RADIUS_MERCATOR
    return map_vertices(g, lambda v: vertex(
        F.radians(v["x"]) * R,
        F.log(F.tan(F.lit(math.pi / 4) + F.radians(v["y"]) / 2)) * R, v["z"], v["m"]))


def from_web_mercator(g) -> Column:
    """EPSG:3857 metres to EPSG:4326 degrees, longitude first."""
    R = EARTH_RADIUS_MERCATOR
    return map_vertices(g, lambda v: vertex(
        F.degrees(v["x"] / R),
        F.degrees(2 * F.atan(F.exp(v["y"] / R)) - F.lit(math.pi / 2)), v["z"], v["m"]))


def lonlat_to_mercator_xy(lon: Column, lat: Column) -> tuple[Column, Column]:
    R = EARTH_RADIUS_MERCATOR
    return (F.radians(lon) * R, F.log(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2)) * R)


def mercator_to_lonlat(x: Column, y: Column) -> tuple[Column, Column]:
    R = EARTH_RADIUS_MERCATOR
    return (F.degrees(x / R), F.degrees(2 * F.atan(F.exp(y / R)) - F.lit(math.pi / 2)))


def promote_multi(g) -> Column:
    """Single kinds become their MULTI form; MULTI kinds are unchanged."""
    g = _c(g)
    return F.when(g.isNotNull(), make_geometry(
        F.when(g["kind"] <= 3, g["kind"] + 3).otherwise(g["kind"]), g["parts"], g["has_z"], g["has_m"]))


def remove_repeated_points(g, tolerance: float = 0.0) -> Column:
    """Drop a vertex within ``tolerance`` of the vertex kept before it; ring ends stay."""
    g = _c(g)

    def clean(r):
        n = F.size(r)
        kept = F.aggregate(
            F.slice(r, 2, F.greatest(n - 2, F.lit(0))), F.array(r[0]),
            lambda acc, v: F.when(F.hypot(v["x"] - F.element_at(acc, -1)["x"],
                                          v["y"] - F.element_at(acc, -1)["y"]) <= tolerance, acc)
            .otherwise(F.concat(acc, F.array(v))))
        last = F.element_at(r, -1)
        # the last vertex is kept (it closes rings) unless it repeats a non-first kept vertex of an open line
        return F.when(n <= 1, r).otherwise(F.concat(kept, F.array(last)))

    def fix_part(p):
        return F.transform(p, clean)

    out = make_geometry(g["kind"], F.transform(g["parts"], fix_part), g["has_z"], g["has_m"])
    return F.when(g.isNotNull(), F.when(g["kind"].isin(1, 4), g).otherwise(out))


def envelope(g) -> Column:
    from geoweave.layer import rectangle
    return rectangle(xmin(g), ymin(g), xmax(g), ymax(g))


def is_closed_ring(r: Column) -> Column:
    return (F.size(r) >= 2) & (r[0]["x"] == F.element_at(r, -1)["x"]) & (r[0]["y"] == F.element_at(r, -1)["y"])


def empty_parts() -> Column:
    return F.array().cast(PARTS)
