"""Geometry layout and layer tags.

A geometry column is a Spark struct whose coordinates stay visible to
Catalyst, so measuring, moving and testing shapes runs as JVM expressions:

    struct<kind: int,                 -- OGC code: 1 point .. 6 multipolygon
           has_z: boolean, has_m: boolean,
           parts: array<array<array<struct<x, y, z, m: double>>>>>

``parts`` is always three levels deep: part -> ring (or line) -> vertex.
A POINT is ``[[[v]]]``, a LINESTRING ``[[[v, ...]]]``, a POLYGON
``[[shell, hole, ...]]`` and the MULTI forms hold one such entry per member.
An empty geometry has no parts; a NULL geometry is a NULL struct.

The CRS travels in the geometry field's metadata under the ``spatial`` key,
e.g. ``{"spatial": {"crs": "EPSG:3857", "geographic": false}}``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINT, LINESTRING, POLYGON, MULTIPOINT, MULTILINESTRING, MULTIPOLYGON = 1, 2, 3, 4, 5, 6

# OGC geometry kind names by code, as written in WKT and reported by profiles.
KIND_NAMES = {1: "POINT", 2: "LINESTRING", 3: "POLYGON", 4: "MULTIPOINT",
              5: "MULTILINESTRING", 6: "MULTIPOLYGON"}

VERTEX = T.StructType([T.StructField(n, T.DoubleType()) for n in ("x", "y", "z", "m")])
PARTS = T.ArrayType(T.ArrayType(T.ArrayType(VERTEX)))
GEOMETRY = T.StructType([
    T.StructField("kind", T.IntegerType()),
    T.StructField("has_z", T.BooleanType()),
    T.StructField("has_m", T.BooleanType()),
    T.StructField("parts", PARTS),
])

# Coordinate reference systems this library knows how to reason about.
# Equivalent spellings are normalised to one label.
_CRS_ALIASES = {"OGC:CRS84": "EPSG:4326", "CRS84": "EPSG:4326", "WGS84": "EPSG:4326",
                "EPSG:900913": "EPSG:3857", "EPSG:3785": "EPSG:3857"}
_GEOGRAPHIC = {"EPSG:4326", "EPSG:4258", "EPSG:4269", "EPSG:4267"}


def normalize_crs(crs: str | None) -> str | None:
    """Upper-case, trim and map equivalent names (OGC:CRS84 -> EPSG:4326)."""
    if crs is None:
        return None
    c = crs.strip().upper().replace(" ", "")
    return _CRS_ALIASES.get(c, c)


def is_geographic(crs: str | None) -> bool:
    return normalize_crs(crs) in _GEOGRAPHIC


def tag(df: DataFrame, geom_col: str, crs: str | None) -> DataFrame:
    """Attach the CRS tag to ``geom_col``'s field metadata."""
    crs = normalize_crs(crs)
    meta = {"spatial": {"crs": crs, "geographic": is_geographic(crs), "active": True}}
    return df.withMetadata(geom_col, meta)


def crs_of(df: DataFrame, geom_col: str = "geom") -> str | None:
    meta = df.schema[geom_col].metadata or {}
    return (meta.get("spatial") or {}).get("crs")


def require_same_crs(x: DataFrame, y: DataFrame, x_col: str = "geom", y_col: str = "geom") -> None:
    """Two-layer jobs refuse layers in different CRSs; nothing is reprojected silently."""
    cx, cy = crs_of(x, x_col), crs_of(y, y_col)
    if cx is not None and cy is not None and normalize_crs(cx) != normalize_crs(cy):
        raise ValueError(f"CRS mismatch: {cx} vs {cy}; reproject one layer first")


def vertex(x: Column, y: Column, z: Column | None = None, m: Column | None = None) -> Column:
    nul = F.lit(None).cast("double")
    return F.struct(x.cast("double").alias("x"), y.cast("double").alias("y"),
                    (z.cast("double") if z is not None else nul).alias("z"),
                    (m.cast("double") if m is not None else nul).alias("m"))


def make_geometry(kind: Column | int, parts: Column, has_z: Column | bool = False,
                  has_m: Column | bool = False) -> Column:
    def lit(v):
        return v if isinstance(v, Column) else F.lit(v)
    return F.struct(lit(kind).cast("int").alias("kind"), lit(has_z).alias("has_z"),
                    lit(has_m).alias("has_m"), parts.cast(PARTS).alias("parts"))


def point(x: Column, y: Column, z: Column | None = None, m: Column | None = None) -> Column:
    """A POINT geometry from coordinate columns; NULL when x or y is NULL."""
    g = make_geometry(POINT, F.array(F.array(F.array(vertex(x, y, z, m)))),
                      F.lit(z is not None), F.lit(m is not None))
    return F.when(x.isNotNull() & y.isNotNull(), g)


def rectangle(xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    """A counter-clockwise POLYGON with the four bounds as corners."""
    ring = F.array(vertex(xmin, ymin), vertex(xmax, ymin), vertex(xmax, ymax),
                   vertex(xmin, ymax), vertex(xmin, ymin))
    g = make_geometry(POLYGON, F.array(F.array(ring)))
    return F.when(xmin.isNotNull() & ymin.isNotNull() & xmax.isNotNull() & ymax.isNotNull(), g)
