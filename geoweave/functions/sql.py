"""Spatial functions for Spark SQL.

``register(spark)`` makes the per-shape steps callable from SQL under a
prefix (default ``gw_``): decoding and encoding, validity, repair, measures,
bounds and relations. The Arrow-batched steps are registered as they are;
the native measures are registered as Arrow steps over the geometry struct
too, so they are usable from SQL text, while DataFrame code keeps calling the
Column functions, which stay inside whole-stage code generation.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.operators import planar as P
from geoweave.operators import topology as TP
from geoweave.sources import codec
from geoweave.sources.codec import _iter_geoms


def _double_udf(fn):
    @F.arrow_udf(T.DoubleType())
    def run(col: pa.Array) -> pa.Array:
        return pa.array([None if g is None else fn(g) for g in _iter_geoms(col)], pa.float64())
    return run


def _area(g):
    if g[0] not in (3, 6):
        return 0.0
    areas = [[abs(P.signed_area(r)) for r in P.rings_xy([part])] for part in g[3]]
    return float(sum(2 * a[0] - sum(a) for a in areas if a))


def _length(g):
    if g[0] not in (2, 5):
        return 0.0
    return float(sum(np.hypot(*np.diff(np.asarray(p[0])[:, :2], axis=0).T).sum() for p in g[3]))


def _bound(k, fn):
    def get(g):
        pts = [np.asarray(r)[:, k] for p in g[3] for r in p]
        return float(fn(np.concatenate(pts))) if pts else None
    return get


def register(spark: SparkSession, prefix: str = "gw_") -> list[str]:
    """Register the SQL functions on ``spark`` and return their names."""
    fns = {
        "geom_from_wkt": codec._from_wkt_udf, "geom_from_wkb": codec._from_wkb_udf,
        "as_wkt": codec._to_wkt_udf, "as_wkb": codec._to_wkb_udf, "as_geojson": codec._to_geojson_udf,
        "is_valid": TP._is_valid_udf, "is_simple": TP._is_simple_udf, "make_valid": TP._make_valid_udf,
        "distance": TP._distance_udf,
        "area": _double_udf(_area), "length": _double_udf(_length),
        "xmin": _double_udf(_bound(0, np.min)), "xmax": _double_udf(_bound(0, np.max)),
        "ymin": _double_udf(_bound(1, np.min)), "ymax": _double_udf(_bound(1, np.max)),
    }
    for name, fn in fns.items():
        spark.udf.register(prefix + name, fn)
    return [prefix + n for n in fns]
