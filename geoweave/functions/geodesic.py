"""Shortest paths on the WGS84 ellipsoid, exact to nanometres, and areas that they enclose.

A path on the ellipsoid is an arc of a great circle on an auxiliary sphere whose
latitudes are the reduced ones (Bessel's method; formulas as in Karney,
"Algorithms for geodesics", 2013). Length, longitude and the area down to the
equator are integrals along that arc. They are taken by Gauss-Legendre quadrature,
whose error is below the rounding of doubles. The steps run on Arrow batches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.functions.geodesy import AUTHALIC_RADIUS, WGS84_A, WGS84_F
from geoweave.sources.codec import _iter_geoms

_B = WGS84_A * (1 - WGS84_F)
_E2 = WGS84_F * (2 - WGS84_F)
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(20)


def _along(s1: np.ndarray, s2: np.ndarray, f) -> np.ndarray:
    """Integrals of f(sigma, rows) from s1 to s2."""
    half, mid = (s2 - s1) / 2, (s1 + s2) / 2
    return half * (f(mid[:, None] + half[:, None] * _NODES) @ _WEIGHTS)


def _reduced(lat: np.ndarray) -> np.ndarray:
    return np.arctan((1 - WGS84_F) * np.tan(np.radians(lat)))


def _stretch(sigma: np.ndarray, k2: np.ndarray) -> np.ndarray:
    return np.sqrt(1 + k2[:, None] * np.sin(sigma) ** 2)


def _lag(s1, s2, sin0, k2) -> np.ndarray:
    """How far longitude on the sphere runs ahead of that on the ellipsoid."""
    f = WGS84_F
    return f * sin0 * _along(s1, s2, lambda s: (2 - f) / (1 + (1 - f) * _stretch(s, k2)))


def _arc(b1, b2, omega):
    """The great circle between reduced latitudes b1 and b2, omega apart: its ends and the sine of its azimuth at the equator."""
    y, x = np.cos(b2) * np.sin(omega), np.cos(b1) * np.sin(b2) - np.sin(b1) * np.cos(b2) * np.cos(omega)
    length = np.arctan2(np.hypot(x, y), np.sin(b1) * np.sin(b2) + np.cos(b1) * np.cos(b2) * np.cos(omega))
    azimuth = np.arctan2(y, x)
    s1 = np.arctan2(np.sin(b1), np.cos(azimuth) * np.cos(b1))
    return s1, s1 + length, np.sin(azimuth) * np.cos(b1)


def _leaving(b1, b2, azimuth):
    """The path that leaves b1 at an azimuth, up to its first or only point at b2 beyond the turn: ends, sine, difference of longitude."""
    sin0 = np.sin(azimuth) * np.cos(b1)
    cos2 = np.sqrt(np.maximum((np.cos(azimuth) * np.cos(b1)) ** 2 + np.cos(b2) ** 2 - np.cos(b1) ** 2, 0))
    s1, s2 = np.arctan2(np.sin(b1), np.cos(azimuth) * np.cos(b1)), np.arctan2(np.sin(b2), cos2)
    omega = np.arctan2(sin0 * np.sin(s2), np.cos(s2)) - np.arctan2(sin0 * np.sin(s1), np.cos(s1))
    k2 = _E2 / (1 - _E2) * (1 - sin0 ** 2)
    return s1, s2, sin0, omega % (2 * np.pi) - _lag(s1, s2, sin0, k2)


def paths(lon1, lat1, lon2, lat2):
    """Shortest paths between points in degrees: reduced latitudes, longitude on the sphere, arc ends and equatorial sine."""
    b1, b2 = _reduced(lat1), _reduced(lat2)
    away = np.radians((lon2 - lon1 + 180) % 360 - 180)
    lam, sign = np.abs(away), np.where(away < 0, -1.0, 1.0)
    omega, change = lam.copy(), np.zeros(len(lam))
    for _ in range(20):
        s1, s2, sin0 = _arc(b1, b2, omega)
        ahead = lam + _lag(s1, s2, sin0, _E2 / (1 - _E2) * (1 - sin0 ** 2))
        change = np.abs(ahead - omega)
        omega = np.minimum(ahead, np.pi)
    s1, s2, sin0 = _arc(b1, b2, omega)
    # near the antipode the azimuth is halved in; seen from the point farther from the equator, taken to the south
    far = np.flatnonzero(change > 2e-15)
    if len(far):
        swap = np.abs(b2[far]) > np.abs(b1[far])
        p, q = np.where(swap, b2[far], b1[far]), np.where(swap, b1[far], b2[far])
        south = np.where(p > 0, -1.0, 1.0)
        p, q = np.minimum(p * south, -1e-14), q * south
        low, high = np.zeros(len(far)), np.full(len(far), np.pi)
        for _ in range(60):
            mid = (low + high) / 2
            short = _leaving(p, q, mid)[3] < lam[far]
            low, high = np.where(short, mid, low), np.where(short, high, mid)
        a, b, c, _ = _leaving(p, q, (low + high) / 2)
        s1[far], s2[far], sin0[far] = a, b, c
        omega[far] = np.minimum(lam[far] + _lag(a, b, c, _E2 / (1 - _E2) * (1 - c ** 2)), np.pi)
    return b1, b2, sign * omega, s1, s2, sin0


def lengths(lon1, lat1, lon2, lat2) -> np.ndarray:
    """Lengths in metres of the shortest paths between points in degrees."""
    _, _, _, s1, s2, sin0 = paths(lon1, lat1, lon2, lat2)
    k2 = _E2 / (1 - _E2) * (1 - sin0 ** 2)
    return _B * _along(s1, s2, lambda s: _stretch(s, k2))


def _to_equator(sin_b: np.ndarray) -> np.ndarray:
    """Area between the equator and a reduced latitude for each radian of longitude."""
    e, sin_phi = np.sqrt(_E2), sin_b / np.sqrt(1 - _E2 * (1 - sin_b ** 2))
    return _B ** 2 / 2 * (sin_phi / (1 - _E2 * sin_phi ** 2) + np.arctanh(e * sin_phi) / e)


def ring_area(lon: np.ndarray, lat: np.ndarray) -> float:
    """Area in square metres within a closed ring whose edges are shortest paths."""
    x1, y1, x2, y2 = lon[:-1], lat[:-1], lon[1:], lat[1:]
    b1, b2, omega, s1, s2, sin0 = paths(x1, y1, x2, y2)
    c2, f = AUTHALIC_RADIUS ** 2, WGS84_F
    k2, cos0 = _E2 / (1 - _E2) * (1 - sin0 ** 2), np.sqrt(1 - sin0 ** 2)
    t1, t2 = np.tan(b1 / 2), np.tan(b2 / 2)
    excess = 2 * np.arctan2(np.sin(np.abs(omega) / 2) * (t1 + t2), np.cos(omega / 2) * (1 + t1 * t2))

    def rest(s):
        """What the ellipsoid adds to the sphere; near a pole both factors of the first term vanish together."""
        sin_b = cos0[:, None] * np.sin(s)
        cos2 = np.maximum(1 - sin_b ** 2, 1e-300)
        held = _to_equator(sin_b)
        return sin0[:, None] * ((held - c2 * sin_b) / cos2 - held * f * (2 - f) / (1 + (1 - f) * _stretch(s, k2)))

    area = float(np.sum(np.sign(omega) * (c2 * excess + _along(s1, s2, rest))))
    turns = round(float(np.sum((x2 - x1 + 180) % 360 - 180)) / 360)
    # a ring around a pole holds what lies between it and the pole
    return abs(2 * np.pi * c2 - abs(area)) if turns else abs(area)


@F.arrow_udf(T.DoubleType())
def _length_udf(lon1: pa.Array, lat1: pa.Array, lon2: pa.Array, lat2: pa.Array) -> pa.Array:
    cols = [c.to_numpy(zero_copy_only=False).astype(float) for c in (lon1, lat1, lon2, lat2)]
    some = ~np.any([np.isnan(c) for c in cols], axis=0)
    out = np.full(len(some), np.nan)
    out[some] = lengths(*[c[some] for c in cols])
    return pa.array(out, pa.float64(), mask=~some)


def distance(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Length in metres of the shortest path on WGS84 between two points in degrees; null if a coordinate is."""
    return _length_udf(lon1, lat1, lon2, lat2)


_SIZE = T.StructType([T.StructField(n, T.DoubleType()) for n in ("area", "perimeter", "length")])


def size_of(g) -> tuple[float, float, float]:
    """Area, perimeter and length of a decoded shape."""
    area = around = length = 0.0
    for part in g[3] if g[0] not in (1, 4) else ():
        for k, r in enumerate(part):
            xy = np.asarray(r, float)[:, :2]
            run = float(lengths(xy[:-1, 0], xy[:-1, 1], xy[1:, 0], xy[1:, 1]).sum()) if len(xy) > 1 else 0.0
            if g[0] in (3, 6):
                around += run
                area += (1 if k == 0 else -1) * ring_area(xy[:, 0], xy[:, 1])
            else:
                length += run
    return area, around, length


@F.arrow_udf(_SIZE)
def _size_udf(col: pa.Array) -> pa.Array:
    rows = [None if g is None else dict(zip(("area", "perimeter", "length"), size_of(g), strict=True)) for g in _iter_geoms(col)]
    return pa.array(rows, pa.struct([(n, pa.float64()) for n in ("area", "perimeter", "length")]))


def size(g: Column | str) -> Column:
    """struct<area, perimeter, length> in metres of a shape in degrees, its edges being shortest paths on WGS84.

    Area is shells minus holes, whatever their orientation. Lines have only a
    length, polygons only area and perimeter; points have none of them.
    """
    return _size_udf(F.col(g) if isinstance(g, str) else g)
