"""Map projections between longitude and latitude and planar coordinates, as native Columns.

Transverse Mercator follows Krüger's series in the third flattening (Karney,
"Transverse Mercator with an accuracy of a few nanometers", 2011); the equal-area
projections follow Snyder, "Map Projections: A Working Manual" (1987), with the
latitude found again by a series and one Newton step. Datums are taken as equal:
WGS 84, ETRS89 and NAD83 differ by less than two metres.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from geoweave.functions import geometry as G
from geoweave.layer import vertex

WGS84, GRS80 = 298.257223563, 298.257222101
RADIUS = 6378137.0
#: Scale and false easting of every UTM zone, and the false northing south of the equator.
UTM_SCALE, UTM_EAST, UTM_SOUTH = 0.9996, 500000.0, 10000000.0

XY = Callable[[Column, Column], tuple[Column, Column]]


@dataclass(frozen=True)
class Projection:
    """``forward`` takes longitude and latitude in degrees to x and y in metres; ``back`` undoes it."""
    forward: XY
    back: XY


def transverse_mercator(lon0: float, scale: float, east: float, north: float, inverse_flattening: float) -> Projection:
    f = 1 / inverse_flattening
    n, e = f / (2 - f), math.sqrt(f * (2 - f))
    radius = RADIUS / (1 + n) * (1 + n ** 2 / 4 + n ** 4 / 64 + n ** 6 / 256)
    # Krüger's coefficients of sin 2jx cosh 2jy, to the planar coordinates and back
    ahead = (n / 2 - 2 * n ** 2 / 3 + 5 * n ** 3 / 16 + 41 * n ** 4 / 180 - 127 * n ** 5 / 288,
             13 * n ** 2 / 48 - 3 * n ** 3 / 5 + 557 * n ** 4 / 1440 + 281 * n ** 5 / 630,
             61 * n ** 3 / 240 - 103 * n ** 4 / 140 + 15061 * n ** 5 / 26880,
             49561 * n ** 4 / 161280 - 179 * n ** 5 / 168)
    again = (n / 2 - 2 * n ** 2 / 3 + 37 * n ** 3 / 96 - n ** 4 / 360 - 81 * n ** 5 / 512,
             n ** 2 / 48 + n ** 3 / 15 - 437 * n ** 4 / 1440 + 46 * n ** 5 / 105,
             17 * n ** 3 / 480 - 37 * n ** 4 / 840 - 209 * n ** 5 / 4480,
             4397 * n ** 4 / 161280 - 11 * n ** 5 / 504)

    def series(coefficients, xi, eta, sign):
        x = sum(c * F.sin(2 * j * xi) * F.cosh(2 * j * eta) for j, c in enumerate(coefficients, 1))
        y = sum(c * F.cos(2 * j * xi) * F.sinh(2 * j * eta) for j, c in enumerate(coefficients, 1))
        return xi + sign * x, eta + sign * y

    def conformal(tan_lat):
        """Tangent of the conformal latitude."""
        sigma = F.sinh(e * F.atanh(e * tan_lat / F.sqrt(1 + tan_lat * tan_lat)))
        return tan_lat * F.sqrt(1 + sigma * sigma) - sigma * F.sqrt(1 + tan_lat * tan_lat)

    def forward(lon, lat):
        away, t = F.radians(lon - lon0), conformal(F.tan(F.radians(lat)))
        xi, eta = F.atan2(t, F.cos(away)), F.asinh(F.sin(away) / F.hypot(t, F.cos(away)))
        xi, eta = series(ahead, xi, eta, 1)
        return east + scale * radius * eta, north + scale * radius * xi

    def back(x, y):
        xi, eta = series(again, (y - north) / (scale * radius), (x - east) / (scale * radius), -1)
        conform = F.sin(xi) / F.hypot(F.sinh(eta), F.cos(xi))

        def nearer(t, _):
            """Newton's step to the latitude with this conformal latitude."""
            at = conformal(t)
            return t + (conform - at) / F.sqrt(1 + at * at) * (1 + (1 - e * e) * t * t) / ((1 - e * e) * F.sqrt(1 + t * t))
        tan_lat = F.aggregate(F.array(*[F.lit(0)] * 4), conform / F.lit(1 - e * e), nearer)
        return lon0 + F.degrees(F.atan2(F.sinh(eta), F.cos(xi))), F.degrees(F.atan(tan_lat))

    return Projection(forward, back)


class _Authalic:
    """Snyder's q, which measures area from the equator, and its inverse."""

    def __init__(self, inverse_flattening: float):
        f = 1 / inverse_flattening
        self.e2 = f * (2 - f)
        self.e = math.sqrt(self.e2)
        s = 1.0
        self.pole = (1 - self.e2) * (s / (1 - self.e2) + math.atanh(self.e) / self.e)

    def q(self, sin_lat: Column) -> Column:
        return (1 - self.e2) * (sin_lat / (1 - self.e2 * sin_lat * sin_lat) + F.atanh(self.e * sin_lat) / self.e)

    def value(self, lat: float) -> tuple[float, float]:
        """q and the radius of the parallel (as a share of the equator's) at a latitude in degrees."""
        s = math.sin(math.radians(lat))
        q = (1 - self.e2) * (s / (1 - self.e2 * s * s) + math.atanh(self.e * s) / self.e)
        return q, math.cos(math.radians(lat)) / math.sqrt(1 - self.e2 * s * s)

    def latitude(self, q: Column) -> Column:
        """The latitude in degrees with this q."""
        e2, b = self.e2, F.asin(F.greatest(F.least(q / self.pole, F.lit(1.0)), F.lit(-1.0)))
        near = b + (e2 / 3 + 31 * e2 ** 2 / 180 + 517 * e2 ** 3 / 5040) * F.sin(2 * b) \
            + (23 * e2 ** 2 / 360 + 251 * e2 ** 3 / 3780) * F.sin(4 * b) + 761 * e2 ** 3 / 45360 * F.sin(6 * b)

        def nearer(lat):
            s = F.sin(lat)
            return lat + (q - self.q(s)) * F.pow(1 - e2 * s * s, 2) / (2 * (1 - e2) * F.greatest(F.cos(lat), F.lit(1e-6)))
        return F.degrees(G.let(near, nearer))


def equal_area_azimuthal(lon0: float, lat0: float, east: float, north: float, inverse_flattening: float) -> Projection:
    """Lambert's azimuthal equal-area projection about a point that is no pole."""
    of = _Authalic(inverse_flattening)
    q0, across = of.value(lat0)
    b0, radius = math.asin(q0 / of.pole), RADIUS * math.sqrt(of.pole / 2)
    d = RADIUS * across / (radius * math.cos(b0))

    def forward(lon, lat):
        sin_b = of.q(F.sin(F.radians(lat))) / of.pole
        cos_b, away = F.sqrt(F.greatest(1 - sin_b * sin_b, F.lit(0.0))), F.radians(lon - lon0)
        reach = radius * F.sqrt(2 / (1 + math.sin(b0) * sin_b + math.cos(b0) * cos_b * F.cos(away)))
        return (east + d * reach * cos_b * F.sin(away),
                north + reach / d * (math.cos(b0) * sin_b - math.sin(b0) * cos_b * F.cos(away)))

    def back(x, y):
        x, y = (x - east) / d, (y - north) * d
        rho = F.hypot(x, y)
        c = 2 * F.asin(rho / (2 * radius))
        share = F.when(rho == 0, 0.0).otherwise(F.sin(c) / rho)
        sin_b = F.cos(c) * math.sin(b0) + y * share * math.cos(b0)
        lon = F.atan2(x * share, math.cos(b0) * F.cos(c) - y * share * math.sin(b0))
        return lon0 + F.degrees(lon), of.latitude(of.pole * sin_b)

    return Projection(forward, back)


def equal_area_conic(lon0: float, lat0: float, lat1: float, lat2: float, east: float, north: float, inverse_flattening: float) -> Projection:
    """Albers' equal-area conic projection with two standard parallels."""
    of = _Authalic(inverse_flattening)
    (q0, _), (q1, m1), (q2, m2) = of.value(lat0), of.value(lat1), of.value(lat2)
    n = (m1 ** 2 - m2 ** 2) / (q2 - q1)
    c = m1 ** 2 + n * q1
    rho0 = RADIUS * math.sqrt(c - n * q0) / n

    def forward(lon, lat):
        rho, theta = RADIUS * F.sqrt(c - n * of.q(F.sin(F.radians(lat)))) / n, n * F.radians(lon - lon0)
        return east + rho * F.sin(theta), north + rho0 - rho * F.cos(theta)

    def back(x, y):
        x, y = x - east, rho0 - (y - north)
        sign = math.copysign(1.0, n)
        q = (c - (x * x + y * y) * n * n / RADIUS ** 2) / n
        return lon0 + F.degrees(F.atan2(sign * x, sign * y)) / n, of.latitude(q)

    return Projection(forward, back)


def projection(crs: str) -> Projection | None:
    """The projection of an EPSG code; None for longitude and latitude.

    Known are web Mercator (3857), all UTM zones (326xx, 327xx, 258xx, 269xx),
    equal-area Europe (3035) and the equal-area conterminous United States (5070).
    """
    if crs == "EPSG:4326":
        return None
    if crs == "EPSG:3857":
        return Projection(G.lonlat_to_mercator_xy, G.mercator_to_lonlat)
    if crs == "EPSG:3035":
        return equal_area_azimuthal(10, 52, 4321000, 3210000, GRS80)
    if crs == "EPSG:5070":
        return equal_area_conic(-96, 23, 29.5, 45.5, 0, 0, GRS80)
    zone = re.fullmatch(r"EPSG:(326|327|258|269)(\d\d)", crs)
    if zone and 1 <= int(zone[2]) <= 60:
        return utm(int(zone[2]), zone[1] == "327", WGS84 if zone[1] in ("326", "327") else GRS80)
    raise ValueError(f"no projection for {crs}; reproject upstream")


def utm(zone: int, south: bool = False, inverse_flattening: float = WGS84) -> Projection:
    return transverse_mercator(6 * zone - 183, UTM_SCALE, UTM_EAST, UTM_SOUTH if south else 0.0, inverse_flattening)


def reproject(g: Column | str, source: str, target: str) -> Column:
    """A shape with every vertex taken from one CRS to the other; Z and M pass through and edges stay straight."""
    a, b = projection(source), projection(target)

    steps = ([a.back] if a else []) + ([b.forward] if b else [])

    def stepped(at: Column, step: XY) -> Column:
        return G.let(at, lambda p: F.struct(*[c.alias(n) for c, n in zip(step(p["x"], p["y"]), "xy", strict=True)]))

    def moved(v: Column) -> Column:
        at = reduce(stepped, steps, F.struct(v["x"].alias("x"), v["y"].alias("y")))
        return G.let(at, lambda p: vertex(p["x"], p["y"], v["z"], v["m"]))
    return G.map_vertices(g, moved)
