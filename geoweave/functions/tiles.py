"""Web Mercator map tiles (slippy-map X/Y and quadkeys) as native Columns."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_LAT = 85.05112878


def tile_xy(lon: Column, lat: Column, level: int) -> tuple[Column, Column]:
    """Tile column and row at ``level``; rows grow southwards, both clamped to [0, 2^level - 1]."""
    n = float(2 ** level)
    phi = F.radians(F.least(F.greatest(lat, F.lit(-MAX_LAT)), F.lit(MAX_LAT)))
    tx = F.floor((lon + 180.0) / 360.0 * n)
    ty = F.floor((1.0 - F.log(F.tan(phi) + 1.0 / F.cos(phi)) / math.pi) / 2.0 * n)
    hi = F.lit(int(n) - 1)

    def clamp(c):
        return F.least(F.greatest(c, F.lit(0)), hi).cast("int")

    return clamp(tx), clamp(ty)


def quadkey(tx: Column, ty: Column, level: int) -> Column:
    """Quadkey string, most significant digit first; digit = x bit + 2 * y bit."""
    digits = [
        (F.shiftright(tx, level - 1 - i).bitwiseAND(1) + 2 * F.shiftright(ty, level - 1 - i).bitwiseAND(1))
        .cast("string") for i in range(level)]
    return F.concat(*digits)


def tile_bounds(tx: Column, ty: Column, level: int) -> dict[str, Column]:
    """West, south, east and north edges of a tile in degrees."""
    n = float(2 ** level)

    def lat_of(row):
        return F.degrees(F.atan(F.sinh(F.lit(math.pi) * (1.0 - 2.0 * row / n))))

    return {"west": tx / n * 360.0 - 180.0, "south": lat_of(ty + 1),
            "east": (tx + 1) / n * 360.0 - 180.0, "north": lat_of(ty)}


def quadkey_to_xy(qk: Column) -> tuple[Column, Column]:
    """Inverse of ``quadkey`` for keys of any length."""
    digits = F.transform(F.split(qk, ""), lambda d: d.cast("int"))
    tx = F.aggregate(digits, F.lit(0), lambda acc, d: acc * 2 + F.when(d.bitwiseAND(1) == 1, 1).otherwise(0))
    ty = F.aggregate(digits, F.lit(0), lambda acc, d: acc * 2 + F.when(d.bitwiseAND(2) == 2, 1).otherwise(0))
    return tx, ty
