"""Linear referencing on line vertices, as native Columns.

Distances along a line are 2D planar; M values are interpolated linearly
along each segment. Lines are ``array<struct<x, y, z, m>>`` (one part).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from geoweave.functions.geometry import let
from geoweave.layer import vertex

SEG = "struct<ax:double, ay:double, am:double, bx:double, by:double, bm:double, len:double, end:double>"


def segments(line: Column) -> Column:
    """Segments of a line with their 2D length and cumulative distance at their end."""
    k = F.greatest(F.size(line) - 1, F.lit(0))
    raw = F.zip_with(F.slice(line, 1, k), F.slice(line, 2, k), lambda a, b: F.struct(
        a["x"].alias("ax"), a["y"].alias("ay"), a["m"].alias("am"),
        b["x"].alias("bx"), b["y"].alias("by"), b["m"].alias("bm"),
        F.hypot(b["x"] - a["x"], b["y"] - a["y"]).alias("len"), F.lit(0.0).alias("end")))
    withcum = F.aggregate(raw, F.struct(F.lit(0.0).alias("t"), F.array().cast(f"array<{SEG}>").alias("out")),
                          lambda acc, s: F.struct((acc["t"] + s["len"]).alias("t"),
                                                  F.concat(acc["out"], F.array(s.withField("end", acc["t"] + s["len"])))
                                                  .alias("out")))
    return withcum["out"]


def _interp(s: Column, t: Column) -> Column:
    return vertex(s["ax"] + t * (s["bx"] - s["ax"]), s["ay"] + t * (s["by"] - s["ay"]), None,
                  s["am"] + t * (s["bm"] - s["am"]))


def point_at_distance(segs: Column, d: Column) -> Column:
    """Vertex at planar distance ``d`` from the start (clamped to the line's ends)."""
    n = F.size(segs)
    j = F.least(F.size(F.filter(segs, lambda s: s["end"] < d)), n - 1)

    def at(s):
        start = s["end"] - s["len"]
        t = F.when(s["len"] == 0, 0.0).otherwise(
            F.least(F.greatest((d - start) / s["len"], F.lit(0.0)), F.lit(1.0)))
        return _interp(s, t)

    return F.when(n > 0, let(F.element_at(segs, j + 1), at))


def line_total(segs: Column) -> Column:
    return F.coalesce(F.element_at(segs, -1)["end"], F.lit(0.0))


def substring(line: Column, start_frac: float, end_frac: float) -> Column:
    """The stretch between two length fractions, with the original vertices in between."""
    def cut(segs):
        total = line_total(segs)
        d0, d1 = total * start_frac, total * end_frac
        inner = F.transform(F.filter(segs, lambda s: (s["end"] > d0) & (s["end"] < d1)),
                            lambda s: vertex(s["bx"], s["by"], None, s["bm"]))
        return F.concat(F.array(point_at_distance(segs, d0)), inner, F.array(point_at_distance(segs, d1)))
    return let(segments(line), cut)


def points_at_measure(line: Column, measure: float) -> Column:
    """Points where linearly interpolated M equals ``measure`` (segment ends inclusive)."""
    hit = F.filter(segments(line), lambda s: (F.least(s["am"], s["bm"]) <= measure) & (F.greatest(s["am"], s["bm"]) >= measure))
    return F.transform(hit, lambda s: _interp(
        s, F.when(s["bm"] == s["am"], 0.0).otherwise((F.lit(measure) - s["am"]) / (s["bm"] - s["am"]))))


def clip_by_measure(line: Column, m0: float, m1: float) -> Column:
    """Runs of a line whose M lies in [m0, m1], ends interpolated: array<array<vertex>>."""
    segs = segments(line)

    def piece(s):
        dm = s["bm"] - s["am"]
        ta = F.when(dm == 0, 0.0).otherwise((F.lit(m0) - s["am"]) / dm)
        tb = F.when(dm == 0, 1.0).otherwise((F.lit(m1) - s["am"]) / dm)
        lo = F.greatest(F.least(ta, tb), F.lit(0.0))
        hi = F.least(F.greatest(ta, tb), F.lit(1.0))
        ok = F.when(dm == 0, s["am"].between(m0, m1)).otherwise(lo < hi)
        lo = F.when(dm == 0, 0.0).otherwise(lo)
        hi = F.when(dm == 0, 1.0).otherwise(hi)
        return F.struct(ok.alias("ok"), lo.alias("lo"), hi.alias("hi"),
                        _interp(s, lo).alias("p"), _interp(s, hi).alias("q"))

    pieces = F.filter(F.transform(segs, piece), lambda p: p["ok"])
    VT = "struct<x:double,y:double,z:double,m:double>"
    init = F.struct(F.lit(False).alias("open"), F.array().cast(f"array<array<{VT}>>").alias("runs"))

    def step(acc, p):
        runs = acc["runs"]
        n = F.size(runs)
        cont = acc["open"] & (p["lo"] == 0.0)
        extended = F.concat(F.slice(runs, 1, F.greatest(n - 1, F.lit(0))),
                            F.array(F.concat(F.element_at(runs, -1), F.array(p["q"]))))
        fresh = F.concat(runs, F.array(F.array(p["p"], p["q"])))
        return F.struct((p["hi"] == 1.0).alias("open"), F.when(cont, extended).otherwise(fresh).alias("runs"))

    return F.aggregate(pieces, init, step)["runs"]
