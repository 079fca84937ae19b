"""Topology as Columns: repair, validity, overlay pieces, areas of pairs.

Each function here is an Arrow-batched step over geometry struct columns. It
works on one shape (or one pair from a spatial join) at a time with the
``planar`` routines, so its cost grows with the rows Spark hands it and the
work spreads over all executors.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.layer import GEOMETRY
from geoweave.operators import planar as P
from geoweave.operators.relate import matrix, shape_of, common, rings_fit
from geoweave.sources.codec import _Builder, _iter_geoms


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def _xyzm(ring: np.ndarray) -> np.ndarray:
    out = np.full((len(ring), 4), np.nan)
    out[:, 0:2] = ring[:, 0:2]
    return out


def _poly_geometry(polys: list[list[np.ndarray]]):
    """Decoded-shape tuple for a list of polygons: POLYGON when one, MULTIPOLYGON otherwise."""
    parts = [[_xyzm(r) for r in p] for p in polys]
    if len(parts) == 1:
        return (3, False, False, parts)
    return (6, False, False, parts)


def _rings(g):
    return P.rings_xy(g[3]) if g is not None else []


# ---------------------------------------------------------------- single shapes

_REGION = T.StructType([T.StructField(n, T.DoubleType()) for n in ("area", "cx", "cy", "sx", "sy")])


def _outlines(shapes: pa.StructArray):
    """The segments of all polygons of an Arrow batch at once, as ``planar.edges_of`` gives them, and the row of each."""
    shapes = pa.concat_arrays([shapes])
    rows = shapes.field("parts")
    parts = rows.offsets.to_numpy()
    rings = rows.values.offsets.to_numpy()[parts[0]:parts[-1] + 1]
    points = rows.values.values.offsets.to_numpy()[rings[0]:rings[-1] + 1]
    vertices = rows.values.values.values
    xy = np.column_stack([vertices.field(n).to_numpy(zero_copy_only=False)[points[0]:points[-1]].astype(float) for n in "xy"])
    n = np.diff(points)
    row = np.repeat(np.repeat(np.repeat(np.arange(len(shapes)), np.diff(parts)), np.diff(rings)), n)
    points = points - points[0]
    after = np.arange(1, len(xy) + 1)
    after[points[1:][n > 0] - 1] = points[:-1][n > 0]  # rings close
    e = np.hstack([xy, xy[after]])
    kept = (e[:, 0] != e[:, 2]) | (e[:, 1] != e[:, 3])
    kept &= np.isin(shapes.field("kind").to_numpy(zero_copy_only=False), (3, 6))[row]
    return e[kept], row[kept]


def _in_steps(e: np.ndarray, row: np.ndarray, count: int, work_of):
    """Runs of rows whose work fits one step: (first row, row after the last, their segments, the row of each from 0)."""
    start = np.searchsorted(row, np.arange(count + 1))
    step = np.cumsum(work_of(np.diff(start))) // _PRODUCTS
    cuts = [0, *(np.nonzero(np.diff(step))[0] + 1), count]
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield a, b, e[start[a]:start[b]], row[start[a]:start[b]] - a


def _slabs(e: np.ndarray, group: np.ndarray, count: int):
    """Vertical slabs in which no two segments of a group cross, and the segments through each.

    Gives the sides and the group of every slab; then, ordered from below, slab,
    segment and height at the slab's middle of every passage. No segment may be upright.
    """
    n = np.bincount(group, minlength=count)
    g, i, j = _product(n, n)
    g, i, j = (v[i < j] for v in (g, i, j))
    (ax, ay, bx, by), (cx, cy, dx, dy) = e[i].T, e[j].T
    cross = (bx - ax) * (dy - cy) - (by - ay) * (dx - cx)
    with np.errstate(divide="ignore", invalid="ignore"):
        t = ((cx - ax) * (dy - cy) - (cy - ay) * (dx - cx)) / cross
        u = ((cx - ax) * (by - ay) - (cy - ay) * (bx - ax)) / cross
    hit = (cross != 0) & (t >= 0) & (t <= 1) & (u >= 0) & (u <= 1)
    xs = np.concatenate([e[:, 0], e[:, 2], (ax + t * (bx - ax))[hit]])
    of = np.concatenate([group, group, g[hit]])
    order = np.lexsort((xs, of))
    xs, of = xs[order], of[order]
    slab = np.nonzero((of[1:] == of[:-1]) & (xs[1:] > xs[:-1]))[0]
    x0, x1, of = xs[slab], xs[slab + 1], of[slab]
    _, s, k = _product(np.bincount(of, minlength=count), n)
    mid = (x0 + x1)[s] / 2
    through = (np.minimum(e[k, 0], e[k, 2]) < mid) & (np.maximum(e[k, 0], e[k, 2]) > mid)
    s, k, mid = s[through], k[through], mid[through]
    y = e[k, 1] + (mid - e[k, 0]) * ((e[k, 3] - e[k, 1]) / (e[k, 2] - e[k, 0]))
    order = np.lexsort((y, s))
    return x0, x1, of, s[order], k[order], y[order]


def _regions(e: np.ndarray, row: np.ndarray, count: int) -> np.ndarray:
    """(count, 5) area, centre of mass and inner point of each row's region, NaN where it has none."""
    out = np.full((count, 5), np.nan)
    out[:, 0] = 0.0
    upright = e[:, 0] == e[:, 2]
    e, row = e[~upright], row[~upright]
    if not len(e):
        return out
    x0, x1, of, s, k, y = _slabs(e, row, count)
    place = np.arange(len(s)) - np.searchsorted(s, s)
    low = np.nonzero((s[1:] == s[:-1]) & (place[:-1] % 2 == 0))[0]  # the region begins at every other segment
    of, xa, xb = of[s[low]], x0[s[low]], x1[s[low]]
    size, inner = (y[low + 1] - y[low]) * (xb - xa), np.column_stack([(xa + xb) / 2, (y[low] + y[low + 1]) / 2])
    order = np.lexsort((-size, of))
    best = order[np.unique(of[order], return_index=True)[1]]
    best = best[size[best] > 0]
    out[of[best], 3:5] = inner[best]
    origin = np.zeros((count, 2))  # moments about a corner of the shape keep their digits
    origin[row[::-1]] = e[::-1, 0:2]
    e, xa, xb = e - np.tile(origin[row], 2), xa - origin[of, 0], xb - origin[of, 0]

    def height(k, x):
        return e[k, 1] + (x - e[k, 0]) * ((e[k, 3] - e[k, 1]) / (e[k, 2] - e[k, 0]))
    a0, a1, b0, b1 = (height(k[i], x) for i in (low, low + 1) for x in (xa, xb))
    w, h0, h1 = xb - xa, b0 - a0, b1 - a1
    area = np.bincount(of, w * (h0 + h1) / 2, count)
    mx = np.bincount(of, w / 6 * (xa * h0 + (xa + xb) * (h0 + h1) + xb * h1), count)
    my = np.bincount(of, w / 6 * (b0 * b0 + b0 * b1 + b1 * b1 - a0 * a0 - a0 * a1 - a1 * a1), count)
    some = area > 0
    out[:, 0] = area
    out[some, 1:3] = np.column_stack([mx, my])[some] / area[some, None] + origin[some]
    return out


def _region_of(rings: list[np.ndarray]) -> list[float]:
    """``_regions`` of one shape of very many segments."""
    a, mx, my = P.region_moments(rings)
    return [a, *((mx / a, my / a) if a > 0 else (np.nan, np.nan)), *(P.interior_point(rings) or (np.nan, np.nan))]


def _regions_of(col: pa.Array) -> np.ndarray:
    found = [np.zeros((0, 5))]
    for a, b, e, row in _in_steps(*_outlines(col), len(col), np.square):
        alone = b - a == 1 and len(e) ** 2 > _PRODUCTS
        found.append(np.array([_region_of(_rings(next(_iter_geoms(col[a:b]))))]) if alone else _regions(e, row, b - a))
    return np.vstack(found)


@F.arrow_udf(_REGION)
def _region_udf(col: pa.Array) -> pa.Array:
    values = _regions_of(col)
    polygonal = np.isin(col.field("kind").fill_null(0).to_numpy(zero_copy_only=False), (3, 6)) & col.is_valid().to_numpy(zero_copy_only=False)
    return pa.StructArray.from_arrays([pa.array(v, pa.float64(), mask=~polygonal | np.isnan(v)) for v in values.T], names=_REGION.names)


def region(g) -> Column:
    """struct<area, cx, cy, sx, sy> of a polygonal shape's even-odd region:
    planar area, centre of mass and one point strictly inside."""
    return _region_udf(_col(g))


def _rings_valid(parts) -> bool:
    return P.polygon_is_valid(parts) and (sum(map(len, parts)) < 2 or rings_fit(parts))


@F.arrow_udf(GEOMETRY)
def _make_valid_udf(col: pa.Array) -> pa.Array:
    b = _Builder()
    for g in _iter_geoms(col):
        if g is None:
            b.add(None)
        elif g[0] not in (3, 6) or not g[3]:
            b.add(g if g[0] not in (3, 6) else (g[0], False, False, []))
        elif _rings_valid(g[3]):
            b.add(g)
        else:
            polys = P.repair(_rings(g))
            b.add(_poly_geometry(polys) if polys else (3, False, False, []))
    return b.finish()


def make_valid(g) -> Column:
    """Valid shapes pass unchanged; invalid polygons become the valid (multi)polygon
    covering the region their rings enclose under the even-odd rule."""
    return _make_valid_udf(_col(g))


@F.arrow_udf(T.BooleanType())
def _is_valid_udf(col: pa.Array) -> pa.Array:
    out = []
    for g in _iter_geoms(col):
        if g is None:
            out.append(None)
        elif g[0] in (3, 6):
            out.append(_rings_valid(g[3]))
        elif g[0] in (2, 5):
            out.append(all(len(np.unique(p[0][:, 0:2], axis=0)) >= 2 for p in g[3]))
        else:
            out.append(True)
    return pa.array(out, pa.bool_())


def is_valid(g) -> Column:
    """OGC validity; ring orientation and repeated vertices do not make a shape invalid."""
    return _is_valid_udf(_col(g))


@F.arrow_udf(T.BooleanType())
def _is_simple_udf(col: pa.Array) -> pa.Array:
    out = []
    for g in _iter_geoms(col):
        if g is None:
            out.append(None)
        elif not g[3]:
            out.append(True)
        elif g[0] in (2, 5):
            out.append(P.line_is_simple(g[3]))
        elif g[0] in (3, 6):
            ok = True
            for r in P.rings_xy(g[3]):
                keep = np.concatenate([[True], np.any(r[1:] != r[:-1], axis=1)])
                if P._ring_self_contacts(r[keep]):
                    ok = False
                    break
            out.append(ok)
        else:
            pts = np.vstack([r[:, 0:2] for p in g[3] for r in p])
            out.append(len(np.unique(pts, axis=0)) == len(pts))
    return pa.array(out, pa.bool_())


def is_simple(g) -> Column:
    """No ring or line crosses or touches itself (closing points excepted)."""
    return _is_simple_udf(_col(g))


def _udf_geom_from(fn):
    @F.arrow_udf(GEOMETRY)
    def run(col: pa.Array) -> pa.Array:
        b = _Builder()
        for g in _iter_geoms(col):
            b.add(None if g is None else fn(g))
        return b.finish()
    return run


def _simplify_factory(tol):
    def simp(g):
        kind, hz, hm, parts = g
        if kind in (1, 4) or not parts:
            return g
        out = []
        for part in parts:
            rs = []
            for r in part:
                idx = P.douglas_peucker(r, tol)
                rs.append(r[idx])
            out.append(rs)
        return (kind, hz, hm, out)
    return simp


def simplify(g, tolerance: float) -> Column:
    """Douglas-Peucker per line or ring, end vertices kept, M carried by kept vertices."""
    return _udf_geom_from(_simplify_factory(float(tolerance)))(_col(g))


def _mrr(g):
    pts = np.vstack([r[:, 0:2] for p in g[3] for r in p]) if g[3] else np.zeros((0, 2))
    if len(pts) == 0:
        return (3, False, False, [])
    _, rect = P.min_rotated_rectangle(pts)
    if rect is None or len(rect) < 4:
        return (3, False, False, [])
    return (3, False, False, [[_xyzm(rect)]])


def min_rotated_rectangle(g) -> Column:
    """Least-area enclosing rectangle at any rotation (rotating calipers on the hull)."""
    return _udf_geom_from(_mrr)(_col(g))


_MIC = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType()),
                     T.StructField("radius", T.DoubleType())])


_CIRCLES = 100  # shapes whose grids are refined in one step


@F.arrow_udf(_MIC)
def _mic_udf(col: pa.Array) -> pa.Array:
    inner, out = _regions_of(col)[:, 3:5], np.full((len(col), 3), np.nan)
    for at in range(0, len(col), _CIRCLES):
        shapes = {k: _rings(g) for k, g in enumerate(_iter_geoms(col[at:at + _CIRCLES]), at) if g is not None and g[0] in (3, 6)}
        known = [k for k, rings in shapes.items() if rings]
        if known:
            out[known] = P.inscribed_circles([shapes[k] for k in known], inner[known])
    return pa.StructArray.from_arrays([pa.array(v, pa.float64(), mask=np.isnan(v)) for v in out.T], names=_MIC.names)


def max_inscribed_circle(g) -> Column:
    """struct<x, y, radius>: centre and radius of the largest inscribed disc, found to
    within max(width, height)/1000 of the shape's box."""
    return _mic_udf(_col(g))


# ---------------------------------------------------------------- pairs

_PAIR = T.StructType([T.StructField(n, T.DoubleType()) for n in ("inter", "a_only", "b_only")])


def _areas_of(pairs: list[tuple]) -> np.ndarray:
    """(pairs, 3) areas of A∩B, A−B and B−A, the slabs of all pairs cut and summed together."""
    out = np.zeros((len(pairs), 3))
    sides = [P.edges_of(_rings(g)) for p in pairs for g in p]
    n = np.array([len(e) for e in sides])
    e, group = np.vstack([*sides, np.zeros((0, 4))]), np.repeat(np.arange(len(sides)), n)
    level = e[:, 0] == e[:, 2]  # bounds no slab from above or below
    e, second, group = e[~level], group[~level] % 2 == 1, group[~level] // 2
    if not len(e):
        return out
    x0, x1, of, s, k, y = _slabs(e, group, len(pairs))
    # between neighbouring segments of a slab lies a trapezoid
    first = np.searchsorted(s, s)

    def inside(side: bool) -> np.ndarray:
        own = second[k] == side
        n = np.cumsum(own)
        return (n - n[first] + own[first])[:-1] % 2 == 1
    in_a, in_b = inside(False), inside(True)
    area = np.where(s[1:] == s[:-1], (y[1:] - y[:-1]) * (x1 - x0)[s[1:]], 0.0)
    for c, part in enumerate((in_a & in_b, in_a & ~in_b, in_b & ~in_a)):
        out[:, c] = np.bincount(of[s[1:]][part], area[part], minlength=len(pairs))
    return out


def _pair_areas(pairs: list[tuple]) -> np.ndarray:
    """The areas of each pair; a pair of very many segments is taken alone."""
    return np.array([P.pair_areas(*map(_rings, pairs[0]))]) if len(pairs) == 1 else _areas_of(pairs)


@F.arrow_udf(_PAIR)
def _pair_udf(a: pa.Array, b: pa.Array) -> pa.Array:
    rows = [v for _, v in _each_pair(a, b, _pair_areas, lambda na, nb: (na + nb) ** 2, empty=True)]
    return pa.StructArray.from_arrays([pa.array([None if v is None else float(v[k]) for v in rows], pa.float64()) for k in range(3)],
                                      names=["inter", "a_only", "b_only"])


def pair_areas(a, b) -> Column:
    """struct<inter, a_only, b_only>: the areas of A∩B, A−B and B−A of two polygonal regions."""
    return _pair_udf(_col(a), _col(b))


_OPS = {
    "intersection": lambda f: bool(f[0] and f[1]),
    "union": lambda f: bool(f[0] or f[1]),
    "difference": lambda f: bool(f[0] and not f[1]),
    "sym_difference": lambda f: bool(f[0] != f[1]),
}


def _contacts(ea: np.ndarray, eb: np.ndarray):
    """Shared boundary of two regions that meet without overlapping: lines, else points."""
    pieces = P._split(np.vstack([ea, eb]))
    mid = 0.5 * (pieces[:, 0:2] + pieces[:, 2:4])
    scale = max(1.0, float(np.max(np.abs(pieces)))) * 1e-12
    shared = P.on_edges(mid, ea, scale) & P.on_edges(mid, eb, scale)
    segs = pieces[shared]
    if len(segs):
        _, idx = np.unique(np.sort(segs.reshape(-1, 2, 2), axis=1).reshape(-1, 4), axis=0, return_index=True)
        segs = segs[np.sort(idx)]
        lines = [[_xyzm(np.array([[s[0], s[1]], [s[2], s[3]]]))] for s in segs]
        return (2, False, False, lines) if len(lines) == 1 else (5, False, False, lines)
    i, j, t, u, x, y, _ = P._crossings(ea, eb)
    pts = np.unique(np.column_stack([x, y]), axis=0) if len(x) else np.zeros((0, 2))
    parts = [[_xyzm(p[None, :])] for p in pts]
    if not parts:
        return (3, False, False, [])
    return (1, False, False, parts) if len(parts) == 1 else (4, False, False, parts)


def _turned(g, left: bool, known: dict) -> np.ndarray | None:
    """The outline of a polygon with one plain ring, its inside on the left or on the right; None for other shapes.

    ``known`` keeps the answers, as one shape is often paired with many.
    """
    rings = _rings(g)
    if len(rings) != 1:
        return None
    key = rings[0].tobytes(), left
    if key not in known:
        r = rings[0][np.concatenate([[True], np.any(rings[0][1:] != rings[0][:-1], axis=1)])]
        if len(r) < 4 or P._ring_self_contacts(r):
            known[key] = None
        else:
            known[key] = r if (P.signed_area(r) > 0) == left else np.vstack([r[1::-1], r[-2:0:-1]])
    return known[key]


def _nested(ga, gb, m: str | None, op: str, known: dict | None = None):
    """The overlay of two polygons of which one lies within the other, away from its outline; None for other pairs."""
    if m not in (_INSIDE, _AROUND) or op not in ("intersection", "sym_difference"):
        return None
    known = {} if known is None else known
    inner, outer = (ga, gb) if m == _INSIDE else (gb, ga)
    rings = [_turned(inner, True, known)] if op == "intersection" else [_turned(outer, True, known), _turned(inner, False, known)]
    return None if any(r is None for r in rings) else _poly_geometry([rings])


def _overlay_udf(op: str, keep_contacts: bool):
    keep = _OPS[op]

    @F.arrow_udf(GEOMETRY)
    def run(a: pa.Array, b: pa.Array) -> pa.Array:
        out, known = _Builder(), {}
        for ga, gb, (_, m) in zip(_iter_geoms(a), _iter_geoms(b), _each_pair(a, b, _places)):
            if ga is None or gb is None:
                out.add(None)
                continue
            nested = _nested(ga, gb, m, op, known)
            if nested:
                out.add(nested)
                continue
            if ga[3] and gb[3] and not {ga[0], gb[0]} <= {3, 6}:
                if op not in ("intersection", "difference"):
                    raise ValueError(f"{op} needs two polygonal shapes")
                out.add(common(ga, gb, op == "intersection"))
                continue
            ea, eb = P.edges_of(_rings(ga)), P.edges_of(_rings(gb))
            polys = P.build([ea, eb], keep)
            if polys:
                out.add(_poly_geometry(polys))
            elif keep_contacts and P.boundaries_meet(ea, eb):
                out.add(_contacts(ea, eb))
            else:
                out.add((3, False, False, []))
        return out.finish()
    return run


_OVERLAYS = {(op, k): _overlay_udf(op, k) for op in _OPS for k in (False, True)}


def overlay(a, b, op: str = "intersection", keep_contacts: bool = False) -> Column:
    """Overlay of two shapes: ``intersection`` and ``difference`` of any kinds, ``union`` and
    ``sym_difference`` of polygons. With ``keep_contacts``, an intersection of shapes that only
    touch is their shared boundary (lines or points) instead of an empty polygon."""
    return _OVERLAYS[(op, keep_contacts)](_col(a), _col(b))


_LINE_POLY = T.StructType([T.StructField("inside", T.DoubleType()), T.StructField("crosses", T.BooleanType())])


@F.arrow_udf(_LINE_POLY)
def _line_poly_udf(line: pa.Array, poly: pa.Array) -> pa.Array:
    ins, crs = [], []
    for gl, gp in zip(_iter_geoms(line), _iter_geoms(poly)):
        if gl is None or gp is None:
            ins.append(None), crs.append(None)
            continue
        parts = [p[0][:, 0:2] for p in gl[3]]
        length, crosses = P.line_inside_length(parts, _rings(gp))
        ins.append(float(length)), crs.append(bool(crosses))
    return pa.StructArray.from_arrays([pa.array(ins, pa.float64()), pa.array(crs, pa.bool_())],
                                      names=["inside", "crosses"])


def line_in_polygon(line, poly) -> Column:
    """struct<inside, crosses>: planar length of the line inside the closed polygon and
    whether it crosses the polygon (part in the interior, part outside)."""
    return _line_poly_udf(_col(line), _col(poly))


_PRODUCTS = 400_000  # segment pairs compared in one step


def _product(n1: np.ndarray, n2: np.ndarray):
    """Every item of a group on one side with every item of that group on the other: group, item, item."""
    n = n1 * n2
    group = np.repeat(np.arange(len(n)), n)
    k = np.arange(len(group)) - (np.cumsum(n) - n)[group]
    return group, (np.cumsum(n1) - n1)[group] + k // n2[group], (np.cumsum(n2) - n2)[group] + k % n2[group]


def _to_segments(x, y, e) -> np.ndarray:
    """The distance of each point to the segment in the same place; NaN for segments of no length."""
    dx, dy = e[:, 2] - e[:, 0], e[:, 3] - e[:, 1]
    t = np.clip(((x - e[:, 0]) * dx + (y - e[:, 1]) * dy) / (dx * dx + dy * dy), 0.0, 1.0)
    return np.hypot(x - (e[:, 0] + t * dx), y - (e[:, 1] + t * dy))


def _between(e1: np.ndarray, e2: np.ndarray) -> np.ndarray:
    """The least distance of each segment to the one in the same place of ``e2``, 0 where they meet."""
    with np.errstate(divide="ignore", invalid="ignore"):
        d = _to_segments(e1[:, 0], e1[:, 1], e2)
        for x, y, e in ((e1[:, 2], e1[:, 3], e2), (e2[:, 0], e2[:, 1], e1), (e2[:, 2], e2[:, 3], e1)):
            d = np.fmin(d, _to_segments(x, y, e))
    d = np.where(np.isnan(d), np.inf, d)
    d[P.segments_meet(e1, e2)] = 0.0
    return d


def _distances(ea: list[np.ndarray], eb: list[np.ndarray]) -> np.ndarray:
    """``planar.segment_distance`` of many pairs of segment sets at once."""
    na, nb = (np.array([len(e) for e in side]) for side in (ea, eb))
    group, i, j = _product(na, nb)
    out = np.full(len(na), np.inf)
    if not len(group):
        return out
    d = _between(np.vstack(ea)[i], np.vstack(eb)[j])
    n = na * nb
    out[n > 0] = np.minimum.reduceat(d, (np.cumsum(n) - n)[n > 0])
    return out


def _holds_any(points: list[np.ndarray], edges: list[np.ndarray]) -> np.ndarray:
    """Whether the region that each segment set bounds (even-odd) holds one of its points."""
    n = np.array([len(p) for p in points])
    group, i, j = _product(n, np.array([len(e) for e in edges]))
    if not len(group):
        return np.zeros(len(n), dtype=bool)
    (px, py), (ax, ay, bx, by) = np.vstack(points)[i].T, np.vstack(edges)[j].T
    with np.errstate(divide="ignore", invalid="ignore"):
        beyond = ((ay > py) != (by > py)) & (px < ax + (py - ay) * (bx - ax) / (by - ay))
    odd = np.bincount(i[beyond], minlength=n.sum()) % 2 == 1
    return np.bincount(np.repeat(np.arange(len(n)), n)[odd], minlength=len(n)) > 0


def _distances_of(pairs: list[tuple]) -> np.ndarray:
    ea, eb = ([_shape_edges(p[side]) for p in pairs] for side in (0, 1))
    d = np.array([P.segment_distance(ea[0], eb[0])]) if len(pairs) == 1 else _distances(ea, eb)
    for one, other, edges in ((0, 1, ea), (1, 0, eb)):
        apart = [k for k in np.nonzero(d > 0)[0] if pairs[k][one][0] in (3, 6)]
        if apart:
            firsts = [np.vstack([r[:1, 0:2] for p in pairs[k][other][3] for r in p]) for k in apart]
            d[np.array(apart)[_holds_any(firsts, [edges[k] for k in apart])]] = 0.0
    return d


def _each_pair(a: pa.Array, b: pa.Array, measure, work_of=lambda na, nb: na * nb, empty: bool = False):
    """(pair, value) for every row, both None where a shape is NULL, or empty unless ``empty`` shapes count.

    ``measure`` gets pairs together up to a number of segment pairs, told from
    their vertices by ``work_of``; one above it is taken alone.
    """
    rows, work = [], 0

    def finish():
        known = [p for p in rows if p]
        d = iter(measure(known) if known else ())
        yield from ((p, next(d) if p else None) for p in rows)

    for ga, gb in zip(_iter_geoms(a), _iter_geoms(b)):
        known = ga is not None and gb is not None and (empty or (ga[3] and gb[3]))
        n = work_of(*(sum(len(r) for p in g[3] for r in p) for g in (ga, gb))) if known else 1
        if rows and work + n > _PRODUCTS:
            yield from finish()
            rows, work = [], 0
        rows.append((ga, gb) if known else None)
        work += n
    yield from finish()


def _each_distance(a: pa.Array, b: pa.Array):
    """(pair, distance) for every row, both None where a shape is NULL or empty."""
    return ((p, None if d is None else float(d)) for p, d in _each_pair(a, b, _distances_of))


@F.arrow_udf(T.DoubleType())
def _distance_udf(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([d for _, d in _each_distance(a, b)], pa.float64())


@F.arrow_udf(T.BooleanType())
def _meets_udf(a: pa.Array, b: pa.Array) -> pa.Array:
    out = []
    for pair, d in _each_distance(a, b):
        if pair and not math.isfinite(d):  # a shape without segments
            out.append(bool((matrix(*map(shape_of, pair))[:2, :2] >= 0).any()))
        else:
            out.append(pair and d <= 8 * float(np.spacing(max(np.abs(r[:, 0:2]).max() for g in pair for p in g[3] for r in p))))
    return pa.array(out, pa.bool_())


def meets(a, b) -> Column:
    """Whether two polygons share a point, where coordinates a few units in the last place apart are equal.

    The same answer as ``relate`` gives for ``intersects``, without the rest of the matrix.
    """
    return _meets_udf(_col(a), _col(b))


def _overlap(pairs: list[tuple]) -> np.ndarray:
    """Whether each pair of polygons overlaps: by areas where these are clear, else by its matrix."""
    areas = _pair_areas(pairs)
    vertices = [np.vstack([r[:, 0:2] for g in p for part in g[3] for r in part]) for p in pairs]
    tol = np.array([8 * float(np.spacing(np.abs(v).max())) for v in vertices])
    # the area of a strip along all sides, a thousand times as wide as the distance that counts as none
    strip = 1000 * tol * np.array([np.abs(np.diff(v, axis=0)).sum() for v in vertices])
    out = (areas > strip[:, None]).all(axis=1)
    unclear = np.nonzero(~out)[0]
    if len(unclear):
        d = _distances_of([pairs[k] for k in unclear])
        for k in unclear[(d <= tol[unclear]) | ~np.isfinite(d)]:
            m = matrix(*map(shape_of, pairs[k]))
            same = m[0].max() == m[:, 0].max()  # the dimensions of the two shapes
            out[k] = same and min(m[0, 0], m[0, 2], m[2, 0]) >= 0 and (m[0].max() != 1 or m[0, 0] == 1)
    return out


@F.arrow_udf(T.BooleanType())
def _overlaps_udf(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([None if v is None else bool(v) for _, v in _each_pair(a, b, _overlap, lambda na, nb: (na + nb) ** 2)], pa.bool_())


def overlaps(a, b) -> Column:
    """Whether two polygons share an area while neither covers the other.

    The same answer as ``relate`` gives for ``overlaps``, without the rest of the matrix.
    """
    return _overlaps_udf(_col(a), _col(b))


# Matrices of two regions whose outlines stay apart.
_APART, _INSIDE, _AROUND = "FF2FF1212", "2FF1FF212", "212FF1FF2"


def _places(pairs: list[tuple]) -> list[str | None]:
    """The DE-9IM matrix of each pair of regions whose outlines stay apart, as one point of each ring tells; else None."""
    def plain(g):
        return g[0] in (3, 6) and any(P.signed_area(r) != 0 for r in _rings(g))
    quick = [k for k, (a, b) in enumerate(pairs) if plain(a) and plain(b) and 1 in (len(_rings(a)), len(_rings(b)))]
    out: list[str | None] = [None] * len(pairs)
    if quick:
        sides = [[pairs[k][side] for k in quick] for side in (0, 1)]
        ea, eb = ([_shape_edges(g) for g in side] for side in sides)
        d = np.array([P.segment_distance(ea[0], eb[0])]) if len(quick) == 1 else _distances(ea, eb)
        tol = [16 * float(np.spacing(max(np.abs(a).max(), np.abs(b).max()))) for a, b in zip(ea, eb)]
        firsts = [[np.vstack([r[:1] for r in _rings(g)]) for g in side] for side in sides]
        inside, around = _holds_any(firsts[0], eb), _holds_any(firsts[1], ea)
        for n, k in enumerate(quick):
            # of a shape with one ring, all or nothing is inside; of the other, some rings may be
            one = len(firsts[0][n]) == 1, len(firsts[1][n]) == 1
            if d[n] > tol[n]:
                if not inside[n] and not around[n]:
                    out[k] = _APART
                elif one[0] and inside[n] and not around[n]:
                    out[k] = _INSIDE
                elif one[1] and around[n] and not inside[n]:
                    out[k] = _AROUND
    return out


def _relations(pairs: list[tuple]) -> list[str]:
    """The DE-9IM matrix of each pair."""
    return [m or "".join("F012"[v + 1] for v in matrix(*map(shape_of, p)).flat) for m, p in zip(_places(pairs), pairs)]


@F.arrow_udf(T.StringType())
def _relation_udf(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([m for _, m in _each_pair(a, b, _relations)], pa.string())


def relation(a, b) -> Column:
    """The DE-9IM matrix of two shapes, as ``relate`` gives it; fast where most pairs of polygons do not touch."""
    return _relation_udf(_col(a), _col(b))


def _shape_edges(g) -> np.ndarray:
    if g[0] in (1, 4):
        pts = np.vstack([r[:, 0:2] for p in g[3] for r in p])
        return np.hstack([pts, pts])
    if g[0] in (3, 6):
        return P.edges_of(_rings(g))
    segs = [np.hstack([r[:-1, 0:2], r[1:, 0:2]]) for p in g[3] for r in p if len(r) >= 2]
    return np.vstack(segs) if segs else np.zeros((0, 4))


def distance(a, b) -> Column:
    """Least planar distance between two shapes (0 when they touch, cross or nest)."""
    return _distance_udf(_col(a), _col(b))


@F.arrow_udf(T.DoubleType())
def _segment_distance_udf(g: pa.Array, ax: pa.Array, ay: pa.Array, bx: pa.Array, by: pa.Array) -> pa.Array:
    to = np.column_stack([v.to_numpy(zero_copy_only=False).astype(float) for v in (ax, ay, bx, by)])
    out = np.full(len(g), np.inf)
    for a, b, e, row in _in_steps(*_outlines(g), len(g), lambda n: n):
        s = to[a:b][row]
        np.minimum.at(out, row + a, _between(e, s))
        # a segment clear of the outline lies within the shape if its first point does
        (px, py), (x0, y0, x1, y1) = s[:, 0:2].T, e.T
        with np.errstate(divide="ignore", invalid="ignore"):
            beyond = ((y0 > py) != (y1 > py)) & (px < x0 + (py - y0) * (x1 - x0) / (y1 - y0))
        out[a:b][np.bincount(row[beyond], minlength=b - a) % 2 == 1] = 0.0
    return pa.array(out, pa.float64(), mask=~g.is_valid().to_numpy(zero_copy_only=False))


def distance_to_segment(polygon, ax, ay, bx, by) -> Column:
    """``distance`` between a polygon and the segment from (ax, ay) to (bx, by), measured for whole batches."""
    return _segment_distance_udf(_col(polygon), *map(_col, (ax, ay, bx, by)))


def hull_of_points(points: np.ndarray):
    h = P.convex_hull(points)
    if len(h) == 0:
        return None
    if len(h) == 1:
        return (1, False, False, [[_xyzm(h)]])
    if len(h) == 2:
        return (2, False, False, [[_xyzm(h)]])
    return (3, False, False, [[_xyzm(np.vstack([h, h[:1]]))]])


__all__ = ["region", "make_valid", "is_valid", "is_simple", "simplify", "min_rotated_rectangle",
           "max_inscribed_circle", "pair_areas", "overlay", "line_in_polygon",
           "distance", "math"]


def _buffer_factory(r: float, quad_segs: int):
    def buf(g):
        kind, _, _, parts = g
        if not parts:
            return (3, False, False, [])
        if kind in (2, 5):
            lines = [p[0] for p in parts]
        elif kind in (1, 4):
            lines = [p[0][:1] for p in parts]
        else:
            lines = [r_ for p in parts for r_ in p]
        polys = P.buffer_lines(lines, r, quad_segs)
        if kind in (3, 6):
            polys = P.build([P.edges_of(P.rings_xy(parts)), P.edges_of(P.rings_xy(polys))], _OPS["union"])
        return _poly_geometry(polys) if polys else (3, False, False, [])
    return buf


def buffer(g, distance: float, quad_segs: int = 8) -> Column:
    """All points within ``distance`` of a shape (round caps and joins), as polygons."""
    return _udf_geom_from(_buffer_factory(float(distance), int(quad_segs)))(_col(g))
