"""Topological relations of two shapes of any kind, as DE-9IM matrices.

Each outline is cut where it meets the other shape. Every piece then lies
wholly inside, on or outside that shape, and the matrix follows from where the
pieces, their two sides and the line ends lie. No share of an area decides, so
a small shape counts in a very large one. Coordinates closer than a few units
in the last place are taken as equal.

Polygons follow the even-odd rule: a stretch that two rings share is inside.
The matrix is nine characters, rows interior, boundary and exterior of the
first shape, columns those of the second; ``F`` stands for no common point.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.operators import planar as P
from geoweave.sources.codec import _iter_geoms

INTERIOR, BOUNDARY, EXTERIOR = 0, 1, 2
_CELLS = 2_000_000  # point-segment tests held in memory at once


class Shape(NamedTuple):
    """A shape's dimension, its segments, and its points: those of a point shape, the ends of a line."""
    dim: int
    edges: np.ndarray
    points: np.ndarray


def shape_of(g) -> Shape:
    """The parts of a decoded shape that decide relations.

    A line of one repeated vertex is a point, and a polygon without area is its outline.
    """
    kind, parts = g[0], g[3]
    none = np.zeros((0, 4))
    vertices = np.vstack([np.asarray(r)[:, 0:2] for part in parts for r in part])
    if kind in (3, 6):
        rings = P.rings_xy(parts)
        e = P.edges_of(rings)
        if len(e) and (any(P.signed_area(r) != 0 for r in rings) or P.region_area(rings) > 0):
            return Shape(2, e, np.zeros((0, 2)))
        lines = rings
    else:
        lines = [np.asarray(part[0])[:, 0:2] for part in parts] if kind in (2, 5) else []
    e = P.edges_of(lines)
    if not len(e):
        return Shape(0, none, np.unique(vertices, axis=0))
    ends, n = np.unique(np.vstack([line[[0, -1]] for line in lines]), axis=0, return_counts=True)
    return Shape(1, e, ends[n % 2 == 1])


def _blocks(n: int, width: int):
    step = max(1, _CELLS // max(1, width))
    return (slice(k, k + step) for k in range(0, n, step))


def _on(points: np.ndarray, e: np.ndarray, tol: float) -> np.ndarray:
    out = [P.on_edges(points[b], e, tol) for b in _blocks(len(points), len(e))]
    return np.concatenate(out) if out else np.zeros(0, dtype=bool)


def _near(e: np.ndarray, o: np.ndarray, tol: float) -> np.ndarray:
    """Which segments of ``e`` reach the bounding box of ``o``."""
    lo, hi = o.reshape(-1, 2).min(axis=0) - tol, o.reshape(-1, 2).max(axis=0) + tol
    return (np.minimum(e[:, 0:2], e[:, 2:4]) <= hi).all(axis=1) & (np.maximum(e[:, 0:2], e[:, 2:4]) >= lo).all(axis=1)


def contacts(e: np.ndarray, o: np.ndarray, tol: float) -> tuple[np.ndarray, np.ndarray]:
    """Where segments of ``e`` meet those of ``o``: segment numbers and points.

    Crossings, and the ends of ``o`` that lie on a segment; these also bound shared stretches.
    """
    if not len(e) or not len(o):
        return np.zeros(0, dtype=int), np.zeros((0, 2))
    ei, oi = np.nonzero(_near(e, o, tol))[0], np.nonzero(_near(o, e, tol))[0]
    if not len(ei) or not len(oi):
        return np.zeros(0, dtype=int), np.zeros((0, 2))
    i, _, _, _, x, y, _ = P._crossings(e[ei], o[oi])
    rows, points = [ei[i]], [np.column_stack([x, y])]
    ends = np.unique(o[oi].reshape(-1, 2), axis=0)
    start, d = e[ei, 0:2], e[ei, 2:4] - e[ei, 0:2]
    for b in _blocks(len(ends), len(ei)):
        to = ends[b][:, None] - start[None]
        t = np.clip((to * d).sum(axis=2) / (d * d).sum(axis=1), 0, 1)
        k, s = np.nonzero(np.hypot(*np.moveaxis(to - t[..., None] * d, 2, 0)) <= tol)
        rows.append(ei[s]), points.append(ends[b][k])
    return np.concatenate(rows), np.vstack(points)


def cut(e: np.ndarray, o: np.ndarray, tol: float) -> np.ndarray:
    """The segments of ``e`` in order, cut wherever they meet ``o``; pieces of no length are left out."""
    k, p = contacts(e, o, tol)
    d = e[k, 2:4] - e[k, 0:2]
    t = np.clip(((p - e[k, 0:2]) * d).sum(axis=1) / (d * d).sum(axis=1), 0, 1)
    n = np.arange(len(e))
    k, t, p = np.concatenate([n, k, n]), np.concatenate([np.zeros(len(e)), t, np.ones(len(e))]), np.vstack([e[:, 0:2], p, e[:, 2:4]])
    order = np.lexsort((t, k))
    k, p = k[order], p[order]
    pieces = np.hstack([p[:-1], p[1:]])[k[:-1] == k[1:]]
    return pieces[np.hypot(pieces[:, 2] - pieces[:, 0], pieces[:, 3] - pieces[:, 1]) > 4 * tol]


def middles(pieces: np.ndarray) -> np.ndarray:
    return (pieces[:, 0:2] + pieces[:, 2:4]) / 2


def sides(pieces: np.ndarray, e: np.ndarray, tol: float) -> tuple[np.ndarray, np.ndarray]:
    """Whether the region that ``e`` bounds holds the one and the other side of each piece.

    A ray from the middle of the piece counts the segments beyond it. Those
    that run along the piece itself part its two sides.
    """
    one, other = np.zeros(len(pieces), dtype=bool), np.zeros(len(pieces), dtype=bool)
    steep = np.abs(pieces[:, 3] - pieces[:, 1]) > np.abs(pieces[:, 2] - pieces[:, 0])
    for rows, axes in ((np.nonzero(~steep)[0], [0, 1, 2, 3]), (np.nonzero(steep)[0], [1, 0, 3, 2])):
        ax, ay, bx, by = e[:, axes].T
        mid = middles(pieces[rows][:, axes])
        for b in _blocks(len(rows), len(e)):
            x, y = mid[b, 0:1], mid[b, 1:2]
            spans = (ax <= x) != (bx <= x)
            with np.errstate(divide="ignore", invalid="ignore"):
                gap = np.where(spans, ay + (x - ax) * (by - ay) / (bx - ax) - y, 0)
            beyond = (spans & (gap > tol)).sum(axis=1) % 2 == 1
            along = (spans & (np.abs(gap) <= tol)).sum(axis=1) % 2 == 1
            one[rows[b]], other[rows[b]] = beyond, beyond ^ along
    return one, other


def _place(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.where(one != other, BOUNDARY, np.where(one, INTERIOR, EXTERIOR))


def locate(points: np.ndarray, s: Shape, tol: float) -> np.ndarray:
    """Whether each point is in the interior, on the boundary or in the exterior of a shape."""
    if not len(points):
        return np.zeros(0, dtype=int)
    known = (np.abs(points[:, None] - s.points[None]) <= tol).all(axis=2).any(axis=1)
    if s.dim == 0:
        return np.where(known, INTERIOR, EXTERIOR)
    on = _on(points, s.edges, tol)
    if s.dim == 1:
        return np.where(known, BOUNDARY, np.where(on, INTERIOR, EXTERIOR))
    return np.where(on, BOUNDARY, np.where(P.parity(points, s.edges), INTERIOR, EXTERIOR))


def _touched(points: np.ndarray, s: Shape, tol: float) -> np.ndarray:
    """Which part of a line or polygon holds points known to lie on its segments."""
    return np.where(s.dim == 2 or (np.abs(points[:, None] - s.points[None]) <= tol).all(axis=2).any(axis=1), BOUNDARY, INTERIOR)


def tolerance(a: Shape, b: Shape) -> float:
    """Eight units in the last place of the largest coordinate."""
    return 8 * float(np.spacing(max(np.abs(v).max() for s in (a, b) for v in (s.edges, s.points) if v.size)))


def matrix(a: Shape, b: Shape) -> np.ndarray:
    """Dimensions of the common parts (-1: none); rows interior, boundary, exterior of ``a``, columns of ``b``."""
    if a.dim > b.dim:
        return matrix(b, a).T
    tol = tolerance(a, b)
    m = np.full((3, 3), -1)
    m[EXTERIOR, EXTERIOR] = 2

    def mark(rows, columns, dim):
        np.maximum.at(m, (rows, columns), dim)

    if a.dim == 2:
        pieces = np.vstack([cut(a.edges, b.edges, tol), cut(b.edges, a.edges, tol)])
        in_a, in_b = sides(pieces, a.edges, tol), sides(pieces, b.edges, tol)
        for side in (0, 1):
            mark(np.where(in_a[side], INTERIOR, EXTERIOR), np.where(in_b[side], INTERIOR, EXTERIOR), 2)
        mark(_place(*in_a), _place(*in_b), 1)
        if m[BOUNDARY, BOUNDARY] < 0 and len(contacts(a.edges, b.edges, tol)[0]):
            m[BOUNDARY, BOUNDARY] = 0
        return m
    mark(INTERIOR if a.dim == 0 else BOUNDARY, locate(a.points, b, tol), 0)
    if b.dim == 2:
        m[EXTERIOR, INTERIOR] = 2
    else:
        mark(locate(b.points, a, tol), INTERIOR if b.dim == 0 else BOUNDARY, 0)
    if a.dim == 0:
        if b.dim:
            m[EXTERIOR, b.dim - 1] = 1
        return m
    pieces = cut(a.edges, b.edges, tol)
    if b.dim == 2:
        mark(INTERIOR, _place(*sides(pieces, b.edges, tol)), 1)
    else:
        mark(INTERIOR, np.where(_on(middles(pieces), b.edges, tol), INTERIOR, EXTERIOR), 1)
    if not _on(middles(cut(b.edges, a.edges, tol)), a.edges, tol).all():
        mark(EXTERIOR, b.dim - 1, 1)
    meet = np.unique(contacts(a.edges, b.edges, tol)[1], axis=0)
    mark(_touched(meet, a, tol), _touched(meet, b, tol), 0)
    return m


def rings_fit(parts) -> bool:
    """Whether rings share no stretch, and the rings of each polygon leave its interior in one piece.

    Rings and the points where they touch form a graph. A cycle in it cuts the interior.
    """
    rings = [(n, P.edges_of(P.rings_xy([[r]]))) for n, part in enumerate(parts) for r in part]
    group = list(range(len(rings)))  # rings first, then touching points
    seen: dict[tuple, int] = {}
    joined = set()

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    for i, (n, a) in enumerate(rings):
        for j, (k, b) in enumerate(rings[:i]):
            tol = 8 * float(np.spacing(max(np.abs(a).max(), np.abs(b).max())))
            meet = contacts(a, b, tol)[1]
            if len(meet) and _on(middles(cut(a, b, tol)), b, tol).any():
                return False
            for p in np.unique(meet, axis=0) if n == k else ():
                place = seen.setdefault((n, *np.round(p / (4 * tol))), len(group))
                if place == len(group):
                    group.append(place)
                for ring in {i, j}:
                    if (ring, place) in joined:
                        continue
                    if root(ring) == root(place):
                        return False
                    joined.add((ring, place))
                    group[root(ring)] = root(place)
    return True


def common(ga, gb, inside: bool = True):
    """The part of one shape inside another (or outside it), where at least one of the two is no polygon.

    The part inside is that of the shape of lower dimension; where shapes share
    lines and single points, it is the lines. Z and M are not kept.
    """
    a, b = shape_of(ga), shape_of(gb)
    if a.dim > b.dim:
        if not inside:
            return ga
        a, b = b, a
    tol = tolerance(a, b)
    lines, points = [], a.points if a.dim == 0 else np.zeros((0, 2))
    if a.dim == 0:
        points = points[(locate(points, b, tol) != EXTERIOR) == inside]
    else:
        pieces = cut(a.edges, b.edges, tol)
        held = np.logical_or(*sides(pieces, b.edges, tol)) if b.dim == 2 else _on(middles(pieces), b.edges, tol)
        pieces = pieces[held == inside]
        if len(pieces):
            breaks = np.nonzero((pieces[1:, 0:2] != pieces[:-1, 2:4]).any(axis=1))[0] + 1
            lines = [np.vstack([run[:1, 0:2], run[:, 2:4]]) for run in np.split(pieces, breaks)]
        elif inside:
            points = np.unique(contacts(a.edges, b.edges, tol)[1], axis=0) if b.dim else b.points[locate(b.points, a, tol) != EXTERIOR]
    parts = [[np.column_stack([v, np.full((len(v), 2), np.nan)])] for v in (lines or [p[None] for p in points])]
    single = 2 if a.dim else 1
    if not lines and len(points):
        single = 1
    return (single if len(parts) < 2 else single + 3, False, False, parts)


@F.arrow_udf(T.StringType())
def _relate_udf(a: pa.Array, b: pa.Array) -> pa.Array:
    out = []
    for ga, gb in zip(_iter_geoms(a), _iter_geoms(b)):
        known = ga is not None and gb is not None and ga[3] and gb[3]
        out.append("".join("F012"[d + 1] for d in matrix(shape_of(ga), shape_of(gb)).flat) if known else None)
    return pa.array(out, pa.string())


def relate(a: Column, b: Column) -> Column:
    """The DE-9IM matrix of two shapes; NULL when one is NULL or empty."""
    return _relate_udf(a, b)


# Patterns of the OGC predicates: T any common part, F none, * either.
_PATTERNS = {"within": "T*F**F***", "within_properly": "TFF*FF***", "contains": "T*****FF*", "contains_properly": "T**FF*FF*",
             "equals": "T*F**FFF*", "disjoint": "FF*FF****"}


def _fits(m: Column, pattern: str) -> Column:
    return m.rlike("^" + pattern.replace("T", "[012]").replace("*", ".") + "$")


def holds(m: Column, predicate: str) -> Column:
    """Whether a predicate holds for two shapes with the matrix ``m``."""
    if predicate in _PATTERNS:
        return _fits(m, _PATTERNS[predicate])
    meets = ~_fits(m, _PATTERNS["disjoint"])
    if predicate == "intersects":
        return meets
    if predicate == "covered_by":
        return meets & _fits(m, "**F**F***")
    if predicate == "covers":
        return meets & _fits(m, "******FF*")
    if predicate == "touches":
        return meets & _fits(m, "F********")

    def dimension(places):
        return F.greatest(*[F.translate(F.substring(m, k, 1), "F", "-") for k in places])

    x, y = dimension((1, 2, 3)), dimension((1, 4, 7))
    if predicate == "overlaps":
        return (x == y) & _fits(m, "T*T***T**") & ((x != "1") | _fits(m, "1********"))
    if predicate == "crosses":
        return (F.when(x < y, _fits(m, "T*T******")).when(x > y, _fits(m, "T*****T**"))
                .otherwise((x == "1") & _fits(m, "0********")))
    raise ValueError(f"unknown predicate {predicate}")
