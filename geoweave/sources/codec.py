"""WKB and WKT decoding and encoding, run on executors over Arrow batches.

Text and binary geometry appear only at sources and sinks. These helpers turn
a batch of WKB or WKT values into the nested struct of ``geoweave.layer`` and
back. Each value is handled on its own, so they scale with the partitioning
of the DataFrame they are applied to.
"""

from __future__ import annotations

import json
import re
import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.layer import GEOMETRY, KIND_NAMES

_VERTEX_PA = pa.struct([(n, pa.float64()) for n in ("x", "y", "z", "m")])
_PARTS_PA = pa.list_(pa.list_(pa.list_(_VERTEX_PA)))
_GEOM_PA = pa.struct([("kind", pa.int32()), ("has_z", pa.bool_()), ("has_m", pa.bool_()),
                      ("parts", _PARTS_PA)])
_KIND_CODES = {v: k for k, v in KIND_NAMES.items()}


class MalformedGeometry(ValueError):
    pass


# ---------------------------------------------------------------- building

class _Builder:
    """Collects decoded geometries and emits one Arrow struct array."""

    def __init__(self):
        self.kind, self.hz, self.hm, self.valid = [], [], [], []
        self.row_off, self.part_off, self.ring_off = [0], [0], [0]
        self.coords: list[np.ndarray] = []
        self.nv = 0

    def add(self, g):
        if g is None:
            self.valid.append(False)
            self.kind.append(0)
            self.hz.append(False)
            self.hm.append(False)
            self.row_off.append(self.row_off[-1])
            return
        kind, has_z, has_m, parts = g
        self.valid.append(True)
        self.kind.append(kind)
        self.hz.append(has_z)
        self.hm.append(has_m)
        for part in parts:
            for ring in part:
                self.coords.append(ring)
                self.nv += len(ring)
                self.ring_off.append(self.nv)
            self.part_off.append(len(self.ring_off) - 1)
        self.row_off.append(len(self.part_off) - 1)

    def finish(self) -> pa.StructArray:
        if self.coords:
            c = np.concatenate(self.coords, axis=0)
        else:
            c = np.zeros((0, 4))
        verts = pa.StructArray.from_arrays(
            [pa.array(c[:, i], type=pa.float64(), from_pandas=True) for i in range(4)],
            names=["x", "y", "z", "m"])
        rings = pa.ListArray.from_arrays(pa.array(self.ring_off, pa.int32()), verts)
        parts = pa.ListArray.from_arrays(pa.array(self.part_off, pa.int32()), rings)
        rows = pa.ListArray.from_arrays(pa.array(self.row_off, pa.int32()), parts)
        mask = pa.array([not v for v in self.valid], pa.bool_())
        return pa.StructArray.from_arrays(
            [pa.array(self.kind, pa.int32()), pa.array(self.hz, pa.bool_()),
             pa.array(self.hm, pa.bool_()), rows.cast(_PARTS_PA)],
            fields=list(_GEOM_PA), mask=mask)


def _xyzm(arr: np.ndarray, has_z: bool, has_m: bool) -> np.ndarray:
    """Widen an (n, d) ordinate array to (n, 4) with NaN for missing Z or M."""
    n = arr.shape[0]
    out = np.full((n, 4), np.nan)
    out[:, 0:2] = arr[:, 0:2]
    if has_z:
        out[:, 2] = arr[:, 2]
    if has_m:
        out[:, 3] = arr[:, 3 if has_z else 2]
    return out


# ---------------------------------------------------------------- WKB

def _wkb_geom(buf: bytes, off: int):
    bo = buf[off]
    if bo not in (0, 1):
        raise MalformedGeometry("bad byte order")
    e = "<" if bo == 1 else ">"
    (t,) = struct.unpack_from(e + "I", buf, off + 1)
    off += 5
    has_z = bool(t & 0x80000000)
    has_m = bool(t & 0x40000000)
    if t & 0x20000000:
        off += 4
    t &= 0x0FFFFFFF
    base, dim = t % 1000, t // 1000
    has_z = has_z or dim in (1, 3)
    has_m = has_m or dim in (2, 3)
    nd = 2 + has_z + has_m
    dt = np.dtype(e + "f8")

    def coords(off, n):
        a = np.frombuffer(buf, dtype=dt, count=n * nd, offset=off).reshape(n, nd)
        return _xyzm(a, has_z, has_m), off + 8 * n * nd

    def ring(off):
        (n,) = struct.unpack_from(e + "I", buf, off)
        return coords(off + 4, n)

    if base == 1:
        c, off = coords(off, 1)
        parts = [] if np.isnan(c[0, 0]) and np.isnan(c[0, 1]) else [[c]]
        return (1, has_z, has_m, parts), off
    if base == 2:
        c, off = ring(off)
        return (2, has_z, has_m, [[c]] if len(c) else []), off
    if base == 3:
        (nr,) = struct.unpack_from(e + "I", buf, off)
        off += 4
        rings = []
        for _ in range(nr):
            c, off = ring(off)
            rings.append(c)
        return (3, has_z, has_m, [rings] if rings else []), off
    if base in (4, 5, 6):
        (ng,) = struct.unpack_from(e + "I", buf, off)
        off += 4
        parts = []
        for _ in range(ng):
            (k, hz, hm, p), off = _wkb_geom(buf, off)
            parts.extend(p)
            has_z, has_m = has_z or hz, has_m or hm
        return (base, has_z, has_m, parts), off
    raise MalformedGeometry(f"unsupported WKB type {t}")


def parse_wkb(buf: bytes | None):
    """Decode one WKB (ISO or extended) value to (kind, has_z, has_m, parts)."""
    if buf is None:
        return None
    g, _ = _wkb_geom(bytes(buf), 0)
    return g


# ---------------------------------------------------------------- WKT

_WKT_HEAD = re.compile(r"^\s*([A-Za-z]+)\s*(ZM|Z|M)?\s*(.*?)\s*$", re.S | re.I)
_TOKEN = re.compile(r"\(|\)|,|[^\s(),]+")


def parse_wkt(text: str | None):
    """Decode one WKT value; keywords are case-insensitive and spacing is free.

    Raises MalformedGeometry for text that does not parse completely, such as
    text cut off in the middle of a coordinate.
    """
    if text is None:
        return None
    m = _WKT_HEAD.match(text)
    if not m:
        raise MalformedGeometry("no geometry keyword")
    name, dimtag, body = m.group(1).upper(), (m.group(2) or "").upper(), m.group(3)
    if name not in _KIND_CODES:
        raise MalformedGeometry(f"unknown kind {name}")
    kind = _KIND_CODES[name]
    has_z, has_m = "Z" in dimtag, "M" in dimtag
    if body.upper() == "EMPTY":
        return (kind, has_z, has_m, [])
    toks = _TOKEN.findall(body)
    pos = [0]
    nd_holder = [2 + has_z + has_m if dimtag else None]

    def peek():
        return toks[pos[0]] if pos[0] < len(toks) else None

    def take(expected=None):
        t = peek()
        if t is None or (expected is not None and t != expected):
            raise MalformedGeometry("unexpected end or token")
        pos[0] += 1
        return t

    def vertex_list():
        take("(")
        rows = []
        while True:
            nums = []
            while peek() not in ("(", ")", ",", None):
                try:
                    nums.append(float(take()))
                except ValueError as exc:
                    raise MalformedGeometry("bad number") from exc
            if nd_holder[0] is None:
                nd_holder[0] = len(nums)
            if len(nums) != nd_holder[0] or len(nums) < 2:
                raise MalformedGeometry("bad vertex")
            rows.append(nums)
            t = take()
            if t == ")":
                break
            if t != ",":
                raise MalformedGeometry("bad separator")
        return np.array(rows, dtype=float)

    def nested(depth):
        if depth == 0:
            return vertex_list()
        take("(")
        items = []
        while True:
            if peek() and peek().upper() == "EMPTY":
                take()
                items.append(None)
            else:
                items.append(nested(depth - 1))
            t = take()
            if t == ")":
                break
            if t != ",":
                raise MalformedGeometry("bad separator")
        return items

    if kind == 1:
        pts = [vertex_list()]
    elif kind == 2:
        pts = [vertex_list()]
    elif kind == 3:
        pts = nested(1)
    elif kind == 4:
        if len(toks) > 1 and toks[1] == "(":
            pts = nested(1)
        else:
            v = vertex_list()
            pts = [v[i:i + 1] for i in range(len(v))]
    elif kind == 5:
        pts = nested(1)
    else:
        pts = nested(2)
    if pos[0] != len(toks):
        raise MalformedGeometry("trailing text")
    nd = nd_holder[0]
    if not dimtag and nd == 3:
        has_z = True
    elif not dimtag and nd == 4:
        has_z = has_m = True
    def fix(a):
        return _xyzm(a, has_z, has_m)

    if kind in (1, 2):
        parts = [[fix(pts[0])]]
    elif kind == 3:
        parts = [[fix(r) for r in pts]]
    elif kind in (4, 5):
        parts = [[fix(r)] for r in pts if r is not None]
    else:
        parts = [[fix(r) for r in poly] for poly in pts if poly is not None]
    return (kind, has_z, has_m, parts)


# ---------------------------------------------------------------- encoding

def _iter_geoms(arr: pa.StructArray):
    """Yield (kind, has_z, has_m, [[ring (n,4) array]]) or None per row."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    arr = pa.concat_arrays([arr])  # drop slicing so child offsets are absolute
    valid = arr.is_valid().to_numpy(zero_copy_only=False)
    kinds = arr.field("kind").to_numpy(zero_copy_only=False)
    hz = arr.field("has_z").to_numpy(zero_copy_only=False)
    hm = arr.field("has_m").to_numpy(zero_copy_only=False)
    rows = arr.field("parts")
    ro = rows.offsets.to_numpy()
    parts = rows.values
    po = parts.offsets.to_numpy()
    rings = parts.values
    rgo = rings.offsets.to_numpy()
    verts = rings.values
    xyzm = np.column_stack([verts.field(n).to_numpy(zero_copy_only=False).astype(float)
                            for n in ("x", "y", "z", "m")]) if len(verts) else np.zeros((0, 4))
    for i in range(len(arr)):
        if not valid[i]:
            yield None
            continue
        ps = []
        for p in range(ro[i], ro[i + 1]):
            ps.append([xyzm[rgo[r]:rgo[r + 1]] for r in range(po[p], po[p + 1])])
        yield (int(kinds[i]), bool(hz[i]), bool(hm[i]), ps)


def _wkb_bytes(g) -> bytes:
    kind, hz, hm, parts = g
    code_dim = (1000 if hz and not hm else 2000 if hm and not hz else 3000 if hz and hm else 0)
    cols = [0, 1] + ([2] if hz else []) + ([3] if hm else [])

    def head(k):
        return struct.pack("<BI", 1, k + code_dim)

    def pts(c):
        return np.ascontiguousarray(c[:, cols], dtype="<f8").tobytes()

    def ring(c):
        return struct.pack("<I", len(c)) + pts(c)

    def single(k, part):
        if k == 1:
            return head(1) + pts(part[0])
        if k == 2:
            return head(2) + ring(part[0])
        return head(3) + struct.pack("<I", len(part)) + b"".join(ring(r) for r in part)

    if kind in (1, 2, 3):
        if not parts:
            if kind == 1:
                return head(1) + struct.pack("<" + "d" * len(cols), *([float("nan")] * len(cols)))
            return head(kind) + struct.pack("<I", 0)
        return single(kind, parts[0])
    return head(kind) + struct.pack("<I", len(parts)) + b"".join(single(kind - 3, p) for p in parts)


def _num(v: float) -> str:
    r = repr(float(v))
    return r[:-2] if r.endswith(".0") else r


def _wkt_text(g) -> str:
    kind, hz, hm, parts = g
    name = KIND_NAMES[kind]
    tagtxt = " ZM" if hz and hm else " Z" if hz else " M" if hm else ""
    if not parts:
        return f"{name}{tagtxt} EMPTY"
    cols = [0, 1] + ([2] if hz else []) + ([3] if hm else [])

    def seq(c):
        return "(" + ", ".join(" ".join(_num(v[j]) for j in cols) for v in c) + ")"

    def poly(part):
        return "(" + ", ".join(seq(r) for r in part) + ")"

    if kind in (1, 2):
        body = seq(parts[0][0])
    elif kind == 3:
        body = poly(parts[0])
    elif kind in (4, 5):
        body = "(" + ", ".join(seq(p[0]) for p in parts) + ")"
    else:
        body = "(" + ", ".join(poly(p) for p in parts) + ")"
    return f"{name}{tagtxt} {body}"


def _geojson_obj(g) -> dict:
    kind, hz, hm, parts = g
    name = {1: "Point", 2: "LineString", 3: "Polygon", 4: "MultiPoint",
            5: "MultiLineString", 6: "MultiPolygon"}[kind]
    cols = [0, 1] + ([2] if hz else [])

    def seq(c):
        return [[float(v[j]) for j in cols] for v in c]

    if kind == 1:
        coords = seq(parts[0][0])[0] if parts else []
    elif kind == 2:
        coords = seq(parts[0][0]) if parts else []
    elif kind == 3:
        coords = [seq(r) for r in parts[0]] if parts else []
    elif kind == 4:
        coords = [seq(p[0])[0] for p in parts]
    elif kind == 5:
        coords = [seq(p[0]) for p in parts]
    else:
        coords = [[seq(r) for r in p] for p in parts]
    return {"type": name, "coordinates": coords}


# ---------------------------------------------------------------- Column API

def _decode_batch(values: pa.Array, parser) -> pa.StructArray:
    b = _Builder()
    for v in values.to_pylist():
        try:
            b.add(parser(v))
        except (MalformedGeometry, struct.error, ValueError, IndexError):
            b.add(None)
    return b.finish()


@F.arrow_udf(GEOMETRY)
def _from_wkb_udf(col: pa.Array) -> pa.Array:
    return _decode_batch(col, parse_wkb)


@F.arrow_udf(GEOMETRY)
def _from_wkt_udf(col: pa.Array) -> pa.Array:
    return _decode_batch(col, parse_wkt)


def _wkt_error(v):
    if v is None:
        return "null"
    if v.strip().upper().endswith("EMPTY"):
        try:
            g = parse_wkt(v)
            return "empty" if not g[3] else None
        except MalformedGeometry:
            return "malformed"
    try:
        g = parse_wkt(v)
    except (MalformedGeometry, ValueError, IndexError):
        return "malformed"
    return "empty" if not g[3] else None


@F.arrow_udf(T.StringType())
def _wkt_problem_udf(col: pa.Array) -> pa.Array:
    return pa.array([_wkt_error(v) for v in col.to_pylist()], pa.string())


@F.arrow_udf(T.BinaryType())
def _to_wkb_udf(col: pa.Array) -> pa.Array:
    return pa.array([None if g is None else _wkb_bytes(g) for g in _iter_geoms(col)], pa.binary())


@F.arrow_udf(T.StringType())
def _to_wkt_udf(col: pa.Array) -> pa.Array:
    return pa.array([None if g is None else _wkt_text(g) for g in _iter_geoms(col)], pa.string())


@F.arrow_udf(T.StringType())
def _to_geojson_udf(col: pa.Array) -> pa.Array:
    return pa.array([None if g is None else json.dumps(_geojson_obj(g)) for g in _iter_geoms(col)],
                    pa.string())


# Decoding is marked non-deterministic so the optimizer never copies the call
# into a pushed-down filter: each value is decoded exactly once.
_from_wkb_once = _from_wkb_udf.asNondeterministic()
_from_wkt_once = _from_wkt_udf.asNondeterministic()


def from_wkb(col: Column | str) -> Column:
    """WKB (ISO or EWKB, either byte order) to the geometry struct; bad bytes give NULL."""
    return _from_wkb_once(F.col(col) if isinstance(col, str) else col)


def from_wkt(col: Column | str) -> Column:
    """WKT to the geometry struct; text that does not parse gives NULL."""
    return _from_wkt_once(F.col(col) if isinstance(col, str) else col)


def wkt_problem(col: Column | str) -> Column:
    """'null', 'empty' or 'malformed' for WKT unusable as a shape, else NULL."""
    return _wkt_problem_udf(F.col(col) if isinstance(col, str) else col)


def as_wkb(col: Column | str) -> Column:
    """Geometry struct to little-endian ISO WKB."""
    return _to_wkb_udf(F.col(col) if isinstance(col, str) else col)


def as_wkt(col: Column | str) -> Column:
    """Geometry struct to WKT with shortest round-tripping numbers."""
    return _to_wkt_udf(F.col(col) if isinstance(col, str) else col)


def as_hexwkb(col: Column | str) -> Column:
    return F.hex(as_wkb(col))


def as_geojson(col: Column | str) -> Column:
    """Geometry struct to a GeoJSON geometry object as text."""
    return _to_geojson_udf(F.col(col) if isinstance(col, str) else col)


def _encode_batches(cols: list[str], encoder):
    def run(batches):
        for b in batches:
            arrays, names = [], []
            for name in b.schema.names:
                a = b.column(name)
                if name in cols:
                    a = encoder(a)
                arrays.append(a)
                names.append(name)
            yield pa.RecordBatch.from_arrays(arrays, names=names)
    return run


def _wkb_array(a):
    return pa.array([None if g is None else _wkb_bytes(g) for g in _iter_geoms(a)], pa.binary())


def encode_wkb(df, *cols: str):
    """Replace geometry struct columns of ``df`` by WKB, in one Arrow pass per partition.

    Encoding runs as its own plan node, so the expressions that build the
    geometries are evaluated once by Spark before the batch is handed over.
    """
    cols = list(cols) or ["geom"]
    schema = T.StructType([T.StructField(f.name, T.BinaryType(), True, f.metadata) if f.name in cols else f
                           for f in df.schema.fields])
    return df.mapInArrow(_encode_batches(cols, _wkb_array), schema)
