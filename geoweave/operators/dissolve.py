"""Union of the polygons of a group, worked out on a table of edges.

Every outline becomes rows of directed edges with the shape on their left. An
edge that another shape of the group has in the other direction lies inside the
union, so one aggregate removes most inner boundaries. What is left is cut where
edges meet, and pieces with another shape of the group on their right go too.
The rest is the outline: at each point, arriving and leaving pieces are paired
around the shape between them, and paths grow from grid cells to blocks of
cells until they close. Only the last step, which writes a group's geometry into
one row, sees a whole outline.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.functions import geometry as G
from geoweave.layer import GEOMETRY
from geoweave.operators import planar as P
from geoweave.operators.join import auto_cell_size, cells, edges, inside_even_odd
from geoweave.operators.topology import make_valid
from geoweave.session import scratch_dir
from geoweave.sources.codec import _Builder

END = ["x0", "y0", "x1", "y1"]
#: Cells that grow into one at each level of joining paths, along each axis.
BLOCK = 8


def _stored(df: DataFrame) -> DataFrame:
    scratch_dir(df.sparkSession, "dissolve")  # makes sure the checkpoint directory is set
    return df.checkpoint()


def boundary_edges(shapes: DataFrame, by: list[str], geom: str) -> DataFrame:
    """(by..., x0, y0, x1, y1): the edges of valid polygons, each with its polygon on the left."""
    def turned(ring: Column, i: Column) -> Column:
        return F.when((G.ring_signed_area(ring) > 0) == (i == 0), ring).otherwise(F.reverse(ring))

    rings = F.flatten(F.transform(F.col(geom)["parts"], lambda part: F.transform(part, turned)))
    pairs = F.flatten(F.transform(rings, lambda r: G._pairs(r, lambda a, b: F.struct(
        a["x"].alias("x0"), a["y"].alias("y0"), b["x"].alias("x1"), b["y"].alias("y1")))))
    return shapes.select(*by, F.explode(pairs).alias("e")).select(*by, "e.*").where("x0 != x1 OR y0 != y1")


def cancel(edge: DataFrame, by: list[str]) -> DataFrame:
    """Distinct edges without those that also run the other way."""
    one, other = (F.struct(F.col(f"x{k}").alias("x"), F.col(f"y{k}").alias("y")) for k in "01")
    ends = edge.select(*by, F.least(one, other).alias("low"), F.greatest(one, other).alias("high"), (one < other).alias("ahead"))
    left = ends.groupBy(*by, "low", "high").agg(F.min("ahead").alias("least"), F.max("ahead").alias("ahead")).where("least = ahead")
    start, end = (F.when(F.col("ahead"), F.col(a)).otherwise(F.col(b)) for a, b in (("low", "high"), ("high", "low")))
    return left.select(*by, start["x"].alias("x0"), start["y"].alias("y0"), end["x"].alias("x1"), end["y"].alias("y1"))


def _cuts(by: list[str], schema: T.StructType):
    def run(table: pa.Table) -> pa.Table:
        e = np.column_stack([table.column(c).to_numpy() for c in END])
        # one order in every cell, so that two edges meet at the same point wherever they are compared
        e = e[np.lexsort(e.T[::-1])]
        i, j, t, u, x, y, along = P._crossings(e, e)
        once = i < j
        found = [(i[once], t[once], x[once], y[once]), (j[once], u[once], x[once], y[once])]
        a, b = np.nonzero(along)
        d = e[a, 2:4] - e[a, 0:2]
        for k in (0, 2):
            found.append((a, np.sum((e[b, k:k + 2] - e[a, 0:2]) * d, axis=1) / np.sum(d * d, axis=1), e[b, k], e[b, k + 1]))
        row, at, x, y = (np.concatenate(c) for c in zip(*found, strict=True))
        inner = (at > P._EPS) & (at < 1 - P._EPS)
        row, x, y = row[inner], x[inner], y[inner]
        keys = [pa.array([table.column(k)[0].as_py()] * len(row), table.schema.field(k).type) for k in by]
        return pa.Table.from_arrays([*keys, *[pa.array(e[row, k]) for k in range(4)], pa.array(x), pa.array(y)], schema.names)
    return run


def cut_where_met(edge: DataFrame, by: list[str], cell: float) -> DataFrame:
    """The edges cut at every point that they share with another edge of their group."""
    schema = T.StructType([edge.schema[k] for k in by] + [T.StructField(c, T.DoubleType()) for c in [*END, "x", "y"]])
    box = [F.least("x0", "x1"), F.least("y0", "y1"), F.greatest("x0", "x1"), F.greatest("y0", "y1")]
    dealt = edge.withColumn("c", F.explode(cells(*box, cell))).select(*edge.columns, "c.cx", "c.cy")
    cuts = dealt.groupBy(*by, "cx", "cy").applyInArrow(_cuts(by, schema), schema)
    none = edge.select(*by, *END, F.lit(None).cast("double").alias("x"), F.lit(None).cast("double").alias("y"))
    met = none.union(cuts).groupBy(*by, *END).agg(F.collect_set(F.when(F.col("x").isNotNull(), F.struct("x", "y"))).alias("cuts"))

    def along(x, y):
        return F.struct(((x - F.col("x0")) * (F.col("x1") - F.col("x0")) + (y - F.col("y0")) * (F.col("y1") - F.col("y0"))).alias("t"), x.alias("x"), y.alias("y"))
    points = F.concat(F.array(along(F.col("x0"), F.col("y0"))), F.array_sort(F.transform("cuts", lambda p: along(p["x"], p["y"]))), F.array(along(F.col("x1"), F.col("y1"))))
    pairs = G._pairs(points, lambda a, b: F.struct(a["x"].alias("x0"), a["y"].alias("y0"), b["x"].alias("x1"), b["y"].alias("y1")))
    return met.select(*by, F.explode(pairs).alias("e")).select(*by, "e.*").where("x0 != x1 OR y0 != y1")


def without_covered(edge: DataFrame, shapes: DataFrame, by: list[str], geom: str, cell: float) -> DataFrame:
    """Edges whose right side lies in no polygon of their group."""
    dx, dy = F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0")
    size = F.greatest(F.lit(1.0), *[F.abs(c) for c in END])
    step = F.greatest(F.lit(1e-7), size * 1e-12 / F.hypot(dx, dy))
    beside = edge.withColumns({"px": (F.col("x0") + F.col("x1")) / 2 + dy * step, "py": (F.col("y0") + F.col("y1")) / 2 - dx * step})
    beside = beside.withColumns({"cx": F.floor(F.col("px") / cell), "cy": F.floor(F.col("py") / cell)})
    held = shapes.select(*[F.col(k).alias(f"of_{k}") for k in by], edges(geom).alias("outline"), G.xmin(geom).alias("left"), G.ymin(geom).alias("low"),
                         G.xmax(geom).alias("right"), G.ymax(geom).alias("high")).where("left IS NOT NULL")
    held = held.withColumn("c", F.explode(cells(F.col("left"), F.col("low"), F.col("right"), F.col("high"), cell)))
    inside = F.expr("cx = c.cx AND cy = c.cy AND px BETWEEN left AND right AND py BETWEEN low AND high") & inside_even_odd(F.col("outline"), F.col("px"), F.col("py"))
    for k in by:
        inside &= F.col(k).eqNullSafe(F.col(f"of_{k}"))
    return beside.join(held, inside, "left_anti").select(*by, *END)


def with_joints(edge: DataFrame, by: list[str]) -> DataFrame:
    """Edges with k0 and k1, numbers that tell apart the corners of the union at their start and end.

    At a point where the outline passes several times, each arriving edge is
    followed by the leaving edge next to it around the union's side.
    """
    out = edge.select(*by, *END, F.col("x0").alias("x"), F.col("y0").alias("y"), F.atan2(F.col("y1") - F.col("y0"), F.col("x1") - F.col("x0")).alias("angle"), F.lit(1).alias("leaves"))
    back = edge.select(*by, *END, F.col("x1").alias("x"), F.col("y1").alias("y"), F.atan2(F.col("y0") - F.col("y1"), F.col("x0") - F.col("x1")).alias("angle"), F.lit(0).alias("leaves"))
    around = Window.partitionBy(*by, "x", "y")
    passed = F.sum("leaves").over(around.orderBy("angle", "leaves").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ends = out.union(back).withColumn("k", F.when(passed > 0, passed).otherwise(F.sum("leaves").over(around)))
    return ends.groupBy(*by, *END).agg(F.max(F.when(F.col("leaves") == 1, F.col("k"))).alias("k0"), F.max(F.when(F.col("leaves") == 0, F.col("k"))).alias("k1"))


_PATH = "cx long, cy long, lot long, k0 long, k1 long, xs array<double>, ys array<double>"


def _grow(by: list[str]):
    """Join the open paths of one block of cells; closed ones, each in a lot of its own, pass."""
    def run(table: pa.Table) -> pa.Table:
        if table.column("lot")[0].as_py():
            return table
        xs, ys, k0, k1 = (table.column(c).to_pylist() for c in ("xs", "ys", "k0", "k1"))
        begins = {(x[0], y[0], k): i for i, (x, y, k) in enumerate(zip(xs, ys, k0, strict=True))}
        follows = [begins.get((x[-1], y[-1], k)) for x, y, k in zip(xs, ys, k1, strict=True)]
        led = {f for f in follows if f is not None}
        done, rows = [False] * len(xs), []
        for first in sorted(range(len(xs)), key=lambda i: i in led):
            if done[first]:
                continue
            x, y, at, last = [xs[first][0]], [ys[first][0]], first, first
            while at is not None and not done[at]:
                done[at] = True
                x += xs[at][1:]
                y += ys[at][1:]
                last, at = at, follows[at]
            closed = at == first
            rows.append((1 + abs(hash((x[0], y[0]))) % (1 << 40) if closed else 0, k0[first], k1[last], x, y))
        cols = dict(zip(("lot", "k0", "k1", "xs", "ys"), zip(*rows), strict=True))
        return pa.Table.from_arrays([pa.array(cols[f.name], f.type) if f.name in cols else pa.array([table.column(f.name)[0].as_py()] * len(rows), f.type)
                                     for f in table.schema], table.schema.names)
    return run


def closed_paths(edge: DataFrame, by: list[str], cell: float) -> DataFrame:
    """(by..., xs, ys): the closed paths that edges with joints form."""
    path = edge.select(*by, F.floor(F.col("x0") / cell).alias("cx"), F.floor(F.col("y0") / cell).alias("cy"), F.lit(0).cast("long").alias("lot"), "k0", "k1",
                       F.array("x0", "x1").alias("xs"), F.array("y0", "y1").alias("ys"))
    span = path.agg(F.min("cx"), F.max("cx"), F.min("cy"), F.max("cy")).first()
    schema = T.StructType([edge.schema[k] for k in by] + T._parse_datatype_string(_PATH).fields)
    if span[0] is not None:
        path = path.withColumns({"cx": F.col("cx") - span[0], "cy": F.col("cy") - span[2]})
        widest = max(span[1] - span[0], span[3] - span[2])
        while True:
            path = path.groupBy(*by, "cx", "cy", "lot").applyInArrow(_grow(by), schema)
            if not widest:
                break
            widest //= BLOCK
            path = path.withColumns({c: F.floor(F.col(c) / BLOCK) for c in ("cx", "cy")})
    return path.where("lot != 0").select(*by, "xs", "ys")


def _polygons(by: list[str], schema: T.StructType):
    def run(table: pa.Table) -> pa.Table:
        rings = []
        for x, y in zip(table.column("xs").to_pylist(), table.column("ys").to_pylist(), strict=True):
            rings += P.simple_rings(np.column_stack([x, y])) if x else []
        b = _Builder()
        parts = [[P._xyzm4(r) for r in polygon] for polygon in P.assemble(rings)]
        b.add((6 if len(parts) > 1 else 3, False, False, parts))
        return pa.Table.from_arrays([*[table.column(k).slice(0, 1).combine_chunks() for k in by], b.finish()], schema.names)
    return run


def dissolve(df: DataFrame, by: list[str], geom: str = "geom", cell: float | None = None) -> DataFrame:
    """One valid (multi)polygon per group of ``by``, the union of the group's polygons; other columns are dropped.

    Invalid polygons count with the region that their rings enclose under the
    even-odd rule. Null shapes are left out, and shapes that are no polygons
    cover nothing: a group of such shapes gets an empty polygon. ``cell`` is the
    side of the grid cells, by default a few times that of a typical shape.
    """
    groups = [F.col(f"`{k}`") for k in by] or [F.lit(1)]
    keys = [f"group_{i}" for i in range(len(groups))]
    shapes = _stored(df.where(F.col(geom).isNotNull()).select(*[g.alias(k) for g, k in zip(groups, keys, strict=True)], make_valid(geom).alias("shape")))
    polygons = shapes.where(F.col("shape")["kind"].isin(3, 6) & (F.size(F.col("shape")["parts"]) > 0))
    left = _stored(cancel(boundary_edges(polygons, keys, "shape"), keys))
    if cell is None:
        boxes = polygons.select(G.xmin("shape").alias("xmin"), G.ymin("shape").alias("ymin"), G.xmax("shape").alias("xmax"), G.ymax("shape").alias("ymax"))
        longest = left.agg(F.max(F.greatest(F.abs(F.col("x1") - F.col("x0")), F.abs(F.col("y1") - F.col("y0"))))).first()[0] or 0.0
        cell = max(2 * auto_cell_size(boxes), longest / 64)
    outline = without_covered(cancel(cut_where_met(left, keys, cell), keys), polygons, keys, "shape", cell)
    rings = closed_paths(_stored(with_joints(outline, keys)), keys, cell * BLOCK)
    none = shapes.select(*keys).distinct().select(*keys, *[F.array().cast("array<double>").alias(c) for c in ("xs", "ys")])
    schema = T.StructType([shapes.schema[k] for k in keys] + [T.StructField("geom", GEOMETRY)])
    return rings.union(none).groupBy(*keys).applyInArrow(_polygons(keys, schema), schema) \
        .select(*[F.col(k).alias(name) for k, name in zip(keys, by, strict=False)], "geom")
