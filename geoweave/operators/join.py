"""Spatial joins as equi-joins on grid cells.

Catalyst would run a bare spatial condition as a nested loop. Instead each
row is assigned the grid cells its bounding box covers, the two sides are
equi-joined on the cell, boxes are compared, and only then is the exact
predicate evaluated. A pair whose boxes span several shared cells is kept
only in the cell that holds the lower-left corner of the boxes' overlap, so
each pair appears exactly once without a ``distinct`` shuffle.

The grid has levels, each with cells ``STEP`` times as wide as the one below.
A box uses the level at which it spans at most ``STEP`` cell widths, so a
country among parcels takes dozens of cells, not millions. A pair of unequal
boxes meets at the level of the larger one.

A side is broadcast only after its rows and bytes are summed and found within
bounds; above them the join shuffles both sides on the cell key and adaptive
execution splits skewed cells.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.functions import geometry as G

DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 24 << 20  # the driver holds a few times as much while it builds the table
STEP = 8.0
EDGE = "struct<ax:double, ay:double, bx:double, by:double>"


def edges(g: Column | str) -> Column:
    """All ring or line segments of a shape as array<struct<ax, ay, bx, by>>."""
    g = G._c(g)
    return F.flatten(F.transform(G.rings(g), lambda r: G._pairs(r, lambda a, b: F.struct(
        a["x"].alias("ax"), a["y"].alias("ay"), b["x"].alias("bx"), b["y"].alias("by"))).cast(f"array<{EDGE}>")))


def on_boundary(es: Column, px: Column, py: Column) -> Column:
    """True when (px, py) lies exactly on one of the segments."""
    return F.exists(es, lambda e: (((e["bx"] - e["ax"]) * (py - e["ay"]) - (e["by"] - e["ay"]) * (px - e["ax"])) == 0)
                    & (px >= F.least(e["ax"], e["bx"])) & (px <= F.greatest(e["ax"], e["bx"]))
                    & (py >= F.least(e["ay"], e["by"])) & (py <= F.greatest(e["ay"], e["by"])))


def inside_even_odd(es: Column, px: Column, py: Column) -> Column:
    """Crossing-number test: inside the region the rings enclose under the even-odd rule."""
    return F.aggregate(es, F.lit(False), lambda acc, e: acc != (
        ((e["ay"] > py) != (e["by"] > py))
        & (px < (e["bx"] - e["ax"]) * (py - e["ay"]) / (e["by"] - e["ay"]) + e["ax"])))


def point_relation(es: Column, px: Column, py: Column, predicate: str) -> Column:
    """Point-versus-polygon predicate on precomputed edges.

    ``intersects``/``covered_by``: inside or on the boundary;
    ``within``: strictly inside; ``touches``: on the boundary only;
    ``disjoint``: neither.
    """
    if predicate in ("intersects", "covered_by", "covers"):
        return on_boundary(es, px, py) | inside_even_odd(es, px, py)
    if predicate in ("within", "contains", "within_properly", "contains_properly"):
        return ~on_boundary(es, px, py) & inside_even_odd(es, px, py)
    if predicate == "touches":
        return on_boundary(es, px, py)
    if predicate == "disjoint":
        return ~(on_boundary(es, px, py) | inside_even_odd(es, px, py))
    raise ValueError(f"unsupported point predicate {predicate}")


def cells(xmin: Column, ymin: Column, xmax: Column, ymax: Column, size: float | Column) -> Column:
    """array<struct<cx, cy>> of grid cells a closed box touches."""
    x0, x1 = F.floor(xmin / size), F.floor(xmax / size)
    y0, y1 = F.floor(ymin / size), F.floor(ymax / size)
    return F.flatten(F.transform(F.sequence(x0, x1), lambda cx: F.transform(
        F.sequence(y0, y1), lambda cy: F.struct(cx.alias("cx"), cy.alias("cy")))))


class Grid(NamedTuple):
    """Cells for the rows of one side of a join."""

    cell: float  # width of the finest cells
    extent: tuple[float, float, float, float]  # bounds of all rows
    highest: int  # level of the largest row
    top: int  # level of a box as large as the extent

    def level(self, side: Column) -> Column:
        """The level for a box with this longer side."""
        level = F.lit(0)
        for k in range(self.top):
            level = level + (side > self.cell * STEP ** (k + 1)).cast("int")
        return level

    def size(self, level: Column) -> Column:
        return self.cell * F.pow(F.lit(STEP), level)


def _level_of(side: float, cell: float) -> int:
    level = 0
    while side > cell * STEP ** (level + 1):
        level += 1
    return level


def _cell_width(typical: float | None, reach: float | None) -> float:
    """A typical box's side, or a thousandth of the largest coordinate where boxes are points."""
    return float(typical or (reach or 1.0) / 1000.0)


def _longer_side(x0: Column, y0: Column, x1: Column, y1: Column) -> Column:
    return F.greatest(x1 - x0, y1 - y0)


def grid_for(df: DataFrame, box: tuple[str, str, str, str], cell: float | None = None) -> Grid:
    """Cells about as large as a typical box of ``df``, and the levels its rows need (one small aggregate)."""
    x0, y0, x1, y1 = (F.col(c) for c in box)
    side = _longer_side(x0, y0, x1, y1)
    r = df.agg(F.percentile_approx(side, 0.5, 1000).alias("typical"), F.max(side).alias("longest"),
               F.min(x0).alias("x0"), F.min(y0).alias("y0"), F.max(x1).alias("x1"), F.max(y1).alias("y1")).first()
    if r["longest"] is None:
        return Grid(cell or 1.0, (0.0, 0.0, 0.0, 0.0), 0, 0)
    cell = cell or _cell_width(r["typical"], max(abs(r["x1"]), abs(r["y1"])))
    return Grid(cell, (r["x0"], r["y0"], r["x1"], r["y1"]), _level_of(r["longest"], cell),
                _level_of(max(r["x1"] - r["x0"], r["y1"] - r["y0"]), cell))


def auto_cell_size(df: DataFrame, xmin="xmin", ymin="ymin", xmax="xmax", ymax="ymax",
                   quantile: float = 0.5) -> float:
    """A cell about as large as a typical box of ``df`` (one small aggregate)."""
    side = _longer_side(F.col(xmin), F.col(ymin), F.col(xmax), F.col(ymax))
    r = df.select(F.percentile_approx(side, quantile, 1000).alias("s"),
                  F.max(F.greatest(F.abs(F.col(xmax)), F.abs(F.col(ymax)))).alias("ext")).first()
    return _cell_width(r["s"], r["ext"])


def _fixed_width(t: T.DataType) -> int | None:
    """Bytes of a value whose type fixes them, else None."""
    if isinstance(t, T.StructType):
        widths = [_fixed_width(f.dataType) for f in t.fields]
        return None if None in widths else sum(widths)
    return None if isinstance(t, (T.StringType, T.BinaryType, T.ArrayType, T.MapType)) else 8


def value_bytes(value: Column, t: T.DataType) -> Column:
    """About how many bytes a value takes: its text, and 8 for each number."""
    width = _fixed_width(t)
    if width is not None:
        return F.lit(width).cast("long")
    if isinstance(t, T.StructType):
        return sum((value_bytes(value[f.name], f.dataType) for f in t.fields), F.lit(0).cast("long"))
    if isinstance(t, T.MapType):
        return value_bytes(F.map_keys(value), T.ArrayType(t.keyType)) + value_bytes(F.map_values(value), T.ArrayType(t.valueType))
    if isinstance(t, T.ArrayType):
        width = _fixed_width(t.elementType)
        total = F.size(value).cast("long") * width if width is not None else F.aggregate(
            value, F.lit(0).cast("long"), lambda acc, v: acc + value_bytes(v, t.elementType))
        return F.when(value.isNull(), F.lit(0).cast("long")).otherwise(total)
    return F.coalesce(F.octet_length(value).cast("long"), F.lit(0).cast("long"))


def is_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """Whether the summed rows and bytes of ``df`` are within bounds (one small aggregate)."""
    size = sum((value_bytes(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields), F.lit(0).cast("long"))
    r = df.agg(F.count("*").alias("n"), F.sum(size).alias("b")).first()
    return r["n"] <= max_rows and (r["b"] or 0) <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Broadcast ``df`` only when its summed rows and bytes prove it small."""
    return F.broadcast(df) if is_small(df, max_rows, max_bytes) else df


def _on_grid(box: tuple[Column, ...], grid: Grid, codes: Column) -> Column:
    """The cells a box touches under each code: array<struct<code, cx, cy>>."""
    return F.flatten(F.transform(codes, lambda code: F.transform(
        cells(*box, grid.size(F.floor(code / 2))), lambda c: F.struct(code.alias("code"), c["cx"].alias("cx"), c["cy"].alias("cy")))))


def _tasks(df: DataFrame) -> int:
    """How many tasks share the exact tests on pairs: the session's shuffle partitions, at least four per core."""
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)


def box_pairs(left: DataFrame, right: DataFrame, *, cell: float | None = None,
              lbox=("xmin", "ymin", "xmax", "ymax"), rbox=("xmin", "ymin", "xmax", "ymax"),
              broadcast_right: bool = True, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """All (left, right) row pairs whose closed boxes share a point, each exactly once.

    Column names of the two sides must not clash. Rows with a NULL box take
    no part. Callers needing unmatched rows join the pairs back on a key.

    Where the left box's level is at least the right one's, the pair meets
    under the even code of the left level; otherwise under the odd code of
    the right level. So two small boxes never meet in a coarse cell.
    """
    lx0, ly0, lx1, ly1 = (F.col(c) for c in lbox)
    rx0, ry0, rx1, ry1 = (F.col(c) for c in rbox)
    grid = grid_for(right, rbox, cell)
    none = F.array().cast("array<int>")

    def right_cells(top: int) -> DataFrame:
        own = grid.level(_longer_side(rx0, ry0, rx1, ry1))
        even = F.when(own <= top, F.transform(F.sequence(own, F.greatest(own, F.lit(top))), lambda k: k * 2)).otherwise(none)
        codes = F.concat(even, F.when(own > 0, F.array(own * 2 + 1)).otherwise(none))
        return right.where(rx0.isNotNull() & ry0.isNotNull()) \
            .withColumn("_rc", F.explode(_on_grid((rx0, ry0, rx1, ry1), grid, codes)))

    # only the part of a left box within the right side's bounds can meet anything
    ex0, ey0, ex1, ey1 = grid.extent
    part = (F.greatest(lx0, F.lit(ex0)), F.greatest(ly0, F.lit(ey0)), F.least(lx1, F.lit(ex1)), F.least(ly1, F.lit(ey1)))
    lsel = left.where((lx0 <= ex1) & (lx1 >= ex0) & (ly0 <= ey1) & (ly1 >= ey0))

    rsel = right_cells(grid.top)
    small = broadcast_right and is_small(rsel, max_broadcast_rows)
    if small:
        rsel = F.broadcast(rsel)
    elif grid.top:
        # in a shuffle, coarse cells that no left box uses would gather the whole right side
        longest = lsel.agg(F.max(_longer_side(*part))).first()[0]
        rsel = right_cells(_level_of(longest or 0.0, grid.cell))

    own = grid.level(_longer_side(*part))
    codes = F.concat(F.array(own * 2), F.when(own < grid.highest, F.transform(
        F.sequence(own + 1, F.lit(grid.highest)), lambda k: k * 2 + 1)).otherwise(none))
    lsel = lsel.withColumn("_lc", F.explode(_on_grid(part, grid, codes)))

    overlap = (lx0 <= rx1) & (rx0 <= lx1) & (ly0 <= ry1) & (ry0 <= ly1)
    size = grid.size(F.floor(F.col("_lc.code") / 2))
    once = (F.floor(F.greatest(lx0, rx0) / size) == F.col("_lc.cx")) & (F.floor(F.greatest(ly0, ry0) / size) == F.col("_lc.cy"))
    same = [F.col(f"_lc.{c}") == F.col(f"_rc.{c}") for c in ("code", "cx", "cy")]
    if not small:
        # pairs cost far more time than bytes: keep all partitions, which adaptive execution would merge by their bytes
        n = _tasks(left)
        lsel, rsel = (d.repartition(n, *[F.col(f"{c}.{k}") for k in ("code", "cx", "cy")]) for d, c in ((lsel, "_lc"), (rsel, "_rc")))
    return lsel.join(rsel, same[0] & same[1] & same[2] & overlap & once, "inner").drop("_lc", "_rc")


def points_in_polygons(points: DataFrame, polygons: DataFrame, *, x: str, y: str,
                       poly_geom: str = "geom", predicate: str = "intersects",
                       cell: float | None = None, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                       keep_poly_geom: bool = False) -> DataFrame:
    """Inner join of point rows to every polygon satisfying ``predicate``.

    Points are given by coordinate columns; polygons by a geometry struct.
    The polygon side is the one that is exploded into cells and, when its
    size is proven small, broadcast, so the point side is never shuffled.
    """
    poly = (polygons.where(F.col(poly_geom).isNotNull())
            .withColumn("_es", edges(poly_geom))
            .withColumns({"_pxmin": G.xmin(poly_geom), "_pymin": G.ymin(poly_geom),
                          "_pxmax": G.xmax(poly_geom), "_pymax": G.ymax(poly_geom)})
            .where(F.col("_pxmin").isNotNull()))
    if not keep_poly_geom:
        poly = poly.drop(poly_geom)
    box = ("_pxmin", "_pymin", "_pxmax", "_pymax")
    x0, y0, x1, y1 = (F.col(c) for c in box)
    grid = grid_for(poly, box, cell)
    poly = poly.withColumn("_level", grid.level(_longer_side(x0, y0, x1, y1)))
    poly = poly.withColumn("_c", F.explode(cells(x0, y0, x1, y1, grid.size(F.col("_level")))))
    poly = poly.select("*", F.col("_c.cx").alias("_cx"), F.col("_c.cy").alias("_cy")).drop("_c")
    poly = broadcast_if_small(poly, max_broadcast_rows)
    px, py = F.col(x), F.col(y)
    pts = points.where(px.isNotNull() & py.isNotNull())
    levels = F.explode(F.sequence(F.lit(0), F.lit(grid.highest))) if grid.highest else F.lit(0)
    pts = pts.withColumn("_level", levels)
    pts = pts.withColumns({"_cx": F.floor(px / grid.size(F.col("_level"))), "_cy": F.floor(py / grid.size(F.col("_level")))})
    j = pts.join(poly, ["_level", "_cx", "_cy"], "inner").where((px >= x0) & (px <= x1) & (py >= y0) & (py <= y1))
    j = j.where(point_relation(F.col("_es"), px, py, predicate))
    return j.drop("_level", "_cx", "_cy", "_es", *box)
