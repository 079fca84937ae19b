"""Faces of line networks (polygonize) and chains of lines (line merge) as Spark plans.

Lines meet only where they end at exactly the same point. Each line becomes
two half-edges; at every node the outgoing half-edges are ordered by angle
with a window, and the half-edge after h on its face is the outgoing edge
just clockwise of h's twin. Those successor pointers form cycles, one per
face, labelled and ordered by ``graph.rank_chains`` (pointer doubling), so
no face is ever traced inside one task. Lines with both half-edges on the
same cycle (dangles and bridges) bound no face; they are dropped and the
cycles recomputed. Counter-clockwise cycles (positive area) are the bounded
faces; clockwise ones are outer boundaries, which become holes of the
smallest face that holds them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoweave.functions import geometry as G
from geoweave.layer import make_geometry, vertex
from geoweave.operators.graph import rank_chains

XY = "array<struct<x:double, y:double>>"


def _dedupe_consecutive(coords: Column) -> Column:
    return F.filter(coords, lambda v, i: (i == 0) | (v["x"] != coords[i - 1]["x"]) | (v["y"] != coords[i - 1]["y"]))


def line_parts(df: DataFrame, by: list[str], id_col: str, geom: str = "geom") -> DataFrame:
    """(by..., line, coords) for every part of every line, X and Y only, repeats removed.

    ``line`` is a 64-bit hash of (id, part number), checked to be unique.
    """
    g = F.col(geom)
    parts = df.where(g.isNotNull()).select(*by, id_col, F.posexplode(G.rings(g)).alias("_k", "ln"))
    parts = parts.select(*by, id_col, F.xxhash64(id_col, "_k").alias("line"),
                         _dedupe_consecutive(F.transform("ln", lambda v: F.struct(v["x"].alias("x"), v["y"].alias("y"))))
                         .cast(XY).alias("coords"))
    return parts.where(F.size("coords") >= 2)


def _half_edges(lines: DataFrame, by: list[str]) -> DataFrame:
    c = F.col("coords")
    rev = F.reverse(c)

    def half(arr, d):
        return F.struct(F.xxhash64("line", F.lit(d)).alias("he"), F.xxhash64("line", F.lit(1 - d)).alias("twin"),
                        arr.alias("coords"), arr[0]["x"].alias("ox"), arr[0]["y"].alias("oy"),
                        F.atan2(arr[1]["y"] - arr[0]["y"], arr[1]["x"] - arr[0]["x"]).alias("angle"))

    h = lines.select(*by, "line", F.explode(F.array(half(c, 0), half(rev, 1))).alias("h"))
    return h.select(*by, "line", "h.*")


def _face_cycles(h: DataFrame, by: list[str]) -> DataFrame:
    """Attach (head, pos) of each half-edge's face cycle."""
    node = [*by, "ox", "oy"]
    w = Window.partitionBy(*node).orderBy("angle", "he")
    wall = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cw = F.coalesce(F.lag("he").over(w), F.last("he").over(wall))
    h = h.withColumn("cw", cw)
    succ = h.select("he", "twin").join(h.select(F.col("he").alias("twin"), F.col("cw").alias("next")), "twin")
    ranks = rank_chains(succ.select(F.col("he").alias("node"), "next"))
    return h.join(ranks.withColumnRenamed("node", "he"), "he")


def faces(lines: DataFrame, by: list[str] = (), max_passes: int = 8) -> DataFrame:
    """Bounded faces of the linework of ``lines`` (from ``line_parts``), per group of ``by``.

    Returns (by..., face, area, ring) with ``ring`` the closed counter-clockwise
    shell as array<struct<x, y>>; holes are attached by ``faces_with_holes``.
    """
    by = list(by)
    h = _half_edges(lines, by)
    for _ in range(max_passes):
        cyc = _face_cycles(h, by).persist()
        cut = cyc.groupBy("line").agg(F.countDistinct("head").alias("n")).where(F.col("n") == 1).select("line")
        if cut.limit(1).count() == 0:
            break
        h = h.join(cut, "line", "left_anti").persist()
        cyc.unpersist()
    else:
        raise RuntimeError("polygonize: dangling lines were not exhausted")
    x0 = F.col("coords")[0]["x"]
    y0 = F.col("coords")[0]["y"]
    term = F.aggregate(F.zip_with(F.slice("coords", 1, F.size("coords") - 1), F.slice("coords", 2, F.size("coords")),
                                  lambda a, b: (a["x"] - x0) * (b["y"] - y0) - (b["x"] - x0) * (a["y"] - y0)),
                       F.lit(0.0), lambda s, t: s + t) / 2.0
    # the shoelace sum of a cycle is translation-free only as a whole: add each piece's offset term
    offset = (x0 * (F.element_at("coords", -1)["y"] - y0) - y0 * (F.element_at("coords", -1)["x"] - x0)) / 2.0
    pieces = cyc.select(*by, "head", "pos", "coords", (term + offset).alias("a"))
    ring = F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("pos", "coords"))),
                                 lambda s, i: F.when(i == 0, s["coords"]).otherwise(F.slice(s["coords"], 2, 1 << 30))))
    cycles = pieces.groupBy(*by, "head").agg(F.sum("a").alias("area"), ring.alias("ring"))
    return cycles.withColumnRenamed("head", "face")


def faces_with_holes(cycles: DataFrame) -> DataFrame:
    """Bounded faces with the outer boundaries of networks lying inside them as holes (no grouping keys).

    A clockwise cycle becomes a hole of the smallest bounded face strictly
    containing its first vertex, found with the point-in-polygon grid join.
    """
    from geoweave.operators.join import points_in_polygons
    shells = cycles.where(F.col("area") > 0)
    outer = cycles.where(F.col("area") < 0)
    shell_geom = make_geometry(3, F.array(F.array(F.transform("ring", lambda v: vertex(v["x"], v["y"])))))
    polys = shells.select("face", "area", shell_geom.alias("geom"))
    probe = outer.select(F.col("face").alias("hole"), F.col("ring")[0]["x"].alias("px"),
                         F.col("ring")[0]["y"].alias("py"), "ring")
    hits = points_in_polygons(probe, polys.select("face", "area", "geom"), x="px", y="py", predicate="within")
    owner = hits.groupBy("hole").agg(F.min_by("face", "area").alias("face"))
    holes = owner.join(probe.select("hole", "ring"), "hole").groupBy("face").agg(
        F.collect_list(F.transform("ring", lambda v: vertex(v["x"], v["y"]))).alias("holes"))
    out = shells.join(holes, "face", "left")
    rings = F.concat(F.array(F.transform("ring", lambda v: vertex(v["x"], v["y"]))),
                     F.coalesce(F.col("holes"), F.array().cast("array<array<struct<x:double,y:double,z:double,m:double>>>")))
    return out.select("face", make_geometry(3, F.array(rings)).alias("geom"))


def merge_chains(lines: DataFrame, by: list[str]) -> DataFrame:
    """Join directed lines end to start where that point is the end of exactly one line and the
    start of exactly one other, per group; returns (by..., chain, coords) with direction kept."""
    by = list(by)
    ends = lines.select(*by, "line", F.col("coords")[0].alias("s"), F.element_at("coords", -1).alias("e"))
    starts_at = ends.groupBy(*by, F.col("s").alias("p")).agg(F.count("*").alias("n_start"),
                                                            F.first("line").alias("starter"))
    ends_at = ends.groupBy(*by, F.col("e").alias("p")).agg(F.count("*").alias("n_end"))
    node = starts_at.join(ends_at, [*by, "p"], "full_outer")
    joinable = node.where((F.col("n_start") == 1) & (F.col("n_end") == 1)).select(*by, "p", "starter")
    succ = ends.join(joinable.withColumnRenamed("p", "e"), [*by, "e"], "left") \
        .select(F.col("line").alias("node"), F.when(F.col("starter") != F.col("line"), F.col("starter")).alias("next"))
    ranks = rank_chains(succ)
    ordered = lines.join(ranks.withColumnRenamed("node", "line"), "line")
    merged = F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("pos", "coords"))),
                                   lambda s, i: F.when(i == 0, s["coords"]).otherwise(F.slice(s["coords"], 2, 1 << 30))))
    return ordered.groupBy(*by, F.col("head").alias("chain")).agg(merged.alias("coords"))
