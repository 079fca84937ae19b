"""Table-level spatial operators over any two layers.

These are the building blocks the jobs in ``geoweave.plans`` are made of,
offered for arbitrary layers: a layer is a DataFrame with a geometry column
(``geoweave.layer.GEOMETRY``) whose field metadata carries the CRS.

Every two-layer operator refuses layers in different CRSs. Pairs come from
the grid join on bounding boxes; the exact test runs natively for points
against polygons and in Arrow batches otherwise. Operators whose result
holds every pair by definition (distance tables, pairwise differences,
the disjoint join) check the pair count before building it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoweave.functions import geodesic, geodesy
from geoweave.functions import geometry as G
from geoweave.functions.projections import reproject
from geoweave.layer import crs_of, is_geographic, make_geometry, normalize_crs, require_same_crs, tag, vertex
from geoweave.operators import topology as TP
from geoweave.operators.dissolve import dissolve
from geoweave.operators.join import box_pairs, edges, inside_even_odd, on_boundary
from geoweave.operators.pairs import all_pairs, nearest_on_edges
from geoweave.operators.relate import holds, relate
from geoweave.session import scratch_dir

PREDICATES = ("intersects", "intersects_extent", "within", "contains", "covered_by", "covers", "within_properly",
              "contains_properly", "touches", "overlaps", "crosses", "equals", "disjoint", "dwithin")


def _is_polygonal(g: Column) -> Column:
    return g["kind"].isin(3, 6)


def _is_point(g: Column) -> Column:
    return g["kind"].isin(1, 4)


def _point_in_polygon(point: Column, polygon: Column, predicate: str) -> Column:
    """Native test of one point against a polygon."""
    v, es = point["parts"][0][0][0], edges(polygon)
    on = on_boundary(es, v["x"], v["y"])
    if predicate == "touches":
        return on
    inside = inside_even_odd(es, v["x"], v["y"])
    return on | inside if predicate in ("covered_by", "covers") else ~on & inside


_POINT_TESTS = {"within", "within_properly", "covered_by", "touches"}
_POLYGON_TESTS = {"contains", "contains_properly", "covers", "touches"}


def exact_predicate(gx: Column, gy: Column, predicate: str, distance: float | None = None) -> Column:
    """The exact test of ``predicate`` for two shapes, of any kinds, whose boxes already meet.

    intersects, disjoint and dwithin compare the least planar distance, and
    intersects_extent only the boxes. One point against a polygon is tested
    natively. The rest follows from the pair's DE-9IM matrix.
    """
    if predicate not in PREDICATES:
        raise ValueError(f"unknown predicate {predicate}; use one of {', '.join(PREDICATES)}")
    if predicate == "intersects_extent":
        return F.lit(True)
    if predicate in ("intersects", "disjoint", "dwithin"):
        d = TP.distance(gx, gy)
        if predicate == "dwithin":
            return d <= float(distance or 0.0)
        return (d == 0) if predicate == "intersects" else (d > 0)
    native, test = F.lit(False), F.lit(None)
    for point, polygon, tests in ((gx, gy, _POINT_TESTS), (gy, gx, _POLYGON_TESTS)):
        if predicate in tests:
            here = (point["kind"] == 1) & _is_polygonal(polygon)
            native, test = native | here, F.when(here, _point_in_polygon(point, polygon, predicate)).otherwise(test)
    # shapes that the native test settles go to the Arrow step as NULL, which costs it nothing
    return F.when(native, test).otherwise(holds(relate(F.when(~native, gx), F.when(~native, gy)), predicate))


def _boxed(df: DataFrame, geom: str, prefix: str, grow: float = 0.0) -> DataFrame:
    b = G.with_bbox(df.where(F.col(geom).isNotNull() & (F.size(F.col(geom)["parts"]) > 0)), geom, prefix)
    if grow:
        b = b.withColumns({f"{prefix}xmin": F.col(f"{prefix}xmin") - grow, f"{prefix}ymin": F.col(f"{prefix}ymin") - grow,
                           f"{prefix}xmax": F.col(f"{prefix}xmax") + grow, f"{prefix}ymax": F.col(f"{prefix}ymax") + grow})
    return b


def _y_side(x: DataFrame, y: DataFrame, y_geom: str) -> DataFrame:
    """y's columns renamed where they clash with x's (suffix ``_y``); its geometry as ``_gy``."""
    cols = [F.col(y_geom).alias("_gy")]
    for c in y.columns:
        if c != y_geom:
            cols.append(F.col(c).alias(f"{c}_y" if c in x.columns else c))
    return y.select(*cols)


def candidate_pairs(x: DataFrame, y: DataFrame, predicate: str = "intersects", distance: float | None = None,
                    x_geom: str = "geom", y_geom: str = "geom") -> DataFrame:
    """All x columns, y's columns (geometry as ``_gy``) for every pair satisfying ``predicate``."""
    require_same_crs(x, y, x_geom, y_geom)
    if predicate == "disjoint":
        raise ValueError("disjoint pairs are every pair minus the intersecting ones; use predicate_pairs")
    if predicate == "dwithin" and is_geographic(crs_of(x, x_geom)):
        raise ValueError("dwithin in degrees: use a metre CRS, or geodesic_within for points")
    grow = float(distance or 0.0) if predicate == "dwithin" else 0.0
    xb = _boxed(x, x_geom, "_x")
    yb = _boxed(_y_side(x, y, y_geom), "_gy", "_y", grow)
    pairs = box_pairs(xb, yb, lbox=("_xxmin", "_xymin", "_xxmax", "_xymax"), rbox=("_yxmin", "_yymin", "_yxmax", "_yymax"))
    pairs = pairs.drop("_xxmin", "_xymin", "_xxmax", "_xymax", "_yxmin", "_yymin", "_yxmax", "_yymax")
    return pairs.where(exact_predicate(F.col(x_geom), F.col("_gy"), predicate, distance))


def spatial_join(x: DataFrame, y: DataFrame, predicate: str = "intersects", distance: float | None = None,
                 x_geom: str = "geom", y_geom: str = "geom") -> DataFrame:
    """Inner spatial join: one row per matching pair, all of x plus y without its geometry."""
    return candidate_pairs(x, y, predicate, distance, x_geom, y_geom).drop("_gy")


def spatial_filter(x: DataFrame, y: DataFrame, predicate: str = "intersects", distance: float | None = None,
                   x_geom: str = "geom", y_geom: str = "geom") -> DataFrame:
    """Distinct rows of x matching at least one row of y.

    ``disjoint`` keeps the x rows disjoint from at least one y row (not from
    all): the non-null x rows meeting fewer y rows than there are.
    """
    if predicate == "disjoint":
        x = x.dropDuplicates()  # matches are counted for each distinct row
    keyed = x.withColumn("_k", F.xxhash64(*[F.col(c) for c in x.columns]))
    if predicate == "disjoint":
        n_y = y.where(F.col(y_geom).isNotNull()).agg(F.count("*").alias("_ny"))
        meets = candidate_pairs(keyed, y, "intersects", None, x_geom, y_geom).groupBy("_k").agg(F.count("*").alias("_m"))
        out = keyed.where(F.col(x_geom).isNotNull()).join(meets, "_k", "left").crossJoin(F.broadcast(n_y)) \
            .where(F.coalesce("_m", F.lit(0)) < F.col("_ny"))
        return out.select(*x.columns)
    hits = candidate_pairs(keyed, y, predicate, distance, x_geom, y_geom).select("_k").distinct()
    return keyed.join(hits, "_k", "left_semi").select(*x.columns).dropDuplicates()


def with_row_numbers(df: DataFrame, *order_by: str, name: str = "row_id") -> DataFrame:
    """Rows numbered from 1 without gaps in the order of the given columns.

    The rows are dealt by ranges of the order and stored with their place, so
    no task sorts the whole table and every number stays the same when an
    executor is lost. Ties are ordered by a hash of the row, which also
    spreads a value that many rows share.
    """
    scratch_dir(df.sparkSession, "row-numbers")
    keys = [*order_by, F.xxhash64(*df.columns)]
    placed = df.repartitionByRange(*keys).sortWithinPartitions(*keys) \
        .withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("_range", F.shiftright("_place", 33))  # the upper bits number the partition
    sizes = placed.groupBy("_range").agg(F.count("*").alias("_n"))
    before = sizes.select("_range", (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_before"))
    number = F.col("_before") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.join(F.broadcast(before), "_range").select(*df.columns, number.alias(name))


def predicate_pairs(x: DataFrame, y: DataFrame, predicate: str, id_x: str, id_y: str,
                    distance: float | None = None, x_geom: str = "geom", y_geom: str = "geom") -> DataFrame:
    """(id_x, id_y) for every pair of rows for which ``predicate`` holds."""
    xs = x.select(F.col(id_x).alias("id_x"), F.col(x_geom).alias("geom"))
    ys = y.select(F.col(id_y).alias("id_y"), F.col(y_geom).alias("geom"))
    xs, ys = tag(xs, "geom", crs_of(x, x_geom)), tag(ys, "geom", crs_of(y, y_geom))
    if predicate == "disjoint":
        meet = candidate_pairs(xs, ys, "intersects").select("id_x", "id_y")
        every = all_pairs(xs.where(F.col("geom").isNotNull()).select("id_x"),
                          ys.where(F.col("geom").isNotNull()).select("id_y"))
        return every.join(meet, ["id_x", "id_y"], "left_anti")
    return candidate_pairs(xs, ys, predicate, distance).select("id_x", "id_y")


def relation_matrix(x: DataFrame, y: DataFrame, predicate: str, id_x: str, id_y: str,
                    max_columns: int = 5000, x_geom: str = "geom", y_geom: str = "geom") -> DataFrame:
    """One row per x id, one boolean column per y id (named by the id), ordered by x id."""
    ids = [r[0] for r in y.select(id_y).distinct().orderBy(id_y).limit(max_columns + 1).collect()]
    if len(ids) > max_columns:
        raise ValueError(f"more than {max_columns} y rows; use predicate_pairs for a long table")
    pairs = predicate_pairs(x, y, predicate, id_x, id_y, x_geom=x_geom, y_geom=y_geom)
    wide = pairs.groupBy("id_x").pivot("id_y", ids).agg(F.count(F.lit(1)) > 0)
    out = x.select(F.col(id_x).alias("id_x")).join(wide, "id_x", "left")
    return out.fillna(False, [str(i) for i in ids]).orderBy("id_x")


# ---------------------------------------------------------------- pair tables

def distance_table(x: DataFrame, y: DataFrame, id_x: str, id_y: str, dist_type: str | None = None,
                   x_geom: str = "geom", y_geom: str = "geom") -> DataFrame:
    """(id_x, id_y, distance) for all pairs.

    ``dist_type``: ``planar`` (any kinds, 0 when shapes meet; the default in a
    metre CRS), ``haversine`` (points on a sphere, the default for EPSG:4326)
    or ``spheroid`` (points on WGS84). Degrees are refused for planar distance.
    """
    require_same_crs(x, y, x_geom, y_geom)
    geographic = is_geographic(crs_of(x, x_geom))
    dist_type = dist_type or ("haversine" if geographic else "planar")
    if dist_type == "planar" and geographic:
        raise ValueError("planar distance in degrees; reproject to a metre CRS first")
    if dist_type in ("haversine", "spheroid") and not geographic and crs_of(x, x_geom) is not None:
        raise ValueError(f"{dist_type} distance needs longitude and latitude")
    xs = x.select(F.col(id_x).alias("id_x"), F.col(x_geom).alias("gx"))
    ys = y.select(F.col(id_y).alias("id_y"), F.col(y_geom).alias("gy"))
    p = all_pairs(xs, ys)
    ax, bx = F.col("gx")["parts"][0][0][0], F.col("gy")["parts"][0][0][0]
    if dist_type == "planar":
        d = F.when((F.col("gx")["kind"] == 1) & (F.col("gy")["kind"] == 1), F.hypot(bx["x"] - ax["x"], bx["y"] - ax["y"])) \
            .otherwise(TP.distance(F.col("gx"), F.col("gy")))
    elif dist_type == "haversine":
        d = geodesy.haversine(ax["x"], ax["y"], bx["x"], bx["y"])
    elif dist_type == "spheroid":
        d = geodesic.distance(ax["x"], ax["y"], bx["x"], bx["y"])
    else:
        raise ValueError(f"unknown dist_type {dist_type}")
    return p.select("id_x", "id_y", d.alias("distance"))


def bearing_table(x: DataFrame, y: DataFrame, id_x: str, id_y: str, degrees: bool = False,
                  x_geom: str = "geom", y_geom: str = "geom") -> DataFrame:
    """(id_x, id_y, bearing) for all point pairs, clockwise from north (radians unless ``degrees``)."""
    require_same_crs(x, y, x_geom, y_geom)
    p = all_pairs(x.select(F.col(id_x).alias("id_x"), F.col(x_geom).alias("gx")),
                  y.select(F.col(id_y).alias("id_y"), F.col(y_geom).alias("gy")))
    a, b = F.col("gx")["parts"][0][0][0], F.col("gy")["parts"][0][0][0]
    return p.select("id_x", "id_y", geodesy.bearing(a["x"], a["y"], b["x"], b["y"], degrees).alias("bearing"))


def shortest_lines(x: DataFrame, y: DataFrame, x_geom: str = "geom", y_geom: str = "geom") -> DataFrame:
    """For every (point of x, shape of y) pair the line from the point to the closest point of y,
    with both sides' attributes; 0 length when the point lies in a polygon."""
    require_same_crs(x, y, x_geom, y_geom)
    p = all_pairs(x, _y_side(x, y, y_geom))
    pt = F.col(x_geom)["parts"][0][0][0]
    px, py = pt["x"], pt["y"]
    es = edges(F.col("_gy"))
    single = F.struct(F.lit(0.0).alias("d"), px.alias("x"), py.alias("y"))
    inside = _is_polygonal(F.col("_gy")) & (on_boundary(es, px, py) | inside_even_odd(es, px, py))
    pts = F.flatten(F.transform(G.rings(F.col("_gy")), lambda r: F.transform(r, lambda v: F.struct(
        F.hypot(v["x"] - px, v["y"] - py).alias("d"), v["x"].alias("x"), v["y"].alias("y")))))
    near = F.when(inside, single).when(_is_point(F.col("_gy")), F.array_min(pts)).otherwise(nearest_on_edges(es, px, py))
    p = p.withColumn("_n", near)
    line = make_geometry(2, F.array(F.array(F.array(vertex(px, py), vertex(F.col("_n.x"), F.col("_n.y"))))))
    return p.withColumn("length", F.col("_n.d")).withColumn(x_geom, line).drop("_gy", "_n")


# ---------------------------------------------------------------- overlay

def intersection(x: DataFrame, y: DataFrame, x_geom: str = "geom", y_geom: str = "geom") -> DataFrame:
    """x ∩ y for every intersecting pair, with x's attributes only; a line is cut by a polygon.

    Pairs that only touch give their shared boundary (lines or points).
    """
    p = candidate_pairs(x, y, "intersects", None, x_geom, y_geom)
    cut = TP.overlay(F.col(x_geom), F.col("_gy"), "intersection", keep_contacts=True)
    return p.select(*[c for c in x.columns if c != x_geom], cut.alias(x_geom))


def layer_envelope(df: DataFrame, geom: str = "geom") -> DataFrame:
    """One row holding the bounding rectangle of a whole layer."""
    from geoweave.layer import rectangle
    b = G.with_bbox(df.select(geom), geom).agg(F.min("xmin").alias("a"), F.min("ymin").alias("b"),
                                                F.max("xmax").alias("c"), F.max("ymax").alias("d"))
    return tag(b.select(rectangle(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias(geom)), geom, crs_of(df, geom))


def crop(x: DataFrame, y: DataFrame, x_geom: str = "geom", y_geom: str = "geom") -> DataFrame:
    """x cut to the one bounding rectangle of all of y (shapes meeting it only)."""
    env = layer_envelope(y.select(y_geom), y_geom).withColumnRenamed(y_geom, "geom")
    return intersection(x, tag(env, "geom", crs_of(y, y_geom)), x_geom, "geom")


def _pairwise(x: DataFrame, y: DataFrame, op: str, keep_y: bool, x_geom: str, y_geom: str) -> DataFrame:
    require_same_crs(x, y, x_geom, y_geom)
    xr = x.withColumn(x_geom, TP.make_valid(F.col(x_geom)))
    yr = _y_side(x, y, y_geom).withColumn("_gy", TP.make_valid(F.col("_gy")))
    p = all_pairs(xr.where(F.col(x_geom).isNotNull()), yr.where(F.col("_gy").isNotNull()))
    apart = (G.xmax(F.col(x_geom)) < G.xmin(F.col("_gy"))) | (G.xmax(F.col("_gy")) < G.xmin(F.col(x_geom))) \
        | (G.ymax(F.col(x_geom)) < G.ymin(F.col("_gy"))) | (G.ymax(F.col("_gy")) < G.ymin(F.col(x_geom)))
    if op == "difference":
        g = F.when(apart, F.col(x_geom)).otherwise(TP.overlay(F.col(x_geom), F.col("_gy"), "difference"))
    else:
        both = make_geometry(6, F.concat(F.col(x_geom)["parts"], F.col("_gy")["parts"]))
        g = F.when(apart, both).otherwise(TP.overlay(F.col(x_geom), F.col("_gy"), "sym_difference"))
    cols = [c for c in x.columns if c != x_geom] + ([c for c in yr.columns if c != "_gy"] if keep_y else [])
    out = p.select(*cols, g.alias(x_geom))
    return out.where(F.size(F.col(x_geom)["parts"]) > 0)


def difference(x: DataFrame, y: DataFrame, x_geom: str = "geom", y_geom: str = "geom") -> DataFrame:
    """x − y for every pair after repairing both; empty results dropped; x's attributes.

    Pairs whose boxes do not meet keep x unchanged without an overlay.
    """
    return _pairwise(x, y, "difference", False, x_geom, y_geom)


def sym_difference(x: DataFrame, y: DataFrame, x_geom: str = "geom", y_geom: str = "geom") -> DataFrame:
    """(x − y) ∪ (y − x) for every pair after repair; empty results dropped; both sides' attributes."""
    return _pairwise(x, y, "sym_difference", True, x_geom, y_geom)


def union_rows(x: DataFrame, y: DataFrame, key: str, x_geom: str = "geom", y_geom: str = "geom") -> DataFrame:
    """(key, geom): the union of the x and y shapes sharing ``key``, row by row."""
    require_same_crs(x, y, x_geom, y_geom)
    j = x.select(key, F.col(x_geom).alias("_a")).join(y.select(key, F.col(y_geom).alias("_b")), key)
    g = F.when(F.col("_a").isNull(), F.col("_b")).when(F.col("_b").isNull(), F.col("_a")) \
        .otherwise(TP.overlay(TP.make_valid(F.col("_a")), TP.make_valid(F.col("_b")), "union"))
    return tag(j.select(key, g.alias("geom")), "geom", crs_of(x, x_geom))


def union_layers(x: DataFrame, y: DataFrame, x_geom: str = "geom", y_geom: str = "geom") -> DataFrame:
    """Both layers dissolved into one row (row_id = 1)."""
    require_same_crs(x, y, x_geom, y_geom)
    both = x.select(F.col(x_geom).alias("geom")).unionByName(y.select(F.col(y_geom).alias("geom")))
    return tag(dissolve(both, []).select(F.lit(1).alias("row_id"), "geom"), "geom", crs_of(x, x_geom))


# ---------------------------------------------------------------- transforms and CRS

def _pivot(df: DataFrame, geom: str, by_feature: bool):
    if by_feature:
        r = TP.region(F.col(geom))
        c = G.centroid_xy(F.col(geom))
        return df.withColumns({"_px": F.coalesce(r["cx"], c["x"]), "_py": F.coalesce(r["cy"], c["y"])})
    u = dissolve(df.select(geom), [], geom=geom)
    r = TP.region(F.col("geom"))
    piv = u.select(r["cx"].alias("_px"), r["cy"].alias("_py"))
    return df.crossJoin(F.broadcast(piv))


def _moved(df: DataFrame, geom: str, by_feature: bool, fn) -> DataFrame:
    p = _pivot(df, geom, by_feature)
    out = p.withColumn(geom, G.map_vertices(geom, lambda v: fn(v, F.col("_px"), F.col("_py")))).drop("_px", "_py")
    return tag(out, geom, crs_of(df, geom))


def rotate(df: DataFrame, angle: float, units: str = "degrees", by_feature: bool = False,
           geom: str = "geom") -> DataFrame:
    """Counter-clockwise rotation about the layer's (or each shape's) centre of mass."""
    t = math.radians(angle) if units == "degrees" else float(angle)
    c, s = math.cos(t), math.sin(t)
    return _moved(df, geom, by_feature, lambda v, px, py: vertex(
        px + (v["x"] - px) * c - (v["y"] - py) * s, py + (v["x"] - px) * s + (v["y"] - py) * c, v["z"], v["m"]))


def scale(df: DataFrame, x_scale: float = 1.0, y_scale: float = 1.0, by_feature: bool = False,
          geom: str = "geom") -> DataFrame:
    return _moved(df, geom, by_feature, lambda v, px, py: vertex(
        px + x_scale * (v["x"] - px), py + y_scale * (v["y"] - py), v["z"], v["m"]))


def shear(df: DataFrame, x_shear: float = 0.0, y_shear: float = 0.0, by_feature: bool = False,
          geom: str = "geom") -> DataFrame:
    return _moved(df, geom, by_feature, lambda v, px, py: vertex(
        v["x"] + x_shear * (v["y"] - py), v["y"] + y_shear * (v["x"] - px), v["z"], v["m"]))


def flip(df: DataFrame, direction: str = "horizontal", by_feature: bool = False, geom: str = "geom") -> DataFrame:
    if direction not in ("horizontal", "vertical"):
        raise ValueError("direction is horizontal or vertical")
    if direction == "horizontal":
        return _moved(df, geom, by_feature, lambda v, px, py: vertex(2 * px - v["x"], v["y"], v["z"], v["m"]))
    return _moved(df, geom, by_feature, lambda v, px, py: vertex(v["x"], 2 * py - v["y"], v["z"], v["m"]))


def rotate_3d(df: DataFrame, angle: float, axis: str = "x", units: str = "degrees", geom: str = "geom") -> DataFrame:
    """Rotation about a coordinate axis through the origin; shapes without Z take Z = 0."""
    t = math.radians(angle) if units == "degrees" else float(angle)
    c, s = math.cos(t), math.sin(t)

    def fn(v):
        x, y, z = v["x"], v["y"], F.coalesce(v["z"], F.lit(0.0))
        if axis == "x":
            return vertex(x, y * c - z * s, y * s + z * c, v["m"])
        if axis == "y":
            return vertex(x * c + z * s, y, -x * s + z * c, v["m"])
        return vertex(x * c - y * s, x * s + y * c, z, v["m"])
    out = df.withColumn(geom, G.map_vertices(geom, fn, has_z=F.lit(True)))
    return tag(out, geom, crs_of(df, geom))


def with_measures(df: DataFrame, geom: str = "geom") -> DataFrame:
    """``df`` with area_m2, perimeter_m and length_m, measured as the layer's CRS requires.

    Layers in degrees are measured on the WGS84 ellipsoid, others in the plane.
    """
    if is_geographic(crs_of(df, geom)):
        sized = df.withColumn("size_of_shape", geodesic.size(geom))
        names = {"area_m2": "area", "perimeter_m": "perimeter", "length_m": "length"}
        return sized.withColumns({k: F.col(f"size_of_shape.{v}") for k, v in names.items()}).drop("size_of_shape")
    return df.withColumns({"area_m2": G.area(geom), "perimeter_m": G.perimeter(geom), "length_m": G.length(geom)})


def set_crs(df: DataFrame, crs: str, geom: str = "geom") -> DataFrame:
    """Label the geometry column with a CRS (no coordinates change)."""
    return tag(df, geom, crs)


def transform(df: DataFrame, to_crs: str, geom: str = "geom") -> DataFrame:
    """The layer with its shapes in another CRS; ``functions.projections.projection`` lists those known."""
    src, dst = normalize_crs(crs_of(df, geom)), normalize_crs(to_crs)
    if src is None:
        raise ValueError("the layer has no CRS; label it first")
    return df if src == dst else tag(df.withColumn(geom, reproject(geom, src, dst)), geom, dst)


def force_dims(df: DataFrame, z: Column | None = None, m: Column | None = None, keep_z: bool = False,
               keep_m: bool = False, geom: str = "geom") -> DataFrame:
    """Set the dimensions: drop Z/M (``force_2d``), or fill them from columns or literals."""
    has_z, has_m = (z is not None) or keep_z, (m is not None) or keep_m
    out = df.withColumn(geom, G.map_vertices(geom, lambda v: vertex(
        v["x"], v["y"], (z if z is not None else v["z"]) if has_z else None,
        (m if m is not None else v["m"]) if has_m else None), F.lit(has_z), F.lit(has_m)))
    return tag(out, geom, crs_of(df, geom))


# ---------------------------------------------------------------- layer housekeeping

def geometry_column(df: DataFrame, name: str | None = None) -> str | None:
    """The layer's geometry column: ``name``, else the column tagged as active geometry, else a
    geometry struct or binary column named geom, geometry or wkb_geometry, else the first binary column."""
    from pyspark.sql import types as T
    if name is not None:
        if name not in df.columns:
            raise ValueError(f"no column {name}")
        return name
    for f in df.schema.fields:
        if ((f.metadata or {}).get("spatial") or {}).get("active"):
            return f.name
    for cand in ("geom", "geometry", "wkb_geometry"):
        if cand in df.columns and isinstance(df.schema[cand].dataType, (T.StructType, T.BinaryType)):
            return cand
    return next((f.name for f in df.schema.fields if isinstance(f.dataType, T.BinaryType)), None)


def drop_geometry(df: DataFrame, geom: str | None = None) -> DataFrame:
    """The layer's attributes as a plain table."""
    g = geometry_column(df, geom)
    return df.drop(g) if g else df


def materialize(df: DataFrame) -> DataFrame:
    """Run the plan once and keep the result in the session's checkpoint directory (lineage cut)."""
    scratch_dir(df.sparkSession, "materialize")
    return df.checkpoint(eager=True)
