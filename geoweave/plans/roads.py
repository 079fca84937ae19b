"""Jobs over road centre lines with chainage (M): ingest, referencing and line edits.

Road WKT is parsed once per row on the executors; everything after that is
native expressions over the vertex arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoweave.functions import geometry as G
from geoweave.functions import lines as LN
from geoweave.functions.projections import utm
from geoweave.layer import make_geometry, tag, vertex
from geoweave.operators import topology as TP
from geoweave.operators.graph import connected_components
from geoweave.operators.join import box_pairs
from geoweave.plans import tables as tb
from geoweave.session import scratch_dir
from geoweave.sources.codec import encode_wkb, wkt_problem


def _parsed(spark, folder):
    """Road rows whose WKT parsed to a non-empty shape."""
    r = tb.roads(spark, folder)
    return r.where(F.col("geom").isNotNull() & (F.size(F.col("geom")["parts"]) > 0))


def _single_lines(spark, folder):
    return _parsed(spark, folder).where(F.col("geom")["kind"] == 2) \
        .withColumn("line", F.col("geom")["parts"][0][0])


def road_layer(df: DataFrame) -> DataFrame:
    """Parsed road rows as a measured line layer (EPSG:3857), with structure and length."""
    g = F.col("geom")
    first_part, last_part = F.element_at(G.rings(g), 1), F.element_at(G.rings(g), -1)
    out = df.where(g.isNotNull() & (F.size(g["parts"]) > 0)).select(
        "road_id", "road_name", F.lower(F.trim("road_class")).alias("road_class"), "speed_limit_kmh",
        G.geometry_type(g).alias("kind"), G.npoints(g).alias("n_points"), F.size(g["parts"]).alias("n_parts"),
        G.length(g).alias("length_m"), F.element_at(first_part, 1)["m"].alias("m_start"),
        F.element_at(last_part, -1)["m"].alias("m_end"), "geom")
    return tag(out, "geom", tb.WEB_MERCATOR)


def road_quarantine(df: DataFrame) -> DataFrame:
    """Road rows whose WKT is missing, EMPTY or malformed, with the reason."""
    return df.withColumn("reason", wkt_problem("geom_wkt")).where(F.col("reason").isNotNull()) \
        .drop("geom")


def ingest_roads(spark: SparkSession, folder: str, layer_path: str, quarantine_path: str, overwrite: bool = False) -> DataFrame:
    """Write the road layer and its quarantine; returns the layer as read back."""
    roads = tb.roads(spark, folder)
    return tb.store_ingest(road_layer(roads), road_quarantine(roads), layer_path, quarantine_path, overwrite)


def road_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Road centre lines written as a measured line layer, bad WKT set aside."""
    base = scratch_dir(spark, "road-ingest")
    return ingest_roads(spark, folder, f"{base}/layer", f"{base}/quarantine")


def road_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Per-link extremes of X, Y, Z and M (NULL for missing or unparseable WKT)."""
    r = tb.roads(spark, folder).select("road_id", "geom")
    g = F.col("geom")
    return r.select("road_id", G.xmin(g).alias("xmin"), G.xmax(g).alias("xmax"), G.ymin(g).alias("ymin"),
                    G.ymax(g).alias("ymax"), G.zmin(g).alias("zmin"), G.zmax(g).alias("zmax"),
                    G.mmin(g).alias("mmin"), G.mmax(g).alias("mmax"))


def road_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """First and last vertex of each single road link."""
    r = _single_lines(spark, folder)
    s, e = F.element_at("line", 1), F.element_at("line", -1)
    return r.select("road_id", s["x"].alias("start_x"), s["y"].alias("start_y"), s["m"].alias("start_m"),
                    e["x"].alias("end_x"), e["y"].alias("end_y"), e["m"].alias("end_m"))


def road_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """All vertices of each link, in order and with M, as one MULTIPOINT."""
    r = _parsed(spark, folder)
    g = F.col("geom")
    mp = make_geometry(4, F.transform(G.vertices(g), lambda v: F.array(F.array(v))), g["has_z"], g["has_m"])
    return encode_wkb(r.select("road_id", G.npoints(g).alias("n_vertices"), mp.alias("geom")), "geom")


def road_sample_points(spark: SparkSession, folder: str, fraction: float = 0.1) -> DataFrame:
    """Points at every multiple of ``fraction`` of each link's length (the last one is its end)."""
    n = int(round(1 / fraction))
    r = _single_lines(spark, folder).select("road_id", LN.segments(F.col("line")).alias("segs"),
                                            F.element_at("line", -1).alias("last"))
    r = r.withColumn("total", LN.line_total(F.col("segs")))
    total = F.col("total")
    e = r.select("road_id", "segs", "last", "total", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("k"))
    p = F.when(F.col("k") == n, F.col("last")).otherwise(
        LN.point_at_distance(F.col("segs"), total * F.col("k") / float(n)))
    return e.select("road_id", F.col("k").cast("int").alias("k"), p["x"].alias("x"), p["y"].alias("y"),
                    p["m"].alias("m"))


def road_substring(spark: SparkSession, folder: str, start: float = 0.25, end: float = 0.75) -> DataFrame:
    """The stretch of each link between two fractions of its length."""
    r = _single_lines(spark, folder)
    has_m = F.col("geom")["has_m"]
    sub = r.select("road_id", has_m.alias("has_m"), LN.substring(F.col("line"), start, end).alias("sub"))
    sub = sub.select("road_id", make_geometry(2, F.array(F.array(F.col("sub"))), F.lit(False), F.col("has_m")).alias("g"))
    return encode_wkb(sub.select("road_id", G.length("g").alias("length_m"), G.npoints("g").alias("n_points"),
                      F.col("g").alias("geom")), "geom")


def road_chainage_points(spark: SparkSession, folder: str, measure: float = 20000.0) -> DataFrame:
    """Points where each link's chainage equals ``measure``; links that miss it are dropped."""
    r = _parsed(spark, folder)
    pts = F.array_distinct(F.flatten(F.transform(G.rings("geom"), lambda ln: LN.points_at_measure(ln, measure))))
    r = r.select("road_id", pts.alias("pts")).where(F.size("pts") > 0)
    mp = make_geometry(4, F.transform("pts", lambda v: F.array(F.array(v))), False, True)
    return encode_wkb(r.select("road_id", F.size("pts").alias("n_points"), mp.alias("geom")), "geom")


def road_chainage_sections(spark: SparkSession, folder: str, start_measure: float = 10000.0,
                           end_measure: float = 20000.0) -> DataFrame:
    """Each link clipped to a chainage range; links with nothing inside are dropped."""
    r = _parsed(spark, folder)
    runs = F.flatten(F.transform(G.rings("geom"), lambda ln: LN.clip_by_measure(ln, start_measure, end_measure)))
    r = r.select("road_id", runs.alias("runs")).where(F.size("runs") > 0)
    g = F.when(F.size("runs") == 1, make_geometry(2, F.array(F.col("runs")), False, True)) \
        .otherwise(make_geometry(5, F.transform("runs", lambda x: F.array(x)), False, True))
    ms = F.transform(F.flatten("runs"), lambda v: v["m"])
    return encode_wkb(r.select("road_id", G.length(g).alias("length_m"), F.array_min(ms).alias("m_min"),
                    F.array_max(ms).alias("m_max"), g.alias("geom")), "geom")


def closed_roads_to_polygons(spark: SparkSession, folder: str) -> DataFrame:
    """Links that close on themselves (4+ vertices) turned into polygons, M dropped."""
    r = _single_lines(spark, folder)
    r = r.where(G.is_closed_ring(F.col("line")) & (F.size("line") >= 4))
    ring = F.transform("line", lambda v: vertex(v["x"], v["y"]))
    poly = make_geometry(3, F.array(F.array(ring)))
    return encode_wkb(r.select("road_id", G.area(poly).alias("area_m2"), poly.alias("geom")), "geom")


# ---------------------------------------------------------------- audits and edits

def road_closure_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each link is closed, simple, a ring, or empty (NULL flags for unparseable text)."""
    r = tb.roads(spark, folder).select("road_id", "geom")
    g = F.col("geom")
    closed = F.when(F.size(g["parts"]) == 0, False).otherwise(
        F.forall(G.rings(g), lambda ln: G.is_closed_ring(ln)))
    simple = TP.is_simple(g)
    ring = closed & simple & (g["kind"] == 2)
    return r.select("road_id", F.when(g.isNotNull(), closed).alias("is_closed"), simple.alias("is_simple"),
                    F.when(g.isNotNull(), ring).alias("is_ring"), G.is_empty(g).alias("is_empty"))


def road_simplify(spark: SparkSession, folder: str, tolerance: float = 10.0) -> DataFrame:
    """Douglas-Peucker generalisation of every part (ends kept, M carried by kept vertices)."""
    r = _parsed(spark, folder).select("road_id", "geom")
    s = r.select("road_id", G.npoints("geom").cast("int").alias("n_points_before"),
                 TP.simplify(F.col("geom"), tolerance).alias("g"))
    return encode_wkb(s.select("road_id", "n_points_before", G.npoints("g").cast("int").alias("n_points_after"),
                               F.col("g").alias("geom")), "geom")


# ---------------------------------------------------------------- roads against areas

def _road_area_pairs(spark, folder) -> DataFrame:
    """(road, area) pairs whose boxes meet, with the line inside length and crossing flag."""
    r = _parsed(spark, folder).select("road_id", F.lower(F.trim("road_class")).alias("road_class"),
                                      F.col("geom").alias("line"))
    r = G.with_bbox(r, "line", "r_")
    a = tb.areas(spark, folder).select("area_id", G.to_web_mercator("geom").alias("poly"))
    a = G.with_bbox(a, "poly", "a_")
    pairs = box_pairs(r, a, lbox=("r_xmin", "r_ymin", "r_xmax", "r_ymax"),
                      rbox=("a_xmin", "a_ymin", "a_xmax", "a_ymax"))
    return pairs.select("road_id", "road_class", "area_id",
                        TP.line_in_polygon(F.col("line"), F.col("poly")).alias("lp"))


def road_length_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Planar road length inside each area (closed polygon), per normalised road class."""
    p = _road_area_pairs(spark, folder).where(F.col("lp.inside") > 0)
    return p.groupBy("area_id", "road_class").agg(F.sum("lp.inside").alias("length_m"),
                                                  F.countDistinct("road_id").alias("n_roads"))


def roads_crossing_area_edges(spark: SparkSession, folder: str) -> DataFrame:
    """(road, area) pairs where the line runs partly inside the area's interior and partly outside."""
    p = _road_area_pairs(spark, folder).where(F.col("lp.crosses"))
    return p.select("road_id", "area_id", F.col("lp.inside").alias("length_inside"))


# ---------------------------------------------------------------- network

def endpoint_key(v) -> F.Column:
    """Graph node id of a line end (X and Y exactly, M ignored): a negative 62-bit hash."""
    return -(F.pmod(F.xxhash64(v["x"], v["y"]), F.lit(1 << 62)) + 1)


def road_network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected parts of the network, links joining at shared endpoints.

    Links and their end points form a bipartite graph (a link is linked to
    its ends, never to every other link at a junction), whose components
    come from ``graph.connected_components``.
    """
    r = _parsed(spark, folder).select("road_id", "geom", G.length("geom").alias("len"))
    ends = r.select("road_id", F.explode(F.transform(G.rings("geom"), lambda ln: F.array(
        F.element_at(ln, 1), F.element_at(ln, -1)))).alias("pair")).select("road_id", F.explode("pair").alias("v"))
    ends = ends.select("road_id", F.col("v.x").alias("x"), F.col("v.y").alias("y"),
                       endpoint_key(F.col("v")).alias("node"))
    check = ends.agg(F.countDistinct("x", "y").alias("a"), F.countDistinct("node").alias("b")).first()
    if check["a"] != check["b"]:
        raise RuntimeError("endpoint key collision; use exact endpoint ids")
    edges = ends.select(F.col("road_id").alias("src"), F.col("node").alias("dst")).distinct()
    comp = connected_components(edges).where(F.col("node") >= 0).withColumnRenamed("node", "road_id")
    comp = comp.join(r.select("road_id", "len"), "road_id")
    stats = comp.groupBy("component").agg(F.min("road_id").alias("component_id"),
                                          F.count("*").alias("component_size"), F.sum("len").alias("component_length_m"))
    return comp.join(stats, "component").select("road_id", "component_id", "component_size", "component_length_m")


def road_sites_default(spark: SparkSession, folder: str) -> int:
    """The smallest road_id holding a parseable single LINESTRING."""
    row = _single_lines(spark, folder).agg(F.min("road_id").alias("r")).first()
    if row is None or row["r"] is None:
        raise ValueError("no LINESTRING road link to locate sites on")
    return int(row["r"])


def sites_on_road(spark: SparkSession, folder: str, road_id: int | None = None) -> DataFrame:
    """Fraction of one road link's length at the point nearest each located service site.

    The chosen link must match exactly one LINESTRING row; it is joined to
    the sites as a one-row broadcast constant.
    """
    if road_id is None:
        road_id = road_sites_default(spark, folder)
    road = _single_lines(spark, folder).where(F.col("road_id") == road_id)
    n = road.count()
    if n != 1:
        raise ValueError(f"road_id {road_id} matches {n} LINESTRING rows, expected exactly one")
    road = F.broadcast(road.select(LN.segments(F.col("line")).alias("segs")))
    s = tb.sites(spark, folder).where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    x, y = G.lonlat_to_mercator_xy(F.col("lon"), F.col("lat"))
    s = s.select("site_id", x.alias("px"), y.alias("py")).crossJoin(road)
    px, py = F.col("px"), F.col("py")

    def proj(sg):
        dx, dy = sg["bx"] - sg["ax"], sg["by"] - sg["ay"]
        ll = dx * dx + dy * dy
        t = F.when(ll == 0, 0.0).otherwise(F.least(F.greatest(((px - sg["ax"]) * dx + (py - sg["ay"]) * dy) / ll,
                                                               F.lit(0.0)), F.lit(1.0)))
        d = F.hypot(px - (sg["ax"] + t * dx), py - (sg["ay"] + t * dy))
        return F.struct(d.alias("d"), (sg["end"] - sg["len"] + t * sg["len"]).alias("at"))

    best = F.array_min(F.transform("segs", proj))  # least distance, then least position
    total = LN.line_total(F.col("segs"))
    return s.select("site_id", F.when(total > 0, best["at"] / total).otherwise(0.0).alias("line_fraction"))


# ---------------------------------------------------------------- faces, areas, merged names

def road_faces(spark: SparkSession, folder: str) -> DataFrame:
    """Bounded faces of the whole road linework, links meeting only at shared end points."""
    from geoweave.operators.polygonize import faces, faces_with_holes, line_parts
    lines = line_parts(_parsed(spark, folder), [], "road_id")
    f = faces_with_holes(faces(lines, []))
    return encode_wkb(f.select(G.area("geom").alias("area_m2"), G.npoints("geom").cast("int").alias("n_points"),
                               "geom"), "geom")


def road_build_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Per road row, the area its own parts enclose, nested faces alternating by the even-odd rule."""
    from geoweave.operators.polygonize import faces, line_parts
    lines = line_parts(_parsed(spark, folder), ["road_id"], "road_id")
    f = faces(lines, ["road_id"]).where(F.col("area") > 0)
    shells = f.groupBy("road_id").agg(F.collect_list(F.array(F.transform(
        "ring", lambda v: vertex(v["x"], v["y"])))).alias("parts"))
    built = shells.select("road_id", TP.make_valid(make_geometry(6, F.col("parts"))).alias("g"))
    out = built.select("road_id", F.size(F.col("g")["parts"]).cast("int").alias("n_parts"), G.area("g").alias("area_m2"),
                       F.when(F.size(F.col("g")["parts"]) == 1, make_geometry(3, F.col("g")["parts"]))
                       .otherwise(F.col("g")).alias("geom"))
    return encode_wkb(out.where(F.col("n_parts") > 0), "geom")


def road_name_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Links of each named road stitched end to start into as few directed lines as possible."""
    from geoweave.operators.polygonize import line_parts, merge_chains
    r = _parsed(spark, folder).where(F.col("road_name").isNotNull())
    lines = line_parts(r, ["road_name"], "road_id")
    chains = merge_chains(lines, ["road_name"])
    seg = F.aggregate(F.zip_with(F.slice("coords", 1, F.size("coords") - 1), F.slice("coords", 2, F.size("coords")),
                                 lambda a, b: F.hypot(b["x"] - a["x"], b["y"] - a["y"])), F.lit(0.0), lambda s, t: s + t)
    per = chains.groupBy("road_name").agg(
        F.count("*").cast("int").alias("n_lines"), F.sum(seg).alias("total_m"),
        F.collect_list(F.array(F.transform("coords", lambda v: vertex(v["x"], v["y"])))).alias("parts"))
    g = F.when(F.col("n_lines") == 1, make_geometry(2, F.col("parts"))).otherwise(make_geometry(5, F.col("parts")))
    return encode_wkb(per.select("road_name", "n_lines", "total_m", g.alias("geom")), "geom")


def road_corridors(spark: SparkSession, folder: str, distance: float = 15.0) -> DataFrame:
    """Each link buffered into a corridor polygon (round caps and joins, 8 segments per quarter circle)."""
    r = _parsed(spark, folder).select("road_id", "geom")
    b = r.select("road_id", TP.buffer(F.col("geom"), distance, 8).alias("g"))
    return encode_wkb(b.select("road_id", G.area("g").alias("area_m2"), F.col("g").alias("geom")), "geom")


# ---------------------------------------------------------------- kilometre posts

def kilometre_posts(roads: DataFrame, every: float = 1000.0, beside: float = 5.0) -> DataFrame:
    """(road_id, km, x, y): a post where each road's chainage is a whole multiple of ``every``.

    The post stands ``beside`` units left of the line, at right angles to the
    edge that starts there, or to the last edge of a part at its end. Chainage is
    linear between vertices; of several points with the same chainage the first
    along the road counts.
    """
    parts = roads.select("road_id", F.posexplode(G.rings("geom")).alias("part", "line"))
    edge = parts.select("road_id", "part", F.size("line").alias("n"), F.posexplode(G._pairs(F.col("line"), lambda a, b: F.struct(a.alias("a"), b.alias("b")))).alias("nth", "e"))
    edge = edge.select("road_id", "part", "nth", (F.col("nth") == F.col("n") - 2).alias("last"), F.col("e.a").alias("a"), F.col("e.b").alias("b"))
    dx, dy = F.col("b.x") - F.col("a.x"), F.col("b.y") - F.col("a.y")
    along = Window.partitionBy("road_id", "part").orderBy("nth")
    way = F.when((dx != 0) | (dy != 0), F.struct((dx / F.hypot(dx, dy)).alias("x"), (dy / F.hypot(dx, dy)).alias("y")))
    # an edge without length takes its direction from the next one that has any, or else from the one before
    following = along.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    edge = edge.withColumn("way", way).withColumn("way", F.coalesce(F.first("way", ignorenulls=True).over(following), F.last("way", ignorenulls=True).over(along)))

    low, high = F.least("a.m", "b.m"), F.greatest("a.m", "b.m")
    known = edge.where("a.m IS NOT NULL AND b.m IS NOT NULL AND NOT isnan(a.m) AND NOT isnan(b.m) AND way IS NOT NULL").withColumns(
        {"from": F.ceil(low / every), "to": F.floor(high / every)}).where("`from` <= `to`")
    at = known.withColumn("km", F.explode(F.sequence("from", "to"))).withColumn(
        "t", F.when(F.col("a.m") == F.col("b.m"), 0.0).otherwise((F.col("km") * every - F.col("a.m")) / (F.col("b.m") - F.col("a.m"))))
    # the end of an edge is the start of the next
    first = at.where((F.col("t") < 1) | F.col("last")).groupBy("road_id", "km").agg(F.min_by(F.struct("a", "b", "way", "t"), F.struct("part", "nth", "t")).alias("p"))
    return first.select("road_id", F.col("km").cast("long").alias("km"),
                        (F.col("p.a.x") + F.col("p.t") * (F.col("p.b.x") - F.col("p.a.x")) - beside * F.col("p.way.y")).alias("x"),
                        (F.col("p.a.y") + F.col("p.t") * (F.col("p.b.y") - F.col("p.a.y")) + beside * F.col("p.way.x")).alias("y"))


def road_kilometre_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Kilometre posts five metres left of each road, with their coordinates in the northern UTM zone they lie in."""
    posts = kilometre_posts(_parsed(spark, folder))
    lon, lat = G.mercator_to_lonlat(F.col("x"), F.col("y"))
    posts = posts.withColumns({"lon": lon, "lat": lat}).withColumn("utm_zone", (F.floor((F.col("lon") + 180) / 6) + 1).cast("int"))
    # all zones have one shape: shift each to the first
    east, north = utm(1).forward(F.col("lon") - 6 * (F.col("utm_zone") - 1), F.col("lat"))
    return posts.select("road_id", "km", "x", "y", "utm_zone", east.alias("easting"), north.alias("northing"))
