"""Per-feature jobs over the cadastral parcel layer: measures, profiles, edits and exports.

All of these are one projection over the scan: the WKB is decoded on the
executors once, the rest is native Column arithmetic, and WKB is encoded
again only for geometry output columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoweave.functions import geometry as G
from geoweave.layer import crs_of, make_geometry, point, rectangle, tag
from geoweave.operators import topology as TP
from geoweave.plans import tables as tb
from geoweave.session import scratch_dir
from geoweave.sources.codec import as_geojson, as_hexwkb, as_wkt, encode_wkb
from geoweave.sources.geoparquet_sink import write_geoparquet
from geoweave.sources.readers import read_geojson


def _present(df: DataFrame, g: str = "geom") -> DataFrame:
    """Rows whose shape is neither NULL nor empty."""
    return df.where(F.col(g).isNotNull() & (F.size(F.col(g)["parts"]) > 0))


def parcel_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Planar area, perimeter and length of every parcel shape as stored (no repair)."""
    p = tb.parcels(spark, folder).select("parcel_id", "land_use", "geom")
    return p.select("parcel_id", "land_use", G.area("geom").alias("area_m2"),
                    G.perimeter("geom").alias("perimeter_m"), G.length("geom").alias("length_m"))


def parcel_structure_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Kind, vertex count, part count, dimension and Z/M flags of every parcel."""
    p = tb.parcels(spark, folder).select("parcel_id", "geom")
    g = F.col("geom")
    return p.select("parcel_id", G.geometry_type(g).alias("geometry_type"),
                    G.npoints(g).alias("npoints"), G.ngeometries(g).alias("ngeometries"),
                    G.dimension(g).alias("dimension"), g["has_z"].alias("has_z"), g["has_m"].alias("has_m"))


def parcel_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Axis-aligned bounding rectangle of every non-empty parcel."""
    p = G.with_bbox(_present(tb.parcels(spark, folder).select("parcel_id", "geom")))
    rect = rectangle(F.col("xmin"), F.col("ymin"), F.col("xmax"), F.col("ymax"))
    return encode_wkb(p.select("parcel_id", "xmin", "ymin", "xmax", "ymax",
                    ((F.col("xmax") - F.col("xmin")) * (F.col("ymax") - F.col("ymin"))).alias("envelope_m2"),
                    rect.alias("geom")), "geom")


def layer_bounds(df: DataFrame, g: str = "geom") -> DataFrame:
    """One row with the least and greatest X and Y over all vertices of a layer."""
    b = G.with_bbox(df.select(g))
    return b.agg(F.min("xmin").alias("xmin"), F.min("ymin").alias("ymin"),
                 F.max("xmax").alias("xmax"), F.max("ymax").alias("ymax"))


def parcel_envelope_layer(spark: SparkSession, folder: str) -> DataFrame:
    """A one-rectangle layer (EPSG:3857) spanning all parcels, for clipping and windows."""
    b = layer_bounds(_present(tb.parcels(spark, folder)))
    rect = rectangle(F.col("xmin"), F.col("ymin"), F.col("xmax"), F.col("ymax"))
    out = b.select("xmin", "ymin", "xmax", "ymax",
                   ((F.col("xmax") - F.col("xmin")) * (F.col("ymax") - F.col("ymin"))).alias("area_m2"),
                   rect.alias("geometry"))
    return encode_wkb(out, "geometry")


def _moved(df: DataFrame, moved, names=("xmin", "ymin", "xmax", "ymax")) -> DataFrame:
    m = df.where(F.col("geom").isNotNull()).select("parcel_id", moved.alias("g"))
    return encode_wkb(m.select("parcel_id", G.xmin("g").alias(names[0]), G.ymin("g").alias(names[1]),
                    G.xmax("g").alias(names[2]), G.ymax("g").alias(names[3]), F.col("g").alias("geom")), "geom")


def parcel_shift(spark: SparkSession, folder: str, dx: float = 12.5, dy: float = -7.25) -> DataFrame:
    """Every parcel translated by (dx, dy), with its new bounds."""
    p = tb.parcels(spark, folder).select("parcel_id", "geom")
    return _moved(p, G.shift("geom", dx, dy))


# Surveyed correction: x' = a·x + b·y + xoff, y' = d·x + e·y + yoff.
AFFINE_CORRECTION = (1.0001, 0.0002, -3.5, -0.0002, 1.0001, 2.25)


def parcel_affine_correction(spark: SparkSession, folder: str, matrix=AFFINE_CORRECTION) -> DataFrame:
    """A 2×3 affine correction applied to every parcel vertex, with the new bounds."""
    p = tb.parcels(spark, folder).select("parcel_id", "geom")
    return _moved(p, G.affine("geom", *matrix))


def parcels_to_wgs84(spark: SparkSession, folder: str) -> DataFrame:
    """Parcels reprojected from Web Mercator to longitude/latitude, tagged EPSG:4326."""
    p = tb.parcels(spark, folder).select("parcel_id", "geom")
    out = _moved(p, G.from_web_mercator("geom"), ("lon_min", "lat_min", "lon_max", "lat_max"))
    return tag(out, "geom", tb.WGS84)


def parcel_promote_multi(spark: SparkSession, folder: str) -> DataFrame:
    """Every parcel stored as a MULTIPOLYGON so the layer has one kind."""
    p = tb.parcels(spark, folder).where(F.col("geom").isNotNull()).select("parcel_id", "geom")
    m = p.select("parcel_id", G.promote_multi("geom").alias("g"))
    return encode_wkb(m.select("parcel_id", G.geometry_type("g").alias("geometry_type"),
                    G.ngeometries("g").alias("ngeometries"), F.col("g").alias("geom")), "geom")


def parcel_parts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per polygon of each parcel, attributes repeated."""
    p = tb.parcels(spark, folder).where(F.col("geom").isNotNull()).select("parcel_id", "land_use", "geom")
    e = p.select("parcel_id", "land_use", F.explode(F.col("geom")["parts"]).alias("part"))
    g = make_geometry(3, F.array(F.col("part")))
    e = e.withColumn("g", g)
    return encode_wkb(e.select("parcel_id", "land_use", G.area("g").alias("part_m2"), G.npoints("g").alias("npoints"),
                    F.col("g").alias("geom")), "geom")


def parcel_vertex_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive repeated vertices dropped from every ring (tolerance 0)."""
    p = tb.parcels(spark, folder).where(F.col("geom").isNotNull()).select("parcel_id", "geom")
    d = p.select("parcel_id", G.npoints("geom").alias("npoints_before"),
                 G.remove_repeated_points("geom", 0.0).alias("g"))
    return encode_wkb(d.select("parcel_id", "npoints_before", G.npoints("g").alias("npoints_after"), F.col("g").alias("geom")), "geom")


def parcel_wkt_export(spark: SparkSession, folder: str) -> DataFrame:
    """Every parcel serialised as WKT, upper-case hex WKB and GeoJSON text."""
    p = tb.parcels(spark, folder).select("parcel_id", "geom")
    return p.select("parcel_id", as_wkt("geom").alias("wkt"), as_hexwkb("geom").alias("hexwkb"),
                    as_geojson("geom").alias("geojson"))


def parcel_value_by_land_use(spark: SparkSession, folder: str) -> DataFrame:
    """Parcel count, total and mean assessed value per normalised land use (plain table)."""
    p = tb.parcels(spark, folder, decode=False).select("land_use", "assessed_value")
    return p.groupBy(F.lower(F.trim("land_use")).alias("land_use")).agg(
        F.count("*").alias("n_parcels"), F.sum("assessed_value").alias("total_value"),
        F.avg("assessed_value").alias("mean_value"))


# ---------------------------------------------------------------- regions, outlines, rankings

def parcel_label_points(spark: SparkSession, folder: str) -> DataFrame:
    """Centre of mass of each parcel's even-odd region and a point guaranteed inside it."""
    p = _present(tb.parcels(spark, folder).select("parcel_id", "geom"))
    r = p.select("parcel_id", TP.region(F.col("geom")).alias("r"))
    out = r.select("parcel_id", F.col("r.cx").alias("cx"), F.col("r.cy").alias("cy"),
                   F.col("r.sx").alias("sx"), F.col("r.sy").alias("sy"))
    return encode_wkb(out.withColumn("geom", point(F.col("sx"), F.col("sy"))), "geom")


def _single_polygons(spark, folder):
    return _present(tb.parcels(spark, folder).select("parcel_id", "geom"))


def outline_parcels(spark: SparkSession, folder: str, rejects_path: str, overwrite: bool = False) -> DataFrame:
    """Boundary linework (all rings) and exterior ring of every single-polygon parcel.

    Parcels of several parts have no single exterior: their ids and the reason
    are written to ``rejects_path``.
    """
    present = _single_polygons(spark, folder)
    single = F.col("geom")["kind"] == 3
    present.where(~single).select("parcel_id", F.lit("multipolygon").alias("reason")) \
        .write.mode("overwrite" if overwrite else "errorifexists").parquet(rejects_path)
    rs = F.col("geom")["parts"][0]
    lines = F.transform(rs, lambda r: F.array(r))
    boundary = F.when(F.size(rs) > 1, make_geometry(5, lines)).otherwise(make_geometry(2, lines))
    exterior = make_geometry(2, F.array(F.array(rs[0])))
    out = present.where(single).select(
        "parcel_id", (F.size(rs) - 1).cast("int").alias("n_holes"), G.perimeter("geom").alias("boundary_m"),
        G.line_length(rs[0]).alias("exterior_m"), boundary.alias("boundary"), exterior.alias("exterior"))
    return encode_wkb(out, "boundary", "exterior")


def parcel_outlines(spark: SparkSession, folder: str) -> DataFrame:
    """Outlines of single-polygon parcels, those of several parts listed as rejected."""
    return outline_parcels(spark, folder, scratch_dir(spark, "outline-rejects"))


def largest_parcels_per_claimed_area(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` largest parcels (even-odd region area) per claimed area code, ties by parcel_id.

    ``row_number() <= k`` lets Spark keep a partial top-k per group in each
    map task before the shuffle, so a very large group ships only k rows per task.
    """
    p = _present(tb.parcels(spark, folder).select("parcel_id", "area_code_claimed", "geom")) \
        .where(F.col("area_code_claimed").isNotNull())
    a = p.select("area_code_claimed", "parcel_id", TP.region(F.col("geom"))["area"].alias("area_m2"))
    w = Window.partitionBy("area_code_claimed").orderBy(F.col("area_m2").desc(), F.col("parcel_id").asc())
    return a.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k) \
        .select("area_code_claimed", "rank", "parcel_id", "area_m2")


def parcel_oriented_boxes(spark: SparkSession, folder: str) -> DataFrame:
    """Least-area rectangle at any rotation enclosing each parcel."""
    p = _present(tb.parcels(spark, folder).select("parcel_id", "geom"))
    b = p.select("parcel_id", TP.min_rotated_rectangle(F.col("geom")).alias("g"))
    return encode_wkb(b.select("parcel_id", G.area("g").alias("box_m2"), F.col("g").alias("geom")), "geom")


def parcel_clearance(spark: SparkSession, folder: str) -> DataFrame:
    """Centre and radius of the largest disc inside each parcel (to 1/1000 of its box)."""
    p = _present(tb.parcels(spark, folder).select("parcel_id", "geom"))
    c = p.select("parcel_id", TP.max_inscribed_circle(F.col("geom")).alias("c"))
    out = c.select("parcel_id", F.col("c.radius").alias("geom_radius"), point(F.col("c.x"), F.col("c.y")).alias("geom"))
    return encode_wkb(out, "geom")


def parcels_combined_by_claimed_area(spark: SparkSession, folder: str, salt: int = 64) -> DataFrame:
    """One MULTIPOLYGON per claimed area code holding every member polygon, boundaries kept.

    Counts and areas are ordinary aggregates. Polygons are gathered in two
    rounds, first per (group, salt) and then per group, so the work of a very
    large group is spread before its single output row is assembled.
    """
    p = _present(tb.parcels(spark, folder).select("parcel_id", "area_code_claimed", "geom"))
    p = p.select("area_code_claimed", F.col("geom")["parts"].alias("parts"),
                 G.npoints("geom").alias("npts"), TP.region(F.col("geom"))["area"].alias("m2"),
                 F.pmod(F.xxhash64("parcel_id"), F.lit(salt)).alias("_s"))
    first = p.groupBy("area_code_claimed", "_s").agg(
        F.count("*").alias("n"), F.sum(F.size("parts")).alias("np"), F.sum("npts").alias("nv"),
        F.sum("m2").alias("m2"), F.flatten(F.collect_list("parts")).alias("parts"))
    out = first.groupBy("area_code_claimed").agg(
        F.sum("n").alias("n_parcels"), F.sum("np").cast("bigint").alias("n_parts"),
        F.sum("nv").cast("bigint").alias("n_points"), F.sum("m2").alias("total_m2"),
        F.flatten(F.collect_list("parts")).alias("parts"))
    return encode_wkb(out.select("area_code_claimed", "n_parcels", "n_parts", "n_points", "total_m2",
                                 make_geometry(6, F.col("parts")).alias("geom")), "geom")


# ---------------------------------------------------------------- validity, repair and ingest

def parcel_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """OGC validity, simplicity and emptiness of every parcel shape (NULL flags for NULL shapes)."""
    p = tb.parcels(spark, folder).select("parcel_id", "geom")
    g = F.col("geom")
    return p.select("parcel_id", TP.is_valid(g).alias("is_valid"), TP.is_simple(g).alias("is_simple"),
                    G.is_empty(g).alias("is_empty"))


def parcel_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-null parcel made valid without changing the region its rings enclose."""
    p = tb.parcels(spark, folder).where(F.col("geom").isNotNull()).select("parcel_id", "geom")
    fixed = p.select("parcel_id", TP.make_valid(F.col("geom")).alias("g"))
    out = fixed.select("parcel_id", F.size(F.col("g")["parts"]).cast("int").alias("n_parts"),
                       G.area("g").alias("area_m2"), TP.is_valid(F.col("g")).alias("is_valid"),
                       F.col("g").alias("geom"))
    return encode_wkb(out, "geom")


def parcel_quarantine(df: DataFrame) -> DataFrame:
    """Snapshot rows without a usable shape, with the reason."""
    g = F.col("geom")
    reason = F.when(g.isNull(), "null geometry").when(F.size(g["parts"]) == 0, "empty geometry")
    return df.withColumn("reason", reason).where(F.col("reason").isNotNull())


def parcel_layer(df: DataFrame) -> DataFrame:
    """Snapshot rows with a shape, repaired to valid polygons, with validity before repair and measures."""
    g = F.col("geom")
    ok = _present(df).withColumn("was_valid", TP.is_valid(g)).withColumn("g", TP.make_valid(g))
    return ok.select("parcel_id", "cadastral_ref", F.lower(F.trim("land_use")).alias("land_use"),
                     "assessed_value", "area_code_claimed", "valid_from", "was_valid",
                     G.area("g").alias("area_m2"), G.perimeter("g").alias("perimeter_m"),
                     F.size(F.col("g")["parts"]).cast("int").alias("n_parts"), F.col("g").alias("geom"))


def ingest_parcels(spark: SparkSession, folder: str, layer_path: str, quarantine_path: str,
                   overwrite: bool = False) -> DataFrame:
    """Write the repaired parcel layer (GeoParquet, CRS from the source file) and its quarantine.

    Returns the layer as read back from ``layer_path``.
    """
    src = tb.parcels(spark, folder)
    crs = crs_of(src, "geom")
    write_geoparquet(encode_wkb(parcel_layer(src), "geom"), layer_path, crs=crs, overwrite=overwrite)
    parcel_quarantine(src).drop("geom").write.mode("overwrite" if overwrite else "errorifexists") \
        .parquet(quarantine_path)
    return spark.read.parquet(layer_path)


def parcel_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The cadastral snapshot as a valid polygon layer with areas; missing shapes set aside."""
    base = scratch_dir(spark, "parcel-ingest")
    return ingest_parcels(spark, folder, f"{base}/layer", f"{base}/quarantine")


REGISTRY_TYPES = {"parcel_id": "bigint", "cadastral_ref": "string", "land_use": "string", "assessed_value": "double",
                  "area_code_claimed": "string", "valid_from": "timestamp_ntz"}


def import_parcel_features(spark: SparkSession, path: str) -> DataFrame:
    """A delivery of parcels as GeoJSON features, as an EPSG:3857 layer.

    Registry columns get their types, and are NULL where no feature has them.
    Any other property found in the delivery follows as a column of its own.
    """
    found = read_geojson(spark, path, crs=tb.WEB_MERCATOR)
    registry = [(F.col(c) if c in found.columns else F.lit(None)).cast(t).alias(c) for c, t in REGISTRY_TYPES.items()]
    return found.select(*registry, *[c for c in found.columns if c not in REGISTRY_TYPES])


# ---------------------------------------------------------------- SQL (DuckDB) stating the results

PARCEL_VALUE_BY_LAND_USE_SQL = """
SELECT lower(trim(land_use)) AS land_use, count(*) AS n_parcels, sum(assessed_value) AS total_value,
       avg(assessed_value) AS mean_value
FROM land_parcels GROUP BY 1"""
