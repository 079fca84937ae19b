"""Whole-layer jobs: inventory, extents, geometry profiles, exports, windowed
reads and random points.

Per-layer summaries are one aggregate per layer (partial aggregation on every
executor, a single small row per layer at the end); exports are written by
executors straight to the target folder and read back from it.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.functions import geometry as G
from geoweave.layer import rectangle, tag
from geoweave.operators.relate import holds, relate
from geoweave.operators.spatial import with_measures
from geoweave.plans import tables as tb
from geoweave.session import scratch_dir
from geoweave.sources.codec import as_geojson, encode_wkb, from_wkb
from geoweave.sources.geoparquet import inventory
from geoweave.sources.geoparquet_sink import write_geoparquet

GEOPARQUET_LAYERS = ("land_parcels", "parcel_edits", "census_tracts")


def layer_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Each GeoParquet table: primary geometry column, CRS, declared kinds and row count."""
    tb.read(spark, folder, GEOPARQUET_LAYERS[0])
    return inventory(spark, {name: tb.path(folder, name) for name in GEOPARQUET_LAYERS})


# ---------------------------------------------------------------- extents and profiles

def _shape_layers(spark, folder) -> dict[str, tuple[str, DataFrame]]:
    """Layers given as shapes, with their CRS: name -> (crs, DataFrame with ``geom``)."""
    return {
        "land_parcels": (tb.WEB_MERCATOR, tb.parcels(spark, folder).select("geom")),
        "census_tracts": (tb.WEB_MERCATOR, tb.tracts(spark, folder).select("geom")),
        "road_links": (tb.WEB_MERCATOR, tb.roads(spark, folder).select("geom")),
        "admin_areas": (tb.WGS84, tb.areas(spark, folder).select("geom")),
    }


def layer_extents(spark: SparkSession, folder: str) -> DataFrame:
    """Least and greatest X, Y (and M for roads) over each layer, with the extent rectangle.

    Null and empty shapes, unparseable WKT and unusable coordinates take no part.
    """
    parts = []
    for name, (crs, df) in _shape_layers(spark, folder).items():
        g = F.col("geom")
        b = df.where(g.isNotNull() & (F.size(g["parts"]) > 0)).select(
            G.xmin(g).alias("a"), G.ymin(g).alias("b"), G.xmax(g).alias("c"), G.ymax(g).alias("d"),
            (G.mmin(g) if name == "road_links" else F.lit(None).cast("double")).alias("e"),
            (G.mmax(g) if name == "road_links" else F.lit(None).cast("double")).alias("f"))
        parts.append(b.agg(F.min("a").alias("xmin"), F.min("b").alias("ymin"), F.max("c").alias("xmax"),
                           F.max("d").alias("ymax"), F.min("e").alias("mmin"), F.max("f").alias("mmax"))
                     .select(F.lit(name).alias("layer"), F.lit(crs).alias("crs"), "*"))
    for name, df in (("service_sites", tb.sites(spark, folder)), ("gps_pings", tb.raw_pings(spark, folder))):
        ok = df.where(tb.valid_lonlat()) if name == "gps_pings" else df.where(
            F.col("lon").isNotNull() & F.col("lat").isNotNull())
        parts.append(ok.agg(F.min("lon").alias("xmin"), F.min("lat").alias("ymin"), F.max("lon").alias("xmax"),
                            F.max("lat").alias("ymax"), F.lit(None).cast("double").alias("mmin"),
                            F.lit(None).cast("double").alias("mmax"))
                     .select(F.lit(name).alias("layer"), F.lit(tb.WGS84).alias("crs"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    rect = rectangle(F.col("xmin"), F.col("ymin"), F.col("xmax"), F.col("ymax"))
    return encode_wkb(out.withColumn("geom", rect), "geom")


def layer_geometry_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct geometry kinds per layer and whether any row has Z or M; null shapes counted apart."""
    layers = _shape_layers(spark, folder)
    layers["parcel_edits"] = (tb.WEB_MERCATOR, tb.edits(spark, folder).select("geom"))
    order = ["land_parcels", "parcel_edits", "census_tracts", "road_links", "admin_areas"]
    out = None
    for name in order:
        g = F.col("geom")
        df = layers[name][1]
        agg = df.agg(F.array_sort(F.collect_set(G.geometry_type(g))).alias("kinds"),
                     F.coalesce(F.bool_or(g["has_z"]), F.lit(False)).alias("has_z"),
                     F.coalesce(F.bool_or(g["has_m"]), F.lit(False)).alias("has_m"),
                     F.count(F.when(g.isNull(), 1)).alias("n_null"))
        agg = agg.select(F.lit(name).alias("layer"), "*")
        out = agg if out is None else out.unionByName(agg)
    return out


def layer_measure_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Features, total area, perimeter and length of each layer in metres; missing and empty shapes take no part."""
    out = None
    for name, (crs, df) in _shape_layers(spark, folder).items():
        present = tag(df.where(F.col("geom").isNotNull() & (F.size(F.col("geom")["parts"]) > 0)), "geom", crs)
        total = with_measures(present).agg(F.count("*").alias("n_features"), *[
            F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("area_m2", "perimeter_m", "length_m")])
        row = total.select(F.lit(name).alias("layer"), F.lit(crs).alias("crs"), *total.columns)
        out = row if out is None else out.union(row)
    return out


# ---------------------------------------------------------------- windowed read

PARCEL_WINDOW = (700000.0, 5700000.0, 800000.0, 5800000.0)


def window_scan(df: DataFrame, box: tuple[float, float, float, float], geom: str = "geom") -> DataFrame:
    """Rows of a WKB layer whose shape shares a point with the closed ``box``.

    Shapes are decoded once; the box test on their bounds discards most rows,
    rows wholly inside the box pass at once, and only shapes straddling the
    box edge reach the exact test. The stored WKB is returned unchanged.
    """
    x0, y0, x1, y1 = box
    d = df.withColumn("_g", from_wkb(geom))
    d = d.where(F.col("_g").isNotNull() & (F.size(F.col("_g")["parts"]) > 0))
    d = G.with_bbox(d, "_g", "_w")
    d = d.where((F.col("_wxmin") <= x1) & (F.col("_wxmax") >= x0) & (F.col("_wymin") <= y1) & (F.col("_wymax") >= y0))
    inside = (F.col("_wxmin") >= x0) & (F.col("_wxmax") <= x1) & (F.col("_wymin") >= y0) & (F.col("_wymax") <= y1)
    rect = rectangle(F.lit(x0), F.lit(y0), F.lit(x1), F.lit(y1))
    exact = holds(relate(F.col("_g"), rect), "intersects")
    d = d.where(inside | exact)
    return d.drop("_g", "_wxmin", "_wymin", "_wxmax", "_wymax")


def parcel_window_scan(spark: SparkSession, folder: str, box=PARCEL_WINDOW) -> DataFrame:
    """Parcels meeting a query rectangle, columns unchanged."""
    p = tb.parcels(spark, folder, decode=False).select("parcel_id", "cadastral_ref", "land_use",
                                                       "assessed_value", "geom")
    return window_scan(p, box)


# ---------------------------------------------------------------- random points

def random_points_in_extent(spark: SparkSession, layer: DataFrame, n: int, seed: int,
                            geom: str = "geom") -> DataFrame:
    """``n`` uniform points in the layer's bounding box, repeatable by ``seed``.

    Coordinates come from hashing (point number, seed), so they do not depend
    on partitioning; the box is one aggregate row joined as a constant.
    """
    g = F.col(geom)
    b = G.with_bbox(layer.where(g.isNotNull() & (F.size(g["parts"]) > 0)).select(geom), geom)
    box = F.broadcast(b.agg(F.min("xmin").alias("bx0"), F.min("ymin").alias("by0"),
                            F.max("xmax").alias("bx1"), F.max("ymax").alias("by1")))
    mask = (1 << 53) - 1

    def unit(salt: int):
        h = F.xxhash64(F.col("point_no"), F.lit(seed), F.lit(salt))
        return h.bitwiseAND(F.lit(mask)).cast("double") / float(mask)

    pts = spark.range(1, n + 1).withColumnRenamed("id", "point_no").crossJoin(box)
    pts = pts.select("point_no", (F.col("bx0") + unit(1) * (F.col("bx1") - F.col("bx0"))).alias("x"),
                     (F.col("by0") + unit(2) * (F.col("by1") - F.col("by0"))).alias("y"))
    from geoweave.layer import point
    return encode_wkb(pts.withColumn("geom", point(F.col("x"), F.col("y"))), "geom")


def random_points_in_parcel_extent(spark: SparkSession, folder: str, n: int = 10000, seed: int = 7) -> DataFrame:
    """A repeatable draw of uniform points in the parcel layer's bounding box."""
    return random_points_in_extent(spark, tb.parcels(spark, folder), n, seed)


# ---------------------------------------------------------------- exports

def write_geojson_lines(df: DataFrame, path: str, geom: str, properties: list[str], crs: str | None,
                        overwrite: bool = False, keep_nulls: bool = True) -> str:
    """One GeoJSON Feature per line; the CRS label goes in ``_crs.json``.

    NULL properties are written as JSON nulls, or left out without ``keep_nulls``.

    Text files are written by the executors (one per task); the label file is
    written once by the driver after the job commits.
    """
    props = F.to_json(F.struct(*properties), {"ignoreNullFields": str(not keep_nulls).lower(),
                                              "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
    line = F.concat(F.lit('{"type":"Feature","geometry":'), F.coalesce(as_geojson(geom), F.lit("null")),
                    F.lit(',"properties":'), props, F.lit("}"))
    df.select(line.alias("value")).write.mode("overwrite" if overwrite else "errorifexists").text(path)
    if crs:
        from geoweave.sources.geoparquet_sink import _fs
        fs, root = _fs(path)
        with fs.open_output_stream(os.path.join(root, "_crs.json")) as out:
            out.write(json.dumps({"type": "name", "properties": {"name": crs}}).encode())
    return path


def parcel_geojson_export(spark: SparkSession, folder: str) -> DataFrame:
    """Parcels written as line-delimited GeoJSON, read back as (id, geometry type, coordinate pairs)."""
    p = tb.parcels(spark, folder)
    path = write_geojson_lines(p, scratch_dir(spark, "parcels-geojson"), "geom",
                               ["parcel_id", "cadastral_ref", "land_use", "assessed_value", "area_code_claimed",
                                "valid_from"], tb.WEB_MERCATOR)
    back = spark.read.text(path)
    geom_json = F.get_json_object("value", "$.geometry")
    coords = F.get_json_object("value", "$.geometry.coordinates")
    n = F.coalesce(F.regexp_count(coords, F.lit(r"\[[^\[\]]+\]")), F.lit(0))
    return back.select(F.get_json_object("value", "$.properties.parcel_id").cast("bigint").alias("parcel_id"),
                       F.get_json_object("value", "$.geometry.type").alias("geometry_type"),
                       F.when(geom_json.isNull(), 0).otherwise(n).cast("int").alias("n_coords"))


def parcel_geoparquet_export(spark: SparkSession, folder: str) -> DataFrame:
    """Parcels written as GeoParquet partitioned by normalised land use, then counted back."""
    p = tb.parcels(spark, folder, decode=False).withColumn("land_use", F.lower(F.trim("land_use")))
    path = scratch_dir(spark, "parcels-geoparquet")
    write_geoparquet(p, path, geom_col="geom", crs=tb.WEB_MERCATOR, partition_by=["land_use"])
    back = spark.read.parquet(path)
    return back.groupBy("land_use").agg(F.count("*").alias("n_rows"),
                                        F.count(F.when(F.col("geom").isNull(), 1)).alias("n_null_geom"))


# ---------------------------------------------------------------- SQL (DuckDB) stating the results

PARCEL_GEOPARQUET_EXPORT_SQL = """
SELECT lower(trim(land_use)) AS land_use, count(*) AS n_rows, count(*) FILTER (WHERE geom IS NULL) AS n_null_geom
FROM land_parcels GROUP BY 1"""
