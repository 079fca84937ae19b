"""Jobs over service sites: the point layer, pair tables and point-in-area pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.functions import geodesic, geodesy
from geoweave.functions import geometry as G
from geoweave.functions.collections import collection_wkb
from geoweave.layer import make_geometry, point, tag, vertex
from geoweave.operators.join import edges, inside_even_odd, on_boundary, points_in_polygons
from geoweave.operators.near_lines import points_near_lines
from geoweave.operators.pairs import all_pairs, nearest_on_edges
from geoweave.operators.spatial import candidate_pairs
from geoweave.plans import tables as tb
from geoweave.session import scratch_dir
from geoweave.sources.codec import encode_wkb
from geoweave.sources.geoparquet_sink import write_geoparquet


MAX_MATRIX_COLUMNS = 5000


def _located(spark, folder):
    return tb.sites(spark, folder).where(F.col("lon").isNotNull() & F.col("lat").isNotNull())


def site_layer(df: DataFrame) -> DataFrame:
    """Sites with coordinates as an EPSG:4326 point layer; kind normalised."""
    out = df.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).select(
        "site_id", "site_name", F.lower(F.trim("kind")).alias("kind"), "capacity", "opened_at",
        F.col("lon").alias("x"), F.col("lat").alias("y"), point(F.col("lon"), F.col("lat")).alias("geom"))
    return tag(out, "geom", tb.WGS84)


def site_quarantine(df: DataFrame) -> DataFrame:
    """Sites without usable coordinates, with the reason."""
    return df.where(F.col("lon").isNull() | F.col("lat").isNull()).withColumn("reason", F.lit("null coordinate"))


def ingest_sites(spark: SparkSession, folder: str, layer_path: str, quarantine_path: str, overwrite: bool = False) -> DataFrame:
    """Write the site layer and its quarantine; returns the layer as read back."""
    sites = tb.sites(spark, folder)
    return tb.store_ingest(site_layer(sites), site_quarantine(sites), layer_path, quarantine_path, overwrite)


def site_points(spark: SparkSession, folder: str) -> DataFrame:
    """Service sites written as a point layer, those without coordinates set aside."""
    base = scratch_dir(spark, "site-points")
    return ingest_sites(spark, folder, f"{base}/layer", f"{base}/quarantine")


def _pairs(spark, folder):
    s = _located(spark, folder).select("site_id", "lon", "lat")
    x = s.select(F.col("site_id").alias("id_x"), F.col("lon").alias("lon_x"), F.col("lat").alias("lat_x"))
    y = s.select(F.col("site_id").alias("id_y"), F.col("lon").alias("lon_y"), F.col("lat").alias("lat_y"))
    return all_pairs(x, y)


def site_distance_haversine(spark: SparkSession, folder: str) -> DataFrame:
    """All ordered site pairs with the great-circle distance (sphere of radius 6,371 km)."""
    p = _pairs(spark, folder)
    return p.select("id_x", "id_y", geodesy.haversine(F.col("lon_x"), F.col("lat_x"), F.col("lon_y"),
                                                      F.col("lat_y")).alias("distance_m"))


def site_distance_spheroid(spark: SparkSession, folder: str) -> DataFrame:
    """All ordered site pairs with the WGS84 ellipsoidal distance."""
    p = _pairs(spark, folder)
    return p.select("id_x", "id_y", geodesic.distance(*[F.col(c) for c in ("lon_x", "lat_x", "lon_y", "lat_y")]).alias("distance_m"))


def site_distance_planar(spark: SparkSession, folder: str) -> DataFrame:
    """All ordered site pairs with the Euclidean distance after projecting to Web Mercator."""
    p = _pairs(spark, folder)
    x1, y1 = G.lonlat_to_mercator_xy(F.col("lon_x"), F.col("lat_x"))
    x2, y2 = G.lonlat_to_mercator_xy(F.col("lon_y"), F.col("lat_y"))
    return p.select("id_x", "id_y", F.hypot(x2 - x1, y2 - y1).alias("distance"))


def site_bearings(spark: SparkSession, folder: str) -> DataFrame:
    """All ordered site pairs with the bearing, clockwise from north in degrees."""
    p = _pairs(spark, folder)
    return p.select("id_x", "id_y", geodesy.bearing(F.col("lon_x"), F.col("lat_x"), F.col("lon_y"),
                                                    F.col("lat_y")).alias("bearing_deg"))


def areas_containing_sites(spark: SparkSession, folder: str) -> DataFrame:
    """(area, site) pairs where the site lies strictly inside the area."""
    s = _located(spark, folder).select("site_id", "lon", "lat")
    ar = tb.areas(spark, folder).select("area_id", "geom")
    return points_in_polygons(s, ar, x="lon", y="lat", predicate="within").select("area_id", "site_id")


def site_area_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Dense relation matrix: one row per site, one boolean column per area id (site inside or on it).

    The pair table comes from the grid join; ``pivot`` over the area ids
    (listed once from the area table) widens it, and sites in no area get
    all-false rows. The width is the number of areas, a fixed reference layer.
    """
    s = _located(spark, folder).select("site_id", "lon", "lat")
    ar = tb.areas(spark, folder).select("area_id", "geom")
    ids = [r["area_id"] for r in ar.select("area_id").orderBy("area_id").limit(MAX_MATRIX_COLUMNS + 1).collect()]
    if len(ids) > MAX_MATRIX_COLUMNS:
        raise ValueError(f"more than {MAX_MATRIX_COLUMNS} areas for a dense matrix; use areas_containing_sites")
    hits = points_in_polygons(s, ar, x="lon", y="lat", predicate="intersects").select("site_id", "area_id")
    wide = hits.groupBy("site_id").pivot("area_id", ids).agg(F.count(F.lit(1)) > 0)
    out = s.select("site_id").join(wide, "site_id", "left")
    return out.fillna(False, [str(i) for i in ids]).orderBy("site_id")


def site_area_connectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every site and area, the shortest line from the site to the area (planar degrees)."""
    s = _located(spark, folder).select("site_id", F.col("lon").alias("px"), F.col("lat").alias("py"))
    ar = tb.areas(spark, folder).select("area_id", "area_code", edges("geom").alias("es"))
    p = all_pairs(s, ar)
    px, py = F.col("px"), F.col("py")
    inside = on_boundary(F.col("es"), px, py) | inside_even_odd(F.col("es"), px, py)
    near = nearest_on_edges(F.col("es"), px, py)
    p = p.withColumn("near", F.when(inside, F.struct(F.lit(0.0).alias("d"), px.alias("x"), py.alias("y")))
                     .otherwise(near))
    line = make_geometry(2, F.array(F.array(F.array(vertex(px, py), vertex(F.col("near.x"), F.col("near.y"))))))
    return encode_wkb(p.select("site_id", "area_id", "area_code", F.col("near.d").alias("length"), line.alias("geom")), "geom")


# ---------------------------------------------------------------- SQL (DuckDB) stating the results

_SITES_SQL = """
s AS (SELECT site_id, lon, lat FROM service_sites WHERE lon IS NOT NULL AND lat IS NOT NULL)"""

SITE_DISTANCE_HAVERSINE_SQL = f"""
WITH {_SITES_SQL}
SELECT x.site_id AS id_x, y.site_id AS id_y,
       2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(y.lat - x.lat) / 2), 2)
         + cos(radians(x.lat)) * cos(radians(y.lat)) * pow(sin(radians(y.lon - x.lon) / 2), 2)))) AS distance_m
FROM s x, s y"""

SITE_DISTANCE_PLANAR_SQL = f"""
WITH {_SITES_SQL}, m AS (SELECT site_id, 6378137 * radians(lon) AS x,
                            6378137 * ln(tan(pi() / 4 + radians(lat) / 2)) AS y FROM s)
SELECT a.site_id AS id_x, b.site_id AS id_y, sqrt(pow(b.x - a.x, 2) + pow(b.y - a.y, 2)) AS distance
FROM m a, m b"""

SITE_BEARINGS_SQL = f"""
WITH {_SITES_SQL}
SELECT x.site_id AS id_x, y.site_id AS id_y,
       CASE WHEN x.lon = y.lon AND x.lat = y.lat THEN NULL
            ELSE degrees(CASE WHEN atan2(y.lon - x.lon, y.lat - x.lat) < 0
                              THEN atan2(y.lon - x.lon, y.lat - x.lat) + 2 * pi()
                              ELSE atan2(y.lon - x.lon, y.lat - x.lat) END) END AS bearing_deg
FROM s x, s y"""


def sites_within_distance_of_roads(spark: SparkSession, folder: str, distance: float = 200.0) -> DataFrame:
    """Service sites within ``distance`` metres of a road link on the WGS84 ellipsoid, with the least distance."""
    sites, roads = tb.sites(spark, folder), tb.roads(spark, folder)
    near = points_near_lines(sites, roads, distance, "site_id", "road_id")
    return near.join(sites.select("site_id", "site_name"), "site_id").join(roads.select("road_id", "road_name"), "road_id") \
        .select("site_id", "road_id", "site_name", "road_name", "distance_m")


def site_plans(sites: DataFrame, layers: dict[str, DataFrame], distance: float) -> DataFrame:
    """Each site's point and every shape within ``distance`` of it, as one geometry collection in WKB.

    ``sites`` is a point layer with site_id and site_name. Each of ``layers``
    has the columns id and geom, and gives a count ``n_<name>``. Members keep
    their outlines, in 2D: the point first, then the layers in their order, by id.
    """
    def members(df, rank, shape):
        return encode_wkb(df.select("site_id", "site_name", F.lit(rank).alias("layer"), "id", G.force_2d(shape).alias("shape")), "shape")

    rows = members(sites.withColumn("id", F.lit(0).cast("long")), 0, "geom")
    for rank, layer in enumerate(layers.values(), 1):
        rows = rows.unionByName(members(candidate_pairs(sites, layer, "dwithin", distance), rank, "_gy"))
    counts = [F.count_if(F.col("layer") == rank).alias(f"n_{name}") for rank, name in enumerate(layers, 1)]
    gathered = F.array_sort(F.collect_list(F.struct("layer", "id", "shape")))
    return rows.groupBy("site_id", "site_name").agg(*counts, gathered.alias("members")) \
        .select("site_id", "site_name", *[f"n_{name}" for name in layers], collection_wkb(F.col("members.shape")).alias("geom"))


def site_surroundings(spark: SparkSession, folder: str, distance: float = 500.0) -> DataFrame:
    """Site plans: each site with the road links and parcels within ``distance`` map units, written as a layer."""
    s = _located(spark, folder)
    x, y = G.lonlat_to_mercator_xy(F.col("lon"), F.col("lat"))
    s = tag(s.select("site_id", "site_name", point(x, y).alias("geom")), "geom", tb.WEB_MERCATOR)
    present = F.col("geom").isNotNull() & ~G.is_empty("geom")
    roads = tb.roads(spark, folder).where(present).select(F.col("road_id").alias("id"), "geom")
    parcels = tb.parcels(spark, folder).where(present).select(F.col("parcel_id").alias("id"), "geom")
    plans = site_plans(s, {"roads": roads, "parcels": parcels}, distance)
    layer = scratch_dir(spark, "site-surroundings")
    write_geoparquet(plans, layer, crs=tb.WEB_MERCATOR)
    return spark.read.schema(plans.schema).parquet(layer)
