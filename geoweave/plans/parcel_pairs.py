"""Parcel relations: parcels against areas, roads and each other, clusters, crops and
footprints.

Pairs always come from the grid join on bounding boxes first; the exact
per-pair test (relation, overlap areas, distance) runs in Arrow
batches only on those candidates. Self-joins relate each unordered pair once
and give it in both orders afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.functions import geodesic
from geoweave.functions import geometry as G
from geoweave.layer import rectangle
from geoweave.operators import topology as TP
from geoweave.operators.graph import connected_components
from geoweave.operators.join import box_pairs
from geoweave.operators.dissolve import dissolve
from geoweave.operators.overlay import polygon_pairs
from geoweave.operators.relate import holds, relate
from geoweave.plans import tables as tb
from geoweave.sources.codec import encode_wkb


def _present(df: DataFrame, g: str = "geom") -> DataFrame:
    return df.where(F.col(g).isNotNull() & (F.size(F.col(g)["parts"]) > 0))


def _parcels(spark, folder, *cols) -> DataFrame:
    return _present(tb.parcels(spark, folder).select("parcel_id", *cols, "geom"))


def _areas_mercator(spark, folder) -> DataFrame:
    return tb.areas(spark, folder).withColumn("geom", G.to_web_mercator("geom"))


def _parsed_roads(spark, folder) -> DataFrame:
    r = tb.roads(spark, folder).select("road_id", "geom")
    return _present(r)


def parcel_area_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every (parcel, area) pair whose shapes share a point, with the area's code and trimmed name."""
    x = _parcels(spark, folder, "land_use", "assessed_value").withColumnRenamed("geom", "geom_x")
    y = _areas_mercator(spark, folder).select("area_id", "area_code", F.trim("area_name").alias("area_name"),
                                              F.col("geom").alias("geom_y"))
    pairs = polygon_pairs(x, y, predicate="intersects")
    return pairs.select("parcel_id", "area_id", "area_code", "area_name", "land_use", "assessed_value")


def _near_road_segments(parcels: DataFrame, roads: DataFrame, margin: float) -> DataFrame:
    """Each parcel with the road segments whose boxes come within ``margin`` of its own, and the ``distance`` to each.

    The least distance to a road is that to its nearest segment, so a long
    road costs only the segments near a parcel.
    """
    ends = F.explode(F.flatten(F.transform(G.rings("geom"), lambda r: G._pairs(r, lambda a, b: F.struct(
        a["x"].alias("ax"), a["y"].alias("ay"), b["x"].alias("bx"), b["y"].alias("by"))))))
    s = roads.withColumn("s", ends).select(*[c for c in roads.columns if c != "geom"], "s.*")
    s = s.withColumns({"r_xmin": F.least("ax", "bx") - margin, "r_ymin": F.least("ay", "by") - margin,
                       "r_xmax": F.greatest("ax", "bx") + margin, "r_ymax": F.greatest("ay", "by") + margin})
    c = box_pairs(G.with_bbox(parcels, "geom", "p_"), s, lbox=("p_xmin", "p_ymin", "p_xmax", "p_ymax"),
                  rbox=("r_xmin", "r_ymin", "r_xmax", "r_ymax"))
    return c.withColumn("distance", TP.distance_to_segment("geom", "ax", "ay", "bx", "by"))


def parcels_near_roads(spark: SparkSession, folder: str, distance: float = 25.0) -> DataFrame:
    """Parcels within ``distance`` (planar) of at least one road, with how many roads are that near."""
    c = _near_road_segments(_parcels(spark, folder, "cadastral_ref"), _parsed_roads(spark, folder), distance)
    near = c.where(F.col("distance") <= distance)
    return near.groupBy("parcel_id", "cadastral_ref").agg(F.countDistinct("road_id").alias("n_roads"))


def parcels_disjoint_from_some_road(spark: SparkSession, folder: str) -> DataFrame:
    """Parcels sharing no point with at least one parsed road (dropped only if they meet every road).

    Counting the roads each parcel meets and comparing with the number of
    roads avoids the all-pairs table of the disjoint predicate.
    """
    n_roads = _parsed_roads(spark, folder).agg(F.count("*").alias("n_total"))
    c = _near_road_segments(_parcels(spark, folder), _parsed_roads(spark, folder), 0.0)
    meets = c.where(F.col("distance") == 0).groupBy("parcel_id").agg(F.countDistinct("road_id").alias("n_meet"))
    p = tb.parcels(spark, folder).where(F.col("geom").isNotNull()).select("parcel_id")
    out = p.join(meets, "parcel_id", "left").crossJoin(F.broadcast(n_roads))
    return out.where(F.coalesce("n_meet", F.lit(0)) < F.col("n_total")).select("parcel_id")


def _self_pairs(spark, folder, predicate) -> DataFrame:
    p = _parcels(spark, folder)
    x = p.select(F.col("parcel_id").alias("parcel_id_x"), F.col("geom").alias("geom_x"))
    y = p.select(F.col("parcel_id").alias("parcel_id_y"), F.col("geom").alias("geom_y"))
    return polygon_pairs(x, y, predicate=predicate, broadcast_right=False)


def parcel_overlap_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered pairs of different parcels whose interiors overlap while neither covers the other."""
    p = _self_pairs(spark, folder, "overlaps").where(F.col("parcel_id_x") < F.col("parcel_id_y"))
    x, y = F.col("parcel_id_x"), F.col("parcel_id_y")
    orders = F.array(F.struct(x, y), F.struct(y.alias("parcel_id_x"), x.alias("parcel_id_y")))
    return p.select(F.col("rel.inter").alias("overlap_m2"), F.inline(orders)).select("parcel_id_x", "parcel_id_y", "overlap_m2")


def duplicate_parcel_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered pairs of different parcels covering the same point set.

    Equal shapes have equal bounding boxes, so candidates come from an
    equi-join on the four bounds; the exact test compares the regions.
    """
    p = G.with_bbox(_parcels(spark, folder))
    x = p.select(F.col("parcel_id").alias("parcel_id_x"), F.col("geom").alias("geom_x"), "xmin", "ymin", "xmax", "ymax")
    y = p.select(F.col("parcel_id").alias("parcel_id_y"), F.col("geom").alias("geom_y"), "xmin", "ymin", "xmax", "ymax")
    c = x.join(y, ["xmin", "ymin", "xmax", "ymax"]).where(F.col("parcel_id_x") != F.col("parcel_id_y"))
    same = holds(relate(F.col("geom_x"), F.col("geom_y")), "equals")
    return c.where(same).select("parcel_id_x", "parcel_id_y")


def parcel_adjacency_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of parcels linked, transitively, by sharing any point."""
    links = _self_pairs(spark, folder, "intersects").where(F.col("parcel_id_x") < F.col("parcel_id_y")) \
        .select(F.col("parcel_id_x").alias("src"), F.col("parcel_id_y").alias("dst"))
    ids = _parcels(spark, folder).select(F.col("parcel_id").alias("src"), F.col("parcel_id").alias("dst"))
    comp = connected_components(links.unionByName(ids))
    size = comp.groupBy("component").agg(F.count("*").alias("cluster_size"))
    return comp.join(size, "component").select(F.col("node").alias("parcel_id"),
                                               F.col("component").alias("cluster_id"), "cluster_size")


def parcels_crop_to_region(spark: SparkSession, folder: str, region: str | None = None) -> DataFrame:
    """Parcels cut to the bounding rectangle of one region's areas (Web Mercator).

    ``region`` defaults to the first region name in sort order.
    """
    a = _areas_mercator(spark, folder)
    if region is None:
        region = a.agg(F.min("region_name").alias("r")).first()["r"]
    box = G.with_bbox(a.where(F.col("region_name") == region).select("geom")) \
        .agg(F.min("xmin").alias("bx0"), F.min("ymin").alias("by0"), F.max("xmax").alias("bx1"),
             F.max("ymax").alias("by1"))
    box = F.broadcast(box.where(F.col("bx0").isNotNull()).select(
        "*", rectangle(F.col("bx0"), F.col("by0"), F.col("bx1"), F.col("by1")).alias("rect")))
    p = G.with_bbox(_parcels(spark, folder, "land_use")).crossJoin(box)
    p = p.where((F.col("xmin") <= F.col("bx1")) & (F.col("xmax") >= F.col("bx0"))
                & (F.col("ymin") <= F.col("by1")) & (F.col("ymax") >= F.col("by0")))
    p = p.where(TP.meets(F.col("geom"), F.col("rect")))
    p = p.withColumn("rel", TP.pair_areas(F.col("geom"), F.col("rect")))
    full = F.col("rel.inter") + F.col("rel.a_only")
    cut = TP.overlay(F.col("geom"), F.col("rect"), "intersection", keep_contacts=True)
    out = p.select("parcel_id", "land_use", F.col("rel.inter").alias("cropped_m2"),
                   F.when(full > 0, F.col("rel.inter") / full).alias("kept_share"), cut.alias("geom"))
    return encode_wkb(out, "geom")


def tract_area_union(spark: SparkSession, folder: str) -> DataFrame:
    """The tract layer and the area layer (in Web Mercator) dissolved into one footprint."""
    both = tb.tracts(spark, folder).select("geom").unionByName(_areas_mercator(spark, folder).select("geom"))
    u = dissolve(both, [])
    g = F.col("geom")
    out = u.select(F.lit(1).alias("row_id"), G.area(g).alias("area_m2"), F.size(g["parts"]).cast("int").alias("n_parts"),
                   G.n_holes(g).cast("int").alias("n_holes"), "geom")
    return encode_wkb(out, "geom")


# ---------------------------------------------------------------- parcels placed by centroid

def parcel_centroid_areas(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """Parcels with the area holding their region's centroid (boundary included, least area_id).

    The centroid is taken in Web Mercator and converted to longitude and
    latitude; the area polygons are matched by the point-in-polygon grid
    join, so the parcel side is never shuffled for it.
    """
    p = _parcels(spark, folder, *cols)
    r = TP.region(F.col("geom"))
    p = p.select("parcel_id", *cols, r["cx"].alias("cx"), r["cy"].alias("cy"))
    lon, lat = G.mercator_to_lonlat(F.col("cx"), F.col("cy"))
    p = p.select("parcel_id", *cols, lon.alias("lon"), lat.alias("lat"))
    from geoweave.operators.join import points_in_polygons
    hits = points_in_polygons(p.select("parcel_id", "lon", "lat"), tb.areas(spark, folder).select("area_id", "geom"),
                              x="lon", y="lat", predicate="intersects")
    first = hits.groupBy("parcel_id").agg(F.min("area_id").alias("area_id"))
    return p.join(first, "parcel_id", "left")


def claimed_area_check(spark: SparkSession, folder: str) -> DataFrame:
    """The registry's claimed area code of each parcel against the area holding its centroid."""
    p = parcel_centroid_areas(spark, folder, "area_code_claimed")
    codes = tb.areas(spark, folder).select("area_id", F.col("area_code").alias("actual_code"))
    j = p.join(F.broadcast(codes), "area_id", "left")
    claimed = F.upper(F.trim("area_code_claimed"))
    status = (F.when(F.col("area_code_claimed").isNull(), "missing")
              .when(F.col("actual_code").isNull(), "outside")
              .when(claimed == F.upper(F.col("actual_code")), "match").otherwise("mismatch"))
    return j.select("parcel_id", claimed.alias("claimed"), "actual_code", status.alias("status"))


def parcel_value_density_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Assessed parcel value per area (parcels placed by centroid) and per km² of the area's geodesic size."""
    p = parcel_centroid_areas(spark, folder, "assessed_value").where(F.col("area_id").isNotNull())
    per = p.groupBy("area_id").agg(F.count("*").alias("n_parcels"),
                                   F.coalesce(F.sum("assessed_value"), F.lit(0.0)).alias("total_value"))
    a = tb.areas(spark, folder).select("area_id", (geodesic.size("geom")["area"] / 1e6).alias("km2"))
    j = a.join(per, "area_id", "left")
    total = F.coalesce(F.col("total_value"), F.lit(0.0))
    return j.select("area_id", F.coalesce(F.col("n_parcels"), F.lit(0)).alias("n_parcels"), total.alias("total_value"),
                    (total / F.col("km2")).alias("value_per_km2"))


def parcel_road_distances(spark: SparkSession, folder: str, within: float = 100.0) -> DataFrame:
    """Least planar distance between each parcel and every road link within ``within`` metres.

    The distance table of two non-point layers, limited to pairs whose grown
    boxes meet; the exact distance is the least segment distance, 0 when
    the shapes touch, cross or nest. Rows that come twice give their pairs twice.
    """
    def distinct(df, key, prefix):
        rows = df.groupBy(key, "geom").agg(F.count("*").alias(f"{prefix}_rows"))
        return rows.withColumn(f"{prefix}_shape", F.xxhash64("geom"))
    c = _near_road_segments(distinct(_parcels(spark, folder), "parcel_id", "p"), distinct(_parsed_roads(spark, folder), "road_id", "r"), within)
    d = c.where(F.col("distance") <= within).groupBy("parcel_id", "p_shape", "p_rows", "road_id", "r_shape", "r_rows") \
        .agg(F.min("distance").alias("distance"))
    return d.withColumn("_", F.explode(F.sequence(F.lit(1), F.col("p_rows") * F.col("r_rows")))).select("parcel_id", "road_id", "distance")
