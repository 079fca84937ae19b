"""Layers written for others: ingested layers with their rejects, and a package of layers for each region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.layer import crs_of, tag
from geoweave.operators.spatial import spatial_join, transform
from geoweave.operators.topology import make_valid
from geoweave.plans import tables as tb
from geoweave.plans.sites import site_layer
from geoweave.session import scratch_dir
from geoweave.sources.windowed import SIDES, write_windowed

PACKAGED = {"land_parcels": "parcel_id", "road_links": "road_id", "service_sites": "site_id"}


def write_region_layer(features: DataFrame, areas: DataFrame, key: str, path: str, overwrite: bool = False, repair: bool = False) -> str:
    """Write the features of each region as a layer of its own under ``path``, laid out for windowed reads.

    ``areas`` has region_name and geom. A feature goes whole to every region with
    which it shares a point; ``key`` names the column that tells features apart.
    With ``repair``, invalid polygons are compared as the region that their rings
    enclose, and still written as they are.
    """
    crs = crs_of(features, "geom")
    compared = tag(features.withColumn("stored", F.col("geom")).withColumn("geom", make_valid("geom") if repair else F.col("geom")), "geom", crs)
    met = spatial_join(compared, areas.select("region_name", "geom"), "intersects").dropDuplicates([key, "region_name"])
    whole = tag(met.withColumn("geom", F.col("stored")).drop("stored"), "geom", crs)
    return write_windowed(whole, path, partition_by=["region_name"], overwrite=overwrite)


def region_packages(spark: SparkSession, folder: str, path: str, overwrite: bool = False) -> DataFrame:
    """Write parcels, roads and sites of each region below ``path``; one row for each region and layer.

    Everything is delivered in EPSG:3857. Counts and bounds come from the written files.
    """
    areas = transform(tb.areas(spark, folder).select("region_name", "geom"), tb.WEB_MERCATOR)
    layers = {"land_parcels": tb.parcels(spark, folder), "road_links": tb.roads(spark, folder).drop("geom_wkt"),
              "service_sites": transform(site_layer(tb.sites(spark, folder)).drop("x", "y"), tb.WEB_MERCATOR)}
    out = None
    for name, key in PACKAGED.items():
        written = write_region_layer(layers[name], areas, key, f"{path}/{name}", overwrite, repair=name == "land_parcels")
        schema = f"{key} long, region_name string, bbox struct<xmin: double, ymin: double, xmax: double, ymax: double>"
        back = spark.read.schema(schema.replace("long", layers[name].schema[key].dataType.simpleString())).parquet(written)
        bounds = [(F.min if side.endswith("min") else F.max)(f"bbox.{side}").alias(side) for side in SIDES]
        rows = areas.select("region_name").distinct().join(back.groupBy("region_name").agg(F.count("*").alias("n_features"), *bounds), "region_name", "left") \
            .select("region_name", F.lit(name).alias("layer"), F.coalesce("n_features", F.lit(0).cast("long")).alias("n_features"), *SIDES)
        out = rows if out is None else out.union(rows)
    return out


def region_data_packages(spark: SparkSession, folder: str) -> DataFrame:
    """The packages of all regions, in a fresh folder."""
    return region_packages(spark, folder, scratch_dir(spark, "region-packages"))
