"""Loading the study-area feature tables as layers.

Each loader takes the folder holding the tables and returns a DataFrame with
the geometry decoded (or coordinate columns left as they are) and the CRS
tagged. Nothing is read until an action runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.layer import crs_of, tag
from geoweave.session import ensure_package_on_executors
from geoweave.sources.codec import encode_wkb, from_wkt
from geoweave.sources.geoparquet import read_geoparquet
from geoweave.sources.geoparquet_sink import write_geoparquet

WGS84 = "EPSG:4326"
WEB_MERCATOR = "EPSG:3857"


def path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


#: Shapes that one task decodes and works on; a shape can take milliseconds.
SHAPES_PER_TASK = 20_000


def spread(df: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """Round-robin a scan over the session's cores when it yields fewer splits than cores.

    A table held in one small file is one split, and the per-row geometry
    steps after it would then run on one core. With ``rows_per_task`` a scan
    of few bytes but many rows is dealt to more tasks, so that none grows with
    the table. Other inputs pass unchanged; filters and column selections are
    still pushed below the repartition into the scan.
    """
    tasks = df.sparkSession.sparkContext.defaultParallelism
    if rows_per_task:
        tasks = max(tasks, -(-df.count() // rows_per_task))
    return df.repartition(tasks) if df.rdd.getNumPartitions() < tasks else df


def spread_shapes(df: DataFrame) -> DataFrame:
    return spread(df, SHAPES_PER_TASK)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table of the folder (and make the package importable on executors)."""
    ensure_package_on_executors(spark)
    return spread(spark.read.parquet(path(folder, name)))


def valid_lonlat(lon: Column | str = "lon", lat: Column | str = "lat") -> Column:
    """Usable coordinates: both present, in range, and not the (0, 0) placeholder."""
    lon = F.col(lon) if isinstance(lon, str) else lon
    lat = F.col(lat) if isinstance(lat, str) else lat
    return (lon.isNotNull() & lat.isNotNull() & lon.between(-180.0, 180.0) & lat.between(-90.0, 90.0)
            & ~((lon == 0.0) & (lat == 0.0)))


def ping_problem(lon: Column | str = "lon", lat: Column | str = "lat") -> Column:
    """Why a report's coordinates are unusable, or NULL when they are fine."""
    lon = F.col(lon) if isinstance(lon, str) else lon
    lat = F.col(lat) if isinstance(lat, str) else lat
    return (F.when(lon.isNull() | lat.isNull(), "null coordinate")
            .when(~lon.between(-180.0, 180.0) | ~lat.between(-90.0, 90.0), "out of range")
            .when((lon == 0.0) & (lat == 0.0), "zero placeholder"))


def store_ingest(layer: DataFrame, rejected: DataFrame, layer_path: str, quarantine_path: str, overwrite: bool = False) -> DataFrame:
    """Write a layer as GeoParquet with its CRS, and the rows set aside with their ``reason`` beside it.

    Returns the layer as read back. Existing paths are errors unless ``overwrite``.
    """
    rows = encode_wkb(layer, "geom")
    write_geoparquet(rows, layer_path, crs=crs_of(layer, "geom"), overwrite=overwrite)
    rejected.write.mode("overwrite" if overwrite else "errorifexists").parquet(quarantine_path)
    return layer.sparkSession.read.schema(rows.schema).parquet(layer_path)


def raw_pings(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "gps_pings")


def dedupe_pings(df: DataFrame) -> DataFrame:
    """One row per ping_id: the copy received first (copies agree otherwise).

    One aggregate on ping_id taking each column at the least received_at
    (``min_by``); with fixed-width columns it is a hash aggregate with
    map-side partial combining. Ids are unique apart from resends, so the
    shuffle has no hot key.
    """
    others = [c for c in df.columns if c not in ("ping_id", "received_at")]
    aggs = [F.min("received_at").alias("received_at")] + [F.min_by(c, "received_at").alias(c) for c in others]
    return df.groupBy("ping_id").agg(*aggs).select(*df.columns)


def clean_pings(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Usable reports, one per ping_id, restricted to ``columns`` (plus ping_id)."""
    df = raw_pings(spark, folder)
    if columns is not None:
        keep = ["ping_id", "received_at"] + [c for c in columns if c not in ("ping_id", "received_at")]
        df = df.select(*keep)
    df = dedupe_pings(df.where(valid_lonlat()))
    if columns is not None:
        df = df.select("ping_id", *[c for c in columns if c != "ping_id"])
    return df


def _geo(spark, folder, name, decode=True):
    ensure_package_on_executors(spark)
    return read_geoparquet(spark, path(folder, name), decode=decode, prepare=spread_shapes)


def parcels(spark: SparkSession, folder: str, decode: bool = True) -> DataFrame:
    return _geo(spark, folder, "land_parcels", decode=decode)


def tracts(spark: SparkSession, folder: str) -> DataFrame:
    return _geo(spark, folder, "census_tracts")


def edits(spark: SparkSession, folder: str, decode: bool = True) -> DataFrame:
    return _geo(spark, folder, "parcel_edits", decode=decode)


def roads(spark: SparkSession, folder: str) -> DataFrame:
    """Road links with ``geom`` parsed from WKT (NULL when missing or malformed)."""
    df = read(spark, folder, "road_links")
    return tag(df.withColumn("geom", from_wkt("geom_wkt")), "geom", WEB_MERCATOR)


def areas(spark: SparkSession, folder: str) -> DataFrame:
    """Administrative areas with ``geom`` parsed from WKT, tagged EPSG:4326."""
    df = read(spark, folder, "admin_areas")
    return tag(df.withColumn("geom", from_wkt("geom_wkt")), "geom", WGS84)


def sites(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "service_sites")


# Reference SQL (DuckDB) fragment: usable reports, one per ping_id, as the jobs define them.
CLEAN_PINGS_SQL = """
clean AS (
  SELECT ping_id, device_id, recorded_at, lon, lat, speed_kmh, alt_m
  FROM gps_pings
  WHERE lon IS NOT NULL AND lat IS NOT NULL AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
    AND NOT (lon = 0 AND lat = 0)
  QUALIFY row_number() OVER (PARTITION BY ping_id ORDER BY received_at) = 1)"""
