"""Jobs over the tracker report table: counts, tiles, tracks and point joins.

A report counts when its coordinates are usable (``tables.valid_lonlat``) and
is taken once per ping_id. Reports stay coordinate columns until a geometry
is needed in the output, so the hot path is plain arithmetic Spark compiles.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoweave.functions import geodesy
from geoweave.functions import tiles as TL
from geoweave.layer import point, tag
from geoweave.operators.join import points_in_polygons
from geoweave.plans import tables as tb
from geoweave.sources.codec import encode_wkb


# ---------------------------------------------------------------- counts

def pings_per_device_day(spark: SparkSession, folder: str) -> DataFrame:
    """Reports per tracker and day: all rows, distinct clean reports, and late ones.

    One aggregate on (device_id, day, ping_id) collapses resends map-side, a
    second on (device_id, day) counts; the busy tracker's day is spread over
    the first aggregate's partitions by ping_id.
    """
    df = tb.raw_pings(spark, folder).select(
        "ping_id", "device_id", "recorded_at", "received_at",
        tb.valid_lonlat().alias("ok"), F.to_date("recorded_at").alias("day"))
    per_ping = df.groupBy("device_id", "day", "ping_id").agg(
        F.count("*").alias("n"), F.bool_or("ok").alias("ok"),
        F.min("received_at").alias("first_rx"), F.first("recorded_at").alias("rec"))
    late = F.col("first_rx") > F.col("rec") + F.expr("INTERVAL 1 HOUR")
    return per_ping.groupBy("device_id", "day").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.when(F.col("ok"), 1)).alias("n_clean"),
        F.count(F.when(late, 1)).alias("n_late"))


def busiest_devices(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top ``k`` trackers by clean report count (ties by device_id), with active days."""
    p = tb.clean_pings(spark, folder, ["device_id", "recorded_at"])
    per = p.groupBy("device_id").agg(F.count("*").alias("n_pings"),
                                     F.countDistinct(F.to_date("recorded_at")).alias("n_days"))
    top = per.orderBy(F.col("n_pings").desc(), F.col("device_id").asc()).limit(k)
    w = Window.orderBy(F.col("n_pings").desc(), F.col("device_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "device_id", "n_pings", "n_days")


def swapped_ping_repair(spark: SparkSession, folder: str, box=(5.0, 45.0, 9.0, 48.0)) -> DataFrame:
    """Reports whose (lon, lat) lies outside the study box while (lat, lon) lies inside, swapped back."""
    x0, y0, x1, y1 = box
    p = tb.clean_pings(spark, folder, ["device_id", "lon", "lat"])

    def inside(x, y):
        return x.between(x0, x1) & y.between(y0, y1)

    sw = p.where(~inside(F.col("lon"), F.col("lat")) & inside(F.col("lat"), F.col("lon")))
    out = sw.select("ping_id", "device_id", F.col("lat").alias("lon"), F.col("lon").alias("lat"))
    return encode_wkb(out.withColumn("geom", point(F.col("lon"), F.col("lat"))), "geom")


def ping_points_3d(spark: SparkSession, folder: str, angle_deg: float = 90.0) -> DataFrame:
    """Reports with altitude as Z, rotated about the X axis by ``angle_deg``."""
    p = tb.clean_pings(spark, folder, ["lon", "lat", "alt_m"]).where(F.col("alt_m").isNotNull())
    t = math.radians(angle_deg)
    c, s = math.cos(t), math.sin(t)
    x, y, z = F.col("lon"), F.col("lat"), F.col("alt_m")
    out = p.select("ping_id", x.alias("x"), (y * c - z * s).alias("y"), (y * s + z * c).alias("z"))
    return encode_wkb(out.withColumn("geom", point(F.col("x"), F.col("y"), F.col("z"))), "geom")


# ---------------------------------------------------------------- areas

def _area_polygons(spark, folder):
    return tb.areas(spark, folder).select("area_id", "area_code", "geom")


def pings_per_area(spark: SparkSession, folder: str) -> DataFrame:
    """Clean reports and distinct trackers in each administrative area, boundary inclusive.

    The areas are exploded into grid cells and broadcast (their count is
    checked first); reports are matched by cell without being shuffled, then
    tested exactly. Every area appears, with zero counts when empty.
    """
    pts = tb.clean_pings(spark, folder, ["device_id", "recorded_at", "lon", "lat"])
    ar = _area_polygons(spark, folder)
    hits = points_in_polygons(pts, ar.select("area_id", "geom"), x="lon", y="lat", predicate="intersects")
    agg = hits.groupBy("area_id").agg(
        F.count("*").alias("n_pings"), F.countDistinct("device_id").alias("n_devices"),
        F.min("recorded_at").alias("first_seen"), F.max("recorded_at").alias("last_seen"))
    return (ar.select("area_id", "area_code").join(agg, "area_id", "left")
            .fillna(0, ["n_pings", "n_devices"])
            .select("area_id", "area_code", "n_pings", "n_devices", "first_seen", "last_seen"))


def pings_outside_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Clean reports lying in no area (boundary counts as inside).

    The anti-join is on ping_id; both sides come out of the ping_id
    de-duplication, so they are already partitioned alike.
    """
    pts = tb.clean_pings(spark, folder, ["device_id", "lon", "lat", "recorded_at"])
    hits = points_in_polygons(pts.select("ping_id", "lon", "lat"),
                              _area_polygons(spark, folder).select("area_id", "geom"),
                              x="lon", y="lat", predicate="intersects")
    return pts.join(hits.select("ping_id"), "ping_id", "left_anti") \
        .select("ping_id", "device_id", "lon", "lat", "recorded_at")


def approx_speed_quantiles_per_area(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of speed per area (rank error under 1%)."""
    pts = tb.clean_pings(spark, folder, ["lon", "lat", "speed_kmh"]).where(F.col("speed_kmh").isNotNull())
    hits = points_in_polygons(pts, _area_polygons(spark, folder).select("area_id", "geom"),
                              x="lon", y="lat", predicate="intersects")
    q = F.percentile_approx("speed_kmh", [0.5, 0.9], 10000)
    return hits.groupBy("area_id").agg(F.count("*").alias("n"), q.alias("q")) \
        .select("area_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


# ---------------------------------------------------------------- tiles

def _tiled(spark, folder, level, extra):
    p = tb.clean_pings(spark, folder, ["lon", "lat", *extra])
    tx, ty = TL.tile_xy(F.col("lon"), F.col("lat"), level)
    return p.withColumns({"tile_x": tx, "tile_y": ty})


def ping_quadkeys(spark: SparkSession, folder: str, level: int = 14) -> DataFrame:
    """Each clean report keyed by its map-tile quadkey instead of its point."""
    p = _tiled(spark, folder, level, ["device_id", "recorded_at"])
    return p.select("ping_id", "device_id", "recorded_at",
                    TL.quadkey(F.col("tile_x"), F.col("tile_y"), level).alias("quadkey"))


def tile_speed_mean(spark: SparkSession, folder: str, level: int = 12) -> DataFrame:
    """Mean speed per occupied tile, keeping the field's name."""
    p = _tiled(spark, folder, level, ["speed_kmh"])
    agg = p.groupBy("tile_x", "tile_y").agg(F.avg("speed_kmh").alias("speed_kmh"))
    return agg.select(TL.quadkey(F.col("tile_x"), F.col("tile_y"), level).alias("quadkey"), "speed_kmh")


def tile_xy_counts(spark: SparkSession, folder: str, level: int = 12) -> DataFrame:
    """Reports and distinct trackers per occupied tile, as integer tile column and row."""
    p = _tiled(spark, folder, level, ["device_id"])
    return p.groupBy("tile_x", "tile_y").agg(F.count("*").alias("n_pings"),
                                             F.countDistinct("device_id").alias("n_devices"))


def tile_footprints(spark: SparkSession, folder: str, level: int = 12) -> DataFrame:
    """Footprint rectangle (EPSG:4326) and report count of every occupied tile."""
    from geoweave.layer import rectangle
    p = _tiled(spark, folder, level, [])
    agg = p.groupBy("tile_x", "tile_y").agg(F.count("*").alias("n_pings"))
    b = TL.tile_bounds(F.col("tile_x"), F.col("tile_y"), level)
    out = agg.select(TL.quadkey(F.col("tile_x"), F.col("tile_y"), level).alias("quadkey"),
                     *[v.alias(k) for k, v in b.items()], "n_pings")
    g = rectangle(F.col("west"), F.col("south"), F.col("east"), F.col("north"))
    return encode_wkb(out.select("quadkey", "west", "south", "east", "north", "n_pings", g.alias("geom")), "geom")


def tile_speed_raster(spark: SparkSession, folder: str, level: int = 10) -> DataFrame:
    """Mean speed over the full block of tiles spanned by the reports; empty cells NULL.

    The block's bounds are one small aggregate; its cells come from
    ``spark.range`` (spread over tasks) and are left-joined to the per-tile
    means, which are aggregated once.
    """
    p = _tiled(spark, folder, level, ["speed_kmh"])
    means = p.groupBy("tile_x", "tile_y").agg(F.avg("speed_kmh").alias("speed_kmh"))
    # one small row per occupied tile, kept so the report scan runs once for bounds and values
    from geoweave.session import scratch_dir
    scratch_dir(spark, "raster")
    means = means.checkpoint(eager=True)
    bounds = means.agg(F.min("tile_x").alias("x0"), F.max("tile_x").alias("x1"),
                       F.min("tile_y").alias("y0"), F.max("tile_y").alias("y1")).first()
    if bounds["x0"] is None:
        return means.select(F.col("tile_x").cast("int"), F.col("tile_y").cast("int"), "speed_kmh")
    nx, ny = bounds["x1"] - bounds["x0"] + 1, bounds["y1"] - bounds["y0"] + 1
    # the block's cells numbered 0 .. nx*ny-1 and spread over tasks, not exploded from one row
    grid = spark.range(nx * ny).select((F.col("id") % nx + bounds["x0"]).alias("tile_x"),
                                       (F.floor(F.col("id") / nx) + bounds["y0"]).alias("tile_y"))
    return grid.join(means, ["tile_x", "tile_y"], "left").select(
        F.col("tile_x").cast("int"), F.col("tile_y").cast("int"), "speed_kmh")


def approx_devices_per_tile(spark: SparkSession, folder: str, level: int = 10) -> DataFrame:
    """HyperLogLog++ estimate of distinct trackers per tile (about 1% relative error)."""
    p = _tiled(spark, folder, level, ["device_id"])
    agg = p.groupBy("tile_x", "tile_y").agg(F.approx_count_distinct("device_id", 0.01).alias("approx_devices"))
    return agg.select(TL.quadkey(F.col("tile_x"), F.col("tile_y"), level).alias("quadkey"),
                      F.greatest(F.col("approx_devices"), F.lit(1)).cast("long").alias("approx_devices"))


# ---------------------------------------------------------------- tracks

def _ordered_steps(spark, folder):
    """Clean reports with the previous report of the same tracker and day."""
    p = tb.clean_pings(spark, folder, ["device_id", "recorded_at", "lon", "lat"]) \
        .withColumn("day", F.to_date("recorded_at"))
    w = Window.partitionBy("device_id", "day").orderBy("recorded_at", "ping_id")
    return p.withColumns({"plon": F.lag("lon").over(w), "plat": F.lag("lat").over(w)})


def device_daily_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Distance travelled per tracker and day on the WGS84 ellipsoid, with the longest step."""
    s = _ordered_steps(spark, folder)
    step = geodesy.vincenty(F.col("plon"), F.col("plat"), F.col("lon"), F.col("lat"))
    s = s.withColumn("step", F.when(F.col("plon").isNotNull(), step))
    return s.groupBy("device_id", "day").agg(
        F.count("*").alias("n_pings"), F.coalesce(F.sum("step"), F.lit(0.0)).alias("distance_m"),
        F.max("step").alias("max_step_m"))


def device_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """One LINESTRING per tracker and day through its clean reports in time order."""
    from geoweave.layer import make_geometry, vertex
    s = _ordered_steps(spark, folder)
    seg = F.when(F.col("plon").isNotNull(), F.hypot(F.col("lon") - F.col("plon"), F.col("lat") - F.col("plat")))
    s = s.withColumn("seg", seg)
    agg = s.groupBy("device_id", "day").agg(
        F.count("*").alias("n_points"), F.min("recorded_at").alias("start_at"),
        F.max("recorded_at").alias("end_at"), F.coalesce(F.sum("seg"), F.lit(0.0)).alias("planar_length"),
        F.array_sort(F.collect_list(F.struct("recorded_at", "ping_id", "lon", "lat"))).alias("pts"))
    line = make_geometry(2, F.array(F.array(F.transform("pts", lambda p: vertex(p["lon"], p["lat"])))))
    return encode_wkb(agg.select("device_id", "day", "n_points", "start_at", "end_at", "planar_length",
                      line.alias("geom")), "geom")


# ---------------------------------------------------------------- ingest

def ping_layer(df: DataFrame) -> DataFrame:
    """Clean, de-duplicated reports as an EPSG:4326 point layer with a ``day`` column."""
    good = dedupe_clean(df)
    out = good.withColumns({"fix_kind": F.lower(F.trim("fix_kind")), "day": F.to_date("recorded_at")})
    return tag(out.withColumn("geom", point(F.col("lon"), F.col("lat"))), "geom", tb.WGS84)


def dedupe_clean(df: DataFrame) -> DataFrame:
    return tb.dedupe_pings(df.where(tb.valid_lonlat()))


def ping_quarantine(df: DataFrame) -> DataFrame:
    """Rows with unusable coordinates and the reason."""
    return df.withColumn("reason", tb.ping_problem()).where(F.col("reason").isNotNull())


def ping_distance_to_sites(spark: SparkSession, folder: str, max_m: float = 150.0) -> DataFrame:
    """(ping, site) pairs within ``max_m`` metres on the WGS84 ellipsoid.

    Sites are grown into latitude-aware boxes of ``max_m`` (plus a margin),
    exploded into cells and broadcast; reports find candidates by cell and
    the exact ellipsoidal distance decides.
    """
    from geoweave.operators.join import broadcast_if_small
    p = tb.clean_pings(spark, folder, ["device_id", "recorded_at", "lon", "lat"])
    s = tb.sites(spark, folder).where(F.col("lon").isNotNull() & F.col("lat").isNotNull()) \
        .select("site_id", F.col("lon").alias("slon"), F.col("lat").alias("slat"))
    dlat = max_m * 1.01 / 110574.0
    dlon = dlat / F.greatest(F.cos(F.radians(F.abs(F.col("slat")) + dlat)), F.lit(1e-6))
    cell = 0.01
    s = s.withColumns({"x0": F.col("slon") - dlon, "x1": F.col("slon") + dlon,
                       "y0": F.col("slat") - dlat, "y1": F.col("slat") + dlat})
    s = s.withColumn("c", F.explode(F.flatten(F.transform(
        F.sequence(F.floor(F.col("x0") / cell), F.floor(F.col("x1") / cell)), lambda cx: F.transform(
            F.sequence(F.floor(F.col("y0") / cell), F.floor(F.col("y1") / cell)),
            lambda cy: F.struct(cx.alias("cx"), cy.alias("cy")))))))
    s = broadcast_if_small(s.select("site_id", "slon", "slat", "x0", "x1", "y0", "y1",
                                    F.col("c.cx").alias("_cx"), F.col("c.cy").alias("_cy")))
    p = p.withColumns({"_cx": F.floor(F.col("lon") / cell), "_cy": F.floor(F.col("lat") / cell)})
    j = p.join(s, ["_cx", "_cy"]).where(F.col("lon").between(F.col("x0"), F.col("x1"))
                                        & F.col("lat").between(F.col("y0"), F.col("y1")))
    j = j.withColumn("distance_m", geodesy.vincenty(F.col("lon"), F.col("lat"), F.col("slon"), F.col("slat")))
    return j.where(F.col("distance_m") <= max_m).select("ping_id", "site_id", "device_id", "recorded_at",
                                                         "distance_m")


def pings_at_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Reports within 150 metres of a service site (ellipsoidal distance), with the distance."""
    return ping_distance_to_sites(spark, folder, 150.0)


def ingest_pings(raw: DataFrame, layer_path: str, quarantine_path: str, overwrite: bool = True) -> None:
    """Write clean reports as a day-partitioned GeoParquet layer (EPSG:4326) and bad rows with a reason.

    The layer is a pure function of the input, so running the ingest again
    with ``overwrite`` writes the same layer.
    """
    from geoweave.sources.geoparquet_sink import write_geoparquet
    layer = encode_wkb(ping_layer(raw), "geom")
    write_geoparquet(layer, layer_path, crs=tb.WGS84, partition_by=["day"], overwrite=overwrite)
    ping_quarantine(raw).write.mode("overwrite" if overwrite else "errorifexists").parquet(quarantine_path)


def read_ping_layer(spark: SparkSession, layer_path: str) -> DataFrame:
    """The written report layer with its columns in their ingest order."""
    cols = ["ping_id", "device_id", "recorded_at", "received_at", "lon", "lat", "alt_m", "speed_kmh",
            "heading_deg", "accuracy_m", "fix_kind", "battery_pct", "note", "day", "geom"]
    back = spark.read.option("basePath", layer_path).parquet(layer_path)
    return back.select(*[c for c in cols if c in back.columns])


def ping_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, de-duplicated reports written as a day-partitioned point layer, then read back."""
    from geoweave.session import scratch_dir
    base = scratch_dir(spark, "ping-ingest")
    ingest_pings(tb.raw_pings(spark, folder), f"{base}/layer", f"{base}/quarantine", overwrite=False)
    return read_ping_layer(spark, f"{base}/layer")


# ---------------------------------------------------------------- SQL (DuckDB) stating the results

PINGS_PER_DEVICE_DAY_SQL = """
WITH per_ping AS (
  SELECT device_id, CAST(recorded_at AS DATE) AS day, ping_id, count(*) AS n,
         bool_or(lon IS NOT NULL AND lat IS NOT NULL AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
                 AND NOT (lon = 0 AND lat = 0)) AS ok,
         min(received_at) AS first_rx, min(recorded_at) AS rec
  FROM gps_pings GROUP BY ALL)
SELECT device_id, day, sum(n)::BIGINT AS n_rows, count(*) FILTER (WHERE ok) AS n_clean,
       count(*) FILTER (WHERE first_rx > rec + INTERVAL 1 HOUR) AS n_late
FROM per_ping GROUP BY device_id, day"""

BUSIEST_DEVICES_SQL = f"""
WITH {tb.CLEAN_PINGS_SQL},
per AS (SELECT device_id, count(*) AS n_pings, count(DISTINCT CAST(recorded_at AS DATE)) AS n_days
        FROM clean GROUP BY device_id)
SELECT CAST(row_number() OVER (ORDER BY n_pings DESC, device_id) AS INTEGER) AS rank, device_id, n_pings, n_days
FROM per ORDER BY n_pings DESC, device_id LIMIT 10"""

_TILE12_SQL = """
WITH {clean},
t AS (SELECT *, CAST(least(greatest(floor((lon + 180) / 360 * 4096), 0), 4095) AS INTEGER) AS tile_x,
             CAST(least(greatest(floor((1 - ln(tan(radians(least(greatest(lat, -85.05112878), 85.05112878)))
                  + 1 / cos(radians(least(greatest(lat, -85.05112878), 85.05112878)))) / pi()) / 2 * 4096), 0), 4095)
                  AS INTEGER) AS tile_y
      FROM clean)"""

TILE_XY_COUNTS_SQL = _TILE12_SQL.format(clean=tb.CLEAN_PINGS_SQL) + """
SELECT tile_x, tile_y, count(*) AS n_pings, count(DISTINCT device_id) AS n_devices FROM t GROUP BY ALL"""

SWAPPED_PING_REPAIR_SQL = f"""
WITH {tb.CLEAN_PINGS_SQL}
SELECT ping_id, device_id, lat AS lon, lon AS lat FROM clean
WHERE NOT (lon BETWEEN 5 AND 9 AND lat BETWEEN 45 AND 48) AND (lat BETWEEN 5 AND 9 AND lon BETWEEN 45 AND 48)"""

PING_POINTS_3D_SQL = f"""
WITH {tb.CLEAN_PINGS_SQL}
SELECT ping_id, lon AS x, lat * cos(pi() / 2) - alt_m * sin(pi() / 2) AS y,
       lat * sin(pi() / 2) + alt_m * cos(pi() / 2) AS z
FROM clean WHERE alt_m IS NOT NULL"""

# Tile column and row of usable reports at zoom level {level} (n = {n} tiles per side), as in ``tiles.tile_xy``.
_TILE_SQL = """
WITH {clean},
t AS (SELECT *, CAST(least(greatest(floor((lon + 180) / 360 * {n}), 0), {n} - 1) AS INTEGER) AS tile_x,
             CAST(least(greatest(floor((1 - ln(tan(radians(least(greatest(lat, -85.05112878), 85.05112878)))
                  + 1 / cos(radians(least(greatest(lat, -85.05112878), 85.05112878)))) / pi()) / 2 * {n}), 0), {n} - 1)
                  AS INTEGER) AS tile_y
      FROM clean)"""

# Quadkey digits, most significant first: x bit + 2 * y bit per level.
_QUADKEY_SQL = "array_to_string(list_transform(range({level} - 1, -1, -1), lambda k: ((tile_x >> k) & 1) + 2 * ((tile_y >> k) & 1)), '')"

PING_QUADKEYS_SQL = _TILE_SQL.format(clean=tb.CLEAN_PINGS_SQL, n=1 << 14) + f"""
SELECT ping_id, device_id, recorded_at, {_QUADKEY_SQL.format(level=14)} AS quadkey FROM t"""

TILE_SPEED_MEAN_SQL = _TILE_SQL.format(clean=tb.CLEAN_PINGS_SQL, n=1 << 12) + f"""
SELECT {_QUADKEY_SQL.format(level=12)} AS quadkey, avg(speed_kmh) AS speed_kmh FROM t GROUP BY tile_x, tile_y"""

TILE_SPEED_RASTER_SQL = _TILE_SQL.format(clean=tb.CLEAN_PINGS_SQL, n=1 << 10) + """,
m AS (SELECT tile_x, tile_y, avg(speed_kmh) AS speed_kmh FROM t GROUP BY ALL),
b AS (SELECT min(tile_x) AS x0, max(tile_x) AS x1, min(tile_y) AS y0, max(tile_y) AS y1 FROM m),
g AS (SELECT CAST(x.x AS INTEGER) AS tile_x, CAST(y.y AS INTEGER) AS tile_y
      FROM b, generate_series(b.x0, b.x1) AS x(x), generate_series(b.y0, b.y1) AS y(y))
SELECT g.tile_x, g.tile_y, m.speed_kmh FROM g LEFT JOIN m USING (tile_x, tile_y)"""

PING_INGEST_SQL = """
SELECT ping_id, device_id, recorded_at, received_at, lon, lat, alt_m, speed_kmh, heading_deg, accuracy_m,
       lower(trim(fix_kind)) AS fix_kind, battery_pct, note, CAST(recorded_at AS DATE) AS day
FROM gps_pings
WHERE lon IS NOT NULL AND lat IS NOT NULL AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
  AND NOT (lon = 0 AND lat = 0)
QUALIFY row_number() OVER (PARTITION BY ping_id ORDER BY received_at) = 1"""
