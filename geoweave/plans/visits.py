"""When trackers were in which administrative area.

Reports find their area through the grid join against the small, broadcast
area layer. Sequences are cut by tracker and day first, so the tracker that
sends a tenth of all reports is worked out by many tasks; only the few
stretches that remain of each day are then ordered by tracker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoweave.operators.join import edges, on_boundary, points_in_polygons
from geoweave.plans import tables as tb


def visits(reports: DataFrame) -> DataFrame:
    """Longest unbroken runs of reports in one area, per device in order of (recorded_at, ping_id).

    ``reports`` has device_id, ping_id, recorded_at and area_id. A NULL area_id
    is a report outside every area: it ends a visit and belongs to none.
    Reports without a time come first.
    """
    def runs(window: Window) -> F.Column:
        before = F.lag(F.struct("area_id")).over(window)
        return (before.isNull() | ~before["area_id"].eqNullSafe(F.col("area_id"))).cast("long")

    within_day = Window.partitionBy("device_id", "day").orderBy("recorded_at", "ping_id")
    stretches = reports.withColumn("day", F.to_date("recorded_at")).withColumn("starts", runs(within_day)) \
        .withColumn("run", F.sum("starts").over(within_day)) \
        .groupBy("device_id", "day", "run", "area_id") \
        .agg(F.min("recorded_at").alias("entered_at"), F.max("recorded_at").alias("left_at"), F.count("*").alias("n_reports"))
    across_days = Window.partitionBy("device_id").orderBy("day", "run")
    joined = stretches.withColumn("starts", runs(across_days)).withColumn("visit", F.sum("starts").over(across_days)) \
        .where(F.col("area_id").isNotNull()) \
        .groupBy("device_id", "visit", "area_id") \
        .agg(F.min("entered_at").alias("entered_at"), F.max("left_at").alias("left_at"), F.sum("n_reports").alias("n_reports"))
    number = F.row_number().over(Window.partitionBy("device_id").orderBy("visit")).cast("long")
    return joined.select("device_id", number.alias("visit_no"), "area_id", "entered_at", "left_at", "n_reports")


def device_area_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Each tracker's visits to administrative areas, with the times of entering and leaving.

    A report on a border belongs to the smallest area_id that holds it.
    """
    p = tb.clean_pings(spark, folder, ["device_id", "recorded_at", "lon", "lat"])
    areas = tb.areas(spark, folder).select("area_id", "area_code", "geom")
    held = points_in_polygons(p.select("ping_id", "lon", "lat"), areas.select("area_id", "geom"), x="lon", y="lat") \
        .groupBy("ping_id").agg(F.min("area_id").alias("area_id"))
    reports = p.select("device_id", "ping_id", "recorded_at").join(held, "ping_id", "left")
    return visits(reports).join(areas.select("area_id", "area_code"), "area_id") \
        .select("device_id", "visit_no", "area_id", "area_code", "entered_at", "left_at", "n_reports")


def device_day_confinement(spark: SparkSession, folder: str) -> DataFrame:
    """The area that held a tracker for a whole day, or NULL.

    All of the day's positions lie in the area or on its border, and at least
    one inside; of several such areas the smallest area_id is given.
    """
    p = tb.clean_pings(spark, folder, ["device_id", "recorded_at", "lon", "lat"])
    positions = p.select("device_id", F.to_date("recorded_at").alias("day"), "lon", "lat").distinct()
    areas = tb.areas(spark, folder).select("area_id", "area_code", "geom")
    held = points_in_polygons(positions, areas, x="lon", y="lat", keep_poly_geom=True)
    inside = ~on_boundary(edges("geom"), F.col("lon"), F.col("lat"))
    held = held.groupBy(F.col("device_id").alias("d"), F.col("day").alias("t"), "area_id", "area_code") \
        .agg(F.count("*").alias("n_held"), F.bool_or(inside).alias("inside")).where("inside")
    days = positions.groupBy("device_id", "day").agg(F.count("*").alias("n_positions"))
    same = F.col("device_id").eqNullSafe(F.col("d")) & F.col("day").eqNullSafe(F.col("t")) & (F.col("n_held") == F.col("n_positions"))
    return days.join(held, same, "left").groupBy("device_id", "day", "n_positions") \
        .agg(F.min(F.when(F.col("area_id").isNotNull(), F.struct("area_id", "area_code"))).alias("a")) \
        .select("device_id", "day", "n_positions", "a.area_id", "a.area_code")
