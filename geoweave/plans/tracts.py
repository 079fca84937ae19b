"""Census tract jobs: areal interpolation to administrative areas and parcel-tract
relations.

Every job starts from the grid join on bounding boxes (``overlay.polygon_pairs``
or ``join.box_pairs``), so only pairs whose boxes meet reach the exact
per-pair step. Interpolation weights are window sums over the pair table
partitioned by source, followed by one aggregate per target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoweave.functions import geometry as G
from geoweave.operators import topology as TP
from geoweave.operators.join import box_pairs, cells
from geoweave.operators.overlay import polygon_pairs
from geoweave.operators.relate import holds
from geoweave.operators.spatial import transform
from geoweave.plans import tables as tb
from geoweave.sources.codec import encode_wkb


def _areas_mercator(spark, folder) -> DataFrame:
    """Areas with vertices projected to Web Mercator (edges stay straight there)."""
    a = tb.areas(spark, folder)
    return a.withColumn("geom", G.to_web_mercator("geom"))


def overlap_pairs(source: DataFrame, target: DataFrame, sid: str, tid: str, variables: list[str]) -> DataFrame:
    """(source, target, variables, a) for every pair sharing a point, a = planar overlap area.

    Sources with a null in any variable are dropped first.
    """
    s = source.dropna(subset=variables).select(sid, *variables, F.col("geom").alias("geom_x"))
    t = target.select(tid, F.col("geom").alias("geom_y"))
    pairs = polygon_pairs(s, t, predicate="intersects")
    return pairs.select(sid, tid, *variables, F.col("rel.inter").alias("a"),
                        (F.col("rel.inter") + F.col("rel.a_only")).alias("source_area"))


def extensive_terms(pairs: DataFrame, sid: str, variables: list[str], weight: str = "sum") -> list:
    """Per-pair shares of extensive variables.

    ``weight="sum"``: v(s)·a(s,t) / Σt' a(s,t') (a zero denominator gives NULL);
    ``weight="total"``: v(s)·a(s,t) / area(s), so mass outside all targets is lost.
    """
    if weight == "sum":
        den = F.sum("a").over(Window.partitionBy(sid))
    else:
        den = F.col("source_area")
    return [F.try_divide(F.col(v) * F.col("a"), den).alias(v) for v in variables]


def interpolate_areal(source: DataFrame, target: DataFrame, sid: str, tid: str, *,
                      extensive: list[str] = (), intensive: list[str] = (), weight: str = "sum",
                      keep_unmatched: bool = True) -> DataFrame:
    """Area-weighted reallocation of source variables onto target zones.

    Extensive variables (counts) are split by overlap share; intensive ones
    (rates) are overlap-weighted means. One row per target: with
    ``keep_unmatched`` targets meeting no source are kept with NULLs,
    otherwise only targets meeting some source appear.
    """
    extensive, intensive = list(extensive), list(intensive)
    if intensive and weight == "total":
        raise ValueError("intensive variables cannot use weight='total'")
    pairs = overlap_pairs(source, target, sid, tid, extensive + intensive)
    terms = pairs.select(tid, "a", *[F.col(v).alias(f"_i_{v}") for v in intensive],
                         *extensive_terms(pairs, sid, extensive, weight))
    aggs = [F.sum(v).alias(v) for v in extensive]
    aggs += [F.try_divide(F.sum(F.col(f"_i_{v}") * F.col("a")),
                          F.when(F.sum("a") > 0, F.sum("a"))).alias(v) for v in intensive]
    per = terms.groupBy(tid).agg(*aggs)
    keys = target.select(tid)
    return keys.join(per, tid, "left" if keep_unmatched else "inner")


def tract_population_to_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Tract population reallocated to areas in proportion to overlap (extensive, sum weights)."""
    a = _areas_mercator(spark, folder)
    out = interpolate_areal(tb.tracts(spark, folder), a.select("area_id", "geom"), "tract_id", "area_id",
                            extensive=["total_pop"])
    return a.select("area_id", "area_code").join(out, "area_id", "left") \
        .select("area_id", "area_code", F.col("total_pop").cast("double"))


def tract_population_total_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Population and households reallocated dividing by each tract's full area."""
    a = _areas_mercator(spark, folder).select("area_id", "geom")
    t = tb.tracts(spark, folder).withColumn("households", F.col("households").cast("double"))
    out = interpolate_areal(t, a, "tract_id", "area_id", extensive=["total_pop", "households"], weight="total")
    return out.select("area_id", "total_pop", "households")


def tract_income_to_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Median income and population density per area as overlap-weighted rates."""
    a = _areas_mercator(spark, folder).select("area_id", "geom")
    out = interpolate_areal(tb.tracts(spark, folder), a, "tract_id", "area_id",
                            intensive=["median_income", "pop_density"])
    return out.select("area_id", "median_income", "pop_density")


def tract_interpolation_matched(spark: SparkSession, folder: str) -> DataFrame:
    """Population (count) and median income (rate) together, only for areas meeting a tract."""
    a = _areas_mercator(spark, folder)
    t = tb.tracts(spark, folder).dropna(subset=["total_pop", "median_income"])
    out = interpolate_areal(t, a.select("area_id", "geom"), "tract_id", "area_id",
                            extensive=["total_pop"], intensive=["median_income"], keep_unmatched=False)
    return a.select("area_id", "area_name").join(out, "area_id", "inner") \
        .select("area_id", "area_name", "total_pop", "median_income")


# ---------------------------------------------------------------- parcels and tracts

def _parcels(spark, folder, cols=("parcel_id",)) -> DataFrame:
    p = tb.parcels(spark, folder).select(*cols, "geom")
    return p.where(F.col("geom").isNotNull() & (F.size(F.col("geom")["parts"]) > 0))


def _parcel_tract_pairs(spark, folder, predicate, parcel_cols=("parcel_id",)) -> DataFrame:
    x = _parcels(spark, folder, parcel_cols).withColumnRenamed("geom", "geom_x")
    y = tb.tracts(spark, folder).select("tract_id", F.col("geom").alias("geom_y"))
    return polygon_pairs(x, y, predicate=predicate)


def parcel_tract_overlay(spark: SparkSession, folder: str) -> DataFrame:
    """One piece per intersecting (parcel, tract) pair with the parcel's attributes and the piece's area.

    Pairs that only touch give their shared boundary (a line or point) of area 0.
    """
    pairs = _parcel_tract_pairs(spark, folder, "intersects", ("parcel_id", "land_use", "assessed_value"))
    piece = TP.overlay(F.col("geom_x"), F.col("geom_y"), "intersection", keep_contacts=True)
    out = pairs.select("parcel_id", "land_use", "assessed_value", F.col("rel.inter").alias("piece_m2"),
                       piece.alias("geom"))
    return encode_wkb(out, "geom")


def parcel_tract_bbox_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """(parcel, tract) pairs whose closed bounding boxes share a point; no exact test."""
    x = G.with_bbox(_parcels(spark, folder), "geom", "p_").drop("geom")
    y = G.with_bbox(tb.tracts(spark, folder).select("tract_id", "geom"), "geom", "t_").drop("geom")
    return box_pairs(x, y, lbox=("p_xmin", "p_ymin", "p_xmax", "p_ymax"),
                     rbox=("t_xmin", "t_ymin", "t_xmax", "t_ymax")).select("parcel_id", "tract_id")


def parcels_within_tracts(spark: SparkSession, folder: str) -> DataFrame:
    """Each parcel with the smallest tract_id covering it (NULL if none) and how many tracts it meets."""
    pairs = _parcel_tract_pairs(spark, folder, "intersects")
    covered = holds(F.col("im"), "covered_by")
    per = pairs.groupBy("parcel_id").agg(F.min(F.when(covered, F.col("tract_id"))).alias("tract_id"),
                                         F.count("*").cast("int").alias("n_tracts"))
    return _parcels(spark, folder).select("parcel_id").join(per, "parcel_id", "left") \
        .select("parcel_id", "tract_id", F.coalesce("n_tracts", F.lit(0)).alias("n_tracts"))


def tracts_covering_parcels(spark: SparkSession, folder: str) -> DataFrame:
    """(tract, parcel) pairs where no point of the parcel lies outside the tract."""
    return _parcel_tract_pairs(spark, folder, "covered_by").select("tract_id", "parcel_id")


def parcels_inside_tract_interior(spark: SparkSession, folder: str) -> DataFrame:
    """(parcel, tract) pairs where the whole parcel, boundary included, is in the tract's interior."""
    return _parcel_tract_pairs(spark, folder, "within_properly").select("parcel_id", "tract_id")


def tract_area_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Each tract minus each administrative area it meets, pairwise, with the tract's attributes.

    Both shapes are repaired first; results that are empty (a tract wholly
    inside the area) are dropped.
    """
    a = _areas_mercator(spark, folder).select("area_id", F.col("geom").alias("geom_y"))
    t = tb.tracts(spark, folder).select("tract_id", "geoid", "total_pop", F.col("geom").alias("geom_x"))
    pairs = polygon_pairs(t, a, predicate="intersects")
    rest = TP.overlay(TP.make_valid(F.col("geom_x")), TP.make_valid(F.col("geom_y")), "difference")
    out = pairs.select("tract_id", "geoid", "total_pop", "area_id", F.col("rel.a_only").alias("remaining_m2"),
                       rest.alias("geom"))
    return encode_wkb(out.where(F.size(F.col("geom")["parts"]) > 0), "geom")


def parcel_tract_sym_differences(spark: SparkSession, folder: str) -> DataFrame:
    """The region covered by exactly one of a parcel and a tract that it meets, to find cadastral slivers.

    Both shapes are repaired first. A small area of the parcel outside the tract
    marks a sliver. Pairs of equal regions are dropped; all attributes of both
    sides stay.
    """
    p, t = tb.parcels(spark, folder), tb.tracts(spark, folder)
    sides = [d.select(*[c for c in d.columns if c != "geom"], TP.make_valid(F.col("geom")).alias(g)) for d, g in ((p, "geom_x"), (t, "geom_y"))]
    pairs = polygon_pairs(*sides, predicate="intersects").where(~holds(F.col("im"), "equals"))
    apart = TP.overlay(F.col("geom_x"), F.col("geom_y"), "sym_difference")
    kept = [c for d in (p, t) for c in d.columns if c != "geom"]
    return encode_wkb(pairs.select(
        *kept, F.col("rel.a_only").alias("parcel_only_m2"), F.col("rel.b_only").alias("tract_only_m2"),
        (F.col("rel.a_only") + F.col("rel.b_only")).alias("sym_m2"), apart.alias("geom")), "geom")


def spread_over_grid(zones: DataFrame, variable: str, cell: float = 1000.0) -> DataFrame:
    """(cell_x, cell_y, variable): a count of polygon zones spread over square cells by overlapping area.

    A cell's lower left corner is (cell_x, cell_y) times the cell's width.
    Zones without a count take no part, and a zone without area gives none.
    Overlaps below 0.005 square units are rounding and left out.
    """
    z = G.with_bbox(zones.where(F.col(variable).isNotNull()).select(variable, "geom"), "geom").where(F.col("xmin").isNotNull())
    z = z.withColumn("whole", G.area("geom")) \
        .withColumn("c", F.explode(cells(*(F.col(c) for c in ("xmin", "ymin", "xmax", "ymax")), cell)))
    x, y = F.col("c.cx") * cell, F.col("c.cy") * cell
    z = z.select(F.col("c.cx").cast("int").alias("cell_x"), F.col("c.cy").cast("int").alias("cell_y"), variable, "whole",
                 G.area_within_box("geom", x, y, x + cell, y + cell).alias("part"))
    return z.where(F.col("part") > 0.005).groupBy("cell_x", "cell_y") \
        .agg(F.sum(F.col(variable) * F.col("part") / F.col("whole")).alias(variable))


def population_km_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Census population on the European one-kilometre grid, with overlaps measured in EPSG:3035."""
    grid = spread_over_grid(transform(tb.tracts(spark, folder), "EPSG:3035"), "total_pop")
    code = F.concat(F.lit("1kmN"), F.col("cell_y"), F.lit("E"), F.col("cell_x"))
    return grid.select(code.alias("cell_code"), "cell_x", "cell_y", "total_pop")
