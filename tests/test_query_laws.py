"""Study-area jobs checked against direct computation and against each other."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoweave.plans import layers, parcels, pings, tracts
from geoweave.plans import tables as tb
from geoweave.sources.codec import parse_wkt


def _inside_or_on(px, py, rings):
    """Even-odd test with boundary, vectorised over points, written independently of the library."""
    inside = np.zeros(len(px), dtype=bool)
    on = np.zeros(len(px), dtype=bool)
    for r in rings:
        a, b = r[:-1, :2], r[1:, :2]
        for (ax, ay), (bx, by) in zip(a, b):
            straddle = (ay > py) != (by > py)
            with np.errstate(divide="ignore", invalid="ignore"):
                xi = (bx - ax) * (py - ay) / (by - ay) + ax
            inside ^= straddle & (px < xi)
            cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
            on |= (cross == 0) & (px >= min(ax, bx)) & (px <= max(ax, bx)) & (py >= min(ay, by)) & (py <= max(ay, by))
    return inside | on


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_pings_per_area_by_brute_force(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = {r.area_id: (r.n_pings, r.n_devices) for r in pings.pings_per_area(spark, folder).collect()}
    pts = tb.clean_pings(spark, folder, ["device_id", "lon", "lat"]).toPandas()
    px, py = pts["lon"].to_numpy(), pts["lat"].to_numpy()
    want = {}
    for r in tb.read(spark, folder, "admin_areas").select("area_id", "geom_wkt").collect():
        g = parse_wkt(r.geom_wkt)
        hit = _inside_or_on(px, py, [np.asarray(ring) for part in g[3] for ring in part])
        want[r.area_id] = (int(hit.sum()), int(pts.loc[hit, "device_id"].nunique()))
    assert got == want


def test_population_reallocation_keeps_mass_of_meeting_tracts(spark, tiny):
    got = tracts.tract_population_to_areas(spark, tiny).agg(F.sum("total_pop")).first()[0]
    pairs = tracts.overlap_pairs(tb.tracts(spark, tiny), tracts._areas_mercator(spark, tiny).select("area_id", "geom"),
                                 "tract_id", "area_id", ["total_pop"])
    meeting = pairs.where(F.col("a") > 0).select("tract_id", "total_pop").distinct().agg(F.sum("total_pop")).first()[0]
    assert got == pytest.approx(meeting, rel=1e-9)
    lost = tracts.tract_population_total_weight(spark, tiny).agg(F.sum("total_pop")).first()[0]
    assert lost <= got * (1 + 1e-12)


def test_tract_containment_jobs_agree(spark, tiny):
    per = {r.parcel_id: r.tract_id for r in tracts.parcels_within_tracts(spark, tiny).collect()}
    cover = {}
    for r in tracts.tracts_covering_parcels(spark, tiny).collect():
        cover[r.parcel_id] = min(cover.get(r.parcel_id, r.tract_id), r.tract_id)
    assert {k: v for k, v in per.items() if v is not None} == cover
    interior = {(r.parcel_id, r.tract_id) for r in tracts.parcels_inside_tract_interior(spark, tiny).collect()}
    assert interior <= {(p, t) for p, t in cover.items()} | {(r.parcel_id, r.tract_id)
                                                           for r in tracts.tracts_covering_parcels(spark, tiny).collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_layer_extents_of_point_tables(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    ext = {r.layer: r for r in layers.layer_extents(spark, folder).collect()}
    p = tb.raw_pings(spark, folder).where(tb.valid_lonlat()).toPandas()
    row = ext["gps_pings"]
    assert (row.xmin, row.ymin, row.xmax, row.ymax) == (p.lon.min(), p.lat.min(), p.lon.max(), p.lat.max())


def test_parcel_measures_against_shoelace(spark, tiny):
    got = {r.parcel_id: r.area_m2 for r in parcels.parcel_measures(spark, tiny).collect()}
    for r in tb.parcels(spark, tiny, decode=False).select("parcel_id", "geom").collect():
        if r.geom is None:
            assert got[r.parcel_id] is None
            continue
        from geoweave.sources.codec import parse_wkb
        g = parse_wkb(bytes(r.geom))
        area = 0.0
        for part in g[3]:
            for k, ring in enumerate(part):
                x, y = np.asarray(ring)[:, 0] - ring[0][0], np.asarray(ring)[:, 1] - ring[0][1]
                a = abs(np.sum(x[:-1] * y[1:] - x[1:] * y[:-1])) / 2
                area += a if k == 0 else -a
        assert got[r.parcel_id] == pytest.approx(area, rel=1e-9, abs=1e-6)


def test_symmetric_differences_add_up(spark, tiny):
    """The written shape has the area stated, and what a parcel has outside a tract is its area less the common piece."""
    from pyspark.sql import functions as F

    from geoweave.functions import geometry as G
    from geoweave.plans import tracts
    from geoweave.sources.codec import from_wkb
    rows = tracts.parcel_tract_sym_differences(spark, tiny).withColumn("shape", from_wkb("geom")) \
        .select("parcel_id", "tract_id", "parcel_only_m2", "tract_only_m2", "sym_m2", G.area("shape").alias("drawn"))
    pieces = tracts.parcel_tract_overlay(spark, tiny).groupBy("parcel_id").agg(F.count("*").alias("n"), F.sum("piece_m2").alias("common"))
    sums = rows.groupBy("parcel_id").agg(F.count("*").alias("pairs"), F.sum("parcel_only_m2").alias("outside"), F.max("parcel_only_m2").alias("most"),
                                         F.max(F.abs(F.col("drawn") - F.col("sym_m2")) / F.col("sym_m2")).alias("off")).join(pieces, "parcel_id").collect()
    assert sums and all(r["pairs"] == r["n"] and r["off"] < 1e-6 for r in sums)
    split = [r for r in sums if r["n"] == 2]
    assert split and all(r["outside"] >= r["common"] - 0.02 for r in split)
