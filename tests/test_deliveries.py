"""Written layers, posts along roads and distances from points to lines."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoweave.functions import geodesic
from geoweave.functions.projections import projection
from geoweave.operators.near_lines import points_near_lines
from geoweave.plans import layers, packages, roads, sites
from geoweave.plans import tables as tb
from geoweave.session import scratch_dir
from geoweave.sources.codec import from_wkt
from geoweave.sources.geoparquet import geo_metadata


def test_posts_stand_left_of_the_line(spark):
    lines = [
        (1, "LINESTRING M (0 0 500, 1000 0 1500, 1000 1000 2000)"),  # km 1 halfway along the first edge, km 2 at the end
        (2, "LINESTRING M (0 0 0, 100 0 1000, 100 0 1000, 100 100 1999)"),  # km 1 at a bend with a repeated vertex
        (3, "MULTILINESTRING M ((0 0 1900, 0 200 2100), (50 0 1900, 50 200 2100))"),  # km 2 twice: the first counts
        (4, "LINESTRING M (0 0 100, 10 0 900)"),
        (5, "LINESTRING M (0 0 3000, 0 -100 2000)"),  # falling chainage
    ]
    df = spark.createDataFrame(lines, "road_id long, wkt string").withColumn("geom", from_wkt("wkt"))
    got = {(r["road_id"], r["km"]): (round(r["x"], 6), round(r["y"], 6)) for r in roads.kilometre_posts(df).collect()}
    assert got == {(1, 1): (500, 5), (1, 2): (995, 1000), (2, 0): (0, 5), (2, 1): (95, 0), (3, 2): (-5, 100), (5, 3): (5, 0), (5, 2): (5, -100)}


def test_points_near_lines_match_dense_samples(spark):
    r = np.random.default_rng(6)
    start = r.uniform((-4000, 5990000), (4000, 6010000), (60, 2))
    ways = np.cumsum(np.concatenate([start[:, None], r.uniform(-1500, 1500, (60, 3, 2))], axis=1), axis=1)
    edge = 20037508.342789244
    # a third of the lines lie just on either side of 180 degrees
    ways[:20, :, 0] += np.where(start[:20, :1] < 0, edge - 4500, 4500 - edge)
    ways[:20, :, 0] = np.where(start[:20, :1] < 0, ways[:20, :, 0].clip(0, edge), ways[:20, :, 0].clip(-edge, 0))
    lines = [(i, "LINESTRING (" + ", ".join(f"{x:.3f} {y:.3f}" for x, y in w) + ")") for i, w in enumerate(ways.tolist())] + [(99, None), (98, "LINESTRING EMPTY")]
    inverse = 180 / edge
    points = [(i, float(x), float(y)) for i, (x, y) in enumerate(zip(np.concatenate([r.uniform(-0.04, 0.04, 60), r.uniform(179.97, 180, 20), r.uniform(-180, -179.97, 20)]), r.uniform(47.35, 47.45, 100)))]
    points += [(200, None, 47.0), (201, 0.0, None)]
    got = {(x["p"], x["l"]): x["distance_m"] for x in points_near_lines(
        spark.createDataFrame(points, "p int, lon double, lat double"), spark.createDataFrame(lines, "l int, wkt string").withColumn("geom", from_wkt("wkt")), 200.0, "p", "l").collect()}
    want = {}
    for i, w in enumerate(np.round(ways, 3)):
        for a, b in zip(w, w[1:]):
            for p, x, y in points[:100]:
                low, high = 0.0, 1.0
                for _ in range(3):
                    # look closer and closer around the nearest of 101 places on the edge
                    t = np.linspace(low, high, 101)[:, None]
                    at = a + t * (b - a)
                    lon, lat = at[:, 0] * inverse, np.degrees(2 * np.arctan(np.exp(at[:, 1] / 6378137.0)) - np.pi / 2)
                    rough = np.hypot((lon - x + 180) % 360 - 180, (lat - y) * 1.476)
                    k = int(rough.argmin())
                    low, high = t[max(k - 2, 0), 0], t[min(k + 2, 100), 0]
                if rough[k] < 0.005:
                    d = geodesic.lengths(np.full(101, x), np.full(101, y), lon, lat).min()
                    if d <= 200:
                        want[p, i] = min(d, want.get((p, i), d))
    assert got.keys() == want.keys() and len(want) > 10
    assert max(abs(got[k] - want[k]) for k in want) < 1e-3


def test_posts_have_utm_coordinates(spark, tiny):
    rows = roads.road_kilometre_posts(spark, tiny)
    lon, lat = projection("EPSG:3857").back(F.col("x"), F.col("y"))
    x, y = projection("EPSG:32632").forward(lon, lat)
    gap = rows.where("utm_zone = 32").select(F.hypot(x - F.col("easting"), y - F.col("northing")).alias("gap"))
    assert gap.count() > 0 and gap.agg(F.max("gap")).first()[0] < 1e-4


def test_packages_hold_every_feature_of_a_region(spark, tiny):
    base = scratch_dir(spark, "packages")
    got = {(x["region_name"], x["layer"]): x for x in packages.region_packages(spark, tiny, base).collect()}
    regions = {x[0] for x in tb.areas(spark, tiny).select("region_name").distinct().collect()}
    assert len(got) == 3 * len(regions)
    placed = sites.areas_containing_sites(spark, tiny)
    assert sum(got[k, "service_sites"]["n_features"] for k in regions) >= placed.select("site_id").distinct().count() > 0
    one = spark.read.parquet(f"{base}/land_parcels").where("bbox IS NULL").count()
    assert one == 0 and geo_metadata(spark, f"{base}/land_parcels")["columns"]["geom"]["crs"]["id"]["code"] == 3857


def test_outlines_list_parcels_of_several_parts(spark, tiny, tmp_path):
    import os

    import pyarrow.parquet as pq

    from geoweave.plans import parcels
    from geoweave.sources.codec import parse_wkb
    got = {r.parcel_id: r.n_holes for r in parcels.outline_parcels(spark, tiny, str(tmp_path / "rejects")).collect()}
    shapes = {r["parcel_id"]: parse_wkb(r["geom"]) for r in pq.read_table(os.path.join(tiny, "land_parcels.parquet")).to_pylist()}
    assert got == {k: len(g[3][0]) - 1 for k, g in shapes.items() if g and g[3] and g[0] == 3}
    rejects = {r.parcel_id: r.reason for r in spark.read.parquet(str(tmp_path / "rejects")).collect()}
    assert rejects == {k: "multipolygon" for k, g in shapes.items() if g and g[3] and g[0] == 6} and rejects
