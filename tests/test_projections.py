from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geoweave.functions.projections import projection, reproject
from geoweave.layer import crs_of, tag
from geoweave.operators.spatial import transform
from geoweave.sources.codec import from_wkt

PLACES = {"EPSG:32632": (6, 12, -80, 84), "EPSG:32732": (6, 12, -80, 84), "EPSG:25833": (12, 18, 30, 80), "EPSG:26917": (-84, -78, 20, 80),
          "EPSG:3035": (-20, 40, 30, 72), "EPSG:5070": (-125, -66, 24, 50), "EPSG:3857": (-180, 180, -85, 85)}


@pytest.mark.parametrize("crs", sorted(PLACES))
def test_coordinates_come_back(spark, crs):
    west, east, south, north = PLACES[crs]
    df = spark.range(2000).select((west + (east - west) * F.rand(1)).alias("lon"), (south + (north - south) * F.rand(2)).alias("lat"))
    there = projection(crs)
    x, y = there.forward(F.col("lon"), F.col("lat"))
    lon, lat = there.back(F.col("x"), F.col("y"))
    gap = df.withColumns({"x": x, "y": y}).select(F.greatest(F.abs(lon - F.col("lon")), F.abs(lat - F.col("lat"))).alias("gap"))
    # a tenth of a millimetre is about 1e-9 degrees
    assert gap.agg(F.max("gap")).first()[0] < 1e-9


@pytest.mark.parametrize("crs, lon, lat, x, y, within", [
    ("EPSG:32632", 9, 90, 500000, 0.9996 * 10001965.7293127, 1e-4),
    ("EPSG:32617", -79.3871389, 43.6425667, 630084, 4833438, 1),
    ("EPSG:32756", 153, 0, 500000, 10000000, 1e-6),
    ("EPSG:3035", 5, 50, 3962799.45, 2999718.85, 0.01),
    ("EPSG:3035", 10, 52, 4321000, 3210000, 1e-6),
    ("EPSG:5070", -96, 23, 0, 0, 1e-6),
])
def test_known_places(spark, crs, lon, lat, x, y, within):
    got = spark.range(1).select(*projection(crs).forward(F.lit(float(lon)), F.lit(float(lat)))).first()
    assert abs(got[0] - x) <= within and abs(got[1] - y) <= within


@pytest.mark.parametrize("crs, lon, lat", [("EPSG:3035", 20, 60), ("EPSG:3035", -8, 38), ("EPSG:5070", -80, 30), ("EPSG:5070", -120, 48)])
def test_equal_area_keeps_areas(spark, crs, lon, lat):
    from geoweave.functions import geodesic
    from geoweave.functions import geometry as G
    h = 0.005
    square = f"POLYGON (({lon} {lat}, {lon + h} {lat}, {lon + h} {lat + h}, {lon} {lat + h}, {lon} {lat}))"
    a = spark.createDataFrame([(square,)], "wkt string").select(from_wkt("wkt").alias("g")) \
        .select(G.area(reproject("g", "EPSG:4326", crs)).alias("planar"), geodesic.size("g")["area"].alias("true")).first()
    assert abs(a["planar"] / a["true"] - 1) < 1e-6


def test_layers_change_between_planar_systems(spark):
    layer = spark.createDataFrame([("LINESTRING Z (1000000 6000000 7, 1000100 6000200 8)",), (None,)], "wkt string").select(from_wkt("wkt").alias("geom"))
    there = transform(tag(layer, "geom", "EPSG:3857"), "EPSG:32632")
    back = transform(there, "EPSG:3857")
    assert crs_of(there, "geom") == "EPSG:32632"
    rows = back.select(F.col("geom")["parts"][0][0].alias("line")).collect()
    assert rows[1]["line"] is None and abs(rows[0]["line"][1]["x"] - 1000100) < 1e-3 and rows[0]["line"][1]["z"] == 8
    with pytest.raises(ValueError, match="no projection"):
        transform(there, "EPSG:9999")
