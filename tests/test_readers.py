"""Round trips through the layer readers and writers, on small files the tests make."""

from __future__ import annotations

import os
import sqlite3
import struct
import tempfile

import pytest

from geoweave.functions import geometry as G
from geoweave.plans import layers
from geoweave.plans import tables as tb
from geoweave.sources import readers
from geoweave.sources.codec import _wkb_bytes, as_wkt, parse_wkt


def _areas(df, key):
    return {r[key]: r.a for r in df.select(key, G.area("geom").alias("a")).collect()}


def test_geojson_lines_round_trip(spark, tiny):
    p = tb.parcels(spark, tiny)
    path = os.path.join(tempfile.mkdtemp(prefix="gj-"), "parcels")
    layers.write_geojson_lines(p, path, "geom", ["parcel_id", "land_use", "assessed_value"], "EPSG:3857")
    back = readers.read_geojson(spark, path, crs="EPSG:3857")
    assert back.count() == p.count()
    want = _areas(p, "parcel_id")
    got = _areas(back, "parcel_id")
    assert set(got) == set(want)
    for k, v in want.items():
        assert (got[k] is None) == (v is None) and (v is None or got[k] == pytest.approx(v, rel=1e-12))


def _gp_blob(wkt):
    # a GeoPackage geometry blob: magic, version, flags (little endian, no envelope), srs id, then WKB
    return b"GP" + bytes([0, 1]) + struct.pack("<i", 3857) + _wkb_bytes(parse_wkt(wkt))


def test_geopackage_reader(spark):
    # a made-up GeoPackage with the tables the format requires and one feature table
    path = os.path.join(tempfile.mkdtemp(prefix="gpkg-"), "made_up.gpkg")
    con = sqlite3.connect(path)
    con.executescript("""
        CREATE TABLE gpkg_spatial_ref_sys (srs_name TEXT, srs_id INTEGER PRIMARY KEY, organization TEXT,
            organization_coordsys_id INTEGER, definition TEXT, description TEXT);
        CREATE TABLE gpkg_contents (table_name TEXT PRIMARY KEY, data_type TEXT, identifier TEXT);
        CREATE TABLE gpkg_geometry_columns (table_name TEXT, column_name TEXT, geometry_type_name TEXT,
            srs_id INTEGER, z INTEGER, m INTEGER);
        CREATE TABLE plots (fid INTEGER PRIMARY KEY, name TEXT, value REAL, geom BLOB);
        INSERT INTO gpkg_spatial_ref_sys VALUES ('WGS 84 / Pseudo-Mercator', 3857, 'EPSG', 3857, '', '');
        INSERT INTO gpkg_contents VALUES ('plots', 'features', 'plots');
        INSERT INTO gpkg_geometry_columns VALUES ('plots', 'geom', 'POLYGON', 3857, 0, 0);
    """)
    shapes = {1: "POLYGON ((0 0, 2 0, 2 2, 0 2, 0 0))", 2: "POLYGON ((5 5, 6 5, 6 7, 5 5))", 3: None}
    for fid, w in shapes.items():
        con.execute("INSERT INTO plots VALUES (?, ?, ?, ?)", (fid, f"p{fid}", fid * 1.5, _gp_blob(w) if w else None))
    con.commit()
    con.close()
    df = readers.read_geopackage(spark, path, rows_per_partition=2)
    assert df.rdd.getNumPartitions() == 2
    got = {r.fid: (r.name, r.value, r.a) for r in df.select("fid", "name", "value", G.area("geom").alias("a")).collect()}
    assert got == {1: ("p1", 1.5, 4.0), 2: ("p2", 3.0, 1.0), 3: ("p3", 4.5, None)}
    assert readers.gpkg_crs(path) == "EPSG:3857"


def _write_shapefile(base, polys, names):
    """A made-up polygon shapefile (.shp and .dbf) written from rings in clockwise order."""
    recs = []
    for k, ring in enumerate(polys, 1):
        pts = b"".join(struct.pack("<2d", x, y) for x, y in ring)
        xs, ys = [p[0] for p in ring], [p[1] for p in ring]
        body = struct.pack("<i4d2i", 5, min(xs), min(ys), max(xs), max(ys), 1, len(ring)) + struct.pack("<i", 0) + pts
        recs.append(struct.pack(">2i", k, len(body) // 2) + body)
    data = b"".join(recs)
    header = struct.pack(">7i", 9994, 0, 0, 0, 0, 0, (100 + len(data)) // 2) + struct.pack("<2i", 1000, 5) \
        + struct.pack("<8d", 0, 0, 10, 10, 0, 0, 0, 0)
    with open(base + ".shp", "wb") as fh:
        fh.write(header + data)
    fields = struct.pack("<11sc4xBB14x", b"NAME", b"C", 10, 0)
    dbf = struct.pack("<BBBBIHH20x", 3, 26, 1, 8, len(names), 32 + 32 + 1, 11) + fields + b"\r"
    dbf += b"".join(b" " + n.encode().ljust(10) for n in names) + b"\x1a"
    with open(base + ".dbf", "wb") as fh:
        fh.write(dbf)


def test_shapefile_reader(spark):
    folder = tempfile.mkdtemp(prefix="shp-")
    _write_shapefile(os.path.join(folder, "made_up"), [[(0, 0), (0, 3), (3, 3), (3, 0), (0, 0)],
                                                       [(5, 5), (5, 6), (6, 6), (5, 5)]], ["first", "second"])
    df = readers.read_shapefile(spark, folder, crs="EPSG:3857")
    got = {r.NAME: r.a for r in df.select("NAME", G.area("geom").alias("a")).collect()}
    assert got == {"first": 9.0, "second": 0.5}
    assert df.select(as_wkt("geom")).first()[0].startswith("POLYGON")


def test_catalog_tables_keep_the_crs(spark, tiny):
    name = "areas_catalog_test"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    readers.write_table(tb.areas(spark, tiny).select("area_id", "geom"), name)
    back = readers.read_table(spark, name)
    from geoweave.layer import crs_of
    assert crs_of(back) == "EPSG:4326"
    assert _areas(back, "area_id") == pytest.approx(_areas(tb.areas(spark, tiny), "area_id"))
    spark.sql(f"DROP TABLE {name}")


def test_sql_functions(spark):
    from geoweave.functions import sql
    names = sql.register(spark)
    assert "gw_area" in names
    r = spark.sql("SELECT gw_area(g) AS a, gw_is_valid(g) AS v, gw_xmax(g) AS x, gw_as_wkt(gw_make_valid(b)) AS w "
                  "FROM (SELECT gw_geom_from_wkt('POLYGON ((0 0, 4 0, 4 3, 0 3, 0 0))') AS g, "
                  "gw_geom_from_wkt('POLYGON ((0 0, 2 2, 2 0, 0 2, 0 0))') AS b)").first()
    assert (r.a, r.v, r.x) == (12.0, True, 4.0) and r.w.startswith("MULTIPOLYGON")


def test_geojson_keeps_properties_of_later_features(spark, tmp_path):
    import json
    rows = [{"type": "Feature", "properties": {"a": k} | ({"late": "x"} if k == 300 else {}), "geometry": {"type": "Point", "coordinates": [k, 1]}} for k in range(301)]
    (tmp_path / "f.json").write_text("\n".join(map(json.dumps, rows)))
    out = readers.read_geojson(spark, str(tmp_path / "f.json"))
    assert out.where("late = 'x'").count() == 1 and out.count() == 301


def test_one_large_feature_collection_is_read_by_many_tasks(spark, tmp_path):
    import json
    rows = [{"type": "Feature", "properties": {"n": k, "t": "a, b },"}, "geometry": {"type": "Point", "coordinates": [k, 1]}} for k in range(2000)]
    body = ",\n".join(map(json.dumps, rows))
    (tmp_path / "f.geojson").write_text('{\n"type": "FeatureCollection",\n"name": "parcels",\n"features": [\n' + body + "\n]\n}\n")
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for k in before:
            spark.conf.set(k, "20000")
        out = readers.read_geojson(spark, str(tmp_path / "f.geojson"))
        assert out.columns == ["n", "t", "geom"] and out.rdd.getNumPartitions() > 4
        got = out.selectExpr("n", "t", "geom.parts[0][0][0].x AS x").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(r.n for r in got) == list(range(2000)) and all(r.x == r.n and r.t == "a, b }," for r in got)
