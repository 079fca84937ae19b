"""Layer readers beyond GeoParquet: GeoJSON, delimited text, GeoPackage and Shapefile, and
catalog tables and views.

GeoJSON and delimited text are read by Spark's own JSON and CSV sources
(split across tasks for line-delimited files); the geometry member or column
is decoded on executors. GeoPackage and Shapefile are binary formats with no
Spark reader, so a Python data source reads them: it plans one partition per
file (a GeoPackage per table and rowid range), and every task opens only its
own file.
"""

from __future__ import annotations

import json
import os
import struct

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from geoweave.layer import GEOMETRY, crs_of, normalize_crs, tag
from geoweave.sources.codec import _Builder

# ---------------------------------------------------------------- GeoJSON


def _geojson_shape(obj: dict | None):
    """A GeoJSON geometry object as the decoded-shape tuple (kind, has_z, has_m, parts)."""
    import numpy as np
    if obj is None:
        return None
    kinds = {"Point": 1, "LineString": 2, "Polygon": 3, "MultiPoint": 4, "MultiLineString": 5, "MultiPolygon": 6}
    kind = kinds.get(obj.get("type"))
    if kind is None:
        return None
    c = obj.get("coordinates") or []

    def arr(seq):
        a = np.full((len(seq), 4), np.nan)
        for i, v in enumerate(seq):
            a[i, :min(len(v), 3)] = v[:3]
        return a

    has_z = False
    if kind == 1:
        parts = [[arr([c])]] if c else []
    elif kind == 2:
        parts = [[arr(c)]] if c else []
    elif kind == 3:
        parts = [[arr(r) for r in c]] if c else []
    elif kind == 4:
        parts = [[arr([p])] for p in c]
    elif kind == 5:
        parts = [[arr(ln)] for ln in c]
    else:
        parts = [[arr(r) for r in poly] for poly in c]
    for part in parts:
        for r in part:
            if len(r) and not np.isnan(r[:, 2]).all():
                has_z = True
    return (kind, has_z, False, parts)


@F.arrow_udf(GEOMETRY)
def _geojson_udf(col: pa.Array) -> pa.Array:
    b = _Builder()
    for v in col.to_pylist():
        try:
            b.add(_geojson_shape(json.loads(v)) if v else None)
        except (ValueError, TypeError, IndexError):
            b.add(None)
    return b.finish()


def from_geojson(col) -> F.Column:
    """GeoJSON geometry text to the geometry struct (NULL for null or unreadable text)."""
    return _geojson_udf(F.col(col) if isinstance(col, str) else col)


def read_geojson(spark: SparkSession, path: str, crs: str | None = "EPSG:4326", line_delimited: bool = True) -> DataFrame:
    """Features of GeoJSON files as rows: properties as columns, geometry as ``geom``.

    With one feature to a line, alone or inside a FeatureCollection, one
    large file is read by many tasks. Otherwise (``line_delimited=False``) each
    FeatureCollection file is read whole by one task. The columns are the
    properties of all features together, as any of them may have one that the
    others lack.
    """
    if line_delimited:
        feature = F.regexp_replace("value", r"^\s+|\s*,?\s*$", "")
        feats = spark.read.text(path).select(feature.alias("f")).where(F.get_json_object("f", "$.type") == "Feature")
        found = spark.read.json(path).schema  # lines that open or close a collection add no properties
        schema = found["properties"].dataType if "properties" in found.names else T.StructType()
        schema = schema if isinstance(schema, T.StructType) else T.StructType()
    else:
        raw = spark.read.option("wholetext", True).text(path)
        feats = raw.select(F.explode(F.from_json(F.get_json_object("value", "$.features"),
                                                 "array<string>")).alias("f"))
        schema = spark.read.json(feats.select(F.get_json_object("f", "$.properties").alias("p"))
                                 .where(F.col("p").isNotNull()).rdd.map(lambda r: r["p"])).schema
    props_json = F.get_json_object("f", "$.properties")
    geom = from_geojson(F.get_json_object("f", "$.geometry"))
    if not schema.fields:
        out = feats.select(geom.alias("geom"))
    else:
        out = feats.select(F.from_json(props_json, schema).alias("_p"), geom.alias("geom")).select("_p.*", "geom")
    return tag(out, "geom", crs)


# ---------------------------------------------------------------- delimited text

def read_csv_layer(spark: SparkSession, path: str, *, wkt: str | None = None, coords: tuple[str, str] | None = None,
                   crs: str | None = None, keep_source: bool = False, **options) -> DataFrame:
    """Delimited text with a header as a layer, geometry from a WKT column or two coordinate columns.

    A column is geometry only when named here; without ``wkt`` or ``coords``
    the result is a plain table. Coordinates default to EPSG:4326.
    """
    df = spark.read.option("header", True).options(**options).csv(path)
    if wkt:
        df = df.withColumn("geom", _from_wkt_text(F.col(wkt)))
        if not keep_source:
            df = df.drop(wkt)
        return tag(df, "geom", crs)
    if coords:
        from geoweave.layer import point
        x, y = coords
        df = df.withColumn("geom", point(F.col(x).cast("double"), F.col(y).cast("double")))
        if not keep_source:
            df = df.drop(x, y)
        return tag(df, "geom", crs or "EPSG:4326")
    return df


def _from_wkt_text(c):
    from geoweave.sources.codec import from_wkt
    return from_wkt(c)


# ---------------------------------------------------------------- GeoPackage and Shapefile

def _gpkg_wkb(blob: bytes | None):
    """WKB inside a GeoPackage geometry blob (header, envelope, then standard WKB)."""
    if not blob or blob[:2] != b"GP":
        return None
    flags = blob[3]
    env = (flags >> 1) & 0x07
    size = {0: 0, 1: 32, 2: 48, 3: 48, 4: 64}.get(env, 0)
    if flags & 0x10:  # empty geometry flag
        return None
    return bytes(blob[8 + size:])


class _FilePartition(InputPartition):
    def __init__(self, path: str, table: str | None = None, lo: int | None = None, hi: int | None = None):
        self.path, self.table, self.lo, self.hi = path, table, lo, hi


def _files(path: str, suffix: str) -> list[str]:
    if os.path.isdir(path):
        return sorted(os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs if f.lower().endswith(suffix))
    return [path]


class _GpkgReader(DataSourceReader):
    def __init__(self, options, schema):
        self.options, self.schema = options, schema

    def partitions(self):
        import sqlite3
        out = []
        rows_per = int(self.options.get("rows_per_partition", 100_000))
        for f in _files(self.options["path"], ".gpkg"):
            con = sqlite3.connect(f"file:{f}?mode=ro", uri=True)
            table = self.options.get("layer") or con.execute(
                "SELECT table_name FROM gpkg_contents WHERE data_type = 'features' ORDER BY table_name").fetchone()[0]
            lo, hi = con.execute(f'SELECT min(rowid), max(rowid) FROM "{table}"').fetchone()
            con.close()
            if lo is None:
                continue
            for start in range(lo, hi + 1, rows_per):
                out.append(_FilePartition(f, table, start, min(start + rows_per - 1, hi)))
        return out or [_FilePartition("", None)]

    def read(self, partition):
        import sqlite3
        if not partition.path:
            return iter(())
        con = sqlite3.connect(f"file:{partition.path}?mode=ro", uri=True)
        geom_col = con.execute("SELECT column_name FROM gpkg_geometry_columns WHERE table_name = ?",
                               (partition.table,)).fetchone()[0]
        names = [f.name for f in self.schema.fields if f.name != "geom"]
        cols = ", ".join(f'"{n}"' for n in names + [geom_col])
        cur = con.execute(f'SELECT {cols} FROM "{partition.table}" WHERE rowid BETWEEN ? AND ? ORDER BY rowid',
                          (partition.lo, partition.hi))
        for row in cur:
            *vals, blob = row
            yield (*vals, _gpkg_wkb(blob))
        con.close()


class GeoPackageSource(DataSource):
    """``spark.read.format("gpkg")``: one feature table of GeoPackage files, geometry as WKB ``geom``."""

    @classmethod
    def name(cls):
        return "gpkg"

    def schema(self):
        import sqlite3
        f = _files(self.options["path"], ".gpkg")[0]
        con = sqlite3.connect(f"file:{f}?mode=ro", uri=True)
        table = self.options.get("layer") or con.execute(
            "SELECT table_name FROM gpkg_contents WHERE data_type = 'features' ORDER BY table_name").fetchone()[0]
        geom_col = con.execute("SELECT column_name FROM gpkg_geometry_columns WHERE table_name = ?", (table,)).fetchone()[0]
        fields = []
        for _, name, typ, *_ in con.execute(f'PRAGMA table_info("{table}")'):
            if name == geom_col:
                continue
            t = typ.upper()
            dt = ("bigint" if "INT" in t else "double" if any(k in t for k in ("REAL", "DOUB", "FLOAT"))
                  else "boolean" if "BOOL" in t else "string")
            fields.append(f"`{name}` {dt}")
        con.close()
        return ", ".join(fields + ["geom binary"])

    def reader(self, schema):
        return _GpkgReader(self.options, schema)


def gpkg_crs(path: str, layer: str | None = None) -> str | None:
    """AUTHORITY:CODE of a GeoPackage feature table's spatial reference system."""
    import sqlite3
    con = sqlite3.connect(f"file:{_files(path, '.gpkg')[0]}?mode=ro", uri=True)
    q = ("SELECT s.organization, s.organization_coordsys_id FROM gpkg_geometry_columns g JOIN gpkg_spatial_ref_sys s "
         "ON g.srs_id = s.srs_id" + (" WHERE g.table_name = ?" if layer else " ORDER BY g.table_name"))
    row = con.execute(q, (layer,) if layer else ()).fetchone()
    con.close()
    return normalize_crs(f"{row[0]}:{row[1]}") if row and row[0] else None


def read_geopackage(spark: SparkSession, path: str, layer: str | None = None, crs: str | None = None,
                    rows_per_partition: int = 100_000) -> DataFrame:
    """A GeoPackage feature table (the first by name unless ``layer``), split by rowid range.

    Files are opened read-only by each task; on a cluster they must sit on a
    mount every executor sees.
    """
    from geoweave.sources.codec import from_wkb
    spark.dataSource.register(GeoPackageSource)
    r = spark.read.format("gpkg").option("path", path).option("rows_per_partition", rows_per_partition)
    if layer:
        r = r.option("layer", layer)
    df = r.load()
    return tag(df.withColumn("geom", from_wkb("geom")), "geom", crs or gpkg_crs(path, layer))


def _shp_records(shp: bytes):
    """(offset, length) of every record of a .shp file from its header and records."""
    pos, n = 100, len(shp)
    while pos + 8 <= n:
        length = struct.unpack(">i", shp[pos + 4:pos + 8])[0] * 2
        yield pos + 8, length
        pos += 8 + length


def _shp_shape(buf: bytes):
    """One .shp record (points, polylines, polygons, multipoints; Z and M variants) as a shape tuple."""
    import numpy as np
    t = struct.unpack("<i", buf[:4])[0]
    if t == 0:
        return None
    base = t % 10
    has_z, has_m = t in (11, 13, 15, 18), t in (21, 23, 25, 28, 11, 13, 15, 18)
    if base == 1:
        x, y = struct.unpack("<2d", buf[4:20])
        return (1, False, False, [[np.array([[x, y, np.nan, np.nan]])]])
    if base == 8:
        n = struct.unpack("<i", buf[36:40])[0]
        xy = np.frombuffer(buf, "<f8", 2 * n, 40).reshape(n, 2)
        return (4, False, False, [[np.array([[x, y, np.nan, np.nan]])] for x, y in xy])
    nparts, npts = struct.unpack("<2i", buf[36:44])
    starts = list(np.frombuffer(buf, "<i4", nparts, 44)) + [npts]
    off = 44 + 4 * nparts
    xy = np.frombuffer(buf, "<f8", 2 * npts, off).reshape(npts, 2)
    off += 16 * npts
    z = m = None
    if has_z:
        z = np.frombuffer(buf, "<f8", npts, off + 16)
        off += 16 + 8 * npts
    if has_m and off + 16 + 8 * npts <= len(buf):
        m = np.frombuffer(buf, "<f8", npts, off + 16)
    full = np.full((npts, 4), np.nan)
    full[:, :2] = xy
    if z is not None:
        full[:, 2] = z
    if m is not None:
        full[:, 3] = np.where(m < -1e38, np.nan, m)
    rings = [full[a:b] for a, b in zip(starts[:-1], starts[1:])]
    if base == 3:
        return (5 if len(rings) > 1 else 2, has_z, m is not None, [[r] for r in rings])
    # polygons: clockwise rings are shells, counter-clockwise ones holes of the shell before them
    polys = []
    for r in rings:
        area = np.sum(r[:-1, 0] * r[1:, 1] - r[1:, 0] * r[:-1, 1])
        if area <= 0 or not polys:
            polys.append([r])
        else:
            polys[-1].append(r)
    return (6 if len(polys) > 1 else 3, has_z, m is not None, polys)


def _dbf_rows(dbf: bytes, encoding: str):
    n, header_len, rec_len = struct.unpack("<IHH", dbf[4:12])
    fields, pos = [], 32
    while dbf[pos] != 0x0D:
        name = dbf[pos:pos + 11].split(b"\x00")[0].decode("ascii", "replace")
        ftype, flen, fdec = chr(dbf[pos + 11]), dbf[pos + 16], dbf[pos + 17]
        fields.append((name, ftype, flen, fdec))
        pos += 32
    out = []
    for k in range(n):
        rec = dbf[header_len + k * rec_len: header_len + (k + 1) * rec_len]
        vals, off = [], 1
        for name, ftype, flen, fdec in fields:
            raw = rec[off:off + flen].decode(encoding, "replace").strip()
            off += flen
            if ftype in "NF":
                vals.append(None if not raw or raw.startswith("*") else (float(raw) if fdec or "." in raw else int(raw)))
            elif ftype == "L":
                vals.append(None if raw in ("", "?") else raw.upper() in ("T", "Y"))
            else:
                vals.append(raw or None)
        out.append(vals)
    return fields, out


class _ShpReader(DataSourceReader):
    def __init__(self, options, schema):
        self.options, self.schema = options, schema

    def partitions(self):
        return [_FilePartition(f) for f in _files(self.options["path"], ".shp")]

    def read(self, partition):
        from geoweave.sources.codec import _wkb_bytes
        base = partition.path[:-4]
        with open(partition.path, "rb") as fh:
            shp = fh.read()
        dbf_path = next((base + e for e in (".dbf", ".DBF") if os.path.exists(base + e)), None)
        rows = []
        if dbf_path:
            with open(dbf_path, "rb") as fh:
                _, rows = _dbf_rows(fh.read(), self.options.get("encoding", "utf-8"))
        for k, (off, length) in enumerate(_shp_records(shp)):
            g = _shp_shape(shp[off:off + length])
            attrs = rows[k] if k < len(rows) else [None] * (len(self.schema.fields) - 1)
            yield (*attrs, None if g is None else _wkb_bytes(g))


class ShapefileSource(DataSource):
    """``spark.read.format("shapefile")``: .shp shapes with their .dbf attributes, geometry as WKB ``geom``."""

    @classmethod
    def name(cls):
        return "shapefile"

    def schema(self):
        first = _files(self.options["path"], ".shp")[0][:-4]
        dbf_path = next((first + e for e in (".dbf", ".DBF") if os.path.exists(first + e)), None)
        fields = []
        if dbf_path:
            with open(dbf_path, "rb") as fh:
                defs, _ = _dbf_rows(fh.read(), self.options.get("encoding", "utf-8"))
            for name, ftype, flen, fdec in defs:
                dt = ("double" if ftype == "F" or (ftype == "N" and fdec) else "bigint" if ftype == "N"
                      else "boolean" if ftype == "L" else "string")
                fields.append(f"`{name}` {dt}")
        return ", ".join(fields + ["geom binary"])

    def reader(self, schema):
        return _ShpReader(self.options, schema)


def read_shapefile(spark: SparkSession, path: str, crs: str | None = None, encoding: str = "utf-8") -> DataFrame:
    """Shapefiles (one file or a folder of them) with attributes decoded in ``encoding``; one task per file."""
    from geoweave.sources.codec import from_wkb
    spark.dataSource.register(ShapefileSource)
    df = spark.read.format("shapefile").option("path", path).option("encoding", encoding).load()
    return tag(df.withColumn("geom", from_wkb("geom")), "geom", crs)


# ---------------------------------------------------------------- catalog

def register_layer(df: DataFrame, name: str, replace: bool = True) -> None:
    """Expose a layer to SQL as a temporary view; the CRS travels in the column metadata."""
    (df.createOrReplaceTempView if replace else df.createTempView)(name)


def write_table(df: DataFrame, name: str, overwrite: bool = False) -> None:
    """Save a layer as a catalog table (geometry as WKB, CRS kept in the table's properties)."""
    from geoweave.sources.codec import encode_wkb
    geom = next((f.name for f in df.schema.fields if (f.metadata or {}).get("spatial")), None)
    out = encode_wkb(df, geom) if geom and isinstance(df.schema[geom].dataType, T.StructType) else df
    out.write.mode("overwrite" if overwrite else "errorifexists").saveAsTable(name)
    if geom:
        crs = crs_of(df, geom) or ""
        df.sparkSession.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('geoweave.geom' = '{geom}', 'geoweave.crs' = '{crs}')")


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table written by ``write_table`` as a layer with its CRS."""
    from geoweave.sources.codec import from_wkb
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    df = spark.table(name)
    geom = props.get("geoweave.geom")
    if not geom:
        return df
    return tag(df.withColumn(geom, from_wkb(geom)), geom, props.get("geoweave.crs") or None)


__all__ = ["read_geojson", "from_geojson", "read_csv_layer", "read_geopackage", "read_shapefile", "register_layer",
           "write_table", "read_table"]
