"""GeoParquet scans, CRS discovery and dataset inventory.

The Parquet scan itself is Spark's (predicate pushdown, column pruning and
partition discovery included). The ``geo`` key of the Parquet footer names
the geometry column and its CRS; footers are read on executors, one task per
file, so listing a folder of many files does not funnel through the driver.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.layer import normalize_crs, tag
from geoweave.sources.codec import from_wkb

_FOOTER_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("geo", T.StringType()),
    T.StructField("n_rows", T.LongType()),
])


def _read_footers(batches):
    from urllib.parse import quote

    import pyarrow.parquet as pq
    from pyarrow import fs as pafs
    for b in batches:
        paths, geos, rows = [], [], []
        for p in b.column("path").to_pylist():
            # Spark's paths are URIs whose letters beyond ASCII are not escaped
            filesystem, inner = pafs.FileSystem.from_uri(quote(p, safe="%/:@=+,;&$!*'()?#[]")) if "://" in p else (None, p)
            md = pq.read_metadata(inner, filesystem=filesystem) if filesystem else pq.read_metadata(inner)
            kv = md.metadata or {}
            geo = kv.get(b"geo")
            paths.append(p)
            geos.append(geo.decode() if geo else None)
            rows.append(md.num_rows)
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(geos, pa.string()),
                                          pa.array(rows, pa.int64())], schema=pa.schema(
            [("path", pa.string()), ("geo", pa.string()), ("n_rows", pa.int64())]))


def footers(spark: SparkSession, path: str) -> DataFrame:
    """One row per Parquet file under ``path``: its ``geo`` metadata JSON and row count."""
    files = spark.read.parquet(path).inputFiles()
    n = max(1, min(len(files), spark.sparkContext.defaultParallelism * 4))
    return (spark.createDataFrame([(f,) for f in files], "path string").repartition(n)
            .mapInArrow(_read_footers, _FOOTER_SCHEMA))


def crs_from_geo(geo: dict, column: str) -> str | None:
    """AUTHORITY:CODE from a GeoParquet column entry; a missing crs means OGC:CRS84."""
    col = (geo.get("columns") or {}).get(column) or {}
    if "crs" not in col:
        return "EPSG:4326"
    crs = col["crs"]
    if crs is None:
        return None
    if isinstance(crs, str):
        return normalize_crs(crs)
    ident = crs.get("id") or {}
    if ident:
        return normalize_crs(f"{ident.get('authority')}:{ident.get('code')}")
    return normalize_crs(crs.get("name"))


_GEO_CACHE: dict[tuple, dict] = {}


def geo_metadata(spark: SparkSession, path: str) -> dict:
    """The ``geo`` metadata of the first file of a dataset (the files of one dataset agree).

    Remembered per set of input files, so reading the same layer again in a
    session does not run another footer job.
    """
    key = (path, tuple(sorted(spark.read.parquet(path).inputFiles())))
    if key not in _GEO_CACHE:
        first = footers(spark, path).where(F.col("geo").isNotNull()).select("geo").limit(1).collect()
        _GEO_CACHE[key] = json.loads(first[0]["geo"]) if first else {}
    return _GEO_CACHE[key]


def read_geoparquet(spark: SparkSession, path: str, geom_col: str | None = None,
                    crs: str | None = None, decode: bool = True, prepare=None) -> DataFrame:
    """Scan a GeoParquet file or folder as a layer.

    The geometry column is ``geom_col`` or the file's primary column; the CRS
    is ``crs`` or the file's. With ``decode`` the WKB becomes the geometry
    struct in place; otherwise the raw WKB stays (cheaper when the job only
    needs attributes). ``prepare`` may reshape the scan before decoding.
    """
    df = spark.read.parquet(path)
    if prepare is not None:
        df = prepare(df)
    if geom_col is None or crs is None:
        geo = geo_metadata(spark, path)
        geom_col = geom_col or geo.get("primary_column") or _guess_geom(df)
        crs = crs or crs_from_geo(geo, geom_col)
    if geom_col is None:
        return df
    if decode:
        df = df.withColumn(geom_col, from_wkb(geom_col))
    return tag(df, geom_col, crs)


def _guess_geom(df: DataFrame) -> str | None:
    for name in ("geom", "geometry", "wkb_geometry"):
        if name in df.columns:
            return name
    for f in df.schema.fields:
        if isinstance(f.dataType, T.BinaryType):
            return f.name
    return None


def inventory(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Per layer: primary geometry column, CRS, declared kinds and total row count."""
    out = None
    for layer, path in paths.items():
        f = footers(spark, path).withColumn("layer", F.lit(layer))
        out = f if out is None else out.unionByName(f)
    agg = out.groupBy("layer").agg(F.sum("n_rows").alias("n_rows"),
                                   F.first("geo", ignorenulls=True).alias("geo"))
    schema = ("struct<primary_column:string, columns:map<string, struct<encoding:string, "
              "geometry_types:array<string>, crs:struct<id:struct<authority:string, code:string>>>>>")
    g = F.from_json("geo", schema)
    entry = g["columns"][g["primary_column"]]
    ident = entry["crs"]["id"]
    crs = F.when(ident.isNotNull(), F.concat_ws(":", ident["authority"], ident["code"])) \
        .when(entry["crs"].isNull(), F.lit("EPSG:4326"))
    return agg.select("layer", g["primary_column"].alias("geom_col"), crs.alias("crs"),
                      F.array_sort(entry["geometry_types"]).alias("kinds"), "n_rows")


def read_with_origin(spark: SparkSession, *paths: str) -> DataFrame:
    """Parquet files as one table, columns matched by name, each row with its file and place there.

    ``filename`` is the file's path (without a scheme for local files) and
    ``file_row_number`` the row's position in it as stored, from 0. Columns
    that a file lacks are NULL in its rows. Both come from the scan itself, so
    they stay the same when a task is run again.
    """
    out = None
    for path in paths:
        rows = spark.read.option("mergeSchema", True).parquet(path).select(
            "*", F.regexp_replace("_metadata.file_path", "^file:(//)?(?=/)", "").alias("filename"),
            F.col("_metadata.row_index").alias("file_row_number"))
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    return out
