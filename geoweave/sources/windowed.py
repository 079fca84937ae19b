"""Layers laid out for windowed reads.

Rows are written along a curve that fills the plane, so neighbours share files
and row groups, and each row stores its shape's bounds. A read of a rectangle
then filters on plain numbers: Spark hands the filter to the Parquet scan, which
skips every row group whose bounds lie elsewhere, before any shape is decoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.functions import geometry as G
from geoweave.layer import crs_of, rectangle
from geoweave.operators.relate import holds, relate
from geoweave.sources.codec import encode_wkb
from geoweave.sources.geoparquet import read_geoparquet
from geoweave.sources.geoparquet_sink import ROW_GROUP_ROWS, write_geoparquet

SIDES = ("xmin", "ymin", "xmax", "ymax")
#: Steps along each axis of the extent that the curve tells apart.
STEPS = (1 << 31) - 1


def _apart(x: Column) -> Column:
    """The bits of a 31-bit number with a zero before each."""
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = x.bitwiseOR(F.shiftleft(x, shift)).bitwiseAND(F.lit(mask))
    return x


def curve_place(x: Column, y: Column, extent: tuple[float, float, float, float]) -> Column:
    """The place of a point on the Z-order curve through an extent (xmin, ymin, xmax, ymax)."""
    x0, y0, x1, y1 = extent

    def step(v, low, high):
        return F.floor(F.greatest(F.least((v - low) / ((high - low) or 1.0), F.lit(1.0)), F.lit(0.0)) * STEPS).cast("long")
    return _apart(step(x, x0, x1)).bitwiseOR(F.shiftleft(_apart(step(y, y0, y1)), 1))


def write_windowed(layer: DataFrame, path: str, geom: str = "geom", *, partition_by: list[str] | None = None, overwrite: bool = False,
                   row_group_rows: int = ROW_GROUP_ROWS) -> str:
    """Write a layer as GeoParquet, in curve order and with the bounds of each shape in ``bbox``.

    An existing path is an error unless ``overwrite``. Null and empty shapes have
    a null ``bbox`` and come first. A column named ``bbox`` is replaced.
    """
    box = F.struct(*[getattr(G, side)(geom).alias(side) for side in SIDES])
    rows = layer.withColumn("bbox", F.when(G.xmin(geom).isNotNull(), box))
    extent = rows.agg(*[(F.min if side.endswith("min") else F.max)(f"bbox.{side}") for side in SIDES]).first()
    if extent[0] is not None:
        place = curve_place((F.col("bbox.xmin") + F.col("bbox.xmax")) / 2, (F.col("bbox.ymin") + F.col("bbox.ymax")) / 2, tuple(extent))
        rows = rows.withColumn("curve_place", place)
        # ranges of the curve; a partition value's rows lie in few of them
        rows = rows.repartitionByRange(*(partition_by or []), "curve_place").sortWithinPartitions(*(partition_by or []), "curve_place").drop("curve_place")
    return write_geoparquet(encode_wkb(rows, geom), path, geom_col=geom, crs=crs_of(layer, geom), partition_by=partition_by, overwrite=overwrite,
                            bbox="bbox", row_group_rows=row_group_rows)


def read_window(spark: SparkSession, path: str, window: tuple[float, float, float, float]) -> DataFrame:
    """The rows of a layer from ``write_windowed`` whose shape shares a point with the closed window, shapes decoded.

    Only shapes across the window's edge are compared with it exactly.
    """
    x0, y0, x1, y1 = window
    b = {side: F.col(f"bbox.{side}") for side in SIDES}
    near = (b["xmin"] <= x1) & (b["xmax"] >= x0) & (b["ymin"] <= y1) & (b["ymax"] >= y0)
    layer = read_geoparquet(spark, path, prepare=lambda rows: rows.where(near))
    geom = next(f.name for f in layer.schema if f.name != "bbox" and f.dataType.typeName() == "struct" and "parts" in f.dataType.names)
    inside = (b["xmin"] >= x0) & (b["xmax"] <= x1) & (b["ymin"] >= y0) & (b["ymax"] <= y1)
    return layer.where(inside | holds(relate(F.col(geom), rectangle(*map(F.lit, window))), "intersects"))
