"""Geometry collections: shapes of any kinds kept together in one value.

A collection is stored as WKB and worked on as an array of geometry structs,
its members. Building one only joins the members' bytes, which Spark does
natively; taking one apart decodes it in Arrow batches.
"""

from __future__ import annotations

import struct

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.layer import GEOMETRY, crs_of, tag
from geoweave.sources.codec import MalformedGeometry, _Builder, _wkb_geom


def collection_wkb(members: Column | str) -> Column:
    """The WKB of a collection of 2D shapes, given their WKB values as an array (NULL for NULL).

    NULL members are left out; an empty array gives an empty collection.
    """
    members = F.filter(F.col(members) if isinstance(members, str) else members, lambda m: m.isNotNull())
    n = F.lpad(F.hex(F.size(members)), 8, "0")
    little_endian = F.concat(*[F.substring(n, k, 2) for k in (7, 5, 3, 1)])
    return F.unhex(F.concat(F.lit("0107000000"), little_endian, F.array_join(F.transform(members, F.hex), "")))


def _members(buf: bytes, at: int) -> tuple[list, int]:
    """The shapes of a WKB value from an offset on, nested collections opened, and the offset after it."""
    order = "<" if buf[at] == 1 else ">"
    code, = struct.unpack_from(order + "I", buf, at + 1)
    if (code & 0x0FFFFFFF) % 1000 != 7:
        shape, at = _wkb_geom(buf, at)
        return [shape], at
    at += 9 if code & 0x20000000 else 5
    n, = struct.unpack_from(order + "I", buf, at)
    at += 4
    found = []
    for _ in range(n):
        inner, at = _members(buf, at)
        found += inner
    return found, at


@F.arrow_udf(T.ArrayType(GEOMETRY))
def _members_udf(col: pa.Array) -> pa.Array:
    shapes, ends, missing = _Builder(), [0], []
    for v in col.to_pylist():
        try:
            found = None if v is None else _members(bytes(v), 0)[0]
        except (MalformedGeometry, struct.error, ValueError, IndexError):
            found = None
        for shape in found or []:
            shapes.add(shape)
        ends.append(ends[-1] + len(found or []))
        missing.append(found is None)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), shapes.finish(), mask=pa.array(missing, pa.bool_()))


def collection_members(wkb: Column | str) -> Column:
    """The members of a WKB collection as an array of geometry structs.

    Any other shape is its own only member; NULL or malformed values give NULL.
    """
    return _members_udf(F.col(wkb) if isinstance(wkb, str) else wkb)


def split_collections(df: DataFrame, geom: str = "geom", number: str = "member") -> DataFrame:
    """One row per member of the WKB collections in ``geom``, numbered from 1.

    Rows without any member keep one row, with a NULL shape and number.
    """
    others = [F.col(c) for c in df.columns if c != geom]
    rows = df.select(*others, F.posexplode_outer(collection_members(geom)).alias(number, geom))
    return tag(rows.withColumn(number, F.col(number) + 1), geom, crs_of(df, geom))
