"""The parcel change feed: merging edits into the snapshot and measuring shape changes.

The merge is one aggregate per parcel_id over the de-duplicated feed (the
last delete, and the last non-null value of each field after it, taken with
``max_by`` on the (edited_at, edit_id) order) and one full outer join with
the snapshot, both partitioned on parcel_id. Arrival order never matters, so
replayed or late edits give the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.operators import topology as TP
from geoweave.plans import tables as tb
from geoweave.sources.geoparquet import read_with_origin

UPDATABLE = ("land_use", "assessed_value", "geom")


def distinct_edits(edits: DataFrame) -> DataFrame:
    """One row per edit_id (replayed rows are copies) with op normalised."""
    return edits.dropDuplicates(["edit_id"]).withColumn("op", F.lower(F.trim("op")))


def merge_edits(snapshot: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply upserts and deletes to the snapshot in (edited_at, edit_id) order per parcel.

    An upsert replaces each updatable field by its non-null value; on an
    absent parcel it creates one with NULL registry fields. A delete removes
    the parcel, and a later upsert re-creates it from edits after the delete
    alone. ``valid_from`` is the time of the last applied edit; ``n_edits``
    counts the distinct edits of the parcel.
    """
    e = distinct_edits(edits).withColumn("k", F.struct("edited_at", "edit_id"))
    last_del = e.where(F.col("op") == "delete").groupBy("parcel_id").agg(F.max("k").alias("del_k"))
    e = e.join(last_del, "parcel_id", "left")
    after = F.col("del_k").isNull() | (F.col("k") > F.col("del_k"))
    ups = (F.col("op") == "upsert") & after

    def last_value(c):
        return F.max_by(F.when(ups & F.col(c).isNotNull(), F.col(c)),
                        F.when(ups & F.col(c).isNotNull(), F.col("k"))).alias(f"e_{c}")

    per = e.groupBy("parcel_id").agg(
        F.first("del_k", ignorenulls=True).alias("del_k"), F.max("k").alias("last_k"),
        F.max_by("op", "k").alias("last_op"), F.count("*").cast("int").alias("n_edits"),
        *[last_value(c) for c in UPDATABLE])
    s = snapshot.select("parcel_id", "cadastral_ref", "land_use", "assessed_value", "area_code_claimed",
                        "valid_from", "geom", F.lit(True).alias("in_snapshot"))
    j = s.join(per, "parcel_id", "full_outer")
    keep_base = F.col("del_k").isNull() & F.col("in_snapshot").isNotNull()
    present = F.when(F.col("last_op").isNull(), F.col("in_snapshot").isNotNull()).otherwise(F.col("last_op") == "upsert")

    def field(c):
        return F.coalesce(F.col(f"e_{c}"), F.when(keep_base, F.col(c))).alias(c)

    return j.where(present).select(
        "parcel_id", F.when(keep_base, F.col("cadastral_ref")).alias("cadastral_ref"), field("land_use"),
        field("assessed_value"), F.when(keep_base, F.col("area_code_claimed")).alias("area_code_claimed"),
        F.coalesce(F.col("last_k.edited_at"), F.col("valid_from")).alias("valid_from"), field("geom"),
        F.coalesce(F.col("n_edits"), F.lit(0)).alias("n_edits"))


def parcel_edits_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The current parcel table: snapshot plus the whole change feed (geometry bytes unchanged)."""
    return merge_edits(tb.parcels(spark, folder, decode=False), tb.edits(spark, folder, decode=False))


def edit_geometry_change(spark: SparkSession, folder: str) -> DataFrame:
    """Areas removed, added, changed and covered by each shape upsert against the snapshot shape."""
    e = distinct_edits(tb.edits(spark, folder)).where(F.col("op") == "upsert")
    e = e.where(F.col("geom").isNotNull() & (F.size(F.col("geom")["parts"]) > 0)) \
        .select("edit_id", "parcel_id", F.col("geom").alias("new"))
    p = tb.parcels(spark, folder).select("parcel_id", F.col("geom").alias("old"))
    p = p.where(F.col("old").isNotNull() & (F.size(F.col("old")["parts"]) > 0))
    j = e.join(p, "parcel_id").withColumn("rel", TP.pair_areas(F.col("old"), F.col("new")))
    return j.select("edit_id", "parcel_id", F.col("rel.a_only").alias("removed_m2"),
                    F.col("rel.b_only").alias("added_m2"), (F.col("rel.a_only") + F.col("rel.b_only")).alias("sym_m2"),
                    (F.col("rel.inter") + F.col("rel.a_only") + F.col("rel.b_only")).alias("union_m2"))


# ---------------------------------------------------------------- SQL (DuckDB) stating the results

PARCEL_EDITS_MERGE_SQL = """
WITH e AS (SELECT *, lower(trim(op)) AS opn FROM parcel_edits
           QUALIFY row_number() OVER (PARTITION BY edit_id ORDER BY ingested_at) = 1),
r AS (SELECT *, row_number() OVER (PARTITION BY parcel_id ORDER BY edited_at, edit_id) AS rn FROM e),
d AS (SELECT parcel_id, max(rn) FILTER (WHERE opn = 'delete') AS del_rn FROM r GROUP BY parcel_id),
a AS (SELECT r.parcel_id, any_value(d.del_rn) AS del_rn, arg_max(r.opn, r.rn) AS last_op,
             arg_max(r.edited_at, r.rn) AS last_at, count(*) AS n_edits,
             arg_max(r.land_use, r.rn) FILTER (WHERE r.opn = 'upsert' AND r.land_use IS NOT NULL
                                               AND r.rn > coalesce(d.del_rn, 0)) AS e_land_use,
             arg_max(r.assessed_value, r.rn) FILTER (WHERE r.opn = 'upsert' AND r.assessed_value IS NOT NULL
                                                     AND r.rn > coalesce(d.del_rn, 0)) AS e_value,
             arg_max(r.geom, r.rn) FILTER (WHERE r.opn = 'upsert' AND r.geom IS NOT NULL
                                           AND r.rn > coalesce(d.del_rn, 0)) AS e_geom
      FROM r JOIN d USING (parcel_id) GROUP BY r.parcel_id),
j AS (SELECT coalesce(s.parcel_id, a.parcel_id) AS parcel_id, s.parcel_id IS NOT NULL AS in_snap,
             a.del_rn IS NULL AND s.parcel_id IS NOT NULL AS keep_base, s.*, a.* EXCLUDE (parcel_id)
      FROM land_parcels s FULL OUTER JOIN a ON s.parcel_id = a.parcel_id)
SELECT parcel_id, CASE WHEN keep_base THEN cadastral_ref END AS cadastral_ref,
       coalesce(e_land_use, CASE WHEN keep_base THEN land_use END) AS land_use,
       coalesce(e_value, CASE WHEN keep_base THEN assessed_value END) AS assessed_value,
       CASE WHEN keep_base THEN area_code_claimed END AS area_code_claimed,
       coalesce(last_at, valid_from) AS valid_from,
       coalesce(e_geom, CASE WHEN keep_base THEN geom END) AS geom,
       CAST(coalesce(n_edits, 0) AS INTEGER) AS n_edits
FROM j WHERE CASE WHEN last_op IS NULL THEN in_snap ELSE last_op = 'upsert' END"""


def parcel_edit_unions(spark: SparkSession, folder: str) -> DataFrame:
    """Row-wise union of each parcel's snapshot shape with the last shape an upsert gave it.

    Parcels without a shape edit keep their snapshot shape; areas are of the
    repaired union.
    """
    from geoweave.functions import geometry as G
    from geoweave.sources.codec import encode_wkb
    e = distinct_edits(tb.edits(spark, folder)).where((F.col("op") == "upsert") & F.col("geom").isNotNull())
    last = e.groupBy("parcel_id").agg(F.max_by("geom", F.struct("edited_at", "edit_id")).alias("new"))
    p = tb.parcels(spark, folder).where(F.col("geom").isNotNull()).select("parcel_id", F.col("geom").alias("old"))
    j = p.join(last, "parcel_id", "left")
    u = F.when(F.col("new").isNull(), TP.make_valid(F.col("old"))).otherwise(
        TP.overlay(TP.make_valid(F.col("old")), TP.make_valid(F.col("new")), "union"))
    out = j.select("parcel_id", F.col("new").isNotNull().alias("edited"), u.alias("geom"))
    return encode_wkb(out.select("parcel_id", "edited", G.area("geom").alias("union_m2"), "geom"), "geom")


def parcel_version_log(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot and change feed as stored, in one layer, each row traceable to its file and place there."""
    log = read_with_origin(spark, tb.path(folder, "land_parcels"), tb.path(folder, "parcel_edits"))
    return log.select("parcel_id", "cadastral_ref", "land_use", "assessed_value", "area_code_claimed", "valid_from",
                      "edit_id", "op", "edited_at", "ingested_at", "geom", "filename", "file_row_number")
