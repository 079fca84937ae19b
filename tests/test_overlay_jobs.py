"""Areal interpolation, the change-feed merge, buffers, triangulation and the GeoParquet sink."""

from __future__ import annotations

import json
import math
import os
import random
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest
from geoweave.plans.edits import merge_edits
from geoweave.plans.tracts import interpolate_areal
from geoweave.sources.codec import from_wkt, parse_wkt


def test_interpolation_rules_by_hand(spark):
    # sources: two 2x2 squares with counts and rates; targets: left half, right strip, a far square
    src = spark.createDataFrame([(1, 100.0, 10.0, "POLYGON ((0 0, 2 0, 2 2, 0 2, 0 0))"),
                                 (2, 40.0, 30.0, "POLYGON ((2 0, 4 0, 4 2, 2 2, 2 0))"),
                                 (3, None, 50.0, "POLYGON ((0 5, 1 5, 1 6, 0 6, 0 5))")],
                                "sid int, pop double, rate double, w string").withColumn("geom", from_wkt("w"))
    tgt = spark.createDataFrame([(10, "POLYGON ((0 0, 1 0, 1 2, 0 2, 0 0))"),
                                 (11, "POLYGON ((1 0, 3 0, 3 1, 1 1, 1 0))"),
                                 (12, "POLYGON ((4 0, 5 0, 5 2, 4 2, 4 0))"),  # touches source 2 only
                                 (13, "POLYGON ((9 9, 10 9, 10 10, 9 10, 9 9))")],
                                "tid int, w string").withColumn("geom", from_wkt("w"))
    ext = {r.tid: r.pop for r in interpolate_areal(src, tgt, "sid", "tid", extensive=["pop"]).collect()}
    # source 1 (area 4): 2 to target 10, 1 to 11 -> shares 2/3, 1/3; source 2: 1 to 11, 0 to 12 -> all to 11
    assert ext[10] == pytest.approx(100 * 2 / 3)
    assert ext[11] == pytest.approx(100 / 3 + 40)
    assert ext[12] == pytest.approx(0.0)
    assert ext[13] is None
    tot = {r.tid: r.pop for r in interpolate_areal(src, tgt, "sid", "tid", extensive=["pop"],
                                                   weight="total").collect()}
    assert tot[10] == pytest.approx(50.0) and tot[11] == pytest.approx(25 + 10)
    rate = {r.tid: r.rate for r in interpolate_areal(src, tgt, "sid", "tid", intensive=["rate"]).collect()}
    assert rate[10] == pytest.approx(10.0) and rate[11] == pytest.approx(20.0)
    assert rate[12] is None and rate[13] is None
    with pytest.raises(ValueError):
        interpolate_areal(src, tgt, "sid", "tid", intensive=["rate"], weight="total")


def _fold(snapshot, edits):
    """The change feed applied edit by edit, as plain Python."""
    state = {r["parcel_id"]: dict(r, n_edits=0) for r in snapshot}
    seen, ordered = set(), []
    for e in edits:
        if e["edit_id"] not in seen:
            seen.add(e["edit_id"])
            ordered.append(e)
    counts = {}
    for e in ordered:
        counts[e["parcel_id"]] = counts.get(e["parcel_id"], 0) + 1
    for e in sorted(ordered, key=lambda e: (e["edited_at"], e["edit_id"])):
        pid, op = e["parcel_id"], e["op"].strip().lower()
        if op == "delete":
            state.pop(pid, None)
            continue
        cur = state.get(pid) or {"parcel_id": pid, "cadastral_ref": None, "land_use": None, "assessed_value": None,
                                 "area_code_claimed": None, "valid_from": None, "geom": None}
        for c in ("land_use", "assessed_value", "geom"):
            if e[c] is not None:
                cur[c] = e[c]
        cur["valid_from"] = e["edited_at"]
        state[pid] = cur
    for pid, row in state.items():
        row["n_edits"] = counts.get(pid, 0)
    return state


def test_merge_edits_matches_a_sequential_fold(spark):
    import datetime as dt
    rnd = random.Random(5)
    t0 = dt.datetime(2026, 3, 1)
    snap = [{"parcel_id": i, "cadastral_ref": f"C{i}", "land_use": "a", "assessed_value": float(i),
             "area_code_claimed": "AD-1", "valid_from": t0, "geom": bytes([i])} for i in range(1, 8)]
    edits = []
    for k in range(60):
        pid = rnd.randrange(1, 11)
        edits.append({"edit_id": k, "parcel_id": pid, "op": rnd.choice(["upsert", " UPSERT", "delete", "Delete "]),
                      "edited_at": t0 + dt.timedelta(days=rnd.randrange(5)),  # ties on purpose
                      "ingested_at": t0 + dt.timedelta(days=rnd.randrange(30)),
                      "land_use": rnd.choice([None, "b", "c"]), "assessed_value": rnd.choice([None, 1.5, 2.5]),
                      "geom": rnd.choice([None, bytes([100 + k])])})
    edits += edits[:10]  # a replayed batch
    s_df = spark.createDataFrame(snap, "parcel_id long, cadastral_ref string, land_use string, assessed_value double, "
                                       "area_code_claimed string, valid_from timestamp_ntz, geom binary")
    e_df = spark.createDataFrame(edits, "edit_id long, parcel_id long, op string, edited_at timestamp_ntz, "
                                        "ingested_at timestamp_ntz, land_use string, assessed_value double, geom binary")
    got = {r.parcel_id: r.asDict() for r in merge_edits(s_df, e_df).collect()}
    want = _fold(snap, sorted(edits, key=lambda e: e["ingested_at"]))
    assert set(got) == set(want)
    for pid, row in want.items():
        g = got[pid]
        for c in ("cadastral_ref", "land_use", "assessed_value", "area_code_claimed", "valid_from", "n_edits"):
            assert g[c] == row[c], (pid, c)
        assert (bytes(g["geom"]) if g["geom"] is not None else None) == row["geom"]
