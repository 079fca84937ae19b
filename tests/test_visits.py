"""Visits and confinement of trackers against plain Python over the same tables."""

from __future__ import annotations

import os
import re
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from geoweave.plans import edits, visits


def _areas(folder):
    out = []
    for a in pq.read_table(os.path.join(folder, "admin_areas.parquet")).to_pylist():
        rings = re.findall(r"\(([^()]+)\)", a["geom_wkt"] or "")
        rings = [[tuple(map(float, p.split()[:2])) for p in r.split(",")] for r in rings]
        if rings:
            xs, ys = zip(*rings[0])
            out.append((a["area_id"], a["area_code"], min(xs), min(ys), max(xs), max(ys), rings))
    return sorted(out)


def _place(x, y, rings):
    """inside, border or None."""
    odd = False
    for r in rings:
        for (ax, ay), (bx, by) in zip(r, r[1:]):
            if (bx - ax) * (y - ay) == (by - ay) * (x - ax) and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by):
                return "border"
            if (ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax:
                odd = not odd
    return "inside" if odd else None


def _reports(folder):
    first = {}
    for p in pq.read_table(os.path.join(folder, "gps_pings.parquet")).to_pylist():
        x, y = p["lon"], p["lat"]
        if x is None or y is None or not (-180 <= x <= 180 and -90 <= y <= 90) or x == y == 0:
            continue
        if p["ping_id"] not in first or p["received_at"] < first[p["ping_id"]]["received_at"]:
            first[p["ping_id"]] = p
    areas = _areas(folder)
    for p in first.values():
        x, y = p["lon"], p["lat"]
        p["held"] = {a: (code, at) for a, code, x0, y0, x1, y1, rings in areas
                     if x0 <= x <= x1 and y0 <= y <= y1 and (at := _place(x, y, rings))}
    return sorted(first.values(), key=lambda p: (p["device_id"], p["recorded_at"], p["ping_id"]))


@pytest.fixture(scope="module")
def reports(tiny_folder):
    return _reports(tiny_folder)


@pytest.fixture(scope="module")
def tiny_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_visits_match_plain_python(spark, tiny_folder, reports):
    want = []
    for device, seen in groupby(reports, key=lambda p: p["device_id"]):
        n = 0
        for area, run in groupby(seen, key=lambda p: min(p["held"], default=None)):
            run = list(run)
            if area is not None:
                n += 1
                want.append((device, n, area, run[0]["held"][area][0], run[0]["recorded_at"], run[-1]["recorded_at"], len(run)))
    got = sorted(map(tuple, visits.device_area_visits(spark, tiny_folder).collect()))
    assert got == want


def test_confinement_matches_plain_python(spark, tiny_folder, reports):
    want = []
    for (device, day), seen in groupby(reports, key=lambda p: (p["device_id"], p["recorded_at"].date())):
        held = {(p["lon"], p["lat"]): p["held"] for p in seen}
        every = set.intersection(*(set(h) for h in held.values()))
        every = [a for a in every if any(h[a][1] == "inside" for h in held.values())]
        area = min(every, default=None)
        code = next(iter(held.values()))[area][0] if every else None
        want.append((device, day, len(held), area, code))
    got = sorted(map(tuple, visits.device_day_confinement(spark, tiny_folder).collect()), key=lambda r: r[:2])
    assert got == want


def test_visits_join_across_midnight_and_break_outside(spark):
    rows = [(1, 1, "2026-03-01 23:00:00", 5), (1, 2, "2026-03-02 01:00:00", 5), (1, 3, "2026-03-02 02:00:00", None),
            (1, 4, "2026-03-03 02:00:00", 5), (1, 5, "2026-03-03 02:00:00", 6), (2, 6, "2026-03-01 00:00:00", None)]
    df = spark.createDataFrame(rows, "device_id long, ping_id long, t string, area_id int").selectExpr("*", "timestamp(t) as recorded_at")
    got = visits.visits(df).orderBy("device_id", "visit_no").collect()
    assert [(r.device_id, r.visit_no, r.area_id, r.n_reports) for r in got] == [(1, 1, 5, 2), (1, 2, 5, 1), (1, 3, 6, 1)]


def test_version_log_traces_every_stored_row(spark, odd):
    got = {(r.filename, r.file_row_number): r for r in edits.parcel_version_log(spark, odd).collect()}
    n = 0
    for name in ("land_parcels", "parcel_edits"):
        path = os.path.join(odd, f"{name}.parquet")
        for i, row in enumerate(pq.read_table(path).to_pylist()):
            r = got[path, i].asDict()
            assert all((bytes(r[c]) if isinstance(r[c], bytearray) else r[c]) == v for c, v in row.items())
            assert all(r[c] is None for c in r if c not in row and c not in ("filename", "file_row_number"))
            n += 1
    assert n == len(got)
