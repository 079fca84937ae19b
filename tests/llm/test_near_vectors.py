from __future__ import annotations

import math

import numpy as np
import pytest

from geoweave.llm.near_vectors import near_vectors, plan_tables

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"


def brute_force(rows):
    """(n_links, least id of the group) by comparing all rows."""
    def usable(v, label):
        return label is not None and bool(v) and all(x is not None and math.isfinite(x) for x in v) and any(v)
    link = {i: set() for i in range(len(rows))}
    unit = [np.array(np.float32(v), float) if usable(v, label) else None for _, v, label, *_ in rows]
    unit = [u / np.linalg.norm(u) if u is not None else None for u in unit]
    for i, a in enumerate(unit):
        for j in range(i):
            b = unit[j]
            if a is not None and b is not None and len(a) == len(b) and rows[i][2] == rows[j][2] and a @ b >= 0.93:
                link[i].add(j)
                link[j].add(i)
    out = {}
    for i in link:
        seen, todo = {i}, [i]
        while todo:
            new = link[todo.pop()] - seen
            seen |= new
            todo += new
        out[rows[i][0]] = (len(link[i]), min(rows[j][0] for j in seen))
    return out


@pytest.mark.parametrize("spread", [0.01, 0.03, 0.06])
def test_links_match_all_pairs(spark, spread):
    r = np.random.default_rng(int(spread * 100))
    center = r.standard_normal((12, 24))
    center /= np.linalg.norm(center, axis=1, keepdims=True)
    rows = [(i, (center[i % 12] * (1 + i % 3) + spread * r.standard_normal(24)).tolist(), i % 2 + (i % 12), "clash") for i in range(400)]
    rows += [(1000 + i, rows[7][1], rows[7][2], None) for i in range(30)]
    # a chain of vectors, each linked to the next
    rows += [(2000 + i, [math.cos(i / 4), math.sin(i / 4), 0.0], 99, None) for i in range(10)]
    got = {x["vec_id"]: x for x in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = brute_force(rows)
    assert {k: (x["n_links"], x["component_id"]) for k, x in got.items()} == want
    assert all(x["kept"] == (k == x["component_id"]) for k, x in got.items())


def test_odd_rows(spark):
    v = [1.0, 2.0]
    rows = [(1, v, None), (2, None, 1), (3, [], 1), (4, [0.0, 0.0], 1), (5, [1.0, None], 1), (6, [1.0, float("nan")], 1),
            (7, [1.0, float("inf")], 1), (8, v, 1), (8, v, 1), (9, [1.0, 2.0, 0.0], 1), (10, [3e38, 3e38], 2), (11, [1e-40, 1e-40], 2)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = sorted(tuple(x) for x in near_vectors(docs).collect())
    assert got == [(i, 0, i, True) for i in range(1, 8)] + [(8, 1, 8, True)] * 2 + [(9, 0, 9, True), (10, 1, 10, True), (11, 1, 10, False)]
    assert near_vectors(docs.limit(0)).count() == 0


def test_more_vectors_take_longer_codes():
    (few, tables), (many, more) = plan_tables(1000), plan_tables(10 ** 8)
    assert few < many and tables < more and 1 - (1 - (1 - math.acos(0.93) / math.pi) ** many) ** more >= 0.999
