"""Connected components, list ranking, polygonize and line merge against direct computation."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from geoweave.operators.graph import connected_components, rank_chains
from geoweave.operators.polygonize import faces, faces_with_holes, line_parts, merge_chains
from geoweave.sources.codec import from_wkt


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    nodes = list(range(300))
    edges = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(180)]
    # a long path, whose diameter would need hundreds of label-propagation rounds
    edges += [(k, k + 1) for k in range(300, 700)]
    nodes += list(range(300, 701))
    edges += [(n, n) for n in nodes]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == _union_find(nodes, edges)


def test_rank_chains_orders_chains_and_cycles(spark):
    succ = {1: 2, 2: 3, 3: None, 10: 11, 11: 12, 12: 10, 20: None, 30: 31, 31: 30}
    df = spark.createDataFrame(list(succ.items()), "node long, next long")
    got = {r.node: (r.head, r.pos) for r in rank_chains(df).collect()}
    assert got == {1: (1, 0), 2: (1, 1), 3: (1, 2), 10: (10, 0), 11: (10, 1), 12: (10, 2),
                   20: (20, 0), 30: (30, 0), 31: (30, 1)}


def _lines(spark, rows):
    return spark.createDataFrame(rows, "road_id long, wkt string").withColumn("geom", from_wkt("wkt"))


def test_faces_need_shared_end_points_and_nest_islands(spark):
    rows = [(1, "LINESTRING (0 0, 10 0, 20 0)"), (2, "LINESTRING (20 0, 20 10, 20 20)"),
            (3, "LINESTRING (20 20, 10 20, 0 20)"), (4, "LINESTRING (0 20, 0 10, 0 0)"),
            # touches the outline only at its inner vertices: a dangle, no split
            (5, "LINESTRING (10 0, 10 10)"), (6, "LINESTRING (10 10, 20 10)"),
            (7, "LINESTRING (20 20, 25 25)"),  # loose end
            (8, "LINESTRING (2 2, 4 2, 4 4, 2 4, 2 2)"),  # island
            (9, "LINESTRING (30 0, 40 0)"), (10, "LINESTRING (40 0, 35 5, 30 0)")]  # a triangle of two links
    f = faces(line_parts(_lines(spark, rows), [], "road_id"), [])
    shells = sorted(round(r.area, 9) for r in f.where(F.col("area") > 0).collect())
    assert shells == [4.0, 25.0, 400.0]
    with_holes = faces_with_holes(f)
    from geoweave.functions import geometry as G
    areas = sorted(round(r.a, 9) for r in with_holes.select(G.area("geom").alias("a")).collect())
    assert areas == [4.0, 25.0, 396.0]


def test_merge_chains_keeps_direction_and_stops_at_branches(spark):
    rows = [(1, "LINESTRING (0 0, 1 0)"), (2, "LINESTRING (1 0, 2 0)"), (3, "LINESTRING (2 0, 3 0)"),
            (4, "LINESTRING (3 0, 3 1)"), (5, "LINESTRING (3 0, 4 0)"),  # branch at (3 0)
            (6, "LINESTRING (5 5, 6 6)"), (7, "LINESTRING (5 5, 4 4)")]  # against each other
    df = _lines(spark, rows).withColumn("name", F.lit("a"))
    chains = merge_chains(line_parts(df, ["name"], "road_id"), ["name"])
    got = sorted(tuple((v.x, v.y) for v in r.coords) for r in chains.collect())
    assert got == sorted([((0.0, 0.0), (1.0, 0.0), (2.0, 0.0), (3.0, 0.0)), ((3.0, 0.0), (3.0, 1.0)),
                          ((3.0, 0.0), (4.0, 0.0)), ((5.0, 5.0), (6.0, 6.0)), ((5.0, 5.0), (4.0, 4.0))])


def test_rank_chains_long_cycles_and_chains(spark):
    rnd = random.Random(9)
    ids = rnd.sample(range(10_000), 50 + 37 + 5)
    chain, cycle, small = ids[:50], ids[50:87], ids[87:]
    succ = {a: b for a, b in zip(chain, chain[1:])}
    succ[chain[-1]] = None
    for group in (cycle, small):
        for a, b in zip(group, group[1:] + group[:1]):
            succ[a] = b
    df = spark.createDataFrame(list(succ.items()), "node long, next long")
    got = {r.node: (r.head, r.pos) for r in rank_chains(df).collect()}
    want = {n: (chain[0], k) for k, n in enumerate(chain)}
    for group in (cycle, small):
        lo = group.index(min(group))
        order = group[lo:] + group[:lo]
        want.update({n: (order[0], k) for k, n in enumerate(order)})
    assert got == want


def test_components_find_the_edges_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def touched(v):
        seen.add(1)
        return v
    link = F.udf(touched, "long").asNondeterministic()
    edges = spark.range(10).select(link("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert connected_components(edges).where(F.col("component") == 0).count() == 11
    assert seen.value == 10
