from __future__ import annotations

import zlib

from geoweave.llm.sharding import rebalance, shard_by_bytes


def test_sizes_places_and_versions(spark, make_docs, prose):
    texts = [None, "", "é", *[prose(k % 60) for k in range(600)]]
    rows = shard_by_bytes(make_docs(texts), slots=256).collect()
    assert len(rows) == len(texts)
    shards: dict = {}
    for r in rows:
        raw = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(raw) + 1, zlib.crc32(raw))
        shards.setdefault(r["shard"], []).append(r)
    total = [sum(r["size"] for r in s) for s in shards.values()]
    assert len(total) == 8 and max(total) - min(total) < 0.02 * sum(total) / 8
    assert all(sorted(r["place"] for r in s) == list(range(len(s))) for s in shards.values())
    assert all(len({r["shard"] for r in rows if r["virtual_slot"] == v}) == 1 for v in {r["virtual_slot"] for r in rows})


def test_rebalancing_moves_little():
    load = [10] * 64
    assert rebalance([k % 4 for k in range(64)], load, 4) == [k % 4 for k in range(64)]
    load[0] = 40
    moved = [k for k, (a, b) in enumerate(zip([k % 4 for k in range(64)], rebalance([k % 4 for k in range(64)], load, 4), strict=True)) if a != b]
    assert 0 < len(moved) <= 3


def test_odd_rows(spark):
    rows = [(None, "a"), (None, "b"), (1, "x"), (1, "x"), (1, None)]
    assert shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string")).count() == 5
    assert shard_by_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
