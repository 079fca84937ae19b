from __future__ import annotations

from pyspark.sql import functions as F

from geoweave.llm.order_fingerprint import edited_fingerprints, fingerprint, likeness, with_next


def test_likeness_follows_order(spark, prose):
    a, b = prose(200).split(" "), prose(200).split(" ")
    moved = a[100:] + a[:100]
    backwards = a[::-1]
    changed = a[:150] + b[:50]
    texts = {"same": a, "changed": changed, "moved": moved, "backwards": backwards, "other": b}
    df = spark.createDataFrame([(k, " ".join(a), " ".join(v)) for k, v in texts.items()], "k string, a string, b string")
    near = {r[0]: r[1] for r in df.select("k", likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect()}
    assert near["same"] == 1
    assert near["changed"] > 0.3 and near["moved"] > near["other"]
    assert near["backwards"] < 0.2 and near["other"] < 0.1


def test_repeated_and_odd_texts(spark):
    texts = [None, "", "a", "a a a a a a", "a a a", "  ", "x " * 5000, "ü\nß"]
    df = spark.createDataFrame(list(enumerate(texts)), "k int, t string").select("k", fingerprint(F.col("t")).alias("f"))
    got = {r["k"]: r["f"] for r in df.collect()}
    assert all(len(f) == 64 and None not in f for f in got.values())
    assert got[0] == got[1] and got[3] != got[4] and got[1] != got[2]


def test_next_rows(spark):
    ids = [None, 5, 5, 9, 1, 12, 30, 31, 7, *range(100, 160)]
    df = spark.createDataFrame([(i, f"t{k:03}") for k, i in enumerate(ids)], "doc_id long, text string")
    got = {r["text"]: r["next_text"] for r in with_next(df, "doc_id", "text", lambda d: d, ["text"]).collect()}
    order = [t for i, t in sorted(((i, f"t{k:03}") for k, i in enumerate(ids)), key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))]
    assert got == dict(zip(order, order[1:] + order[:1], strict=True))


def test_edited_texts(spark, tmp_path):
    rows = [(1, "abcdefg"), (2, "éé"), (3, None), (4, "uvwxyz" * 3)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    edited = {1: "abcde" + "uv", 2: "éé", 3: "", 4: "uvwxyz" * 2}
    got = {r["doc_id"]: r for r in edited_fingerprints(spark, str(tmp_path)).collect()}
    digests = {r[0]: r[1] for r in spark.createDataFrame(list(edited.items()), "k int, t string").select("k", F.sha2("t", 256)).collect()}
    assert {k: r["edited_sha256"] for k, r in got.items()} == digests
    assert got[2]["near_edited"] == 1 and got[3]["n_chars"] == 0
