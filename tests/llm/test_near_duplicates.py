from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from geoweave.llm.arrow_text import Words, shingles
from geoweave.llm.near_duplicates import bag_signatures, bags, drop_near_duplicates, near_duplicates, similarity


def bag(text):
    w = (text or "").lower().split()
    return Counter(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))) if w else Counter()


def overlap(a, b):
    a, b = bag(a), bag(b)
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def edited(r, text, share):
    return " ".join("zz" if r.random() < share else w for w in text.split(" "))


def test_registers_estimate_weighted_overlap(prose):
    a = prose(400)
    b = " ".join(a.split(" ")[:300]) + " " + " ".join(a.split(" ")[:150])
    h, doc = shingles(Words(pa.array([a, b])))
    agree = []
    for k in range(40):
        d, item, n = bags(h ^ np.uint64(k << 30), doc)
        s = bag_signatures(d, item, n, 2)
        agree.append((s[0] == s[1]).mean())
    assert abs(np.mean(agree) - overlap(a, b)) < 0.04


def test_similarity_is_exact(prose):
    r = random.Random(1)
    texts = [None, "", "a b", "a b", "a b c d e f", *[prose(50) for _ in range(4)]]
    others = [edited(r, t or "", 0.02) + (" a b c" * r.randint(0, 3)) for t in texts]
    assert np.allclose(similarity(pa.array(texts, pa.string()), pa.array(others)), [overlap(a, b) for a, b in zip(texts, others, strict=True)])


def test_groups_match_brute_force(spark, make_docs, prose):
    r = random.Random(3)
    base = [prose(120) for _ in range(6)]
    texts = [edited(r, base[k % 6], 0.01 * (k % 3)) for k in range(90)] + [prose(60) for _ in range(30)] + [None, "", "", ".", "a b", "a b", "a  b", None]
    r.shuffle(texts)
    label = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j in range(i):
            if a is not None and texts[j] is not None and (a == texts[j] or overlap(a, texts[j]) >= 0.8):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    docs = make_docs(texts, class_id=["clash"] * len(texts)).repartition(4)
    assert {x["doc_id"]: x["class_id"] for x in near_duplicates(docs).collect()} == dict(enumerate(label))
    kept = drop_near_duplicates(docs)
    assert sorted(x["doc_id"] for x in kept.collect()) == sorted(set(label)) and kept.columns == docs.columns


def test_odd_rows(spark):
    rows = [(None, "one two three four five six"), (1, "one two three four five six"), (1, "one two three four five six"), (1, "other words here"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert near_duplicates(docs).count() == 5
    assert drop_near_duplicates(docs).count() == 3
    assert near_duplicates(docs.limit(0)).count() == 0 == drop_near_duplicates(docs.limit(0)).count()
