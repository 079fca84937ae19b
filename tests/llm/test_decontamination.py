from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from geoweave.llm.decontamination import find_passages, is_contaminated, remove_spans
from geoweave.llm.phrase_index import PhraseIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def brute_force(text, items, width):
    words = split(text)
    hit, found = set(), set()
    for item, phrase in items:
        p = split(phrase)
        for w in [p[k:k + width] for k in range(max(1, len(p) - width + 1))] if p else []:
            for at in range(len(words) - len(w) + 1):
                if words[at:at + len(w)] == w:
                    hit |= set(range(at, at + len(w)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_index_finds_every_phrase():
    r = np.random.default_rng(1)
    text = r.integers(0, 4, 400)
    text[200:300] = text[50:150]
    index = PhraseIndex(text, every=7)
    phrases = r.integers(1, 4, (60, 5))
    length = r.integers(1, 6, 60)
    phrases[np.arange(5) >= length[:, None]] = 0
    low, high = index.search(phrases, length)
    for p, n, a, b in zip(phrases, length, low, high, strict=True):
        expected = [k for k in range(len(text) - n + 1) if (text[k:k + n] == p[:n]).all()]
        assert sorted(index.locate(np.arange(a, b))) == expected


def test_passages_match_brute_force(spark, make_docs, prose):
    r = random.Random(2)
    items = [(1, prose(20)), (10, prose(13)), (2, prose(3)), (3, ""), (4, None), (5, "Ünïcode, straße 7"), (6, prose(20))]
    items.append((7, items[0][1]))
    texts = [None, "", " .,\n", "a", prose(40)]
    for _ in range(40):
        parts = [prose(r.randint(0, 30))]
        for _ in range(r.randint(0, 3)):
            words = (r.choice(items)[1] or "").split(" ")
            a = r.randint(0, 3)
            parts += [r.choice([", ", "\n", " - "]).join(words[a:]).upper().replace("SS", "ß"), prose(r.randint(0, 30))]
        texts.append(" ".join(parts))
    texts += texts[-3:] + [" ".join(texts[5:]) * 3]
    phrases = spark.createDataFrame(items, "item_id long, text string")
    docs = make_docs(texts, n_hit=["clash"] * len(texts)).repartition(3)
    got = {r["doc_id"]: r for r in find_passages(docs, phrases, width=6).withColumn("left", remove_spans("text")).collect()}
    assert len(got) == len(texts)
    for k, t in enumerate(texts):
        assert (got[k]["n_words"], got[k]["n_hit"], got[k]["items"]) == brute_force(t, items, 6), t
        assert len(split(" ".join((t or "")[s["start"]:s["end"]] for s in got[k]["spans"]))) == got[k]["n_hit"]
        assert len(split(got[k]["left"])) >= (got[k]["n_words"] - got[k]["n_hit"]) * 0.9


def test_empty_tables(spark, make_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_passages(make_docs(["a b"]), none).where(is_contaminated() | (F.size("items") > 0)).count() == 0
    assert find_passages(spark.createDataFrame([], "doc_id long, text string"), none).count() == 0
