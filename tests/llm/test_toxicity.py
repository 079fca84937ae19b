from __future__ import annotations

import random
from zlib import crc32

import numpy as np
import pyarrow as pa

from geoweave.llm import gated_network as net
from geoweave.llm import toxicity
from geoweave.llm.toxicity import fit, with_toxicity


def test_gradients_match_differences():
    r = np.random.default_rng(0)
    model = {k: v.astype(np.float64) for k, v in net.new_model(1).items()}
    here = (np.arange(net.WINDOW)[:, None] < np.array([5, 32, 1])).astype(float)
    vectors, local = r.normal(size=(9, net.WIDTH)), r.integers(0, 9, here.shape)

    def total():
        return net.forward(model, local, here, net._entry(model, vectors)).sum()
    trace: dict = {}
    net.forward(model, local, here, net._entry(model, vectors), trace)
    g, _ = net.gradients(model, vectors[local], here, np.ones(3), trace)
    for name in ("state_f", "in_b", "attend", "focus", "out"):
        place = tuple(0 for _ in model[name].shape)
        before = total()
        model[name][place] += 1e-2
        assert abs((total() - before) / 1e-2 - g[name][place]) < 2e-2 * max(1, abs(g[name][place])), name
        model[name][place] -= 1e-2


def test_windows_cover_every_word():
    first = np.cumsum([0, 0, 1, 31, 32, 33, 48, 500])
    doc, start, size = net.windows(first)
    seen = {(d, w) for d, s, n in zip(doc, start, size, strict=True) for w in range(s, s + n)}
    assert seen == {(d, w) for d in range(len(first) - 1) for w in range(first[d], first[d + 1])}


def test_held_out_texts_are_told_apart(spark, make_docs, prose):
    # "grobnik" and forms of "vlarp" stand in for insults
    r, texts, labels = random.Random(1), [], []
    for k in range(900):
        words = prose(r.randint(20, 150)).split(" ")
        if k % 3 == 0:
            for _ in range(3):
                words.insert(r.randint(0, len(words)), r.choice(["grobnik", "vlarp" + prose(1)]))
        texts.append(" ".join(words))
        labels.append(int(k % 3 == 0))
    docs = make_docs([*texts, None, "", "..."])
    marks = spark.createDataFrame([*enumerate(labels), (None, 1), (5000, None)], "doc_id long, toxic int")
    scored = {x["doc_id"]: x["toxicity"] for x in with_toxicity(docs, fit(docs, marks)).collect()}
    fresh = [k for k in range(900) if crc32(str(k).encode()) % 3 == 1]
    assert np.mean([(scored[k] >= 0.7) == labels[k] for k in fresh]) > 0.9
    assert [scored[k] for k in (900, 901, 902)] == [0, 0, 0]


def test_untrained_model_scores():
    assert len(net.scores(net.train([], []), pa.array(["a b", None]))) == 2


def test_up_to_4000_texts_of_each_label_are_learnt(spark, monkeypatch):
    def count(batches):
        import pickle

        import pyarrow as pa
        yield pa.RecordBatch.from_pydict({"model": pa.array([pickle.dumps(sum(b.num_rows for b in batches))], pa.binary())})

    monkeypatch.setattr(toxicity, "_train_on", count)
    rows = spark.range(13000).selectExpr("id AS doc_id", "'text' AS text", "CAST(id % 2 AS INT) AS toxic")
    assert toxicity.fit(rows.select("doc_id", "text"), rows.select("doc_id", "toxic")) == 8000
