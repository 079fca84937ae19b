from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from geoweave.llm import periodic_runs
from geoweave.llm.periodic_runs import find_runs, run_summary, split_words, tiles_of, with_runs, z_function


def runs_of(words):
    """All runs by comparing every word with those each period on."""
    out = {}
    n = len(words)
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(12, 2 * q):
                out.setdefault((i, j + q - i), q)
            i = max(j, i + 1)
    return sorted((s, n, q) for (s, n), q in out.items())


def made_up(r):
    """Words of a small alphabet, with stretches repeated at random."""
    words = [r.choice("abcdefghij") for _ in range(r.randint(0, 60))]
    for _ in range(r.randint(0, 4)):
        piece = [r.choice("abc" if r.random() < 0.5 else "abcdefghijkl") for _ in range(r.randint(1, 25))]
        words += (piece * 9)[:r.randint(1, len(piece) * 6)] + [r.choice("xyz") for _ in range(r.randint(0, 20))]
    return words


def test_z_function():
    r = random.Random(1)
    for _ in range(50):
        s = [r.randint(0, 1) for _ in range(r.randint(0, 20))]
        want = [next((k for k in range(len(s) - i) if s[k] != s[i + k]), len(s) - i) for i in range(len(s))]
        assert z_function(s) == want


def test_words_are_split_at_blanks_only():
    words, first = split_words(pa.array([" a  b\x0bc\n", "", " \t", None, "x\x1cy\u0085 z w\r\n\r\nv"]))
    assert words.to_pylist() == ["a", "b", "c", "x\x1cy\u0085", "z w", "v"] and first.tolist() == [0, 3, 3, 3, 3, 6]


@pytest.mark.parametrize("n", [12, 4096, 4097, 7000, 30000, 123456])
def test_every_run_crosses_tiles_with_two_periods(n):
    r = random.Random(n)
    tiles = tiles_of(n)
    for _ in range(300):
        q = min(n // 2, 1 << r.randint(0, n.bit_length()))
        length = r.randint(2 * q, min(n, 5 * q))
        start = r.randint(0, n - length)
        parts = [(max(a, start), min(b, start + length)) for a, b, low, high in tiles if low <= q.bit_length() - 1 <= high]
        parts = sorted(p for p in parts if p[1] - p[0] >= 2 * q)
        assert parts[0][0] == start and max(p[1] for p in parts) == start + length
        assert all(b[0] + q <= a[1] for a, b in zip(parts, parts[1:]))


@pytest.mark.parametrize("tile", [64, 4096])
def test_runs_match_comparison_of_all_words(spark, make_docs, monkeypatch, tile):
    monkeypatch.setattr(periodic_runs, "TILE", tile)
    r = random.Random(tile)
    batch = [made_up(r) for _ in range(250)] + [["a"] * 300, ["a", "b"] * 200, [], ["a"] * 11, ["a"] * 12]
    if tile == 64:
        first = np.concatenate([[0], np.cumsum([len(w) for w in batch])])
        rows = [(d, *t) for d, w in enumerate(batch) for t in tiles_of(len(w))]
        words = np.array([ord(x) for w in batch for x in w])
        d, a, b, low, high = np.array(rows).T
        laid = [words[first[i] + x:first[i] + y] for i, x, y in zip(d, a, b)]
        found = periodic_runs.pieces(np.concatenate(laid), np.concatenate([[0], np.cumsum([len(x) for x in laid])]), low, high)
        got = [{(int(s + a[t]), int(e - s), int(q)) for t, q, s, e in found if d[t] == i} for i in range(len(batch))]
        # runs within one tile come out whole
        assert all(got[i] >= set(runs_of(w)) for i, w in enumerate(batch) if len(w) <= 64 and len({*runs_of(w)}))
        return
    docs = make_docs([" ".join(w) for w in batch], runs=["clash"] * len(batch), h=["clash"] * len(batch))
    got = {x["doc_id"]: x for x in with_runs(docs).collect()}
    for i, w in enumerate(batch):
        want = runs_of(w)
        assert sorted(tuple(x) for x in got[i]["runs"]) == want
        gone = {k for s, n, q in want for k in range(s + q, s + n)}
        assert got[i]["collapsed"] == " ".join(x for k, x in enumerate(w) if k not in gone) and got[i]["h"] == "clash"


def test_runs_across_tiles(spark, make_docs):
    r = random.Random(7)
    words = [f"w{r.randint(0, 3000)}" for _ in range(30000)]
    for start, q, n in ((100, 3, 9000), (9500, 900, 6000), (16000, 4000, 12500)):
        for i in range(start + q, start + n):
            words[i] = words[i - q]
    got = find_runs(make_docs([" ".join(words)] * 2)).collect()
    want = runs_of_long(words)
    assert len(got) == 1 and sorted(tuple(x) for x in got[0]["runs"]) == want and len(want) >= 3


def runs_of_long(words):
    code = np.unique(words, return_inverse=True)[1]
    out = {}
    for q in range(1, len(code) // 2 + 1):
        same = np.concatenate([[0], code[:-q] == code[q:], [0]]).astype(np.int8)
        step = np.diff(same)
        for a, b in zip(np.flatnonzero(step == 1), np.flatnonzero(step == -1)):
            if b - a + q >= max(12, 2 * q):
                out.setdefault((int(a), int(b - a + q)), q)
    return sorted((s, n, q) for (s, n), q in out.items())


def test_summary_and_odd_rows(spark, make_docs):
    text = "x " + "one two three " * 5 + "y"
    docs = make_docs([None, "", text, text, "a b"])
    rows = run_summary(docs).orderBy("doc_id").collect()
    none = hashlib.sha256(b"").hexdigest()
    assert [r["n_runs"] for r in rows] == [0, 0, 1, 1, 0]
    assert rows[0]["start"] is None and rows[0]["collapsed_sha256"] == rows[0]["runs_sha256"] == rows[1]["collapsed_sha256"] == none
    assert [rows[2][c] for c in ("start", "length", "period", "exponent_milli")] == [1, 15, 3, 5000]
    assert rows[2]["runs_sha256"] == hashlib.sha256(b"1,15,3\n").hexdigest()
    assert rows[3]["collapsed_sha256"] == hashlib.sha256(re.sub(" +", " ", "x one two three y").encode()).hexdigest()
    assert run_summary(docs.limit(0)).count() == 0
