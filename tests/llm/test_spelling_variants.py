from __future__ import annotations

import random

import pyarrow as pa

from geoweave.llm.spelling_variants import neighbours, node_pairs, spelling_variants, word_counts


def near(a, b):
    """One letter replaced, inserted or deleted."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_up(r, count):
    """Words that are close to each other, with equal letters side by side."""
    return sorted({"".join(r.choice("aabé") for _ in range(r.randint(1, 6))) for _ in range(count)})


def table(spark, words, r):
    return spark.createDataFrame([(w, r.randint(3, 60)) for w in words], "word string, n long")


def test_nodes_are_numbered_by_their_letters():
    row, left, right, kind = node_pairs(pa.array(["aab", "ab", ""]))
    pairs = {(int(w), int(k)): set() for w, k in zip(row, kind)}
    for w, x, y, k in zip(row, left, right, kind):
        pairs[int(w), int(k)].add((x, y))
    assert len(row) == 3 + 4 + 2 + 3 + 1 and len(set(left)) == 5
    assert pairs[0, 0] & pairs[1, 2] and not pairs[0, 1] & pairs[0, 0]


def test_neighbours_match_all_pairs(spark):
    words = made_up(random.Random(2), 400)
    numbered = spark.createDataFrame(list(enumerate(words)), "number long, word string")
    got = [(x["a"], x["b"]) for x in neighbours(numbered).collect()]
    assert sorted(got) == [(i, j) for i in range(len(words)) for j in range(i + 1, len(words)) if near(words[i], words[j])]


def test_forms_and_roots_match_all_pairs(spark):
    r = random.Random(4)
    counts = table(spark, made_up(r, 150) + ["alone" * 3, "x" * 30000, "x" * 30001], r)
    n = {x["word"]: x["n"] for x in counts.collect()}
    got = {x["word"]: x for x in spelling_variants(counts).collect()}
    close = {w: [v for v in n if near(w, v)] for w in n}
    form = {w: min(close[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v is not None and n[v] >= 2 * n[w] else None for w, v in form.items()}
    assert len(got) == len(n)
    for w in n:
        root = w
        while form[root] is not None:
            root = form[root]
        assert (got[w]["form"], got[w]["root"], got[w]["n"], got[w]["n_near"], got[w]["form_n"]) == (form[w], root, n[w], len(close[w]), n.get(form[w]))


def test_words_are_counted_over_all_texts(spark, make_docs):
    docs = make_docs(["Wagen wagen École", None, "", "WAGEN-wagen's École école", "École abcd abcd abcd"])
    assert {x["word"]: x["n"] for x in word_counts(docs).collect()} == {"wagen": 4, "École": 3}
    assert spelling_variants(word_counts(docs.limit(0))).count() == 0
