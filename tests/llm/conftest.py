"""Small tables that the tests of the text operators build; all texts are made up."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(texts, start=0, **more):
        rows = [(start + k, t, *[v[k] for v in more.values()]) for k, t in enumerate(texts)]
        return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *[f"{c} string" for c in more]]))
    return make


@pytest.fixture(scope="session")
def prose():
    """Made-up sentences of n words."""
    r = random.Random(5)
    words = ["".join(r.choice("aeioulmnrst") for _ in range(r.randint(1, 8))) for _ in range(300)]
    return lambda n: " ".join(r.choice(words) for _ in range(n))
