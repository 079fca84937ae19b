from __future__ import annotations

import os

import numpy as np
import pytest

from geoweave.llm.piece_codec import Pieces, decode_pieces, encode_pieces

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_texts_come_back_exactly(spark, make_docs, prose):
    texts = [None, "", " ", "  two  blanks ", "a\n\n b\n", "▁ literal ▁▁", "漢字 🙂 \x00\t", "x" * 4000, "e\u0301", *[prose(k) for k in range(60)], "", " "]
    docs = make_docs(texts, piece_ids=["clash"] * len(texts))
    coded = encode_pieces(docs, FILE)
    got = {r["doc_id"]: r for r in decode_pieces(coded, FILE).collect()}
    assert {k: r["text"] for k, r in got.items()} == dict(enumerate(texts))
    assert got[0]["piece_ids"] is None


def test_best_split_by_exhaustive_search():
    pieces = Pieces(open(FILE, "rb").read())
    score = {b.decode(): s for b, s in ((pieces.bytes[i], s) for i, s in zip(pieces.ids, pieces.scores, strict=True))}

    def best(text):
        if not text:
            return 0.0
        return max(score[text[:k]] + best(text[k:]) for k in range(1, len(text) + 1) if text[:k] in score)
    texts = [" there", " Tischler", " banana", "ing", " qqx", " état"]
    length, ids = pieces.encode(texts)
    for t, part in zip(texts, np.split(ids, np.cumsum(length)[:-1]), strict=True):
        assert b"".join(pieces.bytes[i] for i in part).decode() == t
        assert sum(score[pieces.bytes[i].decode()] for i in part) == pytest.approx(best(t))
