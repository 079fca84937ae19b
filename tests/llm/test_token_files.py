from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from geoweave.llm.token_files import pack, read_tokens, token_index, unpack, write_tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# made-up text with odd characters, a special token's name and blanks of several kinds
ODD = [None, "", " ", "It's I'LL 42\tStraße\n\nİstanbul\u3000x\u00a0y", "e\u0301 \u0301a <|endoftext|>b", "###$$$ a.b,c", "\x00\x0b\x1c\x85a", "漢字かな 🙂🙂", "a" * 3000]


def test_planes_round_trip():
    for n in (0, 1, 65536, 200_001):
        ids = np.random.default_rng(n).integers(0, 2 ** 32, n, dtype=np.uint64).astype("<u4")
        assert (unpack(pack(ids)) == ids).all()


def test_ids_equal_the_tokenizer_on_whole_texts(spark, make_docs, prose):
    from tokenizers import Tokenizer
    texts = [*ODD, *[prose(k) for k in range(80)], *ODD]
    tokenizer, expected, start = Tokenizer.from_file(FILE), {}, 0
    for k, t in enumerate(texts):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
        expected[k] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids)
        start += len(ids)
    runs = write_tokens(make_docs(texts).repartition(5), FILE, end=1)
    assert {r[0]: tuple(r)[1:] for r in token_index(runs).collect()} == {k: v[:3] for k, v in expected.items()}
    assert {r["record"]: r["ids"] for r in read_tokens(runs).collect()} == {k: v[3] for k, v in expected.items()}


@pytest.mark.parametrize("rows", [[], [(None, "a"), (None, None), (3, "b"), (3, "b")]])
def test_odd_tables(spark, rows):
    index = token_index(write_tokens(spark.createDataFrame(rows, "doc_id long, text string"), FILE, end=1)).collect()
    assert len(index) == len(rows)
    assert sum(r["n_tokens"] for r in index) == max((r["start"] + r["n_tokens"] for r in index), default=0)
