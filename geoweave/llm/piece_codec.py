"""Encode and decode text with the pieces of a SentencePiece model, in NumPy.

A text is cut at blanks, which no piece spans, and each distinct stretch is split
into the pieces with the greatest total score (the Viterbi search of unigram
models; models of merged pairs get scores from their merge ranks, so their ids can
differ from greedy merging). Stretches of equal length advance together, one character a step: the
hashes of the last substrings are looked up among the sorted piece hashes, and
the best one is stored as a back pointer. Characters that no piece covers become
byte pieces, so decoding gives every text back exactly.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.llm.arrow_text import append, flat, mix, powers
from geoweave.llm.token_files import Remembered, cut_column, take_runs
from geoweave.session import ensure_package_on_executors

#: Text bytes encoded together.
TEXT_BYTES = 3 << 20
#: Ids decoded together.
DECODED = 1 << 19
#: Characters searched together.
CHARS = 1 << 16
#: Score of a character spelled in bytes: below any path of pieces.
_SPELLED = -1e12
_BITS = 22


class Pieces:
    """A model's vocabulary: sorted hashes of the pieces with ids and scores, and the bytes of every id."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as pb
        proto = pb.ModelProto()
        proto.ParseFromString(model)
        kind, self.bytes, self.byte_id, texts, ids, scores = pb.ModelProto.SentencePiece, [], np.zeros(256, np.int64), [], [], []
        for k, p in enumerate(proto.pieces):
            text = p.piece.replace("▁", " ")
            self.bytes.append(text.encode())
            if p.type == kind.BYTE:
                self.bytes[-1] = bytes([int(p.piece[3:5], 16)])
                self.byte_id[self.bytes[-1][0]] = k
            elif p.type in (kind.NORMAL, kind.USER_DEFINED):
                texts.append(text)
                ids.append(k)
                scores.append(p.score)
            else:
                self.bytes[-1] = b""
        if proto.trainer_spec.model_type == pb.TrainerSpec.BPE:
            # such models store merge ranks; by Zipf's law a piece's probability falls as one over its rank
            scores = -np.log((1 - np.array(scores)) * np.log(len(scores)))
        self.longest = max(map(len, texts))
        hashes = np.array([piece_hashes(chars(t)[None])[0, -1] for t in texts])
        order = np.argsort(hashes)
        self.hashes, self.ids, self.scores = mix(hashes[order]), np.array(ids)[order], np.array(scores, float)[order]
        order = np.argsort(self.hashes)
        self.hashes, self.ids, self.scores = self.hashes[order], self.ids[order], self.scores[order]
        self.maybe = np.zeros(1 << _BITS, bool)
        self.maybe[self.hashes >> np.uint64(64 - _BITS)] = True
        self.size = np.fromiter(map(len, self.bytes), np.int64, len(self.bytes))
        self.flat = np.frombuffer(b"".join(self.bytes), np.uint8)

    def probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores (minus infinity if there is no such piece) and ids of substrings."""
        score, piece = np.full(hashes.shape, -np.inf), np.full(hashes.shape, -1)
        some = np.nonzero(self.maybe[hashes >> np.uint64(64 - _BITS)])
        want = hashes[some]
        at = np.minimum(np.searchsorted(self.hashes, want), len(self.hashes) - 1)
        same = self.hashes[at] == want
        some = tuple(x[same] for x in some)
        score[some], piece[some] = self.scores[at[same]], self.ids[at[same]]
        return score, piece

    def split(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best pieces of rows of characters: row numbers and ids (-1 - position for a spelled character), last piece first."""
        rows, width = text.shape
        sums = np.concatenate([np.zeros((rows, 1), np.uint64), piece_hashes(text)], axis=1)
        p = powers(self.longest + 1)
        best, step, piece = np.zeros((rows, width + 1)), np.zeros((rows, width + 1), np.int64), np.zeros((rows, width + 1), np.int64)
        every = np.arange(rows)
        for end in range(1, width + 1):
            size = np.arange(1, min(self.longest, end) + 1)
            score, ids = self.probe(mix(sums[:, end, None] - sums[:, end - size] * p[size]))
            spelled = np.isinf(score[:, 0])
            score[spelled, 0], ids[spelled, 0] = _SPELLED, -end
            score += best[:, end - size]
            # of equal scores the longest piece
            take = len(size) - 1 - np.argmax(score[:, ::-1], axis=1)
            best[:, end], step[:, end], piece[:, end] = score[every, take], take + 1, ids[every, take]
        row, found, at, live = [], [], np.full(rows, width), every
        while len(live):
            row.append(live)
            found.append(piece[live, at[live]])
            at[live] -= step[live, at[live]]
            live = live[at[live] > 0]
        return np.concatenate(row), np.concatenate(found)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each text, and all ids end to end."""
        length = np.fromiter(map(len, texts), np.int64, len(texts))
        order = np.argsort(length, kind="stable")
        groups = np.flatnonzero(np.diff(length[order], prepend=-1))
        rows, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for a, b in zip(groups, [*groups[1:], len(order)], strict=True):
            width = int(length[order[a]])
            for k in range(a, b, max(1, CHARS // max(1, width))) if width else ():
                some = order[k:min(b, k + max(1, CHARS // width))]
                text = chars("".join([texts[i] for i in some])).reshape(len(some), width)
                row, found = self.split(text)
                # back to text order, then spell in bytes what has no piece
                back = np.argsort(row, kind="stable")
                back = back[_reversed_within(row[back])]
                row, found = row[back], found[back]
                n = np.ones(len(row), np.int64)
                spelled = np.flatnonzero(found < 0)
                if len(spelled):
                    raw = [chr(c).encode("utf-8", "surrogatepass") for c in text[row[spelled], -found[spelled] - 1]]
                    n[spelled] = [len(r) for r in raw]
                    wide = np.repeat(found, n)
                    wide[wide < 0] = self.byte_id[np.frombuffer(b"".join(raw), np.uint8)]
                    row, found = np.repeat(row, n), wide
                rows.append(some[row])
                ids.append(found)
        row, found = np.concatenate(rows), np.concatenate(ids)
        order = np.argsort(row, kind="stable")
        return np.bincount(row, minlength=len(texts)), found[order]


def chars(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def piece_hashes(text: np.ndarray) -> np.ndarray:
    """Running polynomial hashes of rows of characters."""
    out = mix(text.astype(np.uint64))
    step = powers(2)[1]
    for k in range(1, out.shape[1]):
        out[:, k] += out[:, k - 1] * step
    return out


def _reversed_within(groups: np.ndarray) -> np.ndarray:
    """Positions that turn around each run of equal numbers."""
    first = np.flatnonzero(np.diff(groups, prepend=-1))
    n = np.diff(np.append(first, len(groups)))
    return np.repeat(2 * first + n - 1, n) - np.arange(len(groups))


def _stretches(col: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """A column's texts cut where no piece reaches across, and the stretches before each text.

    Cuts lie before each run of blanks and on both sides of a line break. Every
    text gets a blank in front, as the models expect.
    """
    data, offsets = flat(col)
    data = np.insert(data, offsets[:-1], 32)
    offsets = offsets + np.arange(len(offsets))
    blank, line = data == 32, data == 10
    cut = line.copy()
    cut[1:] |= line[:-1] | (blank[1:] & ~blank[:-1])
    cut[offsets[:-1]] = True
    at = np.flatnonzero(cut)
    return cut_column(data, at), np.searchsorted(at, offsets)


@cache
def _piece_encoder(model: bytes) -> Remembered:
    """The encoder of a model, one in each Python worker."""
    return Remembered(Pieces(model).encode, 1 << 19)


def _load(spark: SparkSession, model_file: str):
    with open(model_file, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``piece_ids``, the ids of each text; a null text has null ids, an empty one only the leading blank's."""
    model = _load(docs.sparkSession, model_file)

    def make():
        encode = _piece_encoder(model.value)

        def compute(col):
            stretches, first = _stretches(col)
            length, ids = encode(stretches)
            cut = np.concatenate([[0], np.cumsum(length)])[first]
            return [pa.ListArray.from_arrays(pa.array(cut, pa.int32()), pa.array(ids, pa.int32()),
                                             mask=col.is_null() if col.null_count else None)]
        return compute

    return append(docs, make, [T.StructField("piece_ids", T.ArrayType(T.IntegerType()))], text, keep, TEXT_BYTES)


def _id_slices(batches: Iterator[pa.RecordBatch], ids: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most DECODED ids, or one longer row."""
    for batch in batches:
        total = np.cumsum(pc.fill_null(pc.list_value_length(batch.column(ids)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + DECODED, "right")))
            yield batch.slice(at, to - at)
            at = to


def decode_pieces(docs: DataFrame, model_file: str, ids: str = "piece_ids", name: str = "text") -> DataFrame:
    """``docs`` with the text that ids spell, without the leading blank; null for null."""
    ensure_package_on_executors(docs.sparkSession)
    model = _load(docs.sparkSession, model_file)
    kept = [c for c in docs.columns if c.lower() != name.lower()]
    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField("decoded_text", T.StringType())])

    def run(batches):
        pieces = Pieces(model.value)
        for batch in _id_slices(batches, ids):
            col = batch.column(ids)
            n = pc.fill_null(pc.list_value_length(col), 0).to_numpy(zero_copy_only=False)
            values = col.flatten().to_numpy(zero_copy_only=False)
            data = take_runs(pieces.size, pieces.flat, values)
            cut = np.concatenate([[0], np.cumsum(pieces.size[values])])[np.concatenate([[0], np.cumsum(n)])]
            # the leading blank is not part of the text
            texts = [data[a + 1:b].tobytes().decode("utf-8", "replace") for a, b in zip(cut[:-1], cut[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [pa.array(texts, pa.string(), mask=np.array(col.is_null()))],
                                             [*kept, "decoded_text"])

    return docs.select(*dict.fromkeys([*kept, ids])).mapInArrow(run, schema).withColumnRenamed("decoded_text", name)


def model_path(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of all documents and the text decoded from them."""
    docs, model = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), model_path(tokenizer_dir)
    decoded = decode_pieces(encode_pieces(docs, model, keep=["doc_id"]), model)
    return decoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "text")
