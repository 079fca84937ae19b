"""Token ids of a corpus as compressed binary files.

Documents are encoded in the order of their ids and written as runs of whole
documents. A run's ids are cut into blocks of fixed size; each block is
transposed into byte planes (all lowest bytes, then all second bytes and so on),
and every plane is compressed with Zstandard. High bytes repeat, so their planes
almost vanish.

The container is Parquet, written by Spark's committer: each row is a run with
its index (part, run, document ids and lengths) beside the planes. A lost executor
leaves no half file, and any file system that Spark writes to will do.
"""

from __future__ import annotations

import itertools
import os
import zlib
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.llm.arrow_text import flat, slices
from geoweave.llm.scratch import settle
from geoweave.session import ensure_package_on_executors

#: Ids in a block, and least ids in a run; a longer document makes a longer run.
BLOCK_IDS = 1 << 16
RUN_IDS = 1 << 19
#: Text bytes encoded together.
TEXT_BYTES = 6 << 20
PLANES = 4

# Kinds of bytes: blanks, letters and digits, punctuation; all others, with the apostrophe of "it's", are never cut off.
_BLANK, _PLAIN, _MARK, _OTHER = 1, 10, 20, 100
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[33:127] = _MARK
for _low, _high in ((48, 58), (65, 91), (97, 123)):
    _KIND[_low:_high] = _PLAIN
_KIND[39] = _OTHER
_KIND[[9, 10, 11, 12, 13, 32]] = _BLANK


def pack(ids: np.ndarray) -> list[list[bytes]]:
    """Blocks of compressed byte planes of 32-bit ids."""
    squeeze = zstandard.ZstdCompressor(level=1).compress
    blocks = (ids[k:k + BLOCK_IDS].astype("<u4") for k in range(0, len(ids), BLOCK_IDS))
    return [[squeeze(np.ascontiguousarray(b.view(np.uint8).reshape(-1, PLANES)[:, k]).tobytes()) for k in range(PLANES)]
            for b in blocks]


def unpack(blocks: list[list[bytes]]) -> np.ndarray:
    """The ids that ``pack`` was given."""
    expand = zstandard.ZstdDecompressor().decompress
    out = [np.stack([np.frombuffer(expand(p), np.uint8) for p in planes], axis=1).reshape(-1).view("<u4") for planes in blocks]
    return np.concatenate(out) if out else np.zeros(0, "<u4")


def take_runs(lengths: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Concatenate the ``wanted`` runs of ``values``, whose run lengths are given."""
    from_ = np.cumsum(lengths) - lengths
    n = lengths[wanted]
    return values[np.arange(int(n.sum())) + np.repeat(from_[wanted] - (np.cumsum(n) - n), n)]


class Remembered:
    """Encodes pieces of text, each distinct one once while it is remembered.

    ``encode`` takes a list of strings and returns how many ids each has and all
    ids end to end. Up to ``most`` pieces are kept between calls.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int = 1 << 20):
        self.encode, self.most = encode, most
        self.known, self.length, self.values = pa.array([], pa.string()), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def __call__(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of every piece, and all their ids."""
        distinct = pieces.dictionary_encode()
        place = pc.index_in(distinct.dictionary, value_set=self.known)
        new = distinct.dictionary.filter(place.is_null())
        if len(self.known) + len(new) > self.most:
            self.known, self.length, self.values = self.known[:0], self.length[:0], self.values[:0]
            new, place = distinct.dictionary, pa.nulls(len(distinct.dictionary), pa.int32())
        if len(new):
            length, values = self.encode(new.to_pylist())
            place = np.where(place.is_null(), len(self.known) + np.cumsum(place.is_null()) - 1, pc.fill_null(place, 0))
            self.known = pa.concat_arrays([self.known, new])
            self.length, self.values = np.concatenate([self.length, length]), np.concatenate([self.values, values.astype(np.uint32)])
        which = np.asarray(place)[distinct.indices.to_numpy()]
        return self.length[which], take_runs(self.length, self.values, which)


def cut_column(data: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The UTF-8 bytes of a column as the strings between cuts, without a copy."""
    ends = np.append(cuts, len(data)).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(cuts), [None, pa.py_buffer(ends), pa.py_buffer(data)])


@cache
def _word_encoder(definition: str) -> Remembered:
    """The encoder of a tokenizer file, one in each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(definition)

    def encode(pieces):
        ids = [e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        length = np.fromiter(map(len, ids), np.int64, len(ids))
        return length, np.fromiter(itertools.chain.from_iterable(ids), np.uint32, int(length.sum()))
    return Remembered(encode)


def encode_texts(encoder: Remembered, col: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts end to end, each closed by ``end``, and how many each text has.

    The tokenizer drops white space and splits letters and digits from
    punctuation before it merges anything, so texts are cut there and each
    distinct piece is encoded once. Special tokens start with ``<|``; where that
    occurs, cuts lie at blanks only.
    """
    data, offsets = flat(col)
    if not len(data):
        return np.full(len(col), end, np.uint32), np.ones(len(col), np.int64)
    kind = _KIND[data]
    data = np.where(kind == _BLANK, np.uint8(32), data)
    cut = np.zeros(len(data), bool)
    cut[1:] = (kind[:-1] == _BLANK) & (kind[1:] != _BLANK)
    if b"<|" not in data.tobytes():
        cut[1:] |= kind[:-1] + kind[1:] == _PLAIN + _MARK
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    at = np.flatnonzero(cut)
    length, ids = encoder(cut_column(data, at))
    before = np.concatenate([[0], np.cumsum(length)])[np.searchsorted(at, offsets)]
    return np.insert(ids, before[1:], end), np.diff(before) + 1


def write_tokens(docs: DataFrame, tokenizer_file: str, end: int, record: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and write all documents in ascending order of ``record``; returns the written runs.

    Null record ids come first, rows with equal ids are ordered by a hash of
    their text, and a null or empty text is written as its end id alone.
    """
    ensure_package_on_executors(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("run", T.IntegerType()), T.StructField("n_ids", T.LongType()),
        T.StructField("records", T.ArrayType(docs.schema[record].dataType)), T.StructField("lengths", T.ArrayType(T.LongType())),
        T.StructField("blocks", T.ArrayType(T.ArrayType(T.BinaryType())))])

    def run(batches):
        encoder, part, number = _word_encoder(definition.value), TaskContext.get().partitionId(), 0
        held: list = []

        def flush():
            ids = np.concatenate([h[1] for h in held])
            lengths = np.concatenate([h[2] for h in held])
            records = pa.concat_arrays([h[0] for h in held])
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([len(ids)], pa.int64()),
                pa.ListArray.from_arrays(pa.array([0, len(records)], pa.int32()), records), pa.array([lengths], pa.list_(pa.int64())),
                pa.array([pack(ids)], pa.list_(pa.list_(pa.binary())))], schema.names)
        for batch in slices(batches, text, limit=TEXT_BYTES):
            ids, lengths = encode_texts(encoder, batch.column(text), end)
            held.append((batch.column(record), ids, lengths))
            if sum(len(h[1]) for h in held) >= RUN_IDS:
                yield flush()
                held, number = [], number + 1
        if held:
            yield flush()

    tie = F.xxhash64(text)
    ordered = docs.select(record, text).repartitionByRange(F.col(record), tie).sortWithinPartitions(F.col(record), tie)
    return settle(ordered.mapInArrow(run, schema), "token-runs")


def read_tokens(runs: DataFrame) -> DataFrame:
    """One row a document from written runs: its record id, ``part``, ``run``, ``offset`` in the run and ``ids``."""
    ensure_package_on_executors(runs.sparkSession)
    record = T.StructField("record", runs.schema["records"].dataType.elementType)
    schema = T.StructType([record, T.StructField("part", T.IntegerType()), T.StructField("run", T.IntegerType()),
                           T.StructField("offset", T.LongType()), T.StructField("ids", T.ArrayType(T.LongType()))])
    return runs.mapInArrow(lambda batches: _documents(batches, lambda ids, cut: pa.ListArray.from_arrays(
        pa.array(cut, pa.int32()), pa.array(ids.astype(np.int64)))), schema)


def _documents(batches, content):
    """Rows of documents from batches of runs; ``content`` makes a column of a run's ids and document bounds."""
    for batch in batches:
        for k in range(batch.num_rows):
            lengths = np.array(batch.column("lengths")[k].values.to_numpy(), np.int64)
            cut = np.concatenate([[0], np.cumsum(lengths)])
            ids = unpack(batch.column("blocks")[k].as_py())
            records, n = batch.column("records")[k].values, len(lengths)
            yield pa.RecordBatch.from_arrays(
                [records, pa.array(np.full(n, batch.column("part")[k].as_py(), np.int32)),
                 pa.array(np.full(n, batch.column("run")[k].as_py(), np.int32)), pa.array(cut[:-1]), content(ids, cut)],
                ["record", "part", "run", "offset", "ids"])


def token_index(runs: DataFrame, record: str = "doc_id") -> DataFrame:
    """Where each document's ids lie in the whole corpus, with their checksum, read from written runs.

    Returns the record id, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian 32-bit integers).
    """
    ensure_package_on_executors(runs.sparkSession)
    schema = T.StructType([
        T.StructField("record", runs.schema["records"].dataType.elementType), T.StructField("part", T.IntegerType()),
        T.StructField("run", T.IntegerType()), T.StructField("offset", T.LongType()), T.StructField("ids", T.StructType([
            T.StructField("n", T.LongType()), T.StructField("crc32", T.LongType())]))])

    def sums(ids, cut):
        raw = memoryview(ids.astype("<u4").tobytes())
        crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in itertools.pairwise(cut.tolist())]
        return pa.StructArray.from_arrays([pa.array(np.diff(cut)), pa.array(crc, pa.int64())], ["n", "crc32"])

    # ids before a run: those of all earlier parts (a row a part) and of earlier runs of its own
    size = runs.select("part", "run", "n_ids")

    def earlier(order):
        return F.coalesce(F.sum("n_ids").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = size.groupBy("part").agg(F.sum("n_ids").alias("n_ids")).select("part", earlier(Window.orderBy("part")).alias("part_from"))
    starts = size.withColumn("run_from", earlier(Window.partitionBy("part").orderBy("run"))).join(parts, "part")
    docs = runs.mapInArrow(lambda batches: _documents(batches, sums), schema)
    return docs.join(starts, ["part", "run"]).select(
        F.col("record").alias(record), (F.col("part_from") + F.col("run_from") + F.col("offset")).alias("start"),
        F.col("ids.n").alias("n_tokens"), F.col("ids.crc32").alias("ids_crc32"))


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all documents, each closed by id 1, and index them from the files."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_index(write_tokens(spark.read.parquet(f"{folder}/documents.parquet"), file, end=1))
