"""Text columns inside Arrow batches: bounded slices, word hashes and appended columns.

The operators of this package that leave the JVM work on whole Arrow columns
with NumPy. Here a column's UTF-8 buffer is read as one byte array, so words
are found and hashed without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.session import ensure_package_on_executors

#: Text bytes handled at once; a longer single text is handled alone.
SLICE_BYTES = 4 << 20
#: Bytes whose words are hashed together.
HASHED_BYTES = 1 << 18

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = x + _GOLDEN
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_table() -> tuple[np.ndarray, np.ndarray]:
    """Per byte: A-Z lower-cased with separators as 0, and a random 64-bit value (0 for separators)."""
    fold = np.arange(256, dtype=np.uint8)
    fold[0x41:0x5B] += 0x20
    for lo, hi in ((0x00, 0x30), (0x3A, 0x41), (0x5B, 0x61), (0x7B, 0x80)):
        fold[lo:hi] = 0
    value = mix(fold.astype(np.uint64))
    value[fold == 0] = 0
    return fold, value


FOLD, _VALUE = _word_table()
_powers = np.ones(1, np.uint64)


def powers(n: int) -> np.ndarray:
    """The first n powers of the hash step, modulo 2**64."""
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 2 * len(_powers)), _STEP)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    return _powers[:n]


def flat(col: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and where each row starts (one more at the end)."""
    if col.null_count:
        col = pc.fill_null(col, "")
    wide = pa.types.is_large_string(col.type) or pa.types.is_large_binary(col.type)
    if len(col) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(col.buffers()[1], np.int64 if wide else np.int32)[col.offset:col.offset + len(col) + 1]
    data = np.frombuffer(col.buffers()[2], np.uint8) if col.buffers()[2] else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets.astype(np.int64) - int(offsets[0])


class Words:
    """The words of a text column: runs of a-z, 0-9 and non-ASCII bytes after lower-casing A-Z.

    ``hash`` has one 64-bit value a word, equal for equal words; ``first[d]`` is
    the number of words before document d; ``start`` is each word's first byte.
    """

    def __init__(self, col: pa.Array):
        self.data, self.offsets = flat(col)
        n = len(self.data)
        inside = FOLD[self.data] != 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        texts = self.offsets[:-1][self.offsets[:-1] < self.offsets[1:]]
        begins[texts] = inside[texts]
        self.inside = inside
        self.start = np.flatnonzero(begins)
        self.first = np.searchsorted(self.start, self.offsets)
        if not len(self.start):
            self.hash = np.zeros(0, np.uint64)
            return
        self.hash = np.empty(len(self.start), np.uint64)
        bounds = np.append(self.start, n)
        a = 0
        while a < len(self.start):
            # some words at a time, so the terms of their bytes stay few
            b = max(a + 1, int(np.searchsorted(self.start, bounds[a] + HASHED_BYTES)))
            at = np.arange(bounds[a], bounds[b]) - np.repeat(self.start[a:b], np.diff(bounds[a:b + 1]))
            terms = powers(int(at.max()) + 1)[at]
            terms *= _VALUE[self.data[bounds[a]:bounds[b]]]
            self.hash[a:b] = mix(np.add.reduceat(terms, self.start[a:b] - bounds[a]))
            a = b

    def ends(self) -> np.ndarray:
        """The byte after each word."""
        last = self.inside.copy()
        last[:-1] &= ~self.inside[1:]
        tails = self.offsets[1:][self.offsets[:-1] < self.offsets[1:]] - 1
        last[tails] = self.inside[tails]
        return np.flatnonzero(last) + 1


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run of ``size`` words within a document, and their document numbers, in order.

    A document of fewer words, but not none, has one shingle of all its words.
    """
    h, first = words.hash, words.first
    count = np.diff(first)
    p = powers(size + 1)
    full = np.maximum(count - size + 1, 0)
    doc = np.repeat(np.arange(len(count)), full)
    at = np.arange(len(doc)) - np.repeat(np.cumsum(full) - full, full) + first[doc]
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        out += h[at + k] * p[k]
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        value = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            has = count[short] > k
            value[has] += h[first[short[has]] + k] * p[k]
        out, doc = np.concatenate([out, value + count[short].astype(np.uint64)]), np.concatenate([doc, short])
        order = np.argsort(doc, kind="stable")
        out, doc = out[order], doc[order]
    return mix(out), doc


def slices(batches: Iterator[pa.RecordBatch], *texts: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes in its text columns, or one longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = sum(pc.fill_null(pc.binary_length(batch.column(t)), 0).to_numpy(zero_copy_only=False).astype(np.int64) for t in texts)
        total, at = np.cumsum(size), 0
        while at < batch.num_rows:
            done = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, done + limit, "right")))
            yield batch.slice(at, to - at)
            at = to


def append(df: DataFrame, make: Callable[[], Callable[[pa.Array], list]], fields: list[T.StructField],
           text: str = "text", keep: list[str] | None = None, limit: int = SLICE_BYTES) -> DataFrame:
    """``df`` with columns computed from its text column, a bounded slice of rows at a time.

    ``make`` runs once in each task and returns the function from the text
    column to one array a field. ``keep`` names the columns to carry over (all
    by default). A new column replaces a carried one of the same name.
    """
    ensure_package_on_executors(df.sparkSession)
    keep = df.columns if keep is None else keep
    inner = [f"appended_{k}_{f.name}" for k, f in enumerate(fields)]
    kept = [c for c in keep if c.lower() not in {f.name.lower() for f in fields}]
    schema = T.StructType([df.schema[c] for c in kept]
                          + [T.StructField(n, f.dataType) for n, f in zip(inner, fields, strict=True)])

    def run(batches):
        compute = make()
        for part in slices(batches, text, limit=limit):
            yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + compute(part.column(text)), kept + inner)

    read = df.select(*[F.col(f"`{c}`") for c in dict.fromkeys([*kept, text])])
    return read.mapInArrow(run, schema).select(
        *[F.col(f"`{c}`") for c in kept], *[F.col(f"`{n}`").alias(f.name) for n, f in zip(inner, fields, strict=True)])
