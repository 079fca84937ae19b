"""Find benchmark passages in training documents.

Benchmark items are cut into windows of consecutive words. Each task indexes its
slice of documents (an FM-index over word codes), looks up every window, and
merges the words that occurrences cover into removal spans. A word that no
benchmark item has cannot be in an occurrence, so the index holds only the
stretches between such words; no row is shuffled.

The benchmark goes to the tasks in blocks of bounded size, so it may be larger
than the driver's memory.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.llm.arrow_text import Words, append
from geoweave.llm.phrase_index import PhraseIndex

#: Benchmark text sent to the tasks at once, in characters.
BLOCK_CHARS = 8 << 20

SPAN = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
FIELDS = [T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
          T.StructField("items", T.ArrayType(T.StringType())), T.StructField("spans", T.ArrayType(SPAN))]


class Windows:
    """The distinct windows of a block of items, as rows of word codes (from 1)."""

    def __init__(self, ids: list[str], texts: list[str | None], width: int):
        self.ids = np.array(ids, dtype=object)
        words = Words(pa.array(texts, pa.string()))
        self.vocabulary, code = np.unique(words.hash, return_inverse=True)
        count = np.diff(words.first)
        n = np.where(count >= width, count - width + 1, np.minimum(count, 1))
        item = np.repeat(np.arange(len(ids)), n)
        at = words.first[item] + np.arange(len(item)) - np.repeat(np.cumsum(n) - n, n)
        rows = np.zeros((len(item), width), np.int64)
        length = np.minimum(count[item], width)
        for k in range(width):
            has = length > k
            rows[has, k] = code[at[has] + k] + 1
        self.rows, of = np.unique(rows, axis=0, return_inverse=True)
        self.length = (self.rows > 0).sum(axis=1)
        pairs = np.unique(np.stack([of.reshape(-1), item], axis=1), axis=0) if len(item) else np.zeros((0, 2), np.int64)
        self.item = pairs[:, 1]
        self.item_from = np.searchsorted(pairs[:, 0], np.arange(len(self.rows) + 1))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.vocabulary >> np.uint64(44)] = True

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """Codes of words; 0 for words that no item has."""
        out = np.zeros(len(hashes), np.int64)
        rest = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.vocabulary, hashes[rest]), len(self.vocabulary) - 1)
        same = self.vocabulary[at] == hashes[rest]
        out[rest[same]] = at[same] + 1
        return out

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Occurrences in a slice of documents: first word, number of words, window."""
        none = np.zeros(0, np.int64)
        if not len(self.rows) or not len(words.hash):
            return none, none, none
        code = self.codes(words.hash)
        # stretches of known words within one document, at least as long as the shortest window
        run = code > 0
        edge = np.zeros(len(code) + 1, bool)
        edge[words.first] = True
        begins = np.flatnonzero(run & (edge[:-1] | ~np.concatenate([[False], run[:-1]])))
        ends = np.flatnonzero(run & (edge[1:] | ~np.concatenate([run[1:], [False]]))) + 1
        long = ends - begins >= self.length.min()
        begins, size = begins[long], (ends - begins)[long]
        if not len(begins):
            return none, none, none
        # laid end to end with a separator after each
        at = np.arange(int((size + 1).sum())) - np.repeat(np.cumsum(size + 1) - size - 1, size + 1) + np.repeat(begins, size + 1)
        laid = code[np.minimum(at, len(code) - 1)]
        laid[np.cumsum(size + 1) - 1] = 0
        index = PhraseIndex(laid)
        low, high = index.search(self.rows, self.length)
        times = np.maximum(high - low, 0)
        window = np.repeat(np.arange(len(times)), times)
        rows = np.repeat(low, times) + np.arange(len(window)) - np.repeat(np.cumsum(times) - times, times)
        return at[index.locate(rows)], self.length[window], window


def _blocks(spark: SparkSession, phrases: DataFrame, item: str, text: str, width: int) -> list:
    out, ids, texts, chars = [], [], [], 0
    for row in phrases.select(F.col(item).cast("string"), F.col(text)).toLocalIterator():
        ids.append(row[0] or "")
        texts.append(row[1])
        chars += len(row[1] or "")
        if chars >= BLOCK_CHARS:
            out.append(spark.sparkContext.broadcast(Windows(ids, texts, width)))
            ids, texts, chars = [], [], 0
    if ids:
        out.append(spark.sparkContext.broadcast(Windows(ids, texts, width)))
    return out


def _spans(words: Words, hit: np.ndarray, docs: np.ndarray) -> list:
    """For each document, the stretches of text from the first to the last word of each run of hit words."""
    out: list = [[] for _ in range(len(words.offsets) - 1)]
    ends = words.ends() if len(docs) else None
    for d in docs:
        a, b = words.first[d], words.first[d + 1]
        step = np.diff(np.concatenate([[0], hit[a:b].astype(np.int8), [0]]))
        lo, hi = words.offsets[d], words.offsets[d + 1]
        chars = np.concatenate([[0], np.cumsum((words.data[lo:hi] & 0xC0) != 0x80)])
        from_, to = words.start[a + np.flatnonzero(step == 1)], ends[a + np.flatnonzero(step == -1) - 1]
        out[d] = [{"start": int(x), "end": int(y)} for x, y in zip(chars[from_ - lo], chars[to - lo], strict=True)]
    return out


def find_passages(docs: DataFrame, phrases: DataFrame, text: str = "text", keep: list[str] | None = None,
                  item: str = "item_id", phrase: str = "text", width: int = 13) -> DataFrame:
    """``docs`` with the benchmark passages found in each text.

    Adds ``n_words``, ``n_hit`` (words inside any occurrence), ``items`` (ids of
    the items found, as sorted strings) and ``spans`` (merged stretches to
    remove, as character positions). An item shorter than ``width`` words is one
    window. A null or empty text has no words, an item without words is never
    found, and repeated rows are judged alike. New columns replace carried ones
    of the same name.
    """
    blocks = _blocks(docs.sparkSession, phrases, item, phrase, width)

    def make():
        def compute(col):
            words = Words(col)
            n, cover, found = len(col), np.zeros(len(words.hash) + 1, np.int64), [set() for _ in range(len(col))]
            for block in blocks:
                windows = block.value
                at, length, window = windows.find(words)
                np.add.at(cover, at, 1)
                np.add.at(cover, at + length, -1)
                doc = np.searchsorted(words.first, at, "right") - 1
                for d, w in np.unique(np.stack([doc, window], axis=1), axis=0):
                    found[d].update(windows.ids[windows.item[windows.item_from[w]:windows.item_from[w + 1]]])
            hit = np.cumsum(cover[:-1]) > 0
            total = np.concatenate([[0], np.cumsum(hit)])
            n_hit = total[words.first[1:]] - total[words.first[:-1]]
            return [pa.array(np.diff(words.first), pa.int64()), pa.array(n_hit, pa.int64()),
                    pa.array([sorted(x) for x in found], pa.list_(pa.string())),
                    pa.array(_spans(words, hit, np.flatnonzero(n_hit)),
                             pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]
        return compute

    return append(docs, make, FIELDS, text, keep)


def is_contaminated():
    """Whether at least a twentieth of a document's words are benchmark words."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def remove_spans(text: str, spans: str = "spans"):
    """The text without its removal spans."""
    ends = F.concat(F.array(F.lit(0)), F.expr(f"transform({spans}, s -> s.end)"))
    starts = F.concat(F.expr(f"transform({spans}, s -> s.start)"), F.array(F.length(text)))
    return F.concat_ws("", F.zip_with(ends, starts, lambda a, b: F.substring(F.col(text), a + 1, b - a)))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's share of benchmark words, the items found in it, and whether it is contaminated."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"), "spans")
