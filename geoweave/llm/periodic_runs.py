"""Stretches of text that repeat a period, such as a paragraph pasted many times over.

A run is a longest stretch of words in which words ``period`` apart are equal.
Texts are cut into overlapping tiles, one size of tile for each octave of
periods, so a long text is searched by many tasks. Within a tile, every run of
periods g to 2g covers one of the points g words apart; the words around such a
point are compared with those up to 2g further on by Z-functions, which take
linear time. What the tiles find are pieces of runs. They are gathered by text
and period, and pieces that overlap by a period are one run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.llm.arrow_text import append, slices
from geoweave.llm.scratch import settle
from geoweave.session import ensure_package_on_executors

#: Words of a run at least, and periods it holds at least.
MIN_WORDS, MIN_PERIODS = 12, 2
#: Words in the smallest tile. It serves all periods up to an eighth of it; each octave above has tiles twice as long.
TILE = 4096

RUN = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")])
_TILES = "h long, g long, offset long, low int, high int, words binary"


def split_words(col: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of a text column, end to end, and the number of words before each row (one more at the end)."""
    texts = pc.ascii_trim_whitespace(pc.fill_null(col, ""))
    count = pc.list_value_length(lists := pc.ascii_split_whitespace(texts)).to_numpy(zero_copy_only=False).astype(np.int64)
    some = pc.binary_length(texts).to_numpy(zero_copy_only=False) > 0
    words = pc.list_flatten(lists)
    return words.filter(pc.not_equal(words, "")), np.concatenate([[0], np.cumsum(np.where(some, count, 0))])


def tiles_of(n: int) -> list[tuple[int, int, int, int]]:
    """Tiles of a text of n words: first word, end, and the least and greatest octave of periods to search.

    Neighbouring tiles share two of their longest periods, so a run reaches each tile it
    crosses with two periods or more.
    """
    out, low, size, top = [], 0, TILE, max(0, n // MIN_PERIODS).bit_length() - 1
    while low <= top:
        high = (size // 8).bit_length() - 2
        if n <= size or high >= top:
            return [*out, (0, n, low, top)]
        step = size - MIN_PERIODS * (2 << high)
        out += [(a, min(n, a + size), low, high) for a in range(0, max(1, n - size + step), step)]
        low, size = high + 1, size * 2
    return out


def z_function(s: list[int]) -> list[int]:
    """For each place in s, how many items from there on agree with the beginning of s."""
    n = len(s)
    z = [0] * n
    if n:
        z[0] = n
    left = right = 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and s[k] == s[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def _around(words: np.ndarray, at: int, begin: int, end: int, g: int, least: int) -> list[tuple[int, int, int]]:
    """Stretches (period, start, end) of periods ``least`` to 2g - 1 that hold ``at`` and the word a period on.

    They reach at most as far as the next such point on either side, so that each costs linear time.
    """
    ahead = z_function(words[at:min(end, at + 3 * g)].tolist()) + [0]
    back, last = max(begin, at - g), min(end, at + 2 * g - 1)
    before = words[back:at][::-1].tolist()
    behind = z_function([*before, -1, *words[back:last][::-1].tolist()])[len(before) + 1:] + [0]
    out = []
    for q in range(least, min(2 * g, end - at + 1)):
        f, b = ahead[q], behind[last - at - q]
        if f >= g or b >= g or f + b >= max(MIN_WORDS, MIN_PERIODS * q) - q:
            out.append((q, at - b, at + q + f))
    return out


def pieces(words: np.ndarray, first: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Rows (tile, period, start, end) of the longest repeating stretches within tiles laid end to end."""
    n = np.diff(first)
    # a different negative number after each tile, so that nothing matches across
    spaced = np.insert(words.astype(np.int64), first[1:], -2 - np.arange(len(n)))
    first = first + np.arange(len(first))
    padded = np.concatenate([np.full(3, -1), spaced])
    found = []
    # runs have 12 words, so points four words apart serve all periods up to 7
    for k in range(2, int(high.max(initial=-1)) + 1):
        g, least = 1 << k, 1 if k == 2 else 1 << k
        width = 2 * g - least
        here = np.flatnonzero((low <= k) & (k <= high) & (n >= max(MIN_WORDS, MIN_PERIODS * least)))
        points = n[here] // g
        tile = np.repeat(here, points)
        at = first[tile] + g * (np.arange(len(tile)) - np.repeat(np.cumsum(points) - points, points))
        room = np.concatenate([padded, np.full(2 * g + 8, -1)])
        for part in np.array_split(np.arange(len(at)), max(1, len(at) * g >> 19)):
            p = at[part]
            # a run goes on for three words or more to one side of a point in it
            later = np.lib.stride_tricks.sliding_window_view(room, width + 5)[p + least]
            right, left = np.ones((2, len(p), width), bool)
            for i in range(3):
                right &= later[:, 3 + i:3 + i + width] == padded[np.minimum(p + 3 + i, len(padded) - 1)][:, None]
                left &= later[:, 2 - i:2 - i + width] == padded[p + 2 - i][:, None]
            for j in part[(right | left).any(axis=1)]:
                t = tile[j]
                found += [(t, q, a - first[t], b - first[t]) for q, a, b in _around(spaced, int(at[j]), int(first[t]), int(first[t] + n[t]), g, least)]
    rows = np.array(found, np.int64).reshape(-1, 4)
    rows = rows[np.lexsort(rows.T[::-1])]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1) | (rows[1:, 2] + rows[1:, 1] > rows[:-1, 3])
    begins = np.flatnonzero(new)
    out = rows[begins]
    if len(out):
        out[:, 3] = np.maximum.reduceat(rows[:, 3], begins)
    return out[out[:, 3] - out[:, 2] >= np.maximum(MIN_WORDS, MIN_PERIODS * out[:, 1])]


def shortest(rows: np.ndarray) -> np.ndarray:
    """Rows (tile, period, start, end) without stretches that also have a shorter period, by tile, start and period.

    A stretch of period q also has the periods 2q, 3q and so on, with the same ends.
    """
    rows = rows[np.lexsort((rows[:, 1], rows[:, 3], rows[:, 2], rows[:, 0]))]
    same = np.zeros(len(rows), bool)
    same[1:] = (rows[1:, [0, 2, 3]] == rows[:-1, [0, 2, 3]]).all(axis=1)
    rows = rows[~same]
    return rows[np.lexsort((rows[:, 1], rows[:, 2], rows[:, 0]))]


def _codes(words: pa.Array) -> np.ndarray:
    return words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int32)


def _cut(batches):
    for batch in slices(batches, "text"):
        words, first = split_words(batch.column("text"))
        code = _codes(words)
        rows = [(d, *t) for d in np.flatnonzero(np.diff(first) >= MIN_WORDS) for t in tiles_of(int(first[d + 1] - first[d]))]
        doc, a, b, low, high = np.array(rows, np.int64).reshape(-1, 5).T
        yield pa.RecordBatch.from_arrays(
            [batch.column(c).take(pa.array(doc)) for c in ("h", "g")]
            + [pa.array(a), pa.array(low, pa.int32()), pa.array(high, pa.int32()),
               pa.array([code[first[d] + x:first[d] + y].tobytes() for d, x, y in zip(doc, a, b, strict=True)], pa.binary())],
            ["h", "g", "offset", "low", "high", "words"])


def _solve(batches):
    for batch in slices(batches, "words"):
        col = batch.column("words")
        first = np.concatenate([[0], np.cumsum(pc.binary_length(col).to_numpy(zero_copy_only=False).astype(np.int64) // 4)])
        words = np.frombuffer(b"".join(col.to_pylist()), np.int32)
        low, high = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("low", "high"))
        tile, period, start, end = pieces(words, first, low, high).T
        offset = batch.column("offset").to_numpy(zero_copy_only=False)[tile]
        yield pa.RecordBatch.from_arrays(
            [batch.column(c).take(pa.array(tile)) for c in ("h", "g")] + [pa.array(period), pa.array(start + offset), pa.array(end + offset)],
            ["h", "g", "period", "start", "end"])


def _key(text: str) -> dict[str, Column]:
    return {"h": F.xxhash64(text), "g": F.xxhash64(F.col(text), F.lit(1))}


def find_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Runs of each distinct text that has any: h and g (two hashes of the text), and ``runs`` by start, then period.

    The tiles of all texts are spread over the tasks.
    """
    ensure_package_on_executors(docs.sparkSession)
    texts = docs.where(F.col(text).isNotNull()).select(F.col(text).alias("text")).withColumns(_key("text"))
    found = texts.mapInArrow(_cut, _TILES).repartition("h", "g", "low", "offset") \
        .mapInArrow(_solve, "h long, g long, period long, start long, end long").distinct()

    # pieces of one period that overlap by a period belong to one run
    along = Window.partitionBy("h", "g", "period").orderBy("start", "end")
    apart = F.col("start") + F.col("period") > F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    stitched = found.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("nth", F.sum("new").over(along)) \
        .groupBy("h", "g", "period", "nth").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    # a stretch of period q also has the periods 2q, 3q and so on
    runs = stitched.groupBy("h", "g", "start", "end").agg(F.min("period").alias("period"))
    ordered = F.array_sort(F.collect_list(F.struct("start", "period", "end")))
    return runs.groupBy("h", "g").agg(ordered.alias("runs")).withColumn("runs", F.transform("runs", lambda r: F.struct(
        r["start"].alias("start"), (r["end"] - r["start"]).alias("length"), r["period"].alias("period"))).cast(T.ArrayType(RUN)))


def _collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words outside the repeats of the runs (start, length, period), with single blanks."""
    if len(runs):
        edge = np.zeros(len(words) + 1, np.int64)
        np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
    return b" ".join(words)


def _finish(part: pa.RecordBatch, carried: list[str], first: np.ndarray, runs: np.ndarray) -> pa.RecordBatch:
    """The carried columns with runs and collapsed text; first[d] runs lie before those of row d."""
    texts = [_collapse((t.as_py() or "").encode().split(), runs[a:b]) for t, a, b in zip(part.column("text"), first[:-1], first[1:], strict=True)]
    found = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in runs.T], ["start", "length", "period"])
    return pa.RecordBatch.from_arrays(
        [part.column(c) for c in carried] + [pa.ListArray.from_arrays(pa.array(first, pa.int32()), found), pa.array(texts, pa.binary()).cast(pa.string())],
        [*carried, "runs", "collapsed"])


def with_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``runs``, the repeating stretches of each text, and ``collapsed``, the text without repeats.

    Words are separated by blanks, tabs and line ends. A run has at least 12
    words and two periods; ``runs`` is an array of (start, length, period), in
    words. ``collapsed`` keeps the first period of each run and has single
    blanks. Texts without runs have an empty array, and null and empty texts an
    empty ``collapsed``. Repeated rows are kept. New columns replace carried
    ones of the same name.
    """
    ensure_package_on_executors(docs.sparkSession)
    names = [c for c in docs.columns if c.lower() not in ("runs", "collapsed")]
    carried = [f"carried_{k}" for k in range(len(names))]
    rows = docs.select(*[F.col(f"`{c}`").alias(k) for c, k in zip(names, carried, strict=True)], F.col(text).alias("text"))
    schema = T.StructType([rows.schema[c] for c in carried]
                          + [T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])

    def whole(batches):
        for part in slices(batches, "text"):
            words, first = split_words(part.column("text"))
            n = np.diff(first)
            found = shortest(pieces(_codes(words), first, np.zeros(len(n), int), np.full(len(n), int(n.max()).bit_length())))
            runs = np.stack([found[:, 2], found[:, 3] - found[:, 2], found[:, 1]], axis=1)
            yield _finish(part, carried, np.searchsorted(found[:, 0], np.arange(len(n) + 1)), runs)

    def joined(batches):
        for part in slices(batches, "text"):
            runs = [[(r["start"], r["length"], r["period"]) for r in x or ()] for x in part.column("runs").to_pylist()]
            yield _finish(part, carried, np.cumsum([0, *map(len, runs)]), np.array([r for x in runs for r in x], np.int64).reshape(-1, 3))

    # a text of so few characters fits into one tile, so there is nothing to stitch
    fits = F.coalesce(F.length("text") < 2 * TILE, F.lit(True))
    short = rows.where(fits).mapInArrow(whole, schema)
    long = rows.where(~fits)
    runs = settle(find_runs(long), "runs")
    # runs grow with the documents, so neither side is ever broadcast
    stitched = long.withColumns(_key("text")).join(runs.hint("merge"), ["h", "g"], "left").drop("h", "g").mapInArrow(joined, schema)
    return short.union(stitched).select(*[F.col(k).alias(c) for c, k in zip(names, carried, strict=True)], "runs", "collapsed")


def run_summary(docs: DataFrame, record: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document its number of runs, the longest one, and digests of all runs and of the text without repeats.

    Of runs of equal length the first counts, then the one of smaller period; without runs its columns are null.
    """
    found = with_runs(docs.select(record, text), text)
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("under"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return found.withColumn("best", best).select(
        record, F.size("runs").cast("long").alias("n_runs"), (-F.col("best.before")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.under")).alias("period"), F.floor(1000 * F.col("best.length") / -F.col("best.under")).cast("long").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
