"""Groups of near copies by the weighted overlap of word shingles.

Texts are bags of five-word shingles; two are near copies if the bags' weighted
Jaccard similarity is at least 0.8. Signatures follow BagMinHash (Ertl, 2018):
each shingle owns Poisson processes over doubling ranges of weight, a random
point counts if the shingle's weight reaches the point's level, and a register
keeps its earliest point. Registers of two bags agree as often as the bags
overlap, and only points early enough to matter are ever drawn.

Equal texts are merged first. Texts that share a band of registers are then
compared through one representative of the band; what that leaves apart is
compared directly. A group of copies so costs one comparison a text and band,
and no link between different texts is given up.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.llm.arrow_text import Words, append, mix, shingles, slices
from geoweave.llm.scratch import settle
from geoweave.operators.graph import connected_components
from geoweave.session import ensure_package_on_executors

SIMILARITY = 0.8
REGISTERS = 64
#: Registers in a band: 16 bands of 4 find a pair of similarity 0.8 with probability 0.9998.
BAND = 4

#: Integers of 64 bits that tell which shingles a text may have.
PRESENT = 24

_STEP, _LEVEL = np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB)


def bags(hashes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each document: document, 40 bits of the hash, and how often it occurs."""
    packed = np.sort((doc.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    first = np.flatnonzero(np.concatenate([[True], packed[1:] != packed[:-1]])) if len(packed) else np.zeros(0, np.int64)
    count = np.diff(np.append(first, len(packed)))
    packed = packed[first]
    return (packed >> np.uint64(40)).astype(np.int64), packed & np.uint64((1 << 40) - 1), count


def bag_signatures(doc: np.ndarray, item: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
    """Registers (n x REGISTERS, times of earliest points) of n weighted bags; empty bags have infinities."""
    out = np.full(n * REGISTERS, np.inf)
    total = np.bincount(doc, weight, n)
    until = (np.log(REGISTERS) + 4) / np.maximum(total, 1)
    # weights are discretised in ones; level 0 covers (0, 1], level k covers (2^(k-1), 2^k]
    levels = np.ceil(np.log2(weight)).astype(np.int64) + 1
    which = np.repeat(np.arange(len(doc)), levels)
    level = np.arange(len(which)) - np.repeat(np.cumsum(levels) - levels, levels)
    below = np.where(level > 0, 1 << np.maximum(level - 1, 0), 0)
    width = np.maximum(below, 1).astype(float)
    seed = mix(item[which] + level.astype(np.uint64) * _LEVEL)
    home, reach = doc[which], weight[which] - below
    open_ = total > 0
    while open_.any():
        live = np.flatnonzero(open_[home])
        time, k = np.zeros(len(live)), 0
        while len(live):
            k += 1
            random = mix(seed[live] + np.uint64(k * int(_STEP) % (1 << 64)))
            time = time - np.log1p((random >> np.uint64(11)) * -2.0 ** -53) / (width[live] * REGISTERS)
            early = time < until[home[live]]
            live, time, random = live[early], time[early], mix(random[early])
            counts = (random >> np.uint64(11)) * 2.0 ** -53 * width[live] < reach[live]
            np.minimum.at(out, home[live[counts]] * REGISTERS + (random[counts] % np.uint64(REGISTERS)).astype(np.int64), time[counts])
        # a bag with a register still empty goes on for twice as long
        open_ &= np.isinf(out.reshape(n, REGISTERS)).any(axis=1)
        until[open_] *= 2
    return out.reshape(n, REGISTERS)


def similarity(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the shingle bags of paired texts; 0 if both are empty."""
    sides = []
    for col in (a, b):
        h, doc = shingles(Words(col))
        order = np.lexsort((h, doc))
        h, doc = h[order], doc[order]
        first = np.flatnonzero(np.concatenate([[True], (h[1:] != h[:-1]) | (doc[1:] != doc[:-1])])) if len(h) else np.zeros(0, np.int64)
        sides.append((mix(h[first] ^ mix(doc[first].astype(np.uint64))), doc[first], np.diff(np.append(first, len(h)))))
    (x, doc, n), (y, other, m) = sides
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    common = np.bincount(doc[i], np.minimum(n[i], m[j]), len(a))
    return common / np.maximum(np.bincount(doc, n, len(a)) + np.bincount(other, m, len(a)) - common, 1)


def _bands():
    def compute(col):
        h, doc = shingles(Words(col))
        doc, item, weight = bags(h, doc)
        registers = bag_signatures(doc, item, weight, len(col)).view(np.uint64)
        bands = np.zeros((len(col), REGISTERS // BAND), np.uint64)
        for k in range(BAND):
            bands = mix(bands ^ registers[:, k::BAND])
        some = np.bincount(doc, minlength=len(col)) > 0
        cut = np.concatenate([[0], np.cumsum(np.where(some, bands.shape[1], 0))])
        # one bit for each shingle, by its hash
        present = np.zeros(len(col) * PRESENT, np.uint64)
        np.bitwise_or.at(present, doc * PRESENT + (item % np.uint64(PRESENT)).astype(np.int64), np.uint64(1) << (item >> np.uint64(20) & np.uint64(63)))
        return [pa.ListArray.from_arrays(pa.array(cut, pa.int32()), pa.array(bands[some].reshape(-1).view(np.int64))),
                pa.ListArray.from_arrays(pa.array(np.arange(0, len(present) + 1, PRESENT), pa.int32()), pa.array(present.view(np.int64))),
                pa.array(np.bincount(doc, weight, len(col)).astype(np.int64))]
    return compute


def _similar(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) of text numbers whose bags are near copies."""
    ensure_package_on_executors(pairs.sparkSession)

    def run(batches):
        for batch in slices(batches, "text_a", "text_b"):
            near = pa.array(similarity(batch.column("text_a"), batch.column("text_b")) >= threshold)
            yield pa.RecordBatch.from_arrays([batch.column(c).filter(near) for c in ("a", "b")], ["a", "b"])

    a, b = (texts.select(F.col("number").alias(k), F.col("text").alias(f"text_{k}")) for k in "ab")
    return pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _may_be_near(a: str, b: str, threshold: float) -> Column:
    """Whether two bags can be similar enough: each bit that only one of them has stands for a shingle the other lacks."""
    def enough(common):
        return common * (1 + threshold) + 1e-6 >= threshold * (F.col(f"{a}size") + F.col(f"{b}size"))
    only_a = sum(F.bit_count(F.get(f"{a}present", F.lit(k)).bitwiseAND(F.bitwise_not(F.get(f"{b}present", F.lit(k))))) for k in range(PRESENT))
    # the other way round only for what is left, as a loop that keeps the compiled code of the first test small
    only_b = F.aggregate(F.zip_with(f"{b}present", f"{a}present", lambda p, q: F.bit_count(p.bitwiseAND(F.bitwise_not(q)))), F.lit(0), lambda n, k: n + k)
    return enough(F.col(f"{a}size") - only_a) & enough(F.col(f"{b}size") - only_b)


def _classes(docs: DataFrame, record: str, text: str, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Rows with a text (record, h, g), and each distinct text (h, g) with its class: class_id, and whether it is the one to keep."""
    key = F.struct(F.xxhash64(text).alias("h"), F.xxhash64(F.col(text), F.lit(1)).alias("g"))
    rows = settle(append(docs.select(F.col(record).alias("record"), F.col(text).alias("text"), key.alias("text_key")).where("text IS NOT NULL"),
                         _bands, [T.StructField("bands", T.ArrayType(T.LongType())), T.StructField("present", T.ArrayType(T.LongType())),
                                 T.StructField("size", T.LongType())], keep=["record", "text_key"]), "bands")
    texts = settle(rows.groupBy("text_key.h", "text_key.g").agg(F.min("record").alias("least"), F.first("bands").alias("bands"), F.first("present").alias("present"), F.first("size").alias("size"))
                   .withColumn("number", F.monotonically_increasing_id()), "texts")

    # texts that share a band, each with the band's head: the text that shares most bands with most others,
    # so the least altered one of a group of copies
    band = texts.select("number", F.posexplode("bands").alias("band", "value"))
    sharing = settle(band.join(band.groupBy("band", "value").agg(F.count("*").alias("n")).where("n > 1"), ["band", "value"]), "band-sharing")
    central = sharing.join(sharing.groupBy("number").agg(F.sum("n").alias("others")), "number")
    heads = central.groupBy("band", "value").agg(F.max_by("number", F.struct("others", "number")).alias("head"))
    members = settle(sharing.join(heads, ["band", "value"]), "band-members")
    stars = members.where("number != head").select(F.col("head").alias("a"), F.col("number").alias("b")).distinct()

    # their texts: one row of ``docs`` for each
    wanted = texts.join(members.select("number").distinct(), "number", "left_semi").select("number", "h", "g", F.col("least").alias("record"))
    source = docs.select(F.col(record).alias("record"), F.col(text).alias("text"), key.alias("k")).select("record", "text", "k.h", "k.g")
    match = [source["h"] == wanted["h"], source["g"] == wanted["g"], source["record"].eqNullSafe(wanted["record"])]
    bodies = settle(source.join(wanted, match).select("number", "text").dropDuplicates(["number"]), "band-texts")

    near = settle(_similar(stars, bodies, threshold), "near-stars")
    label = settle(connected_components(near, "a", "b"), "near-labels")

    # bands whose texts still lie in several groups: compare across groups, all but the band's largest with every
    # other, unless their shingles can't overlap enough
    placed = members.where("n > 2").join(label.withColumnRenamed("node", "number"), "number", "left") \
        .select("band", "value", "number", F.coalesce("component", "number").alias("part"))
    parts = placed.groupBy("band", "value", "part").agg(F.count("*").alias("n"))
    split = parts.groupBy("band", "value").agg(F.count("*").alias("parts"), F.max_by("part", F.struct("n", "part")).alias("largest")).where("parts > 1")
    apart = settle(placed.join(split, ["band", "value"]).join(texts.select("number", "present", "size"), "number"), "parts-apart")
    left = apart.where("part != largest").select("band", "value", *[F.col(c).alias(f"x_{c}") for c in ("number", "part", "present", "size")])
    across = left.join(apart, ["band", "value"]).where(
        (F.col("part") != F.col("x_part")) & ((F.col("part") == F.col("largest")) | (F.col("x_number") < F.col("number")))
        & _may_be_near("x_", "", threshold)) \
        .select(F.least("x_number", "number").alias("a"), F.greatest("x_number", "number").alias("b")).distinct()
    more = settle(_similar(across, bodies, threshold), "near-across")
    if not more.isEmpty():
        label = settle(connected_components(near.union(more), "a", "b"), "near-labels")

    numbered = texts.join(label.withColumnRenamed("node", "number"), "number", "left") \
        .select("h", "g", "least", F.coalesce("component", "number").alias("part"))
    heads = numbered.groupBy("part").agg(F.min(F.struct(F.col("least").isNull().alias("unnamed"), "least", "h", "g")).alias("head"))
    classes = numbered.join(heads, "part").select(
        "h", "g", F.col("head.least").alias("class_id"), ((F.col("h") == F.col("head.h")) & (F.col("g") == F.col("head.g"))).alias("stays"), "least")
    return rows.select("record", "text_key.h", "text_key.g"), classes


def near_duplicates(docs: DataFrame, record: str = "doc_id", text: str = "text", threshold: float = SIMILARITY) -> DataFrame:
    """One row for each row of ``docs``: its record id and ``class_id``.

    ``class_id`` is the least record id among texts linked by near copies, directly
    or through others. Equal texts are copies, also texts without words. A text
    of fewer than five words has one shingle. A null text is no copy of
    anything: its class is its own record id.
    """
    rows, classes = _classes(docs, record, text, threshold)
    none = docs.where(F.col(text).isNull()).select(F.col(record).alias("record"), F.col(record).alias("class_id"))
    return rows.join(classes, ["h", "g"]).select("record", "class_id").union(none).withColumnRenamed("record", record)


def drop_near_duplicates(docs: DataFrame, record: str = "doc_id", text: str = "text", threshold: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each group of near copies: the one with the least record id.

    Rows without text stay. Of rows equal in id and text one stays.
    """
    _, classes = _classes(docs, record, text, threshold)

    def name(column):
        return F.coalesce(F.col(column).cast("string"), F.lit(""))
    heads = classes.where("stays").select(name("least").alias("kept_name"), F.col("h").alias("kept_h"), F.col("g").alias("kept_g"))
    keys = {"kept_name": name(record), "kept_h": F.xxhash64(text), "kept_g": F.xxhash64(F.col(text), F.lit(1))}
    kept = docs.where(F.col(text).isNotNull()).withColumns(keys).join(heads, list(keys), "left_semi").dropDuplicates(list(keys))
    return kept.select(docs.columns).union(docs.where(F.col(text).isNull()))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs).select("doc_id", "class_id")
