"""Links and groups of embeddings of nearly the same direction.

Random hyperplanes give each vector a few bits, one for the side it lies on.
Vectors at a small angle often agree in all bits of a table, so pairs are sought
among vectors that share a bucket in one of several tables, and each pair found
is compared exactly. Tables are as many as it takes to find a pair just at the
threshold with the wanted probability.

A large group of near copies costs no comparison of all pairs. Equal vectors are
merged first. Vectors are then compared with one vector of each bucket, which
already joins most groups. Members within half the threshold's angle of their
group's mean direction lie within the whole angle of each other, so they are
linked without looking at pairs; only what is left is compared pair by pair.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.llm.scratch import settle
from geoweave.operators.graph import connected_components
from geoweave.session import ensure_package_on_executors

SIMILARITY = 0.93
#: Probability that a pair just at the threshold is found.
RECALL = 0.999


def plan_tables(n: int, threshold: float = SIMILARITY, recall: float = RECALL) -> tuple[int, int]:
    """Bits in a table, so that n unrelated vectors are about one to a bucket, and the number of tables."""
    bits = max(8, n.bit_length())
    found = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - found))


def _flat(col: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The components of all vectors end to end, and the dimension of each."""
    return pc.list_flatten(col).to_numpy(zero_copy_only=False).astype(np.float64), pc.list_value_length(col).to_numpy(zero_copy_only=False)


def units(col: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of length 1 end to end, and where each begins."""
    x, n = _flat(col)
    first = np.cumsum(n) - n
    # the largest component first becomes 1, so that no square overflows
    x = x / np.repeat(np.maximum.reduceat(np.abs(x), first), n)
    return x / np.repeat(np.sqrt(np.add.reduceat(x * x, first)), n), first


def cosines(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Cosine of the angle of paired vectors of equal dimension."""
    (x, first), (y, _) = units(a), units(b)
    return np.add.reduceat(x * y, first)


def _some(batches):
    return (batch for batch in batches if batch.num_rows)


def _buckets(vectors: DataFrame, bits: int, tables: int) -> DataFrame:
    """(number, bucket): the bucket of each vector in each table; vectors of different groups share none."""
    def run(batches):
        for batch in _some(batches):
            x, first = units(batch.column("vector"))
            n = np.diff(np.append(first, len(x)))
            for size in np.unique(n):
                rows = np.flatnonzero(n == size)
                planes = np.random.default_rng(size).standard_normal((size, bits * tables), np.float32)
                side = x[first[rows][:, None] + np.arange(size)].astype(np.float32) @ planes > 0
                code = side.reshape(-1, bits) @ (np.int64(1) << np.arange(bits))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).take(pa.array(np.repeat(rows, tables))) for c in ("number", "label")]
                    + [pa.array(np.full(len(code), size, np.int32)), pa.array(np.tile(np.arange(tables, dtype=np.int32), len(rows))), pa.array(code)],
                    ["number", "label", "size", "part", "code"])

    label = vectors.schema["label"].dataType.simpleString()
    codes = vectors.select("number", "label", "vector").mapInArrow(run, f"number long, label {label}, size int, part int, code long")
    return codes.select("number", F.xxhash64("label", "size", "part", "code").alias("bucket"))


def _linked(pairs: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) of numbers whose vectors have the same label and a cosine of ``threshold`` or more."""
    def run(batches):
        for batch in _some(batches):
            near = pa.array(cosines(batch.column("vector_a"), batch.column("vector_b")) >= threshold)
            yield pa.RecordBatch.from_arrays([batch.column(c).filter(near) for c in "ab"], ["a", "b"])

    a, b = (vectors.select(F.col("number").alias(k), F.col("label").alias(f"label_{k}"), F.col("vector").alias(f"vector_{k}")) for k in "ab")
    both = pairs.join(a, "a").join(b, "b").where((F.col("label_a") == F.col("label_b")) & (F.size("vector_a") == F.size("vector_b")))
    return both.select("a", "b", "vector_a", "vector_b").mapInArrow(run, "a long, b long")


def _cores(vectors: DataFrame, parts: DataFrame, threshold: float) -> DataFrame:
    """(number, core): members of a part so close to its mean direction that they are all linked to each other."""
    def sums(batches):
        for batch in _some(batches):
            x, first = units(batch.column("vector"))
            part, at = np.unique(batch.column("part").to_numpy(), return_inverse=True)
            n = np.diff(np.append(first, len(x)))
            width = int(n.max())
            total = np.zeros((len(part), width))
            np.add.at(total, (np.repeat(at, n), np.arange(len(x)) - np.repeat(first, n)), x)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(part, width)), pa.array(np.tile(np.arange(width, dtype=np.int32), len(part))),
                                              pa.array(total.reshape(-1))], ["part", "axis", "value"])

    def close(batches):
        # a little less than half the angle, for rounding
        least = math.cos(math.acos(threshold) / 2 - 1e-7)
        for batch in _some(batches):
            near = pa.array(cosines(batch.column("vector"), batch.column("center")) >= least)
            yield pa.RecordBatch.from_arrays([batch.column(c).filter(near) for c in ("number", "part")], ["number", "core"])

    placed = settle(vectors.join(parts, "number").select("number", "part", "vector"), "placed-vectors")
    mean = placed.mapInArrow(sums, "part long, axis int, value double").groupBy("part", "axis").agg(F.sum("value").alias("value"))
    center = settle(mean.groupBy("part").agg(F.transform(F.array_sort(F.collect_list(F.struct("axis", "value"))), lambda v: v["value"]).alias("center")), "mean-vectors")
    pointing = F.exists("center", lambda v: v != 0) & (F.size("center") == F.size("vector"))
    return placed.join(center, "part").where(pointing).mapInArrow(close, "number long, core long")


def near_vectors(rows: DataFrame, record: str = "vec_id", vector: str = "embedding", label: str = "label",
                 threshold: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row for each row of ``rows``: its record id, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if their labels are equal and their vectors' cosine is at
    least ``threshold``; ``n_links`` counts the other rows linked to a row, and
    ``component_id`` is the least record id that links lead to. Rows whose label
    or vector is null, and vectors that are empty, zero or hold a null or
    non-finite component, are linked to nothing and keep their own id, as do
    vectors of different dimensions among each other. Repeated rows are linked.
    """
    ensure_package_on_executors(rows.sparkSession)
    given = rows.select(F.col(record).alias("record"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda v: v != 0), F.lit(False))
    vectors = settle(given.where(usable).groupBy("label", "vector").agg(F.count("*").alias("copies"), F.min("record").alias("least"))
                     .withColumn("number", F.monotonically_increasing_id()), "vectors")

    # every vector against one vector of each bucket that it shares
    bucket = settle(_buckets(vectors, *plan_tables(vectors.count(), threshold, recall)), "vector-buckets")
    heads = settle(bucket.groupBy("bucket").agg(F.min("number").alias("head"), F.count("*").alias("n")).where("n > 1").drop("n"), "bucket-heads")
    members = settle(bucket.join(heads, "bucket"), "bucket-members")
    stars = members.where("number != head").select(F.col("head").alias("a"), F.col("number").alias("b")).distinct()
    near = settle(_linked(stars, vectors, threshold), "near-heads")
    parts = settle(connected_components(near, "a", "b").toDF("number", "part"), "vector-parts")
    cores = settle(_cores(vectors, parts, threshold), "vector-cores")

    # pairs of a bucket that are not of one core; a bucket's largest core is compared with the others only
    side = members.select("bucket", "number").join(cores, "number", "left").withColumn("side", F.coalesce("core", -1 - F.col("number"))).drop("core")
    side = settle(side, "bucket-sides")
    size = side.groupBy("bucket", "side").agg(F.count("*").alias("n"))
    mixed = settle(size.groupBy("bucket").agg(F.count("*").alias("sides"), F.max_by("side", F.struct("n", "side")).alias("largest")).where("sides > 1"), "mixed-buckets")
    apart = settle(side.join(mixed, "bucket"), "vectors-apart")
    others = apart.where("side != largest").select("bucket", F.col("number").alias("x"), F.col("side").alias("x_side"))
    pairs = others.join(apart, "bucket").where((F.col("side") != F.col("x_side")) & ((F.col("side") == F.col("largest")) | (F.col("x") < F.col("number"))))
    links = settle(_linked(pairs.select(F.least("x", "number").alias("a"), F.greatest("x", "number").alias("b")).distinct(), vectors, threshold), "vector-links")

    # links between parts make larger groups
    part = vectors.join(parts, "number", "left").select("number", "least", "copies", F.coalesce("part", "number").alias("part"))
    end = part.select("number", "part")
    across = links.join(end.toDF("a", "u"), "a").join(end.toDF("b", "v"), "b").where("u != v").select("u", "v").distinct()
    joined = connected_components(settle(across, "part-links"), "u", "v").toDF("part", "whole")
    whole = settle(part.join(joined, "part", "left").withColumn("whole", F.coalesce("whole", "part")), "vector-groups")
    least = whole.groupBy("whole").agg(F.min("least").alias("component_id"))

    weight = vectors.select("number", "copies")
    in_core = cores.join(weight, "number").groupBy("core").agg(F.sum("copies").alias("of_core"))
    beyond = links.union(links.select("b", "a")).toDF("number", "other").join(weight.toDF("other", "copies"), "other") \
        .groupBy("number").agg(F.sum("copies").alias("beyond"))
    counted = whole.join(least, "whole").join(cores.join(in_core, "core"), "number", "left").join(beyond, "number", "left").select(
        "number", "component_id", (F.coalesce("of_core", "copies") + F.coalesce("beyond", F.lit(0)) - 1).alias("n_links"))
    known = settle(vectors.select("number", "label", "vector").join(counted, "number").drop("number"), "linked-vectors")

    linked = given.where(usable).join(known, ["label", "vector"]).select("record", "n_links", "component_id")
    alone = given.where(~usable).select("record", F.lit(0).cast("long").alias("n_links"), F.col("record").alias("component_id"))
    return linked.union(alone).select(F.col("record").alias(record), "n_links", "component_id", F.col("record").eqNullSafe(F.col("component_id")).alias("kept"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of the embeddings, and which row of each group to keep."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


