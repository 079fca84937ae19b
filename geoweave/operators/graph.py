"""Graph steps on edge tables: connected components and list ranking.

Both run as a bounded number of DataFrame rounds (joins and aggregates), not
as one task per component:

- ``connected_components`` alternates the large-star and small-star
  operations of Kiveris et al., "Connected Components in MapReduce and
  Beyond" (SoCC 2014); it converges in O(log² n) rounds whatever the graph's
  diameter, and no node ever gathers its whole component.
- ``rank_chains`` orders nodes on chains and cycles of successor pointers by
  pointer doubling (Wyllie's list ranking): log₂ of the longest chain rounds.

Lineage is cut every round with ``checkpoint()`` into the session's
checkpoint directory, so a lost executor recomputes at most one round and plans stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.session import scratch_dir

CHECKPOINT_EVERY = 1


def _cut(df: DataFrame, k: int) -> DataFrame:
    if k % CHECKPOINT_EVERY == CHECKPOINT_EVERY - 1:
        scratch_dir(df.sparkSession, "graph")  # makes sure the checkpoint directory is set
        return df.checkpoint(eager=True)
    return df


def _digest(edges: DataFrame) -> tuple:
    """Order-free fingerprint of an edge set: row count and sum of row hashes."""
    r = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).first()
    return (r["n"], r["h"])


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int = 200) -> DataFrame:
    """(node, component) for every node of an undirected edge list; component = least node id.

    Node ids must be orderable and non-null. Self-loops are allowed and give
    isolated nodes their own component.
    """
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where(F.col("u").isNotNull() & F.col("v").isNotNull())
    e = _cut(e, 0)  # the steps below read the edges several times; finding them can be most of the work
    nodes = e.select(F.col("u").alias("n")).union(e.select(F.col("v").alias("n"))).distinct()
    cur = e.where(F.col("u") != F.col("v")).select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    last = _digest(cur)
    for k in range(max_rounds):
        # large star: every neighbour larger than u points to the least of u's closed neighbourhood
        both = cur.union(cur.select(F.col("v").alias("u"), F.col("u").alias("v")))
        m = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(m, "u").where(F.col("v") > F.col("u")) \
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # small star: u and its smaller neighbours all point to the least of them
        m2 = large.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        small = large.join(m2, "u").select(F.col("v").alias("a"), "m").union(m2.select(F.col("u").alias("a"), "m")) \
            .where(F.col("a") != F.col("m")).select(F.greatest("a", "m").alias("u"), F.least("a", "m").alias("v")).distinct()
        small = _cut(small, k)
        digest = _digest(small)
        cur = small
        if digest == last:
            break
        last = digest
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    label = cur.groupBy("u").agg(F.min("v").alias("c"))
    return nodes.join(label, nodes["n"] == label["u"], "left") \
        .select(F.col("n").alias("node"), F.coalesce(F.col("c"), F.col("n")).alias("component"))


def rank_chains(succ: DataFrame, node: str = "node", nxt: str = "next") -> DataFrame:
    """Order nodes along the chains and cycles that successor pointers form.

    ``succ`` has one row per node with its successor (NULL at a chain's end);
    every node has at most one predecessor. Returns (node, head, pos): the
    chain's first node (a cycle is cut before its least node, which becomes
    its head) and the node's 0-based position from the head.
    """
    s = succ.select(F.col(node).alias("n"), F.col(nxt).alias("x"))
    # 1. least node of each cycle: pointer doubling with min, where lo(n) is the least node in the
    #    window of 2^k nodes from n and j(n) the node after it. The state is final once every live
    #    pointer agrees with the node it points to, lo(n) == lo(j(n)): on a chain the two windows are
    #    disjoint and can never agree, so chain pointers must first run off their ends; on a cycle,
    #    agreement means the two windows together cover it, so lo is the cycle's least node. This
    #    stops after log2 of the longest chain or cycle rounds, not log2 of the table.
    n_nodes = s.count()
    rounds = max(1, (n_nodes + 1).bit_length())
    st = s.select("n", F.col("n").alias("lo"), F.col("x").alias("j"))
    for k in range(rounds + 1):
        step = st.alias("a").join(st.alias("b"), F.col("a.j") == F.col("b.n"), "left").select(
            F.col("a.n").alias("n"), F.col("a.lo").alias("lo"), F.col("a.j").alias("j"),
            (F.col("a.j").isNull() | (F.col("a.lo") == F.col("b.lo"))).alias("settled"),
            F.least(F.col("a.lo"), F.coalesce(F.col("b.lo"), F.col("a.lo"))).alias("lo2"), F.col("b.j").alias("j2"))
        step = _cut(step, k)
        if step.where(~F.col("settled")).limit(1).count() == 0:
            break
        st = step.select("n", F.col("lo2").alias("lo"), F.col("j2").alias("j"))
    on_cycle = st.where(F.col("j").isNotNull()).select("n", "lo")
    # 2. cut every cycle before its least node, then rank chains by doubling distances to the end
    cut = s.join(on_cycle, "n", "left").select(
        "n", F.when(F.col("lo").isNotNull() & (F.col("x") == F.col("lo")), None).otherwise(F.col("x")).alias("x"))
    r = cut.select("n", F.col("x").alias("j"), F.when(F.col("x").isNull(), 0).otherwise(1).alias("d"),
                   F.when(F.col("x").isNull(), F.col("n")).otherwise(F.lit(None)).alias("tail"))
    for k in range(rounds + 1):
        if r.where(F.col("j").isNotNull()).limit(1).count() == 0:
            break
        r = r.alias("a").join(r.alias("b"), F.col("a.j") == F.col("b.n"), "left").select(
            F.col("a.n").alias("n"), F.col("b.j").alias("j"),
            (F.col("a.d") + F.coalesce(F.col("b.d"), F.lit(0))).alias("d"),
            F.coalesce(F.col("a.tail"), F.col("b.tail")).alias("tail"))
        r = _cut(r, k)
    # d = distance to the tail; head = node of the chain with the greatest d
    length = r.groupBy("tail").agg(F.max("d").alias("dmax"), F.max_by("n", "d").alias("head"))
    return r.join(length, "tail").select(F.col("n").alias("node"), "head", (F.col("dmax") - F.col("d")).alias("pos"))
