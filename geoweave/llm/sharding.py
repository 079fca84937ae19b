"""Spread documents over shards through a fixed number of virtual slots.

Every record is hashed to one of some thousand slots for good. A small stored
table says which shard holds a slot. Rebalancing counts the bytes in each slot
and edits that table, as a new version; records never change their slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoweave.llm.scratch import settle

SLOTS = 4096


def rebalance(holder: list[int], load: list[int], shards: int) -> list[int]:
    """Edit a slot-to-shard map until no move brings its fullest and emptiest shards closer."""
    holder, total = list(holder), [0] * shards
    held: list[dict[int, int]] = [{} for _ in range(shards)]
    for slot, shard in enumerate(holder):
        total[shard] += load[slot]
        if load[slot]:
            held[shard][slot] = load[slot]
    while True:
        full, empty = max(range(shards), key=total.__getitem__), min(range(shards), key=total.__getitem__)
        gap = total[full] - total[empty]
        slot = min(held[full], key=lambda s: abs(2 * held[full][s] - gap), default=None)
        if slot is None or held[full][slot] >= gap:
            return holder
        size = held[empty][slot] = held[full].pop(slot)
        holder[slot], total[full], total[empty] = empty, total[full] - size, total[empty] + size


def shard_by_bytes(docs: DataFrame, shards: int = 8, record: str = "doc_id", text: str = "text",
                   slots: int = SLOTS) -> DataFrame:
    """Each record's size, slot, shard and place in its shard, with shard sizes near equal.

    Returns the record id, ``size`` (UTF-8 bytes plus one for the record's end; a
    null text has none), ``text_crc32``, ``virtual_slot``, ``shard``, ``place``
    (from 0 without gaps in each shard) and ``map_version``. Repeated ids share a
    slot; null ids are spread by their text.
    """
    spark = docs.sparkSession
    sized = docs.select(
        F.col(record), (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit(""))).alias("text_crc32"),
        F.pmod(F.when(F.col(record).isNull(), F.xxhash64(text)).otherwise(F.xxhash64(record)), F.lit(slots)).cast("int").alias("virtual_slot"))
    # at most one row a slot, whatever the number of documents
    load, rows = [0] * slots, [0] * slots
    for r in sized.groupBy("virtual_slot").agg(F.sum("size"), F.count("*")).collect():
        load[r[0]], rows[r[0]] = r[1], r[2]
    first = [slot % shards for slot in range(slots)]
    edited, entries = rebalance(first, load, shards), []
    for version, holder in ((1, first), (2, edited)):
        before = [0] * shards
        for slot, shard in enumerate(holder):
            entries.append((version, slot, shard, load[slot], before[shard]))
            before[shard] += rows[slot]
    slot_map = settle(spark.createDataFrame(
        entries, "map_version int, virtual_slot int, shard int, slot_bytes long, rows_before long").coalesce(1), "slot-map")
    latest = slot_map.where(F.col("map_version") == 2)
    within = Window.partitionBy("virtual_slot").orderBy(record, "text_crc32", "size")
    return sized.withColumn("nth", F.row_number().over(within)).join(F.broadcast(latest), "virtual_slot").select(
        record, "size", "text_crc32", "virtual_slot", "shard", (F.col("rows_before") + F.col("nth") - 1).alias("place"), "map_version")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shards 0 to 7 of about the same number of bytes for all documents."""
    placed = shard_by_bytes(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version")
