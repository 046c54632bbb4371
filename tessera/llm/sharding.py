"""Sharding by fixed virtual slots.

Every record hashes into one of a fixed number of slots.  A small map, kept in
versions, says which shard holds which slot.  Shards get near-equal bytes because the map
is made from the bytes of each slot; rebalancing edits the map and moves whole
slots, so records never need a new hash.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.keys import materialize

SLOTS = 8192


def slot_of(*columns: str, slots: int = SLOTS) -> Column:
    """The virtual slot of a record, from the columns that identify it."""
    return F.pmod(F.xxhash64(*columns), F.lit(slots)).cast("int")


def new_map(slot_bytes: Mapping[int, int], shards: int, slots: int = SLOTS) -> list[int]:
    """The shard of every slot: the largest slots first, each into the lightest shard."""
    load = [(0, s) for s in range(shards)]
    shard_of = [0] * slots
    for slot in sorted(range(slots), key=lambda s: (-slot_bytes.get(s, 0), s)):
        size, shard = heapq.heappop(load)
        shard_of[slot] = shard
        heapq.heappush(load, (size + slot_bytes.get(slot, 0), shard))
    return shard_of


def rebalance(shard_of: Sequence[int], slot_bytes: Mapping[int, int], shards: int) -> list[int]:
    """Edit a map for new slot sizes or more shards, moving few slots.

    Slots leave shards that hold more than their share, smallest first, and go to the lightest shard.
    """
    load, members = [0] * shards, [[] for _ in range(shards)]
    moved, edited = [], list(shard_of)
    for slot, shard in enumerate(shard_of):
        if shard < shards:
            load[shard] += slot_bytes.get(slot, 0)
            members[shard].append(slot)
        else:
            moved.append(slot)
    share = sum(slot_bytes.values()) / shards
    for shard in range(shards):
        for slot in sorted(members[shard], key=lambda s: (slot_bytes.get(s, 0), s)):
            size = slot_bytes.get(slot, 0)
            if size and load[shard] - size >= share:
                load[shard] -= size
                moved.append(slot)
    heap = [(size, shard) for shard, size in enumerate(load)]
    heapq.heapify(heap)
    for slot in sorted(moved, key=lambda s: (-slot_bytes.get(s, 0), s)):
        size, shard = heapq.heappop(heap)
        edited[slot] = shard
        heapq.heappush(heap, (size + slot_bytes.get(slot, 0), shard))
    return edited


def save_map(spark, shard_of: Sequence[int], path: str) -> int:
    """Store the map as the next version beside the earlier ones; returns its number."""
    version = 1 + (stored_versions(spark, path) or [0])[-1]
    rows = spark.range(1).select(F.posexplode(_literal(shard_of)).alias("slot", "shard"))
    rows.coalesce(1).write.parquet(f"{path.rstrip('/')}/version={version}")
    return version


def stored_versions(spark, path: str) -> list[int]:
    from pyspark.errors import AnalysisException
    try:
        found = spark.read.parquet(path).select("version").distinct()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []  # nothing stored yet
    return sorted(r["version"] for r in found.collect())


def load_map(spark, path: str, version: int | None = None) -> list[int]:
    """The stored map of one version, by default the newest."""
    version = stored_versions(spark, path)[-1] if version is None else version
    rows = spark.read.parquet(f"{path.rstrip('/')}/version={version}").orderBy("slot").collect()
    return [r["shard"] for r in rows]


def kept_map(spark, slot_bytes: Mapping[int, int], shards: int, path: str, uneven: float = 0.01) -> list[int]:
    """The newest map stored at ``path``; the first call makes one.

    If a shard has come to hold more than its share and ``uneven`` of that, or the number of shards has changed, the map is edited and
    stored as the next version.
    """
    if not stored_versions(spark, path):
        shard_of = new_map(slot_bytes, shards)
        save_map(spark, shard_of, path)
        return shard_of
    shard_of = load_map(spark, path)
    load = [0] * max(shards, 1 + max(shard_of))
    for slot, size in slot_bytes.items():
        load[shard_of[slot]] += size
    if len(load) > shards or 0 in load or max(load) > (1 + uneven) * sum(load) / shards:
        edited = rebalance(shard_of, slot_bytes, shards)
        if edited != shard_of:
            save_map(spark, edited, path)
        return edited
    return shard_of


def _literal(shard_of: Sequence[int]) -> Column:
    return F.split(F.lit(",".join(map(str, shard_of))), ",").cast("array<int>")


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size`` (bytes of the text plus 8), ``text_crc32`` and virtual slot of every row.

    A null text counts as empty.  The slot comes from id and text, so rows that share an id still spread.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    ).withColumn("virtual_slot", slot_of("doc_id", "text_crc32"))


def assign_shards(docs: DataFrame, shards: int, shard_of: Sequence[int] | None = None, map_path: str | None = None) -> DataFrame:
    """Shard of every document, and its position ``slot`` there (0, 1, 2, ... without gaps).

    Without ``shard_of``, a map is made from the bytes that each slot holds, or the one stored at ``map_path`` is taken and kept
    even; only those sums (one row per slot) reach the driver.  Adds ``virtual_slot`` too.  Repeated rows each get a position; an empty table gives no rows.
    """
    rows = materialize(measured(docs), "slots")
    totals = rows.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
    if shard_of is None:
        slot_bytes = {r["virtual_slot"]: r["size"] for r in totals.collect()}
        shard_of = kept_map(docs.sparkSession, slot_bytes, shards, map_path) if map_path else new_map(slot_bytes, shards)
    shard = F.element_at(_literal(shard_of), F.col("virtual_slot") + 1)
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    firsts = totals.withColumn("shard", shard).select(
        "virtual_slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    # ``firsts`` has one row per virtual slot.
    return rows.withColumn("position", F.row_number().over(within)).join(F.broadcast(firsts), "virtual_slot").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("position") - 1).alias("slot"), "virtual_slot")
