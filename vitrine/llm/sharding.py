"""Shards of near-equal bytes by way of fixed virtual slots.

Each record hashes into one of a few thousand slots, for good.  A versioned map
says which shard holds which slot.  Only the bytes of each slot are gathered to
draw up the map, and a rebalancing edits as few of its entries as it can: the
records of all other slots stay where they are.

Results for odd input: a null text has no bytes; each row weighs one byte more
than its text, so empty rows spread as well; repeated rows share a slot, in which
each has its own place; extra columns are carried in ``doc``; an empty table gives
an empty result and a map that spreads the slots evenly.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.session import new_work_dir
from vitrine.tables import read

SLOTS = 4096
SHARDS = 16


@dataclass(frozen=True)
class Slot:
    """What a virtual slot holds; there are ``SLOTS`` of them whatever the number of records."""

    slot: int
    size: int
    rows: int


def virtual_slot(keys: list[Column], slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def balance(slots: list[Slot], shards: int, current: dict[int, int] | None = None) -> dict[int, int]:
    """Shard of each slot, with bytes near equal.

    Without a ``current`` map, slots go largest first to the lightest shard.  With
    one, slots leave only shards that are over their share or no longer exist.
    """
    current = current or {}
    share = sum(s.size for s in slots) / shards
    load, assigned, homeless = [0] * shards, {}, []
    for s in sorted(slots, key=lambda s: (-s.size, s.slot)):
        home = current.get(s.slot, shards)
        if home < shards and load[home] + s.size <= share + s.size / 2:
            load[home] += s.size
            assigned[s.slot] = home
        else:
            homeless.append(s)
    lightest = [(size, shard) for shard, size in enumerate(load)]
    heapq.heapify(lightest)
    for s in homeless:
        size, shard = heapq.heappop(lightest)
        assigned[s.slot] = shard
        heapq.heappush(lightest, (size + s.size, shard))
    return assigned


def latest_map(spark: SparkSession, store: str) -> tuple[int, dict[int, int]]:
    """Number and content of the newest map in a store."""
    maps = spark.read.parquet(f"{store}/maps")
    version = maps.agg(F.max("version")).first()[0]
    return version, {r.slot: r.shard for r in maps.filter(F.col("version") == version).collect()}


def save_map(spark: SparkSession, store: str, version: int, shard_of: dict[int, int]) -> None:
    rows = spark.createDataFrame(sorted(shard_of.items()), "slot int, shard int")
    rows.coalesce(1).write.parquet(f"{store}/maps/version={version}")


def shard(
    spark: SparkSession, docs: DataFrame, shards: int = SHARDS, text: str = "text", key: str = "doc_id", store: str | None = None, rebalance: bool = False
) -> DataFrame:
    """Every record with its ``virtual_slot``, its ``shard`` and its ``place`` there, counted from 0 without gaps.

    ``store`` holds the versions of the map.  An existing map is used as it is
    unless ``rebalance`` asks for an edited version, for instance for more shards.
    The slot depends on the id and the text, so one id that many rows repeat does
    not fill a slot.
    """
    size = F.coalesce(F.octet_length(docs[text]), F.lit(0)).cast("long") + 1
    rows = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"), docs[key].alias("id"), size.alias("size"),
        F.coalesce(F.crc32(docs[text]), F.lit(0)).alias("text_crc32"), virtual_slot([docs[key], docs[text]]).alias("virtual_slot"),
    )
    held = {r.virtual_slot: Slot(*r) for r in rows.groupBy("virtual_slot").agg(F.sum("size"), F.count("*")).collect()}
    slots = [held.get(s, Slot(s, 0, 0)) for s in range(SLOTS)]
    version, shard_of = latest_map(spark, store) if store else (0, {})
    if not shard_of or rebalance:
        shard_of = balance(slots, shards, shard_of)
        save_map(spark, store or new_work_dir(spark, "shards"), version + 1, shard_of)
    filled, starts = [0] * (max(shard_of.values()) + 1), []
    for s in slots:
        starts.append((s.slot, shard_of[s.slot], filled[shard_of[s.slot]]))
        filled[shard_of[s.slot]] += s.rows
    # One row for each slot, so the broadcast has a fixed size.
    where = F.broadcast(spark.createDataFrame(starts, "virtual_slot int, shard int, first long"))
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("id", "size", "text_crc32"))
    return rows.withColumn("within", within).join(where, "virtual_slot").select(
        "doc", "size", "text_crc32", "virtual_slot", "shard", (F.col("first") + F.col("within") - 1).alias("place")
    )


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard among 16 of near-equal bytes, and its place in that shard."""
    placed = shard(spark, read(spark, tables_dir, "documents"))
    return placed.select(
        "doc.doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )
