"""Placing rows on shards with a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized
table. The shards take turns claiming their next free slot until the table is
full, so each holds the same number of slots to within one. A row's key is
hashed to a slot, which names its shard. When a shard is added or removed,
nearly all other slots keep their owner.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm.storage import unused
from tabspark.sources.tables import read_table

#: Slots of the table; prime, so every step size visits all of them.
SLOTS = 65_537


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The index of the owning shard for every slot. Shard names are distinct, ``slots`` is prime and larger than their number."""
    if not 0 < len(set(shards)) == len(shards) < slots:
        raise ValueError("shards must be distinct, at least one and fewer than the slots")
    hashes = [int.from_bytes(hashlib.sha256(name.encode()).digest()[:16], "big") for name in shards]
    place, step = [h % slots for h in hashes], [(h >> 64) % (slots - 1) + 1 for h in hashes]
    table, free = [-1] * slots, slots
    while free:
        for shard in range(min(free, len(shards))):
            while table[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % slots
            table[place[shard]] = shard
            free -= 1
    return table


def slot_of(*keys: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def place_on_shards(df: DataFrame, shards: list[str], key_col: str, into: str = "shard", slots: int = SLOTS) -> DataFrame:
    """``df`` with the name of each row's shard in column ``into``, which replaces one of that name.

    Equal keys share a shard; so do all rows without a key. The table has one
    small row per slot, whatever the number of rows or shards, and is broadcast.
    """
    owners = ",".join(map(str, fill_table(shards, slots)))
    slot, owner = unused(df, "slot"), unused(df, "owner")
    table = df.sparkSession.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias(slot, "number"))
    table = table.select(slot, F.element_at(F.array(*map(F.lit, shards)), F.col("number").cast("int") + 1).alias(owner))
    placed = df.withColumn(slot, slot_of(F.col(key_col), slots=slots)).join(F.broadcast(table), slot, "left")
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() != into.lower()]
    return placed.select(*kept, F.col(owner).alias(into))


def document_shards(spark: SparkSession, folder: str, shards: int = 64) -> DataFrame:
    """The ``documents`` with all their columns and the shard of each, by its id."""
    names = [f"shard-{i:05d}" for i in range(shards)]
    return place_on_shards(read_table(spark, folder, "documents"), names, "doc_id")
