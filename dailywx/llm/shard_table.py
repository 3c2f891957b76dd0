"""Stable placement of documents on shards, by a permutation-filled lookup table."""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Slots of the table: a prime, and far more than there are shards.
SLOTS = 65_537


def fill_table(shards: list[str], slots: int = SLOTS) -> list[str]:
    """The shard of each slot.

    Each shard prefers the slots in an order of its own, by its name: a start and a step that reaches all slots because
    their number is prime.  The shards take turns, each claiming the first free slot of its order, so their shares differ
    by one slot at most.  If a shard goes or comes, most other slots keep their shard.  Repeated names count once.
    """
    shards = sorted(set(shards))
    if not shards or len(shards) > slots:
        raise ValueError(f"between 1 and {slots} shards are needed")
    orders = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        orders.append([int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:16], "big") % (slots - 1) + 1])
    table: list[str | None] = [None] * slots
    for turn in range(slots):
        order = orders[turn % len(shards)]
        while table[order[0]] is not None:
            order[0] = (order[0] + order[1]) % slots
        table[order[0]] = shards[turn % len(shards)]
    return table


def place(rows: DataFrame, key: Column, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` with a column ``shard``.

    Rows with equal keys meet on one shard, so choose a key that few rows share.  A null key has a shard like any other.
    An existing column ``shard`` is replaced.  The table's size is fixed, so every task has it at hand and rows stay
    where they are.
    """
    table = pd.DataFrame({"slot": range(slots), "placed_on": fill_table(shards, slots)})
    table = F.broadcast(rows.sparkSession.createDataFrame(table, "slot int, placed_on string"))
    kept = F.struct(*[rows[f"`{c}`"] for c in rows.columns if c.lower() != "shard"])
    keyed = rows.select(kept.alias("row"), F.pmod(F.xxhash64(key), F.lit(slots)).cast("int").alias("slot"))
    return keyed.join(table, "slot").select("row.*", F.col("placed_on").alias("shard"))


def write_shards(rows: DataFrame, key: Column, shards: list[str], path: str) -> None:
    """Write the rows as Parquet, one folder for each shard."""
    place(rows, key, shards).write.partitionBy("shard").parquet(path)
