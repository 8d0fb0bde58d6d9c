"""Place rows on shards with a permutation-filled lookup table.

The table has a prime number of slots. Every shard has its own order of
preference over all slots, and the shards take turns: each claims the first slot
in its order that is still free, until none is left. So all shards own equally
many slots, give or take one, and when a shard is added or removed most slots
keep their owner. A row's key hashes to a slot, and a broadcast join with the
table gives the shard.

The table's size depends on its number of slots alone, never on the data.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.storage import store

SLOTS = 65_537


def claim_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """For each slot, the position of its owner in ``shards``. ``slots`` must be prime."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards need names, each a different one")
    if slots < len(shards) or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be prime and no smaller than the number of shards")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    place = [int.from_bytes(d[:8]) % slots for d in digests]
    step = [int.from_bytes(d[8:16]) % max(1, slots - 1) + 1 for d in digests]
    owner = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while owner[place[shard]] >= 0:
            place[shard] = (place[shard] + step[shard]) % slots
        owner[place[shard]] = shard
    return owner


def lookup_table(spark: SparkSession, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """(slot, shard): the name of the shard that owns each slot, as a stored table."""
    owners = F.split(F.lit(",".join(map(str, claim_slots(shards, slots)))), ",")
    names = F.array(*map(F.lit, shards))
    slots_owned = spark.range(1).select(F.posexplode(owners).alias("slot", "_owner"))
    return store(slots_owned.select("slot", F.get(names, F.col("_owner").cast("int")).alias("shard")), "slots")


def place_on_shards(
    rows: DataFrame, key: str, shards: Sequence[str], slots: int = SLOTS, shard_column: str = "shard"
) -> DataFrame:
    """``rows`` with the name of the shard each belongs to; equal keys share a shard.

    Rows with a null key have nothing to be found by, so they are dealt out by
    their other columns and don't pile up on one shard. A column that already has
    the name ``shard_column`` is replaced.
    """
    kept = [c for c in rows.columns if c != shard_column]
    content = F.xxhash64(*(F.col(c) for c, kind in rows.dtypes if c in kept and "map<" not in kind and kind != "variant"))
    hashed = F.when(F.col(key).isNull(), content).otherwise(F.xxhash64(key))
    table = lookup_table(rows.sparkSession, shards, slots).select("slot", F.col("shard").alias("_shard"))
    # The rows travel as one column, so no name of theirs can clash with the table's.
    placed = rows.select(F.struct(*kept).alias("_row"), F.pmod(hashed, F.lit(slots)).cast("int").alias("slot"))
    return placed.join(F.broadcast(table), "slot").select("_row.*", F.col("_shard").alias(shard_column))
