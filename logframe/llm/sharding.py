"""Place rows on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime
size. The shards take turns, each claiming its next free slot, until the table is
full. A row's key hashes to a slot, so placing it is one look-up, shards get equal
shares to within one slot, and adding or removing a shard moves few other rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537
SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def slot_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The number of the shard that holds each slot; ``slots`` must be prime and at least the number of shards."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards must be named, each once")
    if slots < max(2, len(shards)) or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("slots must be a prime number and no smaller than the number of shards")
    place = [xxhash.xxh3_64_intdigest(name.encode(), seed=1) % slots for name in shards]
    step = [xxhash.xxh3_64_intdigest(name.encode(), seed=2) % (slots - 1) + 1 for name in shards]
    holder = [-1] * slots
    free = slots
    while free:
        for shard in range(len(shards)):
            while holder[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % slots
            holder[place[shard]] = shard
            free -= 1
            if not free:
                break
    return holder


def assign_shards(docs: DataFrame, shards: Sequence[str] = SHARDS, slots: int = SLOTS, key: str = "doc_id") -> DataFrame:
    """``row, slot, shard`` for every row; ``row`` holds the input's columns.

    Rows with the same key share a shard. Rows with a NULL key are spread by a
    hash of all their columns. The broadcast table has ``slots`` rows whatever the
    size of the input, and the input is not shuffled.
    """
    table = docs.sparkSession.createDataFrame(
        [(slot, shards[shard]) for slot, shard in enumerate(slot_table(shards, slots))], "slot int, shard string"
    )
    hashed = F.when(F.col(f"row.`{key}`").isNotNull(), F.xxhash64(f"row.`{key}`")).otherwise(
        F.xxhash64(F.to_json("row"))
    )
    rows = docs.select(F.struct("*").alias("row"))
    rows = rows.select("row", F.pmod(hashed, F.lit(slots)).cast("int").alias("slot"))
    return rows.join(F.broadcast(table), "slot").select("row", "slot", "shard")
