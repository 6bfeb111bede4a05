"""Fixed-size bit tables of 64-bit hashes: small enough to send to every task, without false negatives."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bit_table(values: DataFrame, bits: int) -> np.ndarray:
    """The bytes of a table of ``2 ** bits`` bits in which those of the hashes in column ``value`` are set."""
    slot = F.shiftrightunsigned("value", 64 - bits)
    rows = (
        values.groupBy(F.shiftright(slot, 6).cast("int").alias("at"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(value, {64 - bits}) & 63 as int))")).alias("bits"))
        .toPandas()
    )
    table = np.zeros(1 << (bits - 6), np.int64)
    table[rows["at"].to_numpy(int)] = rows["bits"].to_numpy(np.int64)
    return table.view(np.uint8)


def in_table(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be in the table."""
    bits = int(len(table) * 8).bit_length() - 1
    slot = (hashes.view(np.uint64) >> np.uint64(64 - bits)).astype(np.int64)
    return (table[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
