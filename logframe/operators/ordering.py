"""Global orderings: top-k, positions and lag along one order.

A position or a lag along one global order is usually written as a window
with no ``partitionBy``, which moves every row into a single task. Here the
rows are range-partitioned on the order (plus a per-row sequence number that
splits even a run of identical keys) and sorted inside each partition; each
partition is then handled locally and its first row is completed from a
table with one row per partition, whose size is bounded by the partition
count and is therefore safe to broadcast.

The per-partition table and the rows must describe the same partitions, but
two evaluations of a range exchange may sample different bounds. The locally
processed rows are therefore checkpointed once (a reliable checkpoint in
``spark.checkpoint.dir``), and both the small table and the final rows are
read from that copy. It also cuts the lineage, so a lost executor does not
recompute the sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logframe.operators.partition_steps import FIRST, LAST, local_lag, local_row_numbers
from logframe.sources.workspace import checkpoint_root

SEQ = "_lf_seq"
PART = "_lf_part"
LOCAL = "_lf_local"


def top_k(df: DataFrame, order_by: Sequence, k: int = 50) -> DataFrame:
    """The first ``k`` rows in ``order_by`` order (a map-side top-k, no full sort)."""
    return df.orderBy(*order_by).limit(k)


def limit_rows(df: DataFrame, n: int = 100) -> DataFrame:
    """Any ``n`` rows."""
    return df.limit(n)


def range_sorted(df: DataFrame, order_by: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """Range-partition and sort on ``order_by`` plus a sequence number; add partition and local index.

    The sequence number comes from the scan, so it is the same when a lost
    task is recomputed; it makes the sort key unique, which keeps the order
    inside a partition reproducible and lets the range partitioner split a
    run of equal keys. Without ``partitions`` adaptive execution sizes the
    ranges from the measured shuffle (merging neighbours keeps the order);
    callers checkpoint the result, so every later reader sees one partitioning.
    """
    order = list(order_by) + [F.col(SEQ).asc()]
    keyed = df.withColumn(SEQ, F.monotonically_increasing_id())
    ranged = keyed.repartitionByRange(partitions, *order) if partitions else keyed.repartitionByRange(*order)
    ranged = ranged.sortWithinPartitions(*order)
    part = F.spark_partition_id()
    local = F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), 33)
    return ranged.withColumn(PART, part).withColumn(LOCAL, local)


def sort_with_position(
    df: DataFrame, order_by: Sequence[Column], name: str = "position", partitions: int | None = None
) -> DataFrame:
    """Add ``position`` = 1..n along a global order without a single-task window."""
    checkpoint_root(df.sparkSession)
    ranged = range_sorted(df, order_by, partitions).checkpoint(eager=True)
    sizes = ranged.groupBy(PART).agg(F.count(F.lit(1)).alias("_lf_n"))
    before = F.sum("_lf_n").over(Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(PART, F.coalesce(before, F.lit(0)).alias("_lf_offset"))
    out = ranged.join(F.broadcast(offsets), PART, "inner")
    return out.select(*df.columns, (F.col("_lf_offset") + F.col(LOCAL) + 1).alias(name))


def running_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], name: str = "rank", partitions: int | None = None
) -> DataFrame:
    """``row_number()`` per key in ``order_by`` order, without putting a hot key in one task.

    Rows are range-partitioned on the key and the order (plus a sequence
    number), so a key with a third of all rows spreads over many partitions.
    Each partition numbers its key runs locally; a run that continues from
    earlier partitions is shifted by the rows of its key there, taken from a
    table with one row per partition (first key, last key, length of the last
    run), whose size is bounded by the partition count.
    """
    keys = list(keys)
    order = [F.col(k).asc_nulls_first() for k in keys] + list(order_by)
    ranged = range_sorted(df, order, partitions)
    schema = T.StructType(
        ranged.schema.fields
        + [
            T.StructField(name, T.IntegerType(), False),
            T.StructField(FIRST, T.BooleanType(), False),
            T.StructField(LAST, T.BooleanType(), False),
        ]
    )
    checkpoint_root(df.sparkSession)
    local = ranged.mapInArrow(local_row_numbers(keys, name), schema).checkpoint(eager=True)
    key = F.struct(*[F.col(k) for k in keys])
    # Only each partition's first and last rows are needed for its boundary entry.
    edges = local.where((F.col(LOCAL) == 0) | F.col(LAST))
    parts = edges.groupBy(PART).agg(
        F.min_by(key, F.col(LOCAL)).alias("_lf_first_key"),
        F.max_by(key, F.col(LOCAL)).alias("_lf_last_key"),
        F.max_by(F.col(name), F.col(LOCAL)).alias("_lf_last_run"),
    )
    through = F.sum("_lf_last_run").over(
        Window.partitionBy("_lf_last_key").orderBy(PART).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    runs = parts.withColumn("_lf_through", through)
    before = F.lag(F.struct("_lf_last_key", "_lf_through")).over(Window.orderBy(PART))
    offsets = runs.withColumn("_lf_before", before).select(
        PART,
        F.when(
            F.col("_lf_before._lf_last_key").eqNullSafe(F.col("_lf_first_key")), F.col("_lf_before._lf_through")
        ).otherwise(F.lit(0)).alias("_lf_offset"),
    )
    joined = local.join(F.broadcast(offsets), PART, "inner")
    shifted = (F.col(name) + F.when(F.col(FIRST), F.col("_lf_offset")).otherwise(F.lit(0))).cast("int")
    return joined.select(*df.columns, shifted.alias(name))


def lag_diff(
    df: DataFrame,
    value: str,
    order_by: Sequence[Column],
    keys: Sequence[str] = (),
    prev_name: str = "prev_value",
    diff_name: str = "diff",
    partitions: int | None = None,
) -> DataFrame:
    """Previous ``value`` along ``order_by`` (within ``keys`` if given) and the difference to it.

    ``diff`` is 0 when either side is NULL (also against NaN); otherwise NaN
    on either side gives NaN. Rows are range-partitioned on ``keys +
    order_by``, so neither one global order nor one hot key ends up in a
    single task. Every column passes through the per-partition Arrow step, so
    project ``df`` to the columns needed first.
    """
    keys = list(keys)
    order = [F.col(k).asc_nulls_first() for k in keys] + list(order_by)
    ranged = range_sorted(df, order, partitions)
    value_type = ranged.schema[value].dataType
    schema = T.StructType(
        ranged.schema.fields
        + [
            T.StructField(prev_name, value_type, True),
            T.StructField(FIRST, T.BooleanType(), False),
            T.StructField(LAST, T.BooleanType(), False),
        ]
    )
    checkpoint_root(df.sparkSession)
    lagged = ranged.mapInArrow(local_lag(value, keys, prev_name), schema).checkpoint(eager=True)
    lasts = lagged.where(F.col(LAST)).select(PART, F.struct(*[F.col(k) for k in keys], F.col(value)).alias("_lf_last"))
    bounds = lasts.select(PART, F.lag("_lf_last").over(Window.orderBy(PART)).alias("_lf_before"))
    joined = lagged.join(F.broadcast(bounds), PART, "left")
    same_key = F.lit(True)
    for k in keys:
        same_key = same_key & F.col(k).eqNullSafe(F.col("_lf_before").getField(k))
    carried = F.when(F.col("_lf_before").isNotNull() & same_key, F.col("_lf_before").getField(value))
    prev = F.when(F.col(FIRST), carried).otherwise(F.col(prev_name))
    cur = F.col(value)
    diff = F.when(cur.isNull() | F.col("_lf_prev").isNull(), F.lit(0).cast(value_type)).otherwise(cur - F.col("_lf_prev"))
    return (
        joined.withColumn("_lf_prev", prev)
        .select(*df.columns, F.col("_lf_prev").alias(prev_name), diff.alias(diff_name))
    )
