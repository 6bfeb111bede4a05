"""Mix sources to target weights: take each source's share of words from a random order of its documents.

Every row gets a key from a hash of its contents, which puts each source in a
random order that reruns repeat. A source's budget is met by whole passes over it
and, for what is left, by the rows before a cut in that order. The cut comes from
prefix sums of word counts in two steps: over 65,536 key ranges per source, then
over the rows of the one range in which the budget ends. No source is sorted in
one task, and the rows themselves are not shuffled: they are compared with a
broadcast table of one cut per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logframe.llm.frames import saved
from logframe.llm.words import SPACED_WORD

WEIGHTS = (5, 2, 1)
RANGE_BITS = 48
# Sources up to which the table of cuts, about 100 bytes each, is sent to all tasks; with more, rows meet it by a join.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a NULL text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(SPACED_WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], total_share: float, most_passes: int) -> DataFrame:
    """``source, source_size, target`` from one row ``source, source_size`` per source.

    Sources ordered by name (code points, NULL last) take the weights in turn and
    share ``total_share`` times all words. No target exceeds ``most_passes`` times
    its source; what a capped source leaves goes to the others by weight. Sources
    fill up in the order of cap per weight, so a source is capped exactly if the
    level at which it fills is no higher than what the sources before it leave for
    each unit of weight.
    """
    everything = Window.partitionBy()
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int"))
    by_level = Window.orderBy("level", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * most_passes)
        .withColumn("level", F.col("cap") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(total_share))
        .withColumn("left", F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0)))
        .withColumn("open", F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("capped", F.col("level") * F.col("open") <= F.col("left"))
        .withColumn("share", F.max(F.when(~F.col("capped"), F.col("left") / F.col("open"))).over(everything))
        .select(
            "source",
            "source_size",
            F.when(F.col("capped"), F.col("cap").cast("double"))
            .otherwise(F.col("weight") * F.col("share")).alias("target"),
        )
    )


def _cuts(sized: DataFrame, weights, total_share, most_passes) -> DataFrame:
    """One row per source: its target, whole passes, and the cut key with the words still taken at it."""
    ranges = saved(
        sized.groupBy("source", F.shiftright("key", RANGE_BITS).alias("range")).agg(F.sum("size").alias("words"))
    )
    sizes = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = saved(
        source_targets(sizes, weights, total_share, most_passes)
        .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("bigint"))
        .withColumnRenamed("source", "name")
    )

    def where_it_ends(rows: DataFrame, order: str, need: str) -> DataFrame:
        """The row of each source in which the prefix sum of words reaches ``need``, with the sum before it."""
        so_far = F.sum("words").over(Window.partitionBy("name").orderBy(order))
        return rows.withColumn("before", so_far - F.col("words")).where(
            f"{need} > before and {need} <= before + words"
        )

    same_source = F.col("source").eqNullSafe(F.col("name"))
    ends = where_it_ends(ranges.join(targets, same_source), "range", "rest")
    ends = ends.select("name", "range", (F.col("rest") - F.col("before")).alias("need"))
    rows = sized.join(ends, same_source & (F.shiftright("key", RANGE_BITS) == F.col("range")))
    rows = rows.groupBy("name", "key", "need").agg(F.sum("size").alias("words"))
    cut = where_it_ends(rows, "key", "need").select(
        F.col("name").alias("cut_name"),
        F.col("key").alias("cut"),
        ((F.col("need") - F.col("before")) / F.col("words")).alias("cut_share"),
    )
    return saved(targets.join(cut, F.col("name").eqNullSafe(F.col("cut_name")), "left").drop("cut_name"))


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = 1.5, most_passes: int = 2
) -> DataFrame:
    """``row, size, source_size, target, taken`` for every row; ``row`` holds the input's columns.

    ``taken`` is the number of words the mix takes from the row, repeats counted,
    and never exceeds ``most_passes`` times its size. The taken words of a source
    add up to its target, rounded to whole words. One row per source at most is
    taken in part; rows alike in every column share a place in the order and are
    taken alike, to within a word each. A NULL source is a source. NULL and empty
    texts have no words and are taken with none. An empty table gives no rows.
    """
    columns = [F.col(f"row.`{c}`") for c in docs.columns if c in ("doc_id", "source", "text")]
    rows = docs.select(F.struct("*").alias("row")).select(
        "row",
        F.col("row.source").cast("string").alias("source"),
        word_count(F.col("row.text")).alias("size"),
        F.xxhash64(*columns).alias("key"),
    )
    cuts = _cuts(saved(rows.select("source", "size", "key")), weights, total_share, most_passes)
    if cuts.count() <= BROADCAST_SOURCES:
        cuts = F.broadcast(cuts)
    more = (
        F.when(F.col("rest") <= 0, 0)
        .when(F.col("key") < F.col("cut"), F.col("size"))
        .when(F.col("key") == F.col("cut"), F.round(F.col("size") * F.col("cut_share")).cast("bigint"))
        .otherwise(0)
    )
    return rows.join(cuts, F.col("source").eqNullSafe(F.col("name")), "left").select(
        "row", "size", "source_size", "target", (F.col("passes") * F.col("size") + more).alias("taken")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus with the columns of ``docs``: each row as many times as it is taken.

    A row taken in part stays whole if half of it or more is taken. Rows without
    words are left out.
    """
    times = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    return (
        mix_sources(docs, **options)
        .select("row", F.explode(F.array_repeat(F.lit(True), times)).alias("copy"))
        .select("row.*")
    )
