"""Values that build up over time within each key: running sums and maxima, and the last items seen.

A window over a key sorts all its rows in one task. Here a key's rows are spread over
many tasks, by spans of time or by ranges of the sorted rows, and what came before each
part is added from a small table with one row per part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logframe.operators.ordering import PART, range_sorted
from logframe.operators.partition_steps import FIRST, local_recent_items
from logframe.sources.workspace import checkpoint_root

SPAN = "_lf_span"


def running_values(
    df: DataFrame, keys: Sequence[str], at: str, sums: Sequence[str] = (), maxima: Sequence[str] = (), span: int = 3600
) -> DataFrame:
    """``df`` with each column of ``sums`` and ``maxima`` taken over all rows of the same keys up to the row's own ``at``.

    Rows with an equal ``at`` count for each other. ``at`` is in seconds; rows are dealt
    out by key and ``span`` seconds, so one task holds no more of a key than one span.
    Keys must not be NULL. Give one row per key and ``at`` where rows repeat often.
    """
    keys, changed = list(keys), [*sums, *maxima]
    steps = {**{c: F.sum for c in sums}, **{c: F.max for c in maxima}}
    # Dealt out once, which serves the windows and the totals of the spans.
    rows = df.withColumn(SPAN, F.floor(F.col(at) / span)).repartition(*keys, SPAN)
    inside = Window.partitionBy(*keys, SPAN).orderBy(at).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy(SPAN).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*keys, SPAN).agg(*[steps[c](c).alias(c) for c in changed])
    before = totals.select(*keys, SPAN, *[steps[c](c).over(earlier).alias(f"_lf_{c}") for c in changed])
    others = [c for c in df.columns if c not in changed]
    found = rows.select(*others, SPAN, *[steps[c](c).over(inside).alias(c) for c in changed]).join(before, [*keys, SPAN])
    both = {c: F.coalesce(F.col(c) + F.col(f"_lf_{c}"), c, f"_lf_{c}") for c in sums}
    both |= {c: F.when(F.col(c) >= F.col(f"_lf_{c}"), F.col(c)).otherwise(F.coalesce(f"_lf_{c}", c)) for c in maxima}
    return found.select(*[both.get(c, F.col(c)).alias(c) for c in df.columns])


def recent_items(events: DataFrame, user: str, at: str, item: str, size: int = 50, name: str = "history") -> DataFrame:
    """For every row without an ``item``, the last ``size`` different items of its user from before its ``at``.

    Rows with an item tell when the user met it; they give no rows themselves. An item
    counts at its latest time; the newest comes first, among equal times the largest.
    Rows are sorted by user and time and cut into ranges. Each range is read once,
    keeping ``size`` items; a user who began in an earlier range gets the items left
    over there, of which there are at most ``size`` a range.
    """
    checkpoint_root(events.sparkSession)
    order = [F.col(user).asc(), F.col(at).asc(), F.col(item).asc_nulls_first()]
    rest = [c for c in events.columns if c != item]
    ranged = range_sorted(events, order).select(*rest, item, PART)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranged.drop(item).schema.fields)
    schema = f"{fields}, {name} array<bigint>, {FIRST} boolean, _lf_end boolean"
    found = ranged.mapInArrow(local_recent_items(user, item, size, name), schema).checkpoint()

    # One row per range: what its last user leaves behind for the ranges after it.
    carried, before = [], (None, [])
    for end in found.where("_lf_end").select(PART, user, name, FIRST).orderBy(PART).collect():
        if before[1]:
            carried.append((end[PART], before[0], before[1]))
        items = list(end[name])
        if end[FIRST] and before[0] == end[user]:
            items = list(dict.fromkeys(items + before[1]))[:size]
        before = end[user], items
    user_type = events.schema[user].dataType.simpleString()
    earlier = events.sparkSession.createDataFrame(carried, f"{PART} int, _lf_user {user_type}, _lf_items array<bigint>")
    continued = (found[PART] == earlier[PART]) & (F.col(user) == F.col("_lf_user")) & F.col(FIRST)
    joined = found.where("not _lf_end").join(F.broadcast(earlier), continued, "left")
    items = F.slice(F.array_distinct(F.concat(name, F.coalesce("_lf_items", F.array().cast("array<bigint>")))), 1, size)
    return joined.select(*rest, items.alias(name))
