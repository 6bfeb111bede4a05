"""Repair of conversations whose turns are empty, repeated, cut off or out of order.

A sound conversation is empty, or user and assistant take turns, a system turn may
come first and an assistant has the last word. A turn may be kept, given the role user
or assistant (cost 2) or deleted (3), and an empty user or assistant turn may be
inserted anywhere (2). Blank and repeated turns have to go; a cut-off turn that stays
costs 1. The cheapest repair is wanted, among equal ones that whose edits, written as
their initials in order, come first in the alphabet.

The search is a depth-first branch-and-bound over an explicit stack. It tries the edits
in alphabetical order, so a later repair is only better if it costs less. A branch ends
if its cost plus a lower bound for the turns left reaches the best repair so far, or if
an earlier branch came to the same turn and role at no higher cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1
FAULTS = ("blank", "duplicate", "truncated")
# What the last turn may be followed by: nothing written yet, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
WRITES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
FOLLOWS = {NOTHING: {SYSTEM, USER}, SYSTEM: {USER}, USER: {ASSISTANT}, ASSISTANT: {USER}}
SOUND_ENDS = (NOTHING, ASSISTANT)
REPAIR = "cost bigint, audit string, turns array<struct<turn:int, role:string>>"


def edits(turn: str, last: int) -> Iterator[tuple[str, bool, int, int]]:
    """The edits possible before ``turn`` in alphabetical order: initial, whether it uses the turn up, last role then, cost.

    ``turn`` is the initial of the role, in capitals if the text is cut off; ``-`` for
    a turn that has to go; empty after the last turn.
    """
    reply = ASSISTANT if last == USER else USER
    if turn:
        yield "D", True, last, DELETE
    yield "I", False, reply, INSERT
    if turn and turn != "-":
        extra = CUT_OFF if turn.isupper() else 0
        if (role := WRITES.get(turn.lower())) in FOLLOWS[last]:
            yield "K", True, role, extra
        yield "R", True, reply, REROLE + extra


def suffix_bounds(turns: list[str]) -> list[int]:
    """For each turn, a cost that no repair from there on can go below, whatever role came before."""
    costs = [0 if last in SOUND_ENDS else INSERT if last == USER else 2 * INSERT for last in range(4)]
    bounds = [min(costs)]
    for turn in reversed(turns):
        direct = [min(cost + costs[then] for _, used, then, cost in edits(turn, last) if used) for last in range(4)]
        # More than two insertions before one turn never pay.
        for _ in range(2):
            direct = [min(direct[last], INSERT + direct[ASSISTANT if last == USER else USER]) for last in range(4)]
        costs = direct
        bounds.append(min(costs))
    return bounds[::-1]


@lru_cache(maxsize=10_000)
def cheapest_repair(shape: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of a conversation written as one character a turn (see :func:`edits`)."""
    turns = [*shape, ""]
    bounds = suffix_bounds(turns[:-1])
    # From the start, any suffix can be repaired for one insertion more than its bound.
    best: tuple[int, str] = (bounds[0] + INSERT + 1, "")
    reached: dict[tuple[int, int], int] = {}
    path: list[str] = []
    stack = [(0, "", 0, NOTHING, 0)]
    while stack:
        depth, edit, at, last, cost = stack.pop()
        path[depth:] = edit
        if cost + bounds[at] >= best[0] or cost >= reached.get((at, last), cost + 1):
            continue
        reached[at, last] = cost
        if at == len(shape) and last in SOUND_ENDS:
            best = cost, "".join(path)
            continue
        following = [(len(path), name, at + used, then, cost + price) for name, used, then, price in edits(turns[at], last)]
        stack.extend(reversed(following))
    return best


def repaired_turns(shape: str, audit: str) -> list[dict]:
    """The turns that the edits leave: number of the original turn (none if inserted) and new role (none if kept)."""
    found, at, last = [], 0, NOTHING
    for edit in audit:
        if edit == "K":
            last = WRITES[shape[at].lower()]
            found.append({"turn": at, "role": None})
        elif edit != "D":
            last = ASSISTANT if last == USER else USER
            found.append({"turn": None if edit == "I" else at, "role": "assistant" if last == ASSISTANT else "user"})
        at += edit != "I"
    return found


def _repairs(shapes: pd.Series) -> pd.DataFrame:
    found = [(shape, *cheapest_repair(shape)) for shape in shapes]
    rows = [(cost, audit, repaired_turns(shape, audit)) for shape, cost, audit in found]
    return pd.DataFrame(rows, columns=["cost", "audit", "turns"])


def _fault(seen_before: Column) -> Column:
    return (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(seen_before, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its faults, the cost and edits of the repair, and the repaired turns.

    Input: ``conv_id, turn, role, text``; other columns are not used. Returns ``conv_id,
    gaps, blank, duplicate, truncated, illegal, cost, audit, repaired``. ``gaps`` counts
    the missing turn numbers, ``illegal`` the neighbours whose roles may not follow each
    other before the repair; a turn counts for its first fault only. Turns are ordered by
    ``turn`` (NULL first), then role and text. NULL roles and texts are empty; a NULL
    ``conv_id`` is a conversation of its own. Roles count by their first letter.

    A conversation is one row of the result, so one task holds it. Python sees one
    character for each of its turns.
    """
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = conversations.select(
        "conv_id",
        F.col("turn").cast("bigint").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")],
    )
    # Dealt out by conversation once, which serves the window and the grouping.
    rows = rows.repartition("conv_id").withColumn("copy", F.row_number().over(same))
    rows = rows.withColumn("fault", _fault(F.col("copy") > 1))
    initial = F.rpad(F.substring("role", 1, 1), 1, "?")
    known = F.when(initial.isin(*WRITES), initial).otherwise("x")
    sign = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault").isNull(), known).otherwise(F.upper(known))
    turn = F.struct("turn", "role", "text", "copy", initial.alias("initial"), sign.alias("sign"))
    numbers = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    pairs = F.transform(F.expr("slice(turns, 2, size(turns))"), lambda t, i: F.concat(F.get("turns.initial", i), t["initial"]))
    made = F.transform(
        "repair.turns",
        lambda t: F.struct(
            F.coalesce(t["role"], F.get("turns", t["turn"])["role"]).alias("role"),
            F.coalesce(F.get("turns", t["turn"])["text"], F.lit("")).alias("text"),
        ),
    )
    return (
        rows.groupBy("conv_id")
        .agg(
            numbers.alias("gaps"),
            *[F.count_if(F.col("fault") == fault).alias(fault) for fault in FAULTS],
            F.sort_array(F.collect_list(turn)).alias("turns"),
        )
        .withColumn("repair", F.pandas_udf(_repairs, REPAIR)(F.array_join("turns.sign", "")))
        .select(
            "conv_id",
            "gaps",
            *FAULTS,
            F.size(F.filter(pairs, lambda pair: ~pair.isin("su", "ua", "au"))).cast("bigint").alias("illegal"),
            "repair.cost",
            "repair.audit",
            made.alias("repaired"),
        )
    )
