"""Passages that stand in the corpus more than once, found by prefix doubling over sampled positions.

A string of 200 bytes is repeated if the text at two positions has the same rank
after its first 100 bytes and again at offset 100. Ranks are hashes, so equal text
has equal rank without a sorted list of all of it. Two rounds decide every position:

1. Of the strings of 100 bytes within a window of 200, the one with the smallest
   hash is the window's anchor; equal windows have equal anchors, and neighbouring
   windows mostly share one. So it is enough to rank the anchors, about one in 50
   positions. Those of unique rank leave.
2. Spark sorts the other anchors by rank. Every window around an anchor is the pair
   of what stands before and after it, 100 bytes together. Pairs that occur twice
   under the same rank are repeated windows.

The anchors of a very common passage are dealt out over several groups. Each group
settles the windows that repeat within it and hands on one copy of every window, so
that windows with a single copy in each of several groups are found as well.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logframe.llm.bit_tables import bit_table, in_table
from logframe.llm.frames import saved, texts, whole_groups
from logframe.llm.words import mix

LENGTH = 200
HALF = LENGTH // 2
# Limits of the table of repeated ranks, in bits as a power of two, and the bits that a rank needs at least. Where the
# largest table would be too full to tell ranks apart, joins find the anchors for round 2.
LEAST_BITS, MOST_BITS, BITS_PER_RANK = 16, 28, 4
# Anchors of one rank that are compared at once, and common ranks up to which their table, some 50 bytes each, is broadcast.
GROUP, BROADCAST_RANKS = 100_000, 500_000

_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_BASE), -1, 2**64))


class _Powers:
    """Powers of the hash base and of its inverse, as many as the longest text so far needs."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 2 * len(cls.up))
            cls.up, cls.down = np.full(size, _BASE), np.full(size, _BACK)
            cls.up[0] = cls.down[0] = 1
            np.multiply.accumulate(cls.up, out=cls.up)
            np.multiply.accumulate(cls.down, out=cls.down)
        return cls.up[:n], cls.down[:n]


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Positions of a text's anchors and the ranks (hashes) of the 100 bytes at each."""
    if len(text) < LENGTH:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    up, down = _Powers.of(len(text))
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[np.frombuffer(text, np.uint8)] * up, out=sums[1:])
    ranks = (sums[HALF:] - sums[:-HALF]) * down[: len(text) - HALF + 1]
    # Upper half: an order of the ranks. Lower half: the position, so that the first of equal strings wins.
    lowest = ((ranks * _BASE) & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(ranks), dtype=np.uint64)
    reach, window = 1, LENGTH - HALF + 1
    while reach < window:
        step = min(reach, window - reach)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        reach += step
    at = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    at = at[np.r_[True, at[1:] != at[:-1]]]
    return at, mix(ranks[at])


def _ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rank of every anchor, and a hash that tells its text and position from others."""
    for batch in batches:
        found, places = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
        for text_id, text in zip(batch["text_id"].to_pylist(), texts(batch["text"])):
            at, ranks = anchors(text)
            found.append(ranks)
            places.append(mix(at.astype(np.uint64) + np.uint64(text_id % 2**64)))
        columns = [pa.array(np.concatenate(parts).view(np.int64)) for parts in (found, places)]
        yield pa.RecordBatch.from_arrays(columns, ["rank", "place"])


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rank, text and position of every anchor."""
    for batch in batches:
        for text_id, text_check, text in zip(batch["text_id"].to_pylist(), batch["text_check"].to_pylist(), texts(batch["text"])):
            at, ranks = anchors(text)
            columns = [ranks.view(np.int64), np.full(len(at), text_id), np.full(len(at), text_check), at.astype(np.int32)]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["rank", "text_id", "text_check", "at"])


def _surroundings(table: np.ndarray | None):
    """The anchors whose rank may be repeated, with the 100 bytes before and after each.

    ``table`` tells which ranks; without one, the column ``places`` has the positions.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        around = np.r_[np.arange(-HALF, 0), np.arange(HALF, LENGTH)]
        for batch in batches:
            ids = zip(*(batch[name].to_pylist() for name in ("text_id", "text_check", "row_id")))
            for i, ((text_id, text_check, row_id), text) in enumerate(zip(ids, texts(batch["text"]))):
                at, ranks = anchors(text)
                chosen = np.isin(at, batch["places"][i].as_py()) if table is None else in_table(table, ranks)
                if not chosen.any():
                    continue
                at, ranks = at[chosen], ranks[chosen]
                padded = np.zeros(len(text) + 2 * LENGTH, np.uint8)
                padded[LENGTH : LENGTH + len(text)] = np.frombuffer(text, np.uint8)
                bytes_around = padded[at[:, None] + LENGTH + around].tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ranks.view(np.int64)),
                        pa.array(np.full(len(at), text_id, np.int64)),
                        pa.array(np.full(len(at), text_check, np.int64)),
                        pa.array(np.full(len(at), row_id, np.int64)),
                        pa.array(at.astype(np.int32)),
                        pa.array(np.minimum(len(text) - at - HALF, HALF).astype(np.int32)),
                        pa.array([bytes_around[i : i + LENGTH] for i in range(0, len(bytes_around), LENGTH)], pa.binary()),
                    ],
                    ["rank", "text_id", "text_check", "row_id", "at", "after", "around"],
                )

    return emit


def _repeated_windows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Spans of repeated windows from anchors sorted by rank and part.

    For ranks in several parts, one span of each different window follows that is not
    ``settled``: whether it is repeated depends on the other parts.
    """
    for frame in whole_groups(_without_copies(frames), ["rank", "part"]):
        ranks = frame["rank"].to_numpy()
        alone = np.r_[True, ranks[1:] != ranks[:-1]] & np.r_[ranks[1:] != ranks[:-1], True]
        alone &= frame["parts"].to_numpy() == 1
        frame, ranks = frame[~alone], ranks[~alone].view(np.uint64)
        if not len(frame):
            continue
        around = np.frombuffer(b"".join(frame["around"]), np.uint8).reshape(-1, LENGTH)
        at, after = frame["at"].to_numpy(np.int64), frame["after"].to_numpy(np.int64)
        text_ids, divided = frame[["text_id", "text_check"]].to_numpy(), frame["parts"].to_numpy() > 1
        right = np.zeros((HALF + 1, len(frame)), np.uint64)
        for i in range(HALF):
            right[i + 1] = right[i] * _BASE + _BYTE_VALUES[around[:, HALF + i]]
        left, repeated = ranks.copy(), np.zeros((HALF + 1, len(frame)), bool)
        for before in range(HALF + 1):
            if before:
                left = left * _BASE + _BYTE_VALUES[around[:, HALF - before]]
            inside = np.flatnonzero((at >= before) & (after >= HALF - before))
            pairs = mix(mix(left[inside]) + right[HALF - before][inside])
            order = np.argsort(pairs)
            same = pairs[order][1:] == pairs[order][:-1]
            repeated[before, inside[order]] = np.r_[False, same] | np.r_[same, False]
            first = order[np.r_[True, ~same][: len(order)]]
            first = first[divided[inside[first]]]
            if len(first):
                who = inside[first]
                yield _spans(text_ids[who], at[who] - before, at[who] - before + LENGTH, ranks[who], pairs[first])
        # Runs of repeated windows: from the one furthest before the anchor to the nearest.
        edges = np.diff(np.pad(repeated, ((1, 1), (0, 0))).astype(np.int8), axis=0).T
        (who, nearest), (_, beyond) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        yield _spans(text_ids[who], at[who] - beyond + 1, at[who] - nearest + LENGTH)


def _spans(text_id: np.ndarray, start: np.ndarray, stop: np.ndarray, rank=None, window=None) -> pd.DataFrame:
    """Spans as rows; those given with their rank and window hash are not settled."""
    keys = {name: 0 if key is None else key.view(np.int64) for name, key in (("rank", rank), ("window", window))}
    ids = {"text_id": text_id[:, 0], "text_check": text_id[:, 1]}
    return pd.DataFrame({**ids, "start": start, "stop": stop, "settled": rank is None, **keys})


def _without_copies(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Leave out anchors that stand in equal texts at the same place; they follow each other."""
    last = None
    for frame in frames:
        keys = frame[["rank", "text_id", "text_check", "at"]].to_numpy()
        new = np.r_[[last is None or (keys[0] != last).any()], (keys[1:] != keys[:-1]).any(axis=1)] if len(keys) else []
        last = keys[-1] if len(keys) else last
        yield frame[new]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    for batch in batches:
        rows = []
        for text, spans in zip(texts(batch["text"]), batch["spans"].to_pylist()):
            kept, end, removed, runs = [], 0, 0, 0
            for span in sorted((s["start"], s["stop"]) for s in spans or []) if len(text) >= LENGTH else []:
                start, stop = span[0], min(span[1], len(text))
                runs += not runs or start > end
                if start > end:
                    kept.append(text[end:start])
                removed += max(0, stop - max(start, end))
                end = max(end, stop)
            kept.append(text[end:])
            rows.append((len(text), removed, runs, hashlib.sha256(b"".join(kept)).hexdigest()))
        columns = list(zip(*rows)) or [[], [], [], []]
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns, kinds)], names)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` after cutting every repeated passage out of each text.

    A byte goes if a string of 200 bytes around it starts anywhere else in the
    table, in the same text too; all places of a repeated string go. Matches never
    cross texts. ``n_spans`` counts the maximal runs removed and ``kept_sha256`` is
    the digest of what remains. Texts of fewer than 200 bytes stay whole, NULL is an
    empty text, and each row gives one row, repeated rows and NULL ids too. Repeated
    rows are copies of each other, so their long texts go.
    """
    docs = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    # Two hashes of 64 bits tell texts apart, as one would be the same for a few pairs of ten billion texts.
    ids = ["text_id", "text_check"]
    docs = docs.withColumns({"text_id": F.xxhash64("text"), "text_check": F.xxhash64(F.lit(1), "text")})
    long_texts = docs.where(F.octet_length("text") >= LENGTH)
    long_texts = long_texts.select(*ids, F.xxhash64("doc_id", "text_id").alias("row_id"), "text")

    ranks = long_texts.select("text_id", "text").mapInArrow(_ranks, "rank bigint, place bigint").groupBy("rank")
    repeated = ranks.agg(F.min("place").alias("a"), F.max("place").alias("b"), F.count("*").alias("anchors"))
    repeated = saved(repeated.where("a <> b").select("rank", "anchors"))
    number = repeated.count()
    if number * BITS_PER_RANK <= 1 << MOST_BITS:
        bits = min(max((16 * number).bit_length(), LEAST_BITS), MOST_BITS)
        table, searched = bit_table(repeated.select(F.col("rank").alias("value")), bits), long_texts
    else:
        places = long_texts.mapInArrow(_places, "rank bigint, text_id bigint, text_check bigint, at int")
        places = places.join(repeated.select("rank"), "rank", "left_semi").groupBy(*ids).agg(F.collect_set("at").alias("places"))
        table, searched = None, long_texts.join(places, ids)

    common = repeated.where(F.col("anchors") > GROUP)
    common = common.select("rank", F.ceil(F.col("anchors") / GROUP).cast("int").alias("parts"))
    if common.count() <= BROADCAST_RANKS:
        common = F.broadcast(common)
    shape = "rank bigint, text_id bigint, text_check bigint, row_id bigint, at int, after int, around binary"
    found = saved(
        searched.mapInArrow(_surroundings(table), shape)
        .join(common, "rank", "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", F.pmod("row_id", "parts").cast("int"))
        .drop("row_id")
        .repartition("rank", "part")
        .sortWithinPartitions("rank", "part", *ids, "at")
        .mapInPandas(
            _repeated_windows,
            "text_id bigint, text_check bigint, start int, stop int, settled boolean, rank bigint, window bigint",
        )
    )
    # A window has one row from each part of its rank at most.
    places = F.count("*").over(Window.partitionBy("rank", "window"))
    divided = found.where("not settled").withColumn("places", places).where("places > 1")
    spans = found.where("settled").select(*ids, "start", "stop").union(divided.select(*ids, "start", "stop"))
    copies = long_texts.groupBy(*ids).count().where("count > 1")
    copies = copies.select(*ids, F.lit(0).alias("start"), F.lit(2**31 - 1).alias("stop"))
    spans = spans.union(copies).groupBy(*ids).agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return (
        docs.join(spans, ids, "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(_cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
    )
