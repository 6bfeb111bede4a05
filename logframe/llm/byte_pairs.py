"""Byte-pair encoding of whole texts to token ids, and decoding back to text.

The merges, the token ids and the special tokens come from a tokenizer file in the
``tokenizers`` JSON format (byte-level BPE without normalizer). Nothing is trained.

The parts of many words stand in one contiguous array, each with the rank at which it
merges with the next part of its word. Every step scans the ranks for the lowest of
each word, deletes the boundary there and renews the ranks on both sides, until no
neighbours merge. A word of ``n`` bytes takes up to ``n`` steps, so words over ``LONG``
bytes keep their ranks in a heap instead.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from logframe.llm.frames import texts

# The words that byte-level BPE merges within: contractions, then letters, digits or other signs with the space before.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
LONG = 100
# Words whose ids each Python worker remembers, about 60 MB, and characters whose words are looked up together.
REMEMBERED, TOGETHER = 300_000, 400_000
NEVER = np.iinfo(np.int64).max


def byte_signs() -> dict[str, int]:
    """The sign that stands for each byte in a tokenizer file: itself if visible, else the next one from U+0100 on."""
    visible = [b for b in range(256) if 0x21 <= b <= 0x7E or b >= 0xA1 and b != 0xAD]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairs:
    """The merges, ids and special tokens of a tokenizer file, read once and sent to the tasks."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            content = file.read()
        spec = json.loads(content)
        model, splits = spec["model"], spec["pre_tokenizer"] or {}
        if (
            model["type"] != "BPE"
            or any(model.get(name) for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
            or spec["normalizer"]
            or splits.get("type") != "ByteLevel"
            or splits.get("add_prefix_space")
            or not splits.get("use_regex", True)
            or any(token[name] for token in spec["added_tokens"] for name in ("single_word", "lstrip", "rstrip"))
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        signs = byte_signs()
        pairs = (pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"])
        self.name = hashlib.sha256(content).hexdigest()
        self.ids = {bytes(signs[c] for c in token): i for token, i in model["vocab"].items()}
        self.ranks = {tuple(bytes(signs[c] for c in part) for part in pair): rank for rank, pair in enumerate(pairs)}
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        pair_ids = np.array([self.ids[a] << 32 | self.ids[b] for a, b in self.ranks], np.int64)
        self.order = np.argsort(pair_ids)
        self.pair_ids = pair_ids[self.order]
        self.merged = np.array([self.ids[a + b] for a, b in self.ranks], np.int64)
        self.bytes = np.array([self.ids[bytes([b])] for b in range(256)], np.int64)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which each part of ``left`` merges with that of ``right``."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_ids, wanted), len(self.pair_ids) - 1)
        return np.where(self.pair_ids[at] == wanted, self.order[at], NEVER)


def short_words(words: list[bytes], pairs: BytePairs) -> list[bytes]:
    """Token ids of each non-empty word as the bytes of 32-bit numbers."""
    if not words:
        return []
    parts = pairs.bytes[np.frombuffer(b"".join(words), np.uint8)]
    word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
    ranks = np.full(len(parts), NEVER)
    inside = np.flatnonzero(word[:-1] == word[1:])
    ranks[inside] = pairs.ranks_of(parts[inside], parts[inside + 1])
    done = []
    while len(parts):
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        lengths = np.diff(starts, append=len(word))
        lowest = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
        rest = lowest < NEVER
        done.append((word[~rest], parts[~rest]))
        word, parts, ranks, lowest = word[rest], parts[rest], ranks[rest], lowest[rest]
        # The first place of the lowest rank in every word; its part takes in the next one.
        at = np.flatnonzero(ranks == lowest)
        at = at[np.diff(word[at], prepend=-1) != 0]
        parts[at] = pairs.merged[ranks[at]]
        kept = np.ones(len(parts), bool)
        kept[at + 1] = False
        word, parts, ranks = word[kept], parts[kept], ranks[kept]
        at -= np.arange(len(at))
        ranks[at] = NEVER
        for left in (at[at > 0] - 1, at[at < len(parts) - 1]):
            left = left[word[left] == word[left + 1]]
            ranks[left] = pairs.ranks_of(parts[left], parts[left + 1])
    word, parts = (np.concatenate(columns) for columns in zip(*done))
    order = np.argsort(word, kind="stable")
    ends = np.searchsorted(word[order], np.arange(len(words) + 1)) * 4
    ids = parts[order].astype(np.int32).tobytes()
    return [ids[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]


def long_word(word: bytes, pairs: BytePairs) -> bytes:
    """The same for one word, with the ranks in a heap. ``end[i]`` is where the part that starts at ``i`` ends."""
    size = len(word)
    end = list(range(1, size + 1))
    start_before = list(range(-1, size))  # where the part before each boundary starts
    heap: list[tuple[int, int, int, int]] = []

    def offer(a: int) -> None:
        b = end[a]
        if b < size:
            rank = pairs.ranks.get((word[a:b], word[b : end[b]]))
            if rank is not None:
                heapq.heappush(heap, (rank, a, b, end[b]))

    for i in range(size - 1):
        offer(i)
    while heap:
        _, a, b, c = heapq.heappop(heap)
        # An entry is out of date if one of its two parts has merged since.
        if end[a] != b or end[b] != c:
            continue
        end[a], end[b] = c, 0
        start_before[c] = a
        offer(a)
        if a:
            offer(start_before[a])
    ids, at = array("i"), 0
    while at < size:
        ids.append(pairs.ids[word[at : end[at]]])
        at = end[at]
    return ids.tobytes()


# The words met so far and their ids, which stay with the Python worker from task to task; one entry per tokenizer file.
_known: dict[str, dict[str, bytes]] = {}


def _together(found: Iterable[bytes]) -> Iterator[list[str]]:
    """Texts in groups of about ``TOGETHER`` characters, each text whole."""
    group, size = [], 0
    for text in found:
        group.append(text.decode(errors="replace"))
        size += len(group[-1])
        if size >= TOGETHER:
            yield group
            group, size = [], 0
    if group:
        yield group


def encode_texts(found: Iterable[bytes], pairs: BytePairs) -> Iterator[bytes]:
    """Token ids of each whole text as the bytes of 32-bit numbers. Special tokens written in a text become their own ids."""
    known = _known.setdefault(pairs.name, {})
    words = regex.compile(WORDS)
    special = regex.compile("|".join(map(regex.escape, sorted(pairs.special, key=len, reverse=True))) or r"(?!)")
    for group in _together(found):
        rows = []
        for text in group:
            at, row = 0, []
            for token in special.finditer(text):
                row += [*words.findall(text, at, token.start()), token[0]]
                at = token.end()
            rows.append(row + words.findall(text, at))
        if len(known) > REMEMBERED:
            known.clear()
        known.update((token, array("i", [i]).tobytes()) for token, i in pairs.special.items())
        new = {word: word.encode() for word in set(chain.from_iterable(rows)) if word not in known}
        known.update((word, long_word(data, pairs)) for word, data in new.items() if len(data) > LONG)
        short = [word for word, data in new.items() if len(data) <= LONG]
        known.update(zip(short, short_words([new[word] for word in short], pairs)))
        yield from (b"".join(map(known.__getitem__, row)) for row in rows)


def encoder(path: str) -> Callable[..., Column]:
    """A function from a text column to ``array<int>``, the token ids of each whole text; a NULL or empty text has none."""
    pairs = BytePairs(path)

    def encode(column: pa.Array) -> pa.Array:
        ids = list(encode_texts(texts(column), pairs))
        ends = np.cumsum([0, *map(len, ids)]) // 4
        return pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(ids), np.int32))

    return F.arrow_udf(encode, "array<int>")


def decoder(path: str) -> Callable[..., Column]:
    """A function from a column of token ids to text, special tokens included.

    NULL gives an empty text. Ids that the tokenizer does not have are left out, and
    bytes that form no character become U+FFFD.
    """
    pairs = BytePairs(path)
    parts = defaultdict(bytes, {i: part for part, i in pairs.ids.items()})
    parts.update({i: token.encode() for token, i in pairs.special.items()})

    def decode(column: pa.Array) -> pa.Array:
        found = (b"".join(map(parts.__getitem__, row.values.to_numpy(zero_copy_only=False).tolist())) for row in column)
        return pa.array([data.decode(errors="replace") for data in found], pa.string())

    decoded = F.arrow_udf(decode, "string")
    return lambda ids: decoded(F.coalesce(ids, F.array().cast("array<int>")))
