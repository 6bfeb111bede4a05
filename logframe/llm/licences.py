"""Licence notices in texts: an Aho-Corasick scan for phrases and a parser for licence expressions.

One automaton finds all phrases in a single pass over a text's plain words, so
case, punctuation and line breaks do not matter. Where it meets an identifier tag,
the licence expression after the tag is read from the original text by a
shunting-yard parser that knows ``with``, ``and``, ``or`` and parentheses.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logframe.llm.frames import texts
from logframe.llm.words import plain_words

# Phrases whose places are counted, and their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Further notices that only add a label.
NOTICE_PHRASES = {
    "apache license": "apache",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "public domain": "public-domain",
}
TAGS = ("spdx license identifier", "licensed under")
_TAG = re.compile(r"(?:spdx-license-identifier\s*:|licensed\s+under(?:\s+the)?)", re.IGNORECASE)
_TOKEN = re.compile(r"[()\n]|[a-z0-9][a-z0-9.+-]*", re.IGNORECASE)

# How much a licence restricts reuse, from 0 (not at all) to 1 (no reuse), by the start of its identifier.
RESTRICTION = {
    "0bsd": 0.0, "agpl": 0.9, "apache": 0.2, "bsd": 0.2, "cc-by": 0.3, "cc-by-nc": 0.8, "cc-by-nd": 0.8,
    "cc-by-sa": 0.6, "cc0": 0.0, "epl": 0.5, "gpl": 0.7, "isc": 0.2, "lgpl": 0.5, "mit": 0.2, "mpl": 0.5,
    "public-domain": 0.0, "reserved": 1.0, "unlicense": 0.0, "zlib": 0.2,
}
_BINDS = {"with": 3, "and": 2, "or": 1}


def restriction(licence: str) -> float | None:
    """The restriction of the longest known identifier that ``licence`` starts with, or None."""
    known = [k for k in RESTRICTION if licence == k or licence.startswith((f"{k}-", f"{k}+"))]
    return RESTRICTION[max(known, key=len)] if known else None


def read_expression(text: str, start: int = 0) -> tuple[set[str], float] | None:
    """The licences named in the expression at ``start`` of ``text``, and how restrictive it is as a whole.

    ``or`` leaves the choice, so the milder side counts; ``and`` demands both, so
    the stricter one does; ``with`` grants an exception, which halves the
    restriction. Reading stops at the end of the line and at the first thing that
    does not fit. Returns None if no known licence stands there.
    """
    values: list[float] = []
    operators: list[str] = []
    named: set[str] = set()

    def apply() -> None:
        operator, right, left = operators.pop(), values.pop(), values.pop()
        values.append(left / 2 if operator == "with" else max(left, right) if operator == "and" else min(left, right))

    expects_name = True
    for match in _TOKEN.finditer(text, start):
        token = match[0].lower().rstrip(".")
        if token == "\n":
            break
        if expects_name and token == "(":
            operators.append(token)
        elif expects_name:
            exception = bool(operators) and operators[-1] == "with"
            value = 0.0 if exception else restriction(token)
            if value is None:
                break
            values.append(value)
            if not exception:
                named.add(token)
            expects_name = False
        elif token in _BINDS:
            while operators and _BINDS.get(operators[-1], 0) >= _BINDS[token]:
                apply()
            operators.append(token)
            expects_name = True
        elif token == ")" and "(" in operators:
            while operators[-1] != "(":
                apply()
            operators.pop()
        else:
            break
    while operators:
        # An operator without a right side and an open parenthesis are dropped.
        if operators[-1] == "(" or expects_name:
            operators.pop()
            expects_name = False
        else:
            apply()
    return (named, values[-1]) if values else None


@cache
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in [*BASE_PHRASES, *NOTICE_PHRASES, *TAGS]:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan(text: bytes) -> tuple:
    """``n_words, n_base, first_word, last_word, base_labels, labels, score`` of one text."""
    words = plain_words(text)
    line = f" {b' '.join(words).decode(errors='replace')} "
    places, base, labels, score, tagged = [], set(), set(), 0.0, False
    read, before = 0, -1
    for end, phrase in _automaton().iter(line):
        if phrase in BASE_PHRASES:
            # Words are counted on from the last notice, so many notices take no longer to place than few.
            before += line.count(" ", read, end)
            read = end
            places.append(before - phrase.count(" "))
            base.add(BASE_PHRASES[phrase])
        elif phrase in NOTICE_PHRASES:
            labels.add(NOTICE_PHRASES[phrase])
        else:
            tagged = True
    labels |= base
    score = max((RESTRICTION[label] for label in labels), default=0.0)
    if tagged:
        original = text.decode(errors="replace")
        for match in _TAG.finditer(original):
            if found := read_expression(original, match.end()):
                labels |= found[0]
                score = max(score, found[1])
    joined = [",".join(sorted(x)) for x in (base, labels)]
    return len(words), len(places), min(places, default=None), max(places, default=None), *joined, score


_FIELDS = {
    "n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
    "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64(),
}


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = list(zip(*map(scan, texts(batch["text"])))) or [[] for _ in _FIELDS]
        columns = [pa.array(values, kind) for values, kind in zip(found, _FIELDS.values())]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", *_FIELDS])


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence notices per document: ``doc_id`` and what ``scan`` finds.

    ``n_base`` counts the places of the base phrases, ``first_word`` and
    ``last_word`` are the smallest and largest word position of one (NULL without
    any), and the labels are distinct, sorted and joined by commas. ``score`` is
    the strictest restriction on reuse found, 0 without a notice. NULL and empty
    texts have no words and no labels. Every row gives one row, repeated rows and
    NULL ids too. Other columns are not used.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(
        _scan_batches,
        "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
        "base_labels string, labels string, score double",
    )
