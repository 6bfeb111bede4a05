"""Experiment-tag expressions.

A tag string is a list of ``#``-separated tokens; one token names the
experiment arm (it contains a marker such as ``perfmThr_``). Two extraction
rules are in use and they disagree on purpose:

* :func:`regex_extract_tag` takes the text from the marker up to the next
  ``#``. An arm in the last token has no following ``#`` and gives ``''``.
* :func:`first_tag_containing` returns the first whole token containing the
  marker, wherever it stands.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from logframe.functions._cols import as_col
from logframe.functions.text import split_literal

# Marker of the experiment-arm token in a tag string.
ARM_MARKER = "perfmThr_"
# Marker used by the pattern rule (the token start without the underscore).
ARM_PATTERN_MARKER = "perfmThr"
# Flow name that identifies Huoshan traffic, and the two traffic-source labels.
HUOSHAN = "Huoshan"
HUAWEI = "Huawei"


def pattern_flag(col, pattern: str) -> Column:
    """Case-sensitive SQL ``LIKE``; NULL input stays NULL."""
    return as_col(col).like(pattern)


def flag_label(flag, if_true: str, otherwise: str) -> Column:
    """``if_true`` where the flag is true, ``otherwise`` for false and NULL."""
    return F.when(as_col(flag), F.lit(if_true)).otherwise(F.lit(otherwise))


def regex_extract_tag(col, marker: str = ARM_PATTERN_MARKER, delimiter: str = "#") -> Column:
    """Text from the first ``marker`` up to (not including) the next ``delimiter``.

    ``''`` when no marker is followed by a delimiter; NULL for NULL input.
    """
    pattern = "(?s)(" + re.escape(marker) + ".*?)" + re.escape(delimiter)
    return F.regexp_extract(as_col(col), pattern, 1)


def first_tag_containing(col, marker: str = ARM_MARKER, delimiter: str = "#") -> Column:
    """First whole token containing ``marker``; ``''`` when none does or the tag is NULL."""
    tokens = split_literal(col, delimiter)
    hits = F.filter(tokens, lambda t: F.instr(t, marker) > 0)
    return F.coalesce(F.get(hits, 0), F.lit(""))
