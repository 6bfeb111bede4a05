"""Text expressions: splitting, slicing, joining and strict integer parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logframe.functions._cols import as_col

# Optional sign, decimal digits, optional white space around them.
SIGNED_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def literal_pattern(delimiter: str) -> str:
    """A Java regex matching ``delimiter`` literally (``|`` or ``$##$`` need no escaping by hand)."""
    if "\\E" in delimiter:
        return "".join("\\" + ch if not ch.isalnum() else ch for ch in delimiter)
    return "\\Q" + delimiter + "\\E"


def split_literal(col, delimiter: str) -> Column:
    """Split on a literal delimiter, keeping empty parts (also trailing ones)."""
    return F.split(as_col(col), literal_pattern(delimiter), -1)


def split_item(col, delimiter: str, index: int = 0) -> Column:
    """The 0-based ``index`` part of ``col`` split on a literal delimiter; NULL when absent."""
    return F.get(split_literal(col, delimiter), index)


def substring_chars(col, start: int = 6, length: int = 10) -> Column:
    """Up to ``length`` characters from the 1-based ``start``; CJK characters count as one."""
    return F.substring(as_col(col), start, length)


def concat_columns(*cols, sep: str = ",") -> Column:
    """Join values with ``sep``, leaving out NULLs; all NULL gives ``''``."""
    return F.concat_ws(sep, *[as_col(c) for c in cols])


def replace_sentinel(col, replacement: str, sentinel: str = "null") -> Column:
    """Replace the literal text ``sentinel`` (not a real NULL) with ``replacement``."""
    c = as_col(col)
    return F.when(c == F.lit(sentinel), F.lit(replacement)).otherwise(c)


def strict_long(col) -> Column:
    """Text to a 64-bit integer, or NULL unless it is a whole number in range.

    Surrounding white space and a sign are accepted, leading zeros too; fractions
    (``12.5``), exponents, letters and overflowing text give NULL and are never
    truncated.
    """
    c = as_col(col)
    return F.when(c.rlike(SIGNED_INTEGER_TEXT), F.trim(c, F.lit(" \t\n\r\f")).try_cast("bigint"))


def integer_text_roundtrips(col) -> Column:
    """True when the text, read as a 64-bit integer and written back, keeps its length.

    ``'0012'``, ``' 123'``, ``'+5'``, ``'12.5'``, ``''`` and overflowing text give false;
    NULL gives NULL.
    """
    c = as_col(col)
    same = F.coalesce(F.length(strict_long(c).cast("string")) == F.length(c), F.lit(False))
    return F.when(c.isNotNull(), same)
