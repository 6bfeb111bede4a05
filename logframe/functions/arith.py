"""Small arithmetic expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logframe.functions._cols import as_col


def quotient_remainder(col, divisor: int = 2, dtype: str = "bigint") -> Column:
    """Struct ``(res1, res2)`` of type ``dtype``: floor quotient and non-negative remainder.

    ``-7`` by 2 gives ``(-4, 1)``. Spark's ``div`` and ``%`` truncate toward
    zero, so the remainder comes from ``pmod``.
    """
    if divisor <= 0:
        raise ValueError("divisor must be positive")
    c = as_col(col)
    rem = F.pmod(c, F.lit(divisor))
    # Truncating division is exact here for a non-negative value; a negative one is shifted by one before and after.
    quo = F.when(c >= 0, _div(c, divisor)).otherwise(_div(c + 1, divisor) - 1)
    return F.struct(quo.cast(dtype).alias("res1"), rem.cast(dtype).alias("res2"))


def _div(col: Column, divisor: int) -> Column:
    """Whole-number division, exact for all 64-bit values."""
    return F.call_function("div", col, F.lit(divisor))


def equality_flag(a, b) -> Column:
    """1 when equal or both NULL, else 0; never NULL."""
    return as_col(a).eqNullSafe(as_col(b)).cast("int")
