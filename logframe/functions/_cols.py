"""Small helpers shared by the expression modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(col) -> Column:
    """Accept a column name or a ``Column``."""
    return col if isinstance(col, Column) else F.col(col)
