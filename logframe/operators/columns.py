"""Column-set steps with a decision in them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def cast_columns(df: DataFrame, types: Mapping[str, str | DataType]) -> DataFrame:
    """Cast columns by type name or type object, giving NULL where a value does not convert.

    ANSI mode stays on for everything else: ``try_cast`` neither fails the job
    nor truncates (``'7.9'`` to ``bigint`` is NULL, not 7).
    """
    return df.withColumns({name: F.col(name).try_cast(t) for name, t in types.items()})
