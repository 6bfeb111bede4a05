"""Small helpers for cutting lineage and for working through Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from logframe.sources.workspace import checkpoint_root


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder, so a lost executor repeats none of it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def texts(column: pa.ChunkedArray | pa.Array) -> Iterator[bytes]:
    """The texts of a column as UTF-8 bytes, one at a time; NULL is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return (text.as_py() or b"" for text in column.cast(kind))


def whole_groups(frames: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Regroup a partition sorted by ``keys`` so that no group is divided between two frames."""
    rest: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        last = (frame[keys] == frame[keys].iloc[-1]).all(axis=1).to_numpy()
        start = len(frame) - int(last[::-1].argmin()) if not last.all() else 0
        if start == 0 and rest and (rest[-1][keys].iloc[-1] == frame[keys].iloc[0]).all():
            rest.append(frame)
            continue
        done = pd.concat([*rest, frame.iloc[:start]], ignore_index=True)
        if len(done):
            yield done
        rest = [frame.iloc[start:]]
    if rest:
        yield pd.concat(rest, ignore_index=True)
