"""Arrow batch functions that run inside one sorted partition on the Python workers.

They use only pyarrow and numpy. The module is pickled by value, so workers
do not need this package installed: only the functions travel with the task.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

FIRST = "_lf_first"
LAST = "_lf_last_row"


def _flag_last(batches):
    """Yield batches with a column that is true only on the last row of the partition.

    One batch is held back until the next one shows it was not the last.
    """
    pending = None
    for batch in batches:
        if pending is not None:
            yield pending.append_column(LAST, pa.array([False] * pending.num_rows, type=pa.bool_()))
        pending = batch
    if pending is not None:
        flags = [False] * (pending.num_rows - 1) + [True]
        yield pending.append_column(LAST, pa.array(flags, type=pa.bool_()))


def same_key_as_previous(batch, keys: Sequence[str], carry_keys: dict, started: bool) -> np.ndarray:
    """Per row: does it have the same (NULL-safe) key as the row before it in the partition?"""
    n = batch.num_rows
    same = np.ones(n, dtype=bool)
    for k in keys:
        kc = batch.column(k)
        pk = pa.concat_arrays([pa.array([carry_keys.get(k)], type=kc.type), kc.slice(0, n - 1)])
        eq = pc.fill_null(pc.equal(kc, pk), False)
        eq = pc.or_(eq, pc.and_(pc.is_null(kc), pc.is_null(pk)))
        same &= np.asarray(eq.to_numpy(zero_copy_only=False), dtype=bool)
    if not started:
        same[0] = False
    return same


def local_row_numbers(keys: Sequence[str], name: str):
    """Arrow batch function: 1-based position of each row in its key run inside one sorted partition.

    Also flags the rows of the partition's first key run, the only run that
    can continue from the previous partition, and the partition's last row.
    """

    def numbered(batches):
        started = False
        carry_keys: dict = {}
        carry_rn = 0
        runs_before = 0
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            new_run = ~same_key_as_previous(batch, keys, carry_keys, started)
            run_id = runs_before + np.cumsum(new_run)
            idx = np.arange(n)
            start = np.maximum.accumulate(np.where(new_run, idx, -1))
            rn = np.where(start >= 0, idx - start + 1, idx + 1 + carry_rn)
            carry_rn, runs_before = int(rn[-1]), int(run_id[-1])
            carry_keys = {k: batch.column(k)[n - 1].as_py() for k in keys}
            started = True
            yield batch.append_column(name, pa.array(rn, type=pa.int32())).append_column(
                FIRST, pa.array(run_id == 1, type=pa.bool_())
            )

    return lambda batches: _flag_last(numbered(batches))


def local_lag(value: str, keys: Sequence[str], prev_name: str):
    """Arrow batch function: previous ``value`` inside one sorted partition.

    Arrow keeps NULL and NaN apart, which pandas would not. The partition's
    first and last rows are flagged.
    """

    def lagged(batches):
        started = False
        carry_val = None
        carry_keys: dict = {}
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            vals = batch.column(value)
            prev = pa.concat_arrays([pa.array([carry_val], type=vals.type), vals.slice(0, n - 1)])
            if keys:
                same = same_key_as_previous(batch, keys, carry_keys, started)
                prev = pc.if_else(pa.array(same, type=pa.bool_()), prev, pa.nulls(n, vals.type))
            first = pa.array([not started] + [False] * (n - 1), type=pa.bool_())
            carry_val = vals[n - 1].as_py()
            carry_keys = {k: batch.column(k)[n - 1].as_py() for k in keys}
            started = True
            yield batch.append_column(prev_name, prev).append_column(FIRST, first)

    return lambda batches: _flag_last(lagged(batches))


def local_recent_items(user: str, item: str, size: int, name: str):
    """Arrow batch function: the last ``size`` different items of each user inside one partition sorted by user and time.

    Rows without an item are returned with the items before them, newest first. Rows of
    the partition's first user are flagged, and one more row at the end holds what its
    last user leaves behind.
    """

    def rows(batch, kept, histories, first, end):
        columns = [batch.column(c).take(pa.array(kept, pa.int64())) for c in batch.schema.names if c != item]
        columns += [pa.array(histories, pa.list_(pa.int64())), pa.array(first, pa.bool_()), pa.array([end] * len(kept), pa.bool_())]
        return pa.RecordBatch.from_arrays(columns, [*(c for c in batch.schema.names if c != item), name, FIRST, "_lf_end"])

    def recent(batches):
        seen: dict = {}  # from the oldest to the newest
        now, users, last = None, 0, None
        for batch in batches:
            kept, histories, first = [], [], []
            for i, (who, what) in enumerate(zip(batch.column(user).to_pylist(), batch.column(item).to_pylist())):
                if who != now or not users:
                    now, users, seen = who, users + 1, {}
                if what is None:
                    kept.append(i)
                    histories.append(list(reversed(seen)))
                    first.append(users == 1)
                else:
                    seen.pop(what, None)
                    seen[what] = None
                    if len(seen) > size:
                        del seen[next(iter(seen))]
            if batch.num_rows:
                last = batch.slice(batch.num_rows - 1)
                yield rows(batch, kept, histories, first, False)
        if last is not None:
            yield rows(last, [0], [list(reversed(seen))], [users == 1], True)

    return recent


cloudpickle.register_pickle_by_value(sys.modules[__name__])
