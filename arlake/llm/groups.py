"""Groups of rows inside Spark tasks, and joins on keys that may hold very many rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arlake.session import stored

#: Rows of one key beyond which a join meets them where they lie.
HOT_ROWS = 100_000


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Batches sorted by an integer key, joined to tables of about ``rows`` rows that never split a key."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        edges = np.flatnonzero(np.concatenate([[last is not None and keys[0] != last], keys[1:] != keys[:-1]]))
        last = keys[-1]
        if len(edges) and sum(map(len, held)) + len(batch) >= rows:
            cut = int(edges[-1])
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
            batch = batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def join_hot(rows: DataFrame, names: DataFrame, key: str) -> DataFrame:
    """Left join of stored rows to a table with one row for each key.

    Keys with more than ``HOT_ROWS`` rows are joined by broadcast, so their
    rows stay where they are. There is at most one such key for every
    ``HOT_ROWS`` rows, which bounds what is broadcast.
    """
    hot = stored(rows.groupBy(key).count().where(F.col("count") > HOT_ROWS).join(names, key).drop("count"), "hot-keys")
    return (rows.join(F.broadcast(hot), key)
            .unionByName(rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(names, key, "left")))
