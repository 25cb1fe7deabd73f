"""Rows of a group together in one task, streamed rather than held per partition."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Split sorted batches into one table per run of equal keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        if held and any(held[-1][k][-1] != batch[k][0] for k in keys):
            yield pa.Table.from_batches(held)
            held = []
        changed = np.zeros(batch.num_rows - 1, bool)
        for key in keys:
            column = batch[key]
            changed |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        bounds = [0, *(np.flatnonzero(changed) + 1).tolist(), batch.num_rows]
        for low, high in zip(bounds[:-1], bounds[1:], strict=True):
            if low:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(low, high - low))
    if held:
        yield pa.Table.from_batches(held)


def map_groups(df: DataFrame, keys: list[str], function: Callable[[pa.Table], pa.RecordBatch | None],
               schema: str, partitions: int | None = None) -> DataFrame:
    """Apply ``function`` to the rows of each group of (non-null) ``keys``.

    The caller bounds the size of a group.  Many small groups share a task
    and a stream of batches, which costs less than a call per group.  Where groups
    are few and take long, ``partitions`` says over how many tasks to deal them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, keys):
            out = function(table)
            if out is not None and out.num_rows:
                yield out

    dealt = df.repartition(partitions, *keys) if partitions else df.repartition(*keys)
    return dealt.sortWithinPartitions(*keys).mapInArrow(run, schema)
