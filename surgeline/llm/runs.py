"""Groups of rows out of a sorted stream of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sorted_runs(batches: Iterator[pa.RecordBatch], key: str, least: int = 1) -> Iterator[pa.Table]:
    """The rows of each value of the integer column ``key``, for batches sorted by it.

    Only the open group is held in memory. Groups of fewer than ``least`` rows are passed over
    without being built.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            cuts = np.concatenate([[0], cuts])
        if not len(cuts):
            held.append(batch)
            continue
        first = [*held, batch.slice(0, cuts[0])]
        if sum(b.num_rows for b in first) >= least:
            yield pa.Table.from_batches(first)
        sizes = np.diff(cuts)
        for i in np.flatnonzero(sizes >= least):
            yield pa.Table.from_batches([batch.slice(cuts[i], sizes[i])])
        held = [batch.slice(cuts[-1])]
    if held and sum(b.num_rows for b in held) >= least:
        yield pa.Table.from_batches(held)
