"""Reading sorted Arrow batches by key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def stretches(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[pa.Table]:
    """The rows of each value of the whole-number columns ``key``, whichever batches they came in."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        new = pa.Table.from_batches([batch])
        held = new if held is None else pa.concat_tables([held, new])
        place = np.stack([held.column(c).to_numpy() for c in key])
        edges = [0, *(np.flatnonzero((place[:, 1:] != place[:, :-1]).any(axis=0)) + 1)]
        for first, last in zip(edges, edges[1:]):
            yield held.slice(first, last - first)
        held = held.slice(edges[-1])
    if held is not None:
        yield held
