"""Keeping the memory of Python workers small: they outlive their tasks and serve the next stage too."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa

Work = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def tidy(work: Work) -> Work:
    """``work`` for ``mapInArrow``, giving what Arrow holds in reserve back to the system when a task ends."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from work(batches)
        finally:
            pa.default_memory_pool().release_unused()

    return run
