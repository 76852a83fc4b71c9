"""Compressing vectors to a few bytes: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are learned in rounds of k-means, in whole numbers throughout, so that the
result is the same however the rows are dealt out. The nearest entry is found by
way of pivots. A part's distances to a few fixed pivots are computed once and
stored with it. In every round the distances between entries and pivots are added:
by the triangle inequality, the difference between a part's and an entry's distance
to the same pivot is a lower bound of the distance between the two. The entry with
the smallest bound is tried first, and only entries whose bound does not exceed
the best distance so far are evaluated.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claim_signals.sources.tables import stored

PIVOTS = 8
BLOCK_ROWS = 2048
TOGETHER = 32
#: Components beyond this, once scaled, are refused: distances would leave 64 bits.
LARGEST = 1 << 26

Books = list[np.ndarray]


def _choose_pivots(entries: np.ndarray) -> np.ndarray:
    """Entries that lie far from each other, each chosen by its distances to those before it."""
    chosen = [0] if len(entries) else []
    total = np.zeros(len(entries))
    while 0 < len(chosen) < min(PIVOTS, len(entries)):
        total += _distances(entries, entries[chosen[-1:]])[:, 0]
        total[chosen] = -1
        chosen.append(int(total.argmax()))
    return entries[chosen]


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances of every row of ``a`` to every row of ``b``."""
    return np.stack([np.sqrt(((a - one).astype(float) ** 2).sum(axis=1)) for one in b], axis=1).astype(np.float32)


def nearest(parts: np.ndarray, near: np.ndarray, entries: np.ndarray, entries_near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the first among equals, and the squared distance to it.

    ``near`` and ``entries_near`` are the distances of parts and entries to the pivots.
    Entries are tried ``TOGETHER`` at a time, those with the smallest bounds first,
    on the parts that one of them may be nearest to.
    """
    # Doubles hold these whole numbers exactly, and multiply them faster; larger ones stay integers.
    exact = 4 * parts.shape[1] * max(np.abs(parts).max(), np.abs(entries).max()) ** 2 < 1 << 53
    parts, entries = (x.astype(float if exact else np.int64) for x in (parts, entries))
    least = np.zeros((len(entries), len(parts)), np.float32)
    for pivot in range(near.shape[1]):
        np.maximum(least, np.abs(entries_near[:, pivot, None] - near[:, pivot]), out=least)
    least -= 1e-6 * max(near.max(), entries_near.max()) + 1e-3  # more than rounding can add
    lengths, entry_lengths = (parts**2).sum(axis=1), (entries**2).sum(axis=1)
    found = least.argmin(axis=0)
    best = lengths - 2 * (parts * entries[found]).sum(axis=1) + entry_lengths[found]
    order = np.argsort(least.sum(axis=1))
    for i in range(0, len(order), TOGETHER):
        tried = np.sort(order[i : i + TOGETHER])
        rows = np.flatnonzero(least[tried].min(axis=0) <= np.sqrt(best))
        distances = lengths[rows, None] - 2 * (parts[rows] @ entries[tried].T) + entry_lengths[tried]
        first = distances.argmin(axis=1)
        distance, number = distances[np.arange(len(rows)), first], tried[first]
        better = (distance < best[rows]) | ((distance == best[rows]) & (number < found[rows]))
        found[rows[better]], best[rows[better]] = number[better], distance[better]
    return found, best.astype(np.int64)


def _columns(batch: pa.RecordBatch, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Components and pivot distances of a batch, by row, part and place."""
    shaped = lambda name: batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, parts, -1)
    return shaped("components"), shaped("near")


def _assigned(batch: pa.RecordBatch, books: Books, pivots: Books) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of a batch with their components, the nearest entry of each part and its squared distance."""
    books_near = [_distances(b, p) for b, p in zip(books, pivots)]
    for i in range(0, batch.num_rows, BLOCK_ROWS):
        block = batch.slice(i, BLOCK_ROWS)
        components, near = _columns(block, len(books))
        each = [nearest(components[:, p], near[:, p], books[p], books_near[p]) for p in range(len(books))]
        yield block, components, np.stack([e[0] for e in each], axis=1), np.stack([e[1] for e in each], axis=1)


def _prepared(rows: DataFrame, parts: int, scale: int, width: int, pivots: Books) -> DataFrame:
    """``rows`` with whole-number components and the distances of their parts to the pivots."""
    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(i, BLOCK_ROWS)
                components = _whole(block.column("vector"), scale, width)
                shaped = components.reshape(block.num_rows, parts, -1)
                near = np.stack([_distances(shaped[:, p], pivots[p]) for p in range(parts)], axis=1)
                lists = lambda x, kind: pa.array(list(x.reshape(block.num_rows, -1)), pa.list_(kind))
                yield pa.record_batch([block.column("row"), lists(components.astype(np.int32), pa.int32()), lists(near, pa.float32())], names=["row", "components", "near"])

    return stored(rows.mapInArrow(prepare, f"row {rows.schema['row'].dataType.simpleString()}, components array<int>, near array<float>"), "vector_parts")


def _whole(vectors: pa.Array, scale: int, width: int) -> np.ndarray:
    """The scaled components of vectors, rounded down."""
    if any(n != width for n in vectors.value_lengths().unique().to_pylist()):
        raise ValueError(f"not all vectors have {width} components")
    components = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False))
    if len(components) and np.abs(components).max() > LARGEST:
        raise ValueError(f"components beyond {LARGEST // scale} cannot be compressed")
    return components.astype(np.int64).reshape(len(vectors), width)


def _moved(prepared: DataFrame, books: Books, pivots: Books) -> Books:
    """The codebooks with each entry moved to the mean of its parts, rounded down; entries without parts stay."""
    width = books[0].shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(books), len(books[0]), width + 1), np.int64)  # the last place counts
        for batch in batches:
            for _, components, codes, _ in _assigned(batch, books, pivots):
                for p in range(len(books)):
                    order = np.argsort(codes[:, p], kind="stable")
                    used, first = np.unique(codes[order, p], return_index=True)
                    total[p, used, :width] += np.add.reduceat(components[order, p].astype(np.int64), first, axis=0)
                    total[p, used, width] += np.diff(np.append(first, len(order)))
        part, entry = np.nonzero(total[:, :, width])
        yield pa.record_batch([pa.array(part), pa.array(entry), *map(pa.array, total[part, entry].T.copy())], names=["part", "entry", *names])

    names = [f"s{i}" for i in range(width + 1)]
    found = prepared.mapInArrow(sums, ", ".join(f"{n} long" for n in ["part", "entry", *names]))
    moved = [b.copy() for b in books]
    for part, entry, *total, count in found.groupBy("part", "entry").agg(*(F.sum(n) for n in names)).collect():  # one row per entry
        moved[part][entry] = [x // count for x in total]
    return moved


def vector_codes(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
                 key: str = "vec_id", vector: str = "embedding", keep: Sequence[str] = ()) -> tuple[DataFrame, Books]:
    """The codes of ``vectors`` and the codebook of each part of them.

    Columns: the key, those named in ``keep``, ``codes`` (for each part the number
    of its nearest entry) and ``error`` (the squared distances to these, added up).
    A component x counts as floor(``scale`` * x); vectors are cut into ``parts``
    equal parts. Codebooks begin as the parts of the ``entries`` vectors with the
    smallest keys and are moved ``rounds`` times.

    Vectors that are null or empty or hold a null or non-finite component are left
    out. Where fewer than ``entries`` remain, codebooks are as short. Rows that
    repeat a key count each, in the order of their vectors; those without one come last.
    An empty table gives no rows and no codebooks. Vectors of unequal length, or of one
    that cannot be cut equally, are an error.
    """
    real = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & real)
    as_double = F.col(vector).cast("array<double>").alias("vector")
    first = [r["vector"] for r in kept.orderBy(F.asc_nulls_last(key), vector).select(as_double).limit(entries).collect()]
    rows = kept.select(F.struct(key, *keep).alias("row"), as_double)
    columns = [F.col("row")[c].alias(c) for c in (key, *keep)]
    if not first:
        return rows.select(*columns, F.lit(None).cast("array<int>").alias("codes"), F.lit(None).cast("long").alias("error")), []
    width = len(first[0])
    if width % parts:
        raise ValueError(f"{width} components cannot be cut into {parts} equal parts")
    books = [b.copy() for b in np.split(_whole(pa.array(first, pa.list_(pa.float64())), scale, width), parts, axis=1)]
    pivots = [_choose_pivots(b) for b in books]
    prepared = _prepared(rows, parts, scale, width, pivots)
    for _ in range(rounds):
        books = _moved(prepared, books, pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, _, codes, errors in _assigned(batch, books, pivots):
                yield pa.record_batch([block.column("row"), pa.array(list(codes.astype(np.int32)), pa.list_(pa.int32())), pa.array(errors.sum(axis=1))], names=["row", "codes", "error"])

    coded = prepared.mapInArrow(assign, f"row {prepared.schema['row'].dataType.simpleString()}, codes array<int>, error long")
    return coded.select(*columns, "codes", "error"), books
