"""Packing tokenised documents into training sequences of one length with next to no padding.

Most documents stay whole. Short ones are joined first, so that at most ``DEPTH``
fill a window. Lengths are counted in ``BINS`` classes; every combination of up to
``DEPTH`` classes that fills a window is a candidate, and non-negative least squares
finds how often to use each so that together they use up the histogram. Repeat
counts are rounded, and held to what there is. What is left over fills the
remaining gaps greedily, cut where a gap ends.
"""

from __future__ import annotations

import functools
import itertools
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from claim_signals.llm.memory import tidy
from claim_signals.llm.tokens import encode

BINS = 32
DEPTH = 4
BLOCK_TOKENS = 4_000_000

Piece = tuple[int, int, int, int, int]  # document, start, length, sequence, offset
Rest = tuple[int, int, int]  # document, start, length


@functools.cache
def _combinations() -> np.ndarray:
    """How often each length class occurs in each way to fill a window."""
    full = [c for n in range(1, DEPTH + 1) for c in itertools.combinations_with_replacement(range(1, BINS + 1), n) if sum(c) == BINS]
    return np.array([np.bincount(c, minlength=BINS + 1)[1:] for c in full], float).T


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that brings ``a @ x`` closest to ``b``: an active-set search."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        gain = a.T @ (b - a @ x)
        gain[used] = -np.inf
        if gain.max() <= 1e-6 * max(1.0, b.max()):
            break
        used[gain.argmax()] = True
        while True:
            best = np.zeros_like(x)
            best[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            below = used & (best <= 0)
            if not below.any():
                x = best
                break
            step = (x[below] / np.maximum(x[below] - best[below], 1e-12)).min()
            x = x + step * (best - x)
            used &= x > 1e-9
            x[~used] = 0
    return x


def _bundles(rests: list[Rest], window: int) -> list[list[Rest]]:
    """Rests of documents as they are if they are long, the short ones joined to fill the ``DEPTH``-th part of a window."""
    room = window // DEPTH
    short = deque(sorted((r for r in rests if r[2] < room), key=lambda r: r[2]))
    bundles = [[r] for r in rests if r[2] >= room]
    while short:
        bundle, size = [], 0
        for take, end in ((short.pop, -1), (short.popleft, 0)):  # the longest that fit, then the shortest
            while short and size + short[end][2] <= room:
                bundle.append(take())
                size += bundle[-1][2]
        bundles.append(bundle)
    return bundles


def plan_windows(rests: list[Rest], window: int) -> tuple[list[list[Rest]], list[Rest]]:
    """Rests that together fill a window but for less than a length class each, and those that are left over.

    No more of a class is planned than there is.
    """
    classes: list[list[list[Rest]]] = [[] for _ in range(BINS + 1)]
    for bundle in _bundles(rests, window):
        classes[-(-sum(n for _, _, n in bundle) * BINS // window)].append(bundle)
    combinations, windows = _combinations(), []
    repeats = non_negative_least_squares(combinations, np.array([len(c) for c in classes[1:]], float))
    for which in np.argsort(-repeats, kind="stable"):
        parts = np.repeat(np.arange(1, BINS + 1), combinations[:, which].astype(int)).tolist()
        for _ in range(min(int(repeats[which] + 0.5), *(len(classes[c]) // parts.count(c) for c in parts))):
            windows.append([rest for c in parts for rest in classes[c].pop()])
    return windows, [rest for c in classes for bundle in c for rest in bundle]


def pack_lengths(lengths: np.ndarray, window: int) -> list[Piece]:
    """Pieces of documents of the given token counts, arranged in sequences of exactly ``window`` tokens.

    Only the last sequences are shorter: they have lengths that are powers of
    two, so they need no padding either. Documents of no tokens have no piece.
    """
    pieces: list[Piece] = []
    sequence = 0
    rests: list[Rest] = []
    for doc, n in enumerate(lengths.tolist()):
        for start in range(0, n - window + 1, window):
            pieces.append((doc, start, window, sequence, 0))
            sequence += 1
        if n % window:
            rests.append((doc, n // window * window, n % window))
    windows, loose = plan_windows(rests, window)
    while windows or loose:
        at = 0
        for doc, start, n in windows.pop() if windows else []:
            pieces.append((doc, start, n, sequence, at))
            at += n
        while at < window and (loose or windows):
            if not loose:
                loose = windows.pop()
            doc, start, n = loose.pop()
            taken = min(n, window - at)
            pieces.append((doc, start, taken, sequence, at))
            at += taken
            if taken < n:
                loose.append((doc, start + taken, n - taken))
        sequence += 1
    return _even_tail(pieces, window)


def _even_tail(pieces: list[Piece], window: int) -> list[Piece]:
    """Deal the last sequence, if it is not full, out to sequences whose lengths are powers of two."""
    if not pieces:
        return pieces
    last = max(p[3] for p in pieces)
    tail = [p for p in pieces if p[3] == last]
    size = sum(p[2] for p in tail)
    if size == window:
        return pieces
    pieces = [p for p in pieces if p[3] != last]
    room, at = 1 << (size.bit_length() - 1), 0
    for doc, start, n, _, _ in tail:
        while n:
            taken = min(n, room - at)
            pieces.append((doc, start, taken, last, at))
            start, n, at, size = start + taken, n - taken, at + taken, size - taken
            if at == room and size:
                room, at, last = 1 << (size.bit_length() - 1), 0, last + 1
    return pieces


def pack_documents(documents: DataFrame, tokenizer: str, window: int = 4096, end_id: int = 2,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Training sequences made of the documents' token ids, one row per piece of a document.

    Columns: the key, ``doc_tokens`` (ids of the document with its end id),
    ``start`` (ids of the document before the piece), ``length``,
    ``sequence_id``, ``offset`` (place in the sequence) and ``ids``
    (little-endian unsigned 32-bit). Each partition packs its own documents in
    blocks of about ``BLOCK_TOKENS``, so nothing is shuffled; a sequence
    never spans partitions.

    A null or empty text has its end id alone. Rows that repeat a key are
    documents of their own. Other columns are ignored; an empty table gives
    no rows.
    """
    id_type = documents.schema[key].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 32
        keys, ids, held = [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal base, keys, ids, held
            lengths = np.array([len(x) // 4 for x in ids], np.int64)
            pieces = pack_lengths(lengths, window)
            for i in range(0, len(pieces), 2000):
                doc, start, length, sequence, at = zip(*pieces[i : i + 2000])
                yield pa.record_batch({
                    key: pa.array([keys[d] for d in doc], key_type),
                    "doc_tokens": pa.array([int(lengths[d]) for d in doc], pa.int64()),
                    "start": pa.array(start, pa.int64()),
                    "length": pa.array(length, pa.int64()),
                    "sequence_id": pa.array([base + s for s in sequence], pa.int64()),
                    "offset": pa.array(at, pa.int64()),
                    "ids": pa.array([ids[d][4 * s : 4 * (s + n)] for d, s, n in zip(doc, start, length)], pa.binary()),
                })
            base += max((p[3] for p in pieces), default=-1) + 1
            keys, ids, held = [], [], 0

        key_type = None
        for batch in batches:
            key_type = batch.schema.field(0).type
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                new = encode(part.column(1).to_pylist(), tokenizer, end_id)
                keys += part.column(0).to_pylist()
                ids += new
                held += sum(map(len, new)) // 4
                if held >= BLOCK_TOKENS:
                    yield from flush()
        if ids:
            yield from flush()

    return documents.select(key, text).mapInArrow(
        tidy(pack), f"`{key}` {id_type}, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary")
