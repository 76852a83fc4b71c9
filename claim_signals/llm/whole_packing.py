"""Packing tokenised documents whole into as few training sequences as possible.

Best-two-fit: a sequence takes the longest documents that fit, one after the
other. Then its smallest document makes room for the two unpacked ones that fill
the gap left with it most tightly, if they fill more than it did.

Each task packs its own documents. Sequences that stay loose, as the last ones of
every task do, are opened again and their documents packed together in fewer
tasks, until that no longer saves any.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claim_signals.llm.memory import tidy
from claim_signals.llm.tokens import encode
from claim_signals.sources.tables import stored

BLOCK_TOKENS = 4_000_000
#: What a piece takes in memory besides its ids, in tokens.
ROW_TOKENS = 50
#: The share of a sequence that may stay empty without its being packed again.
LOOSE = 1 / 64


class _Unpacked:
    """Documents by length."""

    def __init__(self, lengths: np.ndarray, window: int):
        self.order = np.argsort(lengths, kind="stable")
        self.left = np.bincount(lengths, minlength=window + 1)
        self.ends = np.cumsum(self.left)
        self.sizes = np.flatnonzero(self.left).tolist()

    def take(self, size: int) -> None:
        self.left[size] -= 1
        if not self.left[size]:
            del self.sizes[bisect_left(self.sizes, size)]

    def put_back(self, size: int) -> None:
        if not self.left[size]:
            insort(self.sizes, size)
        self.left[size] += 1

    def document(self, size: int) -> int:
        """A document of a length that was taken for good; each is given once."""
        self.ends[size] -= 1
        return int(self.order[self.ends[size]])

    def best_two(self, room: int) -> tuple[int, int]:
        """The lengths of two documents that fill ``room`` most tightly; zeros if no two fit."""
        one = np.array(self.sizes[: bisect_left(self.sizes, room)], np.int64)
        if not len(one):
            return 0, 0
        place = np.searchsorted(one, room - one, "right") - 1
        place -= (place >= 0) & (one[place] == one) & (self.left[one] < 2)  # a document cannot stand for two
        both = np.where(place >= 0, one + one[place], 0)
        best = int(both.argmax())
        return (int(one[best]), int(one[place[best]])) if both[best] else (0, 0)


def pack_whole(lengths: np.ndarray, window: int) -> list[list[int]]:
    """The documents (their places in ``lengths``) of each sequence; none is longer than ``window`` or empty."""
    unpacked, sequences = _Unpacked(lengths, window), []
    while unpacked.sizes:
        gap, held = window, []
        while gap and (i := bisect_right(unpacked.sizes, gap)):
            held.append(unpacked.sizes[i - 1])
            unpacked.take(held[-1])
            gap -= held[-1]
        if gap and len(held) > 1:
            two = unpacked.best_two(gap + held[-1])
            if sum(two) > held[-1]:
                for size in two:
                    unpacked.take(size)
                unpacked.put_back(held.pop())
                held += two
        sequences.append(held)
    return [[unpacked.document(size) for size in held] for held in sequences]


PLACED = "doc_tokens long, piece int, start long, length long, sequence_id long, offset long, filled long, ids binary"


def _placed(keys: list, key_type: pa.DataType, rows: list[tuple[int, int, int, bytes]], window: int, first: int) -> Iterator[pa.RecordBatch]:
    """Pieces ``(doc_tokens, piece, start, ids)`` laid out in sequences numbered from ``first``."""
    order, sequence, offset, filled = [], [], [], []
    lengths = np.array([len(r[3]) // 4 for r in rows], np.int64)
    for number, held in enumerate(pack_whole(lengths, window), first):
        ends = np.cumsum(lengths[held]).tolist()
        order += held
        sequence += [number] * len(held)
        offset += [0, *ends[:-1]]
        filled += [ends[-1]] * len(held)
    for i in range(0, len(order), 2000):
        part = order[i : i + 2000]
        tokens, piece, start, ids = zip(*(rows[j] for j in part))
        long = lambda values: pa.array(values, pa.int64())
        yield pa.record_batch([
            pa.array([keys[j] for j in part], key_type), long(tokens), pa.array(piece, pa.int32()), long(start), long(lengths[part]),
            long(sequence[i : i + 2000]), long(offset[i : i + 2000]), long(filled[i : i + 2000]), pa.array(ids, pa.binary()),
        ], names=["key", "doc_tokens", "piece", "start", "length", "sequence_id", "offset", "filled", "ids"])


def _blocks(pieces: Iterator[tuple], window: int, pass_number: int, key_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Packs ``(key, doc_tokens, piece, start, ids)`` in blocks of about ``BLOCK_TOKENS``."""
    number, keys, rows, size = (pass_number << 56) + (TaskContext.get().partitionId() << 32), [], [], 0
    for key, *row in pieces:
        keys.append(key)
        rows.append(row)
        size += len(row[3]) // 4 + ROW_TOKENS
        if size >= BLOCK_TOKENS:
            yield from _placed(keys, key_type, rows, window, number)
            number, keys, rows, size = number + len(rows), [], [], 0
    if rows:
        yield from _placed(keys, key_type, rows, window, number)


def pack_whole_documents(documents: DataFrame, tokenizer: str, window: int = 4096, end_id: int = 1,
                         key: str = "doc_id", text: str = "text") -> DataFrame:
    """Training sequences of at most ``window`` tokens that hold the documents whole, one row per piece.

    Only documents longer than a sequence are cut: into pieces that fill one,
    and the rest. Columns: the key, ``doc_tokens`` (ids of the document with its
    end id), ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length``, ``sequence_id``, ``offset`` (place in the sequence) and ``ids``
    (little-endian unsigned 32-bit).

    A null or empty text has its end id alone. Rows that repeat a key are
    documents of their own. Other columns are ignored; an empty table gives
    no rows.
    """
    schema = f"key {documents.schema[key].dataType.simpleString()}, {PLACED}"

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                for name, ids in zip(part.column(0).to_pylist(), encode(part.column(1).to_pylist(), tokenizer, end_id)):
                    for piece, start in enumerate(range(0, len(ids) // 4, window)):
                        yield name, len(ids) // 4, piece, start, ids[4 * start : 4 * (start + window)]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            yield from _blocks(encoded(b for rest in ([first], batches) for b in rest), window, 0, first.schema.field(0).type)

    def again(number: int):
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            first = next(batches, None)
            if first is not None:
                pieces = (row for rest in ([first], batches) for b in rest for row in zip(*(c.to_pylist() for c in b.columns)))
                yield from _blocks(pieces, window, number, first.schema.field(0).type)
        return pack

    tight = F.col("filled") >= window * (1 - LOOSE)
    placed = stored(documents.select(key, text).mapInArrow(tidy(pack), schema), "packed")
    done, tasks = [placed.where(tight)], None
    for number in range(1, 100):
        loose = placed.where(~tight)
        sequences, tokens = loose.agg(F.count_distinct("sequence_id"), F.sum("length")).first()
        fewer = -(-(tokens or 0) // BLOCK_TOKENS)
        if sequences * window - (tokens or 0) < window or fewer == tasks:
            break
        tasks = fewer
        dealt = loose.select("key", "doc_tokens", "piece", "start", "ids").repartition(tasks)
        placed = stored(dealt.mapInArrow(tidy(again(number)), schema), "packed")
        done.append(placed.where(tight))
    done.append(placed.where(~tight))
    whole = done[0]
    for part in done[1:]:
        whole = whole.union(part)
    return whole.withColumnRenamed("key", key).drop("filled")
