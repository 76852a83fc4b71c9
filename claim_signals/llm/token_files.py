"""Token ids of a corpus in files of fixed-width packed integers.

A file holds the ids of successive documents in blocks of ``BLOCK_IDS``, each
id in as few bits as the vocabulary needs, least significant bit first. Every
block begins at a whole byte. Behind the blocks stand an Arrow table with the
documents' keys and token counts, then, as little-endian unsigned 64-bit
integers, the offsets of the blocks and of that table, the number of ids, the
bits of an id and the number of blocks. Any range of ids can be read alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claim_signals.llm.files import locate, new_file
from claim_signals.llm.memory import tidy
from claim_signals.llm.tokens import encode

BLOCK_IDS = 1 << 16


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` (unsigned 32-bit) in ``bits`` bits each."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"id {ids.max()} needs more than {bits} bits")
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    each = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=bits, bitorder="little")
    return np.packbits(each, bitorder="little").tobytes()


def unpack_ids(packed: bytes, count: int, bits: int) -> np.ndarray:
    """The first ``count`` ids of a packed block."""
    if bits in (8, 16, 32):
        return np.frombuffer(packed, f"<u{bits // 8}", count).astype("<u4")
    each = np.unpackbits(np.frombuffer(packed, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    whole = np.zeros((count, 32), np.uint8)
    whole[:, :bits] = each
    return np.packbits(whole, axis=1, bitorder="little").view("<u4").ravel()


class TokenFile:
    """Random access to one file."""

    def __init__(self, path: str):
        store, place = locate(path)
        self.source = store.open_input_file(place)
        size = self.source.size()
        self.ids, self.bits, blocks = map(int, np.frombuffer(self.source.read_at(24, size - 24), "<u8"))
        tail = 8 * (blocks + 1)
        self.offsets = np.frombuffer(self.source.read_at(tail, size - 24 - tail), "<u8").astype(int)
        self.table_end = size - 24 - tail

    def documents(self) -> pa.Table:
        """Keys and token counts, in the order of the ids."""
        return pa.ipc.open_stream(self.source.read_at(self.table_end - self.offsets[-1], self.offsets[-1])).read_all()

    def read(self, start: int, count: int) -> np.ndarray:
        """Ids ``start`` to ``start + count``, from the blocks that hold them."""
        parts = [np.zeros(0, "<u4")]
        for block in range(start // BLOCK_IDS, -(-(start + count) // BLOCK_IDS) if count else 0):
            held = min(BLOCK_IDS, self.ids - block * BLOCK_IDS)
            ids = unpack_ids(self.source.read_at(self.offsets[block + 1] - self.offsets[block], self.offsets[block]), held, self.bits)
            parts.append(ids[max(0, start - block * BLOCK_IDS) : start + count - block * BLOCK_IDS])
        return np.concatenate(parts)


def write_token_files(documents: DataFrame, path: str, tokenizer: str, vocabulary: int, end_id: int = 2,
                      key: str = "doc_id", text: str = "text") -> None:
    """Write the documents' token ids in ascending order of their keys to the new folder ``path``.

    ``vocabulary`` is the number of ids there can be. Each partition of the
    ordered documents becomes one file; the table ``path/index`` lists them.

    A null or empty text has its end id alone. Documents without a key come
    first; rows that repeat a key are ordered by their texts. Other columns
    are ignored; an empty table gives an empty index.
    """
    bits = max(1, (vocabulary - 1).bit_length())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        part = TaskContext.get().partitionId()
        name = f"ids-{part:06d}.bin"
        offsets, keys, counts, spare, total = [0], [], [], np.zeros(0, "<u4"), 0
        with new_file(f"{path}/{name}") as out:
            def put(ids: np.ndarray) -> None:
                packed = pack_ids(ids, bits)
                out.write(packed)
                offsets.append(offsets[-1] + len(packed))

            for batch in (b for rest in ([first], batches) for b in rest):
                keys.append(batch.column(0))
                for i in range(0, batch.num_rows, 500):
                    new = encode(batch.column(1).slice(i, 500).to_pylist(), tokenizer, end_id)
                    counts += [len(x) // 4 for x in new]
                    spare = np.concatenate([spare, *(np.frombuffer(x, "<u4") for x in new)])
                    whole = len(spare) // BLOCK_IDS * BLOCK_IDS
                    for at in range(0, whole, BLOCK_IDS):
                        put(spare[at : at + BLOCK_IDS])
                    spare, total = spare[whole:], total + whole
            if len(spare):
                put(spare)
            total += len(spare)
            table = pa.table({"key": pa.chunked_array(keys), "n_tokens": pa.array(counts, pa.int64())})
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema) as stream:
                stream.write_table(table)
            out.write(sink.getvalue())
            out.write(np.array([*offsets, total, bits, len(offsets) - 1], "<u8").tobytes())
        yield pa.record_batch({"part": pa.array([part], pa.int64()), "file": [name], "ids": pa.array([total], pa.int64())})

    ordered = documents.select(key, text).repartitionByRange(F.col(key)).sortWithinPartitions(key, text)
    ordered.mapInArrow(tidy(write), "part long, file string, ids long").write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str, key_type: str = "long") -> DataFrame:
    """The documents of a folder of token files.

    Columns: ``key``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (little-endian unsigned 32-bit).
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            held = TokenFile(f"{path}/{row['file']}")
            documents = held.documents()
            counts = documents.column("n_tokens").to_numpy()
            starts = np.concatenate(([0], np.cumsum(counts)))
            first = 0
            while first < len(counts):  # as many documents as fit a few blocks, one at least
                last = max(first + 1, int(np.searchsorted(starts, starts[first] + 16 * BLOCK_IDS, "right")) - 1)
                ids = held.read(int(starts[first]), int(starts[last] - starts[first])).tobytes()
                at = 4 * (starts[first : last + 1] - starts[first])
                yield pa.record_batch({
                    "key": documents.column("key").slice(first, last - first).combine_chunks(),
                    "start": pa.array(starts[first:last] + row["before"], pa.int64()),
                    "n_tokens": pa.array(counts[first:last], pa.int64()),
                    "ids": pa.array([ids[a:b] for a, b in zip(at[:-1], at[1:])], pa.binary()),
                })
                first = last

    index = spark.read.schema("part long, file string, ids long").parquet(f"{path}/index")
    before = F.sum("ids").over(Window.orderBy("part")) - F.col("ids")  # one row per file
    files = index.select("file", before.alias("before"))
    return files.repartition(max(1, index.count())).mapInArrow(tidy(read), f"key {key_type}, start long, n_tokens long, ids binary")
