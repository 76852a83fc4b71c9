"""Counting the tokens of each section of a document without encoding sections on their own.

A document is encoded once, as a whole, as in training. The bytes that each
token stands for are then laid against the sections. A token that crosses a
boundary goes to the section that holds most of its bytes, and to the earlier
one if they hold as many.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level vocabularies of this kind split a text before encoding.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(maxsize=1)
def _encoding(ranks: str):
    """The encoder of a rank file, and the bytes of each of its tokens."""
    import tiktoken

    with open(ranks, "rb") as lines:
        held = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    widths = np.zeros(max(held.values()) + 1, np.int64)
    widths[list(held.values())] = list(map(len, held))
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=held, special_tokens={}), widths


def attribute(token_ends: np.ndarray, section_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token the section it counts for, and whether it crosses a boundary. Both lie end to end from byte 0."""
    starts = np.concatenate(([0], token_ends))[:-1]
    first = np.searchsorted(section_ends, starts, "right")
    last = np.searchsorted(section_ends, token_ends, "left")
    chosen = first.copy()
    for i in np.flatnonzero(last > first):
        edges = np.clip(section_ends[first[i] : last[i] + 1], None, token_ends[i])
        chosen[i] += int(np.diff(edges, prepend=starts[i]).argmax())
    return chosen, last > first


def section_tokens(documents: DataFrame, ranks: str, key: str = "doc_id", text: str = "text", separator: str = "\n") -> DataFrame:
    """Token counts of every section; a section ends after each ``separator``.

    Columns: the key, ``section`` (from 0), ``start_byte``, ``end_byte`` (in
    the UTF-8 text), ``n_tokens`` and ``n_crossing`` (those of them that reach into
    another section). A document's counts add up to the tokens of its whole text.

    A null or empty text has one empty section. Rows that repeat a key each
    give their sections. Other columns are ignored; an empty table gives no rows.
    """
    mark = separator.encode()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, widths = _encoding(ranks)
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part, found = batch.slice(i, 500), []
                for text in part.column(1).to_pylist():
                    data = (text or "").encode()
                    pieces = data.split(mark)
                    ends = np.cumsum([len(p) + len(mark) for p in pieces])
                    ends[-1] = len(data)
                    if len(ends) > 1 and ends[-1] == ends[-2]:
                        ends = ends[:-1]
                    chosen, crossing = attribute(np.cumsum(widths[encoding.encode_to_numpy(text or "")]), ends)
                    found.append((ends, np.bincount(chosen, minlength=len(ends)), np.bincount(chosen[crossing], minlength=len(ends))))
                sizes = [len(ends) for ends, _, _ in found]
                join = lambda arrays: pa.array(np.concatenate(list(arrays)).astype(np.int64))
                yield pa.record_batch([
                    part.column(0).take(pa.array(np.repeat(np.arange(len(sizes)), sizes))),
                    join(np.arange(n) for n in sizes), join(np.concatenate(([0], e[:-1])) for e, _, _ in found),
                    join(e for e, _, _ in found), join(n for _, n, _ in found), join(c for _, _, c in found),
                ], names=[key, "section", "start_byte", "end_byte", "n_tokens", "n_crossing"])

    id_type = documents.schema[key].dataType.simpleString()
    return documents.select(F.col(key), F.col(text)).mapInArrow(count, f"`{key}` {id_type}, section long, start_byte long, end_byte long, n_tokens long, n_crossing long")
