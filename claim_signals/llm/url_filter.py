"""Allowing and blocking pages by wildcard rules on their addresses.

All rules are matched at once with a bit-parallel automaton: every character
of every pattern is one bit of a row of 64-bit words, and reading one
character of an address moves all matches forward with a shift and a mask.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclasses.dataclass(frozen=True)
class Rule:
    """A pattern over ``.host/path``: ``*`` stands for any run within the host
    or a path segment, ``**`` for any run, ``?`` for one character other than ``/``.

    Of the rules that fit, the one with the greatest ``weight`` decides; of
    equal ones the first.
    """

    name: str
    pattern: str
    verdict: str
    weight: int


def host_path_rule(host: str, path: str, verdict: str) -> Rule:
    """A rule for a host with its subdomains and the paths that start with ``path``; longer ones weigh more."""
    return Rule(host + path, f"*.{host}{path}**", verdict, len(host + path))


class WildcardAutomaton:
    """Finds which of many patterns fit each of many addresses."""

    def __init__(self, patterns: Sequence[str]):
        letters: list[tuple[int | None, int]] = []  # of each bit: the byte it takes (None: any but "/"), the run before it
        self.ends, starts = [], []
        for pattern in patterns:
            starts.append(len(letters))
            run, rest = 0, pattern.encode()
            while rest:
                if rest[:1] == b"*":
                    wide = rest[:2] == b"**"
                    run, rest = max(run, 1 + wide), rest[1 + wide :]
                else:
                    letters.append((None if rest[:1] == b"?" else rest[0], run))
                    run, rest = 0, rest[1:]
            letters.append((-1, run))  # the end of the address
            self.ends.append(len(letters) - 1)
        words = -(-len(letters) // 64) or 1
        bits = lambda found: np.packbits(np.pad(np.array(found, bool), (0, 64 * words - len(found))), bitorder="little").view("<u8")
        self.first = bits([i in set(starts) for i in range(len(letters))])
        self.takes = np.array([bits([x == c or x is None and c != 47 for x, _ in letters]) for c in range(256)])
        self.stays = np.array([bits([run == 2 or run == 1 and c != 47 for _, run in letters]) for c in range(256)])

    def fits(self, addresses: Sequence[bytes]) -> np.ndarray:
        """For each address (rows) and pattern (columns) whether the whole address fits.

        Bit i of the state: everything before pattern character i has been read.
        """
        out = np.zeros((len(addresses), len(self.ends)), bool)
        order = np.argsort([-len(a) for a in addresses], kind="stable")
        lengths = np.array([len(addresses[i]) for i in order], np.int64)
        flat = np.frombuffer(b"".join(addresses[i] for i in order), np.uint8)
        starts = np.cumsum(lengths) - lengths
        state = np.tile(self.first, (len(addresses), 1))
        for at in range(int(lengths.max(initial=0))):
            alive = int(np.searchsorted(-lengths, -at, "left"))
            read = flat[starts[:alive] + at]
            moved = state[:alive] & self.takes[read]
            shifted = moved << np.uint64(1)
            shifted[:, 1:] |= moved[:, :-1] >> np.uint64(63)
            state[:alive] = shifted | state[:alive] & self.stays[read]
        for column, end in enumerate(self.ends):
            out[order, column] = state[:, end // 64] >> np.uint64(end % 64) & np.uint64(1) == 1
        return out


def judge_urls(pages: DataFrame, rules: Sequence[Rule], otherwise: str = "allow", key: str = "page_id", url: str = "url") -> DataFrame:
    """The verdict on every page's address, with the rule that gave it.

    Columns: the key, ``host`` (after the first ``://``, A-Z lower-cased),
    ``path`` (from the host's end up to ``?`` or ``#``), ``rule`` (null where
    none fits) and ``verdict`` (``otherwise`` where none fits). An address that
    is null or has no ``://`` has an empty host and path. Every row is judged
    for itself, repeated ones too; other columns are ignored.
    """
    automaton = WildcardAutomaton([r.pattern for r in rules])
    order = sorted(range(len(rules)), key=lambda i: -rules[i].weight)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            addresses = [b"." + h.encode() + p.encode() for h, p in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            fits = automaton.fits(addresses)[:, order]
            found = [order[i] if any_fit else None for i, any_fit in zip(fits.argmax(axis=1), fits.any(axis=1))] if rules else [None] * len(addresses)
            yield pa.record_batch([
                *batch.columns,
                pa.array([None if i is None else rules[i].name for i in found], pa.string()),
                pa.array([otherwise if i is None else rules[i].verdict for i in found], pa.string()),
            ], names=[key, "host", "path", "rule", "verdict"])

    address = F.coalesce(F.when(F.instr(url, "://") > 0, F.expr(f"substr(`{url}`, instr(`{url}`, '://') + 3)")), F.lit(""))
    host = F.regexp_extract(address, r"^[^/?#]*", 0)
    path = F.regexp_extract(address, r"^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    id_type = pages.schema[key].dataType.simpleString()
    return pages.select(key, lower.alias("host"), path.alias("path")).mapInArrow(
        judge, f"`{key}` {id_type}, host string, path string, rule string, verdict string")
