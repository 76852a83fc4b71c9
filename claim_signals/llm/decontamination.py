"""Finding test items in training texts, also where they were edited or paraphrased.

Texts and items meet by seeds: pairs of successive words. A passage scores a point for
each word of the item and loses one for each word replaced, added or missing, so
each point lost parts one pair at most. A passage of the score that is asked for
therefore keeps a known number of the item's pairs, and some of these are among its
rarest ones, however the passage was edited: an item needs only those as seeds.
Pairs are counted over all texts to tell which are rare.

A text that holds a seed is compared with the item by a local (Smith-Waterman)
alignment of their words around it, unless too few of the item's words stand there.
Items are taken in blocks of bounded size, each held against every text.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claim_signals.llm.memory import tidy
from claim_signals.llm.words import blocks, mix, word_hashes
from claim_signals.sources.tables import stored

#: An item must have so many words, and a passage so many points.
LEAST_WORDS = 3
BLOCK_WORDS = 2_000_000
ROWS = 1000  # texts looked at together
_WORD = re.compile(r"\w+")
#: The same words for Arrow: what stands between them.
BETWEEN = r"[^\pL\pN_]+"

Item = tuple[str, list[str]]


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def pair_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashes of the pairs of successive words, by blocks of texts: the first text's place, each pair's text within the block, and the hashes."""
    plain = pc.replace_substring_regex(pc.utf8_lower(texts.fill_null("")), BETWEEN, " ")
    for first, data, ends in blocks(plain):
        hashes, at = word_hashes(data, ends)
        text = np.repeat(np.arange(len(at) - 1), np.diff(at))
        same = text[:-1] == text[1:]
        yield first, text[:-1][same], mix(hashes[:-1] * np.uint64(3) + hashes[1:])[same]


class Lookup:
    """Tells which of many hashes are among a few."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self.bits = np.uint64((1 << max(16, (8 * len(self.hashes)).bit_length())) - 1)
        self.table = np.zeros(int(self.bits) + 1, bool)
        self.table[self.hashes & self.bits] = True

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of the hashes that are among the few, and their numbers there."""
        maybe = np.flatnonzero(self.table[hashes & self.bits])
        number = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
        found = self.hashes[number] == hashes[maybe]
        return maybe[found], number[found]


def alignment(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """The best local alignment of two lists of word numbers: its score and where it begins and ends in ``text``.

    An equal word counts 1, a replaced, added or missing one -1.
    """
    place = np.arange(len(text) + 1)
    score, begin = np.zeros(len(text) + 1, np.int64), place.copy()
    best = (0, 0, 0)
    for word in item:
        across = score[:-1] + np.where(text == word, 1, -1)
        new, start = np.zeros_like(score), place.copy()
        for value, source in ((np.append(0, across), np.append(0, begin[:-1])), (score - 1, begin)):
            start = np.where(value > new, source, start)
            new = np.maximum(new, value)
        lead = np.maximum.accumulate((new + place) * (len(text) + 1) + place)  # words of the text left out
        source = lead % (len(text) + 1)
        gapped = lead // (len(text) + 1) - place
        start, new = np.where(gapped > new, start[source], start), np.maximum(new, gapped)
        score, begin = new, start
        top = int(score.argmax())
        if score[top] > best[0]:
            best = (int(score[top]), int(begin[top]), top)
    return best


class Matcher:
    """Looks for one block of items in texts. ``uses`` tells how common each pair of the items is."""

    def __init__(self, items: list[Item], least: float, uses: dict[int, int]):
        self.items, self.least = items, least
        self.seeds: dict[tuple[str, str], list[tuple[int, int]]] = defaultdict(list)
        chosen = []
        hashes = item_pairs(items)
        for number, (_, words) in enumerate(items):
            pairs = next(hashes).tolist()
            # A passage keeps so many pairs less one as it scores; any such choice of them includes one of these.
            rarest = sorted(range(len(pairs)), key=lambda i: (uses.get(pairs[i], 0), pairs[i], i))[: len(words) - self.needed(words) + 1]
            for place in rarest:
                self.seeds[words[place], words[place + 1]].append((number, place))
                chosen.append(pairs[place])
        self.lookup = Lookup(np.array(chosen, np.uint64))

    def needed(self, item: list[str]) -> int:
        """The points that a passage of the item must score."""
        return max(LEAST_WORDS, math.ceil(self.least * len(item) - 1e-9))

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, list[tuple[str, float, int, int]]]]:
        """The places of texts that hold items, with what :meth:`find` says of each."""
        for i in range(0, len(texts), ROWS):
            part = texts.slice(i, ROWS)
            for first, text, hashes in pair_hashes(part):
                for row in np.unique(text[self.lookup.places(hashes)[0]]).tolist():
                    if found := self.find(part[first + row].as_py()):
                        yield i + first + row, found

    def find(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """The items in a text: name, share of the item that is aligned, and the first and last character (exclusive)."""
        words = words_of(text)
        starts: dict[int, set[int]] = defaultdict(set)  # where an item would begin
        for at, pair in enumerate(zip(words, words[1:])):
            for number, place in self.seeds.get(pair, ()):
                starts[number].add(at - place)
        numbers: dict[str, int] = {}
        codes = np.array([numbers.setdefault(w, len(numbers)) for w in words])
        found, spans = [], None
        for number, places in starts.items():
            name, item = self.items[number]
            needed = self.needed(item)
            if sum(w in numbers for w in item) < needed:
                continue
            item_codes, slack = np.array([numbers.get(w, -1) for w in item]), len(item) // 2
            best, after = (0, 0, 0), -1
            for place in sorted(places):
                if place <= after:
                    continue
                after = place + slack // 2  # starts close to this one lie in the same stretch
                first, last = max(0, place - slack), after + len(item) + slack
                if sum(map(set(words[first:last]).__contains__, item)) < needed:
                    continue  # each point of the score takes a word of the item
                score, begin, end = alignment(item_codes, codes[first:last])
                best = max(best, (score, first + begin, first + end))
            if best[0] >= needed:
                spans = spans or [m.span() for m in _WORD.finditer(text.lower())]
                found.append((name, best[0] / len(item), spans[best[1]][0], spans[best[2] - 1][1]))
        return found


def item_pairs(items: list[Item]) -> Iterator[np.ndarray]:
    """The hashes of each item's pairs."""
    for first, text, hashes in pair_hashes(pa.array([" ".join(words) for _, words in items], pa.string())):
        last = int(text[-1]) + 1
        yield from np.split(hashes, np.searchsorted(text, np.arange(1, last)))


def _matchers(documents: DataFrame, text: str, benchmark: DataFrame, least: float, key: str, content: str) -> Iterator[Matcher]:
    """A matcher for each block of items, whose pairs are counted over all documents."""
    for items in _blocks(benchmark, key, content):
        lookup = Lookup(np.concatenate(list(item_pairs(items))))

        def count(batches: Iterator[pa.RecordBatch], lookup: Lookup = lookup) -> Iterator[pa.RecordBatch]:
            uses = np.zeros(len(lookup.hashes), np.int64)
            for batch in batches:
                for i in range(0, batch.num_rows, ROWS):
                    for _, _, hashes in pair_hashes(batch.column(0).slice(i, ROWS)):
                        uses += np.bincount(lookup.places(hashes)[1], minlength=len(uses))
            seen = np.flatnonzero(uses)
            yield pa.record_batch([pa.array(seen), pa.array(uses[seen])], names=["pair", "uses"])

        counted = documents.select(text).mapInArrow(tidy(count), "pair long, uses long").groupBy("pair").agg(F.sum("uses").alias("uses"))
        uses = {int(lookup.hashes[r["pair"]]): r["uses"] for r in counted.collect()}  # at most one row for each word of the block
        yield Matcher(items, least, uses)


def _blocks(benchmark: DataFrame, key: str, text: str) -> Iterator[list[Item]]:
    """The items that have ``LEAST_WORDS`` words or more, read one block at a time."""
    block, size = [], 0
    for name, content in benchmark.where(F.col(text).isNotNull()).select(F.col(key).cast("string"), text).toLocalIterator():
        words = words_of(content)
        if len(words) >= LEAST_WORDS:
            block.append((name, words))
            size += len(words)
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, least: float = 0.5, key: str = "doc_id", text: str = "text",
                    item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Documents that hold at least the share ``least`` of a test item, by the score of its best alignment.

    Columns: the key, ``item_id`` (as text), ``share`` and the ``start_char``
    and ``end_char`` of the passage in the document, one row for each document and item.

    Null and empty texts hold nothing. Items of fewer than three words are not looked
    for, and a passage must score three points at least. Repeated rows, of documents
    or items, each count. Other columns are ignored; with an empty table on either
    side there are no rows.
    """
    id_type = documents.schema[key].dataType.simpleString()
    schema = f"`{key}` {id_type}, item_id string, share double, start_char long, end_char long"
    out = documents.sparkSession.createDataFrame([], schema)
    for matcher in _matchers(documents, text, benchmark, least, item_key, item_text):
        def find(batches: Iterator[pa.RecordBatch], matcher: Matcher = matcher) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(i, *hit) for i, hits in matcher.matches(batch.column(1)) for hit in hits]
                if found:
                    row, name, share, start, end = zip(*found)
                    yield pa.record_batch([batch.column(0).take(pa.array(row)), pa.array(name), pa.array(share), pa.array(start), pa.array(end)],
                                          names=[key, "item_id", "share", "start_char", "end_char"])

        out = out.unionByName(documents.select(key, text).mapInArrow(tidy(find), schema))
    return out


def without_leaks(documents: DataFrame, benchmark: DataFrame, least: float = 0.5, text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents, with all their columns, that hold no test item; see :func:`benchmark_leaks`."""
    kept = documents
    for number, matcher in enumerate(_matchers(documents, text, benchmark, least, item_key, item_text)):
        if number:
            kept = stored(kept, "clean")

        def clean(batches: Iterator[pa.RecordBatch], matcher: Matcher = matcher) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[[i for i, _ in matcher.matches(batch.column(text))]] = False
                yield batch.filter(pa.array(clean))

        kept = kept.mapInArrow(tidy(clean), documents.schema)
    return kept
