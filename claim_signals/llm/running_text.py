"""Predicting running text word by word, each word as a few bits of a code.

Frequent words have codes of their own, shorter for commoner words; one more
code stands for all other words. Each bit of a code is predicted after the
words before it: by the language that the text seems to have so far, by the last
word, by the one before that, and by both. So a text's probability depends on
the order of its words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claim_signals.llm.memory import tidy
from claim_signals.llm.mixer import Mixer
from claim_signals.llm.words import blocks, mix, word_hashes

CONTEXTS, SLOTS = 4, 1 << 20
AT_ONCE = 1 << 12  # words
TASK_WORDS = 1 << 22
PART = 1 << 10  # counts in a row on their way to the sum


class WordCodes:
    """Codes for words known by their hashes (sorted; 0 is the end of a text), and for all others together.

    ``languages`` holds the log10 probability of each word in each language, ``priors`` that of each language.
    """

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, tokens: int, languages: np.ndarray, priors: np.ndarray):
        self.hashes, self.priors = hashes, priors
        self.languages = np.vstack([languages, np.zeros((1, len(priors)))])
        share = np.maximum(np.append(counts, tokens - counts.sum()) / max(1, tokens), 1e-6)
        share /= share.sum()
        order = np.argsort(-share, kind="stable")
        sizes = np.ceil(-np.log2(share[order])).astype(np.int32)
        before = np.cumsum(share[order]) - share[order]
        self.sizes, self.codes = np.zeros(len(share), np.int32), np.zeros(len(share), np.int32)
        self.sizes[order], self.codes[order] = sizes, np.floor(before * 2.0**sizes)

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each word among the coded ones; the place after the last for all others."""
        place = np.searchsorted(self.hashes, hashes)
        known = self.hashes[np.minimum(place, len(self.hashes) - 1)] == hashes if len(self.hashes) else False
        return np.where(known, place, len(self.hashes))

    def bits(self, hashes: np.ndarray, at: np.ndarray) -> Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray]]:
        """For every bit of texts with the given words: its slot by predictor, its value, and the number of its text.

        ``at`` says how many words precede each text, as ``word_hashes`` does.
        """
        texts = len(at) - 1
        words = np.insert(hashes, at[1:], 0)
        starts = at[:-1] + np.arange(texts)
        text_of = np.repeat(np.arange(texts), np.diff(at) + 1)
        place = self.places(words)
        last = np.concatenate(([0], words[:-1]))
        last[starts] = 0
        second = np.concatenate(([0], last[:-1]))
        second[starts] = 0
        best, language = np.full(len(words), -np.inf), np.zeros(len(words), np.int64)
        for g, prior in enumerate(self.priors):
            each = self.languages[:, g][place]
            so_far = np.cumsum(each) - each
            so_far += prior - so_far[starts][text_of]
            language[so_far > best] = g
            np.maximum(best, so_far, out=best)
        last, second = mix(last.view(np.uint64) + np.uint64(1)), mix(second.view(np.uint64) + np.uint64(2))
        contexts = [x.astype(np.uint32) for x in (mix(language.astype(np.uint64) + np.uint64(3)), last, second, mix(last + (second << np.uint64(1))))]
        for i in range(0, len(words), AT_ONCE):
            part = slice(i, i + AT_ONCE)
            sizes = self.sizes[place[part]]
            word = np.repeat(np.arange(len(sizes)), sizes)
            depth = np.arange(len(word), dtype=np.int32) - np.repeat(np.cumsum(sizes) - sizes, sizes).astype(np.int32)
            left = sizes.take(word) - depth
            code = self.codes[place[part]].take(word)
            nodes = ((1 << depth) | (code >> left)).astype(np.uint32) * np.uint32(0x9E3779B1)
            slots = [((c[part].take(word) ^ nodes) * np.uint32(0x85EBCA6B) >> np.uint32(33 - SLOTS.bit_length())).astype(np.int64) for c in contexts]
            yield slots, (code >> (left - 1) & 1).astype(np.int64), text_of[part].take(word)

    def log10(self, mixer: Mixer, hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The log10 probability of each text's codes."""
        total = np.zeros(len(at) - 1)
        for slots, values, text_of in self.bits(hashes, at):
            total += np.bincount(text_of, mixer.log10(slots, values), len(total))
        return total


def learned(texts: DataFrame, codes: WordCodes, tokens: int = 0) -> Mixer:
    """A mixer that has read the column ``text`` of all rows.

    Each task learns online over its texts. Counts are then added up, and
    weights averaged by the number of bits they were learned from. As each task
    hands on a whole table of counts, small partitions are read together, up to
    ``TASK_WORDS`` of all ``tokens`` in a task, as long as every core has one.
    """
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, seen = Mixer(np.zeros((CONTEXTS, SLOTS, 2), np.int32)), 0
        for batch in batches:
            for _, data, ends in blocks(batch.column(0)):
                for slots, values, _ in codes.bits(*_signed(*word_hashes(data, ends))):
                    mixer.learn(slots, values, counted=False)
                    seen += len(values)
        if seen:
            rest = np.concatenate(([seen], mixer.weights.ravel() * float(seen), mixer.rates.ravel()))
            yield pa.record_batch([pa.array([-1], pa.int32()), pa.array([rest.tobytes()])], names=["part", "numbers"])
            lines = mixer.counts.reshape(-1, PART)
            used = np.flatnonzero(lines.any(axis=1))
            for i in range(0, len(used), 1000):
                yield pa.record_batch([pa.array(used[i : i + 1000].astype(np.int32)), pa.array([lines[k].tobytes() for k in used[i : i + 1000]])], names=["part", "numbers"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, numbers in zip(batch.column(0).to_pylist(), batch.column(1)):
                line = np.frombuffer(numbers.as_buffer(), np.float64 if part < 0 else np.int32)
                sums[part] = sums[part] + line if part in sums else line.astype(np.float64 if part < 0 else np.int64)
        for part, line in sums.items():
            line = line if part < 0 else np.minimum(line, 2**31 - 1).astype(np.int32)
            yield pa.record_batch([pa.array([part], pa.int32()), pa.array([line.tobytes()])], names=["part", "numbers"])

    columns = "part int, numbers binary"
    tasks = max(texts.sparkSession.sparkContext.defaultParallelism, math.ceil(tokens / TASK_WORDS))
    summed = texts.select("text").coalesce(tasks).mapInArrow(tidy(learn), columns).repartition("part").mapInArrow(tidy(add), columns).toArrow()  # the size of one mixer
    mixer = Mixer(np.zeros((CONTEXTS, SLOTS, 2), np.int32))
    lines = mixer.counts.reshape(-1, PART)
    for part, numbers in zip(summed.column(0).to_pylist(), summed.column(1)):
        if part >= 0:
            lines[part] = np.frombuffer(numbers.as_buffer(), np.int32)
            continue
        seen, *rest = np.frombuffer(numbers.as_buffer(), np.float64)
        weights, rates = np.split(np.array(rest), [mixer.weights.size])
        mixer.weights = (weights / seen).reshape(mixer.weights.shape).astype(np.float32)
        mixer.rates = rates.reshape(mixer.rates.shape)
    return mixer


def _signed(hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return hashes.view(np.int64), at
