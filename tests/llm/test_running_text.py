import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from claim_signals.llm import context_mixing
from claim_signals.llm.mixer import CELLS
from claim_signals.llm.running_text import WordCodes, learned
from claim_signals.llm.words import word_hashes

TEXTS = ["the cat sat on the mat", "the dog sat on the log", "", "a cat and a dog", "the cat sat"]


def _hashes(text):
    data = np.frombuffer(text.encode(), np.uint8)
    hashes, at = word_hashes(data, np.array([0, len(data)]))
    return hashes.view(np.int64), at


@pytest.fixture()
def codes():
    """Codes for the words that occur twice or more in the texts, in one language."""
    counts = Counter(int(h) for t in TEXTS for h in (*_hashes(t)[0], 0))
    known = sorted(h for h, n in counts.items() if n > 1)
    numbers = np.array([counts[h] for h in known])
    tokens = sum(counts.values())
    return WordCodes(np.array(known), numbers, tokens, np.log10(numbers / tokens)[:, None], np.zeros(1))


def test_no_code_begins_another(codes):
    spelled = [format(c, f"0{n}b") for c, n in zip(codes.codes.tolist(), codes.sizes.tolist())]
    assert not any(a.startswith(b) for i, a in enumerate(spelled) for j, b in enumerate(spelled) if i != j)


def test_scores_equal_a_plain_version(spark, codes):
    mixer = learned(spark.createDataFrame([(t,) for t in TEXTS], "text string"), codes)

    def steps(text):
        last = second = 0
        for word in (*_hashes(text)[0].tolist(), 0):
            place = int(codes.places(np.array([word]))[0])
            bits = format(int(codes.codes[place]), f"0{codes.sizes[place]}b")
            for i, bit in enumerate(bits):
                yield [(k, c, bits[:i]) for k, c in enumerate((0, last, second, (last, second)))], int(bit)
            last, second = word, last

    seen = defaultdict(lambda: [0, 0])
    for text in TEXTS:
        for contexts, bit in steps(text):
            for c in contexts:
                seen[c][bit] += 1
    for text in (*TEXTS, "the mat sat on a cat", "unheard words"):
        total = 0.0
        for contexts, bit in steps(text):
            odds = [math.log((seen[c][1] + 0.05) / (seen[c][0] + 0.05)) or (1e-6 if seen[c][0] else 0.0) for c in contexts]
            gate = sum(o != 0 for o in odds)
            mixed = min(max(sum(w * o for w, o in zip(mixer.weights[gate].tolist(), odds)), -11.9), 11.9)
            ones, times = mixer.rates[gate * CELLS + int((mixed + 12) * CELLS / 24)]
            p = 1 / (1 + math.exp(-mixed))
            p = (p + (ones + 2 * p) / (times + 2)) / 2
            total += math.log10(p if bit else 1 - p)
        assert codes.log10(mixer, *_hashes(text))[0] == pytest.approx(total, rel=1e-4)


def test_word_order_counts(documents):
    """Held-out texts made of learned phrases score better than the same words shuffled."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(200)]
    phrases = [" ".join(rng.sample(words, 6)) for _ in range(60)]
    running = [" ".join(rng.choices(phrases, k=12)) for _ in range(120)]
    shuffled = [" ".join(rng.sample(t.split(), len(t.split()))) for t in running[:20]]
    docs = documents(*running, *shuffled)
    scores = {r.doc_id: r for r in context_mixing.language_model_scores(docs, (F.col("doc_id") < 20) | (F.col("doc_id") >= 120)).collect()}
    assert all(scores[i].score > scores[120 + i].score + 20 for i in range(20))
    assert all(scores[i].score > scores[i].base_score for i in range(20))
    assert scores[0].base_score == pytest.approx(scores[120].base_score)


def test_a_very_long_text_and_repeated_keys(documents):
    docs = documents("one two three " * 200_000, None, "", "two one", "two one", ids=[1, 2, 2, 3, 3])
    rows = context_mixing.language_model_scores(docs, F.lit(False)).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in rows) == [(1, 600_001), (2, 1), (2, 1), (3, 3), (3, 3)]
    assert all(math.isfinite(r.score) and r.score < 0 for r in rows)
