"""Scoring texts with a language model of mixed bit predictors.

For each bit several predictors look up how often it was 1 after the same
context (hashed). Their odds are combined by weights, which are learned online by
logistic regression and gated by how many predictors know the context; a table
of observed rates then refines the mixed probability.

Running text is predicted word by word (see ``running_text``). A rarer word costs
its share among all rarer words: by its count, or, where the training texts don't
hold it, by its spelling, predicted letter by letter. The share of tokens seen
only once (Good and Turing's estimate of what is still unseen) goes to spelling.
Words are counted for each of the commonest languages of the training texts. The
words of a text decide which language counts, not its label.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claim_signals.sources.tables import stored
from claim_signals.llm.mixer import Mixer
from claim_signals.llm.running_text import WordCodes, learned
from claim_signals.llm.words import blocks, mix, word_hashes

ORDERS = (1, 2, 3, 4, 6)
SLOTS = 1 << 19
BATCH, LEARNED_AT_ONCE = 4000, 500  # words
#: Words of at least this share of all tokens are looked up in each task; there are at most 500,000.
FREQUENT = 2e-6
#: So many languages, the commonest, have counts of their own; their share in a word's probability is ``OWN``.
LANGUAGES, OWN = 8, 0.95


def _bits(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every bit of the words' spelling: its slot by predictor, its value, and the number of its word."""
    lengths = np.array([len(w) + 1 for w in words])
    letters = np.frombuffer(b" ".join(words) + b" ", np.uint8).astype(np.uint64)
    starts = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(starts, lengths)
    context, contexts = np.zeros(len(letters), np.uint64), []
    for back in range(1, max(ORDERS) + 1):
        before = np.concatenate((np.zeros(back, np.uint64), letters[:-back]))[: len(letters)]
        context = context * np.uint64(0x9E3779B97F4A7C15) + np.where(place >= back, before, np.uint64(1))
        if back in ORDERS:
            contexts.append(mix(context + np.uint64(back)))
    values = letters[:, None] >> np.arange(7, -1, -1, dtype=np.uint64) & np.uint64(1)
    nodes = (letters[:, None] | np.uint64(256)) >> np.arange(8, 0, -1, dtype=np.uint64)
    nodes *= np.uint64(0xD6E8FEB86659FD93)
    slots = np.stack([((c[:, None] ^ nodes) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(65 - SLOTS.bit_length())).view(np.int64).ravel() for c in contexts])
    return slots, values.ravel().astype(np.int64), np.repeat(np.arange(len(words)), 8 * lengths)


def _spelled(mixer: Mixer, words: list[bytes]) -> np.ndarray:
    """The log10 probability of each word's spelling."""
    slots, values, word = _bits(words)
    return np.bincount(word, mixer.log10(slots, values), len(words))


def _word_counts(rows: DataFrame, languages: list[str]) -> DataFrame:
    """Every word with its count in the training rows, in all (``count``) and by language (``count_0`` and so on).

    The empty word stands for the end of a text.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [Counter() for _ in range(len(languages) + 2)]  # by language, of other languages, of held-out texts

        def flush() -> Iterator[pa.RecordBatch]:
            for group, held in enumerate(counts):
                pairs = list(held.items())
                for i in range(0, len(pairs), 100_000):
                    words, numbers = zip(*pairs[i : i + 100_000])
                    yield pa.record_batch([pa.array(words, pa.binary()), pa.array([group] * len(words), pa.int32()), pa.array(numbers, pa.int64())],
                                          names=["word", "language", "count"])
                held.clear()

        for batch in batches:
            for text, language, held_out in zip(*(batch.column(c) for c in ("text", "language", "held_out"))):
                words = (text.as_py() or "").encode().lower().split()
                words.append(b"")
                if held_out.as_py():
                    counts[-1].update(dict.fromkeys(words, 0))
                else:
                    language = language.as_py()
                    counts[languages.index(language) if language in languages else -2].update(words)
                if sum(map(len, counts)) > 500_000:
                    yield from flush()
        yield from flush()

    each = rows.select("text", "language", "held_out").mapInArrow(count, "word binary, language int, count long")
    own = [F.sum(F.when(F.col("language") == i, F.col("count")).otherwise(0)).alias(f"count_{i}") for i in range(len(languages))]
    return each.groupBy("word").agg(F.sum("count").alias("count"), *own)


def _predictor_counts(words: DataFrame) -> np.ndarray:
    """How often each slot of each predictor saw a 0 and a 1, counting every training word once."""
    size = len(ORDERS) * SLOTS * 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for i in range(0, batch.num_rows, BATCH):
                slots, values, _ = _bits(batch.column(0).slice(i, BATCH).to_pylist())
                for order, line in enumerate(slots):
                    part = total[order * SLOTS * 2 : (order + 1) * SLOTS * 2]
                    part += np.bincount(line * 2 + values, minlength=SLOTS * 2)
        seen = np.flatnonzero(total)
        for i in range(0, len(seen), 500_000):
            yield pa.record_batch([pa.array(seen[i : i + 500_000].astype(np.int32)), pa.array(total[seen[i : i + 500_000]])], names=["slot", "count"])

    sums = words.where("count > 0").select("word").mapInArrow(count, "slot int, count long").groupBy("slot").agg(F.sum("count").alias("count"))
    table = sums.select("slot", F.least("count", F.lit(2**31 - 1)).cast("int").alias("count")).toArrow()  # at most one row for each slot
    counts = np.zeros(size, np.int32)
    counts[table.column("slot").to_numpy()] = table.column("count").to_numpy()
    return counts.reshape(len(ORDERS), SLOTS, 2)


def _trained(words: DataFrame, counts: np.ndarray) -> Mixer:
    """The mixer learned online by each task over its training words, averaged by the number of words."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, seen = Mixer(counts), 0
        for batch in batches:
            for i in range(0, batch.num_rows, LEARNED_AT_ONCE):
                part = batch.column(0).slice(i, LEARNED_AT_ONCE).to_pylist()
                slots, values, _ = _bits(part)
                mixer.learn(slots, values, counted=True)
                seen += len(part)
        if seen:
            yield pa.record_batch([pa.array([seen], pa.int64()), pa.array([mixer.weights.ravel().tolist()]), pa.array([mixer.rates.ravel().tolist()])],
                                  names=["words", "weights", "rates"])

    parts = words.where("count > 0").select("word").mapInArrow(learn, "words long, weights array<double>, rates array<double>").collect()  # one row a task
    if not parts:
        return Mixer(counts)
    shape = Mixer(counts)
    weights = np.average([p["weights"] for p in parts], axis=0, weights=[p["words"] for p in parts])
    return Mixer(counts, weights.reshape(shape.weights.shape), np.sum([p["rates"] for p in parts], axis=0).reshape(shape.rates.shape))


def _scored(words: DataFrame, mixer: Mixer, tokens: int, by_language: list[int], unseen: float) -> DataFrame:
    """The log10 probability of every word in each language and in none (the last), under the hash by which texts look it up."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, BATCH):
                part = batch.slice(i, BATCH)
                held = part.column(0).to_pylist()
                found = np.zeros(len(held), np.uint64)
                found[[w != b"" for w in held]] = word_hashes(*_spaced(held))[0]
                known = part.column(1).to_numpy() / max(1, tokens)
                spelled = unseen * 10.0 ** np.maximum(_spelled(mixer, held), -290)
                shares = [OWN * part.column(2 + g).to_numpy() / max(1, n) + (1 - OWN) * known for g, n in enumerate(by_language)]
                yield pa.record_batch([pa.array(found.view(np.int64)), part.column(1), *(pa.array(np.log10((1 - unseen) * p + spelled)) for p in (*shares, known))],
                                      names=["hash", "count", *(f"log10_{g}" for g in range(len(shares) + 1))])

    columns = [f"log10_{g} double" for g in range(len(by_language) + 1)]
    return words.mapInArrow(score, ", ".join(["hash long", "count long", *columns]))


def _spaced(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b" ".join(words), np.uint8)
    return data, np.array([0, len(data)])


def language_model_scores(documents: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text", language: str = "lang") -> DataFrame:
    """Log10 probabilities of whole texts under a model of those rows for which ``held_out`` is not true.

    Tokens are the words with A-Z lower-cased, then one end. Columns: the key,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens that the training rows
    hold), ``train_tokens``, ``base_score`` (by smoothed token counts alone),
    ``score`` (by the model) and ``bits_per_byte`` (of the score).

    A null text is empty: one end. Texts of no or a rare language train the
    counts of all languages. Rows that repeat a key are texts of their own.
    Other columns are ignored; an empty table gives no rows.
    """
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"), F.col(text).alias("text"),
                            F.col(language).alias("language"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    common = rows.where("not held_out and language is not null").groupBy("language").count().orderBy(F.desc("count"), "language").limit(LANGUAGES).collect()
    words = stored(_word_counts(rows, [c["language"] for c in common]), "words")
    tokens, known, once, *by_language = words.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0), F.count_if(F.col("count") == 1),
        *[F.sum(f"count_{i}") for i in range(len(common))]).first()
    unseen = min(max(once, 1) / tokens, 0.5) if tokens else 1.0
    priors = np.array([*(c["count"] for c in common), 1], float)
    priors = np.log10(priors / priors.sum())
    scored = stored(_scored(words, _trained(words, _predictor_counts(words)), tokens, by_language, unseen), "word-scores")
    frequent = scored.where((F.col("count") >= FREQUENT * tokens) & (F.col("count") > 1) | (F.col("hash") == 0)).toArrow().sort_by("hash")
    hashes, counts = frequent.column("hash").to_numpy(), frequent.column("count").to_numpy()
    base = lambda c: np.log10((c + 0.1) / (tokens + 0.1 * (known + 1)))
    scores = [f"log10_{g}" for g in range(len(priors))]
    by_word = np.stack([frequent.column(c).to_numpy() for c in scores], axis=1)
    codes = WordCodes(hashes, counts, tokens, by_word, priors)
    mixer = learned(rows.where("not held_out"), codes, tokens)
    mixer.prepare()
    others = np.log10(np.maximum(1 - (10.0**by_word).sum(axis=0), 1e-9))  # what each language leaves to all other words
    values = [(counts > 0).astype(float), base(counts)]
    sums = ["n_known", "base_score", "running", *scores]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each rarer word of a text; one of them, or one of no word, has the text's key and the sums over its frequent words."""
        end = np.searchsorted(hashes, 0)
        for batch in batches:
            for first, data, ends in blocks(batch.column("text")):
                found, at = word_hashes(data, ends)
                found, n = found.view(np.int64), len(at) - 1
                text_of = np.repeat(np.arange(n), np.diff(at))
                place = codes.places(found)
                hit = place < len(hashes)
                total = [np.bincount(text_of[hit], v[place[hit]], n) + v[end] for v in values]
                total += [codes.log10(mixer, found, at), *(-np.bincount(text_of[~hit], minlength=n) * other for other in others)]
                other, where = found[~hit], text_of[~hit]
                _, one, times = np.unique(mix(where.astype(np.uint64)) ^ other.view(np.uint64), return_index=True, return_counts=True)
                bare = np.setdiff1d(np.arange(n), where)
                other = np.concatenate((other[one], mix(bare.astype(np.uint64) + np.uint64(first + 1)).view(np.int64)))
                where, times = np.concatenate((where[one], bare)), np.concatenate((times, 0 * bare))
                order = np.argsort(where, kind="stable")
                other, where, times = other[order], where[order], times[order]
                lead = np.diff(where, prepend=-1) != 0
                of_text = lambda column: column.slice(first, n).take(pa.array(where, mask=~lead))
                yield pa.record_batch(
                    [batch.column("row").slice(first, n).take(pa.array(where)), pa.array(other), pa.array(times, pa.int64()),
                     of_text(batch.column("id")), of_text(batch.column("held_out")),
                     pa.array(np.where(lead, (np.diff(at) + 1)[where], 0)), pa.array(np.where(lead, np.diff(ends)[where], 0)),
                     *(pa.array(np.where(lead, t[where], 0.0)) for t in total)],
                    names=["row", "hash", "times", "id", "held_out", "n_tokens", "bytes", *sums])

    id_type = documents.schema[key].dataType.simpleString()
    parts = rows.drop("language").mapInArrow(look_up, f"row long, hash long, times long, id {id_type}, held_out boolean, n_tokens long, bytes long, " + ", ".join(f"{c} double" for c in sums))
    joined = parts.join(scored.select("hash", F.col("count").alias("seen"), *[F.col(c).alias(f"rare_{c}") for c in scores]), "hash", "left")
    rare = {"n_known": (F.col("seen") > 0).cast("int"), "base_score": F.log10((F.col("seen") + 0.1) / (tokens + 0.1 * (known + 1))), "running": F.lit(None), **{c: F.col(f"rare_{c}") for c in scores}}
    summed = joined.groupBy("row").agg(
        F.max("id").alias("id"), F.max("held_out").alias("held_out"), F.sum("n_tokens").alias("n_tokens"), F.sum("bytes").alias("bytes"),
        *[F.sum(F.col(c) + F.coalesce(F.col("times") * rare[c], F.lit(0.0))).alias(c) for c in sums])
    each = [F.col(c) + float(p) for c, p in zip(scores, priors)]
    most = F.greatest(*each) if len(each) > 1 else each[0]
    score = most + F.log10(sum((F.pow(F.lit(10.0), e - most) for e in each), F.lit(0.0))) + F.col("running")
    return summed.select(F.col("id").alias(key), "held_out", "n_tokens", F.round("n_known").cast("long").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
                         "base_score", score.alias("score"), (-score * math.log2(10) / F.greatest("bytes", F.lit(1))).alias("bits_per_byte"))
