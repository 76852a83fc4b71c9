"""Scoring texts for toxicity with boosted trees over a few dense features.

The lexicon is learned: words and word beginnings that labelled toxic texts use
far more often than others. Trees then weigh how dense such words are, how close
they stand to words that address the reader, and how a text uses capitals,
punctuation and disguised spellings. Isotonic regression turns the trees'
output into the share of toxic texts. Each step learns from labelled texts that
the steps before it have not seen, unless there are too few of them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claim_signals.llm.memory import tidy
from claim_signals.sources.tables import stored

#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos tú ti usted ustedes su vosotros".split())
#: Digits and signs used in place of letters.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
NEAR = 5
STEM = range(3, 9)
LEVELS = (1.5, 3.0)
LEAST = 4  # toxic texts that use a stem of the lexicon

#: All bytes but capital letters, and all but letters, of ASCII.
NO_CAPITALS = bytes(b for b in range(256) if not 65 <= b <= 90)
NO_LETTERS = bytes(b for b in range(256) if not 65 <= b & ~32 <= 90 or b > 127)

_WORD = re.compile(r"[^\W_]+")
_SIGN = re.compile(r"[@$!*013457][^\W\d_]")
_DISGUISED = re.compile(r"[^\W\d_]+(?:[@$!*013457]+[^\W\d_]+)+")


def _stems(word: str) -> list[str]:
    """The whole word, marked, and its beginnings."""
    return [word + "$", *(word[:n] for n in STEM if n < len(word))]


class Features:
    """Dense features of a text, given the lexicon's weights."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon, self.known = lexicon, {}

    def weight(self, word: str) -> float:
        """The greatest weight of the word's stems; 0 if none is in the lexicon."""
        if (found := self.known.get(word)) is None:
            if len(self.known) > 150_000:
                self.known.clear()
            found = self.known[word] = max((self.lexicon.get(s, 0.0) for s in _stems(word)), default=0.0)
        return found

    def __call__(self, text: str) -> list[float]:
        lower = text.lower()
        words = _WORD.findall(lower)
        disguised = _DISGUISED.findall(lower) if _SIGN.search(lower) else []
        words += [x for d in disguised for x in (d.translate(DISGUISES), re.sub(r"[\W\d_]", "", d))]
        weights = list(map(self.weight, words))
        hits = [i for i, w in enumerate(weights) if w >= LEVELS[0]]
        close = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in hits)
        strong = sum(weights[i] >= LEVELS[1] for i in hits)
        n, chars = len(words) + 10, len(text) + 50
        data = text.encode()
        capitals, letters = len(data.translate(None, NO_CAPITALS)), len(data.translate(None, NO_LETTERS)) + 20
        return [
            math.log1p(len(hits)), len(hits) / n, math.log1p(strong), strong / n,
            max(weights, default=0.0), sum(weights[i] for i in hits) / n, math.log1p(len({words[i] for i in hits})), close / n,
            capitals / letters, (text.count("!") + text.count("?")) / chars,
            sum(map(text.count, ".,;:*#$%&")) / chars, len(disguised) / n, math.log(n),
        ]


def _lexicon(labelled: DataFrame, least: int, size: int) -> dict[str, float]:
    """Weights of at most ``size`` stems: how much likelier a toxic text is to use them, as a logarithm."""
    def stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[toxic].update({s for w in set(_WORD.findall((text or "").lower())) for s in _stems(w)})
        found = list(counts[1]) + [s for s in counts[0] if s not in counts[1]]
        for i in range(0, len(found), 100_000):
            part = found[i : i + 100_000]
            yield pa.record_batch([pa.array(part), pa.array([counts[1][s] for s in part], pa.int64()), pa.array([counts[0][s] for s in part], pa.int64())],
                                  names=["stem", "toxic", "clean"])

    toxic, clean = labelled.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum(1 - F.col("toxic")), F.lit(0))).first()
    used = labelled.select("text", "toxic").mapInArrow(tidy(stems), "stem string, toxic long, clean long").groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    best = used.where(F.col("toxic") >= least).select("stem", weight.alias("weight")).where(F.col("weight") >= LEVELS[0]).orderBy(F.desc("weight"), "stem").limit(size)
    return {r["stem"]: r["weight"] for r in best.collect()}


def _with_features(rows: DataFrame, lexicon: dict[str, float], inside: str | None = None) -> DataFrame:
    """``rows`` without ``text``, with the features of it as a vector. The text may stand ``inside`` the column ``document``."""
    rest = [c for c in rows.columns if c != "text"]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features(lexicon)
        for batch in batches:
            texts = batch.column("document").field(inside) if inside else batch.column("text")
            found = pa.array([features(t.as_py() or "") for t in texts], pa.list_(pa.float64()))
            yield pa.record_batch([*(batch.column(c) for c in rest), found], names=[*rest, "features"])

    schema = ", ".join([*(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in rest), "features array<double>"])
    return rows.mapInArrow(tidy(extract), schema).withColumn("features", array_to_vector("features"))


class ToxicityModel:
    """What was learned from labelled documents: the lexicon, the trees and the calibration."""

    def __init__(self, documents: DataFrame, labels: DataFrame, most_labelled: int, lexicon_size: int, key: str, text: str):
        marked = labels.where("toxic in (0, 1)").select(F.col(key).alias("id"), F.col("toxic").cast("int").alias("toxic"))
        spread = F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(1_000_000))
        part = F.pmod(F.xxhash64(F.lit("part"), "id"), F.lit(10))
        sampled = marked.where(spread < int(1e6 * min(1.0, most_labelled / max(marked.count(), 1))))
        labelled = stored(documents.select(F.col(key).alias("id"), F.col(text).alias("text")).join(sampled, "id").withColumn("part", part), "labelled")
        steps = {r["toxic"]: set(r["steps"]) for r in labelled.groupBy("toxic").agg(F.collect_set(F.expr("int(part > 4) + int(part > 7)")).alias("steps")).collect()}
        self.trees = None
        if len(steps) < 2 or any(s in ({0}, {1}, {2}, {1, 2}) for s in steps.values()):
            return
        both = set.intersection(*steps.values())  # the steps that have labels of both kinds
        self.lexicon = _lexicon(labelled.where("part <= 4"), LEAST, lexicon_size)
        fitted = stored(_with_features(labelled.where("part > 4"), self.lexicon).coalesce(4), "features")
        self.trees = GBTClassifier(labelCol="toxic", maxIter=12, maxDepth=3, stepSize=0.3, seed=1).fit(fitted.where("part <= 7") if 1 in both else fitted)
        judged = self._raw(fitted.where("part > 7") if 2 in both else fitted).select("raw", F.col("toxic").cast("double").alias("toxic"))
        self.calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="calibrated").fit(judged)

    def _raw(self, featured: DataFrame) -> DataFrame:
        return self.trees.transform(featured).withColumn("raw", vector_to_array("probability")[1])

    def score(self, rows: DataFrame, inside: str | None = None) -> DataFrame:
        """``rows`` with a ``score``, and without ``text`` unless that stands ``inside`` the column ``document``."""
        rest = [c for c in rows.columns if c != "text"]
        if self.trees is None:
            return rows.select(*rest, F.lit(0.0).alias("score"))
        scored = self.calibration.transform(self._raw(_with_features(rows, self.lexicon, inside)).select(*rest, "raw"))
        score = 0.999 * F.col("calibrated") + 0.001 * F.col("raw")  # keeps the order where the calibration is level
        return scored.select(*rest, F.least(F.greatest(F.lit(0.0), score), F.lit(1.0)).alias("score"))


def toxicity_scores(documents: DataFrame, labels: DataFrame, most_labelled: int = 20_000, lexicon_size: int = 20_000,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """How likely each document is to be toxic, learned from ``labels`` (the key and ``toxic``, 0 or 1).

    Columns: the key, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).
    Learning uses a sample of about ``most_labelled`` labelled documents, drawn
    by a hash of the key; scoring reads every text whole.

    A null text is empty, and is scored like any other. Labels that are null or
    lack a document are ignored. Without enough labels of both kinds every
    score is 0. Rows that repeat a key are scored for themselves. Other columns
    are ignored; an empty table gives no rows.
    """
    model = ToxicityModel(documents, labels, most_labelled, lexicon_size, key, text)
    scored = model.score(documents.select(F.col(key).alias("id"), F.col(text).alias("text")))
    return scored.select(F.col("id").alias(key), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(documents: DataFrame, labels: DataFrame, most_labelled: int = 20_000, lexicon_size: int = 20_000,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents, with all their columns, whose score stays below 0.5; see :func:`toxicity_scores`."""
    model = ToxicityModel(documents, labels, most_labelled, lexicon_size, key, text)
    scored = model.score(documents.select(F.struct("*").alias("document")), text)
    return scored.where("score < 0.5").select("document.*")
