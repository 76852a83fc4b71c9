import itertools
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from claim_signals.llm import source_divergence


def plain(rows, least, smoothing, most):
    """The same by dictionaries."""
    uses, seen, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ((a or "", b or "", c or "") for a, b, c in rows):
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        uses[lang, source].update(terms)
        seen[lang].update(set(terms))
        groups[lang].add(source)
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in seen[lang].items() if n >= least]
        whole = sum((uses[lang, s] for s in sources), Counter())

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + smoothing) // (total + smoothing * len(kept)) for t in kept}

        of = {s: shares(uses[lang, s]) for s in sources}
        q = shares(whole)
        for s in sources:
            pairs = [(-sum(abs(of[s][t] - of[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            terms = [(q[t] - of[s][t], t.encode(), t) for t in kept if uses[lang, s][t] and of[s][t] > q[t]]
            out += [(lang, s, "pair", o, -v, i) for i, (v, _, o) in enumerate(sorted(pairs), 1)]
            out += [(lang, s, "term", t, -v, i) for i, (v, _, t) in enumerate(sorted(terms)[:most], 1)]
    return sorted(out)


def test_divergence_equals_plain_counting(spark, monkeypatch):
    r = random.Random(5)
    vocabulary = ["Été", "été", "STRASSE", "straße", "a", "b1c", "d-e", "ÿ", "日本", "x\x00y", "\x7f", "[z]", "don't"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = [(" ".join(r.choices(vocabulary, k=r.choice([0, 3, 40]))), r.choice(["en", "de", None]), r.choice(["a", "b", "ç", None])) for _ in range(300)]
    rows += [(None, "en", "silent"), ("only one", "xx", "a"), ("", "xx", "b"), ("", None, ""), ("word " * 30_000, "en", "a")]
    docs = spark.createDataFrame([(*x, 1, "clash") for x in rows], "text string, lang string, source string, n long, term string")
    monkeypatch.setattr(source_divergence, "SHARD_CELLS", 30)  # so that a language has several shards
    want = plain(rows, 5, 3, 7)
    assert {x[2] for x in want} == {"pair", "term"} and any(x[0] == "xx" and x[4] == 0 for x in want)
    assert sorted(map(tuple, source_divergence.source_divergence(docs, 5, 3, 7).collect())) == want
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def test_counts_of_slices_add_up():
    texts = ["one two Two", "two three", "three four five one"]
    rows = [(texts[i % 3], "en", "abc"[i % 2]) for i in range(40)]
    parts = [source_divergence._term_counts(*(pa.array(c) for c in zip(*rows[i : i + 7]))) for i in range(0, 40, 7)]
    merged = source_divergence._merged(parts).to_pylist()
    want = Counter((s, t) for text, _, s in rows for t in text.lower().split())
    assert {(x["source"], x["term"]): x["n"] for x in merged if x["term"]} == want
