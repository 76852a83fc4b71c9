import fnmatch
import hashlib
import itertools
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from claim_signals.llm import context_mixing, decontamination, fingerprints, near_duplicates, token_counts, toxicity, url_filter


def words(seed, n, of=500):
    r = random.Random(seed)
    return [f"w{r.randrange(of)}" for _ in range(n)]


def exact_groups(texts, width, percent):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return [len(s) for s in sets], group


def test_near_duplicate_groups_equal_brute_force(documents):
    r, texts = random.Random(3), [None, "", " \t", "A b", "a  B", "a b c", "one two three four five", "one two three four"]
    for seed in range(12):
        base = words(seed, r.choice([6, 30, 200, 900]))
        for _ in range(r.choice([1, 3, 12])):
            changed = [w if r.random() > 0.03 else "new" for w in base]
            texts.append(" ".join(changed + words(r.random(), r.choice([0, 0, len(base) // 8]))))
    sizes, groups = exact_groups(texts, 4, 80)
    got = near_duplicates.near_duplicates(documents(*texts), width=4).orderBy("doc_id").collect()
    assert [x.n_shingles for x in got] == sizes
    assert [x.component_id for x in got] == groups
    assert all(x.kept == (x.doc_id == x.component_id) for x in got)


def test_copies_that_resemble_only_their_original_are_one_group(documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_VALUES", 4000)  # so that lists are compared in several blocks
    r, original = random.Random(4), words(21, 400, 5000)
    texts = []
    for copy in range(150):
        changed = {25 * copy % 50 + 50 * i + r.randrange(20) for i in range(8)}
        texts.append(" ".join(f"new{copy}" if i in changed else w for i, w in enumerate(original)))
    texts.insert(75, " ".join(original))
    got = near_duplicates.near_duplicates(documents(*texts, " ".join(words(22, 400, 5000))), width=4)
    assert {x.doc_id: x.component_id for x in got.collect()} == dict.fromkeys(range(151), 0) | {151: 151}


def test_a_list_stays_linked_over_many_partitions_and_batches(spark):
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.execution.arrow.maxRecordsPerBatch": "30"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    lists = spark.range(1000).selectExpr("id div 990 AS list", "id % 3 AS following", "id", "10L AS n_shingles")
    pairs = near_duplicates._candidates(lists, 80).collect()
    for name, value in before.items():
        spark.conf.set(name, value)
    assert len(pairs) <= 2 * 1000 and all(a < b and a // 990 == b // 990 for a, b in pairs)
    group = list(range(1000))
    for a, b in sorted(pairs) * 20:
        group[a] = group[b] = min(group[a], group[b])
    assert set(group) == {0, 990}


def test_one_near_duplicate_stays_with_all_columns(documents):
    text = " ".join(words(1, 50))
    docs = documents(text, text, text.upper(), "another text altogether, in fact", None, text, ids=[7, 3, 9, 1, 2, 3])
    got = near_duplicates.without_near_duplicates(docs)
    assert sorted(r.doc_id for r in got.collect()) == [1, 2, 3]
    assert got.columns == docs.columns
    assert near_duplicates.without_near_duplicates(docs.limit(0)).count() == 0


def test_fingerprints_of_edited_texts(documents):
    texts = ["", None, "x", " ".join(words(1, 300)), " ".join(words(1, 300)), "\U0001f600b" * 30, " ".join(words(2, 90))]
    got = {r.doc_id: r for r in fingerprints.edited_fingerprints(documents(*texts)).collect()}
    for i, text in enumerate(texts):
        text, following, half = text or "", texts[i - 1] or "", len(text or "") // 2
        edited = text[: len(text) - half] + following[:half]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (got[i].edited_fingerprint == got[i].fingerprint) == (edited == text)
        assert 0 <= got[i].near_next <= 1 and 0 <= got[i].near_edited <= 1
    assert got[3].fingerprint == got[4].fingerprint and got[4].near_next == 1
    assert fingerprints.edited_fingerprints(documents()).count() == 0


def test_different_texts_with_one_key_are_judged_apart(documents):
    one, two, three = (" ".join(words(i, 50)) for i in (61, 62, 63))
    docs = documents(one, two, two, three, three, ids=[5, 5, 4, 6, 6])
    kept = near_duplicates.without_near_duplicates(docs)
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(4, two), (5, one), (6, three)] and kept.columns == docs.columns


def test_near_copies_are_found_by_bands(documents, monkeypatch):
    monkeypatch.setattr(fingerprints, "BLOCK_PRINTS", 3)  # so that bands are compared in several blocks
    base = " ".join(words(41, 600))
    texts = [base[: 300 * i] + "x" + base[300 * i :] for i in range(9)] + [base, base, "tiny", "tiny", "", None] + [" ".join(words(i, 300)) for i in range(50, 55)]
    prints = fingerprints.fingerprints([t or "" for t in texts])
    linked = lambda a, b: a == b or set(fingerprints.bands(a)) & set(fingerprints.bands(b)) and fingerprints.likeness(a, b) >= 0.5
    group, links = list(range(len(texts))), [0] * len(texts)
    for a, b in itertools.combinations(range(len(texts)), 2):
        if linked(prints[a], prints[b]):
            links[a], links[b] = links[a] + 1, links[b] + 1
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = fingerprints.near_copies(documents(*texts)).orderBy("doc_id").collect()
    assert [(x.component_id, x.n_links) for x in got] == list(zip(group, links))
    assert max(links) > 3 and fingerprints.bands(prints[11])


def test_likeness_falls_with_the_edit_distance():
    text, r = " ".join(words(5, 2000)), random.Random(1)
    changed = ["".join("" if r.random() < rate else c for c in text) for rate in (0, 0.0005, 0.01, 0.3)]
    one, *others = fingerprints.fingerprints([text, *changed])
    near = [fingerprints.likeness(one, other) for other in others]
    assert near[0] == 1 and near == sorted(near, reverse=True) and near[1] > 0.6 and near[3] < 0.2


def test_leaks_are_found_when_edited_and_clean_texts_stay(spark, documents):
    item, short = words(1, 40, 5000), "too short"
    edited = [w if i % 7 else "changed" for i, w in enumerate(item)]
    around = lambda middle: " ".join(words(8, 60, 5000) + middle + words(9, 60, 5000))
    docs = documents(around(item), around(edited).upper(), around([]), None, "", around(item[:10]))
    bench = spark.createDataFrame([(1, " ".join(item)), (2, short), (3, None)], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.benchmark_leaks(docs, bench).collect()}
    assert set(got) == {0, 1} and got[0].share == 1 and got[0].item_id == "1"
    assert docs.where("doc_id = 0").first().text[got[0].start_char : got[0].end_char] == " ".join(item)
    kept = decontamination.without_leaks(docs, bench)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5] and kept.columns == docs.columns
    assert decontamination.benchmark_leaks(docs, bench.limit(0)).count() == 0
    assert decontamination.without_leaks(docs.limit(0), bench).count() == 0


def test_leaks_are_found_when_every_sixth_word_is_replaced(spark, documents):
    item = words(31, 30, 5000)
    edited = [w if i % 6 != 5 else f"other{i}" for i, w in enumerate(item)]
    docs = documents(" ".join(words(8, 60, 5000) + edited + words(9, 60, 5000)), " ".join(item))
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert {r.doc_id: round(r.share, 2) for r in decontamination.benchmark_leaks(docs, bench).collect()} == {0: 0.7, 1: 1}
    assert decontamination.without_leaks(docs, bench).count() == 0


def test_alignment_equals_the_full_table():
    r = random.Random(2)
    for _ in range(60):
        a, b = ([r.randrange(4) for _ in range(r.randrange(1, 12))] for _ in range(2))
        h = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, j in itertools.product(range(len(a)), range(len(b))):
            h[i + 1, j + 1] = max(0, h[i, j] + (1 if a[i] == b[j] else -1), h[i, j + 1] - 1, h[i + 1, j] - 1)
        assert decontamination.alignment(np.array(a), np.array(b))[0] == h.max()


def test_toxicity_on_held_out_texts(spark, documents):
    # Insults made up for the test.
    insults = ["grobnik", "grobnak", "zutter"]
    texts = [" ".join(words(i, 60) + ([insults[i % 3], "you"] * 2 if i % 4 == 0 else [])) for i in range(600)]
    docs = documents(*texts, "", None)
    labels = spark.createDataFrame([(i, int(i % 4 == 0), 1) for i in range(400)] + [(900, 1, 1), (401, None, 1)], "doc_id long, toxic int, text int")
    got = {r.doc_id: r for r in toxicity.toxicity_scores(docs, labels).collect()}
    assert len(got) == 602 and all(0 <= r.score <= 1 for r in got.values())
    assert np.mean([got[i].predicted == int(i % 4 == 0) for i in range(400, 600)]) > 0.95
    assert got[600].score == got[601].score and got[600].predicted == 0
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if not r.predicted}
    assert {r.score for r in toxicity.toxicity_scores(docs, labels.limit(0)).collect()} == {0.0}


def test_language_model_counts_and_held_out_gain(documents):
    speech = lambda i: " ".join(w + "xy"[i % 2] for w in words(i, 80, 60))
    texts = ["", None, "One ONE two", *(speech(i // 10) for i in range(3, 400))]
    docs = documents(*texts).withColumn("lang", F.when(F.col("doc_id") >= 3, (F.floor(F.col("doc_id") / 10) % 2).cast("string")))
    got = context_mixing.language_model_scores(docs, F.col("doc_id") % 10 == 0).orderBy("doc_id").collect()
    split = [(t or "").encode().lower().split() + [b""] for t in texts]
    counts = Counter(w for i, t in enumerate(split) if i % 10 for w in t)
    total = sum(counts.values())
    for i, (row, tokens) in enumerate(zip(got, split)):
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens)
        assert (row.doc_id, row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (i, i % 10 == 0, len(tokens), sum(w in counts for w in tokens), total)
        assert row.base_score == pytest.approx(base) and row.score < 0
    held = [x for x in got if x.held_out and x.n_tokens > 1]
    assert sum(x.score - x.base_score for x in held) > 0.2 * sum(x.n_tokens for x in held)
    assert context_mixing.language_model_scores(documents(), F.lit(False)).count() == 0


def test_section_tokens_add_up_to_the_whole_text(documents):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = ["a line\nanother one\n\n\n   third éé\n", "", None, "\n", "no end"]
    got = token_counts.section_tokens(documents(*texts), ranks).orderBy("doc_id", "section").collect()
    encoding = token_counts._encoding(ranks)[0]
    for i, text in enumerate(texts):
        rows = [r for r in got if r.doc_id == i]
        data = (text or "").encode()
        assert b"".join(data[r.start_byte : r.end_byte] for r in rows) == data
        assert sum(r.n_tokens for r in rows) == len(encoding.encode_ordinary(text or ""))
    assert sum(r.n_crossing for r in got) > 0
    chosen, crossing = token_counts.attribute(np.array([2, 6, 9]), np.array([3, 4, 9]))
    assert (chosen.tolist(), crossing.tolist()) == ([0, 2, 2], [False, True, False])


def test_url_verdicts(spark):
    rule = url_filter.host_path_rule
    rules = [rule("com", "/", "allow"), rule("example.com", "/en/", "block"), url_filter.Rule("ads", "*.ads?.*/**", "block", 99)]
    urls = {"http://EXAMPLE.com/en/x?q=/en/": "example.com/en/", "https://a.example.com/EN/": "com/", "http://badexample.com/en/": "com/", "http://com": None,
            "http://x.org/a.example.com/en/": None, None: None, "example.com/en/": None, "http://b.ads1.example.com/en/": "ads", "http://example.com/en/#/": "example.com/en/"}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = url_filter.judge_urls(pages, rules, otherwise="allow").orderBy("page_id").collect()
    assert [r.rule for r in got] == list(urls.values())
    assert [r.verdict for r in got] == ["block" if u in ("example.com/en/", "ads") else "allow" for u in urls.values()]
    assert url_filter.judge_urls(pages, []).where("rule is null").count() == len(urls)


def test_automaton_equals_plain_matching():
    r = random.Random(6)
    patterns = ["".join(r.choice("ab?*") for _ in range(r.randrange(1, 30))).replace("**", "*") for _ in range(30)]
    texts = ["".join(r.choice("ab") for _ in range(r.randrange(0, 14))) for _ in range(200)]
    got = url_filter.WildcardAutomaton(patterns).fits([t.encode() for t in texts])
    assert got.tolist() == [[fnmatch.fnmatchcase(t, p) for p in patterns] for t in texts]


@pytest.mark.parametrize("seed", range(3))
def test_every_passage_of_the_score_is_found(spark, documents, seed):
    """Against aligning every item with every text, with passages edited more and more."""
    r = random.Random(seed)
    items = [words(100 * seed + i, r.randrange(3, 45), 300) for i in range(25)]
    items += [["a%d" % i for i in range(8)], ["b%d" % i for i in range(40)]]
    texts = [["a0", "a1", "x", "a3", "a4", "y", "a6", "a7"], [w for i in range(0, 40, 2) for w in (f"b{i}", f"b{i + 1}", "new")]]
    for i in range(150):
        passage, rate = r.choice(items), r.choice([0, 0.1, 0.2, 0.3])
        edited = [x for w in passage for x in r.choices([[w], [], [w, "new"], ["other"]], [1 - rate, rate / 3, rate / 3, rate / 3])[0]]
        texts.append(words(i, 30, 300) + edited + words(-i, 30, 300))
    bench = spark.createDataFrame([(i, " - ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    got = {(x.doc_id, int(x.item_id)): x.share for x in decontamination.benchmark_leaks(documents(*map(" ".join, texts)), bench).collect()}
    numbers = {}
    code = lambda ws: np.array([numbers.setdefault(w, len(numbers)) for w in ws])
    want = {}
    for (t, text), (i, item) in itertools.product(enumerate(texts), enumerate(items)):
        score = decontamination.alignment(code(item), code(text))[0]
        if score >= max(3, len(item) / 2):
            want[t, i] = score / len(item)
    assert got == pytest.approx(want) and {(0, 25), (1, 26)} <= set(want) and len(want) > 80
