import hashlib
import io

import numpy as np
import pytest

from claim_signals.llm import packing, token_files, tokens, warc

TEXTS = ["One day, the sun's light", None, "", "a\tb c\n\nd " * 40, "<|endoftext|> plain ́accents ΣΑΣ", "One day, the sun's light", "\x1c!\x1c 12 it's"]


def whole(texts, path):
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(path)
    t.encode_special_tokens = True
    return [t.encode(x or "", add_special_tokens=False).ids + [2] for x in texts]


def test_ids_equal_those_of_whole_texts(tokenizer):
    assert [np.frombuffer(x, "<u4").tolist() for x in tokens.encode(TEXTS, tokenizer, 2)] == whole(TEXTS, tokenizer)


def test_latin_letters_and_punctuation_are_read_as_in_the_whole_text(tokenizer):
    texts = ["ÀÉÎÕÜß Straße ÿ×÷ ÞÐþð", "well*** (so!?) it's. don't' o'.s a.b., x²! e\u0301! _a_. b_! <|endoftext|> end", "".join(map(chr, range(33, 400))) + "! ", "tab.\tnew.\n\u00a0nbsp.\u00a0x"]
    assert [np.frombuffer(x, "<u4").tolist() for x in tokens.encode(texts, tokenizer, 2)] == whole(texts, tokenizer)


def test_words_in_use_stay_known_when_the_memory_fills(tokenizer, monkeypatch):
    encoded, word_ids = [], tokens._word_ids
    monkeypatch.setattr(tokens, "MEMORY", 40)
    monkeypatch.setattr(tokens, "_word_ids", lambda *args: encoded.extend(args[-1]) or word_ids(*args))
    tokens._encoder.cache_clear()
    texts = [f"common {chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(200)]
    assert [np.frombuffer(tokens.encode([t], tokenizer, 2)[0], "<u4").tolist() for t in texts] == whole(texts, tokenizer)
    assert encoded.count("common") == 1


@pytest.mark.parametrize("bits", [1, 5, 8, 15, 16, 17, 32])
def test_packed_ids_come_back(bits):
    ids = np.random.default_rng(1).integers(0, 2**bits, 1001).astype("<u4")
    packed = token_files.pack_ids(ids, bits)
    assert len(packed) == -(-1001 * bits // 8)
    assert (token_files.unpack_ids(packed, 1001, bits) == ids).all()
    if bits < 32:
        with pytest.raises(ValueError):
            token_files.pack_ids(np.array([2**bits], "<u4"), bits)


def test_token_files_round_trip(spark, documents, shared, tokenizer, monkeypatch):
    ids = [5, 3, None, 9, 1, 7, 8]
    token_files.write_token_files(documents(*TEXTS, ids=ids), f"{shared}/t", tokenizer, 49_408)
    got = token_files.read_token_files(spark, f"{shared}/t").orderBy("start").collect()
    order = sorted(range(7), key=lambda i: (ids[i] is not None, ids[i] or 0))
    want = whole(TEXTS, tokenizer)
    assert [r.key for r in got] == [ids[i] for i in order]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in got] == [want[i] for i in order]
    assert [r.start for r in got] == [sum(len(want[j]) for j in order[:k]) for k in range(7)]
    name = spark.read.parquet(f"{shared}/t/index").orderBy("part").first().file
    held = token_files.TokenFile(f"{shared}/t/{name}")
    every = held.read(0, held.ids)
    assert (held.read(2, 3) == every[2:5]).all()
    token_files.write_token_files(documents(), f"{shared}/none", tokenizer, 49_408)
    assert token_files.read_token_files(spark, f"{shared}/none").count() == 0


@pytest.mark.parametrize("seed", range(6))
def test_packing_places_every_id_once_without_padding(seed):
    random = np.random.default_rng(seed)
    lengths = random.integers(1, [5, 300, 4096, 20_000, 64, 4097][seed], [1, 900, 400, 50, 3, 700][seed])
    pieces = packing.pack_lengths(lengths, 4096)
    by_doc, by_sequence = {}, {}
    for doc, start, n, sequence, at in pieces:
        by_doc.setdefault(doc, []).append((start, n))
        by_sequence.setdefault(sequence, []).append((at, n))
    for doc, n in enumerate(lengths):
        assert [s for s, _ in sorted(by_doc[doc])] == [sum(m for _, m in sorted(by_doc[doc])[:k]) for k in range(len(by_doc[doc]))]
        assert sum(m for _, m in by_doc[doc]) == n
    for held in by_sequence.values():
        held.sort()
        size = sum(n for _, n in held)
        assert [a for a, _ in held] == [sum(n for _, n in held[:k]) for k in range(len(held))]
        assert size <= 4096 and size & (size - 1) == 0


@pytest.mark.parametrize("typical", [80, 700, 2500])
def test_most_sequences_are_planned(typical):
    lengths = np.minimum(np.random.default_rng(typical).lognormal(np.log(typical), 1, 5000).astype(int) + 1, 4095)
    windows, left = packing.plan_windows([(i, 0, int(n)) for i, n in enumerate(lengths)], 4096)
    planned = [sum(n for _, _, n in held) for held in windows]
    assert max(planned) <= 4096 and np.mean(planned) > 0.9 * 4096
    assert sorted(doc for held in [*windows, left] for doc, _, _ in held) == list(range(5000))
    assert len(windows) > 0.8 * lengths.sum() / 4096
    pieces = packing.pack_lengths(lengths, 4096)
    assert len({p[3] for p in pieces}) <= -(-lengths.sum() // 4096) + 12


def test_packed_documents_hold_their_ids(documents, tokenizer):
    got = packing.pack_documents(documents(*TEXTS), tokenizer, window=16).orderBy("doc_id", "start").collect()
    found = {i: [] for i in range(len(TEXTS))}
    for r in got:
        assert r.start == len(found[r.doc_id])
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert list(found.values()) == whole(TEXTS, tokenizer)
    assert packing.pack_documents(documents(), tokenizer).count() == 0


def test_archives_round_trip(spark, shared):
    long = "<p>é" * 50
    rows = [(4, "http://a b/\n", long), (2, None, long), (3, "http://c/", "x"), (1, "http://d/", "x"), (5, "http://e/", None), (6, "http://f/", long + "!")]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, digest string")
    warc.write_archives(pages, f"{shared}/w", "2025-01-01T00:00:00Z")
    got = {r.record_id: r for r in warc.read_archives(spark, f"{shared}/w").collect()}
    for key, _, html in rows:
        payload = (html or "").encode()
        r = got[f"urn:page:{key}"]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to, r.payload) == (("revisit", "urn:page:2", None) if key == 4 else ("response", None, payload))
    warc.write_archives(pages.limit(0), f"{shared}/none", "2025-01-01T00:00:00Z")
    assert warc.read_archives(spark, f"{shared}/none").count() == 0


def test_a_damaged_archive_is_noticed():
    good = warc.record("urn:page:1", "http://a/", b"payload", hashlib.sha256(b"payload").hexdigest(), "2025-01-01T00:00:00Z")
    assert next(warc.records(io.BytesIO(good + good)))["payload"] == b"payload"
    wrong = warc.record("urn:page:1", "http://a/", b"payload", "0" * 64, "2025-01-01T00:00:00Z")
    for data in (wrong, good[:-9]):
        with pytest.raises(ValueError):
            list(warc.records(io.BytesIO(data)))
