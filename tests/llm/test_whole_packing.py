import itertools

import numpy as np
import pytest

from claim_signals.llm import tokens, whole_packing

TEXTS = ["One day, the sun's light", None, "", "a b c d " * 40, "One day, the sun's light", "x"]


@pytest.mark.parametrize("seed", range(8))
def test_every_document_lies_in_one_sequence(seed):
    r = np.random.default_rng(seed)
    lengths = r.integers(1, [2, 40, 65, 30, 65, 10, 33, 65][seed], [100, 500, 800, 7, 1, 0, 400, 300][seed])
    packed = whole_packing.pack_whole(lengths, 64)
    assert sorted(itertools.chain(*packed)) == list(range(len(lengths)))
    assert all(0 < lengths[held].sum() <= 64 for held in packed)
    assert len(packed) <= -(-lengths.sum() // 64) * 1.25 + 1


def test_the_smallest_document_makes_room_for_two():
    # 6 leaves a gap of 4, which 3 fills but for 1; 2 and 2 in its place fill it whole.
    assert sorted(sorted(np.array([6, 3, 2, 2])[held].tolist()) for held in whole_packing.pack_whole(np.array([6, 3, 2, 2]), 10)) == [[2, 2, 6], [3]]
    # One document of length 2 cannot stand for two.
    assert len(whole_packing.pack_whole(np.array([6, 3, 2]), 10)) == 2


def test_two_that_fill_best_equal_trying_all_pairs():
    r = np.random.default_rng(5)
    for _ in range(200):
        lengths = r.integers(1, 30, r.integers(1, 9))
        room = int(r.integers(2, 40))
        got = whole_packing._Unpacked(lengths, 64).best_two(room)
        want = max((a + b for a, b in itertools.combinations(lengths.tolist(), 2) if a + b <= room), default=0)
        assert sum(got) == want


def test_packed_documents_hold_their_ids(spark, documents, tokenizer):
    docs = documents(*TEXTS * 20, ids=[i // 2 for i in range(120)]).repartition(7)
    got = whole_packing.pack_whole_documents(docs, tokenizer, window=16).collect()
    want = list(tokens.encode(TEXTS * 20, tokenizer, 1))
    rest = sorted((i // 2, p, 16 * p, len(x) // 4, x[64 * p : 64 * (p + 1)]) for i, x in enumerate(want) for p in range(-(-len(x) // 64)))
    assert sorted((r.doc_id, r.piece, r.start, r.doc_tokens, bytes(r.ids)) for r in got) == rest
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in sequences.values():
        assert [at for at, _ in sorted(held)] == [sum(n for _, n in sorted(held)[:k]) for k in range(len(held))]
        assert sum(n for _, n in held) <= 16
    # What each task leaves loose is packed together.
    assert len(sequences) <= -(-sum(r.length for r in got) // 16) + 2
    assert whole_packing.pack_whole_documents(documents(), tokenizer).count() == 0
