import hashlib
import math
import random

import numpy as np
import pytest

from claim_signals.llm import queries, vector_codes


def plain(vectors, parts, entries, rounds, scale):
    """The same with Python's whole numbers, every entry tried in turn."""
    whole = [[math.floor(scale * x) for x in v] for v in vectors]
    width = len(whole[0]) // parts
    cut = [[w[p * width : (p + 1) * width] for w in whole] for p in range(parts)]
    books = [c[:entries] for c in cut]

    def assigned(rows, book):
        return [min((sum((a - b) ** 2 for a, b in zip(r, e)), i) for i, e in enumerate(book)) for r in rows]

    for _ in range(rounds):
        for p in range(parts):
            of = assigned(cut[p], books[p])
            for i in range(len(books[p])):
                mine = [r for r, (_, j) in zip(cut[p], of) if j == i]
                if mine:
                    books[p] = [*books[p][:i], [sum(c) // len(mine) for c in zip(*mine)], *books[p][i + 1 :]]
    final = [assigned(cut[p], books[p]) for p in range(parts)]
    return [([of[i][1] for of in final], sum(of[i][0] for of in final)) for i in range(len(whole))], books


@pytest.mark.parametrize("size", [1.0, 50_000.0])
def test_codes_equal_trying_every_entry(spark, size):
    r = random.Random(3)
    vectors = [[r.choice([r.gauss(0, size / 4), 0.25, -size]) for _ in range(8)] for _ in range(300)]
    vectors[40:60] = [vectors[0]] * 20  # equal entries: the first wins
    odd = [None, [], [None] * 8, [1.0] * 7 + [None], [math.nan] * 8, [math.inf] + [0.0] * 7]
    rows = [(i, v, "clash", i % 3) for i, v in enumerate(vectors)] + [(-5 - i, v, "clash", 0) for i, v in enumerate(odd)]
    r.shuffle(rows)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, codes string, part int").repartition(5)
    want, want_books = plain(vectors, 2, 16, 3, 64)
    coded, books = vector_codes.vector_codes(table, parts=2, entries=16, rounds=3, scale=64, keep=["part"])
    got = {x.vec_id: x for x in coded.collect()}
    assert [b.tolist() for b in books] == want_books
    assert [(got[i].codes, got[i].error, got[i].part) for i in range(300)] == [(*w, i % 3) for i, w in enumerate(want)]
    assert len(got) == 300


def test_few_rows_none_and_unequal_lengths(spark):
    rows = lambda *v: spark.createDataFrame(list(enumerate(v)), "vec_id long, embedding array<float>")
    coded, books = vector_codes.vector_codes(rows([0.5] * 4, [0.5] * 4))
    assert [(x.codes, x.error) for x in coded.collect()] == [([0] * 4, 0)] * 2 and len(books[0]) == 2
    coded, books = vector_codes.vector_codes(rows(None, []))
    assert coded.count() == 0 and books == []
    for wrong in ([[0.5] * 4, [0.5] * 8], [[0.5] * 3], [[1e9] * 4]):
        with pytest.raises(Exception, match="components"):
            vector_codes.vector_codes(rows(*wrong))[0].collect()


def test_digest_of_vectors_by_label(spark, tmp_path):
    r = np.random.default_rng(1)
    vectors = r.normal(0, 0.2, (90, 8)).tolist()
    labels = [None, 1, 2]
    rows = [(i, v, labels[i % 3]) for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    want, books = plain(vectors, 4, 256, 4, 1024)
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    got = queries.compressed_vectors(spark, str(tmp_path)).orderBy("vec_id").collect()
    sums = [sum(e for _, e in want[k::3]) for k in range(3)]
    assert [tuple(x) for x in got] == [(i, "".join(f"{c:02x}" for c in codes), e, sums[i % 3], digest) for i, (codes, e) in enumerate(want)]
