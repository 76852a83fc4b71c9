import numpy as np

import corpus_pipeline
from claim_signals.llm import tokens
from test_text_operators import words


def test_each_stage_takes_effect(spark, tmp_path, tokenizer):
    # Insults made up for the test.
    toxic = lambda i: " ".join(words(i, 60) + ["grobnik", "you", "zutter"] * 2)
    item = words(1, 30, 5000)
    texts = [toxic(i) if i % 4 == 0 else " ".join(words(i, 60)) for i in range(400)]
    texts += [texts[1], texts[1] + " more", " ".join(words(900, 40) + item + words(901, 40)), None, "", "word " * 50_000]
    write = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    write("documents", [(i, t, "en", "src", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    write("labels", [(i, 1, int(i % 4 == 0)) for i in range(300)], "doc_id long, quality int, toxic int")
    write("benchmark", [(1, " ".join(item))], "item_id long, text string")
    packed = corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "start").collect()
    ids = {}
    for r in packed:
        ids.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    clean = {i for i in range(400) if i % 4}
    assert len(clean - set(ids)) <= 3 and len(set(ids) & {i for i in range(0, 400, 4)}) <= 3
    assert {400, 401, 402}.isdisjoint(ids) and {403, 404, 405} <= set(ids)  # copies and the test item go; empty and long texts stay
    want = tokens.encode([texts[i] for i in ids], tokenizer, 2)
    assert list(ids.values()) == [np.frombuffer(x, "<u4").tolist() for x in want]
