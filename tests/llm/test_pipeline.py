import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, extra string"


def test_all_stages_in_order(spark, tmp_path):
    rng = random.Random(4)
    words = {"p": ["aba", "bab", "abba", "baab"], "q": ["xyx", "yxy", "xyyx", "zzy"]}
    texts = []
    for i in range(60):
        lang = "pq"[i % 2]
        texts.append((i, " ".join(rng.choices(words[lang], k=40)), lang, f"s{i % 3}"))
    base = texts[0][1] + " " + " ".join(rng.choices(words["p"], k=400))
    texts += [(60, texts[1][1], "q", "s1"), (61, "12 ½", None, "s1"), (62, None, None, None), (63, base, "p", "s0"), (64, base + " aba", "p", "s0")]
    docs = spark.createDataFrame([(i, t, g, s, len(t or ""), "e") for i, t, g, s in texts], SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == [*docs.columns, "piece_ids", "restored"]
    rows = out.collect()
    kept = {r.doc_id for r in rows}
    assert not kept & {61, 62}, "texts without a letter go"
    assert not {1, 60} <= kept, "one of two equal texts stays"
    assert not {63, 64} <= kept, "one of two near copies stays"
    assert len(kept) > 40
    original = {i: t for i, t, *_ in texts}
    assert all(r.text == original[r.doc_id] and r.restored and r.piece_ids for r in rows)


def test_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
