"""Encoders against the libraries, models by held-out accuracy, searches against brute force."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from cambio.llm import hamming_index, language, ngram_model, pieces, quality, token_files, toxicity

ODD = [None, "", " ", "a", "  two  spaces\n\tand é🙂 tabs ", "Ünï\u0000code 日本語", "x" * 3000, "UPPER lower 123!?", "<|endoftext|> <|EndOfText|>"]


@pytest.fixture(scope="module")
def models():
    return os.environ["TOKENIZER_DIR"]


def test_pieces_equal_the_library(spark, models):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(models, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    docs = spark.createDataFrame([(t, 1) for t in ODD], "text string, piece_ids int")
    encoded = pieces.encode(docs, path)
    for r in pieces.decode(encoded, path, "piece_ids_").collect():
        assert r.piece_ids_ == library.encode(r.text or "")
        assert r.decoded == (r.text or "")


def test_long_runs_and_random_letters_equal_the_library(models):
    from sentencepiece import SentencePieceProcessor

    path, rng = os.path.join(models, "piece_bpe_32k.model"), random.Random(6)
    library, found = SentencePieceProcessor(model_file=path), pieces.Pieces(path)
    runs = ["x" * 50_001, "ab" * 9_000, "-=" * 999, "é🙂" * 500, "the" * 5_000]
    for text in runs + ["".join(rng.choices("abeinrst  hé\n=", k=rng.randint(0, 90))) for _ in range(3000)]:
        assert found.encode(text).tolist() == library.encode(text)


def test_states_forgotten_on_the_way_change_nothing(models, monkeypatch):
    path = os.path.join(models, "piece_bpe_32k.model")
    want = pieces.Pieces(path).encode("some words, and then otherwise others " * 9).tolist()
    monkeypatch.setattr(pieces, "REACHED", 3)
    assert pieces.Pieces(path).encode("some words, and then otherwise others " * 9).tolist() == want


def test_token_files_equal_the_library(spark, models, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(models, "word_bpe_49k.json")
    library, folder = Tokenizer.from_file(path), str(tmp_path / "tokens")
    docs = spark.createDataFrame([(i * 7 % 9, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, tokens string")
    token_files.write(docs, folder, path, end_id=1)
    found, start = token_files.with_start(token_files.read(spark, folder)).orderBy("start").collect(), 0
    for r, (_, text) in zip(found, sorted((i * 7 % 9, t) for i, t in enumerate(ODD)), strict=True):
        assert r.tokens == library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (r.start, r.n_tokens) == (start, len(r.tokens))
        start += r.n_tokens


def test_plain_words_need_no_full_call_of_the_library(models):
    from tokenizers import Tokenizer

    path = os.path.join(models, "word_bpe_49k.json")
    library, encoder = Tokenizer.from_file(path), token_files.Encoder(path)
    encoder.tokenizer = None
    words = [a + b + c for a in "aZéÖжЯ" for b in token_files.LETTERS for c in ("", "s.", *token_files.MARKS, "<|", "...)")]
    plain = [w for w in words if token_files.PLAIN.fullmatch(w)]
    assert len(plain) > 0.9 * len(words)
    for word in plain:
        assert np.frombuffer(encoder.ids(word.encode()), "<u4").tolist() == library.encode(word, add_special_tokens=False).ids
    assert not any(map(token_files.PLAIN.fullmatch, ["it's", "a.b", "<|endoftext|>", "a<|endoftext|>", "a1", "e\u0301", "..", ""]))


def test_quality_separates_made_up_classes(spark):
    rng = random.Random(1)
    good = [" ".join(rng.choice(["some", "plain", "words", "here."]) + str(rng.random())[:0] for _ in range(rng.randint(5, 200))) for _ in range(80)]
    bad = [" ".join("$#%!" * rng.randint(1, 3) + "X" for _ in range(rng.randint(5, 200))) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, int(i < 80)) for i, t in enumerate(good + bad)], "doc_id long, text string, label int")
    labelled = quality.described(docs).join(docs.select("doc_id", "label"), "doc_id")
    scored = labelled.withColumn("score", quality.score(quality.fit(labelled))).collect()
    assert np.mean([(r.score > 0.5) == r.label for r in scored]) > 0.95
    assert quality.fit(labelled.limit(0)) == 0.5
    assert all(map(math.isfinite, quality.statistics(None)))


def test_language_of_made_up_texts(spark):
    rng = random.Random(1)
    make = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(rng.randint(10, 200)))
    rows = [(make(s), k) for _ in range(80) for k, s in (("p", "abcdef"), ("q", "uvwxyz"))]
    net = language.fit(spark.createDataFrame(rows + [("abc", None), (None, "p")], "text string, lang string"))
    asked = spark.createDataFrame([("bad face " * 9,), ("xyz wuv " * 9,), ("12 ½² ...",), ("",), (None,)], "text string")
    assert [r.g.lang for r in asked.select(language.predict(net).alias("g")).collect()] == ["p", "q", "und", "und", "und"]


def test_block_bounds_lose_no_neighbour():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(40)]
    counts = [Counter(rng.choices(words, k=rng.randint(0, 12))) for _ in range(700)]
    examples = toxicity.Examples(words, counts, list(range(700)), [i % 3 == 0 for i in range(700)])
    flat = examples.lists.reshape(len(words), -1)
    for _ in range(50):
        asked = Counter(rng.choices(words, k=rng.randint(1, 6)))
        at, weights = examples.vector(asked)
        cosines = weights @ flat[at]
        _, found = examples.nearest(asked, 15)
        assert found == pytest.approx(np.sort(cosines[cosines > 0])[::-1][:15])
    assert examples.judge(None) == (pytest.approx(examples.prior), [])


def test_neighbours_are_found(spark):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(600, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (None, [1.0] * 16), (3, data[3].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = hamming_index.nearest(vectors, vectors.filter("vec_id % 20 = 0"), 10).collect()
    want = {(q, int(i)) for q in range(0, 600, 20) for i in [i for i in np.argsort(-(data @ data[q])) if i != q][:10]}
    assert len(found) == len(want)
    assert len({(r.query_id, r.vec_id) for r in found} & want) >= 0.9 * len(want)


def test_trie_answers_and_base_score(spark):
    rng = np.random.default_rng(3)
    pairs = np.unique(rng.integers(0, 1 << 48, 3000).astype(np.uint64))
    trie = ngram_model.Trie(pairs, np.arange(1, len(pairs) + 1))
    answers = trie.counts(np.concatenate([pairs, pairs ^ np.uint64(1)]))
    assert np.exp2((answers[: len(pairs)] - 1.0) / ngram_model.STEPS) == pytest.approx(np.arange(1, len(pairs) + 1), rel=1e-3)
    assert (answers[len(pairs) :] == 0).mean() > 0.99
    texts = ["a b a", "A c", None, "", "new words"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    known, end = Counter("a b a a c".split()) + Counter({"\n": 4}), "\n"
    for r in ngram_model.score(docs, "doc_id < 4").collect():
        tokens = (texts[r.doc_id] or "").lower().split() + [end]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in known for t in tokens), 9)
        assert r.base_score == pytest.approx(sum(math.log10((known[t] + 1) / (9 + 4 + 1)) for t in tokens))
        assert r.score < 0
    assert ngram_model.score(docs.limit(0)).count() == 0


def test_toxicity_of_made_up_texts(spark):
    # The words are made up for the test: "grok" marks the toxic texts.
    rng = random.Random(5)
    make = lambda bad: " ".join(rng.choices(["plain", "words", "here", "there"], k=rng.randint(3, 30)) + ["Grok!"] * bad)
    rows = [(i, make(i % 2), i % 2) for i in range(200)] + [(None, None, 0), (900, "", 0), (901, "no label", None)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int")
    asked = spark.createDataFrame([("some GROK here",), ("plain words",), ("",), (None,)], "text string")
    found = [r.j for r in asked.select(toxicity.score(toxicity.fit(labelled, labelled)).alias("j")).collect()]
    assert [j.score > 0.5 for j in found] == [True, False, False, False]
    assert found[0].evidence and all(i % 2 for i in found[0].evidence)
    nothing = toxicity.fit(labelled, labelled.limit(0))
    assert [r.j.score for r in asked.select(toxicity.score(nothing).alias("j")).collect()] == [0.5] * 4


def test_copies_do_not_crowd_out_a_language(spark):
    rows = [("same text again and again", "p")] * 500 + [(f"text {chr(97 + i % 26)}{i}", "p") for i in range(50)] + [("ÿÿÿ ÿÿ", "q")] * 3
    net = language.fit(spark.createDataFrame(rows, "text string, lang string"), sample=20)
    assert net.languages == ["p", "q"]


def test_copied_toxic_texts_do_not_hide_rarer_words(spark):
    # The words are made up for the test: "grok" marks toxic texts, of which long ones without it come many times.
    rng = random.Random(7)
    make = lambda: " ".join(rng.choices(["plain", "words", "here", "there", "some", "more"], k=12))
    long = [" ".join(f"long{i}x{j}" for j in range(600)) for i in range(3)]
    texts = [(t, 1) for t in long * 60] + [(make() + " grok", 1) for _ in range(40)] + [(make(), 0) for _ in range(300)]
    labelled = spark.createDataFrame([(i, t, y) for i, (t, y) in enumerate(texts)], "doc_id long, text string, label int")
    examples = toxicity.fit(labelled, labelled)
    assert len(examples.ids) == len({t for t, _ in texts})
    assert set(examples.place) == {w for t, _ in texts for w in t.split()}
    assert examples.judge("some grok here")[0] > 0.5 > examples.judge("some words here")[0]


def test_corpus_without_languages_keeps_all_texts_with_letters(spark):
    rows = [(1, "some words", None), (2, "12 ...", None), (3, "", None), (4, None, None), (5, "é 7", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [1, 5]
