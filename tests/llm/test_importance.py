import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from cambio.llm import importance

SCHEMA = "doc_id long, text string, rank string, weight int"


def slow_features(text, shortest, longest):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i : i + n]) for n in range(shortest, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [crc32(r.encode()) % importance.BUCKETS for r in runs]


def slow_weights(rows, target, shortest, longest, percent, seed):
    docs = [(r[0], *slow_features(r[1], shortest, longest)) for r in rows]
    s, t = Counter(b for d in docs for b in d[2]), Counter(b for x in target for b in slow_features(x, shortest, longest)[1])
    n = importance.BUCKETS
    total_s, total_t = s.total() + n, t.total() + n
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * total_s / ((s[b] + 1) * total_t)))
    scored = []
    for doc_id, words, buckets in docs:
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, buckets))
        scored.append([doc_id, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words >= 20])
    able = sorted((-d[3], d[0] is not None, d[0] or 0) for d in scored if d[4])
    drawn = able[: len(able) * percent // 100]
    return scored, drawn


def made_up_documents():
    rng = random.Random(2)
    words = ["Apple", "naïve", "x-ray", "42", "ÉTÉ", "the", "of", "don't", "ж", "zebra"] + [f"w{i}" for i in range(200)]
    rows = [(i, rng.choice([" ", " -- ", "\n"]).join(rng.choices(words, k=rng.randint(0, 60))), "x", 1) for i in range(300)]
    return rows + [(None, "one two " * 20, "x", 1), (400, None, None, None), (401, "", "x", 1), (402, "?! ..", "x", 1), rows[8], (403, "z" * 100_000 + " a" * 50_000, "x", 1)]


@pytest.mark.parametrize("shortest,longest", [(1, 1), (1, 3), (2, 2)])
def test_weights_and_draw_equal_plain_code(spark, shortest, longest):
    rows, target = made_up_documents(), ["the zebra of the apple", None, "w7 w8 w9 " * 9]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6)
    texts = spark.createDataFrame([(t,) for t in target], "text string")
    found = importance.weighed(docs, texts, shortest, longest, percent=20, seed=7).collect()
    scored, drawn = slow_weights(rows, target, shortest, longest, 20, 7)
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in found) == Counter(tuple(d[:4]) for d in scored)
    ranked = sorted((r.rank, r.score, r.doc_id) for r in found if r.rank is not None)
    assert [r[0] for r in ranked] == list(range(1, len(drawn) + 1))
    assert [(-s, i is not None, i or 0) for _, s, i in ranked] == drawn


def test_resample_returns_whole_rows(spark):
    docs = spark.createDataFrame(made_up_documents(), SCHEMA)
    drawn = importance.resample(docs, docs.select("text"), percent=100)
    assert drawn.columns == docs.columns
    assert {r.doc_id for r in drawn.collect()} == {r[0] for r in made_up_documents() if slow_features(r[1], 1, 1)[0] >= 20}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert importance.weighed(docs, docs.select("text")).count() == 0
    one = spark.createDataFrame([(1, "a b", "x", 1)], SCHEMA)
    assert [r.rank for r in importance.weighed(one, docs.select("text")).collect()] == [None]
