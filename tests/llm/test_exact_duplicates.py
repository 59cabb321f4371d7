import hashlib
from collections import defaultdict

import numpy as np

from cambio.llm import exact_dedup

SCHEMA = "doc_id long, text string, digest int, keep_id string"


def test_filter_holds_its_keys_and_few_others():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 3, 10, 1000, 30_000):
        keys = np.unique(rng.integers(-(2**63), 2**63 - 1, n))
        parts = exact_dedup.build_filter(keys)
        assert exact_dedup.may_hold(keys, *parts).all()
        assert exact_dedup.may_hold(rng.integers(-(2**63), 2**63 - 1, 20_000), *parts).mean() < 0.01
    assert len(parts[3]) < 1.3 * n


def test_groups_match_a_dictionary(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "DIGESTS_PER_FILTER", 20)
    monkeypatch.setattr(exact_dedup, "COPIES_PER_TASK", 5)
    texts = [f"text {i % 70}" for i in range(150)] + ["copied"] * 40 + [None, "", " ", "É", "é", "x" * 100_000, "x" * 100_000]
    rows = [(i * 37 % 1013, t, 1, "a") for i, t in enumerate(texts)]
    rows += [rows[0], (None, "text 1", 1, "a"), (None, "alone", 1, "a"), (rows[5][0], "same id", 1, "a")]
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    want = []
    for doc_id, text, *_ in rows:
        last = max((i for i in groups[text or ""] if i is not None), default=None)
        want.append((doc_id, last, len(groups[text or ""]), doc_id == last, hashlib.sha256((text or "").encode()).hexdigest()))
    docs = spark.createDataFrame(rows, SCHEMA)
    for split in ("doc_id % 2 = 0", "doc_id is null", "true"):
        found = exact_dedup.duplicates(docs.filter(f"not coalesce({split}, false)"), docs.filter(split))
        got = [(r.doc_id, r.keep_id, r.group_size, r.kept, r.digest) for r in found.collect()]
        assert sorted(got, key=str) == sorted(want, key=str)
    kept = exact_dedup.keep_last(docs, found)
    assert kept.columns == docs.columns
    assert sorted((r.text or "") for r in kept.collect()) == sorted(groups)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.duplicates(none, none).count() == 0
