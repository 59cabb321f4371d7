import random
from collections import defaultdict

import pytest

from cambio.llm import mixing

SCHEMA = "doc_id long, text string, source string, copies string, target int"


def slow_targets(sizes, weights, share, repeats):
    """Deal the budget by weight, again and again, until no source is above its limit."""
    budget, open_, done = share * sum(sizes.values()), dict(weights), {}
    while open_:
        level = budget / sum(open_.values())
        over = [s for s in open_ if level * open_[s] >= repeats * sizes[s]]
        if not over:
            return done | {s: level * w for s, w in open_.items()}
        for s in over:
            done[s] = repeats * sizes[s]
            budget -= done[s]
            del open_[s]
    return done


def made_up_documents():
    rng = random.Random(3)
    sources = ["a"] * 60 + ["b", "C", "é", None, "-", ":a"]
    rows = [(i, " ".join("w" * rng.randint(1, 300)), rng.choice(sources), "x", 1) for i in range(1500)]
    return rows + [(None, None, "a", "x", 1), (7, "", "b", "x", 1), rows[3], (5000, "one word", None, "x", 1), (5001, "", "empty", "x", 1)]


def test_mix_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_PER_GROUP", 300)
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mixing.copies(docs).collect()
    assert len(found) == len(rows)
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert r.taken == r.copies * r.size <= 2 * r.size
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    want = slow_targets(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 1.5, 2)
    assert targets == pytest.approx(want)
    for s in sizes:
        assert abs(taken[s] - targets[s]) <= 2 * 300 + 1e-6
    again = {(r.doc_id, r.row_key): r.copies for r in mixing.copies(docs.repartition(7)).collect()}
    assert again == {(r.doc_id, r.row_key): r.copies for r in found}


def test_mix_repeats_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "s", "x", 1), (2, "c", "t", "y", 2), (None, None, None, None, None)], SCHEMA)
    mixed = mixing.mix(docs, share=2.0)
    assert mixed.columns == docs.columns
    assert sorted(r.doc_id for r in mixed.collect()) == [1, 1, 2, 2]
    assert mixing.copies(docs.limit(0)).count() == 0
