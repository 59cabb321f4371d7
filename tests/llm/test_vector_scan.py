import math
import random

import numpy as np
from pyspark.sql import functions as F

from cambio.llm import vector_scan

SCHEMA = "vec_id long, embedding array<float>, score string, block int"


def slow_nearest(vectors, queries, k):
    """Score every pair with whole numbers of any size."""
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in vectors.items()}
    result = []
    for q in queries:
        scored = sorted((-sum(a * b for a, b in zip(whole[q], whole[i])), i) for i in whole if i != q)[:k]
        result += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored, 1)]
    return result


def found(df):
    return sorted(tuple(r) for r in df.collect())


def test_search_equals_scoring_every_pair(spark, monkeypatch):
    for name, value in {"ROWS_PER_BLOCK": 150, "QUERIES_PER_BLOCK": 20, "CHUNK": 32, "STEP": 5}.items():
        monkeypatch.setattr(vector_scan, name, value)
    rng = random.Random(5)
    scales = [3.0, 0.1, 0.01, 1.0] * 6
    vectors = {i: [rng.gauss(0, s) for s in scales] for i in range(400)}
    vectors |= {i: vectors[3] for i in range(400, 440)}  # ties
    vectors |= {440: [0.0] * 24, 441: [], 442: [1.5, -2.5]}
    odd = [(None, [1.0] * 24), (500, None), (501, [float("nan")] * 24), (502, [None] * 24), (503, [float("inf")] * 24), (7, vectors[7])]
    rows = [(i, v, "x", 1) for i, v in [*vectors.items(), *odd]]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = found(vector_scan.nearest(table, table.filter("vec_id % 9 = 0"), 5))
    assert got == slow_nearest(vectors, [i for i in vectors if i % 9 == 0], 5)


def test_huge_components_stay_exact(spark):
    vectors = {1: [3e6, 1.0], 2: [3e6, 1.01], 3: [3e6, 1.02], 4: [-3e6, 0.0]}
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in vectors.items()], SCHEMA)
    assert found(vector_scan.nearest(table, table, 2, scale=256.0)) == slow_nearest(vectors, [1, 2, 3, 4], 2)
    largest = spark.createDataFrame([(1, [3e38], "x", 1), (2, [3e38], "x", 1)], SCHEMA)
    assert [r.score for r in vector_scan.nearest(largest, largest, 1).collect()] == [2**63 - 1] * 2


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0], "x", 1)], SCHEMA)
    assert vector_scan.nearest(table, table).count() == 0
    assert vector_scan.nearest(table.filter(F.lit(False)), table.filter(F.lit(False))).count() == 0
