"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

Vectors are rotated so that the signs of their parts keep as much of their
directions as possible; the signs are the code.  Codes are cut into substrings,
each with an index of its own.  If two codes differ in at most ``radius`` bits,
some substring differs in at most its share of them, so probing each index
within that share finds every code in the radius.  What is found is ranked by
the exact inner product of the original vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cambio.operators.sampling import bounded_sample

BITS, PART_BITS = 64, 16
PARTS = BITS // PART_BITS
#: Vectors from which the rotation and the radius are learned, at most.
SAMPLE = 10_000
#: Share of true neighbours that the radius must reach in the sample.
REACHED = 0.98
ROWS_PER_BLOCK, QUERIES_PER_BLOCK = 8192, 8192


@dataclass
class Codes:
    """How to turn vectors into codes, and how far codes of neighbours may differ."""

    mean: np.ndarray
    rotation: np.ndarray
    radius: int = BITS

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as rows of ``PARTS`` numbers; missing dimensions give zero bits."""
        signs = np.zeros((len(vectors), BITS), bool)
        signs[:, : self.rotation.shape[1]] = (vectors - self.mean) @ self.rotation > 0
        return np.packbits(signs, axis=1).view(np.uint16)


def learn(vectors: np.ndarray, k: int, rounds: int = 30) -> Codes:
    """Rotate the main directions of ``vectors`` towards the corners of a cube, then measure the radius."""
    mean = vectors.mean(0)
    _, axes = np.linalg.eigh(np.cov((vectors - mean).T, ddof=0).reshape(vectors.shape[1], -1))
    axes = axes[:, ::-1][:, :BITS]
    flat = (vectors - mean) @ axes
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(flat.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(flat.T @ np.sign(flat @ turn))
        turn = left @ right
    codes = Codes(mean, axes @ turn)
    signs, gaps = codes(vectors), []
    for i in range(0, len(vectors), max(1, len(vectors) // 200)):
        near = vectors @ vectors[i]
        near[i] = -np.inf
        gaps.append(np.bitwise_count(signs[np.argsort(-near)[:k]] ^ signs[i]).sum(1))
    codes.radius = int(np.quantile(np.concatenate(gaps), REACHED, method="higher"))
    return codes


class Index:
    """The codes of a block of vectors, listed by each of their substrings."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.lists = [np.unique(codes[:, p], return_counts=True) for p in range(PARTS)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose code differs from ``code`` in at most ``radius`` bits."""
        found = np.zeros(len(self.codes), bool)
        for p, (keys, sizes) in enumerate(self.lists):
            near = np.bitwise_count(keys ^ code[p]) <= radius // PARTS
            found[self.order[np.repeat(near, sizes), p]] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(1) <= radius]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, as far as the index finds them.

    Both tables have vec_id and embedding.  A vector is no candidate for the
    query of its own id.  Left out are rows without an id, vectors that are null,
    zero, or hold null or non-finite numbers, and those that are not as long as
    most.  Of different vectors with one id the smallest is taken.  A query with
    fewer than ``k`` vectors in the radius is searched in a wider one.  Returns
    query_id, rank (from 1; ties to the smaller vec_id), vec_id and score.
    """
    bad = lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))

    def usable(df: DataFrame) -> DataFrame:
        whole = ~F.exists("embedding", bad) & F.exists("embedding", lambda v: v != 0)
        return df.filter("vec_id is not null and embedding is not null").filter(whole).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))

    rows, asked = usable(vectors), usable(queries)
    sample = [r.embedding for r in bounded_sample(rows, SAMPLE, ["vec_id"]).collect()]
    lengths = [len(v) for v in sample]
    length = max(sorted(set(lengths)), key=lengths.count, default=0)
    rows, asked = (x.filter(F.size("embedding") == length) for x in (rows, asked))
    codes = learn(np.array([v for v in sample if len(v) == length]), k) if length else None
    blocks, parts = 1 + rows.count() // ROWS_PER_BLOCK, 1 + asked.count() // QUERIES_PER_BLOCK
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def search(table: pa.Table, questions: pa.Table) -> pa.Table:
        found: list[list] = [[], [], []]
        if table.num_rows and questions.num_rows:
            ids, data, wanted = table["vec_id"].to_numpy(), _matrix(table["embedding"]), _matrix(questions["embedding"])
            index = Index(codes(data))
            for query, vector, code in zip(questions["vec_id"].to_pylist(), wanted, codes(wanted)):
                radius = codes.radius
                near = index.within(code, radius)
                while len(near) <= k and radius < BITS:
                    radius += PARTS
                    near = index.within(code, radius)
                near = near[ids[near] != query]
                scores = (data[near] * vector).sum(1)
                best = np.lexsort((ids[near], -scores))[:k]
                found[0] += [query] * len(best)
                found[1] += ids[near][best].tolist()
                found[2] += scores[best].tolist()
        return pa.table([pa.array(found[0], pa.int64()), pa.array(found[1], pa.int64()), pa.array(found[2], pa.float64())], ["query_id", "vec_id", "score"])

    left = rows.withColumn("block", dealt(blocks)).withColumn("part", every(parts)).groupBy("block", "part")
    right = asked.withColumn("part", dealt(parts)).withColumn("block", every(blocks)).groupBy("block", "part")
    found = left.cogroup(right).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
