"""Exact search for the vectors with the largest inner product.

Vectors lie in columns, one row per dimension, and are scored a few dimensions at
a time.  After each step, what the remaining dimensions can still add is at most
the product of the remaining lengths of both vectors; candidates that cannot
reach the k-th best score found so far are dropped, and the next step reads the
others alone.  Dimensions with the most mass come first, so that many
candidates fall early.

Components are scaled and rounded down to whole numbers, which makes every score
exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Candidates and queries that one task compares; more of either make more tasks.
ROWS_PER_BLOCK, QUERIES_PER_BLOCK = 100_000, 5_000
#: Dimensions added in one step, and candidates that share a threshold.
STEP, CHUNK = 16, 8_192
LONG = 2**63 - 1


def whole_numbers(column: pa.ChunkedArray, scale: float) -> np.ndarray:
    """The vectors of ``column`` as columns of floor(scale * component), shorter ones ending in zeros."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    found = np.zeros((int(sizes.max(initial=0)), len(sizes)))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    found[place, owner] = np.floor(scale * lists.flatten().to_numpy().astype(np.float64))
    return found


class Columns:
    """Candidates in vertical layout, with the length that is left after each step."""

    def __init__(self, ids: np.ndarray, data: np.ndarray):
        self.order = np.argsort(-(data**2).sum(1), kind="stable")
        self.ids, self.data = ids, data[self.order]
        self.starts = range(0, len(data), STEP)
        self.left = [np.sqrt((self.data[at + STEP :] ** 2).sum(0)) for at in self.starts]

    def best(self, query: int, vector: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best candidates, best first, ties to the smaller id."""
        vector = vector[self.order]
        left = [float(np.sqrt((vector[at + STEP :] ** 2).sum())) for at in self.starts]
        ids, scores = self.ids[:0], np.zeros(0)
        for first in range(0, len(self.ids), CHUNK):
            alive = np.arange(first, min(first + CHUNK, len(self.ids)))
            alive = alive[self.ids[alive] != query]
            sums = np.zeros(len(alive))
            for step, at in enumerate(self.starts):
                # Untouched chunks are read in place, compacted ones by their survivors.
                block = self.data[at : at + STEP]
                sums = sums + vector[at : at + STEP] @ block[:, alive]
                if len(scores) == k:
                    # One is added for rounding in the bound, since scores are whole.
                    able = sums + left[step] * self.left[step][alive] * (1 + 1e-9) + 1 >= scores[-1]
                    alive, sums = alive[able], sums[able]
            ids, scores = np.concatenate([ids, self.ids[alive]]), np.concatenate([scores, sums])
            kept = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[kept], scores[kept]
        return ids, scores


def _best_of_large(ids: np.ndarray, data: np.ndarray, query: int, vector: np.ndarray, k: int) -> tuple[list, list]:
    """As ``Columns.best``, for components so large that doubles would round the scores."""
    whole = [int(x) for x in vector]
    scored = [(-sum(int(a) * b for a, b in zip(column, whole)), int(i)) for i, column in zip(ids, data.T) if i != query]
    scored = sorted(scored)[:k]
    return [i for _, i in scored], [max(-LONG - 1, min(LONG, -s)) for s, _ in scored]


def search(ids: np.ndarray, data: np.ndarray, queries: np.ndarray, wanted: np.ndarray, k: int) -> pa.Table:
    """query_id, vec_id and score of the ``k`` best of the columns of ``data`` for each column of ``wanted``."""
    longest = max(len(data), len(wanted))
    data, wanted = (np.pad(x, ((0, longest - len(x)), (0, 0))) for x in (data, wanted))
    exact = np.abs(data).max(initial=0) * np.abs(wanted).max(initial=0) * longest < 2**52
    columns = Columns(ids, data) if exact else None
    found: list[list] = [[], [], []]
    for query, vector in zip(queries.tolist(), wanted.T):
        near, scores = columns.best(query, vector, k) if columns else _best_of_large(ids, data, query, vector, k)
        found[0] += [query] * len(near)
        found[1] += list(map(int, near))
        found[2] += list(map(int, scores))
    return pa.table([pa.array(x, pa.int64()) for x in found], ["query_id", "vec_id", "score"])


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the vectors that can be compared, one per id."""
    bad: Column = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    whole = vectors.filter("vec_id is not null and embedding is not null").filter(~bad)
    return whole.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256.0) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, after rounding down ``scale`` times each component.

    Both tables have vec_id and embedding.  A vector is no candidate for the
    query of its own id.  Left out are rows without an id and vectors that are
    null or hold null or non-finite numbers.  Of different vectors with one id
    the smallest is taken, and a shorter vector counts as ending in zeros.
    Returns query_id, rank (from 1; ties to the smaller vec_id), vec_id and
    score; a score beyond the range of a long counts as the end of that range.

    Queries and vectors are dealt into blocks and each pair of blocks is one
    task, whose result has ``k`` rows per query at most.
    """
    rows, asked = usable(vectors), usable(queries)
    blocks, parts = 1 + rows.count() // ROWS_PER_BLOCK, 1 + asked.count() // QUERIES_PER_BLOCK
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def compare(table: pa.Table, questions: pa.Table) -> pa.Table:
        data, wanted = (whole_numbers(t["embedding"], scale) for t in (table, questions))
        return search(table["vec_id"].to_numpy(), data, questions["vec_id"].to_numpy(), wanted, k)

    left = rows.withColumn("block", dealt(blocks)).withColumn("part", every(parts)).groupBy("block", "part")
    right = asked.withColumn("part", dealt(parts)).withColumn("block", every(blocks)).groupBy("block", "part")
    found = left.cogroup(right).applyInArrow(compare, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
