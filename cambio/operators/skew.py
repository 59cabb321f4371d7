"""Joins that stay balanced when one key holds a large share of the rows.

A key with more rows than one task should handle (``rows_per_task``) is split
into ``ceil(rows / rows_per_task)`` buckets: each of its rows on the large side
goes to one bucket, chosen by a hash of the row and of the input partition it
was read from (so even exact copies of one row spread over buckets, and a
retried task, reading the same partition, makes the same choice), and the few
rows of that key on the other side are copied to every bucket.  Keys below the limit keep bucket 0.  The table of hot keys is
small by construction: fewer than ``rows(large side) / rows_per_task`` keys can
exceed the limit, so broadcasting it is safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A task sorts its rows of both sides in memory, and may get several buckets beside other keys.
ROWS_PER_TASK = 100_000
#: Rows with a null key match nothing, so they are dealt out freely.
NULL_BUCKETS = 10_000


def hot_keys(df: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Keys of ``df`` with more than ``rows_per_task`` rows, and their bucket count.

    The count is a partial (map-side) aggregate, so only one row per key and
    task is shuffled.
    """
    return (
        df.select(*keys)
        .groupBy(*keys)
        .count()
        .filter(F.col("count") > rows_per_task)
        .select(*keys, F.ceil(F.col("count") / F.lit(rows_per_task)).cast("int").alias("_buckets"))
    )


def no_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """What ``hot_keys`` gives for rows with ``keys`` like those of ``df``, each found once; nothing is counted."""
    return df.select(*keys, F.lit(1).alias("_buckets")).filter(F.lit(False))


def salted_join(
    large: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition=None,
    hot: DataFrame | None = None,
    rows_per_task: int = ROWS_PER_TASK,
    hash_small: bool = False,
) -> DataFrame:
    """Join ``large`` to ``small`` on equal ``keys`` (and ``condition``), splitting hot keys.

    ``how`` is one of inner, left, left_semi, left_anti: the types for which
    copying the small side per bucket keeps the result exact.  ``condition``
    maps two column getters, one for each side, to an extra join predicate,
    e.g. ``lambda l, s: s("valid_from") <= l("created_at")``.  ``hot`` may be given precomputed (from a cheaper scan of
    the same keys); by default it is counted from ``large``.  The result has
    the columns of ``large`` followed by the non-key columns of ``small``
    (only ``large``'s for semi and anti joins).  With ``hash_small`` a task keeps
    its part of ``small`` in a hash table and lets the rows of ``large`` pass by
    unsorted, for a ``small`` with far fewer rows than ``large``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"salted_join does not support how={how!r}")
    if hot is None:
        hot = hot_keys(large, keys, rows_per_task)
    hot = F.broadcast(hot)
    large_cols = large.columns
    row_hash = F.xxhash64(*[F.col(c) for c in large_cols], F.spark_partition_id())
    no_key = F.greatest(*[F.col(k).isNull() for k in keys], F.lit(False))
    big = (
        large.join(hot, list(keys), "left")
        .withColumn("_salt", F.when(no_key, F.pmod(row_hash, F.lit(NULL_BUCKETS))).when(F.col("_buckets").isNull(), F.lit(0)).otherwise(F.pmod(row_hash, F.col("_buckets"))))
        .drop("_buckets")
        .alias("L")
    )
    copies = F.sequence(F.lit(0), F.coalesce(F.col("_buckets"), F.lit(1)) - 1)
    few = small.join(hot, list(keys), "left").withColumn("_salt", F.explode(copies)).drop("_buckets").alias("S")
    cond: Column = F.col("L._salt") == F.col("S._salt")
    for k in keys:
        cond = cond & (F.col(f"L.{k}") == F.col(f"S.{k}"))
    if condition is not None:
        cond = cond & condition(lambda c: F.col(f"L.{c}"), lambda c: F.col(f"S.{c}"))
    joined = big.join(few.hint("shuffle_hash") if hash_small else few, cond, how)
    out = [F.col(f"L.{c}").alias(c) for c in large_cols]
    if how in ("inner", "left"):
        out += [F.col(f"S.{c}").alias(c) for c in small.columns if c not in keys]
    return joined.select(*out)
