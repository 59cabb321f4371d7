"""Draw documents so that their words come to resemble those of target texts.

Every run of words is a feature, hashed into a bucket.  A bucket gains weight
where the target texts use it more than the documents do, and a document's
weight is the sum over its features.  Adding Gumbel noise to the weights and
keeping the highest sums draws documents without replacement, each in proportion
to how likely it is under the target.

Features are found by one regular expression over a text whose separators have
become single spaces: overlapping matches that begin and end at a border of
words are all runs of a given length.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cambio.llm.common import keep_rows, persist, row_key

BUCKETS = 10_000
#: Words are runs of digits, letters a-z (after lower-casing) and anything beyond ASCII.
SEPARATORS = regex.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Documents with fewer words are weighed but never drawn.
LEAST_WORDS = 20


def runs(words: int) -> regex.Pattern:
    """Matches each run of ``words`` words in a text with single spaces, if matches may overlap."""
    return regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % (words - 1))


def features(shortest: int = 1, longest: int = 1, buckets: int = BUCKETS):
    """Column function from texts to their number of words and the bucket of every run of
    ``shortest`` to ``longest`` words, repeats included; null texts have none."""
    if not 1 <= shortest <= longest:
        raise ValueError("runs need at least one word, and the longest must not be below the shortest")

    @F.arrow_udf("struct<words:long,buckets:array<int>>")
    def scan(texts: pa.Array) -> pa.Array:
        patterns = [runs(n) for n in range(shortest, longest + 1)]
        words, sizes, hashes = [], [0], []
        for text in texts.to_pylist():
            line = SEPARATORS.sub(b" ", text.lower()).strip(b" ") if text else b""
            words.append(line.count(b" ") + 1 if line else 0)
            before = len(hashes)
            for pattern in patterns:
                hashes += [crc32(line[a:b]) for a, b in map(regex.Match.span, pattern.finditer(line, overlapped=True))]
            sizes.append(len(hashes) - before)
        found = pa.array((np.array(hashes, np.uint32) % buckets).astype(np.int32))
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), found)
        return pa.StructArray.from_arrays([pa.array(words, pa.int64()), lists], ["words", "buckets"])

    return lambda column: scan(F.col(column).cast("binary"))


def bucket_counts(featured: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """(bucket, n) over all rows of ``featured``, with one partial count per task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch["buckets"].flatten().to_numpy(), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    return featured.select("features.buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def gains(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in ``target`` to that in ``docs``, one added to every count."""
    both = bucket_counts(docs, buckets).withColumnRenamed("n", "s").join(bucket_counts(target, buckets).withColumnRenamed("n", "t"), "bucket", "full")
    # There is one row per bucket at most, whatever the size of the corpus.
    rows = np.array([(r.bucket, r.s or 0, r.t or 0) for r in both.collect()], np.int64).reshape(-1, 3)
    s, t = np.zeros((2, buckets))
    s[rows[:, 0]], t[rows[:, 0]] = rows[:, 1], rows[:, 2]
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def weight(gain: np.ndarray) -> Column:
    """Sum of ``gain`` over the buckets of column ``features``."""

    @F.arrow_udf("long")
    def total(lists: pa.Array) -> pa.Array:
        sizes = np.diff(lists.offsets.to_numpy())
        sums = np.concatenate([[0], np.cumsum(gain[lists.flatten().to_numpy()])])
        ends = np.cumsum(sizes)
        return pa.array(sums[ends] - sums[ends - sizes])

    return total("features.buckets")


def noise(seed: int) -> Column:
    """Thousandths of Gumbel noise that depends on ``seed`` and doc_id alone; a null id counts as empty."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(key.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def weighed(docs: DataFrame, target: DataFrame, shortest: int = 1, longest: int = 1, percent: int = 10, seed: int = 2024) -> DataFrame:
    """Weight, score and rank of every row of ``docs`` (doc_id, text) towards ``target`` (text).

    Returns doc_id, row_key, n_words, n_features, weight, score and ``rank``:
    from 1 for the documents drawn, null for others.  Drawn are the highest
    scores among documents with at least ``LEAST_WORDS`` words, ``percent`` in a
    hundred of them (rounded down), ties to the smaller doc_id, null ids first.
    Null and empty texts have no features and weight 0; repeated rows are all
    returned and each takes a rank.  Without any target text, every document is
    still weighed, by how rare its words are.  Other columns are not read.
    """
    scan = features(shortest, longest)
    found = persist(docs.select("doc_id", row_key().alias("row_key"), scan("text").alias("features")), "importance")
    gain = gains(found, target.select(scan("text").alias("features")))
    sums = persist(
        found.select("doc_id", "row_key", F.col("features.words").alias("n_words"), F.size("features.buckets").cast("long").alias("n_features"), weight(gain).alias("weight")),
        "importance",
    )
    scored = sums.withColumn("score", F.col("weight") + noise(seed)).withColumn("may", F.col("n_words") >= LEAST_WORDS)
    # Sorted parts, written once: a row's place is its place in the part and the size of the parts before.
    order = [F.desc("may"), F.desc("score"), F.asc("doc_id"), F.asc("row_key")]
    placed = persist(scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "importance")
    placed = placed.withColumn("part", F.shiftright("place", 33))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("part").agg(F.count("*").alias("n"), F.count_if("may").alias("able"))
    parts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"), F.sum("able").over(Window.partitionBy()).alias("able"))
    rank = F.col("start") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    drawn = F.col("may") & (rank <= F.expr(f"able * {percent} div 100"))
    return placed.join(parts, "part").select("doc_id", "row_key", "n_words", "n_features", "weight", "score", F.when(drawn, rank).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The documents drawn by ``weighed``, all columns unchanged; a repeated row comes once."""
    return keep_rows(docs, weighed(docs, target, **options).filter("rank is not null"))
