"""Exact duplicates of an incoming batch, within it and against a stored snapshot.

A snapshot is immutable: its text digests are kept in buckets, each with a
static binary-fuse filter (about nine bits per digest).  The digests of a batch
are first grouped among themselves, then screened by the filters; only what
passes is joined to the exact buckets.  Texts that share a digest are at last
compared byte by byte.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambio.llm.common import keep_rows, persist, row_key
from cambio.operators.skew import hot_keys, salted_join

DIGESTS_PER_FILTER = 20_000
#: Copies of one text that a task compares; more are split over tasks.
COPIES_PER_TASK = 100_000

_FILTER = "bucket long, seed long, span long, starts long, cells binary"


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well spread 64-bit hashes of 64-bit ``keys``."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _places(hashes: np.ndarray, span: int, starts: int) -> np.ndarray:
    """Three cells for each hash, in adjoining segments of ``span`` cells."""
    first = ((hashes >> np.uint64(32)) * np.uint64(starts)) >> np.uint64(32)
    return np.stack([(first + np.uint64(i)) * np.uint64(span) + ((hashes >> np.uint64(i * 11)) & np.uint64(span - 1)) for i in range(3)], 1).astype(np.int64)


def _marks(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> np.uint64(37))).astype(np.uint8)


def build_filter(keys: np.ndarray) -> tuple[int, int, int, bytes]:
    """(seed, span, starts, cells) of a filter that holds the distinct 64-bit ``keys``.

    Cells touched by one key only are set aside round by round, with their key,
    until none is left; going back over the rounds, each such cell is set so
    that the key's three cells give its mark.
    """
    n = max(len(keys), 2)
    span = min(1 << 11, 1 << int(math.log(n) / math.log(3.33) + 2.25))
    room = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    starts = max(1, math.ceil(room / span) - 2)
    for seed in range(1000):
        starts += seed // 10  # give more room when several seeds have failed
        hashes = _mixed(keys, seed)
        places = _places(hashes, span, starts)
        size = (starts + 2) * span
        touched = np.bincount(places.ravel(), minlength=size)
        owner = np.zeros(size, np.int64)  # exclusive or of the keys at a cell: the key itself when there is one
        np.bitwise_xor.at(owner, places.ravel(), np.repeat(np.arange(len(keys)), 3))
        rounds, left = [], len(keys)
        while left:
            single = np.flatnonzero(touched == 1)
            if not len(single):
                break
            mine, at = np.unique(owner[single], return_index=True)
            rounds.append((mine, single[at]))
            touched -= np.bincount(places[mine].ravel(), minlength=size)
            np.bitwise_xor.at(owner, places[mine].ravel(), np.repeat(mine, 3))
            left -= len(mine)
        if not left:
            cells, marks = np.zeros(size, np.uint8), _marks(hashes)
            for mine, at in reversed(rounds):
                cells[at] = marks[mine] ^ np.bitwise_xor.reduce(cells[places[mine]], axis=1)
            return seed, span, starts, cells.tobytes()
    raise ValueError("no filter found: the keys are not distinct")


def may_hold(keys: np.ndarray, seed: int, span: int, starts: int, cells: bytes) -> np.ndarray:
    """Whether a filter may hold each of ``keys``; wrong for one absent key in 256, never for a present one."""
    hashes = _mixed(keys, seed)
    held = np.frombuffer(cells, np.uint8)[_places(hashes, span, starts)]
    return np.bitwise_xor.reduce(held, axis=1) == _marks(hashes)


def _digests(docs: DataFrame) -> DataFrame:
    """doc_id, row_key and the SHA-256 of each whole text (null counts as empty)."""
    return docs.select("doc_id", row_key().alias("row_key"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))


def _grouped(digests: DataFrame) -> DataFrame:
    """One row per digest; copies are counted before they are shuffled."""
    return digests.groupBy("digest").agg(F.count("*").alias("n"), F.max("doc_id").alias("last"))


def _bucketed(groups: DataFrame, buckets: int) -> DataFrame:
    key = F.xxhash64("digest")
    return groups.withColumn("key", key).withColumn("bucket", F.pmod(F.shiftright(key, 7), F.lit(buckets)))


def build_filters(groups: DataFrame) -> tuple[DataFrame, int]:
    """Filters for a snapshot's digests (one row each), and the number of buckets."""
    buckets = 1 + groups.count() // DIGESTS_PER_FILTER

    def build(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        seed, span, starts, cells = build_filter(np.unique(table["key"].to_numpy()))
        row = {"bucket": key[0].as_py(), "seed": seed, "span": span, "starts": starts, "cells": cells}
        return pa.Table.from_pylist([row])

    return _bucketed(groups, buckets).select("bucket", "key").groupBy("bucket").applyInArrow(build, _FILTER), buckets


def screen(groups: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The ``digest`` values of ``groups`` that the snapshot may hold."""

    def probe(incoming: pa.Table, held: pa.Table) -> pa.Table:
        if not held.num_rows:
            return incoming.select(["digest"]).slice(0, 0)
        f = held.to_pylist()[0]
        found = may_hold(incoming["key"].to_numpy(), f["seed"], f["span"], f["starts"], f["cells"])
        return incoming.select(["digest"]).filter(pa.array(found))

    incoming = _bucketed(groups, buckets).select("bucket", "key", "digest")
    return incoming.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInArrow(probe, "digest string")


def duplicates(batch: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Groups of equal texts over the rows of ``batch`` and ``snapshot`` (columns doc_id and text).

    Returns a row for each row of either: doc_id, row_key, digest (SHA-256, hex),
    keep_id (the largest doc_id with this text; null if all are null), group_size
    and kept.  Null texts count as empty, and empty texts are equal.  Of rows
    that repeat both doc_id and text, all are marked as kept or none.  If two
    different texts ever share a digest, the job stops.
    """
    stored, incoming = (persist(_digests(x), "exact_dedup") for x in (snapshot, batch))
    held = persist(_grouped(stored), "exact_dedup")
    new = persist(_grouped(incoming), "exact_dedup")
    filters, buckets = build_filters(held)
    both = screen(new, filters, buckets).join(held, "digest").select("digest")
    repeated = both.union(new.filter("n > 1").select("digest")).union(held.filter("n > 1").select("digest")).distinct()

    rows = stored.union(incoming)
    texts = snapshot.select("text").union(batch.select("text")).select(F.coalesce("text", F.lit("")).alias("text"))
    hot = hot_keys(rows, ["digest"], COPIES_PER_TASK)
    compared = salted_join(texts.withColumn("digest", F.sha2("text", 256)), repeated, ["digest"], "left_semi", hot=hot)
    same = (
        compared.groupBy("digest", "text").agg(F.count("*").alias("n"))
        .groupBy("digest").agg(F.count("*").alias("texts"), F.sum("n").alias("group_size"))
        .withColumn("group_size", F.when(F.col("texts") == 1, F.col("group_size")).otherwise(F.raise_error(F.lit("different texts share a digest")).cast("long")))
    )
    last = new.select("digest", "last").union(held.select("digest", "last")).groupBy("digest").agg(F.max("last").alias("keep_id"))
    groups = last.join(same.select("digest", "group_size"), "digest", "left").withColumn("group_size", F.coalesce("group_size", F.lit(1)))
    return rows.join(groups, "digest").select(
        "doc_id", "row_key", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    )


def keep_last(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``duplicates`` marked as kept, columns unchanged."""
    return keep_rows(docs, found.filter("kept").select("row_key"))
