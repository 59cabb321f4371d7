"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits; each is the majority vote of that bit
over the hashes of the document's word shingles.  Fingerprints within
``MAX_BITS`` bits of each other are linked, and linked documents form classes.

Links are found with an inverted index on byte positions.  Three differing bits
touch at most three of the eight bytes, so every pair to be linked shares at
least five bytes in place.  A list for a single byte would hold a 256th of the
corpus, so a list stands for the values of four positions at once.  Fourteen sets
of positions are enough for every pair with five shared bytes to meet in a list.
For pairs that meet, the shared bytes are tallied; those that reach the
guaranteed number are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambio.llm.common import keep_rows, persist, row_key
from cambio.llm.components import components

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42

#: For each byte, its bits spread over the eight bytes of a word, so that adding words counts bits.
_SPREAD = np.array([sum((byte >> bit & 1) << 8 * bit for bit in range(8)) for byte in range(256)], np.uint64)


#: Fingerprints whose index entries one task writes.
PRINTS_PER_TASK = 100_000


def list_positions(shared: int) -> list[tuple[int, ...]]:
    """Sets of byte positions, at least one of which lies within any ``shared`` of the eight positions."""
    if shared < 5:
        return list(combinations(range(8), shared))
    # Any five positions hold four whose numbers cancel out bit by bit.
    return [(a, b, c, d) for a, b, c, d in combinations(range(8), 4) if a ^ b ^ c ^ d == 0]


def _votes(hashes: np.ndarray) -> np.ndarray:
    """How many of ``hashes`` have each of the 64 bits set."""
    total = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 255):  # a count in a byte holds 255 at most
        spread = _SPREAD[hashes[at : at + 255].view(np.uint8).reshape(-1, 8)]
        total += spread.sum(axis=0, dtype=np.uint64).view(np.uint8)
    return total


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """SimHash of ``text`` as a signed 64-bit number; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    width = min(width, len(words))
    digest = xxhash.xxh64_intdigest
    starts = [0, *ends]
    hashes = np.array([digest(line[a : b - 1], SEED) for a, b in zip(starts, ends[width - 1 :])], "<u8")
    majority = _votes(hashes) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def spanning_links(prints: Iterable[int], max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Links that join what pairs within ``max_bits`` bits join, one fewer than the members of each class."""
    rest, links = np.fromiter(prints, np.int64), []
    while len(rest) > 1:
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            at = frontier.pop()
            apart = rest ^ at
            near = (apart.view(np.uint8).reshape(-1, 8) == 0).sum(1) >= 8 - max_bits
            near &= np.bitwise_count(apart.view(np.uint64)) <= max_bits
            if near.any():
                links += [(int(at), int(x)) for x in rest[near]]
                frontier += list(rest[near])
                rest = rest[~near]
    return links


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints (column ``fp``) within ``max_bits`` bits."""
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must leave at least one of eight bytes untouched")
    masks = [sum(0xFF << 8 * p for p in chosen) for chosen in list_positions(8 - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]

    @F.arrow_udf("array<struct<a:long,b:long>>")
    def link(lists: pa.Array) -> pa.Array:
        found = [[{"a": a, "b": b} for a, b in spanning_links(x, max_bits)] for x in lists.to_pylist()]
        return pa.array(found, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    # Fingerprints are small, but their entries are not: enough tasks share them.
    spread = prints.repartition(1 + prints.count() // PRINTS_PER_TASK, "fp")
    index = spread.select(
        "fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in signed])).alias("positions", "shared")
    )
    lists = index.groupBy("positions", "shared").agg(F.count("*").alias("n"))
    # Nearly all lists have one member: only the others are gathered.
    shared = index.join(lists.filter("n > 1").select("positions", "shared"), ["positions", "shared"])
    gathered = shared.groupBy("positions", "shared").agg(F.collect_list("fp").alias("members"))
    return gathered.select(F.explode(link("members")).alias("l")).select("l.a", "l.b").distinct()


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Class of near-duplicates of every row of ``docs`` (columns doc_id and text).

    Returns doc_id, row_key, ``fp`` (the signed fingerprint), ``root`` (a number
    for the class) and ``component_id``: the smallest doc_id of the class, null
    if all are null.  Null and empty texts have fingerprint 0 and are linked
    like any other; repeated rows are returned as often as they come.  Other
    columns of ``docs`` are not read.
    """

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, width) for t in texts.to_pylist()], pa.int64())

    marked = persist(docs.select("doc_id", row_key().alias("row_key"), prints("text").alias("fp")), "simhash")
    distinct = persist(marked.groupBy("fp").agg(F.min("doc_id").alias("first")), "simhash")
    roots = components(fingerprint_links(distinct.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    rooted = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = rooted.select("fp", "root").join(smallest, "root")
    return marked.join(classes, "fp").select("doc_id", "row_key", "fp", "root", "component_id")


def keep_one_per_class(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate class: the one with the smallest doc_id."""
    found = near_duplicates(docs, width, max_bits)
    # Struct order puts null ids last.
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("row_key"))
    return keep_rows(docs, found.groupBy("root").agg(F.min(order)["row_key"].alias("row_key")))
