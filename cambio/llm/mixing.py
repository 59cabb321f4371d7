"""Mix sources to target weights by systematic sampling.

Every source gets a target number of words from its weight.  A document is
expected ``target / source size`` times in the mix.  Along each source, ordered
by document size, these expectations are summed up from one random offset, and a
document is emitted once for every whole number that the running sum passes.  So
a source holds nearly its target, and no document comes more often than its
expectation rounded up.

All steps are DataFrame expressions.  The running sum of a large source is not
made in one task: rows are dealt to bounded groups, and each group starts where
the ones before it end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cambio.llm.common import WORD, free_name, persist, row_key

#: Share of all words that the mix takes, and how often a source may be repeated.
SHARE, REPEATS = 1.5, 2.0
#: Weights dealt to the sources in order, again and again.
CYCLE = (5, 2, 1)
ROWS_PER_GROUP = 50_000


def _present(source: str = "source") -> Column:
    """``source`` as a join key that is never null."""
    return F.coalesce(F.concat(F.lit(":"), F.col(source).cast("string")), F.lit("-"))


def cycled_weights(sources: DataFrame, cycle: tuple[int, ...] = CYCLE) -> DataFrame:
    """(source, weight): the weights of ``cycle`` in turn over the distinct sources by code point, null last.

    The order is global, so this one-row-per-source table passes one task.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source").distinct().withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in cycle]), (place % len(cycle) + 1).cast("int"))
    )


def share_out(sources: DataFrame, share: float = SHARE, repeats: float = REPEATS) -> DataFrame:
    """Add ``target`` to the sources (one row each, with source_size and weight).

    ``share`` of all words is dealt out by weight.  No target exceeds
    ``repeats`` times its source's size; what is above goes to the others by
    weight.  Taken by rising size per weight, the sources at their limit come
    first, so one pass finds the level at which the others share the rest.
    """
    limit = F.col("source_size") * F.lit(float(repeats))
    order = Window.orderBy(limit / F.col("weight"), _present())
    before = F.coalesce(F.sum("_limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (
        sources.withColumn("_limit", limit)
        .withColumn("_budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("_level", (F.col("_budget") - before) / after)
        .withColumn("_at", F.row_number().over(order))
        .withColumn("_open", F.col("_limit") > F.col("_level") * F.col("weight"))
    )
    first_open = F.min(F.when(F.col("_open"), F.struct("_at", "_level"))).over(everything)["_level"]
    return level.withColumn(
        "target", F.when(F.col("_open"), first_open * F.col("weight")).otherwise(F.col("_limit"))
    ).select(*sources.columns, "target")


def copies(
    docs: DataFrame,
    weights: DataFrame | None = None,
    share: float = SHARE,
    repeats: float = REPEATS,
    seed: int = 42,
) -> DataFrame:
    """How often the mix takes each row of ``docs`` (columns doc_id, text, source).

    ``weights`` has (source, weight) with positive weights; sources it lacks are
    left out of the mix; by default ``cycled_weights``.  Returns doc_id,
    row_key, source, size (words; null texts have none), source_size, target,
    copies and taken (words).  The same rows and seed give the same mix.
    Sources without words have target 0 and are not taken.
    """
    sized = persist(
        docs.select("doc_id", row_key().alias("row_key"), "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "mixing",
    )
    parts = 1 + sized.count() // ROWS_PER_GROUP
    dealt = sized.withColumn("_source", _present()).withColumn(
        # Within a factor of 2^(1/8) in size, then by chance.
        "_group", F.floor(F.log2(F.col("size") + 1) * 8) * parts + F.pmod(F.xxhash64("row_key"), F.lit(parts))
    )
    groups = dealt.groupBy("_source", "_group").agg(F.first("source").alias("source"), F.count("*").alias("_rows"), F.sum("size").alias("_size"))
    totals = groups.groupBy("_source").agg(F.first("source").alias("source"), F.sum("_size").alias("source_size"))
    weights = cycled_weights(totals) if weights is None else weights
    weighted = totals.join(weights.select(_present().alias("_source"), "weight"), "_source")
    targets = share_out(weighted, share, repeats).select("_source", "source_size", "target")
    earlier = Window.partitionBy("_source").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        groups.withColumn("_start", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
        .select("_source", "_group", "_start")
        .join(targets, "_source")
        .withColumn("_each", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
        .withColumn("_offset", F.pmod(F.xxhash64(F.lit(seed), "_source"), F.lit(1 << 32)) / F.lit(float(1 << 32)))
    )
    place = F.col("_start") + F.row_number().over(Window.partitionBy("_source", "_group").orderBy("size", "row_key"))
    passed = lambda at: F.floor(at * F.col("_each") + F.col("_offset"))
    return (
        dealt.join(starts, ["_source", "_group"])
        .withColumn("_place", place)
        .withColumn("copies", passed(F.col("_place")) - passed(F.col("_place") - 1))
        .select("doc_id", "row_key", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def mix(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every row as often as ``copies`` says, columns unchanged."""
    key, times = free_name(docs, "row_key"), free_name(docs, "copies")
    chosen = copies(docs, **options).groupBy("row_key").agg(F.sum("copies").cast("int").alias(times)).filter(F.col(times) > 0)
    return (
        docs.withColumn(key, row_key())
        .dropDuplicates([key])
        .join(chosen.withColumnRenamed("row_key", key), key)
        .withColumn(times, F.explode(F.array_repeat(F.lit(1), F.col(times))))
        .select(*docs.columns)
    )
