"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bins for each power of ten that the values span.
BINS = 10_000


def lower_median(df: DataFrame, keys: Sequence[str], value: str, bins: int = BINS) -> DataFrame:
    """(``keys``, ``value``): the smallest value of each group with at least half of the group's values at or below it.

    Values must be above zero.  Equal values are counted before they move.  The
    counts of logarithmic bins tell which bin the median is in, and only the
    values of that bin are put in order, so no task holds a whole group.
    """
    keys = list(keys)
    counted = df.groupBy(*keys, value).agg(F.count("*").alias("_n")).withColumn("_bin", F.floor(F.log10(value) * bins))
    by_bin = counted.groupBy(*keys, "_bin").agg(F.sum("_n").alias("_of_bin"))
    upto = F.sum("_of_bin").over(Window.partitionBy(*keys).orderBy("_bin"))
    placed = by_bin.withColumn("_below", upto - F.col("_of_bin")).withColumn("_all", F.sum("_of_bin").over(Window.partitionBy(*keys)))
    middle = placed.filter("2 * _below < _all and 2 * (_below + _of_bin) >= _all").select(*keys, "_bin", "_below", "_all")
    ordered = Window.partitionBy(*keys).orderBy(value)
    inside = counted.join(middle, [*keys, "_bin"]).withColumn("_upto", F.col("_below") + F.sum("_n").over(ordered))
    return inside.filter("2 * _upto >= _all").groupBy(*keys).agg(F.min(value).alias(value))
