"""Samples small enough for the driver, whatever the size and layout of the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, size: int, by: Sequence[str]) -> DataFrame:
    """Up to ``size`` rows of ``df``, chosen by a hash of the columns ``by``; rows equal in these count once.

    Rows are dealt to ``size`` buckets by hash and each bucket keeps one, so no
    more than ``size`` rows leave the executors, from 4 partitions or from 4,000.
    Of a large table only about four different rows per bucket are looked at.
    """
    chance = F.xxhash64(*by)
    different = df.agg(F.approx_count_distinct(chance)).first()[0]
    some = df.withColumn("_chance", chance).filter(F.pmod("_chance", F.lit(max(1, different // (4 * size)))) == 0)
    kept = some.groupBy(F.pmod(F.hash(*by), F.lit(size)).alias("_bucket")).agg(F.min(F.struct("_chance", *df.columns)).alias("_row"))
    return kept.select(*[F.col("_row")[c].alias(c) for c in df.columns])
