"""Sums over a sliding period of time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _step(day: Column, at: Column, delta: Column, own: bool) -> Column:
    return F.struct(day.alias("day"), at.alias("at"), delta.alias("delta"), F.lit(own).alias("own"))


def sliding_sum(df: DataFrame, key: str, ts: str, value: str, hours: int) -> DataFrame:
    """(key, ts, total): for each instant of a key, the exact sum of its ``value`` within the last ``hours``.

    A value counts from its own instant until, and not at, ``hours`` later: it
    enters there and leaves here, and the total is the running sum of both.  Each
    day is summed by itself, starting from the values that still count at its
    midnight, so a key with very many rows is dealt to as many tasks as it has
    days, and ``df`` is computed and shuffled once.
    """
    start, amount = F.col(ts), F.col(value)
    end = start + F.expr(f"INTERVAL {hours} HOURS")
    first, last = F.to_date(start), F.to_date(end)
    midnights = F.filter(F.sequence(first, last), lambda day: day > first)
    ends = F.array(_step(first, start, amount, True), _step(last, end, -amount, False))
    steps = F.concat(ends, F.transform(midnights, lambda day: _step(day, day.cast("timestamp"), amount, False)))
    steps = df.filter(F.col(key).isNotNull()).select(key, F.explode(steps).alias("step")).select(key, "step.*")
    # The range takes in all that happens at the same instant.
    until_now = Window.partitionBy(key, "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = steps.withColumn("total", F.sum("delta").over(until_now)).filter("own")
    totals = totals.groupBy(key, "day", "at").agg(F.max("total").alias("total"))
    return totals.select(key, F.col("at").alias(ts), F.col("total").cast(df.schema[value].dataType).alias("total"))
