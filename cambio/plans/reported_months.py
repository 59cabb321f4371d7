"""How far monthly volumes have moved since they were first reported.

Change files replace earlier transactions and candles.  Every row is kept with
the period in which it was the valid one, so the state at any earlier report is a
filter, and all months are compared in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cambio.functions.money import USD_TYPE
from cambio.functions.text import strip_spaces
from cambio.plans import staging, valuation
from cambio.plans.marts import is_completed


def versions(base: DataFrame, changes: DataFrame, key: dict[str, Column], time: str) -> DataFrame:
    """All rows of ``base`` and ``changes``, with ``seen_from`` and ``seen_until`` (null if still valid).

    A row of ``base`` is seen once ``time`` is past, a change from its delivery
    on.  The next delivery for its ``key`` ends either.
    """
    changes = changes.withColumns(key)
    deliveries = changes.select(*key, "delivered_at").distinct()
    following = F.lead("delivered_at").over(Window.partitionBy(*key).orderBy("delivered_at"))
    changed = changes.join(deliveries.withColumn("seen_until", following), [*key, "delivered_at"]).withColumn("seen_from", F.col("delivered_at"))
    first = deliveries.groupBy(*key).agg(F.min("delivered_at").alias("seen_until"))
    arrived = base.withColumns(key).join(first, list(key), "left").withColumn("seen_from", F.col(time) + F.expr("INTERVAL '0.000001' SECOND"))
    columns = [*base.columns, "seen_from", "seen_until"]
    return arrived.select(*columns).unionByName(changed.select(*columns))


def seen_at(instant: Column) -> Column:
    return (F.col("seen_from") <= instant) & (F.col("seen_until").isNull() | (F.col("seen_until") > instant))


def with_reports(rows: DataFrame, time: str, loads: DataFrame) -> DataFrame:
    """``rows`` of months that ended by the last of ``loads`` (load_at), with ``reported_at``, and whether
    they were valid then (``at_report``) and are valid at the last load (``now``)."""
    month = F.date_trunc("month", time)
    ends = rows.select(month.alias("month")).distinct().withColumn("at", F.col("month") + F.expr("INTERVAL 1 MONTH"))
    # Months and loads are few: each month takes the next load at or after its end.
    points = ends.unionByName(loads.select(F.col("load_at").alias("at"), F.col("load_at").alias("reported_at")).distinct(), allowMissingColumns=True)
    points = points.withColumn("reported_at", F.min("reported_at").over(Window.orderBy("at").rangeBetween(0, Window.unboundedFollowing)))
    points = points.withColumn("last", F.max("reported_at").over(Window.partitionBy()))
    reports = points.filter("month is not null and reported_at is not null").drop("at")
    # Sent to every task: dealt out by month, all rows of a month would meet in one.
    found = rows.withColumn("month", month).join(F.broadcast(reports), "month")
    return found.withColumn("at_report", seen_at(F.col("reported_at"))).withColumn("now", seen_at(F.col("last"))).filter("at_report or now")


def transaction_versions(txns: DataFrame, changes: DataFrame) -> DataFrame:
    return versions(txns, changes, {"_id": strip_spaces("txn_id")}, "created_at")


def candle_versions(candles: DataFrame, changes: DataFrame) -> DataFrame:
    return versions(candles, changes, {"_symbol": strip_spaces("symbol"), "_hour": F.col("open_time")}, "close_time")


def monthly_restatement(txns: DataFrame, candles: DataFrame) -> DataFrame:
    """Completed USD volume of each month as first reported and now, and how much of the difference is due to transactions and to rates.

    Both inputs come from ``with_reports``, and are read more than once.  A
    transaction's deliveries at one time count once, with the greatest value.
    """

    def volume(name: str, txns_as: str, rates_as: str) -> DataFrame:
        rates = valuation.usdt_rates_close(staging.clean_rates(candles.filter(rates_as)))
        valued = valuation.value_transactions(staging.clean_transactions(txns.filter(txns_as)), rates).filter(is_completed())
        once = valued.groupBy("txn_id", "created_at").agg(F.max("usd_value_estimated").alias("usd"))
        return once.groupBy(F.date_trunc("month", "created_at").alias("month")).agg(F.coalesce(F.sum("usd"), F.lit(0)).cast(USD_TYPE).alias(name))

    months = txns.select("month", "reported_at").distinct()
    first, moved, now = volume("first", "at_report", "at_report"), volume("moved", "now", "at_report"), volume("usd_now", "now", "now")
    sums = first.join(moved, "month", "full").join(now, "month", "full").na.fill(0)
    return months.join(sums, "month").select(
        "month",
        "reported_at",
        F.col("first").alias("usd_reported"),
        (F.col("moved") - F.col("first")).cast(USD_TYPE).alias("usd_from_transactions"),
        (F.col("usd_now") - F.col("moved")).cast(USD_TYPE).alias("usd_from_rates"),
        "usd_now",
    )
