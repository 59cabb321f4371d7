"""Prices from the exchange's own trades, for transactions that hourly candles leave without a value.

Fiat currencies and unlisted coins have no candles, but users trade them against
USDT every day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cambio.operators.median import lower_median
from cambio.plans.marts import is_completed
from cambio.plans.valuation import QUOTE, TXN_COLUMNS


def daily_own_prices(stg_txns: DataFrame, quote: str = QUOTE) -> DataFrame:
    """(currency, day, price): median price in ``quote`` of each day's completed trades against it.

    A transaction delivered more than once counts once.
    """
    pays, gets = F.col("source_currency") == quote, F.col("destination_currency") == quote
    trades = stg_txns.filter(is_completed() & (pays != gets)).filter("source_amount > 0 and destination_amount > 0")
    source, destination = (F.col(f"{leg}_amount").cast("double") for leg in ("source", "destination"))
    priced = trades.select(*TXN_COLUMNS).distinct().select(
        F.when(pays, F.col("destination_currency")).otherwise(F.col("source_currency")).alias("currency"),
        F.to_date("created_at").alias("day"),
        F.when(pays, source / destination).otherwise(destination / source).alias("price"),
    )
    return lower_median(priced, ["currency", "day"], "price")


def without_value(valued: DataFrame) -> DataFrame:
    """Distinct completed transactions of which no row has a USD value."""
    best = valued.filter(is_completed()).groupBy(*TXN_COLUMNS).agg(F.max("usd_value_estimated").alias("usd"))
    return best.filter("usd is null").drop("usd")


def value_at_own_prices(txns: DataFrame, prices: DataFrame) -> DataFrame:
    """``txns`` valued at the latest price up to their day: of the source currency, else of the destination currency."""
    day = F.to_date("created_at").alias("day")
    asked = txns.select(F.explode(F.array("source_currency", "destination_currency")).alias("currency"), day)
    known = prices.select("currency", "day", F.struct(F.col("day").alias("price_day"), "price").alias("known"))
    # Days are matched once per currency, so the transactions themselves need only an equi-join.
    days = known.unionByName(asked.distinct(), allowMissingColumns=True).groupBy("currency", "day").agg(F.max("known").alias("known"))
    latest = F.last("known", ignorenulls=True).over(Window.partitionBy("currency").orderBy("day"))
    lookup = days.select("currency", "day", latest.alias("known")).filter("known is not null")

    out = txns.select(*TXN_COLUMNS, day)
    legs = []
    for leg in ("source", "destination"):
        out = out.join(lookup.select(F.col("currency").alias(f"{leg}_currency"), "day", F.col("known").alias(leg)), [f"{leg}_currency", "day"], "left")
        usd = F.col(f"{leg}_amount").cast("double") * F.col(f"{leg}.price")
        used = F.struct(F.col(f"{leg}_currency").alias("price_currency"), F.col(f"{leg}.price_day").alias("price_day"), usd.alias("usd_estimated"))
        legs.append(F.when(usd.isNotNull(), used))
    return out.withColumn("used", F.coalesce(*legs)).select(*[c for c in TXN_COLUMNS if c != "status"], "used.*")
