"""USD valuation of transactions from hourly USDT rates.

Two rate modes exist.  ``inverse`` (the default) multiplies amounts by the
reciprocal of the USDT close, which is how the warehouse has always computed
``usd_value_estimated``: 2 BTC at a close of 50,000 is valued at 0.00004.
Missing and zero closes then count as a rate of 1.  ``close`` multiplies by
the close itself, giving true USD values; there a missing or zero close means
no rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cambio.functions.calendar import hour_of
from cambio.functions.money import positive_or_null, reciprocal, to_usd

QUOTE = "USDT"

TXN_COLUMNS = [
    "txn_id",
    "user_id",
    "status",
    "source_currency",
    "destination_currency",
    "created_at",
    "source_amount",
    "destination_amount",
]


def usdt_rates(stg_rates: DataFrame, quote: str = QUOTE) -> DataFrame:
    """int_usdt_rates: reciprocal rates of USDT-quoted candles, defaulting to 1."""
    inverse = reciprocal(F.col("close_rate"))
    return stg_rates.filter(F.col("quote_currency") == quote).select(
        F.col("open_time").alias("hour_start"),
        "base_currency",
        "close_rate",
        inverse.alias("usdt_to_base_rate"),
        F.coalesce(inverse, F.lit(1).cast("decimal(38,27)")).alias("effective_usdt_rate"),
    )


def usdt_rates_close(stg_rates: DataFrame, quote: str = QUOTE) -> DataFrame:
    """USDT prices taken as the close itself; missing or zero closes mean no rate."""
    return stg_rates.filter(F.col("quote_currency") == quote).select(
        F.col("open_time").alias("hour_start"),
        "base_currency",
        "close_rate",
        positive_or_null(F.col("close_rate")).alias("effective_usdt_rate"),
    )


def normalize_rates(stg_rates: DataFrame, quote: str = QUOTE, rate_mode: str = "inverse") -> DataFrame:
    """Hourly USDT rates in the given mode: ``inverse`` (reciprocal of the
    close, the default) or ``close`` (the close itself)."""
    if rate_mode == "inverse":
        return usdt_rates(stg_rates, quote)
    if rate_mode == "close":
        return usdt_rates_close(stg_rates, quote)
    raise ValueError(f"unknown rate_mode {rate_mode!r}")


def attach_rates(stg_txns: DataFrame, rates: DataFrame) -> DataFrame:
    """Each transaction with the rate of its source and destination currency in its own hour.

    Two left equi-joins on (hour, currency); repeated candles multiply rows.
    Rates (currencies x hours) below ``spark.sql.autoBroadcastJoinThreshold`` go
    to every executor, so that transactions are not shuffled; larger ones meet
    them in a shuffle join that adaptive execution splits on hot keys.
    """
    lookup = rates.select(
        F.col("hour_start").alias("_hour"),
        F.col("base_currency").alias("_currency"),
        F.col("effective_usdt_rate").alias("_rate"),
    )
    txns = stg_txns.select(*TXN_COLUMNS).withColumn("_txn_hour", hour_of("created_at"))
    src = lookup.select(
        F.col("_hour").alias("_src_hour"), F.col("_currency").alias("_src_currency"), F.col("_rate").alias("source_to_usdt_rate")
    )
    dst = lookup.select(
        F.col("_hour").alias("_dst_hour"), F.col("_currency").alias("_dst_currency"), F.col("_rate").alias("destination_to_usdt_rate")
    )
    out = txns.join(
        src,
        (F.col("_txn_hour") == F.col("_src_hour")) & (F.col("source_currency") == F.col("_src_currency")),
        "left",
    ).join(
        dst,
        (F.col("_txn_hour") == F.col("_dst_hour")) & (F.col("destination_currency") == F.col("_dst_currency")),
        "left",
    )
    return out.select(*TXN_COLUMNS, "source_to_usdt_rate", "destination_to_usdt_rate")


def _via_rate(src_rate: Column, dst_rate: Column) -> Column:
    """Exact value at the source leg's rate, else at the destination leg's."""
    return F.when(src_rate.isNotNull(), F.col("source_amount") * src_rate).when(
        dst_rate.isNotNull(), F.col("destination_amount") * dst_rate
    )


def _direct(quote: str) -> Column:
    """Amount of the leg that is in ``quote`` itself."""
    return F.when(F.col("source_currency") == quote, F.col("source_amount")).when(
        F.col("destination_currency") == quote, F.col("destination_amount")
    )


def value_with_rates(with_rates: DataFrame, quote: str = QUOTE) -> DataFrame:
    """USD value by preference: source leg at its rate, destination leg at its
    rate, then the amount of a USDT leg; the branch follows the rate, so a
    missing amount is not replaced by the other leg."""
    via_rate = _via_rate(F.col("source_to_usdt_rate"), F.col("destination_to_usdt_rate"))
    direct = _direct(quote)
    method = (
        F.when(via_rate.isNotNull(), "calculated_via_rate")
        .when(direct.isNotNull(), "direct_usdt")
        .otherwise("unknown")
    )
    return with_rates.select(
        *TXN_COLUMNS,
        to_usd(F.coalesce(to_usd(via_rate), direct)).alias("usd_value_estimated"),
        method.alias("usd_calculation_method"),
    )


def value_transactions(stg_txns: DataFrame, rates: DataFrame, quote: str = QUOTE) -> DataFrame:
    """int_transactions_with_usd from staged transactions and a rate table
    (``usdt_rates`` or ``usdt_rates_close``)."""
    return value_with_rates(attach_rates(stg_txns, rates), quote)


def rates_as_of(stg_txns: DataFrame, rates: DataFrame) -> DataFrame:
    """For each currency and hour of a transaction, the rates of the latest hour up to it that has any.

    Hours are matched once per currency and hour, so the transactions themselves
    need only an equi-join.  Repeated candles give repeated rows.
    """
    known = rates.filter("effective_usdt_rate is not null").select(
        F.col("base_currency").alias("currency"), F.col("hour_start").alias("rate_hour"), F.col("effective_usdt_rate").alias("rate")
    )
    asked = stg_txns.select(F.explode(F.array("source_currency", "destination_currency")).alias("currency"), hour_of("created_at").alias("hour"))
    hours = asked.distinct().withColumn("candle", F.lit(None).cast("timestamp"))
    hours = hours.unionByName(known.select("currency", F.col("rate_hour").alias("hour"), F.col("rate_hour").alias("candle")).distinct())
    latest = F.max("candle").over(Window.partitionBy("currency").orderBy("hour"))
    matched = hours.select("currency", "hour", latest.alias("rate_hour"), F.col("candle").isNull().alias("asked")).filter("asked")
    return matched.join(known, ["currency", "rate_hour"]).select("currency", "hour", "rate_hour", "rate")


def value_as_of(stg_txns: DataFrame, rates: DataFrame, quote: str = QUOTE) -> DataFrame:
    """Transactions valued at the latest rate up to their hour (``usd_as_of``),
    beside the value with rates of that very hour only (``usd_exact_hour``)."""
    lookup = rates_as_of(stg_txns, rates)
    out = stg_txns.select(*TXN_COLUMNS, hour_of("created_at").alias("hour"))
    for leg in ("source", "destination"):
        found = lookup.select(
            F.col("currency").alias(f"{leg}_currency"), "hour", F.col("rate_hour").alias(f"{leg}_rate_hour"), F.col("rate").alias(f"{leg}_rate")
        )
        out = out.join(found, [f"{leg}_currency", "hour"], "left")
    exact = [F.when(F.col(f"{leg}_rate_hour") == F.col("hour"), F.col(f"{leg}_rate")) for leg in ("source", "destination")]
    usd = lambda src, dst: to_usd(F.coalesce(to_usd(_via_rate(src, dst)), _direct(quote)))
    return out.select(
        *TXN_COLUMNS,
        "source_rate_hour",
        "destination_rate_hour",
        usd(*exact).alias("usd_exact_hour"),
        usd(F.col("source_rate"), F.col("destination_rate")).alias("usd_as_of"),
    )


def missing_hours_cost(valued: DataFrame) -> DataFrame:
    """Totals of both values of ``value_as_of`` and their difference."""
    totals = valued.agg(F.sum("usd_exact_hour").alias("usd_exact_hour"), F.sum("usd_as_of").alias("usd_as_of"))
    return totals.withColumn("difference", F.col("usd_as_of") - F.col("usd_exact_hour"))
