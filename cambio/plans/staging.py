"""Staging layer: typed, trimmed copies of the raw tables with a load stamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cambio.functions.text import strip_spaces
from cambio.plans.incremental import latest_time, load_filter


def _stamp(loaded_at) -> Column:
    if loaded_at is None:
        return F.current_timestamp().alias("loaded_at")
    if isinstance(loaded_at, Column):
        return loaded_at.cast("timestamp").alias("loaded_at")
    return F.lit(loaded_at).cast("timestamp").alias("loaded_at")


def current_extract(extracts: DataFrame, load_col: str = "load_at") -> DataFrame:
    """Rows of the latest load.

    Its time is looked up first, so that the scan can skip all other loads.
    """
    return extracts.filter(load_filter(latest_time(extracts, load_col), load_col))


def clean_users(extract: DataFrame, loaded_at=None) -> DataFrame:
    """stg_users: one row per extract row, id trimmed of spaces, repeats kept."""
    return extract.select(
        strip_spaces("user_id").alias("user_id"),
        F.col("kyc_level").cast("int").alias("kyc_level"),
        F.col("created_at").cast("timestamp").alias("created_at"),
        F.col("updated_at").cast("timestamp").alias("updated_at"),
        _stamp(loaded_at),
    )


def clean_transactions(txns: DataFrame, loaded_at=None) -> DataFrame:
    """stg_transactions: five text columns trimmed of spaces, typed time and amounts."""
    return txns.select(
        strip_spaces("txn_id").alias("txn_id"),
        strip_spaces("user_id").alias("user_id"),
        strip_spaces("status").alias("status"),
        strip_spaces("source_currency").alias("source_currency"),
        strip_spaces("destination_currency").alias("destination_currency"),
        F.col("created_at").cast("timestamp").alias("created_at"),
        F.col("source_amount").cast("decimal(38,10)").alias("source_amount"),
        F.col("destination_amount").cast("decimal(38,10)").alias("destination_amount"),
        _stamp(loaded_at),
    )


def clean_rates(candles: DataFrame, loaded_at=None) -> DataFrame:
    """stg_rates: OHLC renamed to ``*_rate``, pair codes trimmed, unused measures dropped."""
    return candles.select(
        F.col("open_time").cast("timestamp").alias("open_time"),
        F.col("close_time").cast("timestamp").alias("close_time"),
        F.col("open").cast("decimal(38,10)").alias("open_rate"),
        F.col("high").cast("decimal(38,10)").alias("high_rate"),
        F.col("low").cast("decimal(38,10)").alias("low_rate"),
        F.col("close").cast("decimal(38,10)").alias("close_rate"),
        F.col("volume").cast("decimal(38,10)").alias("volume"),
        strip_spaces("symbol").alias("symbol"),
        strip_spaces("base_currency").alias("base_currency"),
        strip_spaces("quote_currency").alias("quote_currency"),
        _stamp(loaded_at),
    )
