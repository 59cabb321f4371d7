"""Declared schemas of the raw tables.

Raw tables are always read with these schemas so that a producer changing a
column type fails the read instead of silently changing downstream results.
"""

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AMOUNT = DecimalType(38, 10)


def _fields(*spec):
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


USER_EXTRACTS = _fields(
    ("load_at", TimestampType()),
    ("user_id", StringType()),
    ("kyc_level", IntegerType()),
    ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
)

EXCHANGE_TXNS = _fields(
    ("txn_id", StringType()),
    ("user_id", StringType()),
    ("status", StringType()),
    ("source_currency", StringType()),
    ("destination_currency", StringType()),
    ("created_at", TimestampType()),
    ("source_amount", AMOUNT),
    ("destination_amount", AMOUNT),
)

RATE_CANDLES = _fields(
    ("open_time", TimestampType()),
    ("open", AMOUNT),
    ("high", AMOUNT),
    ("low", AMOUNT),
    ("close", AMOUNT),
    ("volume", AMOUNT),
    ("close_time", TimestampType()),
    ("quote_asset_volume", AMOUNT),
    ("number_of_trades", IntegerType()),
    ("taker_buy_base_asset_volume", AMOUNT),
    ("taker_buy_quote_asset_volume", AMOUNT),
    ("ignore", IntegerType()),
    ("symbol", StringType()),
    ("base_currency", StringType()),
    ("quote_currency", StringType()),
)

CANDLE_PAGES = _fields(
    ("symbol", StringType()),
    ("base_currency", StringType()),
    ("page_no", IntegerType()),
    ("fetched_at", TimestampType()),
    ("body", StringType()),
)

PAIR_LISTINGS = _fields(
    ("fetched_at", TimestampType()),
    ("body", StringType()),
)

#: Late and corrected rows, each a whole row as it should be from its delivery on.
TXN_CHANGES = StructType([StructField("delivered_at", TimestampType(), True), *EXCHANGE_TXNS.fields])
CANDLE_CHANGES = StructType([StructField("delivered_at", TimestampType(), True), *RATE_CANDLES.fields])

RAW_TABLES = {
    "user_extracts": USER_EXTRACTS,
    "exchange_txns": EXCHANGE_TXNS,
    "rate_candles": RATE_CANDLES,
    "candle_pages": CANDLE_PAGES,
    "pair_listings": PAIR_LISTINGS,
    "txn_changes": TXN_CHANGES,
    "candle_changes": CANDLE_CHANGES,
}

CANDLE_COLUMNS = [f.name for f in RATE_CANDLES.fields]
