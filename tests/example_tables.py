"""The worked example: two user extracts, a few candles and nine transactions.

All rows are made up for the tests.  Times are UTC in 2025.
"""

from __future__ import annotations

from decimal import Decimal

from cambio.schemas import CANDLE_PAGES, EXCHANGE_TXNS, PAIR_LISTINGS, RATE_CANDLES, USER_EXTRACTS
from tests.helpers import ts

LOAD1 = ts("03-01 02:00:00")
LOAD2 = ts("04-02 02:00:00")

USERS = [
    # load_at, user_id, kyc_level, created_at, updated_at
    (LOAD1, "u1", 1, ts("01-01"), ts("01-10")),
    (LOAD1, "u2", 2, ts("01-05"), ts("02-01")),
    (LOAD1, "u3", 3, ts("01-07"), ts("01-07")),
    (LOAD1, "u4", 4, ts("01-09"), ts("01-09")),
    (LOAD2, "u1", 2, ts("01-01"), ts("03-15 10:30:00")),
    (LOAD2, "u2", 2, ts("01-05"), ts("03-20")),
    (LOAD2, "u4", 1, ts("01-09"), ts("01-09")),
    (LOAD2, "u5", 1, ts("03-25"), ts("03-25")),
]


def _candle(hour: str, base: str, quote: str, close):
    t = ts(f"03-15 {hour}:00:00")
    c = None if close is None else Decimal(str(close))
    one = Decimal(1)
    return (t, one, one, one, c, one, t, one, 1, one, one, 0, base + quote, base, quote)


CANDLES = [
    _candle("10", "BTC", "USDT", 50000),
    _candle("10", "ADA", "USDT", "0.8"),
    _candle("10", "USDT", "USDT", 1),
    _candle("10", "ETH", "BTC", "0.05"),
    _candle("11", "ADA", "USDT", None),
    _candle("12", "ADA", "USDT", 0),
]


def _txn(txn_id, user, status, src, dst, when, amount, dest_amount):
    return (txn_id, user, status, src, dst, ts(when), Decimal(str(amount)), Decimal(str(dest_amount)))


TXNS = [
    _txn("t1", "u1", "completed", "BTC", "USDT", "03-15 10:29:59", 2, 99000),
    _txn("t2", "u1", "completed", "VND", "ADA", "03-15 10:30:00", 2000000, 100),
    _txn("t3", "u2", " completed ", "USDT", "VND", "03-15 10:45:00", 50, 1250000),
    _txn("t4", "u2", "completed", "VND", "USDT", "04-01 09:00:00", 750000, 30),
    _txn("t5", "u2", "completed", "ETH", "NGN", "03-15 10:50:00", 1, 3000000),
    _txn("t6", "u1", "failed", "ADA", "VND", "03-15 11:05:00", 10, 200000),
    _txn("t7", "u2", "completed", "USDT", "VND", "01-20 08:00:00", 5, 125000),
    _txn("t8", "u3", "completed", "USDT", "NGN", "04-05 08:00:00", 7, 10500),
    _txn("t9", "u9", "completed", "ADA", "VND", "03-15 12:10:00", 4, 80000),
]


def write_tables(spark, folder: str, users=USERS, txns=TXNS, candles=CANDLES, pages=(), listings=()) -> str:
    """Write the five raw tables as Parquet files into ``folder``."""
    for name, schema, data in [
        ("user_extracts", USER_EXTRACTS, users),
        ("exchange_txns", EXCHANGE_TXNS, txns),
        ("rate_candles", RATE_CANDLES, candles),
        ("candle_pages", CANDLE_PAGES, list(pages)),
        ("pair_listings", PAIR_LISTINGS, list(listings)),
    ]:
        spark.createDataFrame(list(data), schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}_dir")
        _single_file(f"{folder}/{name}_dir", f"{folder}/{name}.parquet")
    return folder


def _single_file(src_dir: str, target: str) -> None:
    import glob
    import shutil

    part = sorted(glob.glob(f"{src_dir}/part-*.parquet"))[0]
    shutil.copyfile(part, target)
