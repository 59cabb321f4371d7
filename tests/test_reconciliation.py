"""Loaded rates against landed pages, one case per outcome."""

from decimal import Decimal

from cambio import jobs
from cambio.plans import rates
from tests.helpers import ts

LOADED = "symbol string, quote_currency string, open_time timestamp, close decimal(38,10)"
LANDED = "symbol string, open_time timestamp, close decimal(38,10)"


def test_one_row_per_disagreement(spark):
    h = [ts(f"03-01 {i:02d}:00:00") for i in range(8)]
    one, two = Decimal(1), Decimal(2)
    loaded = [
        ("BTCUSDT ", "USDT", h[0], one),  # agrees, though padded
        ("BTCUSDT", " USDT", h[1], one),  # one of two candles agrees
        ("BTCUSDT", "USDT", h[1], two),
        ("BTCUSDT", "USDT", h[2], two),  # repeated, and neither agrees
        ("BTCUSDT", "USDT", h[2], two),
        ("BTCUSDT", "USDT", h[3], None),  # null equals null
        ("BTCUSDT", "USDT", h[4], None),  # never landed
        ("BTCUSDT", "USDT", h[6], None),
        ("ETHBTC", "BTC", h[0], one),
        ("USDTUSDT", "USDT", h[0], one),
    ]
    landed = [("BTCUSDT", h[0], one), ("BTCUSDT", h[1], one), ("BTCUSDT", h[2], one), ("BTCUSDT", h[3], None), ("BTCUSDT", h[5], None), ("BTCUSDT", h[6], one), ("BTCUSDT", None, one)]
    candles, pages = spark.createDataFrame(loaded, LOADED), spark.createDataFrame(landed, LANDED)
    found = rates.rate_reconciliation(candles, pages)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[1]) == [
        ("BTCUSDT", h[2], "close_differs", one, 2),
        ("BTCUSDT", h[4], "not_landed", None, 1),
        ("BTCUSDT", h[5], "not_loaded", None, 0),
        ("BTCUSDT", h[6], "close_differs", one, 1),
    ]
    equal = candles.select("symbol", "open_time", "close").limit(1)
    assert rates.rate_reconciliation(candles.limit(1), equal.selectExpr("trim(symbol) symbol", "open_time", "close")).count() == 0


def test_landed_payloads_value_both_legs(spark, small_tables):
    built = jobs.value_from_landed_payloads(spark, small_tables)
    loaded = jobs.value_transactions(spark, small_tables)
    assert built.columns == loaded.columns and built.count() >= spark.read.parquet(f"{small_tables}/exchange_txns.parquet").count()
    rated = built.filter("usd_calculation_method = 'calculated_via_rate'")
    # A coin that is only sold has a rate as well.
    assert rated.filter("source_currency = 'BTC' and destination_currency = 'VND'").count() > 0
