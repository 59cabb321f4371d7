"""Rate acquisition from landed payloads (made-up API responses)."""

import datetime as dt
import json
from decimal import Decimal

from cambio.plans import rates
from cambio.schemas import CANDLE_PAGES, EXCHANGE_TXNS, PAIR_LISTINGS
from tests.helpers import ts

T0 = int(dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
H = 3_600_000


def candle(k, close="100.00000000"):
    o = T0 + k * H
    return [o, "1.0", "2.0", "0.5", close, "10.5", o + H - 1, "1000.1", 42, "5.0", "500.0", "0"]


def listing(entries):
    return json.dumps({"timezone": "UTC", "symbols": [dict(symbol=s, status=st, baseAsset=b, quoteAsset=q) for s, st, b, q in entries]})


def test_tradable_pairs_latest_listing_and_last_entry(spark):
    # Made-up listing responses: an error object and a body that is not JSON among them.
    rows = [
        (ts("03-01"), listing([("AAAUSDT", "TRADING", "AAA", "USDT")])),
        (ts("03-03"), '{"code": -1, "msg": "rate limited"}'),
        (ts("03-02"), listing([
            ("BBBUSDT", "TRADING", "BBB", "USDT"),
            ("BBB2USDT", "TRADING", "BBB", "USDT"),
            ("CCCBTC", "TRADING", "CCC", "BTC"),
            ("DDDUSDT", "HALT", "DDD", "USDT"),
        ])),
        (ts("03-04"), "not json"),
    ]
    pairs = rates.tradable_pairs(spark.createDataFrame(rows, PAIR_LISTINGS))
    assert sorted(tuple(r) for r in pairs.collect()) == [("BBB", "BBB2USDT")]


def test_decode_and_stitch(spark):
    # Made-up candle pages, including deliberately broken bodies and prices.
    p0 = [candle(0), candle(1, ""), candle(2, "NaN")]
    p1 = [candle(2, "1.2.3"), candle(3, "-")]
    p1_revised = [candle(2, "7.00000000"), candle(3, "-")]
    rows = [
        ("XUSDT", "X", 0, ts("03-10 00:00:00"), json.dumps(p0)),
        ("XUSDT", "X", 1, ts("03-10 00:00:01"), json.dumps(p1)),
        ("XUSDT", "X", 1, ts("03-10 00:05:00"), json.dumps(p1_revised)),
        ("XUSDT", "X", 1, ts("03-10 00:05:00"), json.dumps(p1_revised)),
        ("XUSDT", "X", 2, ts("03-10 00:00:02"), "[]"),
        ("YUSDT", "Y", 0, ts("03-10 00:00:03"), '{"code": -1121, "msg": "Invalid symbol."}'),
        ("YUSDT", "Y", 1, ts("03-10 00:00:04"), "[[1, 2"),
    ]
    pages = spark.createDataFrame(rows, CANDLE_PAGES)
    decoded = rates.decode_candles(pages)
    assert decoded.count() == 3 + 2 + 2 + 2
    first = decoded.filter("page_no = 0").orderBy("open_time").collect()
    assert first[0].close == Decimal("100") and first[0].number_of_trades == 42 and first[0].ignore == 0
    assert first[0].open_time == dt.datetime(2025, 3, 1, 0, 0) and first[0].close_time == dt.datetime(2025, 3, 1, 0, 59, 59, 999000)
    assert first[1].close is None and first[2].close is None
    stitched = {r.open_time.hour: r.close for r in rates.stitch_pages(decoded).collect()}
    assert stitched == {0: Decimal("100"), 1: None, 2: Decimal("7"), 3: None}


def test_windows_peg_and_build(spark):
    txns = spark.createDataFrame(
        [
            ("1", "u", "completed", "VND", "XXX", ts("01-01 05:00:00"), Decimal(1), Decimal(1)),
            ("2", "u", "completed", "VND", "USDT", ts("04-10 23:59:59"), Decimal(1), Decimal(1)),
            ("3", "u", "completed", "VND", " XXX", ts("02-01 00:00:00"), Decimal(1), Decimal(1)),
            ("4", "u", "completed", "VND", None, ts("02-01 00:00:00"), Decimal(1), Decimal(1)),
        ],
        EXCHANGE_TXNS,
    )
    start, end = rates.bounds_values(txns)
    assert (start, end) == tuple(ts(d).replace(tzinfo=dt.timezone.utc) for d in ("01-01", "04-11"))
    currencies = rates.transaction_currencies(txns)
    assert sorted(r[0] for r in currencies.collect()) == [" XXX", "USDT", "XXX"]
    listings = spark.createDataFrame([(ts("03-01"), listing([("XXXUSDT", "TRADING", "XXX", "USDT")]))], PAIR_LISTINGS)
    classified = rates.classify_currencies(currencies, rates.tradable_pairs(listings))
    assert sorted(tuple(r) for r in classified.collect()) == [
        (" XXX", None, False), ("USDT", "USDTUSDT", True), ("XXX", "XXXUSDT", True)
    ]
    windows = rates.backfill_windows(classified, start, end).orderBy("window_no").collect()
    days = (end - start).days
    assert len(windows) == -(-days // 30)
    assert windows[0].start_ms == int(start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert windows[-1].end_ms == int(end.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert all(w.end_ms - w.start_ms <= 30 * 86_400_000 for w in windows)
    peg = rates.peg_series(currencies, start, end)
    assert peg.count() == days * 24
    first = peg.orderBy("open_time").first()
    at = start.replace(tzinfo=None)
    assert first.open_time == at and first.close_time == at + dt.timedelta(seconds=3599) and first.close == 1

    capped = rates.backfill_windows(classified, start, start + dt.timedelta(days=3000), max_windows=50)
    assert capped.count() == 50
    assert rates.backfill_windows(classified, start, start + dt.timedelta(days=3000)).count() == 100


def test_missing_hours(spark):
    from cambio.plans import staging, valuation
    from cambio.schemas import RATE_CANDLES

    one = Decimal(1)

    def c(h, close):
        t = ts(f"03-01 {h:02d}:00:00")
        return (t, one, one, one, close, one, t, one, 1, one, one, 0, "ZUSDT", "Z", "USDT")

    candles = spark.createDataFrame([c(0, one), c(1, None), c(2, Decimal(0))], RATE_CANDLES)
    r = valuation.usdt_rates(staging.clean_rates(candles))
    missing = rates.missing_hours(r, ts("03-01"), ts("03-02"))
    assert sorted(x.hour_start.hour for x in missing.collect()) == list(range(3, 24))
