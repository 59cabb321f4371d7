"""Medians against sorted lists, and valuation at the exchange's own prices."""

import datetime as dt
import random
from collections import defaultdict

from cambio.operators.median import lower_median
from cambio.plans import own_prices, valuation
from tests.helpers import D, multiset, ts

STAGED = ", ".join(f"{c} string" for c in valuation.TXN_COLUMNS[:5]) + ", created_at timestamp, source_amount decimal(38,10), destination_amount decimal(38,10)"


def test_median_equals_the_middle_of_a_sorted_list(spark):
    rng = random.Random(1)
    groups = defaultdict(list)
    for i in range(4000):
        key = "hot" if i % 2 else rng.choice("abcdefgh")
        groups[key].append(rng.choice([rng.lognormvariate(0, 20), 1 + rng.random() / 10**6, 2.5]))
    groups |= {"one": [7.0], "two": [3.0, 1.0], "even": [1.0, 2.0, 2.0, 9.0]}
    rows = [(k, v) for k, values in groups.items() for v in values]
    for bins in (10_000, 1):
        found = lower_median(spark.createDataFrame(rows, "k string, v double").repartition(6), ["k"], "v", bins)
        assert sorted(map(tuple, found.collect())) == sorted((k, sorted(v)[(len(v) - 1) // 2]) for k, v in groups.items())


def test_latest_own_price_values_a_transaction(spark):
    def trade(name, source, destination, day, paid, got, status="completed"):
        return (name, "u", status, source, destination, ts(day) + dt.timedelta(hours=5), D(paid), D(got))

    trades = [
        trade("1", "VND", "USDT", "01-02", 100, 4),
        trade("1", "VND", "USDT", "01-02", 100, 4),
        trade("2", "USDT", "VND", "01-02", 8, 100),
        trade("3", "USDT", "VND", "01-02", 1, 100, "failed"),
        trade("4", "USDT", "USDT", "01-02", 1, 100),
        trade("5", "USDT", None, "01-02", 1, 100),
        trade("6", "USDT", "KES", "01-03", 0, 100),
        trade("7", "VND", "USDT", "01-05", 10, 1),
        trade("8", "OLDX", "USDT", "01-01", 2, 6),
    ]
    prices = own_prices.daily_own_prices(spark.createDataFrame(trades, STAGED))
    assert multiset(prices) == {("VND", dt.date(2025, 1, 2), 0.04): 1, ("VND", dt.date(2025, 1, 5), 0.1): 1, ("OLDX", dt.date(2025, 1, 1), 3.0): 1}
    asked = [
        trade("early", "VND", "KES", "01-01", 100, 1),
        trade("gap", "VND", "OLDX", "01-04", 100, 1),
        trade("other leg", "VND", "OLDX", "01-04", None, 2),
        trade("same day", None, "VND", "01-05", 100, 50),
    ]
    valued = own_prices.value_at_own_prices(spark.createDataFrame(asked, STAGED), prices)
    assert multiset(valued, ["txn_id", "price_currency", "price_day", "usd_estimated"]) == {
        ("early", None, None, None): 1,
        ("gap", "VND", dt.date(2025, 1, 2), 4.0): 1,
        ("other leg", "OLDX", dt.date(2025, 1, 1), 6.0): 1,
        ("same day", "VND", dt.date(2025, 1, 5), 5.0): 1,
    }


def test_only_transactions_without_any_value_are_taken(spark):
    row = ("x", "u", "completed", "VND", "KES", ts("01-01"), D(1), None)
    valued = [(*row, None), (*row, None), ("y", *row[1:], None), ("y", *row[1:], D(3)), ("z", "u", "failed", *row[3:], None)]
    found = own_prices.without_value(spark.createDataFrame(valued, STAGED + ", usd_value_estimated decimal(38,6)"))
    assert multiset(found) == {row: 1}
