"""Valuation at the latest candle up to the transaction's hour."""

from cambio import jobs
from cambio.plans import valuation
from tests.helpers import D, multiset, ts

TXN = ", ".join(f"{c} string" for c in valuation.TXN_COLUMNS[:5]) + ", created_at timestamp, source_amount decimal(38,10), destination_amount decimal(38,10)"
RATE = "hour_start timestamp, base_currency string, effective_usdt_rate decimal(38,10)"


def test_missing_hours_take_the_latest_rate(spark):
    rates = [
        (ts("01-01 10:00"), "BTC", D(100)),
        (ts("01-01 11:00"), "BTC", None),
        (ts("01-01 13:00"), "BTC", D(300)),
        (ts("01-01 13:00"), "BTC", D(400)),
    ]
    txns = [
        ("early", "u", "completed", "BTC", "USDT", ts("01-01 09:59"), D(1), D(7)),
        ("exact", "u", "completed", "BTC", "VND", ts("01-01 10:30"), D(1), D(7)),
        ("gap", "u", "completed", "VND", "BTC", ts("01-01 12:30"), D(1), D(2)),
        ("twice", "u", "completed", "BTC", None, ts("01-02 00:00"), D(1), None),
    ]
    valued = valuation.value_as_of(spark.createDataFrame(txns, TXN), spark.createDataFrame(rates, RATE))
    columns = ["txn_id", "source_rate_hour", "destination_rate_hour", "usd_exact_hour", "usd_as_of"]
    assert multiset(valued, columns) == {
        ("early", None, None, D(7), D(7)): 1,
        ("exact", ts("01-01 10:00"), None, D(100), D(100)): 1,
        ("gap", None, ts("01-01 10:00"), None, D(200)): 1,
        ("twice", ts("01-01 13:00"), None, None, D(300)): 1,
        ("twice", ts("01-01 13:00"), None, None, D(400)): 1,
    }
    assert multiset(valuation.missing_hours_cost(valued)) == {(D(107), D(1007), D(900)): 1}


def test_exact_hours_equal_the_plain_valuation(spark, odd_tables):
    columns = ["txn_id", "created_at", "source_amount"]
    as_of = jobs.rate_lookup_as_of(spark, odd_tables).filter("usd_exact_hour = usd_as_of")
    plain = jobs.value_transactions_close(spark, odd_tables)
    wanted = set(multiset(plain, [*columns, "usd_value_estimated"]))
    assert set(multiset(as_of, [*columns, "usd_exact_hour"])) <= wanted
