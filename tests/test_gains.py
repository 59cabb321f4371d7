"""Gains by running totals against a plain queue of bought lots."""

import datetime as dt
import random
from collections import defaultdict, deque
from fractions import Fraction

import pytest

from cambio.plans import gains, valuation
from tests.helpers import D, ts

VALUED = ", ".join(f"{c} string" for c in valuation.TXN_COLUMNS[:5]) + (
    ", created_at timestamp, source_amount decimal(38,10), destination_amount decimal(38,10), usd_as_of decimal(38,6)"
)


def queue_gains(rows):
    best = {}
    for *txn, usd in rows:
        if txn[1] is not None and txn[2] == "completed" and usd is not None:
            best[tuple(txn)] = max(usd, best.get(tuple(txn), usd))
    steps = defaultdict(lambda: [Fraction(0)] * 4)
    for (_, user, _, source, destination, at, paid, got), usd in best.items():
        for currency, units, place in ((destination, got, 0), (source, paid, 2)):
            if usd > 0 and currency and currency.upper() not in gains.MONEY and units is not None and units > 0:
                step = steps[user, currency.upper(), at]
                step[place] += Fraction(units)
                step[place + 1] += Fraction(usd)
    lots, out = defaultdict(deque), defaultdict(lambda: [Fraction(0)] * 4)
    for (user, currency, at), (bought, spent, sold, received) in sorted(steps.items(), key=lambda s: s[0][2]):
        queue = lots[user, currency]
        if bought:
            queue.append([bought, spent / bought])
        if sold:
            month, left = out[user, currency, at.replace(day=1, hour=0, minute=0)], sold
            while left and queue:
                used = min(left, queue[0][0])
                month[3] += used * queue[0][1]
                left -= used
                queue[0][0] -= used
                if not queue[0][0]:
                    queue.popleft()
            month[0] += sold
            month[1] += sold - left
            month[2] += received * (sold - left) / sold
    return out


def test_gains_equal_a_queue_of_lots(spark):
    rng = random.Random(4)
    rows = []
    for i in range(1500):
        user = "hot" if i % 3 else rng.choice(["a", "b", None])
        at = ts("01-01") + dt.timedelta(minutes=60 * rng.randrange(24 * 100))
        source, destination = rng.choice([("BTC", "USDT"), ("USDT", "btc"), ("VND", "BTC"), ("ETH", "BTC"), ("BTC", "ETH"), (None, "ETH")])
        amounts = [rng.choice([D("0.0000000001"), D(rng.randrange(-1, 50)), D(rng.randrange(1, 10**6)) / 1000, None]) for _ in range(2)]
        usd = rng.choice([D(rng.randrange(0, 900)), D("0.000001"), D(rng.randrange(1, 10**9)) / 1000])
        rows.append((f"t{i}", user, rng.choice(["completed"] * 5 + ["failed", None]), source, destination, at, *amounts, usd))
    rows += rows[:50] + [(*r[:-1], r[-1] + 1) for r in rows[50:90]]
    found = gains.realised_gains(gains.with_running_totals(gains.coin_steps(spark.createDataFrame(rows, VALUED).repartition(5))))
    assert found.columns == ["user_id", "currency", "month", "units_sold", "units_covered", "proceeds_usd", "cost_usd"]
    got, wanted = found.collect(), queue_gains(rows)
    assert len(got) == len(wanted) > 8
    for r in got:
        sold, covered, proceeds, cost = wanted[r.user_id, r.currency, r.month]
        assert (Fraction(r.units_sold), Fraction(r.units_covered)) == (sold, covered)
        assert (r.proceeds_usd, r.cost_usd) == pytest.approx((float(proceeds), float(cost)), rel=1e-9, abs=1e-9)


def test_no_trades(spark):
    none = gains.coin_steps(spark.createDataFrame([], VALUED))
    assert gains.realised_gains(gains.with_running_totals(none)).count() == 0
