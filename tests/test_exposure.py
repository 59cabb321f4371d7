"""Sliding sums against a plain loop, with one account that holds most rows."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from cambio.operators.sliding import sliding_sum
from cambio.plans import marts
from tests.helpers import ts

HISTORY = "user_id string, kyc_level int, valid_from timestamp, valid_to timestamp, kyc_version int"
VALUED = "user_id string, txn_id string, status string, created_at timestamp, usd_value_estimated decimal(38,6)"
DAY = dt.timedelta(hours=24)


def slow_peaks(rows, history):
    values = defaultdict(dict)
    for user, txn, status, at, usd in rows:
        if status == "completed" and user is not None and usd is not None:
            values[user][txn, at] = max(usd, values[user].get((txn, at), usd))
    peaks = set()
    for user, found in values.items():
        best = None
        for _, t in sorted(found, key=lambda k: k[1]):
            total = sum(usd for (_, at), usd in found.items() if t - DAY < at <= t)
            if best is None or total > best[0]:
                best = (total, t)
        level = [lv for u, lv, start, end, _ in history if u == user and start <= best[1] < end]
        peaks.add((user, *best, level[0] if level else None))
    return peaks


def test_peak_equals_a_plain_loop(spark):
    rng = random.Random(8)
    start = ts("03-01")
    rows = []
    for i in range(900):
        user = "hot" if i % 3 else rng.choice(["a", "b", "c", None])
        at = start + dt.timedelta(minutes=30 * rng.randrange(48 * 12))
        usd = rng.choice([None, Decimal(rng.randrange(-5, 500)), Decimal("0.000001")])
        rows.append((user, f"t{rng.randrange(700)}", rng.choice(["completed", "completed", "failed", None]), at, usd))
    rows += rows[:40] + [("edge", "x", "completed", start, Decimal(5)), ("edge", "y", "completed", start + DAY, Decimal(5)), ("edge", "z", "completed", start + DAY * 1.5, Decimal(-5))]
    history = [(u, lv, start + n * 5 * DAY, start + (n + 1) * 5 * DAY, n + 1) for u in ("hot", "a", "edge") for n, lv in enumerate([1, 3])]
    found = marts.peak_daily_exposure(spark.createDataFrame(rows, VALUED).repartition(5), spark.createDataFrame(history, HISTORY))
    assert found.columns == ["user_id", "peak_usd", "peak_at", "kyc_level"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len({r[0] for r in got})
    assert set(got) == slow_peaks(rows, history)


def test_periods_shorter_and_longer_than_a_day(spark):
    rng = random.Random(4)
    rows = [(rng.choice("ab"), ts("03-01") + dt.timedelta(hours=rng.randrange(24 * 9)), Decimal(rng.randrange(-3, 90))) for _ in range(120)]
    df = spark.createDataFrame(rows, "k string, at timestamp, v decimal(38,6)")
    for hours in (5, 24, 61):
        since = dt.timedelta(hours=hours)
        slow = {(k, t, sum(v for x, at, v in rows if x == k and t - since < at <= t)) for k, t, _ in rows}
        got = [tuple(r) for r in sliding_sum(df, "k", "at", "v", hours).collect()]
        assert set(got) == slow and len(got) == len(slow)


def test_transactions_are_read_once(spark, tmp_path):
    spark.createDataFrame([("a", "x", "completed", ts("03-01"), Decimal(5))], VALUED).write.parquet(f"{tmp_path}/valued")
    history = spark.createDataFrame([("a", 1, ts("01-01"), ts("06-01"), 1)], HISTORY)
    plan = marts.peak_daily_exposure(spark.read.parquet(f"{tmp_path}/valued"), history)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
