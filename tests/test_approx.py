"""Approximate aggregates stay within their stated error of the exact values."""

import bisect
import math

from pyspark.sql import functions as F

from cambio import jobs
from cambio.plans import marts


def test_monthly_active_users_within_five_percent(spark, mid_tables):
    wh = jobs.Warehouse(spark, mid_tables)
    approx = {r.month: r.approx_active_users for r in marts.approx_monthly_active_users(wh.fact).collect()}
    exact = {r.month: r.active_users for r in marts.monthly_volume(wh.fact).collect()}
    assert approx.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n


def test_daily_quantiles_within_rank_error(spark, mid_tables):
    wh = jobs.Warehouse(spark, mid_tables)
    got = {
        (r.transaction_date, r.source_currency, r.destination_currency): (r.n, r.median_usd, r.p95_usd)
        for r in marts.approx_daily_usd_quantiles(wh.fact).collect()
    }
    values = {}
    done = wh.fact.filter((F.col("status") == "completed") & F.col("usd_value_estimated").isNotNull())
    for r in done.select("transaction_date", "source_currency", "destination_currency", "usd_value_estimated").collect():
        values.setdefault((r[0], r[1], r[2]), []).append(float(r[3]))
    assert got.keys() == values.keys()
    for key, vs in values.items():
        vs.sort()
        n, median, p95 = got[key]
        assert n == len(vs)
        for q, v in ((0.5, median), (0.95, p95)):
            exact_rank = max(1, math.ceil(q * n))
            exact = vs[exact_rank - 1]
            lo, hi = bisect.bisect_left(vs, v) + 1, bisect.bisect_right(vs, v)
            rank_ok = lo - max(1, 0.01 * n) <= exact_rank <= hi + max(1, 0.01 * n)
            assert rank_ok or abs(v - exact) <= 0.01 * abs(exact), (key, q)
