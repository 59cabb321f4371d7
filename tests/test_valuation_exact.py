"""USD valuation against exact decimal arithmetic in plain Python."""

import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal, localcontext

from cambio.plans import staging, valuation
from cambio.schemas import EXCHANGE_TXNS, RATE_CANDLES
from tests.helpers import ts

CURRENCIES = ["BTC", "ETH", "USDT", "VND", "ADA", "btc", " ETH"]


def q(x: Decimal, places: int) -> Decimal:
    with localcontext() as ctx:
        ctx.prec = 200
        return x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def expected_rows(txns, candles, mode):
    """One row per transaction and combination of matching candles of its hour."""
    rates = {}
    for c in candles:
        open_time, close, base, quote = c[0], c[4], c[13], c[14]
        if quote.strip(" ") != "USDT":
            continue
        if mode == "inverse":
            rate = Decimal(1) if close is None or close == 0 else q(Decimal(1) / close, 27)
        else:
            rate = close if close is not None and close > 0 else None
        rates.setdefault((open_time, base.strip(" ")), []).append(rate)
    out = Counter()
    for t in txns:
        txn_id, user, status, src, dst, created, amount, dest_amount = t
        src, dst = (src or "").strip(" ") if src is not None else None, dst.strip(" ") if dst is not None else None
        hour = created.replace(minute=0, second=0, microsecond=0)
        src_rates = rates.get((hour, src), [None]) if src is not None else [None]
        dst_rates = rates.get((hour, dst), [None]) if dst is not None else [None]
        for sr in src_rates:
            for dr in dst_rates:
                if sr is not None:
                    via = None if amount is None else q(amount * sr, 6)
                elif dr is not None:
                    via = None if dest_amount is None else q(dest_amount * dr, 6)
                else:
                    via = None
                direct = amount if src == "USDT" else dest_amount if dst == "USDT" else None
                usd = via if via is not None else (q(direct, 6) if direct is not None else None)
                method = "calculated_via_rate" if via is not None else "direct_usdt" if direct is not None else "unknown"
                out[(txn_id, usd, method)] += 1
    return out


def make_data(seed):
    """Made-up candles and transactions with missing hours, repeated candles,
    null and zero closes, odd currency codes and negative amounts."""
    rnd = random.Random(seed)
    candles = []
    for h in range(6):
        t = ts(f"05-02 {h:02d}:00:00")
        for base in ["BTC", "ETH", "ADA", "USDT"]:
            if rnd.random() < 0.25:
                continue  # missing hour
            close = rnd.choice([None, Decimal(0), Decimal("0.0000000001"), Decimal("1"),
                                Decimal(str(round(rnd.uniform(0.01, 90000), 8)))])
            if base == "USDT":
                close = Decimal(1)
            row = (t, None, None, None, close, None, t, None, None, None, None, 0, base + "USDT",
                   rnd.choice([base, f" {base}"]), rnd.choice(["USDT", " USDT"]))
            candles.append(row)
            if rnd.random() < 0.1:
                candles.append(row)  # repeated candle fans out
        candles.append((t, None, None, None, Decimal("0.05"), None, t, None, None, None, None, 0, "ETHBTC", "ETH", "BTC"))
    txns = []
    for i in range(120):
        amount = rnd.choice([None, Decimal("0"), Decimal("-5.5"), Decimal(str(round(rnd.uniform(0, 1e6), 10)))])
        dest = rnd.choice([None, Decimal(str(round(rnd.uniform(0, 1e4), 10)))])
        created = ts(f"05-02 {rnd.randint(0, 6):02d}:{rnd.randint(0, 59):02d}:{rnd.randint(0, 59):02d}")
        txns.append((f"t{i}", "u1", "completed", rnd.choice(CURRENCIES + [None]), rnd.choice(CURRENCIES + [None]),
                     created, amount, dest))
    return txns, candles


def test_valuation_matches_exact_arithmetic(spark):
    for seed in (3, 4):
        txns, candles = make_data(seed)
        stg_t = staging.clean_transactions(spark.createDataFrame(txns, EXCHANGE_TXNS))
        stg_r = staging.clean_rates(spark.createDataFrame(candles, RATE_CANDLES))
        for mode, rates in (("inverse", valuation.usdt_rates(stg_r)), ("close", valuation.usdt_rates_close(stg_r))):
            for limit in ("10MB", "-1"):  # rates sent to every executor, and the shuffle join of larger ones
                spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
                try:
                    got = Counter(
                        (r.txn_id, r.usd_value_estimated, r.usd_calculation_method)
                        for r in valuation.value_transactions(stg_t, rates).collect()
                    )
                finally:
                    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
                assert got == expected_rows(txns, candles, mode), (seed, mode, limit)
