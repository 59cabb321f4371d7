"""End-to-end values of the worked example, in both rate modes."""

from decimal import Decimal

import pytest

from cambio import jobs
from tests.example_tables import LOAD2, write_tables
from tests.helpers import rows


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    folder = write_tables(spark, str(tmp_path_factory.mktemp("example")))
    return folder


def by_id(df, cols):
    return {r[0]: tuple(r[1:]) for r in rows(df, cols)}


def test_snapshot_and_history(spark, example):
    snap = jobs.kyc_snapshot(spark, example)
    assert snap.count() == 7
    per_user = {}
    for user, level, valid_to in rows(snap, ["user_id", "kyc_level", "scd_valid_to"]):
        per_user.setdefault(user, []).append((level, valid_to))
    assert sorted(len(v) for v in per_user.values()) == [1, 1, 1, 2, 2]
    assert per_user["u3"] == [(3, LOAD2)]
    assert per_user["u4"] == [(4, None)]
    hist = jobs.kyc_history(spark, example)
    current = {r[0] for r in rows(hist.filter("is_current"), ["user_id"])}
    assert current == {"u1", "u2", "u3", "u4", "u5"}
    closed = jobs.kyc_history_close_deleted(spark, example)
    assert {r[0] for r in rows(closed.filter("is_current"), ["user_id"])} == {"u1", "u2", "u4", "u5"}


def test_incremental_snapshot_equals_rebuild(spark, example):
    from cambio.plans.history import kyc_snapshot

    wh = jobs.Warehouse(spark, example)
    inc = jobs.kyc_snapshot(spark, example)
    assert sorted(rows(inc)) == sorted(rows(kyc_snapshot(wh.raw("user_extracts"))))


EXPECTED = {
    # txn: (usd default, method default, usd close mode)
    "t1": (Decimal("0.000040"), "calculated_via_rate", Decimal("100000")),
    "t2": (Decimal("125"), "calculated_via_rate", Decimal("80")),
    "t3": (Decimal("50"), "calculated_via_rate", Decimal("50")),
    "t4": (Decimal("30"), "direct_usdt", Decimal("30")),
    "t5": (None, "unknown", None),
    "t6": (Decimal("10"), "calculated_via_rate", None),
    "t7": (Decimal("5"), "direct_usdt", Decimal("5")),
    "t8": (Decimal("7"), "direct_usdt", Decimal("7")),
    "t9": (Decimal("4"), "calculated_via_rate", None),
}

LEVELS = {"t1": (1, 1), "t2": (2, 2), "t3": (2, 1), "t4": (2, 2), "t5": (2, 1), "t6": (2, 2), "t8": (3, 1)}


def test_valuation_both_modes(spark, example):
    default = by_id(jobs.value_transactions(spark, example), ["txn_id", "usd_value_estimated", "usd_calculation_method"])
    close = by_id(jobs.value_transactions_close(spark, example), ["txn_id", "usd_value_estimated"])
    assert len(default) == 9 and len(close) == 9
    for txn, (usd, method, usd_close) in EXPECTED.items():
        assert default[txn] == (usd, method), txn
        assert close[txn] == (usd_close,), txn


def test_fact_levels(spark, example):
    fact = by_id(jobs.transaction_fact(spark, example), ["txn_id", "historical_kyc_level", "kyc_version"])
    assert fact == LEVELS
    kept = by_id(jobs.transaction_fact_keep_unmatched(spark, example), ["txn_id", "historical_kyc_level"])
    assert kept["t7"] == (None,) and kept["t9"] == (None,) and len(kept) == 9


def test_marts(spark, example):
    daily = {(r[1], r[2]): r[3:] for r in rows(jobs.daily_pair_volume(spark, example))}
    assert len(daily) == 7
    assert daily[("ETH", "NGN")] == (1, 1, None, None)
    assert daily[("ADA", "VND")] == (1, 0, Decimal("0"), None)
    monthly = {r[0].month: r[4:] for r in rows(jobs.monthly_volume(spark, example))}
    assert monthly[3] == (Decimal("175.000040"), 4, 2, Decimal("58.3333466667"))
    assert monthly[4] == (Decimal("37"), 2, 2, Decimal("18.5"))
    dim = {r[0]: (r[1], r[4], r[7], r[8], r[11], r[12]) for r in rows(jobs.user_dimension(spark, example))}
    assert dim == {
        "u1": (2, 2, 3, 2, Decimal("125.000040"), "active"),
        "u2": (2, 2, 3, 3, Decimal("80"), "active"),
        "u4": (1, 1, 0, 0, Decimal("0"), "inactive"),
        "u5": (1, 1, 0, 0, Decimal("0"), "inactive"),
    }
    audit = by_id(jobs.kyc_audit(spark, example), ["txn_id", "kyc_change_status"])
    assert audit == {"t1": ("changed",), "t2": ("unchanged",), "t3": ("unchanged",), "t4": ("unchanged",), "t5": ("unchanged",)}


def test_checks(spark, example):
    assert sorted(r[0] for r in rows(jobs.check_relationships(spark, example), ["txn_id"])) == ["t8", "t9"]
    nn = {(r[0], r[1]): r[2] for r in rows(jobs.check_not_null(spark, example))}
    assert nn[("stg_rates", "close_rate")] == 1 and sum(nn.values()) == 1
    assert jobs.check_kyc_known(spark, example).count() == 0
    assert sorted(r[0] for r in rows(jobs.check_kyc_known_keep_unmatched(spark, example), ["txn_id"])) == ["t7", "t9"]
    report = jobs.check_report(spark, example)
    assert report.count() == 20
    failing = {(r[0], r[1], r[2]) for r in rows(report.filter("not passed"))}
    assert failing == {
        ("stg_transactions", "relationships", "user_id"),
        ("stg_rates", "not_null", "close_rate"),
    }


def test_decimal_types(spark, example):
    types = dict(jobs.value_transactions(spark, example).dtypes)
    assert types["usd_value_estimated"] == "decimal(38,6)"
    rates = dict(jobs.usdt_rates(spark, example).dtypes)
    assert rates["usdt_to_base_rate"] == "decimal(38,27)"
    daily = dict(jobs.daily_pair_volume(spark, example).dtypes)
    assert daily["avg_usd_per_transaction"] == "decimal(38,10)"
