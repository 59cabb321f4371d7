"""Runnable jobs: each takes a SparkSession and the folder holding the raw
tables (``user_extracts``, ``exchange_txns``, ``rate_candles``,
``candle_pages``, ``pair_listings`` as Parquet) and returns a DataFrame.

``Warehouse`` wires the layers together lazily, so a job builds only what it
needs and shared intermediate tables (the fact above all) are written once per
job and read back.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambio import session
from cambio.operators.scd2 import merge_changes
from cambio.operators.zorder import zorder
from cambio.plans import history as hist
from cambio.plans import gains, marts, own_prices, quality, rates, reported_months, staging, valuation
from cambio.plans.snapshots import advance_snapshot, first_load_snapshot, latest_load_changes, upsert_current_users
from cambio.schemas import RATE_CANDLES
from cambio.sources import files, tables


#: Candle request windows per symbol that the acquisition job allows.
MAX_WINDOWS = 50


class Warehouse:
    """Lazily built layers of the warehouse over one folder of raw tables."""

    def __init__(self, spark: SparkSession, tables_dir: str, work_dir: str | None = None, loaded_at=None):
        self.spark = session.small_tasks(session.prepare(spark))
        self.tables_dir = tables_dir
        self._work_dir = work_dir
        self.loaded_at = loaded_at

    @cached_property
    def work_dir(self) -> str:
        return self._work_dir or session.run_folder(self.spark, "warehouse")

    # raw ---------------------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        return tables.read_raw(self.spark, self.tables_dir, name)

    # staging -----------------------------------------------------------
    @cached_property
    def stg_users(self) -> DataFrame:
        return staging.clean_users(staging.current_extract(self.raw("user_extracts")), self.loaded_at)

    @cached_property
    def stg_transactions(self) -> DataFrame:
        return staging.clean_transactions(self.raw("exchange_txns"), self.loaded_at)

    @cached_property
    def stg_rates(self) -> DataFrame:
        return staging.clean_rates(self.raw("rate_candles"), self.loaded_at)

    # valuation ---------------------------------------------------------
    @cached_property
    def usdt_rates(self) -> DataFrame:
        return valuation.usdt_rates(self.stg_rates)

    @cached_property
    def usdt_rates_close(self) -> DataFrame:
        return valuation.usdt_rates_close(self.stg_rates)

    @cached_property
    def valued(self) -> DataFrame:
        return valuation.value_transactions(self.stg_transactions, self.usdt_rates)

    @cached_property
    def valued_close(self) -> DataFrame:
        return valuation.value_transactions(self.stg_transactions, self.usdt_rates_close)

    # history -----------------------------------------------------------
    @cached_property
    def snapshot(self) -> DataFrame:
        return hist.kyc_snapshot(self.raw("user_extracts"))

    @cached_property
    def history(self) -> DataFrame:
        return hist.kyc_history(self.snapshot)

    def share_history(self) -> "Warehouse":
        """Write the KYC history once for jobs that read it more than once
        (the fact and the user rollups), instead of deriving it twice."""
        if "fact" not in self.__dict__:
            self.__dict__["history"] = tables.materialize(
                hist.kyc_history(self.snapshot), f"{self.work_dir}/int_user_kyc_history"
            )
        return self

    # fact and marts ----------------------------------------------------
    def matched(self, keep_unmatched: bool = False) -> DataFrame:
        return marts.match_kyc(
            self.valued, self.history, keep_unmatched=keep_unmatched, user_counts_from=self.stg_transactions
        )

    @cached_property
    def fact_plan(self) -> DataFrame:
        """The fact as a plan, for jobs that read it once.

        Its ranking is a total order, so computing it again gives the same rows.
        """
        return marts.transaction_fact(self.matched())

    @cached_property
    def fact(self) -> DataFrame:
        """The fact, written once under the work folder and read back by
        jobs that read it more than once."""
        return tables.materialize(self.fact_plan, f"{self.work_dir}/fct_transactions")

    @cached_property
    def fact_keep_unmatched(self) -> DataFrame:
        built = marts.transaction_fact(self.matched(keep_unmatched=True))
        return tables.materialize(built, f"{self.work_dir}/fct_transactions_keep_unmatched")

    @cached_property
    def dim_users(self) -> DataFrame:
        return marts.user_dimension(self.stg_users, self.history, self.fact)


def _wh(spark: SparkSession, tables_dir: str) -> Warehouse:
    return Warehouse(spark, tables_dir)


# staging -------------------------------------------------------------------
def clean_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged users of the latest extract."""
    return _wh(spark, tables_dir).stg_users


def clean_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged transactions."""
    return _wh(spark, tables_dir).stg_transactions


def clean_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged hourly candles."""
    return _wh(spark, tables_dir).stg_rates


# valuation -----------------------------------------------------------------
def usdt_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly reciprocal USDT rates per base currency."""
    return _wh(spark, tables_dir).usdt_rates


def usdt_rates_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly USDT prices per base currency (the close itself)."""
    return _wh(spark, tables_dir).usdt_rates_close


def attach_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions with the source and destination rate of their hour."""
    wh = _wh(spark, tables_dir)
    return valuation.attach_rates(wh.stg_transactions, wh.usdt_rates)


def value_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions valued in USD (reciprocal rates)."""
    return _wh(spark, tables_dir).valued


def value_transactions_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions valued in USD at the close itself."""
    return _wh(spark, tables_dir).valued_close


def rate_lookup_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions valued at the latest candle up to their hour, beside the exact-hour
    value; the totals of both are written as ``missing_hours_cost``."""
    wh = _wh(spark, tables_dir)
    valued = tables.materialize(valuation.value_as_of(wh.stg_transactions, wh.usdt_rates_close), f"{wh.work_dir}/valued_as_of")
    tables.materialize(valuation.missing_hours_cost(valued), f"{wh.work_dir}/missing_hours_cost")
    return valued


def value_at_own_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed transactions without a USD value, valued at daily prices from the exchange's
    own trades; the prices are written as ``daily_own_prices``."""
    wh = _wh(spark, tables_dir)
    prices = tables.materialize(own_prices.daily_own_prices(wh.stg_transactions), f"{wh.work_dir}/daily_own_prices")
    return own_prices.value_at_own_prices(own_prices.without_value(wh.valued_close), prices)


def realised_gains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, coin and month, what sold coins brought in and had cost, earliest bought units first."""
    wh = _wh(spark, tables_dir)
    steps = gains.coin_steps(valuation.value_as_of(wh.stg_transactions, wh.usdt_rates_close))
    steps = tables.materialize(steps, f"{wh.work_dir}/coin_steps")
    return gains.realised_gains(tables.materialize(gains.with_running_totals(steps), f"{wh.work_dir}/coin_totals"))


def monthly_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each month's completed USD volume has moved since its first report, and why."""
    wh = _wh(spark, tables_dir)
    loads = wh.raw("user_extracts").select("load_at").distinct()
    txns = reported_months.transaction_versions(wh.raw("exchange_txns"), wh.raw("txn_changes"))
    candles = reported_months.candle_versions(wh.raw("rate_candles"), wh.raw("candle_changes"))
    txns = tables.materialize(reported_months.with_reports(txns, "created_at", loads), f"{wh.work_dir}/transaction_versions")
    candles = tables.materialize(reported_months.with_reports(candles, "open_time", loads), f"{wh.work_dir}/candle_versions")
    return reported_months.monthly_restatement(txns, candles)


# history -------------------------------------------------------------------
def kyc_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered validity ranges of every user's KYC level."""
    return _wh(spark, tables_dir).history


def kyc_history_close_deleted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity ranges where a deletion ends the deleted user's last range."""
    return hist.kyc_history(_wh(spark, tables_dir).snapshot, close_deleted=True)


def extract_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid extract rows with the reason they are set aside."""
    return hist.extract_quarantine(_wh(spark, tables_dir).raw("user_extracts"))


def kyc_levels_as_of(spark: SparkSession, tables_dir: str, as_of: str = "2025-04-01 00:00:00") -> DataFrame:
    """Every user's KYC level at ``as_of`` (UTC)."""
    return hist.levels_as_of(_wh(spark, tables_dir).history, as_of)


def kyc_level_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly counts of KYC level transitions."""
    return hist.level_transitions(_wh(spark, tables_dir).history)


def kyc_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: number of KYC versions, first and last start."""
    return marts.kyc_rollup(_wh(spark, tables_dir).history)


# fact and marts --------------------------------------------------------------
def point_in_time_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valued transactions with every KYC range in force at their time."""
    return _wh(spark, tables_dir).matched()


def transaction_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction fact table."""
    return _wh(spark, tables_dir).fact


def transaction_fact_keep_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact keeping transactions without a KYC range (null level)."""
    return _wh(spark, tables_dir).fact_keep_unmatched


def daily_pair_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts and completed USD volume per currency pair."""
    return marts.daily_pair_volume(_wh(spark, tables_dir).fact_plan)


def monthly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly completed volume, count, active users, average size."""
    return marts.monthly_volume(_wh(spark, tables_dir).fact_plan)


def activity_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: transaction counts, first/last time, completed volume."""
    return marts.activity_rollup(_wh(spark, tables_dir).fact_plan)


def user_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user dimension."""
    return _wh(spark, tables_dir).share_history().dim_users


def kyc_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed transactions with the KYC level then and now."""
    wh = _wh(spark, tables_dir).share_history()
    fact = tables.materialize(wh.fact_plan.select(*marts.AUDITED_COLUMNS), f"{wh.work_dir}/audited_transactions")
    return marts.kyc_audit(fact, marts.user_dimension(wh.stg_users, wh.history, fact))


def peak_daily_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user the highest completed USD volume within 24 hours, and the KYC level then."""
    wh = _wh(spark, tables_dir)
    return marts.peak_daily_exposure(wh.valued_close, wh.history)


def volume_by_kyc_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly completed volume per historical KYC level."""
    return marts.volume_by_kyc_level(_wh(spark, tables_dir).fact_plan)


def quarterly_pair_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarterly completed volume per currency pair."""
    return marts.quarterly_pair_volume(_wh(spark, tables_dir).fact_plan)


def valuation_coverage_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily transactions per valuation method."""
    return marts.valuation_coverage_daily(_wh(spark, tables_dir).valued)


def approx_monthly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct active users per month."""
    return marts.approx_monthly_active_users(_wh(spark, tables_dir).fact_plan)


def approx_daily_usd_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of completed USD values."""
    return marts.approx_daily_usd_quantiles(_wh(spark, tables_dir).fact_plan)


# checks ----------------------------------------------------------------------
def check_unique_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged transaction ids found in more than one row."""
    return quality.unique_transactions(_wh(spark, tables_dir).stg_transactions)


def check_unique_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User ids found in more than one row of the latest extract."""
    return quality.unique_users(_wh(spark, tables_dir).stg_users)


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of the required staged columns."""
    wh = _wh(spark, tables_dir)
    return quality.not_null(wh.stg_users, wh.stg_transactions, wh.stg_rates)


def check_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged transactions whose user is not in the latest extract."""
    wh = _wh(spark, tables_dir)
    return quality.orphan_transactions(wh.stg_transactions, wh.stg_users)


def check_non_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows with a negative USD value."""
    return quality.negative_usd(_wh(spark, tables_dir).fact_plan)


def check_kyc_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows after 2024 without a KYC level (none by construction)."""
    return quality.unknown_kyc(_wh(spark, tables_dir).fact_plan)


def check_kyc_known_keep_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions after 2024 without a KYC level in force."""
    return quality.unknown_kyc(marts.transaction_fact(_wh(spark, tables_dir).matched(keep_unmatched=True)))


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-extract rows with a KYC level outside 0-3."""
    return quality.unaccepted_levels(_wh(spark, tables_dir).stg_users)


def check_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole check suite as one report with pass flags, published as a table."""
    wh = _wh(spark, tables_dir)
    report = quality.check_report(wh.stg_users, wh.stg_transactions, wh.stg_rates, wh.fact)
    return tables.materialize(report, f"{wh.work_dir}/check_report")


# incremental user tables -------------------------------------------------------
def kyc_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The type-2 KYC snapshot, advanced load by load with persisted state."""
    wh = _wh(spark, tables_dir)
    return advance_snapshot(wh.spark, wh.raw("user_extracts"), f"{wh.work_dir}/snapshot_users")


def snapshot_first_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot created from the earliest extract."""
    return first_load_snapshot(_wh(spark, tables_dir).raw("user_extracts"))


def snapshot_changes_latest_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions the latest extract inserts and closes, merged into the snapshot table."""
    wh = _wh(spark, tables_dir)
    before, changes = latest_load_changes(wh.raw("user_extracts"))
    changes = tables.materialize(changes, f"{wh.work_dir}/snapshot_changes")
    tables.write_table(merge_changes(before, changes), f"{wh.work_dir}/snapshot_users")
    return changes.select("user_id", "kyc_level", "scd_valid_from", "scd_valid_to", "change")


def current_users_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current user table merged by key from every extract in load order."""
    wh = _wh(spark, tables_dir)
    return upsert_current_users(wh.spark, wh.raw("user_extracts"), f"{wh.work_dir}/current_users")


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly retention of users by the month their account was opened."""
    return marts.cohort_retention(current_users_upsert(spark, tables_dir), _wh(spark, tables_dir).stg_transactions)


# rate acquisition ----------------------------------------------------------------
def _rate_inputs(spark: SparkSession, tables_dir: str):
    wh = _wh(spark, tables_dir)
    return wh, wh.raw("exchange_txns"), wh.raw("pair_listings"), wh.raw("candle_pages")


def transaction_currencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destination currencies that need rates, as stored."""
    _, txns, _, _ = _rate_inputs(spark, tables_dir)
    return rates.transaction_currencies(txns).orderBy("currency")


def transaction_time_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-day time range of the transactions."""
    _, txns, _, _ = _rate_inputs(spark, tables_dir)
    return rates.time_bounds(txns)


def tradable_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """USDT trading pairs of the latest listing."""
    _, _, listings, _ = _rate_inputs(spark, tables_dir)
    return rates.tradable_pairs(listings)


def _classified(spark: SparkSession, tables_dir: str):
    wh, txns, listings, _ = _rate_inputs(spark, tables_dir)
    return rates.classify_currencies(rates.transaction_currencies(txns), rates.tradable_pairs(listings)), txns


def classify_currencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supported and unsupported transaction currencies."""
    classified, _ = _classified(spark, tables_dir)
    return classified.orderBy("currency")


def backfill_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candle request windows per supported symbol."""
    classified, txns = _classified(spark, tables_dir)
    start, end = rates.bounds_values(txns)
    return rates.backfill_windows(classified, start, end, max_windows=MAX_WINDOWS)


def decode_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed candles of every landed page."""
    _, _, _, pages = _rate_inputs(spark, tables_dir)
    return rates.decode_candles(pages)


def stitch_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One candle per symbol and hour, the latest landed page winning."""
    _, _, _, pages = _rate_inputs(spark, tables_dir)
    return rates.stitch_pages(rates.decode_candles(pages))


def peg_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly USDT/USDT series over the transaction range."""
    _, txns, _, _ = _rate_inputs(spark, tables_dir)
    start, end = rates.bounds_values(txns)
    return rates.peg_series(rates.transaction_currencies(txns), start, end)


def rate_table_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the rate table from landed payloads, save it per currency as JSON
    Lines and combined as one CSV, with a report of what was covered, and return
    the combined rows."""
    wh, txns, listings, pages = _rate_inputs(spark, tables_dir)
    built = rates.build_rates(txns, listings, pages)
    files.write_candles_jsonl(built, f"{wh.work_dir}/rates_jsonl")
    combined = files.read_candles_jsonl(wh.spark, f"{wh.work_dir}/rates_jsonl")
    files.write_csv(combined, f"{wh.work_dir}/rates_csv")
    classified = rates.classify_currencies(rates.transaction_currencies(txns), rates.tradable_pairs(listings))
    tables.write_table(rates.rate_coverage(classified, combined), f"{wh.work_dir}/rate_coverage")
    return combined


def value_from_landed_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions valued with rates built from landed payloads for both of their currencies.

    Publishes the rate table and its coverage per currency beside the result.
    """
    wh, txns, listings, pages = _rate_inputs(spark, tables_dir)
    legs = ("source", "destination")
    built = tables.materialize(rates.build_rates(txns, listings, pages, legs=legs), f"{wh.work_dir}/rates")
    classified = rates.classify_currencies(rates.transaction_currencies(txns, legs), rates.tradable_pairs(listings))
    tables.write_table(rates.rate_coverage(classified, built), f"{wh.work_dir}/rate_coverage")
    return valuation.value_transactions(wh.stg_transactions, valuation.usdt_rates(staging.clean_rates(built, wh.loaded_at)))


def rate_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours on which the loaded rates and the landed candle pages disagree."""
    return rates.rate_reconciliation(_wh(spark, tables_dir).raw("rate_candles"), stitch_pages(spark, tables_dir))


def rate_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candles per currency and whether it loaded, failed or is unsupported."""
    classified, txns = _classified(spark, tables_dir)
    _, _, listings, pages = _rate_inputs(spark, tables_dir)
    built = rates.build_rates(txns, listings, pages)
    return rates.rate_coverage(classified, built).orderBy("currency")


def rates_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the built rate table as one CSV data set and read it back typed."""
    wh, txns, listings, pages = _rate_inputs(spark, tables_dir)
    built = tables.materialize(rates.build_rates(txns, listings, pages), f"{wh.work_dir}/rates_built")
    folder = f"{wh.work_dir}/rates_csv"
    if not files.write_csv(built, folder):
        return built.limit(0)
    return files.read_csv(wh.spark, folder, RATE_CANDLES)


def candle_jsonl_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the candles as JSON Lines per currency and scan them back."""
    wh = _wh(spark, tables_dir)
    folder = f"{wh.work_dir}/candles_jsonl"
    files.write_candles_jsonl(wh.raw("rate_candles"), folder)
    return files.read_candles_jsonl(wh.spark, folder)


def missing_rate_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours of the transaction range in which a rated currency has no candle."""
    wh = _wh(spark, tables_dir)
    start, end = rates.bounds_values(wh.raw("exchange_txns"))
    return rates.missing_hours(wh.usdt_rates, start, end)


# operations ------------------------------------------------------------------------
def table_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts, latest times and lag of every raw table at the latest load."""
    wh = _wh(spark, tables_dir)
    times = {
        "user_extracts": "load_at",
        "exchange_txns": "created_at",
        "rate_candles": "open_time",
        "candle_pages": "fetched_at",
        "pair_listings": "fetched_at",
    }
    return quality.table_health({name: (wh.raw(name), ts) for name, ts in times.items()})


def partitioned_fact_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the fact partitioned by transaction date; rows per partition."""
    wh = _wh(spark, tables_dir)
    path = f"{wh.work_dir}/fct_transactions_by_date"
    tables.write_table(wh.fact_plan, path, partition_by=["transaction_date"])
    return tables.read_table(wh.spark, path).groupBy("transaction_date").agg(F.count(F.lit(1)).alias("rows"))


def fact_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the fact Z-ordered on (user_id, created_at) and read it back."""
    wh = _wh(spark, tables_dir)
    path = f"{wh.work_dir}/fct_transactions_zorder"
    tables.write_table(zorder(wh.fact_plan, ["user_id", "created_at"], sample_from=wh.stg_transactions), path)
    return tables.read_table(wh.spark, path).select(*marts.FACT_COLUMNS)


def rate_table_build_both_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rate table built for source and destination currencies alike, so
    that the preferred source leg of a valuation can find its rate."""
    _, txns, listings, pages = _rate_inputs(spark, tables_dir)
    return rates.build_rates(txns, listings, pages, legs=("source", "destination"))


def kyc_snapshot_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The KYC snapshot rebuilt from the archive of all extracts in one pass
    (a backfill); equal to the snapshot advanced load by load."""
    return _wh(spark, tables_dir).snapshot
