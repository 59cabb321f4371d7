"""Star-schema marts: the transaction fact, the user dimension, the aggregates
and the KYC audit, plus reporting views built on the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambio.functions.calendar import calendar_columns
from cambio.functions.money import USD_TYPE, decimal_mean
from cambio.operators.dedup import all_columns_order, latest_per_key
from cambio.operators.intervals import point_in_time_join
from cambio.operators.skew import ROWS_PER_TASK, hot_keys, no_hot_keys, salted_join
from cambio.operators.sliding import sliding_sum

COMPLETED = "completed"

VALUED_COLUMNS = [
    "txn_id",
    "user_id",
    "status",
    "source_currency",
    "destination_currency",
    "created_at",
    "source_amount",
    "destination_amount",
    "usd_value_estimated",
    "usd_calculation_method",
]

FACT_COLUMNS = VALUED_COLUMNS + [
    "historical_kyc_level",
    "kyc_version",
    "transaction_date",
    "transaction_year",
    "transaction_month",
    "transaction_quarter",
    "transaction_month_start",
    "transaction_quarter_start",
]

#: Columns of the fact that the KYC audit and the user dimension read.
AUDITED_COLUMNS = [
    "txn_id",
    "user_id",
    "status",
    "source_currency",
    "destination_currency",
    "created_at",
    "usd_value_estimated",
    "historical_kyc_level",
    "kyc_version",
]


def is_completed() -> F.Column:
    """Exact, case-sensitive status match."""
    return F.col("status") == COMPLETED


def match_kyc(valued: DataFrame, history: DataFrame, keep_unmatched: bool = False, user_counts_from: DataFrame | None = None,
              rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Valued transactions paired with the KYC range in force at ``created_at``.

    ``user_counts_from`` is a cheap frame with the transactions' ``user_id``
    (e.g. the staged table) used to find users with too many rows for one task.
    """
    hot = hot_keys(user_counts_from.select("user_id"), ["user_id"], rows_per_task) if user_counts_from is not None else None
    return point_in_time_join(valued, history, keep_unmatched=keep_unmatched, hot=hot, rows_per_task=rows_per_task)


def candidate_order(matched: DataFrame) -> list:
    """Order of the candidates of one transaction, best first.

    The latest-starting KYC range wins.  Ties (repeated deliveries of a
    transaction, fanned-out rate matches) are broken on status, USD value,
    day and currency pair, the fields the marts read, and then on every
    column, so reruns and the streaming build choose alike.
    """
    first = [
        F.col("valid_from").desc_nulls_last(),
        F.col("status").asc_nulls_first(),
        F.col("usd_value_estimated").asc_nulls_first(),
        F.to_date("created_at").asc_nulls_first(),
        F.col("source_currency").asc_nulls_first(),
        F.col("destination_currency").asc_nulls_first(),
    ]
    return all_columns_order(matched, first, skip=["valid_from"])


def transaction_fact(matched: DataFrame) -> DataFrame:
    """fct_transactions: one row per transaction (see ``candidate_order``),
    with calendar columns."""
    order = candidate_order(matched)
    kept = latest_per_key(matched, ["txn_id"], order)
    return kept.select(
        *VALUED_COLUMNS,
        "historical_kyc_level",
        "kyc_version",
        *calendar_columns("created_at", "transaction"),
    )


def daily_pair_volume(fact: DataFrame) -> DataFrame:
    """agg_daily_transactions: per day and currency pair, all rows counted and
    completed USD summed (non-completed rows count as 0) and averaged."""
    usd = F.col("usd_value_estimated")
    done = is_completed()
    valued_done = done & usd.isNotNull()
    return fact.groupBy("transaction_date", "source_currency", "destination_currency").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_if(done).alias("completed_transactions"),
        F.sum(F.when(done, usd).otherwise(F.lit(0))).cast(USD_TYPE).alias("total_usd_volume"),
        F.sum(F.when(valued_done, usd)).alias("_valued_sum"),
        F.count_if(valued_done).alias("_valued_n"),
    ).select(
        "transaction_date",
        "source_currency",
        "destination_currency",
        "transaction_count",
        "completed_transactions",
        "total_usd_volume",
        decimal_mean(F.col("_valued_sum"), F.col("_valued_n")).alias("avg_usd_per_transaction"),
    )


def monthly_volume(fact: DataFrame) -> DataFrame:
    """agg_monthly_volume: completed transactions per month."""
    usd = F.col("usd_value_estimated")
    return (
        fact.filter(is_completed())
        .groupBy(F.col("transaction_month_start").alias("month"))
        .agg(
            F.sum(usd).cast(USD_TYPE).alias("total_usd_volume"),
            F.count(F.lit(1)).alias("total_transactions"),
            F.countDistinct("user_id").alias("active_users"),
            F.count(usd).alias("_valued_n"),
        )
        .select(
            "month",
            F.year("month").alias("year"),
            F.month("month").alias("month_number"),
            F.quarter("month").alias("quarter"),
            "total_usd_volume",
            "total_transactions",
            "active_users",
            decimal_mean(F.col("total_usd_volume"), F.col("_valued_n")).alias("avg_transaction_size"),
        )
    )


def kyc_rollup(history: DataFrame) -> DataFrame:
    """Per user: number of KYC versions, first and last version start."""
    return history.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_kyc_changes"),
        F.min("valid_from").alias("first_kyc_date"),
        F.max("valid_from").alias("last_kyc_change_date"),
    )


def activity_rollup(fact: DataFrame) -> DataFrame:
    """Per user: transaction counts, first and last time, completed USD volume."""
    done = is_completed()
    return fact.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(done).alias("completed_transactions"),
        F.min("created_at").alias("first_transaction_date"),
        F.max("created_at").alias("last_transaction_date"),
        F.sum(F.when(done, F.col("usd_value_estimated")).otherwise(F.lit(0))).cast(USD_TYPE).alias("total_usd_volume"),
    )


def user_dimension(stg_users: DataFrame, history: DataFrame, fact: DataFrame) -> DataFrame:
    """dim_users: every staged user with KYC-history and activity summaries.

    Both summaries are aggregated to one row per user before joining, so the
    joins are one-to-one lookups on ``user_id``.
    """
    kyc = kyc_rollup(history)
    act = activity_rollup(fact)
    joined = stg_users.join(kyc, "user_id", "left").join(act, "user_id", "left")
    return joined.select(
        "user_id",
        F.col("kyc_level").alias("current_kyc_level"),
        F.col("created_at").alias("user_created_at"),
        F.col("updated_at").alias("user_last_updated"),
        F.coalesce("total_kyc_changes", F.lit(0).cast("bigint")).alias("total_kyc_changes"),
        "first_kyc_date",
        "last_kyc_change_date",
        F.coalesce("total_transactions", F.lit(0).cast("bigint")).alias("total_transactions"),
        F.coalesce("completed_transactions", F.lit(0).cast("bigint")).alias("completed_transactions"),
        "first_transaction_date",
        "last_transaction_date",
        F.coalesce("total_usd_volume", F.lit(0).cast(USD_TYPE)).alias("total_usd_volume"),
        F.when(F.coalesce("total_transactions", F.lit(0)) > 0, "active").otherwise("inactive").alias("user_status"),
    )


def kyc_audit(fact: DataFrame, dim: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """transactions_with_historical_kyc: completed transactions with the level
    then against the level now.  A null on either side counts as changed."""
    done = fact.filter(is_completed()).select(*AUDITED_COLUMNS)
    current = dim.select("user_id", "current_kyc_level")
    joined = salted_join(done, current, ["user_id"], "inner", rows_per_task=rows_per_task)
    same = F.col("historical_kyc_level") == F.col("current_kyc_level")
    return joined.select(
        "txn_id",
        "user_id",
        "status",
        "source_currency",
        "destination_currency",
        "created_at",
        "usd_value_estimated",
        "historical_kyc_level",
        "current_kyc_level",
        F.when(same, "unchanged").otherwise("changed").alias("kyc_change_status"),
        "kyc_version",
    )


def volume_by_kyc_level(fact: DataFrame) -> DataFrame:
    """Monthly completed volume per KYC level held at transaction time."""
    return (
        fact.filter(is_completed())
        .groupBy(F.col("transaction_month_start").alias("month"), "historical_kyc_level")
        .agg(
            F.count(F.lit(1)).alias("completed_transactions"),
            F.sum("usd_value_estimated").cast(USD_TYPE).alias("total_usd_volume"),
            F.countDistinct("user_id").alias("active_users"),
        )
    )


def quarterly_pair_volume(fact: DataFrame) -> DataFrame:
    """Quarterly completed volume, count and active users per currency pair."""
    return (
        fact.filter(is_completed())
        .groupBy("transaction_quarter_start", "source_currency", "destination_currency")
        .agg(
            F.count(F.lit(1)).alias("completed_transactions"),
            F.sum("usd_value_estimated").cast(USD_TYPE).alias("total_usd_volume"),
            F.countDistinct("user_id").alias("active_users"),
        )
    )


def valuation_coverage_daily(valued: DataFrame) -> DataFrame:
    """Daily transactions per valuation method, to watch rate coverage."""
    return valued.groupBy(F.to_date("created_at").alias("transaction_date"), "usd_calculation_method").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(is_completed()).alias("completed_transactions"),
        F.sum("usd_value_estimated").cast(USD_TYPE).alias("usd_total"),
    )


def approx_monthly_active_users(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct completed-transaction users per month from HyperLogLog++
    sketches merged across tasks (relative standard deviation ``rsd``)."""
    return (
        fact.filter(is_completed())
        .groupBy(F.col("transaction_month_start").alias("month"))
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_active_users"))
    )


def approx_daily_usd_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 95th percentile of completed USD values per day and pair,
    from mergeable quantile sketches (rank error about 1 / ``accuracy``)."""
    usd = F.col("usd_value_estimated")
    q = F.percentile_approx(usd.cast("double"), [0.5, 0.95], accuracy)
    return (
        fact.filter(is_completed() & usd.isNotNull())
        .groupBy("transaction_date", "source_currency", "destination_currency")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "transaction_date",
            "source_currency",
            "destination_currency",
            "n",
            F.col("_q")[0].alias("median_usd"),
            F.col("_q")[1].alias("p95_usd"),
        )
    )


def cohort_retention(users: DataFrame, stg_txns: DataFrame) -> DataFrame:
    """Users of each account-opening month who complete a transaction in that month and each later one.

    Transactions are reduced to one row per user and month before they meet the
    users, so a busy account costs no more than any other.
    """
    cohorts = users.select("user_id", F.date_trunc("month", "created_at").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    active = stg_txns.filter(is_completed()).select("user_id", F.date_trunc("month", "created_at").alias("activity_month")).distinct()
    counts = (
        active.join(cohorts, "user_id")
        .filter("activity_month >= cohort_month")
        .groupBy("cohort_month", "activity_month")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return counts.join(sizes, "cohort_month").select("cohort_month", "activity_month", "cohort_users", "active_users")


def peak_daily_exposure(valued: DataFrame, history: DataFrame, hours: int = 24) -> DataFrame:
    """Per user the highest completed USD volume within any ``hours``, when it was first reached, and the KYC level then.

    Repeated deliveries of a transaction and repeated candles count once, with
    the greatest value.
    """
    done = valued.filter(is_completed()).filter("user_id is not null and usd_value_estimated is not null")
    once = done.groupBy("user_id", "txn_id", "created_at").agg(F.max("usd_value_estimated").alias("usd"))
    totals = sliding_sum(once, "user_id", "created_at", "usd", hours)
    best = F.max(F.struct("total", (-F.unix_micros("created_at")).alias("earliest"), "created_at")).alias("best")
    peaks = totals.groupBy("user_id").agg(best).select("user_id", F.col("best.total").alias("peak_usd"), F.col("best.created_at").alias("peak_at"))
    once_each = no_hot_keys(history, ["user_id"])
    known = point_in_time_join(peaks, history, ts="peak_at", keep_unmatched=True, hot=once_each, carry={"kyc_level": "kyc_level"})
    return known.select("user_id", "peak_usd", "peak_at", "kyc_level")
