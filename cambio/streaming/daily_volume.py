"""Continuously maintained daily pair volumes over the transaction stream.

Each micro-batch of arriving transactions is staged, valued with the hourly
rates and matched to the KYC ranges.  Of every transaction the best candidate
seen so far counts, ranked as the batch fact ranks them
(``marts.candidate_order``).  These choices are kept in a table to which a
micro-batch adds those that it made or changed.  A changed choice takes the old
row back from the small per-(day, pair) measure table and adds the new one.
Both tables are versioned by micro-batch, so one that is repeated after a
failure counts once.  No watermark is set, so no row is ever dropped for
lateness and earlier days are updated when late rows arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambio import session
from cambio.functions.money import USD_TYPE, decimal_mean
from cambio.plans import history as hist
from cambio.plans import marts, staging, valuation
from cambio.sources import tables
from cambio.streaming.sources import BatchVersions, run_to_end, stream_table

KEYS = ["transaction_date", "source_currency", "destination_currency"]

def candidates(txns: DataFrame, rates: DataFrame, history: DataFrame, hot: DataFrame) -> DataFrame:
    """(txn_id, choice) of raw transactions, valued and matched to their KYC range.

    The least ``choice`` of a transaction is its best: the latest range start,
    then status, USD value, day and currencies, nulls first.
    """
    valued = valuation.value_transactions(staging.clean_transactions(txns), rates)
    matched = marts.point_in_time_join(valued, history, hot=hot)
    choice = F.struct(
        (-F.unix_micros("valid_from")).alias("range_order"),
        "status",
        F.col("usd_value_estimated").alias("usd"),
        F.to_date("created_at").alias("day"),
        F.col("source_currency").alias("src"),
        F.col("destination_currency").alias("dst"),
    )
    return matched.select("txn_id", choice.alias("choice"))


def changed_choices(earlier: DataFrame | None, arrived: DataFrame) -> DataFrame:
    """(txn_id, choice, replaced): transactions whose best candidate is among those that ``arrived``.

    ``earlier`` has the choices up to now, ``replaced`` the one that no longer holds, if any.
    """
    best = arrived.groupBy("txn_id").agg(F.min("choice").alias("choice"))
    if earlier is None:
        return best.withColumn("replaced", F.lit(None).cast(best.schema["choice"].dataType))
    # Only transactions that come again are looked up, so old choices need not be shuffled for a small batch.
    again = earlier.alias("e").join(best.alias("b"), F.col("e.txn_id").eqNullSafe(F.col("b.txn_id")), "left_semi")
    both = best.withColumn("replaced", F.lit(None).cast(best.schema["choice"].dataType)).unionByName(
        again.select("txn_id", "choice", F.col("choice").alias("replaced"))
    )
    merged = both.groupBy("txn_id").agg(F.min("choice").alias("choice"), F.min("replaced").alias("replaced"))
    return merged.filter("replaced is null or choice <> replaced")


def signed_rows(changed: DataFrame) -> DataFrame:
    """The new choice of each transaction with sign 1 and the one that it replaces with sign -1."""
    new = F.struct(F.lit(1).alias("sign"), F.col("choice").alias("row"))
    old = F.struct(F.lit(-1).alias("sign"), F.col("replaced").alias("row"))
    return changed.select(F.explode(F.array(new, old)).alias("_")).filter("_.row is not null").select("_.sign", "_.row.*")


def _measures(delta: DataFrame) -> DataFrame:
    """Signed per-(day, pair) measures of a batch of signed rows."""
    usd, sign = F.col("usd"), F.col("sign")
    done = F.col("status") == marts.COMPLETED
    done_valued = done & usd.isNotNull()
    contributes = F.coalesce(~done, F.lit(True)) | done_valued
    signed_usd = F.when(sign > 0, usd).otherwise(-usd)
    return delta.groupBy(
        F.col("day").alias("transaction_date"),
        F.col("src").alias("source_currency"),
        F.col("dst").alias("destination_currency"),
    ).agg(
        F.sum(sign).cast("bigint").alias("transaction_count"),
        F.sum(F.when(done, sign).otherwise(0)).cast("bigint").alias("completed_transactions"),
        F.coalesce(F.sum(F.when(done_valued, signed_usd)), F.lit(0).cast(USD_TYPE)).cast(USD_TYPE).alias("usd_sum"),
        F.sum(F.when(contributes, sign).otherwise(0)).cast("bigint").alias("terms"),
        F.sum(F.when(done_valued, sign).otherwise(0)).cast("bigint").alias("valued"),
    )


def fold(previous: DataFrame | None, delta: DataFrame) -> DataFrame:
    """Previous measure table plus a batch of signed rows; emptied groups vanish."""
    moved = _measures(delta)
    both = moved if previous is None else previous.unionByName(moved)
    return (
        both.groupBy(*KEYS)
        .agg(
            F.sum("transaction_count").cast("bigint").alias("transaction_count"),
            F.sum("completed_transactions").cast("bigint").alias("completed_transactions"),
            F.sum("usd_sum").cast(USD_TYPE).alias("usd_sum"),
            F.sum("terms").cast("bigint").alias("terms"),
            F.sum("valued").cast("bigint").alias("valued"),
        )
        .filter(F.col("transaction_count") != 0)
    )


def publish(measures: DataFrame) -> DataFrame:
    """The daily_pair_volume columns from the maintained measures."""
    return measures.select(
        *KEYS,
        "transaction_count",
        "completed_transactions",
        F.when(F.col("terms") > 0, F.col("usd_sum")).cast(USD_TYPE).alias("total_usd_volume"),
        decimal_mean(F.col("usd_sum"), F.col("valued")).alias("avg_usd_per_transaction"),
    )


def run_daily_volume(spark: SparkSession, tables_dir: str, folder: str, max_files_per_trigger: int | None = None,
                     glob: str | None = None) -> DataFrame:
    """Run the stream until drained; return the maintained daily pair volumes."""
    session.prepare(spark)
    wh_rates = valuation.usdt_rates(staging.clean_rates(tables.rate_candles(spark, tables_dir)))
    history = tables.materialize(
        hist.kyc_history(hist.kyc_snapshot(tables.user_extracts(spark, tables_dir))), f"{folder}/kyc_history"
    )
    txns = tables.exchange_txns(spark, tables_dir)
    hot = tables.materialize(marts.hot_keys(staging.clean_transactions(txns).select("user_id"), ["user_id"]), f"{folder}/hot_users")
    stream = stream_table(spark, tables_dir, "exchange_txns", max_files_per_trigger, glob)
    versions, choices = BatchVersions(spark, f"{folder}/measures"), BatchVersions(spark, f"{folder}/choices")

    def merge(txns: DataFrame, batch_id: int) -> None:
        arrived = candidates(txns, wh_rates, history, hot)
        changed = choices.write(changed_choices(choices.all_before(batch_id), arrived), batch_id)
        versions.write(fold(versions.before(batch_id), signed_rows(changed)), batch_id)

    run_to_end(stream.writeStream.foreachBatch(merge), f"{folder}/checkpoint")
    latest = versions.latest()
    if latest is None:
        none = changed_choices(None, candidates(txns.limit(0), wh_rates, history, hot))
        return publish(fold(None, signed_rows(none)))
    return publish(latest)


def streaming_daily_pair_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily pair volumes maintained over the transaction table read as a stream."""
    return run_daily_volume(spark, tables_dir, session.run_folder(spark, "streaming_daily_pair_volume"))
