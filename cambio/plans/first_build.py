"""The first build of the warehouse, from delivered CSV files.

Three files with a header are read with their declared types: the current users,
all transactions and the hourly rates.  They are loaded as raw tables, from which
the KYC history starts: each user has one version, from the last change of the
record on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cambio import session
from cambio.plans import history, marts, staging, valuation
from cambio.plans.snapshots import first_load_snapshot
from cambio.schemas import EXCHANGE_TXNS, RATE_CANDLES, USER_EXTRACTS
from cambio.sources import files, tables

#: Columns of each delivered file.  Users carry no load time: the file is the load.
DELIVERED = {
    "users": StructType([f for f in USER_EXTRACTS.fields if f.name != "load_at"]),
    "transactions": EXCHANGE_TXNS,
    "rates": RATE_CANDLES,
}


def load_raw(spark: SparkSession, delivered: str, warehouse: str) -> dict[str, DataFrame]:
    """Load ``<delivered>/<name>.csv`` for each name in ``DELIVERED`` as raw tables under ``warehouse``.

    All headers are compared before anything is loaded; every value is read, so
    one that does not fit its declared type stops the build here.
    """
    scans = {name: files.read_csv(spark, f"{delivered.rstrip('/')}/{name}.csv", schema) for name, schema in DELIVERED.items()}
    return {name: tables.materialize(scan, f"{warehouse}/raw/{name}") for name, scan in scans.items()}


def build_from_csv(spark: SparkSession, delivered: str, warehouse: str | None = None, load_at: dt.datetime | None = None) -> DataFrame:
    """Transactions valued in USD with the KYC level of their user, from the files in ``delivered``.

    Publishes the raw tables, the snapshot, the KYC ranges and the valued
    transactions under ``warehouse``.  Transactions from before a user's last
    change, and those of users who are invalid in the file, are left out.
    """
    session.prepare(spark)
    warehouse = warehouse or session.run_folder(spark, "first_build")
    raw = load_raw(spark, delivered, warehouse)
    extract = raw["users"].withColumn("load_at", F.lit(load_at or dt.datetime.now(dt.UTC)))
    snapshot = tables.materialize(first_load_snapshot(extract), f"{warehouse}/snapshot_users")
    ranges = tables.materialize(history.kyc_history(snapshot), f"{warehouse}/int_user_kyc_history")
    stg_txns = staging.clean_transactions(raw["transactions"], load_at)
    rates = valuation.usdt_rates(staging.clean_rates(raw["rates"], load_at))
    valued = tables.materialize(valuation.value_transactions(stg_txns, rates), f"{warehouse}/int_transactions_with_usd")
    return marts.match_kyc(valued, ranges, user_counts_from=valued)
