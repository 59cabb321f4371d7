"""KYC history: the type-2 snapshot of user extracts and the ranges derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cambio.operators import scd2
from cambio.operators.intervals import validity_intervals

SNAPSHOT_COLUMNS = [
    "user_id",
    "kyc_level",
    "created_at",
    "updated_at",
    "scd_id",
    "scd_updated_at",
    "scd_valid_from",
    "scd_valid_to",
]

EXTRACT_COLUMNS = ["load_at", "user_id", "kyc_level", "created_at", "updated_at"]


def classify_extracts(extracts: DataFrame) -> DataFrame:
    """Distinct rows of every load with their validity (see ``scd2.validate_extract``)."""
    return scd2.validate_extract(extracts.select(*EXTRACT_COLUMNS), key="user_id", updated_at="updated_at")


def extract_quarantine(extracts: DataFrame) -> DataFrame:
    """Rows the snapshot sets aside, one per distinct row of an invalid key, with the reason."""
    return scd2.quarantined(classify_extracts(extracts)).select(*EXTRACT_COLUMNS, "reason")


def kyc_snapshot(extracts: DataFrame) -> DataFrame:
    """The snapshot after every load, derived in one pass (a backfill)."""
    keyed = scd2.keys_per_load(classify_extracts(extracts))
    return scd2.scd2_rebuild(keyed, loads=extracts.select("load_at")).select(*SNAPSHOT_COLUMNS)


def kyc_history(snapshot: DataFrame, close_deleted: bool = False) -> DataFrame:
    """int_user_kyc_history: numbered validity ranges of every user's KYC level.

    See ``validity_intervals`` for ``close_deleted``.
    """
    return validity_intervals(snapshot, key="user_id", ts="updated_at", close_deleted=close_deleted)


def levels_as_of(history: DataFrame, as_of) -> DataFrame:
    """Each user's level and version at the instant ``as_of``."""
    at = F.lit(as_of).cast("timestamp")
    return history.filter((F.col("valid_from") <= at) & (at < F.col("valid_to"))).select(
        "user_id", "kyc_level", "kyc_version"
    )


def level_transitions(history: DataFrame) -> DataFrame:
    """Monthly counts of moves between consecutive versions (same level included).

    The previous version's level comes from a window over each user's
    versions, so the history is shuffled once and never self-joined.
    """
    per_user = Window.partitionBy("user_id").orderBy("kyc_version")
    moves = history.select(
        "user_id",
        F.lag("kyc_level").over(per_user).alias("from_level"),
        F.col("kyc_level").alias("to_level"),
        F.lag("kyc_version").over(per_user).alias("_prev_version"),
        "valid_from",
    ).filter(F.col("_prev_version").isNotNull())
    return moves.groupBy(
        F.date_trunc("month", "valid_from").alias("month"), "from_level", "to_level"
    ).agg(F.count(F.lit(1)).alias("changes"), F.countDistinct("user_id").alias("users"))
