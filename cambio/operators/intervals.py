"""Validity ranges and point-in-time joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cambio.operators.skew import ROWS_PER_TASK, salted_join

#: End of a range that is still open (UTC).
OPEN_END = "9999-12-31 00:00:00"


def open_end():
    return F.lit(OPEN_END).cast("timestamp")


def validity_intervals(
    snapshot: DataFrame,
    key: str = "user_id",
    ts: str = "updated_at",
    close_deleted: bool = False,
    values: Sequence[str] = ("kyc_level",),
) -> DataFrame:
    """Contiguous half-open ranges ``[valid_from, valid_to)`` per key, numbered from 1.

    The output has ``key``, the ``values`` columns of each version,
    ``valid_from``, ``valid_to``, ``is_current`` and ``kyc_version``.

    ``valid_from`` is the version's ``ts`` and ``valid_to`` the next version's,
    or the open end for the last.  Among equal ``ts`` closed versions come
    first.  By default the snapshot's own end times are ignored, so a deleted
    key's last range stays current; ``close_deleted=True`` ends every closed
    version at its recorded end instead, leaving a gap while a key is absent.
    One window (one shuffle on ``key``) gives both the next start and the
    version number.
    """
    order = Window.partitionBy(key).orderBy(
        F.col(ts).asc_nulls_first(),
        F.col("scd_valid_to").isNull().asc(),
        F.col("scd_valid_to").asc_nulls_last(),
        F.col("scd_id").asc_nulls_last(),
    )
    if close_deleted:
        valid_to = F.coalesce(F.col("scd_valid_to"), open_end())
    else:
        valid_to = F.coalesce(F.lead(ts).over(order), open_end())
    return snapshot.select(
        key,
        *values,
        F.col(ts).alias("valid_from"),
        valid_to.alias("valid_to"),
        F.row_number().over(order).cast("int").alias("kyc_version"),
    ).select(
        key,
        *values,
        "valid_from",
        "valid_to",
        (F.col("valid_to") == open_end()).alias("is_current"),
        "kyc_version",
    )


def point_in_time_join(
    facts: DataFrame,
    history: DataFrame,
    key: str = "user_id",
    ts: str = "created_at",
    keep_unmatched: bool = False,
    hot: DataFrame | None = None,
    rows_per_task: int = ROWS_PER_TASK,
    carry: Mapping[str, str] | None = None,
) -> DataFrame:
    """Pair each fact row with every range of its key that holds at ``ts``.

    The match is ``key`` equality plus ``valid_from <= ts < valid_to``: an
    equi-join with a residual range predicate, never a nested loop.  Keys with
    very many facts are split across tasks (see ``salted_join``), and only the
    ranges are held in memory, not the facts.  Unmatched
    facts are dropped unless ``keep_unmatched``.  ``carry`` maps range columns
    to the names they get on the fact; by default ``kyc_level`` becomes
    ``historical_kyc_level`` and ``kyc_version`` and ``valid_from`` keep theirs.
    """
    if carry is None:
        carry = {"kyc_level": "historical_kyc_level", "kyc_version": "kyc_version", "valid_from": "valid_from"}
    ranges = history.select(
        key,
        *[F.col(src).alias(dst) for src, dst in carry.items()],
        F.col("valid_from").alias("_range_from"),
        F.col("valid_to").alias("_range_to"),
    )

    def in_range(fact, rng):
        return (rng("_range_from") <= fact(ts)) & (fact(ts) < rng("_range_to"))

    joined = salted_join(
        facts,
        ranges,
        [key],
        how="left" if keep_unmatched else "inner",
        condition=in_range,
        hot=hot,
        rows_per_task=rows_per_task,
        hash_small=True,
    )
    return joined.drop("_range_from", "_range_to")
