"""Incremental maintenance of user tables from the stream of full extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambio.operators import scd2
from cambio.operators.upsert import upsert
from cambio.plans.history import EXTRACT_COLUMNS, SNAPSHOT_COLUMNS, classify_extracts
from cambio.plans.incremental import LoadLog, latest_time, load_filter, load_times, pending_loads
from cambio.sources import tables


def _pending(extracts: DataFrame, loads: list[dt.datetime]) -> DataFrame:
    lo, hi = F.lit(loads[0]).cast("timestamp"), F.lit(loads[-1]).cast("timestamp")
    return extracts.filter((F.col("load_at") >= lo) & (F.col("load_at") <= hi))


def advance_snapshot(spark: SparkSession, extracts: DataFrame, state_dir: str, loads: list[dt.datetime] | None = None) -> DataFrame:
    """Advance the KYC snapshot under ``state_dir`` through every pending load.

    All pending loads are validated in one pass: their invalid rows go to
    ``<state_dir>/quarantine`` and their keys to ``<state_dir>/keys``, both
    partitioned by load (re-running replaces the same partitions).  Closed
    versions never change again, so each load appends the versions it closes
    to ``<state_dir>/closed/closed_in=<n>`` and writes only the versions that
    were open before it or that it adds (``<state_dir>/open/v=<n>``, where the
    ones it closed carry their end): a load costs in proportion to the
    open versions and the load, not to all history.  Progress is logged, so a
    stopped run resumes from the last persisted load and re-running a load
    rewrites the same folders.
    """
    loads = load_times(extracts) if loads is None else loads
    empty = scd2.empty_snapshot(extracts.select(*EXTRACT_COLUMNS))
    log = LoadLog(spark, state_dir)
    done = log.applied()
    last_no = done[-1][0] if done else 0
    pending = pending_loads(loads, done)
    if pending:
        classified = classify_extracts(_pending(extracts, pending))
        tables.write_table(
            scd2.quarantined(classified).select(*EXTRACT_COLUMNS, "reason"), f"{state_dir}/quarantine", partition_by=["load_at"]
        )
        tables.write_table(scd2.keys_per_load(classified), f"{state_dir}/keys", partition_by=["load_at"])
    def still_open(moved: DataFrame) -> DataFrame:
        return moved.filter(F.col("scd_valid_to").isNull()).select(*SNAPSHOT_COLUMNS)

    open_now = still_open(spark.read.parquet(f"{state_dir}/open/v={last_no}")) if last_no else empty
    for load_at in pending:
        no = last_no + 1
        keyed = spark.read.parquet(f"{state_dir}/keys").filter(load_filter(load_at))
        moved = tables.materialize(scd2.advance_open(open_now, keyed, load_at), f"{state_dir}/open/v={no}")
        closed = moved.filter(F.col("scd_valid_to").isNotNull())
        tables.write_table(closed, f"{state_dir}/closed/closed_in={no}")
        open_now = still_open(moved)
        log.record(no, load_at)
        last_no = no
    if not last_no:
        return empty.select(*SNAPSHOT_COLUMNS)
    closed_all = spark.read.schema(_closed_schema(empty)).parquet(f"{state_dir}/closed").filter(F.col("closed_in") <= last_no)
    return closed_all.select(*SNAPSHOT_COLUMNS).unionByName(open_now)


def _closed_schema(empty: DataFrame):
    from pyspark.sql.types import IntegerType, StructField, StructType

    return StructType(empty.select(*SNAPSHOT_COLUMNS).schema.fields + [StructField("closed_in", IntegerType())])


def first_load_snapshot(extracts: DataFrame) -> DataFrame:
    """The snapshot created from the earliest extract alone."""
    first = extracts.agg(F.min("load_at").alias("load_at"))
    only_first = extracts.join(F.broadcast(first), "load_at", "left_semi")
    keyed = scd2.keys_per_load(classify_extracts(only_first))
    return scd2.scd2_rebuild(keyed, loads=only_first.select("load_at")).select(*SNAPSHOT_COLUMNS)


def latest_load_changes(extracts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The snapshot of all loads but the latest, and the versions that the latest inserts and closes.

    ``scd2.merge_changes`` applies the second to the first.
    """
    latest = extracts.agg(F.max("load_at").alias("load_at"))
    earlier = extracts.join(F.broadcast(latest), "load_at", "left_anti")
    last = extracts.join(F.broadcast(latest), "load_at", "left_semi")
    before = scd2.scd2_rebuild(scd2.keys_per_load(classify_extracts(earlier)), loads=earlier.select("load_at")).select(
        *SNAPSHOT_COLUMNS
    )
    keyed = scd2.keys_per_load(classify_extracts(last))
    return before, scd2.scd2_changes(before, keyed, latest_time(extracts))


def upsert_current_users(spark: SparkSession, extracts: DataFrame, state_dir: str, loads: list[dt.datetime] | None = None) -> DataFrame:
    """Merge every extract, in load order, into a table keyed by user_id.

    A valid key's row replaces the stored one whatever its ``updated_at``;
    keys missing from a load keep their row.  The valid rows of all pending
    loads are prepared in one pass (partitioned by load); each merged state
    is persisted, so a replayed load leaves the table unchanged and a stopped
    run resumes.
    """
    loads = load_times(extracts) if loads is None else loads
    cols = ["user_id", "kyc_level", "created_at", "updated_at", "load_at"]
    empty = extracts.select(*cols).limit(0)
    log = LoadLog(spark, state_dir)
    done = log.applied()
    pending = pending_loads(loads, done)
    if pending:
        classified = classify_extracts(_pending(extracts, pending))
        tables.write_table(classified.filter(F.col("_valid")).select(*cols), f"{state_dir}/changes", partition_by=["load_at"])

    def step(previous, load_no, load_at):
        changes = spark.read.parquet(f"{state_dir}/changes").filter(load_filter(load_at)).select(*cols)
        return upsert(previous if previous is not None else empty, changes, ["user_id"])

    state = log.run(loads, step)
    return (state if state is not None else empty).select(*cols)
