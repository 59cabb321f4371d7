"""Load-by-load processing with persisted, resumable state.

State after load ``n`` is written to its own folder ``<state>/v=<n>``; the
folder being read is never overwritten.  A log table (``<state>/_log``, one row
per finished load) records progress, so a stopped run resumes after the last
logged load and a load is never applied twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType, TimestampType

from cambio.functions.calendar import utc_instant

LOG_SCHEMA = StructType([StructField("load_no", IntegerType()), StructField("load_at", TimestampType())])


def load_times(extracts: DataFrame, load_col: str = "load_at") -> list[dt.datetime]:
    """The distinct load times in order (one small value per load)."""
    return [utc_instant(r[0]) for r in extracts.select(F.unix_micros(load_col).alias("at")).distinct().orderBy("at").collect() if r[0] is not None]


def latest_time(extracts: DataFrame, load_col: str = "load_at") -> dt.datetime | None:
    """The latest load time (one scalar)."""
    return utc_instant(extracts.agg(F.unix_micros(F.max(load_col))).first()[0])


def pending_loads(loads: list[dt.datetime], done: list[tuple[int, dt.datetime]]) -> list[dt.datetime]:
    """Those of ``loads`` after the last one in ``done``; times without a zone are in UTC."""
    loads = [at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc) for at in loads]
    return [at for at in loads if not done or at > done[-1][1]]


class LoadLog:
    """Versioned state folders and the log of applied loads under ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")

    def version_path(self, load_no: int) -> str:
        return f"{self.state_dir}/v={load_no}"

    def applied(self) -> list[tuple[int, dt.datetime]]:
        try:
            log = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.state_dir}/_log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        rows = log.select("load_no", F.unix_micros("load_at").alias("at")).collect()
        return sorted((r["load_no"], utc_instant(r["at"])) for r in rows)

    def record(self, load_no: int, load_at: dt.datetime) -> None:
        row = self.spark.createDataFrame([(load_no, load_at)], LOG_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(f"{self.state_dir}/_log")

    def read_version(self, load_no: int) -> DataFrame:
        return self.spark.read.parquet(self.version_path(load_no))

    def run(
        self,
        loads: list[dt.datetime],
        step: Callable[[DataFrame | None, int, dt.datetime], DataFrame],
    ) -> DataFrame | None:
        """Apply ``step(previous_state, load_no, load_at)`` to every load not yet logged.

        Returns the state after the last load.  Loads at or before the last
        logged one are skipped, so re-running after a stop continues where it
        left off.
        """
        done = self.applied()
        last_no = done[-1][0] if done else 0
        state = self.read_version(last_no) if last_no else None
        for no, at in enumerate(pending_loads(loads, done), start=last_no + 1):
            nxt = step(state, no, at)
            nxt.write.mode("overwrite").parquet(self.version_path(no))
            self.record(no, at)
            state = self.read_version(no)
        return state


def load_filter(load_at: dt.datetime, load_col: str = "load_at"):
    """Predicate selecting one load; pushed into the Parquet scan."""
    return F.col(load_col) == F.lit(load_at).cast("timestamp")
