"""Calendar columns of an instant, computed in the session time zone (UTC)."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(ts: str, prefix: str) -> list[Column]:
    """Date, year, month, quarter, month start and quarter start of ``ts``."""
    t = F.col(ts)
    return [
        F.to_date(t).alias(f"{prefix}_date"),
        F.year(t).alias(f"{prefix}_year"),
        F.month(t).alias(f"{prefix}_month"),
        F.quarter(t).alias(f"{prefix}_quarter"),
        F.date_trunc("month", t).alias(f"{prefix}_month_start"),
        F.date_trunc("quarter", t).alias(f"{prefix}_quarter_start"),
    ]


def hour_of(ts: str | Column) -> Column:
    return F.date_trunc("hour", F.col(ts) if isinstance(ts, str) else ts)


def floor_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down (negative when end < start)."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")


def utc_instant(micros: int | None) -> dt.datetime | None:
    """The instant of ``unix_micros`` as a datetime with its zone.

    Instants are taken to the driver as microseconds, since Spark hands
    timestamps over in the driver's own zone, where two can look the same.
    """
    return None if micros is None else dt.datetime.fromtimestamp(0, dt.UTC) + dt.timedelta(microseconds=micros)
