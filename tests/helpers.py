"""Small helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import DataFrame


def ts(text: str) -> dt.datetime:
    """A UTC instant written as 'MM-DD HH:MM:SS' in 2025 or a full ISO text."""
    if not text.startswith("20"):
        text = "2025-" + text
    if len(text) == 10:
        text += " 00:00:00"
    if len(text) == 16:
        text += ":00"
    return dt.datetime.fromisoformat(text)


def rows(df: DataFrame, cols=None) -> list[tuple]:
    cols = cols or df.columns
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def multiset(df: DataFrame, cols=None) -> Counter:
    return Counter(rows(df, cols))


def D(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))
