"""Text helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_spaces(col: str | Column) -> Column:
    """Remove leading and trailing spaces (U+0020) only; tabs and inner text stay."""
    return F.trim(F.col(col) if isinstance(col, str) else col)
