"""Exact decimal arithmetic for rates and USD values.

Amounts and prices are decimal(38,10).  The reciprocal of a price is kept at
27 places and a USD value at 6, rounding half up, which is what Spark's decimal
rules give for ``1 / price`` and ``amount * rate``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

RATE_TYPE = "decimal(38,27)"
USD_TYPE = "decimal(38,6)"
MEAN_TYPE = "decimal(38,10)"


def reciprocal(price: Column) -> Column:
    """1 / price rounded half up to 27 places; null for a null or zero price."""
    return F.try_divide(F.lit(1), price).cast(RATE_TYPE)


def positive_or_null(price: Column) -> Column:
    """The price itself where it is greater than zero, else null."""
    return F.when(price > 0, price)


def to_usd(value: Column) -> Column:
    """Round an exact value half up to 6 places."""
    return value.cast(USD_TYPE)


def decimal_mean(total: Column, count: Column) -> Column:
    """total / count rounded half up once to 10 places; null when count is 0.

    ``total`` is a decimal(38,6) sum.  Narrowing it to 28 integer digits lets
    Spark's division keep exactly 10 fractional places.
    """
    return F.when(
        count > 0,
        F.try_divide(total.cast("decimal(34,6)"), count.cast("decimal(20,0)")).cast(MEAN_TYPE),
    )
