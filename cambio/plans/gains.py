"""Realised gains: what sold coins brought in, and what they had cost.

Sold units are matched to the earliest bought units that are still unused.  No
queue of lots is kept for that: the n-th covered unit that a user sells is the
n-th unit bought, so running totals of both sides are enough.  Sales beyond the
units at hand stay uncovered; how many there were up to an instant is how far the
running balance had ever fallen below zero.

Running totals are taken day by day, starting from the totals of the days before,
so an account with very many trades is dealt to as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cambio.plans.marts import is_completed
from cambio.plans.valuation import TXN_COLUMNS

#: Currencies that are money, not coins held for gain.
MONEY = ("USDT", "VND", "NGN", "GHS", "KES", "PHP")
KEY = ["user_id", "currency"]
#: Leaves room for a sum or difference to keep all ten places.
UNITS = "decimal(36,10)"


def coin_steps(valued: DataFrame) -> DataFrame:
    """Units and USD that each user bought (``bought``, ``spent``) and sold (``sold``, ``received``) of a coin at one instant.

    ``valued`` has transactions with ``usd_as_of``.  Equal transactions count once, with their greatest value.
    """
    once = valued.filter(is_completed()).filter("user_id is not null").groupBy(*TXN_COLUMNS).agg(F.max("usd_as_of").alias("usd"))
    leg = lambda side: F.struct(F.lit(side).alias("side"), F.upper(f"{side}_currency").alias("currency"), F.col(f"{side}_amount").cast(UNITS).alias("units"))
    legs = once.filter("usd > 0").select("user_id", F.col("created_at").alias("at"), "usd", F.explode(F.array(leg("source"), leg("destination"))).alias("leg"))
    coins = legs.select("user_id", "at", "usd", "leg.*").filter((F.col("units") > 0) & ~F.col("currency").isin(*MONEY))
    total = lambda value, side: F.sum(F.when(F.col("side") == side, F.col(value)).otherwise(0)).cast(UNITS)
    return coins.groupBy(*KEY, "at").agg(
        total("units", "destination").alias("bought"),
        total("usd", "destination").alias("spent"),
        total("units", "source").alias("sold"),
        total("usd", "source").alias("received"),
    )


def with_running_totals(steps: DataFrame) -> DataFrame:
    """``steps`` with ``day``, all units bought and USD spent so far (``bought_to``, ``spent_to``), and the ``covered`` units of each sale."""
    exact = lambda c: c.cast(UNITS)
    or_zero = lambda c: exact(F.coalesce(c, F.lit(0)))
    in_day = Window.partitionBy(*KEY, "day").orderBy("at")
    steps = steps.withColumn("day", F.to_date("at")).withColumn("change", exact(F.col("bought") - F.col("sold")))
    steps = steps.withColumns({f"{c}_in_day": exact(F.sum(c).over(in_day)) for c in ("bought", "spent", "change")})
    steps = steps.withColumn("low", F.min("change_in_day").over(in_day)).withColumn("low_before", F.lag("low").over(in_day))

    earlier = Window.partitionBy(*KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = steps.groupBy(*KEY, "day").agg(*[exact(F.sum(c)).alias(c) for c in ("bought", "spent", "change")], F.min("low").alias("low"))
    days = days.withColumns({f"{c}_until": or_zero(F.sum(c).over(earlier)) for c in ("bought", "spent", "change")})
    lowest = F.min(exact(F.col("change_until") + F.col("low"))).over(earlier)
    days = days.select(*KEY, "day", "bought_until", "spent_until", "change_until", lowest.alias("lowest"))

    def uncovered(low: str) -> Column:
        """Units sold so far without cover, given the day's lowest balance; ``least`` passes over nulls."""
        return exact(-F.least(F.lit(0).cast(UNITS), "lowest", exact(F.col("change_until") + F.col(low))))

    return steps.join(days, [*KEY, "day"]).select(
        *KEY, "at", "day", "bought", "spent", "sold", "received",
        exact(F.col("bought_until") + F.col("bought_in_day")).alias("bought_to"),
        exact(F.col("spent_until") + F.col("spent_in_day")).alias("spent_to"),
        exact(F.col("sold") - exact(uncovered("low") - uncovered("low_before"))).alias("covered"),
    )


def lots_at(positions: DataFrame, running: DataFrame) -> DataFrame:
    """The lot that holds the ``position``-th unit a user bought of a coin: its first and last unit, price, and USD spent before and with it."""
    bought = running.filter("bought > 0").withColumn("bought_from", (F.col("bought_to") - F.col("bought")).cast(UNITS))
    days = bought.groupBy(*KEY, "day").agg(F.min("bought_from").alias("first"), F.max("bought_to").alias("last"))
    # First the day, then the lot within it.
    on_day = positions.join(days, KEY).filter("first < position and position <= last").select(*KEY, "day", "position")
    found = on_day.join(bought, [*KEY, "day"]).filter("bought_from < position and position <= bought_to")
    price = F.col("spent").cast("double") / F.col("bought").cast("double")
    return found.select(*KEY, "position", F.struct("bought_from", "bought_to", price.alias("price"), (F.col("spent_to") - F.col("spent")).cast(UNITS).alias("spent_from"), "spent_to").alias("lot"))


def realised_gains(running: DataFrame) -> DataFrame:
    """Units sold, units covered by earlier buys, and their proceeds and cost in USD, per user, coin and month.

    ``running`` is read more than once; write it first.
    """
    number = lambda c: c.cast("double")
    share = number(F.col("covered")) / number(F.col("sold"))
    sales = running.filter("sold > 0").groupBy(*KEY, F.date_trunc("month", "at").alias("month")).agg(
        F.sum("sold").cast("decimal(38,10)").alias("units_sold"),
        F.sum("covered").cast(UNITS).alias("covered"),
        F.sum(number(F.col("received")) * share).alias("proceeds_usd"),
    )
    until = F.sum("covered").over(Window.partitionBy(*KEY).orderBy("month")).cast(UNITS)
    sales = sales.withColumn("until", until).withColumn("since", (F.col("until") - F.col("covered")).cast(UNITS))

    positions = sales.filter("covered > 0").select(*KEY, F.explode(F.array("since", "until")).alias("position")).filter("position > 0")
    lots = lots_at(positions.distinct(), running)
    for edge, name in (("since", "a"), ("until", "b")):
        sales = sales.join(lots.select(*KEY, F.col("position").alias(edge), F.col("lot").alias(name)), [*KEY, edge], "left")
    covered, since, until = F.col("covered"), F.col("since"), F.col("until")
    rest = F.when(since > 0, number(F.col("a.bought_to") - since) * F.col("a.price")).otherwise(0.0)
    between = number(F.col("b.spent_from") - F.coalesce("a.spent_to", F.lit(0).cast(UNITS)))
    cost = (
        F.when(covered == 0, 0.0)
        .when(F.col("a.bought_to") == F.col("b.bought_to"), number(covered) * F.col("b.price"))
        .otherwise(rest + between + number(until - F.col("b.bought_from")) * F.col("b.price"))
    )
    return sales.select(*KEY, "month", "units_sold", covered.cast("decimal(38,10)").alias("units_covered"), "proceeds_usd", cost.alias("cost_usd"))
