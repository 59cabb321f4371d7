"""Connected components of a graph whose links are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambio.llm.common import persist


def _towards_smallest(links: DataFrame, only_larger: bool) -> DataFrame:
    """Point the neighbours ``b`` of each node ``a`` at the smallest node around ``a``.

    The smallest neighbour is a partial aggregate joined back by ``a``, so a
    node with very many links is split over tasks.
    """
    smallest = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = links.join(smallest, "a")
    if only_larger:
        return moved.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(smallest.select("a", "m")).filter("a <> b")


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node that ``links`` (columns ``a`` and ``b``, longs) touches.

    ``root`` is the smallest node that can be reached.  Large-star and
    small-star steps alternate until every node points at its root; each round
    is written to the shared folder.  Links from a node to itself and repeated
    links are allowed, null ends are ignored.
    """
    ends = links.filter("a <> b")
    stars = persist(ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooked = _towards_smallest(both, only_larger=True).distinct()
        stars = persist(_towards_smallest(hooked, only_larger=False).distinct(), "components")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
