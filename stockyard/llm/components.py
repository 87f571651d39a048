"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _contract(links: DataFrame, least: DataFrame) -> DataFrame:
    """Point the far end of each link (a, b) at the least neighbour of ``a``."""
    return links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a != b")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return _contract(both.filter("b > a"), least).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    return _contract(down, least).union(least.select("a", F.col("least").alias("b"))).distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every id has one link at most, none of which leads to an id that has one itself."""
    ends = links.select(F.col("a").alias("id"), F.lit(1).alias("starts"), F.lit(0).alias("ends")).union(
        links.select("b", F.lit(0), F.lit(1)))
    met = ends.groupBy("id").agg(F.sum("starts").alias("starts"), F.max("ends").alias("ends"))
    return met.filter("starts > 0 and starts + ends > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every id in ``links`` (a, b): id and component.

    Ids that only link to themselves are left out. Each round at least shortens every
    path, so few rounds suffice, the last of which leaves every id linked to its smallest
    alone. Each round is checkpointed.
    """
    links = links.filter("a != b").select("a", "b").distinct()
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        if _settled(links):
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
