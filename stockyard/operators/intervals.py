"""Joins of date intervals that overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def overlapping_pairs(intervals: DataFrame, keys: list[str], member: str, start: str, end: str, days: int = 365) -> DataFrame:
    """Pairs of ``intervals`` with equal ``keys`` that share at least one day, each pair once.

    Of two overlapping intervals the later one starts inside the other. So every interval
    is looked up only in the stretch of ``days`` days in which it starts, among all that
    reach into this stretch. Returns the keys, ``<member>_a`` (the smaller member),
    ``<member>_b``, overlap_start and overlap_end. ``days`` changes the cost, not the result.
    """
    def stretch(day: str) -> Column:
        return F.floor(F.unix_date(day) / days)

    starting = intervals.select(*keys, stretch(start).alias("_stretch"), F.col(member).alias("_late"),
                                F.col(start).alias("_late_start"), F.col(end).alias("_late_end"))
    reaching = intervals.select(*keys, F.explode(F.sequence(stretch(start), stretch(end))).alias("_stretch"),
                                F.col(member).alias("_early"), F.col(start).alias("_early_start"), F.col(end).alias("_early_end"))
    order = F.struct("_early_start", "_early") < F.struct("_late_start", "_late")
    met = starting.join(reaching, [*keys, "_stretch"]).where(order & (F.col("_late_start") <= F.col("_early_end")))
    return met.select(*keys, F.least("_early", "_late").alias(f"{member}_a"), F.greatest("_early", "_late").alias(f"{member}_b"),
                      F.col("_late_start").alias("overlap_start"), F.least("_early_end", "_late_end").alias("overlap_end"))
